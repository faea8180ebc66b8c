"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, tables_dir)`` and returns a DataFrame that is
written and read again as the next stage's ``docs``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from headway.llm.decontamination import find_contamination
from headway.llm.jaccard_join import near_duplicates
from headway.llm.lines import drop_common_lines
from headway.llm.packing import pack_documents
from headway.llm.queries import held_out
from headway.llm.staging import Staging
from headway.llm.toxicity import score_toxicity, train_on
from headway.operators.copies import drop_copies
from headway.sources.tables import read_table


def row_key() -> Column:
    """Tells documents apart by id and text: ids may be missing, and different texts may share one."""
    return F.xxhash64("doc_id", "text")


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the toxicity classifier does not reject."""
    model = train_on(docs, read_table(spark, tables_dir, "labels"), ~held_out(F.col("doc_id")))
    return score_toxicity(docs, model).where("toxicity < 0.5").select(*docs.columns)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Every document, without the lines that ten or more documents share."""
    return drop_common_lines(docs, 10).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest doc_id."""
    staging = Staging(spark, "near-duplicates")
    alike = near_duplicates(docs.withColumn("doc_id", row_key())).where("n_links > 0")
    alike = staging.write(alike.select(F.col("doc_id").alias("_row_key"), "class_id").distinct())
    members = staging.write(docs.select(row_key().alias("_row_key"), "doc_id").join(alike, "_row_key"))
    first = F.min(F.struct(F.isnull("doc_id"), "doc_id", "_row_key"))
    kept = members.groupBy("class_id").agg(first.alias("first")).select("first._row_key")
    others = staging.write(members.join(kept, "_row_key", "left_anti").select("_row_key").distinct())
    staging.drop_all_but(others)
    keyed = docs.withColumn("_row_key", row_key())
    return drop_copies(keyed.join(others, "_row_key", "left_anti"), ["_row_key"]).select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    leaked = Staging(spark, "contaminated").write(
        find_contamination(docs.withColumn("doc_id", row_key()), read_table(spark, tables_dir, "benchmark"))
        .select(F.col("doc_id").alias("_row_key")).distinct()
    )
    return docs.withColumn("_row_key", row_key()).join(leaked, "_row_key", "left_anti").select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The token pieces of all documents, packed into sequences of 2048."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_shared_lines),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``tables_dir``."""
    staging = Staging(spark, "corpus-pipeline")
    docs, written = read_table(spark, tables_dir, "documents"), None
    for _, stage in STAGES:
        docs = staging.write(stage(spark, docs, tables_dir))
        if written is not None:
            staging.drop(written)
        written = docs
    return docs
