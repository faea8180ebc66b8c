"""Corpus jobs over a folder of tables: ``(spark, tables_dir) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from headway.llm import sharding
from headway.llm.decontamination import find_contamination
from headway.llm.jaccard_join import near_duplicates
from headway.llm.lines import drop_common_lines
from headway.llm.manifest import build_manifest, folded, row_digest
from headway.llm.neighbours import nearest_neighbours
from headway.llm.packing import pack_documents
from headway.llm.personal_data import find_personal_data
from headway.llm.personal_data import train_on as train_personal_data
from headway.llm.ranked_search import rank_documents
from headway.llm.repeats import remove_repeats
from headway.llm.swap_packing import pack_whole_documents
from headway.llm.token_counts import count_tokens
from headway.llm.toxicity import score_toxicity, train_on
from headway.sources.tables import read_table


def _tokenizer(name: str) -> str:
    """A file of the tokenizer folder, which TOKENIZER_DIR names on every machine."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def held_out(doc_id: Column) -> Column:
    """The fifth of all documents whose labels no model learns from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one, among all others."""
    return nearest_neighbours(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 100 == 0, 10)


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents as token pieces packed into sequences of 2048."""
    return pack_documents(read_table(spark, tables_dir, "documents"), _tokenizer("word_bpe_49k.json"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How toxic each document is, scored by a classifier trained on the labelled documents that are not held out."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    model = train_on(docs, read_table(spark, tables_dir, "labels"), ~held_out(F.col("doc_id")))
    return score_toxicity(docs, model).select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"),
    )


def repeated_passages_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without the passages of 50 bytes and more that earlier documents hold."""
    return remove_repeats(read_table(spark, tables_dir, "documents"), 50).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents placed in eight shards by key, and where they would be with a ninth."""
    tree = sharding.balanced_tree(8)
    placed = sharding.shard_documents(read_table(spark, tables_dir, "documents"), tree, sharding.with_new_shard(tree, 8))
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def near_duplicate_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate class and number of similar documents of each document."""
    return near_duplicates(read_table(spark, tables_dir, "documents"))


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """E-mail addresses, IP addresses, card and phone numbers in each document: counts and positions.

    Counts and ``base_sha256`` cover the pattern matches, ``spans`` also what the random field adds.
    """
    docs = read_table(spark, tables_dir, "documents")
    found = find_personal_data(docs, train_personal_data(docs))
    by_pattern = F.filter("spans", lambda s: s["by_pattern"])

    def count(kind: str) -> Column:
        return F.size(F.filter(by_pattern, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def written(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    return found.select(
        "doc_id",
        *[count(kind) for kind in ("email", "ip", "card", "phone")],
        F.sha2(written(by_pattern).cast("binary"), 256).alias("base_sha256"),
        written(F.col("spans")).alias("spans"),
    )


def token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Greedy word-piece counts of each document."""
    return count_tokens(read_table(spark, tables_dir, "documents"), _tokenizer("byte_bpe_50k.json"))


def common_lines_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without the lines that ten or more documents share."""
    cleaned = drop_common_lines(read_table(spark, tables_dir, "documents").select("doc_id", "text"), 10)
    kept = F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256)
    return cleaned.select("doc_id", "n_lines", "n_dropped", kept.alias("kept_sha256"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items found in documents, edited copies included."""
    return find_contamination(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def whole_documents_packed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in as few sequences of 2048 tokens as possible, cut only where they are longer."""
    return pack_whole_documents(read_table(spark, tables_dir, "documents"), _tokenizer("word_bpe_49k.json"))


def verified_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's leaf, roots and proof in a manifest by source, and whether a damaged copy passes it.

    In the copy that is verified, half of the documents (by a checksum of
    their id) have lost their line breaks; those that had any must fail.
    """
    docs = read_table(spark, tables_dir, "documents")
    damaged = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 2 == 0
    text = F.when(damaged, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    others = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    rows = docs.select("doc_id", "source", row_digest([*others, F.col("text")]).alias("leaf"), row_digest([*others, text]).alias("received"))
    proven = build_manifest(rows, "source", ["doc_id"]).withColumn("folded_root", folded(F.col("received"), F.col("proof")))
    proof = F.array_join(F.transform("proof", lambda run: F.concat(run["left"], run["right"])), "")
    return proven.select(
        "doc_id", "leaf", "subroot", "root", F.sha2(proof.cast("binary"), 256).alias("proof_sha256"),
        "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"),
    )


def documents_for_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fifty documents that share most with each benchmark item."""
    return rank_documents(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
