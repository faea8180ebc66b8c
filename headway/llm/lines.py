"""Removing lines that many documents share: menus, notices, licence headers."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType
from xxhash import xxh3_128_digest

from headway.llm.idfilter import mark_maybe_in
from headway.llm.staging import Staging

_WHITE = b" \t\n\x0b\x0c\r"
_HASH_BYTES = 16


def line_hashes(text: bytes | None) -> list[bytes]:
    """128 bits of each normalised line, empty if nothing is left of it; a missing text is one empty line.

    ASCII white space is stripped at both ends and A-Z become a-z.
    """
    lines = [line.strip(_WHITE) for line in (text or b"").lower().split(b"\n")]
    return [line and xxh3_128_digest(line) for line in lines]


def _texts(batch: pa.RecordBatch) -> list[bytes | None]:
    return batch["text"].cast(pa.binary()).to_pylist()


def _document_counts(docs: DataFrame) -> DataFrame:
    """In how many documents each line occurs, counted within batches before anything is shuffled."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen: Counter[bytes] = Counter()
            for text in _texts(batch):
                seen.update(set(line_hashes(text)))
            del seen[b""]
            yield pa.RecordBatch.from_arrays([pa.array(seen.keys(), pa.binary()), pa.array(seen.values(), pa.int64())], ["line", "n"])

    return docs.select("text").mapInArrow(count, "line binary, n long").groupBy("line").agg(F.sum("n").alias("n"))


def _without(docs: DataFrame, common_of: Callable[[pa.RecordBatch], Iterator[set[bytes]]], columns: list[str]) -> DataFrame:
    """``docs`` without the lines that ``common_of`` names for each row of a batch."""
    added = ["n_lines", "n_dropped"]
    fields = [docs.schema[c] for c in columns] + [StructField(c, LongType()) for c in added]

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, counts, dropped = [], [], []
            for text, common in zip(_texts(batch), common_of(batch)):
                hashes = line_hashes(text)
                lost = sum(h in common for h in hashes)
                if lost:
                    text = b"\n".join([line for line, h in zip(text.split(b"\n"), hashes) if h not in common])
                texts.append(text)
                counts.append(len(hashes))
                dropped.append(lost)
            kept = {"text": pa.array(texts, pa.binary()).cast(batch["text"].type)}
            yield pa.RecordBatch.from_arrays(
                [*(kept.get(c, batch[c]) for c in columns), pa.array(counts, pa.int64()), pa.array(dropped, pa.int64())], [*columns, *added]
            )

    return docs.mapInArrow(clean, StructType(fields))


def _in_texts_that_hold_them(docs: DataFrame, common: DataFrame, columns: list[str], staging: Staging) -> DataFrame:
    """Drop more common lines than every task can hold: each text is sent its own list of them."""
    # Rows of one key may share their list: it is the same for equal texts and harmless otherwise.
    keyed = docs.withColumn("_row_of_lines", F.coalesce(F.col("doc_id").cast("long"), F.xxhash64("text")))

    def lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch["row"], pa.array([list({*line_hashes(t)} - {b""}) for t in _texts(batch)], pa.list_(pa.binary()))], ["row", "lines"]
            )

    held = keyed.select(F.col("_row_of_lines").alias("row"), "text").mapInArrow(lines, "row long, lines array<binary>")
    lists = staging.write(
        held.select("row", F.explode("lines").alias("line")).join(common, "line").groupBy("row").agg(F.collect_set("line").alias("_common_lines"))
    )
    marked = mark_maybe_in(keyed, lists.select(F.col("row").alias("_row_of_lines")), "_row_of_lines", "_maybe")
    moved = marked.where("_maybe").join(lists.withColumnRenamed("row", "_row_of_lines"), "_row_of_lines", "left")
    # Texts without common lines stay where they are.
    return _without(marked.where("not _maybe"), lambda batch: iter([set()] * batch.num_rows), columns).union(
        _without(moved, lambda batch: (set(common or ()) for common in batch["_common_lines"].to_pylist()), columns)
    )


def drop_common_lines(docs: DataFrame, min_documents: int = 10, broadcast_lines: int = 1 << 18) -> DataFrame:
    """Drop every line whose normalised form occurs in at least ``min_documents`` documents.

    Lines are hashed and counted once per document (partial counts before the
    shuffle, so a line of a third of all documents is no hot key).  Up to
    ``broadcast_lines`` common lines (4 MB) go to every task, and no text is
    shuffled; if there are more, each text that holds some is joined with its
    own list.  Lines that stay keep their order and every byte.

    Returns the columns of ``docs`` with the new ``text``, and ``n_lines`` and
    ``n_dropped`` (which replace columns of these names).  A text that loses
    no line stays as it is, null included.  Each row counts as a document, rows
    with null or repeated doc_id too.  An empty table gives no rows.
    """
    staging = Staging(docs.sparkSession, "lines")
    columns = [c for c in docs.columns if c not in ("n_lines", "n_dropped")]
    common = staging.write(_document_counts(docs).where(F.col("n") >= min_documents).select("line"))
    if common.count() > broadcast_lines:
        return _in_texts_that_hold_them(docs, common, columns, staging)
    listed = b"".join(row.line for row in common.collect())
    staging.drop(common)

    def everywhere() -> Callable[[pa.RecordBatch], Iterator[set[bytes]]]:
        lines: set[bytes] = set()

        def common_of(batch: pa.RecordBatch) -> Iterator[set[bytes]]:
            if listed and not lines:
                lines.update(listed[i : i + _HASH_BYTES] for i in range(0, len(listed), _HASH_BYTES))
            return iter([lines] * batch.num_rows)

        return common_of

    return _without(docs.select(*columns), everywhere(), columns)
