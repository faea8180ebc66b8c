"""Landed poll responses to ingest records.

A poll asks a feed's metadata URL for the current blob id, then downloads the
blob.  The landed row keeps both responses.  The chain here mirrors one poll
cycle, re-expressed as DataFrame steps:

resolve blob id -> decode -> split failures -> keep changed blobs ->
tag provenance -> require header -> envelope.

Order matters: a failed poll is invisible to the changed-blob test, while a
message without a header timestamp still counts as the previous blob.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, BooleanType, IntegerType, LongType, StringType, StructField, StructType

from headway.functions.gtfs_realtime import PACKAGE, file_descriptor_set
from headway.functions.time import epoch_to_instant, epoch_to_micros
from headway.operators.ordered import previous_in_order

# Poll sequence numbers per ordering bucket of a feed (see headway.operators.ordered).
SEQ_BUCKET_WIDTH = 1 << 20

DECODE_FIELDS = [
    StructField("decoded", BooleanType()),
    StructField("header_timestamp", LongType()),
    StructField("entity_count", IntegerType()),
    StructField("json", StringType()),
    StructField("decode_error", StringType()),
]

_INT64_MAX = (1 << 63) - 1


def resolve_blob_id(meta_status: Column | str = "meta_status", meta_body: Column | str = "meta_body") -> Column:
    """Blob id from a metadata response: the string ``blobId`` of a JSON object, else null.

    Any failure gives null: no response, a non-200 status, HTML, truncated JSON,
    ``{}``, a null or non-string ``blobId``.  The value is returned unchanged.
    """
    status = F.col(meta_status) if isinstance(meta_status, str) else meta_status
    body = F.col(meta_body) if isinstance(meta_body, str) else meta_body
    # As the only element of an array, so that text after the object is an error.
    listed = F.try_parse_json(F.concat(F.lit("["), body, F.lit("]")))
    parsed = F.when(F.try_variant_get(listed, "$[1]", "variant").isNull(), F.try_variant_get(listed, "$[0]", "variant"))
    blob = F.try_variant_get(parsed, "$.blobId", "variant")
    is_string = F.schema_of_variant(blob) == F.lit("STRING")
    return F.when(
        (status == 200) & F.schema_of_variant(parsed).startswith("OBJECT") & is_string,
        F.try_variant_get(blob, "$", "string"))


def download_failed() -> Column:
    """The blob download did not give content: transport error, non-200 status or no bytes."""
    return F.col("error").isNotNull() | F.coalesce(F.col("status") != 200, F.lit(True)) | F.col("content").isNull()


def pre_decode_stage() -> Column:
    """First failing stage before decoding: ``metadata``, ``blob_id`` or ``download``; null if none."""
    return (
        F.when(F.coalesce(F.col("meta_status") != 200, F.lit(True)), F.lit("metadata"))
        .when(F.col("blob_id").isNull(), F.lit("blob_id"))
        .when(download_failed(), F.lit("download"))
    )


# Decoded results kept per task, up to this many and this size: consecutive polls often fetch the same blob.
DECODE_CACHE_ENTRIES = 64
DECODE_CACHE_BYTES = 64 << 20

# Decoded rows leave a task in batches of about this size, whatever the number and length of its messages:
# JSON is many times as long as the message.
DECODE_BATCH_BYTES = 8 << 20


def _decode_batches(descriptor_set: bytes | None, flag: str | None, keep_content: bool, with_json: bool = True):
    # The descriptor travels with the closure, so executors need google.protobuf only.
    layout = descriptor_set or file_descriptor_set()

    def decode(batches: Iterator) -> Iterator:
        import json
        from collections import OrderedDict

        import pyarrow as pa
        from google.protobuf import descriptor_pb2, descriptor_pool, message_factory

        from headway.functions.gtfs_realtime import message_to_dict

        pool = descriptor_pool.DescriptorPool()
        for fdp in descriptor_pb2.FileDescriptorSet.FromString(layout).file:
            pool.Add(fdp)
        message_class = message_factory.GetMessageClass(pool.FindMessageTypeByName(f"{PACKAGE}.FeedMessage"))
        cache: OrderedDict = OrderedDict()
        cached = 0

        def size(content: bytes, result: tuple) -> int:
            return len(content) + len(result[3] or "")

        def parse(content: bytes):
            nonlocal cached
            hit = cache.get(content)
            if hit is not None:
                cache.move_to_end(content)
                return hit
            message = message_class()
            try:
                message.ParseFromString(content)
            except Exception as exc:  # any parse failure marks the row undecodable
                result = (False, None, None, None, f"{type(exc).__name__}: {exc}")
            else:
                ts = None
                if message.HasField("header") and message.header.HasField("timestamp"):
                    ts = min(message.header.timestamp, _INT64_MAX)  # present, even if no long can hold it
                text = json.dumps(message_to_dict(message)) if with_json else None
                result = (True, ts, len(message.entity), text, None)
            cache[content] = result
            cached += size(content, result)
            while len(cache) > DECODE_CACHE_ENTRIES or cached > DECODE_CACHE_BYTES:
                cached -= size(*cache.popitem(last=False))
            return result

        def finished(batch, results: list[tuple]):
            names = [n for n in batch.schema.names if keep_content or n != "content"]
            types = [pa.bool_(), pa.int64(), pa.int32(), pa.string(), pa.string()]
            arrays = [pa.array([r[i] for r in results], type=t) for i, t in enumerate(types)]
            return pa.RecordBatch.from_arrays(
                [*(batch.column(n) for n in names), *arrays], names=names + [f.name for f in DECODE_FIELDS])

        for batch in batches:
            wanted = batch.column(flag).to_pylist() if flag else [True] * batch.num_rows
            results, held, start = [], 0, 0
            for row, (content, want) in enumerate(zip(batch.column("content"), wanted)):
                content = content.as_py()
                results.append(parse(content) if content is not None and want else (None,) * 5)
                held += size(content or b"", results[-1])
                if held >= DECODE_BATCH_BYTES:
                    yield finished(batch.slice(start, len(results)), results)
                    results, held, start = [], 0, row + 1
            if results:
                yield finished(batch.slice(start), results)

    return decode


def decode_feed(
    polls: DataFrame,
    descriptor_set: bytes | None = None,
    only_where: Column | None = None,
    keep_content: bool = False,
    with_json: bool = True,
) -> DataFrame:
    """Decode ``content`` as GTFS-Realtime ``FeedMessage`` on executors (Arrow batches).

    Adds ``decoded`` (false when the bytes do not parse; empty bytes parse as an
    empty message), ``header_timestamp``, ``entity_count``, ``json`` (the
    message as proto3 JSON: camelCase names, 64-bit integers as strings, enums
    by name, unset fields omitted) and ``decode_error``.  Rows with null
    content, or where ``only_where`` is false, get nulls and are not parsed.
    ``content`` is dropped from the output unless ``keep_content``.  With
    ``with_json=False`` the message is only parsed (``json`` stays null): most
    of the cost of decoding is building the JSON, which jobs that only need
    the outcome or the header time can skip.

    Messages are decoded where they are read, so no blob is shuffled; set
    ``spark.sql.files.maxPartitionBytes`` lower if too few tasks decode.
    """
    flag = None
    if only_where is not None:
        flag = "__decode"
        polls = polls.withColumn(flag, F.coalesce(only_where, F.lit(False)))
    fields = [f for f in polls.schema.fields if keep_content or f.name != "content"]
    schema = StructType(fields + DECODE_FIELDS)
    out = polls.mapInArrow(_decode_batches(descriptor_set, flag, keep_content, with_json), schema)
    return out.drop(flag) if flag else out


def encode_feed(messages: DataFrame, json_col: str = "json", descriptor_set: bytes | None = None) -> DataFrame:
    """Add ``content``: each message's JSON as the bytes of a GTFS-Realtime ``FeedMessage``, the reverse of :func:`decode_feed`.

    The JSON is that of the protobuf mapping (camelCase names, 64-bit integers
    as strings or numbers, enums by name).  Null JSON gives null bytes.  JSON
    that is no such message gives null and the reason in ``encode_error``.
    """
    layout = descriptor_set or file_descriptor_set()

    def encode(batches: Iterator) -> Iterator:
        import pyarrow as pa
        from google.protobuf import json_format

        from headway.functions.gtfs_realtime import feed_message_class

        message_class = feed_message_class(layout)
        for batch in batches:
            contents, errors = [], []
            for text in batch.column(json_col).to_pylist():
                content = error = None
                if text is not None:
                    try:
                        content = json_format.Parse(text, message_class()).SerializeToString()
                    except json_format.ParseError as exc:
                        error = str(exc)
                contents.append(content)
                errors.append(error)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(contents, pa.binary()), pa.array(errors, pa.string())],
                names=[*batch.schema.names, "content", "encode_error"])

    fields = [StructField("content", BinaryType()), StructField("encode_error", StringType())]
    return messages.mapInArrow(encode, StructType([*messages.schema.fields, *fields]))


def with_outcome(polls: DataFrame, descriptor_set: bytes | None = None, with_json: bool = True) -> DataFrame:
    """Resolve the blob id, decode where the earlier stages passed, and name the failing stage.

    ``stage`` is null for a successful poll, else ``metadata``, ``blob_id``,
    ``download`` or ``decode``; ``ok`` is ``stage IS NULL``.
    """
    staged = polls.withColumn("blob_id", resolve_blob_id()).withColumn("__pre", pre_decode_stage())
    decoded = decode_feed(staged, descriptor_set, only_where=F.col("__pre").isNull(), with_json=with_json)
    stage = F.coalesce(F.col("__pre"), F.when(~F.col("decoded"), F.lit("decode")))
    return decoded.withColumn("stage", stage).withColumn("ok", F.col("stage").isNull()).drop("__pre")


def narrow_outcome(polls: DataFrame, descriptor_set: bytes | None = None) -> DataFrame:
    """The outcome of each poll without its bytes: messages are parsed, but no JSON is built."""
    return with_outcome(polls, descriptor_set, with_json=False).select(
        "poll_id", "data_id", "poll_seq", "polled_at", "blob_id", "stage", "ok",
        F.coalesce("decode_error", "error").alias("detail"))


def rejects_of(outcome: DataFrame) -> DataFrame:
    """The failed polls of :func:`narrow_outcome`, once each."""
    return outcome.where(~F.col("ok")).select(
        "poll_id", "data_id", "poll_seq", "polled_at", "stage", "detail").dropDuplicates(["poll_id"])


def records_of(contents: DataFrame, descriptor_set: bytes | None = None) -> DataFrame:
    """Ingest records (``update_ts, data_id, blob_id, payload``) of kept polls with their ``content``."""
    return ingest_envelope(tag_provenance(decode_feed(contents, descriptor_set))).select(
        "update_ts", F.col("__payload_data_id").alias("data_id"), "blob_id", "payload")


def changed_blobs(successful: DataFrame, bucket_width: int = SEQ_BUCKET_WIDTH) -> DataFrame:
    """Keep a successful poll when its blob id differs from the feed's previous successful poll.

    Consecutive, not global: A, A, B, A keeps A, B, A.  Ids compare exactly.
    Copies of one landed poll share ``poll_seq`` and blob id, so only the first
    can be kept.  The per-feed order is computed in ``poll_seq`` buckets so a
    large feed is not ordered in one task.
    """
    bucket = F.floor(F.col("poll_seq") / F.lit(bucket_width))
    with_prev = previous_in_order(successful, ["data_id"], "poll_seq", ["blob_id"], bucket)
    keep = F.col("prev_blob_id").isNull() | (F.col("prev_blob_id") != F.col("blob_id"))
    return with_prev.where(keep).drop("prev_blob_id")


def _strip_brackets(c: Column) -> Column:
    """``["x"]`` (a one-element JSON array) to ``"x"``: a JSON string literal, or ``null``."""
    return F.regexp_extract(c, r"^\[(.*)\]$", 1)


def tag_provenance(decoded: DataFrame, json_col: str = "json") -> DataFrame:
    """Add ``blob_id`` and ``data_id`` as the last top-level keys of the message JSON (``tagged_json``).

    The JSON text is spliced, not re-serialised, so every other key and value
    keeps its exact text.  An empty message becomes an object with only these keys.
    """
    blob = _strip_brackets(F.to_json(F.array(F.col("blob_id"))))
    data = _strip_brackets(F.to_json(F.array(F.col("data_id"))))
    tail = F.concat(F.lit('"blob_id": '), blob, F.lit(', "data_id": '), data, F.lit("}"))
    body = F.rtrim(F.col(json_col))
    inner = F.trim(F.substring(body, 2, F.length(body) - 2))
    tagged = F.when(
        inner == F.lit(""), F.concat(F.lit("{"), tail)
    ).otherwise(F.concat(F.substring(body, 1, F.length(body) - 1), F.lit(", "), tail))
    return decoded.withColumn("tagged_json", F.when(F.col(json_col).isNotNull(), tagged))


def has_header_timestamp(json_col: Column | str = "tagged_json") -> Column:
    """The message has a header with a timestamp, whatever its value (``"0"`` passes)."""
    c = F.col(json_col) if isinstance(json_col, str) else json_col
    return F.get_json_object(c, "$.header.timestamp").isNotNull()


def ingest_envelope(tagged: DataFrame, json_col: str = "tagged_json") -> DataFrame:
    """The ingest record of each tagged message that has a header timestamp.

    ``update_ts`` is the header timestamp as an unshifted instant,
    ``update_micros`` the same in microseconds, ``data_id`` is the payload's
    (``<unknown>`` when missing) and ``payload`` is the tagged JSON as VARIANT.
    When the decoded ``header_timestamp`` and ``data_id`` columns are present
    they are used instead of searching the JSON text (the tagged payload holds
    the same values).
    """
    text = F.col(json_col)
    if "header_timestamp" in tagged.columns:
        header_ts = F.col("header_timestamp")
    else:
        header_ts = F.get_json_object(text, "$.header.timestamp")
    if "data_id" in tagged.columns:
        data_id = F.col("data_id")
    else:
        data_id = F.get_json_object(text, "$.data_id")
    return tagged.where(header_ts.isNotNull()).select(
        "*",
        epoch_to_instant(header_ts).alias("update_ts"),
        epoch_to_micros(header_ts).alias("update_micros"),
        F.coalesce(data_id, F.lit("<unknown>")).alias("__payload_data_id"),
        F.parse_json(text).alias("payload"),
    )
