"""Jobs over landed poll responses (``feed_polls``): the live ingest path as batch Spark jobs.

Each public function takes ``(spark, tables_dir)`` and returns a DataFrame.
``ingest_feeds`` also writes the ingest and rejects tables under the session's
shared folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headway.functions import paths
from headway.functions.time import DEFAULT_ZONE
from headway.operators import ingest as ing
from headway.operators.copies import drop_copies
from headway.operators.flatten import first_translation, vehicle_position_columns
from headway.operators.ordered import previous_in_order
from headway.schemas import snapshot_schema
from headway.sources import catalog
from headway.sources.blob_archive import BLOB_KEY, BlobArchive
from headway.sources.ingest_table import IngestTable, append_ingest as _append, read_ingest, write_rejects
from headway.sources.snapshot_files import read_landing_files, write_landing_files
from headway.sources.tables import materialize, read_table, run_dir

POLL_COLUMNS = [
    "poll_id", "data_id", "poll_seq", "polled_at", "meta_status", "meta_body", "status", "content", "error",
]


def _polls(spark: SparkSession, tables_dir: str, distinct: bool = True) -> DataFrame:
    polls = read_table(spark, tables_dir, "feed_polls").select(*POLL_COLUMNS)
    return drop_copies(polls, ["poll_id"]) if distinct else polls


def resolve_blob(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current blob id of every landed metadata response; null on any failure."""
    polls = drop_copies(read_table(spark, tables_dir, "feed_polls").select(
        "poll_id", "data_id", "poll_seq", "meta_status", "meta_body"), ["poll_id"])
    return polls.select("poll_id", "data_id", "poll_seq", ing.resolve_blob_id().alias("blob_id"))


def decode_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decode every landed blob; undecodable bytes give ``decoded = false`` and nulls."""
    polls = drop_copies(read_table(spark, tables_dir, "feed_polls").select(
        "poll_id", "data_id", "content").where(F.col("content").isNotNull()), ["poll_id"])
    return ing.decode_feed(polls).select(
        "poll_id", "data_id", "decoded", "header_timestamp", "entity_count", "json")


def outcomes(spark: SparkSession, tables_dir: str, distinct: bool = True, with_json: bool = False) -> DataFrame:
    """Every poll with its blob id, decode result and failing ``stage`` (null when ``ok``).

    The message JSON is built only when ``with_json``.
    """
    return ing.with_outcome(_polls(spark, tables_dir, distinct), with_json=with_json)


def drop_failed(spark: SparkSession, tables_dir: str, rejects_path: str | None = None) -> DataFrame:
    """Each poll marked ok, or with the first failing stage; the failed ones are kept as a rejects table.

    The rejects go to ``rejects_path`` (default: a fresh folder under the
    shared folder), partitioned by feed.
    """
    staged = materialize(outcomes(spark, tables_dir).select(
        "poll_id", "data_id", "poll_seq", "polled_at", "ok", "stage",
        F.coalesce("decode_error", "error").alias("detail")), "drop_failed")
    rejects_path = rejects_path or os.path.join(run_dir(spark, "drop_failed"), "rejects")
    write_rejects(staged.where(~F.col("ok")).drop("ok"), rejects_path, "full")
    return staged.select("poll_id", "data_id", "ok", "stage")


def changed_blobs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Successful polls whose blob id differs from the feed's previous successful poll.

    The decoded outcome is checkpointed (narrow columns only) because the
    ordered comparison reads it twice; decoding runs once.
    """
    ok = outcomes(spark, tables_dir, distinct=False).where("ok")
    narrow = materialize(ok.select("poll_id", "data_id", "poll_seq", "blob_id"), "changed_blobs")
    return ing.changed_blobs(narrow)


def _tagged(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct polls whose content decodes and whose metadata gave a blob id, tagged."""
    polls = read_table(spark, tables_dir, "feed_polls").select(
        "poll_id", "data_id", "poll_seq", "meta_status", "meta_body", "content"
    ).where(F.col("content").isNotNull())
    polls = drop_copies(polls, ["poll_id"])
    with_blob = polls.withColumn("blob_id", ing.resolve_blob_id()).drop("meta_body")
    decoded = ing.decode_feed(with_blob, only_where=F.col("blob_id").isNotNull())
    return ing.tag_provenance(decoded.where(F.col("decoded") & F.col("blob_id").isNotNull()))


def tag_provenance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded messages with ``blob_id`` and ``data_id`` spliced in as top-level keys."""
    tagged = _tagged(spark, tables_dir)
    return tagged.select(
        "poll_id", "tagged_json",
        F.get_json_object("tagged_json", "$.blob_id").alias("tagged_blob_id"),
        F.get_json_object("tagged_json", "$.data_id").alias("tagged_data_id"),
        F.get_json_object("tagged_json", "$.header.timestamp").alias("header_timestamp"),
    )


def require_header(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each decoded message has a header timestamp (``0`` counts)."""
    polls = drop_copies(read_table(spark, tables_dir, "feed_polls").select(
        "poll_id", "data_id", "content").where(F.col("content").isNotNull()), ["poll_id"])
    decoded = ing.decode_feed(polls, with_json=False).where("decoded")
    return decoded.select("poll_id", "data_id", F.col("header_timestamp").isNotNull().alias("has_header"))


def ingest_envelope(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest records of every decoded, tagged poll with a header timestamp (no dedup across polls)."""
    env = ing.ingest_envelope(_tagged(spark, tables_dir))
    return env.select(
        "poll_id", "update_ts", "update_micros", F.col("__payload_data_id").alias("data_id"),
        "blob_id", "payload")


def _accepted(polls: DataFrame, bucket_width: int, descriptor_set: bytes | None) -> tuple[DataFrame, DataFrame]:
    """Contents of the polls that brought a changed blob, and the outcome of all polls."""
    outcome = materialize(ing.narrow_outcome(polls, descriptor_set), "poll_outcomes")
    kept = materialize(ing.changed_blobs(
        outcome.where("ok").select("poll_id", "data_id", "poll_seq", "blob_id"), bucket_width), "changed_blobs")
    return drop_copies(polls.select("poll_id", "content").join(kept, "poll_id"), ["poll_id"]), outcome


def ingest_records(polls: DataFrame, bucket_width: int = ing.SEQ_BUCKET_WIDTH, descriptor_set: bytes | None = None):
    """The whole live chain over landed polls: ``(records, rejects)``.

    ``records`` has one row per accepted changed blob with a header timestamp;
    ``rejects`` one row per failed poll with its stage.  ``descriptor_set`` is
    a serialized ``FileDescriptorSet`` of the official message definition, to
    use instead of the built-in layout.

    Building the message JSON is most of the cost of decoding, and only
    changed blobs need it.  So the first pass only parses, and its narrow
    outcome (ids, blob id, stage) is written once to the shared folder; the
    consecutive-blob test runs on those narrow rows; then only the kept polls'
    bytes are decoded to JSON.  Copies of a landed poll are removed among the
    kept ones only.
    """
    contents, outcome = _accepted(polls, bucket_width, descriptor_set)
    return ing.records_of(contents, descriptor_set), ing.rejects_of(outcome)


def ingest_feeds(
    spark: SparkSession, tables_dir: str, target: str | None = None, descriptor_set: bytes | None = None
) -> DataFrame:
    """End-to-end batch ingest: append accepted records to the ingest table and keep the rejects.

    Writes under ``target`` (default: a fresh folder under ``spark.checkpoint.dir``)
    and returns the ingest table as read back.
    """
    target = target or run_dir(spark, "ingest_feeds")
    records, rejects = ingest_records(_polls(spark, tables_dir, distinct=False), descriptor_set=descriptor_set)
    batch_id = "full"
    _append(records, os.path.join(target, "ingest"), batch_id)
    write_rejects(rejects, os.path.join(target, "rejects"), batch_id)
    return read_ingest(spark, os.path.join(target, "ingest"))


def append_ingest(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Append the envelope rows to a table partitioned by feed and read them back.

    Writing a batch again under its id replaces its files.
    """
    target = target or run_dir(spark, "append_ingest")
    env = ingest_envelope(spark, tables_dir).select("update_ts", "data_id", "blob_id", "payload")
    table = os.path.join(target, "ingest")
    _append(env, table, "batch-0")
    return read_ingest(spark, table)


def compact_ingest_table(
    spark: SparkSession, tables_dir: str, target: str | None = None, target_bytes: int = 128 << 20
) -> DataFrame:
    """Ingest day by day, then merge the small files that this leaves; per feed what the table holds and in how many files."""
    table = IngestTable(spark, os.path.join(target or run_dir(spark, "compact_ingest"), "ingest"))
    records = materialize(ingest_records(_polls(spark, tables_dir, distinct=False))[0], "ingest_records")
    day = F.floor(F.unix_seconds("update_ts") / 86_400)
    for (number,) in records.select(day).distinct().collect():  # one value per calendar day
        table.append(records.where(day.eqNullSafe(F.lit(number))), f"day-{number}")
    before = materialize(table.files().groupBy("data_id").agg(F.count(F.lit(1)).alias("files_before")), "files_before")
    table.compact(target_bytes)
    after = table.files().groupBy("data_id").agg(F.count(F.lit(1)).alias("files_after"))
    entities = F.coalesce(F.size(F.try_variant_get("payload", "$.entity", "array<variant>")), F.lit(0))
    held = table.read().groupBy("data_id").agg(
        F.count(F.lit(1)).alias("rows"), F.sum(F.greatest(entities, F.lit(0))).alias("entities"), F.max("update_ts").alias("last_update"))
    return held.join(before, "data_id").join(after, "data_id").select(
        "data_id", "rows", "entities", "last_update", "files_before", "files_after")


def blob_archive(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Archive every published message once; per blob, the polls that name it, the downloads it took and what is stored.

    A blob is downloaded until a poll brings usable content, and never after
    that.  ``bytes`` and ``sha256`` are read back from the archive, null if no
    poll brought any.  Archiving the same polls again changes nothing.
    """
    archive = BlobArchive(spark, target or os.path.join(run_dir(spark, "blob_archive"), "blobs"))
    archive.store(_polls(spark, tables_dir, distinct=False))
    naming = resolve_blob(spark, tables_dir).where("blob_id is not null")
    stored = archive.read().select(
        *BLOB_KEY, F.struct("poll_seq", "poll_id").alias("brought_by"),
        F.octet_length("content").cast("bigint").alias("bytes"), F.sha2("content", 256).alias("sha256"))
    needed = F.col("brought_by").isNull() | (F.struct("poll_seq", "poll_id") <= F.col("brought_by"))
    return naming.join(stored, BLOB_KEY, "left").groupBy(*BLOB_KEY).agg(
        F.count(F.lit(1)).alias("polls"), F.count_if(needed).alias("downloads"),
        F.max("bytes").alias("bytes"), F.max("sha256").alias("sha256"))


def export_snapshot_files(spark: SparkSession, tables_dir: str, base: str | None = None) -> DataFrame:
    """Write each ingested message as ``<root_dir>/<header timestamp>.json`` below ``base``, and list the files there.

    So the jobs over snapshot files also run on what the live ingest brings.
    Of several messages of a feed with one header timestamp, the last polled
    stands.  Running again leaves the files as they are.
    """
    base = base or os.path.join(run_dir(spark, "export_snapshots"), "storage")
    contents, _ = _accepted(_polls(spark, tables_dir, distinct=False), ing.SEQ_BUCKET_WIDTH, None)
    messages = materialize(ing.tag_provenance(ing.decode_feed(contents)).where("header_timestamp is not null").select(
        "data_id", "header_timestamp", "poll_seq", F.col("tagged_json").alias("text")), "exported_messages")
    key = ["data_id", "header_timestamp"]
    last = messages.groupBy(*key).agg(F.max("poll_seq").alias("poll_seq"))
    folders = catalog.feed_locations(read_table(spark, tables_dir, "feed_catalog")).select("data_id", "root_dir")
    path = F.concat("root_dir", F.lit("/"), F.col("header_timestamp").cast("string"), F.lit(".json"))
    write_landing_files(messages.join(last, [*key, "poll_seq"]).join(folders, "data_id").select(path.alias("path"), "text"), base)
    entities = F.size(F.try_variant_get(F.try_parse_json("text"), "$.entity", "array<variant>"))
    return read_landing_files(spark, base).select(
        "path", F.col("directory").alias("data_id"), paths.file_version("file_name").alias("version"),
        F.get_json_object("text", "$.blob_id").alias("blob_id"), F.greatest(F.coalesce(entities, F.lit(0)), F.lit(0)).cast("long").alias("entities"))


def poll_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed and UTC day: polls by outcome (``ok`` or the failing stage)."""
    staged = outcomes(spark, tables_dir, distinct=False).select(
        "poll_id", "data_id", "polled_at", F.coalesce("stage", F.lit("ok")).alias("stage"))
    staged = staged.dropDuplicates(["poll_id"])
    day = F.date_from_unix_date(F.floor(F.unix_seconds("polled_at") / 86_400).cast("int"))
    return staged.groupBy("data_id", day.alias("day"), "stage").agg(F.count(F.lit(1)).alias("polls"))


def blob_change_rate(spark: SparkSession, tables_dir: str, bucket_width: int = ing.SEQ_BUCKET_WIDTH) -> DataFrame:
    """Per feed: successful polls, changed blobs, their ratio and the lower median gap between changes.

    Every polled feed has a row; a feed without successful polls has a null ratio.
    """
    staged = materialize(outcomes(spark, tables_dir).select(
        "poll_id", "data_id", "poll_seq", "polled_at", "blob_id", "ok"), "blob_change_rate")
    ok = staged.where("ok")
    successful = staged.groupBy("data_id").agg(F.count_if("ok").alias("successful"))
    kept = ing.changed_blobs(ok, bucket_width)
    bucket = F.floor(F.col("poll_seq") / F.lit(bucket_width))
    gaps = previous_in_order(kept, ["data_id"], "poll_seq", ["polled_at"], bucket).select(
        "data_id",
        ((F.unix_micros("polled_at") - F.unix_micros("prev_polled_at")) / 1_000_000).cast("bigint").alias("gap"))
    changes = gaps.groupBy("data_id").agg(
        F.count(F.lit(1)).alias("changes"),
        # The lower median: the smallest gap whose cumulative share reaches one half.
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY gap)").alias("median_gap_s"),
    )
    out = successful.join(changes, "data_id", "left").fillna({"changes": 0})
    return out.select(
        "data_id", "successful", "changes",
        F.try_divide(F.col("changes").cast("double"), F.col("successful").cast("double")).alias("ratio"),
        F.col("median_gap_s").cast("bigint").alias("median_gap_s"),
    )


def payload_to_positions(spark: SparkSession, tables_dir: str, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Flat vehicle positions read from the ingest payloads of vehicle feeds."""
    catalog = read_table(spark, tables_dir, "feed_catalog").where(
        F.col("feed_name") == "vehicle_positions").select("data_id")
    polls = _polls(spark, tables_dir, distinct=False).join(catalog, "data_id", "left_semi")
    records, _ = ingest_records(polls)
    return positions_from_payload(records, zone)


def positions_from_payload(records: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Read ingest payloads with the vehicle layout and flatten them as the snapshot files are."""
    # The payload is read straight from its VARIANT encoding as the vehicle layout;
    # keys outside the layout (such as blob_id) are ignored.
    layout = snapshot_schema("vehicle").simpleString()
    parsed = records.select("data_id", "blob_id", F.try_variant_get("payload", "$", layout).alias("m"))
    exploded = parsed.select(
        "data_id", "blob_id", F.col("m.header.timestamp").alias("__ts"), F.explode("m.entity").alias("__e"))
    return exploded.select(
        "data_id", "blob_id", *vehicle_position_columns(F.col("__e"), F.col("__ts"), zone))


_TEXTS = "struct<translation: array<struct<text: string, language: string>>>"

# What :func:`entities_of` reads of an entity; a field's presence tells the entity's kind.
_ENTITY = (
    f"struct<id: string, alert: struct<causeDetail: {_TEXTS}, effectDetail: {_TEXTS}, "
    "image: struct<localizedImage: array<struct<url: string>>>>, "
    "shape: struct<shapeId: string>, stop: struct<stopId: string>, "
    "tripModifications: struct<selectedTrips: array<struct<tripIds: array<string>>>>, "
    "vehicle: struct<stopId: string>, tripUpdate: struct<timestamp: string>>"
)


def entities_of(records: DataFrame, language: str = "en") -> DataFrame:
    """One row per entity of the ingested payloads: its kind, and what it tells or points to.

    ``cause_<language>`` and ``effect_<language>`` are the first detail text of
    an alert in that language.  ``ref`` is an alert's first image, the id of a
    shape or stop, or the first trip that modifications select.
    """
    e = F.col("e")
    kinds = ["alert", "shape", "stop", "tripModifications", "vehicle", "tripUpdate"]
    first_trips = F.get(e["tripModifications"]["selectedTrips"], F.lit(0))["tripIds"]
    exploded = records.select(
        "data_id", F.try_variant_get("payload", "$.header.timestamp", "long").alias("version"),
        F.explode(F.try_variant_get("payload", "$.entity", f"array<{_ENTITY}>")).alias("e"))
    return exploded.select(
        "data_id", "version", e["id"].alias("entity_id"),
        F.coalesce(*[F.when(e[kind].isNotNull(), kind) for kind in kinds]).alias("kind"),
        first_translation(e["alert"]["causeDetail"], language).alias(f"cause_{language}"),
        first_translation(e["alert"]["effectDetail"], language).alias(f"effect_{language}"),
        F.coalesce(
            F.get(e["alert"]["image"]["localizedImage"], F.lit(0))["url"], e["shape"]["shapeId"], e["stop"]["stopId"],
            F.get(first_trips, F.lit(0))).alias("ref"))


def feed_ingest_lag(spark: SparkSession, tables_dir: str, accuracy: int = 10_000) -> DataFrame:
    """How old a feed's message is when it is polled: poll time minus header time, per feed and UTC day.

    Over successful polls whose message has a header timestamp; ``p95_lag_s``
    is approximate (rank error 1/accuracy).
    """
    ok = outcomes(spark, tables_dir).where(F.col("ok") & F.col("header_timestamp").isNotNull())
    lag = F.unix_seconds("polled_at") - F.col("header_timestamp")
    day = F.date_from_unix_date(F.floor(F.unix_seconds("polled_at") / 86_400).cast("int"))
    return ok.select("data_id", day.alias("day"), lag.alias("lag")).groupBy("data_id", "day").agg(
        F.count(F.lit(1)).alias("polls"),
        F.avg("lag").alias("mean_lag_s"),
        F.max("lag").alias("max_lag_s"),
        F.percentile_approx("lag", 0.95, accuracy).alias("p95_lag_s"),
    )


def feed_outages(spark: SparkSession, tables_dir: str, min_gap_s: int = 300,
                 bucket_width: int = ing.SEQ_BUCKET_WIDTH) -> DataFrame:
    """Stretches without a successful poll: consecutive successful polls of a feed more than ``min_gap_s`` apart.

    Successful as in the ingest (all stages passed); order by poll sequence.
    One row per outage with the last good poll before it, the first after it
    and the seconds between them.
    """
    ok = outcomes(spark, tables_dir).where("ok").select("data_id", "poll_seq", "polled_at")
    bucket = F.floor(F.col("poll_seq") / F.lit(bucket_width))
    pairs = previous_in_order(ok, ["data_id"], "poll_seq", ["polled_at"], bucket)
    gap = F.unix_seconds("polled_at") - F.unix_seconds("prev_polled_at")
    return pairs.where(gap > min_gap_s).select(
        "data_id", F.col("prev_polled_at").alias("last_ok_at"), F.col("polled_at").alias("next_ok_at"),
        gap.alias("gap_s"))
