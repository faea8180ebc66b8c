"""Asking failing feeds again after growing pauses, without delaying the others.

A feed that answers is due again at once.  After its nth failure in a row it is
left alone for ``min(longest, first * 2^(n-1))`` seconds.  Due time and failure
count are kept per feed, so a restart goes on where the last run stopped.

:func:`start_paced_polls` applies the rule to landed polls, each of them a
chance to ask its feed; the live poller (:mod:`headway.streaming.poller`)
leaves out feeds that are not due by :func:`next_due`.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from headway.operators import ingest as ing
from headway.sources.ingest_table import write_batch
from headway.streaming.ingest_stream import read_polls_stream

PACED_SCHEMA = "poll_id BIGINT, data_id STRING, ok BOOLEAN, failures BIGINT, due_at TIMESTAMP"
DUE_SCHEMA = "data_id STRING, failures BIGINT, due_at TIMESTAMP"

# The last chance seen (time in microseconds, sequence number, id), failures in a row, due time in microseconds.
_STATE = "at BIGINT, poll_seq BIGINT, poll_id BIGINT, failures BIGINT, due BIGINT"
_TAKEN = "poll_id BIGINT, data_id STRING, ok BOOLEAN, failures BIGINT, due BIGINT"


@dataclass(frozen=True)
class Pauses:
    """Seconds to wait after the first failure, doubled with each further one up to ``longest_s``."""

    first_s: int = 20
    longest_s: int = 600

    def after(self, failures: int) -> int:
        """The pause after that many failures in a row, in seconds."""
        return min(self.longest_s, self.first_s << min(failures - 1, 40)) if failures else 0


def take_due(pauses: Pauses):
    """The per-feed step: which chances are taken, and what each taken one does to the feed's due time."""

    def step(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        order = ["at", "poll_seq", "poll_id"]
        chances = pd.concat(list(frames), ignore_index=True).drop_duplicates("poll_id").sort_values(order)
        *last, failures, due = state.get if state.exists else (None, None, None, 0, None)
        taken = []
        for at, poll_seq, poll_id, ok in chances[[*order, "ok"]].itertuples(index=False, name=None):
            if last[0] is not None and (at, poll_seq, poll_id) <= tuple(last):
                continue  # landed again
            last = [at, poll_seq, poll_id]
            if due is None or at >= due:
                failures = 0 if ok else failures + 1
                due = at + pauses.after(failures) * 1_000_000
                taken.append((poll_id, key[0], ok, failures, due))
        state.update((*last, failures, due))
        yield pd.DataFrame(taken, columns=["poll_id", "data_id", "ok", "failures", "due"])

    return step


def start_paced_polls(
    spark: SparkSession, landing: str, output: str, checkpoint: str, pauses: Pauses = Pauses(),
    files_per_batch: int | None = None, trigger: dict | None = None,
) -> StreamingQuery:
    """Stream landed polls into ``output``: those a paced poller would have made, with the due time each sets.

    Polls must land in the order of ``polled_at``; one that lands after later
    ones of its feed is taken for a copy.  A feed's rows meet in one task, but
    hold five numbers each; ``files_per_batch`` bounds them in a backlog.
    """
    polls = ing.with_outcome(read_polls_stream(spark, landing, files_per_batch), with_json=False).select(
        "data_id", F.unix_micros("polled_at").alias("at"), "poll_seq", "poll_id", "ok")
    taken = polls.groupBy("data_id").applyInPandasWithState(
        take_due(pauses), _TAKEN, _STATE, "append", GroupStateTimeout.NoTimeout)

    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.withColumn("due_at", F.timestamp_micros("due")).drop("due"), output, str(batch_id))

    return (taken.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start())


def read_paced_polls(spark: SparkSession, output: str) -> DataFrame:
    """What :func:`start_paced_polls` wrote: ``poll_id, data_id, ok, failures, due_at``."""
    return spark.read.schema(PACED_SCHEMA).parquet(output).select("poll_id", "data_id", "ok", "failures", "due_at")


def next_due(landed: DataFrame, before: DataFrame, pauses: Pauses) -> DataFrame:
    """When each feed is due after one cycle of polls (``data_id, failures, due_at``), given the same from before it.

    Feeds that the cycle left out keep their due time.
    """
    outcome = ing.narrow_outcome(landed).select("data_id", "polled_at", "ok")
    seen = before.join(outcome, "data_id", "full")
    failures = F.when(F.col("ok"), F.lit(0)).when(~F.col("ok"), F.coalesce("failures", F.lit(0)) + 1).otherwise(F.col("failures"))
    doubled = F.lit(pauses.first_s) * F.pow(F.lit(2.0), F.least(F.col("now_failed"), F.lit(41)) - 1)
    pause = F.when(F.col("now_failed") > 0, F.least(F.lit(float(pauses.longest_s)), doubled)).otherwise(0.0)
    set_now = F.timestamp_micros(F.unix_micros("polled_at") + (pause * 1_000_000).cast("bigint"))
    return seen.withColumn("now_failed", failures.cast("bigint")).select(
        "data_id", F.col("now_failed").alias("failures"), F.coalesce(set_now, "due_at").alias("due_at"))
