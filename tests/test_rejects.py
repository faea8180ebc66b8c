"""Earlier rejects are looked up by day, so a long history costs a micro-batch nothing."""

from __future__ import annotations

import datetime as dt

from headway.sources.ingest_table import rejected_on, write_rejects

DAY = dt.date(2026, 3, 4).toordinal() - dt.date(1970, 1, 1).toordinal()


def test_only_the_days_asked_for_are_read(spark, tmp_path):
    path = str(tmp_path / "rejects")
    polls = [(i, "f", dt.datetime(2026, 3, 4 + i, 23, 59, 59), "decode") for i in range(3)] + [(9, "f", None, "download")]
    rejects = spark.createDataFrame(polls, "poll_id long, data_id string, polled_at timestamp, stage string")
    write_rejects(rejects, path, "0")
    write_rejects(rejects.where("poll_id = 1"), path, "1")
    # A file that no reader could open, on a day that nobody asks for.
    (tmp_path / f"rejects/polled_day={DAY + 2}/data_id=f/ingest_batch=0/part-x.parquet").write_text("damaged for the test")
    assert sorted(map(tuple, rejected_on(spark, path, [DAY, DAY + 1, -1, DAY + 50]).collect())) == [(0, "0"), (1, "0"), (1, "1"), (9, "0")]
    assert rejected_on(spark, path, []).count() == 0
