"""The index holds every landed file once, whatever runs repeat or stop, and reads files as their directories do."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from headway.sources.file_index import extend_index, read_files, read_index
from headway.sources.snapshot_files import read_landing_files, write_landing_files


def _land(spark, root, names):
    rows = [(f"/landing/{n}", f"text of {n} é") for n in names]
    write_landing_files(spark.createDataFrame(rows, "path string, text string"), root)


def test_index_grows_by_new_files_only(spark, tmp_path):
    root, index = str(tmp_path / "storage"), str(tmp_path / "index")
    first, second, third = dt.date(2026, 3, 4), dt.date(2026, 3, 5), dt.date(2026, 3, 6)
    _land(spark, root, ["a/007.json", "a/_notes.txt", "b/12.json"])
    extend_index(spark, root, index, first)
    extend_index(spark, root, index, first)  # repeated: nothing changes
    _land(spark, root, ["a/8.json"])
    extend_index(spark, root, index, second)
    extend_index(spark, root, index, third)  # nothing landed
    _land(spark, root, ["c/9.x.json"])
    extend_index(spark, root, index, third)
    got = {(r.path, r.data_id, r.version, r.added_on) for r in read_index(spark, index).collect()}
    assert read_index(spark, index).count() == len(got)
    assert got == {
        ("/landing/a/007.json", "a", 7, first), ("/landing/a/_notes.txt", "a", None, first), ("/landing/b/12.json", "b", 12, first),
        ("/landing/a/8.json", "a", 8, second), ("/landing/c/9.x.json", "c", 9, third)}


def test_files_read_through_the_index(spark, tmp_path):
    root, index = str(tmp_path / "storage"), str(tmp_path / "index")
    _land(spark, root, [f"a/{i}.json" for i in range(30)])
    extend_index(spark, root, index, dt.date(2026, 3, 4))
    entries = read_index(spark, index)
    through = read_files(entries, f"file://{root}", task_files=5)
    assert through.rdd.getNumPartitions() == 6  # one directory, several tasks
    directory = read_landing_files(spark, root)
    assert sorted(through.collect()) == sorted(directory.select(*through.columns).collect())
    assert read_files(entries.where(F.col("version") == 3), root).first().text == "text of a/3.json é"
    (tmp_path / "storage/landing/a/3.json").unlink()
    with pytest.raises(Exception, match="No such file"):
        read_files(entries, root).collect()
