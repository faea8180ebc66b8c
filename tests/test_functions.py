"""Epoch conversion and path functions, including the clock changes of America/Edmonton."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from headway.functions import epoch_to_instant, epoch_to_local, epoch_to_micros, file_version, strip_scheme


@pytest.mark.parametrize("epoch, expected", [
    ("1704067200", dt.datetime(2023, 12, 31, 17, 0, 0)),
    ("1719792000", dt.datetime(2024, 6, 30, 18, 0, 0)),
    ("1710061199", dt.datetime(2024, 3, 10, 1, 59, 59)),   # last second before the spring change
    ("1710061200", dt.datetime(2024, 3, 10, 3, 0, 0)),
    ("1730619000", dt.datetime(2024, 11, 3, 1, 30, 0)),    # autumn change: two instants,
    ("1730622600", dt.datetime(2024, 11, 3, 1, 30, 0)),    # one wall-clock time
    ("abc", None),
    ("12.5", None),
    (None, None),
])
def test_epoch_to_local(spark, epoch, expected):
    df = spark.createDataFrame([(epoch,)], "e STRING")
    assert df.select(epoch_to_local("e").alias("t")).first().t == expected


def test_epoch_to_local_ignores_session_zone(spark):
    df = spark.createDataFrame([("1704067200",)], "e STRING")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        assert df.select(epoch_to_local("e").alias("t")).first().t == dt.datetime(2023, 12, 31, 17, 0)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_epoch_to_instant_and_micros(spark):
    df = spark.createDataFrame([("0",), ("1772582403",), ("x",), ("99999999999999999999",)], "e STRING")
    rows = df.select(epoch_to_instant("e").alias("ts"), epoch_to_micros("e").alias("us")).collect()
    assert rows[0].us == 0
    assert rows[1].us == 1_772_582_403_000_000
    assert rows[1].ts == dt.datetime(2026, 3, 4, 0, 0, 3)
    assert rows[2].ts is None and rows[2].us is None
    assert rows[3].ts is None and rows[3].us is None


@pytest.mark.parametrize("name, version", [
    ("1772582403.json", 1772582403),
    ("007.json", 7),
    ("2147483648.json", 2147483648),
    ("7.json.gz", 7),
    ("_notes.txt", None),
    ("notes.txt", None),
])
def test_file_version(spark, name, version):
    df = spark.createDataFrame([(name,)], "n STRING")
    assert df.select(file_version("n").alias("v")).first().v == version


@pytest.mark.parametrize("path, clean", [
    ("dbfs:/landing/a/1.json", "/landing/a/1.json"),
    ("file:/landing/a/2.json", "/landing/a/2.json"),
    ("s3a+x.y-z:/bucket/3.json", "/bucket/3.json"),
    ("/landing/a/3.json", "/landing/a/3.json"),
    ("1abc:/x", "1abc:/x"),
])
def test_strip_scheme(spark, path, clean):
    df = spark.createDataFrame([(path,)], "p STRING")
    assert df.select(strip_scheme(F.col("p")).alias("c")).first().c == clean
