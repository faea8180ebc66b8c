"""The id filter keeps every row that a join needs, and few others."""

from headway.llm.idfilter import rows_maybe_in


def test_keeps_all_rows_with_a_key(spark):
    rows = spark.range(20_000).selectExpr("id as doc_id", "'t' as _word", "'u' as _bits")
    keys = spark.range(0, 20_000, 100).selectExpr("id as doc_id")
    kept = rows_maybe_in(rows, keys, "doc_id")
    assert kept.columns == rows.columns
    ids = {r.doc_id for r in kept.collect()}
    assert ids >= set(range(0, 20_000, 100))
    assert len(ids) < 300
    assert rows_maybe_in(rows, keys.limit(0), "doc_id").count() == 0


def test_null_keys_stay_if_the_keys_have_one(spark):
    rows = spark.createDataFrame([(None,), (1,)], "doc_id long")
    assert rows_maybe_in(rows, rows.where("doc_id is null"), "doc_id").collect() == [(None,)]
