"""Stages remove the documents they mean, also where ids are missing or shared."""

from corpus_pipeline import drop_contaminated, drop_near_duplicates


def _left(docs):
    return sorted(((r.doc_id, r.text) for r in docs.collect()), key=repr)


def test_near_duplicates_with_missing_and_shared_ids(spark, documents, prose):
    a, b, c, d = (prose(40) for _ in range(4))
    rows = [(5, a), (2, a), (None, a), (2, b), (7, c), (7, c), (7, d), (None, None), (None, "")]
    left = _left(drop_near_duplicates(spark, documents(rows), ""))
    assert [x for x in left if x[1]] == sorted([(2, a), (2, b), (7, c), (7, d)], key=repr)
    assert len(left) == 5


def test_contaminated_with_missing_and_shared_ids(spark, documents, prose, tmp_path):
    item, clean = prose(30), prose(40)
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    rows = [(1, item), (1, clean), (None, item), (None, clean), (3, None)]
    left = _left(drop_contaminated(spark, documents(rows), str(tmp_path)))
    assert left == sorted([(1, clean), (None, clean), (3, None)], key=repr)
