"""Jobs that digest an operator's output, over a real documents table."""

import hashlib
import os

from headway.llm.personal_data import KINDS, pattern_spans
from headway.llm.queries import personal_data


def test_personal_data_digest(spark, sf001):
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(os.path.join(sf001, "documents.parquet")).collect()}
    out = personal_data(spark, sf001).collect()
    assert {r.doc_id for r in out} == set(texts)
    for r in out:
        spans = pattern_spans(texts[r.doc_id])
        written = [f"{KINDS[k]}:{a}:{b}" for k, a, b in spans]
        assert r.base_sha256 == hashlib.sha256(",".join(written).encode()).hexdigest()
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [sum(s[0] == k for s in spans) for k in range(4)]
        assert set(written) <= set(r.spans.split(",")) | {""}
