"""Messages encoded from table rows come back from the ingest with every field."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from headway.functions.gtfs_realtime import file_descriptor_set
from headway.operators.ingest import decode_feed, encode_feed
from headway.plans.polls import entities_of

# Made-up entities, one of each kind, with fields that vehicle and alert tables do not keep.
MESSAGE = {
    "header": {"gtfsRealtimeVersion": "2.0", "incrementality": "FULL_DATASET", "timestamp": "1772582392"},
    "entity": [
        {"id": "", "alert": {
            "cause": "STRIKE", "image": {"localizedImage": [{"url": "img/1", "mediaType": "image/png"}, {"url": "img/2"}]},
            "causeDetail": {"translation": [{"text": "grève ", "language": "fr"}, {"text": " strike ", "language": "en"}, {"text": "x", "language": "en"}]}}},
        {"id": "s", "shape": {"shapeId": "S1", "encodedPolyline": "_p~iF~ps|U"}},
        {"id": "p", "stop": {"stopId": "P1", "stopLat": 51.05, "wheelchairBoarding": "AVAILABLE"}},
        {"id": "m", "tripModifications": {"selectedTrips": [{"tripIds": ["T1", "T2"], "shapeId": "S1"}], "serviceDates": ["20260304"]}},
        {"id": "v", "vehicle": {"timestamp": "18446744073709551615", "occupancyPercentage": 80}},
        {"id": "t", "tripUpdate": {"delay": -60}},
    ],
}


def test_encoded_messages_decode_to_the_same_json(spark):
    texts = [(1, json.dumps(MESSAGE)), (2, None), (3, "{}"), (4, '{"entity": 1}'), (5, "{oops"), (6, '{"unheard": 1}')]
    rows = spark.createDataFrame(texts, "n int, message string")
    for definition in (None, file_descriptor_set()):
        encoded = encode_feed(rows, "message", definition)
        got = {r.n: r for r in decode_feed(encoded, definition).collect()}
        assert json.loads(got[1].json) == MESSAGE and got[3].json == "{}"
        assert got[2].decoded is None and got[2].encode_error is None
        assert all(got[n].json is None and got[n].encode_error for n in (4, 5, 6))


def test_entities_of_payloads(spark):
    payload = F.parse_json(F.lit(json.dumps(MESSAGE)))
    records = spark.range(1).select(F.lit("f").alias("data_id"), payload.alias("payload"))
    assert [tuple(r) for r in entities_of(records).collect()] == [
        ("f", 1772582392, "", "alert", " strike ", None, "img/1"),
        ("f", 1772582392, "s", "shape", None, None, "S1"),
        ("f", 1772582392, "p", "stop", None, None, "P1"),
        ("f", 1772582392, "m", "tripModifications", None, None, "T1"),
        ("f", 1772582392, "v", "vehicle", None, None, None),
        ("f", 1772582392, "t", "tripUpdate", None, None, None),
    ]
