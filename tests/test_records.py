"""Record encoding and decoding: edge cases, a brute-force decoder over the
test tables, and encode -> decode round trips."""

from __future__ import annotations

import datetime as dt
import json
import math
import os

import pytest
from pyspark.sql import functions as F

from dabba.operators.records import decode_records, decode_variant, encode_records, route_by_type, split_errors
from dabba.plans import consumer, producer
from dabba.schema import PAYLOAD_FIELDS, RECORD_SCHEMA, WIDE_COLUMNS

# Made-up record values covering each way a value can be bad or odd.
EDGE_VALUES = [
    (None, "null_value", None),
    (b"\xff\xfe", "invalid_utf8", None),
    (b"", "malformed", None),
    (b"   ", "malformed", None),
    (b'{"event_id":', "malformed", None),
    (b"{'event_id':'a'}", "malformed", None),
    (b'{"event_id":"a"} x', None, "a"),
    (b"42", "malformed", None),
    (b"[1,2]", "malformed", None),
    (b'{"event_id":"a","amount":"abc"}', "malformed", None),
    (b"{}", None, None),
    (b'{"event_id":7}', None, "7"),
    (b'{"event_id":"a","coupon":"X"}', None, "a"),
    (b'{"event_id":"a","timestamp":1790000000}', "malformed", None),
    (b'{"event_id":"a","price":"NaN"}', "malformed", None),
    (b'{"event_id":"a","price":"Infinity"}', "malformed", None),
    (b'{"event_id":"a","delivery_time":"12:30"}', "malformed", None),
    (b'{"event_id":"a","timestamp":"2026-13-01T00:00:00Z"}', "malformed", None),
    (b'{"event_id":"a","timestamp":"2026-10-01T00:00:00.5+05:30"}', None, "a"),
    (b'{"event_id":"a","user_id":{"x":1}}', "malformed", None),
    (b'{"event_id":"a","user_id":true}', "malformed", None),
    (b'{"event_id":"a","city":[1]}', "malformed", None),
    (b'{"event_id":"a","items":["soup",{"x":1}]}', "malformed", None),
    (b'{"event_id":"a","items":["soup",false]}', "malformed", None),
    (b'{"event_id":"[a]","user_id":"true","city":"{x}","items":["[1]",2,null]}', None, "[a]"),
    (b'{"event_id":"a","coupon":{"x":[true]}}', None, "a"),
]


def _records(spark, values):
    rows = [(b"k", v, "orders", 0, i, dt.datetime(2026, 10, 1), 0) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, RECORD_SCHEMA)


def test_decode_edge_cases(spark):
    out = decode_records(_records(spark, [v for v, _, _ in EDGE_VALUES])).orderBy("offset").collect()
    for row, (value, error, event_id) in zip(out, EDGE_VALUES):
        assert row["error"] == error, value
        assert row["event_id"] == event_id, value


def test_legacy_placement_decodes(spark):
    # Made-up legacy placement: integer amount, no order id, city, items or price.
    legacy = (
        b'{"timestamp":"2026-11-05T08:45:00Z","event_id":"old-placement-9","event_type":"order_placed",'
        b'"restaurant_id":"kitchen-31","user_id":"guest-77","amount":1240}'
    )
    row = decode_records(_records(spark, [legacy])).first()
    assert row["error"] is None
    assert row["amount"] == 1240.0
    assert row["order_id"] is None and row["city"] is None and row["items"] is None and row["price"] is None
    assert row["timestamp"] == dt.datetime(2026, 11, 5, 8, 45)


def test_variant_edge_cases(spark):
    values = [
        b'{"event_id":"a"} x',
        b"42",
        b"[1,2]",
        b'{"x":NaN}',
        b'{"a":1,"a":2}',
        b'{"event_id":"a","coupon":"X"}',
        b"null",
        b"",
        b"1] [2",
        b"1, 2",
        b' "s" ',
    ]
    out = decode_variant(_records(spark, values)).orderBy("offset").collect()
    assert [r["error"] for r in out] == [
        "malformed", None, None, "malformed", "malformed", None, None, "malformed", "malformed", "malformed", None
    ]
    assert [r["kind"] for r in out] == [None, "number", "array", None, None, "object", "null", None, None, None, "string"]
    assert json.loads(out[5]["doc"]) == {"event_id": "a", "coupon": "X"}


# --------------------------------------------------------------------------- brute force over the tables

TEXT = {"event_id", "event_type", "user_id", "order_id", "restaurant_id", "city", "payment_id", "payment_method", "driver_id"}
DOUBLE = {"price", "amount"}
TIME = {"timestamp", "delivery_time"}


def _as_text(v):
    if isinstance(v, str):
        return v
    return json.dumps(v, separators=(",", ":"))


def brute_decode(value: bytes | None):
    """Brute-force decode of one record value, written with the json module."""
    if value is None:
        return "null_value", None
    try:
        text = value.decode("utf-8")
    except UnicodeDecodeError:
        return "invalid_utf8", None
    try:
        obj, _ = json.JSONDecoder().raw_decode(text.lstrip())
    except ValueError:
        return "malformed", None
    if not isinstance(obj, dict):
        return "malformed", None
    out = {}
    for name in WIDE_COLUMNS:
        v = obj.get(name)
        if v is None:
            out[name] = None
        elif name in TEXT:
            out[name] = _as_text(v)
        elif name in DOUBLE:
            if isinstance(v, bool) or not isinstance(v, (int, float)):
                return "malformed", None
            out[name] = float(v)
        elif name == "rating":
            if isinstance(v, bool) or not isinstance(v, int):
                return "malformed", None
            out[name] = v
        elif name == "items":
            if not isinstance(v, list):
                return "malformed", None
            out[name] = [None if x is None else _as_text(x) for x in v]
        elif name in TIME:
            if not isinstance(v, str):
                return "malformed", None
            t = dt.datetime.fromisoformat(v.replace("Z", "+00:00"))
            out[name] = t.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return None, out


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_decode_matches_brute_force(spark, tables):
    recs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], tables, "topic_records.parquet"))
    raw = {(r["topic"], r["partition"], r["offset"]): r["value"] for r in recs.select("topic", "partition", "offset", "value").collect()}
    got = {(r["topic"], r["partition"], r["offset"]): r for r in decode_records(recs).collect()}
    assert len(got) == len(raw)
    for pos, value in raw.items():
        err, fields = brute_decode(value)
        row = got[pos]
        assert row["error"] == err, (pos, value)
        if fields:
            for name, want in fields.items():
                have = row[name]
                if isinstance(want, float):
                    assert math.isclose(have, want), (pos, name)
                else:
                    assert have == want, (pos, name, have, want)


def test_split_errors_partitions_input(spark, sf001):
    recs = spark.read.parquet(f"{sf001}/topic_records.parquet")
    good, bad = split_errors(recs)
    events = recs.where(F.col("topic").isin("orders", "payments", "deliveries", "ratings"))
    assert good.count() + bad.count() == events.count()
    assert good.join(bad, ["topic", "partition", "offset"]).count() == 0


# --------------------------------------------------------------------------- encoding


def test_encode_round_trip(spark, sf001):
    log = spark.read.parquet(f"{sf001}/event_log.parquet").select(*WIDE_COLUMNS, "topic", "partition", "offset")
    enc = encode_records(log, keep=("topic", "partition", "offset"))
    decoded = decode_records(enc)
    assert decoded.where(F.col("error").isNotNull()).count() == 0
    columns = ["topic", "partition", "offset", *WIDE_COLUMNS]
    assert decoded.select(columns).exceptAll(log.select(columns)).count() == 0
    legacy = decoded.where("event_type = 'order_placed' AND price IS NULL AND amount IS NOT NULL")
    assert legacy.count() > 0


def test_encoded_key_order_and_time_text(spark, sf001):
    log = spark.read.parquet(f"{sf001}/event_log.parquet")
    enc = encode_records(log.select(*WIDE_COLUMNS), keep=("event_type",))
    for r in enc.collect():
        obj = json.loads(bytes(r["value"]))
        keys = list(obj)
        assert keys[:4] == ["event_id", "event_type", "timestamp", "user_id"]
        own = list(PAYLOAD_FIELDS.get(r["event_type"], ()))
        assert keys[4 : 4 + len(own)] == own
        others = keys[4 + len(own) :]
        assert all(obj[k] is not None for k in others)
        assert others == [c for c in WIDE_COLUMNS if c in others]
        assert bytes(r["key"]).decode() == obj["event_id"]
        ts = obj["timestamp"]
        assert ts.endswith("+00:00") and (len(ts) == 25 or len(ts) == 32)


def test_route_without_fallback_fails(spark, sf001):
    log = spark.read.parquet(f"{sf001}/event_log.parquet")
    with pytest.raises(Exception, match="no route for event type"):
        route_by_type(log).collect()


def test_publish_routed_reads_back_every_event(spark, sf001):
    out = producer.publish_routed(spark, sf001)
    log = spark.read.parquet(f"{sf001}/event_log.parquet")
    assert out.count() == log.count()
    topics = {r["topic"] for r in out.select("topic").distinct().collect()}
    assert topics <= {"orders", "payments", "deliveries", "ratings", "dead_letter"}


def test_received_records_are_orders_without_errors(spark, sf001):
    got = consumer.received_records(spark, sf001)
    recs = spark.read.parquet(f"{sf001}/topic_records.parquet").where(F.col("topic") == "orders")
    expected = sum(1 for r in recs.select("value").collect() if brute_decode(r["value"])[0] is None)
    assert got.count() == expected


def test_split_errors_strict_mode_fails_on_first_bad_record(spark, sf001):
    with pytest.raises(ValueError, match="bad record at"):
        consumer.split_errors_job(spark, sf001, strict=True)
    assert consumer.split_errors_job(spark, sf001).count() > 0
