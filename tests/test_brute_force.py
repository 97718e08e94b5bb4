"""Landing, fixed-topic publishing and streaming order state equal
brute-force Python over the decoded records."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest

from dabba.plans import producer
from dabba.schema import WIDE_COLUMNS
from tests.test_records import brute_decode

TOPICS = ("orders", "payments", "deliveries", "ratings")


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def sf001(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def _good_events(spark, base, topics=TOPICS):
    """(record, event) for every decodable record of ``topics``."""
    out = []
    for r in spark.read.parquet(f"{base}/topic_records.parquet").collect():
        if r["topic"] not in topics:
            continue
        err, ev = brute_decode(r["value"])
        if err is None:
            out.append((r, ev))
    return out


def _first_copies(spark, base, topics=TOPICS):
    """One event per event id: the copy appended first."""
    best = {}
    for r, ev in _good_events(spark, base, topics):
        if ev["event_id"] is None:
            continue
        rank = (r["timestamp"], r["topic"], r["partition"], r["offset"])
        if ev["event_id"] not in best or rank < best[ev["event_id"]][0]:
            best[ev["event_id"]] = (rank, r, ev)
    return best


def test_publish_fixed_topic(spark, sf001):
    log = {(r["topic"], r["partition"], r["offset"]): r for r in spark.read.parquet(f"{sf001}/event_log.parquet").collect()}
    out = producer.publish_fixed_topic(spark, sf001).collect()
    assert len(out) == len(spark.read.parquet(f"{sf001}/event_log.parquet").collect())
    for g in out:
        src = log[(g["source_topic"], g["source_partition"], g["source_offset"])]
        obj = json.loads(bytes(g["value"]))
        assert g["topic"] == "orders_replay" and bytes(g["key"]).decode() == src["event_id"]
        assert list(obj) == list(WIDE_COLUMNS)
        for name in WIDE_COLUMNS:
            v = src[name]
            if isinstance(v, dt.datetime):
                assert dt.datetime.fromisoformat(obj[name]).replace(tzinfo=None) == v
            else:
                assert obj[name] == v, name


def _order_events(spark, base, topics):
    events = {}
    for _, (_, r, ev) in _first_copies(spark, base, topics).items():
        if ev["order_id"] is not None:
            events.setdefault(ev["order_id"], []).append(ev)
    return events


def _earliest(evs, etype):
    cands = [e for e in evs if e["event_type"] == etype]
    return min(cands, key=lambda e: (e["timestamp"], e["event_id"])) if cands else None


def _city_key(city):
    if city is None:
        return None
    c = city.strip(" ").lower()
    return c or None


def test_publish_order_lifecycles_picks_earliest_version(spark, sf001):
    feed = [r for r in spark.read.parquet(f"{sf001}/placed_orders.parquet").collect() if r["order_id"] is not None]
    times = ("placed_at", "paid_at", "assigned_at", "delivered_at", "rated_at")
    best = {}
    for r in feed:
        for step, col in enumerate(times):
            if r[col] is None:
                continue
            rank = (r["updated_at"], -(r["price"] if r["price"] is not None else float("-inf")),
                    -(r["rating"] if r["rating"] is not None else float("-inf")))
            key = (r["order_id"], step)
            if key not in best or rank < best[key][0]:
                best[key] = (rank, r)
    got = {(r["order_id"], r["step"]): json.loads(bytes(r["value"])) for r in producer.publish_order_lifecycles(spark, sf001).collect()}
    assert set(got) == set(best)
    for (oid, step), (_, r) in best.items():
        ts = dt.datetime.fromisoformat(got[(oid, step)]["timestamp"]).replace(tzinfo=None)
        assert ts == r[times[step]]
        if step == 4:
            assert got[(oid, step)]["rating"] == r["rating"]
