"""Consumer groups and rerouting across runs, on records made up for the tests and on the odd tables."""

from __future__ import annotations

import json
from datetime import datetime, timedelta, timezone

import pytest

from dabba.operators.records import decode_records
from dabba.plans.groups import misplaced_records, read_groups, reroute_misplaced_records, run_consumer_groups
from dabba.schema import COMMIT_SCHEMA, DEFAULT_ROUTES, RECORD_SCHEMA
from dabba.session import STATE_DIR

START = datetime(2026, 9, 1, tzinfo=timezone.utc)


def record(topic, offset, event_id, event_type="order_placed", value=None):
    value = value or json.dumps({"event_id": event_id, "event_type": event_type}).encode()
    return (b"k", value, topic, 0, offset, START + timedelta(minutes=offset), 0)


def test_groups_read_on_from_their_commits(spark, scratch):
    commits = spark.createDataFrame([("a", "orders", 0, 12, START), ("a", "orders", 0, 11, START - timedelta(days=1)), ("b", "orders", 7, 3, START)],
                                    COMMIT_SCHEMA)
    rows = [record("orders", 10, "e10"), record("orders", 11, "e11"), record("orders", 12, "e12"), record("orders", 13, None, value=b"no json")]

    def run():
        report = read_groups(spark.createDataFrame(rows, RECORD_SCHEMA), commits, scratch)
        return {r.group_id: (r.start_offset, r.new_offset, r.delivered, r.quarantined) for r in report.collect()}

    assert run() == {"a": (12, 14, 1, 1), "b": (10, 14, 3, 1)}
    assert run() == {"a": (14, 14, 0, 0), "b": (14, 14, 0, 0)}
    rows.append(record("orders", 20, "e20"))
    assert run() == {"a": (14, 21, 1, 0), "b": (14, 21, 1, 0)}
    bad = spark.read.parquet(f"{scratch}/handled").where("outcome = 'quarantined'")
    assert {(bytes(r.value), r.error) for r in bad.collect()} == {(b"no json", "malformed")}


def test_misplaced_records_are_sent_once(spark):
    rows = [
        record("orders_retry", 5, "late"), record("payments", 4, "late"), record("orders", 6, "fine"), record("orders_retry", 7, "fine"),
        record("orders", 8, "paid", "payment_done"), record("orders", 9, "odd", "order_cancelled"), record("ratings", 1, None),
        record("payments", 3, None, value=b"{"),
    ]
    sent = misplaced_records(spark.createDataFrame(rows, RECORD_SCHEMA))
    found = {(r.event_id, r.target_topic, r.source_topic, r.source_offset, bytes(r.key)) for r in sent.collect()}
    assert found == {("late", "orders", "payments", 4, b"late"), ("paid", "payments", "orders", 8, b"paid")}
    assert misplaced_records(spark.createDataFrame(rows, RECORD_SCHEMA), sent).count() == 0


@pytest.mark.parametrize("kept", [True, False])
def test_rerouting_matches_brute_force_and_a_second_run_sends_nothing(spark, sf0001, scratch, kept):
    records = spark.read.parquet(f"{sf0001}/topic_records.parquet")
    good = [r for r in decode_records(records).collect() if r.error is None and r.event_id is not None]
    there = {(r.event_id, r.topic) for r in good}
    want = {(r.event_id, t) for r in good if (t := DEFAULT_ROUTES.get(r.event_type)) and t != r.topic} - there
    if kept:
        spark.conf.set(STATE_DIR, scratch)
    try:
        assert sorted((r.event_id, r.target_topic) for r in reroute_misplaced_records(spark, sf0001).collect()) == sorted(want)
        assert reroute_misplaced_records(spark, sf0001).count() == (0 if kept else len(want))
    finally:
        spark.conf.unset(STATE_DIR)
