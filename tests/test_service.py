"""The event flow as a service: equal to its SQL, over restarts, and when run until stopped; Kafka by setting."""

from __future__ import annotations

import os
import threading

import pytest

from dabba.schema import ORDER_FEED_SCHEMA
from dabba.session import STATE_DIR
from dabba.sources.tables import KAFKA_TOPICS, read_table, stream_parquet, stream_table
from dabba.sources.topics import kafka_from_environment
from dabba.streaming.runner import STOP, UNTIL_STOPPED
from dabba.streaming.service import RUN_ORDER_EVENTS_SQL, EventFlow, account, run_order_events
from tests.oracle import assert_same_rows, duck, duck_rows, spark_rows
from tests.test_streaming import _feed_in, _write_parts


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_flow_matches_sql(spark, folder):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same_rows(spark_rows(run_order_events(spark, tables)), duck_rows(duck(tables), RUN_ORDER_EVENTS_SQL), "run_order_events")


def test_restarts_lose_and_repeat_nothing(spark, sf0001, scratch):
    feed = spark.read.parquet(f"{sf0001}/placed_orders.parquet")
    parts = _write_parts(feed, f"{scratch}/parts", "updated_at", 3)
    flow = EventFlow(spark, f"{scratch}/flow")
    for upto in (1, 2, 2, 3):
        _feed_in(spark, scratch, f"{scratch}/inbox", parts, upto)
        flow.run(stream_parquet(spark, f"{scratch}/inbox", ORDER_FEED_SCHEMA, max_files_per_trigger=1))
    assert_same_rows(spark_rows(account(feed, flow.events())), duck_rows(duck(sf0001), RUN_ORDER_EVENTS_SQL), "flow")
    delivered = spark.read.parquet(f"{scratch}/flow/delivered")
    assert delivered.selectExpr("sum(records)").first()[0] == flow.records(False).count() == flow.events().count()
    assert flow.records(False).select("topic", "partition", "offset").distinct().count() == flow.records(False).count()


def test_flow_runs_until_stopped(spark, sf0001, scratch):
    spark.conf.set(UNTIL_STOPPED, "true")
    spark.conf.set(STATE_DIR, scratch)
    timer = threading.Timer(8, STOP.set)
    timer.start()
    try:
        got = spark_rows(run_order_events(spark, sf0001))
        assert STOP.is_set()
    finally:
        timer.cancel()
        STOP.clear()
        spark.conf.unset(UNTIL_STOPPED)
        spark.conf.unset(STATE_DIR)
    called = {r[:3] for r in duck_rows(duck(sf0001), RUN_ORDER_EVENTS_SQL)}
    assert {r[:3] for r in got} == called


def test_kafka_is_configured_from_the_environment(spark, sf0001, monkeypatch):
    # Made-up connection settings.
    assert kafka_from_environment({"KAFKA_BOOTSTRAP_SERVERS": "b:9092"}) == {"kafka.bootstrap.servers": "b:9092"}
    options = kafka_from_environment({"KAFKA_BOOTSTRAP_SERVERS": "b:9092", "KAFKA_API_KEY": "k", "KAFKA_API_SECRET": "s"})
    assert options["kafka.security.protocol"] == "SASL_SSL" and 'password="s"' in options["kafka.sasl.jaas.config"]
    with pytest.raises(ValueError, match="KAFKA_BOOTSTRAP_SERVERS"):
        kafka_from_environment({})
    monkeypatch.setenv("KAFKA_BOOTSTRAP_SERVERS", "b:9092")
    spark.conf.set(KAFKA_TOPICS, "orders")
    try:
        assert read_table(spark, sf0001, "event_log").count() > 0
        for read in (lambda: read_table(spark, sf0001, "topic_records"), lambda: stream_table(spark, sf0001, "topic_records", None)):
            with pytest.raises(Exception, match="(?i)kafka"):  # the connector is not installed for the tests
                read()
    finally:
        spark.conf.unset(KAFKA_TOPICS)
