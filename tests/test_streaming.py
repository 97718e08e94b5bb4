"""Streaming jobs: the final table after several stopped-and-restarted runs
equals the batch result, with nothing lost or repeated."""

from __future__ import annotations

import json
import os
from datetime import datetime

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from dabba.plans import consumer, producer
from dabba.schema import ORDER_FEED_SCHEMA, RECORD_SCHEMA
from dabba.sources.tables import stream_parquet
from dabba.streaming.publish import publish_stream
from tests.oracle import assert_same_rows, spark_rows


def _write_parts(df, folder: str, order_col: str, parts: int) -> list[str]:
    """Write ``df`` as ``parts`` files cut along ``order_col``; return their folders."""
    ranked = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(order_col)))
    paths = []
    for i in range(1, parts + 1):
        path = os.path.join(folder, f"part{i}")
        ranked.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _feed_in(spark, src: str, dst: str, parts_written: list[str], upto: int) -> None:
    """Expose the first ``upto`` part files in the stream's input folder."""
    os.makedirs(dst, exist_ok=True)
    for i, p in enumerate(parts_written[:upto]):
        for name in os.listdir(p):
            if name.endswith(".parquet"):
                target = os.path.join(dst, f"{i:03d}-{name}")
                if not os.path.exists(target):
                    os.link(os.path.join(p, name), target)


def _same(got, want, cols) -> None:
    assert_same_rows(spark_rows(got.select(*cols)), spark_rows(want.select(*cols)))


def test_stream_publish_restarts_equal_batch(spark, sf0001, scratch):
    feed = spark.read.parquet(f"{sf0001}/placed_orders.parquet")
    parts = _write_parts(feed, f"{scratch}/parts", "updated_at", 3)
    inbox, root = f"{scratch}/inbox", f"{scratch}/out"
    for upto in (1, 1, 3):
        _feed_in(spark, scratch, inbox, parts, upto)
        stream = stream_parquet(spark, inbox, ORDER_FEED_SCHEMA, max_files_per_trigger=1)
        for q in publish_stream(stream, f"{root}/topics", f"{root}/quarantine", f"{root}/checkpoint"):
            q.awaitTermination()
    got = spark.read.parquet(f"{root}/topics")
    want = producer.publish_order_lifecycles(spark, sf0001)
    cols = ["order_id", "step", "event_id", "event_type", "topic", "key", "value"]
    _same(got, want, cols)


def _payment(event_id: str, order_id: str, at: str, amount: float, appended: str, offset: int):
    """A record of an order paid at ``at``, made up for the tests."""
    value = {"event_id": event_id, "event_type": "payment_done", "timestamp": f"2026-09-01T{at}Z", "order_id": order_id, "amount": amount}
    return (b"k", json.dumps(value).encode(), "payments", 0, offset, datetime.fromisoformat(f"2026-09-01T{appended}+00:00"), 0)


def _placement(event_id: str, order_id: str, at: str, price: float, appended: str, offset: int):
    """A record of an order placed at ``at``, made up for the tests."""
    value = {"event_id": event_id, "event_type": "order_placed", "timestamp": f"2026-09-01T{at}Z", "order_id": order_id, "city": "Pune", "price": price}
    return (b"k", json.dumps(value).encode(), "orders", 0, offset, datetime.fromisoformat(f"2026-09-01T{appended}+00:00"), 0)


def test_consume_orders_topic_equals_received_records(spark, sf0001):
    got = consumer.consume_orders_topic(spark, sf0001)
    want = consumer.received_records(spark, sf0001)
    cols = ["partition", "offset", "event_id", "event_type", "timestamp", "order_id", "price", "amount"]
    _same(got, want, cols)


def test_publisher_runs_on_a_one_second_trigger(spark, sf0001, scratch):
    stream = stream_parquet(spark, f"{sf0001}/placed_orders.parquet", ORDER_FEED_SCHEMA)
    queries = publish_stream(stream, f"{scratch}/topics", f"{scratch}/quarantine", f"{scratch}/ck", available_now=False)
    try:
        for q in queries:
            q.processAllAvailable()
            assert q.lastProgress is not None
    finally:
        for q in queries:
            q.stop()
    got = spark.read.parquet(f"{scratch}/topics")
    want = producer.publish_order_lifecycles(spark, sf0001)
    assert got.count() == want.count()


def test_subscribe_topics_as_a_stream(spark, sf0001, scratch):
    from dabba.sources.topics import subscribe_topics

    stream = stream_parquet(spark, f"{sf0001}/topic_records.parquet", RECORD_SCHEMA)
    q = (
        subscribe_topics(stream, ["orders", "payments"])
        .writeStream.format("parquet")
        .option("path", f"{scratch}/out")
        .option("checkpointLocation", f"{scratch}/ck")
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    got = spark.read.parquet(f"{scratch}/out")
    want = consumer.subscribe_topics(spark, sf0001)
    _same(got, want, want.columns)


def test_print_received_to_console(spark, sf0001, scratch):
    stream = stream_parquet(spark, f"{sf0001}/topic_records.parquet", RECORD_SCHEMA)
    q = consumer.print_received(stream, f"{scratch}/ck")
    q.awaitTermination()
    assert q.exception() is None
    assert sum(p["numInputRows"] for p in q.recentProgress) > 0
