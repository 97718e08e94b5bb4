"""Golden lifecycle records, the restart sequence and Kafka options."""

from __future__ import annotations

import datetime as dt
import json
import os

from pyspark.sql import functions as F

from dabba.operators.events import order_lifecycle
from dabba.operators.records import encode_records, route_by_type
from dabba.plans.consumer import consume_topic
from dabba.schema import RECORD_SCHEMA
from dabba.sources.tables import stream_parquet
from dabba.sources.topics import kafka_options

# Value lists the order facts are drawn from.
CITIES = ["Lisbon", "Oslo", "Quito", "Perth", "Turin"]
DISHES = ["Lentil soup", "Ravioli", "Fish tacos", "Green curry", "Falafel", "Ramen", "Apple pie"]
METHODS = ["Voucher", "Bank transfer", "Invoice", "Gift card"]

# The five records of order key 1 of the sf0.01 orders table.
GOLDEN = [
    '{"event_id":"1012960c-0bdd-93a2-5b43-002bdd84ed2d","event_type":"order_placed","timestamp":"1997-05-28T00:00:01.123456+00:00","user_id":"u_00000301","order_id":"o_00000001","restaurant_id":"r_00000001","city":"Turin","items":["Ravioli","Lentil soup","Lentil soup"],"price":170.79}',
    '{"event_id":"f817bd94-4fdc-0d39-ea2d-b713b15ad1fd","event_type":"payment_done","timestamp":"1997-05-28T00:00:31.123456+00:00","user_id":"u_00000301","payment_id":"p_00000001","order_id":"o_00000001","amount":170.79,"payment_method":"Bank transfer"}',
    '{"event_id":"03ee1501-9b4c-4b09-53f8-5fb595588776","event_type":"driver_assigned","timestamp":"1997-05-28T00:02:01.123456+00:00","user_id":"u_00000301","driver_id":"d_00000001","order_id":"o_00000001"}',
    '{"event_id":"45ac5a8a-83ea-aea4-ec1d-4767071dd194","event_type":"order_delivered","timestamp":"1997-05-28T00:15:02.123456+00:00","user_id":"u_00000301","order_id":"o_00000001","driver_id":"d_00000001","delivery_time":"1997-05-28T00:15:02.123456+00:00"}',
    '{"event_id":"6c4baf13-a435-47c1-9417-2e27a3c5284d","event_type":"rating_given","timestamp":"1997-05-28T00:25:02.123456+00:00","user_id":"u_00000301","order_id":"o_00000001","rating":3}',
]


def _order_facts(orders):
    """An order feed from the orders table, by a fixed rule per column."""
    k, c = F.col("o_orderkey"), F.col("o_custkey")
    cents = F.round(F.col("o_totalprice") * 100).cast("long")

    def arr(xs):
        return F.array(*[F.lit(x) for x in xs])

    placed = F.timestamp_micros(
        F.unix_micros(F.col("o_orderdate").cast("timestamp")) + (k % 86400) * 1_000_000 + (k % 4) * 123456
    )
    delivered = placed + F.make_interval(secs=(F.lit(900) + k % 2700).cast("decimal(18,6)"))
    return orders.select(
        F.format_string("o_%08x", k).alias("order_id"),
        F.format_string("u_%08x", c).alias("user_id"),
        F.format_string("r_%08x", k % 97).alias("restaurant_id"),
        F.element_at(arr(CITIES), (c % 5 + 1).cast("int")).alias("city"),
        F.array(
            F.element_at(arr(DISHES), (k % 7 + 1).cast("int")),
            F.element_at(arr(DISHES), (F.floor(k / 7) % 7 + 1).cast("int")),
            F.element_at(arr(DISHES), (F.floor(k / 49) % 7 + 1).cast("int")),
        ).alias("items"),
        ((F.lit(10000) + cents % 140001).cast("double") / 100).alias("price"),
        F.format_string("p_%08x", k).alias("payment_id"),
        F.element_at(arr(METHODS), (k % 4 + 1).cast("int")).alias("payment_method"),
        F.format_string("d_%08x", k % 211).alias("driver_id"),
        (cents % 5 + 1).cast("int").alias("rating"),
        placed.alias("placed_at"),
        (placed + F.expr("INTERVAL 30 SECONDS")).alias("paid_at"),
        (placed + F.expr("INTERVAL 120 SECONDS")).alias("assigned_at"),
        delivered.alias("delivered_at"),
        (delivered + F.expr("INTERVAL 600 SECONDS")).alias("rated_at"),
        placed.alias("updated_at"),
    )


def test_golden_lifecycle(spark, sf001):
    orders = spark.read.parquet(os.path.join(sf001, "orders.parquet")).where(F.col("o_orderkey") == 1)
    feed = _order_facts(orders)
    events = route_by_type(order_lifecycle(feed))
    got = encode_records(events, keep=("step",)).orderBy("step").collect()
    assert [bytes(r["value"]).decode() for r in got] == GOLDEN
    assert [json.loads(bytes(r["value"]))["event_id"] for r in got] == [bytes(r["key"]).decode() for r in got]


def test_restart_sequence(spark, scratch):
    """Publish alternating orders/payments records, subscribe to orders, and
    restart both from their checkpoints: 10/5, then 10/5, then 14/7."""
    inbox = os.path.join(scratch, "topic")
    os.makedirs(inbox)
    root = os.path.join(scratch, "consumer")
    base = dt.datetime(2026, 10, 1)

    def append(start: int, n: int) -> None:
        # Made-up records: minimal events alternating between two topics.
        rows = [
            (f"k{i}".encode(), json.dumps({"event_id": f"e{i}"}).encode(), "orders" if i % 2 == 0 else "payments", 0, i, base, 0)
            for i in range(start, start + n)
        ]
        spark.createDataFrame(rows, RECORD_SCHEMA).coalesce(1).write.mode("append").parquet(inbox)

    received = []
    published = 0
    for new in (10, 0, 4):
        if new:
            append(published, new)
            published += new
        consume_topic(stream_parquet(spark, inbox, RECORD_SCHEMA), "orders", f"{root}/events", f"{root}/quarantine", f"{root}/checkpoint")
        received.append(spark.read.parquet(f"{root}/events").count())
    assert received == [5, 5, 7]


def test_kafka_options():
    # Made-up broker address and credentials for the test.
    opts = kafka_options("broker:9092", "key", 'se"cret')
    assert opts["kafka.bootstrap.servers"] == "broker:9092"
    assert opts["kafka.security.protocol"] == "SASL_SSL"
    assert opts["kafka.sasl.mechanism"] == "PLAIN"
    assert 'username="key"' in opts["kafka.sasl.jaas.config"]
    assert 'password="se\\"cret"' in opts["kafka.sasl.jaas.config"]
    assert kafka_options("b:1") == {"kafka.bootstrap.servers": "b:1"}
