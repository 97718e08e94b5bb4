"""Merging into the event table and the current-orders table is idempotent,
and a newer version replaces the row."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

from pyspark.sql import functions as F

from dabba.plans.consumer import STORED_COLUMNS, land_events, merge_events
from dabba.plans.feed import current_orders, merge_feed, merge_orders
from dabba.schema import ORDER_FEED_COLUMNS
from tests.oracle import assert_same_rows, spark_rows


def test_event_merge_is_idempotent(spark, sf001):
    recs = spark.read.parquet(f"{sf001}/topic_records.parquet")
    landed, _ = land_events(recs)
    again = merge_events(landed, land_events(recs)[0])
    assert_same_rows(spark_rows(again.select(*STORED_COLUMNS)), spark_rows(landed.select(*STORED_COLUMNS)))
    # Redelivered copies at later offsets and later append times change nothing.
    later = recs.withColumn("offset", F.col("offset") + 10**9).withColumn(
        "timestamp", F.col("timestamp") + F.expr("INTERVAL 1 DAY")
    )
    merged = merge_events(landed, land_events(later)[0])
    assert_same_rows(spark_rows(merged.select(*STORED_COLUMNS)), spark_rows(landed.select(*STORED_COLUMNS)))


def test_order_merge_is_idempotent_and_takes_newer_versions(spark, sf001):
    feed = spark.read.parquet(f"{sf001}/placed_orders.parquet")
    table = current_orders(feed)
    cols = ["order_id", "updated_at", "price", "rating"]
    assert_same_rows(spark_rows(merge_orders(table, feed).select(*cols)), spark_rows(table.select(*cols)))
    one = table.where(F.col("order_id").isNotNull()).limit(1).collect()[0]
    newer = spark.createDataFrame([one], table.schema).withColumn(
        "updated_at", F.lit(dt.datetime(2030, 1, 1)).cast("timestamp")
    ).withColumn("price", F.lit(1.0))
    merged = merge_orders(table, newer.select(*ORDER_FEED_COLUMNS))
    row = merged.where(F.col("order_id") == one["order_id"]).collect()
    assert len(row) == 1 and row[0]["price"] == 1.0
    assert merged.count() == table.count()


def _files(folder: str) -> dict[str, int]:
    return {str(p): p.stat().st_mtime_ns for p in Path(folder).rglob("*.parquet")}


def test_small_runs_leave_the_files_of_a_large_table_alone(spark, sf001, scratch):
    feed = spark.read.parquet(f"{sf001}/placed_orders.parquet")
    merge_feed(feed, scratch, merge_orders)
    first = _files(f"{scratch}/current")
    few = feed.where("order_id IS NOT NULL").orderBy("order_id", "updated_at").limit(20).withColumns(
        {"updated_at": F.lit(dt.datetime(2030, 1, 1)), "price": F.lit(1.0)})
    table = merge_feed(few, scratch, merge_orders)
    after = _files(scratch + "/current")
    assert first.items() <= after.items() and not _files(f"{scratch}/current_snapshots")
    assert sum(Path(p).stat().st_size for p in after.keys() - first.keys()) < 0.1 * sum(Path(p).stat().st_size for p in first)
    assert_same_rows(spark_rows(table.select("order_id", "price")), spark_rows(current_orders(feed.unionByName(few)).select("order_id", "price")))
    # A feed as large as the table has it written anew, and the rows stay the same.
    again = merge_feed(feed, scratch, merge_orders)
    assert _files(f"{scratch}/current_snapshots")
    assert_same_rows(spark_rows(again.select("order_id", "price")), spark_rows(table.select("order_id", "price")))
