"""Physical plans: builders and codecs stay narrow, filters reach the scan."""

from __future__ import annotations

from pyspark.sql import functions as F

from dabba.operators.events import order_lifecycle
from dabba.operators.records import decode_records, encode_records
from dabba.plans import consumer
from dabba.schema import WIDE_COLUMNS
from dabba.sources.topics import subscribe_topics, write_records


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_lifecycle_and_encoding_need_no_shuffle_or_python(spark, sf0001):
    feed = spark.read.parquet(f"{sf0001}/placed_orders.parquet")
    plan = _plan(encode_records(order_lifecycle(feed).withColumn("topic", F.lit("t")), keep=("topic",)))
    assert "Exchange" not in plan
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_decode_parses_once_without_shuffle(spark, sf0001):
    recs = spark.read.parquet(f"{sf0001}/topic_records.parquet")
    plan = _plan(decode_records(recs).where(F.col("error").isNull() & F.col("event_id").isNotNull()))
    assert "Exchange" not in plan
    # One typed parse, and one that only runs where text may stand for another kind of value.
    assert plan.count("from_json(") == 2


def test_topic_filter_is_pushed_to_the_scan(spark, sf0001):
    plan = _plan(consumer.received_records(spark, sf0001))
    assert "PushedFilters: [IsNotNull(topic), EqualTo(topic,orders)]" in plan


def test_topic_folder_prunes_partitions(spark, sf0001, scratch):
    recs = spark.read.parquet(f"{sf0001}/topic_records.parquet").drop("timestampType")
    write_records(recs, f"{scratch}/topics")
    plan = _plan(subscribe_topics(spark.read.parquet(f"{scratch}/topics"), ["orders"]))
    assert "PartitionFilters: [isnotnull(topic" in plan and "orders" in plan


def scanned_columns(df):
    """Names of all columns that the plan's table scans read."""
    scans, todo = set(), [df._jdf.queryExecution().sparkPlan()]
    while todo:
        node = todo.pop()
        children = node.children()
        todo += [children.apply(i) for i in range(children.size())]
        if node.nodeName().startswith("Scan parquet"):
            scans |= set(node.requiredSchema().fieldNames())
    assert scans
    return scans


def test_reports_read_only_needed_columns(spark, sf0001):
    from dabba.plans import business

    unused = {
        business.revenue_by_city_day: {"driver_id", "rating", "items", "user_id", "restaurant_id", "payment_id", "payment_method"},
        business.revenue_by_restaurant: {"city", "items", "user_id", "driver_id"},
        business.top_restaurants_by_city: {"items", "user_id", "amount"},
        business.payment_reconciliation: {"items", "user_id", "city", "restaurant_id"},
        business.payment_method_mix: {"items", "user_id", "price", "restaurant_id"},
        business.dish_popularity: {"city", "user_id", "price", "restaurant_id"},
        business.funnel_by_city_day: {"items", "user_id", "price", "rating", "amount", "driver_id"},
        business.rolling_revenue_7d: {"items", "user_id", "restaurant_id"},
        business.hourly_order_volume: {"items", "restaurant_id"},
        business.delivery_sla_breaches: {"items", "user_id", "price"},
        business.driver_performance: {"items", "user_id", "price", "restaurant_id", "delivery_time"},
        business.restaurant_rating_stats: {"items", "user_id", "price", "city"},
        business.cohort_retention: {"items", "city", "price", "rating", "restaurant_id"},
    }
    for report, columns in unused.items():
        assert not columns & scanned_columns(report(spark, sf0001)), report.__name__


def test_write_records_reports_counts_and_refuses_streaming_folders(spark, sf0001, scratch):
    from dabba.schema import RECORD_SCHEMA
    from dabba.sources.tables import stream_parquet

    recs = spark.read.parquet(f"{sf0001}/topic_records.parquet")
    counts = write_records(recs, f"{scratch}/batch")
    assert counts == {"records": recs.count(), "null_values": recs.where(F.col("value").isNull()).count()}
    q = (
        stream_parquet(spark, f"{sf0001}/topic_records.parquet", RECORD_SCHEMA)
        .writeStream.format("parquet")
        .option("path", f"{scratch}/stream")
        .option("checkpointLocation", f"{scratch}/ck")
        .partitionBy("topic")
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    try:
        write_records(recs, f"{scratch}/stream", mode="append")
    except ValueError as e:
        assert "streaming sink" in str(e)
    else:
        raise AssertionError("a batch append into a streaming sink folder was accepted")


def test_an_empty_event_log_publishes_nothing(spark, sf0001, scratch):
    from dabba.plans import producer

    spark.read.parquet(f"{sf0001}/event_log.parquet").where("false").write.parquet(f"{scratch}/event_log.parquet")
    assert producer.publish_routed(spark, scratch).count() == producer.publish_fixed_topic(spark, scratch).count() == 0


def test_unrouted_publish_fails_and_commits_nothing(spark, sf0001, scratch):
    import os

    from dabba.plans.producer import publish_events

    log = spark.read.parquet(f"{sf0001}/event_log.parquet").select(*WIDE_COLUMNS)
    try:
        publish_events(log, f"{scratch}/topics")
    except Exception as e:
        assert "no route for event type" in str(e)
    else:
        raise AssertionError("an unrouted event type was published")
    written = [f for _, _, files in os.walk(f"{scratch}/topics") for f in files if f.endswith(".parquet")]
    assert written == []
