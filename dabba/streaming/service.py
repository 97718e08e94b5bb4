"""The whole event flow as one service: publish the order feed, land what subscribers receive, account for every event.

Topics are a folder below the job's state, or Kafka. Both halves keep their progress in
checkpoints, so a run stopped at any point goes on from there, and stable event ids keep
one row per event in the landed table even where a record was sent twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dabba.operators.records import topic_for
from dabba.plans.producer import first_step_events
from dabba.schema import EVENT_TOPICS, ORDER_FEED_SCHEMA, RECORD_SCHEMA
from dabba.session import job_dir, use_utc
from dabba.sources.tables import KAFKA_TOPICS, make_folder, path_exists, read_table, stream_parquet, stream_table
from dabba.sources.topics import delivery_report, kafka_from_environment, subscribe_kafka
from dabba.streaming.jobs import grown_table, start_landing
from dabba.streaming.publish import publish_stream
from dabba.streaming.runner import finish, runs_on

#: Published records as files of each batch and topic. The columns that folders name come last,
#: as Spark puts them there once it finds the first folder.
PUBLISHED_SCHEMA = "key binary, value binary, partition int, offset long, timestamp timestamp, timestampType int, batch_id long, topic string"
ACCOUNT_KEYS = ["topic", "event_type", "day"]


class EventFlow:
    """Publisher and subscriber over one set of topics, with their state below ``root``."""

    def __init__(self, spark: SparkSession, root: str, kafka: dict[str, str] | None = None):
        self.spark, self.root, self.kafka = spark, root, kafka
        if kafka is None:
            make_folder(spark, f"{root}/topics")

    def records(self, stream: bool) -> DataFrame:
        """What the topics hold, from the earliest record."""
        if self.kafka is not None:
            return subscribe_kafka(self.spark, EVENT_TOPICS, self.kafka, stream=stream)
        path = f"{self.root}/topics"
        found = stream_parquet(self.spark, path, PUBLISHED_SCHEMA) if stream else self.spark.read.schema(PUBLISHED_SCHEMA).parquet(path)
        return found.select(*RECORD_SCHEMA.names)

    def publish(self, feed: DataFrame, available_now: bool) -> list:
        """Start sending each lifecycle event of a streamed feed once; bad feed rows go to the quarantine."""
        return publish_stream(
            feed, f"{self.root}/topics", f"{self.root}/bad_orders", f"{self.root}/published", available_now=available_now, kafka=self.kafka
        )

    def land(self, available_now: bool) -> list:
        """Start landing the topics' events; bad records go to the quarantine."""
        return [start_landing(self.records(True), f"{self.root}/log", f"{self.root}/bad_records", f"{self.root}/landed", available_now)]

    def run(self, feed: DataFrame) -> None:
        """Send and land everything available. With the session set to run until stopped,
        both go on side by side first; what was sent by then is landed before the end."""
        if runs_on(self.spark):
            finish(self.publish(feed, False) + self.land(False))
        else:
            finish(self.publish(feed, True))
        finish(self.land(True))
        delivery_report(self.records(False)).write.mode("overwrite").parquet(f"{self.root}/delivered")

    def events(self) -> DataFrame:
        """The landed events, one row per event id."""
        return grown_table(self.spark, f"{self.root}/log")


def account(feed: DataFrame, landed: DataFrame | None) -> DataFrame:
    """Events that the feed calls for and those landed, by topic, type and day, with the landed value."""
    called = first_step_events(feed).select(
        topic_for(F.col("event_type")).alias("topic"), "event_type", F.to_date("timestamp").alias("day"), F.lit(1).alias("published"),
    )
    if landed is not None:
        value = F.when(F.col("event_type") == "order_placed", F.col("price")).when(F.col("event_type") == "payment_done", F.col("amount"))
        called = called.unionByName(
            landed.select("topic", "event_type", F.to_date("timestamp").alias("day"), F.lit(1).alias("landed"), value.alias("value")),
            allowMissingColumns=True,
        )
    else:
        called = called.withColumns({"landed": F.lit(None).cast("int"), "value": F.lit(None).cast("double")})
    return called.groupBy(*ACCOUNT_KEYS).agg(
        F.count("published").alias("published"), F.count("landed").alias("landed"),
        (F.count("published") - F.count("landed")).alias("missing"), F.coalesce(F.sum("value"), F.lit(0.0)).alias("value"),
    )


def run_order_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish the order feed, land its events, and report what was published and landed by topic, type and day."""
    use_utc(spark)
    flow = EventFlow(spark, job_dir(spark, "run_order_events"), kafka_from_environment() if spark.conf.get(KAFKA_TOPICS, None) else None)
    flow.run(stream_table(spark, base_dir, "placed_orders", ORDER_FEED_SCHEMA))
    landed = flow.events() if path_exists(spark, f"{flow.root}/log") else None
    return account(read_table(spark, base_dir, "placed_orders"), landed)


# DuckDB SQL of the report once everything has been read.
RUN_ORDER_EVENTS_SQL = """
WITH steps AS (
  SELECT order_id, updated_at, price, rating, unnest([
    {'t': 'order_placed', 'topic': 'orders', 'at': placed_at}, {'t': 'payment_done', 'topic': 'payments', 'at': paid_at},
    {'t': 'driver_assigned', 'topic': 'deliveries', 'at': assigned_at}, {'t': 'order_delivered', 'topic': 'deliveries', 'at': delivered_at},
    {'t': 'rating_given', 'topic': 'ratings', 'at': rated_at}]) AS s
  FROM placed_orders WHERE order_id IS NOT NULL),
events AS (
  SELECT s.topic AS topic, s.t AS event_type, CAST(timezone('UTC', s.at) AS DATE) AS day,
    CASE WHEN s.t IN ('order_placed', 'payment_done') THEN CAST(round_even(CAST(price AS DECIMAL(38, 9)), 2) AS DOUBLE) END AS value
  FROM steps WHERE s.at IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY order_id, s.t ORDER BY updated_at, price DESC NULLS LAST, rating DESC NULLS LAST) = 1)
SELECT topic, event_type, day, count(*) AS published, count(*) AS landed, 0 AS missing, coalesce(sum(value), 0) AS value
FROM events GROUP BY ALL
"""
