"""Streaming publisher: order feed -> lifecycle events -> topic records.

Each lifecycle step of an order is published once, the first time a feed row
of that order carries the step's time. Within that micro-batch the earliest
version wins (ties: larger price, then larger rating), as in the batch
publisher, so a stream read in ``updated_at`` order publishes exactly the
records the batch job writes.

The state is a native streaming aggregation keyed by (order id, step), in
update mode: it keeps the best candidate event (``min_by``) and the first and
last micro-batch times that touched the key (``current_timestamp()`` is the
micro-batch time in a streaming query, recorded in the offset log and
restored on replay). A key is published in the micro-batch where both times
are equal, that is the batch that first saw it; a later version touches the
key again but is never republished. No Python runs per order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from dabba.operators import events as ev
from dabba.plans.producer import lifecycle_records, quarantined_feed_rows
from dabba.schema import ORDER_FEED_SCHEMA, WIDE_COLUMNS
from dabba.session import job_dir, use_utc
from dabba.sources.tables import stream_table
from dabba.sources.topics import publish_kafka
from dabba.streaming.runner import finish, runs_on, start, write_batch

EVENT_COLUMNS = ("order_id", "step", "updated_at") + tuple(c for c in WIDE_COLUMNS if c != "order_id")


def candidate_state(feed: DataFrame) -> DataFrame:
    """Per (order id, step): the best candidate event so far and the first and
    last micro-batch times that touched the key."""
    candidates = ev.order_lifecycle(feed, carry=("price", "rating"))
    big = F.lit(float("inf"))
    ordering = F.struct(
        F.col("updated_at"),
        F.coalesce(-F.col("source_price"), big),
        F.coalesce(-F.col("source_rating").cast("double"), big),
    )
    payload = F.struct(*[F.col(c) for c in EVENT_COLUMNS if c not in ("order_id", "step")])
    seen = candidates.withColumn("_seen", F.current_timestamp())
    return seen.groupBy("order_id", "step").agg(
        F.min_by(payload, ordering).alias("e"),
        F.min("_seen").alias("_first_seen"),
        F.max("_seen").alias("_last_seen"),
    )


def new_publications(state_rows: DataFrame) -> DataFrame:
    """The events of keys first seen in this micro-batch."""
    fresh = state_rows.where(F.col("_first_seen") == F.col("_last_seen"))
    return fresh.select("order_id", "step", *[F.col(f"e.{c}").alias(c) for c in EVENT_COLUMNS[2:]])


def with_positions(records: DataFrame, batch_id: int) -> DataFrame:
    """Records of one micro-batch as a topic reader gets them. Offsets grow within
    each topic's partitions, from batch to batch, with gaps."""
    row = F.monotonically_increasing_id()  # the task above 33 bits, the row in it below
    return records.select(
        "*", F.shiftright(row, 33).cast("int").alias("partition"), (row.bitwiseAND((1 << 33) - 1) + (batch_id << 33)).alias("offset"),
        F.current_timestamp().alias("timestamp"), F.lit(0).alias("timestampType"),
    )


def publish_stream(
    feed: DataFrame,
    topics_root: str,
    quarantine_root: str,
    checkpoint: str,
    available_now: bool = True,
    kafka: dict[str, str] | None = None,
) -> list[StreamingQuery]:
    """Publish a streaming order feed as routed, keyed JSON records into a
    topic folder (one folder per micro-batch, partitioned by topic; a retried
    batch replaces its own folder), or to Kafka when ``kafka`` connection
    options are given (see ``kafka_options``; a retried batch may publish
    again, and the stable event ids let consumers drop the repeats). Feed
    rows without an order id go to the quarantine."""
    def on_batch(batch: DataFrame, batch_id: int) -> None:
        records = lifecycle_records(new_publications(batch))
        if kafka is not None:
            publish_kafka(records, kafka)
        else:
            write_batch(with_positions(records, batch_id), topics_root, batch_id, partition_by=("topic",))

    q1 = start(
        candidate_state(feed), f"{checkpoint}/topics", on_batch, available_now=available_now, output_mode="update"
    )
    q2 = start(
        quarantined_feed_rows(feed),
        f"{checkpoint}/quarantine",
        lambda b, i: write_batch(b, quarantine_root, i),
        available_now=available_now,
    )
    return [q1, q2]


def stream_publish_lifecycles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish the order feed read as a stream; return the records written."""
    use_utc(spark)
    root = job_dir(spark, "stream_publish_lifecycles")
    feed = stream_table(spark, base_dir, "placed_orders", ORDER_FEED_SCHEMA)
    finish(publish_stream(feed, f"{root}/topics", f"{root}/quarantine", f"{root}/checkpoint", available_now=not runs_on(spark)))
    return spark.read.parquet(f"{root}/topics").select(
        "order_id", "step", "event_id", "event_type", "topic", "key", "value"
    )
