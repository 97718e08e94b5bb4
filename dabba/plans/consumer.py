"""Consumer jobs: topic records -> typed events, with bad records set aside."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dabba.operators.dedupe import first_per_key
from dabba.operators.records import decode_records as decode, decode_variant, first_error, split_errors
from dabba.schema import EVENT_TOPICS, RECORD_SCHEMA, WIDE_COLUMNS
from dabba.session import job_dir, run_dir, use_utc
from dabba.sources.tables import read_table, stream_table
from dabba.sources.topics import RECEIVED_FIELDS, replay_time_range
from dabba.sources.topics import received_records as received
from dabba.sources.topics import subscribe_topics as subscribe
from dabba.streaming.runner import drain, write_batch


def _records(spark: SparkSession, base_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, base_dir, "topic_records")


def decode_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every record position decoded into a typed wide event, or flagged with
    why it cannot be decoded."""
    return decode(_records(spark, base_dir))


def decode_records_variant(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every record position decoded into schemaless JSON, keeping all fields."""
    return decode_variant(_records(spark, base_dir))


def split_errors_job(spark: SparkSession, base_dir: str, strict: bool = False) -> DataFrame:
    """Decode the four event topics; write the good events onward and the bad
    records (raw bytes and error kind) to a quarantine table; return the
    quarantine. With ``strict`` the job fails on the first bad record and
    writes nothing."""
    recs = _records(spark, base_dir).where(F.col("topic").isin(list(EVENT_TOPICS)))
    # Both outputs come from one decode: keep it on disk while writing them.
    decoded = decode(recs, keep=("topic", "partition", "offset", "key", "value")).persist(StorageLevel.DISK_ONLY)
    good, errors = split_errors(decoded, EVENT_TOPICS, decoded=True)
    root = run_dir(spark, "split_errors")
    try:
        if strict:
            first_error(errors)
        errors.write.parquet(f"{root}/quarantine")
        good.write.partitionBy("topic").parquet(f"{root}/events")
    finally:
        decoded.unpersist()
    return spark.read.parquet(f"{root}/quarantine").select("topic", "partition", "offset", "key", "value", "error")


def received_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Decoded events of the ``orders`` topic with the partition each came from."""
    return received(_records(spark, base_dir), "orders")


def subscribe_topics(spark: SparkSession, base_dir: str, topics=("orders", "payments")) -> DataFrame:
    """Every record of the chosen topics with its position, as a batch replay."""
    return subscribe(_records(spark, base_dir), topics)


def replay_topic_time_range(
    spark: SparkSession,
    base_dir: str,
    topics=("orders", "payments"),
    start: str = "2026-10-01T00:00:00Z",
    end: str = "2026-10-08T00:00:00Z",
) -> DataFrame:
    """Raw records of the chosen topics appended within ``[start, end)``."""
    recs = replay_time_range(_records(spark, base_dir), topics, start, end)
    return recs.select("topic", "partition", "offset", "timestamp", "key", "value")


# --------------------------------------------------------------------------- consuming a topic


def consume_topic(stream: DataFrame, topic: str, events_root: str, quarantine_root: str, checkpoint: str) -> None:
    """Subscribe to ``topic`` from the earliest record and land each decoded
    event with its partition and offset; bad records go to the quarantine
    with their raw value and error. Progress is checkpointed after each
    micro-batch is written, so a restart reads only records not yet handled."""
    recs = stream.where(F.col("topic") == topic)
    decoded = decode(recs, keep=("topic", "partition", "offset", "value"))

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        batch.persist(StorageLevel.DISK_ONLY)
        try:
            write_batch(batch.where(F.col("error").isNull()).select("partition", "offset", *WIDE_COLUMNS), events_root, batch_id)
            write_batch(
                batch.where(F.col("error").isNotNull()).select("topic", "partition", "offset", "value", "error"),
                quarantine_root,
                batch_id,
            )
        finally:
            batch.unpersist()

    drain(decoded, checkpoint, on_batch)


def print_received(stream: DataFrame, checkpoint: str, topic: str = "orders", available_now: bool = True):
    """Print each decoded event of ``topic`` with the partition it came from
    to the console, as records arrive; returns the running query."""
    events = received(stream, topic).select("partition", *RECEIVED_FIELDS)
    writer = (
        events.writeStream.format("console")
        .option("truncate", "false")
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 second")
    return writer.start()


def consume_orders_topic(spark: SparkSession, base_dir: str) -> DataFrame:
    """Consume the ``orders`` topic as a stream from the earliest record and
    return the received events (partition, offset and the wide fields)."""
    use_utc(spark)
    root = job_dir(spark, "consume_orders_topic")
    stream = stream_table(spark, base_dir, "topic_records", RECORD_SCHEMA)
    consume_topic(stream, "orders", f"{root}/events", f"{root}/quarantine", f"{root}/checkpoint")
    return spark.read.schema(_received_schema()).parquet(f"{root}/events").select("partition", "offset", *WIDE_COLUMNS)


def _received_schema():
    from pyspark.sql import types as T

    from dabba.schema import WIDE_FIELDS

    return T.StructType(
        [T.StructField("partition", T.IntegerType()), T.StructField("offset", T.LongType())]
        + [T.StructField(n, t) for n, t in WIDE_FIELDS]
    )


# --------------------------------------------------------------------------- landing the event table

LANDED_COLUMNS = WIDE_COLUMNS + ("topic", "partition", "offset")
# The event table also stores each row's append time, so later merges can
# tell which copy of an event was appended first.
STORED_COLUMNS = LANDED_COLUMNS + ("append_time",)
LANDING_ORDER = ("append_time", "topic", "partition", "offset")


def decode_event_topics(records: DataFrame, topics=EVENT_TOPICS) -> DataFrame:
    """Decoded records of the event topics with their raw bytes and append
    time; a good record without an event id gets the error ``no_event_id``."""
    recs = records.where(F.col("topic").isin(list(topics))).withColumnRenamed("timestamp", "append_time")
    decoded = decode(recs, keep=("topic", "partition", "offset", "key", "value", "append_time"))
    return decoded.withColumn(
        "error",
        F.when(F.col("error").isNull() & F.col("event_id").isNull(), F.lit("no_event_id")).otherwise(F.col("error")),
    )


def split_landing(decoded: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(landed, quarantine) from ``decode_event_topics`` output."""
    good = decoded.where(F.col("error").isNull())
    landed = first_per_key(good, ["event_id"], list(LANDING_ORDER), columns=list(STORED_COLUMNS))
    bad = decoded.where(F.col("error").isNotNull()).select("topic", "partition", "offset", "key", "value", "error")
    return landed, bad


def land_events(records: DataFrame, topics=EVENT_TOPICS) -> tuple[DataFrame, DataFrame]:
    """Decode the event topics into (landed, quarantine).

    ``landed`` has one row per event id, from the copy appended first (append
    timestamp, then topic, partition, offset); types outside the five are
    landed as they are. ``quarantine`` holds undecodable records and records
    without an event id, with their raw bytes and error kind. Redelivered
    copies and reruns over the same records leave the landed rows unchanged.
    """
    return split_landing(decode_event_topics(records, topics))


def merge_events(existing: DataFrame | None, landed: DataFrame) -> DataFrame:
    """Merge newly landed events into an event table by event id: a row that
    is already there stays unless the new copy was appended earlier."""
    if existing is None:
        return landed
    both = existing.select(*STORED_COLUMNS).unionByName(landed.select(*STORED_COLUMNS))
    return first_per_key(both, ["event_id"], list(LANDING_ORDER), columns=list(STORED_COLUMNS))


# --------------------------------------------------------------------------- DuckDB SQL of the record selections

SUBSCRIBE_TOPICS_SQL = """
SELECT key, value, topic, "partition", "offset", "timestamp" FROM topic_records WHERE topic IN ('orders', 'payments')
"""

REPLAY_TOPIC_TIME_RANGE_SQL = """
SELECT topic, "partition", "offset", "timestamp", key, value FROM topic_records
WHERE topic IN ('orders', 'payments')
  AND "timestamp" >= TIMESTAMPTZ '2026-10-01 00:00:00+00' AND "timestamp" < TIMESTAMPTZ '2026-10-08 00:00:00+00'
"""
