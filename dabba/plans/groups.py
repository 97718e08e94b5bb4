"""Consumer groups that keep their place, and records sent on from a wrong topic.

Both jobs keep what they did below their state folder, so the next run carries on
from there. A run adds a folder of its own and never changes an earlier one.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dabba.operators.joins import join_small_side
from dabba.operators.records import decode_records, good_events
from dabba.plans.topics_health import group_partitions
from dabba.schema import COMMIT_SCHEMA, DEFAULT_ROUTES, WIDE_COLUMNS
from dabba.session import job_dir, use_utc
from dabba.sources.tables import path_exists, read_table
from dabba.sources.topics import write_records

PLACE = ["group_id", "topic", "partition"]


def read_groups(records: DataFrame, commits: DataFrame, root: str) -> DataFrame:
    """Let every consumer group read on from its committed position.

    ``records`` come from Parquet or, as a batch, from Kafka. Good events are
    delivered to ``root/handled`` with group, partition and offset; bad records are
    quarantined there with their raw bytes and error. Only then are the new
    positions committed to ``root/commits``, so a run stopped before that repeats
    records but skips none. Returns a row per group and partition.
    """
    spark, run = records.sparkSession, uuid.uuid4().hex
    commits = commits.select(*COMMIT_SCHEMA.names)
    if path_exists(spark, f"{root}/commits"):
        commits = commits.unionByName(spark.read.schema(COMMIT_SCHEMA).parquet(f"{root}/commits"))
    parts = group_partitions(records, commits).withColumn("start_offset", F.coalesce("committed_offset", "first_offset"))
    decoded = decode_records(records, keep=("topic", "partition", "offset", "value"))
    pending = join_small_side(decoded, parts.select(*PLACE, "start_offset"), ["topic", "partition"]).where("offset >= start_offset")
    bad = F.col("error").isNotNull()
    handled = pending.select(
        *PLACE, "offset", *WIDE_COLUMNS, "error", F.when(bad, F.col("value")).alias("value"),
        F.when(bad, "quarantined").otherwise("delivered").alias("outcome"),
    )
    path = f"{root}/handled/run={run}"
    handled.write.partitionBy("outcome").parquet(path)
    counts = spark.read.schema(handled.schema).parquet(path).groupBy(*PLACE).agg(
        F.count_if(F.col("outcome") == "delivered").alias("delivered"),
        F.count_if(F.col("outcome") == "quarantined").alias("quarantined"), F.max("offset").alias("last"),
    )
    report = parts.join(counts, PLACE, "left").select(
        *PLACE, "start_offset", F.coalesce(F.col("last") + 1, "start_offset").alias("new_offset"),
        *(F.coalesce(c, F.lit(0)).alias(c) for c in ("delivered", "quarantined")),
    )
    report.write.parquet(f"{root}/reports/run={run}")
    report = spark.read.schema(report.schema).parquet(f"{root}/reports/run={run}")
    # A new commit is the latest, whatever the clock of whoever wrote the earlier ones.
    latest = commits.agg(F.max("committed_at") + F.expr("INTERVAL 1 MICROSECOND")).first()[0]
    now = F.greatest(F.current_timestamp(), F.lit(latest).cast("timestamp"))
    report.select(*PLACE, F.col("new_offset").alias("committed_offset"), now.alias("committed_at")).write.mode("append").parquet(f"{root}/commits")
    return report


def run_consumer_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run each consumer group over the topic records from its committed position."""
    use_utc(spark)
    records, commits = (read_table(spark, base_dir, t) for t in ("topic_records", "consumer_commits"))
    return read_groups(records, commits, job_dir(spark, "run_consumer_groups"))


SENT = "event_id string, target_topic string, source_topic string, source_partition int, source_offset long, key binary, value binary"


def misplaced_records(records: DataFrame, sent: DataFrame | None = None) -> DataFrame:
    """Records whose event belongs on another topic, once per event and topic.

    An event that its topic has already, from a good record or from ``sent``, is
    left out. Of several misplaced copies the earliest appended counts.
    """
    routes = F.create_map(*(F.lit(x) for route in DEFAULT_ROUTES.items() for x in route))
    placed = records.withColumnRenamed("timestamp", "append_time")
    good = good_events(decode_records(placed, keep=("topic", "partition", "offset", "append_time", "value")))
    # Each record stands for its own topic and, if that is another, for the topic of its type.
    topics = F.array_distinct(F.array("topic", F.coalesce(F.try_element_at(routes, F.col("event_type")), "topic")))
    rows = good.where("event_id IS NOT NULL").select(
        "event_id", F.explode(topics).alias("target_topic"), "topic", "partition", "offset", "append_time", "value"
    )
    if sent is not None:
        rows = rows.unionByName(sent.select("event_id", "target_topic", F.col("target_topic").alias("topic")), allowMissingColumns=True)
    there = F.col("topic") == F.col("target_topic")
    found = rows.groupBy("event_id", "target_topic").agg(
        F.max(there).alias("there"),
        F.min_by(F.struct("topic", "partition", "offset", "value"), F.when(~there, F.struct("append_time", "topic", "partition", "offset"))).alias("r"),
    )
    return found.where(~F.col("there")).select(
        "event_id", "target_topic", F.col("r.topic").alias("source_topic"), F.col("r.partition").alias("source_partition"),
        F.col("r.offset").alias("source_offset"), F.col("event_id").cast("binary").alias("key"), F.col("r.value").alias("value"),
    )


def reroute_misplaced_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write events found on a wrong or retry topic to the topic of their type; returns those sent by this run."""
    use_utc(spark)
    root = f"{job_dir(spark, 'reroute_misplaced_records')}/topics"
    sent = spark.read.schema(f"{SENT}, topic string").parquet(root) if path_exists(spark, root) else None
    path = f"{root}/run={uuid.uuid4().hex}"
    found = misplaced_records(read_table(spark, base_dir, "topic_records"), sent)
    write_records(found.withColumn("topic", F.col("target_topic")), path)
    return spark.read.schema(SENT).parquet(path).select(*found.columns)
