"""Consumer lag kept up to date while records and commits flow in.

Two streams feed two small states. One holds which offsets of each topic partition
exist, as a bitmap per ``RANGE`` offsets; the other the latest commit of each
group. The lag table is worked out from both, so it doesn't matter which arrives
first, and a record or commit read twice changes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dabba.schema import COMMIT_SCHEMA, RECORD_SCHEMA
from dabba.session import job_dir, use_utc
from dabba.sources.tables import stream_table
from dabba.streaming.state import current_state, run_keyed_state

#: Offsets in a bitmap, as many as Spark's bitmap functions hold.
RANGE = 32_768
POSITION_KEYS = ["topic", "partition", "range"]
COMMIT_KEYS = ["group_id", "topic", "partition"]


def follow(records: DataFrame, commits: DataFrame, root: str) -> None:
    """Take in what both streams have; with the same ``root``, from where the last run stopped."""
    positions = records.select("topic", "partition", "offset", F.floor(F.col("offset") / RANGE).alias("range"))
    present = F.bitmap_construct_agg(F.pmod("offset", F.lit(RANGE)))
    run_keyed_state(
        positions, POSITION_KEYS, [present.alias("present"), F.max("offset").alias("last")],
        f"{root}/positions", f"{root}/positions_checkpoint",
    )
    latest = F.max(F.struct("committed_at", "committed_offset"))
    run_keyed_state(commits, COMMIT_KEYS, [latest.alias("latest")], f"{root}/commits", f"{root}/commits_checkpoint")


def bits_from(bitmap: Column, position: Column) -> Column:
    """How many bits of ``bitmap`` are set at ``position`` or above; a byte's lowest bit comes first."""
    byte = F.floor(position / 8).cast("int")
    first = F.conv(F.hex(F.substring(bitmap, byte + 1, F.lit(1))), 16, 10).cast("int")
    later = F.substring(bitmap, byte + 2, F.lit(RANGE))
    return F.bit_count(F.call_function("shiftright", first, F.pmod(position, F.lit(8)).cast("int"))) + F.bitmap_count(later)


def lag_table(spark: SparkSession, root: str) -> DataFrame:
    """Committed offset, end offset and lag of each group and partition, from the states below ``root``."""
    positions = current_state(spark, f"{root}/positions", POSITION_KEYS)
    commits = current_state(spark, f"{root}/commits", COMMIT_KEYS).select(*COMMIT_KEYS, "latest.committed_offset")
    groups = commits.select("group_id", "topic").distinct()
    ranges = groups.join(positions, "topic").join(commits, COMMIT_KEYS, "left")
    start = F.greatest(F.coalesce(F.col("committed_offset") - F.col("range") * RANGE, F.lit(0)), F.lit(0))
    left = F.when(start < RANGE, bits_from(F.col("present"), start)).otherwise(0)
    return ranges.groupBy(*COMMIT_KEYS, "committed_offset").agg(
        (F.max("last") + 1).alias("end_offset"), F.sum(left).cast("long").alias("lag")
    )


def stream_consumer_lag(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lag of each consumer group and partition after all records and commits so far."""
    use_utc(spark)
    root = job_dir(spark, "stream_consumer_lag")
    follow(stream_table(spark, base_dir, "topic_records", RECORD_SCHEMA),
           stream_table(spark, base_dir, "consumer_commits", COMMIT_SCHEMA), root)
    return lag_table(spark, root)
