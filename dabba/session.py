"""Session settings the jobs rely on."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC: event times, days and hours are UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def build_session(
    app_name: str = "dabba",
    master: str | None = None,
    shuffle_partitions: int = 4096,
    partition_bytes: str = "256m",
) -> SparkSession:
    """A session with the settings the jobs are tuned for.

    Adaptive execution re-plans joins and shuffles from runtime sizes: it
    starts from ``shuffle_partitions`` (sized for the largest shuffle) and
    coalesces them towards ``partition_bytes`` each, splits skewed partitions
    (one customer or restaurant may hold a large share of events), and turns
    a join into a broadcast only when the measured side is below the
    broadcast threshold. Parquet splits of ``partition_bytes`` keep scan tasks
    large enough to amortise their start-up and small enough to fit memory.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.advisoryPartitionSizeInBytes", partition_bytes)
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.files.maxPartitionBytes", partition_bytes)
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
        .config("spark.sql.streaming.stateStore.providerClass",
                "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
        .config("spark.ui.enabled", "false")
    )
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (or the context's
    checkpoint directory). Streaming checkpoints and written tables of the jobs
    go below it, so they survive the loss of any executor or of the driver host.

    A session in local mode (one machine) without the setting gets a fresh
    folder of its own, recorded in the setting so later jobs share it. A
    cluster session without the setting is an error: no machine-local folder
    is visible to every executor.
    """
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        return conf.rstrip("/")
    jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
    if jdir.isDefined():
        return jdir.get().rstrip("/")
    if spark.sparkContext.master.startswith("local"):
        local = tempfile.mkdtemp(prefix="dabba-")
        spark.conf.set("spark.checkpoint.dir", local)
        return local
    raise RuntimeError(
        "spark.checkpoint.dir is not set: the jobs need a shared folder for "
        "checkpoints and written tables"
    )


#: Names the folder in which jobs keep tables and checkpoints from run to run.
STATE_DIR = "spark.dabba.state.dir"


def job_dir(spark: SparkSession, name: str) -> str:
    """Where a job keeps its table and its checkpoint: the same folder on every
    run if ``spark.dabba.state.dir`` is set, so a run handles only new input and
    merges it into what is there; otherwise a fresh folder."""
    kept = spark.conf.get(STATE_DIR, None)
    return f"{kept.rstrip('/')}/{name}" if kept else run_dir(spark, name)


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder below the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/dabba/{name}/{uuid.uuid4().hex}"
