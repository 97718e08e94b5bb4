"""The tables jobs read, by name, from a folder of Parquet tables.

The records of topics can come from Kafka instead, for every job that reads them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dabba.schema import EVENT_TOPICS
from dabba.sources.topics import kafka_from_environment, subscribe_kafka

#: Names the Kafka topics, separated by commas, that stand in for ``topic_records``.
KAFKA_TOPICS = "spark.dabba.kafka.topics"
ALL_TOPICS = ",".join(EVENT_TOPICS)


def kafka_records(spark: SparkSession, name: str, stream: bool) -> DataFrame | None:
    """The records of the session's Kafka topics, if ``name`` asks for records and it has any."""
    topics = spark.conf.get(KAFKA_TOPICS, None)
    if name != "topic_records" or not topics:
        return None
    return subscribe_kafka(spark, topics.split(","), kafka_from_environment(), stream=stream)


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Table ``name`` (``placed_orders``, ``topic_records``, ``event_log``,
    ``consumer_commits``, ``driver_shifts``) stored as ``<base_dir>/<name>.parquet``.

    Reading is lazy: only the columns and rows a job uses are scanned, with
    filters pushed into the Parquet reader.
    """
    if (records := kafka_records(spark, name, stream=False)) is not None:
        return records
    return spark.read.parquet(table_path(base_dir, name))


def path_exists(spark: SparkSession, path: str) -> bool:
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark._jsc.hadoopConfiguration()).exists(jpath)


def make_folder(spark: SparkSession, path: str) -> None:
    """Make a folder, if it is not there."""
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    jpath.getFileSystem(spark._jsc.hadoopConfiguration()).mkdirs(jpath)


def is_file(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a single file (rather than a folder of files)."""
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs.isFile(jpath)


def stream_parquet(spark: SparkSession, path: str, schema, max_files_per_trigger: int = 1000) -> DataFrame:
    """Parquet files read as a stream, from the earliest file.

    ``path`` is a folder whose new files later triggers pick up, or a single
    file. Progress is kept in the checkpoint of the query that consumes it; a
    backlog comes in micro-batches of ``max_files_per_trigger`` files.
    """
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", str(max_files_per_trigger))
    if is_file(spark, path):
        parent, _, leaf = path.rstrip("/").rpartition("/")
        return reader.option("pathGlobFilter", leaf).parquet(parent)
    return reader.parquet(path)


def stream_table(spark: SparkSession, base_dir: str, name: str, schema, max_files_per_trigger: int = 1000) -> DataFrame:
    """Table ``name`` of ``base_dir`` read as a stream from the earliest file or record."""
    if (records := kafka_records(spark, name, stream=True)) is not None:
        return records
    return stream_parquet(spark, table_path(base_dir, name), schema, max_files_per_trigger)
