"""Topics: subscribing, publishing and reporting on records.

A topic is either a Kafka topic or a folder of Parquet record files
partitioned by ``topic`` (``<root>/topic=<name>/``), with the columns a topic
reader gets: ``key, value, topic, partition, offset, timestamp,
timestampType``. The Parquet form invents no broker positions: ``partition``
and ``offset`` are whatever the records carry.
"""

from __future__ import annotations

import os
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from dabba.operators.records import decode_records

RECORD_COLUMNS = ("key", "value", "topic", "partition", "offset", "timestamp")


# --------------------------------------------------------------------------- Kafka


def kafka_options(
    bootstrap_servers: str,
    api_key: str | None = None,
    api_secret: str | None = None,
    security_protocol: str = "SASL_SSL",
    sasl_mechanism: str = "PLAIN",
) -> dict[str, str]:
    """Connection options for Spark's Kafka source and sink.

    With credentials, SASL PLAIN over TLS is used, as a managed Kafka service
    expects. The credentials are escaped for the JAAS line; never log the
    returned options.
    """
    opts = {"kafka.bootstrap.servers": bootstrap_servers}
    if api_key is not None:
        def esc(s: str) -> str:
            return s.replace("\\", "\\\\").replace('"', '\\"')

        opts.update(
            {
                "kafka.security.protocol": security_protocol,
                "kafka.sasl.mechanism": sasl_mechanism,
                "kafka.sasl.jaas.config": (
                    "org.apache.kafka.common.security.plain.PlainLoginModule required "
                    f'username="{esc(api_key)}" password="{esc(api_secret or "")}";'
                ),
            }
        )
    return opts


def kafka_from_environment(env: Mapping[str, str] = os.environ) -> dict[str, str]:
    """Connection options from ``KAFKA_BOOTSTRAP_SERVERS``, ``KAFKA_API_KEY`` and ``KAFKA_API_SECRET``."""
    servers = env.get("KAFKA_BOOTSTRAP_SERVERS")
    if not servers:
        raise ValueError("KAFKA_BOOTSTRAP_SERVERS is not set")
    return kafka_options(servers, env.get("KAFKA_API_KEY"), env.get("KAFKA_API_SECRET"))


def subscribe_kafka(spark: SparkSession, topics: Sequence[str], options: dict[str, str], stream: bool = True) -> DataFrame:
    """Records of ``topics`` from Kafka, from the earliest offset.

    Consumer progress lives in the streaming query's checkpoint, so no group
    offsets are committed to the broker.
    """
    reader = spark.readStream if stream else spark.read
    return (
        reader.format("kafka")
        .options(**options)
        .option("subscribe", ",".join(topics))
        .option("startingOffsets", "earliest")
        .load()
    )


# --------------------------------------------------------------------------- Parquet topics


def select_topics(records: DataFrame, topics: Sequence[str]) -> DataFrame:
    """Records of the named topics (exact names), all positions, as stored."""
    return records.where(F.col("topic").isin(list(topics)))


def subscribe_topics(records: DataFrame, topics: Sequence[str]) -> DataFrame:
    """Every record of ``topics`` with its position: key, value, topic,
    partition, offset, timestamp. Works on a batch replay or a stream; on a
    folder partitioned by topic the filter prunes whole partitions."""
    return select_topics(records, topics).select(*RECORD_COLUMNS)


def replay_time_range(records: DataFrame, topics: Sequence[str], start, end) -> DataFrame:
    """Records of ``topics`` appended in ``[start, end)``, raw, as a batch."""
    ts = F.col("timestamp")
    return select_topics(records, topics).where((ts >= F.lit(start).cast("timestamp")) & (ts < F.lit(end).cast("timestamp")))


def has_streaming_log(spark: SparkSession, path: str) -> bool:
    """Whether a streaming file sink owns ``path`` (it keeps ``_spark_metadata``)."""
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path.rstrip("/") + "/_spark_metadata")
    fs = jpath.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs.exists(jpath)


def write_records(records: DataFrame, path: str, mode: str = "errorifexists") -> dict:
    """Write records to a Parquet topic folder partitioned by ``topic`` and
    return the delivery counts observed while writing (``records``,
    ``null_values``), with no extra pass over the data.

    A folder written by a streaming sink is refused: its readers trust the
    sink's log and would silently miss a batch append. One writer per folder.
    A job that fails (an unrouted event, say) commits no files.
    """
    spark = records.sparkSession
    if has_streaming_log(spark, path):
        raise ValueError(f"{path} is owned by a streaming sink; a batch write would be invisible to its readers")
    seen = Observation("delivered")
    observed = records.observe(
        seen, F.count(F.lit(1)).alias("records"), F.count_if(F.col("value").isNull()).alias("null_values")
    )
    observed.write.mode(mode).partitionBy("topic").parquet(path)
    return seen.get


def publish_kafka(records: DataFrame, options: dict[str, str]) -> None:
    """Write ``topic, key, value`` records to Kafka; each row goes to its topic."""
    records.select("topic", "key", "value").write.format("kafka").options(**options).save()


def read_records(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Records of ``schema`` written by ``write_records`` or a streaming topic
    sink. Given the schema, an empty folder reads as no records, and a topic
    with a numeric name stays text."""
    return spark.read.schema(schema).parquet(path)


# --------------------------------------------------------------------------- reports


def delivery_report(records: DataFrame) -> DataFrame:
    """Per topic and partition: records delivered, the offset and append-time
    range they occupy, and how many carry a null value."""
    return records.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("records"),
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
        F.min("timestamp").alias("first_time"),
        F.max("timestamp").alias("last_time"),
        F.count_if(F.col("value").isNull()).alias("null_values"),
    )


RECEIVED_FIELDS = (
    "event_id",
    "event_type",
    "timestamp",
    "user_id",
    "order_id",
    "restaurant_id",
    "city",
    "items",
    "price",
    "amount",
)


def received_records(records: DataFrame, topic: str = "orders") -> DataFrame:
    """Each decodable record of ``topic`` as an event with the partition it
    came from (and its offset, which identifies it)."""
    decoded = decode_records(select_topics(records, [topic]), keep=("partition", "offset"))
    return decoded.where(F.col("error").isNull()).select("partition", "offset", *RECEIVED_FIELDS)
