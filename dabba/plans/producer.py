"""Producer jobs: order feed -> lifecycle events -> routed, keyed JSON records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dabba.operators import events as ev
from dabba.operators.dedupe import first_per_key
from dabba.operators.records import encode_records, route_by_type, wide_json
from dabba.schema import EVENT_TYPES, WIDE_COLUMNS
from dabba.session import run_dir, use_utc
from dabba.sources.tables import read_table
from dabba.sources.topics import read_records, write_records

DEAD_LETTER = "dead_letter"


def _feed(spark: SparkSession, base_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, base_dir, "placed_orders")


def stamp_envelope(spark: SparkSession, base_dir: str) -> DataFrame:
    """Envelope of each order row as an ``order_placed`` event timed by ``placed_at``."""
    return ev.stamp_envelope(_feed(spark, base_dir), "order_placed", "placed_at")


def order_placed_events(spark: SparkSession, base_dir: str) -> DataFrame:
    return ev.order_placed_events(_feed(spark, base_dir))


def payment_done_events(spark: SparkSession, base_dir: str) -> DataFrame:
    return ev.payment_done_events(_feed(spark, base_dir))


def driver_assigned_events(spark: SparkSession, base_dir: str) -> DataFrame:
    return ev.driver_assigned_events(_feed(spark, base_dir))


def order_delivered_events(spark: SparkSession, base_dir: str) -> DataFrame:
    return ev.order_delivered_events(_feed(spark, base_dir))


def rating_given_events(spark: SparkSession, base_dir: str) -> DataFrame:
    return ev.rating_given_events(_feed(spark, base_dir))


def order_lifecycle(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every lifecycle event of every order row, in the wide schema."""
    return ev.order_lifecycle(_feed(spark, base_dir))


def _event_log(spark: SparkSession, base_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, base_dir, "event_log")


def source_position():
    """Where each landed row was read: its topic, partition and offset."""
    return (
        F.col("topic").alias("source_topic"),
        F.col("partition").alias("source_partition"),
        F.col("offset").alias("source_offset"),
    )


def route_landed_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Topic of each landed event; unknown types go to the dead-letter topic."""
    events = _event_log(spark, base_dir).select(*source_position(), "event_id", "event_type")
    return route_by_type(events, fallback=DEAD_LETTER)


def encode_landed_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each landed event as a wire record (key and JSON value), with its source position."""
    events = _event_log(spark, base_dir).select(*source_position(), *WIDE_COLUMNS)
    return encode_records(events, keep=("source_topic", "source_partition", "source_offset"))


def publish_events(events: DataFrame, path: str, fallback: str | None = None) -> DataFrame:
    """Route, encode and write typed events to a topic folder; return the records read back.

    Without ``fallback`` an event type with no route fails the job and no
    record is committed.
    """
    routed = route_by_type(events, fallback=fallback)
    records = encode_records(routed, keep=("topic",))
    write_records(records, path)
    return read_records(events.sparkSession, path, records.schema)


def publish_routed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish every landed event to the topic of its type (unknown types to
    the dead-letter topic) and return what a reader gets back from all topics."""
    out = run_dir(spark, "publish_routed")
    published = publish_events(_event_log(spark, base_dir).select(*WIDE_COLUMNS), out, fallback=DEAD_LETTER)
    return published.select("topic", "key", "value")


def publish_fixed_topic(spark: SparkSession, base_dir: str, topic: str = "orders_replay") -> DataFrame:
    """Write every landed event, whatever its type, to one named topic: key =
    event id, value = JSON of all wide fields. Returns the records read back
    with the position each came from."""
    out = run_dir(spark, "publish_fixed_topic")
    records = _event_log(spark, base_dir).select(
        F.lit(topic).alias("topic"),
        F.col("event_id").cast("binary").alias("key"),
        wide_json().cast("binary").alias("value"),
        *source_position(),
    )
    write_records(records, out)
    return read_records(spark, out, records.schema).select("topic", "key", "value", "source_topic", "source_partition", "source_offset")


# --------------------------------------------------------------------------- order feed to topics

def first_step_events(feed: DataFrame) -> DataFrame:
    """One wide event per (order id, step) that some feed row has reached.

    The event comes from the earliest version (``updated_at``) carrying the
    step's time; ties go to the larger price, then the larger rating. Rows
    without an order id are left out (see ``quarantined_feed_rows``).
    """
    lc = ev.order_lifecycle(feed, carry=("price", "rating"))
    big = F.lit(float("inf"))
    ordering = [
        F.col("updated_at"),
        F.coalesce(-F.col("source_price"), big),
        F.coalesce(-F.col("source_rating").cast("double"), big),
    ]
    cols = ["order_id", "step"] + [c for c in WIDE_COLUMNS if c != "order_id"]
    return first_per_key(lc, ["order_id", "step"], ordering, columns=cols)


def quarantined_feed_rows(feed: DataFrame) -> DataFrame:
    """Feed rows that cannot become events: no order id."""
    return feed.where(F.col("order_id").isNull()).withColumn("error", F.lit("no_order_id"))


def lifecycle_records(events: DataFrame, fallback: str | None = None) -> DataFrame:
    """Routed wire records of lifecycle events, keeping order id and step."""
    routed = route_by_type(events, fallback=fallback)
    return encode_records(routed, keep=("order_id", "step", "event_id", "event_type", "topic"))


def publish_order_lifecycles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Turn the order feed into lifecycle events, route each to its topic and
    write keyed JSON records; return the records read back.

    Rerunning over the same feed writes the same records: event ids and
    values depend only on the feed.
    """
    feed = _feed(spark, base_dir)
    root = run_dir(spark, "publish_order_lifecycles")
    quarantined_feed_rows(feed).write.parquet(f"{root}/quarantine")
    records = lifecycle_records(first_step_events(feed))
    write_records(records, f"{root}/topics")
    return read_records(spark, f"{root}/topics", records.schema).select(
        "order_id", "step", "event_id", "event_type", "topic", "key", "value"
    )


# --------------------------------------------------------------------------- DuckDB SQL of the same jobs


def _event_id_sql(event_type: str) -> str:
    h = f"md5(order_id || ':{event_type}')"
    return (
        f"substr({h}, 1, 8) || '-' || substr({h}, 9, 4) || '-' || substr({h}, 13, 4) || '-' || "
        f"substr({h}, 17, 4) || '-' || substr({h}, 21, 12)"
    )


_USER_SQL = "CASE WHEN user_id IS NULL OR user_id = '' THEN 'u_' || substr(md5(order_id), 1, 8) ELSE user_id END"
_PRICE_SQL = "CAST(round_even(CAST(price AS DECIMAL(38, 9)), 2) AS DOUBLE)"

# Payload of each type as DuckDB expressions over the feed, in wire order.
_PAYLOAD_SQL = {
    "order_placed": {"order_id": "order_id", "restaurant_id": "restaurant_id", "city": "city", "items": "items", "price": _PRICE_SQL},
    "payment_done": {"payment_id": "payment_id", "order_id": "order_id", "amount": _PRICE_SQL, "payment_method": "payment_method"},
    "driver_assigned": {"driver_id": "driver_id", "order_id": "order_id"},
    "order_delivered": {"order_id": "order_id", "driver_id": "driver_id", "delivery_time": "delivered_at"},
    "rating_given": {"order_id": "order_id", "rating": "rating"},
}
_TIME_SQL = dict(zip(EVENT_TYPES, ("placed_at", "paid_at", "assigned_at", "delivered_at", "rated_at")))


def _events_sql(event_type: str) -> str:
    payload = ", ".join(f"{expr} AS {name}" for name, expr in _PAYLOAD_SQL[event_type].items())
    return (
        f"SELECT {_event_id_sql(event_type)} AS event_id, '{event_type}' AS event_type, "
        f"{_TIME_SQL[event_type]} AS \"timestamp\", {_USER_SQL} AS user_id, {payload}, updated_at "
        f"FROM placed_orders WHERE order_id IS NOT NULL AND {_TIME_SQL[event_type]} IS NOT NULL"
    )


STAMP_ENVELOPE_SQL = (
    f"SELECT order_id, updated_at, {_event_id_sql('order_placed')} AS event_id, 'order_placed' AS event_type, "
    f"placed_at AS \"timestamp\", {_USER_SQL} AS user_id FROM placed_orders WHERE order_id IS NOT NULL"
)
ORDER_PLACED_EVENTS_SQL = _events_sql("order_placed")
PAYMENT_DONE_EVENTS_SQL = _events_sql("payment_done")
DRIVER_ASSIGNED_EVENTS_SQL = _events_sql("driver_assigned")
ORDER_DELIVERED_EVENTS_SQL = _events_sql("order_delivered")
RATING_GIVEN_EVENTS_SQL = _events_sql("rating_given")


def _wide_sql(event_type: str, step: int) -> str:
    given = {**_PAYLOAD_SQL[event_type]}
    cols = []
    for name in WIDE_COLUMNS[4:]:
        cols.append(f"{given[name]} AS {name}" if name in given else f"NULL AS {name}")
    return (
        f"SELECT {step} AS step, updated_at, {_event_id_sql(event_type)} AS event_id, '{event_type}' AS event_type, "
        f"{_TIME_SQL[event_type]} AS \"timestamp\", {_USER_SQL} AS user_id, {', '.join(cols)} "
        f"FROM placed_orders WHERE order_id IS NOT NULL AND {_TIME_SQL[event_type]} IS NOT NULL"
    )


ORDER_LIFECYCLE_SQL = "\nUNION ALL\n".join(_wide_sql(t, i) for i, t in enumerate(EVENT_TYPES))

ROUTE_BY_TYPE_SQL = """
SELECT topic AS source_topic, "partition" AS source_partition, "offset" AS source_offset, event_id, event_type,
  CASE event_type WHEN 'order_placed' THEN 'orders' WHEN 'payment_done' THEN 'payments'
    WHEN 'driver_assigned' THEN 'deliveries' WHEN 'order_delivered' THEN 'deliveries'
    WHEN 'rating_given' THEN 'ratings' ELSE 'dead_letter' END AS topic
FROM event_log
"""
