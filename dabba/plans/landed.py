"""Shared inputs of the jobs over the landed event table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dabba.functions import city_key, seconds_between
from dabba.operators.dedupe import PLACEMENT_FIELDS, PLACEMENT_KEYS, STEP_NAMES, dedupe_events, order_steps, placements, step_columns
from dabba.session import use_utc
from dabba.sources.tables import read_table


def event_log(spark: SparkSession, base_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, base_dir, "event_log")


def events(spark: SparkSession, base_dir: str, columns=None) -> DataFrame:
    """The landed events, one row per event id (only ``columns``, if given)."""
    return dedupe_events(event_log(spark, base_dir), columns)


def steps(spark: SparkSession, base_dir: str, counts: bool = False, which=STEP_NAMES, fields=None) -> DataFrame:
    """One row per order id with its step events (see ``order_steps``)."""
    return order_steps(events(spark, base_dir, step_columns(which, fields)), counts=counts, which=which, fields=fields)


def placed(spark: SparkSession, base_dir: str, fields=PLACEMENT_FIELDS) -> DataFrame:
    """Each order's earliest placement with ``fields``, its UTC ``day``, and ``city_key`` if it has the city."""
    p = placements(events(spark, base_dir, [*PLACEMENT_KEYS, *fields]), fields).withColumn("day", F.to_date("timestamp"))
    return p.withColumn("city_key", city_key(F.col("city"))) if "city" in fields else p


def minutes_between(later: Column, earlier: Column) -> Column:
    return seconds_between(later, earlier) / F.lit(60.0)


def valid_rating(rating: Column) -> Column:
    return rating.between(1, 5)


# DuckDB SQL used to check the jobs over ``event_log`` (views named as the tables).

# The landed events, one row per event id (the copy landed first).
EVENTS_SQL = """
SELECT * EXCLUDE (_rn) FROM (
  SELECT *, row_number() OVER (
    PARTITION BY event_id ORDER BY ingested_at, topic, "partition", "offset") AS _rn
  FROM event_log) WHERE _rn = 1
"""

# Per order and event type, the earliest event (timestamp, then event id).
STEP_EVENTS_SQL = f"""
SELECT * EXCLUDE (_rn) FROM (
  SELECT *, row_number() OVER (
    PARTITION BY order_id, event_type ORDER BY "timestamp", event_id) AS _rn
  FROM ({EVENTS_SQL}) WHERE order_id IS NOT NULL) WHERE _rn = 1
"""

# Placements: the earliest order_placed event per order, with city key and UTC day.
PLACEMENTS_SQL = f"""
SELECT *, nullif(lower(trim(city)), '') AS city_key,
       CAST(timezone('UTC', "timestamp") AS DATE) AS day
FROM ({STEP_EVENTS_SQL}) WHERE event_type = 'order_placed'
"""

# One row per order with each step's fields (null when the step is absent).
ORDER_STEPS_SQL = f"""
SELECT order_id,
  max(CASE WHEN event_type = 'order_placed' THEN 1 END) AS has_placed,
  max(CASE WHEN event_type = 'order_placed' THEN "timestamp" END) AS placed_at,
  max(CASE WHEN event_type = 'order_placed' THEN user_id END) AS user_id,
  max(CASE WHEN event_type = 'order_placed' THEN restaurant_id END) AS restaurant_id,
  max(CASE WHEN event_type = 'order_placed' THEN city END) AS city,
  max(CASE WHEN event_type = 'order_placed' THEN nullif(lower(trim(city)), '') END) AS city_key,
  max(CASE WHEN event_type = 'order_placed' THEN coalesce(len(items), 0) END) AS item_count,
  max(CASE WHEN event_type = 'order_placed' THEN price END) AS price,
  max(CASE WHEN event_type = 'payment_done' THEN 1 END) AS has_paid,
  max(CASE WHEN event_type = 'payment_done' THEN amount END) AS amount,
  max(CASE WHEN event_type = 'payment_done' THEN payment_method END) AS payment_method,
  max(CASE WHEN event_type = 'payment_done' THEN "timestamp" END) AS paid_at,
  max(CASE WHEN event_type = 'driver_assigned' THEN 1 END) AS has_assigned,
  max(CASE WHEN event_type = 'driver_assigned' THEN driver_id END) AS assigned_driver,
  max(CASE WHEN event_type = 'driver_assigned' THEN "timestamp" END) AS assigned_at,
  max(CASE WHEN event_type = 'order_delivered' THEN 1 END) AS has_delivered,
  max(CASE WHEN event_type = 'order_delivered' THEN driver_id END) AS delivered_driver,
  max(CASE WHEN event_type = 'order_delivered' THEN "timestamp" END) AS delivered_at,
  max(CASE WHEN event_type = 'rating_given' THEN 1 END) AS has_rated,
  max(CASE WHEN event_type = 'rating_given' THEN rating END) AS rating,
  max(CASE WHEN event_type = 'rating_given' THEN "timestamp" END) AS rated_at
FROM ({STEP_EVENTS_SQL}) GROUP BY order_id
"""


def quantile_sql(source: str, keys: str, value: str, names: dict[str, float]) -> str:
    """DuckDB SQL: per group of ``keys``, the smallest value v with at least a
    fraction q of the group's values at most v, for each name -> q."""
    picks = ",\n  ".join(
        f"min(CASE WHEN _rn = (_n * {int(round(q * 1_000_000))} + 999999) // 1000000 THEN {value} END) AS {name}"
        for name, q in names.items()
    )
    return f"""
SELECT {keys},
  {picks}
FROM (SELECT *, row_number() OVER (PARTITION BY {keys} ORDER BY {value}) AS _rn,
             count(*) OVER (PARTITION BY {keys}) AS _n
      FROM ({source}) WHERE {value} IS NOT NULL)
GROUP BY {keys}
"""
