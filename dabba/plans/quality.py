"""Data-quality and lifecycle reports over the landed event table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dabba.functions import city_key, is_blank, seconds_between
from dabba.operators.dedupe import STEP_NAMES, dedupe_events
from dabba.operators.quantiles import exact_quantiles
from dabba.plans.landed import (
    EVENTS_SQL,
    ORDER_STEPS_SQL,
    STEP_EVENTS_SQL,
    event_log,
    events,
    minutes_between,
    quantile_sql,
    steps,
)
from dabba.schema import CANCELLED, EVENT_TYPES


def dedupe_landed_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per event id from a landed table holding redeliveries and
    re-landed batches: the copy landed first."""
    return dedupe_events(event_log(spark, base_dir))


def lifecycle_completeness(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per order: which of the five steps have arrived, which are missing, and
    whether it was cancelled."""
    ev = events(spark, base_dir, ["order_id", "event_type"]).where(F.col("order_id").isNotNull())
    flags = [F.max(F.col("event_type") == F.lit(t)).alias(f"has_{s}") for t, s in zip(EVENT_TYPES, STEP_NAMES)]
    per = ev.groupBy("order_id").agg(*flags, F.max(F.col("event_type") == F.lit(CANCELLED)).alias("cancelled"))
    absent = F.array(*[F.when(~F.col(f"has_{s}"), F.lit(t)) for t, s in zip(EVENT_TYPES, STEP_NAMES)])
    return per.select(
        "order_id", *[f"has_{s}" for s in STEP_NAMES], F.filter(absent, lambda x: x.isNotNull()).alias("missing"), "cancelled"
    )


def _decimal(x):
    return x.cast("decimal(38,9)")


def lifecycle_invariant_violations(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per order and lifecycle rule its events break."""
    st = steps(spark, base_dir, counts=True)
    users = F.array_distinct(
        F.filter(F.array(*[F.col(f"{s}.user_id") for s in STEP_NAMES]), lambda u: u.isNotNull())
    )
    times = F.filter(F.array(*[F.col(f"{s}.timestamp") for s in STEP_NAMES]), lambda t: t.isNotNull())
    decreasing = F.exists(
        F.sequence(F.lit(1), F.greatest(F.size(times) - 1, F.lit(1))),
        lambda i: F.element_at(times, i + 1) < F.element_at(times, i),
    )
    price, amount = F.col("placed.price"), F.col("paid.amount")
    assigned, delivered = F.col("assigned.driver_id"), F.col("delivered.driver_id")
    rules = [
        ("user_mismatch", F.size(users) > 1),
        ("amount_mismatch", price.isNotNull() & amount.isNotNull() & (F.abs(_decimal(amount) - _decimal(price)) >= F.lit(0.01))),
        ("driver_mismatch", assigned.isNotNull() & delivered.isNotNull() & (assigned != delivered)),
        ("time_order", (F.size(times) > 1) & decreasing),
        ("delivery_after_event", F.col("delivered.delivery_time") > F.col("delivered.timestamp")),
        ("repeated_step", F.greatest(*[F.col(f"{s}_events") for s in STEP_NAMES]) > 1),
        ("bad_rating", F.col("rated").isNotNull() & ~F.coalesce(F.col("rated.rating").between(1, 5), F.lit(False))),
    ]
    broken = F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in rules])
    return st.select("order_id", F.explode(F.filter(broken, lambda r: r.isNotNull())).alias("rule"))


def _positions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Landed rows, one per (topic, partition, offset): rows at the same
    position are copies of one landing."""
    return event_log(spark, base_dir)


def late_event_report(spark: SparkSession, base_dir: str, max_lag_seconds: int = 3600) -> DataFrame:
    """Landed events that arrived more than ``max_lag_seconds`` after they happened."""
    lag = seconds_between(F.col("ingested_at"), F.col("timestamp"))
    late = _positions(spark, base_dir).select(
        "topic", "partition", "offset", "event_id", "event_type", "timestamp", "ingested_at", lag.alias("lag_seconds")
    ).where(F.col("lag_seconds") > F.lit(float(max_lag_seconds)))
    # Filter first, then drop exact repeats: only late rows are shuffled.
    return late.dropDuplicates(["topic", "partition", "offset"])


def ingest_lag_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Landing delay per topic and landing day: count, mean, median, 95th
    percentile and maximum, in seconds."""
    rows = (
        _positions(spark, base_dir)
        .select("topic", "partition", "offset", "timestamp", "ingested_at")
        .dropDuplicates(["topic", "partition", "offset"])
        .select("topic", F.to_date("ingested_at").alias("day"), seconds_between(F.col("ingested_at"), F.col("timestamp")).alias("lag"))
    )
    q = exact_quantiles(
        rows,
        ["topic", "day"],
        "lag",
        {"p50_lag": 0.5, "p95_lag": 0.95},
        aggregates={"mean_lag": F.avg("lag"), "max_lag": F.max("lag")},
    )
    return q.select("topic", "day", F.col("n").alias("rows"), "mean_lag", "p50_lag", "p95_lag", "max_lag")


def backfill_user_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fill blank user ids on events from the order's other events when they
    agree on exactly one user."""
    ev = events(spark, base_dir, ["order_id", "user_id"]).where(F.col("order_id").isNotNull())
    known = F.when(~is_blank(F.col("user_id")), F.col("user_id"))
    per_order = ev.groupBy("order_id").agg(F.count_distinct(known).alias("_users"), F.min(known).alias("_user"))
    blank = ev.where(is_blank(F.col("user_id")))
    filled = F.col("_users") == 1
    return blank.join(per_order, "order_id", "left").select(
        "event_id",
        "order_id",
        F.col("user_id").alias("old_user_id"),
        F.when(filled, F.col("_user")).alias("new_user_id"),
        F.coalesce(filled, F.lit(False)).alias("filled"),
    )


def order_timeline(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each order's event types in time order, with first and last time and span."""
    ev = events(spark, base_dir, ["order_id", "event_type", "timestamp"]).where(F.col("order_id").isNotNull())
    rank = F.coalesce(
        F.array_position(F.array(*[F.lit(t) for t in EVENT_TYPES]), F.col("event_type")).cast("int"), F.lit(0)
    )
    rank = F.when(rank == 0, F.lit(len(EVENT_TYPES) + 1)).otherwise(rank)
    per = ev.groupBy("order_id").agg(
        F.sort_array(F.collect_list(F.struct(F.col("timestamp"), rank.alias("r"), F.col("event_type"), F.col("event_id")))).alias("_e"),
        F.count(F.lit(1)).alias("events"),
        F.min("timestamp").alias("first_time"),
        F.max("timestamp").alias("last_time"),
    )
    return per.select(
        "order_id",
        F.transform("_e", lambda e: e["event_type"]).alias("event_types"),
        "events",
        "first_time",
        "last_time",
        seconds_between(F.col("last_time"), F.col("first_time")).alias("span_seconds"),
    )


def order_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """One wide row per placed order rebuilt from its step events."""
    st = steps(spark, base_dir).where(F.col("placed").isNotNull())
    return st.select(
        "order_id",
        F.col("placed.user_id").alias("user_id"),
        F.col("placed.restaurant_id").alias("restaurant_id"),
        city_key(F.col("placed.city")).alias("city_key"),
        F.coalesce(F.array_size("placed.items"), F.lit(0)).alias("item_count"),
        F.col("placed.price").alias("price"),
        F.col("paid.amount").alias("amount"),
        F.col("paid.payment_method").alias("payment_method"),
        F.col("assigned.driver_id").alias("driver_id"),
        F.col("rated.rating").alias("rating"),
        F.col("placed.timestamp").alias("placed_at"),
        F.col("paid.timestamp").alias("paid_at"),
        F.col("assigned.timestamp").alias("assigned_at"),
        F.col("delivered.timestamp").alias("delivered_at"),
        F.col("rated.timestamp").alias("rated_at"),
        minutes_between(F.col("delivered.timestamp"), F.col("placed.timestamp")).alias("delivery_minutes"),
    )


HOT_KEY_COLUMNS = ("user_id", "restaurant_id", "driver_id")


def hot_key_report(spark: SparkSession, base_dir: str, min_share: float = 0.01) -> DataFrame:
    """Users, restaurants and drivers holding at least ``min_share`` of the
    events that name a value of that key column."""
    ev = events(spark, base_dir, HOT_KEY_COLUMNS)
    keyed = ev.select(
        F.explode(
            F.filter(
                F.array(*[F.struct(F.lit(c).alias("key_column"), F.col(c).alias("key_value")) for c in HOT_KEY_COLUMNS]),
                lambda s: s["key_value"].isNotNull(),
            )
        ).alias("k")
    ).select("k.key_column", "k.key_value")
    # Partial aggregation collapses a hot key map-side before the shuffle.
    counts = keyed.groupBy("key_column", "key_value").agg(F.count(F.lit(1)).alias("events"))
    # Totals per key column come from the counts, not from a second pass over
    # the events; one row per key column, so broadcasting them is safe.
    bases = counts.groupBy("key_column").agg(F.sum("events").alias("_base"))
    return (
        counts.join(F.broadcast(bases), "key_column")
        .select("key_column", "key_value", "events", (F.col("events") / F.col("_base")).alias("share"))
        .where(F.col("share") >= F.lit(min_share))
    )


def order_id_collisions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order ids placed more than once, with how many customers and
    restaurants the placements name."""
    cols = ["event_type", "order_id", "user_id", "restaurant_id", "timestamp"]
    ev = events(spark, base_dir, cols).where((F.col("event_type") == "order_placed") & F.col("order_id").isNotNull())
    per = ev.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("placements"),
        F.count_distinct("user_id").alias("users"),
        F.count_distinct("restaurant_id").alias("restaurants"),
        F.min("timestamp").alias("first_time"),
        F.max("timestamp").alias("last_time"),
    )
    return per.where(F.col("placements") >= 2)


# --------------------------------------------------------------------------- DuckDB SQL of the same reports

WIDE_AND_POSITION = (
    'event_id, event_type, "timestamp", user_id, order_id, restaurant_id, city, items, price, payment_id, '
    'amount, payment_method, driver_id, delivery_time, rating, topic, "partition", "offset", ingested_at'
)

DEDUPED_EVENTS_SQL = f"SELECT {WIDE_AND_POSITION} FROM ({EVENTS_SQL})"

LIFECYCLE_COMPLETENESS_SQL = f"""
SELECT order_id, has_placed, has_paid, has_assigned, has_delivered, has_rated,
  list_filter([
    CASE WHEN NOT has_placed THEN 'order_placed' END,
    CASE WHEN NOT has_paid THEN 'payment_done' END,
    CASE WHEN NOT has_assigned THEN 'driver_assigned' END,
    CASE WHEN NOT has_delivered THEN 'order_delivered' END,
    CASE WHEN NOT has_rated THEN 'rating_given' END], lambda x: x IS NOT NULL) AS missing,
  cancelled
FROM (
  SELECT order_id,
    bool_or(event_type = 'order_placed') AS has_placed,
    bool_or(event_type = 'payment_done') AS has_paid,
    bool_or(event_type = 'driver_assigned') AS has_assigned,
    bool_or(event_type = 'order_delivered') AS has_delivered,
    bool_or(event_type = 'rating_given') AS has_rated,
    bool_or(event_type = 'order_cancelled') AS cancelled
  FROM ({EVENTS_SQL}) WHERE order_id IS NOT NULL GROUP BY order_id)
"""

LIFECYCLE_INVARIANT_VIOLATIONS_SQL = f"""
WITH st AS (
  SELECT *, CASE event_type WHEN 'order_placed' THEN 0 WHEN 'payment_done' THEN 1
    WHEN 'driver_assigned' THEN 2 WHEN 'order_delivered' THEN 3 WHEN 'rating_given' THEN 4 END AS step
  FROM ({STEP_EVENTS_SQL})
  WHERE event_type IN ('order_placed', 'payment_done', 'driver_assigned', 'order_delivered', 'rating_given')),
o AS ({ORDER_STEPS_SQL}),
rules AS (
  SELECT order_id, 'user_mismatch' AS rule FROM st GROUP BY order_id HAVING count(DISTINCT user_id) > 1
  UNION ALL
  SELECT order_id, 'amount_mismatch' FROM o
  WHERE price IS NOT NULL AND amount IS NOT NULL
    AND abs(CAST(amount AS DECIMAL(38, 9)) - CAST(price AS DECIMAL(38, 9))) >= 0.01
  UNION ALL
  SELECT order_id, 'driver_mismatch' FROM o
  WHERE assigned_driver IS NOT NULL AND delivered_driver IS NOT NULL AND assigned_driver <> delivered_driver
  UNION ALL
  SELECT DISTINCT order_id, 'time_order' FROM (
    SELECT order_id, "timestamp" AS t, lag("timestamp") OVER (PARTITION BY order_id ORDER BY step) AS prev FROM st)
  WHERE t < prev
  UNION ALL
  SELECT order_id, 'delivery_after_event' FROM st
  WHERE event_type = 'order_delivered' AND delivery_time > "timestamp"
  UNION ALL
  SELECT DISTINCT order_id, 'repeated_step' FROM (
    SELECT order_id, event_type, count(*) AS c FROM ({EVENTS_SQL})
    WHERE order_id IS NOT NULL
      AND event_type IN ('order_placed', 'payment_done', 'driver_assigned', 'order_delivered', 'rating_given')
    GROUP BY order_id, event_type) WHERE c > 1
  UNION ALL
  SELECT order_id, 'bad_rating' FROM st
  WHERE event_type = 'rating_given' AND (rating IS NULL OR rating < 1 OR rating > 5))
SELECT order_id, rule FROM rules
"""

LAG_SQL = """(epoch_us(ingested_at) - epoch_us("timestamp")) / 1000000.0"""

LATE_EVENT_REPORT_SQL = f"""
SELECT DISTINCT ON (topic, "partition", "offset")
  topic, "partition", "offset", event_id, event_type, "timestamp", ingested_at, {LAG_SQL} AS lag_seconds
FROM event_log WHERE {LAG_SQL} > 3600
"""

_LAG_ROWS = f"""
SELECT topic, CAST(timezone('UTC', ingested_at) AS DATE) AS day, {LAG_SQL} AS lag
FROM (SELECT DISTINCT ON (topic, "partition", "offset") * FROM event_log)
"""

INGEST_LAG_STATS_SQL = f"""
SELECT b.topic, b.day, b.rows, b.mean_lag, q.p50_lag, q.p95_lag, b.max_lag
FROM (SELECT topic, day, count(*) AS rows, avg(lag) AS mean_lag, max(lag) AS max_lag
      FROM ({_LAG_ROWS}) GROUP BY topic, day) b
JOIN ({quantile_sql(_LAG_ROWS, "topic, day", "lag", {"p50_lag": 0.5, "p95_lag": 0.95})}) q
  ON b.topic = q.topic AND b.day = q.day
"""

BACKFILL_USER_IDS_SQL = f"""
WITH ev AS (SELECT * FROM ({EVENTS_SQL}) WHERE order_id IS NOT NULL),
per AS (
  SELECT order_id,
    count(DISTINCT CASE WHEN NOT regexp_matches(user_id, '^\\s*$') THEN user_id END) AS users,
    min(CASE WHEN NOT regexp_matches(user_id, '^\\s*$') THEN user_id END) AS one_user
  FROM ev GROUP BY order_id)
SELECT ev.event_id, ev.order_id, ev.user_id AS old_user_id,
  CASE WHEN per.users = 1 THEN per.one_user END AS new_user_id,
  coalesce(per.users = 1, false) AS filled
FROM ev JOIN per USING (order_id)
WHERE ev.user_id IS NULL OR regexp_matches(ev.user_id, '^\\s*$')
"""

ORDER_TIMELINE_SQL = f"""
SELECT order_id,
  list(event_type ORDER BY "timestamp",
       CASE event_type WHEN 'order_placed' THEN 1 WHEN 'payment_done' THEN 2 WHEN 'driver_assigned' THEN 3
         WHEN 'order_delivered' THEN 4 WHEN 'rating_given' THEN 5 ELSE 6 END,
       event_type, event_id) AS event_types,
  count(*) AS events, min("timestamp") AS first_time, max("timestamp") AS last_time,
  (epoch_us(max("timestamp")) - epoch_us(min("timestamp"))) / 1000000.0 AS span_seconds
FROM ({EVENTS_SQL}) WHERE order_id IS NOT NULL GROUP BY order_id
"""

ORDER_SUMMARY_SQL = f"""
SELECT order_id, user_id, restaurant_id, city_key, CAST(item_count AS INTEGER) AS item_count, price, amount,
  payment_method, assigned_driver AS driver_id, rating, placed_at, paid_at, assigned_at, delivered_at, rated_at,
  (epoch_us(delivered_at) - epoch_us(placed_at)) / 60000000.0 AS delivery_minutes
FROM ({ORDER_STEPS_SQL}) WHERE has_placed = 1
"""

HOT_KEY_REPORT_SQL = f"""
WITH k AS (
  SELECT 'user_id' AS key_column, user_id AS key_value FROM ({EVENTS_SQL}) WHERE user_id IS NOT NULL
  UNION ALL
  SELECT 'restaurant_id', restaurant_id FROM ({EVENTS_SQL}) WHERE restaurant_id IS NOT NULL
  UNION ALL
  SELECT 'driver_id', driver_id FROM ({EVENTS_SQL}) WHERE driver_id IS NOT NULL),
c AS (SELECT key_column, key_value, count(*) AS events FROM k GROUP BY ALL),
b AS (SELECT key_column, count(*) AS base FROM k GROUP BY ALL)
SELECT c.key_column, c.key_value, c.events, c.events / b.base AS share
FROM c JOIN b USING (key_column) WHERE c.events / b.base >= 0.01
"""

ORDER_ID_COLLISIONS_SQL = f"""
SELECT order_id, count(*) AS placements, count(DISTINCT user_id) AS users,
  count(DISTINCT restaurant_id) AS restaurants, min("timestamp") AS first_time, max("timestamp") AS last_time
FROM ({EVENTS_SQL}) WHERE event_type = 'order_placed' AND order_id IS NOT NULL
GROUP BY order_id HAVING count(*) >= 2
"""
