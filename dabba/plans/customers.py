"""Customers over time: when they order again, orders entered twice, and forgetting those who left.

One customer may place a large share of all orders. So sequences are cut by the hour, and
only one row for each customer and hour is ever sorted per customer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dabba.functions import is_blank
from dabba.plans.landed import EVENTS_SQL, ORDER_STEPS_SQL, event_log, minutes_between, placed, steps
from dabba.session import job_dir

# --------------------------------------------------------------------------- time to the next order


def next_orders(orders: DataFrame) -> DataFrame:
    """``orders`` with ``next_at``, the time of the customer's next one by time and order id, if there is any."""
    orders = orders.withColumn("hour", F.date_trunc("hour", "timestamp"))
    within = Window.partitionBy("user_id", "hour").orderBy("timestamp", "order_id")
    hours = orders.groupBy("user_id", "hour").agg(F.min("timestamp").alias("first"))
    later = hours.select("user_id", "hour", F.lead("first").over(Window.partitionBy("user_id").orderBy("hour")).alias("later"))
    return orders.withColumn("next_at", F.lead("timestamp").over(within)).join(later, ["user_id", "hour"]).withColumn(
        "next_at", F.coalesce("next_at", "later")
    ).drop("hour", "later")


def time_to_next_order(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of customers still waiting to order again after so many days, per city.

    Customers who have not ordered again by the latest placement count as at risk for
    as long as they were watched, so the share is not biased by recent customers.
    """
    orders = placed(spark, base_dir, ("user_id", "city")).select("order_id", "timestamp", "user_id", "city_key")
    latest = orders.agg(F.max("timestamp").alias("latest"))
    waits = next_orders(orders.where(~is_blank(F.col("user_id")))).join(F.broadcast(latest))
    length = F.unix_micros(F.coalesce("next_at", "latest")) - F.unix_micros("timestamp")
    per_day = waits.groupBy("city_key", F.floor(length / 86_400_000_000).cast("int").alias("days")).agg(
        F.count(F.lit(1)).alias("waits"), F.count("next_at").alias("ordered")
    )
    longer = Window.partitionBy("city_key").orderBy(F.desc("days"))
    shorter = Window.partitionBy("city_key").orderBy("days")
    at_risk = per_day.withColumn("at_risk", F.sum("waits").over(longer)).where("ordered > 0")
    return at_risk.select(
        "city_key", "days", "at_risk", "ordered", F.product(1 - F.col("ordered") / F.col("at_risk")).over(shorter).alias("still_waiting")
    )


# --------------------------------------------------------------------------- orders entered twice

REPEAT_MINUTES = 15
LEAST_SIMILARITY = 0.5


def _shared_entries(a: Column, b: Column) -> Column:
    """Entries that two baskets have in common, counted as often as both have them."""
    def uses(basket: Column, dish: Column) -> Column:
        return F.size(F.filter(basket, lambda x: x == dish))

    return F.aggregate(F.array_distinct(a), F.lit(0), lambda total, dish: total + F.least(uses(a, dish), uses(b, dish)))


def double_submitted_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pairs of like orders that a customer placed with one restaurant within a quarter of an hour."""
    fields = ("user_id", "restaurant_id", "items")
    own = steps(spark, base_dir, which=("placed", "paid"), fields=fields)
    basket = F.transform(F.filter("placed.items", lambda x: x.isNotNull()), lambda x: F.regexp_replace(x, r"^\s+|\s+$", ""))
    orders = own.select(
        "order_id", "placed.user_id", "placed.restaurant_id", F.col("placed.timestamp").alias("at"), basket.alias("basket"),
        F.col("paid").isNotNull().alias("paid"), F.floor(F.unix_seconds("placed.timestamp") / (60 * REPEAT_MINUTES)).alias("slot"),
    ).where(~is_blank(F.col("user_id")) & F.col("restaurant_id").isNotNull() & (F.size("basket") > 0))
    # An order meets those of its own quarter of an hour and of the next.
    first = orders.withColumn("slot", F.explode(F.array("slot", F.col("slot") + 1)))
    second = orders.select("user_id", "restaurant_id", "slot", *(F.col(c).alias(f"{c}_2") for c in ("order_id", "at", "basket", "paid")))
    pairs = first.join(second, ["user_id", "restaurant_id", "slot"]).where(
        (F.struct("at", "order_id") < F.struct("at_2", "order_id_2")) & (minutes_between(F.col("at_2"), F.col("at")) <= REPEAT_MINUTES)
    ).withColumn("common", _shared_entries(F.col("basket"), F.col("basket_2")))
    similarity = F.col("common") / (F.size("basket") + F.size("basket_2") - F.col("common"))
    return pairs.select(
        "order_id", F.col("order_id_2").alias("repeat_order_id"), "user_id", "restaurant_id",
        minutes_between(F.col("at_2"), F.col("at")).alias("minutes"), similarity.alias("similarity"),
        (F.col("paid") & F.col("paid_2")).alias("both_paid"),
    ).where(F.col("similarity") >= LEAST_SIMILARITY)


# --------------------------------------------------------------------------- customers who left

INACTIVE_SINCE = "2026-10-01T00:00:00Z"


def without_inactive(log: DataFrame, since: str = INACTIVE_SINCE) -> DataFrame:
    """The event table with a null ``user_id`` where the customer has no event from ``since`` on.

    Only the list of inactive customers is joined, and nobody is on it who is
    still active, so the largest customers don't make the join uneven.
    """
    last = log.where(~is_blank(F.col("user_id"))).groupBy(F.col("user_id").alias("gone")).agg(F.max("timestamp").alias("last"))
    gone = last.where(F.col("last") < F.lit(since).cast("timestamp")).select("gone")
    kept = F.when(F.col("gone").isNull(), F.col("user_id")).alias("user_id")
    return log.join(gone, F.col("user_id") == F.col("gone"), "left").select(*(kept if c == "user_id" else c for c in log.columns))


def erase_inactive_customers(spark: SparkSession, base_dir: str, since: str = INACTIVE_SINCE) -> DataFrame:
    """The stored event table, replaced by one that no longer names customers inactive since the given day."""
    path = f"{job_dir(spark, 'erase_inactive_customers')}/events"
    erased = without_inactive(event_log(spark, base_dir), since)
    erased.write.mode("overwrite").parquet(path)
    return spark.read.schema(erased.schema).parquet(path)


# --------------------------------------------------------------------------- DuckDB SQL of the same reports

_CUSTOMER = "user_id IS NOT NULL AND NOT regexp_matches(user_id, '^\\s*$')"

TIME_TO_NEXT_ORDER_SQL = f"""
WITH o AS (SELECT order_id, placed_at, user_id, city_key FROM ({ORDER_STEPS_SQL}) WHERE has_placed = 1),
n AS (SELECT city_key, placed_at, lead(placed_at) OVER (PARTITION BY user_id ORDER BY placed_at, order_id) AS next_at
      FROM o WHERE {_CUSTOMER}),
w AS (SELECT city_key, next_at IS NOT NULL AS ended, CAST(floor((epoch_us(coalesce(next_at, (SELECT max(placed_at) FROM o)))
        - epoch_us(placed_at)) / 86400000000) AS INTEGER) AS days FROM n),
d AS (SELECT DISTINCT city_key, days FROM w WHERE ended),
r AS (SELECT d.city_key, d.days, count(*) AS at_risk, count(*) FILTER (w.ended AND w.days = d.days) AS ordered
      FROM d JOIN w ON w.city_key IS NOT DISTINCT FROM d.city_key AND w.days >= d.days GROUP BY ALL)
SELECT city_key, days, at_risk, ordered,
  product(1 - ordered / at_risk) OVER (PARTITION BY city_key ORDER BY days) AS still_waiting FROM r
"""

DOUBLE_SUBMITTED_ORDERS_SQL = f"""
WITH o AS (SELECT s.order_id, s.user_id, s.restaurant_id, s.placed_at, s.has_paid IS NOT NULL AS paid, e.items
  FROM ({ORDER_STEPS_SQL}) s JOIN (SELECT order_id, arg_min({{'items': items}}, ("timestamp", event_id)).items AS items
    FROM ({EVENTS_SQL}) WHERE event_type = 'order_placed' GROUP BY order_id) e USING (order_id)
  WHERE {_CUSTOMER} AND restaurant_id IS NOT NULL),
q AS (SELECT order_id, dish, count(*) AS n FROM (
  SELECT order_id, regexp_replace(unnest(items), '^\\s+|\\s+$', '', 'g') AS dish FROM o) WHERE dish IS NOT NULL GROUP BY ALL),
p AS (SELECT a.order_id AS a, b.order_id AS b, a.user_id, a.restaurant_id, (epoch_us(b.placed_at) - epoch_us(a.placed_at)) / 60000000 AS minutes,
  a.paid AND b.paid AS both_paid
  FROM o a JOIN o b ON a.user_id = b.user_id AND a.restaurant_id = b.restaurant_id AND (a.placed_at, a.order_id) < (b.placed_at, b.order_id)
  WHERE b.placed_at <= a.placed_at + INTERVAL 15 MINUTES),
s AS (SELECT p.*, (SELECT coalesce(sum(least(x.n, y.n)), 0) FROM q x JOIN q y USING (dish) WHERE x.order_id = p.a AND y.order_id = p.b) AS common,
  (SELECT sum(n) FROM q WHERE order_id = p.a) AS size_a, (SELECT sum(n) FROM q WHERE order_id = p.b) AS size_b FROM p)
SELECT a AS order_id, b AS repeat_order_id, user_id, restaurant_id, minutes, common / (size_a + size_b - common) AS similarity, both_paid
FROM s WHERE common / (size_a + size_b - common) >= 0.5
"""

ERASE_INACTIVE_CUSTOMERS_SQL = f"""
SELECT * REPLACE (CASE WHEN {_CUSTOMER} AND user_id NOT IN (
    SELECT user_id FROM event_log WHERE "timestamp" >= TIMESTAMPTZ '2026-10-01 00:00:00+00' AND user_id IS NOT NULL)
  THEN NULL ELSE user_id END AS user_id) FROM event_log
"""
