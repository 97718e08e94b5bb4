"""Weekly statements of what restaurants are owed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dabba.plans.landed import EVENTS_SQL, events

_PLACED, _PAID, _DELIVERED = "order_placed", "payment_done", "order_delivered"


def order_dues(landed: DataFrame) -> DataFrame:
    """How each order changes what a restaurant is owed, by the week whose end shows it.

    ``landed`` has one row per event. Events count from the week they landed in. An
    order is first reduced to one row a week, so the running view of it stays small
    however many events share its id. A late event that changes an order's restaurant
    or amount takes the old due back and adds the new one.
    """
    def earliest(event_type: str, field: str):
        return F.min(F.when(F.col("event_type") == event_type, F.struct("timestamp", "event_id", field)))

    weeks = landed.where(F.col("order_id").isNotNull() & F.col("event_type").isin(_PLACED, _PAID, _DELIVERED)).groupBy(
        "order_id", F.to_date(F.date_trunc("week", "ingested_at")).alias("week_start")
    ).agg(
        earliest(_PLACED, "restaurant_id").alias("placed"), earliest(_PAID, "amount").alias("paid"),
        F.max(F.col("event_type") == _DELIVERED).alias("delivered"),
    )
    by_week = Window.partitionBy("order_id").orderBy("week_start")
    known = by_week.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed, paid, delivered = F.min("placed").over(known), F.min("paid").over(known), F.max("delivered").over(known)
    amount = F.coalesce(paid["amount"], F.lit(0.0)).cast("decimal(38,9)")
    due = F.when(placed.isNotNull() & paid.isNotNull() & delivered, F.struct(placed["restaurant_id"].alias("restaurant_id"), amount.alias("amount")))
    changes = weeks.select("order_id", "week_start", due.alias("due")).withColumn("before", F.lag("due").over(by_week))
    changed = changes.where(~F.col("due").eqNullSafe(F.col("before")))
    each = F.inline(F.array(
        F.struct(F.lit(1).alias("orders"), F.col("due.restaurant_id").alias("restaurant_id"), F.col("due.amount").alias("amount")),
        F.struct(F.lit(-1).alias("orders"), F.col("before.restaurant_id").alias("restaurant_id"), (-F.col("before.amount")).alias("amount")),
    ))
    return changed.select("week_start", each).where(F.col("restaurant_id").isNotNull())


def restaurant_settlements(spark: SparkSession, base_dir: str) -> DataFrame:
    """Due orders, balance and payout of each restaurant at the end of every week that changed them."""
    columns = ["order_id", "event_type", "timestamp", "restaurant_id", "amount", "ingested_at"]
    weekly = order_dues(events(spark, base_dir, columns)).groupBy("restaurant_id", "week_start").agg(
        F.sum("orders").alias("more"), F.sum("amount").alias("payout")
    )
    so_far = Window.partitionBy("restaurant_id").orderBy("week_start")
    return weekly.select(
        "restaurant_id", "week_start", F.sum("more").over(so_far).alias("orders"),
        F.sum("payout").over(so_far).cast("double").alias("balance"), F.col("payout").cast("double").alias("payout"),
    )


# DuckDB SQL of the same report: every order is looked at anew at the end of every week.
RESTAURANT_SETTLEMENTS_SQL = f"""
WITH e AS (SELECT *, CAST(date_trunc('week', timezone('UTC', ingested_at)) AS DATE) AS week FROM ({EVENTS_SQL}) WHERE order_id IS NOT NULL),
w AS (SELECT CAST(unnest(generate_series((SELECT min(week) FROM e), (SELECT max(week) FROM e), INTERVAL 7 DAYS)) AS DATE) AS week_start),
o AS (SELECT week_start, order_id,
    arg_min({{'r': restaurant_id}}, ("timestamp", event_id)) FILTER (event_type = 'order_placed') AS placed,
    arg_min({{'a': amount}}, ("timestamp", event_id)) FILTER (event_type = 'payment_done') AS paid,
    count(*) FILTER (event_type = 'order_delivered') AS delivered
  FROM w JOIN e ON e.week <= w.week_start GROUP BY ALL),
s AS (SELECT placed.r AS restaurant_id, week_start, count(*) AS orders, sum(CAST(coalesce(paid.a, 0) AS DECIMAL(28, 9))) AS balance,
    list((order_id, coalesce(paid.a, 0)) ORDER BY order_id) AS dues
  FROM o WHERE placed IS NOT NULL AND paid IS NOT NULL AND delivered > 0 AND placed.r IS NOT NULL GROUP BY ALL),
g AS (SELECT r.restaurant_id, w.week_start, coalesce(orders, 0) AS orders, coalesce(balance, 0) AS balance, dues
  FROM (SELECT DISTINCT restaurant_id FROM s) r CROSS JOIN w LEFT JOIN s ON s.restaurant_id = r.restaurant_id AND s.week_start = w.week_start),
b AS (SELECT *, lag(dues) OVER x AS old_dues, coalesce(lag(balance) OVER x, 0) AS old_balance FROM g
  WINDOW x AS (PARTITION BY restaurant_id ORDER BY week_start))
SELECT restaurant_id, week_start, orders, CAST(balance AS DOUBLE) AS balance, CAST(balance - old_balance AS DOUBLE) AS payout
FROM b WHERE dues IS DISTINCT FROM old_dues
"""
