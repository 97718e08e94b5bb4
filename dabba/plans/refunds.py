"""Refunds: orders whose customers paid more than they owe."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dabba.functions import is_blank
from dabba.operators.dedupe import first_per_key
from dabba.plans.landed import EVENTS_SQL, events
from dabba.schema import CANCELLED
from dabba.session import run_dir

LEAST_REFUND = 0.005


def amounts_owed(landed: DataFrame) -> DataFrame:
    """One row per order with a placement: what was paid, what is to be refunded
    (null if the price is unknown), and whether several orders share its id."""
    own = landed.where(F.col("order_id").isNotNull())

    def of(event_type: str):
        return F.col("event_type") == event_type

    def differ(column):
        return F.coalesce(F.min(F.when(of("order_placed"), column)) != F.max(F.when(of("order_placed"), column)), F.lit(False))

    orders = own.groupBy("order_id").agg(
        F.min_by(F.struct("user_id", "price"), F.when(of("order_placed"), F.struct("timestamp", "event_id"))).alias("placed"),
        (F.max(of(CANCELLED)) & ~F.max(of("order_delivered"))).alias("cancelled"),
        (differ(F.col("restaurant_id")) | differ(F.when(~is_blank(F.col("user_id")), F.col("user_id")))).alias("shared"),
    ).where(F.col("placed").isNotNull())
    # A payment without an id is one of its own.
    payments = own.where(of("payment_done")).withColumn("unnamed", F.when(F.col("payment_id").isNull(), F.col("event_id")))
    each = first_per_key(
        payments, ["order_id", "payment_id", "unnamed"], ["timestamp", "event_id"], columns=["order_id", "payment_id", "unnamed", "amount"]
    )
    paid = each.groupBy("order_id").agg(F.coalesce(F.sum("amount"), F.lit(0.0)).alias("paid"), F.count(F.lit(1)).alias("payments"))
    price = F.col("placed.price")
    # Without a payment nothing is refunded, but a shared id is reviewed all the same.
    return orders.join(paid, "order_id", "left").select(
        "order_id", "placed.user_id", price.alias("price"), "paid", "payments", "cancelled",
        F.when(F.col("cancelled"), F.col("paid")).otherwise(F.col("paid") - price).alias("refund"), "shared",
    )


def refunds_due(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders that were cancelled after payment, paid twice or charged too much.

    Order ids that several orders share can't be settled by rule. They go to a
    review list beside the refunds, written in the same pass.
    """
    columns = ["event_id", "event_type", "timestamp", "order_id", "user_id", "restaurant_id", "price", "payment_id", "amount"]
    found = amounts_owed(events(spark, base_dir, columns)).where(F.col("shared") | (F.col("refund") >= LEAST_REFUND))
    path = run_dir(spark, "refunds_due")
    found.write.partitionBy("shared").parquet(path)
    return spark.read.schema(found.schema).parquet(path).where(~F.col("shared")).drop("shared")


# --------------------------------------------------------------------------- DuckDB SQL of the same report

REFUNDS_DUE_SQL = f"""
WITH own AS (SELECT * FROM ({EVENTS_SQL}) WHERE order_id IS NOT NULL),
orders AS (
  SELECT order_id, arg_min(struct_pack(u := user_id, p := price), ("timestamp", event_id)) FILTER (event_type = 'order_placed') AS placed,
    bool_or(event_type = 'order_cancelled') AND NOT bool_or(event_type = 'order_delivered') AS cancelled,
    count(DISTINCT restaurant_id) FILTER (event_type = 'order_placed') AS restaurants,
    count(DISTINCT user_id) FILTER (event_type = 'order_placed' AND trim(user_id) <> '') AS users
  FROM own GROUP BY order_id HAVING bool_or(event_type = 'order_placed')),
payments AS (
  SELECT order_id, arg_min(struct_pack(a := amount), ("timestamp", event_id)).a AS amount
  FROM own WHERE event_type = 'payment_done' GROUP BY order_id, payment_id, CASE WHEN payment_id IS NULL THEN event_id END),
paid AS (SELECT order_id, coalesce(sum(amount), 0) AS paid, count(*) AS payments FROM payments GROUP BY order_id)
SELECT * FROM (
  SELECT order_id, placed.u AS user_id, placed.p AS price, paid, payments, cancelled,
    CASE WHEN cancelled THEN paid ELSE paid - placed.p END AS refund
  FROM orders JOIN paid USING (order_id) WHERE restaurants <= 1 AND users <= 1)
WHERE refund >= {LEAST_REFUND}
"""
