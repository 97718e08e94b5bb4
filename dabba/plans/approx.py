"""Approximate reports with stated error bounds, for very large volumes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dabba.functions import is_blank
from dabba.plans.business import _deliveries, _dish_entries
from dabba.plans.landed import placed


def approx_distinct_users_by_city_day(spark: SparkSession, base_dir: str, rsd: float = 0.01) -> DataFrame:
    """Exact orders and estimated distinct customers per city and day.

    HyperLogLog++ with relative standard deviation ``rsd`` (1%: 5% is five
    deviations away); small counts use its sparse, near-exact form. Each
    group keeps one fixed-size sketch, merged map-side before the shuffle.
    """
    p = placed(spark, base_dir, ("city", "user_id"))
    customer = F.when(~is_blank(F.col("user_id")), F.col("user_id"))
    return p.groupBy("city_key", "day").agg(
        F.count(F.lit(1)).alias("orders"),
        F.approx_count_distinct(customer, rsd).cast("double").alias("users_estimate"),
    )


def approx_delivery_quantiles(spark: SparkSession, base_dir: str, accuracy: int = 1000) -> DataFrame:
    """Exact order count and approximate delivery-minute quantiles per city.

    Greenwald-Khanna sketches (``percentile_approx``) with rank error at most
    1/``accuracy`` of the group, each answer being one of the group's values.
    """
    d = _deliveries(spark, base_dir)
    q = F.percentile_approx("minutes", [0.5, 0.9, 0.99], accuracy)
    return d.groupBy("city_key").agg(F.count(F.lit(1)).alias("orders"), q.alias("_q")).select(
        "city_key",
        "orders",
        F.col("_q")[0].alias("p50_minutes"),
        F.col("_q")[1].alias("p90_minutes"),
        F.col("_q")[2].alias("p99_minutes"),
    )


def approx_top_dishes(spark: SparkSession, base_dir: str, tracked: int = 10_000, report_share: float = 0.015) -> DataFrame:
    """Most ordered dishes from one pass with bounded memory.

    Spark's frequent-items sketch follows ``tracked`` dishes; at 10,000 its
    estimates are within 0.05% of the N entries. Dishes whose estimate reaches
    ``report_share`` of N are reported: every dish with at least 2% of N
    qualifies, none below 1% can.
    """
    most = int(2 / report_share)  # more than can reach the share
    sketch = _dish_entries(spark, base_dir).agg(
        F.count("dish").alias("n"), F.call_function("approx_top_k", "dish", F.lit(most), F.lit(tracked)).alias("top")
    )
    return sketch.select("n", F.inline("top")).where(F.col("count") >= F.lit(report_share) * F.col("n")).select(
        F.col("item").alias("dish"), F.col("count").alias("quantity_estimate")
    )
