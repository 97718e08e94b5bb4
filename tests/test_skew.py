"""Reports stay exact when one customer holds a third of all events and one
restaurant a third of all placements."""

from __future__ import annotations

import os
import shutil

import pytest
from pyspark.sql import functions as F

from dabba.plans import business, quality
from tests.oracle import assert_same_rows, duck, duck_rows, spark_rows

CASES = {
    "customer_lifetime_stats": (business.customer_lifetime_stats, business.CUSTOMER_LIFETIME_STATS_SQL),
    "hot_key_report": (quality.hot_key_report, quality.HOT_KEY_REPORT_SQL),
    "revenue_by_restaurant": (business.revenue_by_restaurant, business.REVENUE_BY_RESTAURANT_SQL),
    "restaurant_dispatch_wait": (business.restaurant_dispatch_wait, business.RESTAURANT_DISPATCH_WAIT_SQL),
    "cohort_retention": (business.cohort_retention, business.COHORT_RETENTION_SQL),
    "delivery_duration_stats": (business.delivery_duration_stats, business.DELIVERY_DURATION_STATS_SQL),
}


@pytest.fixture(scope="module")
def skewed(spark, sf001, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("skewed"))
    log = spark.read.parquet(f"{sf001}/event_log.parquet")
    # Made-up hot keys: every third order's events move to one customer, and
    # every third order to one restaurant.
    hot = F.abs(F.hash("order_id")) % 3 == 0
    skewed_log = log.withColumn("user_id", F.when(hot, F.lit("u_00000001")).otherwise(F.col("user_id"))).withColumn(
        "restaurant_id",
        F.when(hot & F.col("restaurant_id").isNotNull(), F.lit("r_00000001")).otherwise(F.col("restaurant_id")),
    )
    skewed_log.coalesce(1).write.parquet(f"{folder}/event_log.parquet")
    for name in ("placed_orders", "topic_records", "consumer_commits", "driver_shifts"):
        shutil.copy(f"{sf001}/{name}.parquet", f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize("name", sorted(CASES))
def test_report_exact_under_skew(spark, skewed, name):
    job, sql = CASES[name]
    con = duck(skewed)
    con.execute("DROP VIEW event_log")
    con.execute(f"CREATE VIEW event_log AS SELECT * FROM read_parquet('{os.path.join(skewed, 'event_log.parquet')}/*.parquet')")
    assert_same_rows(spark_rows(job(spark, skewed)), duck_rows(con, sql), name)
