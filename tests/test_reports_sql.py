"""Each report over the landed event table equals its DuckDB SQL at sf0.01."""

from __future__ import annotations

import os

import pytest

from dabba.plans import business, quality
from tests.oracle import assert_same_rows, duck, duck_rows, spark_rows

CASES = {
    "dedupe_events": (quality.dedupe_landed_events, quality.DEDUPED_EVENTS_SQL),
    "lifecycle_completeness": (quality.lifecycle_completeness, quality.LIFECYCLE_COMPLETENESS_SQL),
    "lifecycle_invariant_violations": (quality.lifecycle_invariant_violations, quality.LIFECYCLE_INVARIANT_VIOLATIONS_SQL),
    "late_event_report": (quality.late_event_report, quality.LATE_EVENT_REPORT_SQL),
    "ingest_lag_stats": (quality.ingest_lag_stats, quality.INGEST_LAG_STATS_SQL),
    "backfill_user_ids": (quality.backfill_user_ids, quality.BACKFILL_USER_IDS_SQL),
    "order_timeline": (quality.order_timeline, quality.ORDER_TIMELINE_SQL),
    "order_summary": (quality.order_summary, quality.ORDER_SUMMARY_SQL),
    "hot_key_report": (quality.hot_key_report, quality.HOT_KEY_REPORT_SQL),
    "order_id_collisions": (quality.order_id_collisions, quality.ORDER_ID_COLLISIONS_SQL),
    "revenue_by_city_day": (business.revenue_by_city_day, business.REVENUE_BY_CITY_DAY_SQL),
    "revenue_by_restaurant": (business.revenue_by_restaurant, business.REVENUE_BY_RESTAURANT_SQL),
    "top_restaurants_by_city": (business.top_restaurants_by_city, business.TOP_RESTAURANTS_BY_CITY_SQL),
    "payment_reconciliation": (business.payment_reconciliation, business.PAYMENT_RECONCILIATION_SQL),
    "payment_method_mix": (business.payment_method_mix, business.PAYMENT_METHOD_MIX_SQL),
    "dish_popularity": (business.dish_popularity, business.DISH_POPULARITY_SQL),
    "dish_pairs": (business.dish_pairs, business.DISH_PAIRS_SQL),
    "funnel_by_city_day": (business.funnel_by_city_day, business.FUNNEL_BY_CITY_DAY_SQL),
    "step_latency_stats": (business.step_latency_stats, business.STEP_LATENCY_STATS_SQL),
    "rolling_revenue_7d": (business.rolling_revenue_7d, business.ROLLING_REVENUE_7D_SQL),
    "hourly_order_volume": (business.hourly_order_volume, business.HOURLY_ORDER_VOLUME_SQL),
    "delivery_duration_stats": (business.delivery_duration_stats, business.DELIVERY_DURATION_STATS_SQL),
    "delivery_sla_breaches": (business.delivery_sla_breaches, business.DELIVERY_SLA_BREACHES_SQL),
    "driver_performance": (business.driver_performance, business.DRIVER_PERFORMANCE_SQL),
    "driver_rank_by_city": (business.driver_rank_by_city, business.DRIVER_RANK_BY_CITY_SQL),
    "driver_peak_concurrency": (business.driver_peak_concurrency, business.DRIVER_PEAK_CONCURRENCY_SQL),
    "restaurant_rating_stats": (business.restaurant_rating_stats, business.RESTAURANT_RATING_STATS_SQL),
    "rating_distribution": (business.rating_distribution, business.RATING_DISTRIBUTION_SQL),
    "customer_lifetime_stats": (business.customer_lifetime_stats, business.CUSTOMER_LIFETIME_STATS_SQL),
    "cohort_retention": (business.cohort_retention, business.COHORT_RETENTION_SQL),
    "restaurant_dispatch_wait": (business.restaurant_dispatch_wait, business.RESTAURANT_DISPATCH_WAIT_SQL),
    "restaurant_cancellation_rate": (business.restaurant_cancellation_rate, business.RESTAURANT_CANCELLATION_RATE_SQL),
}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


@pytest.fixture(scope="module")
def con(tables):
    return duck(tables)


@pytest.mark.parametrize("name", sorted(CASES))
def test_report_matches_sql(name, spark, tables, con):
    job, sql = CASES[name]
    df = job(spark, tables)
    want = duck_rows(con, sql)
    got = spark_rows(df)
    assert df.columns == [d[0] for d in con.execute(sql).description], "column names or order differ"
    assert_same_rows(got, want, name)


def test_dish_pairs_tiles_big_orders(spark, tables, con):
    """Cutting orders into small tiles gives the same pair counts."""
    got = business.dish_pairs(spark, tables, block=2)
    assert_same_rows(spark_rows(got), duck_rows(con, business.DISH_PAIRS_SQL), "dish_pairs tiled")
