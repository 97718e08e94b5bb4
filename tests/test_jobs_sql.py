"""Event builders, record selections, topic reports and feed jobs equal
their DuckDB SQL at sf0.01."""

from __future__ import annotations

import os

import pytest

from dabba.plans import  feed
from tests.oracle import assert_same_rows, duck, duck_rows, spark_rows


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


@pytest.fixture(scope="module")
def con(tables):
    return duck(tables)


def test_upsert_order_feed_picks_a_current_version(spark, tables, con):
    """Versions tied on every ranking key may differ in other columns, and any
    of them is correct: compare the ranking keys, and check each chosen row is
    a real feed row."""
    got = feed.upsert_order_feed(spark, tables)
    keys = "order_id, updated_at, price, rating"
    want = duck_rows(con, f"SELECT {keys} FROM ({feed.UPSERT_ORDER_FEED_SQL})")
    assert_same_rows(spark_rows(got.select("order_id", "updated_at", "price", "rating")), want, "upsert_order_feed")
    rows = spark.read.parquet(os.path.join(tables, "placed_orders.parquet"))
    assert got.exceptAll(rows.select(*got.columns)).count() == 0
