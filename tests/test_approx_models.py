"""Approximate reports stay within their bounds; models meet their bars."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from dabba.functions import is_blank
from dabba.plans import approx, business
from dabba.plans.landed import placed


def test_distinct_users_within_five_percent(spark, sf001):
    got = {(r["city_key"], r["day"]): r for r in approx.approx_distinct_users_by_city_day(spark, sf001).collect()}
    p = placed(spark, sf001)
    exact = p.groupBy("city_key", "day").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_distinct(F.when(~is_blank(F.col("user_id")), F.col("user_id"))).alias("users"),
    )
    rows = exact.collect()
    assert len(rows) == len(got)
    for r in rows:
        g = got[(r["city_key"], r["day"])]
        assert g["orders"] == r["orders"]
        bound = 5 if r["users"] < 100 else 0.05 * r["users"]
        assert abs(g["users_estimate"] - r["users"]) <= bound


def test_delivery_quantiles_rank_bound(spark, sf001):
    got = {r["city_key"]: r for r in approx.approx_delivery_quantiles(spark, sf001).collect()}
    vals = {}
    for r in business._deliveries(spark, sf001).select("city_key", "minutes").collect():
        vals.setdefault(r["city_key"], []).append(r["minutes"])
    for city, xs in vals.items():
        xs.sort()
        n = len(xs)
        assert got[city]["orders"] == n
        for q, name in ((0.5, "p50_minutes"), (0.9, "p90_minutes"), (0.99, "p99_minutes")):
            v = got[city][name]
            lo, hi = math.floor((q - 0.01) * n), math.ceil((q + 0.01) * n)
            ranks = [i + 1 for i, x in enumerate(xs) if x == v]
            assert ranks and any(lo <= k <= hi for k in ranks), (city, name)


def test_top_dishes_bounds(spark, sf001):
    got = {r["dish"]: r["quantity_estimate"] for r in approx.approx_top_dishes(spark, sf001).collect()}
    exact = {r["dish"]: r["quantity"] for r in business.dish_popularity(spark, sf001).collect()}
    n = sum(exact.values())
    for dish, q in exact.items():
        if q >= 0.02 * n:
            assert dish in got
        if q < 0.01 * n:
            assert dish not in got
    for dish, est in got.items():
        assert abs(est - exact[dish]) <= 0.005 * n


def _auc(pairs):
    pos = [p for p, y in pairs if y]
    neg = [p for p, y in pairs if not y]
    wins = sum((p > q) + 0.5 * (p == q) for p in pos for q in neg)
    return wins / (len(pos) * len(neg))
