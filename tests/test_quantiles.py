"""Exact quantiles equal a brute-force sort, whatever the sketch accuracy."""

from __future__ import annotations

import math
import random

import pytest

from dabba.operators.quantiles import exact_quantiles


def _brute(values, q):
    xs = sorted(values)
    return xs[math.ceil(q * len(xs) - 1e-12) - 1]


@pytest.mark.parametrize("accuracy", [10, 100, 10_000])
def test_exact_quantiles_match_sorting(spark, accuracy):
    rnd = random.Random(accuracy)
    rows = []
    # One hot group, a null-keyed group, groups with ties and tiny groups.
    rows += [("hot", float(rnd.randint(0, 500))) for _ in range(5000)]
    rows += [(None, rnd.gauss(0, 1)) for _ in range(300)]
    rows += [("ties", float(rnd.choice([1, 2, 2, 3]))) for _ in range(101)]
    rows += [("one", 7.0), ("two", 1.0), ("two", -1.0), ("nullv", None), ("nullv", 4.0)]
    df = spark.createDataFrame(rows, "g string, v double").repartition(7)
    qs = {"p01": 0.01, "p50": 0.5, "p90": 0.9, "p99": 0.99, "p100": 1.0}
    got = {r["g"]: r for r in exact_quantiles(df, ["g"], "v", qs, accuracy=accuracy).collect()}
    groups = {}
    for g, v in rows:
        if v is not None:
            groups.setdefault(g, []).append(v)
    assert set(got) == set(groups)
    for g, vals in groups.items():
        assert got[g]["n"] == len(vals)
        for name, q in qs.items():
            assert got[g][name] == _brute(vals, q), (g, name)
