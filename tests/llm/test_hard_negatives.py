"""Hard negatives against the scores of all pairs, on vectors made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest

from dabba.llm.hard_negatives import build_index, hard_negatives

SCHEMA = "vec_id long, label int, vector array<float>, rank int"


def expected(rows, anchors):
    rows = [r for r in rows if r[0] is not None and r[1] is not None and r[2] is not None and all(c is not None and np.isfinite(c) for c in r[2])]
    ids, labels = np.array([r[0] for r in rows]), np.array([r[1] for r in rows])
    width = max(len(r[2]) for r in rows)
    x = np.array([[*r[2], *[0] * (width - len(r[2]))] for r in rows], dtype=float)
    found = []
    for k in np.flatnonzero(np.isin(ids, anchors)):
        score = x @ x[k]
        order = np.lexsort((ids, -score))
        order = order[ids[order] != ids[k]]
        for p in order[labels[order] == labels[k]][:5]:
            fits = [n for n in order if labels[n] != labels[k] and 50 * score[p] <= 100 * score[n] <= 95 * score[p]][:3]
            found += [(ids[k], ids[p], i + 1, ids[n], score[p], score[n]) for i, n in enumerate(fits)]
    return sorted(found)


def found(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.mark.parametrize("groups, spread", [(12, 3), (1, 40)])
def test_search_equals_all_pairs(spark, groups, spread):
    rng = np.random.default_rng(groups)
    centres = rng.integers(-60, 60, (groups, 6))
    x = centres[rng.integers(0, groups, 1500)] + rng.integers(-spread, spread + 1, (1500, 6))
    x[:400] = x[0]  # one large group of copies
    rows = [(i, int(rng.integers(0, 4)), [float(c) for c in v], 0) for i, v in enumerate(x)]
    vectors = spark.createDataFrame(rows, SCHEMA)
    anchors = vectors.where("vec_id % 20 = 0")
    want = expected(rows, range(0, 1500, 20))
    assert want
    assert found(hard_negatives(vectors, anchors, sample=300, cell_rows=100)) == want


def test_ranges_rule_out_leaves(spark):
    rng = np.random.default_rng(1)
    x = rng.normal(0, 60, (20, 4))[rng.integers(0, 20, 2000)] + rng.normal(0, 1, (2000, 4))
    index = build_index(spark.createDataFrame([(i, 0, v.tolist(), 0) for i, v in enumerate(x)], SCHEMA), 500, 100)
    assert index.tree.leaves >= 15
    own = x[:50]
    best = np.sort(own @ x.T, axis=1)[:, -5:-4]
    a, _ = index.tree.visits(np.column_stack([own, np.zeros(50)]), index.lift.radius(own, np.sort(own @ x.T)[:, -1:]), index.lift.radius(own, best))
    assert len(a) < 50 * index.tree.leaves / 3


def test_odd_rows(spark):
    nan = float("nan")
    rows = [
        (0, 1, [1.0, 2.0], 0), (1, 1, [2.0, 2.0], 0), (2, 2, [1.0, 1.0], 0), (3, 2, [1.0], 0), (4, None, [9.0, 9.0], 0), (5, 1, None, 0),
        (6, 1, [nan, 1.0], 0), (7, 1, [None, 1.0], 0), (8, 2, [float("inf"), 1.0], 0), (None, 1, [1.0, 1.0], 0), (9, 2, [2.0, 1.0], 0), (10, 2, [], 0),
    ]
    vectors = spark.createDataFrame(rows, SCHEMA)
    assert found(hard_negatives(vectors, vectors)) == expected(rows, range(12))
    assert hard_negatives(vectors.limit(0), vectors).count() == 0
    assert hard_negatives(vectors, vectors.limit(0)).count() == 0
