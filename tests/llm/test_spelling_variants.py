"""Spelling variants against a comparison of all pairs of words."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from dabba.llm import spelling_variants as module
from dabba.llm.spelling_variants import count_words, group_variants, spelling_variants


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    k = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[k + (len(a) == len(b)) :] == b[k + 1 :]


def expected(counts: dict[str, int]) -> dict[str, tuple]:
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best and counts[best] >= 2 * counts[w] else None
    rows = {}
    for w, n in counts.items():
        root = w
        while form[root]:
            root = form[root]
        rows[w] = (form[w], root, n, len(near[w]), counts.get(form[w]))
    return rows


def found(rows) -> dict[str, tuple]:
    result = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in rows}
    assert len(result) == len(rows)
    return result


@pytest.mark.parametrize("letters, sizes", [("abc", (5, 7)), ("abcdefghiéß", (5, 12)), ("ab", (62, 66))])
def test_variants_match_all_pairs(spark, letters, sizes):
    rng, counts = random.Random(len(letters)), {}
    while len(counts) < 700:
        word = "".join(rng.choice(letters) for _ in range(rng.randint(*sizes)))
        for _ in range(rng.randrange(4)):  # words some edits away, so chains arise
            counts[word] = rng.choice([3, 3, 4, 7, 20, 90, 400])
            k = rng.randrange(len(word))
            word = rng.choice([word[:k] + word[k + 1 :], word[:k] + rng.choice(letters) + word[k:], word[:k] + rng.choice(letters) + word[k + 1 :]])
            if len(word) < 5:
                break
    words = spark.createDataFrame(list(counts.items()), "word string, n long")
    assert found(group_variants(words).collect()) == expected(counts)


def test_words_of_odd_texts(spark):
    texts = [None, "", "  ", "Straße STRASSE straße ÉCOLE École école", "école-straße9straße", "x" * 90_000, "x" * 90_000, "x" * 90_000, "x" * 89_999 + "y"] + ["colour color colour"] * 3
    docs = spark.createDataFrame([(k, t, 1) for k, t in enumerate(texts)], "doc_id long, text string, n int")
    counts = Counter({"straße": 4, "colour": 6, "color": 3, "x" * 90_000: 3})
    assert {r.word: r.n for r in count_words(docs).collect()} == counts
    assert found(spelling_variants(docs).collect())["color"] == ("colour", "colour", 3, 1, 6)
    assert spelling_variants(docs.limit(0)).count() == 0


def test_no_table_of_words_is_broadcast(spark, monkeypatch):
    """However small its files are."""
    plans, write = [], module.materialise

    def noted(df, name):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return write(df, name)

    monkeypatch.setattr(module, "materialise", noted)
    chain = [("colours", 100), ("colour", 40), ("color", 20), ("colr", 9), ("coler", 4)]
    result = group_variants(spark.createDataFrame(chain, "word string, n long"))
    plans.append(result._jdf.queryExecution().executedPlan().toString())
    assert {r.word: r.root for r in result.collect()} == {w: "colours" for w, _ in chain}
    assert sum("SortMergeJoin" in p for p in plans) >= 3
    assert not any("Broadcast" in p for p in plans)
