"""Spelling variants: words one insertion, deletion or replacement apart, and the common form of each.

Words are runs of letters up to U+00FF, with A to Z in lower case. Those near each other
are found by pivotal bigrams. All bigrams have one order, rare ones first. A word's
prefix is its three rarest; any two words in reach share a surviving bigram that lies in
both prefixes or before their ends. Dynamic programming picks two disjoint bigrams of the
prefix with the least uses, the pivots. One edit can spoil one of them only, so the other
is found among the prefix bigrams of the near word.

The edit lies on one side of the surviving pivot, so the text on its other side is equal,
which fixes the pivot's position. That text is part of the key under which pivots meet
prefixes. Where it is short, half of the edited side is added to the key, since one edit
leaves a half as it was. So no key gathers the words that merely share a bigram. Words of
``LONG`` letters or more meet by their halves alone. Every candidate is then verified.

Null and empty texts have no words, and repeated rows count each time.

Tables of words take little room in files but many times that in memory, so all joins
are merge joins: a table judged by its files would be broadcast and fill the driver.
"""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dabba.llm.batches import materialise, text_slices

WORD = "[a-zÀ-ÿ]"
MIN_LENGTH = 5
MIN_COUNT = 3
#: A common form has at least so many times the occurrences of the variant.
RATIO = 2
#: Equal text of at least so many letters is a key by itself.
SELECTIVE = 5
LONG = 64
#: Distinct words that a task counts before it passes them on.
COUNTED = 400_000

STEP = np.uint64(1099511628211)
LETTERS = 256


def count_words(docs: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT) -> DataFrame:
    """``word`` and ``n``, its occurrences in all texts, of words with enough letters and occurrences."""
    pattern = re.compile(f"{WORD}{{{min_length},}}")

    def rows(counts: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])

    def run(batches):
        counts: Counter = Counter()
        for _, texts in text_slices(batches):
            counts.update(pattern.findall(b"\n".join(texts).lower().decode()))
            if len(counts) > COUNTED:
                yield rows(counts)
                counts = Counter()
        yield rows(counts)

    found = docs.select("text").mapInArrow(run, "word string, n long")
    return found.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def _by_length(words: list[str]) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each length, the numbers of its words and their letters as a matrix."""
    lengths = np.array([len(w) for w in words], dtype=np.int64)
    found = []
    for length in np.unique(lengths):
        at = np.flatnonzero(lengths == length)
        letters = np.frombuffer("".join(words[i] for i in at).encode("latin-1"), dtype=np.uint8)
        found.append((at, letters.reshape(len(at), length)))
    return found


def _bigrams(letters: np.ndarray) -> np.ndarray:
    return letters[:, :-1].astype(np.int64) * LETTERS + letters[:, 1:]


def bigram_uses(words: DataFrame) -> np.ndarray:
    """How often each bigram occurs in the words. The letters bound their number."""

    def run(batches):
        uses = np.zeros(LETTERS * LETTERS, dtype=np.int64)
        for batch in batches:
            for _, letters in _by_length(batch.column("word").to_pylist()):
                uses += np.bincount(_bigrams(letters).ravel(), minlength=len(uses))
        own = np.flatnonzero(uses)
        yield pa.RecordBatch.from_arrays([pa.array(own), pa.array(uses[own])], ["gram", "n"])

    total = words.select("word").mapInArrow(run, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n")).toPandas()
    uses = np.zeros(LETTERS * LETTERS, dtype=np.int64)
    uses[total["gram"]] = total["n"]
    return uses


def choose_pivots(grams: np.ndarray, uses: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each row of bigrams, which are in its prefix, where its two pivots begin, and the last rank of the prefix.

    The least sum of uses of two disjoint bigrams is built up from the left: the best
    partner of a bigram is the best one that ends before it.
    """
    ranks = rank[grams]
    last = np.partition(ranks, 2, axis=1)[:, 2]
    prefix = ranks <= last[:, None]
    cost = np.where(prefix, uses[grams].astype(float), np.inf)
    best = np.minimum.accumulate(cost, axis=1)
    second = (cost[:, 2:] + best[:, :-2]).argmin(axis=1) + 2
    first = (cost == best[np.arange(len(grams)), second - 2][:, None]).argmax(axis=1)
    return prefix, np.stack([first, second], axis=1), last


class _Texts:
    """Hashes of any parts of equally long words."""

    def __init__(self, letters: np.ndarray):
        size = letters.shape[1]
        self.sums = np.zeros((len(letters), size + 1), dtype=np.uint64)
        self.powers = np.cumprod(np.where(np.arange(size + 1), STEP, np.uint64(1)), dtype=np.uint64)
        for k in range(size):
            self.sums[:, k + 1] = self.sums[:, k] * STEP + letters[:, k]

    def part(self, row: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return self.sums[row, end] - self.sums[row, start] * self.powers[end - start]


def _mixed(*parts) -> np.ndarray:
    key = np.uint64(0)
    for part in parts:
        key = (key ^ np.asarray(part).astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
        key = key ^ (key >> np.uint64(29))
    return key


def _halves(texts: _Texts, row: np.ndarray, start: np.ndarray, end: np.ndarray, *known) -> list[tuple[np.ndarray, np.ndarray]]:
    """Keys and rows of the halves of a part in which one edit lies.

    Both words halve the length of the shorter part, which is the own length or one less.
    """
    found = []
    for size in (end - start, end - start - 1):
        some = size >= 0
        own, lo, hi, size = row[some], start[some], end[some], size[some]
        more = [k[some] for k in known]
        half = size // 2
        found.append((_mixed(*more, size, 0, texts.part(own, lo, lo + half)), own))
        found.append((_mixed(*more, size, 1, texts.part(own, hi - (size - half), hi)), own))
    return found


def _keys(letters: np.ndarray, row: np.ndarray, place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys under which bigrams at ``place`` of the words in ``row`` meet, and the row of each key."""
    texts, length = _Texts(letters), np.full(len(row), letters.shape[1])
    found = []
    for side, (lo, hi) in enumerate([(np.zeros_like(place), place + 2), (place, length)]):
        equal = _mixed(np.full(len(row), side), texts.part(row, lo, hi))
        enough = hi - lo >= SELECTIVE
        found.append((equal[enough], row[enough]))
        start, end = (hi, length) if side == 0 else (np.zeros_like(lo), lo)
        few = ~enough
        found += _halves(texts, row[few], start[few], end[few], equal[few])
    return tuple(np.concatenate(c) for c in zip(*found))


def _meeting_points(words: DataFrame, uses: np.ndarray, pivots: bool) -> DataFrame:
    """``key``, ``word``, ``n`` and last rank of the prefix, for the pivots of each word or for its whole prefix."""
    rank = np.empty(len(uses), dtype=np.int64)
    rank[np.lexsort((np.arange(len(uses)), uses))] = np.arange(len(uses))

    def run(batches):
        for batch in batches:
            found = []
            for at, letters in _by_length(batch.column("word").to_pylist()):
                size = letters.shape[1]
                if size <= LONG:
                    prefix, chosen, last = choose_pivots(_bigrams(letters), uses, rank)
                    if pivots:
                        row, place = np.repeat(np.arange(len(at)), 2), chosen.ravel()
                    else:
                        row, place = np.nonzero(prefix)
                    key, row = _keys(letters, row, place)
                    found.append((key, at[row], last[row]))
                if size >= LONG:
                    row = np.arange(len(at))
                    for key, row in _halves(_Texts(letters), row, np.zeros_like(row), np.full(len(row), size)):
                        found.append((key, at[row], np.zeros(len(row), dtype=np.int64)))
            if found:
                key, row, last = (np.concatenate(c) for c in zip(*found))
                for k in range(0, len(key), 100_000):
                    own = batch.take(pa.array(row[k : k + 100_000]))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(key[k : k + 100_000].view(np.int64)), *own.columns, pa.array(last[k : k + 100_000])],
                        ["key", "word", "n", "last"],
                    )

    return words.select("word", "n").mapInArrow(run, "key long, word string, n long, last long")


def near_words(words: DataFrame) -> DataFrame:
    """``a``, ``b`` and their counts ``n_a`` and ``n_b`` for each pair of ``words`` that one edit sets apart, ``a`` the smaller."""
    uses = bigram_uses(words)
    pivot = _meeting_points(words, uses, pivots=True).toDF("key", "p", "n_p", "last_p")
    other = _meeting_points(words, uses, pivots=False).toDF("key", "q", "n_q", "last_q")
    near = (F.col("last_p") <= F.col("last_q")) & (F.abs(F.length("p") - F.length("q")) <= 1) & (F.levenshtein("p", "q", 1) == 1)
    pairs = pivot.hint("merge").join(other, "key").where(near)
    ahead = F.col("p") < F.col("q")
    return pairs.select(
        F.least("p", "q").alias("a"), F.greatest("p", "q").alias("b"),
        F.when(ahead, F.col("n_p")).otherwise(F.col("n_q")).alias("n_a"), F.when(ahead, F.col("n_q")).otherwise(F.col("n_p")).alias("n_b"),
    ).distinct()


def _last_forms(forms: DataFrame) -> DataFrame:
    """``word`` and the last form that its forms lead to. Each round doubles the steps taken."""
    roots = forms.select("word", F.col("form").alias("root"))
    while True:
        roots = materialise(roots, "roots")
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        joined = roots.join(further.hint("merge"), "root", "left")
        if joined.where(F.col("next").isNotNull()).isEmpty():
            return roots
        roots = joined.select("word", F.coalesce("next", "root").alias("root"))


def group_variants(words: DataFrame, ratio: int = RATIO) -> DataFrame:
    """For each of ``words`` (``word``, ``n``) its common form and the last form of the chain.

    ``form`` is the near word of most occurrences, the smallest of several, if it has
    ``ratio`` times those of the word; ``root`` follows forms to the last.
    """
    words = materialise(words.select("word", F.col("n").cast("long").alias("n")), "words")
    pairs = materialise(near_words(words), "near_words")
    both = pairs.select(F.col("a").alias("word"), "n_a", F.col("b").alias("other"), "n_b").union(pairs.select("b", "n_b", "a", "n_a"))
    best = F.min(F.struct((-F.col("n_b")).alias("less"), "other"))
    near = both.groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"), F.first("n_a").alias("own"))
    common = -F.col("best.less") >= ratio * F.col("own")
    forms = materialise(near.select(
        "word", "n_near", F.when(common, F.col("best.other")).alias("form"), F.when(common, -F.col("best.less")).alias("form_n")
    ), "forms")
    roots = _last_forms(forms.where(F.col("form").isNotNull()))
    return words.join(forms.hint("merge"), "word", "left").join(roots.hint("merge"), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), "form_n"
    )


def spelling_variants(docs: DataFrame) -> DataFrame:
    """Words of the texts with their near words, common form and last form."""
    return group_variants(count_words(docs))
