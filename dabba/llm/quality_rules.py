"""Quality rules for documents: fixed limits, then an isolation forest.

Each document gets a row of rule statistics: counts of words, symbols, repeated
lines and repeated passages, and shares derived from them. Two fixed limits
reject the plain cases. The rest is judged by an isolation forest grown on
statistics of documents labelled good: few random splits cut off a document
unlike them, so its paths are short. The score limit is
calibrated on all labelled rows.

Null and empty texts have no words and fail the word limit. Rows that repeat a
doc_id are judged one by one. Without labelled rows of both kinds there is
nothing to calibrate, and only the fixed limits apply.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dabba.llm.batches import factorize, materialise, offsets, split_words, text_slices
from dabba.sources.tables import read_table

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
WINDOW = 5
SAMPLE_ROWS = 20_000
BINS = 1_000

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
SHARES = ["word_length", "symbol_share", "upper_share", "mark_share", "top_word_share"]
STATS_SCHEMA = ", ".join([*(f"{c} long" for c in COUNTS), *(f"{c} double" for c in SHARES)])


def _byte_table(members: bytes) -> np.ndarray:
    table = np.zeros(256, dtype=np.int64)
    table[list(members)] = 1
    return table


SPACES = b" \t\n\r\x0b\x0c"
SYMBOLS = _byte_table(b"#*$%&|<>")
UPPER = _byte_table(bytes(range(65, 91)))
LOWER = _byte_table(bytes(range(97, 123)))
MARKS = _byte_table(b"!?.,;:")
#: Bytes that begin a character other than white space.
CHARS = _byte_table(bytes(b for b in range(256) if not 0x80 <= b < 0xC0 and b not in SPACES))


def _repeat_words(codes: np.ndarray, counts: np.ndarray, window: int = WINDOW) -> np.ndarray:
    """Words of each text that lie in a window of ``window`` words found twice or more in it."""
    total = len(codes)
    if total < window:
        return np.zeros(len(counts), dtype=np.int64)
    doc = np.repeat(np.arange(len(counts)), counts)
    # Number the windows by pairing the number of a shorter window with the next word.
    key = codes.astype(np.int64)
    width = int(codes.max()) + 1
    for k in range(1, window):
        key = pd.factorize(key[: total - k] * width + codes[k:])[0].astype(np.int64)
    inside = doc[: total - window + 1] == doc[window - 1 :]
    key = np.where(inside, key * len(counts) + doc[: len(key)], -1 - np.arange(len(key)))
    twice = pd.Series(key).duplicated(keep=False).to_numpy()
    edges = np.zeros(total + 1, dtype=np.int64)
    edges[: len(key)] += twice
    edges[window : window + len(key)] -= twice
    covered = np.cumsum(edges[:-1]) > 0
    return np.bincount(doc[covered], minlength=len(counts))


def text_statistics(texts: list[bytes]) -> dict[str, np.ndarray]:
    """Rule statistics of each text."""
    words, n_words = split_words(texts)
    codes = factorize(words)[0] if words else np.zeros(0, dtype=np.int64)
    data = np.frombuffer(b"".join(texts), dtype=np.uint8)
    ends = offsets([len(t) for t in texts])

    def per_text(table: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(table[data])])[ends])

    dup_lines, top = np.zeros((2, len(texts)), dtype=np.int64)
    for i, text in enumerate(texts):
        lines = [line for line in text.split(b"\n") if line.strip()]
        dup_lines[i] = len(lines) - len(set(lines))
    if words:
        distinct = int(codes.max()) + 1
        uses = pd.Series(np.repeat(np.arange(len(texts)), n_words) * distinct + codes).value_counts()
        np.maximum.at(top, uses.index.to_numpy() // distinct, uses.to_numpy())
    word_chars, symbols, repeats = per_text(CHARS), per_text(SYMBOLS), _repeat_words(codes, n_words)
    some, chars = np.maximum(1, n_words), np.maximum(1, word_chars)
    upper = per_text(UPPER)
    return {
        "n_words": n_words, "word_chars": word_chars, "n_symbols": symbols, "n_dup_lines": dup_lines,
        "n_repeat_words": repeats, "word_length": word_chars / some, "symbol_share": symbols / chars,
        "upper_share": upper / np.maximum(1, upper + per_text(LOWER)), "mark_share": per_text(MARKS) / some,
        "top_word_share": top / np.maximum(20, n_words),
    }


def rule_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the rule statistics of each document's whole text."""

    def run(batches):
        for rows, texts in text_slices(batches):
            stats = text_statistics(texts)
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), *(pa.array(stats[c]) for c in COUNTS + SHARES)], ["doc_id", *COUNTS, *SHARES]
            )

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        run, f"doc_id long, {STATS_SCHEMA}"
    )


def _average_path(n: float) -> float:
    """Mean depth at which a search among ``n`` rows ends."""
    return 0.0 if n <= 1 else 1.0 if n == 2 else 2 * (np.log(n - 1) + np.euler_gamma) - 2 * (n - 1) / n


@dataclass
class IsolationForest:
    """Random trees as arrays: split feature (-1 in a leaf), split value, children, depth reached in a leaf."""

    trees: list[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]
    rows: int

    @classmethod
    def grow(cls, data: np.ndarray, span: np.ndarray | None = None, trees: int = 256, rows: int = 256,
             seed: int = 7) -> IsolationForest:
        """Trees over random ``rows`` of ``data``.

        Split values are drawn from the part of ``span`` (lowest and highest
        value of each feature, by default those of ``data``) that a node
        covers. A wider span leaves nodes without rows, where values that
        ``data`` never has end early.
        """
        random = np.random.default_rng(seed)
        rows = min(rows, len(data))
        limit = int(np.ceil(np.log2(max(2, rows)))) + 4
        span = np.array([data.min(axis=0), data.max(axis=0)]) if span is None else np.asarray(span, dtype=float)
        grown = []
        for _ in range(trees):
            feature, value, child, depth = [], [], [], []
            todo = [(data[random.choice(len(data), rows, replace=False)], span, 0, None)]
            while todo:
                own, box, level, parent = todo.pop()
                node = len(feature)
                if parent is not None:
                    child[parent[0]][parent[1]] = node
                wide = np.flatnonzero(box[1] > box[0])
                child.append([node, node])
                if level >= limit or len(own) <= 1 or not len(wide):
                    feature.append(-1), value.append(0.0), depth.append(level + _average_path(len(own)))
                    continue
                f = int(random.choice(wide))
                cut = float(random.uniform(box[0, f], box[1, f]))
                feature.append(f), value.append(cut), depth.append(0.0)
                left, below, above = own[:, f] <= cut, box.copy(), box.copy()
                below[1, f] = above[0, f] = cut
                todo += [(own[left], below, level + 1, (node, 0)), (own[~left], above, level + 1, (node, 1))]
            grown.append((np.array(feature), np.array(value), np.array(child), np.array(depth)))
        return cls(grown, rows)

    def score(self, data: np.ndarray) -> np.ndarray:
        """Between 0 and 1; the shorter a row's paths, the higher."""
        total, at = np.zeros(len(data)), np.arange(len(data))
        for feature, value, child, depth in self.trees:
            node = np.zeros(len(data), dtype=np.int64)
            while (feature[node] >= 0).any():
                f = feature[node]
                node = child[node, np.where(f >= 0, data[at, f] > value[node], 0).astype(np.int64)]
            total += depth[node]
        return 2.0 ** (-total / len(self.trees) / max(1e-9, _average_path(self.rows)))


@dataclass
class QualityModel:
    """The forest with its score limit; without a forest only the fixed limits hold."""

    forest: IsolationForest | None = None
    limit: float = 1.0

    def judge(self, stats: dict[str, np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Whether the fixed limits fail, the anomaly score, and whether to keep each row."""
        words, repeats = np.asarray(stats["n_words"]), np.asarray(stats["n_repeat_words"])
        failed = (words < MIN_WORDS) | (100 * repeats > MAX_REPEAT_PERCENT * words)
        score = np.zeros(len(words))
        if self.forest is not None and len(words):
            score = self.forest.score(np.column_stack([np.asarray(stats[c], dtype=float) for c in SHARES]))
        return failed, score, ~failed & (score <= self.limit)


def score_statistics(stats: DataFrame, model: QualityModel) -> DataFrame:
    """``stats`` with ``base_failed``, ``anomaly`` and ``kept``."""

    def run(batches):
        for batch in batches:
            failed, score, kept = model.judge({c: batch.column(c).to_numpy() for c in COUNTS + SHARES})
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(failed), pa.array(score), pa.array(kept)],
                [*batch.schema.names, "base_failed", "anomaly", "kept"],
            )

    columns = ["doc_id", *COUNTS, *SHARES]
    return stats.select(*columns).mapInArrow(
        run, f"doc_id long, {STATS_SCHEMA}, base_failed boolean, anomaly double, kept boolean"
    )


def fit_quality_model(stats: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> QualityModel:
    """Grow the forest and calibrate its limit on labelled rows.

    The forest grows on at most ``sample_rows`` documents labelled good, those
    with the smallest hashes. The limit is taken over all labelled documents
    that pass the fixed limits: the score at which the share of bad ones caught,
    less twice the share of good ones lost, is greatest.
    """
    marked = labels.where("doc_id IS NOT NULL AND quality IS NOT NULL").groupBy("doc_id").agg(
        F.min("quality").alias("quality")
    )
    known = stats.join(marked, "doc_id").where(
        (F.col("n_words") >= MIN_WORDS) & (100 * F.col("n_repeat_words") <= MAX_REPEAT_PERCENT * F.col("n_words"))
    )
    sample = (
        known.where("quality = 1").orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows).select(*SHARES).toPandas()
    )
    if len(sample) < 2:
        return QualityModel()
    span = known.agg(*(f(c) for f in (F.min, F.max) for c in SHARES)).first()
    forest = IsolationForest.grow(sample.to_numpy(dtype=float), np.reshape(span, (2, len(SHARES))))
    scored = score_statistics(known, QualityModel(forest)).select("doc_id", "anomaly").join(marked, "doc_id")
    bins = (
        scored.groupBy(F.floor(F.col("anomaly") * BINS).cast("int").alias("bin"))
        .agg(F.sum((F.col("quality") == 1).cast("long")).alias("good"),
             F.sum((F.col("quality") != 1).cast("long")).alias("bad"))
        .toPandas().set_index("bin").reindex(range(BINS + 1), fill_value=0)
    )
    if not bins["bad"].sum() or not bins["good"].sum():
        return QualityModel()
    # What lies above each bin.
    lost = 1 - bins["good"].cumsum() / bins["good"].sum()
    caught = 1 - bins["bad"].cumsum() / bins["bad"].sum()
    best = int((caught - 2 * lost).to_numpy().argmax())
    return QualityModel(forest, (best + 1) / BINS)


def keep_good(docs: DataFrame, model: QualityModel) -> DataFrame:
    """The documents that ``model`` keeps, with all their columns."""

    def run(batches):
        for rows, texts in text_slices(batches):
            yield rows.filter(pa.array(model.judge(text_statistics(texts))[2]))

    return docs.mapInArrow(run, docs.schema)


def quality_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rule statistics and verdict for every document of ``documents``."""
    stats = materialise(rule_statistics(read_table(spark, base_dir, "documents")), "rule_statistics")
    model = fit_quality_model(stats, read_table(spark, base_dir, "labels"))
    return score_statistics(stats, model).select("doc_id", *COUNTS, "base_failed", "kept", "anomaly")
