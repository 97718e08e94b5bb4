"""Removal of byte strings that an earlier document has too.

Which bytes repeat is found by ``passages``. Where the surroundings of a shared
anchor differ, their common strings come from a Burrows-Wheeler transform:
starting with the interval of all suffixes, intervals are extended backwards by one
byte, breadth first. The common prefix of two neighbouring suffixes is as long as
the value at which an interval first ends between them. Expansion stops at the
minimum length; neighbours not parted by then share a string of that length.

Null and empty texts have no bytes; texts shorter than the minimum are kept.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from dabba.llm.batches import offsets
from dabba.llm.passages import Alphabet, Ranges, covered, open_blocks, repeated_passages
from dabba.sources.tables import read_table

MIN_BYTES = 50


def _byte_symbols(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    return np.frombuffer(b"".join(texts), dtype=np.uint8), np.array([len(t) for t in texts], dtype=np.int64)


BYTES = Alphabet(_byte_symbols, np.dtype(np.uint8), MIN_BYTES, 24)


def suffix_order(data: np.ndarray, length: int) -> np.ndarray:
    """Suffixes in order of their first ``length`` bytes or more, by doubling the length compared."""
    n = len(data)
    padded = np.concatenate([data, np.zeros(8, dtype=np.uint8)]).astype(np.uint64)
    key = np.zeros(n, dtype=np.uint64)
    for k in range(8):
        key = (key << np.uint64(8)) | padded[k : k + n]
    done = 8
    while True:
        order = np.argsort(key, kind="stable")
        if done >= length:
            return order
        rank = np.zeros(n, dtype=np.uint64)
        rank[order[1:]] = np.cumsum(key[order[1:]] != key[order[:-1]])
        behind = np.zeros(n, dtype=np.uint64)
        behind[: n - done] = rank[done:] + np.uint64(1)
        key = rank * np.uint64(n + 1) + behind
        done *= 2


def common_prefixes(data: np.ndarray, order: np.ndarray, limit: int) -> np.ndarray:
    """For each suffix in order, the length of the prefix it shares with the one before, or ``limit`` if that is as long.

    ``order`` must sort by ``limit`` bytes at least.
    """
    n = len(data)
    place = np.empty(n, dtype=np.int64)
    place[order] = np.arange(n)
    before = place[order - 1]  # where the suffix that begins one byte earlier stands
    transform = data[order - 1].astype(np.int64)
    inside = order > 0
    shared = np.full(n + 1, limit, dtype=np.int64)
    shared[[0, n]] = 0
    low, high = np.array([0]), np.array([n])
    owner = np.full(n, -1, dtype=np.int64)
    for value in range(limit):
        if not len(low):
            break
        # Every suffix of an interval goes to the interval of its own longer string.
        widths = high - low
        member = np.repeat(low, widths) + np.arange(widths.sum()) - np.repeat(np.cumsum(widths) - widths, widths)
        source = np.repeat(np.arange(len(low)), widths)
        use = inside[member]
        member, source = member[use], source[use]
        target = before[member]
        owner[:] = -1
        owner[target] = source * 256 + transform[member]
        cuts = np.flatnonzero(np.concatenate([[True], owner[1:] != owner[:-1]]))
        ends = np.append(cuts[1:], n)
        real = owner[cuts] >= 0
        low, high = cuts[real], ends[real]
        new = shared[high] == limit
        low, high = low[new], high[new]
        shared[high] = value
    return shared[:n]


def common_strings(stretches: list[np.ndarray], docs: np.ndarray, _: np.ndarray, window: int = MIN_BYTES) -> Ranges:
    """Windows of each stretch that a stretch with a smaller doc_id has too."""
    if not len(stretches):
        return []
    data, starts = np.concatenate(stretches), offsets([len(s) for s in stretches])
    owner = np.repeat(np.arange(len(stretches)), np.diff(starts))
    order = suffix_order(data, window)
    group = np.cumsum(common_prefixes(data, order, window) < window)
    whole = starts[owner[order] + 1] - order >= window  # a window must not reach into the next stretch
    order, group = order[whole], group[whole]
    least = np.full(int(group.max()) + 1 if len(group) else 1, np.iinfo(np.int64).max)
    np.minimum.at(least, group, docs[owner[order]])
    repeated = np.zeros(len(data) + 1, dtype=bool)
    repeated[order[least[group] < docs[owner[order]]]] = True
    at = np.flatnonzero(repeated)
    if not len(at):
        return []
    first = np.concatenate([[True], (at[1:] != at[:-1] + 1) | (owner[at[1:]] != owner[at[:-1]])])
    begin, end = at[first], at[np.append(np.flatnonzero(first)[1:] - 1, len(at) - 1)] + 1
    own = owner[begin]
    return list(zip(own.tolist(), (begin - starts[own]).tolist(), (end - starts[own]).tolist()))


RESULT = "doc_id long, n_bytes long, n_removed long, n_spans long, text binary"


def remove_repeated_strings(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (runs removed) and the remaining bytes as ``text``."""

    def run(batches):
        for row, texts, _ in open_blocks(batches):
            data, counts = _byte_symbols(texts)
            gone, starts = covered(row, len(data), MIN_BYTES), offsets(counts)
            removed = np.concatenate([[0], np.cumsum(gone)])
            begins = gone.copy()
            begins[1:] &= ~gone[:-1]
            inner = starts[:-1][counts > 0]
            begins[inner] = gone[inner]
            spans = np.concatenate([[0], np.cumsum(begins)])
            left = data[~gone].tobytes()
            kept = starts - removed[starts]
            yield pa.RecordBatch.from_arrays(
                [row["doc_ids"].values, pa.array(counts), pa.array(np.diff(removed[starts])), pa.array(np.diff(spans[starts])),
                 pa.array([left[a:b] for a, b in zip(kept, kept[1:])], pa.binary())],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "text"],
            )

    return repeated_passages(docs, BYTES, common_strings).mapInArrow(run, RESULT)


def string_removal_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Repeated byte strings removed from all ``documents``, with a checksum of what is left."""
    cleaned = remove_repeated_strings(read_table(spark, base_dir, "documents"))
    return cleaned.selectExpr("doc_id", "n_bytes", "n_removed", "n_spans", "sha2(text, 256) AS kept_sha256")
