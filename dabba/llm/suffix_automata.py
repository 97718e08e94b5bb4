"""Removal of word passages that an earlier document has too.

Which passages repeat is found by ``passages``. Where the surroundings of a shared
anchor differ, they are streamed in order of doc_id through a suffix automaton of
those before. Its matching statistics, the length of the longest known string that
ends at each word, mark every maximal span of at least ``MIN_WORDS`` words; then the
stretch joins the automaton. Each anchor has its own small automaton, in the task
that its stretches are sent to: the reference is every earlier document, so a
broadcast of its automata would grow with the corpus.

Words are compared by 64-bit hashes. Null, empty and blank texts have no words.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from xxhash import xxh64_intdigest

from dabba.llm.batches import factorize, offsets, split_words
from dabba.llm.passages import Alphabet, Ranges, covered, open_blocks, repeated_passages
from dabba.sources.tables import read_table

MIN_WORDS = 50


def _word_symbols(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    words, counts = split_words(texts)
    if not words:
        return np.zeros(0, dtype=np.uint64), counts
    codes, distinct = factorize(words)
    return np.array([xxh64_intdigest(w) for w in distinct], dtype=np.uint64)[codes], counts


WORDS = Alphabet(_word_symbols, np.dtype(np.uint64), MIN_WORDS, 8)


class SuffixAutomaton:
    """All strings of the sequences added so far."""

    def __init__(self):
        self.length, self.link, self.next = [0], [-1], [{}]

    def _state(self, length: int, link: int, moves: dict[int, int]) -> int:
        self.length.append(length), self.link.append(link), self.next.append(moves)
        return len(self.length) - 1

    def _split(self, state: int, symbol: int) -> int:
        """The state of exactly the string that ``state`` and ``symbol`` spell."""
        to = self.next[state][symbol]
        if self.length[to] == self.length[state] + 1:
            return to
        copy = self._state(self.length[state] + 1, self.link[to], dict(self.next[to]))
        self.link[to] = copy
        while state >= 0 and self.next[state].get(symbol) == to:
            self.next[state][symbol] = copy
            state = self.link[state]
        return copy

    def add(self, sequence: list[int]) -> None:
        last = 0
        for symbol in sequence:
            if symbol in self.next[last]:
                last = self._split(last, symbol)
                continue
            new = self._state(self.length[last] + 1, 0, {})
            state = last
            while state >= 0 and symbol not in self.next[state]:
                self.next[state][symbol] = new
                state = self.link[state]
            if state >= 0:
                self.link[new] = self._split(state, symbol)
            last = new

    def matches(self, sequence: list[int]) -> list[int]:
        """For each position, the length of the longest known string that ends there."""
        found, state, length = [], 0, 0
        for symbol in sequence:
            while state and symbol not in self.next[state]:
                state = self.link[state]
                length = self.length[state]
            if symbol in self.next[state]:
                state, length = self.next[state][symbol], length + 1
            found.append(length)
        return found


def matched_windows(stretches: list[np.ndarray], docs: np.ndarray, anchor: np.ndarray) -> Ranges:
    """Windows of each stretch that a stretch of the same anchor with a smaller doc_id has too."""
    found: Ranges = []
    order = np.lexsort((docs, anchor))
    automaton, waiting, at = SuffixAutomaton(), [], None
    for i in order.tolist():
        if at is None or anchor[i] != anchor[at]:
            automaton, waiting = SuffixAutomaton(), []
        elif docs[i] != docs[at]:
            for sequence in waiting:
                automaton.add(sequence)
            waiting = []
        at, sequence = i, stretches[i].tolist()
        ends = np.flatnonzero(np.array(automaton.matches(sequence)) >= MIN_WORDS) if len(automaton.length) > 1 else []
        found += [(i, int(e) - MIN_WORDS + 1, int(e) - MIN_WORDS + 2) for e in ends]
        waiting.append(sequence)
    return found


def remove_repeated_words(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_removed``, and the remaining words joined by spaces as ``text``."""

    def run(batches):
        for row, texts, _ in open_blocks(batches):
            words, counts = split_words(texts)
            gone, starts = covered(row, len(words), MIN_WORDS), offsets(counts)
            removed = np.diff(np.concatenate([[0], np.cumsum(gone)])[starts])
            kept = [b" ".join([w for w, g in zip(words[a:b], gone[a:b].tolist()) if not g]) if r else b" ".join(words[a:b])
                    for a, b, r in zip(starts, starts[1:], removed)]
            yield pa.RecordBatch.from_arrays(
                [row["doc_ids"].values, pa.array(counts), pa.array(removed), pa.array([k.decode() for k in kept], pa.string())],
                ["doc_id", "n_words", "n_removed", "text"],
            )

    return repeated_passages(docs, WORDS, matched_windows).mapInArrow(
        run, "doc_id long, n_words long, n_removed long, text string"
    )


def word_removal_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Repeated word passages removed from all ``documents``, with a checksum of what is left."""
    cleaned = remove_repeated_words(read_table(spark, base_dir, "documents"))
    return cleaned.selectExpr("doc_id", "n_words", "n_removed", "sha2(encode(text, 'UTF-8'), 256) AS kept_sha256")
