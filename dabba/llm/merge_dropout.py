"""SentencePiece BPE encoding with seeded merge dropout, and decoding.

Candidate merges wait in an agenda by score. Each one that comes up is skipped if a byte
of a keyed hash falls below the dropout rate (in steps of 1/256). The key is the seed,
the document, the word's place in it and the turn of the merge, so every occurrence of a
word has draws of its own. The same seed, doc_id and text always give the same ids; other
seeds give other segmentations, and all of them decode to the text itself. At rate 0 the
ids are those of the sentencepiece library.

The words of many texts are merged together, one turn of all of them at a time. Each
distinct pair of a word and its skipped turns is worked out once. Long words and those
with characters outside the vocabulary are merged one by one.

Characters outside the vocabulary are coded byte by byte. So is U+2581, which
stands for a space in the vocabulary and would otherwise be decoded as one. A
null or empty text has no ids; repeated rows have the same ids.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from dabba.llm.batches import factorize, offsets, text_slices
from dabba.sources.tables import read_table

DROPOUT = 0.1
SEED = 17
SPACE = "▁"
#: Spaces and the word behind them; no piece of the vocabulary reaches from a word into the next space.
WORD = re.compile(" *[^ ]+| +")
#: Longest word merged together with others: its turns fit the bits of one number.
MOST_LETTERS = 21
NO_PAIR = np.iinfo(np.int32).max
STEPS = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)]


def _draws(keys: np.ndarray, part: np.ndarray) -> np.ndarray:
    """Eight random bytes for each key, one for each turn of the ``part``-th eight."""
    x = keys + STEPS[0] * (part + 1).astype(np.uint64)
    x = (x ^ (x >> np.uint64(30))) * STEPS[1]
    x = (x ^ (x >> np.uint64(27))) * STEPS[2]
    return (x ^ (x >> np.uint64(31))).view(np.uint8).reshape(-1, 8)


class DropoutEncoder:
    """Encodes and decodes with a SentencePiece BPE model that falls back to bytes."""

    def __init__(self, path: str, dropout: float = DROPOUT):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        size = model.get_piece_size()
        pieces = model.id_to_piece(list(range(size)))
        plain = [i for i in range(size) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))]
        self.ids = {pieces[i].replace(SPACE, " "): i for i in plain}
        if any(" " in p.lstrip(" ") for p in self.ids):
            raise ValueError(f"{path} has pieces of several words")
        by_score = sorted(plain, key=lambda i: -model.get_score(i))
        self.rank = {pieces[i].replace(SPACE, " "): r for r, i in enumerate(by_score) if len(pieces[i]) > 1}
        self.byte_ids = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.bytes = {i: p.encode() for p, i in self.ids.items()} | {i: bytes([b]) for b, i in enumerate(self.byte_ids)}
        self.skip_below = round(dropout * 256)
        #: Vocabulary id of each character, and of what each rank merges to.
        self.letters = np.full(0x110000, -1, dtype=np.int32)
        for text, i in self.ids.items():
            if len(text) == 1 and text != SPACE:
                self.letters[ord(text)] = i
        self.merged = np.array([self.ids[text] for text in sorted(self.rank, key=self.rank.get)], dtype=np.int32)
        self.rank = {text: k for k, text in enumerate(sorted(self.rank, key=self.rank.get))}
        pairs = {
            (self.ids[text[:k]] << 32) + self.ids[text[k:]]: r
            for text, r in self.rank.items() for k in range(1, len(text)) if text[:k] in self.ids and text[k:] in self.ids
        }
        self.pairs = np.array(sorted(pairs), dtype=np.int64)
        self.pair_ranks = np.array([pairs[p] for p in self.pairs.tolist()], dtype=np.int32)

    def encode_word(self, word: str, skips: Iterator[int] = iter(())) -> tuple[bytes, int]:
        """Ids of one word, as packed 32-bit numbers, and how many merges came up; ``skips`` has the turns to skip, in order."""
        n, rank, turn, skip = len(word), self.rank, -1, next(skips, -1)
        #: For each symbol by its start: where it ends (0 once merged into another), and where the one before starts.
        end, before = list(range(1, n + 1)), list(range(-1, n))
        agenda = [(rank[pair], i, i + 1, i + 2) for i in range(n - 1) if (pair := word[i : i + 2]) in rank]
        heapify(agenda)
        while agenda:
            _, start, middle, stop = heappop(agenda)
            if end[start] != middle or end[middle] != stop:
                continue
            turn += 1
            if turn == skip:
                skip = next(skips, -1)
                continue
            end[start], end[middle] = stop, 0
            if stop < n:
                before[stop] = start
                if (joined := word[start : end[stop]]) in rank:
                    heappush(agenda, (rank[joined], start, stop, end[stop]))
            if start:
                first = before[start]
                if (joined := word[first:stop]) in rank:
                    heappush(agenda, (rank[joined], first, start, stop))
        found, at = [], 0
        while at < n:
            piece = word[at : end[at]]
            if piece in self.ids and piece != SPACE:
                found.append(self.ids[piece])
            else:
                found += [self.byte_ids[b] for b in piece.encode()]
            at = end[at]
        return array("i", found).tobytes(), turn + 1

    def _turns(self, key: int) -> Iterator[int]:
        """The turns that a word with this key skips."""
        parts = np.arange(8)
        while self.skip_below:
            for turn in np.flatnonzero(_draws(np.uint64(key), parts) < self.skip_below).tolist():
                yield 8 * int(parts[0]) + turn
            parts += 8

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of the merge of two pieces, ``NO_PAIR`` if there is none."""
        pair = (left.astype(np.int64) << 32) + right
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where(self.pairs[at] == pair, self.pair_ranks[at], NO_PAIR)

    def _merge_together(self, pieces: np.ndarray, skips: np.ndarray) -> np.ndarray:
        """Merge equally long words, given as letters, turn by turn; pieces that went into others become -1.

        Bit ``t`` of ``skips`` tells whether a word skips the merge of its turn ``t``.
        """
        count, size = pieces.shape
        after = np.tile(np.arange(1, size + 2), (count, 1))
        before = np.tile(np.arange(-1, size), (count, 1))
        cost = np.full((count, size), NO_PAIR, dtype=np.int32)
        cost[:, :-1] = self._ranks(pieces[:, :-1].ravel(), pieces[:, 1:].ravel()).reshape(count, size - 1)
        row, turn = np.arange(count), np.uint64(0)
        while len(row):
            start = cost[row].argmin(axis=1)
            rank = cost[row, start]
            some = rank < NO_PAIR
            row, start, rank = row[some], start[some], rank[some]
            cost[row, start] = NO_PAIR
            use = (skips[row] >> turn) & np.uint64(1) == 0
            turn += np.uint64(1)
            own, start, rank = row[use], start[use], rank[use]
            gone = after[own, start]
            stop = after[own, gone]
            pieces[own, start], pieces[own, gone], cost[own, gone] = self.merged[rank], -1, NO_PAIR
            after[own, start], before[own, stop] = stop, start
            more = stop < size
            r, a, b = own[more], start[more], stop[more]
            cost[r, a] = self._ranks(pieces[r, a], pieces[r, b])
            more = start > 0
            r, b = own[more], start[more]
            a = before[r, b]
            cost[r, a] = self._ranks(pieces[r, a], pieces[r, b])
        return pieces

    def encode_texts(self, texts: list[str], seeds: list[int]) -> list[np.ndarray]:
        """The ids of each text."""
        words = [WORD.findall(" " + t) if t else [] for t in texts]
        ends = offsets(np.array([len(w) for w in words], dtype=np.int64))
        every = [w for own in words for w in own]
        if not every:
            return [np.zeros(0, dtype=np.int32)] * len(texts)
        place = np.arange(len(every)) - np.repeat(ends[:-1], np.diff(ends))
        keys = np.repeat(np.array(seeds, dtype=np.uint64), np.diff(ends)) + place.astype(np.uint64) * STEPS[1]
        word, distinct = factorize(every)
        sizes = np.array([len(w) for w in distinct])
        long = sizes > MOST_LETTERS
        letters = np.zeros((len(distinct), MOST_LETTERS), dtype=np.int32)
        points = np.frombuffer("".join(distinct[~long]).encode("utf-32-le"), dtype=np.uint32)
        letters[(np.arange(MOST_LETTERS) < sizes[:, None]) & ~long[:, None]] = self.letters[points]
        alone = (long | (letters < 0).any(axis=1))[word]

        size, skips = sizes[word], np.zeros(len(word), dtype=np.uint64)
        for part in range(8 if self.skip_below else 0):
            some = np.flatnonzero(~alone & (3 * size > 8 * part))
            bits = np.packbits(_draws(keys[some], np.array([part])) < self.skip_below, axis=1, bitorder="little")[:, 0]
            skips[some] |= bits.astype(np.uint64) << np.uint64(8 * part)
        # A word that skips none of its first turns has no more of them than it has gaps between letters.
        first = (np.uint64(1) << np.minimum(size - 1, 63).astype(np.uint64)) - np.uint64(1)
        skips[skips & first == 0] = 0

        # Each distinct pair of word and skips is a unit; its ids lie in one flat array.
        together = np.flatnonzero(~alone)
        order = together[np.lexsort((skips[together], word[together], size[together]))]
        new = np.ones(len(order), dtype=bool)
        new[1:] = (word[order[1:]] != word[order[:-1]]) | (skips[order[1:]] != skips[order[:-1]])
        unit = np.zeros(len(word), dtype=np.int64)
        unit[order] = np.cumsum(new) - 1
        units = order[new]
        ids, counts = [np.zeros(0, dtype=np.int32)], [np.zeros(0, dtype=np.int64)]
        cuts = np.flatnonzero(np.diff(size[units], prepend=0, append=0))
        for low, high in zip(cuts[:-1], cuts[1:]):
            own = units[low:high]
            pieces = self._merge_together(letters[word[own], : size[own[0]]], skips[own])
            ids.append(pieces[pieces >= 0])
            counts.append((pieces >= 0).sum(axis=1))
        single = np.flatnonzero(alone)
        unit[single] = len(units) + np.arange(len(single))
        for k in single.tolist():
            ids.append(np.frombuffer(self.encode_word(every[k], self._turns(int(keys[k])))[0], dtype=np.int32))
        counts.append(np.array([len(i) for i in ids[len(ids) - len(single) :]], dtype=np.int64))
        flat, starts = np.concatenate(ids), offsets(np.concatenate(counts))
        lengths = np.diff(starts)[unit]
        at = offsets(lengths)
        found = flat[np.arange(at[-1]) + np.repeat(starts[unit] - at[:-1], lengths)]
        return np.split(found, at[ends[1:-1]])

    def encode(self, text: str, seed: int = SEED) -> np.ndarray:
        """The ids of a text."""
        return self.encode_texts([text], [seed])[0]

    def decode(self, ids: np.ndarray) -> str:
        """The text that ``ids`` were made from."""
        return b"".join(map(self.bytes.__getitem__, ids.tolist()))[1:].decode()


@lru_cache(maxsize=4)
def dropout_encoder(path: str, dropout: float = DROPOUT) -> DropoutEncoder:
    """The encoder of a model file, loaded once in each Python worker."""
    return DropoutEncoder(path, dropout)


def encode_documents(docs: DataFrame, model_path: str, dropout: float = DROPOUT, seed: int = SEED) -> DataFrame:
    """``doc_id``, ``ids``, ``n_tokens``, and whether the ids decode to the text again."""

    def run(batches):
        encoder = dropout_encoder(model_path, dropout)
        for rows, texts in text_slices(batches, max_bytes=2 << 20):
            names = [str(i).encode() for i in rows.column("doc_id").to_pylist()]
            seeds = [xxh64_intdigest(t, xxh64_intdigest(n, seed)) for n, t in zip(names, texts)]
            ids = encoder.encode_texts([t.decode() for t in texts], seeds)
            lengths = np.array([len(i) for i in ids])
            lossless = [encoder.decode(i) == t.decode() for i, t in zip(ids, texts)]
            ends = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), pa.ListArray.from_arrays(ends, np.concatenate(ids)), pa.array(lengths), pa.array(lossless)],
                ["doc_id", "ids", "n_tokens", "lossless"],
            )

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        run, "doc_id long, ids array<int>, n_tokens long, lossless boolean"
    )


def default_model() -> str:
    """``piece_bpe_32k.model`` in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encoding_report(spark: SparkSession, base_dir: str, model_path: str | None = None) -> DataFrame:
    """Every document of ``documents`` as ids with merge dropout."""
    return encode_documents(read_table(spark, base_dir, "documents"), model_path or default_model())
