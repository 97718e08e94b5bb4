"""Benchmark questions in documents, also when their numbers, names or units were changed.

Words lose their case and outer punctuation. Numbers, capitalised names, and units
behind a number become placeholders of their type. Documents and benchmark items are
compared by windows of ``WINDOW`` such words: a document contains an item if it has
at least ``MIN_SHARE`` of the item's windows and the slots are filled consistently,
each value of the item standing for one value in the document throughout. Both are
judged for each place in the document by itself, so other copies don't count. A window of
mostly placeholders is compared together with the words beside it, up to the nearest
real ones, so lists of names or numbers don't match each other.

A capital at the start of a sentence does not tell a name from another word. Such a
word is compared both ways, and may only differ if the item uses it as a name: also
within a sentence, or never in lower case in the benchmark.

The benchmark is a stated set of questions. It is read in blocks of bounded size,
and every block is held against all documents. Null and empty texts contain
nothing. Items of fewer words than a window are compared whole, as one window of
their own length. An item with fewer than ``WINDOW`` real words is too short to be known by
its wording, so only copies with its own numbers, names and units count. A repeated
document is reported for each of its rows, a repeated item once.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from dabba.llm.batches import factorize, offsets, split_words, text_slices
from dabba.sources.tables import read_table

WINDOW = 5
MIN_SHARE = 0.8
BLOCK_BYTES = 32 << 20

NUMBER_WORDS = "one two three four five six seven eight nine ten eleven twelve twenty thirty forty fifty hundred thousand million"
UNITS = frozenset("""
    mm cm m km inch inches ft feet foot yards miles mg g kg lb lbs oz tons ml l litres liters gallons s sec seconds
    min minutes h hours days weeks months years mph kmh km/h v w kw j kj cal kcal dollars cents euros pounds percent
    degrees
""".split())
NUMBERS = frozenset(NUMBER_WORDS.split())
#: Words that begin sentences and are no names, also where a small benchmark has them only there.
OPENERS = """
    a an the this that these those he she it they we you i his her its their our your my who what when where which why how if
    in on at by for from to of with after before and but or so then there each every all some is are was were do does did can
    find given suppose let
""".split()
EDGES = re.compile(r"^[\W_]+|[\W_]+$")
NUMBER = re.compile(r"\d[\d.,/:]*(?:[a-z%°]{0,4})")
LITERAL, NUM, NAME, UNIT = range(4)
PLACEHOLDERS = np.array([0, *(xxh64_intdigest(f"<{kind}>", 1) for kind in ("number", "name", "unit"))], dtype=np.uint64)
STEP = np.uint64(0x9E3779B97F4A7C15)
UNSTEP = np.uint64(pow(int(STEP), -1, 1 << 64))
#: Tell apart windows that are compared with the words before them, and by their plain words.
LEFTWARD, PLAIN = np.uint64(0xC2B2AE3D27D4EB4F), np.uint64(0x165667B19E3779F9)


def _word_hash(lower: str) -> int:
    return xxh64_intdigest(lower, 0) | 1


def _describe(word: bytes) -> tuple[int, bool, bool, bool, bool, bool]:
    """Hash of the plain word (0: none), and whether it is a number, title-case, lower-case, a unit, or ends a sentence."""
    text = word.decode()
    plain = EDGES.sub("", text)
    lower = plain.lower()
    return (
        _word_hash(lower) if plain else 0, bool(NUMBER.fullmatch(lower)) or lower in NUMBERS,
        len(plain) > 1 and plain[0].isupper() and not plain.isupper(), plain == lower, lower in UNITS,
        text.rstrip("\"')»”*#$%&")[-1:] in (".", "!", "?", ":"),
    )


@dataclass
class Templates:
    """Plain words of many texts in one array, the placeholder type of each, and where each text begins.

    ``initial`` marks capitalised words at the start of a sentence, ``lower`` words without capitals.
    """

    words: np.ndarray
    kinds: np.ndarray
    initial: np.ndarray
    lower: np.ndarray
    starts: np.ndarray

    @classmethod
    def of(cls, texts: list[bytes]) -> Templates:
        words, counts = split_words(texts)
        if not words:
            return cls(np.zeros(0, np.uint64), np.zeros(0, np.int8), *np.zeros((2, 0), bool), np.zeros(len(texts) + 1, np.int64))
        codes, distinct = factorize(words)
        hashes, *marks = zip(*map(_describe, distinct))
        hashes = np.array(hashes, dtype=np.uint64)[codes]
        number, title, lower, unit, ends = (np.array(m)[codes] for m in marks)
        doc = np.repeat(np.arange(len(texts)), counts)
        used = hashes != 0
        hashes, number, title, lower, unit, ends, doc = (
            x[used] for x in (hashes, number, title, lower, unit, ends, doc)
        )
        first = np.ones(len(doc), dtype=bool)
        first[1:] = doc[1:] != doc[:-1]
        behind_end, behind_number = first.copy(), np.zeros(len(doc), dtype=bool)
        behind_end[1:] |= ends[:-1]
        behind_number[1:] = number[:-1] & ~first[1:]
        kinds = np.select([number, unit & behind_number, title & ~behind_end], [NUM, UNIT, NAME], LITERAL).astype(np.int8)
        return cls(hashes, kinds, title & (kinds == LITERAL), lower, offsets(np.bincount(doc, minlength=len(texts))))

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Positions at which ``length`` words of one text begin, and hashes of each such window.

        A window has a hash for each way to compare it: with sentence-initial words
        as they are or as names and, if it has few real words, with those before it,
        with those behind it, and by its plain words.
        """
        count = len(self.words) - length + 1
        if count <= 0:
            return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.uint64)
        text = np.repeat(np.arange(len(self.starts) - 1), np.diff(self.starts))
        at = np.flatnonzero(text[:count] == text[length - 1 :])
        first, last = self.starts[text[at]], self.starts[text[at] + 1]
        initials, real_words = offsets(self.initial), length // 2 + 1
        found = []
        for kinds in (self.kinds, np.where(self.initial, NAME, self.kinds)):
            real = kinds == LITERAL
            spans = _SpanHashes(np.where(real, self.words, PLACEHOLDERS[kinds]))
            before, where = offsets(real), np.flatnonzero(real)
            where = np.concatenate([np.full(real_words, -1), where, np.full(real_words, len(real))])
            end = np.maximum(at + length, where[before[at] + 2 * real_words - 1] + 1)
            begin = np.minimum(at, where[before[at + length]])
            few = before[at + length] - before[at] < real_words
            behind, ahead = end <= last, few & (begin >= first)
            if kinds is not self.kinds:
                behind &= initials[np.minimum(end, len(real))] > initials[at]
                ahead &= initials[at + length] > initials[np.maximum(begin, 0)]
            found.append((at[behind], spans.of(at[behind], end[behind])))
            found.append((at[ahead], spans.of(begin[ahead], at[ahead] + length) ^ LEFTWARD))
            if kinds is self.kinds:
                found.append((at[few], _SpanHashes(self.words).of(at[few], at[few] + length) ^ PLAIN))
        places, hashes = map(np.concatenate, zip(*found))
        return places, hashes


class _SpanHashes:
    """Hashes of any runs of ``values``, from sums over all values before each position."""

    def __init__(self, values: np.ndarray):
        self.sums = np.zeros(len(values) + 1, dtype=np.uint64)
        np.cumsum(values * self._powers(STEP, len(values)), out=self.sums[1:])
        self.shift = self._powers(UNSTEP, len(values) + 1)

    @staticmethod
    def _powers(base: np.uint64, count: int) -> np.ndarray:
        powers = np.full(count, base, dtype=np.uint64)
        powers[:1] = 1
        return np.cumprod(powers, dtype=np.uint64)

    def of(self, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
        hashes = (self.sums[end] - self.sums[begin]) * self.shift[begin]
        hashes = (hashes ^ (hashes >> np.uint64(29))) * STEP
        return hashes ^ (hashes >> np.uint64(32))


@dataclass
class Benchmark:
    """Windows of a block of benchmark items, sorted by hash, for one window length.

    ``slots`` marks the words that may differ, ``fixed`` sentence-initial words that may not,
    and ``short`` items that count only with their own values.
    """

    length: int
    item_ids: list[int | None]
    templates: Templates
    slots: np.ndarray
    fixed: np.ndarray
    hashes: np.ndarray
    items: np.ndarray
    places: np.ndarray
    sizes: np.ndarray
    short: np.ndarray

    @classmethod
    def of(cls, items: list[tuple[int | None, str]], length: int, ordinary: np.ndarray) -> Benchmark:
        """An index of ``items``; ``ordinary`` has the hashes of words that are no names by themselves."""
        templates = Templates.of([text.encode() for _, text in items])
        in_item = templates.words + np.repeat(np.arange(len(items), dtype=np.uint64), np.diff(templates.starts)) * STEP
        named = np.isin(in_item, in_item[templates.kinds == NAME]) | ~np.isin(templates.words, ordinary)
        places, hashes = templates.windows(length)
        order = np.argsort(hashes, kind="stable")
        owner = np.searchsorted(templates.starts, places, side="right") - 1
        slots = (templates.kinds != LITERAL) | (templates.initial & named)
        real_words = np.diff(offsets(~slots)[templates.starts])
        return cls(length, [i for i, _ in items], templates, slots, templates.initial & ~named, hashes[order], owner[order],
                   places[order], np.diff(templates.starts) - length + 1, real_words < WINDOW)

    def find(self, docs: Templates) -> list[tuple[int, int, float, bool]]:
        """Text, item, share of the item's windows, and whether all its values are unchanged, for every item contained."""
        at, hashes = docs.windows(self.length)
        low = np.searchsorted(self.hashes, hashes)
        hit = np.flatnonzero(self.hashes[np.minimum(low, len(self.hashes) - 1)] == hashes) if len(self.hashes) else []
        if not len(hit):
            return []
        runs = np.searchsorted(self.hashes, hashes[hit], side="right") - low[hit]
        row = np.repeat(low[hit], runs) + np.arange(runs.sum()) - np.repeat(np.cumsum(runs) - runs, runs)
        place, own = np.repeat(at[hit], runs), self.places[row]
        fits = np.ones(len(row), dtype=bool)
        for k in range(self.length):
            fits &= ~self.fixed[own + k] | (self.templates.words[own + k] == docs.words[place + k])
        place, item, own = place[fits], self.items[row[fits]], own[fits]
        text = np.searchsorted(docs.starts, place, side="right") - 1
        pairs = text * len(self.item_ids) + item
        order = np.argsort(pairs, kind="stable")
        pairs, place, own = pairs[order], place[order], own[order]
        cuts = np.flatnonzero(np.diff(pairs, prepend=-1))
        enough = np.diff(np.append(cuts, len(pairs))) >= MIN_SHARE * self.sizes[pairs[cuts] % len(self.item_ids)]
        ends = np.append(cuts[1:], len(pairs))
        found = []
        for low, high in zip(cuts[enough].tolist(), ends[enough].tolist()):
            d, i = divmod(int(pairs[low]), len(self.item_ids))
            copy = self._best_copy(docs, place[low:high], own[low:high], int(self.sizes[i]))
            if copy and (copy[1] or not self.short[i]):
                found.append((d, i, *copy))
        return found

    def _best_copy(self, docs: Templates, places: np.ndarray, own: np.ndarray, size: int) -> tuple[float, bool] | None:
        """Largest share of an item's ``size`` windows in one place of a text, and whether some copy has the item's values.

        A copy is looked for around each distance between text and item that
        windows have. Words put in or left out change the distance, by less than
        the item's length; each window counts where its distance is nearest.
        """
        shift = places - own
        order = np.argsort(shift, kind="stable")
        shift, places, own = shift[order], places[order], own[order]
        centres, uses = np.unique(shift, return_counts=True)
        reach = size + self.length - 2
        low, high = np.searchsorted(shift, centres - reach), np.searchsorted(shift, centres + reach, side="right")
        best, verbatim = 0.0, False
        for c in np.argsort(-uses, kind="stable").tolist():
            if high[c] - low[c] < MIN_SHARE * size:
                continue
            near = slice(low[c], high[c])
            order = np.lexsort((np.abs(shift[near] - centres[c]), own[near])) + low[c]
            order = order[np.diff(own[order], prepend=-1) > 0]
            share = len(order) / size
            if share < MIN_SHARE:
                continue
            same, consistent = self._slots(docs, places[order], own[order])
            if consistent:
                best, verbatim = max(best, share), verbatim or same
                if best == 1 and verbatim:
                    break
        return (best, verbatim) if best else None

    def _slots(self, docs: Templates, places: np.ndarray, own: np.ndarray) -> tuple[bool, bool]:
        """Whether slots hold the item's own values, and whether they are filled consistently.

        They are if nearly all hold the item's own values, or if values that the
        item repeats have one counterpart in nearly all their places.
        """
        counterparts: dict[int, Counter] = defaultdict(Counter)
        unchanged: dict[int, bool] = {}
        inside = np.arange(self.length)
        a, b = (own[:, None] + inside).ravel(), (places[:, None] + inside).ravel()
        slot = self.slots[a]
        for a, b in set(zip(a[slot].tolist(), b[slot].tolist())):
            value, there = int(self.templates.words[a]), int(docs.words[b])
            counterparts[value][there] += 1
            unchanged[a] = unchanged.get(a, False) or value == there
        repeated = [c for c in counterparts.values() if c.total() > 1]
        kept = sum(max(c.values()) for c in repeated)
        verbatim = sum(unchanged.values()) >= MIN_SHARE * len(unchanged)
        return all(unchanged.values()), verbatim or kept >= MIN_SHARE * sum(c.total() for c in repeated)


def benchmark_blocks(benchmark: DataFrame, block_bytes: int = BLOCK_BYTES):
    """The benchmark's items in blocks of about ``block_bytes`` of text, each as one index per window length."""
    items = benchmark.where("text IS NOT NULL").select(F.col("item_id").cast("long").alias("item_id"), "text")
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-total // block_bytes)
    for b in range(blocks):
        own = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == b)
        by_length = defaultdict(list)
        rows = sorted({(r.item_id, r.text) for r in own.collect()}, key=str)
        words = Templates.of([text.encode() for _, text in rows])
        ordinary = np.union1d(words.words[words.lower], np.array([_word_hash(w) for w in OPENERS], dtype=np.uint64))
        for item_id, text in rows:
            if n := len(Templates.of([text.encode()]).words):
                by_length[min(n, WINDOW)].append((item_id, text))
        yield [Benchmark.of(items_, n, ordinary) for n, items_ in by_length.items()]


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row for each document and benchmark item it contains.

    ``share`` is the part of the item's windows found in one place, and ``verbatim``
    tells whether a copy has the item's numbers, names and units unchanged.
    """
    schema = pa.schema([("doc_id", pa.int64()), ("item_id", pa.int64()), ("share", pa.float64()), ("verbatim", pa.bool_())])
    ddl = "doc_id long, item_id long, share double, verbatim boolean"

    def search(indexes: list[Benchmark]):
        def run(batches):
            for rows, texts in text_slices(batches):
                templates, ids = Templates.of(texts), rows.column("doc_id").to_pylist()
                found = [(ids[d], b.item_ids[i], share, same) for b in indexes for d, i, share, same in b.find(templates)]
                if found:
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*found), schema)], schema=schema)

        return run

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    found = docs.sparkSession.createDataFrame([], ddl)
    for indexes in benchmark_blocks(benchmark):
        found = found.union(texts.mapInArrow(search(indexes), ddl))
    return found


def drop_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that contain no benchmark item, with all their columns."""

    def clean(indexes: list[Benchmark]):
        def run(batches):
            for rows, texts in text_slices(batches):
                templates, keep = Templates.of(texts), np.ones(len(texts), dtype=bool)
                for b in indexes:
                    keep[[d for d, *_ in b.find(templates)]] = False
                yield rows.filter(pa.array(keep))

        return run

    for indexes in benchmark_blocks(benchmark):
        docs = docs.mapInArrow(clean(indexes), docs.schema)
    return docs


def leak_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Items of ``benchmark`` contained in ``documents``."""
    return find_leaks(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))
