"""Passages that also stand in a document with a smaller doc_id.

A window is a fixed number of consecutive symbols (bytes or words) of one text. The
search works in steps that each shuffle a small part of the texts:

1. Texts are packed into blocks, written once to files in the shared folder. From then
   on only rows that tell where a block lies are joined; tasks read the texts themselves.
2. Each window is represented by its anchor, the short run of symbols in it with
   the smallest hash. Equal windows have equal anchors. Anchors meet by hash, which
   shows those that more than one document has.
3. For shared anchors, the stretch of text that holds all their windows is told to the
   bucket of that anchor by a hash. A block tells each stretch once, for its smallest
   doc_id; the block's other documents with the same stretch repeat it anyway. Each
   bucket settles equal stretches at once.
4. Where stretches of one anchor differ, each is sent once, and a resolver finds the
   windows they have in common.
5. The answers return to the blocks, which cover the repeated windows.

An anchor that very many stretches have, such as a common phrase, is split: each of its
windows goes to a bucket by a hash of the whole window. Equal windows still meet there, and
no task or resolver gets all surroundings of a phrase.

Buckets hold a bounded amount of text each, so their number grows with the texts. The
number of partitions does not grow beyond ``PARTITIONS``; a task takes its buckets in turn.

A window is judged on the texts as given. Rows that repeat a doc_id do not count
as smaller than each other, and a null doc_id counts as the largest.
"""

from __future__ import annotations

import uuid
from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dabba.llm.batches import materialise, offsets, text_slices
from dabba.llm.storage import open_input, open_output
from dabba.session import run_dir

BLOCK_BYTES = 4 << 20
BUCKET_BYTES = 2 << 20
PARTITIONS = 1 << 15
#: Symbols that are hashed, or compared by a resolver, at a time; an anchor's stretches stay together.
PIECE = 1 << 19
#: An anchor is split from ``CROWDED`` counts on: one for each block that has it, and one for every ``CROWD`` uses there.
CROWD = 8
CROWDED = 256
NO_DOC = np.iinfo(np.int64).max
FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93,
                    0xA0761D6478BD642F, 0xE7037ED1A0B428DB, 0x8EBC6AF09C88C6E3], dtype=np.uint64)

#: Removed windows of each distinct stretch of one anchor or of many: (stretch, first window, end).
Ranges = list[tuple[int, int, int]]
#: Takes stretches, the smallest doc_id of each, and the number of its anchor.
Resolver = Callable[[list[np.ndarray], np.ndarray, np.ndarray], Ranges]


@dataclass(frozen=True)
class Alphabet:
    """How texts become symbols: all symbols of many texts in one array, and the number of each text."""

    symbols: Callable[[list[bytes]], tuple[np.ndarray, np.ndarray]]
    kind: np.dtype
    window: int
    anchor: int


def run_hashes(symbols: np.ndarray, length: int) -> np.ndarray:
    """A hash of the ``length`` symbols from each position on, from hashes of doubled lengths."""
    power = (symbols.astype(np.uint64) + np.uint64(1)) * FACTORS[0]
    power ^= power >> np.uint64(32)
    done, reach, total = 0, 1, None
    for factor in FACTORS:
        if length & reach:
            part = power[done : done + len(symbols) - length + 1]
            total = part.copy() if total is None else (total * factor) ^ part
            done += reach
        reach *= 2
        if reach > length:
            break
        power = power[: len(power) - reach // 2] * factor + power[reach // 2 :]
        power ^= power >> np.uint64(29)
    total *= FACTORS[1]
    return total ^ (total >> np.uint64(31))


def stretch_hashes(symbols: np.ndarray, first: np.ndarray, windows: np.ndarray, window: int) -> np.ndarray:
    """A hash of each stretch, from those of its first and last window: all its windows have one anchor, so these two cover it."""
    if not len(first):
        return np.zeros(0, dtype=np.uint64)
    whole = np.concatenate([run_hashes(symbols[a : a + PIECE + window - 1], window) for a in range(0, len(symbols) - window + 1, PIECE)])
    total = whole[first] * FACTORS[2]
    total = ((total ^ (total >> np.uint64(31))) + whole[first + windows - 1]) * FACTORS[3]
    total = ((total ^ (total >> np.uint64(29))) + windows.astype(np.uint64)) * FACTORS[4]
    return total ^ (total >> np.uint64(32))


def anchors(symbols: np.ndarray, starts: np.ndarray, alphabet: Alphabet) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Anchors of all windows: hash, text, first window and number of windows of each anchor."""
    window, length = alphabet.window, alphabet.anchor
    count = len(symbols) - window + 1
    none = np.zeros(0, dtype=np.int64)
    if count <= 0:
        return none.astype(np.uint64), none, none, none
    text = np.repeat(np.arange(len(starts) - 1, dtype=np.int32), np.diff(starts))
    found = []
    for low in range(0, count, PIECE):  # an anchor whose windows lie in two pieces counts as two
        own = run_hashes(symbols[low : min(low + PIECE, count) + window - 1], length)
        least = (own >> np.uint64(32) << np.uint64(32)) | np.arange(len(own), dtype=np.uint64)
        span, reach = window - length + 1, 1
        while reach < span:
            step = min(reach, span - reach)
            least = np.minimum(least[:-step], least[step:])
            reach += step
        high = low + len(least)
        at = np.flatnonzero(text[low:high] == text[low + window - 1 : high + window - 1])
        anchor = (least[at] & np.uint64(0xFFFFFFFF)).astype(np.int64)
        first = np.flatnonzero(np.diff(anchor, prepend=-1))
        begin = at[first] + low
        found.append((own[anchor[first]], text[begin].astype(np.int64), begin, np.diff(np.append(first, len(anchor)))))
    hashes, owner, begin, windows = map(np.concatenate, zip(*found))
    return hashes, owner, begin, windows


BLOCKS = "block long, doc_ids array<long>, sizes array<long>, path string, start long, length long"


def pack_blocks(docs: DataFrame) -> DataFrame:
    """``block``, ``doc_ids`` and ``sizes`` of runs of documents, and where their compressed texts lie.

    Each task writes its blocks to one file of its own, so an attempt that fails leaves
    a file that no row names.
    """
    folder = run_dir(docs.sparkSession, "texts")

    def run(batches):
        packer, path, out, start = zstandard.ZstdCompressor(level=1), f"{folder}/{uuid.uuid4().hex}.zst", None, 0
        try:
            for rows, texts in text_slices(batches, max_bytes=BLOCK_BYTES):
                out = out or open_output(path)
                packed = packer.compress(b"".join(texts))
                out.write(packed)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([rows.column("at")[0].as_py()]), pa.array([rows.column("doc_id").to_pylist()], pa.list_(pa.int64())),
                     pa.array([[len(t) for t in texts]], pa.list_(pa.int64())), pa.array([path]), pa.array([start]), pa.array([len(packed)])],
                    ["block", "doc_ids", "sizes", "path", "start", "length"],
                )
                start += len(packed)
        finally:
            if out:
                out.close()

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.monotonically_increasing_id().alias("at"))
    return materialise(rows.mapInArrow(run, BLOCKS), "blocks")


def open_blocks(batches) -> Iterator[tuple[dict, list[bytes], np.ndarray]]:
    """Each block's row, its texts, and its doc_ids with ``NO_DOC`` for null."""
    for batch in batches:
        for i in range(batch.num_rows):
            row = {name: batch.column(name)[i] for name in batch.schema.names}
            ends = offsets(row["sizes"].values.to_numpy())
            with open_input(row["path"].as_py()) as file:
                packed = file.read_at(row["length"].as_py(), row["start"].as_py())
            data = zstandard.ZstdDecompressor().decompress(packed)
            ids = row["doc_ids"].values.fill_null(NO_DOC).to_numpy()
            yield row, [data[a:b] for a, b in zip(ends, ends[1:])], ids


def in_buckets(rows: DataFrame, buckets: int) -> DataFrame:
    """``rows`` with those of a bucket one after another in one partition."""
    return rows.repartition(min(buckets, PARTITIONS), "bucket").sortWithinPartitions("bucket")


def by_block(rows: DataFrame, buckets: int) -> DataFrame:
    """``rows`` dealt by block, so that a task reads the texts of a few blocks however small their rows are."""
    return rows.repartition(min(-(-buckets // 8), PARTITIONS), "block")


def each_bucket(batches) -> Iterator[Iterator[dict]]:
    """The rows of one bucket after another."""
    for _, rows in groupby((r for b in batches for r in b.to_pylist()), itemgetter("bucket")):
        yield rows


def _by_bucket(buckets: np.ndarray) -> Iterator[tuple[int, slice]]:
    cuts = np.flatnonzero(np.concatenate([[True], buckets[1:] != buckets[:-1]])) if len(buckets) else []
    for a, b in zip(cuts, [*cuts[1:], len(buckets)]):
        yield int(buckets[a]), slice(a, b)


def _bucket(hashes: np.ndarray, buckets: int) -> np.ndarray:
    return (hashes >> np.uint64(34)) % np.uint64(buckets)


def shared_anchors(blocks: DataFrame, alphabet: Alphabet, buckets: int) -> DataFrame:
    """``block``, ``shared``: hashes of its anchors that several documents have, and ``crowded``: those to be split.

    A block sends an anchor once, or twice if two of its documents have it. The
    lower half of a hash is enough: anchors are compared within a bucket, whose
    size is bounded, and one taken for shared by chance only sends a stretch too many.
    """

    def send(batches):
        for row, texts, ids in open_blocks(batches):
            symbols, counts = alphabet.symbols(texts)
            hashes, text, _, _ = anchors(symbols, offsets(counts), alphabet)
            order = np.lexsort((ids[text], hashes))
            hashes, owner = hashes[order], ids[text][order]
            new = np.ones(len(hashes), dtype=bool)
            new[1:] = hashes[1:] != hashes[:-1]
            other = np.zeros(len(hashes), dtype=bool)
            other[1:] = ~new[1:] & (owner[1:] != owner[:-1])
            twice = np.unique(hashes[other])
            crowds = np.repeat(hashes[new], np.diff(np.append(np.flatnonzero(new), len(new))) // CROWD)
            crowd_bucket = _bucket(crowds, buckets)
            sent = np.concatenate([hashes[new], twice])
            bucket = _bucket(sent, buckets)
            order = np.lexsort((sent, bucket))
            sent, bucket = sent[order], bucket[order]
            order = np.argsort(crowd_bucket, kind="stable")
            crowds, crowd_bucket = crowds[order], crowd_bucket[order]
            more = {b: crowds[own].astype(np.uint32).tobytes() for b, own in _by_bucket(crowd_bucket)}
            rows = [(b, row["block"].as_py(), sent[own].astype(np.uint32).tobytes(), more.get(b, b"")) for b, own in _by_bucket(bucket)]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], ["bucket", "block", "hashes", "crowds"])

    def match(batches):
        for bucket in each_bucket(batches):
            rows = [(r["block"], r["hashes"], r["crowds"]) for r in bucket]
            hashes = np.concatenate([np.frombuffer(h, dtype=np.uint32) for _, h, _ in rows])
            ends = offsets([len(h) // 4 for _, h, _ in rows])
            order = np.argsort(hashes)
            same = hashes[order[1:]] == hashes[order[:-1]]
            shared = np.zeros(len(hashes), dtype=bool)
            shared[order[1:][same]] = shared[order[:-1][same]] = True
            begins = np.flatnonzero(np.concatenate([[True], ~same]))
            values, uses = hashes[order[begins]], np.diff(np.append(begins, len(hashes)))
            more, counts = np.unique(np.frombuffer(b"".join(c for *_, c in rows), dtype=np.uint32), return_counts=True)
            uses[np.searchsorted(values, more)] += counts
            crowded = values[uses >= CROWDED]
            found = []
            for (block, *_), a, b in zip(rows, ends, ends[1:]):
                own = hashes[a:b][shared[a:b]]
                found.append((block, own.tobytes(), own[np.isin(own, crowded)].tobytes() if len(crowded) else b""))
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*found)], ["block", "shared", "crowded"])

    return (
        in_buckets(by_block(blocks, buckets).mapInArrow(send, "bucket long, block long, hashes binary, crowds binary"), buckets)
        .mapInArrow(match, "block long, shared binary, crowded binary")
        .groupBy("block").agg(F.collect_list("shared").alias("shared"), F.collect_list("crowded").alias("crowded"))
    )


def _packed(values: np.ndarray) -> bytes:
    """Numbers, or rows of them, that mostly rise, as compressed differences."""
    return zstandard.ZstdCompressor(level=1).compress(np.diff(values.astype(np.int64), axis=0, prepend=0).tobytes())


def _unpacked(data: bytes, width: int = 1) -> np.ndarray:
    steps = np.frombuffer(zstandard.ZstdDecompressor().decompress(data), dtype=np.int64)
    return np.cumsum(steps.reshape(-1, width), axis=0) if width > 1 else np.cumsum(steps)


def _tables(parts: list[bytes] | None, width: int) -> np.ndarray:
    return np.concatenate([np.zeros((0, width), dtype=np.int64), *(_unpacked(p, width) for p in parts or [])])


def _rows(rows: list[tuple], names: list[str]) -> pa.RecordBatch:
    """Rows of whole numbers and of binary columns; the latter come last and may be null."""
    columns = [pa.array(c, pa.int64() if isinstance(c[0], int) else pa.binary()) for c in zip(*rows)]
    return pa.RecordBatch.from_arrays(columns, names)


TOLD = ["bucket", "block", "anchors", "contents", "numbers", "docs", "windows"]


def tell_stretches(blocks: DataFrame, shared: DataFrame, alphabet: Alphabet, buckets: int) -> DataFrame:
    """Hashes of the stretches around shared anchors by ``bucket``, and a row per block, without ``anchors``, that tells where they stand.

    That row holds windows repeated within the block (``docs``: first and end),
    and for each stretch told its number and first window (``numbers``). It may go to any bucket.
    """

    def run(batches):
        for row, texts, ids in open_blocks(batches):
            known, crowded = (np.frombuffer(b"".join(row[c].as_py()), dtype=np.uint32) for c in ("shared", "crowded"))
            symbols, counts = alphabet.symbols(texts)
            hashes, text, first, windows = anchors(symbols, offsets(counts), alphabet)
            use = np.flatnonzero(np.isin(hashes.astype(np.uint32), known))
            use = use[np.argsort(ids[text[use]], kind="stable")]
            hashes, owner, first, windows = hashes[use], ids[text[use]], first[use], windows[use]
            split = np.isin(hashes.astype(np.uint32), crowded)
            if split.any():  # into single windows
                parts = np.where(split, windows, 1)
                whole = np.repeat(np.arange(len(use)), parts)
                first = first[whole] + np.arange(len(whole)) - np.repeat(np.cumsum(parts) - parts, parts)
                windows = np.where(split, 1, windows)[whole]
                hashes, owner, split = hashes[whole], owner[whole], split[whole]
            contents = stretch_hashes(symbols, first, windows, alphabet.window)
            hashes = np.where(split, contents, hashes)
            # Equal stretches get one number, in the order in which they first come; the first has the smallest doc_id.
            _, told, number = np.unique(contents, return_index=True, return_inverse=True)
            place = np.argsort(told)
            number, told = np.argsort(place)[number], told[place]
            repeat = owner[told[number]] < owner
            block = row["block"].as_py()
            places = np.column_stack([number, first])[~repeat]
            repeats = np.column_stack([first, first + windows])[repeat]
            anywhere = int(_bucket(np.array([block], dtype=np.uint64) * FACTORS[0], buckets)[0])
            out = [(anywhere, block, None, None, _packed(places), _packed(repeats), None)]
            bucket = _bucket(hashes[told], buckets)
            order = np.argsort(bucket, kind="stable")
            for b, own in _by_bucket(bucket[order]):
                chosen = order[own]
                at = told[chosen]
                out.append((b, block, hashes[at].astype(np.uint32).tobytes(), contents[at].tobytes(),
                            _packed(chosen), _packed(owner[at]), _packed(windows[at])))
            yield _rows(out, TOLD)

    known = by_block(blocks, buckets).join(by_block(shared, buckets), "block")
    return known.mapInArrow(run, "bucket long, block long, " + ", ".join(f"{c} binary" for c in TOLD[2:]))


def settle_equal(told: DataFrame, buckets: int) -> DataFrame:
    """``block`` with ``places`` and ``repeats`` as told, or with an ``answer`` and ``differing``.

    An answer holds stretches by number, and the first and end of windows that a smaller
    doc_id has too: here all windows. ``differing`` holds bucket, anchor, number,
    windows and doc_id of stretches whose anchor has others too.
    """

    def run(batches):
        for rows in each_bucket(batches):
            sent, out = [], []
            for r in rows:
                if r["anchors"] is None:
                    out.append((r["block"], None, None, r["numbers"], r["docs"]))
                else:
                    sent.append(r)
            if sent:
                key = np.concatenate([np.frombuffer(r["anchors"], dtype=np.uint32) for r in sent]).astype(np.int64)
                content = np.concatenate([np.frombuffer(r["contents"], dtype=np.uint64) for r in sent])
                number, doc, windows = (np.concatenate([_unpacked(r[c]) for r in sent]) for c in ("numbers", "docs", "windows"))
                source = np.repeat(np.arange(len(sent)), [len(r["anchors"]) // 4 for r in sent])
                order = np.lexsort((doc, content, key))
                new_key = np.diff(key[order], prepend=-1) != 0
                new = new_key | np.concatenate([[True], content[order[1:]] != content[order[:-1]]])
                least = doc[order[new]][np.cumsum(new) - 1]
                kinds = np.add.reduceat(new.astype(np.int64), np.flatnonzero(new_key))[np.cumsum(new_key) - 1]
                repeated, several = np.zeros(len(key), dtype=bool), np.zeros(len(key), dtype=bool)
                repeated[order], several[order] = least < doc[order], kinds > 1
                several &= ~repeated
                answer = np.column_stack([number, np.zeros_like(number), windows])
                differing = np.column_stack([np.full(len(key), sent[0]["bucket"]), key, number, windows, doc])
                ends = np.searchsorted(source, np.arange(len(sent) + 1))
                for r, a, b in zip(sent, ends, ends[1:]):
                    whole, open_ = answer[a:b][repeated[a:b]], differing[a:b][several[a:b]]
                    if len(whole) or len(open_):
                        out.append((r["block"], _packed(whole) if len(whole) else None, _packed(open_) if len(open_) else None, None, None))
            if out:
                yield _rows(out, ["block", "answer", "differing", "places", "repeats"])

    return in_buckets(told, buckets).mapInArrow(run, "block long, answer binary, differing binary, places binary, repeats binary")


STRETCHES = ["bucket", "block", "anchors", "numbers", "docs", "sizes", "symbols"]


def differing_stretches(blocks: DataFrame, alphabet: Alphabet) -> DataFrame:
    """The symbols of stretches that differ from others of their anchor, by ``bucket``."""

    def run(batches):
        for row, texts, _ in open_blocks(batches):
            symbols, _ = alphabet.symbols(texts)
            places = _unpacked(row["places"].as_py(), 2)
            numbers, at = np.unique(places[:, 0], return_index=True)
            wanted = _tables(row["differing"].as_py(), 5)
            wanted = wanted[np.argsort(wanted[:, 0], kind="stable")]
            first = places[at[np.searchsorted(numbers, wanted[:, 2])], 1]
            data, size, out = symbols.tobytes(), symbols.dtype.itemsize, []
            begin, end = first * size, (first + wanted[:, 3] + alphabet.window - 1) * size
            for b, own in _by_bucket(wanted[:, 0]):
                _, anchor, number, _, doc = wanted[own].T
                out.append((b, row["block"].as_py(), anchor.astype(np.uint64).tobytes(), _packed(number), _packed(doc), _packed(end[own] - begin[own]),
                            zstandard.ZstdCompressor(level=1).compress(b"".join(data[x:y] for x, y in zip(begin[own].tolist(), end[own].tolist())))))
            yield _rows(out, STRETCHES)

    return blocks.where("size(differing) > 0").mapInArrow(run, "bucket long, block long, " + ", ".join(f"{c} binary" for c in STRETCHES[2:]))


def settle(found: DataFrame, alphabet: Alphabet, resolver: Resolver, buckets: int) -> DataFrame:
    """``block`` and ``answer``: for differing stretches by number, the first and end of windows that a smaller doc_id has too."""

    def answers_of(rows: list[dict]) -> dict[int, list[int]]:
        blocks, numbers, docs, keys, contents = [], [], [], [], []
        for row in rows:
            data = zstandard.ZstdDecompressor().decompress(row["symbols"])
            ends = offsets(_unpacked(row["sizes"])).tolist()
            contents += [data[a:b] for a, b in zip(ends, ends[1:])]
            numbers.append(_unpacked(row["numbers"]))
            docs.append(_unpacked(row["docs"]))
            keys.append(np.frombuffer(row["anchors"], dtype=np.uint64))
            blocks.append(np.full(len(numbers[-1]), row["block"]))
        blocks, numbers, docs, keys = map(np.concatenate, (blocks, numbers, docs, keys))
        distinct: dict[bytes, int] = {}
        code = np.array([distinct.setdefault(c, len(distinct)) for c in contents])
        least = np.full(len(distinct), NO_DOC)
        np.minimum.at(least, code, docs)
        key = np.zeros(len(distinct), dtype=np.uint64)
        key[code] = keys
        size = np.array([len(c) for c in distinct]) // alphabet.kind.itemsize - alphabet.window + 1
        # Stretches that are the only one of their anchor have nothing else to share windows with.
        _, anchor, uses = np.unique(key, return_inverse=True, return_counts=True)
        open_ = np.flatnonzero(uses[anchor] > 1)
        texts = list(distinct)
        partial = defaultdict(list)
        open_ = open_[np.argsort(anchor[open_], kind="stable")]
        begins = np.flatnonzero(np.diff(anchor[open_], prepend=-1))
        piece = offsets(size[open_] + alphabet.window)[begins] // PIECE
        cuts = begins[np.flatnonzero(np.diff(piece, prepend=-1))].tolist()
        for start, stop in zip(cuts, [*cuts[1:], len(open_)]):
            own = open_[start:stop]
            for stretch, a, b in resolver([np.frombuffer(texts[i], dtype=alphabet.kind) for i in own], least[own], anchor[own]):
                partial[int(own[stretch])].append((a, b))
        answers = defaultdict(list)
        for block, number, doc, c in zip(blocks.tolist(), numbers.tolist(), docs.tolist(), code.tolist()):
            for a, b in [(0, int(size[c]))] if least[c] < doc else partial.get(c, ()):
                answers[block] += (number, a, b)
        return answers

    def run(batches):
        for rows in each_bucket(batches):
            if answers := answers_of(list(rows)):
                yield _rows([(b, _packed(np.array(a).reshape(-1, 3))) for b, a in answers.items()], ["block", "answer"])

    return in_buckets(found, buckets).mapInArrow(run, "block long, answer binary")


def repeated_passages(docs: DataFrame, alphabet: Alphabet, resolver: Resolver) -> DataFrame:
    """Blocks of documents with ``places`` and ``answers``, from which ``covered`` tells the repeated symbols."""
    blocks = pack_blocks(docs)
    total = blocks.agg(F.sum(F.aggregate("sizes", F.lit(0).cast("long"), lambda a, b: a + b))).first()[0] or 0
    buckets = max(1, -(-total // BUCKET_BYTES))
    shared = materialise(shared_anchors(blocks, alphabet, buckets), "shared_anchors")
    equal = materialise(settle_equal(tell_stretches(blocks, shared, alphabet, buckets), buckets), "equal_stretches")
    known = by_block(blocks, buckets).join(
        by_block(equal, buckets).groupBy("block").agg(
            F.collect_list("answer").alias("answers"), F.collect_list("differing").alias("differing"),
            F.first("places", True).alias("places"), F.first("repeats", True).alias("repeats"),
        ), "block", "left",
    )
    partly = materialise(settle(differing_stretches(known, alphabet), alphabet, resolver, buckets), "answers")
    return known.drop("differing").join(
        by_block(partly, buckets).groupBy("block").agg(F.collect_list("answer").alias("partly")), "block", "left"
    )


def covered(row: dict, count: int, window: int) -> np.ndarray:
    """Which of a block's ``count`` symbols lie in a repeated window."""

    places, repeats = ([row[c].as_py()] if row[c].is_valid else [] for c in ("places", "repeats"))
    places, spans = _tables(places, 2), [_tables(repeats, 2)]
    answers = _tables([*(row["answers"].as_py() or []), *(row["partly"].as_py() or [])], 3)
    if len(answers):
        places = places[np.argsort(places[:, 0], kind="stable")]
        low, high = (np.searchsorted(places[:, 0], answers[:, 0], side=s) for s in ("left", "right"))
        runs = high - low
        at = np.repeat(low, runs) + np.arange(runs.sum()) - np.repeat(np.cumsum(runs) - runs, runs)
        spans.append(places[at, 1][:, None] + np.repeat(answers[:, 1:], runs, axis=0))
    spans = np.concatenate(spans)
    edges = np.bincount(spans[:, 0], minlength=count + 1) - np.bincount(spans[:, 1] + window - 1, minlength=count + 1)
    return np.cumsum(edges[:count]) > 0
