"""Near duplicates by SimHash, found with a generalised pigeonhole index.

A fingerprint has a bit for each bit of a 64-bit hash, set where more than half
of the document's shingles have it set. Documents whose fingerprints differ in
at most ``MAX_BITS`` bits are linked, and linked documents form components.

Search works on distinct fingerprints. Correlated bits go to the same partition
of the 64. If thresholds of the partitions sum to ``MAX_BITS`` less the number of
partitions plus one, two fingerprints in reach are within the threshold of one
partition at least. Dynamic programming picks the thresholds with the least
expected work from counts over all fingerprints; a partition may have none at
all. Fingerprints then meet in buckets of one partition's value, those of a
positive threshold also in the buckets of all values in its reach, and every
pair of a bucket is verified on the whole fingerprints.

Null, empty and blank texts have fingerprint 0 and are linked like any other.
Texts of fewer words than a shingle are one shingle. Null doc_ids take part but
never name a component; one without any doc_id has a null ``component_id``.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType
from xxhash import xxh64_intdigest

from dabba.llm.batches import materialise, offsets, text_slices
from dabba.llm.components import component_roots
from dabba.sources.tables import read_table

SHINGLE = 3
MAX_BITS = 3
SEED = 42
#: Buckets with more fingerprints are split by their other bits.
BUCKET_ROWS = 20_000


def simhash(texts: list[bytes], shingle: int = SHINGLE) -> np.ndarray:
    """Fingerprints of texts as unsigned 64-bit numbers."""
    hashes, counts = [], np.zeros(len(texts), dtype=np.int64)
    for i, text in enumerate(texts):
        words = text.lower().split()
        if len(words) <= shingle:
            own = [xxh64_intdigest(b" ".join(words), SEED)] if words else []
        else:
            own = [xxh64_intdigest(b" ".join(s), SEED) for s in zip(*(words[k:] for k in range(shingle)))]
        hashes += own
        counts[i] = len(own)
    prints = np.zeros(len(texts), dtype=np.uint64)
    some = np.flatnonzero(counts)
    if len(some):
        bits = np.unpackbits(np.array(hashes, dtype=">u8").view(np.uint8).reshape(-1, 8), axis=1)
        ones = np.add.reduceat(bits, offsets(counts[some])[:-1], axis=0, dtype=np.int32)
        major = np.packbits(2 * ones > counts[some][:, None], axis=1)
        prints[some] = major.view(">u8").ravel()
    return prints


def fingerprints(docs: DataFrame, shingle: int = SHINGLE) -> DataFrame:
    """``doc_id`` and the fingerprint ``print``, a long with the same bits."""

    def run(batches):
        for rows, texts in text_slices(batches, max_bytes=4 << 20):
            prints = simhash(texts, shingle).view(np.int64)
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.array(prints)], ["doc_id", "print"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, "doc_id long, print long")


@dataclass(frozen=True)
class Part:
    """Bits of a partition, and how many may differ; -1 leaves the partition out."""

    bits: tuple[int, ...]
    threshold: int = 0

    @property
    def mask(self) -> int:
        return sum(1 << b for b in self.bits)


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def bit_counts(prints: DataFrame) -> np.ndarray:
    """How many fingerprints have each pair of bits set; on the diagonal, each bit."""

    def run(batches):
        total = np.zeros((64, 64))
        for batch in batches:
            data = batch.column("print").to_numpy().view(np.uint64)
            bits = ((data[:, None] >> np.arange(64, dtype=np.uint64)) & np.uint64(1)).astype(np.float32)
            total += bits.T @ bits
        at = np.arange(64 * 64)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total.ravel())], ["at", "n"])

    sums = prints.select("print").mapInArrow(run, "at long, n double").groupBy("at").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(64 * 64)
    counts[sums["at"]] = sums["n"]
    return counts.reshape(64, 64)


def group_bits(counts: np.ndarray, total: int, parts: int) -> list[Part]:
    """Partitions of near equal width; each takes in the free bits most correlated with its own."""
    share = np.diag(counts) / max(1, total)
    spread = np.sqrt(np.maximum(share * (1 - share), 1e-9))
    alike = np.abs(counts / max(1, total) - np.outer(share, share)) / np.outer(spread, spread)
    np.fill_diagonal(alike, 0)
    free, found = list(range(64)), []
    for k in range(parts):
        own = [max(free, key=lambda b: alike[b, free].max())]
        free.remove(own[0])
        while len(own) < (64 + k) // parts:
            own.append(max(free, key=lambda b: alike[b, own].sum()))
            free.remove(own[-1])
        found.append(Part(tuple(sorted(own))))
    return found


def equal_pairs(prints: DataFrame, parts: list[Part]) -> list[float]:
    """For each partition, how many pairs of fingerprints agree on all its bits."""
    values = F.explode(F.array(*(
        F.struct(F.lit(i).alias("part"), F.col("print").bitwiseAND(_signed(p.mask)).alias("value")) for i, p in enumerate(parts)
    ))).alias("v")
    sizes = prints.select(values).groupBy("v.part", "v.value").agg(F.count(F.lit(1)).cast("double").alias("n"))
    pairs = {r.part: r.pairs for r in sizes.groupBy("part").agg(F.sum(F.expr("n * (n - 1) / 2")).alias("pairs")).collect()}
    return [pairs.get(i, 0.0) for i in range(len(parts))]


def allocate(parts: list[Part], pairs: list[float], share: np.ndarray, total: int, max_bits: int) -> tuple[float, list[Part]]:
    """Thresholds for the partitions with the least expected work, and that work.

    Pairs at a distance are estimated from the pairs that agree, by the odds of
    each bit to differ. Work is pairs to verify and rows to send to buckets.
    """
    odds = 2 * share * (1 - share) / np.maximum(1e-9, share**2 + (1 - share) ** 2)
    best: dict[int, tuple[float, list[Part]]] = {0: (0.0, [])}
    for part, equal in zip(parts, pairs):
        at_distance = np.zeros(max_bits + 1)
        at_distance[0] = 1
        for b in part.bits:
            at_distance[1:] += odds[b] * at_distance[:-1]
        work = {-1: 0.0}
        for t in range(max_bits + 1):
            work[t] = equal * at_distance[: t + 1].sum() + max(1, total) * sum(comb(len(part.bits), j) for j in range(t + 1))
        nxt: dict[int, tuple[float, list[Part]]] = {}
        for used, (cost, chosen) in best.items():
            for t, more in work.items():
                key = used + t + 1
                if key <= max_bits + 1 and (key not in nxt or cost + more < nxt[key][0]):
                    nxt[key] = (cost + more, [*chosen, Part(part.bits, t)])
        best = nxt
    return best[max_bits + 1]


def plan_parts(prints: DataFrame, max_bits: int = MAX_BITS) -> list[Part]:
    """The partitions and thresholds to search with, out of two up to ``max_bits`` + 1 partitions."""
    total = prints.count()
    counts = bit_counts(prints)
    choices = [group_bits(counts, total, m) for m in range(min(2, max_bits + 1), max_bits + 2)]
    pairs = iter(equal_pairs(prints, [p for parts in choices for p in parts]))
    share = np.diag(counts) / max(1, total)
    plans = [allocate(parts, [next(pairs) for _ in parts], share, total, max_bits) for parts in choices]
    return [p for p in min(plans, key=lambda x: x[0])[1] if p.threshold >= 0]


def _flips(part: Part) -> list[int]:
    """Every change of up to ``threshold`` of the partition's bits."""
    found = {0}
    for _ in range(part.threshold):
        found |= {m ^ (1 << b) for m in found for b in part.bits}
    return sorted(_signed(m) for m in found)


def _buckets(prints: DataFrame, parts: list[Part], max_bits: int) -> DataFrame:
    """``part``, ``value`` and ``rest`` name the bucket that ``print`` goes to.

    A bucket of over ``BUCKET_ROWS`` is split: fingerprints in reach of each
    other also agree on one of ``max_bits`` + 1 shares of all 64 bits.
    """
    probes = F.array(*(
        F.struct(F.lit(i).alias("part"), F.lit(flip).cast("long").alias("flip"), F.lit(_signed(p.mask)).cast("long").alias("mask"))
        for i, p in enumerate(parts) for flip in _flips(p)
    ))
    rows = prints.select("print", F.inline(probes)).select(
        "print", "part", F.col("print").bitwiseXOR(F.col("flip")).bitwiseAND(F.col("mask")).alias("value")
    )
    heavy = materialise(rows.groupBy("part", "value").count().where(F.col("count") > BUCKET_ROWS).drop("count"), "heavy")
    if heavy.isEmpty():
        return rows.withColumn("rest", F.lit(0).cast("long"))
    shares = [sum(1 << b for b in range(k, 64, max_bits + 1)) for k in range(max_bits + 1)]
    split = F.explode(F.array(*(F.xxhash64(F.lit(k), F.col("print").bitwiseAND(_signed(m))) for k, m in enumerate(shares))))
    light = rows.join(heavy, ["part", "value"], "left_anti").withColumn("rest", F.lit(0).cast("long"))
    return light.unionByName(rows.join(heavy, ["part", "value"], "left_semi").withColumn("rest", split))


def _links(data: np.ndarray, bucket: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all fingerprints of a bucket that are in reach of each other, over buckets in sorted order.

    Small buckets compare all pairs. In a large one, a fingerprint reached once
    is no longer compared with those behind it, so a dense group costs a
    comparison for each member rather than for each pair.
    """
    starts = np.flatnonzero(np.concatenate([[True], bucket[1:] != bucket[:-1]])) if len(bucket) else np.zeros(0, dtype=np.int64)
    sizes = np.diff(np.append(starts, len(bucket)))
    left, right = [], []
    small = np.repeat(sizes <= 32, sizes)
    own, key = data[small], bucket[small]
    for k in range(1, 32):
        if len(own) <= k:
            break
        near = np.flatnonzero((key[k:] == key[:-k]) & (np.bitwise_count(own[k:] ^ own[:-k]) <= max_bits))
        left.append(own[near]), right.append(own[near + k])
    for start, size in zip(starts[sizes > 32], sizes[sizes > 32]):
        rest, reached = data[start : start + size], []
        while len(rest):
            if not reached:
                reached, rest = [rest[0]], rest[1:]
            at = reached.pop()
            near = np.bitwise_count(rest ^ at) <= max_bits
            if near.any():
                found, rest = rest[near], rest[~near]
                left.append(np.full(len(found), at)), right.append(found)
                reached += list(found)
    none = np.zeros(0, dtype=np.uint64)
    return np.concatenate([none, *left]), np.concatenate([none, *right])


def fingerprint_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Pairs (a, b) of distinct fingerprints that connect all those within ``max_bits`` of each other."""

    def run(batches):
        batches = list(batches)
        if batches:
            table = pa.Table.from_batches(batches)
            data = table.column("print").to_numpy().view(np.uint64)
            keys = [table.column(c).to_numpy() for c in ("part", "value", "rest")]
            changed = np.zeros(len(data), dtype=np.int64)
            for key in keys:
                changed[1:] |= key[1:] != key[:-1]
            a, b = _links(data, np.cumsum(changed), max_bits)
            yield pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

    key = ["part", "value", "rest"]
    buckets = _buckets(prints, plan_parts(prints, max_bits), max_bits)
    return buckets.repartition(*key).sortWithinPartitions(*key).mapInArrow(run, "a long, b long")


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE, max_bits: int = MAX_BITS) -> DataFrame:
    """``doc_id``, ``print``, ``root`` and ``component_id`` of every row.

    ``component_id`` is the smallest doc_id that the row is linked with, over any
    number of links; ``root`` is the same for one fingerprint of each component.
    """
    prints = materialise(fingerprints(docs, shingle), "fingerprints")
    distinct = materialise(prints.groupBy("print").agg(F.min("doc_id").alias("first")), "distinct_fingerprints")
    roots = component_roots(fingerprint_links(distinct.select("print"), max_bits)).withColumnRenamed("node", "print")
    rooted = distinct.join(roots, "print", "left").withColumn("root", F.coalesce("root", "print"))
    names = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    return prints.join(rooted.select("print", "root").join(names, "root"), "print")


def keep_one(docs: DataFrame, shingle: int = SHINGLE, max_bits: int = MAX_BITS) -> DataFrame:
    """One document of each near-duplicate component, with all its columns: the one of smallest doc_id.

    A null doc_id counts as the largest, and of rows that repeat a doc_id one stays.
    Documents are told apart by doc_id alone, so their texts are read once more but
    neither compared nor shuffled while the list of those to drop is small. Only rows
    whose doc_id is null or repeated are fingerprinted again.
    """
    found = near_duplicates(docs, shingle, max_bits).select("doc_id", "print", "root")
    found = materialise(found, "near_duplicates")
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "print")
    kept = found.groupBy("root").agg(F.min(order).alias("kept"))
    named = found.where("doc_id IS NOT NULL")
    unclear = materialise(named.groupBy("doc_id").count().where("count > 1").select("doc_id"), "repeated_ids")
    gone = named.join(kept, "root").where(F.col("doc_id") != F.coalesce("kept.doc_id", F.lit(-1))).select("doc_id")
    gone = materialise(gone.union(unclear).distinct(), "dropped")
    own_id = docs["doc_id"].cast("long")
    rows = docs.where(docs["doc_id"].isNotNull()).join(gone, own_id == gone["doc_id"], "left_anti")
    if unclear.isEmpty() and named.count() == found.count():
        return rows
    again = docs.join(unclear, own_id == unclear["doc_id"], "left_semi").union(docs.where(docs["doc_id"].isNull()))
    mark = "print"
    while mark in docs.columns:
        mark += "_"
    marked = _with_print(again, shingle, mark)
    kept = kept.selectExpr("kept.doc_id AS kept_id", "kept.print AS kept_print")
    same = marked["doc_id"].cast("long").eqNullSafe(kept["kept_id"]) & (marked[mark] == kept["kept_print"])
    return rows.union(marked.join(kept, same, "left_semi").dropDuplicates(["doc_id", mark]).drop(mark))


def _with_print(docs: DataFrame, shingle: int, name: str) -> DataFrame:
    """The documents with their fingerprint as the column ``name``."""

    def run(batches):
        for rows, texts in text_slices(batches, max_bytes=4 << 20):
            prints = pa.array(simhash(texts, shingle).view(np.int64))
            yield pa.RecordBatch.from_arrays([*rows.columns, prints], [*rows.schema.names, name])

    return docs.mapInArrow(run, StructType([*docs.schema.fields, StructField(name, LongType())]))


def near_duplicate_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document of ``documents``."""
    found = near_duplicates(read_table(spark, base_dir, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")
