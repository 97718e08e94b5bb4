"""Hard negatives: rows of another label that score well with an anchor, but clearly less than its positives.

Scores are inner products. An added component gives all rows the same length, so that a
score fixes a distance, and a window of scores a ring around the anchor. The rows are
indexed by a tree of split points: each row belongs to the nearest point of every node
on its way. For every two points of a node the tree stores the range of distances from
the one to the rows below the other, taken over all rows. A part of the tree is passed
over when such a range misses what the ring allows. All rows of the leaves that remain
are scored, so results are exact.

The tree's points come from a sample of ``SAMPLE`` rows. The best scores within the sample
also narrow the rings before the search. Leaves with many rows are dealt to several
cells by hash, and anchors come in blocks, so no task holds more than one of each.

Rows without id, label or vector, or with a null or non-finite component, take no part;
shorter vectors count as filled up with zeros. Copies of a row count by themselves, but
no row is its own positive or negative, nor are rows of the same id.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dabba.llm.batches import materialise

POSITIVES = 5
NEGATIVES = 3
#: A negative scores between these percentages of the positive.
LEAST, MOST = 50, 95

SAMPLE = 20_000
FAN = 12
CELL_ROWS = 4096
ANCHOR_BLOCK = 4096
#: Distances are compared with room for rounding.
SLACK = 1e-6


def matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Vectors as the rows of a matrix, filled up with zeros."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    sizes = np.diff(vectors.offsets.to_numpy())
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(float)
    if (sizes == width).all():
        return values.reshape(-1, width)
    found = np.zeros((len(sizes), width))
    found[np.arange(width) < sizes[:, None]] = values
    return found


@dataclass
class Lift:
    """Makes vectors equally long by one more component; anchors have 0 there."""

    square: float

    def rows(self, x: np.ndarray) -> np.ndarray:
        return np.column_stack([x, np.sqrt(np.maximum(0, self.square - (x * x).sum(axis=1)))])

    def radius(self, anchors: np.ndarray, score: np.ndarray) -> np.ndarray:
        """Distance of anchors (without the added component) from rows of the given scores."""
        return np.sqrt(np.maximum(0, (anchors * anchors).sum(axis=1)[:, None] + self.square - 2 * score))


def distances(x: np.ndarray, points: np.ndarray) -> np.ndarray:
    square = (x * x).sum(axis=1)[:, None] + (points * points).sum(axis=1) - 2 * x @ points.T
    return np.sqrt(np.maximum(0, square))


@dataclass
class Node:
    """Split points, and behind each a further node or the number of a leaf."""

    points: np.ndarray
    below: list[Node | int]
    number: int = 0
    nearest: np.ndarray = field(default_factory=lambda: np.zeros(0))
    farthest: np.ndarray = field(default_factory=lambda: np.zeros(0))


@dataclass
class Tree:
    """All nodes, the root first, and the number of leaves."""

    nodes: list[Node]
    leaves: int = 0

    @classmethod
    def grow(cls, sample: np.ndarray, leaf_rows: float) -> Tree:
        """Split the lifted rows of a sample until no leaf has more than ``leaf_rows`` of them, where they differ."""
        tree = cls([])
        tree._grow(sample, max(1.0, leaf_rows))
        return tree

    def _grow(self, x: np.ndarray, leaf_rows: float) -> Node | int:
        points = x[:1]
        if len(x) > leaf_rows or not self.nodes:
            away = distances(x, points)[:, 0] if len(x) else np.zeros(0)
            while len(points) < FAN and len(away) and away.max() > SLACK * max(1.0, np.abs(x).max()):
                points = np.vstack([points, x[away.argmax()]])
                away = np.minimum(away, distances(x, points[-1:])[:, 0])
        if len(points) < 2 and self.nodes:
            self.leaves += 1
            return self.leaves - 1
        node = Node(points, [], len(self.nodes))
        self.nodes.append(node)
        own = distances(x, points).argmin(axis=1) if len(points) else np.zeros(0)
        node.below = [self._grow(x[own == k], leaf_rows) for k in range(len(points))]
        return node

    def route(self, x: np.ndarray, seen=None) -> np.ndarray:
        """Leaf of each row. ``seen`` is told each node, the point taken and the distances from all its points."""
        leaf = np.zeros(len(x), dtype=np.int32)
        todo = [(self.nodes[0], np.arange(len(x)))]
        while todo:
            node, rows = todo.pop()
            away = distances(x[rows], node.points)
            taken = away.argmin(axis=1)
            for k, below in enumerate(node.below):
                own = taken == k
                if own.any():
                    if seen:
                        seen(node, k, away[own])
                    if isinstance(below, Node):
                        todo.append((below, rows[own]))
                    else:
                        leaf[rows[own]] = below
        return leaf

    def visits(self, anchors: np.ndarray, inner: np.ndarray, outer: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of anchor and leaf that some ring of the anchor, from ``inner`` to ``outer``, may have rows in."""
        found: list[tuple[np.ndarray, int]] = []
        todo = [(self.nodes[0], np.arange(len(anchors)))]
        while todo:
            node, rows = todo.pop()
            away = distances(anchors[rows], node.points)[:, :, None]
            near, far = inner[rows][:, None, :], outer[rows][:, None, :]
            slack = SLACK * (1 + away + np.where(np.isfinite(far), far, 0))
            least, most = np.maximum(away - far, near - away) - slack, away + far + slack
            for k, below in enumerate(node.below):
                met = (node.farthest[:, k, None] >= least) & (node.nearest[:, k, None] <= most)
                own = rows[met.all(axis=1).any(axis=1)]
                if len(own) and isinstance(below, Node):
                    todo.append((below, own))
                elif len(own):
                    found.append((own, below))
        none = np.zeros(0, dtype=np.int64)
        return np.concatenate([none, *(a for a, _ in found)]), np.concatenate([none, *(np.full(len(a), leaf) for a, leaf in found)])


@dataclass
class Index:
    """The rows, the tree over them, how many cells each leaf has, and the sample."""

    rows: DataFrame
    width: int
    lift: Lift
    tree: Tree
    cells: np.ndarray
    sample: tuple[np.ndarray, np.ndarray, np.ndarray]

    def in_cells(self, blocks: int) -> DataFrame:
        """The rows with their leaf and cell, once for each block of anchors."""
        width, lift, tree, cells = self.width, self.lift, self.tree, self.cells

        def run(batches):
            for batch in batches:
                leaf = tree.route(lift.rows(matrix(batch.column("vector"), width)))
                mixed = batch.column("vec_id").to_numpy().astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(33)
                cell = (mixed % cells[leaf].astype(np.uint64)).astype(np.int32)
                yield pa.RecordBatch.from_arrays([pa.array(leaf), pa.array(cell), *batch.columns], ["leaf", "cell", *batch.schema.names])

        kind = self.rows.schema["vector"].dataType.simpleString()
        routed = self.rows.mapInArrow(run, f"leaf int, cell int, vec_id long, label long, vector {kind}")
        return routed.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))


def usable(vectors: DataFrame) -> DataFrame:
    """``vec_id``, ``label`` and ``vector`` of the rows that take part."""
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x.cast("double")) & (F.abs(x.cast("double")) != float("inf")))
    return vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"), "vector").where(
        F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("vector").isNotNull() & finite
    )


def build_index(vectors: DataFrame, sample: int = SAMPLE, cell_rows: int = CELL_ROWS) -> Index:
    """Index all usable rows of ``vectors``; the tree's points come from the ``sample`` rows of smallest hash."""
    rows = materialise(usable(vectors), "vectors")
    square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double"))
    count, width, longest = rows.agg(F.count(F.lit(1)), F.max(F.size("vector")), F.max(square)).first()
    width, lift = max(1, width or 0), Lift(longest or 0.0)
    kept = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample).toArrow()
    points = matrix(kept.column("vector"), width)
    tree = Tree.grow(lift.rows(points), cell_rows * len(points) / max(1, count))

    def run(batches):
        sizes = {n.number: len(n.points) for n in tree.nodes}
        low = {n: np.full((k, k), np.inf) for n, k in sizes.items()}
        high = {n: np.full((k, k), -np.inf) for n, k in sizes.items()}
        used = np.zeros(max(1, tree.leaves), dtype=np.int64)

        def seen(node: Node, k: int, away: np.ndarray) -> None:
            low[node.number][:, k] = np.minimum(low[node.number][:, k], away.min(axis=0))
            high[node.number][:, k] = np.maximum(high[node.number][:, k], away.max(axis=0))

        for batch in batches:
            used += np.bincount(tree.route(lift.rows(matrix(batch.column("vector"), width)), seen), minlength=len(used))
        found = [(-1, k, 0.0, 0.0, int(n)) for k, n in enumerate(used) if n]
        for n in sizes:
            found += [(n, k, lo, hi, 0) for k, (lo, hi) in enumerate(zip(low[n].ravel(), high[n].ravel())) if hi >= lo]
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*found)], ["node", "at", "low", "high", "n"])

    ranges = rows.mapInArrow(run, "node long, at long, low double, high double, n long").groupBy("node", "at").agg(
        F.min("low").alias("low"), F.max("high").alias("high"), F.sum("n").alias("n")
    ).toPandas()
    for node in tree.nodes:
        own, size = ranges[ranges["node"] == node.number], len(node.points)
        low, high = np.full(size * size, np.inf), np.full(size * size, -np.inf)
        low[own["at"]], high[own["at"]] = own["low"], own["high"]
        node.nearest, node.farthest = low.reshape(size, size), high.reshape(size, size)
    own = ranges[ranges["node"] == -1]
    cells = np.ones(max(1, tree.leaves), dtype=np.int64)
    cells[own["at"]] = -(-own["n"] // cell_rows)
    return Index(rows, width, lift, tree, cells, (points, kept.column("label").to_numpy(), kept.column("vec_id").to_numpy()))


def _best(scores, low, high, same, labels, ids, anchor_labels, anchor_ids, best):
    """(anchor, slot, row, score) of the ``best`` highest scores in each window, ties by smaller id."""
    fits = (labels == anchor_labels[:, None]) == same
    fits &= ids != anchor_ids[:, None]
    hundredths = 100 * scores
    for slot in range(low.shape[1]):
        a, b = np.nonzero(fits & (hundredths >= low[:, slot, None]) & (hundredths <= high[:, slot, None]))
        s = scores[a, b]
        order = np.lexsort((ids[b], -s, a))
        a, b, s = a[order], b[order], s[order]
        first = np.searchsorted(a, a)
        top = np.arange(len(a)) - first < best
        yield slot, a[top], b[top], s[top]


def search(index: Index, anchors: DataFrame, same: bool, best: int) -> DataFrame:
    """The ``best`` rows of the same or of another label in each window of each anchor.

    ``anchors`` has the columns of the index and arrays ``low`` and ``high``, the bounds of
    its windows in hundredths of a score, so that whole scores compare exactly. Returns
    ``anchor_id``, ``slot`` (of the window), ``vec_id``, ``score`` and ``rank`` from 1.
    """
    width, lift, tree, cells, (points, labels, ids) = index.width, index.lift, index.tree, index.cells, index.sample
    blocks = max(1, -(-anchors.count() // ANCHOR_BLOCK))

    def plan(batches):
        for whole in batches:
            for start in range(0, whole.num_rows, 256):
                batch = whole.slice(start, 256)
                x = matrix(batch.column("vector"), width)
                low, high = (matrix(batch.column(c), len(batch.column(c)[0])) for c in ("low", "high"))
                own_labels, own_ids = batch.column("label").to_numpy(), batch.column("vec_id").to_numpy()
                for slot, a, _, s in _best(x @ points.T, low, high, same, labels, ids, own_labels, own_ids, best):
                    full = np.flatnonzero(np.bincount(a, minlength=len(x)) == best)
                    last = np.searchsorted(a, full, side="right") - 1
                    low[full, slot] = np.maximum(low[full, slot], 100 * s[last])
                empty = low > high
                inner, outer = lift.radius(x, high / 100), lift.radius(x, low / 100)
                inner[empty], outer[empty] = np.inf, -np.inf
                flat = np.column_stack([x, np.zeros(len(x))])
                a, leaf = tree.visits(flat, inner, outer)
                cell = np.concatenate([np.zeros(0, np.int64), *(np.arange(cells[k]) for k in leaf)]).astype(np.int32)
                a, leaf = np.repeat(a, cells[leaf]), np.repeat(leaf, cells[leaf])
                block = (own_ids.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(33)) % np.uint64(blocks)
                rows = batch.select(["vec_id", "label", "vector"]).take(pa.array(a))
                bounds = [pa.array(list(m[a]), pa.list_(pa.float64())) for m in (low, high)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(leaf.astype(np.int32)), pa.array(cell), pa.array(block[a].astype(np.int32)), *rows.columns, *bounds],
                    ["leaf", "cell", "block", "vec_id", "label", "vector", "low", "high"],
                )

    def score(rows: pa.Table, asked: pa.Table) -> pa.Table:
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int32), np.zeros(0, np.int64), np.zeros(0))]
        if rows.num_rows and asked.num_rows:
            x, ids, labels = matrix(rows.column("vector"), width), rows.column("vec_id").to_numpy(), rows.column("label").to_numpy()
            for start in range(0, asked.num_rows, 512):
                part = asked.slice(start, 512).combine_chunks()
                low, high = (matrix(part.column(c), len(part.column(c)[0])) for c in ("low", "high"))
                own, scores = part.column("vec_id").to_numpy(), matrix(part.column("vector"), width) @ x.T
                for slot, a, b, s in _best(scores, low, high, same, labels, ids, part.column("label").to_numpy(), own, best):
                    found.append((own[a], np.full(len(a), slot, dtype=np.int32), ids[b], s))
        return pa.table([np.concatenate(c) for c in zip(*found)], ["anchor_id", "slot", "vec_id", "score"])

    kind = index.rows.schema["vector"].dataType.simpleString()
    asked = anchors.select("vec_id", "label", "vector", "low", "high").mapInArrow(
        plan, f"leaf int, cell int, block int, vec_id long, label long, vector {kind}, low array<double>, high array<double>"
    )
    key = ["leaf", "cell", "block"]
    met = index.in_cells(blocks).groupBy(*key).cogroup(asked.groupBy(*key))
    found = met.applyInArrow(score, "anchor_id long, slot int, vec_id long, score double")
    order = Window.partitionBy("anchor_id", "slot").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)


def hard_negatives(
    vectors: DataFrame, anchors: DataFrame, positives: int = POSITIVES, negatives: int = NEGATIVES,
    least: int = LEAST, most: int = MOST, sample: int = SAMPLE, cell_rows: int = CELL_ROWS,
) -> DataFrame:
    """The hardest negatives of each anchor and positive.

    ``vectors`` has ``vec_id``, ``label`` (a whole number) and ``vector``; ``anchors`` names
    the ``vec_id`` of those to search for. An anchor's positives are the rows of its
    label with the highest scores. A negative has another label and a score from ``least``
    to ``most`` percent of the positive's. Ties go to the smaller id.
    """
    index = build_index(vectors, sample, cell_rows)
    chosen = index.rows.join(anchors.select(F.col("vec_id").cast("long").alias("vec_id")).distinct(), "vec_id").dropDuplicates(["vec_id"])
    chosen = materialise(chosen, "anchors")
    open_windows = chosen.withColumn("low", F.array(F.lit(float("-inf")))).withColumn("high", F.array(F.lit(float("inf"))))
    best = materialise(search(index, open_windows, True, positives), "positives")
    windows = best.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.sort_array(F.collect_list(F.struct("rank", "score"))).alias("p"))
    windows = windows.select(
        "vec_id", F.transform("p", lambda p: p.score * least).alias("low"), F.transform("p", lambda p: p.score * most).alias("high")
    )

    # Anchors with fewer positives get windows that nothing fits.
    def fill(name: str, value: float):
        return F.concat(name, F.array_repeat(F.lit(value), F.lit(positives) - F.size(name))).alias(name)

    asked = chosen.join(windows, "vec_id").select("vec_id", "label", "vector", fill("low", float("inf")), fill("high", float("-inf")))
    found = search(index, asked, False, negatives)
    pairs = best.select("anchor_id", (F.col("rank") - 1).alias("slot"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))
    return found.join(pairs, ["anchor_id", "slot"]).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
