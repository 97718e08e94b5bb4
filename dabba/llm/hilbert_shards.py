"""Shards along a Hilbert curve, for pruning files by several columns at once.

Metadata columns are quantised to the same number of levels, documents are
ordered by the Hilbert index of their cell, and the order is cut into runs. Rows
that are near in all the columns get the same or a neighbouring shard, so the
lowest and highest value of each column in a shard's files exclude most shards
for a filter on any of them.

The cut gives every shard the same number of rows, or one row more. Order within
a cell is by doc_id, then checksum, so one cell may spread over many shards.
Null metadata falls in the lowest level. A null text has no bytes. Rows that are
alike in all respects are placed one after another.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, NumericType, TimestampNTZType, TimestampType

from dabba.llm.batches import materialise
from dabba.sources.tables import read_table

ROW_BYTES = 16
SHARDS = 40
BITS = 5


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` worked out once."""
    return F.get(F.transform(F.array(value), lambda v: use(v)), F.lit(0))


def hilbert_index(levels: Sequence[Column], bits: int) -> Column:
    """Position on the Hilbert curve of a cell given by one level of ``bits`` bits per dimension.

    One pass over (bit, dimension) pairs undoes the curve's turns, a Gray code
    follows, and the bits of all dimensions are interleaved.
    """
    n = len(levels)
    turns = [(1 << b, i) for b in range(bits - 1, 0, -1) for i in range(n)]
    steps = F.array(*(F.struct(F.lit(q).cast("long").alias("q"), F.lit(i).alias("i")) for q, i in turns))

    def turn(x: Column, step: Column) -> Column:
        own = F.get(x, step["i"])
        low = step["q"] - 1
        swap = F.get(x, F.lit(0)).bitwiseXOR(own).bitwiseAND(low)
        is_set = own.bitwiseAND(step["q"]) != 0
        return F.transform(
            x,
            lambda v, k: F.when(is_set & (k == 0), v.bitwiseXOR(low))
            .when(~is_set & (step["i"] != 0) & ((k == 0) | (k == step["i"])), v.bitwiseXOR(swap))
            .otherwise(v),
        )

    cell = F.array(*(c.cast("long") for c in levels))
    turned = F.aggregate(steps, cell, turn) if turns else cell
    # Gray code: each dimension takes in the one before it, then all take the turns left over by the last.
    gray = F.aggregate(
        turned, F.array().cast("array<long>"),
        lambda done, v: F.concat(done, F.array(v.bitwiseXOR(F.coalesce(F.get(done, F.size(done) - 1), F.lit(0))))),
    )
    places = [(b, i) for b in range(bits - 1, -1, -1) for i in range(n)]

    def interleave(gray: Column) -> Column:
        # A set bit of the last dimension flips all lower bits of every dimension.
        last, flips = F.get(gray, F.lit(n - 1)), F.lit(0).cast("long")
        for b in range(bits - 1, 0, -1):
            flips = flips.bitwiseXOR(F.when(last.bitwiseAND(1 << b) != 0, (1 << b) - 1).otherwise(0))
        return _let(flips, lambda t: sum(
            (F.getbit(F.get(gray, F.lit(i)).bitwiseXOR(t), F.lit(b)).cast("long") * (1 << (len(places) - 1 - k))
             for k, (b, i) in enumerate(places)), F.lit(0).cast("long"),
        ))

    return _let(gray, interleave)


def _started(placed: DataFrame, amount: Column) -> DataFrame:
    """Rows of a range-partitioned table with the ``start`` of their ``part``: the ``amount`` of all parts before it."""
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = placed.groupBy("part").agg(F.sum(amount).alias("n"))
    starts = parts.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    return placed.join(F.broadcast(starts), "part")


def _text_bounds(rows: DataFrame, name: str, levels: int) -> list[str]:
    """The values at which a text column's rows, in order of value, pass each of ``levels`` equal shares.

    Whole values are counted, so those that begin alike are still told apart.
    """
    counts = materialise(
        rows.where(F.col(name).isNotNull()).groupBy(F.col(name).alias("value")).agg(F.count(F.lit(1)).alias("rows"))
        .repartitionByRange("value").withColumn("part", F.spark_partition_id()),
        "text_levels",
    )
    total = counts.agg(F.sum("rows")).first()[0] or 1
    upto = F.col("start") + F.sum("rows").over(Window.partitionBy("part").orderBy("value"))
    running = _started(counts, F.col("rows")).withColumn("upto", upto)
    passes = F.expr(f"upto * {levels} div {total} > (upto - rows) * {levels} div {total}")
    return [r.value for r in running.where(passes).select("value").collect()]


def with_levels(rows: DataFrame, dimensions: Sequence[str], bits: int = BITS) -> list[Column]:
    """The level of each dimension: how many of its 2**bits - 1 quantiles lie below a row's value.

    Numbers, dates and times have approximate quantiles, text has exact ones. Other types
    are ordered as the text they cast to.
    """
    levels = 1 << bits
    measured = [d for d in dimensions if isinstance(rows.schema[d].dataType, (NumericType, DateType, TimestampType, TimestampNTZType))]
    shares = [k / levels for k in range(1, levels)]
    number = {d: F.col(d).cast("timestamp").cast("double") if not isinstance(rows.schema[d].dataType, NumericType)
              else F.col(d).cast("double") for d in measured}
    cuts = rows.agg(F.lit(0), *(F.percentile_approx(number[d], shares, 10_000).alias(d) for d in measured)).first()

    def level(d: str) -> Column:
        if d in number:
            value, bounds, kind = number[d], cuts[d] or [], "array<double>"
        else:
            value, kind = F.col(d).cast("string"), "array<string>"
            bounds = _text_bounds(rows.select(value.alias(d)), d, levels)
        cut_points = F.array(*map(F.lit, sorted(set(bounds)))).cast(kind)
        return F.when(value.isNull(), 0).otherwise(F.size(F.filter(cut_points, lambda c: c < value)))

    return [level(d) for d in dimensions]


def _in_order(docs: DataFrame, dimensions: Sequence[str], shards: int, bits: int, carried: Sequence[Column] = ()) -> DataFrame:
    """Documents with ``shard`` and ``slot``, and the ``carried`` columns.

    The order is a range-partitioned sort. A row's rank is its place in its
    partition plus the rows of the partitions before.
    """
    text = F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    names = [f"dimension_{i}" for i in range(len(dimensions))]  # a dimension may be called as one of the result's columns
    rows = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), (F.octet_length(text) + ROW_BYTES).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"), *(F.col(f"`{d}`").alias(n) for d, n in zip(dimensions, names)), *carried,
    )
    order = ["curve", "doc_id", "text_crc32"]
    kept = [c for c in rows.columns if c not in names]
    placed = materialise(
        rows.select(*kept, hilbert_index(with_levels(rows.select(*names), names, bits), bits).alias("curve"))
        .repartitionByRange(*order).sortWithinPartitions(*order)
        .withColumn("at", F.monotonically_increasing_id()),
        "hilbert_order",
    ).withColumns({"part": F.expr("shiftright(at, 33)"), "place": F.expr("at & 8589934591L")})
    total = placed.count()
    # Shard s begins at rank ceil(s * total / shards).
    return (
        _started(placed, F.lit(1))
        .withColumn("rank", F.col("start") + F.col("place"))
        .withColumn("shard", F.expr(f"int(rank * {shards} div {max(1, total)})"))
        .withColumn("slot", F.expr(f"rank - (shard * {total}L + {shards - 1}) div {shards}"))
        .select(*kept, "curve", "shard", "slot")
    )


def assign_shards(docs: DataFrame, dimensions: Sequence[str], shards: int = SHARDS, bits: int = BITS) -> DataFrame:
    """``doc_id``, ``size``, ``text_crc32``, Hilbert index, ``shard`` and ``slot`` of every document."""
    return _in_order(docs, dimensions, shards, bits)


def write_shards(docs: DataFrame, dimensions: Sequence[str], path: str, shards: int = SHARDS, bits: int = BITS) -> None:
    """Write whole documents to ``path``, one folder ``shard=N`` each, in the order of the curve.

    The lowest and highest values that Parquet keeps for each file then let a reader
    skip most files for a filter on any dimension. A column of ``docs`` that is
    named ``shard`` gives way to the shard's number.
    """
    placed = _in_order(docs, dimensions, shards, bits, [F.struct("*").alias("document")])
    columns = [F.col("document")[c].alias(c) for c in docs.columns if c.lower() != "shard"]
    placed.sortWithinPartitions("shard", "slot").select(*columns, "shard").write.partitionBy("shard").parquet(path)


def shard_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's shard, ordered by source, language and length."""
    assigned = assign_shards(read_table(spark, base_dir, "documents"), ["source", "lang", "n_chars"])
    return assigned.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "curve",
    )
