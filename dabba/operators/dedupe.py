"""One row per key, and per-order step events.

Picking "the earliest row per key" is written as ``min_by(struct(row),
struct(ordering))`` in a ``groupBy``: it is a declarative aggregate, so Spark
combines map-side before the shuffle and never sorts or buffers a whole key
group (a window ``row_number`` would sort every group). A hot key costs one
small partial buffer per task, not a full-group sort.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dabba.schema import CANCELLED, EVENT_TYPES, WIDE_COLUMNS

# Short names of the lifecycle steps, in step order.
STEP_NAMES = ("placed", "paid", "assigned", "delivered", "rated")
STEP_OF_TYPE = dict(zip(EVENT_TYPES, STEP_NAMES))

# Columns of the landed event table.
EVENT_LOG_COLUMNS = WIDE_COLUMNS + ("topic", "partition", "offset", "ingested_at")


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], columns: Sequence[str] | None = None, latest: bool = False
) -> DataFrame:
    """One row per ``keys``: the row with the smallest (or, with ``latest``,
    largest) ``order`` tuple. Columns are copied from that row unchanged."""
    columns = [c for c in (df.columns if columns is None else columns)]
    payload = [c for c in columns if c not in keys]
    ordering = F.struct(*[F.col(c) if isinstance(c, str) else c for c in order])
    pick = F.max_by if latest else F.min_by
    row = F.struct(*[F.col(c) for c in payload])
    out = df.groupBy(*keys).agg(pick(row, ordering).alias("_r"))
    return out.select(*keys, *[F.col(f"_r.{c}").alias(c) for c in payload]).select(*columns)


LANDING_ORDER = ("ingested_at", "topic", "partition", "offset")


def dedupe_events(event_log: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per event id: the copy landed first (earliest ``ingested_at``,
    then lowest topic, partition, offset). Exact repeats count once, and the
    result is a fixed point: deduplicating it again returns the same rows.

    ``columns`` limits the output (and so the Parquet scan) to what a job
    reads; the event id is always kept.
    """
    wanted = [c for c in (EVENT_LOG_COLUMNS if columns is None else columns) if c in event_log.columns]
    wanted = list(dict.fromkeys(["event_id", *wanted]))
    src = event_log.select(*dict.fromkeys(wanted + list(LANDING_ORDER)))
    return first_per_key(src, ["event_id"], list(LANDING_ORDER), columns=wanted)


def order_events(events: DataFrame) -> DataFrame:
    """Deduplicated events that belong to an order."""
    return events.where(F.col("order_id").isNotNull())


STEP_FIELDS = {
    "placed": ("event_id", "timestamp", "user_id", "restaurant_id", "city", "items", "price"),
    "paid": ("event_id", "timestamp", "user_id", "payment_id", "amount", "payment_method"),
    "assigned": ("event_id", "timestamp", "user_id", "driver_id"),
    "delivered": ("event_id", "timestamp", "user_id", "driver_id", "delivery_time"),
    "rated": ("event_id", "timestamp", "user_id", "rating"),
}


def step_fields(step: str, fields: Sequence[str] | None) -> list[str]:
    """Fields that ``order_steps`` keeps of a step: all it has, or the time and those named."""
    return [c for c in STEP_FIELDS[step] if fields is None or c == "timestamp" or c in fields]


def step_columns(which: Sequence[str] = STEP_NAMES, fields: Sequence[str] | None = None) -> list[str]:
    """Event columns ``order_steps`` reads for the given steps."""
    cols = ["event_id", "event_type", "order_id", "timestamp"]
    for step in which:
        cols += [c for c in step_fields(step, fields) if c not in cols]
    return cols


def order_steps(
    events: DataFrame, counts: bool = False, which: Sequence[str] = STEP_NAMES, fields: Sequence[str] | None = None
) -> DataFrame:
    """One row per order id with its step events.

    Each of ``placed``, ``paid``, ``assigned``, ``delivered`` and ``rated`` (or
    the subset ``which``) is a struct holding the earliest event of that type
    (by timestamp, then event id), or null when the order has none.
    ``cancelled`` tells whether an ``order_cancelled`` event exists. With
    ``counts``, ``<step>_events`` counts the events of each type (distinct
    event ids, as the input is deduplicated). ``fields`` names the event fields
    to keep besides the time; a report that names them reads no others.

    Input: deduplicated events (one row per event id). All steps are chosen
    in a single aggregation keyed by order id.
    """
    ev = order_events(events)
    aggs = []
    for etype, step in STEP_OF_TYPE.items():
        if step not in which:
            continue
        is_type = F.col("event_type") == F.lit(etype)
        ordering = F.when(is_type, F.struct("timestamp", "event_id"))
        row = F.struct(*[F.col(c) for c in step_fields(step, fields)])
        aggs.append(F.min_by(row, ordering).alias(step))
        if counts:
            aggs.append(F.count_if(is_type).alias(f"{step}_events"))
    aggs.append(F.max(F.col("event_type") == F.lit(CANCELLED)).alias("cancelled"))
    return ev.groupBy("order_id").agg(*aggs)


PLACEMENT_KEYS = ("order_id", "event_id", "event_type", "timestamp")
PLACEMENT_FIELDS = ("user_id", "restaurant_id", "city", "items", "price")


def placements(events: DataFrame, fields: Sequence[str] = PLACEMENT_FIELDS) -> DataFrame:
    """Each order's placement with ``fields``: its earliest ``order_placed`` event
    (by timestamp, then event id) among events with an order id."""
    placed = events.where((F.col("event_type") == "order_placed") & F.col("order_id").isNotNull())
    return first_per_key(
        placed,
        ["order_id"],
        ["timestamp", "event_id"],
        columns=["order_id", "event_id", "timestamp", *fields],
    )


def first_of_type(events: DataFrame, event_type: str, columns: Sequence[str]) -> DataFrame:
    """Per order id, the earliest event of ``event_type`` (timestamp, event id)."""
    ev = events.where((F.col("event_type") == event_type) & F.col("order_id").isNotNull())
    cols = ["order_id"] + [c for c in columns if c != "order_id"]
    return first_per_key(ev, ["order_id"], ["timestamp", "event_id"], columns=cols)
