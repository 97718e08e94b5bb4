"""Lifecycle event builders over an order feed.

An order feed row carries an order's facts and the time of each step it has
reached (``placed_at`` .. ``rated_at``). Each builder turns the rows that have
reached its step into events of one type: the envelope (event id, type, time,
user) followed by the type's payload. The builders are narrow projections, so
they need no shuffle and run inside one whole-stage-codegen span.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dabba.functions import default_user_id, event_id_for
from dabba.schema import EVENT_TYPES, PAYLOAD_FIELDS, STEP_TIME_COLUMNS, WIDE_FIELDS


def envelope_fields(event_type: str, time_col: str) -> dict[str, Column]:
    """Envelope of an event of ``event_type`` timed by ``time_col``, by field name."""
    order_id = F.col("order_id")
    return {
        "event_id": event_id_for(order_id, F.lit(event_type)),
        "event_type": F.lit(event_type),
        "timestamp": F.col(time_col),
        "user_id": default_user_id(F.col("user_id"), order_id),
    }


def envelope_columns(event_type: str, time_col: str) -> list[Column]:
    """Envelope columns, aliased, in wire order."""
    return [c.alias(n) for n, c in envelope_fields(event_type, time_col).items()]


def stamp_envelope(feed: DataFrame, event_type: str = "order_placed", time_col: str = "placed_at") -> DataFrame:
    """Give each feed row with an order id an event envelope.

    The event id is stable (md5 of ``order_id:event_type``), so replays of the
    same feed produce the same ids; a null or empty user id is replaced by one
    derived from the order id.
    """
    return feed.where(F.col("order_id").isNotNull()).select(
        "order_id", "updated_at", *envelope_columns(event_type, time_col)
    )


def payload_fields(event_type: str) -> dict[str, Column]:
    """Payload of ``event_type`` built from feed columns, by field name, in wire order."""
    rounded = F.bround(F.col("price"), 2)
    cols = {
        "order_id": F.col("order_id"),
        "restaurant_id": F.col("restaurant_id"),
        "city": F.col("city"),
        "items": F.col("items"),
        "price": rounded,
        "payment_id": F.col("payment_id"),
        "amount": rounded,
        "payment_method": F.col("payment_method"),
        "driver_id": F.col("driver_id"),
        "delivery_time": F.col("delivered_at"),
        "rating": F.col("rating"),
    }
    return {name: cols[name] for name in PAYLOAD_FIELDS[event_type]}


def payload_columns(event_type: str) -> list[Column]:
    """Payload columns, aliased, in wire order."""
    return [c.alias(n) for n, c in payload_fields(event_type).items()]


def build_events(feed: DataFrame, event_type: str) -> DataFrame:
    """Events of one type from the feed rows that reached that step.

    Rows need an order id and the step's time; repeated rows give repeated
    events. ``updated_at`` is carried to identify the source row.
    """
    time_col = STEP_TIME_COLUMNS[event_type]
    return feed.where(F.col("order_id").isNotNull() & F.col(time_col).isNotNull()).select(
        *envelope_columns(event_type, time_col),
        *payload_columns(event_type),
        "updated_at",
    )


def order_placed_events(feed: DataFrame) -> DataFrame:
    """order_placed: envelope + order, restaurant, city, dishes, price (half-even to cents)."""
    return build_events(feed, "order_placed")


def payment_done_events(feed: DataFrame) -> DataFrame:
    """payment_done: envelope + payment id, order id, amount (the placed price), method."""
    return build_events(feed, "payment_done")


def driver_assigned_events(feed: DataFrame) -> DataFrame:
    """driver_assigned: envelope + driver and order; no matching of drivers is done."""
    return build_events(feed, "driver_assigned")


def order_delivered_events(feed: DataFrame) -> DataFrame:
    """order_delivered: envelope + order, driver and the delivery instant."""
    return build_events(feed, "order_delivered")


def rating_given_events(feed: DataFrame) -> DataFrame:
    """rating_given: envelope + order and rating, carried as given."""
    return build_events(feed, "rating_given")


def _step_struct_sql(event_type: str, step: int) -> str:
    """SQL of one step's payload in the wide schema; fields of other types
    are typed nulls, and the step is null when its time is."""
    time_col = STEP_TIME_COLUMNS[event_type]
    source = {
        "order_id": "order_id",
        "restaurant_id": "restaurant_id",
        "city": "city",
        "items": "items",
        "price": "_price",
        "payment_id": "payment_id",
        "amount": "_price",
        "payment_method": "payment_method",
        "driver_id": "driver_id",
        "delivery_time": "delivered_at",
        "rating": "rating",
    }
    carried = set(PAYLOAD_FIELDS[event_type])
    fields = [f"'step', {step}", f"'event_type', '{event_type}'", f"'timestamp', {time_col}"]
    for name, dtype in WIDE_FIELDS[4:]:
        value = source[name] if name in carried else f"CAST(NULL AS {dtype.simpleString()})"
        fields.append(f"'{name}', {value}")
    return f"CASE WHEN {time_col} IS NOT NULL THEN named_struct({', '.join(fields)}) END"


def order_lifecycle(feed: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Expand each feed row into one wide event per step it has reached.

    Steps are 0 order_placed .. 4 rating_given. Every event of a row shares the
    order and user ids, the payment amount equals the placed price and both
    driver events name the same driver. The fan-out is a ``Generate`` over an
    array built per row: no shuffle, and steps without a time are never built.
    The user id and rounded price are computed once per row and the event id
    once per event. ``carry`` names feed columns to copy onto every event of
    the row (as ``source_<name>``).
    """
    steps = ", ".join(_step_struct_sql(t, i) for i, t in enumerate(EVENT_TYPES))
    present = F.expr(f"filter(array({steps}), e -> e IS NOT NULL)")
    rows = feed.where(F.col("order_id").isNotNull()).select(
        "*",
        default_user_id(F.col("user_id"), F.col("order_id")).alias("_user"),
        F.bround(F.col("price"), 2).alias("_price"),
    )
    exploded = rows.select(
        "updated_at", "_user", *[F.col(c).alias(f"source_{c}") for c in carry], F.explode(present).alias("e")
    )
    payload = [name for name, _ in WIDE_FIELDS[4:]]
    return exploded.select(
        F.col("e.step").alias("step"),
        "updated_at",
        event_id_for(F.col("e.order_id"), F.col("e.event_type")).alias("event_id"),
        F.col("e.event_type").alias("event_type"),
        F.col("e.timestamp").alias("timestamp"),
        F.col("_user").alias("user_id"),
        *[F.col(f"e.{n}").alias(n) for n in payload],
        *[f"source_{c}" for c in carry],
    )
