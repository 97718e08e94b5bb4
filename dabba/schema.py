"""Event, wire and feed schemas shared by every operator."""

from __future__ import annotations

from pyspark.sql import types as T

# Lifecycle event types, in step order (step 0 to 4).
EVENT_TYPES = (
    "order_placed",
    "payment_done",
    "driver_assigned",
    "order_delivered",
    "rating_given",
)

# The event type that cancels an order; it has no route of its own.
CANCELLED = "order_cancelled"

# Fields every event starts with.
ENVELOPE_FIELDS = ("event_id", "event_type", "timestamp", "user_id")

# Payload fields of each event type, in the order they are written on the wire.
PAYLOAD_FIELDS = {
    "order_placed": ("order_id", "restaurant_id", "city", "items", "price"),
    "payment_done": ("payment_id", "order_id", "amount", "payment_method"),
    "driver_assigned": ("driver_id", "order_id"),
    "order_delivered": ("order_id", "driver_id", "delivery_time"),
    "rating_given": ("order_id", "rating"),
}

# Default topic of each event type.
DEFAULT_ROUTES = {
    "order_placed": "orders",
    "payment_done": "payments",
    "driver_assigned": "deliveries",
    "order_delivered": "deliveries",
    "rating_given": "ratings",
}

# The topics lifecycle events are published to.
EVENT_TOPICS = ("orders", "payments", "deliveries", "ratings")

# The wide event schema: envelope, then every payload field once.
WIDE_FIELDS = (
    ("event_id", T.StringType()),
    ("event_type", T.StringType()),
    ("timestamp", T.TimestampType()),
    ("user_id", T.StringType()),
    ("order_id", T.StringType()),
    ("restaurant_id", T.StringType()),
    ("city", T.StringType()),
    ("items", T.ArrayType(T.StringType())),
    ("price", T.DoubleType()),
    ("payment_id", T.StringType()),
    ("amount", T.DoubleType()),
    ("payment_method", T.StringType()),
    ("driver_id", T.StringType()),
    ("delivery_time", T.TimestampType()),
    ("rating", T.IntegerType()),
)
WIDE_COLUMNS = tuple(name for name, _ in WIDE_FIELDS)
WIDE_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in WIDE_FIELDS])
WIDE_TYPES = dict(WIDE_FIELDS)

# Records as a topic reader gets them.
RECORD_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType(), True),
        T.StructField("value", T.BinaryType(), True),
        T.StructField("topic", T.StringType(), True),
        T.StructField("partition", T.IntegerType(), True),
        T.StructField("offset", T.LongType(), True),
        T.StructField("timestamp", T.TimestampType(), True),
        T.StructField("timestampType", T.IntegerType(), True),
    ]
)

# Commits of consumer groups: the next offset a group reads in a partition.
COMMIT_SCHEMA = T.StructType(
    [
        T.StructField("group_id", T.StringType(), True),
        T.StructField("topic", T.StringType(), True),
        T.StructField("partition", T.IntegerType(), True),
        T.StructField("committed_offset", T.LongType(), True),
        T.StructField("committed_at", T.TimestampType(), True),
    ]
)

# Step time column of the order feed for each event type.
STEP_TIME_COLUMNS = {
    "order_placed": "placed_at",
    "payment_done": "paid_at",
    "driver_assigned": "assigned_at",
    "order_delivered": "delivered_at",
    "rating_given": "rated_at",
}

ORDER_FEED_SCHEMA = T.StructType(
    [
        T.StructField("order_id", T.StringType(), True),
        T.StructField("user_id", T.StringType(), True),
        T.StructField("restaurant_id", T.StringType(), True),
        T.StructField("city", T.StringType(), True),
        T.StructField("items", T.ArrayType(T.StringType()), True),
        T.StructField("price", T.DoubleType(), True),
        T.StructField("payment_id", T.StringType(), True),
        T.StructField("payment_method", T.StringType(), True),
        T.StructField("driver_id", T.StringType(), True),
        T.StructField("rating", T.IntegerType(), True),
        T.StructField("placed_at", T.TimestampType(), True),
        T.StructField("paid_at", T.TimestampType(), True),
        T.StructField("assigned_at", T.TimestampType(), True),
        T.StructField("delivered_at", T.TimestampType(), True),
        T.StructField("rated_at", T.TimestampType(), True),
        T.StructField("updated_at", T.TimestampType(), True),
    ]
)
ORDER_FEED_COLUMNS = tuple(f.name for f in ORDER_FEED_SCHEMA.fields)


def step_of(event_type: str) -> int:
    """Position of a lifecycle type in the step order."""
    return EVENT_TYPES.index(event_type)
