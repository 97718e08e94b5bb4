"""Properties: decoding undoes encoding for any event, and results do not
depend on how the input is partitioned."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from dabba.operators.dedupe import dedupe_events
from dabba.operators.events import order_lifecycle
from dabba.operators.records import decode_records, encode_records
from dabba.schema import EVENT_TYPES, PAYLOAD_FIELDS, WIDE_COLUMNS, WIDE_SCHEMA
from tests.oracle import assert_same_rows, spark_rows

text = st.one_of(st.none(), st.text(min_size=0, max_size=12))
times = st.one_of(
    st.none(),
    st.datetimes(min_value=dt.datetime(1970, 1, 2), max_value=dt.datetime(2100, 1, 1)).map(
        lambda t: t.replace(microsecond=t.microsecond if t.microsecond % 3 else 0)
    ),
)
doubles = st.one_of(st.none(), st.floats(allow_nan=False, allow_infinity=False, width=64))


@st.composite
def wide_event(draw):
    etype = draw(st.sampled_from(EVENT_TYPES))
    row = {name: None for name in WIDE_COLUMNS}
    row.update(event_id=draw(st.text(min_size=1, max_size=12)), event_type=etype, timestamp=draw(times), user_id=draw(text))
    for name in PAYLOAD_FIELDS[etype]:
        if name == "items":
            row[name] = draw(st.one_of(st.none(), st.lists(text, max_size=4)))
        elif name in ("price", "amount"):
            row[name] = draw(doubles)
        elif name == "rating":
            row[name] = draw(st.one_of(st.none(), st.integers(-(2**31), 2**31 - 1)))
        elif name == "delivery_time":
            row[name] = draw(times)
        else:
            row[name] = draw(text)
    return tuple(row[n] for n in WIDE_COLUMNS)


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(wide_event(), min_size=1, max_size=25))
def test_decode_undoes_encode(spark, events):
    df = spark.createDataFrame(events, WIDE_SCHEMA)
    enc = encode_records(df.withColumn("topic", F.lit("t")).withColumn("partition", F.lit(0)).withColumn(
        "offset", F.monotonically_increasing_id()
    ), keep=("topic", "partition", "offset"))
    decoded = decode_records(enc)
    assert decoded.where(F.col("error").isNotNull()).count() == 0
    assert_same_rows(spark_rows(decoded.select(*WIDE_COLUMNS)), spark_rows(df), "round trip")


def test_results_ignore_partitioning(spark, sf001):
    log = spark.read.parquet(f"{sf001}/event_log.parquet")
    feed = spark.read.parquet(f"{sf001}/placed_orders.parquet")
    recs = spark.read.parquet(f"{sf001}/topic_records.parquet")
    cases = [
        (lambda t: dedupe_events(t), log),
        (lambda t: order_lifecycle(t), feed),
        (lambda t: decode_records(t), recs),
    ]
    for op, table in cases:
        one = spark_rows(op(table.coalesce(1)))
        many = spark_rows(op(table.repartition(13, F.rand(3))))
        assert_same_rows(many, one)
