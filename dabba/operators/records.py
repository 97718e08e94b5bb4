"""Wire records: routing, JSON encoding and decoding of events.

A record is ``(topic, key, value)``: the key is the UTF-8 event id and the value
the UTF-8 JSON of the whole event. Decoding never stops on a bad record; it
flags it with an error kind (``null_value``, ``invalid_utf8``, ``malformed``)
so a job can set it aside and carry on. All of it is built-in column
expressions, so encoding and decoding run in the scan's stage with no shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dabba.functions import iso_utc
from dabba.schema import DEFAULT_ROUTES, ENVELOPE_FIELDS, EVENT_TOPICS, PAYLOAD_FIELDS, WIDE_COLUMNS, WIDE_FIELDS

TIME_FIELDS = ("timestamp", "delivery_time")

ERROR_KINDS = ("null_value", "invalid_utf8", "malformed")

# Options for the typed JSON decode: strict quotes, and a column that flags
# records whose text is not one object or whose known fields have the wrong kind.
_DECODE_OPTIONS = {
    "mode": "PERMISSIVE",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_corrupt_record",
}


# --------------------------------------------------------------------------- routing


def topic_for(event_type: Column, routes: Mapping[str, str] | None = None, fallback: str | None = None) -> Column:
    """Topic of each event type. An unknown or null type goes to ``fallback``
    when one is given; otherwise evaluating the column fails the job with an
    error naming the type, before any output is committed."""
    routes = DEFAULT_ROUTES if routes is None else routes
    table = F.create_map(*[F.lit(x) for kv in routes.items() for x in kv])
    found = F.try_element_at(table, event_type)
    if fallback is not None:
        return F.coalesce(found, F.lit(fallback))
    unrouted = F.raise_error(F.concat(F.lit("no route for event type: "), F.coalesce(event_type, F.lit("<null>"))))
    return F.coalesce(found, unrouted.cast("string"))


def route_by_type(events: DataFrame, routes: Mapping[str, str] | None = None, fallback: str | None = None) -> DataFrame:
    """Add a ``topic`` column chosen by ``event_type`` (exact match)."""
    return events.withColumn("topic", topic_for(F.col("event_type"), routes, fallback))


# --------------------------------------------------------------------------- encoding


def _wire_value(name: str) -> Column:
    col = F.col(name)
    return iso_utc(col) if name in TIME_FIELDS else col


def _json_object(names, ignore_nulls: bool) -> Column:
    return F.to_json(
        F.struct(*[_wire_value(n).alias(n) for n in names]),
        {"ignoreNullFields": "true" if ignore_nulls else "false"},
    )


def _event_object(payload: tuple[str, ...]) -> Column:
    """The envelope and ``payload``, nulls written, then whatever else the event carries."""
    names = (*ENVELOPE_FIELDS, *payload)
    own = _json_object(names, ignore_nulls=False)
    others = [n for n in WIDE_COLUMNS if n not in names]
    if not others:
        return own
    more = _json_object(others, ignore_nulls=True)
    # Splice the two objects: drop the first one's closing brace and the other's opening brace.
    both = F.concat(own.substr(F.lit(1), F.length(own) - 1), F.lit(","), more.substr(F.lit(2), F.length(more)))
    return F.when(reduce(or_, (F.col(n).isNotNull() for n in others)), both).otherwise(own)


def event_json(event_types: Mapping[str, tuple[str, ...]] | None = None) -> Column:
    """JSON text of a wide event, keys in wire order for its type.

    The envelope comes first, then the payload of a known type, nulls written as
    null. Every other field that the event has a value for follows in wide order, so
    a legacy placement keeps its amount. Times are ISO-8601 UTC text.
    """
    found = _event_object(())
    for etype, payload in (PAYLOAD_FIELDS if event_types is None else event_types).items():
        found = F.when(F.col("event_type") == F.lit(etype), _event_object(tuple(payload))).otherwise(found)
    return found


def wide_json(names=WIDE_COLUMNS) -> Column:
    """JSON text of the given fields in the given order, nulls written."""
    return _json_object(names, ignore_nulls=False)


def encode_records(events: DataFrame, value: Column | None = None, keep: tuple[str, ...] = ()) -> DataFrame:
    """Wire records of typed wide events: ``key`` = UTF-8 event id,
    ``value`` = UTF-8 JSON of the event. ``keep`` names input columns to carry."""
    value = event_json() if value is None else value
    return events.select(
        *keep,
        F.col("event_id").cast("binary").alias("key"),
        value.cast("binary").alias("value"),
    )


# --------------------------------------------------------------------------- decoding


def parse_once(parsed: Column, name: str) -> Column:
    """``parsed`` as column ``name``, evaluated once per row.

    A filter on fields of a projected expression is pushed below the
    projection with the expression substituted, so a filter on decode errors
    would re-run the JSON parser for every field it reads. A one-element
    ``inline`` makes the parse a generator output, which filters cannot be
    pushed below.
    """
    return F.inline(F.array(F.struct(parsed.alias(name))))


def decode_schema() -> T.StructType:
    """The wide fields as parsed, times still as text, and the flag of a bad record."""
    fields = [T.StructField(n, T.StringType() if n in TIME_FIELDS else t, True) for n, t in WIDE_FIELDS]
    return T.StructType([*fields, T.StructField("_corrupt_record", T.StringType(), True)])


#: An ISO-8601 date-time; without an offset it is UTC.
ISO_DATE_TIME = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}([.]\d+)?)?(Z|[+-]\d{2}(:?\d{2})?)?\z"


def iso_instant(text: Column) -> Column:
    """The instant that an ISO-8601 date-time names; null for any other text."""
    return F.when(text.rlike(ISO_DATE_TIME), text.try_cast("timestamp"))


TEXT_FIELDS = tuple(n for n, t in WIDE_FIELDS if isinstance(t, T.StringType))

#: What the parser makes of an object, a list or a boolean in a text field, and of some texts.
_MAY_BE_NO_TEXT = r"^([{\[]|(true|false)$)"


def has_other_kind(value: Column, parsed: Column) -> Column:
    """Whether a text field, or an entry of ``items``, holds an object, a list or a boolean.

    The typed parse turns those into text. Only records with text that looks like it
    are parsed once more, into values that know their kind.
    """
    items = parsed.getField("items")
    looks = [parsed.getField(n).rlike(_MAY_BE_NO_TEXT) for n in TEXT_FIELDS]
    looks.append(F.exists(items, lambda x: x.rlike(_MAY_BE_NO_TEXT)))
    kinds = F.from_json(value.cast("string"), ", ".join([*(f"{n} variant" for n in TEXT_FIELDS), "items array<variant>"]))

    def no_text(x: Column) -> Column:
        return F.call_function("schema_of_variant", x).rlike("^(OBJECT|ARRAY|BOOLEAN)")

    def any_of(found: list[Column]) -> Column:
        return reduce(or_, (F.coalesce(c, F.lit(False)) for c in found))

    # A list of one lets all fields share one parse.
    wrong = F.exists(F.array(kinds), lambda k: any_of([*(no_text(k.getField(n)) for n in TEXT_FIELDS), F.exists(k.getField("items"), no_text)]))
    return F.when(any_of(looks), wrong).otherwise(F.lit(False))


def decode_error(value: Column, parsed: Column, other_kind: Column) -> Column:
    """Error kind of a record value given its typed parse and ``has_other_kind``, or null."""
    text = value.cast("string")
    bad = parsed.isNull() | parsed.getField("_corrupt_record").isNotNull() | other_kind
    for name in TIME_FIELDS:
        bad = bad | (parsed.getField(name).isNotNull() & iso_instant(parsed.getField(name)).isNull())
    return (
        F.when(value.isNull(), F.lit("null_value"))
        .when(~F.call_function("is_valid_utf8", text), F.lit("invalid_utf8"))
        .when(bad, F.lit("malformed"))
    )


def decode_records(records: DataFrame, keep: tuple[str, ...] = ("topic", "partition", "offset")) -> DataFrame:
    """Typed wide events from record values, with an ``error`` column.

    Fields are filled by exact name: absent fields are null, unknown fields are
    dropped, a number in a text field becomes its decimal text, integers in
    double fields become doubles, ISO-8601 times with an offset or ``Z`` become
    instants. Text after a complete object is ignored. A value that is null, not
    UTF-8, not one JSON object, or has a known field of the wrong kind (an object,
    list or boolean for text, say) gets an error and null event fields.
    """
    parsed = F.from_json(F.col("value").cast("string"), decode_schema(), _DECODE_OPTIONS)
    staged = records.select(*keep, "value", parse_once(parsed, "_p"))
    staged = staged.select(*dict.fromkeys([*keep, "value"]), "_p", parse_once(has_other_kind(F.col("value"), F.col("_p")), "_k"))
    err = decode_error(F.col("value"), F.col("_p"), F.col("_k"))
    staged = staged.select(*keep, "_p", err.alias("error"))
    ok = F.col("error").isNull()

    def field(name: str) -> Column:
        parsed = F.col("_p").getField(name)
        return iso_instant(parsed) if name in TIME_FIELDS else parsed

    return staged.select(
        *keep,
        "error",
        *[F.when(ok, field(n)).alias(n) for n in WIDE_COLUMNS],
    )


def good_events(decoded: DataFrame) -> DataFrame:
    """The error-free rows of ``decode_records``."""
    return decoded.where(F.col("error").isNull()).drop("error")


def split_errors(records: DataFrame, topics=EVENT_TOPICS, decoded: bool = False) -> tuple[DataFrame, DataFrame]:
    """Decode the records of ``topics`` and split them into (good, errors).

    ``good`` holds typed events with their position; ``errors`` holds the
    position, raw key and value bytes and the error kind. Every input position
    lands in exactly one of them. With ``decoded``, ``records`` is already the
    output of ``decode_records`` keeping topic, partition, offset, key, value.
    """
    recs = records.where(F.col("topic").isin(list(topics)))
    decoded = recs if decoded else decode_records(recs, keep=("topic", "partition", "offset", "key", "value"))
    good = decoded.where(F.col("error").isNull()).drop("error", "key", "value")
    errors = decoded.where(F.col("error").isNotNull()).select("topic", "partition", "offset", "key", "value", "error")
    return good, errors


def first_error(errors: DataFrame) -> None:
    """Strict mode: raise on the first bad record, if there is one."""
    bad = errors.select("topic", "partition", "offset", "error").limit(1).collect()
    if bad:
        r = bad[0]
        raise ValueError(f"bad record at {r['topic']}/{r['partition']}/{r['offset']}: {r['error']}")


# --------------------------------------------------------------------------- schemaless decoding

# End marker appended after a value before parsing it (a string no producer sends).
_SENTINEL = "\u0001end of record\u0001"
_SENTINEL_JSON = "\\u0001end of record\\u0001"


def decode_variant(records: DataFrame, keep: tuple[str, ...] = ("topic", "partition", "offset")) -> DataFrame:
    """Decode values of any JSON shape into ``doc`` text, keeping every field.

    The value must be exactly one valid JSON value: blank, truncated, single
    quoted, trailing text, NaN and duplicate keys are ``malformed``. ``kind``
    names the JSON kind; ``event_id`` and ``event_type`` are the object's
    fields as text when present.
    """
    text = F.col("value").cast("string")
    # The parser stops after the first complete value and ignores the rest.
    # Parsing the text as the first element of an array whose second element
    # is a sentinel makes any trailing text visible: the result must be an
    # array of exactly two elements ending with the sentinel.
    wrapped = F.concat(F.lit("["), text, F.lit(f',"{_SENTINEL_JSON}"]'))
    staged = records.select(*keep, "value", text.alias("_t"), parse_once(F.call_function("try_parse_json", wrapped), "_w"))
    whole = (F.call_function("json_array_length", F.concat(F.lit("["), F.col("_t"), F.lit(f',"{_SENTINEL_JSON}"]'))) == F.lit(2)) & (
        F.call_function("try_variant_get", F.col("_w"), F.lit("$[1]"), F.lit("string")) == F.lit(_SENTINEL)
    )
    err = (
        F.when(F.col("value").isNull(), F.lit("null_value"))
        .when(~F.call_function("is_valid_utf8", F.col("_t")), F.lit("invalid_utf8"))
        .when(F.col("_w").isNull() | ~F.coalesce(whole, F.lit(False)), F.lit("malformed"))
    )
    v = F.call_function("try_variant_get", F.col("_w"), F.lit("$[0]"), F.lit("variant"))
    staged = staged.select(*keep, "_t", err.alias("error"), v.alias("_v"))
    ok = F.col("error").isNull()
    first = F.regexp_extract(F.col("_t"), r"^\s*(.)", 1)
    kind = (
        F.when(first == "{", "object")
        .when(first == "[", "array")
        .when(first == '"', "string")
        .when(first.isin("t", "f"), "boolean")
        .when(first == "n", "null")
        .otherwise("number")
    )

    def get(path: str) -> Column:
        return F.call_function("try_variant_get", F.col("_v"), F.lit(path), F.lit("string"))
    return staged.select(
        *keep,
        "error",
        F.when(ok, kind).alias("kind"),
        F.when(ok & (first == "{"), get("$.event_id")).alias("event_id"),
        F.when(ok & (first == "{"), get("$.event_type")).alias("event_type"),
        F.when(ok, F.to_json(F.col("_v"))).alias("doc"),
    )
