"""Topic reports without SQL equal brute-force Python over every record."""

from __future__ import annotations

import json
import math
import os

import pytest


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def sf001(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def _records(spark, sf001):
    return spark.read.parquet(f"{sf001}/topic_records.parquet").collect()


def _strict_object(value):
    """The JSON object of a record value, or None when it is not exactly one
    valid JSON object (NaN and duplicate keys rejected)."""
    if value is None:
        return None
    try:
        text = bytes(value).decode("utf-8")
    except UnicodeDecodeError:
        return None

    def no_duplicates(pairs):
        keys = [k for k, _ in pairs]
        if len(keys) != len(set(keys)):
            raise ValueError("duplicate key")
        return dict(pairs)

    def no_constants(name):
        raise ValueError(name)

    try:
        obj = json.loads(text, object_pairs_hook=no_duplicates, parse_constant=no_constants)
    except ValueError:
        return None
    return obj if isinstance(obj, dict) else None


def _strict_value(text):
    def no_duplicates(pairs):
        keys = [k for k, _ in pairs]
        if len(keys) != len(set(keys)):
            raise ValueError("duplicate key")
        return dict(pairs)

    def no_constants(name):
        raise ValueError(name)

    return json.loads(text, object_pairs_hook=no_duplicates, parse_constant=no_constants)


def test_decode_records_variant_matches_brute_force(spark, sf001):
    from dabba.plans.consumer import decode_records_variant

    got = {(r["topic"], r["partition"], r["offset"]): r for r in decode_records_variant(spark, sf001).collect()}
    kinds = {dict: "object", list: "array", str: "string", bool: "boolean", type(None): "null", int: "number", float: "number"}
    for r in _records(spark, sf001):
        g = got[(r["topic"], r["partition"], r["offset"])]
        if r["value"] is None:
            assert g["error"] == "null_value"
            continue
        try:
            text = bytes(r["value"]).decode("utf-8")
        except UnicodeDecodeError:
            assert g["error"] == "invalid_utf8"
            continue
        try:
            value = _strict_value(text)
        except ValueError:
            assert g["error"] == "malformed", text
            continue
        assert g["error"] is None, text
        assert g["kind"] == kinds[type(value)]
        assert json.loads(g["doc"]) == value
        if isinstance(value, dict):
            for name in ("event_id", "event_type"):
                v = value.get(name)
                assert g[name] == (None if v is None else v if isinstance(v, str) else json.dumps(v))
