"""Personal data: the patterns against plain regular expressions, and the learned field on spellings kept from it.

All names, addresses and numbers here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from dabba.llm.personal_data import (
    KINDS,
    SpanField,
    find_personal_data,
    joined,
    learn_from_texts,
    passes_luhn,
    pattern_spans,
    stretches,
)

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plain_spans(text: str) -> list[tuple[int, int, str]]:
    found = []
    for kind, pattern in PLAIN.items():
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            if kind == "ip" and any(int(p) > 255 for p in m[0].split(".")):
                continue
            if kind == "card" and not (12 <= len(digits) <= 19 and passes_luhn(digits)):
                continue
            if kind == "phone" and not 9 <= len(digits) <= 15:
                continue
            found.append((*m.span(), kind))
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2])))


def luhn_number(rng: random.Random, size: int) -> str:
    head = "".join(rng.choice("0123456789") for _ in range(size - 1))
    return next(head + d for d in "0123456789" if passes_luhn(head + d))


def filler(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice("the order came late and we paid for a meal that was cold in version 2.0 of 17 dishes".split()) for _ in range(n))


def phone(rng: random.Random) -> tuple[str, str, str]:
    return tuple(str(rng.randrange(lo, hi)) for lo, hi in ((200, 999), (200, 999), (1000, 9999)))


@pytest.fixture(scope="module")
def texts() -> list[str]:
    rng, found = random.Random(5), []
    for k in range(400):
        a, b, c = phone(rng)
        value = [f"guest{k}.{a}@mail{k % 9}.example.org", f"{k % 256}.12.{k % 200}.7", luhn_number(rng, 16), f"+1 ({a}) {b}-{c}"][k % 4]
        found.append(f"{filler(rng, 12)} {value} {filler(rng, 8)}")
    return found


def test_patterns_match_plain_expressions_on_awkward_text():
    rng = random.Random(3)
    parts = ["a@b.c", "@", "x", ".", "+", "1", "22", "256", "4444 5555", "-", " ", "(", ")", "é", "@d-e.f.g", "%", "\n", "0.0.0.0", "+49 30 1234567"]
    for _ in range(20_000):
        text = "".join(rng.choice(parts) for _ in range(rng.randrange(14)))
        assert pattern_spans(text) == plain_spans(text), text


def test_long_runs_take_linear_time():
    for text in ("a" * 1_000_000, "7" * 300_000, "@" * 300_000, "a@" * 200_000, "1." * 200_000, "+1" * 200_000):
        assert all(a < b for a, b, _ in pattern_spans(text))
        assert len(stretches(text)) <= 1


def test_field_finds_spellings_that_the_patterns_miss(spark, texts):
    field = learn_from_texts(spark.createDataFrame([(t,) for t in texts], "text string"))
    rng, hits, false = random.Random(9), 0, 0
    for k in range(200):
        a, b, c = phone(rng)
        value, kind = [(f"({a}) {b}-{c}", "phone"), (f"{a}.{b}.{c}", "phone"), (f"other{a} @ post.example.net", "email")][k % 3]
        lead, tail = filler(rng, 6), filler(rng, 6)
        base, added = field.spans(f"{lead} {value} {tail}")
        assert base == []
        hits += (len(lead) + 1, len(lead) + 1 + len(value), kind) in added
        wrong = luhn_number(rng, 16)
        false += bool(field.spans(f"{lead} {wrong[:-1]}{(int(wrong[-1]) + 1) % 10} {tail}")[1])
    assert hits >= 180
    assert false <= 10


def test_report_has_a_row_for_every_document(spark, texts):
    odd = [(1, None), (2, ""), (3, texts[0]), (3, texts[0]), (None, texts[1]), (4, "9" * 4_000), (5, "tel +1 (555) 010-2222, card 1")]
    docs = spark.createDataFrame(odd, "doc_id long, text string").selectExpr("doc_id", "text", "doc_id AS spans")
    field = learn_from_texts(docs)
    rows = find_personal_data(docs, field).collect()
    assert sorted(map(str, (r.doc_id for r in rows))) == sorted(str(d) for d, _ in odd)
    by_text = {(r.doc_id, r.base_sha256) for r in rows}
    assert by_text == {(d, hashlib.sha256(joined(plain_spans(t or "")).encode()).hexdigest()) for d, t in odd}
    for r in rows:
        assert (r.spans.count(":") == 0) == (r.spans == "")
    assert find_personal_data(docs.limit(0), learn_from_texts(docs.limit(0))).count() == 0


def test_field_without_examples_adds_nothing():
    assert SpanField.learn([]).spans("call 555-010-2222 now") == ([], [])
