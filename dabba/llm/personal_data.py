"""Personal data in text: fixed patterns, then a semi-Markov conditional random field.

E-mail and IP addresses, card and phone numbers in their usual spelling are found by
patterns. What those find also serves as labels. The field reads the stretches around
digits and ``@`` as tokens and scores whole candidate spans of up to ``MAX_TOKENS``
tokens for each type: by their shape, number of digits, check digit, what touches them
and the word before. A dynamic programme then picks the boundaries and types of all
spans of a stretch at once. It learns other spellings as well, because every labelled
span is also shown in the spellings of ``respell``.

Stretches without a span, such as versions, order numbers and card numbers with a
wrong check digit, are examples of what is no personal data.

Null and empty texts hold no personal data; repeated rows give repeated results.
Spans are in code points, end exclusive. Spans of different patterns may overlap;
learned ones never overlap a pattern's.
"""

from __future__ import annotations

import hashlib
import re
import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from dabba.llm.batches import text_slices
from dabba.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")
LOCAL_PART = string.ascii_letters + string.digits + "._%+-"
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

#: Longest span of the field, in tokens.
MAX_TOKENS = 16
#: Stretches that the field learns from: so many with a span of each type, and twice as many without any.
SAMPLE = 200
#: Longer stretches are searched, but not learned from.
MAX_LEARNED_TOKENS = 48

Span = tuple[int, int, str]


def _digits(text: str) -> str:
    return "".join(c for c in text if c in string.digits)


def passes_luhn(digits: str) -> bool:
    """Whether the last of the digits is the check digit of the others."""
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses, found from their ``@`` so that long runs of letters are read once."""
    end = sign = 0
    while (sign := text.find("@", sign)) >= 0:
        if m := DOMAIN.match(text, sign):
            before = text[max(end, text.rfind("@", end, sign) + 1) : sign]
            if size := len(before) - len(before.rstrip(LOCAL_PART)):
                end = m.end()
                yield sign - size, end
        sign += 1


def pattern_spans(text: str) -> list[Span]:
    """Spans of the fixed patterns by start, then type as listed."""
    found = [(a, b, "email") for a, b in _emails(text)] if "@" in text else []
    for m in IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in m[0].split(".")):
            found.append((*m.span(), "ip"))
    for m in CARD.finditer(text):
        digits = _digits(m[0])
        if 12 <= len(digits) <= 19 and passes_luhn(digits):
            found.append((*m.span(), "card"))
    if "+" in text:
        found += [(*m.span(), "phone") for m in PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15]
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2])))


def _overlapping(spans: list[Span], runs: list[tuple[int, int]]) -> Iterator[tuple[int, int, list[Span]]]:
    """Each run of text with the spans that overlap it; both are in order."""
    waiting, k = [], 0
    for start, end in runs:
        while k < len(spans) and spans[k][0] < end:
            waiting.append(spans[k])
            k += 1
        waiting = [s for s in waiting if s[1] > start]
        yield start, end, waiting


# --------------------------------------------------------------------------- stretches and their tokens

SIGN = re.compile(r"[0-9@]\S*")
TOKEN = re.compile(r"[^\W\d_]+|[0-9]+|\S")


def _word_before(text: str, at: int, least: int) -> int:
    """Where the word before ``at`` begins, if only one space lies between."""
    start = at - 1
    while start > least and not text[start - 1].isspace():
        start -= 1
    return start if least < at and text[at - 1].isspace() and start < at - 1 else at


def stretches(text: str) -> list[tuple[int, int]]:
    """Runs of words that hold a digit or ``@``, each with a word on either side."""
    found: list[list[int]] = []
    for m in SIGN.finditer(text):
        start, least = m.start(), found[-1][1] if found else 0
        while start > least and not text[start - 1].isspace():
            start -= 1
        start = _word_before(text, start, least)
        if found and start <= least + 1:
            found[-1][1] = m.end()
        else:
            found.append([start, m.end()])
    for k, run in enumerate(found):
        after, limit = run[1] + 1, found[k + 1][0] if k + 1 < len(found) else len(text)
        while after < limit and not text[after].isspace():
            after += 1
        run[1] = min(after, limit)
    return [(a, b) for a, b in found]


@dataclass(frozen=True)
class Token:
    start: int
    end: int
    text: str

    @property
    def shape(self) -> str:
        first = self.text[0]
        return f"<{len(self.text)}>" if first in string.digits else "a" if first.isalpha() else first


def tokens(text: str, start: int, end: int) -> list[Token]:
    return [Token(*m.span(), m[0]) for m in TOKEN.finditer(text, start, end)]


def candidates(words: list[Token], taken: Iterable[Span] = ()) -> Iterator[tuple[int, int, list[str]]]:
    """Candidate spans (first token, end token) that overlap nothing in ``taken``, with their features."""
    reach, taken, free = 0, sorted(taken, reverse=True), []
    for w in words:
        while taken and taken[-1][0] < w.end:
            reach = max(reach, taken.pop()[1])
        free.append(reach <= w.start)
    shapes = [w.shape for w in words]
    for i, first in enumerate(words):
        if shapes[i] not in "a+(" and shapes[i][0] != "<":
            continue
        whole, digits, sign, gaps = "", "", False, 0
        before = words[i - 1] if i else None
        attached = before is not None and before.end == first.start
        context = ["left:" + (shapes[i - 1][0] if attached else " ")]
        if before is not None and not attached:
            context.append("before:" + before.text.lower())
        for j in range(i, min(len(words), i + MAX_TOKENS)):
            if not free[j]:
                break
            if j > i and words[j - 1].end < words[j].start:
                whole += " "
                gaps += "@" not in (shapes[j - 1], shapes[j])
            whole += shapes[j]
            sign |= shapes[j] == "@"
            if shapes[j][0] == "<":
                digits += words[j].text
            elif shapes[j] != "a":
                continue
            if not sign and (len(digits) < 7 or "a" in whole):
                continue  # only addresses have letters
            touched = j + 1 < len(words) and words[j + 1].start == words[j].end
            # A full stop or comma after a span ends a sentence unless more text follows at once.
            ends = touched and shapes[j + 1] in ".,;:!?" and (j + 2 == len(words) or words[j + 2].start > words[j + 1].end)
            features = [
                "any", "shape:" + whole, "kinds:" + re.sub(r"<\d+>", "0", whole), f"digits:{len(digits)}", f"sign:{sign}",
                f"gaps:{min(gaps, 4)}{sign}", "right:" + (shapes[j + 1][0] if touched and not ends else " "), *context,
            ]
            if 12 <= len(digits) <= 19:
                features.append(f"luhn:{passes_luhn(digits)}")
            yield i, j + 1, features


# --------------------------------------------------------------------------- the field


@dataclass
class SpanField:
    """Weights of each span feature for each type; a token outside all spans scores 0."""

    weights: dict[str, tuple[float, ...]]

    @classmethod
    def learn(cls, examples: list[tuple[str, list[Span]]], rounds: int = 120, penalty: float = 0.02) -> SpanField:
        """Raise the likelihood of the examples' spans against all other ways to cut and label them."""
        names: dict[str, int] = {}
        run, first, end, used, gold = [], [], [], [], []
        count = 0
        for text, spans in examples:
            words = tokens(text, 0, len(text))
            if not words or len(words) > MAX_LEARNED_TOKENS:
                continue
            right = {(a, b): KINDS.index(kind) for a, b, kind in spans}
            for i, j, features in candidates(words):
                run.append(count), first.append(i), end.append(j)
                used.append([names.setdefault(f, len(names) + 1) for f in features])
                gold.append(right.get((words[i].start, words[j - 1].end), -1))
            count += 1
        if not run:
            return cls({})
        run, first, end, gold = map(np.array, (run, first, end, gold))
        width = max(map(len, used))
        uses = np.array([u + [0] * (width - len(u)) for u in used])  # feature 0 stands for none
        target = (gold[:, None] == np.arange(len(KINDS))).astype(float)
        by_end = [np.flatnonzero(end == e) for e in range(end.max() + 1)]
        by_first = [np.flatnonzero(first == s) for s in range(end.max() + 1)]
        weights = np.zeros((len(names) + 1, len(KINDS)))
        speed = np.zeros_like(weights)
        for _ in range(rounds):
            odds = np.exp(np.minimum(weights[uses].sum(axis=1), 50))
            span = odds.sum(axis=1)
            ahead, behind = np.ones((2, len(by_end), count))
            for e in range(1, len(by_end)):
                k = by_end[e]
                ahead[e] = ahead[e - 1] + np.bincount(run[k], ahead[first[k], run[k]] * span[k], count)
            for s in range(len(by_end) - 2, -1, -1):
                k = by_first[s]
                behind[s] = behind[s + 1] + np.bincount(run[k], behind[end[k], run[k]] * span[k], count)
            chance = odds * (ahead[first, run] * behind[end, run] / behind[0, run])[:, None]
            miss = target - chance
            slope = -penalty * weights
            for kind in range(len(KINDS)):
                slope[:, kind] += np.bincount(uses.ravel(), np.repeat(miss[:, kind], width), len(weights))
            slope[0] = 0
            speed += slope**2
            weights += 0.5 * slope / np.sqrt(speed + 1e-9)
        return cls({name: tuple(weights[k]) for name, k in names.items()})

    def best_spans(self, words: list[Token], taken: Iterable[Span] = ()) -> list[Span]:
        """The spans of the best way to cut and label the tokens."""
        none = (0.0,) * len(KINDS)
        options: dict[int, list[tuple[int, float, str]]] = {}
        for i, j, features in candidates(words, taken):
            score, kind = max(zip(map(sum, zip(*(self.weights.get(f, none) for f in features))), KINDS))
            if score > 0:
                options.setdefault(j, []).append((i, score, kind))
        if not options:
            return []
        best: list[tuple[float, int, str]] = [(0.0, 0, "")]
        for e in range(1, len(words) + 1):
            best.append(max([(best[e - 1][0], e - 1, ""), *((best[i][0] + s, i, kind) for i, s, kind in options.get(e, ()))]))
        found, e = [], len(words)
        while e:
            _, start, kind = best[e]
            if kind:
                found.append((words[start].start, words[e - 1].end, kind))
            e = start
        return found[::-1]

    def spans(self, text: str) -> tuple[list[Span], list[Span]]:
        """Spans of the patterns, and those that the field adds."""
        if not SIGN.search(text):
            return [], []
        base = pattern_spans(text)
        added = [s for a, b, near in _overlapping(base, stretches(text)) for s in self.best_spans(tokens(text, a, b), near)]
        return base, added


# --------------------------------------------------------------------------- learning from texts


def respell(kind: str, value: str) -> list[str]:
    """Other spellings of an address or number, which the patterns do not match."""
    if kind == "email":
        return [value.replace("@", " @ ")]
    if kind == "card":
        return [".".join(re.findall("..?.?.?", _digits(value)))]
    if kind == "phone":
        digits = _digits(value)[-10:]
        area, office, line = digits[:-7], digits[-7:-4], digits[-4:]
        return [f"({area}) {office}-{line}", f"{area}-{office}-{line}", f"{area}.{office}.{line}"]
    return []


def _examples(text: str) -> Iterator[tuple[str, str, list[Span]]]:
    """Type, text and spans of each stretch that can be learned from."""
    for start, end, near in _overlapping(pattern_spans(text), stretches(text)):
        if end - start <= 20 * MAX_LEARNED_TOKENS and not any(a[1] > b[0] for a, b in zip(near, near[1:])):
            yield near[0][2] if near else "none", text[start:end], [(a - start, b - start, kind) for a, b, kind in near]


def sample_examples(docs: DataFrame, sample: int = SAMPLE) -> list[tuple[str, list[Span]]]:
    """Stretches of the texts with the spans of the patterns in them.

    The ``sample`` distinct ones of each type with the smallest hashes count, and
    twice as many without a span. Each task passes on no more than that.
    """
    limits = {kind: sample for kind in KINDS} | {"none": 2 * sample}

    def run(batches):
        kept: dict[str, dict[int, tuple[str, str]]] = {kind: {} for kind in limits}
        for _, texts in text_slices(batches):
            for text in map(bytes.decode, texts):
                for kind, piece, spans in _examples(text):
                    kept[kind][xxh64_intdigest(piece, 0) >> 1] = (piece, joined(spans))
            for kind, limit in limits.items():
                if len(kept[kind]) > limit:
                    kept[kind] = dict(sorted(kept[kind].items())[:limit])
        rows = [(kind, rank, *row) for kind, found in kept.items() for rank, row in found.items()]
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], ["kind", "rank", "piece", "spans"])

    rows = docs.select("text").mapInArrow(run, "kind string, rank long, piece string, spans string").persist()
    found = []
    for kind, limit in limits.items():
        own = rows.where(F.col("kind") == kind).distinct().orderBy("rank", "piece").limit(limit).collect()
        found += [(r.piece, [(int(a), int(b), k) for k, a, b in (s.split(":") for s in r.spans.split(",") if s)]) for r in own]
    rows.unpersist()
    return found


def learn_from_texts(docs: DataFrame, sample: int = SAMPLE) -> SpanField:
    """A field learned from what the patterns find in the texts, in their spelling and in others."""
    examples = sample_examples(docs, sample)
    for text, spans in list(examples):
        if len(spans) == 1:
            a, b, kind = spans[0]
            for other in respell(kind, text[a:b]):
                examples.append((text[:a] + other + text[b:], [(a, a + len(other), kind)]))
            if kind == "card":  # with another last digit the check fails, so it is no card
                examples.append((text[: b - 1] + str((int(text[b - 1]) + 5) % 10) + text[b:], []))
    return SpanField.learn(examples)


# --------------------------------------------------------------------------- results


def joined(spans: Iterable[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)


def find_personal_data(docs: DataFrame, field: SpanField) -> DataFrame:
    """``doc_id``, number of spans of each pattern, checksum of those spans, all spans, and how many the field added."""
    names = ["doc_id", *(f"n_{kind}" for kind in KINDS), "base_sha256", "spans", "n_added"]

    def run(batches):
        for rows, texts in text_slices(batches):
            found = []
            for text in map(bytes.decode, texts):
                base, added = field.spans(text)
                every = sorted(base + added, key=lambda s: (s[0], KINDS.index(s[2]))) if added else base
                counts = [sum(s[2] == kind for s in base) for kind in KINDS]
                found.append((*counts, hashlib.sha256(joined(base).encode()).hexdigest(), joined(every), len(added)))
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), *(pa.array(c) for c in zip(*found))], names)

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        run, ", ".join(["doc_id long", *(f"n_{k} long" for k in KINDS), "base_sha256 string", "spans string", "n_added long"])
    )


def personal_data_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Personal data in every document of ``documents``, by pattern and by learned spelling."""
    docs = read_table(spark, base_dir, "documents")
    return find_personal_data(docs, learn_from_texts(docs))
