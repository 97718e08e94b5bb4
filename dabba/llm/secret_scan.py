"""Secrets in text: fixed patterns, then formats inferred from known credentials.

Credentials that the patterns find, or labelled ones given by the caller, are read
as strings over character classes and put in a prefix tree for each kind. States
whose next symbols and endings are statistically alike are merged, which leaves a
small probabilistic automaton of the format. Every long run of letters and digits
is then scored: it counts as a secret if a credential automaton finds it as
likely as most of the credentials it learned from, and likelier than the
automaton of ordinary long runs does. That one learns from runs that no credential
automaton takes for its own, so credentials without a label don't pass as ordinary,
however many there are.

Null and empty texts hold no secrets. Spans are in code points, end exclusive.
Spans of different patterns may overlap; learned ones never overlap a pattern's.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections import defaultdict, deque
from collections.abc import Callable, Iterable
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from dabba.llm.batches import text_slices
from dabba.sources.tables import read_table

#: Kind, pattern, the group that holds the secret, and its least length.
PATTERNS = [
    ("assign", re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.A | re.I), 2, 12),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 18),
    ("hex", re.compile(r"[0-9a-f]{16,}"), 0, 16),
]
KINDS = [*(p[0] for p in PATTERNS), "format"]
ORDINARY = "ordinary"
CANDIDATE = re.compile(r"[A-Za-z0-9+/_.=-]{11,}[A-Za-z0-9+/=]")
MIXED = re.compile(r"(?=[^0-9]*[0-9])(?=[^A-Za-z]*[A-Za-z])")
#: Distinct credentials of each kind that an automaton is learned from.
SAMPLE = 400
REDACTED = "[secret]"

Span = tuple[int, int, str]


def pattern_spans(text: str) -> list[tuple[Span, str]]:
    """Spans of the fixed patterns with the secret in each, by start, then kind as listed."""
    found = []
    for rank, (kind, pattern, group, least) in enumerate(PATTERNS):
        for m in pattern.finditer(text):
            if len(m[group]) >= least:
                found.append((m.start(), rank, m.end(), kind, m[group]))
    return [((start, end, kind), secret) for start, _, end, kind, secret in sorted(found)]


def candidates(text: str, taken: Iterable[Span]) -> list[tuple[int, int]]:
    """Long runs with letters and digits that overlap none of the spans in ``taken``."""
    taken, found, k = sorted(taken), [], 0
    reach = 0
    for m in CANDIDATE.finditer(text):
        while k < len(taken) and taken[k][0] < m.end():
            reach, k = max(reach, taken[k][1]), k + 1
        if reach <= m.start() and MIXED.match(m[0]):
            found.append(m.span())
    return found


CLASSES = str.maketrans({
    **{c: "0" for c in "0123456789"}, **{c: "a" for c in "abcdef"}, **{c: "x" for c in "ghijklmnopqrstuvwxyz"},
    **{c: "A" for c in "ABCDEF"}, **{c: "X" for c in "GHIJKLMNOPQRSTUVWXYZ"},
})


@dataclass
class Automaton:
    """A probabilistic automaton: visits and endings of each state, and its moves by symbol (state, uses)."""

    visits: list[int] = field(default_factory=lambda: [0])
    ends: list[int] = field(default_factory=lambda: [0])
    moves: list[dict[str, tuple[int, int]]] = field(default_factory=lambda: [{}])
    limit: float = 0.0

    @classmethod
    def learn(cls, values: Iterable[str], confidence: float = 0.05) -> Automaton:
        """Merge compatible states of the values' prefix tree, those nearest the start first."""
        tree = cls()
        values = sorted(set(values))
        for value in values:
            tree._add(value.translate(CLASSES))
        tree._merge_states(math.sqrt(math.log(2 / confidence) / 2))
        tree._drop_unused()
        scores = sorted(tree.score(v) for v in values)
        tree.limit = scores[len(scores) // 20] if scores else 0.0
        return tree

    def _add(self, symbols: str) -> None:
        state = 0
        self.visits[0] += 1
        for s in symbols:
            to, uses = self.moves[state].get(s, (len(self.visits), 0))
            if not uses:
                self.visits.append(0), self.ends.append(0), self.moves.append({})
            self.moves[state][s] = (to, uses + 1)
            state = to
            self.visits[state] += 1
        self.ends[state] += 1

    def _alike(self, a: int, b: int, bound: float) -> bool:
        """Whether the endings and moves of two states, and of all states behind them, may have equal odds."""
        todo = [(a, b)]
        while todo:
            a, b = todo.pop()
            n, m = self.visits[a], self.visits[b]
            if not n or not m:
                continue
            slack = bound * (1 / math.sqrt(n) + 1 / math.sqrt(m))
            if abs(self.ends[a] / n - self.ends[b] / m) > slack:
                return False
            for s in self.moves[a].keys() | self.moves[b].keys():
                (x, p), (y, q) = self.moves[a].get(s, (-1, 0)), self.moves[b].get(s, (-1, 0))
                if abs(p / n - q / m) > slack:
                    return False
                if x >= 0 and y >= 0:
                    todo.append((x, y))
        return True

    def _fold(self, into: int, state: int) -> None:
        """Add the counts of ``state`` and of the tree behind it to ``into`` and the states behind that."""
        todo = [(into, state)]
        while todo:
            into, state = todo.pop()
            self.visits[into] += self.visits[state]
            self.ends[into] += self.ends[state]
            for s, (to, uses) in self.moves[state].items():
                if s in self.moves[into]:
                    own, before = self.moves[into][s]
                    self.moves[into][s] = (own, before + uses)
                    todo.append((own, to))
                else:
                    self.moves[into][s] = (to, uses)

    def _merge_states(self, bound: float) -> None:
        kept, done = [0], {0}
        todo = deque([0])
        while todo:
            state = todo[0]
            step = next(((s, to) for s, (to, _) in sorted(self.moves[state].items()) if to not in done), None)
            if step is None:
                todo.popleft()
                continue
            symbol, to = step
            same = next((k for k in kept if self._alike(k, to, bound)), None)
            if same is None:
                kept.append(to), done.add(to), todo.append(to)
            else:
                self.moves[state][symbol] = (same, self.moves[state][symbol][1])
                self._fold(same, to)
                todo = deque(kept)  # a merge can give any state new moves

    def _drop_unused(self) -> None:
        """Keep only the states that moves from the start lead to."""
        order = {0: 0}
        for state in (todo := [0]):
            for to, _ in self.moves[state].values():
                if to not in order:
                    order[to] = len(order)
                    todo.append(to)
        self.visits, self.ends = [self.visits[s] for s in order], [self.ends[s] for s in order]
        self.moves = [{c: (order[to], uses) for c, (to, uses) in self.moves[s].items()} for s in order]

    def score(self, value: str) -> float:
        """Mean log-likelihood of a value's symbols and its ending."""
        total, state = 0.0, 0
        for s in value.translate(CLASSES):
            to, uses = self.moves[state].get(s, (0, 0))
            total += math.log((uses + 0.01) / (self.visits[state] + 1))
            state = to
        total += math.log((self.ends[state] + 0.01) / (self.visits[state] + 1))
        return total / (len(value) + 1)


@dataclass
class SecretModel:
    """An automaton for each kind of credential, and one for ordinary runs."""

    credentials: dict[str, Automaton] = field(default_factory=dict)
    ordinary: Automaton | None = None

    def is_secret(self, value: str) -> bool:
        plain = self.ordinary.score(value) if self.ordinary else -math.inf
        return any((score := a.score(value)) >= a.limit and score > plain for a in self.credentials.values())

    def spans(self, text: str) -> list[Span]:
        """All spans by start, then kind as listed in ``KINDS``."""
        base = [span for span, _ in pattern_spans(text)]
        learned = [(a, b, KINDS[-1]) for a, b in candidates(text, base) if self.is_secret(text[a:b])]
        return sorted(base + learned, key=lambda s: (s[0], KINDS.index(s[2])))


def _smallest_values(docs: DataFrame, find: Callable[[str], list[tuple[str, str]]], sample: int) -> DataFrame:
    """``kind``, ``value`` and hash of what ``find`` gives for the texts.

    Each task passes on the ``sample`` values of each kind with the smallest
    hashes, so the smallest of all are among them.
    """

    def run(batches):
        smallest: dict[str, dict[int, str]] = defaultdict(dict)
        for _, texts in text_slices(batches):
            for text in map(bytes.decode, texts):
                for kind, value in find(text):
                    smallest[kind][xxh64_intdigest(value, 0) >> 1] = value
            for kind, values in smallest.items():
                if len(values) > sample:
                    smallest[kind] = dict(sorted(values.items())[:sample])
        rows = [(kind, value, rank) for kind, values in smallest.items() for rank, value in values.items()]
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], ["kind", "value", "rank"])

    return docs.select("text").mapInArrow(run, "kind string, value string, rank long")


def known_values(docs: DataFrame, sample: int = SAMPLE) -> DataFrame:
    """``kind``, ``value`` and ``rank`` of credentials that the fixed patterns find in the texts."""
    return _smallest_values(docs, lambda text: [(kind, secret) for (_, _, kind), secret in pattern_spans(text)], sample)


def ordinary_values(docs: DataFrame, model: SecretModel, sample: int = SAMPLE) -> DataFrame:
    """``kind``, ``value`` and ``rank`` of long runs that neither a pattern nor a credential automaton of ``model`` accepts."""
    credentials = SecretModel(model.credentials)

    def find(text: str) -> list[tuple[str, str]]:
        if not candidates(text, ()):
            return []
        runs = [text[a:b] for a, b in candidates(text, [s for s, _ in pattern_spans(text)])]
        return [(ORDINARY, r) for r in runs if not credentials.is_secret(r)]

    return _smallest_values(docs, find, sample)


def learn_from_texts(docs: DataFrame, sample: int = SAMPLE) -> SecretModel:
    """Automata from the credentials in the texts, then one from the long runs that those leave."""
    known = learn_secrets(known_values(docs, sample), sample)
    return SecretModel(known.credentials, learn_secrets(ordinary_values(docs, known, sample), sample).ordinary)


def learn_secrets(values: DataFrame, sample: int = SAMPLE) -> SecretModel:
    """Automata from labelled values: ``kind`` (``ordinary`` for what is no credential), ``value`` and ``rank``.

    Of each kind the ``sample`` distinct values of lowest rank are used.
    """
    values = values.persist()
    learned = {}
    for kind in [*(p[0] for p in PATTERNS), ORDINARY]:
        own = values.where(F.col("kind") == kind).select("rank", "value").distinct().orderBy("rank", "value").limit(sample)
        if texts := [r.value for r in own.collect()]:
            learned[kind] = Automaton.learn(texts)
    values.unpersist()
    return SecretModel({k: a for k, a in learned.items() if k != ORDINARY}, learned.get(ORDINARY))


def _joined(spans: Iterable[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)


def scan_secrets(docs: DataFrame, model: SecretModel) -> DataFrame:
    """``doc_id``, number of spans of each pattern, checksum of the patterns' spans, and all spans."""
    names = ["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans", "n_format"]

    def run(batches):
        for rows, texts in text_slices(batches):
            found = []
            for text in map(bytes.decode, texts):
                spans = model.spans(text)
                counts = [sum(s[2] == kind for s in spans) for kind in KINDS]
                base = _joined(s for s in spans if s[2] != KINDS[-1])
                found.append((*counts[:3], hashlib.sha256(base.encode()).hexdigest(), _joined(spans), counts[3]))
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), *(pa.array(c) for c in zip(*found))], names)

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        run, "doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, spans string, n_format long"
    )


def redact(text: str, spans: Iterable[Span]) -> str:
    """``text`` with every stretch that spans cover replaced by a mark."""
    parts, at = [], 0
    for start, end, _ in spans:
        if start >= at:
            parts += [text[at:start], REDACTED]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def redact_secrets(docs: DataFrame, model: SecretModel) -> DataFrame:
    """The documents with the secrets in ``text`` redacted; null texts stay null, and ``n_chars`` follows the text."""

    def run(batches):
        for rows, texts in text_slices(batches):
            changed = [redact(t, model.spans(t)) for t in map(bytes.decode, texts)]
            text = pa.array(changed, mask=rows.column("text").is_null().to_numpy(zero_copy_only=False))
            yield rows.set_column(rows.schema.get_field_index("text"), "text", text.cast(rows.column("text").type))

    redacted = docs.mapInArrow(run, docs.schema)
    if "n_chars" not in docs.columns:
        return redacted
    kind = docs.schema["n_chars"].dataType
    return redacted.withColumn("n_chars", F.when(F.col("text").isNotNull(), F.length("text").cast(kind)).otherwise(F.col("n_chars")))


def secret_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Secrets in every document of ``documents``, by pattern and by learned format."""
    docs = read_table(spark, base_dir, "documents")
    return scan_secrets(docs, learn_from_texts(docs))
