"""The text operators against brute-force versions, on small rows made up for the tests and on the odd tables."""

from __future__ import annotations

import hashlib
import os
import random
import zlib
from datetime import date, timedelta
from itertools import takewhile

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from dabba.llm import passages, simple8b
from dabba.llm.components import component_roots
from dabba.llm.decontamination import drop_leaks, find_leaks
from dabba.llm.hilbert_shards import assign_shards, hilbert_index, write_shards
from dabba.llm.merge_dropout import STEPS, DropoutEncoder, default_model, encode_documents
from dabba.llm.passages import repeated_passages
from dabba.llm.quality_rules import QualityModel, keep_good, quality_report, rule_statistics
from dabba.llm.secret_scan import SecretModel, known_values, learn_from_texts, learn_secrets, redact_secrets, scan_secrets
from dabba.llm.simhash import keep_one, near_duplicates, simhash
from dabba.llm.suffix_arrays import BYTES, common_strings, remove_repeated_strings
from dabba.llm.suffix_automata import WORDS, matched_windows, remove_repeated_words
from dabba.llm.token_files import BatchTokenizer, KnownParts, batch_tokenizer, read_token_files, write_token_files
from dabba.llm.warc_bundles import fetch_pages, read_bundles, write_bundles
from dabba.session import run_dir

PROSE = " ".join(f"word{i % 97}x{i % 13}" for i in range(160))
#: Made up: null, empty, blank, short, repeated and long texts, repeated and null ids, control characters.
TEXTS = [
    (1, PROSE), (2, PROSE), (3, "An own start. " + PROSE + " And an end."), (3, "short"), (4, None), (5, ""), (6, " \n\t "),
    (7, "the same the same " * 40), (8, "\x00\x1c  two  spaces▁ 日本語 é\n\n<|endoftext|> end "), (9, "x" * 70_000),
    (None, PROSE), (None, None), (10, PROSE[300:700]),
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "other", 1) for i, t in TEXTS]
    return spark.createDataFrame(rows, "doc_id long, text string, print string, kept int")


@pytest.fixture(scope="module")
def no_docs(docs):
    return docs.where("false")


def by_id(doc_id):
    return 2**62 if doc_id is None else doc_id


def repeated(items, window, cut):
    """For each text, which of its symbols lie in a window that a smaller doc_id has too."""
    least = {}
    for i, t in items:
        s = cut(t)
        for k in range(len(s) - window + 1):
            key = tuple(s[k : k + window])
            least[key] = min(least.get(key, by_id(i)), by_id(i))
    for i, t in items:
        s = cut(t)
        gone = [False] * len(s)
        for k in range(len(s) - window + 1):
            if least[tuple(s[k : k + window])] < by_id(i):
                gone[k : k + window] = [True] * window
        yield i, s, gone


def test_repeated_strings_match_brute_force(docs, no_docs):
    expected = [
        (i, len(s), sum(g), sum(x and not y for x, y in zip(g, [False, *g])), bytes(b for b, x in zip(s, g) if not x))
        for i, s, g in repeated(TEXTS, 50, lambda t: (t or "").encode())
    ]
    found = [(r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.text)) for r in remove_repeated_strings(docs).collect()]
    assert sorted(found, key=str) == sorted(expected, key=str)
    assert remove_repeated_strings(no_docs).count() == 0


def test_repeated_words_match_brute_force(docs, no_docs):
    expected = [
        (i, len(s), sum(g), b" ".join(w for w, x in zip(s, g) if not x).decode())
        for i, s, g in repeated(TEXTS, 50, lambda t: (t or "").encode().split())
    ]
    found = [tuple(r) for r in remove_repeated_words(docs).collect()]
    assert sorted(found, key=str) == sorted(expected, key=str)
    assert remove_repeated_words(no_docs).count() == 0


@pytest.mark.parametrize("alphabet, resolver, remove, cut", [
    (BYTES, common_strings, remove_repeated_strings, lambda t: t.encode()),
    (WORDS, matched_windows, remove_repeated_words, lambda t: t.encode().split()),
], ids=["strings", "words"])
def test_a_phrase_of_many_documents_is_split(spark, alphabet, resolver, remove, cut):
    # Made up: a common phrase, each time with other text around it, and now and then with the same.
    sep, phrase = ("", "in the same common phrase of all") if alphabet is BYTES else (" ", " ".join(f"common{i}" for i in range(30)))
    around = [sep.join(hashlib.sha1(f"{i // 2 if i % 50 == 1 else i}".encode()).hexdigest()[:25]) for i in range(4_500)]
    items = [(i, sep.join([a, phrase, a[::-1]])) for i, a in enumerate(around)]
    texts = spark.createDataFrame(items, "doc_id long, text string").coalesce(1)

    def bounded(stretches, docs, anchor):
        assert np.unique(anchor, return_counts=True)[1].max() < 4_000
        return resolver(stretches, docs, anchor)

    assert repeated_passages(texts, alphabet, bounded).count() == 1
    found = {r[0]: r[2] for r in remove(texts).collect()}
    assert found == {i: sum(gone) for i, _, gone in repeated(items, 50, cut)} and sum(found.values()) > 0


def test_many_buckets_share_few_partitions(spark, docs, monkeypatch):
    whole = sorted(map(tuple, remove_repeated_words(docs).collect()), key=str)
    monkeypatch.setattr(passages, "BUCKET_BYTES", 2_000)
    monkeypatch.setattr(passages, "PARTITIONS", 3)
    assert passages.in_buckets(spark.range(50).withColumnRenamed("id", "bucket"), 50).rdd.getNumPartitions() == 3
    assert sorted(map(tuple, remove_repeated_words(docs).collect()), key=str) == whole


@pytest.mark.parametrize("top", [1, 2, 300, 60_000, 2**32])
def test_simple8b_round_trip(top):
    ids = np.random.default_rng(top).integers(0, top, 9_000)
    ids[::3] = 0
    for n in (0, 1, 4096, 9_000):
        words, blocks = simple8b.encode(ids[:n])
        assert (simple8b.decode(words, blocks, n) == ids[:n]).all()


def test_token_files_hold_the_tokenizers_ids_in_order(spark, docs, no_docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = batch_tokenizer(path).tokenizer
    rows = sorted(TEXTS, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or ""))
    start, expected = 0, []
    for i, t in rows:
        ids = np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, 0], dtype="<u4")
        expected.append((i, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    found = read_token_files(write_token_files(docs, path, run_dir(spark, "tokens"))).orderBy("start").collect()
    assert [(r.start, r.n_tokens) for r in found][-1][0] == expected[-1][1]
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, expected))
    assert read_token_files(write_token_files(no_docs, path, run_dir(spark, "tokens"))).count() == 0


def test_words_in_use_are_tokenised_once(monkeypatch):
    """Also when there are more words than are kept, and with any punctuation behind them."""
    tokenizer = BatchTokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), most_parts=40)
    asked, one_split = [], KnownParts._one_split
    monkeypatch.setattr(KnownParts, "_one_split", lambda self, text, space="": asked.append(text) or one_split(self, text, space))
    for i in range(30):
        tokenizer.encode([f"so often$$$ {' '.join('abcdefghij'[i % 10] * n for n in range(i + 1, i + 9))}"])
    assert asked.count("often") == 1
    assert len(tokenizer.spaced) + len(tokenizer.spaced.older) <= 60


def test_parts_of_texts_have_the_ids_of_the_whole():
    tokenizer = BatchTokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), most_parts=500)
    pieces = ["word", "don't", "It's", "s", "é", "Straße", "ǆ", "中", "7", "'", "''", "$$$", "_", "<|endoftext|>", "-", ".", "\\", " ", " ", " ", "  ", "\n", "\n\n", "\t", "\r", "\xa0", "\u0301"]
    rng = random.Random(5)
    texts = ["".join(rng.choices(pieces, k=rng.randrange(40))) for _ in range(4_000)]
    for k in range(0, len(texts), 100):
        ids, counts = tokenizer.encode(texts[k : k + 100])
        whole = [e.ids for e in tokenizer.tokenizer.encode_batch(texts[k : k + 100], add_special_tokens=False)]
        assert counts.tolist() == [*map(len, whole)]
        assert ids.tolist() == [i for w in whole for i in w]


def test_quality_rules(docs, no_docs, odd_dir, spark):
    stats = {r.doc_id: r for r in rule_statistics(docs.where("doc_id > 3")).collect()}
    assert (stats[7].n_words, stats[7].n_repeat_words, stats[7].word_chars) == (160, 160, 560)
    assert [stats[i].n_words for i in (4, 5, 6)] == [0, 0, 0]
    assert {r.doc_id for r in keep_good(docs, QualityModel()).collect()} == {None, 1, 2, 3, 10}
    assert keep_good(no_docs, QualityModel()).count() == 0
    judged = quality_report(spark, odd_dir).where("NOT base_failed")
    labels = spark.read.parquet(f"{odd_dir}/labels.parquet")
    right = judged.join(labels.where("toxic = 0"), "doc_id").agg(F.avg((F.col("kept") == (F.col("quality") == 1)).cast("int")))
    assert right.first()[0] > 0.97


def test_near_duplicates_match_brute_force(docs, no_docs):
    prints = [int(p) for p in simhash([(t or "").encode() for _, t in TEXTS])]
    group = list(range(len(TEXTS)))
    for _ in TEXTS:
        group = [min(group[j] for j, q in enumerate(prints) if (p ^ q).bit_count() <= 3) for p in prints]
    names = {g: min((i for (i, _), h in zip(TEXTS, group) if h == g and i is not None), default=None) for g in group}
    found = near_duplicates(docs).collect()
    assert sorted((str(r.doc_id), str(r.component_id)) for r in found) == sorted((str(i), str(names[g])) for (i, _), g in zip(TEXTS, group))
    kept = keep_one(docs)
    assert kept.columns == docs.columns and kept.count() == len(set(group))
    assert near_duplicates(no_docs).count() == keep_one(no_docs).count() == 0


def test_components_of_a_long_path_and_a_star(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)]
    roots = component_roots(spark.createDataFrame(edges, "a long, b long")).collect()
    assert {r.node: r.root for r in roots} == {i: 0 for i in range(1, 41)} | {i: 100 for i in range(101, 160)}


def test_leaks_need_consistent_slots(spark, docs, no_docs):
    # Made-up question and variants of it.
    question = "If Anna buys 12 apples at 3 dollars each and gives Ben 4 of them, how much has Anna spent on the apples left?"
    other = question.replace("Anna", "Maria").replace("12", "15")
    mixed = "If Maria buys" + other.removeprefix("If Maria buys").replace("Maria", "Peter")
    texts = spark.createDataFrame([(1, "Before. " + question), (2, other + " After."), (3, mixed), (4, None), (5, "")], "doc_id long, text string")
    items = spark.createDataFrame([(7, question), (8, None), (9, "")], "item_id long, text string")
    assert {(r.doc_id, r.item_id, r.verbatim) for r in find_leaks(texts, items).collect()} == {(1, 7, True), (2, 7, False)}
    assert {r.doc_id for r in drop_leaks(texts, items).collect()} == {3, 4, 5}
    assert drop_leaks(docs, items).count() == len(TEXTS) and find_leaks(no_docs, items).count() == 0


def test_short_items_are_found_by_their_own_values(spark):
    items = spark.createDataFrame([(1, "The answer is 12."), (2, "What is 12?"), (3, "Which river runs through the old town?")], "item_id long, text string")
    texts = spark.createDataFrame([
        (1, "The answer is 12."), (2, "Well. The answer is 12. And then we left."), (3, "what is 7"), (4, "I ask: what is 12? Nobody knows."),
        (5, "which river runs through the old town"), *((i, f"{PROSE[i:]} plain text number {i}") for i in range(10, 60)),
    ], "doc_id long, text string").coalesce(1)
    for own in (texts, texts.where("doc_id < 10"), *(texts.where(f"doc_id = {i}") for i in range(1, 6))):
        ids = {r.doc_id for r in own.collect()}
        assert {(r.doc_id, r.item_id) for r in find_leaks(own, items).collect()} == {x for x in ((1, 1), (2, 1), (4, 2), (5, 3)) if x[0] in ids}


def test_leaks_with_many_slots_are_found(spark):
    # Made-up questions and copies with other values.
    train = "A train travels 60 km in 2 hours and 90 km in 3 hours. What is its average speed?"
    marbles = "Tom has 4 marbles. Ann has 7. Tom gives Ann 2 marbles. How many marbles does Tom have left?"
    row = "Sort the numbers 3 9 27 81 243 729 from largest to smallest."
    items = spark.createDataFrame([(1, train), (2, marbles), (3, row)], "item_id long, text string")
    copies = [
        "A train travels 75 km in 4 hours and 80 km in 5 hours. What is its average speed?",
        "Eva has 5 marbles. Leo has 8. Eva gives Leo 3 marbles. How many marbles does Eva have left?",
        "Sort the numbers 5 8 26 80 242 728 from largest to smallest.",
        "Eva has 5 marbles. Leo has 8. Max gives Kim 3 marbles. How many marbles does Sam have left?",
        "Results 3 9 27 81 244 730 12 13 14 15 in 2 hours and 3 hours",
    ]
    texts = spark.createDataFrame(list(enumerate(copies, 1)), "doc_id long, text string")
    assert {(r.doc_id, r.item_id, r.verbatim) for r in find_leaks(texts, items).collect()} == {(i, i, False) for i in (1, 2, 3)}


def test_each_copy_of_a_question_is_judged_by_itself(spark):
    # A made-up question, a sheet with two versions of it, and one with an inconsistent version.
    question = "If Anna buys 12 apples at 3 dollars each and gives Ben 4 of them, how much has Anna spent on the apples left?"
    first, second = question.replace("Anna", "Maria").replace("12", "15"), question.replace("Anna", "Eva").replace("12", "18")
    mixed = "If Maria buys" + first.removeprefix("If Maria buys").replace("Maria", "Peter")
    longer = first.replace("each and", "each in the small shop at the corner and")
    texts = spark.createDataFrame(
        [(1, f"{first} {second}"), (2, f"{mixed} {mixed}"), (3, f"{second} {question} {first}"), (4, f"{mixed} {PROSE} {longer}")],
        "doc_id long, text string",
    )
    items = spark.createDataFrame([(7, question)], "item_id long, text string")
    assert {(r.doc_id, r.verbatim) for r in find_leaks(texts, items).collect()} == {(1, False), (3, True), (4, False)}
    assert [r.doc_id for r in drop_leaks(texts, items).collect()] == [2]


def test_hilbert_curve_visits_neighbours(spark):
    cells = spark.range(512).selectExpr("id % 8 AS a", "id div 8 % 8 AS b", "id div 64 AS c")
    rows = cells.select("*", hilbert_index([F.col(c) for c in "abc"], 3).alias("h")).orderBy("h").collect()
    assert [r.h for r in rows] == list(range(512))
    assert all(abs(x.a - y.a) + abs(x.b - y.b) + abs(x.c - y.c) == 1 for x, y in zip(rows, rows[1:]))


def test_shards_have_equal_rows(docs, no_docs):
    rows = assign_shards(docs, ["print", "kept"], shards=5).collect()
    slots = {s: sorted(r.slot for r in rows if r.shard == s) for s in range(5)}
    assert all(v == list(range(len(v))) for v in slots.values())
    assert {len(v) for v in slots.values()} == {2, 3}
    assert sorted(r.size for r in rows) == sorted(len((t or "").encode()) + 16 for _, t in TEXTS)
    assert assign_shards(no_docs, ["print"]).count() == 0


def test_filter_on_any_dimension_reads_few_shards(spark, scratch):
    # Made up: sources with a long common beginning, days, and columns named like those of the result.
    rows = [(i, f"text {i}", f"https://example.org/{i * 7 % 8}", date(2026, 1, 1) + timedelta(i * 11 % 64), i % 3, "old") for i in range(4096)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, day date, size int, shard string")
    write_shards(docs, ["source", "day"], f"{scratch}/shards", shards=64)
    written = spark.read.parquet(f"{scratch}/shards")
    assert sorted((r.doc_id, r.text, r.source, r.day, r.size) for r in written.collect()) == [r[:5] for r in rows]
    ranges = written.groupBy("shard").agg(*(f(c).alias(f"{f.__name__}_{c}") for f in (F.min, F.max) for c in ("source", "day"))).collect()
    assert len(ranges) == 64
    for column in ("source", "day"):
        values = {r[2 if column == "source" else 3] for r in rows}
        read = [sum(s[f"min_{column}"] <= v <= s[f"max_{column}"] for s in ranges) for v in values]
        assert max(read) <= 16
    for dimensions in (["size", "doc_id"], ["shard", "day"]):
        assert assign_shards(docs, dimensions, shards=5).count() == len(rows)


def test_secrets_are_found_and_redacted(spark, no_docs):
    # Credentials made up for the test.
    keys = [hashlib.sha1(str(i).encode()).hexdigest() for i in range(60)]
    rows = [(i, f'x Token = "{k}" y') for i, k in enumerate(keys)] + [(90, "AKIA" + "Q7" * 8), (91, None), (92, ""), (93, "password: short"),
            (94, "mail7.example.com is no key"), (95, "toKen=abcdefabcdef12")]
    texts = spark.createDataFrame(rows, "doc_id long, text string")
    model = learn_secrets(known_values(texts))
    found = {r.doc_id: r for r in scan_secrets(texts, model).collect()}
    assert found[0].spans == "assign:2:51,hex:11:51" and found[90].spans == "access:0:20"
    assert found[0].base_sha256 == hashlib.sha256(b"assign:2:51,hex:11:51").hexdigest()
    assert [found[i].n_assign for i in (91, 92, 93, 94, 95)] == [0] * 5 and found[94].spans == ""
    clean = {r.doc_id: r.text for r in redact_secrets(texts, model).collect()}
    assert clean[0] == 'x [secret]" y' and clean[91] is None and clean[94] == rows[-2][1]
    assert scan_secrets(no_docs, SecretModel()).count() == 0


def test_many_bare_keys_are_still_found(spark):
    # Credentials made up for the test: few with a label, many without, and ordinary long names.
    keys = ["k9-" + hashlib.sha1(str(i).encode()).hexdigest()[:24].upper() for i in range(900)]
    labelled, bare = keys[:200], keys[200:]
    names = [f"chapter-{i}/figure-{i % 7}.png" for i in range(3)]
    rows = [(i, f"token: {k} end") for i, k in enumerate(labelled)] + [(1_000 + i, f"- {k} -") for i, k in enumerate(bare)]
    rows += [(5_000 + i, f"see {n} there") for i, n in enumerate(names)]
    texts = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: r.n_format for r in scan_secrets(texts, learn_from_texts(texts)).collect()}
    assert sum(found[1_000 + i] for i in range(len(bare))) > 0.9 * len(bare)
    assert not any(found[5_000 + i] for i in range(len(names)))


def test_merge_dropout_is_lossless(docs, no_docs):
    from sentencepiece import SentencePieceProcessor

    library, plain, varied = SentencePieceProcessor(model_file=default_model()), DropoutEncoder(default_model(), 0), DropoutEncoder(default_model())
    texts = [t or "" for _, t in TEXTS]
    assert all(plain.encode(t).tolist() == library.encode(t) for t in texts if "▁" not in t)
    assert all(varied.decode(varied.encode(t, seed)) == t for t in texts for seed in range(5))
    assert len({tuple(varied.encode("another segmentation", seed).tolist()) for seed in range(20)}) > 2
    rows = encode_documents(docs, default_model()).collect()
    assert len(rows) == len(TEXTS) and all(r.lossless and len(r.ids) == r.n_tokens for r in rows)
    assert encode_documents(no_docs, default_model()).count() == 0


def test_merge_dropout_draws_anew_for_every_occurrence(spark):
    encoder = DropoutEncoder(default_model())
    word, long = " segmentation", " " + "internationalisation" * 8
    keys = [(5 + k * int(STEPS[1])) % 2**64 for k in range(3_000)]
    skipped = sum(len(list(takewhile(lambda t: t < 64, encoder._turns(key)))) for key in keys)
    assert abs(skipped / 64 / 3_000 - 26 / 256) < 0.005
    # Merged together, words have the ids that each has by itself.
    for own in (word, " the", " a", " wonderfully"):
        expected = b"".join(encoder.encode_word(own, encoder._turns(key))[0] for key in keys)
        assert encoder.encode((own * 3_000)[1:], 5).tobytes() == expected
    assert len({tuple(encoder.encode(long[1:], seed).tolist()) for seed in range(20)}) > 10
    assert [encoder.encode(word * 50, s).tolist() for s in (1, 1)] == [DropoutEncoder(default_model()).encode(word * 50, 1).tolist()] * 2
    # Single letters only, if every merge is skipped.
    assert len(DropoutEncoder(default_model(), 1).encode(word[1:])) == len(word)
    same = spark.createDataFrame([(i, "another segmentation of it") for i in range(40)], "doc_id long, text string")
    assert len({tuple(r.ids) for r in encode_documents(same, default_model()).collect()}) > 5


def test_warc_bundles_round_trip(spark):
    # Made-up pages: two copies of a large one, a small repeated one, odd urls.
    big = "<p>é</p>" * 200
    pages = [(1, "http://a/ b\n", big), (2, None, big), (3, "http://c", "small"), (4, "http://d", "small"), (5, "u", None), (None, "v", big)]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    index = write_bundles(table, run_dir(spark, "warc"))
    found = {r.page_id: (r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in read_bundles(index).collect()}
    digest = hashlib.sha1(big.encode()).hexdigest()
    size = len(big.encode())
    assert found[2] == (size, digest, "response", None)
    assert found[1] == found[None] == (size, digest, "revisit", 2)
    assert found[3][2] == found[4][2] == "response" and found[5][0] == 0
    asked = spark.createDataFrame([(1,), (3,), (77,)], "page_id long")
    assert {(r.page_id, r.html) for r in fetch_pages(index, asked).collect()} == {(1, big), (3, "small")}
    assert read_bundles(write_bundles(table.where("false"), run_dir(spark, "warc"))).count() == 0


def test_pipeline_stages_keep_clean_documents(spark, scratch):
    """Every stage over made-up documents with copies, a benchmark question, a credential and odd rows."""
    clean = [f"Report {i}: " + " ".join(f"term{(i * 31 + k * k) % 997}" for k in range(60)) for i in range(122)]
    clean, others = clean[:120], clean[120:]
    question = "Which of the old bridges over the river was rebuilt after the great flood of the last century?"
    odd = [(500, None), (501, ""), (502, clean[7]), (503, clean[7]), (504, f"{others[0]} {question}"), (505, f"{others[1]} token = a8Kd93jfKq02LmZx81")]
    rows = [(i, t, "en", "web", len(t or "")) for i, t in [*enumerate(clean), *odd]]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars int").write.parquet(f"{scratch}/documents.parquet")
    labels = [(i, 1, 0) for i in range(120)] + [(500, 0, 0), (501, 0, 0)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([(1, question)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    docs, seen = spark.read.parquet(f"{scratch}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES:
        found = stage(spark, docs, scratch)
        if name != "encoding":
            assert found.columns == docs.columns
            docs = spark.createDataFrame(found.collect(), docs.schema)
        seen[name] = {r.doc_id: r for r in found.collect()}
    assert {500, 501}.isdisjoint(seen["quality_rules"])
    assert len(seen["quality_rules"]) > 115
    assert {502, 503}.isdisjoint(seen["near_duplicates"]) and len(seen["near_duplicates"]) >= len(seen["quality_rules"]) - 2
    assert set(seen["near_duplicates"]) - set(seen["decontamination"]) == {504}
    assert "a8Kd93jfKq02LmZx81" not in seen["secret_scan"][505].text and len(seen["secret_scan"]) == len(seen["encoding"])
    assert all(r.lossless for r in seen["encoding"].values())
