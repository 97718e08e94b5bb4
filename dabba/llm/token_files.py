"""Token-id files: tokenise documents and store their ids in packed binary files.

Documents are range-partitioned by doc_id, so the files in order hold all ids in
ascending doc_id order, each document closed by an end id. Layout of a file,
little-endian: the Simple-8b words of all blocks; the number of words of each
block (u32); doc_id, whether it is set, and number of ids of each document
(i64, u8, i64); then a footer of five u64: words, blocks, documents, ids, magic
number. Any range of ids can be read alone.

A null or empty text gives a document of the end id alone. Null doc_ids come
first; rows that repeat a doc_id stay separate documents, ordered by text.
Each task writes files under names of its own and only those it reports are
read, so lost or repeated tasks leave no trace in the result.
"""

from __future__ import annotations

import os
import re
import string
import uuid
import zlib
from array import array

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dabba.llm import simple8b
from dabba.llm.batches import materialise, offsets, text_slices
from dabba.llm.storage import open_input, open_output
from dabba.session import run_dir
from dabba.sources.tables import read_table

MAGIC = int.from_bytes(b"S8BTOKEN", "little")
END_ID = 0
READ_IDS = 1 << 20

#: Letters up to here are letters to every Unicode version.
LAST_LATIN = "\u024f"
#: Patterns begin with the character they look for, which is quick to find.
INNER_SPACE = re.compile(r" (?<=\S )(?=\S)")
LINE_BREAK = re.compile(r"\n(?<=\S\n)(?=[A-Za-zÀ-ÖØ-öø-ÿ])")


def _byte_symbols() -> dict[int, str]:
    """The character that stands for each byte in a byte-level vocabulary."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}


class KnownParts(dict):
    """Ids of parts of text, found when first asked for; None if a part must not be coded alone.

    ``before`` is what stands before each part: a space or nothing. Most parts
    are letters, perhaps with punctuation marks or a line break behind. The
    split pattern of the vocabulary cuts there, so they go straight to the model.
    Parts in ``older`` are taken over when they are asked for again.
    """

    def __init__(self, tokenizer, before: str, older: dict[str, bytes | None] | None = None):
        super().__init__()
        self.older = older or {}
        self.tokenizer, self.model, self.before = tokenizer, tokenizer.model, before
        self.symbols = _byte_symbols()
        self.space = self.symbols[32] if before else ""
        self.marks = {"": b""}

    def _one_split(self, text: str, space: str = "") -> bytes:
        """Ids of text that the split pattern leaves whole."""
        symbols = text if text.isascii() and text.isprintable() else text.encode().decode("latin-1").translate(self.symbols)
        return array("I", [t.id for t in self.model.tokenize(space + symbols)]).tobytes()

    def __missing__(self, part: str) -> bytes | None:
        if part in self.older:
            self[part] = ids = self.older.pop(part)
            return ids
        word = part.rstrip(string.punctuation)
        if word.isalpha() and (word.isascii() or max(word) <= LAST_LATIN):
            behind = part[len(word) :]
            if behind not in self.marks:
                self.marks[behind] = self._one_split(behind)
            ids = (self[word] if behind else self._one_split(word, self.space)) + self.marks[behind]
        elif self.before and (not part or part[0].isspace() or part[-1].isspace()):
            ids = None
        else:
            ids = array("I", self.tokenizer.encode(self.before + part, add_special_tokens=False).ids).tobytes()
        self[part] = ids
        return ids


class BatchTokenizer:
    """Whole texts through a byte-level BPE, each distinct word once.

    No token spans a single space between two other characters and the character
    before it, and none a single line break and the letter behind it, so a
    text's ids are those of its parts cut there. Ids of up to ``most_parts``
    parts are kept between batches; those not used for longest go first.
    """

    def __init__(self, path: str, most_parts: int = 800_000):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.most_parts = most_parts
        self.bare, self.spaced = KnownParts(self.tokenizer, ""), KnownParts(self.tokenizer, " ")

    def _text(self, text: str) -> bytes:
        lines = []
        for number, line in enumerate(LINE_BREAK.split(text)):
            parts = line.split(" ")
            ids = [*map(self.spaced.__getitem__, parts[1:])]
            if None in ids:  # white space beside a space: cut with more care
                parts = INNER_SPACE.split(line)
                ids = [self.spaced[p] or self._whole(" " + p) for p in parts[1:]]
            lines += [self.bare["\n"]] * (number > 0) + [self.bare[parts[0]], *ids]
        return b"".join(lines)

    def _whole(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def _renewed(self, known: KnownParts) -> KnownParts:
        """``known``, or once it is half full an empty one that takes over what is used again."""
        if len(known) <= self.most_parts // 2:
            return known
        return KnownParts(self.tokenizer, known.before, dict(known))

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in one array, and the number of ids of each."""
        self.bare, self.spaced = self._renewed(self.bare), self._renewed(self.spaced)
        ids = [self._text(t) for t in texts]
        return np.frombuffer(b"".join(ids), dtype=np.uint32), np.array([len(x) // 4 for x in ids], dtype=np.int64)


_TOKENIZERS: dict[str, BatchTokenizer] = {}


def batch_tokenizer(path: str) -> BatchTokenizer:
    """The tokenizer of a file, loaded once in each Python worker."""
    if path not in _TOKENIZERS:
        _TOKENIZERS[path] = BatchTokenizer(path)
    return _TOKENIZERS[path]


def close_texts(ids: np.ndarray, counts: np.ndarray, end_id: int = END_ID) -> np.ndarray:
    """``ids`` with ``end_id`` after those of each text."""
    return np.insert(ids, np.cumsum(counts), end_id)


class TokenFileWriter:
    """Writes one token file; ids of a part-filled block wait for the next call."""

    def __init__(self, path: str):
        self.path, self.out = path, open_output(path)
        self.rest = np.zeros(0, dtype=np.uint32)
        self.blocks, self.doc_ids, self.set, self.counts = [], [], [], []

    def _write(self, ids: np.ndarray) -> None:
        words, blocks = simple8b.encode(ids)
        self.out.write(words.astype("<u8").tobytes())
        self.blocks.append(blocks)

    def add(self, doc_ids: pa.Array, ids: np.ndarray, counts: np.ndarray) -> None:
        self.doc_ids.append(doc_ids.fill_null(0).to_numpy())
        self.set.append(doc_ids.is_valid().to_numpy(zero_copy_only=False))
        self.counts.append(counts)
        ids = np.concatenate([self.rest, ids])
        full = len(ids) // simple8b.BLOCK * simple8b.BLOCK
        self._write(ids[:full])
        self.rest = ids[full:]

    def close(self) -> tuple[int, int]:
        """Number of documents and of ids."""
        self._write(self.rest)
        blocks, counts = np.concatenate(self.blocks), np.concatenate([np.zeros(0, dtype=np.int64), *self.counts])
        self.out.write(blocks.astype("<u4").tobytes())
        for values, kind in ((self.doc_ids, "<i8"), (self.set, "u1"), ([counts], "<i8")):
            self.out.write(np.concatenate([np.zeros(0), *values]).astype(kind).tobytes() if kind == "u1"
                           else b"".join(v.astype(kind).tobytes() for v in values))
        footer = [int(blocks.sum()), len(blocks), len(counts), int(counts.sum()), MAGIC]
        self.out.write(np.array(footer, dtype="<u8").tobytes())
        self.out.close()
        return len(counts), int(counts.sum())


class TokenFile:
    """Reads a token file: its documents, and any range of its ids."""

    def __init__(self, path: str):
        self.file = open_input(path)
        size = self.file.size()
        footer = np.frombuffer(self.file.read_at(40, size - 40), dtype="<u8").astype(np.int64)
        if int(footer[4]) != MAGIC:
            raise ValueError(f"{path} is not a token file")
        n_words, n_blocks, n_docs, self.n_ids = map(int, footer[:4])
        at = 8 * n_words
        self.block_words = np.frombuffer(self.file.read_at(4 * n_blocks, at), dtype="<u4").astype(np.int64)
        at += 4 * n_blocks
        doc_ids = np.frombuffer(self.file.read_at(8 * n_docs, at), dtype="<i8")
        is_set = np.frombuffer(self.file.read_at(n_docs, at + 8 * n_docs), dtype="u1")
        self.doc_ids = pa.array(doc_ids, mask=is_set == 0)
        self.counts = np.frombuffer(self.file.read_at(8 * n_docs, at + 9 * n_docs), dtype="<i8")
        self.word_starts = offsets(self.block_words)

    def read(self, start: int, stop: int) -> np.ndarray:
        """The ids from position ``start`` to ``stop``."""
        if stop <= start:
            return np.zeros(0, dtype="<u4")
        first, last = start // simple8b.BLOCK, -(-stop // simple8b.BLOCK)
        low, high = int(self.word_starts[first]), int(self.word_starts[last])
        words = np.frombuffer(self.file.read_at(8 * (high - low), 8 * low), dtype="<u8")
        base = first * simple8b.BLOCK
        ids = simple8b.decode(words, self.block_words[first:last], min(self.n_ids, last * simple8b.BLOCK) - base)
        return ids[start - base : stop - base].astype("<u4")


def write_token_files(docs: DataFrame, tokenizer_path: str, folder: str, end_id: int = END_ID) -> DataFrame:
    """Write the documents' ids to files below ``folder``; one row for each file.

    Returns ``file_no``, ``path``, ``n_docs``, ``n_ids`` and ``first_id``, the
    number of ids in the files before. ``file_no`` follows doc_id.
    """

    def run(batches):
        writer = None
        for rows, texts in text_slices(batches):
            writer = writer or TokenFileWriter(f"{folder}/{uuid.uuid4().hex}.tokens")
            ids, counts = batch_tokenizer(tokenizer_path).encode([t.decode() for t in texts])
            writer.add(rows.column("doc_id"), close_texts(ids, counts, end_id), counts + 1)
            part = rows.column("part")[0].as_py()
        if writer:
            n_docs, n_ids = writer.close()
            yield pa.RecordBatch.from_pylist([{"part": part, "path": writer.path, "n_docs": n_docs, "n_ids": n_ids}])

    ordered = (
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
        .repartitionByRange("doc_id", F.crc32(F.encode("text", "UTF-8")))
        .sortWithinPartitions("doc_id", "text")
        .withColumn("part", F.spark_partition_id())
    )
    files = materialise(ordered.mapInArrow(run, "part long, path string, n_docs long, n_ids long"), "token_files")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return files.select(
        F.row_number().over(Window.orderBy("part")).alias("file_no"), "path", "n_docs", "n_ids",
        F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("first_id"),
    )


def read_token_files(files: DataFrame) -> DataFrame:
    """Every document in the files: ``doc_id``, ``start``, ``n_tokens`` and the checksum of its ids."""

    def run(batches):
        for batch in batches:
            for path, first_id in zip(batch.column("path").to_pylist(), batch.column("first_id").to_pylist()):
                file = TokenFile(path)
                ends = offsets(file.counts)
                doc = 0
                while doc < len(file.counts):
                    stop = max(doc + 1, int(np.searchsorted(ends, ends[doc] + READ_IDS, side="right")) - 1)
                    ids = memoryview(file.read(int(ends[doc]), int(ends[stop]))).cast("B")
                    cuts = (4 * (ends[doc : stop + 1] - ends[doc])).tolist()
                    sums = [zlib.crc32(ids[a:b]) for a, b in zip(cuts, cuts[1:])]
                    yield pa.RecordBatch.from_arrays(
                        [file.doc_ids[doc:stop], pa.array(first_id + ends[doc:stop]), pa.array(file.counts[doc:stop]),
                         pa.array(sums, pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"],
                    )
                    doc = stop

    return files.repartition(max(1, files.count())).mapInArrow(run, "doc_id long, start long, n_tokens long, ids_crc32 long")


def token_file_report(spark: SparkSession, base_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Write all ``documents`` as token files and list what the files hold.

    ``tokenizer_path`` is a byte-level BPE of the tokenizers library, by default
    ``byte_bpe_50k.json`` in the folder that TOKENIZER_DIR names.
    """
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = read_table(spark, base_dir, "documents")
    return read_token_files(write_token_files(docs, path, run_dir(spark, "tokens")))
