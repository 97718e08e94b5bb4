"""Helpers shared by the text operators: bounded slices of Arrow batches, words
of many texts at once, and tables written to the session's shared folder."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from dabba.session import run_dir

SLICE_BYTES = 4 << 20


def text_slices(
    batches: Iterable[pa.RecordBatch], column: str = "text", max_bytes: int = SLICE_BYTES
) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Runs of rows holding about ``max_bytes`` of text, with their texts as UTF-8.

    A slice has one row at least, so a longer text comes alone. A null text
    counts as an empty one.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        texts = [t or b"" for t in batch.column(column).cast(pa.binary()).to_pylist()]
        ends = np.cumsum([len(t) for t in texts])
        start = 0
        while start < len(texts):
            base = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, base + max_bytes, side="right")))
            yield batch.slice(start, stop - start), texts[start:stop]
            start = stop


def split_words(texts: list[bytes]) -> tuple[list[bytes], np.ndarray]:
    """Every word of the texts in order, and the number of words of each text.

    Words are runs of anything but ASCII white space, which is what
    ``bytes.split()`` cuts at.
    """
    words: list[bytes] = []
    counts = np.zeros(len(texts), dtype=np.int64)
    for i, text in enumerate(texts):
        own = text.split()
        counts[i] = len(own)
        words += own
    return words, counts


def factorize(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """A number for each word, equal for equal words, and the distinct words."""
    values = np.empty(len(words), dtype=object)
    values[:] = words
    return pd.factorize(values)


def offsets(counts: np.ndarray) -> np.ndarray:
    """Start of each group of a flat array, and the end of the last."""
    return np.concatenate([[0], np.cumsum(counts)]).astype(np.int64)


SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def materialise(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared folder and read back, so that later
    jobs neither recompute it nor depend on the executors that made it. The
    shuffle files of the write go as soon as it ends."""
    spark = df.sparkSession
    path = run_dir(spark, name)
    before = spark.conf.get(SHUFFLE_CLEANUP, "false")
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)
