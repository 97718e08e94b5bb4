"""From raw documents to token ids: the stages of a training corpus, in order.

Each stage takes (spark, docs, base_dir) and returns the documents it keeps, in the
columns of ``documents``; the last returns their token ids. ``run`` writes every
stage's result to the session's shared folder and reads it back for the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dabba.llm.batches import materialise
from dabba.llm.decontamination import drop_leaks
from dabba.llm.merge_dropout import default_model, encode_documents
from dabba.llm.quality_rules import fit_quality_model, keep_good, rule_statistics
from dabba.llm.secret_scan import learn_from_texts, redact_secrets
from dabba.llm.simhash import keep_one
from dabba.sources.tables import read_table


def keep_quality(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject; the rules are calibrated on ``labels``."""
    stats = materialise(rule_statistics(docs), "rule_statistics")
    return keep_good(docs, fit_quality_model(stats, read_table(spark, base_dir, "labels")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return keep_one(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that contain an item of ``benchmark``."""
    return drop_leaks(docs, read_table(spark, base_dir, "benchmark"))


def hide_secrets(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Redact credentials in the texts; every document stays."""
    return redact_secrets(docs, learn_from_texts(docs))


def encode(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Token ids of every document."""
    return encode_documents(docs, default_model())


STAGES = [
    ("quality_rules", keep_quality),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", decontaminate),
    ("secret_scan", hide_secrets),
    ("encoding", encode),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stages over ``documents``."""
    docs = read_table(spark, base_dir, "documents")
    for name, stage in STAGES:
        docs = materialise(stage(spark, docs, base_dir), name)
    return docs
