"""Prepare the ``documents`` table for training: five stages, each written before the next reads.

Documents in no known language go first, then exact and near copies, then documents that hold
benchmark items; what remains is encoded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollwatch.llm.bpe import encoded, tokenizer_text
from rollwatch.llm.common import fold, read, stored
from rollwatch.llm.decontaminate import drop_contaminated
from rollwatch.llm.exact_dedup import drop_duplicates
from rollwatch.llm.language_id import keep_known_languages, train
from rollwatch.llm.near_dedup import drop_near_duplicates


def languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep texts in a known language."""
    return keep_known_languages(docs, train(docs.where(fold("doc_id", 4) != 2)))


def exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the newest of equal texts."""
    return drop_duplicates(docs, keep="largest")


def near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def benchmark_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return drop_contaminated(docs, read(spark, sf_dir, "benchmark"))


def tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the remaining texts: ``doc_id, n_tokens, ids, decoded``."""
    return encoded(docs, tokenizer_text()).select("doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids", "decoded")


STAGES = [
    ("language", languages),
    ("exact_copies", exact_copies),
    ("near_copies", near_copies),
    ("benchmark_items", benchmark_items),
    ("tokens", tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
