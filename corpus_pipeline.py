"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, data_dir)``, where ``docs`` is what the stage
before it kept, and returns a DataFrame; all but the last keep the columns of
``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from pagestream.llm import decontamination, jaccard_join, packing, quality, secret_scan
from pagestream.llm.tables import read_table, written


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    return quality.accepted(docs, quality.train(docs, read_table(spark, data_dir, "labels")))


def keep_one_copy(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return jaccard_join.without_near_duplicates(docs)


def drop_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that hold questions of the benchmark."""
    return decontamination.without_leaks(docs, read_table(spark, data_dir, "benchmark"))


def hide_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace secrets in the texts by a mark."""
    return secret_scan.redact(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Lay the texts' tokens out in sequences that mix the sources evenly."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


STAGES = [
    ("quality classifier", keep_good),
    ("near-duplicate join", keep_one_copy),
    ("benchmark decontamination", drop_leaks),
    ("secret scan", hide_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder, each to the written result of the last."""
    docs = read_table(spark, data_dir, "documents")
    for number, (_, stage) in enumerate(STAGES, 1):
        docs = written(stage(spark, docs, data_dir), f"corpus_stage_{number}")
    return docs
