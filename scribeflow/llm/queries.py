"""The corpus operators applied to whole tables: ``(spark, data_dir)`` to a DataFrame.

Tokenizer files are read from ``tokenizer_dir``, or else from the folder that the
environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scribeflow import storage
from scribeflow.llm import (
    curve_packing,
    decontaminate,
    max_entropy_lm,
    near_duplicates,
    page_text,
    perplexity_bands,
    secret_spans,
    token_count,
    toxicity,
    training_order,
)

WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_TOKENIZER = "piece_bpe_32k.model"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file(name: str, tokenizer_dir: str | None = None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def permuted_training_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes all documents as shards in training order and lists every sequence as read back from them."""
    path = storage.fresh_dir(spark, "training-order")
    training_order.write_training_order(table(spark, data_dir, "documents"), tokenizer_file(WORD_TOKENIZER), path)
    return training_order.read_training_order(spark, path).select("slot", "shard", "byte_offset", F.crc32("ids").alias("ids_crc32"))


def text_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return max_entropy_lm.language_model_scores(table(spark, data_dir, "documents"))


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return toxicity.toxic_documents(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"))


def secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    return secret_spans.secret_report(table(spark, data_dir, "documents"))


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return token_count.count_tokens(table(spark, data_dir, "documents"), tokenizer_file(PIECE_TOKENIZER))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    return decontaminate.contamination(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def text_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    return perplexity_bands.judge_quality(table(spark, data_dir, "documents"))


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    return near_duplicates.duplicate_groups(table(spark, data_dir, "documents"))


def packing_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    return curve_packing.packing_plan(table(spark, data_dir, "documents"), tokenizer_file(WORD_TOKENIZER))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return page_text.main_text(table(spark, data_dir, "pages"))
