"""From raw documents to packed training sequences.

Each stage takes the session, the documents its predecessor kept and the folder
of the other tables, and returns the documents it keeps, with all their columns;
the last one returns where each piece of them was packed. ``run`` writes every
stage's result to the shared work folder and reads it back, so a lost executor
costs no earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scribeflow import storage
from scribeflow.llm import curve_packing, decontaminate, near_duplicates, secret_spans, toxicity
from scribeflow.llm.queries import WORD_TOKENIZER, table, tokenizer_file


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents scored as toxic go."""
    return toxicity.without_toxic(docs, table(spark, data_dir, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-duplicates stays."""
    return near_duplicates.without_near_duplicates(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with a passage of the benchmark go."""
    return decontaminate.without_contaminated(docs, table(spark, data_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents stay; secrets in them are masked."""
    return secret_spans.with_secrets_masked(docs)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents are packed into training sequences."""
    return curve_packing.packing_plan(docs, tokenizer_file(WORD_TOKENIZER))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_passages),
    ("secrets", mask_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applies all stages to ``documents``."""
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES:
        path = storage.fresh_dir(spark, f"pipeline-{name}")
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
