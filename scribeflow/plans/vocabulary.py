"""Whether the words that clients ask to boost are heard in their transcripts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import split_words
from ..operators import requests as ops
from ..tables import Tables
from .outcomes import rendered_results

_OUTER = r"^[^\p{L}\p{M}\p{N}]+|[^\p{L}\p{M}\p{N}]+$"


def spoken_words(text: Column) -> Column:
    """The words of a text in lower case, without punctuation around them."""
    return F.filter(F.transform(split_words(F.lower(text)), lambda w: F.regexp_replace(w, _OUTER, "")), lambda w: w != "")


def heard_phrases(phrases: Column, words: Column) -> Column:
    """Those of ``phrases`` (words joined by blanks) that ``words`` holds in a row.

    The transcript is cut into windows of each length that a phrase has, and both
    sets meet in a hash table, so the work doesn't grow with phrases times words.
    """
    lengths = F.array_distinct(F.transform(phrases, lambda p: F.size(F.split(p, " "))))
    fitting = F.filter(lengths, lambda n: n <= F.size(words))
    windows = F.transform(
        fitting, lambda n: F.transform(F.sequence(F.lit(1), F.size(words) - n + 1), lambda i: F.array_join(F.slice(words, i, n), " "))
    )
    return F.array_intersect(phrases, F.flatten(windows))


def boost_word_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per boosted phrase the finished requests that boost it and those whose transcript holds it.

    A request counts a phrase once. Phrases compare without case and outer punctuation.
    """
    t = Tables(spark, data_dir)
    asked = ops.prepare(t.requests, t.uploads).where("final_status IS NULL AND size(p_word_boost) > 0")
    entries = F.transform("p_word_boost", lambda e: F.array_join(spoken_words(e), " "))
    phrases = F.array_distinct(F.filter(entries, lambda p: p != ""))
    asked = asked.select("request_id", phrases.alias("phrases")).where("size(phrases) > 0")
    told = rendered_results(spark, data_dir).select("request_id", spoken_words(F.coalesce("text", F.lit(""))).alias("words"))
    both = asked.join(told, "request_id").select("phrases", heard_phrases(F.col("phrases"), F.col("words")).alias("heard"))
    each = both.select("heard", F.explode("phrases").alias("phrase"))
    counted = each.groupBy("phrase").agg(F.count("*").alias("requests"), F.count_if(F.array_contains("heard", F.col("phrase"))).alias("heard"))
    return counted.withColumn("share", F.col("heard") / F.col("requests"))
