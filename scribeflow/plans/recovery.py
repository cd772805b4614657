"""What to do about accepted requests that were left without a transcript."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import requests as ops
from ..operators.finalize import finalize
from ..storage import fresh_dir
from ..tables import Tables
from .transcripts import envelopes

#: Failures that sending the request again may mend: time-outs and errors of the vendor.
WORTH_RESENDING = [408, 500]


def recovery_plan_to(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """One action per request that passed validation and failed or is still pending.

    'recover': its transcript is stored already. 'refetch': the vendor finished the
    job, perhaps after the gateway had given up. 'resend': it must be sent again,
    with its ``payload``. 'give_up': the same request would fail again. The plan goes
    to ``out_dir/plan``, the payloads to resend to ``out_dir/resend``; a rerun
    replaces both.
    """
    t = Tables(spark, data_dir)
    accepted = ops.prepare(t.requests, t.uploads).where("payload IS NOT NULL").select("request_id", "payload")
    stored = envelopes(spark, data_dir).select("transcript_id", F.col("failed").alias("broken"))
    finished = t.polls.where("poll_error IS NULL AND status = 'completed'").select("transcript_id").distinct().withColumn("finished", F.lit(True))
    jobs = finalize(t.requests, t.submissions, t.polls, stored.join(finished, "transcript_id", "full"))
    df = accepted.join(jobs.select("request_id", "transcript_id", "ok", "http_status", "broken", "finished"), "request_id", "left")
    answered = F.coalesce(F.col("ok") & F.col("broken").isNotNull(), F.lit(False))
    df = df.where(~answered).withColumn("http_status", F.when(~F.col("ok"), F.col("http_status")))
    action = (
        F.when(~F.col("broken"), "recover")
        .when(F.col("broken").isNull() & F.col("finished"), "refetch")
        .when(F.col("http_status").isNull() | F.col("http_status").isin(WORTH_RESENDING), "resend")
        .otherwise("give_up")
    )
    df = df.withColumn("action", action)
    plan = df.select(
        "request_id",
        "http_status",
        "action",
        F.when(F.col("action").isin("recover", "refetch"), F.col("transcript_id")).alias("transcript_id"),
        F.when(F.col("action") == "resend", F.col("payload")).alias("payload"),
    )
    plan.write.mode("overwrite").parquet(f"{out_dir}/plan")
    written = spark.read.schema(plan.schema).parquet(f"{out_dir}/plan")
    written.where("action = 'resend'").select("request_id", "payload").write.mode("overwrite").parquet(f"{out_dir}/resend")
    return written


def recovery_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    return recovery_plan_to(spark, data_dir, fresh_dir(spark, "recovery-plan"))
