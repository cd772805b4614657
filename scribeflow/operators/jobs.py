"""Job state from the status-poll log.

A job is decided by its earliest terminal poll that *started* within 300 s of
the job's (latest) submission; with none it has timed out. Polls are an
append-only log with late arrivals and exact repeats, so every rule here is
order-free (min / max / count over sets) and repeat-free (exact duplicate rows
collapse first, or cannot change a min/max).

Skew: one job may hold a large share of all polls (a job that never finishes
keeps being polled). Aggregations use partial (map-side) aggregation, so that
job's rows are reduced before any shuffle; the terminal-state rule first keeps
only terminal polls, which a never-finishing job does not have; joins of the
full poll log against per-job rows split hot jobs into hash-salted pieces
(:mod:`scribeflow.operators.skew`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.timefmt import seconds_between
from .attempts import job_starts
from .skew import hot_keys, join_per_key

# Poll statuses: terminal ones decide a job, continuing ones keep it polled.
TERMINAL_STATUSES = ["completed", "error"]
CONTINUING_STATUSES = ["queued", "processing"]
KNOWN_STATUSES = CONTINUING_STATUSES + TERMINAL_STATUSES

# A poll starting this many seconds after submission or later is never made.
POLL_BOUND_SECONDS = 300

# Poll rows arriving this much after the poll count as late.
LATE_AFTER_SECONDS = 300


def bound_of(start: Column) -> Column:
    return start + F.make_dt_interval(secs=F.lit(POLL_BOUND_SECONDS))


def status_class(status: Column, poll_error: Column) -> Column:
    """'poll_failed', 'terminal', 'continue' or 'unknown' (exact, case-sensitive)."""
    return (
        F.when(poll_error.isNotNull(), F.lit("poll_failed"))
        .when(status.isin(TERMINAL_STATUSES), F.lit("terminal"))
        .when(status.isin(CONTINUING_STATUSES), F.lit("continue"))
        .otherwise(F.lit("unknown"))
    )


def distinct_polls(polls: DataFrame) -> DataFrame:
    """Exact repeat rows collapse to one (hash of the whole row, so no key skew)."""
    return polls.dropDuplicates()


def is_terminal_poll() -> Column:
    return F.col("poll_error").isNull() & F.col("status").isin(TERMINAL_STATUSES)


def decide(starts: DataFrame, polls: DataFrame, hot: dict[str, int] | None = None) -> DataFrame:
    """Terminal state per job from its start and the poll log.

    Columns: transcript_id, start, request_id, outcome, decided_at, error.
    Ties at the same instant resolve to 'error'. Terminal polls are joined to
    their job's start (hot jobs split into pieces), reduced to the earliest candidate
    per job with partial aggregation, and only then joined back to every job.
    """
    terminal = polls.where(is_terminal_poll()).select("transcript_id", "polled_at", "status", "error")
    in_window = (F.col("polled_at") >= F.col("start")) & (F.col("polled_at") < bound_of(F.col("start")))
    cands = join_per_key(terminal, starts.select("transcript_id", "start"), "transcript_id", hot=hot).where(in_window)
    rank = F.when(F.col("status") == "error", F.lit(0)).otherwise(F.lit(1))
    first = cands.groupBy("transcript_id").agg(
        F.min(F.struct(F.col("polled_at"), rank.alias("rank"), F.col("status"), F.col("error"))).alias("d")
    )
    joined = starts.join(first, "transcript_id", "left")
    return joined.select(
        "transcript_id",
        "start",
        "request_id",
        F.coalesce(F.col("d.status"), F.lit("timeout")).alias("outcome"),
        F.col("d.polled_at").alias("decided_at"),
        F.when(F.col("d.status") == "error", F.col("d.error")).alias("error"),
    )


def job_outcome(submissions: DataFrame, polls: DataFrame, hot: dict[str, int] | None = None) -> DataFrame:
    """:func:`decide` from the submission log; ``hot`` are the hot jobs of the poll log, if known."""
    return decide(job_starts(submissions), polls, hot)


def poll_stats(polls: DataFrame) -> DataFrame:
    """Per-job diagnostics over distinct poll rows."""
    late = F.col("received_at") > F.col("polled_at") + F.make_dt_interval(secs=F.lit(LATE_AFTER_SECONDS))
    unknown = F.col("poll_error").isNull() & ~F.coalesce(F.col("status").isin(KNOWN_STATUSES), F.lit(False))
    return (
        distinct_polls(polls)
        .groupBy("transcript_id")
        .agg(
            F.count(F.lit(1)).alias("polls"),
            F.count_if(unknown).alias("unknown"),
            F.count_if(F.col("poll_error").isNotNull()).alias("failed"),
            F.count_if(F.coalesce(F.col("status").isin(TERMINAL_STATUSES), F.lit(False))).alias("terminal"),
            F.min("polled_at").alias("first_poll"),
            F.max("polled_at").alias("last_poll"),
            F.count_if(late).alias("late"),
        )
    )


def ignored_polls(outcomes: DataFrame, polls: DataFrame, hot: dict[str, int] | None = None) -> DataFrame:
    """Distinct poll rows a job never gets to see, per decided or timed-out job."""
    df = join_per_key(
        distinct_polls(polls),
        outcomes.select("transcript_id", "start", "outcome", "decided_at"),
        "transcript_id",
        hot=hot_keys(polls, "transcript_id") if hot is None else hot,
    )
    bound = bound_of(F.col("start"))
    decided = F.col("decided_at").isNotNull()
    after_decision = decided & (F.col("polled_at") > F.col("decided_at")) & (F.col("polled_at") < bound)
    conflicting = (
        decided
        & (F.col("polled_at") > F.col("decided_at"))
        & F.col("status").isin(TERMINAL_STATUSES)
        & (F.col("status") != F.col("outcome"))
    )
    agg = df.groupBy("transcript_id", "outcome").agg(
        F.count_if(F.col("polled_at") >= bound).alias("after_bound"),
        F.count_if(after_decision).alias("after_decision"),
        F.count_if(F.col("polled_at") < F.col("start")).alias("before_start"),
        F.count_if(F.coalesce(conflicting, F.lit(False))).alias("conflicting"),
    )
    return agg.where(
        (F.col("after_bound") + F.col("after_decision") + F.col("before_start") + F.col("conflicting")) > 0
    )


def stuck_jobs(outcomes: DataFrame, polls: DataFrame, hot: dict[str, int] | None = None) -> DataFrame:
    """Timed-out jobs polled past their bound, and polled ids never submitted."""
    df = join_per_key(
        distinct_polls(polls),
        outcomes.select("transcript_id", "start", "outcome"),
        "transcript_id",
        "left",
        hot=hot_keys(polls, "transcript_id") if hot is None else hot,
    )
    unsubmitted = F.col("outcome").isNull()
    after_bound = (F.col("outcome") == "timeout") & (F.col("polled_at") >= bound_of(F.col("start")))
    counted = df.where(unsubmitted | after_bound)
    agg = counted.groupBy("transcript_id").agg(
        F.first(~unsubmitted).alias("submitted"),
        F.count(F.lit(1)).alias("polls_after"),
        F.max(F.struct("polled_at", "status")).alias("last"),
        F.min("polled_at").alias("first_at"),
    )
    return agg.select(
        "transcript_id",
        "submitted",
        "polls_after",
        F.col("last.status").alias("last_status"),
        seconds_between(F.col("last.polled_at"), F.col("first_at")).alias("span_s"),
    )
