"""Streaming jobs as reports.

Each job runs its Structured Streaming query over the contact rows under
``tables_dir`` until the available input is processed, then returns the job's
final table. Pass ``work_dir`` to resume an earlier run from its checkpoint;
without it, a fresh folder under the session's checkpoint root is used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supportlens.config import RECONTACT_WINDOW_DAYS, RESPONSE_TARGET_SECONDS
from supportlens.operators.periods import with_periods
from supportlens.operators.recontact import resolving_anchors
from supportlens.operators.threads import with_next_contact
from supportlens.streaming.current_table import read_current_table, start_current_table
from supportlens.streaming.daily_counts import read_daily_counts, start_daily_counts
from supportlens.streaming.low_scores import read_alerts, start_low_score_alerts
from supportlens.workspace import run_folder


def _source(tables_dir: str, table: str = "interactions") -> str:
    """The rows of a stored table: one Parquet file, or a folder of them as Spark writes it."""
    return f"{tables_dir.rstrip('/')}/{table}*.parquet"


def _run_current_table(spark: SparkSession, tables_dir: str, work_dir: str | None, job: str) -> str:
    work = work_dir or run_folder(spark, job)
    table = f"{work}/current"
    query = start_current_table(spark, _source(tables_dir), table, f"{work}/stream")
    query.awaitTermination()
    return table


def stream_interactions_upsert(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Upsert streamed contact rows by id into the current table (latest load wins)."""
    table = _run_current_table(spark, tables_dir, work_dir, "stream_interactions_upsert")
    return read_current_table(spark, table)


def stream_sla_breaches(
    spark: SparkSession,
    tables_dir: str,
    work_dir: str | None = None,
    target_seconds: float = RESPONSE_TARGET_SECONDS,
) -> DataFrame:
    """Current contacts whose first response took longer than the target.

    Breaches are read from the streamed current table, so a corrected version
    that meets the target withdraws its breach.
    """
    table = _run_current_table(spark, tables_dir, work_dir, "stream_sla_breaches")
    current = read_current_table(spark, table)
    rt = F.col("interaction_response_time")
    return current.where(rt > F.lit(target_seconds)).select(
        "interaction_id", "interaction_channel", "created_at", rt.alias("response_time")
    )


def stream_recontact_alerts(
    spark: SparkSession,
    tables_dir: str,
    work_dir: str | None = None,
    window_days: int = RECONTACT_WINDOW_DAYS,
) -> DataFrame:
    """Resolving contacts whose merchant came back on the same product within the
    window, with the contact that brought the issue back.

    Alerts are derived from the streamed current table, so a later version that
    makes an anchor no longer qualify removes its alert.
    """
    table = _run_current_table(spark, tables_dir, work_dir, "stream_recontact_alerts")
    current = with_periods(read_current_table(spark, table))
    seq = with_next_contact(current, [])
    alerts = resolving_anchors(seq).where(F.col("days_to_next") <= F.lit(window_days))
    return alerts.select(
        "interaction_id",
        "merchant_code",
        "classification_product",
        F.col("created_day").alias("anchor_day"),
        "next_interaction_id",
        "days_to_next",
    )


def stream_daily_channel_counts(
    spark: SparkSession,
    tables_dir: str,
    work_dir: str | None = None,
    grace_hours: int = 48,
) -> DataFrame:
    """Contacts per creation day and channel counted on time, and those that only
    arrived after the grace period."""
    work = work_dir or run_folder(spark, "stream_daily_channel_counts")
    query = start_daily_counts(
        spark, _source(tables_dir), f"{work}/out", f"{work}/stream", grace_hours=grace_hours
    )
    query.awaitTermination()
    return read_daily_counts(spark, f"{work}/out").orderBy("day", "interaction_channel")


def stream_low_score_alerts(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Low survey answers with the details of the contact they are about, for someone to call back.

    Answers and contacts stream in independently; an answer without a contact so far
    gives no alert yet.
    """
    work = work_dir or run_folder(spark, "stream_low_score_alerts")
    query = start_low_score_alerts(spark, _source(tables_dir, "csat_responses"), _source(tables_dir), f"{work}/out", f"{work}/stream")
    query.awaitTermination()
    return read_alerts(spark, f"{work}/out")
