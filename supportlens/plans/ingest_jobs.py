"""Ingest jobs as reports: run the job into a fresh folder and read back what it wrote.

Production callers pass their own ``output_dir`` (a shared, durable location);
without one, each run writes under the session's checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supportlens.sources import ingest
from supportlens.sources.schemas import INTERACTIONS
from supportlens.workspace import run_folder


def ingest_interactions(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """The current, validated contact table, partitioned by month."""
    out = output_dir or run_folder(spark, "ingest_interactions")
    paths = ingest.ingest_interactions(spark, tables_dir, out)
    cols = [*INTERACTIONS.fieldNames(), "created_day", "month"]
    return spark.read.parquet(paths["current"]).select(*cols)


def interaction_rejects(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Distinct raw contact rows that fail validation, with the first failing rule."""
    out = output_dir or run_folder(spark, "interaction_rejects")
    paths = ingest.ingest_interactions(spark, tables_dir, out)
    return spark.read.parquet(paths["rejects"]).select(
        "interaction_id", "loaded_at", "reject_reason"
    )


def ingest_csat_responses(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Survey responses that pass validation, all stored columns unchanged."""
    out = output_dir or run_folder(spark, "ingest_csat_responses")
    paths = ingest.ingest_csat_responses(spark, tables_dir, out)
    cols = ["response_id", "interaction_id", "submitted_at", "csat_score", "nps_score", "locale", "comment"]
    return spark.read.parquet(paths["clean"]).select(*cols)


def ingest_followup_links(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """One row per kept follow-up link."""
    out = output_dir or run_folder(spark, "ingest_followup_links")
    paths = ingest.ingest_followup_links(spark, tables_dir, out)
    return spark.read.parquet(paths["clean"]).select(
        "interaction_id", "original_interaction_id", "linked_at", F.col("link_source")
    )
