"""The sequenced contact table, materialised for reuse by recontact reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from supportlens.plans.common import sequenced_contacts
from supportlens.sources.ingest import write_table
from supportlens.workspace import run_folder

SEQUENCE_COLUMNS = [
    "interaction_id", "merchant_code", "classification_product", "created_day", "month",
    "is_resolving_interaction", "next_created_date", "days_to_next",
]


def contact_sequence(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Every current contact with its thread's next contact day and gap over all
    history, written partitioned by month and read back.

    Reports over many months can read this table instead of re-sequencing, with
    month partitions pruned by their filters.
    """
    out = output_dir or run_folder(spark, "contact_sequence")
    seq = sequenced_contacts(spark, tables_dir, None).select(*SEQUENCE_COLUMNS)
    write_table(seq, out, ["month"])
    return spark.read.parquet(out).select(*SEQUENCE_COLUMNS)
