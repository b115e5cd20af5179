"""Monthly run of the six standard reports.

For month M it computes the data-quality checks, the resolution-window curve,
the channel and provider recontact rankings, the product repeat contacts and the
channel cost allocation, and writes each to its own Parquet table partitioned by
``report_month``. A run writes the month's partition folder, so rerunning a month
replaces its earlier output, even by an empty report, and leaves other months alone.

The six reports share one input: unless the caller passes a
materialised current table, the run writes the current version of every contact
once (partitioned by month) under ``<output_dir>/inputs`` and all reports read
it. The raw deliveries are de-duplicated by one shuffle instead of six, and the
five single-month reports read only their month partitions.
"""

from __future__ import annotations

import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supportlens.config import DEFAULT_MONTH
from supportlens.operators.periods import date_lit, month_start
from supportlens.plans import cost_reports, demand_reports, quality_reports, recontact_reports
from supportlens.sources.ingest import write_table
from supportlens.sources.tables import CurrentTable, current_table_path, materialise_current_table
from supportlens.workspace import run_folder

STANDARD_REPORTS = {
    "monthly_data_checks": lambda spark, d, m: quality_reports.monthly_data_checks(spark, d),
    "resolution_window_curve": recontact_reports.resolution_window_curve,
    "channel_performance_by_country": recontact_reports.channel_performance_by_country,
    "agent_company_performance": recontact_reports.agent_company_performance,
    "product_repeat_contacts": demand_reports.product_repeat_contacts,
    "channel_cost_allocation": cost_reports.channel_cost_allocation,
}


def run_month(spark: SparkSession, tables_dir: str, output_dir: str, month: datetime.date | str = DEFAULT_MONTH) -> dict[str, str]:
    """Write the six reports of ``month`` under ``output_dir``; returns their paths."""
    m = month_start(month)
    inputs = tables_dir
    if not isinstance(tables_dir, CurrentTable):
        inputs = CurrentTable(f"{output_dir}/inputs")
        materialise_current_table(spark, tables_dir, current_table_path(inputs))
    paths = {}
    for name, build in STANDARD_REPORTS.items():
        paths[name] = f"{output_dir}/{name}"
        write_table(build(spark, inputs, m), f"{paths[name]}/report_month={m.isoformat()}")
    return paths


def monthly_report_run(
    spark: SparkSession,
    tables_dir: str,
    month: datetime.date | str = DEFAULT_MONTH,
    output_dir: str | None = None,
) -> DataFrame:
    """Run the month's reports and return what was written: one row per report
    with its table path and the rows now stored for that month."""
    out = output_dir or run_folder(spark, "monthly_report_run")
    m = month_start(month)
    paths = run_month(spark, tables_dir, out, m)
    written = [
        spark.read.parquet(path)
        .where(F.col("report_month") == date_lit(m))
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit(name).alias("report"), date_lit(m).alias("report_month"), F.lit(path).alias("path"), "rows")
        for name, path in paths.items()
    ]
    return reduce(DataFrame.unionByName, written).orderBy("report")
