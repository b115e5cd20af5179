"""Daily contact counts per channel from a stream, with on-time and late arrivals.

A row is on time when it reaches the warehouse at most ``grace_hours`` after the
end of its creation day. Each micro-batch writes its distinct (day, channel,
contact, on-time) arrivals into a table partitioned by creation month and batch
id, so a replayed batch overwrites its own output instead of adding to it, and a
batch adds at most one folder per month it touches (not one per day). Days
whose grace period has passed (relative to the latest load time seen) are final
for on-time counts; whenever a batch touches a month or closes days of it, all closed
days of that month are recomputed from the arrivals and replace the month in the daily
table. Late arrivals keep being counted as ``late_only``.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from supportlens.operators.periods import month_start, next_month
from supportlens.sources.ingest import write_table
from supportlens.streaming.current_table import contact_stream

CHANNEL = "interaction_channel"


def on_time(grace_hours: int):
    deadline_micros = F.expr(
        f"timestampdiff(MICROSECOND, CAST(date_add(to_date(created_at), 1) AS TIMESTAMP_NTZ), loaded_at)"
    )
    return deadline_micros <= F.lit(grace_hours * 3_600_000_000)


def day_closed(day, seen, grace_hours: int):
    """True when the grace period of ``day`` ended before ``seen``, the latest
    load time observed so far."""
    seen_at = F.lit(seen.isoformat(sep=" ")).cast("timestamp_ntz")
    passed = F.timestamp_diff("MICROSECOND", F.date_add(day, 1).cast("timestamp_ntz"), seen_at)
    return passed > F.lit(grace_hours * 3_600_000_000)


def months_closed(before: datetime.datetime | None, seen: datetime.datetime, grace_hours: int) -> list[datetime.date]:
    """Months of the days whose grace period ended after ``before`` and until ``seen``."""
    if before is None:
        return []
    wait = datetime.timedelta(days=1, hours=grace_hours)
    first, last = month_start((before - wait).date()), (seen - wait).date()
    out = []
    while first <= last:
        out.append(first)
        first = next_month(first)
    return out


def arrivals(batch: DataFrame, batch_id: int, grace_hours: int) -> DataFrame:
    return (
        batch.select(
            F.to_date("created_at").alias("day"),
            CHANNEL,
            "interaction_id",
            on_time(grace_hours).alias("on_time"),
            "loaded_at",
        )
        .groupBy("day", CHANNEL, "interaction_id", "on_time")
        .agg(F.max("loaded_at").alias("loaded_at"))
        .withColumn("_batch", F.lit(batch_id).cast("long"))
    )


def daily_counts(arrived: DataFrame) -> DataFrame:
    """Final counts from the arrivals table: per (day, channel), contacts with an
    on-time row and contacts with rows but none on time."""
    per_contact = arrived.groupBy("day", CHANNEL, "interaction_id").agg(F.max("on_time").alias("_on"))
    return per_contact.groupBy("day", CHANNEL).agg(
        F.count_if("_on").alias("contacts"),
        F.count_if(~F.col("_on")).alias("late_only"),
    )


def start_daily_counts(
    spark: SparkSession,
    source_dir: str,
    out_dir: str,
    checkpoint_dir: str,
    file_glob: str | None = None,
    grace_hours: int = 48,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    arrivals_dir = f"{out_dir}/arrivals"
    daily_dir = f"{out_dir}/daily"

    horizon_dir = f"{out_dir}/horizon"

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = arrivals(batch, batch_id, grace_hours).withColumn("month", F.trunc("day", "month")).persist()
        touched = [r[0] for r in rows.select("month").distinct().collect()]
        if not touched:
            rows.unpersist()
            return
        write_table(rows, arrivals_dir, ["month", "_batch"])
        write_table(rows.groupBy("_batch").agg(F.max("loaded_at").alias("seen")), horizon_dir, ["_batch"])
        rows.unpersist()
        seen, before = spark.read.parquet(horizon_dir).agg(F.max("seen"), F.max(F.when(F.col("_batch") < batch_id, F.col("seen")))).first()
        months = {*touched, *months_closed(before, seen, grace_hours)}
        stored = spark.read.parquet(arrivals_dir).where(F.col("month").isin(*months))
        closed = stored.where(day_closed(F.col("day"), seen, grace_hours))
        write_table(daily_counts(closed).withColumn("month", F.trunc("day", "month")), daily_dir, ["month"])

    writer = (
        contact_stream(spark, source_dir, file_glob, max_files_per_trigger)
        .writeStream.foreachBatch(write)
        .option("checkpointLocation", f"{checkpoint_dir}/progress")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_closed_days(spark: SparkSession, out_dir: str) -> DataFrame:
    """The daily table: counts of the days whose grace period has passed."""
    # The schema is given because no file is written until a first day is closed.
    return spark.read.schema(f"day date, {CHANNEL} string, contacts long, late_only long").parquet(f"{out_dir}/daily").select(
        F.col("day").cast("date").alias("day"), CHANNEL, "contacts", "late_only"
    )


def read_daily_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Counts over everything that has arrived, closed days and open ones."""
    return daily_counts(spark.read.parquet(f"{out_dir}/arrivals")).select(
        F.col("day").cast("date").alias("day"), CHANNEL, "contacts", "late_only"
    )
