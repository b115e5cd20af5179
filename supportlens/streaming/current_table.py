"""Keep a current-contact table up to date from a stream of contact rows.

Each micro-batch is reduced to its latest version per contact and written to a folder
of its own, so a small batch costs little however large the table is. A batch replayed
after a failure or restart replaces only its own folder; stopping at any point loses
nothing that earlier batches wrote. Readers take the latest version over all batches.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from supportlens.operators.current import latest_version
from supportlens.sources.schemas import INTERACTIONS


def contact_stream(
    spark: SparkSession,
    source_dir: str,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Contact rows arriving as Parquet files in ``source_dir`` (optionally only
    files whose name matches ``file_glob``), read with the declared schema."""
    reader = spark.readStream.schema(INTERACTIONS)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


def write_batch(batch: DataFrame, table_dir: str, name: str) -> None:
    """Write the latest versions in one batch to its folder, replacing an earlier attempt."""
    rows = latest_version(batch.select(*INTERACTIONS.fieldNames()))
    rows.write.mode("overwrite").parquet(f"{table_dir}/batch={name}")


def start_current_table(
    spark: SparkSession,
    source_dir: str,
    table_dir: str,
    checkpoint_dir: str,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the upsert stream; ``available_now`` processes what is there and stops."""
    stream = hashlib.sha256(checkpoint_dir.encode()).hexdigest()[:12]  # several streams may feed one table

    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, table_dir, f"{stream}-{batch_id}")

    writer = (
        contact_stream(spark, source_dir, file_glob, max_files_per_trigger)
        .writeStream.foreachBatch(write)
        .option("checkpointLocation", f"{checkpoint_dir}/progress")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_current_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The current table, one row per contact with the latest ``loaded_at``, stored columns only.

    A single batch has one version of each contact already and is read as it is.
    """
    stored = spark.read.parquet(table_dir)
    rows = stored.select(*INTERACTIONS.fieldNames())
    batches = {file.rsplit("/", 2)[-2] for file in stored.inputFiles()}
    return rows if len(batches) == 1 else latest_version(rows)
