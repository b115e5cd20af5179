"""Alerts for dissatisfied merchants from two streams: survey answers and contacts.

An answer may arrive before its contact or long after it, and a corrected contact later
still. One query reads both streams. Each batch stores its low answers and its contacts
in folders of its own, then writes alerts for what the batch completes: its answers with
every contact known so far, and its contacts with every low answer known so far. Some
batch therefore pairs each answer with the contact's latest version, whatever the
order, and readers keep that one. A replayed batch replaces only its own folders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from supportlens.config import LOW_SCORES
from supportlens.operators.current import latest_version
from supportlens.sources.schemas import CSAT_RESPONSES, INTERACTIONS

ID = "interaction_id"


def _picked(schema: T.StructType, *names: str) -> T.StructType:
    return T.StructType([schema[n] for n in names])


ANSWER = _picked(CSAT_RESPONSES, "response_id", ID, "submitted_at", "csat_score")
CONTACT = _picked(INTERACTIONS, ID, "loaded_at", "merchant_code", "agent_company", "interaction_channel", "classification_product")
ALERT = T.StructType([*ANSWER.fields, *[f for f in CONTACT.fields if f.name != ID]])


def _both_streams(spark: SparkSession, responses_dir: str, contacts_dir: str, max_files_per_trigger: int | None) -> DataFrame:
    """Rows of both streams with the columns answer and contact, one of them null."""

    def stream(path: str, schema: T.StructType) -> DataFrame:
        reader = spark.readStream.schema(schema)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        return reader.parquet(path)

    answers = stream(responses_dir, CSAT_RESPONSES).where(F.col("csat_score").isin(*LOW_SCORES))
    contacts = stream(contacts_dir, INTERACTIONS)
    return answers.select(F.struct(*ANSWER.names).alias("answer"), F.lit(None).cast(CONTACT).alias("contact")).unionByName(
        contacts.select(F.lit(None).cast(ANSWER).alias("answer"), F.struct(*CONTACT.names).alias("contact"))
    )


def write_alerts(batch: DataFrame, batch_id: int, out_dir: str) -> None:
    """Store one batch of answers and contacts and the alerts that it completes."""
    spark = batch.sparkSession
    parts = {"answers": ("answer", ANSWER), "contacts": ("contact", CONTACT)}
    new, known = {}, {}
    batch = batch.persist()
    for name, (column, schema) in parts.items():
        rows = batch.where(F.col(column).isNotNull()).select(f"{column}.*")
        (latest_version(rows) if name == "contacts" else rows.distinct()).write.mode("overwrite").parquet(f"{out_dir}/{name}/batch={batch_id}")
        new[name] = spark.read.schema(schema).parquet(f"{out_dir}/{name}/batch={batch_id}")
        known[name] = spark.read.schema(schema).parquet(f"{out_dir}/{name}").select(*schema.names)
    batch.unpersist()
    # Contact ids rise with time, so the range of the answers' ids keeps most files of old contacts unread.
    first, last = new["answers"].agg(F.min(ID), F.max(ID)).first()
    asked = known["contacts"].where(F.col(ID).between(first, last)) if first is not None else new["contacts"]
    pairs = new["answers"].join(asked, ID).unionByName(known["answers"].join(new["contacts"], ID))
    latest_version(pairs, key="response_id").select(*ALERT.names).write.mode("overwrite").parquet(f"{out_dir}/alerts/batch={batch_id}")


def start_low_score_alerts(
    spark: SparkSession,
    responses_dir: str,
    contacts_dir: str,
    out_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the alert stream; ``available_now`` processes what is there and stops."""
    writer = (
        _both_streams(spark, responses_dir, contacts_dir, max_files_per_trigger)
        .writeStream.foreachBatch(lambda batch, batch_id: write_alerts(batch, batch_id, out_dir))
        .option("checkpointLocation", f"{checkpoint_dir}/progress")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_alerts(spark: SparkSession, out_dir: str) -> DataFrame:
    """One row per low answer whose contact is known, with the contact's latest details."""
    written = spark.read.schema(ALERT).parquet(f"{out_dir}/alerts").select(*ALERT.names)
    return latest_version(written, key="response_id").drop("loaded_at")
