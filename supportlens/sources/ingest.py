"""Ingest jobs: validate raw extracts, quarantine bad rows, write clean tables.

Every job reads with the declared schema (failing on a mismatch), writes the
rows it rejects to a quarantine table with a reason, and writes its clean table.
A rerun replaces both tables whole, so a contact corrected into another month
never stays in its old one as well.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from supportlens.operators.current import latest_version
from supportlens.operators.periods import with_periods
from supportlens.sources.tables import read_table

ID = "interaction_id"
ORIGINAL = "original_interaction_id"


def interaction_rules() -> tuple:
    """Validation rules of contact rows, in the order they are checked."""
    return (
        ("negative_handling_time", F.col("interaction_handling_time") < 0),
        ("negative_response_time", F.col("interaction_response_time") < 0),
    )


def first_failing_rule(rules) -> Column:
    """Name of the first rule whose condition is true, else null."""
    reason = F.lit(None).cast("string")
    for name, condition in reversed(rules):
        reason = F.when(F.coalesce(condition, F.lit(False)), F.lit(name)).otherwise(reason)
    return reason


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None, whole: bool = False) -> None:
    """Write Parquet, replacing only the partitions present in ``df``, or the ``whole`` table.

    A partitioned write is rebalanced on its partition columns first, so each
    partition folder gets a few files of reasonable size instead of one small
    file per task; adaptive execution splits a partition value holding very
    many rows over several tasks and merges small ones.
    """
    if partition_by:
        df = df.hint("rebalance", *partition_by)
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static" if whole else "dynamic")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def split_interactions(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid rows, rejected distinct rows with ``reject_reason``)."""
    tagged = raw.withColumn("reject_reason", first_failing_rule(interaction_rules()))
    valid = tagged.where(F.col("reject_reason").isNull()).drop("reject_reason")
    rejected = tagged.where(F.col("reject_reason").isNotNull()).distinct()
    return valid, rejected


def current_table(valid: DataFrame) -> DataFrame:
    """Latest version of each contact with its day and month."""
    return with_periods(latest_version(valid))


def ingest_interactions(spark: SparkSession, tables_dir: str, output_dir: str) -> dict[str, str]:
    """Load raw contacts, quarantine invalid rows and write the current table
    partitioned by month. Returns the paths written."""
    raw = read_table(spark, tables_dir, "interactions")
    valid, rejected = split_interactions(raw)
    paths = {"current": f"{output_dir}/interactions_valid", "rejects": f"{output_dir}/interaction_rejects"}
    write_table(rejected.select(ID, "loaded_at", "reject_reason"), paths["rejects"])
    write_table(current_table(valid), paths["current"], ["month"], whole=True)
    return paths


def response_rules() -> tuple:
    """Validation rules of survey responses, in the order they are checked; the
    unknown-contact rule is applied by a join."""
    return (
        ("csat_out_of_range", ~F.col("csat_score").between(1, 5)),
        ("nps_out_of_range", ~F.col("nps_score").between(0, 10)),
    )


def ingest_csat_responses(spark: SparkSession, tables_dir: str, output_dir: str) -> dict[str, str]:
    """Load survey responses, quarantine out-of-range scores and answers to
    unknown contacts, and write the clean table."""
    responses = read_table(spark, tables_dir, "csat_responses")
    ids = read_table(spark, tables_dir, "interactions", [ID]).distinct().withColumn("_known", F.lit(True))
    rules = (*response_rules(), ("unknown_interaction", F.col("_known").isNull()))
    tagged = responses.join(ids, ID, "left").withColumn("reject_reason", first_failing_rule(rules)).drop("_known")
    paths = {"clean": f"{output_dir}/csat_responses_clean", "rejects": f"{output_dir}/csat_responses_rejects"}
    write_table(tagged.where(F.col("reject_reason").isNotNull()), paths["rejects"])
    write_table(tagged.where(F.col("reject_reason").isNull()).drop("reject_reason"), paths["clean"])
    return paths


def ingest_followup_links(spark: SparkSession, tables_dir: str, output_dir: str) -> dict[str, str]:
    """Load follow-up links, quarantine self links and links to unknown contacts,
    and write one row per remaining (follow-up, original) pair with its earliest
    link time and the source recorded at that time."""
    links = read_table(spark, tables_dir, "followup_links")
    ids = read_table(spark, tables_dir, "interactions", [ID]).distinct()
    known_follow = ids.select(F.col(ID).alias("_f"), F.lit(True).alias("_f_known"))
    known_orig = ids.select(F.col(ID).alias("_o"), F.lit(True).alias("_o_known"))
    tagged = (
        links.join(known_follow, F.col(ID) == F.col("_f"), "left")
        .join(known_orig, F.col(ORIGINAL) == F.col("_o"), "left")
        .withColumn(
            "reject_reason",
            first_failing_rule(
                (
                    ("self_link", F.col(ID) == F.col(ORIGINAL)),
                    ("unknown_interaction", F.col("_f_known").isNull()),
                    ("unknown_original", F.col("_o_known").isNull()),
                )
            ),
        )
        .drop("_f", "_f_known", "_o", "_o_known")
    )
    earliest = F.min(F.struct(F.col("linked_at"), F.col("link_source").isNull(), F.col("link_source")))
    kept = (
        tagged.where(F.col("reject_reason").isNull())
        .groupBy(ID, ORIGINAL)
        .agg(earliest.alias("_e"))
        .select(ID, ORIGINAL, F.col("_e.linked_at").alias("linked_at"), F.col("_e.link_source").alias("link_source"))
    )
    paths = {"clean": f"{output_dir}/followup_links_clean", "rejects": f"{output_dir}/followup_links_rejects"}
    write_table(tagged.where(F.col("reject_reason").isNotNull()), paths["rejects"])
    write_table(kept, paths["clean"])
    return paths
