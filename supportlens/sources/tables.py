"""Readers for the support tables.

Each table is one Parquet dataset named ``<tables_dir>/<name>.parquet``. Instead of
a folder, every report also takes a mapping from table names to DataFrames or to
names of catalogue tables, such as ``{"interactions": "support.interactions"}``. The
readers check the stored schema against the declaration, so a renamed or retyped
column fails the job at planning time, and only the requested columns reach the
Parquet scan.
"""

from __future__ import annotations

import datetime
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from supportlens.operators.current import latest_version
from supportlens.operators.periods import with_periods
from supportlens.sources.schemas import DECLARED


class SchemaMismatch(ValueError):
    """The stored columns of a table differ from its declared schema."""


#: Where tables are: a folder, or DataFrames and catalogue names by table name.
Tables = str | Mapping[str, DataFrame | str]


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def check_schema(df: DataFrame, name: str) -> None:
    """Raise SchemaMismatch unless every declared column is stored with its type."""
    declared = DECLARED[name]
    stored = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for field in declared.fields:
        if field.name not in stored:
            problems.append(f"missing column {field.name}")
        elif stored[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {stored[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))


def open_table(spark: SparkSession, tables_dir: Tables, name: str) -> DataFrame:
    if isinstance(tables_dir, str):
        return spark.read.parquet(table_path(tables_dir, name))
    source = tables_dir[name]
    return spark.table(source) if isinstance(source, str) else source


def read_table(
    spark: SparkSession,
    tables_dir: Tables,
    name: str,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Read a declared table, optionally keeping only some of its columns."""
    df = open_table(spark, tables_dir, name)
    check_schema(df, name)
    wanted = list(columns) if columns is not None else DECLARED[name].fieldNames()
    return df.select(*wanted)


#: Name of the table of current contact versions, partitioned by month.
CURRENT_TABLE = "interactions_current"


class CurrentTable(str):
    """A tables folder whose materialised current table reports should read.

    Reports given a plain path always work from the raw deliveries, whatever else lies
    in the folder; wrapping the path says that they may use the table written by
    :func:`materialise_current_table`. With ``deliveries``, where the raw contacts
    are, rows loaded since that table was written are taken into account; without,
    it counts as fresh enough.
    """

    deliveries: Tables | None

    def __new__(cls, tables_dir: str, deliveries: Tables | None = None) -> CurrentTable:
        self = super().__new__(cls, tables_dir)
        self.deliveries = deliveries
        return self


def current_table_path(tables_dir: str) -> str:
    return f"{tables_dir.rstrip('/')}/{CURRENT_TABLE}"


def _loaded_since(raw: DataFrame, until: datetime.datetime | None) -> DataFrame:
    """Rows loaded at ``until`` or later; those tied with it are read again, so ties resolve as in a full read."""
    if until is None:
        return raw
    return raw.where(F.col("loaded_at") >= F.lit(until.isoformat(sep=" ")).cast("timestamp_ntz"))


def read_current_interactions(
    spark: SparkSession,
    tables_dir: Tables,
    columns: Iterable[str] | None = None,
    months: tuple[datetime.date, datetime.date] | None = None,
) -> DataFrame:
    """Current version of every contact, with ``created_day`` and ``month``.

    The current version is the row with the latest ``loaded_at``; exact repeated
    deliveries collapse into one. ``columns`` limits the stored columns carried
    along (the key and ``created_at`` are always kept), so the scan reads only
    what the report needs.

    When ``tables_dir`` is a :class:`CurrentTable`, its materialised table is read
    instead of de-duplicating the raw deliveries, and ``months`` (first and last month
    wanted, inclusive) prunes its month partitions. Newer deliveries, if asked for,
    replace the stored versions, also when they move a contact into or out of these
    months. Callers still apply their exact day filter.
    """
    if columns is None:
        cols = DECLARED["interactions"].fieldNames()
    else:
        cols = ["interaction_id", "created_at", "loaded_at"] + [
            c for c in columns if c not in ("interaction_id", "created_at", "loaded_at")
        ]
    if isinstance(tables_dir, CurrentTable):
        # The schema is given because a table without contacts holds no file to take it from.
        schema = T.StructType([*DECLARED["interactions"].fields, *[T.StructField(c, T.DateType()) for c in ("created_day", "month")]])
        stored = spark.read.schema(schema).parquet(current_table_path(tables_dir))
        if months is not None:
            first, last = months
            stored = stored.where(
                (F.col("month") >= F.lit(first.isoformat()).cast("date"))
                & (F.col("month") <= F.lit(last.isoformat()).cast("date"))
            )
        if tables_dir.deliveries is not None:
            until = spark.read.parquet(_loaded_until_path(current_table_path(tables_dir))).first()[0]
            newer = _loaded_since(read_table(spark, tables_dir.deliveries, "interactions", cols), until)
            return with_periods(latest_version(stored.select(*cols).unionByName(newer)))
        return stored.select(*cols, "created_day", "month")
    raw = read_table(spark, tables_dir, "interactions", cols)
    return with_periods(latest_version(raw))


def _loaded_until_path(table: str) -> str:
    return f"{table}_loaded_until"


def materialise_current_table(spark: SparkSession, tables_dir: Tables, output_dir: str | None = None) -> str:
    """Write the current version of every contact, partitioned by month.

    Reports given ``CurrentTable(tables_dir)`` then prune to the months they need and skip
    the de-duplication shuffle. Rerun it (or keep it fresh with the streaming
    upsert) whenever new deliveries land. The whole table is replaced, since a
    corrected version can move a contact to another month. The latest load time it
    covers is stored beside it, after the table itself: a run that stops in between
    leaves an earlier time, which costs later readers some rows but no result.
    Returns the path written.
    """
    path = output_dir or current_table_path(tables_dir)
    raw = read_table(spark, tables_dir, "interactions")
    until = raw.agg(F.max("loaded_at").alias("loaded_until")).first()[0]
    (
        with_periods(latest_version(raw))
        .hint("rebalance", "month")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy("month")
        .parquet(path)
    )
    covered = F.lit(None if until is None else until.isoformat(sep=" ")).cast("timestamp_ntz")
    spark.range(1).select(covered.alias("loaded_until")).write.mode("overwrite").parquet(_loaded_until_path(path))
    return path
