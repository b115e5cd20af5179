"""Exact de-duplication of texts that differ at most in ASCII white space."""

from __future__ import annotations

from collections.abc import Callable
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from supportlens.llm.rows import one_row_each
from supportlens.workspace import checkpoint_root

#: Parts into which the copies of one text are dealt before their winners are combined.
SALTS = 16

#: More than any difference of two ids, so that one number orders by length and then by id.
ID_SPAN = Decimal(1 << 64)


def without_white_space(text: Column) -> Column:
    """The text without space, tab, line feed, vertical tab, form feed and carriage return."""
    return F.regexp_replace(text, r"[\x20\x09-\x0D]+", "")


def sha256_hex(text: Column) -> Column:
    """Lower-case hexadecimal SHA-256 of a text's UTF-8 bytes."""
    return F.sha2(text.cast("binary"), 256)


def _texts(docs: DataFrame, id_col: str, text_col: str, digest: Callable[[Column], Column]) -> DataFrame:
    whole = F.coalesce(F.col(text_col), F.lit(""))
    return docs.select(
        F.col(id_col).cast("long").alias("id"),
        F.char_length(whole).cast("long").alias("chars"),
        without_white_space(whole).alias("content"),
    ).withColumn("digest", digest(F.col("content")))


def distinct_texts(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    digest: Callable[[Column], Column] = sha256_hex,
    salts: int = SALTS,
) -> DataFrame:
    """One row per distinct text: (digest, content, group_size, keep_chars, keep_id).

    Copies are combined three times: within each task, then among the tasks that
    share a salt, then over the salts' winners. Every step groups by the digest and
    the whole content, so texts are never taken as equal on the digest alone, and a
    text that makes up most of the table reaches its last task as one row per salt.

    The winner has the most characters before white space was removed, then the
    smallest id; null ids lose. Null texts count as empty ones.
    """
    order = F.col("chars").cast("decimal(11,0)") * F.lit(ID_SPAN) - F.col("id").cast("decimal(20,0)")
    merged = (
        _texts(docs, id_col, text_col, digest)
        .withColumn("salt", F.spark_partition_id() % salts)
        .groupBy("digest", "salt", "content")
        .agg(F.count(F.lit(1)).alias("n"), F.max(order).alias("winner"), F.max(F.when(F.col("id").isNotNull(), F.col("chars"))).alias("chars"), F.max("chars").alias("most"))
    )
    combined = merged.groupBy("digest", "content").agg(
        F.sum("n").alias("group_size"), F.max("winner").alias("winner"), F.max("chars").alias("chars"), F.max("most").alias("most")
    )
    return combined.select(
        "digest",
        "content",
        "group_size",
        F.coalesce("chars", "most").alias("keep_chars"),
        (F.col("chars").cast("decimal(11,0)") * F.lit(ID_SPAN) - F.col("winner")).cast("long").alias("keep_id"),
    )


def mark_copies(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    digest: Callable[[Column], Column] = sha256_hex,
    salts: int = SALTS,
) -> DataFrame:
    """Per row of ``docs``: (id, keep_id, group_size, kept, digest).

    Texts are equal when they are identical without ASCII white space. One row of
    each group is kept: see :func:`distinct_texts`; where rows repeat both the id and
    the text of the winner, exactly one of them is kept. An empty table gives no rows.
    Columns other than the id and the text are not read.
    """
    checkpoint_root(docs.sparkSession)
    groups = distinct_texts(docs, id_col, text_col, digest, salts)
    # A digest names one text unless digests clash; only clashing ones are told apart by content below.
    named = groups.groupBy("digest").agg(
        F.count(F.lit(1)).alias("texts"),
        F.max("group_size").alias("group_size"),
        F.max("keep_chars").alias("keep_chars"),
        F.max("keep_id").alias("keep_id"),
    ).checkpoint()
    rows = _texts(docs, id_col, text_col, digest)
    columns = ["id", "chars", "digest", "group_size", "keep_chars", "keep_id"]
    joined = rows.drop("content").join(named.where("texts = 1"), "digest").select(*columns, F.lit(0).alias("variant"))
    clashing = named.where("texts > 1").select("digest")
    if not clashing.isEmpty():
        apart = groups.join(clashing, "digest", "left_semi")
        told = rows.join(apart, ["digest", "content"]).select(*columns, F.hash("content").alias("variant"))
        joined = joined.unionByName(told)
    joined = joined.withColumn("row", F.monotonically_increasing_id()).checkpoint()
    wins = F.col("id").eqNullSafe(F.col("keep_id")) & (F.col("chars") == F.col("keep_chars"))
    first = joined.where(wins).groupBy("digest", "variant", "keep_id").agg(F.min("row").alias("row"))
    return joined.join(first.select("row", F.lit(True).alias("kept")), "row", "left").select(
        "id", "keep_id", "group_size", F.coalesce("kept", F.lit(False)).alias("kept"), "digest"
    )


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that :func:`mark_copies` keeps, with all their columns."""
    checkpoint_root(docs.sparkSession)
    groups = distinct_texts(docs, id_col, text_col).select(
        F.col("keep_id").alias("_id"), F.col("keep_chars").alias("_chars"), F.col("digest").alias("_digest")
    )
    whole = F.coalesce(F.col(text_col), F.lit(""))
    keyed = docs.select(
        F.struct(*docs.columns).alias("row"),
        F.col(id_col).cast("long").alias("_id"),
        F.char_length(whole).cast("long").alias("_chars"),
        sha256_hex(without_white_space(whole)).alias("_digest"),
    )
    return one_row_each(keyed, groups, ["_id", "_chars", "_digest"]).select("row.*")
