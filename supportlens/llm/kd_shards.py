"""Shards of near-equal size whose rows lie close together in their metadata.

A K-d tree over metadata columns: each node is cut at a weighted median along its
widest dimension until its leaves hold the wanted number of bytes.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from supportlens.workspace import checkpoint_root

#: Bytes that every row takes besides its text.
ROW_BYTES = 16

#: Bytes a leaf should hold where the caller names neither a size nor a number of shards.
TARGET_BYTES = 1 << 29

#: Lines that the driver gets in each pass of the search for medians, shared by the nodes,
#: and the most bins into which one node's range is counted.
LINES = 1 << 17
MOST_BINS = 1 << 13

#: A cut may miss its median by this part of a leaf's bytes.
TOLERANCE = 0.002

#: Rows numbered together when slots are dealt.
SLOT_ROWS = 4096


def text_bytes(text: Column) -> Column:
    """UTF-8 bytes of a text, none for null, and :data:`ROW_BYTES` for the row."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + ROW_BYTES).cast("long")


def positions(docs: DataFrame, column: str, name: str) -> DataFrame:
    """The distinct values of a column, as ``name``, with their position in order from 0.

    Ranges of values are numbered side by side; each starts where the counts of those before it end.
    """
    values = docs.select(F.col(column).alias(name)).where(F.col(name).isNotNull()).distinct()
    ranged = values.repartitionByRange(name).withColumn("range", F.spark_partition_id()).checkpoint()
    before = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)  # a line per range
    starts = ranged.groupBy("range").agg(F.count(F.lit(1)).alias("n")).select("range", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    inside = F.row_number().over(Window.partitionBy("range").orderBy(name))
    return ranged.withColumn("inside", inside).join(starts, "range").select(name, (F.col("start") + F.col("inside") - 1).alias("position"))


def place(value: Column, within: Column) -> Column:
    """A number as a coordinate: values with equal whole parts share a stretch of length one.

    ``within``, from 0 to 1, spreads the rows of one value over its stretch, so any
    value, however common, can be cut. Null counts as -1.
    """
    return F.coalesce(F.floor(value.cast("double")).cast("double"), F.lit(-1.0)) + within


def kd_shards(
    docs: DataFrame,
    dimensions: Sequence[str],
    target_bytes: int | None = None,
    shards: int | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Deal every row to a shard: (id, size, text_crc32, shard, slot).

    ``shards`` gives the number of leaves; without it, as many are made as hold
    ``target_bytes`` each. A node that owes k leaves is cut where floor(k / 2) / k of
    its bytes lie below, along the dimension that is widest in it, measured against the
    range of the whole table. Slots number the rows of each shard from 0 without gaps.

    Strings count by their position among the column's distinct values in order.
    Null texts take no bytes and have checksum 0. Repeated rows are dealt one by one.
    An empty table gives no rows. Texts are read once; afterwards only metadata travel,
    and the driver sees a line per tree node and bin, never per row.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    axes = [f"d{i}" for i in range(len(dimensions))]
    rows = docs.withColumn("_within", F.rand(seed=7)).select(
        F.col(id_col).alias("id"),
        text_bytes(F.col(text_col)).alias("size"),
        F.crc32(F.coalesce(F.col(text_col), F.lit("")).cast("binary")).alias("text_crc32"),
        F.col("_within").alias("within"),
        *[F.col(c).alias(d) for c, d in zip(dimensions, axes, strict=True)],
        F.lit(0).alias("shard"),
    )
    kinds = dict(docs.dtypes)
    for c, d in zip(dimensions, axes, strict=True):
        if kinds[c] in ("string", "boolean"):
            rows = rows.join(positions(docs, c, d), d, "left").drop(d).withColumnRenamed("position", d)
    rows = rows.withColumns({d: place(F.col(d), F.col("within")) for d in axes})
    rows = rows.checkpoint()  # the random places are drawn once
    n_rows, total = rows.agg(F.count(F.lit(1)), F.coalesce(F.sum("size"), F.lit(0))).first()
    leaves = shards or max(1, round(total / (target_bytes or TARGET_BYTES)))
    owed = {0: leaves}  # the leaves that each unfinished node still has to give, by its first shard
    whole: dict[str, float] = {}
    while n_rows and any(k > 1 for k in owed.values()):
        owed = {shard: k for shard, k in owed.items() if k > 1}
        ranges = rows.where(F.col("shard").isin(list(owed)) if len(owed) < 100 else F.lit(True)).groupBy("shard").agg(
            F.sum("size").alias("bytes"), *[f(d).alias(f"{d}_{n}") for d in axes for n, f in (("low", F.min), ("high", F.max))]
        )
        nodes = {}
        for r in ranges.collect():
            if r["shard"] not in owed:
                continue
            width = {d: r[f"{d}_high"] - r[f"{d}_low"] for d in axes}
            whole = whole or {d: w or 1.0 for d, w in width.items()}  # the first node is the whole table
            axis = max(axes, key=lambda d: width[d] / whole[d])
            k = owed[r["shard"]]
            nodes[r["shard"]] = (axes.index(axis), r[f"{axis}_low"], r[f"{axis}_high"], r["bytes"] * (k // 2) / k, TOLERANCE * r["bytes"] / k)
        cuts = weighted_cuts(rows.withColumn("places", F.array(*axes)), nodes)
        table = small_table(
            spark,
            [(shard, nodes[shard][0], at, owed[shard] // 2) for shard, at in cuts.items()],
            shard=pa.int32(), axis=pa.int32(), cut=pa.float64(), step=pa.int32(),
        )
        # One line per tree node: no more lines than shards.
        rows = rows.join(F.broadcast(table), "shard", "left").withColumn(
            "shard", F.col("shard") + F.when(F.element_at(F.array(*axes), F.col("axis") + 1) > F.col("cut"), F.col("step")).otherwise(0)
        ).drop("axis", "cut", "step").checkpoint()
        owed = {first: k for shard, n in owed.items() for first, k in ((shard, n // 2), (shard + n // 2, n - n // 2))}
    return with_slots(rows, max(1, n_rows // (leaves * SLOT_ROWS))).select("id", "size", "text_crc32", "shard", "slot")


def small_table(spark: SparkSession, rows: Sequence[tuple], **columns: pa.DataType) -> DataFrame:
    """Rows of the driver as a table that is part of the query plan."""
    return spark.createDataFrame(pa.table([pa.array(v, t) for v, t in zip(zip(*rows, strict=True), columns.values(), strict=True)], names=list(columns)))


def weighted_cuts(rows: DataFrame, nodes: dict[int, tuple[int, float, float, float, float]]) -> dict[int, float]:
    """The value below which each node holds the wanted bytes.

    ``rows`` has shard, places and size; ``nodes`` maps a shard to (axis, lowest and
    highest value, bytes wanted below the cut, bytes by which it may miss them). All
    nodes are searched together: each pass counts the bytes in equal bins of what is left
    of a node's range and goes on inside the bin that holds its cut.
    """
    spark, cuts, nodes = rows.sparkSession, {}, dict(nodes)
    while nodes:
        n_bins = max(16, min(MOST_BINS, LINES // len(nodes)))
        table = small_table(
            spark,
            [(shard, axis, low, (high - low) / n_bins) for shard, (axis, low, high, _, _) in nodes.items()],
            shard=pa.int32(), axis=pa.int32(), low=pa.float64(), width=pa.float64(),
        )
        at = F.when(F.col("width") > 0, F.floor((F.element_at("places", F.col("axis") + 1) - F.col("low")) / F.col("width"))).otherwise(0)
        last = (F.element_at("places", F.col("axis") + 1) == F.col("low") + n_bins * F.col("width")) & (at == n_bins)
        counted = (
            rows.join(F.broadcast(table), "shard")
            .select("shard", "size", F.when(last, n_bins - 1).otherwise(at).alias("bin"))
            .where((F.col("bin") >= 0) & (F.col("bin") < n_bins))
            .groupBy("shard", "bin")
            .agg(F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("n"))
        )
        bins = defaultdict(dict)
        for shard, b, size, n in counted.collect():
            bins[shard][b] = (size, n)
        for shard, (axis, low, high, below, slack) in list(nodes.items()):
            width = (high - low) / n_bins
            for b in sorted(bins[shard]):
                size, n = bins[shard][b]
                if size >= below:
                    break
                below -= size
            else:
                b, size, n, below = n_bins - 1, 0, 0, 0
            bottom, top = low + b * width, low + (b + 1) * width
            if n < 2 or min(below, size - below) <= slack or not bottom < (bottom + top) / 2 < top:
                cuts[shard] = bottom if below < size - below else top
                del nodes[shard]
            else:
                nodes[shard] = (axis, bottom, top, below, slack)
    return cuts


def with_slots(rows: DataFrame, parts: int) -> DataFrame:
    """Number the rows of each shard from 0 in the column slot.

    ``rows`` has shard and within. Each shard is numbered in ``parts`` parts side by
    side; a part starts where the counts of those before it end.
    """
    parted = rows.withColumn("part", F.floor(F.col("within") * parts).cast("int"))
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parted.groupBy("shard", "part").agg(F.count(F.lit(1)).alias("n")).select(
        "shard", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start")
    )
    inside = F.row_number().over(Window.partitionBy("shard", "part").orderBy("within", "id"))
    return parted.withColumn("inside", inside).join(starts, ["shard", "part"]).withColumn("slot", (F.col("start") + F.col("inside") - 1).cast("long"))


def write_shards(docs: DataFrame, placed: DataFrame, path: str, id_col: str = "doc_id") -> None:
    """Write ``docs`` as Parquet, one folder per shard, by the (id, shard) pairs of ``placed``.

    ``id_col`` must be unique in ``docs``.
    """
    where = placed.select(F.col("id").alias("_id"), "shard")
    docs.join(where, docs[id_col].eqNullSafe(where["_id"])).drop("_id").repartition("shard").write.partitionBy("shard").parquet(path)
