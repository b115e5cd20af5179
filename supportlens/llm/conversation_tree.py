"""Prefix tree of conversations, summed up by parallel tree contraction.

Conversations that begin with the same turns share the nodes of those turns, which
shows what a cache of prefixes would save. Subtree totals come from rounds that each
rake the leaves into their parents and take nodes out of chains, so even shared
beginnings of millions of turns need few rounds. Nodes taken out are put back in the
opposite order, each with the total of the node that followed it. Turns of a single
conversation save nothing and lead to one leaf, so they take part in no round.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from supportlens.llm.running import in_ranges, with_running
from supportlens.workspace import checkpoint_root

#: Nodes that hold at least this part of all turns have their children joined by broadcast; there can be no more than its inverse.
BUSY_NODES = 1024

#: Conversation ids joined into one string at a time.
IDS_JOINED = 512

KEY = ["depth", "x", "y"]


def turn_prefixes(turns: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """Each turn as (conv_id, depth, x, y, from_x, from_y, chars).

    ``depth`` counts from 1. (x, y) names the sequence of turns that ends here and
    (from_x, from_y) the one before it. Both are 128 bits, put together from hashes that
    depend on a turn's role, text and place.
    """
    said, by = F.coalesce(F.col(text), F.lit("")), F.coalesce(F.col(role), F.lit(""))
    hashed = turns.where(F.col(conv_id).isNotNull()).select(
        F.col(conv_id).alias("conv_id"), F.col(turn).alias("turn"), F.xxhash64(by, said).alias("a"), F.xxhash64(said, by).alias("b"), F.char_length(said).cast("long").alias("chars")
    )
    order = ["turn", "a", "b"]
    placed = with_running(in_ranges(hashed, "conv_id", order), "conv_id", order, {"depth": F.lit(1).cast("long")})
    named = placed.withColumns({"own_x": F.xxhash64("depth", "a"), "own_y": F.xxhash64("b", "depth")})
    whole = with_running(named, "conv_id", order, {"x": F.col("own_x"), "y": F.col("own_y")}, F.bit_xor, lambda before, inside: before.bitwiseXOR(inside))
    return whole.select("conv_id", "depth", "x", "y", F.col("x").bitwiseXOR(F.col("own_x")).alias("from_x"), F.col("y").bitwiseXOR(F.col("own_y")).alias("from_y"), "chars")


def ids_digests(ends: DataFrame) -> DataFrame:
    """Per (depth, x, y): the SHA-256 of the distinct conv_ids in order, joined by commas.

    A digest takes its bytes one after the other, so one task reads a node's ids; they
    arrive as joined strings, of which it holds one batch at a time.
    """
    some = ends.groupBy(*KEY, F.floor(F.col("conv_id") / IDS_JOINED).alias("part")).agg(F.array_sort(F.collect_list("conv_id")).alias("ids"))
    joined = some.select(*KEY, "part", F.array_join(F.transform("ids", lambda i: i.cast("string")), ",").alias("ids"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, sha = None, None
        for batch in batches:
            done = []
            for *new, _, ids in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if new != key:
                    if key:
                        done.append((*key, sha.hexdigest()))
                    key, sha = new, hashlib.sha256(ids.encode())
                else:
                    sha.update(b"," + ids.encode())
            yield pa.RecordBatch.from_pylist([dict(zip([*KEY, "ends_sha256"], row, strict=True)) for row in done], schema)
        if key:
            yield pa.RecordBatch.from_pylist([dict(zip([*KEY, "ends_sha256"], (*key, sha.hexdigest()), strict=True))], schema)

    schema = pa.schema([("depth", pa.int64()), ("x", pa.int64()), ("y", pa.int64()), ("ends_sha256", pa.string())])
    return joined.repartition(*KEY).sortWithinPartitions(*KEY, "part").mapInArrow(digest, "depth long, x long, y long, ends_sha256 string")


def with_parents(nodes: DataFrame) -> DataFrame:
    """Add parent_conv_id, the conv_id of the node that ends at (depth - 1, from_x, from_y)."""
    parents = nodes.select((F.col("depth") + 1).alias("depth"), F.col("x").alias("from_x"), F.col("y").alias("from_y"), F.col("conv_id").alias("parent_conv_id"), "n_convs")
    total = nodes.agg(F.sum("n_convs")).first()[0] or 0
    is_busy, on = F.col("n_convs") * BUSY_NODES >= total, ["depth", "from_x", "from_y"]
    near = nodes.join(F.broadcast(parents.where(is_busy).drop("n_convs")), on, "left")
    known = near.where(F.col("parent_conv_id").isNotNull() | (F.col("depth") == 0))
    rest = near.where(F.col("parent_conv_id").isNull() & (F.col("depth") > 0)).drop("parent_conv_id")
    return known.unionByName(rest.join(parents.where(~is_busy).drop("n_convs"), on))


def conversation_tree(turns: DataFrame, conversations: DataFrame | None = None, **columns: str) -> DataFrame:
    """One row for every distinct beginning of the conversations in ``turns``.

    Returns (conv_id, depth, parent_conv_id, n_convs, n_children, n_leaves, saved_tokens,
    ends_sha256). A node stands for the first ``depth`` turns (role, text) of at least one
    conversation and is named by its depth and the smallest conv_id that begins so. The
    root has depth 0 and no parent. ``n_convs`` counts the conversations that begin so,
    ``n_leaves`` the nodes without children at or below it, and ``saved_tokens`` the
    characters at or below it that need not be read again. ``ends_sha256`` is a digest of
    the conversations that end here.

    Turns are ordered by the turn column, nulls first; ties by a hash of what was said,
    repeated rows being turns of their own. Null roles and texts count as empty, and rows
    without a conv_id are left out. ``conversations`` may name further conv_ids that have
    no turns. Without any conversation there are no nodes. ``columns`` renames the columns
    that :func:`turn_prefixes` reads; others are not read.
    """
    checkpoint_root(turns.sparkSession)
    steps = turn_prefixes(turns, **columns).checkpoint()
    lengths = steps.groupBy("conv_id").agg(F.max(F.struct("depth", "x", "y")).alias("end"))
    silent = lengths.select("conv_id", "end.*")
    if conversations is not None:
        named = conversations.select("conv_id").where("conv_id is not null").distinct()
        none = F.lit(0).cast("long")
        silent = silent.unionByName(named.join(lengths, "conv_id", "left_anti").select("conv_id", none.alias("depth"), none.alias("x"), none.alias("y")))
    ends = silent.checkpoint()

    zero = F.lit(0).cast("long")
    starts = ends.select("conv_id", *[zero.alias(c) for c in (*KEY, "from_x", "from_y", "chars")])
    nodes = steps.unionByName(starts).groupBy(*KEY).agg(
        F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"), *[F.max(c).alias(c) for c in ("from_x", "from_y", "chars")]
    )
    nodes = with_parents(nodes.checkpoint()).join(ids_digests(ends), KEY, "left").select(
        F.struct("conv_id", "depth").alias("id"),
        F.when(F.col("depth") > 0, F.struct(F.col("parent_conv_id").alias("conv_id"), (F.col("depth") - 1).alias("depth"))).alias("parent"),
        "n_convs",
        ((F.col("n_convs") - 1) * F.col("chars")).alias("saved"),
        F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"),
    ).checkpoint()
    is_shared = F.col("n_convs") > 1
    children = nodes.where("parent is not null").groupBy(F.col("parent").alias("id")).agg(F.count(F.lit(1)).alias("n_children"), F.count_if(is_shared).alias("n_shared"))
    nodes = nodes.join(children, "id", "left").fillna(0, ["n_children", "n_shared"]).checkpoint()
    # What lies below a node of one conversation is a chain without savings.
    lone = nodes.where(~is_shared).withColumns({"leaves": F.lit(1).cast("long"), "saved": zero})
    own_leaves = F.when(F.col("n_children") == 0, 1).otherwise(F.col("n_children") - F.col("n_shared"))
    totals = subtree_totals(nodes.where(is_shared).select("id", "parent", own_leaves.alias("leaves"), "saved", F.col("n_shared").alias("n_children")))
    return lone.unionByName(nodes.where(is_shared).drop("saved").join(totals, "id")).select(
        "id.conv_id", "id.depth", F.col("parent.conv_id").alias("parent_conv_id"), "n_convs", "n_children",
        F.col("leaves").alias("n_leaves"), F.col("saved").alias("saved_tokens"), "ends_sha256",
    )


def turn_to_go(depth: Column) -> Column:
    """Which of the neighbours in a chain goes first: odd depths, then odd multiples of two, of four and so on.

    No two nodes of a path have the same number, and about every second node of a chain
    comes before both of its neighbours.
    """
    lowest_bit = depth.bitwiseAND(-depth)
    return F.bit_count(lowest_bit - 1).cast("long") * (1 << 40) + depth


def subtree_totals(tree: DataFrame) -> DataFrame:
    """Sums of leaves and saved over every node and all nodes below it: (id, leaves, saved).

    ``tree`` has (id, parent, leaves, saved, n_children), the id being a struct with the
    field depth; the root's parent is null. ``above_leaves`` and ``above_saved`` hold what nodes taken
    out between a node and its present parent have of their own.
    """
    zero = F.lit(0).cast("long")
    live = tree.withColumns({"above_leaves": zero, "above_saved": zero})
    rounds = []
    while True:
        # Every node keeps a row of its own and sends one to its parent; a round is two aggregates, as each shuffle costs the driver threads and memory.
        leaf, own = F.col("n_children") == 0, F.col("own")
        told = live.withColumn("own", F.explode(F.array(F.lit(True), F.lit(False)))).where(own | F.col("parent").isNotNull())
        held = told.groupBy(F.when(own, F.col("id")).otherwise(F.col("parent")).alias("id")).agg(
            F.max(F.when(own, F.col("parent"))).alias("parent"),
            F.max(own & leaf).alias("raked"),
            *[F.sum(F.when(own, F.col(c)).when(leaf, F.col(c) + F.col(f"above_{c}")).otherwise(zero)).alias(c) for c in ("leaves", "saved")],
            F.sum(F.when(own, F.col("n_children")).when(leaf, -1).otherwise(zero)).alias("n_children"),
            *[F.max(F.when(own, F.col(c))).alias(c) for c in ("above_leaves", "above_saved")],
            F.min(F.when(~own & ~leaf, F.struct("id", "above_leaves", "above_saved"))).alias("child"),
        )
        turn = turn_to_go(F.col("id.depth"))
        first = (turn < turn_to_go(F.col("child.id.depth"))) & (turn < turn_to_go(F.col("parent.depth")))
        held = held.withColumn("out", F.coalesce((F.col("n_children") == 1) & first, F.lit(False))).checkpoint()
        out = F.col("out")
        rounds.append((held.where("raked").select("id", "leaves", "saved"), held.where(out).select(
            "id", F.col("child.id").alias("next"),
            *[(F.col(c) + F.col(f"child.above_{c}")).alias(c) for c in ("leaves", "saved")],
        )))
        held = held.where(~F.col("raked"))
        if held.isEmpty():
            break
        # A node that is taken out hands its parent and what it has of its own to its only child.
        live = held.groupBy(F.when(out, F.col("child.id")).otherwise(F.col("id")).alias("id")).agg(
            F.coalesce(F.max(F.when(out, F.col("parent"))), F.max("parent")).alias("parent"),
            *[F.max(F.when(~out, F.col(c))).alias(c) for c in ("leaves", "saved", "n_children")],
            *[F.sum(F.when(out, F.col(c)).otherwise(zero) + F.col(f"above_{c}")).alias(f"above_{c}") for c in ("leaves", "saved")],
        )
    known, _ = rounds.pop()
    for raked, out in reversed(rounds):
        later = known.select(F.col("id").alias("next"), F.col("leaves").alias("next_leaves"), F.col("saved").alias("next_saved"))
        back = out.join(later, "next").select("id", *[(F.col(c) + F.col(f"next_{c}")).alias(c) for c in ("leaves", "saved")])
        # What later rounds left is about as much as one round takes out, so writing it each time costs as much as writing the tree twice.
        known = known.unionByName(raked).unionByName(back).checkpoint()
    return known
