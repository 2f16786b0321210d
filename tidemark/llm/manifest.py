"""A Merkle manifest: one hash that vouches for a whole dataset, and a proof for every row.

Rows are the leaves of a binary hash tree per group; the groups' roots are the leaves of a
top tree. Aligned blocks of leaves are hashed where they lie. The blocks then climb the
tree together: in each round, groups of ``2**SWAP_LEVELS`` aligned subtrees swap their
roots, and every block hashes the common ancestors itself. So each block knows all the
siblings above it when it reaches the root, and nothing has to be sent back down.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.stages import store
from tidemark.session import new_work_dir

BLOCK_LEVELS = 8    # a block holds 2**8 leaves
SWAP_LEVELS = 4     # 2**4 subtrees swap roots in a round
ROW_BITS = 33       # of monotonically_increasing_id, for the row within its partition


def row_hash(*values: Column) -> Column:
    """SHA-256 of the values: ``-`` for null, else byte count, colon and value."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def fold(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and its proof lead to."""
    return F.aggregate(proof, leaf, lambda node, step: F.sha2(F.concat(step["left"], node, step["right"]), 256))


def siblings(proof: Column) -> Column:
    """The proof's sibling hashes, from the leaf up and left to right, as one text."""
    return F.array_join(F.transform(proof, lambda step: F.concat(step["left"], step["right"])), "")


def _parent(below: str, level: int) -> Callable[[Column], Column]:
    def parent(i: Column) -> Column:
        left, right = F.get(below, 2 * i), F.get(below, 2 * i + 1)
        return F.when((F.col("depth") <= level) | left.isNull(), left).otherwise(
            F.sha2(F.concat(left, F.coalesce(right, F.lit(""))), 256))
    return parent


def _climb(frame: DataFrame, nodes: str, levels: int, first_level: int) -> tuple[DataFrame, list[str]]:
    """Add a column of nodes for each of the next levels; nodes past the end are null.

    ``depth`` is the number of levels in the tree. Its root stays as it is above them.
    """
    names = [nodes]
    for level in range(first_level, first_level + levels):
        below, last = names[-1], F.ceil(F.size(names[-1]) / 2).cast("int") - 1
        names.append(f"_{nodes}_{level + 1}")
        frame = frame.withColumn(names[-1], F.transform(F.sequence(F.lit(0), last), _parent(below, level)))
    return frame, names


def _steps(names: list[str], place: Column, first_level: int) -> Column:
    """The siblings that the node at ``place`` meets on its way up through these levels."""
    steps = []
    for k, name in enumerate(names[:-1]):
        at = F.shiftright(place, k)
        other, is_right = F.coalesce(F.get(name, at.bitwiseXOR(F.lit(1))), F.lit("")), at.bitwiseAND(F.lit(1)) == 1
        steps.append(F.when(F.col("depth") > first_level + k, F.struct(
            F.when(is_right, other).otherwise("").alias("left"), F.when(is_right, "").otherwise(other).alias("right"))))
    return F.array_compact(F.array(*steps))


def _placed(rows: DataFrame, order: tuple[str, ...], path: str) -> DataFrame:
    """Add each row's ``place`` (from 0) within its group, and the group's size ``n``."""
    at, part = F.monotonically_increasing_id(), F.shiftright("_at", ROW_BITS)
    rows = store(rows.repartitionByRange("group", *order).sortWithinPartitions("group", *order).withColumn("_at", at), path)
    rows = rows.withColumn("_part", part)
    spans = rows.groupBy(F.col("_part").alias("part"), F.col("group").alias("of")).agg(F.min("_at").alias("first"), F.count("*").alias("rows"))
    group = Window.partitionBy("of")
    before = F.sum("rows").over(group.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    spans = spans.select("part", "of", (F.coalesce(before, F.lit(0)) - F.col("first")).alias("shift"), F.sum("rows").over(group).alias("n"))
    return (rows.join(spans, (F.col("_part") == F.col("part")) & F.col("group").eqNullSafe(F.col("of")))
            .withColumn("place", F.col("_at") + F.col("shift")).drop("_at", "_part", "part", "of", "shift"))


def merkle_trees(rows: DataFrame, order: tuple[str, ...]) -> tuple[DataFrame, DataFrame]:
    """Build a hash tree for each ``group`` over its rows' ``leaf``, in ``order``.

    Returns the rows with their ``proof`` (a list of ``left`` and ``right`` siblings, one
    entry a level, both empty where a node stands alone), and ``group, root``.
    """
    work = new_work_dir(rows.sparkSession, "merkle")
    depth = F.when(F.col("n") > 1, F.length(F.bin(F.col("n") - 1))).otherwise(0)
    kept = F.struct("place", *[c for c in rows.columns if c != "group"])
    blocks = store(_placed(rows, order, f"{work}/rows").groupBy("group", F.shiftright("place", BLOCK_LEVELS).alias("block"))
                   .agg(F.array_sort(F.collect_list(kept)).alias("rows"), F.first("n").alias("n")).withColumn("depth", depth), f"{work}/blocks")
    blocks, levels = _climb(blocks.withColumn("leaves", F.col("rows.leaf")), "leaves", BLOCK_LEVELS, 0)

    # Empty blocks fill the last subtree, so that every block finds a partner in each round.
    rounds = F.ceil(F.greatest(F.col("depth") - BLOCK_LEVELS, F.lit(0)) / SWAP_LEVELS).cast("int")
    unit = F.expr(f"shiftleft(1L, {SWAP_LEVELS} * greatest(rounds - 1, 0))")
    last = blocks.groupBy("group").agg(F.max("block").alias("last"), F.first("depth").alias("depth")).withColumn("rounds", rounds)
    missing = last.withColumn("end", F.ceil((F.col("last") + 1) / unit) * unit - 1).filter("`end` > last")
    missing = missing.select("group", F.explode(F.sequence(F.col("last") + 1, F.col("end"))).alias("block"), "depth", F.lit(None).cast("string").alias("root"))
    path = F.array().cast("array<struct<left:string,right:string>>")
    climbing = store(blocks.select("group", "block", "depth", F.get(levels[-1], F.lit(0)).alias("root")).unionByName(missing)
                     .withColumn("path", path), f"{work}/roots")
    for turn in range(last.agg(F.max("rounds")).first()[0] or 0):
        level, shift = BLOCK_LEVELS + turn * SWAP_LEVELS, turn * SWAP_LEVELS
        digit = F.shiftright("block", shift).bitwiseAND(F.lit(2 ** SWAP_LEVELS - 1)).cast("int")
        partners = Window.partitionBy("group", F.col("block") - F.shiftleft(digit.cast("long"), shift))
        swapped = climbing.withColumns({"digit": digit, "nodes": F.array_sort(F.collect_list(F.struct(digit.alias("digit"), "root")).over(partners))["root"]})
        swapped, above = _climb(swapped, "nodes", SWAP_LEVELS, level)
        climbing = swapped.select("group", "block", "depth", F.get(above[-1], F.lit(0)).alias("root"),
                                  F.concat("path", _steps(above, F.col("digit"), level)).alias("path"))
    climbing = store(climbing, f"{work}/paths")

    upper = climbing.select(F.col("group").alias("of"), F.col("block").alias("number"), "path")
    met = blocks.join(upper, F.col("group").eqNullSafe(F.col("of")) & (F.col("block") == F.col("number")))
    proved = F.transform("rows", lambda row, i: F.struct(row.alias("row"), F.concat(_steps(levels, i, 0), F.col("path")).alias("proof")))
    return met.select("group", F.inline(proved)).select("group", "row.*", "proof").drop("place"), climbing.filter("block = 0").select("group", "root")


def manifest(documents: DataFrame, columns: tuple[str, ...] = ("doc_id", "source", "lang", "n_chars", "text"),
             group: str = "lang", key: str = "doc_id", keep: tuple[str, ...] = ()) -> DataFrame:
    """Prove every row of ``documents``: ``key, leaf, subroot, root, proof`` and the ``keep`` columns.

    A leaf is :func:`row_hash` of ``columns``. Leaves ascend by ``key`` in their ``group``'s
    tree, whose root is ``subroot``; the subroots ascend by group, null first, in the top
    tree. ``fold(leaf, proof)`` gives ``root`` if the row is as it was. Rows of one key
    are ordered by their hash, so the manifest does not depend on the order of the input. A
    null in any column is hashed as such; a table without rows has an empty manifest.
    """
    work = new_work_dir(documents.sparkSession, "manifest")
    rows = store(documents.select(F.col(group).alias("group"), F.col(key).alias("key"), row_hash(*map(F.col, columns)).alias("leaf"),
                                  F.struct(F.lit(0).alias("_"), *keep).alias("kept")), f"{work}/leaves")
    rows, roots = merkle_trees(rows, ("key", "leaf"))
    tops, root = merkle_trees(roots.select(F.lit(0).alias("group"), F.col("group").alias("name"), F.col("root").alias("leaf")), ("name",))
    tops = tops.select("name", F.col("leaf").alias("subroot"), F.col("proof").alias("upper")).crossJoin(F.broadcast(root.select("root")))
    return rows.join(tops, F.col("group").eqNullSafe(F.col("name"))).select(
        F.col("key").alias(key), "leaf", "subroot", "root", F.concat("proof", "upper").alias("proof"), *[F.col(f"kept.{c}").alias(c) for c in keep])
