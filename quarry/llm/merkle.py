"""A Merkle manifest of a data set, and a proof for each of its rows.

A leaf is the digest of a row. The leaves of each group form a tree in order,
and the groups' roots form another, whose root stands for the whole data set. A
proof holds the siblings on the way from a leaf to that root.

Leaves are dealt into blocks of neighbours. A block of ``BLOCK`` leaves derives
the nodes that they share by itself. Of the nodes above, it needs only the few
that its own leaves don't give: it works out their places, fetches them once,
and then writes out the proof of each leaf.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import new_work_dir

BLOCK_LEVELS = 12
BLOCK = 1 << BLOCK_LEVELS
_PART_SHIFT = 33  # monotonically_increasing_id keeps the partition above this bit

STEPS = "array<struct<left:string,right:string>>"


def leaf_digest(columns: list[Column]) -> Column:
    """Digest of a row's values: each is its UTF-8 length, a colon and the value,
    or ``-`` if it is null."""
    texts = [column.cast("string") for column in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))
                             for text in texts]), 256)


def node(*below: str) -> str:
    """Digest of one or two nodes."""
    return hashlib.sha256("".join(below).encode()).hexdigest()


def levels_above(run: list[str], height: int) -> list[list[str]]:
    """The nodes of ``run`` and of ``height`` levels above it."""
    levels = [run]
    for _ in range(height):
        below = levels[-1]
        levels.append([node(*below[i:i + 2]) for i in range(0, len(below), 2)])
    return levels


def tree_height(leaves: int) -> int:
    return (leaves - 1).bit_length()


def missing_nodes(known: set[int], level: int, leaves: int) -> list[tuple[int, int]]:
    """(level, index) of the fewest nodes from which, with the ``known`` ones of a
    level, the root of a tree follows."""
    missing = []
    for at in range(level, tree_height(leaves)):
        count = -(-leaves >> at)
        missing += [(at, i ^ 1) for i in sorted(known) if i ^ 1 not in known and i ^ 1 < count]
        known = {i >> 1 for i in known}
    return missing


def _placed(rows: DataFrame) -> DataFrame:
    """``rows`` (tree, place, leaf, ...) with their index in their tree, in
    ascending place, and the number of leaves of the tree. They are sorted by
    range, so a tree of any size spreads over the cluster."""
    spark = rows.sparkSession
    path = new_work_dir(spark, "merkle-leaves")
    rows.repartitionByRange("tree", "place", "leaf").sortWithinPartitions("tree", "place", "leaf") \
        .withColumn("_row", F.monotonically_increasing_id()) \
        .withColumn("_part", F.shiftright("_row", _PART_SHIFT)).write.parquet(path)
    ordered = spark.read.parquet(path)
    tree = Window.partitionBy("tree")
    # One row for each partition, and one more for each tree.
    runs = ordered.groupBy("tree", "_part").agg(F.min("_row").alias("_first"), F.count("*").alias("_n")) \
        .withColumn("_before", F.sum("_n").over(tree.orderBy("_part")) - F.col("_n")) \
        .withColumn("leaves", F.sum("_n").over(tree)).drop("_n")
    return ordered.join(runs, ["tree", "_part"]) \
        .withColumn("index", F.col("_before") + F.col("_row") - F.col("_first")) \
        .drop("_row", "_part", "_first", "_before")


def _nodes(placed: DataFrame) -> DataFrame:
    """The nodes (tree, leaves, level, index, digest) from the blocks' roots up.
    Each pass folds blocks of up to ``BLOCK`` nodes, so few passes suffice."""
    spark, path = placed.sparkSession, new_work_dir(placed.sparkSession, "merkle-nodes")
    schema = "tree string, leaves long, level int, index long, digest string"

    def folded(level: int):
        def fold(rows: pa.Table) -> pa.Table:
            rows = rows.sort_by("index")
            leaves, first = rows["leaves"][0].as_py(), rows["index"][0].as_py()
            levels = levels_above(rows["digest"].to_pylist(), min(BLOCK_LEVELS, tree_height(leaves) - level))
            # The nodes inside the lowest blocks are needed nowhere else.
            kept = [(level + h, (first >> h) + i, digest) for h, run in enumerate(levels)
                    if h == len(levels) - 1 or (h and level) for i, digest in enumerate(run)]
            at, index, digests = zip(*kept)
            return pa.table({"tree": [rows["tree"][0].as_py()] * len(kept), "leaves": [leaves] * len(kept),
                             "level": pa.array(at, pa.int32()), "index": index, "digest": digests})
        return fold

    level, below = 0, placed.select("tree", "leaves", "index", F.col("leaf").alias("digest"))
    tallest = tree_height(placed.agg(F.max("leaves")).first()[0] or 1)
    while True:
        below.groupBy("tree", F.shiftright("index", BLOCK_LEVELS).alias("block")) \
            .applyInArrow(folded(level), schema).write.parquet(f"{path}/pass={level}")
        level += BLOCK_LEVELS
        if level >= tallest:
            return spark.read.parquet(path).drop("pass")
        below = spark.read.parquet(f"{path}/pass={level - BLOCK_LEVELS}") \
            .where((F.col("level") == level) & (F.col("leaves") > 1 << level)).drop("level")


def _height(leaves: Column) -> Column:
    return F.when(leaves == 1, 0).otherwise(F.length(F.bin(leaves - 1)))


def _roots(nodes: DataFrame) -> DataFrame:
    return nodes.where(F.col("level") == _height(F.col("leaves"))).select("tree", F.col("digest").alias("subroot"))


def _blocks(nodes: DataFrame, above: DataFrame) -> DataFrame:
    """What each block (tree, block) lacks for its leaves' proofs: ``outer``, the
    nodes of its tree, and the columns of ``above`` (tree, subroot, root, steps)."""
    @F.arrow_udf("array<struct<level:int,index:bigint>>")
    def lacking(block: pa.Array, leaves: pa.Array) -> pa.Array:
        places = [[{"level": at, "index": i} for at, i in missing_nodes({b}, BLOCK_LEVELS, n)]
                  for b, n in zip(block.to_pylist(), leaves.to_pylist())]
        return pa.array(places, pa.list_(pa.struct([("level", pa.int32()), ("index", pa.int64())])))

    blocks = nodes.where(F.col("level") == F.least(F.lit(BLOCK_LEVELS), _height(F.col("leaves")))) \
        .select("tree", "leaves", F.col("index").alias("block"))
    fetched = blocks.select("tree", "block", F.inline(lacking("block", "leaves"))) \
        .join(nodes, ["tree", "level", "index"]).groupBy("tree", "block") \
        .agg(F.collect_list(F.struct("level", "digest")).alias("outer"))
    return blocks.drop("leaves").join(fetched, ["tree", "block"], "left").join(above, "tree")


def _proofs(placed: DataFrame, blocks: DataFrame) -> DataFrame:
    """``placed`` with subroot, root and ``steps``, the siblings up to the root: at
    each level the one on the left or on the right, or neither."""
    kept = [name for name in placed.columns if name not in ("leaves", "index")]

    def expand(leaves: pa.Table, lacked: pa.Table) -> pa.Table:
        index = leaves["index"].to_numpy()
        height, block = tree_height(leaves["leaves"][0].as_py()), lacked.to_pylist()[0]
        run = leaves["leaf"].take(pa.array(np.argsort(index))).to_pylist()
        levels = levels_above(run, min(BLOCK_LEVELS, height))
        outer = {n["level"]: n["digest"] for n in block["outer"] or []}
        sides = np.full((2, len(index), height + len(block["steps"])), "", object)
        for level in range(height):
            place = index >> level
            if level < BLOCK_LEVELS:
                nodes = np.array([*levels[level], ""], object)
                sibling = nodes[np.minimum((place ^ 1) - (index.min() >> level), len(nodes) - 1)]
            else:
                sibling = np.full(len(index), outer.get(level, ""), object)
            right = place & 1 == 0
            sides[1, right, level], sides[0, ~right, level] = sibling[right], sibling[~right]
        for level, step in enumerate(block["steps"], height):
            sides[0, :, level], sides[1, :, level] = step["left"], step["right"]
        steps = pa.StructArray.from_arrays([pa.array(side.ravel(), pa.string()) for side in sides], ["left", "right"])
        ends = pa.array(np.arange(len(index) + 1) * sides.shape[2], pa.int32())
        out = leaves.select(kept)
        for name in ("subroot", "root"):
            out = out.append_column(name, pa.array([block[name]] * len(index), pa.string()))
        return out.append_column("steps", pa.ListArray.from_arrays(ends, steps))

    kinds = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in placed.schema if field.name in kept)
    block = F.shiftright("index", BLOCK_LEVELS).alias("block")
    return placed.groupBy("tree", block).cogroup(blocks.groupBy("tree", "block")) \
        .applyInArrow(expand, f"{kinds}, subroot string, root string, steps {STEPS}")


def prove(rows: DataFrame, group: str, order: str) -> DataFrame:
    """``rows`` (with the column ``leaf``, see ``leaf_digest``) with the digests
    ``subroot`` and ``root`` and a proof, ``steps``.

    The leaves of each value of ``group`` are a tree in ascending ``order``; null
    is a group of its own, and groups are ordered by their UTF-8 bytes, null
    first. Rows with equal ``order`` (null before all others) follow each other by
    leaf. A level's nodes are joined in pairs, and a last odd one becomes the
    digest of itself alone; a single leaf is its own root. The result has the
    same rows, and none for an empty table. ``rows`` needs no unique key, but its columns can't be named
    tree, place, index, leaves, subroot, root or steps.
    """
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    # Sorting reads its input twice, so the leaves are written first.
    path = new_work_dir(rows.sparkSession, "merkle-rows")
    rows.withColumns({"tree": tree, "place": F.col(order)}).write.parquet(path)
    placed = _placed(rows.sparkSession.read.parquet(path))
    nodes = _nodes(placed)
    top = _placed(_roots(nodes).select(F.lit("").alias("tree"), F.col("tree").alias("place"),
                                       F.col("subroot").alias("leaf")))
    top_nodes = _nodes(top)
    root = _roots(top_nodes).select("tree", "subroot", F.col("subroot").alias("root"), F.array().cast(STEPS).alias("steps"))
    groups = _proofs(top, _blocks(top_nodes, root)).select(
        F.col("place").alias("tree"), F.col("leaf").alias("subroot"), "root", "steps")
    return _proofs(placed, _blocks(nodes, groups)).drop("tree", "place")


def folded_root(leaf: Column, steps: Column) -> Column:
    """The root that a leaf has by its proof."""
    return F.aggregate(steps, leaf, lambda below, step: F.sha2(F.concat(step["left"], below, step["right"]), 256))


def proof_digest(steps: Column) -> Column:
    """Digest of a proof's siblings, from the leaf up."""
    return F.sha2(F.array_join(F.transform(steps, lambda step: F.concat(step["left"], step["right"])), ""), 256)
