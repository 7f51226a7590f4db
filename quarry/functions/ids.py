"""Dense, gap-free integer ids in sort order, computed without moving the
whole table through one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_PART_SHIFT = 33  # monotonically_increasing_id keeps the partition id above bit 33


def dense_index(df: DataFrame, order_col: str, id_col: str, num_partitions: int | None = None
                ) -> DataFrame:
    """Number the rows 1, 2, 3, ... in ascending ``order_col`` (unique).

    The rows are range-partitioned and sorted within partitions; each row's
    position inside its partition comes from ``monotonically_increasing_id``
    and each partition's offset from a per-partition count (one row per
    partition, so the only single-task step is over partition counts).
    Without ``num_partitions`` the shuffle uses the session's partition count
    and adaptive execution merges small neighbouring ranges.
    """
    ranged = df.repartitionByRange(num_partitions, order_col) if num_partitions \
        else df.repartitionByRange(order_col)
    ordered = ranged.sortWithinPartitions(order_col) \
        .withColumn("_mid", F.monotonically_increasing_id())
    ordered = ordered.withColumn("_part", F.shiftright("_mid", _PART_SHIFT)) \
        .withColumn("_pos", F.col("_mid") - F.shiftleft(F.col("_part"), _PART_SHIFT))
    ordered = ordered.persist()
    sizes = ordered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_off"))
    offsets = offsets.fillna(0, subset=["_off"])
    # One offset row per partition: bounded by the partition count, not the data.
    joined = ordered.join(F.broadcast(offsets), "_part")
    return joined.withColumn(id_col, (F.col("_off") + F.col("_pos") + 1).cast("int")) \
        .drop("_mid", "_part", "_pos", "_off")
