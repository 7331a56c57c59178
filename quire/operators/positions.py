"""Positions within groups, computed without sending a whole group to one task.

A window ``row_number() OVER (PARTITION BY g ORDER BY o)`` sorts every group in a single task, so one
hot group (a huge book) becomes one straggler. Here the ordering key is cut into fixed-size blocks:
rows are counted per (group, block), the counts are summed over earlier blocks (a small table), and
only the rows of one block are sorted together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quire.session import materialize

DEFAULT_BLOCK = 1 << 16


def block_of(order: str, block: int):
    """The block number of an integer column: floor(order / block), in exact integer arithmetic."""
    return F.expr(f"`{order}` div {int(block)}")


def rank_within(df: DataFrame, groups: list[str], order: str, name: str, block: int = DEFAULT_BLOCK) -> DataFrame:
    """Add ``name``: the 1-based position of each row within ``groups`` by the unique integer ``order``."""
    blk = "_rank_block"
    keyed = df.withColumn(blk, block_of(order, block))
    before = Window.partitionBy(*groups).orderBy(blk).rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        keyed.groupBy(*groups, blk)
        .agg(F.count(F.lit(1)).alias("_rank_rows"))
        .select(*groups, blk, F.coalesce(F.sum("_rank_rows").over(before), F.lit(0)).alias("_rank_offset"))
    )
    inner = Window.partitionBy(*groups, blk).orderBy(order)
    return (
        keyed.join(offsets, [*groups, blk])
        .withColumn(name, F.col("_rank_offset") + F.row_number().over(inner))
        .drop(blk, "_rank_offset")
    )


def running_total(rows: DataFrame, order: list[Column | str], amount: str, name: str) -> DataFrame:
    """Add ``name``: the sum of ``amount`` over all rows before this one in ``order``.

    Rows are sorted into one range per task, and each task adds up its own range; only the ranges' sums, one row
    per task, are put in line together.
    """
    numbered = rows.sort(*order).withColumn("_row", F.monotonically_increasing_id())
    ranges = materialize(numbered.withColumn("_range", F.spark_partition_id()))
    sums = ranges.groupBy("_range").agg(F.sum(amount).alias("_sum"))
    earlier = sums.select("_range", (F.sum("_sum").over(Window.orderBy("_range")) - F.col("_sum")).alias("_earlier"))
    within = F.sum(amount).over(Window.partitionBy("_range").orderBy("_row")) - F.col(amount)
    return ranges.withColumn("_within", within).join(earlier, "_range").withColumn(
        name, F.col("_earlier") + F.col("_within")).drop("_row", "_range", "_within", "_earlier")


def number_rows(rows: DataFrame, group: str, order: list[Column | str], name: str) -> DataFrame:
    """Add ``name``: the 1-based position of each row among those of its ``group``, by any sort order.

    Groups may be of any size; ``group`` has no NULL.
    """
    placed = running_total(rows.withColumn("_one", F.lit(1)), [group, *order], "_one", "_before").drop("_one")
    first = placed.groupBy(group).agg(F.min("_before").alias("_first"))
    return placed.join(first, group).withColumn(name, F.col("_before") - F.col("_first") + 1).drop("_before", "_first")
