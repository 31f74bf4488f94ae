"""Distributed prefix sums that avoid reading the whole table in a single task."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_POSITIONS_PER_BLOCK = 4096


def with_start_offset(
    df: DataFrame, value_col: str, position_col: str, *tiebreakers: str
) -> DataFrame:
    """Add ``start``: the sum of ``value_col`` over all preceding rows, ordered by the integer ``position_col``.

    Blocks of consecutive positions are summed independently, and only their totals go to a single partition.
    """
    blocked = df.withColumn(
        "_block", F.floor(F.col(position_col) / _POSITIONS_PER_BLOCK)
    )
    preceding_blocks = (
        Window.partitionBy(F.lit(0))
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_rows = (
        Window.partitionBy("_block")
        .orderBy(position_col, *tiebreakers)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    block_offsets = (
        blocked.groupBy("_block")
        .agg(F.sum(value_col).alias("_total"))
        .select("_block", F.sum("_total").over(preceding_blocks).alias("_before"))
    )
    start = F.zeroifnull("_before") + F.zeroifnull(
        F.sum(value_col).over(preceding_rows)
    )
    return blocked.join(block_offsets, "_block").select(
        *df.columns, start.alias("start")
    )
