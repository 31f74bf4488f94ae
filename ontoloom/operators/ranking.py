"""Row numbers and running counts for groups that may be too large for one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ontoloom.storage.buckets import buckets_of
from ontoloom.storage.scratch import materialize


def with_running_count(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    increment: Column,
    name: str,
) -> DataFrame:
    """Add column ``name`` with the running total of ``increment`` per group, including the current row.

    A boolean ``increment`` counts matching rows; a numeric one acts as a row weight.

    A window over ``keys`` would send each group to a single task. Instead, the rows are range-partitioned, counted
    within each partition, and offset by the group's totals from preceding partitions. Bucketed groups are small, so
    they use a plain window.
    """
    if buckets_of(df, keys):
        group_window = (
            Window.partitionBy(*keys)
            .orderBy(*order)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return df.withColumn(name, F.sum(increment.cast("long")).over(group_window))
    keyed_df = df.withColumns(
        {"_group": F.struct(*keys), "_counted": increment.cast("long")}
    )
    # Range boundaries are sampled, so materialize the result to keep them consistent across both uses.
    partitioned_df = materialize(
        keyed_df.repartitionByRange(*keys, *order).withColumn(
            "_range", F.spark_partition_id()
        ),
        "ranges",
    )

    offset_window = (
        Window.partitionBy("_group")
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        partitioned_df.groupBy("_group", "_range")
        .agg(F.sum("_counted").alias("_total"))
        .select(
            "_group", "_range", F.sum("_total").over(offset_window).alias("_offset")
        )
        .filter("_offset > 0")
    )
    local_window = (
        Window.partitionBy("_group", "_range")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_count = F.sum("_counted").over(local_window) + F.zeroifnull("_offset")
    return partitioned_df.join(offsets, ["_group", "_range"], "left").select(
        *df.columns, running_count.alias(name)
    )


def with_row_number(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], name: str
) -> DataFrame:
    """Add column ``name`` with the 1-based row number within each group. Scales to groups of any size."""
    return with_running_count(df, keys, order, F.lit(True), name)
