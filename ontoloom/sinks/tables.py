"""Parquet, CSV and JSON Lines writers for tables and logs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from ontoloom.operators.tables import column, union_all
from ontoloom.storage.buckets import (
    with_bucketed_execution,
    buckets_of,
    repartition_by_buckets,
    unbucketed,
)

# Follow RFC 4180 and preserve values exactly. By default, Spark escapes with backslashes and trims whitespace.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_table(df: DataFrame, path: str, *partition_cols: str) -> DataFrame:
    """Write ``df`` as Parquet and return the written table."""
    df.write.partitionBy(*partition_cols).parquet(path)
    return (
        df.sparkSession.read.schema(df.schema)
        .parquet(path)
        .select(*map(column, df.columns))
    )


def union_for_write(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union ``dfs`` for a single write, preserving bucketed execution for any bucketed inputs."""
    combined = union_all(*map(unbucketed, dfs))
    return with_bucketed_execution(combined) if any(map(buckets_of, dfs)) else combined


def rebalance_by_key(df: DataFrame, key: str) -> DataFrame:
    """Repartition ``df`` so that each ``key`` value is in one partition, or in several if it is skewed."""
    buckets = buckets_of(df, [key])
    return repartition_by_buckets(df, buckets) if buckets else df.hint("rebalance", key)


def cluster_by_key(df: DataFrame, key: str, *sort_cols: str) -> DataFrame:
    """Cluster and sort ``df`` by ``key``, so that filtering the written data on it reads few row groups.

    Unlike a partition directory per value, this avoids tiny files for rare keys and a single large file for a hot key.
    """
    return rebalance_by_key(df, key).sortWithinPartitions(key, *sort_cols)


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as CSV with a header line in each file."""
    df.write.options(**_CSV_OPTIONS).csv(path)


def write_json_lines(df: DataFrame, path: str) -> DataFrame:
    """Write one JSON object per row and return the written rows."""
    df.write.json(path, ignoreNullFields=False)
    return df.sparkSession.read.schema(df.schema).json(path)
