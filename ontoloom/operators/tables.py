"""General-purpose DataFrame helpers."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ontoloom.storage.buckets import buckets_of, repartition_by_buckets

_ROWS_PER_BATCH = 10_000
_BYTES_PER_BATCH = 4 << 20


def union_all(*tables: DataFrame) -> DataFrame:
    """Union ``tables`` by column name, filling missing columns with null and preserving any shared bucketing."""
    buckets = buckets_of(tables[0])
    if buckets and all(buckets_of(rows) == buckets for rows in tables):
        tables = [repartition_by_buckets(rows, buckets) for rows in tables]
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), tables
    )


def with_defaults(rows: DataFrame, **optional: str) -> DataFrame:
    """Add each missing ``optional`` column to ``rows`` as a null column of the given type."""
    existing = rows.columns
    return rows.withColumns(
        {
            name: F.lit(None).cast(dtype)
            for name, dtype in optional.items()
            if name not in existing
        }
    )


def _select_one_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    agg_func: Callable,
) -> DataFrame:
    value_columns = [name for name in rows.columns if name not in keys]
    selected_row = agg_func(
        F.struct(*map(column, value_columns)), F.struct(*order)
    ).alias("_chosen")
    return (
        rows.groupBy(*map(column, keys))
        .agg(selected_row)
        .select(*map(column, keys), "_chosen.*")
    )


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Return the first row per key by ``order``. Map-side partial aggregation makes this safe for skewed keys."""
    return _select_one_per_key(rows, keys, order, F.min_by)


def last_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Return the last row per key by ``order``, using the same approach as :func:`first_per_key`."""
    return _select_one_per_key(rows, keys, order, F.max_by)


def quote_identifier(name: str) -> str:
    """Quote a column name for use in SQL, handling spaces, dots and backticks."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Return the column with exactly this name, treating special characters literally."""
    return F.col(quote_identifier(name))


def repartition_and_sort(
    rows: DataFrame, keys: Sequence[str], *order: Column | str
) -> DataFrame:
    """Co-locate each group in one partition and sort it by ``order``, for a function that streams through the groups.

    Spark optimizes away a repartition by the plain keys after a join on them. If it then switches to a broadcast join,
    groups are split across partitions, since Spark can't know that the function needs complete groups. Repartitioning
    by a hash of the keys prevents this.
    """
    return rows.repartition(F.xxhash64(*keys)).sortWithinPartitions(*keys, *order)


def _estimate_size_bytes(value: object) -> int:
    """Estimate the size of a value in a batch, in bytes."""
    if isinstance(value, str | bytes):
        return len(value)
    return (
        sum(map(_estimate_size_bytes, value))
        if isinstance(value, list | tuple)
        else getattr(value, "nbytes", 8)
    )


def _batch_rows(rows: Iterable[tuple]) -> Iterator[list[tuple]]:
    batch, size_bytes = [], 0
    for row in rows:
        batch.append(row)
        size_bytes += _estimate_size_bytes(row)
        if size_bytes >= _BYTES_PER_BATCH or len(batch) == _ROWS_PER_BATCH:
            yield batch
            batch, size_bytes = [], 0
    if batch:
        yield batch


def _iter_tuples(batch: pa.RecordBatch) -> Iterator[tuple]:
    rows_per_slice = max(len(batch) * _BYTES_PER_BATCH // max(batch.nbytes, 1), 1)
    for offset in range(0, len(batch), rows_per_slice):
        yield from zip(
            *(
                values.to_pylist()
                for values in batch.slice(offset, rows_per_slice).columns
            )
        )


def flat_map_batches(
    rows: DataFrame,
    func: Callable[[Iterable[pa.RecordBatch]], Iterable[tuple]],
    schema: str,
) -> DataFrame:
    """Stream each partition's Arrow batches through ``func``, emitting its tuples in batches of a few megabytes."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def map_partition(batches):
        for output_rows in _batch_rows(func(batches)):
            yield pa.record_batch(list(zip(*output_rows)), schema=arrow_schema)

    return rows.mapInArrow(map_partition, spark_schema)


def expand_rows(
    rows: DataFrame, func: Callable[[Iterable[tuple]], Iterable[tuple]], schema: str
) -> DataFrame:
    """Like :func:`flat_map_batches`, but pass the rows to ``func`` as tuples."""
    return flat_map_batches(
        rows,
        lambda batches: func(row for batch in batches for row in _iter_tuples(batch)),
        schema,
    )
