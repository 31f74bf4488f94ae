"""Keep DataFrames bucketed by a key across steps, so joins and aggregations on that key avoid a shuffle.

Use this only for keys known to have few rows each. The bucket spec is stored in the key column's metadata, which
propagates through projections, joins and aggregations. Correctness never depends on that metadata: Spark tracks
the actual partitioning itself and shuffles rows that are no longer bucketed.
"""

import uuid
from collections.abc import Mapping, Sequence
from functools import lru_cache
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession

_BUCKET_METADATA_KEY = "ontoloom.buckets"
_BUCKETING_SETTINGS = {
    # Let co-bucketed tables join without a shuffle whenever the join keys include the bucket key.
    "spark.sql.requireAllClusterKeysForCoPartition": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    # Read one bucket per task, so it can be sorted in memory regardless of the compression ratio.
    "spark.sql.sources.bucketing.autoBucketedScan.enabled": "false",
}


class BucketSpec(NamedTuple):
    number: int
    key: str


def buckets_of(
    rows: DataFrame, keys: Sequence[Column | str] | None = None
) -> BucketSpec | None:
    """Return the bucket spec of ``rows``, if any. If ``keys`` is given, the bucket key must be one of them."""
    names = (
        rows.columns if keys is None else [key for key in keys if isinstance(key, str)]
    )
    bucket_fields = (
        field
        for field in rows.schema
        if _BUCKET_METADATA_KEY in field.metadata and field.name in names
    )
    return next(
        (
            BucketSpec(field.metadata[_BUCKET_METADATA_KEY], field.name)
            for field in bucket_fields
        ),
        None,
    )


def repartition_by_buckets(rows: DataFrame, spec: BucketSpec) -> DataFrame:
    """Repartition ``rows`` by the bucket ``spec``. Spark skips the shuffle if the partitioning already matches."""
    # A union preserves bucketing only if each input ends in a projection of the key. Unique metadata forces one.
    return rows.repartition(*spec).withMetadata(
        spec.key, {_BUCKET_METADATA_KEY: spec.number, "id": uuid.uuid4().hex}
    )


def unbucketed(rows: DataFrame) -> DataFrame:
    """Remove bucketing from ``rows`` without a shuffle, so they can be combined with data that has skewed keys."""
    spec = buckets_of(rows)
    return rows.withMetadata(spec.key, {}).coalesce(spec.number) if spec else rows


def gathered(
    rows: DataFrame, keys: Sequence[str], tasks: int | None = None
) -> DataFrame:
    """Co-locate rows with equal ``keys``, reusing their buckets or else repartitioning into ``tasks`` partitions."""
    if spec := buckets_of(rows, keys):
        return repartition_by_buckets(rows, spec)
    return rows.repartition(tasks, *keys) if tasks else rows.repartition(*keys)


def bind_to_session(spark: SparkSession, rows: DataFrame) -> DataFrame:
    """Bind ``rows`` to ``spark``, so the DataFrame executes with that session's configuration."""
    if rows.sparkSession is spark:
        return rows
    # The plan must stay identical, or downstream consumers can no longer reuse shuffle exchanges.
    jvm_dataset = spark._jvm.org.apache.spark.sql.classic.Dataset
    return DataFrame(
        jvm_dataset.ofRows(spark._jsparkSession, rows._jdf.queryExecution().analyzed()),
        spark,
    )


@lru_cache(maxsize=4)
def _clone_session(
    spark: SparkSession, settings: frozenset[tuple[str, str]]
) -> SparkSession:
    session = spark.newSession()
    for name, value in settings:
        if session.conf.isModifiable(name) or not name.startswith("spark."):
            session.conf.set(name, value)
    return session


def with_settings(rows: DataFrame, settings: Mapping[str, str]) -> DataFrame:
    """Bind ``rows`` to a cloned session with ``settings`` overridden, leaving the original session unchanged."""
    spark = rows.sparkSession
    return bind_to_session(
        _clone_session(spark, frozenset({**spark.conf.getAll, **settings}.items())),
        rows,
    )


def with_bucketed_execution(rows: DataFrame) -> DataFrame:
    """Bind ``rows`` to a session configured to preserve bucketing during execution."""
    return with_settings(rows, _BUCKETING_SETTINGS)


def write_bucketed_table(rows: DataFrame, spec: BucketSpec, path: str) -> DataFrame:
    """Write one file per bucket to the empty folder ``path`` and return a bucketed scan of the result.

    Spark only recognizes bucketing on catalog tables. The table is external, so the scan and the files remain
    valid after it is dropped.
    """
    spark = rows.sparkSession
    table_name = f"ontoloom_{uuid.uuid4().hex}"
    writer = with_bucketed_execution(repartition_by_buckets(rows, spec)).write.bucketBy(
        *spec
    )
    writer.saveAsTable(table_name, "parquet", path=path, compression="zstd")
    try:
        return spark.table(table_name)
    finally:
        spark.sql(f"drop table {table_name}")
