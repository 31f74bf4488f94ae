"""Helpers for building small test tables and comparing results."""

from collections import Counter, defaultdict
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ontoloom.queries.demo_model import SUBSCRIBER_FEED_SCHEMA
from ontoloom.sources.tables import SCHEMAS

_SCHEMAS = {
    **SCHEMAS,
    "subscribers": SUBSCRIBER_FEED_SCHEMA,
    "premises": "record_id long, premise_key string, district_code string, plot_no int, premise_kind string",
}


def build_arrow_table(name: str, rows: Iterable[dict]) -> pa.Table:
    """Build an Arrow table with the schema registered for ``name``, filling omitted columns with null."""
    return pa.Table.from_pylist(
        list(rows), to_arrow_schema(StructType.fromDDL(_SCHEMAS[name]))
    )


def table(spark: SparkSession, name: str, rows: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(build_arrow_table(name, rows), _SCHEMAS[name])


def write_tables(folder: Path, **tables: Iterable[dict]) -> str:
    for name, rows in tables.items():
        pq.write_table(build_arrow_table(name, rows), folder / f"{name}.parquet")
    return str(folder)


def read_rows(folder: Path | str, name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def collect_dicts(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    return [
        tuple(row.values())
        for row in collect_dicts(df.select(*columns) if columns else df)
    ]


def group_rows(rows: Iterable[dict], *keys: str) -> dict:
    """Group rows by ``keys``. The group key is a scalar for one column and a tuple for several."""
    groups = defaultdict(list)
    for row in rows:
        groups[
            row[keys[0]] if len(keys) == 1 else tuple(row[key] for key in keys)
        ].append(row)
    return groups


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: Iterable[tuple]
) -> None:
    """Assert that the rows are equal as multisets, showing a sample of the differences on failure."""
    actual_counts = Counter(
        collect_tuples(actual) if isinstance(actual, DataFrame) else actual
    )
    expected_counts = Counter(expected)
    missing, unexpected = (
        sorted(diff.elements(), key=repr)
        for diff in (expected_counts - actual_counts, actual_counts - expected_counts)
    )
    if missing or unexpected:
        raise AssertionError(
            f"{len(missing)} missing: {missing[:3]}\n{len(unexpected)} unexpected: {unexpected[:3]}"
        )
