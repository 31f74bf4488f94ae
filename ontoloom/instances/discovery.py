"""Profiling metrics that suggest primary and foreign keys not declared in an ontology."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ontoloom.functions.types import KEY_TYPES, SPARK_TYPES, logical_type_of
from ontoloom.instances.bindings import Entity, TableProvider
from ontoloom.operators.tables import column, union_all

# 2^14 HyperLogLog registers give a standard error of 0.8%.
SKETCH_BITS = 14
MIN_CONTAINMENT = 0.8


def _get_key_typed_columns(df: DataFrame) -> dict[str, str]:
    types = {field.name: logical_type_of(field.dataType) for field in df.schema}
    return {
        name: logical_type
        for name, logical_type in types.items()
        if logical_type in KEY_TYPES
    }


def _hash_column(name: str, logical_type: str) -> Column:
    return F.when(
        column(name).isNotNull(),
        F.xxhash64(column(name).cast(SPARK_TYPES[logical_type])),
    )


def _compute_column_statistics(df: DataFrame) -> DataFrame:
    statistics = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.count("*").alias("row_count"),
            F.count_if(column(name).isNull()).alias("null_count"),
            F.hll_sketch_estimate(
                F.hll_sketch_agg(_hash_column(name, logical_type), SKETCH_BITS)
            ).alias("distinct_estimate"),
        )
        for name, logical_type in _get_key_typed_columns(df).items()
    ]
    return df.agg(F.array(*statistics).alias("columns")).select(F.inline("columns"))


def find_key_candidates(tables: TableProvider, table_names: Sequence[str]) -> DataFrame:
    """Compute the null count and ``uniqueness`` of each string or integer column, scanning each table once."""
    statistics = union_all(
        *(
            _compute_column_statistics(tables[name]).select(
                F.lit(name).alias("table_name"), "*"
            )
            for name in table_names
        )
    )
    return statistics.withColumn(
        "uniqueness",
        F.expr("try_divide(least(distinct_estimate, row_count), row_count)"),
    )


def _compute_containment(
    source_df: DataFrame,
    source_columns: list[str],
    keys: DataFrame,
    key_column: str,
    logical_type: str,
) -> DataFrame:
    """Compute, for each of ``source_columns``, the fraction of its distinct values that appear in ``keys``."""

    def unpivot(df: DataFrame, columns: dict[str, int]) -> DataFrame:
        pairs = (
            F.struct(column(name).cast(SPARK_TYPES[logical_type]), F.lit(index))
            for name, index in columns.items()
        )
        return df.select(F.inline(F.array(*pairs)).alias("value", "place")).filter(
            "value is not null"
        )

    column_indices = {name: index for index, name in enumerate(source_columns)}
    presence_flags = [
        F.bool_or(F.col("place") == index).alias(f"in_{index}")
        for index in range(len(source_columns) + 1)
    ]
    distinct_df = (
        unpivot(source_df, column_indices)
        .union(unpivot(keys, {key_column: len(source_columns)}))
        .groupBy("value")
        .agg(*presence_flags)
    )
    containment_exprs = (
        F.struct(
            F.lit(name),
            F.lit(key_column),
            F.expr(f"avg(int(in_{len(source_columns)})) filter (where in_{index})"),
        )
        for name, index in column_indices.items()
    )
    return distinct_df.agg(F.array(*containment_exprs).alias("shares")).select(
        F.inline("shares").alias("source_column", "target_column", "containment")
    )


def find_foreign_key_candidates(
    tables: TableProvider, source: Entity, targets: Sequence[Entity]
) -> DataFrame:
    """Compute the containment of each ``source`` column in each target key of the same type.

    Containment is the exact fraction of the column's distinct values found in the key. All columns of a type are
    measured in one shuffle, with values deduplicated map-side.
    """
    source_df = tables[source.table]
    types = {
        name: logical_type
        for name, logical_type in _get_key_typed_columns(source_df).items()
        if name != source.key
    }
    containment_dfs = [
        source_df.sparkSession.sql(
            "select '' as source_column, '' as target_column, 0d as containment limit 0"
        )
    ]
    for target in targets:
        logical_type = _get_key_typed_columns(tables[target.table])[target.key]
        if source_columns := [name for name in types if types[name] == logical_type]:
            containment_dfs.append(
                _compute_containment(
                    source_df,
                    source_columns,
                    tables[target.table],
                    target.key,
                    logical_type,
                )
            )
    is_proposed = F.coalesce(F.col("containment") >= MIN_CONTAINMENT, F.lit(False))
    return union_all(*containment_dfs).withColumn("proposed", is_proposed)
