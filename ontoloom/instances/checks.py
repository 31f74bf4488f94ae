"""Data quality checks that validate bound tables against the model's constraints.

Every check pre-aggregates row counts per value within each task, so a hot key reaches the shuffle as one row per task.
"""

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ontoloom.instances.bindings import Enumeration, Key, Relationship, TableProvider
from ontoloom.operators.tables import column, union_all


def _count_rows_per_value(
    tables: TableProvider, relationship: Relationship
) -> DataFrame:
    """Each ``value`` at either end of a relationship, with its number of ``sources`` and ``targets``."""
    sources = tables[relationship.source.table].select(
        column(relationship.from_column), F.lit(True)
    )
    targets = tables[relationship.target.table].select(
        column(relationship.target_column), F.lit(False)
    )
    join_keys = sources.union(targets).toDF("value", "is_source")
    return join_keys.groupBy("value").agg(
        F.expr("count_if(is_source) as sources"),
        F.expr("count_if(not is_source) as targets"),
    )


def count_orphans(
    tables: TableProvider, relationships: Sequence[Relationship]
) -> DataFrame:
    """Per relationship, how many source rows have no foreign key, a matching one, or one that leads nowhere."""
    is_orphan = "value is not null and targets = 0"
    aggregations = [
        F.expr(sql_expr)
        for sql_expr in (
            "zeroifnull(sum(sources)) as source_rows",
            "zeroifnull(sum(sources) filter (where value is null)) as null_rows",
            "zeroifnull(sum(sources) filter (where value is not null and targets > 0)) as matched_rows",
            f"zeroifnull(sum(sources) filter (where {is_orphan})) as orphan_rows",
            f"count_if({is_orphan}) as orphan_values",
            f"min(string(value)) filter (where {is_orphan}) as first_orphan",
        )
    ]
    return union_all(
        *(
            _count_rows_per_value(tables, rel).select(
                F.lit(rel.name).alias("relationship"), *aggregations
            )
            for rel in relationships
        )
    )


def check_cardinalities(
    tables: TableProvider, relationships: Sequence[Relationship]
) -> DataFrame:
    """Per relationship, the cardinality ``observed`` among the values that join, and whether it ``conforms``."""

    def get_max_counts(relationship: Relationship) -> DataFrame:
        matched = _count_rows_per_value(tables, relationship).filter(
            "value is not null and sources > 0 and targets > 0"
        )
        return matched.select(
            F.lit(relationship.name).alias("relationship"),
            F.lit(relationship.cardinality).alias("declared"),
            F.expr("zeroifnull(max(sources)) as max_sources"),
            F.expr("zeroifnull(max(targets)) as max_targets"),
        )

    observed = F.expr("""case when max_sources > 1 and max_targets > 1 then 'N:M'
                when max_sources > 1 then 'N:1'
                when max_targets > 1 then '1:N'
                else '1:1' end""")
    cardinalities = union_all(*map(get_max_counts, relationships)).withColumn(
        "observed", observed
    )
    return cardinalities.withColumn("conforms", F.expr("observed in (declared, '1:1')"))


def profile_keys(tables: TableProvider, keys: Sequence[Key]) -> DataFrame:
    """Count null and duplicate values for each declared key, and report whether the key ``is_valid``."""

    def profile_key(key: Key) -> DataFrame:
        key_parts = [f"part_{index}" for index in range(len(key.columns))]
        counts = (
            tables[key.table]
            .select(*map(column, key.columns))
            .toDF(*key_parts)
            .groupBy(key_parts)
            .count()
        )
        all_non_null = " and ".join(f"{part} is not null" for part in key_parts)
        return (
            counts.selectExpr("count", f"{all_non_null} as is_whole")
            .selectExpr(
                "zeroifnull(sum(count)) as row_count",
                "zeroifnull(sum(count) filter (where not is_whole)) as null_key_rows",
                "count_if(is_whole) as distinct_keys",
                "count_if(is_whole and count > 1) as duplicate_keys",
                "zeroifnull(sum(count - 1) filter (where is_whole)) as surplus_rows",
                "zeroifnull(max(count) filter (where is_whole)) as max_rows_per_key",
            )
            .select(F.lit(key.name).alias("key_name"), "*")
        )

    return union_all(*map(profile_key, keys)).withColumn(
        "is_valid", F.expr("null_key_rows = 0 and duplicate_keys = 0")
    )


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def find_enum_violations(
    tables: TableProvider, enumerations: Sequence[Enumeration]
) -> DataFrame:
    """Find non-null values outside each enumeration, with their ``row_count`` and a suggested ``near_value``.

    ``near_value`` is the first allowed value that matches the trimmed value, ignoring ASCII case.
    """

    def find_violations(enumeration: Enumeration) -> DataFrame:
        values = tables[enumeration.table].select(
            column(enumeration.column).cast("string").alias("value")
        )
        allowed_values = F.lit(list(enumeration.values)).cast("array<string>")
        near_matches = F.filter(
            allowed_values,
            lambda value: _ascii_lower(value) == _ascii_lower(F.trim("value")),
        )
        counts = (
            values.dropna()
            .filter(~F.col("value").isin(*enumeration.values))
            .groupBy("value")
            .count()
        )
        return counts.select(
            F.lit(enumeration.table).alias("table_name"),
            F.lit(enumeration.column).alias("column_name"),
            "value",
            F.col("count").alias("row_count"),
            F.get(near_matches, 0).alias("near_value"),
        )

    return union_all(*map(find_violations, enumerations))
