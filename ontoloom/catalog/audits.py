"""Catalog audits: summarise catalog contents and find problems that would interfere with binding."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ontoloom.binding.keys import TABLE_KEY
from ontoloom.functions.names import normal_form, safe_identifier
from ontoloom.functions.types import base_type, logical_type
from ontoloom.operators.ranking import with_row_number


def get_distinct_columns(catalog: DataFrame) -> DataFrame:
    """Return the deduplicated catalog columns, excluding placeholder rows for unreadable tables."""
    return (
        catalog.filter("column_name is not null")
        .select(*TABLE_KEY, "column_name", "data_type")
        .distinct()
    )


def summarise_type_usage(catalog: DataFrame) -> DataFrame:
    """Count columns and tables per lakehouse and physical type, and include the logical type if there is one."""
    column_types = get_distinct_columns(catalog).select(
        *TABLE_KEY,
        base_type("data_type").alias("base_type"),
        logical_type("data_type").alias("logical_type"),
    )
    return (
        column_types.groupBy(column_types.columns)
        .count()
        .groupBy("lakehouse_id", "base_type", "logical_type")
        .agg(F.sum("count").alias("column_count"), F.count("*").alias("table_count"))
    )


def find_confusable_columns(catalog: DataFrame) -> DataFrame:
    """Find groups of columns within a table whose names differ only in case and punctuation."""
    return (
        get_distinct_columns(catalog)
        .groupBy(*TABLE_KEY, normal_form("column_name").alias("normal_name"))
        .agg(F.sort_array(F.collect_list("column_name")).alias("spellings"))
        .filter("size(spellings) > 1 and normal_name != ''")
        .select(
            *TABLE_KEY,
            "normal_name",
            F.size("spellings").cast("long").alias("name_count"),
            F.array_join("spellings", "|").alias("names"),
            F.size(
                F.array_distinct(
                    F.transform("spellings", lambda name: safe_identifier(name, "X"))
                )
            )
            .cast("long")
            .alias("identifier_count"),
        )
    )


def list_snapshot_tables(snapshot: DataFrame) -> DataFrame:
    """List each snapshot table with its position in its schema (``table_pos``) and a pipe-delimited column list."""
    column_entry = F.expr("struct(ordinal, column_name || ':' || data_type as text)")
    tables = snapshot.groupBy(TABLE_KEY).agg(
        F.count("column_name").alias("column_count"),
        F.nullif(
            F.array_join(F.sort_array(F.collect_list(column_entry))["text"], "|"),
            F.lit(""),
        ).alias("column_list"),
    )
    ranked_tables = with_row_number(
        tables, ["lakehouse_id", "table_schema"], ["table_name"], "table_pos"
    )
    return ranked_tables.selectExpr(
        *TABLE_KEY, "int(table_pos) as table_pos", "column_count", "column_list"
    )
