"""JSON catalog snapshots, one per lakehouse, for validation without access to the lakehouse's storage."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ontoloom.functions.text import folded
from ontoloom.operators.joins import skew_join
from ontoloom.sinks.json_documents import read_documents, write_documents
from ontoloom.sources.catalog_exports import parse_snapshots, stated_identities

# The JSON fields of a snapshot. Null fields, such as the columns of an unreadable table, are omitted.
_COLUMNS_EXPR = """transform(
    sort_array(collect_set(struct(ordinal, column_name, data_type)) filter (where column_name is not null)),
    c -> struct(c.column_name as name, coalesce(c.data_type, 'string') as type))"""
_TABLE_EXPR = "struct(table_schema as schema, table_name as name, if(size(columns) > 0, columns, null) as columns)"
_LAKEHOUSE_FIELD_EXPRS = {
    "lakehouse_id": "string(lakehouse_id) as lakehouseId",
    "lakehouse_name": "lakehouse_name as lakehouseName",
    "workspace_id": "string(workspace_id) as workspaceId",
    "workspace_name": "workspace_name as workspaceName",
    "sql_endpoint": "sql_endpoint as sqlEndpoint",
    "schema_enabled": "schema_enabled as schemaEnabled",
}


def filter_catalog(
    catalog: DataFrame, schemas: Sequence[str] = (), tables: Sequence[str] = ()
) -> DataFrame:
    """Filter to ``schemas`` and keep columns only for ``tables``, ignoring case. An empty list disables that filter."""
    if schemas:
        catalog = catalog.filter(
            F.isnull("table_schema")
            | F.lower("table_schema").isin([name.lower() for name in schemas])
        )
    if tables:
        is_selected = folded("table_name").isin([name.casefold() for name in tables])
        unselected_tables = (
            catalog.filter(~is_selected)
            .selectExpr("lakehouse_id", "table_schema", "table_name", "0 as ordinal")
            .distinct()
        )
        catalog = catalog.filter(is_selected).unionByName(
            unselected_tables, allowMissingColumns=True
        )
    return catalog


def write_snapshots(
    catalog: DataFrame,
    path: str,
    lakehouses: DataFrame | None = None,
    partition_col: str = "lakehouse_id",
) -> None:
    """Write one snapshot per ``partition_col`` value to ``PARTITION_COL=ID``, with tables sorted by schema and name.

    A snapshot is a single JSON document of any size, and its tables must all belong to one lakehouse. It also includes
    any metadata for that lakehouse in ``lakehouses``.
    """
    key_cols = list(dict.fromkeys([partition_col, "lakehouse_id"]))
    tables = (
        catalog.groupBy(partition_col, "table_schema", "table_name")
        .agg(F.expr(_COLUMNS_EXPR).alias("columns"))
        .selectExpr(
            partition_col,
            "struct(table_schema, table_name) as place",
            f"to_json({_TABLE_EXPR}) as json",
        )
    )
    metadata = catalog.select(key_cols).distinct()
    if lakehouses is not None:
        metadata = skew_join(metadata, lakehouses, "lakehouse_id", "left")
    fields_sql = ", ".join(
        expr
        for name, expr in _LAKEHOUSE_FIELD_EXPRS.items()
        if name in metadata.columns
    )
    headers = metadata.selectExpr(
        partition_col, f"to_json(struct(struct({fields_sql}) as lakehouse)) as json"
    )
    write_documents(headers, tables, partition_col, ["tables"], path)


def read_snapshots(spark: SparkSession, path: str) -> DataFrame:
    """Read a catalog written by :func:`write_snapshots`, parsing one table per line. A corrupt line fails the job."""
    _, tables = read_documents(spark, "lakehouse_id", path)
    single_table_snapshots = tables.select(
        "lakehouse_id", F.format_string('{"tables":[%s]}', "json").alias("body")
    )
    name_expr = "if(error is null, table_name, raise_error('the snapshot of lakehouse ' || lakehouse_id || ' is damaged'))"
    return parse_snapshots(single_table_snapshots, "lakehouse_id").selectExpr(
        "lakehouse_id",
        "table_schema",
        f"{name_expr} as table_name",
        "ordinal",
        "column_name",
        "data_type",
    )


def read_snapshot_metadata(spark: SparkSession, path: str) -> DataFrame:
    """Read the lakehouse metadata from the snapshots at ``path``."""
    headers, _ = read_documents(spark, "lakehouse_id", path)
    return stated_identities(headers.withColumnRenamed("json", "body"))
