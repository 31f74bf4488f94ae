"""Detect schema drift since the last saved export, and schema changes between Delta commits."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ontoloom.binding.keys import TABLE_KEY
from ontoloom.functions.types import logical_type
from ontoloom.operators.joins import skew_join
from ontoloom.operators.tables import union_all
from ontoloom.session import run_concurrently
from ontoloom.sources import catalog_exports, delta_log
from ontoloom.sources.lakes import open_lake
from ontoloom.storage.scratch import materialize

VERSIONS_PER_BLOCK = 10_000

_COMMIT_PATH_PATTERN = r"(?s)\A(.+)/_delta_log/([0-9]{20})\.json\z"


def diff_catalogs(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the table and column differences between two catalogs, for lakehouses present in both.

    Columns are compared by logical type, and only in tables whose columns are known on both sides.
    """

    def select_column_types(
        catalog: DataFrame, other: DataFrame, type_alias: str
    ) -> DataFrame:
        data_type = F.coalesce(logical_type("data_type"), F.lit("unsupported"))
        shared = skew_join(
            catalog,
            other.select("lakehouse_id").distinct(),
            "lakehouse_id",
            "left_semi",
        )
        return shared.select(*TABLE_KEY, "column_name", data_type.alias(type_alias))

    columns = (
        union_all(
            select_column_types(old, new, "old_type"),
            select_column_types(new, old, "new_type"),
        )
        .repartition(*TABLE_KEY)
        .groupBy(*TABLE_KEY, "column_name")
        .agg(F.min("old_type").alias("old_type"), F.min("new_type").alias("new_type"))
    )
    # Null if the table is missing on that side, false if it exists but its columns are unknown.
    readable_flags = {
        f"{side}_readable": F.max(
            F.expr(f"if({side}_type is null, null, column_name is not null)")
        ).over(Window.partitionBy(TABLE_KEY))
        for side in ("old", "new")
    }
    changes = columns.withColumns(readable_flags).withColumn(
        "change",
        F.expr("""case when old_readable is null then 'table_added'
                    when new_readable is null then 'table_removed'
                    when not (old_readable and new_readable) then null
                    when column_name is null then null
                    when old_type is null then 'column_added'
                    when new_type is null then 'column_removed'
                    when old_type != new_type then 'type_changed' end"""),
    )
    column, old_type, new_type = (
        f"if(startswith(change, 'table'), null, {name}) as {name}"
        for name in ("column_name", "old_type", "new_type")
    )
    return (
        changes.filter("change is not null")
        .selectExpr(*TABLE_KEY, column, "change", old_type, new_type)
        .distinct()
    )


def detect_export_drift(
    exports: DataFrame, lakehouses: DataFrame, lake_files: DataFrame
) -> DataFrame:
    """Compare each lakehouse's latest valid export (old) with its Delta logs (new) using :func:`diff_catalogs`."""
    lake = open_lake(lake_files, lakehouses)
    valid_exports, harvested_columns = run_concurrently(
        exports.sparkSession,
        lambda: materialize(
            catalog_exports.parse_exports(exports).filter("error is null"), "exports"
        ),
        lambda: materialize(lake.columns_of(lake.tables), "catalog"),
    )
    return diff_catalogs(
        catalog_exports.as_catalog(catalog_exports.newest_only(valid_exports)),
        delta_log.as_catalog(harvested_columns),
    )


def _with_previous_commit(schemas: DataFrame) -> DataFrame:
    """Add a ``previous`` column holding the preceding ``commit`` of the same table.

    Logs are partitioned into blocks of versions to bound the window size for very long logs. The first commit in a
    block gets its predecessor from a second window over only the last commit of each block.
    """
    blocks = schemas.withColumn(
        "block", F.expr(f"commit.version div {VERSIONS_PER_BLOCK}")
    )
    boundaries = (
        blocks.groupBy("log", "block")
        .agg(F.max("commit").alias("last"))
        .select(
            "log",
            "block",
            F.lag("last")
            .over(Window.partitionBy("log").orderBy("block"))
            .alias("handover"),
        )
        .filter("handover is not null")
    )
    lagged = blocks.withColumn(
        "previous",
        F.lag("commit").over(
            Window.partitionBy("log", "block").orderBy("commit.version")
        ),
    )
    return lagged.join(boundaries, ["log", "block"], "left").withColumn(
        "previous", F.coalesce("previous", "handover")
    )


def detect_schema_changes(lake_files: DataFrame) -> DataFrame:
    """Return each commit that sets a table's schema, with counts of added, removed and retyped columns."""
    table_path, version = (
        F.regexp_extract("file_path", _COMMIT_PATH_PATTERN, group) for group in (1, 2)
    )
    fields = delta_log.schema_fields(delta_log.schema_in_actions(F.col("body")))
    commits = lake_files.filter(F.col("file_path").rlike(_COMMIT_PATH_PATTERN)).select(
        F.struct("lakehouse_id", table_path.alias("table_path")).alias("log"),
        version.try_cast("long").alias("version"),
        F.explode(F.array_compact(F.array(fields))).alias("fields"),
    )
    deduplicated_fields = (
        "filter(fields, (field, i) -> array_position(fields.name, field.name) = i + 1)"
    )
    schemas = commits.selectExpr(
        "log",
        "size(fields) as width",
        f"struct(version, {deduplicated_fields} as fields) as commit",
    )
    comparisons = _with_previous_commit(
        materialize(schemas.distinct(), "schemas")
    ).selectExpr(
        "*",
        "array_size(array_intersect(commit.fields.name, previous.fields.name)) as same_name",
        "array_size(array_intersect(commit.fields, previous.fields)) as same_type",
    )
    return comparisons.selectExpr(
        "log.*",
        "commit.version",
        "previous.version as previous_version",
        "bigint(width) as column_count",
        "bigint(array_size(commit.fields) - same_name) as added",
        "bigint(array_size(previous.fields) - same_name) as removed",
        "bigint(same_name - same_type) as retyped",
    )
