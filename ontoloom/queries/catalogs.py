"""Queries for harvesting, exporting and auditing physical catalog metadata."""

from pyspark.sql import DataFrame, SparkSession

from ontoloom.catalog import audits, changes, lookalikes
from ontoloom.plans import harvest, predict
from ontoloom.sources.delta_log import discover_tables
from ontoloom.sources.tables import Tables
from ontoloom.storage.scratch import new_scratch_path

# The schemas whose tables are ready to be bound.
EXPORTED_SCHEMAS = ("curated", "mart")


def table_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discover each lakehouse's tables from storage paths, and report the size of their Delta logs."""
    tables = Tables(spark, data_dir)
    return discover_tables(tables["lake_files"], tables["lakehouses"])


def catalog_harvest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each table's current columns from its Delta log, and save one snapshot per lakehouse."""
    tables = Tables(spark, data_dir)
    return harvest.harvest(
        tables["lakehouses"], tables["lake_files"], new_scratch_path(spark, "harvest")
    )


def catalog_snapshot_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the ``EXPORTED_SCHEMAS`` of each catalog as a JSON snapshot, and list the exported tables."""
    catalog = Tables(spark, data_dir)["catalog_columns"]
    return audits.list_snapshot_tables(
        harvest.export_snapshots(
            catalog, new_scratch_path(spark, "snapshots"), EXPORTED_SCHEMAS
        )
    )


def type_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each lakehouse's columns by data type, flagging the types that can't be bound."""
    return audits.summarise_type_usage(Tables(spark, data_dir)["catalog_columns"])


def column_name_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find columns in the same table whose names collide under loose name matching."""
    return audits.find_confusable_columns(Tables(spark, data_dir)["catalog_columns"])


def catalog_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect schema drift between each lakehouse's latest catalog snapshot and its Delta logs."""
    tables = Tables(spark, data_dir)
    return changes.detect_export_drift(
        tables["catalog_files"], tables["lakehouses"], tables["lake_files"]
    )


def schema_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each table's schema changes by commit, to help identify when a binding broke."""
    return changes.detect_schema_changes(Tables(spark, data_dir)["lake_files"])


def similar_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of tables with nearly identical column names across all lakehouses."""
    return lookalikes.find_similar_table_pairs(
        Tables(spark, data_dir)["catalog_columns"]
    )


def table_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group tables with identical column names across all lakehouses, returning one row per table."""
    return lookalikes.find_duplicate_tables(Tables(spark, data_dir)["catalog_columns"])


def column_type_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each column's logical type from its name."""
    return predict.predict_column_types(
        Tables(spark, data_dir)["catalog_columns"],
        new_scratch_path(spark, "column-types"),
    )
