"""Job input schemas and a reader for a folder of Parquet tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ontoloom.storage import filesystem

SCHEMAS = {
    "ontologies": """
        ontology_id long, display_name string, lakehouse_id long, replaces_id long, vocab_ns string,
        search_schemas array<string>, include_entities array<string>, exclude_entities array<string>,
        subject_areas array<string>, annotation_exclude array<string>,
        skip_missing_tables boolean, skip_missing_columns boolean, case_sensitive boolean, fuzzy_columns boolean,
        fk_properties boolean, include_unmapped_columns boolean, allow_self_relationships boolean,
        one_relationship_per_pair boolean, allow_any_key_type boolean, property_descriptions boolean,
        property_annotations boolean, entity_naming string, column_naming string""",
    "triples": """
        ontology_id long, s string, s_kind string, p string, o string, o_kind string, datatype string, lang string,
        stated_at timestamp_ntz""",
    "ontology_files": "file_id long, lakehouse_id long, file_path string, body string",
    "lakehouses": """
        lakehouse_id long, workspace_id long, lakehouse_name string, sql_endpoint string, schema_enabled boolean""",
    "catalog_columns": """
        lakehouse_id long, table_schema string, table_name string, ordinal int, column_name string,
        data_type string""",
    "catalog_files": "export_id long, lakehouse_id long, file_path string, body string, exported_at timestamp_ntz",
    "lake_files": "lakehouse_id long, file_path string, body binary, modified_at timestamp_ntz",
    "definitions": """
        definition_id long, stage string, workspace_id long, display_name string, lakehouse_id long, folder_id long,
        folder_spec string, create_folder boolean, update_existing boolean, forced boolean, report_unresolved int,
        report_sha256 string, saved_at timestamp_ntz""",
    "definition_files": "definition_id long, file_path string, body string",
    "workspace_folders": "folder_id long, workspace_id long, parent_id long, folder_name string",
    "workspaces": "workspace_id long, workspace_name string, storage_url string",
}

# Each row of these tables holds a whole file, so even a few megabytes are expensive to process.
_FILE_TABLES = ("ontology_files", "catalog_files", "lake_files", "definition_files")


class Tables:
    """Reads ``FOLDER/NAME.parquet`` tables by name. The schema is inferred for tables not in ``SCHEMAS``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self._opened: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            reader = (
                self.spark.read.schema(SCHEMAS[name])
                if name in SCHEMAS
                else self.spark.read
            )
            table = reader.parquet(f"{self.folder}/{name}.parquet")
            self._opened[name] = (
                _ensure_min_partitions(table) if name in _FILE_TABLES else table
            )
        return self._opened[name]

    def stream(self, name: str, schema: str | None = None, **options: str) -> DataFrame:
        """Read the table as a file stream with a fixed schema."""
        reader = self.spark.readStream.schema(schema or SCHEMAS[name]).options(
            **options
        )
        if filesystem.is_folder(self.spark, f"{self.folder}/{name}.parquet"):
            return reader.parquet(f"{self.folder}/{name}.parquet")
        # The file stream source accepts a folder or a glob pattern, but not a single file path.
        return reader.parquet(f"{self.folder}/{name}[.]parquet")


def create_empty_table(spark: SparkSession, name: str) -> DataFrame:
    """Create an empty DataFrame with the schema ``SCHEMAS[name]``."""
    return spark.createDataFrame([], SCHEMAS[name]).limit(0)


def read_lines(
    spark: SparkSession, path: str, partition_column: str | None = None
) -> DataFrame:
    """Read the text files at ``path`` as one row per ``line``, with the ID in ``partition_column`` if given."""
    lines = spark.read.text(path).withColumnRenamed("value", "line")
    if partition_column is None:
        return lines
    # Empty input has no partition folders, so Spark can't discover the partition column.
    return lines.withColumn(
        partition_column,
        (
            F.col(partition_column)
            if partition_column in lines.columns
            else F.lit(None)
        ).cast("long"),
    )


def _ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Ensure ``df`` has at least one partition per core. Large tables already do and aren't shuffled."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(num_cores) if df.rdd.getNumPartitions() < num_cores else df
