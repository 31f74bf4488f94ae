"""Read folders of files into DataFrames that match the job input schemas.

Spark's file sources skip names that start with a dot or an underscore, such as ``.platform``. This module
therefore lists folders breadth-first, distributing each level's listing and the file reads across the cluster.
"""

from collections.abc import Callable, Iterable

from pyarrow import NativeFile
from pyarrow.fs import FileSelector, FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ontoloom.operators.joins import skew_join
from ontoloom.operators.tables import expand_rows, union_all
from ontoloom.sources import catalog_exports
from ontoloom.storage.filesystem import to_uri
from ontoloom.storage.scratch import materialize


def _list_files(spark: SparkSession, uri: str) -> DataFrame:
    def list_entries(folders):
        fs, root = FileSystem.from_uri(uri)
        for (folder,) in folders:
            for entry in fs.get_file_info(FileSelector(f"{root}/{folder}")):
                yield f"{folder}/{entry.base_name}".lstrip(
                    "/"
                ), entry.mtime, entry.is_file

    files_by_level, folders = [], spark.range(1).selectExpr("'' as path")
    while not folders.isEmpty():
        repartitioned = folders.repartition(spark.sparkContext.defaultParallelism)
        entries = materialize(
            expand_rows(
                repartitioned,
                list_entries,
                "path string, modified_at timestamp_ntz, is_file boolean",
            ),
            "listing",
        )
        files_by_level.append(entries.filter("is_file").drop("is_file"))
        folders = entries.filter("not is_file").select("path")
    return union_all(*files_by_level)


def _read_files(
    spark: SparkSession,
    folder: str,
    id_column: str,
    read_file: Callable[[str, NativeFile], Iterable[tuple]],
    columns: list[str],
) -> DataFrame:
    """Read each file into rows of ``columns`` with ``read_file``. On a read error, append a row with those null."""
    uri = to_uri(spark, folder)

    def read_partition(files):
        fs, root = FileSystem.from_uri(uri)
        for *metadata, path in files:
            try:
                with fs.open_input_file(f"{root}/{path}") as file:
                    yield from ((*metadata, *row) for row in read_file(path, file))
            except (OSError, UnicodeError):
                yield *metadata, *(None for _ in columns)

    files = _list_files(spark, uri).selectExpr(
        f"try_cast(substring_index(path, '/', 1) as long) as {id_column}",
        "substr(path, instr(path, '/') + 1) as file_path",
        "modified_at",
        "path",
    )
    files_with_id = files.filter(f"{id_column} is not null and path != file_path")
    repartitioned = files_with_id.repartition(spark.sparkContext.defaultParallelism)
    schema = ", ".join(
        [f"{id_column} long", "file_path string", "modified_at timestamp_ntz", *columns]
    )
    return expand_rows(repartitioned, read_partition, schema)


def read_folder(spark: SparkSession, folder: str, id_column: str) -> DataFrame:
    """Read ``FOLDER/ID/PATH`` files as ``id_column`` (the numeric ``ID``), ``file_path``, ``modified_at``, ``body``.

    The binary ``body`` is null for unreadable files.
    """
    return _read_files(
        spark, folder, id_column, lambda _, file: [(file.readall(),)], ["body binary"]
    )


def _read_text_files(spark: SparkSession, folder: str, id_column: str) -> DataFrame:
    """Read and materialize the files with ``body`` decoded as text, or null if it isn't valid UTF-8."""
    text = F.try_validate_utf8(F.col("body").cast("string"))
    return materialize(
        read_folder(spark, folder, id_column).withColumn("body", text), "files"
    )


def read_ontology_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``FOLDER/LAKEHOUSE_ID/`` into the ``ontology_files`` table. Each ``file_id`` is a hash of the path."""
    return _read_text_files(spark, folder, "lakehouse_id").withColumn(
        "file_id", F.xxhash64("lakehouse_id", "file_path")
    )


def read_catalog_files(
    spark: SparkSession, folder: str, block_chars: int = catalog_exports.BLOCK_CHARS
) -> DataFrame:
    """Read ``FOLDER/LAKEHOUSE_ID/`` into the ``catalog_files`` table, using modification time as ``exported_at``.

    CSV exports are streamed into one row per block of records, with the block's record offset in ``records_before``,
    so they can be of any size and are parsed in parallel. A file that can't be fully read as UTF-8 produces a
    single row with a null ``body``.
    """

    def read_blocks(path: str, file: NativeFile) -> Iterable[tuple[int, str]]:
        if path.lower().endswith(".csv"):
            return catalog_exports.record_blocks(file, block_chars)
        return [(0, file.readall().decode())]

    raw_blocks = _read_files(
        spark,
        folder,
        "lakehouse_id",
        read_blocks,
        ["records_before long", "body string"],
    )
    export_blocks = raw_blocks.withColumnRenamed("modified_at", "exported_at")
    blocks = materialize(
        export_blocks.withColumn("export_id", F.xxhash64("lakehouse_id", "file_path")),
        "files",
    )
    unreadable = blocks.filter("records_before is null")
    return union_all(
        skew_join(blocks, unreadable, "export_id", "left_anti"),
        unreadable.fillna({"records_before": 0}),
    )


def read_definition_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``FOLDER/DEFINITION_ID/`` into the ``definition_files`` table."""
    return _read_text_files(spark, folder, "definition_id").drop("modified_at")


def read_definition_folders(
    spark: SparkSession, root: str
) -> tuple[DataFrame, DataFrame]:
    """Return the ``ROOT/WORKSPACE_ID/NAME/`` folders and their files. ``definition_id`` hashes the folder's path."""
    folder_name = F.substring_index("file_path", "/", 1)
    files = _read_text_files(spark, root, "workspace_id").filter(
        F.col("file_path") != folder_name
    )
    files_with_id = files.withColumn(
        "definition_id", F.xxhash64("workspace_id", folder_name)
    )
    return (
        files_with_id.groupBy("definition_id", "workspace_id").agg(
            F.max("modified_at").alias("saved_at")
        ),
        files_with_id.selectExpr(
            "definition_id",
            "substr(file_path, instr(file_path, '/') + 1) as file_path",
            "body",
        ),
    )
