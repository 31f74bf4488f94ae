"""Store intermediate tables in the cluster's shared checkpoint folder, so they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from ontoloom.storage import filesystem
from ontoloom.storage.buckets import (
    buckets_of,
    bind_to_session,
    with_settings,
    write_bucketed_table,
)

# Spark local property of the submitting thread, inherited by the threads that ``run_concurrently`` starts.
_SCRATCH_FOLDER_KEY = "ontoloom.scratchFolder"


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder
    if not sc.master.startswith("local"):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="ontoloom-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Generate a unique path in the shared folder."""
    return f"{get_shared_folder(spark).rstrip('/')}/ontoloom/{label}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Store tables materialized within this context in a new folder that is deleted on exit."""
    sc = spark.sparkContext
    folder = new_scratch_path(spark, "scratch")
    previous_folder = sc.getLocalProperty(_SCRATCH_FOLDER_KEY)
    with filesystem.temporary_folder(spark, folder):
        sc.setLocalProperty(_SCRATCH_FOLDER_KEY, folder)
        try:
            yield
        finally:
            sc.setLocalProperty(_SCRATCH_FOLDER_KEY, previous_folder)


def materialize(rows: DataFrame, label: str, *partitioned_by: str) -> DataFrame:
    """Compute ``rows`` once and return a scan of the result, valid until its scratch scope or the application ends.

    Like ``checkpoint()``, this truncates the lineage. Parquet is used instead so that downstream steps can prune
    columns and Spark can choose join strategies from the table's actual size. Bucketed input is written as a
    bucketed table, and ``partitioned_by`` is then ignored.
    """
    spark = rows.sparkSession
    scope_folder = spark.sparkContext.getLocalProperty(_SCRATCH_FOLDER_KEY)
    path = (
        f"{scope_folder}/{label}-{uuid.uuid4().hex}"
        if scope_folder
        else new_scratch_path(spark, label)
    )
    filesystem.create_temporary_folder(spark, path)
    if bucket_spec := buckets_of(rows):
        return write_bucketed_table(
            rows, bucket_spec, filesystem.qualify_path(spark, path)
        )
    rows.write.mode("append").partitionBy(*partitioned_by).parquet(
        path, compression="zstd"
    )
    return spark.read.schema(rows.schema).parquet(path)


def materialize_in_slices(rows: DataFrame, label: str, rows_per_file: int) -> DataFrame:
    """Materialize ``rows`` as files of at most ``rows_per_file``, read one per task regardless of compression."""
    settings = {
        "maxRecordsPerFile": str(rows_per_file),
        "maxPartitionBytes": "1g",
        "openCostInBytes": "1g",
    }
    configured_df = with_settings(
        rows, {f"spark.sql.files.{name}": value for name, value in settings.items()}
    )
    return bind_to_session(rows.sparkSession, materialize(configured_df, label))
