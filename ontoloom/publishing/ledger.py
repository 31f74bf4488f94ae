"""Read-only item store reports: revision history, file integrity and storage usage.

Every item state is either in the latest manifest or among the rows that a later deployment replaced. These reports
therefore scale with the number of items and changes, and never read intermediate manifests.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ontoloom.operators.joins import skew_join
from ontoloom.operators.tables import union_all
from ontoloom.publishing.gate import EMPTY_FINGERPRINT, compute_fingerprints
from ontoloom.publishing.store import ItemStore, compute_checksums

_ITEM_IDENTITY_COLUMNS = ["definition_id", "workspace_id", "display_name"]
_ITEM_VERSION_KEY = ["definition_id", "version"]

_EVENT_TYPE_SQL = """case when version is null then 'found'
                 when revision = 1 then 'added'
                 when sha256 != previous.sha256 then if(files_as_in < revision, 'restored', 'replaced')
                 when folder_id is distinct from previous.folder_id then 'moved'
                 when description is distinct from previous.description then 'described'
                 else 'unchanged' end"""


def _read_item_states(store: ItemStore) -> tuple[DataFrame, DataFrame]:
    """Return the current and historical manifest rows."""
    snapshot = store.read()
    if snapshot is None:
        raise FileNotFoundError(f"{store.versions.root} has no complete deployment")
    return snapshot.items, store.replaced()


def _fingerprint_stored_copies(
    item_versions: DataFrame, store: ItemStore, table: str
) -> DataFrame:
    """Fingerprint the readable files in ``table`` for each item at its given ``version``."""
    # Collects at most one row per deployment.
    versions = [
        row.version for row in item_versions.select("version").distinct().collect()
    ]
    return compute_fingerprints(
        skew_join(
            store.salvage(table, versions),
            item_versions,
            _ITEM_VERSION_KEY,
            "left_semi",
        )
    )


def get_item_history(store: ItemStore) -> DataFrame:
    """Return one row per item ``revision``, with the ``deployment`` that created it and the type of change.

    ``event`` is the first of the following that applies:

    - ``found``: the backed-up state of a live item that was replaced before it was imported into the store. It has no
      deployment.
    - ``added``: the item was created, or imported from the live workspace.
    - ``restored``: its files reverted to those of the earlier revision ``files_as_in``.
    - ``replaced``: its files were replaced with new content.
    - ``moved`` or ``described``: its folder or its description changed.
    - ``unchanged``: it was republished without changes.

    An item has at most one state per deployment, which bounds the size of the window partitions.
    """
    current, historical = _read_item_states(store)
    unversioned = historical.filter("version is null").drop(*EMPTY_FINGERPRINT)
    backup_fingerprints = _fingerprint_stored_copies(
        unversioned.selectExpr("definition_id", "replaced_by as version"),
        store,
        "backups",
    )
    unversioned = unversioned.join(backup_fingerprints, "definition_id", "left").fillna(
        EMPTY_FINGERPRINT
    )
    revision_window = Window.partitionBy("definition_id").orderBy(
        F.asc_nulls_first("version")
    )
    return (
        union_all(current, historical.filter("version is not null"), unversioned)
        .withColumn("revision", F.row_number().over(revision_window))
        .withColumn(
            "previous",
            F.lag(F.struct("sha256", "folder_id", "description")).over(revision_window),
        )
        .withColumn(
            "files_as_in",
            F.min("revision").over(Window.partitionBy("definition_id", "sha256")),
        )
        .withColumns({"deployment": F.col("version"), "event": F.expr(_EVENT_TYPE_SQL)})
        .select(
            *_ITEM_IDENTITY_COLUMNS,
            "revision",
            "deployment",
            "event",
            "files_as_in",
            "folder_id",
            *EMPTY_FINGERPRINT,
        )
    )


def audit_store(store: ItemStore) -> DataFrame:
    """Verify every stored copy of every item against the checksum recorded at write time.

    ``copy`` is ``current``, or ``backup`` for the copy that rolling back its ``deployment`` would restore. ``status``
    is ``intact``, ``missing`` if none of its files are readable, or otherwise ``damaged``. A missing or corrupt Parquet
    file affects only the items it contains. Deployments trust the manifest, so only an audit detects such data loss.
    """
    current, historical = _read_item_states(store)
    current_hashes = _fingerprint_stored_copies(current, store, "files").selectExpr(
        "definition_id", "sha256 as seen"
    )
    current = current.join(current_hashes, "definition_id", "left").selectExpr(
        *_ITEM_IDENTITY_COLUMNS,
        "'current' as copy",
        "version as deployment",
        "if(file_count = 0, null, sha256) as noted",
        "seen",
    )
    backup_checksums = compute_checksums(
        store.salvage("backups", store.deployments()), *_ITEM_VERSION_KEY
    )
    backups = historical.selectExpr(
        *_ITEM_IDENTITY_COLUMNS,
        "'backup' as copy",
        "replaced_by as deployment",
        "checksum as noted",
    ).join(
        backup_checksums.toDF("definition_id", "deployment", "seen"),
        ["definition_id", "deployment"],
        "left",
    )
    status_sql = "case when seen <=> noted then 'intact' when seen is null then 'missing' else 'damaged' end"
    return union_all(current, backups).selectExpr(
        *_ITEM_IDENTITY_COLUMNS, "copy", "deployment", f"{status_sql} as status"
    )


def compute_store_usage(store: ItemStore) -> DataFrame:
    """Count the items and text bytes written and still current, for each ``deployment`` that wrote items.

    ``files_needed`` is true if its ``files`` directory must be retained: it contains a current item, or one that the
    latest deployment replaced and would read again on a rerun. Rollbacks need only backups and manifests.
    """
    current, historical = _read_item_states(store)
    is_current = F.col("replaced_by").isNull()
    return (
        union_all(current, historical.filter("version is not null"))
        .groupBy(F.col("version").alias("deployment"))
        .agg(
            F.count("*").alias("items_written"),
            F.count_if(is_current).alias("items_current"),
            F.sum("byte_count").alias("bytes_written"),
            F.sum(F.when(is_current, F.col("byte_count")).otherwise(0)).alias(
                "bytes_current"
            ),
            F.bool_or(
                is_current | (F.col("replaced_by") == store.deployments()[0])
            ).alias("files_needed"),
        )
    )
