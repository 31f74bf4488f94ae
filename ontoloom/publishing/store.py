"""Versioned storage for published items."""

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import partial
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ontoloom.operators.digests import compute_unordered_digest
from ontoloom.operators.joins import broadcast_if_small, skew_join
from ontoloom.operators.tables import union_all, with_defaults
from ontoloom.publishing.gate import (
    EMPTY_FINGERPRINT,
    filter_files_by_definition,
    compute_fingerprints,
)
from ontoloom.session import run_concurrently
from ontoloom.sinks.tables import cluster_by_key, write_table
from ontoloom.sources.definition_text import CHUNK_KEY_COLUMNS, ensure_chunk_column
from ontoloom.sources.tables import SCHEMAS, create_empty_table
from ontoloom.storage import filesystem
from ontoloom.storage.stages import stage
from ontoloom.storage.versions import VersionedFolder

ITEM_COLUMNS = [
    "definition_id",
    "workspace_id",
    "display_name",
    "lakehouse_id",
    "folder_id",
]

# Manifest columns describing an item's files: their location (version and Parquet part files) and fingerprint.
_CONTENT_COLUMN_TYPES = dict(
    version="string",
    parts="array<string>",
    sha256="string",
    file_count="long",
    byte_count="long",
)
_FILE_COLUMNS = [*CHUNK_KEY_COLUMNS, "body"]
_FILE_SCHEMA = f"{SCHEMAS['definition_files']}, piece string, version string"


@dataclass(frozen=True)
class WorkspaceSnapshot:
    """Live items with their files and folders. Items have an optional ``description`` column."""

    items: DataFrame
    files: DataFrame
    folders: DataFrame

    @classmethod
    def empty(cls, spark: SparkSession) -> Self:
        return cls(
            *(
                create_empty_table(spark, name)
                for name in ("definitions", "definition_files", "workspace_folders")
            )
        )


def _to_unstored_manifest_rows(items: DataFrame) -> DataFrame:
    """Convert ``items`` to manifest rows whose files are not stored yet."""
    return with_defaults(
        with_defaults(items, description="string").select(*ITEM_COLUMNS, "description"),
        **_CONTENT_COLUMN_TYPES,
    )


def compute_checksums(files: DataFrame, *keys: str) -> DataFrame:
    """Compute an order-independent ``sha256`` of the file chunks per key, used to verify backups."""
    return compute_unordered_digest(files, keys, F.to_json(F.struct(*_FILE_COLUMNS)))


def _with_checksum(items: DataFrame, files: DataFrame, name: str) -> DataFrame:
    return items.join(
        compute_checksums(files, "definition_id").withColumnRenamed("sha256", name),
        "definition_id",
        "left",
    )


@dataclass(frozen=True)
class StoreSnapshot:
    """A store's ``items`` manifest and ``folders``. Files of items with no ``version`` are read from ``outside``."""

    items: DataFrame
    folders: DataFrame
    # None if nothing is stored yet.
    root: str | None
    outside: DataFrame | None = None

    def files_of(self, items: DataFrame) -> DataFrame:
        """Return the file chunks of ``items``, reading only the part files that the manifest lists for them."""
        selected = self.items.join(items, "definition_id", "left_semi")
        item_id = F.col("definition_id")
        if self.root is None:
            return self._from_outside(selected)
        # Collects one row per Parquet file, no more than Spark itself lists for a scan. Null parts means all files.
        parts = (
            selected.selectExpr(
                "definition_id",
                "version",
                "explode(coalesce(parts, array(''))) as part",
            )
            .groupBy("version", "part")
            .agg(F.min(item_id).alias("low"), F.max(item_id).alias("high"))
            .collect()
        )
        stored_parts = [row for row in parts if row.version]
        paths = (f"{self.root}/{row.version}/files/{row.part}" for row in stored_parts)
        id_bounds = [
            bound for row in stored_parts for bound in (row.low, row.high)
        ] or [0]
        scan = (
            items.sparkSession.read.schema(_FILE_SCHEMA)
            .parquet(*paths)
            .filter(item_id.between(min(id_bounds), max(id_bounds)))
        )
        files = skew_join(
            scan, selected, ["definition_id", "version"], "left_semi"
        ).select(_FILE_COLUMNS)
        return (
            union_all(files, self._from_outside(selected))
            if len(stored_parts) < len(parts)
            else files
        )

    def _from_outside(self, items: DataFrame) -> DataFrame:
        unstored_ids = broadcast_if_small(
            items.filter("version is null").select("definition_id")
        )
        return ensure_chunk_column(
            filter_files_by_definition(self.outside, unstored_ids)
        ).select(_FILE_COLUMNS)

    @property
    def files(self) -> DataFrame:
        """The file chunks of all items."""
        return self.files_of(self.items)


class ItemStore:
    """Stores published items, their files and their folders in a versioned directory.

    Each deployment atomically adds a version containing only the files it changed and a backup of the items it
    replaced. The version's manifest lists all items with the fingerprint and location of their files, so jobs only
    need to read the files of the items they process.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.versions = VersionedFolder(spark, root)

    def deployments(self) -> list[str]:
        """Return the names of the committed versions, newest first."""
        return [path.rpartition("/")[2] for path in self.versions.history()]

    def read(self, version: str | None = None) -> StoreSnapshot | None:
        """Read the snapshot at ``version`` (the latest by default), or return None before the first deployment."""
        path = f"{self.versions.root}/{version}" if version else self.versions.current()
        if path is None:
            return None
        items = with_defaults(
            self.spark.read.parquet(f"{path}/items"), **_CONTENT_COLUMN_TYPES
        )
        return StoreSnapshot(
            items, self.spark.read.parquet(f"{path}/folders"), self.versions.root
        )

    def laid_over(self, live: WorkspaceSnapshot, versions: list[str]) -> StoreSnapshot:
        """Merge the snapshot at the first of ``versions``, if any, with ``live``. Stored rows take precedence."""
        if not versions:
            return StoreSnapshot(
                _to_unstored_manifest_rows(live.items), live.folders, None, live.files
            )
        stored = self.read(versions[0])
        untracked_items = _to_unstored_manifest_rows(live.items).join(
            stored.items, "definition_id", "left_anti"
        )
        folders = _merge_layers(
            [stored.folders, live.folders], "folder_id", ["workspace_id"]
        )
        return StoreSnapshot(
            union_all(stored.items, untracked_items), folders, stored.root, live.files
        )

    def backups(self) -> DataFrame:
        """Read the backed-up file chunks of all replaced items, with the ``version`` that replaced them."""
        return self.spark.read.schema(_FILE_SCHEMA).parquet(
            *(f"{path}/backups" for path in self.versions.history())
        )

    def replaced(self) -> DataFrame:
        """Read all superseded manifest rows, with the deployment that replaced each in ``replaced_by``."""
        rows = self.spark.read.parquet(
            *(f"{path}/replaced" for path in self.versions.history())
        )
        return rows.withColumn(
            "replaced_by", F.element_at(F.split("_metadata.file_path", "/"), -3)
        )

    def salvage(self, table: str, versions: Iterable[str]) -> DataFrame:
        """Read the ``files`` or ``backups`` table of the given versions, skipping missing or corrupt part files."""
        paths = (f"{self.versions.root}/{version}/{table}" for version in versions)
        reader = self.spark.read.schema(_FILE_SCHEMA).option("ignoreCorruptFiles", True)
        return reader.parquet(
            *(path for path in paths if filesystem.exists(self.spark, path))
        )

    def backup(self, version: str) -> tuple[DataFrame, DataFrame]:
        """Return the items that ``version`` replaced and their files. ``intact`` flags a matching backup checksum."""
        if version not in self.deployments():
            raise FileNotFoundError(
                f"{self.versions.root} has no complete deployment {version}"
            )
        files = self.salvage("backups", [version])
        items = _with_checksum(
            self.spark.read.parquet(f"{self.versions.root}/{version}/replaced"),
            files,
            "found",
        )
        return items.withColumn("intact", F.expr("found <=> checksum")), files


def _write_items(items: DataFrame, files: DataFrame, path: str) -> None:
    """Write ``files`` to the version at ``path``, then write a manifest linking them to the unstored ``items``."""
    version = path.rpartition("/")[2]
    written_files = write_table(
        cluster_by_key(files.withColumn("version", F.lit(version)), "definition_id"),
        f"{path}/files",
    )
    parts_by_item = written_files.select(
        "definition_id", "_metadata.file_name"
    ).groupBy("definition_id")
    file_metadata = compute_fingerprints(written_files).join(
        parts_by_item.agg(F.collect_set("file_name").alias("parts")), "definition_id"
    )
    new_entries = (
        items.filter("version is null")
        .drop(*_CONTENT_COLUMN_TYPES)
        .join(file_metadata, "definition_id", "left")
        .fillna(EMPTY_FINGERPRINT)
        .withColumns(
            {"version": F.lit(version), "parts": F.coalesce("parts", F.array())}
        )
    )
    write_table(
        union_all(items.filter("version is not null"), new_entries), f"{path}/items"
    )


class Deployment:
    """An idempotent store update, planned against the stored snapshot merged with any untracked ``live`` items.

    Each version records a digest of its ``requests`` and of the live items and folders, excluding their files. If the
    latest version has this deployment's digest, this is a rerun: it reads the same store snapshot as the original run,
    so it makes the same decisions, and it writes nothing.
    """

    def __init__(self, store: ItemStore, live: WorkspaceSnapshot, *requests: DataFrame):
        self.store = store
        self.live = live
        self.requests = requests
        self.earlier = store.deployments()

    @stage
    def marker(self) -> str:
        """The name of the empty marker file that identifies a version written by this deployment."""
        tables = (self.live.items, self.live.folders, *self.requests)
        rows = union_all(
            *(
                df.selectExpr(f"{index} || to_json(struct(*)) as row")
                for index, df in enumerate(tables)
            )
        )
        return f"_MADE_BY_{compute_unordered_digest(rows, [], F.col('row')).first().sha256}"

    @stage
    def is_rerun(self) -> bool:
        marker_paths = (
            f"{self.store.versions.root}/{name}/{self.marker}"
            for name in self.earlier[:1]
        )
        return any(filesystem.exists(self.store.spark, path) for path in marker_paths)

    @stage
    def before(self) -> StoreSnapshot:
        """The snapshot of all stored and live items and folders before this deployment."""
        return self.store.laid_over(self.live, self.earlier[self.is_rerun :])

    def commit(
        self, changes: WorkspaceSnapshot, *extra_writers: Callable[[str], None]
    ) -> None:
        """Upsert the changed items by ID, replacing all of their files, and add the new folders.

        Anything in ``live`` that is not yet stored is imported unchanged, so the first deployment seeds the store.
        ``extra_writers`` write additional output to the new version's directory. Deployments must not overlap: if
        another commits in the meantime, this one fails and its version never becomes visible.
        """
        if self.is_rerun:
            return
        spark = self.store.spark
        base_snapshot = self.before

        def write_backups(path: str) -> None:
            replaced = base_snapshot.items.join(
                changes.items, "definition_id", "left_semi"
            )
            files = base_snapshot.files_of(replaced).withColumn(
                "version", F.lit(path.rpartition("/")[2])
            )
            write_table(
                _with_checksum(
                    replaced, write_table(files, f"{path}/backups"), "checksum"
                ),
                f"{path}/replaced",
            )

        def write_items(path: str) -> None:
            imported_items = base_snapshot.items.filter("version is null").join(
                changes.items, "definition_id", "left_anti"
            )
            files = union_all(
                base_snapshot.files_of(imported_items),
                ensure_chunk_column(changes.files).select(_FILE_COLUMNS),
            )
            layers = [_to_unstored_manifest_rows(changes.items), base_snapshot.items]
            _write_items(
                _merge_layers(
                    layers, "definition_id", ["workspace_id", "display_name"]
                ),
                files,
                path,
            )

        def write_folders(path: str) -> None:
            write_table(
                _merge_layers(
                    [base_snapshot.folders, changes.folders],
                    "folder_id",
                    ["workspace_id"],
                ),
                f"{path}/folders",
            )

        def write_marker(path: str) -> None:
            filesystem.create_marker(spark, f"{path}/{self.marker}")

        with self.store.versions.new_version() as path:
            run_concurrently(
                spark,
                *(
                    partial(writer, path)
                    for writer in (
                        write_backups,
                        write_items,
                        write_folders,
                        write_marker,
                        *extra_writers,
                    )
                ),
            )
            if self.store.deployments() != self.earlier:
                raise RuntimeError(
                    f"another deployment changed {self.store.versions.root}; run this one again"
                )


def _merge_layers(
    layers: list[DataFrame], key: str, identity_columns: list[str]
) -> DataFrame:
    """Deduplicate by ``key``, preferring earlier layers. Fail if rows sharing a key differ in ``identity_columns``."""
    rows = union_all(
        *(layer.withColumn("layer", F.lit(index)) for index, layer in enumerate(layers))
    )
    first_row = F.min_by(F.struct(*layers[0].columns), "layer")
    same_identity = F.min(F.struct(*identity_columns)) == F.max(
        F.struct(*identity_columns)
    )
    collision_error = F.raise_error(
        F.concat(
            F.lit(f"two different rows have the {key} "), F.col(key).cast("string")
        )
    )
    return (
        rows.groupBy(key)
        .agg(F.when(same_identity, first_row).otherwise(collision_error).alias("row"))
        .select("row.*")
    )
