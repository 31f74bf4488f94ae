"""Versioned output folders whose contents are replaced atomically."""

import re
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from ontoloom.storage import filesystem

_VERSION_PATTERN = re.compile(r"v\d{6}")


class VersionedFolder:
    """A folder with one subfolder per run: ``v000001``, ``v000002`` and so on.

    A version is committed by writing a ``_COMPLETE`` marker, and readers use the latest committed version. A rerun
    therefore replaces all previous output atomically, incomplete runs are never visible, and no deletes are needed.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _names(self) -> list[str]:
        return [
            name
            for name in filesystem.list_child_names(self.spark, self.root)
            if _VERSION_PATTERN.fullmatch(name)
        ]

    def history(self) -> Iterator[str]:
        """Yield the paths of the committed versions, newest first."""
        for name in reversed(self._names()):
            if filesystem.exists(self.spark, f"{self.root}/{name}/_COMPLETE"):
                yield f"{self.root}/{name}"

    def current(self) -> str | None:
        """Return the path of the latest committed version, if any."""
        return next(self.history(), None)

    def current_with(self, name: str) -> str:
        """Return the latest committed version's path. It must contain ``name``, since older versions are stale."""
        path = self.current()
        if path is None or not filesystem.exists(self.spark, f"{path}/{name}"):
            raise FileNotFoundError(
                f"the last complete run in {self.root} wrote no {name}"
            )
        return path

    @contextmanager
    def new_version(self) -> Iterator[str]:
        """Yield a new version folder to write to, and commit it if the context exits without an error."""
        next_version = max((int(name[1:]) for name in self._names()), default=0) + 1
        path = f"{self.root}/v{next_version:06d}"
        filesystem.create_marker(self.spark, f"{path}/_STARTED")
        yield path
        filesystem.create_marker(self.spark, f"{path}/_COMPLETE")
