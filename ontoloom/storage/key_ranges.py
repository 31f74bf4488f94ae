"""Tables sorted by key, with a per-file min/max index for file skipping on lookups."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ontoloom.operators.tables import flat_map_batches, union_all

_INDEX_SCHEMA = "file_name string, low long, high long"


@dataclass(frozen=True)
class KeyRangeLayout:
    """Range-partitions rows by an integer ``key`` into files of at most ``rows_per_file``. Null keys map to 0."""

    key: Column
    rows_per_file: int

    def _key(self) -> Column:
        return F.zeroifnull(self.key.cast("long"))

    def write(self, df: DataFrame, folder: str) -> None:
        """Write the data to ``FOLDER/rows`` and each file's min and max key to ``FOLDER/index``."""
        key = self._key()
        sorted_df = df.repartitionByRange(key).sortWithinPartitions(key)
        sorted_df.write.option("maxRecordsPerFile", self.rows_per_file).parquet(
            f"{folder}/rows"
        )
        written_df = df.sparkSession.read.schema(df.schema).parquet(f"{folder}/rows")
        keys_by_file = written_df.select(
            "_metadata.file_name", key.alias("key")
        ).groupBy("file_name")
        keys_by_file.agg(
            F.min("key").alias("low"), F.max("key").alias("high")
        ).write.parquet(f"{folder}/index")

    def read_near(
        self, lookup_df: DataFrame, folders: Sequence[str], schema: StructType
    ) -> DataFrame:
        """Read all rows from the files in ``folders`` whose key range contains a key from ``lookup_df``."""
        return lookup_df.sparkSession.read.schema(schema).parquet(
            *(self._files_near(lookup_df, folders) if folders else [])
        )

    def _files_near(self, lookup_df: DataFrame, folders: Sequence[str]) -> list[str]:
        """Return the paths of the files whose key range contains a key from ``lookup_df``.

        Each task checks its own keys against the index, which is no longer than Spark's own file listing for a scan.
        """
        indexes = (
            lookup_df.sparkSession.read.schema(_INDEX_SCHEMA)
            .parquet(f"{folder}/index")
            .withColumn("folder", F.lit(folder))
            for folder in folders
        )
        index = (
            union_all(*indexes)
            .selectExpr("folder || '/rows/' || file_name as path", "low", "high")
            .toArrow()
        )
        min_keys = index["low"].to_numpy()
        max_keys = index["high"].to_numpy()

        def match_files(batches):
            match_mask = np.zeros(len(min_keys), bool)
            for batch in batches:
                keys = np.sort(batch["key"].to_numpy())
                match_mask |= keys.searchsorted(min_keys) < keys.searchsorted(
                    max_keys, "right"
                )
            return zip(np.flatnonzero(match_mask).tolist())

        positions = (
            flat_map_batches(
                lookup_df.select(self._key().alias("key")), match_files, "place long"
            )
            .distinct()
            .collect()
        )
        return [index["path"][position].as_py() for (position,) in positions]
