"""A Parquet table maintained by incrementally merging micro-batches."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ontoloom.operators.tables import union_all
from ontoloom.storage import filesystem
from ontoloom.storage.key_ranges import KeyRangeLayout
from ontoloom.storage.versions import VersionedFolder


def _get_segment_ids(num_batches: int) -> list[int]:
    """Return the segment IDs covering the first ``num_batches`` batches, one per set bit (13 gives 13, 12 and 8)."""
    return (
        [num_batches, *_get_segment_ids(num_batches & (num_batches - 1))]
        if num_batches
        else []
    )


class MergedTable:
    """A log-structured Parquet table whose rows are merged with ``combine``.

    ``combine`` must reduce its input to one row per key, and must be associative and commutative.

    To avoid a full table rewrite per batch, each batch writes a segment. Compaction follows the carries of a binary
    counter: every second batch compacts one earlier segment, every fourth batch two, and so on. After n batches,
    write amplification and read-time merges are both bounded by log2(n).

    Merges are idempotent because a segment depends only on its batch and on earlier segments. A batch replayed after
    a restart writes a new version of its segment, so no row is lost or double-counted.

    If ``ranges`` is set, each segment is sorted by key and split into files of bounded size. Key lookups then skip
    files whose key range cannot match, regardless of table size.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        combine: Callable[[DataFrame], DataFrame],
        template_df: DataFrame,
        ranges: KeyRangeLayout | None = None,
    ):
        self.spark = spark
        self.folder = folder
        self.combine = combine
        self.schema = template_df.schema
        self.ranges = ranges

    def _segment(self, segment_id: int) -> VersionedFolder:
        return VersionedFolder(self.spark, f"{self.folder}/{segment_id:012d}")

    def _paths(self, segments: list[int]) -> list[str]:
        return [self._segment(segment).current() for segment in segments]

    def _scan(self, segments: list[int]) -> DataFrame:
        data_paths = (f"{path}/rows" for path in self._paths(segments))
        return self.spark.read.schema(self.schema).parquet(
            *data_paths, recursiveFileLookup=True
        )

    def merge(self, rows: DataFrame, batch_id: int) -> None:
        """Merge a micro-batch into the table. Batches must arrive in order, and only the latest may be replayed."""
        to_compact = [
            segment
            for segment in _get_segment_ids(batch_id)
            if segment not in _get_segment_ids(batch_id + 1)
        ]
        merged_df = self.combine(
            union_all(rows, self._scan(to_compact)) if to_compact else rows
        )
        with self._segment(batch_id + 1).new_version() as path:
            if self.ranges:
                self.ranges.write(merged_df, path)
            else:
                merged_df.write.parquet(f"{path}/rows")

    def earlier_rows(self, lookup_df: DataFrame, batch_id: int) -> DataFrame:
        """Return rows from earlier batches for the keys in ``lookup_df``.

        A key can appear once per segment, and the result may also include rows with other keys.
        """
        return self.ranges.read_near(
            lookup_df, self._paths(_get_segment_ids(batch_id)), self.schema
        )

    def read(self) -> DataFrame:
        """Read the table as of the last completed batch."""
        segment_ids = map(
            int, reversed(filesystem.list_child_names(self.spark, self.folder))
        )
        segments = _get_segment_ids(
            next(
                (
                    segment
                    for segment in segment_ids
                    if self._segment(segment).current()
                ),
                0,
            )
        )
        return (
            self._scan(segments)
            if len(segments) == 1
            else self.combine(self._scan(segments))
        )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of the block. Lineage is preserved, so executor loss is recoverable."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def start_foreach_batch(
    stream_df: DataFrame,
    folder: str,
    process_batch: Callable[[DataFrame, int], None],
    interval: str | None,
) -> StreamingQuery:
    """Start a ``foreachBatch`` query on ``stream_df``, resuming from the checkpoint in ``folder``.

    If ``interval`` is set (e.g. ``1 minute``), use a processing-time trigger. Otherwise, process all available data
    and stop.
    """
    writer = stream_df.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", f"{folder}/checkpoint"
    )
    return (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    ).start()
