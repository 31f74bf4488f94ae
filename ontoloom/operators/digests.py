"""SHA-256 digests of groups of rows."""

import hashlib
from collections.abc import Iterator, Mapping, Sequence
from functools import reduce
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ontoloom.operators.tables import flat_map_batches, repartition_and_sort

EMPTY_SHA256 = hashlib.sha256().hexdigest()

_MAX_ROWS_PER_BUFFER = 10_000


def _split_batch_by_key(
    batch: pa.RecordBatch, keys: Sequence[str]
) -> Iterator[tuple[tuple, pa.RecordBatch]]:
    """Yield a ``(key, rows)`` pair for each key in a sorted batch."""
    key_changed = reduce(
        pc.or_, (pc.not_equal(batch[key][1:], batch[key][:-1]) for key in keys)
    )
    for start, end in pairwise([0, *(np.flatnonzero(key_changed) + 1), len(batch)]):
        yield tuple(batch[key][start].as_py() for key in keys), batch[start:end]


def _iter_content_buffers(
    contents: pa.Array, copies: np.ndarray
) -> Iterator[pa.Buffer]:
    """Yield the concatenated ``contents``, each repeated ``copies`` times, in buffers with a bounded row count."""
    ends = np.cumsum(copies)
    for start in range(0, ends[-1], _MAX_ROWS_PER_BUFFER):
        chunk = contents.take(
            np.searchsorted(
                ends,
                np.arange(start, min(start + _MAX_ROWS_PER_BUFFER, ends[-1])),
                "right",
            )
        )
        yield chunk.buffers()[2][: chunk.total_values_length]


def compute_ordered_digest(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    content: Column,
    totals: Mapping[str, Column],
    copies: Column | int = 1,
) -> DataFrame:
    """Compute the ``sha256`` of ``content`` sorted by ``order``, and sum ``totals``, for each non-null key.

    Each row's content is repeated ``copies`` times. SHA-256 can't be parallelized, but it can be streamed: Spark sorts
    each group, spilling if needed, and the digest is updated one Arrow buffer at a time.
    """
    total_cols = list(totals)

    def digest_groups(batches):
        for key, chunks in groupby(
            (chunk for batch in batches for chunk in _split_batch_by_key(batch, keys)),
            itemgetter(0),
        ):
            digest = hashlib.sha256()
            sums = np.zeros(len(total_cols), np.int64)
            for _, chunk in chunks:
                sums += np.array(
                    [chunk[name].to_numpy().sum() for name in total_cols], np.int64
                )
                for buffer in _iter_content_buffers(
                    chunk["_content"], chunk["_copies"].to_numpy()
                ):
                    digest.update(buffer)
            yield *key, digest.hexdigest(), *sums

    projected_df = df.select(
        *keys,
        F.struct(*order).alias("_order"),
        content.cast("binary").alias("_content"),
        F.lit(copies).alias("_copies"),
        *(column.alias(name) for name, column in totals.items()),
    )
    sorted_df = repartition_and_sort(projected_df, keys, "_order").drop("_order")
    output_fields = [
        df.select(*keys).schema.toDDL(),
        "sha256 string",
        *(f"{name} long" for name in totals),
    ]
    return flat_map_batches(sorted_df, digest_groups, ", ".join(output_fields))


def compute_unordered_digest(
    df: DataFrame, keys: Sequence[str], content: Column
) -> DataFrame:
    """Compute ``sha256``, an order-independent fingerprint of ``content``, for each key.

    Row digests are summed in 32-bit chunks, which allows partial aggregation before the shuffle.
    """
    sums = [
        F.sum(F.conv(F.substring("_digest", start, 8), 16, 10).cast("decimal(28, 0)"))
        for start in range(1, 64, 8)
    ]
    hashed_df = df.select(*keys, F.sha2(content, 256).alias("_digest"))
    return hashed_df.groupBy(*keys).agg(
        F.sha2(F.concat_ws(",", *sums), 256).alias("sha256")
    )
