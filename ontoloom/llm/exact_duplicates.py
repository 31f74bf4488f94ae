"""Exact deduplication using polynomial fingerprints (Karp and Rabin, 1987), verified by comparing the texts.

A fingerprint interprets a text's bytes as a base-256 number modulo a prime. The fingerprint of a concatenation is
therefore the first text's fingerprint plus the second's times ``256 ** length of the first``. Long texts are split into
chunks, which are hashed in parallel across the cluster, shifted by their byte offsets and summed.

Matching fingerprints only identify candidate duplicates. Candidate rows are read again, and their chunks are compared
at each offset by an aggregate that buffers two chunks at a time. With map-side partial aggregation, even a group that
covers a third of the corpus shuffles only two chunks per task and offset. No other text is shuffled.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ontoloom.llm.batches import lower_ascii, sanitize_text
from ontoloom.llm.spans import bind_once
from ontoloom.operators.joins import skew_join
from ontoloom.operators.screens import KeyBloomFilter
from ontoloom.operators.tables import column, union_all
from ontoloom.storage.scratch import materialize

_FINGERPRINT_KEY = ["size", "fingerprint"]
# The branch column separates distinct texts whose fingerprints collide.
_GROUP_KEY = [*_FINGERPRINT_KEY, "branch"]

# DuckDB equivalent that assigns each row of ``documents`` to its duplicate group by partitioning on the full text.
EXACT_DUPLICATES_SQL = """
select doc_id, max(doc_id) over copies as keep_id, count(*) over copies as group_size, doc_id = keep_id as kept,
       sha256(normal) as text_sha256
from (select doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') as normal
      from documents)
window copies as (partition by normal)
"""


def shifted_hash(chunk: bytes, start: int, prime: int) -> int:
    """Return the contribution of the ``chunk`` at byte offset ``start`` to its text's fingerprint."""
    return int.from_bytes(chunk, "little") % prime * pow(256, start, prime) % prime


@dataclass(frozen=True)
class ExactMatchConfig:
    """Texts match if they are identical after ``normalise``. ``chunk_bytes`` and ``prime`` affect only performance."""

    normalise: Callable[[Column], Column] = lower_ascii
    chunk_bytes: int = 1 << 15
    # A safe prime, so that the powers of 256 don't repeat within any text.
    prime: int = 3_141_592_653_589_794_659

    def chunks(self, documents: DataFrame, carried: Column) -> DataFrame:
        """Split texts into ``data`` chunks keyed by ``row`` id and ``start`` offset. Only the first has ``carried``."""

        def split_into_chunks(text_bytes: Column) -> Column:
            def build_chunk(start: Column) -> Column:
                data = F.substring(text_bytes, start + 1, self.chunk_bytes).alias(
                    "data"
                )
                return F.struct(
                    start.alias("start"),
                    data,
                    F.when(start == 0, F.col("carried")).alias("carried"),
                )

            last_offset = F.greatest(F.length(text_bytes) - 1, F.lit(0))
            return F.transform(
                F.sequence(F.lit(0), last_offset, F.lit(self.chunk_bytes)), build_chunk
            )

        rows = documents.select(
            F.monotonically_increasing_id().alias("row"),
            "doc_id",
            carried.alias("carried"),
            self.normalise(sanitize_text()).cast("binary").alias("whole"),
        )
        rows_with_size = rows.withColumn("size", F.length("whole"))
        return rows_with_size.select(
            "row",
            "doc_id",
            "size",
            F.inline(bind_once(F.col("whole"), split_into_chunks)),
        )

    def fingerprinted(self, chunks: DataFrame, with_data: bool) -> DataFrame:
        """Add the row's ``fingerprint`` to each of its ``chunks``. Single-chunk rows are hashed without a shuffle."""
        prime = self.prime

        @F.arrow_udf("long")
        def hash_chunks(data: pa.Array, starts: pa.Array) -> pa.Array:
            pairs = zip(data.fill_null(b""), starts.to_pylist())
            return pa.array(
                [shifted_hash(chunk.as_py(), start, prime) for chunk, start in pairs],
                pa.int64(),
            )

        data = F.col("data")
        is_single_chunk = F.col("size") <= self.chunk_bytes
        hashed = chunks.withColumn(
            "fingerprint", hash_chunks(F.when(is_single_chunk, data), "start")
        )
        materialized = materialize(
            hashed.withColumn("data", F.when(~is_single_chunk | with_data, data)),
            "chunks",
        )
        long_text_chunks = materialized.filter(~is_single_chunk).drop("fingerprint")
        hash_sum = (
            (F.sum(hash_chunks(data, "start").cast("decimal(20, 0)")) % prime)
            .cast("long")
            .alias("fingerprint")
        )
        fingerprints = (
            long_text_chunks.select("row", "start", "data")
            .repartition("row", "start")
            .groupBy("row")
            .agg(hash_sum)
        )
        return union_all(
            materialized.filter(is_single_chunk),
            skew_join(
                long_text_chunks, materialize(fingerprints, "fingerprints"), "row"
            ),
        )


def _rows(chunks: DataFrame) -> DataFrame:
    return chunks.filter("start = 0").drop("start", "data")


def _split_groups_by_content(chunks: DataFrame) -> DataFrame:
    """Return one row per text, assigning ``branch`` so that rows with the same ``_GROUP_KEY`` match in every chunk.

    Groups with a fingerprint collision are split on their first differing chunk, and only those are compared again.
    """
    chunks = chunks.withColumn("branch", F.lit(-1).cast("long"))
    verified = []
    while True:
        comparisons = chunks.groupBy(*_GROUP_KEY, "start").agg(
            (F.min("data") != F.max("data")).alias("differs")
        )
        collisions = materialize(
            comparisons.filter("differs")
            .groupBy(_GROUP_KEY)
            .agg(F.min("start").alias("start")),
            "disputes",
        )
        if collisions.isEmpty():
            return _rows(union_all(chunks, *verified))
        verified.append(skew_join(chunks, collisions, _GROUP_KEY, "left_anti"))
        differing_chunks = skew_join(
            chunks, collisions, [*_GROUP_KEY, "start"], "left_semi"
        )
        variants = differing_chunks.groupBy(*_GROUP_KEY, "data").agg(
            F.min("row").alias("first_row")
        )
        branches = skew_join(
            differing_chunks, variants, [*_GROUP_KEY, "data"]
        ).selectExpr("row", "first_row as branch")
        chunks = materialize(
            skew_join(chunks.drop("branch"), branches, "row"), "chunks"
        )


class _DuplicateFinder:
    """Splits ``documents`` into rows known to be unique and candidate duplicates, which are verified by content."""

    def __init__(
        self, documents: DataFrame, equality: ExactMatchConfig, carried: Column
    ):
        self.documents = documents
        self.equality = equality
        self.rows = _rows(
            equality.fingerprinted(equality.chunks(documents, carried), with_data=False)
        )
        duplicate_fingerprints = (
            self.rows.groupBy(_FINGERPRINT_KEY).count().filter("count > 1")
        )
        self.suspects = KeyBloomFilter(
            skew_join(self.rows, duplicate_fingerprints, _FINGERPRINT_KEY, "left_semi"),
            "doc_id",
        )

    def unsuspected(self, rows: DataFrame) -> DataFrame:
        return self.suspects.stopped(rows, "doc_id")

    def judged_suspects(self, carried: Column) -> DataFrame:
        """Verify the candidate duplicates and return ``carried``, ``keep_id``, ``group_size`` and ``kept`` for each."""
        chunks = self.equality.chunks(
            self.suspects.passing(self.documents, "doc_id"), carried
        )
        rows = _split_groups_by_content(
            self.equality.fingerprinted(chunks, with_data=True)
        )
        canonical_row = F.max(F.struct("doc_id", "row")).alias("keeper")
        groups = rows.groupBy(_GROUP_KEY).agg(
            canonical_row, F.count("*").alias("group_size")
        )
        return skew_join(rows, groups, _GROUP_KEY).selectExpr(
            "carried",
            "keeper.doc_id as keep_id",
            "group_size",
            "row = keeper.row as kept",
        )


def find_exact_duplicate_groups(
    documents: DataFrame,
    carried: Sequence[str] = (),
    equality: ExactMatchConfig = ExactMatchConfig(),
) -> DataFrame:
    """Return each row's ``doc_id``, ``keep_id``, ``group_size`` and ``kept``, then the ``carried`` passthrough columns.

    Exactly one row per duplicate group is kept: the one with the largest id. Repeated rows are counted individually,
    and a null id is kept only if its group has no non-null id. Null text is treated as empty, and invalid UTF-8 as
    U+FFFD. Texts of any length are compared in full. Empty input returns no rows, and other columns are ignored.
    """
    payload = F.struct("doc_id", *map(column, carried))
    finder = _DuplicateFinder(documents, equality, payload)
    unique_rows = finder.unsuspected(finder.rows).selectExpr(
        "carried", "doc_id as keep_id", "1L as group_size", "true as kept"
    )
    doc_id, *passthrough_cols = (
        F.col("carried")[name].alias(name) for name in ("doc_id", *carried)
    )
    return union_all(unique_rows, finder.judged_suspects(payload)).select(
        doc_id, "keep_id", "group_size", "kept", *passthrough_cols
    )


def drop_exact_duplicates(
    documents: DataFrame, equality: ExactMatchConfig = ExactMatchConfig()
) -> DataFrame:
    """Return the rows that :func:`find_exact_duplicate_groups` marks as kept, with all their columns."""
    finder = _DuplicateFinder(documents, equality, F.lit(0))
    deduplicated = (
        finder.judged_suspects(F.struct("*")).filter("kept").select("carried.*")
    )
    return finder.unsuspected(documents).union(deduplicated)
