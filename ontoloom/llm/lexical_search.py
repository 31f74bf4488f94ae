"""BM25 document ranking in integer arithmetic, implemented as an exact inner-product search.

Terms are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. Given N documents with at
least one term and L terms in total, a document with n terms has the length norm ``m = 100 - b + b * n * N div L``. Its
vector holds ``10**9 * tf div (1000 * tf + k1 * m)`` for a term with frequency tf. A query vector holds
``floor(1000 * ln((2 * N + 2) / (2 * df + 1)))`` for each occurrence of a term with document frequency df.

Queries are processed in blocks of bounded size. For each block, the documents are scanned once and reduced to counts
of the block's terms. Each task then builds :mod:`ball trees <ontoloom.llm.ball_tree>` of bounded size over its own
documents and emits only its top hits. Neither texts nor postings are shuffled, so frequent terms cause no hot keys.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from heapq import heappush, heappushpop
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ontoloom.llm.ball_tree import BallTree, SparseRows
from ontoloom.llm.batches import (
    lengths_to_offsets,
    flatten_to_bytes,
    offsets_to_segment_ids,
    runs,
    sanitize_text,
)
from ontoloom.operators.ranking import with_running_count
from ontoloom.operators.tables import flat_map_batches, union_all
from ontoloom.storage.scratch import materialize

DEFAULT_TOP_K = 20
BLOCK_BYTES = 4 << 20
TREE_VALUES = 1 << 19

_IS_TERM_BYTE = np.array([byte > 127 or chr(byte).isalnum() for byte in range(256)])
_ITEM_OVERHEAD_BYTES = 64
_TASKS_PER_MERGE = 1_000
_HIT_SCHEMA = "item_id long, doc_id long, score long"

# Brute-force DuckDB equivalent: the top 20 ``documents`` for each row of ``benchmark``.
RANKED_DOCUMENTS_SQL = r"""
with terms as (
    select is_item, id, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) as term
    from (select false as is_item, doc_id as id, text from documents
          union all select true, item_id, text from benchmark)
), postings as (
    select id as doc_id, term, count(*) as tf from terms where not is_item group by all
), lengths as (
    select doc_id, sum(tf) as n from postings group by all
), totals as (
    select count(*) as all_documents, sum(n) as all_terms from lengths
), weights as (
    select term, floor(1000 * ln((2 * any_value(all_documents) + 2) / (2 * count(*) + 1)))::bigint as w
    from postings, totals group by term
), scores as (
    select id as item_id, doc_id,
           sum(w * (1000000000 * tf // (1000 * tf + 12 * (75 + 25 * n * all_documents // all_terms))))::bigint as score
    from terms join weights using (term) join postings using (term) join lengths using (doc_id), totals
    where is_item group by all
)
select item_id, (row_number() over (partition by item_id order by score desc, doc_id))::int as rank, doc_id, score
from scores where score > 0 qualify rank <= 20
"""


@dataclass(frozen=True)
class Bm25Params:
    """BM25 parameters: term frequency saturation (k1, in tenths) and length normalization (b, in hundredths)."""

    k1: int = 12
    b: int = 25

    def __post_init__(self):
        if self.k1 < 0 or not 0 <= self.b <= 100:
            raise ValueError("k1 can't be negative, and b must be from 0 to 100")

    def vectors(
        self, counts: SparseRows, lengths: list[int], num_docs: int, total_terms: int
    ) -> SparseRows:
        """Build document vectors from term ``counts``, given the corpus statistics ``num_docs`` and ``total_terms``."""
        norms = np.array(
            [
                100 - self.b + self.b * length * num_docs // total_terms
                for length in lengths
            ]
        )
        tf = counts.values.astype(np.int64)
        return counts._replace(
            values=10**9
            * tf
            // (1000 * tf + self.k1 * norms[offsets_to_segment_ids(counts.bounds)])
        )


def extract_terms(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of all terms in ``texts``, in order, and the bounds of each text within it."""
    data, bounds = flatten_to_bytes(
        pc.binary_join_element_wise(pc.ascii_lower(texts).cast(pa.string()), "", " ")
    )
    in_term = _IS_TERM_BYTE[data]
    edges = np.flatnonzero(np.diff(in_term, prepend=False))
    starts = edges[::2]
    offsets = lengths_to_offsets(edges[1::2] - edges[::2])
    terms = pa.LargeStringArray.from_buffers(
        len(starts), pa.py_buffer(offsets), pa.py_buffer(data[in_term])
    )
    return terms, np.searchsorted(starts, bounds)


def _counted(terms: pa.Array, bounds: np.ndarray, vocabulary: pa.Array) -> SparseRows:
    """Return a sparse row of term counts for each text, with ``vocabulary`` indices as the axes."""
    axes = pc.index_in(terms, vocabulary).fill_null(-1).to_numpy()
    coords, counts = np.unique(
        (offsets_to_segment_ids(bounds) << 32 | axes)[axes >= 0], return_counts=True
    )
    return SparseRows(
        np.searchsorted(coords >> 32, np.arange(len(bounds))),
        coords.astype(np.int32),
        counts,
    )


def _count_terms(documents: DataFrame, vocabulary: pa.Array) -> DataFrame:
    """Return each row's ``doc_id``, ``length`` in terms, and the vocabulary ``terms`` it has with their ``counts``."""
    vocabulary_bc = documents.sparkSession.sparkContext.broadcast(vocabulary)

    def count_partition(batches):
        for batch in runs(batches):
            terms, bounds = extract_terms(batch["text"])
            offsets, *flat_arrays = _counted(terms, bounds, vocabulary_bc.value)
            lists = (
                pa.ListArray.from_arrays(offsets, values.astype(np.int32))
                for values in flat_arrays
            )
            yield pa.record_batch(
                [batch["doc_id"], np.diff(bounds), *lists],
                ["doc_id", "length", "terms", "counts"],
            )

    texts = documents.select(F.col("doc_id").cast("long"), sanitize_text())
    schema = "doc_id long, length long, terms array<int>, counts array<int>"
    return materialize(texts.mapInArrow(count_partition, schema), "term-counts")


def _compute_term_weights(
    counts: DataFrame, num_docs: int, vocabulary_size: int
) -> np.ndarray:
    doc_freqs = counts.select(F.explode("terms").alias("term")).groupBy("term").count()
    idf = F.floor(1000 * F.ln((2 * num_docs + 2) / (2 * F.col("count") + 1)))
    idf_table = doc_freqs.select("term", idf.alias("weight")).toArrow()
    weights = np.zeros(vocabulary_size, np.int64)
    weights[idf_table["term"].to_numpy()] = idf_table["weight"].to_numpy()
    return weights


def _iter_tree_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, SparseRows]]:
    """Yield the rows and term counts for each tree: at most ``TREE_VALUES`` counts, excluding the last row."""
    for batch in batches:
        bounds = lengths_to_offsets(pc.list_value_length(batch["terms"]).to_numpy())
        starts = np.flatnonzero(np.diff(bounds[:-1] // TREE_VALUES, prepend=-1))
        for start, end in pairwise([*starts, len(batch)]):
            rows = batch.slice(start, end - start)
            flat_arrays = (
                rows[name].flatten().to_numpy() for name in ("terms", "counts")
            )
            yield rows, SparseRows(
                bounds[start : end + 1] - bounds[start], *flat_arrays
            )


class _TopKHits:
    """Bounded heap of the ``top`` hits for one query, ranked by score, then by ascending id with nulls last."""

    def __init__(self, top: int):
        self.top, self.heap = top, []

    def least(self) -> int:
        """Return the minimum score a new hit needs to enter the heap."""
        return self.heap[0][0] if len(self.heap) == self.top else 1

    def offer(self, doc_id: int | None, score: int) -> None:
        push = heappushpop if len(self.heap) == self.top else heappush
        push(self.heap, (score, doc_id is not None, -(doc_id or 0)))

    def hits(self) -> Iterator[tuple[int | None, int]]:
        return (
            (-negated_id if has_id else None, score)
            for score, has_id, negated_id in self.heap
        )


def _search_block(
    documents: DataFrame, items: pa.Table, top: int, bm25: Bm25Params
) -> DataFrame:
    """Return each task's ``top`` hits for every query in a block of ``items``."""
    terms, bounds = extract_terms(items["text"].combine_chunks())
    vocabulary = terms.unique()
    counts = _count_terms(documents, vocabulary)
    totals = tuple(counts.selectExpr("count_if(length > 0)", "sum(length)").first())
    query_tf = _counted(terms, bounds, vocabulary)
    weights = (
        query_tf.values
        * _compute_term_weights(counts, totals[0], len(vocabulary))[query_tf.axes]
    )
    queries = [
        (query_tf.axes[start:end], weights[start:end])
        for start, end in pairwise(query_tf.bounds)
    ]
    queries_bc = documents.sparkSession.sparkContext.broadcast(
        dict(zip(items["item_id"].to_pylist(), queries))
    )

    def search_partition(batches):
        top_k_by_item = {item_id: _TopKHits(top) for item_id in queries_bc.value}
        for rows, doc_tf in _iter_tree_batches(batches):
            tree = BallTree(bm25.vectors(doc_tf, rows["length"].to_pylist(), *totals))
            doc_ids = rows["doc_id"].to_pylist()
            for item_id, top_k in top_k_by_item.items():
                for row, score in tree.search(*queries_bc.value[item_id], top_k.least):
                    top_k.offer(doc_ids[row], score)
        return (
            (item_id, *hit)
            for item_id, top_k in top_k_by_item.items()
            for hit in top_k.hits()
        )

    return flat_map_batches(
        counts.filter("size(terms) > 0"), search_partition, _HIT_SCHEMA
    )


def _iter_item_blocks(items: DataFrame, block_bytes: int) -> Iterator[pa.Table]:
    """Merge items by id and yield them in blocks of at most ``block_bytes``, excluding each block's last item."""
    texts = items.select(F.col("item_id").cast("long"), sanitize_text())
    merged = texts.groupBy("item_id").agg(
        F.concat_ws(" ", F.collect_set("text")).alias("text")
    )
    size = F.octet_length("text") + _ITEM_OVERHEAD_BYTES
    with_offsets = with_running_count(
        merged.withColumn("queue", F.lit(0)), ["queue"], ["item_id"], size, "end"
    )
    blocked = with_offsets.select(
        "item_id", "text", F.floor((F.col("end") - size) / block_bytes).alias("block")
    )
    blocked = materialize(blocked, "items")
    for (block,) in blocked.select("block").distinct().collect():
        yield blocked.filter(F.col("block") == block).toArrow()


def _select_top_k(hits: DataFrame, top: int, *group_cols: str) -> DataFrame:
    by_score = Window.partitionBy("item_id", *group_cols).orderBy(
        F.desc("score"), F.asc_nulls_last("doc_id")
    )
    return hits.withColumn("rank", F.row_number().over(by_score)).filter(
        F.col("rank") <= top
    )


def rank_documents(
    documents: DataFrame,
    items: DataFrame,
    top: int = DEFAULT_TOP_K,
    bm25: Bm25Params = Bm25Params(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return the ``rank`` (1-based), ``doc_id`` and ``score`` of the ``top`` documents for each ``item_id``.

    Only scores above 0 are returned. Ties are broken by ascending ``doc_id``, nulls last. ``documents`` is not
    deduplicated, so each duplicate row is counted and ranked separately. Rows of ``items`` with the same id, including
    null, are merged into one query of their distinct texts. Null and empty texts have no terms, and the result is empty
    if either input is. Texts are never truncated, so memory use grows with their length. Other columns are ignored.
    """
    if top < 1:
        raise ValueError("top must be at least 1")
    empty_df = documents.sparkSession.createDataFrame([], _HIT_SCHEMA).limit(0)
    hits = union_all(
        empty_df,
        *(
            _search_block(documents, block, top, bm25)
            for block in _iter_item_blocks(items, block_bytes)
        ),
    )
    # The number of hits per item grows with the number of tasks, so merge them in two stages.
    merged = _select_top_k(
        hits.withColumn("tasks", F.floor(F.spark_partition_id() / _TASKS_PER_MERGE)),
        top,
        "tasks",
    )
    return _select_top_k(merged, top).select("item_id", "rank", "doc_id", "score")
