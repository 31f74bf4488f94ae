"""Detect benchmark items in documents using size-partitioned MinHash containment search.

Containment is the fraction of an item's word shingles that occur in a document. Jaccard similarity is unsuitable here
because a short item is a negligible part of a long document. Instead, only the items are sketched, using their smallest
shingle hashes, and documents are probed for those values (Koslicki and Zabeti, 2019). The required sketch size depends
on item size, so items are partitioned by size and each partition is tuned separately (following Zhu et al., 2016).
Candidate pairs are then verified by computing their exact containment.

A frequent shingle, such as a boilerplate question stem, would pair every document containing it with every item
containing it. Frequent shingles are therefore excluded from the sketch and assumed to match, and the sketch is tuned
for the number of matches still required.

No text is shuffled: documents are scanned once through a bounded-size Bloom filter that keeps only shingles that may
occur in the benchmark. The benchmark remains a DataFrame, so it can be arbitrarily large.
"""

from collections.abc import Callable
from functools import cache, partial
from itertools import pairwise
from math import ceil, comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ontoloom.llm.batches import (
    lengths_to_offsets,
    hash_ngrams,
    runs,
    shingles,
    sanitize_text,
    word_hashes,
)
from ontoloom.llm.bloom import BloomFilter
from ontoloom.operators.joins import skew_join
from ontoloom.operators.screens import KeyBloomFilter
from ontoloom.operators.tables import union_all
from ontoloom.storage.scratch import materialize

SHINGLE_WORDS = 5
MIN_CONTAINMENT = 0.5
MISS_PROBABILITY = 1e-6
# A single sketch match may be coincidental, so a candidate needs two unless the item is too short.
_MIN_SKETCH_MATCHES = 2
# Partition p holds items with a shingle count in (2**(p - 1), 2**p]. The last partition has no upper bound.
_PARTITIONS = 10
# Number of evenly spaced fractions of the containment threshold that each partition is tuned for.
_TUNINGS = 4
# A shingle is frequent if it would generate more than this many pairs per posting (a document or item containing it).
_MAX_PAIRS_PER_POSTING = 4


@cache
def sketch_size(partition: int, min_containment: float) -> int:
    """Return the smallest sketch size that keeps this partition's false negative rate within ``MISS_PROBABILITY``.

    A sketch is a random sample of an item's shingles, so its number of matches in a document is hypergeometric.
    """

    def miss_probability(size: int, sample_size: int) -> float:
        overlap, sample_size = ceil(size * min_containment - 1e-9), min(
            sample_size, size
        )
        insufficient_hits = range(min(_MIN_SKETCH_MATCHES, overlap, sample_size + 1))
        return sum(
            comb(overlap, hits) * comb(size - overlap, sample_size - hits)
            for hits in insufficient_hits
        ) / comb(size, sample_size)

    sizes = (
        range(2**partition // 2 + 1, 2**partition + 1)
        if partition < _PARTITIONS - 1
        else [2**31]
    )
    sample_size = 1
    for size in sizes:
        while miss_probability(size, sample_size) > MISS_PROBABILITY:
            sample_size += 1
    return sample_size


def _build_shingle_sets(
    texts: DataFrame, key: str, shingle_fn: Callable[[np.ndarray], np.ndarray]
) -> DataFrame:
    """Return a ``row`` id, ``n_words`` and the sorted distinct ``shingles`` per text, dropping texts with no shingles."""

    def shingle_batches(batches):
        for batch in runs(batches):
            words, word_offsets = word_hashes(batch["text"])
            row_hashes = (
                shingle_fn(words[start:end]) for start, end in pairwise(word_offsets)
            )
            shingle_sets = {
                row: np.unique(hashes.view(np.int64))
                for row, hashes in enumerate(row_hashes)
                if len(hashes)
            }
            if rows := list(shingle_sets):
                offsets = lengths_to_offsets(
                    [len(hashes) for hashes in shingle_sets.values()]
                )
                shingle_array = pa.ListArray.from_arrays(
                    offsets, np.concatenate(list(shingle_sets.values()))
                )
                yield pa.record_batch(
                    {
                        key: batch[key].take(rows),
                        "n_words": np.diff(word_offsets)[rows],
                        "shingles": shingle_array,
                    }
                )

    schema = f"{key} long, n_words long, shingles array<long>"
    shingle_sets = texts.select(F.col(key).cast("long"), sanitize_text()).mapInArrow(
        shingle_batches, schema
    )
    return materialize(
        shingle_sets.withColumn("row", F.monotonically_increasing_id()), "shingles"
    )


def _find_candidate_documents(
    documents: DataFrame, items: DataFrame, width: int
) -> DataFrame:
    """Return each candidate's ``document`` row id and its shingles (``held``), at any width, that may occur in an item."""
    widths = {
        width,
        *(
            n
            for (n,) in items.select(F.least("n_words", F.lit(width)))
            .distinct()
            .collect()
        ),
    }
    bloom = BloomFilter(items, F.explode("shingles"))

    def get_candidate_shingles(words: np.ndarray) -> np.ndarray:
        hashes = np.concatenate([hash_ngrams(words, n) for n in widths])
        return hashes[bloom.passing(hashes)]

    return _build_shingle_sets(documents, "doc_id", get_candidate_shingles).selectExpr(
        "doc_id", "shingles as held", "row as document"
    )


def _candidates(
    suspects: DataFrame, items: DataFrame, min_containment: float
) -> DataFrame:
    """Return the (``document``, ``item``) pairs where the document matches enough of the item's sketch."""
    doc_postings = suspects.select("document", F.explode("held").alias("value"))
    item_postings = items.select("item", F.explode("shingles").alias("value"))
    posting_counts = (
        union_all(doc_postings, item_postings)
        .groupBy("value")
        .agg(F.expr("count(document) uses"), F.expr("count(item) n"))
    )
    frequent_shingles = posting_counts.filter(
        f"uses * n > {_MAX_PAIRS_PER_POSTING} * (uses + n)"
    )
    most_frequent_first = F.expr(
        "sort_array(collect_list(struct(uses, value)), false).value as stock"
    )
    frequent_by_item = (
        skew_join(item_postings, frequent_shingles, "value")
        .groupBy("item")
        .agg(most_frequent_first)
    )

    # At least one shingle must remain to probe for, so an item with only frequent shingles keeps its rarest.
    required_matches = F.greatest(
        F.ceil(F.col("size") * min_containment - 1e-9).cast("int"), F.lit(1)
    )
    assumed_matches = F.coalesce(F.slice("stock", 1, required_matches - 1), F.array())
    pruned_items = items.join(frequent_by_item, "item", "left").select(
        "item",
        F.array_except("shingles", assumed_matches).alias("rest"),
        (required_matches - F.size(assumed_matches)).alias("lacking"),
    )
    sketch_sizes = [
        [
            sketch_size(partition, min_containment * tuning_level / _TUNINGS)
            for partition in range(_PARTITIONS)
        ]
        for tuning_level in range(1, _TUNINGS + 1)
    ]
    size = F.size("rest")
    partition = F.least(F.ceil(F.log2(size) - 1e-9), F.lit(_PARTITIONS - 1)).cast("int")
    tuning_level = F.least(
        F.floor(F.col("lacking") / size / min_containment * _TUNINGS + 1e-9),
        F.lit(_TUNINGS),
    ).cast("int")
    item_sketch_size = F.when(
        tuning_level > 0, F.lit(sketch_sizes)[tuning_level - 1][partition]
    ).otherwise(size)
    min_hits = F.least("lacking", F.lit(_MIN_SKETCH_MATCHES)).alias("needed")
    sketches = pruned_items.select(
        "item", min_hits, F.explode(F.slice("rest", 1, item_sketch_size)).alias("value")
    )
    hits = (
        skew_join(doc_postings, sketches, "value")
        .groupBy("document", "item", "needed")
        .count()
    )
    return hits.filter("count >= needed").select("document", "item")


def find_contained_items(
    documents: DataFrame,
    benchmark: DataFrame,
    min_containment: float = MIN_CONTAINMENT,
    width: int = SHINGLE_WORDS,
) -> DataFrame:
    """Return the (``doc_id``, ``item_id``) pairs whose ``containment`` is at least ``min_containment``.

    Matching ignores case and punctuation. Null texts and texts without words never match, and the result is empty if
    either input is. An item with fewer than ``width`` words is treated as a single shingle and matches any document
    containing those words consecutively. Long texts are never truncated. Rows with the same id, including null, are
    searched separately and reported once with their maximum containment. Other columns are ignored.
    """
    if not 0 < min_containment <= 1:
        raise ValueError("min_containment must be above 0 and at most 1")
    items = _build_shingle_sets(benchmark, "item_id", partial(shingles, width=width))
    candidate_docs = _find_candidate_documents(documents, items, width)
    items = items.selectExpr(
        "row as item", "item_id", "shingles", "size(shingles) as size"
    )
    return (
        skew_join(_candidates(candidate_docs, items, min_containment), items, "item")
        .transform(skew_join, candidate_docs, "document")
        .groupBy("doc_id", "item_id")
        .agg(F.expr("max(size(array_intersect(shingles, held)) / size) as containment"))
        .filter(F.col("containment") >= min_containment)
    )


def detect_contamination(
    documents: DataFrame, benchmark: DataFrame, min_containment: float = MIN_CONTAINMENT
) -> DataFrame:
    """Return each row's ``doc_id``, a ``contaminated`` flag and the number of matching items (``n_items``).

    ``item_id`` and ``containment`` describe the item with the highest containment, with ties broken by the smallest id.
    Both are null if no item matches.
    """
    best_item_id = F.min_by("item_id", F.struct(-F.col("containment"), "item_id"))
    matches = (
        find_contained_items(documents, benchmark, min_containment)
        .groupBy(F.col("doc_id").alias("found_id"))
        .agg(
            F.count("*").alias("items"),
            best_item_id.alias("item_id"),
            F.max("containment").alias("containment"),
        )
    )
    joined = documents.select("doc_id").join(
        matches, F.expr("doc_id <=> found_id"), "left"
    )
    return joined.selectExpr(
        "doc_id",
        "items is not null as contaminated",
        "zeroifnull(items) as n_items",
        "item_id",
        "containment",
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, min_containment: float = MIN_CONTAINMENT
) -> DataFrame:
    """Drop rows with a contaminated ``doc_id``, keeping all columns. Rows the Bloom filter rules out skip the shuffle."""
    contaminated_ids = materialize(
        find_contained_items(documents, benchmark, min_containment).select("doc_id"),
        "contaminated",
    )
    bloom = KeyBloomFilter(contaminated_ids, "doc_id")
    doc_id = F.col("doc_id").cast("long")
    candidate_docs = bloom.passing(documents, doc_id).alias("given")
    false_positives = candidate_docs.join(
        contaminated_ids.alias("found"),
        F.expr("given.doc_id <=> found.doc_id"),
        "left_anti",
    )
    return bloom.stopped(documents, doc_id).union(false_positives)
