"""Near-duplicate document clustering, with Order MinHash for candidates and banded alignment for verification.

Two texts match if their word-level edit similarity (one minus the edit distance over the longer length) reaches a
threshold. Clusters are the connected components of the matches. Every match is verified, but candidates must share word
shingles, so a few pairs right at the threshold are missed (see :func:`ontoloom.llm.order_minhash.sketch`).

No step enumerates all pairs in a bucket, since one bucket may hold a third of the corpus:

1. Remove exact duplicates and compute the :mod:`~ontoloom.llm.order_minhash` keys of each remaining text.
2. Align each bucket member with the bucket's most central text. This clusters groups of copies in linear time. It also
   covers any two texts that share content unique to them, since that gives them a bucket of their own.
3. Pair texts across clusters if they still share many buckets with other clusters, and their shared shingles could
   reach the threshold, include a rare one, and occur at similar positions. The number of these pairs is not capped.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ontoloom.llm.alignment import is_within_edit_distance
from ontoloom.llm.batches import runs, shingles, sanitize_text, word_hashes
from ontoloom.llm.bloom import BloomFilter
from ontoloom.llm.order_minhash import (
    KMERS_PER_KEY,
    NUM_HASH_TABLES,
    compute_landmark_shifts,
    sample_landmarks,
    label_kmer_occurrences,
    sketch,
)
from ontoloom.operators.graphs import connected_components
from ontoloom.operators.joins import skew_join
from ontoloom.operators.screens import KeyBloomFilter
from ontoloom.operators.tables import expand_rows, union_all
from ontoloom.storage.scratch import materialize

_DOCUMENTS_PER_TASK = 10_000
_MAX_ROWS_PER_BATCH = 1_000
_MAX_KMERS_PER_BATCH = 500_000
# Allow for rounding in landmark positions.
_BAND_MARGIN = 1.001
# Prune a pair only if its sample falls short by this many standard deviations (about 1 false negative in 100,000).
_NUM_STD_DEVS = 4.5


def _binomial_lower_bound(
    trials: np.ndarray | int, probability: float
) -> np.ndarray | float:
    """Return a lower confidence bound on the successes in ``trials`` that each have at least this ``probability``."""
    return (
        trials * probability
        - _NUM_STD_DEVS * (trials * probability * (1 - probability)) ** 0.5
    )


@dataclass(frozen=True)
class SimilarityConfig:
    """Matching criteria: the shingle ``width`` in words and the word-level edit similarity ``threshold``."""

    width: int = 5
    threshold: Fraction = Fraction(4, 5)

    def kmers(self, words: bytes) -> np.ndarray:
        return shingles(np.frombuffer(words, np.uint32), self.width)

    def links(self, left_words: bytes, right_words: bytes) -> bool:
        left, right = (
            np.frombuffer(words, np.uint32) for words in (left_words, right_words)
        )
        max_length = max(len(left), len(right))
        max_edits = int(max_length * (1 - self.threshold))
        shared = np.intersect1d(
            label_kmer_occurrences(left),
            label_kmer_occurrences(right),
            assume_unique=True,
        )
        return max_length - len(shared) <= max_edits and is_within_edit_distance(
            left, right, max_edits
        )

    def shares_enough(self, keys: Column) -> Column:
        """Check whether this number of shared ``keys`` is consistent with a k-mer overlap that meets the threshold."""
        return keys >= _binomial_lower_bound(
            NUM_HASH_TABLES,
            float(self.threshold / (2 - self.threshold)) ** KMERS_PER_KEY,
        )

    def in_step(self, left: pa.StructArray, right: pa.StructArray) -> np.ndarray:
        """Check, for each pair of texts, whether enough shared ``landmarks`` fall within the alignment band."""
        landmark_bytes = b"".join(
            left.field("landmarks").to_pylist() + right.field("landmarks").to_pylist()
        )
        sizes = np.array(
            [side.field("size").to_numpy() for side in (left, right)], np.float32
        )[..., None]
        shifts = compute_landmark_shifts(
            np.frombuffer(landmark_bytes, np.uint32).reshape(2, len(left), -1), sizes
        )
        max_edits = (
            (sizes.max(axis=0) + self.width) * float(1 - self.threshold) * _BAND_MARGIN
        )
        in_band = np.abs(shifts) + np.abs(sizes[0] - sizes[1] - shifts) <= max_edits
        return in_band.sum(axis=1) >= _binomial_lower_bound(
            np.isfinite(shifts).sum(axis=1), float(self.threshold)
        )

    def suffices(self, overlap: str, size: str) -> str:
        """Build a SQL predicate for whether an ``overlap`` in words or k-mers meets the threshold for this ``size``."""
        return f"{overlap} * {self.threshold.denominator} >= {size} * {self.threshold.numerator}"


def _node_id() -> Column:
    """Return the content hash that identifies a text and all its exact duplicates."""
    return F.unhex(F.substring(F.sha2(sanitize_text(), 256), 1, 32)).alias("node")


def _words(texts: pa.Array) -> Iterator[bytes]:
    hashes, bounds = word_hashes(texts)
    return (
        hashes[start:end].astype(np.uint32).tobytes() for start, end in pairwise(bounds)
    )


def _compute_sketches(documents: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return each row's ``doc_id``, ``node``, ``length`` in words and bucket ``keys`` (null if it has no words)."""

    def sketch_partition(batches):
        for batch in runs(batches):
            texts = list(_words(batch["text"]))
            labelled = (label_kmer_occurrences(config.kmers(words)) for words in texts)
            keys = [
                sketch(kmers).view(np.int64) if len(kmers) else None
                for kmers in labelled
            ]
            lengths = pa.array(
                [len(words) // np.uint32().nbytes for words in texts], pa.int64()
            )
            with_lengths = batch.drop_columns("text").append_column("length", lengths)
            yield with_lengths.append_column(
                "keys", pa.array(keys, pa.list_(pa.int64()))
            )

    texts = documents.select(F.col("doc_id").cast("long"), _node_id(), sanitize_text())
    schema = "doc_id long, node binary, length long, keys array<long>"
    return materialize(texts.mapInArrow(sketch_partition, schema), "sketches")


def _iter_kmer_slices(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Yield slices of bounded size, exploded to one row per text and ``kmer``. A text never spans slices."""
    for batch in filter(len, batches):
        _, starts = np.unique(
            batch["kmers"].offsets.to_numpy()[:-1] // _MAX_KMERS_PER_BATCH,
            return_index=True,
        )
        for start, end in pairwise([*starts, len(batch)]):
            texts = batch[start:end]
            parent_rows = texts.drop_columns("kmers").take(
                pc.list_parent_indices(texts["kmers"])
            )
            if len(parent_rows):
                yield pa.table(
                    parent_rows.append_column("kmer", texts["kmers"].flatten())
                )


def _merge_kmer_stats(tallies: np.ndarray) -> np.ndarray:
    """Aggregate rows of (k-mer, text count, XOR of text hashes, min cluster, max cluster) into one per k-mer."""
    kmers, *fields = tallies[np.argsort(tallies[:, 0])].T
    kmers, starts = np.unique(kmers, return_index=True)
    reducers = (np.add, np.bitwise_xor, np.minimum, np.maximum)
    return np.column_stack(
        [
            kmers,
            *(
                reducer.reduceat(field, starts)
                for reducer, field in zip(reducers, fields)
            ),
        ]
    )


def _find_cross_cluster_kmers(texts: DataFrame) -> DataFrame:
    """Return each ``kmer`` found in multiple clusters, with the count (``crowd``) and hash (``mark``) of its texts.

    Each slice is pre-aggregated to one row per k-mer, and those rows are shuffled into partitions of bounded size.
    """
    total_kmers = texts.agg(F.sum("size")).first()[0] or 0
    num_partitions = max(
        texts.sparkSession.sparkContext.defaultParallelism,
        total_kmers // _MAX_KMERS_PER_BATCH,
    )

    def pre_aggregate(batches):
        for kmer_rows in _iter_kmer_slices(batches):
            kmers, node_hashes, clusters = (
                kmer_rows[name].to_numpy() for name in ("kmer", "holder", "class")
            )
            stats = _merge_kmer_stats(
                np.column_stack(
                    [kmers, np.ones_like(kmers), node_hashes, clusters, clusters]
                )
            )
            stats = stats[np.argsort(stats[:, 0] % num_partitions)]
            partition_ids, starts = np.unique(
                stats[:, 0] % num_partitions, return_index=True
            )
            payloads = [chunk.tobytes() for chunk in np.split(stats, starts[1:])]
            yield pa.record_batch({"part": partition_ids, "tallies": payloads})

    def merge_partition(partition: pa.Table) -> pa.Table:
        stats = _merge_kmer_stats(
            np.frombuffer(b"".join(partition["tallies"].to_pylist()), np.int64).reshape(
                -1, 5
            )
        )
        kmers, doc_freqs, fingerprints, min_cluster, max_cluster = stats.T
        return pa.table(
            {"kmer": kmers, "crowd": doc_freqs, "mark": fingerprints}
        ).filter(min_cluster < max_cluster)

    partial_stats = texts.select("holder", "class", "kmers").mapInArrow(
        pre_aggregate, "part long, tallies binary"
    )
    return partial_stats.groupBy("part").applyInArrow(
        merge_partition, "kmer long, crowd long, mark long"
    )


def _build_postings(texts: DataFrame, wanted: BloomFilter) -> DataFrame:
    """Build a posting list of texts (``holders``) and their ``sizes`` for each ``kmer`` that passes ``wanted``.

    There is one list per k-mer and ``slice``, so a hot k-mer produces few rows.
    """

    def build_inverted_index(batches):
        for kmer_rows in _iter_kmer_slices(batches):
            filtered = kmer_rows.take(wanted.passing(kmer_rows["kmer"].to_numpy()))
            postings = filtered.group_by("kmer", use_threads=False).aggregate(
                [("holder", "list"), ("size", "list")]
            )
            postings = postings.rename_columns(
                {"holder_list": "holders", "size_list": "sizes"}
            )
            yield from postings.append_column(
                "slice", pa.repeat(kmer_rows["holder"][0], len(postings))
            ).to_batches()

    schema = "kmer long, holders array<long>, sizes array<int>, slice long"
    return texts.select("holder", "size", "kmers").mapInArrow(
        build_inverted_index, schema
    )


def _find_eligible_kmer_groups(postings: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the k-mer groups (``crowd``, ``mark``) of each text (``holder``) that pass the prefix filter.

    A group passes if the text's overlap bound there (``room``) is at least ``threshold`` times its size. All postings
    of a text are in one slice, so its other groups are pruned locally and never emitted as rows.
    """

    def apply_prefix_filter(slice_postings: pa.Table) -> pa.Table:
        node_hashes, sizes = (
            slice_postings[name].combine_chunks() for name in ("holders", "sizes")
        )
        groups = slice_postings.select(["crowd", "mark"]).take(
            pc.list_parent_indices(node_hashes)
        )
        exploded = groups.append_column("holder", node_hashes.flatten()).append_column(
            "size", sizes.flatten().cast("int64")
        )
        stats = exploded.group_by(exploded.column_names, use_threads=False).aggregate(
            [([], "count_all")]
        )
        stats = stats.sort_by(
            [(name, "descending") for name in ("holder", "crowd", "mark")]
        )
        counts = stats["count_all"].to_numpy()
        _, starts, node_indices = np.unique(
            stats["holder"].to_numpy(), return_index=True, return_inverse=True
        )
        running_total = counts.cumsum()
        max_overlap = running_total - (running_total - counts)[starts][node_indices]
        eligible = (
            max_overlap * threshold.denominator
            >= stats["size"].to_numpy() * threshold.numerator
        )
        return (
            stats.select(["holder", "crowd", "mark"])
            .append_column("room", pa.array(max_overlap))
            .filter(eligible)
        )

    return postings.groupBy("slice").applyInArrow(
        apply_prefix_filter, "holder long, crowd long, mark long, room long"
    )


class _NearDuplicateSearch:
    """The stages of one search. They involve dozens of shuffles, so task counts are capped based on corpus size."""

    def __init__(self, documents: DataFrame, config: SimilarityConfig):
        self.documents, self.likeness = documents, config
        self.sketches = _compute_sketches(documents, config)
        parallelism = documents.sparkSession.sparkContext.defaultParallelism
        self.tasks = max(parallelism, self.sketches.count() // _DOCUMENTS_PER_TASK)

    def join(
        self, rows: DataFrame, other: DataFrame, on: str, how: str = "inner"
    ) -> DataFrame:
        return skew_join(
            rows.coalesce(self.tasks), other.coalesce(self.tasks), on, how
        ).coalesce(self.tasks)

    def stored(self, rows: DataFrame, label: str) -> DataFrame:
        return materialize(rows.coalesce(self.tasks), label)

    def bucket_members(self) -> DataFrame:
        """Return each ``node`` of every bucket (``key``) with multiple members, along with the bucket's ``anchor``.

        The anchor is the member with the largest total bucket size, which in a group of edited copies is the original.
        ``fits`` is false if length alone rules out a match between the member and the anchor.
        """
        texts = (
            self.sketches.drop("doc_id").dropDuplicates(["node"]).coalesce(self.tasks)
        )
        bucketed = texts.select("node", "length", F.explode("keys").alias("key"))
        collisions = self.join(
            bucketed, bucketed.groupBy("key").count().filter("count > 1"), "key"
        )
        centrality = F.sum("count").over(Window.partitionBy("node")).alias("company")
        members = self.stored(
            collisions.select("key", "node", "length", centrality), "members"
        )
        anchors = members.groupBy("key").agg(
            F.expr("max(struct(company, node, length)) as central")
        )
        length_filter = self.likeness.suffices(
            "least(length, central.length)", "greatest(length, central.length)"
        )
        joined = self.join(members, anchors, "key").selectExpr(
            "key", "node", "central.node as anchor", f"{length_filter} as fits"
        )
        return self.stored(joined, "members")

    def words_of(self, nodes: DataFrame) -> DataFrame:
        """Return the hashed ``words`` of ``nodes``, plus Bloom filter false positives. No other text is shuffled."""
        node_filter = BloomFilter(nodes, F.xxhash64("node"))

        def hash_words(batches):
            for chunk in runs(
                batch.take(node_filter.passing(batch["hash"].to_numpy()))
                for batch in batches
            ):
                yield pa.record_batch(
                    {
                        "node": chunk["node"],
                        "words": pa.array(_words(chunk["text"]), pa.binary()),
                    }
                )

        texts = self.documents.select(_node_id(), sanitize_text()).withColumn(
            "hash", F.xxhash64("node")
        )
        return self.stored(
            texts.mapInArrow(hash_words, "node binary, words binary").dropDuplicates(
                ["node"]
            ),
            "words",
        )

    def aligned(self, pairs: DataFrame, words: DataFrame) -> DataFrame:
        """Return the (``node``, ``neighbour``) pairs verified by alignment. The work is partitioned by node."""
        config = self.likeness

        def verify_pairs(rows):
            return (
                (node, neighbour)
                for node, neighbour, *pair_words in rows
                if config.links(*pair_words)
            )

        joined = self.join(
            self.join(pairs, words.toDF("neighbour", "other"), "neighbour"),
            words,
            "node",
        )
        return expand_rows(
            joined.select("node", "neighbour", "words", "other"),
            verify_pairs,
            "node binary, neighbour binary",
        )

    def undecided(self, members: DataFrame, classes: DataFrame) -> DataFrame:
        """Return the nodes, with their ``component``, that share many buckets with other clusters, ignoring anchors."""
        texts = (
            members.filter("node != anchor")
            .groupBy("node")
            .agg(F.collect_list("key").alias("buckets"))
        )
        non_anchors = texts.join(classes, "node").select(
            "node", "component", F.explode("buckets").alias("key")
        )
        non_anchors = non_anchors.coalesce(self.tasks)
        mixed_buckets = (
            non_anchors.groupBy("key")
            .agg(F.expr("min(component) < max(component) as open"))
            .filter("open")
        )
        bucket_counts = (
            self.join(non_anchors, mixed_buckets, "key", "left_semi")
            .groupBy("node", "component")
            .count()
        )
        return bucket_counts.filter(self.likeness.shares_enough(F.col("count"))).drop(
            "count"
        )

    def labelled(self, nodes: DataFrame, words: DataFrame) -> DataFrame:
        """Return ``nodes`` with their occurrence-labelled ``kmers`` and their ``landmarks``."""
        config = self.likeness

        def label_kmers(rows):
            for *ids, text in rows:
                kmers = config.kmers(text)
                yield *ids, label_kmer_occurrences(kmers).view(
                    np.int64
                ), sample_landmarks(kmers).tobytes()

        texts = self.join(nodes, words, "node").select("node", "component", "words")
        schema = "node binary, component binary, kmers array<long>, landmarks binary"
        return self.stored(expand_rows(texts, label_kmers, schema), "kmers")

    def rare_circles(self, labelled: DataFrame) -> DataFrame:
        """Apply prefix filtering (Chaudhuri, Ganti and Kaushik, 2006) to the k-mers that occur in multiple clusters.

        K-mers that occur in the same set of nodes form a group (``circle``). A node's overlap bound (``room``) at a
        group counts its k-mers in that group and all more frequent ones. Two nodes overlap by at most the bound at
        their rarest shared group, so groups whose bound is too low are pruned. This removes boilerplate, as well as
        texts whose k-mers mostly occur only in their own cluster.
        """
        texts = labelled.selectExpr(
            "*",
            "xxhash64(node) holder",
            "xxhash64(component) class",
            "size(kmers) size",
        )
        groups = self.stored(_find_cross_cluster_kmers(texts), "circles")
        postings = self.join(
            _build_postings(texts, BloomFilter(groups, F.col("kmer"))), groups, "kmer"
        )
        eligible = _find_eligible_kmer_groups(
            postings.drop("kmer"), self.likeness.threshold
        )
        members = self.join(
            eligible, texts.select("holder", "node", "component", "size"), "holder"
        ).selectExpr(
            "struct(crowd, mark) as circle",
            "struct(node, component, size, room) as member",
        )
        return self.stored(members, "circles")

    def pairs_across_classes(self, groups: DataFrame) -> DataFrame:
        """Return the cross-cluster pairs in each k-mer group whose overlap bound meets the threshold.

        A group's largest cluster is never joined with itself.
        """
        sizes = (
            groups.groupBy("circle", "member.component").count().coalesce(self.tasks)
        )
        largest = sizes.groupBy("circle").agg(
            F.expr("max(struct(count, component)).component as largest")
        )
        non_largest = self.stored(
            self.join(groups, largest, "circle").filter("member.component != largest"),
            "outsiders",
        )
        return (
            self.join(
                groups, non_largest.withColumnRenamed("member", "outsider"), "circle"
            )
            .filter(
                "member.component = largest or member.component < outsider.component"
            )
            .filter(
                self.likeness.suffices(
                    "least(member.room, outsider.room)",
                    "greatest(member.size, outsider.size)",
                )
            )
            .selectExpr(
                "least(member.node, outsider.node) node",
                "greatest(member.node, outsider.node) neighbour",
            )
            .distinct()
        )

    def in_step(self, pairs: DataFrame, labelled: DataFrame) -> DataFrame:
        """Keep the ``pairs`` whose shared k-mers occur at similar positions, as estimated from their landmarks."""
        config = self.likeness

        def filter_by_position(batches):
            for batch in filter(len, batches):
                for chunk in pa.table(batch).to_batches(_MAX_ROWS_PER_BATCH):
                    yield chunk.select(["node", "neighbour"]).filter(
                        config.in_step(chunk["own"], chunk["other"])
                    )

        landmarks = labelled.selectExpr(
            "node", "struct(size(kmers) as size, landmarks) as own"
        )
        joined = self.join(
            self.join(pairs, landmarks.toDF("neighbour", "other"), "neighbour"),
            landmarks,
            "node",
        )
        return joined.mapInArrow(filter_by_position, "node binary, neighbour binary")

    def components(self) -> DataFrame:
        """Return the connected ``component`` of each ``node`` that may have a match."""
        members = self.bucket_members()
        anchor_pairs = members.filter("fits and node != anchor").selectExpr(
            "node", "anchor as neighbour"
        )
        anchor_pairs = self.stored(anchor_pairs.distinct(), "pairs")
        high_overlap = (
            members.groupBy("node")
            .count()
            .filter(self.likeness.shares_enough(F.col("count")))
        )
        candidates = union_all(
            anchor_pairs.selectExpr("explode(array(node, neighbour)) as node"),
            high_overlap.select("node"),
        )
        nodes = self.stored(candidates.distinct(), "nodes")
        words = self.words_of(nodes)
        clusters = connected_components(nodes, self.aligned(anchor_pairs, words), [])
        clusters = self.stored(clusters.select("node", "component"), "classes")

        labelled = self.labelled(self.undecided(members, clusters), words)
        edges = self.aligned(
            self.in_step(
                self.pairs_across_classes(self.rare_circles(labelled)), labelled
            ),
            words,
        )
        for end in ("node", "neighbour"):
            edges = (
                self.join(edges, clusters.toDF(end, "class"), end)
                .drop(end)
                .withColumnRenamed("class", end)
            )
        merged = connected_components(
            clusters.filter("node = component").select("node"), edges, []
        )
        return self.join(
            clusters.toDF("node", "class"),
            merged.selectExpr("node as class", "component"),
            "class",
        )

    def classified(self) -> DataFrame:
        """Return each row's ``identity`` (id and node), its cluster's smallest one (``first``) and ``class_size``."""
        rows = self.join(self.sketches, self.components(), "node", "left").selectExpr(
            "struct(doc_id is null as nameless, doc_id, node) as identity",
            "coalesce(component, node) as component",
        )
        rows = self.stored(rows, "classified")
        clusters = rows.groupBy("component").agg(
            F.min("identity").alias("first"), F.count("*").alias("class_size")
        )
        return self.join(rows, clusters, "component")


def find_near_duplicate_clusters(
    documents: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each row's ``doc_id`` with its cluster's smallest id (``class_id``) and row count (``class_size``).

    Case and punctuation are ignored. A text shorter than one shingle matches only texts with the same words, and a text
    without words matches only its exact duplicates; null is treated as empty. Duplicate rows are all counted.
    ``class_id`` is null only if every id in the cluster is null. Texts of any length are sketched and aligned in full,
    with an alignment band that widens only as needed. Empty input returns no rows, and other columns are ignored.
    """
    clustered = _NearDuplicateSearch(documents, config).classified()
    return clustered.selectExpr(
        "identity.doc_id", "first.doc_id as class_id", "class_size"
    )


def drop_near_duplicates(
    documents: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep exactly one row per cluster, the one with the smallest ``doc_id``, with all its columns.

    Rows that the Bloom filter identifies as singletons aren't shuffled.
    """
    clustered = materialize(
        _NearDuplicateSearch(documents, config).classified(), "classes"
    )
    duplicate_filter = KeyBloomFilter(
        clustered.filter("class_size > 1"), "identity.doc_id"
    )
    doc_id = F.col("doc_id").cast("long")
    identity = F.struct(
        doc_id.isNull().alias("nameless"), doc_id.alias("doc_id"), _node_id()
    ).alias("identity")
    candidates = duplicate_filter.passing(documents, doc_id).select(
        F.struct("*").alias("row"), identity
    )
    canonical_ids = clustered.filter("identity = first").select("identity")
    deduplicated = candidates.dropDuplicates(["identity"]).join(
        canonical_ids, "identity", "left_semi"
    )
    return duplicate_filter.stopped(documents, doc_id).union(
        deduplicated.select("row.*")
    )
