"""Compression-based language identification: predict the language whose PPM model encodes a text in the fewest bits.

Byte n-grams in the training texts are counted in Spark with map-side aggregation. The counts are used to build one
static :mod:`~ontoloom.llm.context_tree` per language. Each text is then scored in full, in one pass with no shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ontoloom.llm.batches import sliding_uint64, runs, sanitize_text, iter_windows
from ontoloom.llm.context_tree import (
    MAX_ORDER,
    ContextTreeLevel,
    compute_code_lengths,
    build_context_tree,
)
from ontoloom.operators.joins import skew_join
from ontoloom.storage.scratch import materialize

ORDER = 3
TRAINING_BYTES = 64 << 20
# The whole model is broadcast to every task, so models with more n-grams than this are rejected.
LARGEST_MODEL = 10_000_000
UNDETERMINED = "und"

# Start-of-text padding. This byte never occurs in valid UTF-8.
_START_BYTE = 0xFF
_MAX_BUFFERED_COUNTS_PER_TASK = 1_000_000


@dataclass(frozen=True)
class LanguageModel:
    """One context tree per language, each using up to ``order`` bytes of context."""

    order: int
    trees: dict[str, list[ContextTreeLevel]]


def _iter_ngrams(
    texts: pa.Array, order: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the n-gram ending at each byte of ``texts``, in batches of ``(rows, ngrams, offsets)``."""
    encoded = (
        np.frombuffer(text, np.uint8) for text in texts.cast(pa.binary()).to_pylist()
    )
    for rows, data, positions, offsets in iter_windows(
        encoded, np.full(order, _START_BYTE, np.uint8)
    ):
        packed = sliding_uint64(data)[positions].byteswap(inplace=True) >> 8 * (
            7 - order
        )
        yield rows, packed.view(np.int64) | 1 << 8 * (order + 1), offsets


def count_ngrams(examples: DataFrame, order: int) -> DataFrame:
    """Return the ``count`` of each n-gram (``gram``) of 1 to ``order + 1`` bytes, per ``lang``."""

    def merge_counts(counts: list[pa.Table]) -> pa.Table:
        sums = (
            pa.concat_tables(counts)
            .group_by(["lang", "gram"], use_threads=False)
            .aggregate([("count", "sum")])
        )
        return sums.rename_columns({"count_sum": "count"})

    def count_partition(batches):
        buffer = []
        for batch in runs(batches):
            for language in batch["lang"].unique():
                for _, ngrams, _ in _iter_ngrams(
                    batch["text"].filter(pc.equal(batch["lang"], language)), order
                ):
                    ngrams, counts = np.unique(ngrams, return_counts=True)
                    buffer.append(
                        pa.table(
                            {
                                "lang": pa.repeat(language, len(ngrams)),
                                "gram": ngrams,
                                "count": counts,
                            }
                        )
                    )
            if sum(map(len, buffer)) > _MAX_BUFFERED_COUNTS_PER_TASK:
                yield from merge_counts(buffer).to_batches()
                buffer = []
        if buffer:
            yield from merge_counts(buffer).to_batches()

    max_order_counts = examples.mapInArrow(
        count_partition, "lang string, gram long, count long"
    )
    suffixes = ", ".join(
        f"gram & {(1 << 8 * length) - 1} | {1 << 8 * length}"
        for length in range(1, order + 2)
    )
    return (
        max_order_counts.withColumn("gram", F.explode(F.expr(f"array({suffixes})")))
        .groupBy("lang", "gram")
        .agg(F.sum("count").alias("count"))
    )


def _sample_training_data(examples: DataFrame, training_bytes: int | None) -> DataFrame:
    """Return the labelled texts, downsampling each language to about ``training_bytes`` but at least one text."""
    texts = examples.filter("lang is not null and text != ''").select(
        F.col("lang").cast("string"), sanitize_text()
    )
    if training_bytes is None:
        return texts
    uniform_hash = F.xxhash64("text") / 2.0**64 + 0.5
    sample_fraction = F.greatest(
        training_bytes / F.sum(F.octet_length("text")), F.min(uniform_hash)
    )
    sample_fractions = materialize(
        texts.groupBy("lang").agg(sample_fraction.alias("share")), "shares"
    )
    return (
        skew_join(texts, sample_fractions, "lang")
        .filter(uniform_hash <= F.col("share"))
        .drop("share")
    )


def fit_language_model(
    examples: DataFrame, order: int = ORDER, training_bytes: int | None = TRAINING_BYTES
) -> LanguageModel:
    """Fit a model on the rows that have both ``text`` and ``lang``. Duplicate rows are counted individually.

    A language with more than ``training_bytes`` of text is downsampled to about that size by hash-based sampling of
    whole texts; pass None to disable sampling. Counts are not pruned, and languages are trained independently.
    Raises ``ValueError`` if the model would have more than ``LARGEST_MODEL`` n-grams.
    """
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"the order must be from 0 to {MAX_ORDER}")
    ngram_counts = materialize(
        count_ngrams(_sample_training_data(examples, training_bytes), order), "grams"
    )
    if (size := ngram_counts.count()) > LARGEST_MODEL:
        raise ValueError(
            f"a model of {size:,} grams is too large to share; lower training_bytes or the order"
        )
    counts_table = ngram_counts.toArrow()
    by_language = counts_table.group_by("lang", use_threads=False).aggregate(
        [("gram", "list"), ("count", "list")]
    )
    trees = {
        language.as_py(): build_context_tree(
            ngrams.values.to_numpy(), counts.values.to_numpy()
        )
        for language, ngrams, counts in zip(
            by_language["lang"], by_language["gram_list"], by_language["count_list"]
        )
    }
    return LanguageModel(
        order, {language: trees[language] for language in sorted(trees)}
    )


def compute_text_code_lengths(
    texts: pa.Array, trees: list[list[ContextTreeLevel]], order: int
) -> np.ndarray:
    """Return the code length of each text (rows) under each tree (columns), scoring distinct n-grams once per batch."""
    bits = np.zeros((len(texts), len(trees)))
    for rows, ngrams, offsets in _iter_ngrams(texts, order):
        dictionary_array = pa.array(ngrams).dictionary_encode()
        distinct_ngrams = dictionary_array.dictionary.to_numpy()
        inverse_indices = dictionary_array.indices.to_numpy()
        sort_indices = np.argsort(distinct_ngrams)
        inverse_indices = np.argsort(sort_indices)[inverse_indices]
        for i, tree in enumerate(trees):
            byte_code_lengths = compute_code_lengths(
                tree, distinct_ngrams[sort_indices]
            )[inverse_indices]
            np.add.at(
                bits[:, i], rows, np.add.reduceat(byte_code_lengths, offsets[:-1])
            )
    return bits


def identify_language(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict each row's language from its text alone, returning ``doc_id``, ``lang_pred``, ``score`` and ``bits_per_byte``.

    The score is the language's posterior probability under a uniform prior; ties are broken by language name.
    Texts that are null or contain no letters get ``und``, score 0 and null ``bits_per_byte``, as do all texts if the
    model has no languages. Rows are processed independently, so duplicate rows and null ids are preserved, and empty
    input returns no rows. Texts of any length are scored in full, one window at a time. Other columns are ignored.
    """
    languages = pa.array(list(model.trees), pa.string())
    order = model.order
    broadcast_trees = documents.sparkSession.sparkContext.broadcast(
        [list(map(tuple, tree)) for tree in model.trees.values()]
    )

    def predict_batches(batches):
        for batch in runs(batches):
            bits = compute_text_code_lengths(
                batch["text"], broadcast_trees.value or [[]], order
            )
            min_bits = bits.min(axis=1)
            byte_lengths = pc.binary_length(batch["text"]).to_numpy()
            is_undetermined = ~pc.match_substring_regex(batch["text"], r"\pL").to_numpy(
                False
            ) | (len(languages) == 0)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "lang_pred": languages.take(
                        pa.array(bits.argmin(axis=1), mask=is_undetermined)
                    ).fill_null(UNDETERMINED),
                    "score": np.where(
                        is_undetermined,
                        0.0,
                        1 / np.exp2(min_bits[:, None] - bits).sum(axis=1),
                    ),
                    "bits_per_byte": pa.array(
                        min_bits / np.maximum(byte_lengths, 1), mask=is_undetermined
                    ),
                }
            )

    texts = documents.select(F.col("doc_id").cast("long"), sanitize_text())
    return texts.mapInArrow(
        predict_batches,
        "doc_id long, lang_pred string, score double, bits_per_byte double",
    )
