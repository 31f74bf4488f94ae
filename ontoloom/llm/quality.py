"""Filter documents by quality using two heuristic rules and a calibrated classifier.

The rules reject texts that are too short or too repetitive. The rest are classified by logistic regression on hashed
word and character n-grams. The model is trained on a bounded sample of labelled rows and calibrated with Platt scaling
on a held-out split. Scoring is a single pass over Arrow batches with no shuffle.
"""

from collections.abc import Iterator
from dataclasses import astuple, dataclass, field
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ontoloom.llm.batches import (
    with_evaluation_barrier,
    hash_ngrams,
    runs,
    sanitize_text,
    iter_windows,
    word_hashes,
)
from ontoloom.llm.text_statistics import STATISTICS, compute_text_statistics
from ontoloom.operators.tables import flat_map_batches, expand_rows

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
KEEP_PROBABILITY = 0.5
HIGH_PROBABILITY = 0.9
MAX_TRAINING_ROWS = 6_000
MAX_TRAINING_VALUES = 16_000_000

FEATURE_BITS = 17
WORD_GRAMS = (1, 2)
CHARACTER_GRAMS = (1, 2, 3)

_WINDOW_SIZE = 1 << 17
_EPOCHS = 6
_MIN_STEPS = 5_000
_LEARNING_RATE = 10.0
# Initial AdaGrad accumulator. Limits the step size of rare features, which would otherwise overfit individual texts.
_DAMPING = 0.01
_CALIBRATION_SPLIT_DIVISOR = 5
_ASSESSMENT_SCHEMA = ", ".join(
    [
        *(f"{name} long" for name in STATISTICS),
        "base_failed boolean",
        "probability double",
    ]
)


def _extract_ngram_features(texts: pa.Array) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the hashed n-gram features of ``texts`` in chunks of ``(rows, features, offsets, values)``.

    The features between consecutive offsets belong to one row, and each contributes that row's value. The value is
    1 / text length, so each feature sums to a relative frequency and scores are comparable across text lengths.
    """
    hashes, word_offsets = word_hashes(texts)
    code_points = [
        np.frombuffer(text.encode("utf-32-le"), np.uint32) for text in texts.to_pylist()
    ]
    for sequences, ngram_sizes in (
        (np.split(hashes, word_offsets[1:-1]), WORD_GRAMS),
        (code_points, CHARACTER_GRAMS),
    ):
        lengths = np.array([len(tokens) for tokens in sequences])
        max_ngram_size = max(ngram_sizes)
        for rows, tokens, valid_mask, offsets in iter_windows(
            sequences, np.zeros(max_ngram_size - 1, np.uint64), _WINDOW_SIZE
        ):
            for ngram_size in ngram_sizes:
                ngram_hashes = hash_ngrams(
                    tokens[max_ngram_size - ngram_size :], ngram_size
                )
                features = (
                    ngram_hashes[valid_mask[: len(ngram_hashes)]] >> 64 - FEATURE_BITS
                ).view(np.int64)
                yield rows, features, offsets, 1 / lengths[rows]


def _fails_heuristic_rules(statistics: dict[str, np.ndarray]) -> np.ndarray:
    word_counts = statistics["n_words"]
    return (word_counts < MIN_WORDS) | (
        100 * statistics["n_repeat_words"] > MAX_REPEATED_PERCENT * word_counts
    )


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margins))


@dataclass(frozen=True)
class QualityModel:
    """Calibrated logistic regression over hashed features. The untrained default predicts 0.5 for every text."""

    weights: np.ndarray = field(default_factory=lambda: np.zeros(1 << FEATURE_BITS))
    intercept: float = 0.0

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is of good quality, given that it passes the heuristic rules."""
        margins = np.full(len(texts), self.intercept)
        for rows, features, offsets, values in _extract_ngram_features(texts):
            np.add.at(
                margins,
                rows,
                np.add.reduceat(self.weights[features], offsets[:-1]) * values,
            )
        return _sigmoid(margins)


def fit_platt_scaling(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit the slope and offset that map held-out margins to log-odds (Platt, 1999) using a damped Newton's method.

    A weak prior keeps the slope near 1 and the offset near 0 when there are few rows.
    """
    targets = np.where(
        labels, (labels.sum() + 1) / (labels.sum() + 2), 1 / ((~labels).sum() + 2)
    )
    inputs = np.column_stack([margins, np.ones(len(margins))])
    prior = np.array([1.0, 0.0])

    def loss(params: np.ndarray) -> float:
        return (
            np.logaddexp(0, inputs @ params) - targets * (inputs @ params)
        ).sum() + ((params - prior) ** 2).sum() / 2

    params = prior
    for _ in range(50):
        probabilities = _sigmoid(inputs @ params)
        hessian = inputs.T * (probabilities * (1 - probabilities)) @ inputs + np.eye(2)
        step = np.linalg.solve(
            hessian, inputs.T @ (probabilities - targets) + params - prior
        )
        params = min((params - step / 2**halvings for halvings in range(12)), key=loss)
    return float(params[0]), float(params[1])


class _TrainingExample(NamedTuple):
    good: bool
    features: np.ndarray
    values: np.ndarray


def _vectorize_text(text: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the sparse feature vector of a single text as ``(indices, values)``."""
    dense_vector = np.zeros(1 << FEATURE_BITS, np.float32)
    for _, features, _, values in _extract_ngram_features(text):
        np.add.at(dense_vector, features, np.float32(values[0]))
    indices = np.flatnonzero(dense_vector > 0)
    return indices.astype(np.int32), dense_vector[indices]


def _fit_logistic_regression(
    training_set: list[_TrainingExample], calibration_set: list[_TrainingExample]
) -> QualityModel:
    """Minimise the logistic loss with AdaGrad (Duchi, Hazan and Singer, 2011), then calibrate."""
    if len({example.good for example in training_set}) < 2:
        return QualityModel()
    weights = np.zeros((1 << FEATURE_BITS) + 1)
    squared_gradient_sums = np.full((1 << FEATURE_BITS) + 1, _DAMPING)
    num_steps = max(_EPOCHS * len(training_set), _MIN_STEPS)
    for step in np.random.default_rng(0).permutation(num_steps):
        label, features, values = training_set[step % len(training_set)]
        # The last weight is the intercept.
        features, values = np.append(features, -1), np.append(values, 1)
        gradient = (_sigmoid((weights[features] * values).sum()) - label) * values
        squared_gradient_sums[features] += gradient**2
        weights[features] -= (
            _LEARNING_RATE * gradient / np.sqrt(squared_gradient_sums[features])
        )

    margins = np.array(
        [
            (weights[features] * values).sum() + weights[-1]
            for _, features, values in calibration_set
        ]
    )
    label = np.array([example.good for example in calibration_set])
    slope, offset = (
        fit_platt_scaling(margins, label)
        if 0 < label.sum() < len(label)
        else (1.0, 0.0)
    )
    return QualityModel(weights[:-1] * slope, weights[-1] * slope + offset)


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    max_rows: int = MAX_TRAINING_ROWS,
    max_values: int = MAX_TRAINING_VALUES,
) -> QualityModel:
    """Train a quality model from ``labels``, which maps each ``doc_id`` to a ``quality`` of 0 or 1.

    Labelled documents are sampled in id hash order, capped at ``max_rows`` rows and ``max_values`` feature values to
    bound the memory of the single training task. A fifth of the sample is held out for calibration. Null labels and
    labels with no matching document are ignored. Rows are deduplicated by id, taking the minimum label and maximum
    text. Unless examples of both classes pass the heuristic rules, the model defers entirely to those rules.
    """

    def vectorize_batches(batches):
        for chunk in runs(batches):
            for row in np.flatnonzero(
                ~_fails_heuristic_rules(compute_text_statistics(chunk["text"]))
            ):
                features, values = _vectorize_text(chunk["text"][row : row + 1])
                yield chunk["turn"][row].as_py(), chunk["good"][
                    row
                ].as_py(), features.tobytes(), values.tobytes()

    def fit_partition(vectors):
        training_set = []
        calibration_set = []
        total_values = 0
        for id_hash, label, features, values in vectors:
            example = _TrainingExample(
                label,
                np.frombuffer(features, np.int32),
                np.frombuffer(values, np.float32),
            )
            if (total_values := total_values + len(example.values)) <= max_values:
                (
                    training_set
                    if id_hash % _CALIBRATION_SPLIT_DIVISOR
                    else calibration_set
                ).append(example)
        yield astuple(_fit_logistic_regression(training_set, calibration_set))

    valid_labels = (
        labels.filter("quality in (0, 1)")
        .groupBy("doc_id")
        .agg((F.min("quality") == 1).alias("good"))
    )
    sampled_labels = (
        valid_labels.join(documents.select("doc_id"), "doc_id", "left_semi")
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_rows)
    )
    labelled_documents = (
        documents.select("doc_id", sanitize_text())
        .join(F.broadcast(sampled_labels), "doc_id")
        .groupBy(F.xxhash64("doc_id").alias("turn"), "good")
        .agg(F.max("text").alias("text"))
    )
    vectors = flat_map_batches(
        labelled_documents,
        vectorize_batches,
        "turn long, good boolean, features binary, values binary",
    )
    model_params = expand_rows(
        vectors.repartition(1).sortWithinPartitions("turn"),
        fit_partition,
        "weights array<double>, bias double",
    )
    return next(
        (
            QualityModel(np.array(weights), bias)
            for weights, bias in model_params.collect()
        ),
        QualityModel(),
    )


def _build_assessment_column(documents: DataFrame, model: QualityModel) -> Column:
    broadcast_params = documents.sparkSession.sparkContext.broadcast(
        (model.weights, model.intercept)
    )

    @F.arrow_udf(_ASSESSMENT_SCHEMA)
    def assess_texts(texts: pa.Array) -> pa.Array:
        assessments = []
        for chunk in runs([pa.record_batch({"text": texts})], _WINDOW_SIZE):
            statistics = compute_text_statistics(chunk["text"])
            probabilities = (
                QualityModel(*broadcast_params.value)
                .probabilities(chunk["text"])
                .round(6)
            )
            columns = {
                **statistics,
                "base_failed": _fails_heuristic_rules(statistics),
                "probability": probabilities,
            }
            assessments.append(pa.record_batch(columns))
        return pa.concat_batches(assessments).to_struct_array()

    # Marked nondeterministic only to stop Spark from re-evaluating the UDF for each field that a filter reads.
    return assess_texts.asNondeterministic()(sanitize_text())


def _passes_quality_filter(assessment: Column) -> Column:
    return ~assessment["base_failed"] & (assessment["probability"] >= KEEP_PROBABILITY)


def assess_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Return each row's ``doc_id`` with its :mod:`~ontoloom.llm.text_statistics` and quality assessment.

    ``base_failed`` is true if the text fails a heuristic rule, as null and empty texts do. ``kept`` is true if it
    passes the rules and its ``probability`` is at least ``KEEP_PROBABILITY``. ``grade`` is ``high`` or ``medium`` for
    kept rows and ``low`` otherwise. Rows are processed independently, so duplicate rows and null ids are preserved, and
    empty input gives empty output. Long texts are scored in full, one window at a time. Other columns are ignored.
    """
    assessment = F.col("verdict")
    grade = (
        F.when(~_passes_quality_filter(assessment), "low")
        .when(assessment["probability"] >= HIGH_PROBABILITY, "high")
        .otherwise("medium")
    )
    texts = with_evaluation_barrier(documents.select("doc_id", "text"))
    return texts.select(
        "doc_id", _build_assessment_column(documents, model).alias("verdict")
    ).select(
        "doc_id",
        *(assessment[name].alias(name) for name in (*STATISTICS, "base_failed")),
        _passes_quality_filter(assessment).alias("kept"),
        assessment["probability"].alias("probability"),
        grade.alias("grade"),
    )


def drop_low_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Return the rows that :func:`assess_quality` marks as ``kept``, with all their original columns."""
    assessed_documents = with_evaluation_barrier(documents).select(
        F.struct("*").alias("row"),
        _build_assessment_column(documents, model).alias("verdict"),
    )
    return assessed_documents.filter(_passes_quality_filter(F.col("verdict"))).select(
        "row.*"
    )
