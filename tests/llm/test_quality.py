"""Tests for quality filtering: statistics against reference counts, and the classifier on held-out rows."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from ontoloom.llm import queries
from ontoloom.llm.quality import (
    QualityModel,
    assess_quality,
    drop_low_quality,
    fit_quality_model,
    fit_platt_scaling,
)
from ontoloom.sources.tables import Tables
from tests.helpers import assert_same_rows, collect_dicts, read_rows, collect_tuples
from tests.llm.corpus import documents, odd_rows, generate_text


def _reference_quality_counts(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^ \t-\r]", line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    num_symbols, fails_rules = sum(map(text.count, "#*$%&|<>")), len(
        words
    ) < 50 or 100 * len(repeated_positions) > 50 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        fails_rules,
    )


def test_statistics_match_reference_counts(spark):
    rng, parts = random.Random(10), [
        "a",
        "b",
        "𠮷",
        "<é>",
        "\xa0",
        "\x1c",
        "#",
        *" \n" * 3,
        *"\t\r\v\f",
    ]
    texts = [
        "".join(rng.choices(parts, k=rng.choice([1, 4, 30, 300]))) for _ in range(800)
    ]
    rows = [
        *enumerate(
            [
                *texts,
                generate_text(1, 49),
                generate_text(1, 50),
                generate_text(2, 100_000),
            ]
        ),
        *odd_rows(),
    ]
    scored_df = assess_quality(documents(spark, rows), QualityModel())
    expected = [
        (
            doc_id,
            *_reference_quality_counts(text),
            not _reference_quality_counts(text)[-1],
        )
        for doc_id, text in rows
    ]
    assert_same_rows(scored_df.drop("probability", "grade"), expected)


def test_platt_scaling_recovers_true_coefficients():
    rng = np.random.default_rng(11)
    margins = rng.normal(0, 8, 20_000)
    labels = rng.random(len(margins)) < 1 / (1 + np.exp(-(0.3 * margins - 1)))
    assert fit_platt_scaling(margins, labels) == pytest.approx((0.3, -1), abs=0.06)


def test_classifier_is_accurate_and_calibrated_on_held_out_rows(spark, data_root):
    tables = Tables(spark, str(data_root / "sf0.1"))
    model = fit_quality_model(
        tables["documents"], tables["labels"].filter("doc_id % 2 = 0"), max_rows=1500
    )
    held_out_df = tables["labels"].filter("doc_id % 2 = 1")
    scored_df = assess_quality(
        tables["documents"].join(held_out_df, "doc_id"), model
    ).filter("not base_failed")
    labels, predictions, probabilities = np.transpose(
        collect_tuples(
            scored_df.join(held_out_df, "doc_id"), "quality", "kept", "probability"
        )
    )
    assert (
        predictions[labels == 1].mean() > 0.99 and predictions[labels == 0].mean() < 0.1
    )
    assert ((probabilities - labels) ** 2).mean() < 0.01 and abs(
        probabilities.mean() - labels.mean()
    ) < 0.015


def test_filtering_tolerates_noisy_labels_and_preserves_columns(spark):
    # Every fourth document is synthetic low-quality text.
    rows = [
        (
            doc_id,
            (
                generate_text(doc_id).replace(" ", " | ")
                if doc_id % 4 == 0
                else generate_text(doc_id)
            ),
        )
        for doc_id in range(120)
    ] + odd_rows()
    labels = [(doc_id, int(doc_id % 4 > 0)) for doc_id in range(80)]
    labels += [(0, 1), (1, 1), (90, None), (None, 0), (777, 0), (9000, 0)]
    input_df = documents(spark, rows)
    model = fit_quality_model(
        input_df, spark.createDataFrame(labels, "doc_id long, quality int")
    )
    expected = [
        row
        for row in collect_tuples(input_df)
        if not _reference_quality_counts(row[1])[-1] and "|" not in row[1]
    ]
    assert_same_rows(drop_low_quality(input_df, model), expected)


@pytest.mark.parametrize(
    ("rows", "labels"),
    [([], []), (odd_rows(), []), (odd_rows(), [(8999, 0), (8998, 0)])],
)
def test_falls_back_to_rules_without_usable_training_data(spark, rows, labels):
    input_df = documents(spark, rows)
    model = fit_quality_model(
        input_df, spark.createDataFrame(labels, "doc_id long, quality int")
    )
    assert_same_rows(
        drop_low_quality(input_df, model),
        [
            row
            for row in collect_tuples(input_df)
            if not _reference_quality_counts(row[1])[-1]
        ],
    )


def test_sample_data_statistics_match_reference_counts(spark, data_root):
    actual = collect_dicts(queries.document_quality(spark, str(data_root / "sf0.001")))
    expected = [
        (row["doc_id"], *_reference_quality_counts(row["text"]))
        for row in read_rows(data_root / "sf0.001", "documents")
    ]
    assert_same_rows([tuple(row.values())[:7] for row in actual], expected)
    assert not any(row["kept"] and row["base_failed"] for row in actual)
