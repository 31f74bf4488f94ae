"""Tests for language identification: code lengths against a reference PPM coder, and held-out accuracy."""

import zlib
from collections import Counter, defaultdict
from math import log2

import numpy as np
import pyarrow as pa
import pytest

from ontoloom.llm import language, queries
from ontoloom.llm.batches import iter_windows
from ontoloom.llm.context_tree import compute_code_lengths
from ontoloom.llm.language import (
    fit_language_model,
    identify_language,
    compute_text_code_lengths,
)
from tests.helpers import assert_same_rows, collect_dicts, read_rows
from tests.llm.corpus import documents, odd_rows, generate_text, generate_words

# Training data for two synthetic languages.
_OTHER_LANGUAGE_SYLLABLES = "zh ёж qq ßt yx".split()
_TRAINING_EXAMPLES = [
    ("aa", generate_text(1)),
    ("aa", generate_text(2)),
    ("aa", generate_text(2)),
    ("bb", " ".join(generate_words(3, 200, _OTHER_LANGUAGE_SYLLABLES))),
]


def _model(spark, examples, **options):
    return fit_language_model(
        spark.createDataFrame(examples, "lang string, text string"), **options
    )


def _reference_code_length(training_texts: list[str], text: str, order: int) -> float:
    def iter_byte_contexts(sample: str):
        data = b"\xff" * order + sample.encode()
        for end in range(order, len(data)):
            yield [data[start:end] for start in range(end - order, end + 1)], data[end]

    context_counts, bits = defaultdict(Counter), 0.0
    for contexts, byte in (
        pair for sample in training_texts for pair in iter_byte_contexts(sample)
    ):
        for context in contexts:
            context_counts[context][byte] += 1
    for contexts, byte in iter_byte_contexts(text):
        excluded = set()
        for counts in filter(None, (context_counts[context] for context in contexts)):
            total = sum(
                count for symbol, count in counts.items() if symbol not in excluded
            ) + len(counts)
            bits += log2(total / (counts[byte] or len(counts)))
            if counts[byte]:
                break
            excluded |= set(counts)
        else:
            bits += log2(256 - len(excluded))
    return bits


@pytest.mark.parametrize("order", [0, 3, 6])
def test_code_lengths_match_reference_ppm_coder(spark, order):
    model = _model(spark, _TRAINING_EXAMPLES, order=order)
    texts = [generate_text(2), generate_text(5), "", "ёж kalo 𠮷\x00", "q"]
    expected = [
        [
            _reference_code_length(
                [sample for lang, sample in _TRAINING_EXAMPLES if lang == model_lang],
                text,
                order,
            )
            for model_lang in model.trees
        ]
        for text in texts
    ]
    assert np.allclose(
        compute_text_code_lengths(pa.array(texts), list(model.trees.values()), order),
        expected,
    )


def _tree_to_lists(tree) -> list[list]:
    return [values.tolist() for level in tree for values in level]


def test_spurious_labels_do_not_affect_other_languages(spark):
    baseline_model, noisy_model = (
        _model(spark, _TRAINING_EXAMPLES + [(f"x{n}", "a") for n in range(count)])
        for count in (0, 400)
    )
    assert len(noisy_model.trees) == 402
    assert all(
        _tree_to_lists(noisy_model.trees[lang]) == _tree_to_lists(tree)
        for lang, tree in baseline_model.trees.items()
    )


def test_samples_only_languages_over_training_byte_limit(spark):
    examples = [
        *(("many", chr(0x4E00 + i)) for i in range(1_000)),
        ("one", generate_text(1, 900)),
        ("few", "abc"),
    ]
    full_trees, sampled_trees = (
        _model(spark, examples, training_bytes=limit).trees for limit in (None, 600)
    )
    assert all(
        _tree_to_lists(sampled_trees[lang]) == _tree_to_lists(full_trees[lang])
        for lang in ("one", "few")
    )
    text_counts = [
        sum(gram >> 20 & 0xFFF == 0xFFE for gram in trees["many"][3].grams)
        for trees in (full_trees, sampled_trees)
    ]
    assert text_counts == [1_000, pytest.approx(200, abs=50)]


def test_oversized_model_raises_instead_of_truncating(spark, monkeypatch):
    monkeypatch.setattr(language, "LARGEST_MODEL", 300)
    with pytest.raises(ValueError, match="lower training_bytes"):
        _model(spark, _TRAINING_EXAMPLES)


def test_probabilities_sum_to_one_for_each_context(spark):
    for tree in _model(spark, _TRAINING_EXAMPLES, order=3).trees.values():
        for context in (b"\x01 ka", b"\x01qqz", b"\x01???"):
            grams = int.from_bytes(context) << 8 | np.arange(256)
            assert np.exp2(-compute_code_lengths(tree, grams)).sum() == pytest.approx(1)


def test_windows_yield_each_unit_once_with_preceding_context():
    texts = [np.arange(1, 12), np.arange(0), np.arange(21, 23)]
    actual = []
    for rows, units, start_mask, bounds in iter_windows(
        texts, np.zeros(2, int), size=4
    ):
        starts = np.flatnonzero(start_mask)
        actual += zip(
            np.repeat(rows, np.diff(bounds)), units[starts], units[starts + 2]
        )
    assert actual == [(0, max(unit - 2, 0), unit) for unit in range(1, 12)] + [
        (2, 0, 21),
        (2, 0, 22),
    ]


def test_handles_edge_case_rows_and_ties(spark):
    model = _model(
        spark,
        [
            *_TRAINING_EXAMPLES,
            (None, generate_text(7)),
            ("cc", None),
            ("dd", ""),
            ("ee", _TRAINING_EXAMPLES[-1][1]),
        ],
    )
    rows = [
        *odd_rows(),
        (1, "12 + ٣"),
        (2, generate_text(8, 300_000)),
        (3, " ".join(generate_words(9, 30, _OTHER_LANGUAGE_SYLLABLES))),
    ]
    actual = collect_dicts(identify_language(documents(spark, rows), model))
    predictions_by_id = {
        row["doc_id"]: (row["lang_pred"], row["score"]) for row in actual
    }
    assert Counter(row["doc_id"] for row in actual) == Counter(
        doc_id for doc_id, _ in rows
    )
    assert {
        doc_id
        for doc_id, prediction in predictions_by_id.items()
        if prediction == ("und", 0)
    } == {1, 9000, 9001, 9002, 9003}
    assert [predictions_by_id[doc_id] for doc_id in (2, None, 3)] == [
        ("aa", 1),
        ("aa", 1),
        ("bb", 0.5),
    ]
    assert (
        list(model.trees) == ["aa", "bb", "ee"]
        and identify_language(documents(spark, []), model).isEmpty()
    )


def test_language_is_undetermined_without_training_examples(spark):
    assert_same_rows(
        identify_language(documents(spark, [(1, "word")]), _model(spark, [])),
        [(1, "und", 0.0, None)],
    )


def test_held_out_accuracy_on_sample_data(spark, data_root):
    labels = {
        row["doc_id"]: row["lang"]
        for row in read_rows(data_root / "sf0.01", "documents")
    }
    actual = collect_dicts(queries.document_languages(spark, str(data_root / "sf0.01")))
    assert {row["doc_id"]: row["held_out"] for row in actual} == {
        doc_id: zlib.crc32(b"%d" % doc_id) % 3 == 1 for doc_id in labels
    }
    assert (
        np.mean(
            [
                row["lang_pred"] == labels[row["doc_id"]]
                for row in actual
                if row["held_out"]
            ]
        )
        > 0.99
    )
