"""Tests for chaining operators without intermediate writes. The email addresses and the password are fake."""

from functools import partial, reduce
from itertools import permutations

import pytest

from ontoloom.llm.credentials import find_secrets, mask_secrets
from ontoloom.llm.decontamination import drop_contaminated
from ontoloom.llm.exact_duplicates import drop_exact_duplicates
from ontoloom.llm.lexical_search import rank_documents
from ontoloom.llm.near_duplicates import drop_near_duplicates
from ontoloom.llm.personal_data import mask_personal_data
from ontoloom.llm.quality import QualityModel, assess_quality, drop_low_quality
from tests.helpers import assert_same_rows, collect_tuples
from tests.llm.corpus import documents, generate_text

_ROWS = [
    (1, f"{generate_text(1)} sam@example.org pwd='Tr0ub#dor'"),
    (2, generate_text(2)),
    (3, "too short"),
    (4, None),
]
_filter_by_quality = partial(drop_low_quality, model=QualityModel())


@pytest.mark.parametrize(
    "steps", list(permutations([mask_personal_data, mask_secrets, _filter_by_quality]))
)
def test_masking_and_filtering_in_any_order(spark, steps):
    result_df = reduce(lambda df, step: step(df), steps, documents(spark, _ROWS))
    assert_same_rows(
        result_df.select("doc_id", "text"),
        [(1, f"{generate_text(1)} [EMAIL] pwd='[LITERAL]'"), _ROWS[1]],
    )


def test_reports_on_masked_texts_can_be_filtered(spark):
    input_df = documents(spark, _ROWS)
    quality_df = assess_quality(mask_personal_data(input_df), QualityModel())
    assert_same_rows(
        quality_df.filter("kept").select("doc_id", "n_words"), [(1, 122), (2, 120)]
    )
    assert collect_tuples(
        find_secrets(mask_personal_data(_filter_by_quality(input_df))).filter(
            "size(spans) > 0"
        ),
        "doc_id",
    ) == [(1,)]


def test_corpus_level_operators_can_be_chained(spark):
    rows = [
        (1, f"{generate_text(1)} a@example.org"),
        (2, f"{generate_text(1)} b@example.org"),
        (3, generate_text(1, 115)),
        (4, generate_text(4)),
    ]
    items_df = documents(spark, [(1, generate_text(4, 30))]).withColumnRenamed(
        "doc_id", "item_id"
    )
    deduplicated_df = drop_near_duplicates(
        drop_exact_duplicates(mask_personal_data(documents(spark, rows)))
    )
    assert collect_tuples(
        rank_documents(drop_contaminated(deduplicated_df, items_df), items_df), "doc_id"
    ) == [(2,)]
