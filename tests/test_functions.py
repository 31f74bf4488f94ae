"""Test Spark column expressions against equivalent Python string operations."""

import unicodedata
import uuid
from urllib.parse import quote

import pytest
from pyspark.sql import functions as F

from ontoloom.binding.metadata import FOREIGN_KEY_ANNOTATIONS
from ontoloom.functions import identifiers, names, text, types
from ontoloom.ontology.annotations import LEADING_ANNOTATIONS
from ontoloom.ontology.vocabulary import with_human_name
from ontoloom.sources.definition_text import OBJECT_KINDS
from tests.brute_force import text as brute_force
from tests.brute_force import values as written_out
from tests.helpers import assert_same_rows

_SAMPLES = [
    "",
    " ",
    "\xa0a \r\n b\x85",
    "1 bad name!",
    "__x__y",
    "Größe",
    "a/b#c/d",
    "50% + *~",
    "𠮷",
    " VarChar(9) ",
    "decimal (9)",
]


def _apply_to_values(spark, function, values: list[str]):
    return spark.createDataFrame([(value,) for value in values], "value string").select(
        "value", function(F.col("value"))
    )


@pytest.mark.parametrize(
    ("function", "expected"),
    [
        (text.trimmed, str.strip),
        (text.collapsed, lambda value: " ".join(value.split())),
        (names.local_name, brute_force.tail),
        (names.normal_form, brute_force.normal),
        (
            lambda value: names.safe_identifier(value, "X"),
            lambda value: brute_force.to_identifier(value, "X"),
        ),
        (types.logical_type, brute_force.logical),
        (identifiers.percent_encoded, lambda value: quote(value, safe="")),
        (
            lambda value: identifiers.percent_decode(
                identifiers.percent_encoded(value)
            ),
            str,
        ),
        (
            lambda value: identifiers.stable_id(F.lit("a"), value),
            lambda value: str(uuid.uuid5(identifiers.ID_NAMESPACE, f"a\x1f{value}")),
        ),
    ],
)
def test_expression_matches_python(spark, function, expected):
    assert_same_rows(
        _apply_to_values(spark, function, _SAMPLES),
        [(value, expected(value)) for value in _SAMPLES],
    )


def test_case_folding_of_every_cased_character(spark):
    chars = [
        char
        for char in map(chr, range(0x1F000))
        if unicodedata.category(char) not in ("Cs", "Cn", "Co", "Lo")
    ]
    values = [*chars, "ΟΔΟΣ ΟΔΟΣ", "Straße", "DİYARBAKIR ırmak"]
    assert_same_rows(
        _apply_to_values(spark, text.folded, values),
        [(value, value.casefold()) for value in values],
    )


def test_human_name_acronyms_are_scoped_per_ontology(spark):
    expected = [
        (1, "slaTier2code", "SLA Tier 2 Code"),
        (2, "slaTier2code", "Sla Tier 2 Code"),
        (2, "vATRate", "VAT Rate"),
        (1, "net_rate--EUR", "Net Rate EUR"),
        (1, "備考", ""),
    ]
    names_df = spark.createDataFrame(
        [row[:2] for row in expected], "ontology_id long, name string"
    )
    acronyms_df = spark.createDataFrame(
        [(1, "SLA")], "ontology_id long, acronym string"
    )
    assert_same_rows(with_human_name(names_df, F.col("name"), acronyms_df), expected)


@pytest.mark.parametrize(
    ("function", "expected", "otherwise"),
    [
        (types.logical_type, written_out.LOGICAL_TYPE_OF, lambda name: None),
        (types.declared_type, written_out.DECLARED_TYPE_OF, lambda name: "string"),
        (types.delta_type, written_out.DELTA_TYPE_OF, str.lower),
    ],
)
def test_type_mappings_match_reference(spark, function, expected, otherwise):
    type_mappings = (types.PHYSICAL_TYPES, types.XSD_RANGES, types.SQL_TYPES)
    type_names = {
        *expected,
        "timestamp_ltz",
        "array",
        *(
            name
            for mapping in type_mappings
            for name in " ".join(mapping.values()).split()
        ),
    }
    normalize = str if function is types.declared_type else str.lower
    actual_df = spark.createDataFrame(type_names, "string").select(
        "value", function(F.col("value"))
    )
    assert dict(actual_df.collect()) == {
        name: expected.get(normalize(name), otherwise(name)) for name in type_names
    }


def test_annotation_order_and_object_kinds_match_reference():
    assert (
        LEADING_ANNOTATIONS | {"fk": list(FOREIGN_KEY_ANNOTATIONS)}
        == written_out.LEADING_ANNOTATIONS
    )
    assert OBJECT_KINDS == written_out.OBJECT_KINDS
