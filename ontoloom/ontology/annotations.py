"""Free-form metadata of classes and properties: annotations and enumeration values."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ontoloom.functions.text import collapsed, folded, trimmed
from ontoloom.operators.joins import skew_join
from ontoloom.operators.tables import union_all, with_defaults

# Annotations that are listed first, in this order. The rest are sorted by name.
LEADING_ANNOTATIONS = {
    "class": """label classId subjectArea classRootDomain classParentDomain sidClass classBusinessGrain
        classNaturalGrain primaryKey classHierarchyName classHierarchyLevel classType physicalClassName""".split(),
    "property": """dataPropertyId physicalDataPropertyName subjectArea sqlDataType classification
        aggregationAllowedFlag measureClassification timeRole mandatoryOptionalInd synonyms glossaryTerm
        businessRule enumerationValues""".split(),
}

# Request options that control which metadata is included.
METADATA_OPTIONS = [
    "property_descriptions",
    "property_annotations",
    "annotation_exclude",
]

_ELEMENT_KEY = ["ontology_id", "iri"]


def value_lists(members: DataFrame, resources: DataFrame) -> DataFrame:
    """Concatenate each enumeration's distinct values into one string, sorted case-insensitively.

    Falls back to a ``stated_list`` in ``members`` if the enumeration has no values.
    """
    permitted = resources.filter("is_permitted")
    member_names = permitted.selectExpr(
        "ontology_id",
        "iri as member",
        "coalesce(enumeration_value, label) as member_name",
    )
    value = F.coalesce("literal", "member_name")
    sorted_values = F.sort_array(
        F.collect_set(
            F.when(value.isNotNull(), F.struct(folded(value), value.alias("value")))
        )
    )
    return (
        skew_join(members, member_names, ["ontology_id", "member"], "left")
        .transform(with_defaults, stated_list="string")
        .groupBy(_ELEMENT_KEY)
        .agg(
            sorted_values["value"].alias("listed"),
            F.min("stated_list").alias("stated_list"),
        )
        .selectExpr(
            *_ELEMENT_KEY,
            "bigint(size(listed)) as value_count",
            "coalesce(nullif(array_join(listed, '; '), ''), stated_list, '') as value_list",
        )
    )


def clean_annotations(annotations: DataFrame, of_classes: bool) -> DataFrame:
    """Collapse each ``value`` to one line, and drop annotations that are blank or excluded by the metadata options."""
    is_excluded = F.array_contains(
        F.transform(F.array_compact("annotation_exclude"), folded), folded("name")
    )
    included = annotations.filter(
        (trimmed("value") != "")
        & (F.col("property_annotations") | of_classes)
        & ~is_excluded
    )
    return included.withColumn("value", collapsed("value")).drop(*METADATA_OPTIONS)


def annotation_rank(leading_names: Column) -> Column:
    """Build a sort key that orders the annotations in ``leading_names`` first, then the rest by ``name``."""
    position = F.coalesce(
        F.nullifzero(F.array_position(leading_names, F.col("name"))),
        F.size(leading_names) + 1,
    )
    return F.struct(position.alias("place"), "name")


def build_class_annotations(annotations: DataFrame, labels: DataFrame) -> DataFrame:
    """Build candidate class annotations. A class's label is included unless it has an explicit ``label`` annotation."""
    return union_all(
        annotations.filter("name != 'synonyms'"),
        labels.selectExpr(*_ELEMENT_KEY, "'label' name", "label value"),
    )


def build_data_property_annotations(
    annotations: DataFrame, members: DataFrame, resources: DataFrame
) -> DataFrame:
    """Build candidate data property annotations. Enumeration members override an explicit ``enumerationValues``."""
    is_list = F.col("name") == "enumerationValues"
    candidates = union_all(
        members,
        annotations.filter(is_list).selectExpr(*_ELEMENT_KEY, "value as stated_list"),
    )
    enumerations = value_lists(candidates, resources).selectExpr(
        *_ELEMENT_KEY, "'enumerationValues' as name", "value_list as value"
    )
    return union_all(annotations.filter(~is_list), enumerations)


def get_element_annotations(
    annotations: DataFrame, elements: DataFrame, requests: DataFrame, kind: str
) -> DataFrame:
    """Return the cleaned ``annotations`` for ``elements`` of the given ``kind`` (``class`` or ``property``)."""
    matched = annotations.join(elements, _ELEMENT_KEY, "left_semi").withColumn(
        "kind", F.lit(kind)
    )
    return clean_annotations(
        skew_join(
            matched, requests.select("ontology_id", *METADATA_OPTIONS), "ontology_id"
        ),
        kind == "class",
    )


def with_display_order(annotations: DataFrame) -> DataFrame:
    """Add ``pos``, each annotation's display position within its element."""
    class_order, property_order = (
        F.lit(LEADING_ANNOTATIONS[kind]) for kind in ("class", "property")
    )
    leading_names = F.when(F.col("kind") == "class", class_order).otherwise(
        property_order
    )
    element_window = Window.partitionBy("ontology_id", "kind", "iri").orderBy(
        annotation_rank(leading_names)
    )
    return annotations.withColumn("pos", F.row_number().over(element_window))
