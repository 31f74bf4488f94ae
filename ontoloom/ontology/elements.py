"""Extract classes, data properties and object properties."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ontoloom.functions.names import local_name, safe_identifier
from ontoloom.functions.text import parse_delimited_list, empty_to_null, replaced
from ontoloom.functions.types import declared_type
from ontoloom.operators.joins import skew_join
from ontoloom.operators.tables import union_all

_SQL_IDENTIFIER_PATTERN = r"[\p{L}\p{N}_$#]++"
_QUALIFIED_COLUMN_PATTERN = rf"\s*+(?:{_SQL_IDENTIFIER_PATTERN}\.)*?({_SQL_IDENTIFIER_PATTERN})\.({_SQL_IDENTIFIER_PATTERN})\s*+"
_JOIN_CONDITION_PATTERN = (
    rf"(?U)\A{_QUALIFIED_COLUMN_PATTERN}={_QUALIFIED_COLUMN_PATTERN}\z"
)
JOIN_PARTS = ["left_table", "left_column", "right_table", "right_column"]


def _label_or_local_name() -> Column:
    return F.coalesce("label", local_name("iri")).alias("label")


def extract_classes(resources: DataFrame) -> DataFrame:
    """Extract the domain classes. Classes with instances describe the ontology itself and are excluded."""
    return resources.filter("is_class and not has_instances").select(
        "ontology_id",
        F.col("iri").alias("class_iri"),
        local_name("iri").alias("local_name"),
        _label_or_local_name(),
        "comment",
        "physical_table",
        "subject_area",
        parse_delimited_list("primary_key", "[,+]").alias("primary_key"),
        parse_delimited_list("synonyms", ";").alias("synonyms"),
    )


def extract_class_labels(resources: DataFrame) -> DataFrame:
    """Return the ``label`` of each class (``iri``) that has no explicit ``label`` annotation."""
    return resources.filter("is_class and not annotates_label").select(
        "ontology_id", "iri", _label_or_local_name()
    )


def extract_data_properties(
    resources: DataFrame, classes: DataFrame, domains: DataFrame
) -> DataFrame:
    """Return one row per data property and domain class. Only multi-domain properties are joined to ``domains``."""
    properties = resources.filter("is_data_property").select(
        "ontology_id",
        "iri",
        _label_or_local_name(),
        "physical_name",
        "sql_type",
        "comment",
        F.regexp_replace(local_name("range"), r"\Axsd:", "").alias("xsd_range"),
        "first_domain",
        "last_domain",
    )
    single_domain = properties.filter("first_domain = last_domain").withColumn(
        "class_iri", F.col("first_domain")
    )
    multi_domain = skew_join(
        domains, properties.filter("first_domain < last_domain"), ["ontology_id", "iri"]
    )
    property_domains = union_all(multi_domain.distinct(), single_domain).drop(
        "first_domain", "last_domain"
    )
    class_properties = skew_join(
        property_domains, classes, ["ontology_id", "class_iri"], "left_semi"
    )
    return class_properties.withColumn(
        "declared_type", declared_type(F.col("xsd_range"))
    )


def derive_relationship_name(range_name_col: str) -> Column:
    """Derive a name from ``local_name`` by stripping the range suffix: ``Van_Uses_Depot`` becomes ``VanUses``."""
    suffix = f"'_' || {range_name_col}"
    stem = F.expr(f"""if(endswith(local_name, {suffix}) and local_name != {suffix},
               left(local_name, length(local_name) - length({suffix})), local_name)""")
    return safe_identifier(replaced(stem, {"_": ""}), "Rel")


def extract_object_properties(resources: DataFrame, classes: DataFrame) -> DataFrame:
    """Object properties with the parts of their join condition and the ``base_name`` of their relationship."""
    ranges = classes.selectExpr(
        "ontology_id", "class_iri as range_iri", "local_name as range_name"
    )
    properties = with_join_parts(resources).transform(
        skew_join, ranges, ["ontology_id", "range_iri"], "left"
    )
    return properties.withColumn(
        "base_name", derive_relationship_name("range_name")
    ).drop("range_name")


def with_join_parts(resources: DataFrame) -> DataFrame:
    """Return object properties with ``join_status`` and the tables and columns parsed from ``a.x = b.y`` conditions."""
    condition = F.col("join_condition")
    is_parseable = condition.rlike(_JOIN_CONDITION_PATTERN)
    return resources.filter("is_object_property").select(
        "ontology_id",
        "iri",
        local_name("iri").alias("local_name"),
        _label_or_local_name(),
        "domain_iri",
        "range_iri",
        "join_condition",
        "cardinality",
        "comment",
        F.when(is_parseable, "parsed")
        .when(~is_parseable, "unparseable")
        .otherwise("missing")
        .alias("join_status"),
        *(
            empty_to_null(
                F.regexp_extract(condition, _JOIN_CONDITION_PATTERN, group)
            ).alias(name)
            for group, name in enumerate(JOIN_PARTS, 1)
        ),
    )
