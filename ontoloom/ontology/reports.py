"""Data quality reports for ontology authors."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ontoloom.functions.names import local_name
from ontoloom.functions.text import collapsed, empty_to_null, trimmed
from ontoloom.ontology.headers import is_type_declaration
from ontoloom.ontology.model import SourceModel
from ontoloom.operators.graphs import connected_components
from ontoloom.operators.joins import skew_join
from ontoloom.operators.tables import union_all

# Glossary predicate -> (output column, regex its literals must match, column type).
GLOSSARY_FIELDS = {
    "usageCount": ("usage_count", "[+-]?[0-9]+", "bigint"),
    "relevance": ("relevance", r"[+-]?[0-9]+(\.[0-9]+)?", "double"),
    "approvedAt": (
        "approved_at",
        "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}",
        "timestamp_ntz",
    ),
    "isCurrent": ("is_current", "true|1|false|0", "boolean"),
}


def count_unconverted_elements(source: SourceModel) -> DataFrame:
    """Count the declared elements that conversion omits, per ontology."""
    meta_classes = source.resources.filter("is_class and has_instances").select(
        "ontology_id", "iri"
    )
    individuals = (
        source.triples.filter("p = 'rdf:type' and s_kind = 'iri' and o_kind = 'iri'")
        .selectExpr("ontology_id", "o as iri", "s")
        .transform(skew_join, meta_classes, ["ontology_id", "iri"], "left_semi")
        .distinct()
    )
    class_properties = source.data_properties.selectExpr(
        "ontology_id", "iri", "true as has_class"
    ).distinct()
    properties = source.resources.filter("is_data_property").join(
        class_properties, ["ontology_id", "iri"], "left"
    )
    report_rows = union_all(
        source.requests.filter("namespace is not null").select("ontology_id"),
        meta_classes.select("ontology_id", local_name("iri").alias("meta_class")),
        individuals.selectExpr("ontology_id", "true as is_individual"),
        properties.selectExpr(
            "ontology_id",
            "has_class is null as lacks_class",
            "has_class and is_enumerated as listed",
        ),
    )
    return report_rows.groupBy("ontology_id").agg(
        F.count("meta_class").alias("meta_classes"),
        F.array_join(F.sort_array(F.collect_list("meta_class")), ", ").alias(
            "meta_class_names"
        ),
        F.count_if("is_individual").alias("individuals"),
        F.count_if("lacks_class").alias("properties_without_class"),
        F.count_if("listed").alias("enumerated_properties"),
    )


def build_glossary(triples: DataFrame) -> DataFrame:
    """Return one typed row per named individual. Literals that fail to parse are counted in ``invalid_values``."""
    is_individual = is_type_declaration("owl:NamedIndividual")
    is_label = F.col("p") == "rdfs:label"
    is_field = local_name("p").isin(*GLOSSARY_FIELDS)
    individuals = triples.filter(is_individual).select("ontology_id", "s").distinct()
    statements = (
        triples.filter(
            is_individual | ((F.col("o_kind") == "literal") & (is_label | is_field))
        )
        .transform(skew_join, individuals, ["ontology_id", "s"], "left_semi")
        .select("ontology_id", F.col("s").alias("iri"), "p", trimmed("o").alias("text"))
        .distinct()
    )

    def parse_field(predicate: str, pattern: str, dtype: str) -> Column:
        is_match = (local_name("p") == predicate) & F.col("text").rlike(
            rf"\A(?:{pattern})\z"
        )
        return F.when(is_match, F.col("text").try_cast(dtype))

    values = {
        name: parse_field(predicate, pattern, dtype)
        for predicate, (name, pattern, dtype) in GLOSSARY_FIELDS.items()
    }
    is_invalid = is_field & F.expr(" and ".join(f"{name} is null" for name in values))
    return (
        statements.withColumns(values)
        .groupBy("ontology_id", "iri")
        .agg(
            F.min(F.when(is_label, empty_to_null("text"))).alias("label"),
            *(F.min(name).alias(name) for name in values),
            F.count_if(is_invalid).alias("invalid_values"),
        )
    )


def extract_synonym_terms(classes: DataFrame) -> DataFrame:
    """Return each lowercased synonym with its class count and whether it matches another class's label."""
    lower_synonyms = F.transform("synonyms", lambda synonym: F.lower(synonym))
    # Emit one row per class and synonym, plus a row with a null spelling if the label isn't among the synonyms.
    spellings = F.when(
        F.array_contains(lower_synonyms, F.lower("label")), F.col("synonyms")
    ).otherwise(F.array_append("synonyms", F.lit(None).cast("string")))
    is_synonym = F.col("spelling").isNotNull()
    return (
        classes.withColumn("spelling", F.explode(spellings))
        .groupBy("ontology_id", F.lower(F.coalesce("spelling", "label")).alias("term"))
        .agg(
            F.min("spelling").alias("spelling"),
            F.count_if(is_synonym).alias("class_count"),
            F.min(F.when(is_synonym, F.col("class_iri"))).alias("first_class"),
            F.bool_or(~is_synonym).alias("names_other_class"),
        )
        .filter("class_count > 0")
    )


def find_duplicate_descriptions(triples: DataFrame) -> DataFrame:
    """Find comments shared by multiple resources in an ontology, after collapsing whitespace."""
    comments = triples.filter("p = 'rdfs:comment' and o_kind = 'literal'").select(
        "ontology_id",
        "s",
        collapsed("o").alias("description"),
        F.unhex(F.sha2("o", 256)).alias("spelling"),
    )
    return (
        comments.groupBy("ontology_id", "description")
        .agg(
            F.count_distinct("s").alias("subject_count"),
            F.count_distinct("spelling").alias("spelling_count"),
            F.min("s").alias("first_subject"),
        )
        .filter("subject_count > 1 and description != ''")
    )


def find_class_components(source: SourceModel) -> DataFrame:
    """Return each class's connected component (smallest IRI and size), using object properties as edges."""
    nodes = source.classes.selectExpr("ontology_id", "class_iri as node")
    edges = source.resources.filter("is_object_property").selectExpr(
        "ontology_id", "domain_iri as node", "range_iri as neighbour"
    )
    for endpoint in ("node", "neighbour"):
        edges = skew_join(
            edges,
            nodes.withColumnRenamed("node", endpoint),
            ["ontology_id", endpoint],
            "left_semi",
        )
    return connected_components(nodes, edges, ["ontology_id"]).withColumnRenamed(
        "node", "iri"
    )
