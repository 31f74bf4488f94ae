"""Queries over ontology declarations, before binding."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ontoloom.binding.tables import select_entities
from ontoloom.ontology import annotations, elements, facts, headers, reports, vocabulary
from ontoloom.ontology.model import SourceModel
from ontoloom.operators.joins import skew_join
from ontoloom.operators.ranking import with_row_number
from ontoloom.plans.predict import predict_subject_areas
from ontoloom.sources.tables import Tables
from ontoloom.storage.scratch import new_scratch_path


def source_model(tables: Tables) -> SourceModel:
    """Build the source model for all ontologies in ``tables``."""
    return SourceModel(tables["ontologies"], tables["triples"])


def _build_lazy_resources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the resources as one lazy plan, so Spark can prune unused columns in queries that read them once."""
    tables = Tables(spark, data_dir)
    requests = headers.with_namespace(tables["ontologies"], tables["triples"])
    return facts.resources(facts.extract_facts(tables["triples"], requests))


def ontology_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ontology's IRI, label, annotation namespace and item name."""
    tables = Tables(spark, data_dir)
    requests = headers.with_namespace(tables["ontologies"], tables["triples"])
    named_requests = headers.with_item_name(
        requests, headers.extract_header_labels(tables["triples"], requests)
    )
    return named_requests.selectExpr(
        "ontology_id", "ontology_iri as iri", "label", "namespace", "name"
    )


def rdf_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the domain classes of every ontology, with their tables, keys and synonyms."""
    classes = elements.extract_classes(
        _build_lazy_resources(spark, data_dir)
    ).withColumnRenamed("class_iri", "iri")
    return classes.withColumns(
        {
            "primary_key": F.array_join("primary_key", ","),
            "synonyms": F.array_join("synonyms", ";"),
        }
    )


def rdf_data_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per class and data property, with the property's physical name, declared type and position."""
    detail_cols = [
        "label",
        "physical_name",
        "sql_type",
        "comment",
        "xsd_range",
        "declared_type",
    ]
    properties = source_model(Tables(spark, data_dir)).described_data_properties
    ranked = with_row_number(
        properties, ["ontology_id", "class_iri"], ["label", "iri"], "pos"
    )
    return ranked.select(
        "ontology_id", "class_iri", "iri", *detail_cols, F.col("pos").cast("int")
    )


def rdf_object_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every object property with its ends, its join condition and the name its relationship would get."""
    detail_cols = [
        "local_name",
        "label",
        "domain_iri",
        "range_iri",
        "join_condition",
        "cardinality",
        "comment",
        "base_name",
    ]
    return source_model(Tables(spark, data_dir)).object_properties.select(
        "ontology_id", "iri", *detail_cols
    )


def join_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each join condition into its two tables and columns, or flag it as missing or unparseable."""
    parsed_joins = elements.with_join_parts(_build_lazy_resources(spark, data_dir))
    return parsed_joins.selectExpr(
        "ontology_id", "iri", "join_status as status", *elements.JOIN_PARTS
    )


def enumeration_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the allowed values of each enumerated data property."""
    source = source_model(Tables(spark, data_dir))
    return source.value_lists.join(
        source.data_properties, ["ontology_id", "iri"], "left_semi"
    )


def element_annotations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned annotations of every class and data property, with their display order."""
    ordered = annotations.with_display_order(
        source_model(Tables(spark, data_dir)).annotations
    )
    return ordered.select("ontology_id", "kind", "iri", "name", "value", "pos")


def not_converted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the unconverted elements per ontology: metaclasses, their individuals and properties without a class."""
    return reports.count_unconverted_elements(source_model(Tables(spark, data_dir)))


def glossary_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return named individuals as typed rows, with a count of the values that are invalid for their type."""
    return reports.build_glossary(Tables(spark, data_dir)["triples"])


def label_acronyms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the acronyms in each ontology's labels."""
    return source_model(Tables(spark, data_dir)).acronyms


def modal_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent label for each physical column name in each ontology."""
    return vocabulary.get_most_frequent_labels(
        source_model(Tables(spark, data_dir)).data_properties
    )


def humanize_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a readable name for every column name in each ontology's lakehouse, using the ontology's acronyms."""
    tables = Tables(spark, data_dir)
    column_names = (
        tables["catalog_columns"]
        .select("lakehouse_id", "column_name")
        .dropna()
        .distinct()
    )
    columns = skew_join(column_names, tables["ontologies"], "lakehouse_id").select(
        "ontology_id", "column_name"
    )
    return vocabulary.with_human_name(
        columns, F.col("column_name"), source_model(tables).acronyms
    )


def fk_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the candidate column names, in priority order, and the property name for each join condition column."""
    source = source_model(Tables(spark, data_dir))
    foreign_keys = vocabulary.with_foreign_key_candidates(
        skew_join(source.foreign_key_names, source.ontologies, "ontology_id")
    )
    candidate_exprs = (
        f"get(candidates, {index}) as candidate_{index + 1}" for index in range(3)
    )
    return foreign_keys.selectExpr(
        "ontology_id", "fk", *candidate_exprs, "property_name"
    )


def synonym_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each synonym to the classes that declare it, to surface ambiguous terms."""
    return reports.extract_synonym_terms(
        elements.extract_classes(_build_lazy_resources(spark, data_dir))
    )


def duplicate_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find comments shared by several resources in an ontology, which indicate copied or placeholder text."""
    return reports.find_duplicate_descriptions(Tables(spark, data_dir)["triples"])


def entity_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each class's entity name and whether it passes the include, exclude and subject-area filters."""
    selected = select_entities(
        elements.extract_classes(_build_lazy_resources(spark, data_dir)),
        Tables(spark, data_dir)["ontologies"],
    )
    return selected.selectExpr("ontology_id", "class_iri as iri", "entity", "verdict")


def class_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each class with its connected component in the object property graph."""
    return reports.find_class_components(source_model(Tables(spark, data_dir)))


def subject_area_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each class's subject area from its names."""
    return predict_subject_areas(
        source_model(Tables(spark, data_dir)), new_scratch_path(spark, "subject-areas")
    )
