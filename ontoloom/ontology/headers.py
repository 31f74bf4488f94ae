"""Resolve each ontology's IRI, annotation namespace and item name."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ontoloom.functions.names import local_name, safe_identifier
from ontoloom.functions.text import empty_to_null, trimmed

# The namespace is inferred from the declaration of this annotation property.
_NAMESPACE_MARKER_TERM = "physicalClassName"


def is_type_declaration(rdf_type: str) -> Column:
    """Check whether a triple declares an IRI subject to be of type ``rdf_type``."""
    return F.expr(
        f"p = 'rdf:type' and o = '{rdf_type}' and s_kind = 'iri' and o_kind = 'iri'"
    )


def with_namespace(ontologies: DataFrame, triples: DataFrame) -> DataFrame:
    """Add ``ontology_iri`` and the ``namespace`` of the annotations that describe tables, keys and joins.

    Uses the request's ``vocab_ns``, falling back to the declared ``physicalClassName``, then to the ontology IRI.
    """
    subject = F.col("s")
    is_header = is_type_declaration("owl:Ontology")
    is_namespace_marker = is_type_declaration("owl:AnnotationProperty") & (
        local_name(subject) == _NAMESPACE_MARKER_TERM
    )
    declarations = (
        triples.filter(is_header | is_namespace_marker)
        .groupBy("ontology_id")
        .agg(
            F.min(F.when(is_header, subject)).alias("ontology_iri"),
            F.min(F.when(~is_header, subject)).alias("telltale"),
        )
    )
    namespace = F.coalesce(
        empty_to_null("vocab_ns"),
        F.regexp_replace("telltale", rf"{_NAMESPACE_MARKER_TERM}\z", ""),
        F.expr("trim(trailing '#/' from ontology_iri) || '#'"),
    )
    return (
        ontologies.join(declarations, "ontology_id", "left")
        .withColumn("namespace", namespace)
        .drop("telltale")
    )


def extract_header_labels(triples: DataFrame, requests: DataFrame) -> DataFrame:
    """Extract the minimum ``label`` of each request's ontology ``iri`` directly from the triples."""
    labels = triples.filter("p = 'rdfs:label'").withColumnRenamed("s", "iri")
    ontology_labels = labels.join(
        requests.selectExpr("ontology_id", "ontology_iri as iri"),
        ["ontology_id", "iri"],
        "left_semi",
    )
    return ontology_labels.groupBy("ontology_id", "iri").agg(
        F.min(empty_to_null(trimmed("o"))).alias("label")
    )


def with_item_name(requests: DataFrame, labels: DataFrame) -> DataFrame:
    """Add the ontology's ``label`` and item ``name``: the requested ``display_name``, or one derived from the label.

    If the label is missing and the request has a ``file_path``, the name is derived from the file name instead.
    """
    ontology_labels = labels.selectExpr("ontology_id", "iri as ontology_iri", "label")
    path = F.col("file_path") if "file_path" in requests.columns else F.lit("")
    title = F.coalesce(
        "label", F.regexp_replace(F.substring_index(path, "/", -1), r"\.[^.]*\z", "")
    )
    name = F.coalesce(empty_to_null("display_name"), safe_identifier(title, "Ontology"))
    return requests.join(
        ontology_labels, ["ontology_id", "ontology_iri"], "left"
    ).withColumn("name", name)
