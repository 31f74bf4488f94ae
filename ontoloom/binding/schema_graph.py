"""A bound model as RDF: its classes, properties and relationships, without tables and keys."""

from uuid import NAMESPACE_URL

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ontoloom.binding import metadata
from ontoloom.binding.keys import RUN_KEY
from ontoloom.binding.model import BoundModel
from ontoloom.functions.identifiers import percent_encoded, stable_id
from ontoloom.functions.text import Text
from ontoloom.functions.types import literal_type
from ontoloom.ontology.parts import by_part
from ontoloom.operators.joins import skew_join
from ontoloom.operators.tables import union_all
from ontoloom.session import run_concurrently
from ontoloom.storage.buckets import gathered
from ontoloom.storage.scratch import materialize

# Predicates whose objects are IRIs. All other predicates have literal objects.
_LINKING_PREDICATES = ("rdf:type", "rdfs:domain", "rdfs:range")
_BASE_PREFIX = "urn:ontology:"


def base_iri_from_id() -> Column:
    """Build a base IRI from the ontology ID."""
    return F.concat(F.lit(_BASE_PREFIX), F.col("ontology_id").cast("string"))


def base_iri_from_name() -> Column:
    """Build a base IRI from the ontology's ``name``, so it stays stable when the file moves."""
    return F.concat(F.lit(_BASE_PREFIX), stable_id("name", namespace=NAMESPACE_URL))


def _iri(name: Text) -> Column:
    return F.concat(F.lit("#"), percent_encoded(name))


def with_export_name(properties: DataFrame, model: BoundModel) -> DataFrame:
    """Add ``export_name``: the property name, or ``ENTITY__NAME`` if it is not unique in the run (``is_shared``)."""
    shared_names = (
        model.columns.filter("exposed")
        .groupBy(*RUN_KEY, "name")
        .agg((F.count("*") > 1).alias("is_shared"))
        .filter("is_shared")
    )
    return skew_join(properties, shared_names, [*RUN_KEY, "name"], "left").withColumn(
        "export_name", F.expr("if(is_shared, entity || '__' || name, name)")
    )


@by_part
def iri_collisions(model: BoundModel) -> DataFrame:
    """Find export names used by multiple elements, which would merge those elements into one RDF resource."""
    model.complete()
    elements = union_all(
        model.bound_entities.selectExpr(
            *RUN_KEY, "entity as export_name", "'entities' as kind"
        ),
        with_export_name(model.columns.filter("exposed"), model).selectExpr(
            *RUN_KEY, "export_name", "'properties' as kind"
        ),
        model.relationships.selectExpr(
            *RUN_KEY, "name as export_name", "'relationships' as kind"
        ),
    )
    counts = [
        F.count_if(F.col("kind") == kind).alias(kind)
        for kind in ("entities", "properties", "relationships")
    ]
    return (
        elements.groupBy(*RUN_KEY, "export_name")
        .agg(*counts)
        .filter("entities + properties + relationships > 1")
    )


def _build_triples(
    df: DataFrame, subject: Column, objects: dict[str, Text]
) -> DataFrame:
    predicate_map = F.create_map(
        *(
            arg
            for predicate, value in objects.items()
            for arg in (F.lit(predicate), value)
        )
    )
    return df.select(
        *RUN_KEY, subject.alias("s"), F.explode(predicate_map).alias("p", "o")
    )


def _build_annotation_triples(annotations: DataFrame, subject: Column) -> DataFrame:
    return annotations.select(
        *RUN_KEY,
        subject.alias("s"),
        F.expr("'urn:custom:' || name as p"),
        F.col("value").alias("o"),
    )


def _deduplicate_triples(triples: DataFrame) -> DataFrame:
    """Deduplicate triples, skipping map-side aggregation because duplicates are rare.

    Partitioning by subject co-locates each subject's few triples, which greatly improves shuffle compression.
    """
    return gathered(triples, ["ontology_id", "s"]).distinct()


@by_part
def schema_triples(model: BoundModel, base_iri: Column | None = None) -> DataFrame:
    """Return the distinct schema triples for each run that has at least one entity.

    IRIs are prefixed with ``base_iri``, an expression over the request and its ``name`` that defaults to
    :func:`base_iri_from_id`.
    """
    properties, _ = run_concurrently(
        model.spark,
        lambda: materialize(
            with_export_name(metadata.get_described_properties(model), model),
            "exported-properties",
        ),
        model.complete,
    )
    entities = model.bound_entities
    ontologies = metadata.with_model_name(entities.select(*RUN_KEY).distinct(), model)
    property_annotations = metadata.property_annotations(
        model, properties, "export_name"
    )

    triples = union_all(
        _build_triples(
            ontologies,
            F.lit(""),
            {"rdf:type": F.lit("owl:Ontology"), "rdfs:label": "model_name"},
        ),
        _build_triples(
            entities,
            _iri("entity"),
            {
                "rdf:type": F.lit("owl:Class"),
                "rdfs:label": "entity",
                "rdfs:comment": "comment",
            },
        ),
        _build_triples(
            entities.withColumn("synonym", F.explode("synonyms")),
            _iri("entity"),
            {"skos:altLabel": "synonym"},
        ),
        _build_triples(
            properties,
            _iri("export_name"),
            {
                "rdf:type": F.lit("owl:DatatypeProperty"),
                "rdfs:label": "name",
                "rdfs:domain": _iri("entity"),
                "rdfs:range": literal_type(F.col("data_type")),
                "rdfs:comment": "description",
                "urn:internal:qualifiedPropertyName": F.col("is_shared").cast("string"),
            },
        ),
        _build_triples(
            model.relationships,
            _iri("name"),
            {
                "rdf:type": F.lit("owl:ObjectProperty"),
                "rdfs:label": "name",
                "rdfs:domain": _iri("from_entity"),
                "rdfs:range": _iri("to_entity"),
                "rdfs:comment": "comment",
            },
        ),
        _build_annotation_triples(
            metadata.build_entity_annotations(model), _iri("entity")
        ),
        _build_annotation_triples(property_annotations, _iri("export_name")),
    )
    relative_triples = _deduplicate_triples(triples.filter("o is not null"))
    base = base_iri_from_id()
    if base_iri is not None:
        base_iris = model.source.headers.select("ontology_id", base_iri.alias("base"))
        relative_triples = skew_join(relative_triples, base_iris, "ontology_id")
        base = F.col("base")
    has_iri_object = F.col("p").isin(*_LINKING_PREDICATES)
    return relative_triples.select(
        *RUN_KEY,
        F.concat(base, "s").alias("s"),
        "p",
        F.when(has_iri_object & F.col("o").startswith("#"), F.concat(base, "o"))
        .otherwise(F.col("o"))
        .alias("o"),
        F.when(has_iri_object, "iri").otherwise("literal").alias("o_kind"),
    )


def compute_graph_sizes(triples: DataFrame) -> DataFrame:
    """Count the distinct triples, declared elements and characters in literals for each ontology."""
    rdf_types = {
        "classes": "owl:Class",
        "data_properties": "owl:DatatypeProperty",
        "object_properties": "owl:ObjectProperty",
    }
    return (
        _deduplicate_triples(triples.select("ontology_id", "s", "p", "o", "o_kind"))
        .groupBy("ontology_id")
        .agg(
            F.count("p").alias("triples"),
            *(
                F.expr(f"count_if(p = 'rdf:type' and o = '{rdf_type}') as {name}")
                for name, rdf_type in rdf_types.items()
            ),
            F.expr("sum(if(o_kind = 'literal', length(o), 0)) as literal_chars"),
        )
    )
