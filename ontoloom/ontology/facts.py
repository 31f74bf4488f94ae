"""Derive all facts needed for extraction in a single pass over the triples. Conflicting values resolve to the minimum.

Each fact describes an ``iri`` in an ontology and has one of these roles:

- ``resource``: one ``field`` of the wide row that holds the resource's single-valued attributes.
- ``domain``: a class (``member``) that the resource is a property of.
- ``annotation``: the ``name`` of a literal-valued predicate in the namespace, and its ``value`` unless blank.
- ``permitted``: an enumeration value, either a literal (``name``) or a resource (``member``) that represents one.

Facts are not deduplicated on extraction. Consumers deduplicate the roles they read, so a job shuffles only the
roles that it needs.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ontoloom.functions.text import empty_to_null, trimmed
from ontoloom.operators.joins import skew_join
from ontoloom.storage.buckets import gathered

# Resource columns mapped to their sources: the value of a standard predicate, the object IRI of one, the value of an
# annotation in the ontology's namespace, or whether the resource is declared with a given type.
_VALUE_PREDICATES = {
    "label": "rdfs:label",
    "comment": "rdfs:comment",
    "range": "rdfs:range",
}
_LINK_PREDICATES = {"domain_iri": "rdfs:domain", "range_iri": "rdfs:range"}
_ANNOTATION_TERMS = {
    "physical_table": "physicalClassName",
    "primary_key": "primaryKey",
    "subject_area": "subjectArea",
    "synonyms": "synonyms",
    "physical_name": "physicalDataPropertyName",
    "sql_type": "sqlDataType",
    "enumeration_value": "enumerationValue",
    "join_condition": "joinCondition",
    "cardinality": "cardinality",
}
_TYPE_FLAGS = {
    "is_ontology": "owl:Ontology",
    "is_class": "owl:Class",
    "is_data_property": "owl:DatatypeProperty",
    "is_object_property": "owl:ObjectProperty",
}
_ENUMERATION_TERM = "hasEnumerationValue"
_FLAGS = {
    **_TYPE_FLAGS,
    "has_instances": "rdf:type",
    "is_enumerated": _ENUMERATION_TERM,
    "is_permitted": "permitted",
    "annotates_label": "label",
}

_PREDICATES = list(
    dict.fromkeys([*_VALUE_PREDICATES.values(), *_LINK_PREDICATES.values()])
)
_TERMS = [*_ANNOTATION_TERMS.values(), _ENUMERATION_TERM]
# Fields are encoded as integer indices, which the aggregates compare much faster than strings.
_FIELDS = [
    *_PREDICATES,
    *_TERMS,
    *_TYPE_FLAGS.values(),
    "rdf:type",
    "label",
    "permitted",
]

_FACT_FIELD_TYPES = dict(
    iri="string",
    name="string",
    member="string",
    field="int",
    value="string",
    link="string",
)


def _build_fact(role: str, condition: Column, **fields: Column) -> Column:
    """Build a fact struct that is null unless ``condition`` holds. ``iri`` defaults to the triple's subject."""
    columns = {"iri": F.col("s"), **fields}
    values = (
        columns.get(name, F.lit(None)).cast(dtype).alias(name)
        for name, dtype in _FACT_FIELD_TYPES.items()
    )
    return F.when(condition, F.struct(F.lit(role).alias("role"), *values))


def _field_index(name: Column, fields: list[str]) -> Column:
    return F.create_map(
        *(F.lit(item) for field in fields for item in (field, _FIELDS.index(field)))
    )[name]


def _build_triple_facts() -> Column:
    predicate, term, obj, text = map(F.col, ("p", "term", "o", "text"))
    is_iri, is_literal = (F.col("o_kind") == kind for kind in ("iri", "literal"))
    is_type_triple = (predicate == "rdf:type") & is_iri
    is_declaration = is_type_triple & F.expr("s_kind = 'iri' and namespace is not null")
    flag_field = F.when(
        is_declaration, _field_index(obj, [*_TYPE_FLAGS.values()])
    ).when(is_literal, _field_index(term, ["label"]))
    value_field = F.coalesce(
        _field_index(predicate, _PREDICATES), _field_index(term, _TERMS)
    )
    value = F.when(predicate == "rdfs:domain", obj).otherwise(text)
    return F.array(
        _build_fact(
            "resource",
            value_field.isNotNull(),
            field=value_field,
            value=value,
            link=F.when(is_iri, obj),
        ),
        _build_fact("resource", flag_field.isNotNull(), field=flag_field),
        _build_fact(
            "resource", is_type_triple, iri=obj, field=F.lit(_FIELDS.index("rdf:type"))
        ),
        _build_fact(
            "resource",
            (term == _ENUMERATION_TERM) & ~is_literal,
            iri=obj,
            field=F.lit(_FIELDS.index("permitted")),
        ),
        _build_fact("domain", predicate == "rdfs:domain", member=obj),
        _build_fact("annotation", is_literal & term.isNotNull(), name=term, value=text),
        _build_fact(
            "permitted",
            term == _ENUMERATION_TERM,
            name=F.when(is_literal, text),
            member=F.when(~is_literal, obj),
        ),
    )


def extract_facts(triples: DataFrame, requests: DataFrame) -> DataFrame:
    """Extract facts from ``triples``, using each ontology's ``namespace`` from ``requests``."""
    derived_columns = {
        "term": F.expr(
            "case when startswith(p, namespace) then substr(p, length(namespace) + 1) end"
        ),
        "text": F.when(
            ~F.col("p").isin("rdf:type", "rdfs:domain"), empty_to_null(trimmed("o"))
        ),
    }
    enriched = skew_join(
        triples, requests.select("ontology_id", "namespace"), "ontology_id", "left"
    ).withColumns(derived_columns)
    return enriched.select("ontology_id", F.inline(_build_triple_facts())).filter(
        "role is not null"
    )


def resources(facts: DataFrame) -> DataFrame:
    """Pivot facts into one wide row per resource. ``first_domain`` and ``last_domain`` differ with multiple domains.

    The aggregates have a fixed size and use map-side partial aggregation, so per-group state does not grow with
    duplicate triples or with a very large ontology or subject.
    """
    aggregates = [
        f"min(value) filter (where field = {_FIELDS.index('rdfs:domain')}) as first_domain",
        f"max(value) filter (where field = {_FIELDS.index('rdfs:domain')}) as last_domain",
        *(
            f"min({source_col}) filter (where field = {_FIELDS.index(field)}) as {name}"
            for source_col, columns in (
                ("value", _VALUE_PREDICATES | _ANNOTATION_TERMS),
                ("link", _LINK_PREDICATES),
            )
            for name, field in columns.items()
        ),
        *(
            f"bool_or(field <=> {_FIELDS.index(field)}) as {name}"
            for name, field in _FLAGS.items()
        ),
    ]
    return (
        facts.filter("role = 'resource'")
        .groupBy("ontology_id", "iri")
        .agg(*map(F.expr, aggregates))
    )


def get_property_domains(facts: DataFrame) -> DataFrame:
    return facts.filter("role = 'domain'").selectExpr(
        "ontology_id", "member as class_iri", "iri"
    )


def stated_annotations(facts: DataFrame) -> DataFrame:
    """Return the minimum ``value`` per resource and ``name``. Downstream joins by resource reuse this one shuffle."""
    annotations = facts.filter(
        "role = 'annotation' and ontology_id is not null and iri is not null"
    )
    by_name = gathered(annotations, ["ontology_id", "iri"]).groupBy(
        "ontology_id", "iri", F.col("name").alias("key")
    )
    # Aggregating the name blocks predicate pushdown. Otherwise each consumer's name filter would need its own shuffle.
    return by_name.agg(F.min("name").alias("name"), F.min("value").alias("value")).drop(
        "key"
    )


def get_enumeration_members(facts: DataFrame) -> DataFrame:
    return facts.filter("role = 'permitted'").selectExpr(
        "ontology_id", "iri", "name as literal", "member"
    )
