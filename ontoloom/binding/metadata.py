"""Build descriptions, annotations and lineage ids for the elements of a bound model."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ontoloom.binding.keys import RUN_KEY
from ontoloom.binding.model import BoundModel
from ontoloom.functions.identifiers import stable_id
from ontoloom.functions.text import Text, collapsed, format_message
from ontoloom.ontology.annotations import METADATA_OPTIONS, clean_annotations
from ontoloom.ontology.parts import by_part
from ontoloom.operators.joins import skew_join
from ontoloom.operators.tables import last_per_key, union_all
from ontoloom.storage.scratch import materialize

# Default annotations for every foreign-key property, in display order, mapped to the SQL for their values.
FOREIGN_KEY_ANNOTATIONS = {
    "physicalDataPropertyName": "fk",
    "classification": "'Foreign Key'",
    "references": "link.target_name || '.' || link.target_key",
    "objectProperty": "link.label",
    "joinCondition": "link.join_condition",
    "cardinality": "link.cardinality",
}

COLUMN_KEY = [*RUN_KEY, "entity", "column_name"]


def get_described_properties(model: BoundModel) -> DataFrame:
    """Return the exposed columns with a nullable ``description``."""
    comments = model.source.resources.selectExpr(
        "ontology_id", "iri as source_iri", "comment"
    ).dropna()
    fk_description = F.concat_ws(
        " ",
        format_message(
            "Foreign key to {} ({}).", "link.target_name", "link.target_key"
        ),
        "comment",
    )
    description = F.when(F.col("origin") == "fk", fk_description).otherwise(
        collapsed("comment")
    )
    return (
        model.columns.filter("exposed")
        .transform(skew_join, comments, ["ontology_id", "source_iri"], "left")
        .withColumn("description", F.when(F.col("property_descriptions"), description))
        .drop("comment")
    )


def build_foreign_key_annotations(
    model: BoundModel, properties: DataFrame, *passthrough_columns: str
) -> DataFrame:
    """Return the ``name`` and ``value`` of each annotation on the foreign keys in :func:`get_described_properties`.

    Explicit annotations override the defaults. Each row includes its property's ``COLUMN_KEY`` and
    ``passthrough_columns``.
    """
    fk_properties = properties.filter("origin = 'fk'").drop("name")
    property_columns = [*COLUMN_KEY, *passthrough_columns, *METADATA_OPTIONS]
    map_args_sql = ", ".join(
        f"'{name}', {value}" for name, value in FOREIGN_KEY_ANNOTATIONS.items()
    )
    defaults = fk_properties.selectExpr(
        *property_columns,
        f"explode(map({map_args_sql})) as (name, value)",
        "0 as weight",
    )
    explicit_annotations = model.source.stated_annotations.filter(
        "name not in ('joinCondition', 'cardinality')"
    )
    overrides = fk_properties.join(
        explicit_annotations.withColumnRenamed("iri", "source_iri"),
        ["ontology_id", "source_iri"],
    )
    candidates = union_all(
        defaults,
        overrides.selectExpr(*property_columns, "name", "value", "1 as weight"),
    )
    return clean_annotations(
        last_per_key(candidates, [*COLUMN_KEY, "name"], ["weight"]), of_classes=False
    ).drop("weight")


@by_part
def foreign_key_metadata(model: BoundModel) -> DataFrame:
    """Return one row for the description and one for each annotation of every foreign-key property."""
    fk_properties = materialize(
        get_described_properties(model).filter("origin = 'fk'"),
        "foreign-key-properties",
    )
    return union_all(
        fk_properties.selectExpr(
            *COLUMN_KEY, "'description' as kind", "'' as name", "description as value"
        ).dropna(),
        build_foreign_key_annotations(model, fk_properties).selectExpr(
            *COLUMN_KEY, "'annotation' as kind", "name", "value"
        ),
    )


def property_annotations(
    model: BoundModel, properties: DataFrame, *passthrough_columns: str
) -> DataFrame:
    """Return the union of the data property annotations and :func:`build_foreign_key_annotations`."""
    data_properties = properties.filter("origin = 'data'").selectExpr(
        *COLUMN_KEY, *passthrough_columns, *METADATA_OPTIONS, "source_iri as iri"
    )
    data_annotations = data_properties.join(
        model.source.property_annotations, ["ontology_id", "iri"]
    ).drop("iri")
    return union_all(
        clean_annotations(data_annotations, of_classes=False),
        build_foreign_key_annotations(model, properties, *passthrough_columns),
    )


def build_entity_annotations(model: BoundModel) -> DataFrame:
    """Return the ``name`` and ``value`` of each entity annotation."""
    entities = model.bound_entities.selectExpr(
        *RUN_KEY, "entity", *METADATA_OPTIONS, "class_iri as iri"
    )
    return clean_annotations(
        entities.join(model.source.class_annotations, ["ontology_id", "iri"]).drop(
            "iri"
        ),
        of_classes=True,
    )


def with_model_name(df: DataFrame, model: BoundModel) -> DataFrame:
    """Add ``model_name``, the name of the row's ontology."""
    model_names = model.source.headers.selectExpr("ontology_id", "name as model_name")
    return skew_join(df, model.source.lookup(model_names), "ontology_id")


def lineage_id(kind: str, *names: Text) -> Column:
    """Return the id of an element of the model ``model_name``. It depends only on names, so it is stable on rerun."""
    return stable_id("model_name", F.lit(kind), *names)


def build_lineage_ids(model: BoundModel) -> DataFrame:
    """The id of every table, entity, column, property and relationship. A property shares its column's."""
    model.complete()
    elements = union_all(
        model.bound_entities.selectExpr(
            *RUN_KEY,
            "explode(array('table', 'entity')) as kind",
            "entity",
            "'' as name",
        ).withColumn("identity", F.array("kind", "entity")),
        model.columns.selectExpr(
            *RUN_KEY,
            "explode(map('column', column_name, 'property', name)) as (kind, name)",
            "entity",
            "array('column', entity, column_name) as identity",
        ).filter("name is not null"),
        model.relationships.selectExpr(
            *RUN_KEY,
            "'relationship' as kind",
            "'' as entity",
            "name",
            "array('relationship', name) as identity",
        ),
    )
    return with_model_name(elements, model).select(
        *RUN_KEY,
        "kind",
        "entity",
        "name",
        stable_id("model_name", "identity").alias("lineage_id"),
    )
