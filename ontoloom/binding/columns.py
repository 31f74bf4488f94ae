"""Build each entity's columns from its data properties, foreign keys and unmapped table columns."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ontoloom.binding.keys import CLASS_KEY, RUN_KEY
from ontoloom.binding.widths import ClassWidths, explode_struct_array
from ontoloom.functions.names import is_plain_label
from ontoloom.ontology.annotations import METADATA_OPTIONS
from ontoloom.ontology.vocabulary import with_human_name
from ontoloom.operators.joins import skew_join
from ontoloom.operators.naming import names_by_counting, names_by_trial
from ontoloom.operators.tables import union_all


def table_columns(
    entities: DataFrame, wide: bool, index: DataFrame | None, columns: DataFrame
) -> DataFrame:
    """Return all columns of each entity's table, from ``index`` for wide classes and from ``columns`` otherwise."""
    if wide:
        index_columns = index.filter("is_primary").select(
            "table", "ordinal", "column_name", "data_type", "physical_type"
        )
        return skew_join(entities, index_columns, "table")
    return skew_join(
        entities, columns.filter("is_primary").select(*CLASS_KEY, "hit.*"), CLASS_KEY
    )


def unmapped_columns(
    foreign_keys: DataFrame,
    properties: DataFrame,
    columns: DataFrame,
    acronyms: DataFrame,
) -> DataFrame:
    """Return the unbound :func:`table_columns`, each with a proposed property name in ``wanted_name``."""
    bound_columns = union_all(
        *(
            df.filter("reason is null").select(*CLASS_KEY, "column_name")
            for df in (properties, foreign_keys)
        )
    )
    unmapped_df = columns.join(
        bound_columns, [*CLASS_KEY, "column_name"], "left_anti"
    ).drop("table")
    name = F.col("column_name")
    named_df = with_human_name(
        unmapped_df, F.when(~is_plain_label(name), name), acronyms
    )
    return named_df.withColumns(
        {
            "wanted_name": F.when(is_plain_label(name), name).otherwise(
                F.col("human_name")
            ),
            "added": F.expr("include_unmapped_columns and data_type is not null"),
        }
    ).drop("human_name")


def build_column_candidates(
    foreign_keys: DataFrame, properties: DataFrame, unmapped: DataFrame
) -> DataFrame:
    """Return the candidate columns of each class, with their ``origin``, ``wanted_name`` and sort key ``turn``.

    Data properties take priority, followed by relationship foreign keys, spare foreign keys and unmapped columns.
    """
    common_columns = [*CLASS_KEY, "column_name", "data_type"]
    return union_all(
        properties.filter("reason is null").selectExpr(
            *common_columns,
            "'data' as origin",
            "label as wanted_name",
            "iri as source_iri",
            "true as exposed",
            "struct(0 as phase, 0 as place, label as text, iri) as turn",
        ),
        foreign_keys.filter("reason is null").selectExpr(
            *common_columns,
            "'fk' as origin",
            "property_name as wanted_name",
            "iri as source_iri",
            "fk_properties as exposed",
            "struct(1 as phase, int(is_spare) as place, local_name as text, iri) as turn",
            "fk",
            "link",
        ),
        unmapped.filter("added").selectExpr(
            *common_columns,
            "'unmapped' as origin",
            "wanted_name",
            "true as exposed",
            "struct(2 as phase, ordinal as place, column_name as text, '' as iri) as turn",
        ),
    )


def entity_columns(
    offers: DataFrame, wide: bool, entities: DataFrame, widths: ClassWidths
) -> DataFrame:
    """Keep the highest-priority candidate per entity and column, and give each ``exposed`` one a unique ``name``."""
    entity_attrs = entities.select(
        *CLASS_KEY, "entity", "key_column", *METADATA_OPTIONS
    )
    if wide:
        candidates = skew_join(offers, entity_attrs, CLASS_KEY)
    else:
        candidates = explode_struct_array(
            explode_struct_array(
                widths.lists(CLASS_KEY, owners=entity_attrs, offers=offers), "owners"
            ),
            "offers",
        )
    is_first_candidate = (
        F.row_number().over(
            Window.partitionBy(*CLASS_KEY, "column_name").orderBy("turn")
        )
        == 1
    )
    columns = (
        candidates.withColumn("is_first", is_first_candidate)
        .filter("is_first")
        .drop("is_first")
    )
    assign_unique_names = names_by_counting if wide else names_by_trial
    return assign_unique_names(
        columns, [*CLASS_KEY, "exposed"], ["turn"], " "
    ).selectExpr(
        "* except (name, turn, key_column)",
        "if(exposed, name, null) as name",
        "column_name = key_column as is_key",
    )


def check_entity_columns(columns: DataFrame) -> None:
    """Raise ``ValueError`` unless every entity has exactly one key property and no duplicate property names."""
    violation = (
        columns.filter("exposed")
        .selectExpr(
            *RUN_KEY,
            "entity",
            "stack(2, lower(name), true, null, is_key) as (claim, is_made)",
        )
        .groupBy(*RUN_KEY, "entity", "claim")
        .agg(F.expr("count_if(is_made) = 1 as is_sound"))
        .filter("not is_sound")
        .first()
    )
    if violation:
        raise ValueError(
            f"entity {violation.entity} of ontology {violation.ontology_id} needs one key and unique property names"
        )
