"""Determine which classes are bound as entities."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ontoloom.binding.keys import CLASS_KEY, RUN_KEY, SOURCE_CLASS_KEY
from ontoloom.functions.names import normal_form
from ontoloom.functions.text import folded
from ontoloom.functions.types import KEY_TYPES
from ontoloom.operators.joins import skew_join
from ontoloom.storage.buckets import gathered

DEFAULT_SCHEMA = "dbo"

# A skipped class has had its properties evaluated individually only if it failed for one of these reasons.
KEY_SKIP_REASONS = (
    "KEY_PROPERTY_NOT_FOUND",
    "KEY_COLUMN_UNRESOLVED",
    "KEY_TYPE_UNSUPPORTED",
)

_DECLARATION_ERROR_SQL = """
    case when verdict != 'selected' then 'FILTERED_OUT'
         when physical_table is null then 'NO_PHYSICAL_TABLE'
         when size(primary_key) = 0 then 'KEY_NOT_DEFINED'
         when size(primary_key) > 1 then 'COMPOSITE_KEY_UNSUPPORTED' end"""
_BINDING_ERROR_SQL = f"""
    case when table_status = 'ambiguous' then 'TABLE_AMBIGUOUS'
         when skip_missing_tables and table_status = 'not_found' then 'TABLE_NOT_FOUND'
         when skip_missing_tables and not accepted then 'TABLE_CASE_MISMATCH'
         when skip_missing_tables and not usable then 'TABLE_SCHEMA_UNREADABLE'
         when key_rows is null then 'KEY_PROPERTY_NOT_FOUND'
         when key is null then 'KEY_COLUMN_UNRESOLVED'
         when key.data_type not in {KEY_TYPES} and not allow_any_key_type then 'KEY_TYPE_UNSUPPORTED' end"""


def bind_entities(properties: DataFrame, classes: DataFrame) -> DataFrame:
    """Assign each class its key and table, or the skip ``reason`` of the first rule that it fails.

    Each entity name is assigned to the first class that passes all other rules. ``key_names`` holds the normalized
    names that a join condition can use to reference the key.
    """
    bound_property = F.when(
        F.col("reason").isNull(),
        F.struct("label", "column_name", "data_type", "physical_name"),
    )
    keys = (
        properties.filter("names_key")
        .groupBy(*CLASS_KEY)
        .agg(F.count("*").alias("key_rows"), F.min(bound_property).alias("key"))
    )
    validated_df = skew_join(
        classes, keys, SOURCE_CLASS_KEY, "left", "policy"
    ).withColumns(
        {
            "declaration_fault": F.expr(_DECLARATION_ERROR_SQL),
            "binding_fault": F.expr(_BINDING_ERROR_SQL),
            "entity_key": folded("entity"),
            "turn": F.struct("local_name", "class_iri"),
        }
    )
    valid_sort_key = F.expr(
        "if(declaration_fault is null and binding_fault is null, turn, null)"
    )
    min_valid_sort_key = F.min(valid_sort_key).over(
        Window.partitionBy(*RUN_KEY, "entity_key")
    )
    reason = F.expr(
        "coalesce(declaration_fault, if(turn > owner_turn, 'DUPLICATE_ENTITY_NAME', null), binding_fault)"
    )
    binding_columns = {
        "key_property": F.col("key.label"),
        "key_column": F.col("key.column_name"),
        "key_type": F.col("key.data_type"),
        "key_names": F.transform(
            F.array_compact(
                F.array("key.label", "key.column_name", "key.physical_name")
            ),
            normal_form,
        ),
        "table_schema": F.expr(
            f"coalesce(if(accepted, hit.table_schema, get(search_schemas, 0)), '{DEFAULT_SCHEMA}')"
        ),
        "table_name": F.expr("if(accepted, hit.table_name, physical_table)"),
    }
    is_bound = F.col("reason").isNull()
    partitioned_df = gathered(validated_df, ["ontology_id", "entity_key"])
    resolved_df = partitioned_df.withColumn(
        "owner_turn", min_valid_sort_key
    ).withColumn("reason", reason)
    return resolved_df.select(
        *classes.columns,
        "turn",
        "reason",
        *(
            F.when(is_bound, value).alias(name)
            for name, value in binding_columns.items()
        ),
    )
