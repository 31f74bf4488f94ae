"""Select the classes to bind and resolve each one to its physical table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ontoloom.functions.names import is_plain_label, safe_identifier
from ontoloom.functions.text import folded, null_to_empty
from ontoloom.operators.joins import skew_join

_SELECTION_LISTS = ("include_entities", "exclude_entities", "subject_areas")

# Rank the same-named tables in the request's search schemas, best first. All tables tied for the top rank are hits.
_TABLE_SEARCH_SQL = """
    sort_array(filter(
        transform(namesakes, t -> struct(
            struct(
                t.table_name != physical_table as other_case,
                zeroifnull(array_position(transform(search_schemas, s -> lower(s)), lower(t.table_schema))) as place,
                if(size(search_schemas) > 0, t.table_schema, null) as spelling) as rank,
            t as table)),
        t -> size(search_schemas) = 0 or t.table.table_schema is null or t.rank.place > 0))"""


def select_entities(classes: DataFrame, requests: DataFrame) -> DataFrame:
    """Add the request options, the class's ``entity`` name, and the selection filter result (``verdict``)."""
    options = requests.withColumns(
        {name: F.transform(name, folded) for name in _SELECTION_LISTS}
    )
    use_label = (F.col("entity_naming") == "label") & is_plain_label(F.col("label"))
    entity_name = F.when(use_label, F.col("label")).otherwise(
        safe_identifier("local_name", "Entity")
    )
    filter_columns = {
        "aliases": F.transform(
            F.array("local_name", "label", "entity", null_to_empty("physical_table")),
            folded,
        ),
        "area": folded(null_to_empty("subject_area")),
    }
    selection_status = F.expr(
        """case when size(include_entities) > 0 and arrays_overlap(include_entities, aliases) is not true
                    then 'not_included'
                when arrays_overlap(exclude_entities, aliases) then 'excluded'
                when size(subject_areas) > 0 and array_contains(subject_areas, area) is not true then 'other_area'
                else 'selected' end"""
    )
    named = skew_join(classes, options, "ontology_id").withColumn("entity", entity_name)
    return (
        named.withColumns(filter_columns)
        .withColumn("verdict", selection_status)
        .drop(*filter_columns, *_SELECTION_LISTS)
    )


def look_up_tables(classes: DataFrame, catalog: DataFrame) -> DataFrame:
    """Resolve each class's table in its lakehouse, ranking exact-case matches first and then by schema priority.

    Adds ``table_status`` (null if there is nothing to look up), ``hits`` (qualified names of the best matches),
    ``hit`` (the match, if unique), the flags ``accepted`` and ``usable`` (accepted and has readable columns),
    ``table`` (set only if usable) and ``table_width`` (an upper bound on the table's column count).
    """
    table = F.struct("table_schema", "table_name")
    # Each set holds at most one entry per schema and case variant, regardless of the lakehouse's size.
    tables_by_name = catalog.groupBy(
        "lakehouse_id", folded("table_name").alias("table_key")
    ).agg(
        F.collect_set(table).alias("namesakes"),
        F.collect_set(F.when(F.col("column_name").isNotNull(), table)).alias(
            "readable"
        ),
        F.count("column_name").alias("table_width"),
    )
    keyed_classes = classes.withColumn("table_key", folded("physical_table"))
    ranked = (
        skew_join(keyed_classes, tables_by_name, ["lakehouse_id", "table_key"], "left")
        .withColumn("searched", F.expr(_TABLE_SEARCH_SQL))
        .withColumn(
            "best", F.expr("filter(searched, t -> t.rank = searched[0].rank).table")
        )
    )
    with_status = ranked.selectExpr(
        "*",
        "if(size(best) = 1, best[0], null) as hit",
        """coalesce(array_join(sort_array(transform(best, t -> concat_ws('.', t.table_schema, t.table_name))), ','), '')
           as hits""",
        """case when lakehouse_id is null or physical_table is null then null
                when size(best) > 1 then 'ambiguous'
                when size(best) = 1 then if(best[0].table_name = physical_table, 'found', 'case')
                else 'not_found' end as table_status""",
    )
    with_accepted = with_status.withColumn(
        "accepted",
        F.expr(
            "table_status = 'found' or table_status = 'case' and not case_sensitive"
        ),
    )
    return with_accepted.withColumn(
        "usable", F.expr("accepted and array_contains(readable, hit)")
    ).selectExpr(
        *classes.columns,
        "table_status",
        "hits",
        "hit",
        "accepted",
        "usable",
        "table_width",
        "if(usable, struct(lakehouse_id, hit.table_schema, hit.table_name), null) as table",
    )
