"""Binding diagnostics: excluded elements with their reasons (skips), and notices about the rest (findings)."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ontoloom.binding.entities import KEY_SKIP_REASONS
from ontoloom.binding.keys import CLASS_KEY, RUN_KEY, SOURCE_CLASS_KEY
from ontoloom.binding.model import BoundModel
from ontoloom.functions.rules import all_matches
from ontoloom.ontology.parts import by_part
from ontoloom.operators.joins import skew_join
from ontoloom.operators.tables import union_all

# Message templates by code. Placeholders in braces are SQL expressions evaluated against the affected row.
_ENTITY_SKIP_MESSAGES = {
    "FILTERED_OUT": "left out by the selection lists ({verdict})",
    "NO_PHYSICAL_TABLE": "no physicalClassName says which table holds it",
    "KEY_NOT_DEFINED": "no primaryKey says what identifies it",
    "COMPOSITE_KEY_UNSUPPORTED": "its key has several parts, {primary_key}; give the table a surrogate key",
    "DUPLICATE_ENTITY_NAME": "an earlier class is already bound as {entity}",
    "TABLE_AMBIGUOUS": "{physical_table} could be any of {hits}; set search_schemas",
    "TABLE_NOT_FOUND": "none of the searched schemas has a table {physical_table}",
    "TABLE_CASE_MISMATCH": "{physical_table} is spelled {hits} in the lakehouse",
    "TABLE_SCHEMA_UNREADABLE": "the columns of {hits} couldn't be read",
    "KEY_PROPERTY_NOT_FOUND": "none of its data properties is labelled {primary_key[0]}",
    "KEY_COLUMN_UNRESOLVED": "its key property {primary_key[0]} was skipped",
    "KEY_TYPE_UNSUPPORTED": "its key {primary_key[0]} is neither text nor an integer",
}
_PROPERTY_SKIP_MESSAGES = {
    "DUPLICATE_PROPERTY_NAME": "an earlier property of the class is labelled {label} too",
    "COLUMN_AMBIGUOUS": "several columns could be meant by {wanted_column}",
    "COLUMN_CASE_MISMATCH": "{wanted_column} is spelled {closest} in the table",
    "COLUMN_NOT_FOUND": "the table has no column {wanted_column}{'; the closest is ' || closest}",
    "UNSUPPORTED_COLUMN_TYPE": "{wanted_column} is of type {physical_type}, which can't be bound",
    "DUPLICATE_COLUMN": "an earlier property of the class is bound to {wanted_column}",
    "ENTITY_SKIPPED": "its class was skipped with {class_reason}",
}
_LINK_SKIP_MESSAGES = {
    "MISSING_DOMAIN_OR_RANGE": "its {if(source is null, 'domain', 'range')} isn't one of the ontology's classes",
    "SOURCE_ENTITY_SKIPPED": "{source.entity} was skipped with {source.reason}",
    "TARGET_ENTITY_SKIPPED": "{target.entity} was skipped with {target.reason}",
    "SELF_RELATIONSHIP": "it leads from {source.entity} to itself; set allow_self_relationships",
    "JOIN_CONDITION_MISSING": "no joinCondition says how to join its ends",
    "JOIN_CONDITION_UNPARSEABLE": "{join_condition} isn't of the form table.column = table.column",
    "JOIN_TABLE_MISMATCH": "{left_table} and {right_table} aren't the tables of {source.entity} and {target.entity}",
    "TARGET_COLUMN_NOT_KEY": "{join_condition} doesn't lead to {target.key_property}, the key of {target.entity}",
}
_FOREIGN_KEY_SKIP_MESSAGES = {
    "FK_COLUMN_UNRESOLVED": "{fk} names no single column of {from_entity} ({match_status})",
    "UNSUPPORTED_COLUMN_TYPE": "{column_name} is of type {physical_type}, which can't be bound",
    "FK_TYPE_MISMATCH": "{column_name} holds {data_type} values, while the key of {to_entity} holds {key_type} values",
    "DUPLICATE_RELATIONSHIP_PAIR": "an earlier relationship already leads from {from_entity} to {to_entity}",
}

# Finding rules map each code to a (SQL condition, message template) pair.
_TABLE_FINDING_RULES = {
    "UNRESOLVED_TABLE": (
        "not accepted",
        "bound to {physical_table}, which the lakehouse doesn't have under that name",
    ),
    "TABLE_CASE_RESOLVED": (
        "accepted and table_status = 'case'",
        "{physical_table} was found as {hits}",
    ),
    "UNRESOLVED_TABLE_SCHEMA": (
        "accepted and not usable",
        "the columns of {hits} couldn't be read and are guessed",
    ),
}
_PROPERTY_FINDING_RULES = {
    code: (f"array_contains(notes, '{code}')", template)
    for code, template in {
        "UNRESOLVED_COLUMN": "bound to {wanted_column}, which the table doesn't have{'; the closest is ' || closest}",
        "COLUMN_CASE_RESOLVED": "found as {wanted_column}, in another case",
        "COLUMN_FUZZY_RESOLVED": "found as {wanted_column}, with other punctuation",
        "TYPE_FROM_TABLE": "declared as {declared_type}, but the column holds {matched_type} values",
    }.items()
}
_LINK_FINDING_RULES = {
    "UNRESOLVED_FK_COLUMN": (
        "match_status in ('case_mismatch', 'not_found')",
        "the table has no column {column_name}",
    ),
    "COLUMN_CASE_RESOLVED": (
        "match_status = 'case'",
        "{fk} was found as {column_name}, in another case",
    ),
    "COLUMN_FUZZY_RESOLVED": (
        "match_status = 'fuzzy'",
        "{fk} was found as {column_name}, with other punctuation",
    ),
}
_COLUMN_FINDING_RULES = {
    "FK_PROPERTY_ADDED": (
        "origin = 'fk'",
        "exposes the foreign key in column {column_name}",
    ),
    "FK_PROPERTY_RENAMED": (
        "origin = 'fk' and name != wanted_name",
        "that name was in use, so it is called {name}",
    ),
    "UNMAPPED_COLUMN_ADDED": (
        "origin = 'unmapped'",
        "exposes {column_name}, which the ontology doesn't describe",
    ),
}
_UNMAPPED_FINDING_RULES = {
    "UNMAPPED_COLUMN_UNSUPPORTED": (
        "data_type is null",
        "type {physical_type} can't be bound",
    )
}
_NAME_FINDING_RULES = {
    "RELATIONSHIP_RENAMED": (
        "name != base_name",
        "that name was in use, so it is called {name}",
    )
}

# SQL predicate for findings that block publication because a binding references something that doesn't exist.
BLOCKS_PUBLICATION = "startswith(code, 'UNRESOLVED')"


def _build_detail_sql(code_column: str, templates: dict[str, str]) -> str:
    """Build the SQL for the ``detail`` column, which renders the message template for the code in ``code_column``."""

    def to_concat_args(template: str) -> str:
        parts = template.replace("}", "{").split("{")
        return ", ".join(
            f"string({part})" if index % 2 else "'%s'" % part.replace("'", r"\'")
            for index, part in enumerate(parts)
        )

    branches = " ".join(
        f"when '{code}' then concat_ws('', {to_concat_args(text)})"
        for code, text in templates.items()
    )
    return f"case {code_column} {branches} end as detail"


def _get_skipped_properties(model: BoundModel) -> DataFrame:
    """Return properties skipped for their own errors, and those skipped because their class was skipped.

    Cascaded skips are logged only for labels not already logged under the same entity name.
    """
    classes = model.entities.selectExpr(
        *CLASS_KEY, "entity", "turn", "reason as class_reason"
    )
    selected_classes = classes.filter("class_reason is distinct from 'FILTERED_OUT'")
    properties = skew_join(
        model.data_properties, selected_classes, SOURCE_CLASS_KEY, variant="policy"
    )
    skipped_df = properties.withColumn(
        "cascades",
        F.expr(
            f"reason is null or class_reason is not null and class_reason not in {KEY_SKIP_REASONS}"
        ),
    ).filter("class_reason is not null or not cascades")
    # Spark applies the rank limit within each task before the shuffle, so a hot label doesn't cause skew.
    label_rank = F.rank().over(
        Window.partitionBy(*RUN_KEY, "entity", "label_key").orderBy("turn", "cascades")
    )
    cascaded_df = skipped_df.withColumn("place", label_rank).filter(
        "place = 1 and cascades"
    )
    return union_all(
        skipped_df.filter("not cascades"),
        cascaded_df.withColumn("reason", F.lit("ENTITY_SKIPPED")),
    )


@by_part
def skips(model: BoundModel) -> DataFrame:
    """One row per skipped entity, property and relationship, with its ``reason`` and a ``detail`` for people."""
    id_exprs_by_kind = {
        "entity": ["class_iri", "class_iri as source_iri", "entity", "entity as name"],
        "property": ["class_iri", "iri as source_iri", "entity", "label as name"],
        "relationship": [
            "'' as class_iri",
            "iri as source_iri",
            "'' as entity",
            "base_name as name",
        ],
    }

    def select_skips(df: DataFrame, kind: str, templates: dict[str, str]) -> DataFrame:
        detail_sql = _build_detail_sql("reason", templates)
        return df.filter("reason is not null").selectExpr(
            *RUN_KEY, f"'{kind}' as kind", *id_exprs_by_kind[kind], "reason", detail_sql
        )

    return union_all(
        select_skips(model.foreign_keys, "relationship", _FOREIGN_KEY_SKIP_MESSAGES),
        select_skips(model.links, "relationship", _LINK_SKIP_MESSAGES),
        select_skips(model.entities, "entity", _ENTITY_SKIP_MESSAGES),
        select_skips(
            _get_skipped_properties(model), "property", _PROPERTY_SKIP_MESSAGES
        ),
    )


def _build_findings(
    df: DataFrame, kind: str, name: str, rules: dict[str, tuple[str, str]]
) -> DataFrame:
    """Return one finding per row and matching rule. ``name`` is the SQL expression for the affected element's name."""
    codes = all_matches(
        {code: F.expr(condition) for code, (condition, _) in rules.items()}
    )
    detail_sql = _build_detail_sql(
        "code", {code: template for code, (_, template) in rules.items()}
    )
    exploded_df = df.withColumn("code", F.explode(codes))
    return exploded_df.selectExpr(
        *RUN_KEY, "code", f"'{kind}' as kind", "entity", f"{name} as name", detail_sql
    )


@by_part
def lookup_findings(model: BoundModel) -> DataFrame:
    """Return the findings from table and column resolution. Only these can block publication."""
    foreign_keys = model.foreign_keys.filter(
        "not is_spare and (reason is null or reason = 'UNSUPPORTED_COLUMN_TYPE')"
    )
    properties_with_notes = model.data_properties.filter("size(notes) > 0")
    properties = skew_join(
        properties_with_notes,
        model.bound_entities.select(*CLASS_KEY, "entity"),
        SOURCE_CLASS_KEY,
        variant="policy",
    )
    return union_all(
        _build_findings(model.bound_entities, "entity", "entity", _TABLE_FINDING_RULES),
        _build_findings(properties, "property", "label", _PROPERTY_FINDING_RULES),
        _build_findings(
            foreign_keys.withColumnRenamed("from_entity", "entity"),
            "relationship",
            "base_name",
            _LINK_FINDING_RULES,
        ),
    )


@by_part
def findings(model: BoundModel) -> DataFrame:
    """One row per note about a bound entity, its properties or its relationships, with a ``code`` and a ``detail``."""
    model.complete()
    name_sql = "if(code = 'FK_PROPERTY_RENAMED', wanted_name, name)"
    # Nothing can be bound to a column of an unsupported type, so all such columns are unmapped.
    candidate_columns = model.table_columns.filter("include_unmapped_columns")
    return union_all(
        lookup_findings(model),
        _build_findings(
            model.columns.filter("exposed and origin != 'data'"),
            "property",
            name_sql,
            _COLUMN_FINDING_RULES,
        ),
        _build_findings(
            candidate_columns, "property", "column_name", _UNMAPPED_FINDING_RULES
        ),
        _build_findings(
            model.relationships.withColumn("entity", F.lit("")),
            "relationship",
            "base_name",
            _NAME_FINDING_RULES,
        ),
    )


def unresolved_counts(model: BoundModel) -> DataFrame:
    """Count the ``unresolved`` bindings per run, omitting runs that have none."""
    return (
        lookup_findings(model)
        .filter(BLOCKS_PUBLICATION)
        .groupBy(RUN_KEY)
        .agg(F.count("*").alias("unresolved"))
    )


def summarise_skips(skips_df: DataFrame) -> DataFrame:
    """Count each ontology's skips by reason, by kind and in total, and rank the reasons by frequency."""
    grouping_sets = [
        ["ontology_id", "kind", "reason"],
        ["ontology_id", "kind"],
        ["ontology_id"],
    ]
    counts = skips_df.groupingSets(grouping_sets, *grouping_sets[0]).agg(
        F.count("*").alias("skipped")
    )
    # There are only a few dozen distinct reasons, so the window partitions stay small for any ontology.
    frequency_window = Window.partitionBy("ontology_id", F.isnull("reason")).orderBy(
        F.desc("skipped"), "kind", "reason"
    )
    return counts.withColumn("rank", F.row_number().over(frequency_window)).selectExpr(
        "ontology_id",
        "coalesce(kind, 'ALL') as kind",
        "coalesce(reason, 'ALL') as reason",
        "case when kind is null then 'total' when reason is null then 'kind' else 'reason' end as level",
        "skipped",
        "if(reason is null, null, rank) as reason_rank",
    )


def summarise_findings(findings_df: DataFrame) -> DataFrame:
    """Count findings, affected ontologies and blocked ontologies per code, with totals under the code ``ALL``."""
    ontology_counts = (
        findings_df.selectExpr(
            "ontology_id",
            f"{BLOCKS_PUBLICATION} as blocks",
            "explode(array(code, 'ALL')) as code",
        )
        .groupBy("code", "ontology_id")
        .agg(F.count("*").alias("findings"), F.bool_or("blocks").alias("blocked"))
    )
    zero_total_df = findings_df.sparkSession.range(1).selectExpr(
        "'ALL' as code", "0L as findings"
    )
    return (
        union_all(ontology_counts, zero_total_df)
        .groupBy("code")
        .agg(
            F.sum("findings").alias("findings"),
            F.count("ontology_id").alias("ontology_count"),
            F.count_if("blocked").alias("blocked_ontologies"),
            F.min_by("ontology_id", F.struct(-F.col("findings"), "ontology_id")).alias(
                "worst_ontology_id"
            ),
        )
    )
