"""Bind each data property to a column of its class's table."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ontoloom.binding.keys import CLASS_KEY, SOURCE_CLASS_KEY
from ontoloom.binding.matching import find_best_matches, find_best_matches_inline
from ontoloom.binding.widths import ClassWidths, explode_struct_array
from ontoloom.functions.text import folded
from ontoloom.operators.joins import skew_join
from ontoloom.operators.sequential import (
    DecisionRule,
    decide_in_order,
    greedy_match_pairs,
)
from ontoloom.storage.scratch import materialize

PROPERTY_ORDER = ["label", "iri"]

_PROPERTY_CLAIM_RULE = DecisionRule(
    fields="claimed_label: string, claimed_column: string, reason: string",
    wants={
        "claimed_label": "array(this.label_key)",
        "claimed_column": "array(this.wanted_column)",
    },
    decision="""struct(this.label_key, this.wanted_column,
        case when holder.claimed_label is not null then 'DUPLICATE_PROPERTY_NAME'
             when this.obstacle is not null then this.obstacle
             when holder.claimed_column is not null then 'DUPLICATE_COLUMN' end)""",
)


def property_hits(
    data_properties: DataFrame,
    wide: bool,
    classes: DataFrame,
    index: DataFrame | None,
    columns: DataFrame,
    widths: ClassWidths,
) -> DataFrame:
    """Return each run's data properties with their class's table, two column name ``candidates`` and best matches.

    Wide classes are matched against ``index``, and other classes against their own ``columns``.
    """
    key_label = folded(F.get("primary_key", 0)).alias("key_label")
    class_context = classes.select(
        *CLASS_KEY,
        "table",
        key_label,
        "column_naming",
        "case_sensitive",
        "fuzzy_columns",
        "skip_missing_columns",
    )
    names = F.expr(
        "if(column_naming = 'physical', array(physical_name, label), array(label, physical_name))"
    )
    candidates = F.array_except(names, F.lit([None]))
    properties = data_properties.select(
        "ontology_id", "class_iri", "iri", "label", "physical_name", "declared_type"
    )
    if wide:
        lookups = skew_join(properties, class_context, SOURCE_CLASS_KEY)
        return find_best_matches(
            lookups.withColumn("candidates", candidates), ["iri"], 2, index
        )
    runs = explode_struct_array(
        widths.lists(
            SOURCE_CLASS_KEY, runs=class_context, properties=properties, columns=columns
        ),
        "runs",
    )
    lookups = explode_struct_array(
        runs.withColumn("columns", F.expr("filter(columns, c -> c.policy = policy)")),
        "properties",
    )
    return find_best_matches_inline(lookups.withColumn("candidates", candidates), 2)


def _assign_claims_by_greedy_matching(proposals: DataFrame) -> DataFrame:
    """Apply the claim rule to wide classes.

    The accepted claims form a greedy matching of labels to columns, which determines the outcome of all other rows.
    """
    prioritized_df = materialize(
        proposals.withColumn("turn", F.struct(*PROPERTY_ORDER)), "proposals"
    )
    claims = prioritized_df.filter("obstacle is null").select(
        *CLASS_KEY, "label_key", "wanted_column", "turn"
    )
    accepted_claims = greedy_match_pairs(
        claims, CLASS_KEY, "label_key", "wanted_column", "turn"
    )
    conflict_exprs = []
    for field, claim_column in (
        ("claimed_label", "label_key"),
        ("claimed_column", "wanted_column"),
    ):
        prioritized_df = skew_join(
            prioritized_df,
            accepted_claims.selectExpr(*CLASS_KEY, claim_column, f"turn as {field}"),
            [*CLASS_KEY, claim_column],
            "left",
        )
        conflict_exprs.append(f"if({field} < turn, true, null) as {field}")
    rule_inputs = prioritized_df.select(
        F.struct(*proposals.columns).alias("this"),
        F.expr(f"struct({', '.join(conflict_exprs)}) as holder"),
    )
    return rule_inputs.select(
        "this.*", F.inline(F.array(_PROPERTY_CLAIM_RULE.decided()))
    )


def _assign_claims(proposals: DataFrame, wide: bool) -> DataFrame:
    if wide:
        return _assign_claims_by_greedy_matching(proposals)
    shares_label, shares_column = (
        F.count("*").over(Window.partitionBy(*CLASS_KEY, claim_column)) > 1
        for claim_column in ("label_key", "wanted_column")
    )
    # Most properties have no label or column conflict, so each of those is resolved in its own group.
    grouped_df = proposals.withColumn(
        "alone", F.when(~shares_label & ~shares_column, F.col("iri"))
    )
    return decide_in_order(
        grouped_df, [*CLASS_KEY, "alone"], PROPERTY_ORDER, _PROPERTY_CLAIM_RULE
    ).drop("alone")


def bind_properties(matches: DataFrame, wide: bool) -> DataFrame:
    """Assign each property a ``column_name`` and ``data_type``, or a skip ``reason``, along with its ``notes``.

    An unmatched property falls back to its first candidate, unless ``skip_missing_columns`` is set. Within
    a class, each label and each column is assigned to the first eligible property.
    """
    proposals = matches.select(
        *CLASS_KEY,
        *PROPERTY_ORDER,
        "physical_name",
        "declared_type",
        "match_status",
        "matched_type",
        "physical_type",
        "closest",
        folded("label").alias("label_key"),
        (folded("label") == F.col("key_label")).alias("names_key"),
        F.expr("coalesce(matched_column, candidates[0]) as wanted_column"),
        F.expr("""case when match_status = 'ambiguous' then 'COLUMN_AMBIGUOUS'
                    when skip_missing_columns and match_status = 'case_mismatch' then 'COLUMN_CASE_MISMATCH'
                    when skip_missing_columns and match_status = 'not_found' then 'COLUMN_NOT_FOUND'
                    when matched_column is not null and matched_type is null then 'UNSUPPORTED_COLUMN_TYPE'
               end as obstacle"""),
    )
    return _assign_claims(proposals, wide).selectExpr(
        "* except (obstacle, claimed_label, claimed_column)",
        "if(reason is null, wanted_column, null) as column_name",
        "if(reason is null, coalesce(matched_type, declared_type), null) as data_type",
        """if(reason not in ('UNSUPPORTED_COLUMN_TYPE', 'DUPLICATE_COLUMN'), array(), array_compact(array(
               case when match_status in ('case_mismatch', 'not_found') then 'UNRESOLVED_COLUMN'
                    when match_status = 'case' then 'COLUMN_CASE_RESOLVED'
                    when match_status = 'fuzzy' then 'COLUMN_FUZZY_RESOLVED' end,
               if(matched_type != declared_type, 'TYPE_FROM_TABLE', null)))) as notes""",
    )
