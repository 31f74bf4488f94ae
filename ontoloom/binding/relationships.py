"""From object properties to relationships: their ends, their foreign-key columns and their names."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ontoloom.binding.keys import CLASS_KEY, RUN_KEY, SOURCE_CLASS_KEY
from ontoloom.binding.matching import (
    find_best_matches,
    find_best_matches_inline,
    with_match_status,
)
from ontoloom.binding.widths import ClassWidths, explode_struct_array
from ontoloom.functions.names import normal_form, safe_identifier
from ontoloom.functions.text import folded
from ontoloom.ontology.elements import derive_relationship_name
from ontoloom.ontology.vocabulary import with_foreign_key_candidates
from ontoloom.operators.joins import skew_join
from ontoloom.operators.naming import unique_names
from ontoloom.operators.sequential import (
    ScalableDecisionRule,
    decide_in_order,
    decide_in_passes,
)

LINK_ORDER = ["local_name", "iri"]

_ENDPOINT_FIELDS = "entity local_name reason primary_key table key_property key_column key_type key_names".split()
_OPTION_COLUMNS = (
    """column_naming case_sensitive fuzzy_columns skip_missing_columns fk_properties
    one_relationship_per_pair""".split()
)
_FK_LOOKUP_KEY = ["iri", "is_spare"]

_CLAIMED_TARGET_SQL = "if(this.one_relationship_per_pair and not this.is_spare, array(this.range_iri), array())"
_OWN_COLUMN_COMPATIBLE_SQL = (
    "this.is_spare or this.own.fault is null and this.own.data_type = this.key_type"
)


def _get_claimed_column_and_target(this: dict, holder: dict) -> dict | None:
    """Return the column and target claimed by a foreign key, or None if it is not bound."""
    shared_column = holder["column_name"]
    column = shared_column or this["own"]
    is_valid = (
        not column.get("fault")
        and column["data_type"] == this["key_type"]
        and not holder["linked_iri"]
    )
    is_bound = shared_column is None if this["is_spare"] else is_valid
    claim = dict(
        column_name=column["column_name"],
        data_type=column["data_type"],
        linked_iri=this["range_iri"],
    )
    return claim if is_bound else None


# If an earlier foreign key in the class has claimed one of this key's candidate columns, a relationship reuses that
# column and a spare key is dropped. Otherwise the foreign key keeps its own proposed column.
FK_COLUMN_ASSIGNMENT_RULE = ScalableDecisionRule(
    fields="column_name: string, data_type: string, match_status: string, linked_iri: string, reason: string",
    wants={"column_name": "this.sharable", "linked_iri": _CLAIMED_TARGET_SQL},
    may_hold={
        "column_name": f"if({_OWN_COLUMN_COMPATIBLE_SQL}, array(this.own.column_name), array())",
        "linked_iri": _CLAIMED_TARGET_SQL,
    },
    vetoes=("linked_iri",),
    holding=_get_claimed_column_and_target,
    decision="""struct(
        coalesce(holder.column_name.column_name, this.own.column_name),
        coalesce(holder.column_name.data_type, this.own.data_type),
        if(holder.column_name is null, this.own.match_status, null),
        this.range_iri,
        case when this.is_spare then if(holder.column_name is null, null, 'TAKEN')
             when holder.column_name is null and this.own.fault is not null then this.own.fault
             when coalesce(holder.column_name.data_type, this.own.data_type) != this.key_type then 'FK_TYPE_MISMATCH'
             when holder.linked_iri is not null then 'DUPLICATE_RELATIONSHIP_PAIR'
        end)""",
)


def validate_links(
    object_properties: DataFrame, runs: DataFrame, entities: DataFrame
) -> DataFrame:
    """Validate each object property's endpoints and join condition, adding its ``fk`` or a failure ``reason``.

    ``source`` and ``target`` describe the endpoints. ``spare_fk`` is the source-side column of the join condition,
    which is worth exposing as a property even if the relationship itself is skipped.
    """
    endpoint = F.struct(*_ENDPOINT_FIELDS, folded("physical_table").alias("table_key"))
    links = skew_join(
        object_properties,
        runs.select(*RUN_KEY, *_OPTION_COLUMNS, "allow_self_relationships"),
        "ontology_id",
    )
    # Use the same column names for both endpoint joins so Spark can reuse the exchange and shuffle entities only once.
    endpoints = entities.select(*CLASS_KEY, endpoint.alias("end"))
    for role, iri_column in (("source", "domain_iri"), ("target", "range_iri")):
        links = skew_join(
            links.withColumn("class_iri", F.col(iri_column)),
            endpoints,
            SOURCE_CLASS_KEY,
            "left",
            "policy",
        )
        links = links.withColumnRenamed("end", role)
    links = links.drop("class_iri").withColumn(
        "base_name", derive_relationship_name("target.local_name")
    )

    normalized_operands = {
        "left_key": folded("left_table"),
        "right_key": folded("right_table"),
        "left_name": normal_form("left_column"),
        "right_name": normal_form("right_column"),
    }
    with_table_checks = links.withColumns(normalized_operands).selectExpr(
        "*",
        "left_key = source.table_key and right_key = target.table_key as fits_as_written",
        "right_key = source.table_key and left_key = target.table_key as fits_reversed",
    )
    with_source_columns = with_table_checks.selectExpr(
        "*",
        """case when fits_as_written and array_contains(target.key_names, right_name) then left_column
                when fits_reversed and array_contains(target.key_names, left_name) then right_column
           end as source_column""",
        """case when not fk_properties or source.reason is not null or source.table is null then null
                when left_key = source.table_key and right_key = source.table_key
                    then if(array_contains(source.key_names, right_name), left_column, right_column)
                when left_key = source.table_key then left_column
                when right_key = source.table_key then right_column
           end as spare_fk""",
    )
    reason = F.expr(
        """case when source is null or target is null then 'MISSING_DOMAIN_OR_RANGE'
                when source.reason is not null then 'SOURCE_ENTITY_SKIPPED'
                when target.reason is not null then 'TARGET_ENTITY_SKIPPED'
                when domain_iri = range_iri and not allow_self_relationships then 'SELF_RELATIONSHIP'
                when join_status = 'missing' then 'JOIN_CONDITION_MISSING'
                when join_status = 'unparseable' then 'JOIN_CONDITION_UNPARSEABLE'
                when not (fits_as_written or fits_reversed) then 'JOIN_TABLE_MISMATCH'
                when source_column is null then 'TARGET_COLUMN_NOT_KEY' end"""
    )
    return with_source_columns.withColumn("reason", reason).selectExpr(
        *links.columns,
        "reason",
        "if(reason is null, source_column, null) as fk",
        "spare_fk",
    )


def _with_owner(wishes: DataFrame, owners: DataFrame) -> DataFrame:
    """Add each foreign key's ``owner`` data property and a ``taken`` flag, set if a property binds a column it could use.

    The owner is the first bound property whose physical name is ``fk``, or else the first whose column is a candidate.
    A spare key has no owner, since it is only kept if it gets a column of its own.
    """
    owner_lookup = owners.selectExpr(
        *CLASS_KEY,
        "property",
        "stack(2, false, physical_key, true, property.column_name) as (by_column, probe)",
    )
    probes = wishes.selectExpr(
        "*",
        "posexplode(concat(array(physical_key), array_union(candidates, array(matched_column)))) as (place, probe)",
    )
    join_keys = [*CLASS_KEY, "by_column", "probe"]
    owner_lookup = owner_lookup.groupBy(join_keys).agg(
        F.min("property").alias("property")
    )
    joined = skew_join(
        probes.withColumn("by_column", F.col("place") > 0),
        owner_lookup,
        join_keys,
        "left",
    )
    fk_window = Window.partitionBy(*CLASS_KEY, *_FK_LOOKUP_KEY).orderBy("place")
    unbounded_window = fk_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    is_owner = "not is_spare and property is not null and place <= size(candidates)"
    with_owner = joined.withColumns(
        {
            "owner": F.expr(
                f"min(if({is_owner}, struct(by_column, property), null))"
            ).over(unbounded_window)["property"],
            "taken": F.expr("bool_or(by_column and property is not null)").over(
                unbounded_window
            ),
            "is_first": F.row_number().over(fk_window) == 1,
        }
    )
    return with_owner.filter("is_first")


def _with_owner_inline(wishes: DataFrame) -> DataFrame:
    """Shuffle-free variant of :func:`_with_owner` for rows that carry their class's possible ``owners`` as an array."""
    is_candidate = "array_contains(candidates, o.property.column_name)"
    owner_sql = f"""coalesce(
        array_min(filter(owners, o -> o.physical_key = physical_key).property),
        array_min(filter(owners, o -> {is_candidate}).property))"""
    taken_sql = f"exists(owners, o -> {is_candidate} or o.property.column_name = matched_column) is true"
    result_sql = (
        f"struct(if(is_spare, null, {owner_sql}) as owner, {taken_sql} as taken)"
    )
    return wishes.selectExpr("* except (owners)", f"inline(array({result_sql}))")


def build_foreign_key_lookups(links: DataFrame, fk_names: DataFrame) -> DataFrame:
    """Build a row for each link's foreign key and spare key (``is_spare``), with its column name ``candidates``."""
    foreign_keys = links.filter("coalesce(fk, spare_fk) is not null").selectExpr(
        *RUN_KEY,
        "domain_iri as class_iri",
        *LINK_ORDER,
        *_OPTION_COLUMNS,
        "base_name",
        "comment",
        "range_iri",
        "source.entity as from_entity",
        "source.table",
        "target.entity as to_entity",
        "target.key_column as to_column",
        "target.key_type",
        """struct(label, join_condition, cardinality,
            coalesce(if(target.reason is null, target.entity, target.local_name), '?') as target_name,
            coalesce(target.key_property, get(target.primary_key, 0), '?') as target_key) as link""",
        "stack(2, false, fk, true, spare_fk) as (is_spare, fk)",
    )
    return with_foreign_key_candidates(
        skew_join(foreign_keys, fk_names, ["ontology_id", "fk"])
    )


def _build_foreign_key_proposals(wishes: DataFrame, matches: DataFrame) -> DataFrame:
    """Propose each foreign key's ``own`` column, ignoring other keys in its class, and list the columns it could share.

    ``matches`` holds the foreign-key lookups in ``wishes``, enriched with their column matches and owners.
    """
    return matches.filter(
        "not is_spare or matched_type is not null and not taken"
    ).selectExpr(
        *wishes.drop("table", "physical_key", "candidates").columns,
        "physical_type",
        """case when is_spare then concat(candidates, array(matched_column))
                when fk_properties and owner is null then candidates
                else array() end as sharable""",
        """struct(
            coalesce(owner.column_name, matched_column, candidates[0]) as column_name,
            coalesce(owner.data_type, matched_type, key_type) as data_type,
            if(owner is null, match_status, null) as match_status,
            case when owner is not null or match_status is null then null
                 when matched_column is not null then if(matched_type is null, 'UNSUPPORTED_COLUMN_TYPE', null)
                 when match_status = 'ambiguous' or skip_missing_columns then 'FK_COLUMN_UNRESOLVED'
            end as fault) as own""",
    )


def bind_foreign_keys(
    wishes: DataFrame,
    wide: bool,
    properties: DataFrame,
    index: DataFrame | None,
    columns: DataFrame,
    widths: ClassWidths,
) -> DataFrame:
    """Resolve each foreign key's ``column_name`` and ``data_type`` in its source class, with a ``reason`` if invalid.

    In order of precedence, a relationship uses the column of a matching data property, the column of an earlier
    relationship, the column matched in the table, or its first candidate name. Rows flagged ``is_spare`` are resolved
    last: these are columns referenced by join conditions that exist in the table and are still unclaimed.
    """
    owners = properties.filter("reason is null").select(
        *CLASS_KEY,
        folded("physical_name").alias("physical_key"),
        # Labels are unique among a class's bound properties, so ordering by label is deterministic.
        F.struct("label", "column_name", "data_type").alias("property"),
    )
    if wide:
        matches = _with_owner(
            with_match_status(find_best_matches(wishes, _FK_LOOKUP_KEY, 3, index)),
            owners,
        )
    else:
        lookups = explode_struct_array(
            widths.lists(CLASS_KEY, wishes=wishes, columns=columns, owners=owners),
            "wishes",
        )
        matches = _with_owner_inline(
            with_match_status(find_best_matches_inline(lookups, 3))
        )
    apply_rule = decide_in_passes if wide else decide_in_order
    resolved = apply_rule(
        _build_foreign_key_proposals(wishes, matches),
        CLASS_KEY,
        ["is_spare", *LINK_ORDER],
        FK_COLUMN_ASSIGNMENT_RULE,
    )
    return resolved.filter("not is_spare or reason is null").drop(
        "own", "sharable", "linked_iri"
    )


def name_relationships(foreign_keys: DataFrame) -> DataFrame:
    """The bound relationships, each with a ``name`` and a ``table_relationship`` name that are unique in its run."""
    bound = foreign_keys.filter("not is_spare and reason is null").selectExpr(
        *RUN_KEY,
        *LINK_ORDER,
        "base_name",
        "comment",
        "from_entity",
        "to_entity",
        "column_name as from_column",
        "to_column",
    )
    preferred_names = F.posexplode(
        F.array("base_name", safe_identifier("local_name", "Rel"))
    ).alias("series", "wanted_name")
    named = unique_names(
        bound.select("*", preferred_names), [*RUN_KEY, "series"], LINK_ORDER, "_"
    )
    return named.groupBy(*bound.columns).agg(
        F.min_by("name", "series").alias("name"),
        F.max_by("name", "series").alias("table_relationship"),
    )
