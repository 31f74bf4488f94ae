"""Reports on bound models: summary counts, comparisons and column suggestions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ontoloom.binding import diagnostics
from ontoloom.binding.keys import CLASS_KEY, RUN_KEY, SOURCE_CLASS_KEY, TABLE_KEY
from ontoloom.binding.matching import with_match_status
from ontoloom.binding.model import BoundModel
from ontoloom.functions.names import normal_form
from ontoloom.ontology.model import SourceModel
from ontoloom.ontology.options import POLICIES, VALIDATION_FLAGS
from ontoloom.ontology.parts import by_part
from ontoloom.operators.graphs import find_shortest_paths
from ontoloom.operators.joins import skew_join
from ontoloom.operators.tables import union_all
from ontoloom.storage.scratch import materialize
from ontoloom.storage.stages import stage

COUNT_COLUMNS = """classes classes_with_table data_properties object_properties entities properties foreign_key_properties
    unmapped_properties relationships skipped findings unresolved""".split()
BREAKDOWN_COLUMNS = ("skipped_by_kind", "skipped_by_reason", "findings_by_code")
FORMS_PER_SLICE = 256


def compute_run_counts(
    model: BoundModel, skips: DataFrame, findings: DataFrame
) -> DataFrame:
    """Count each run's inputs, bound elements and diagnostics.

    ``COUNT_COLUMNS`` are totals; ``BREAKDOWN_COLUMNS`` are small maps holding a few dozen counts by category.
    """

    def unpivot_metrics(df: DataFrame, **key_exprs: str) -> DataFrame:
        """Emit a (metric name, grouping key) pair per row and metric. For ``COUNT_COLUMNS``, the key is a predicate."""
        stack_args = ", ".join(
            f"'{name}', string({key_expr})" for name, key_expr in key_exprs.items()
        )
        return df.selectExpr(
            *RUN_KEY, f"stack({len(key_exprs)}, {stack_args}) as (name, key)"
        )

    class_metrics = dict(
        classes_with_table="physical_table is not null", entities="reason is null"
    )
    origin_metrics = dict(
        foreign_key_properties="origin = 'fk'",
        unmapped_properties="origin = 'unmapped'",
    )
    metrics = union_all(
        unpivot_metrics(model.runs, runs="true"),
        unpivot_metrics(model.entities, classes="true", **class_metrics),
        unpivot_metrics(model.data_properties, data_properties="true"),
        unpivot_metrics(model.links, object_properties="true"),
        unpivot_metrics(
            model.columns.filter("exposed"), properties="true", **origin_metrics
        ),
        unpivot_metrics(
            model.foreign_keys, relationships="not is_spare and reason is null"
        ),
        unpivot_metrics(
            skips,
            skipped="true",
            skipped_by_kind="kind",
            skipped_by_reason="kind || ':' || reason",
        ),
        unpivot_metrics(
            findings,
            findings="true",
            unresolved=diagnostics.BLOCKS_PUBLICATION,
            findings_by_code="code",
        ),
    )
    total_sql = (
        "zeroifnull(sum(count) filter (where name = '{0}' and key = 'true')) as {0}"
    )
    breakdown_sql = "map_from_entries(sort_array(collect_list(struct(key, count)) filter (where name = '{0}'))) as {0}"
    aggregates = [
        *map(total_sql.format, COUNT_COLUMNS),
        *map(breakdown_sql.format, BREAKDOWN_COLUMNS),
    ]
    return (
        metrics.groupBy(metrics.columns)
        .count()
        .groupBy(*RUN_KEY)
        .agg(*map(F.expr, aggregates))
    )


class _MultiPolicyModel(BoundModel):
    """A model with one run per policy in ``POLICIES``. Column hits are policy-independent, so are computed once."""

    @stage
    def matches(self) -> DataFrame:
        policy_columns = [
            "policy",
            "table",
            "case_sensitive",
            "fuzzy_columns",
            "skip_missing_columns",
        ]
        hits = self.property_hits("default").drop(*policy_columns)
        runs = self.classes.select(*SOURCE_CLASS_KEY, *policy_columns)

        def join_policies(df: DataFrame, wide: bool) -> DataFrame:
            # Hits of ordinary classes are already partitioned by class, so a plain join avoids reshuffling them.
            return (
                skew_join(df, runs, SOURCE_CLASS_KEY)
                if wide
                else df.join(runs, SOURCE_CLASS_KEY)
            )

        return with_match_status(self.widths.apply(join_policies, hits))


def compare_policies(source: SourceModel, catalog: DataFrame) -> DataFrame:
    """Count each verifiable ontology's bound and skipped elements under each policy, extracting triples only once."""
    policy = F.col("policy")
    flag_columns = {
        flag: policy.isin(
            [name for name, enabled_flags in POLICIES.items() if flag in enabled_flags]
        )
        for flag in VALIDATION_FLAGS
    }
    verifiable = source.requests.filter(
        "lakehouse_id is not null and namespace is not null"
    )
    runs = verifiable.withColumn(
        "policy", F.explode(F.lit(list(POLICIES)))
    ).withColumns(flag_columns)
    model = _MultiPolicyModel(source, catalog, runs)
    counts = compute_run_counts(
        model, diagnostics.skips(model), diagnostics.lookup_findings(model)
    )
    return counts.select(
        *RUN_KEY, "entities", "properties", "relationships", "skipped", "unresolved"
    )


def _get_entity_tables(model: BoundModel) -> DataFrame:
    return model.bound_entities.filter("accepted").select(
        *CLASS_KEY, "lakehouse_id", "hit.*"
    )


@by_part
def used_columns(model: BoundModel) -> DataFrame:
    """Return the columns of every entity whose table was resolved, along with that table's key."""
    columns = skew_join(
        model.columns.select(*CLASS_KEY, "column_name"),
        _get_entity_tables(model),
        CLASS_KEY,
    )
    return columns.select("ontology_id", *TABLE_KEY, "column_name")


def table_coverage(model: BoundModel) -> DataFrame:
    """Count each physical table's columns, the ontologies and entities that use it, and the columns they bind."""
    references = union_all(
        model.catalog.selectExpr(*TABLE_KEY, "column_name", "true as is_real"),
        used_columns(model).selectExpr(*TABLE_KEY, "column_name", "true as is_bound"),
        _get_entity_tables(model).select(*TABLE_KEY, "ontology_id"),
    )
    deduplicated = references.groupBy(*TABLE_KEY, "column_name", "ontology_id").agg(
        F.bool_or("is_real").alias("is_real"),
        F.bool_or("is_bound").alias("is_bound"),
        F.count("ontology_id").alias("entities"),
    )
    return deduplicated.groupBy(*TABLE_KEY).agg(
        F.expr("count_if(is_real and column_name is not null) as column_count"),
        F.expr("count(ontology_id) as ontology_count"),
        F.expr("sum(entities) as entity_count"),
        F.expr("count_if(is_real and is_bound) as bound_columns"),
    )


def version_changes(model: BoundModel) -> DataFrame:
    """Diff each ontology against the version it replaces, returning added, removed and changed property bindings."""
    existing_ids = model.source.ontologies.selectExpr("ontology_id as replaces_id")
    successors = skew_join(model.source.ontologies, existing_ids, "replaces_id")
    version_pairs = model.source.lookup(successors.select("ontology_id", "replaces_id"))
    binding = F.struct("column_name", "data_type", "is_key")
    properties = model.columns.filter("exposed").select(
        *RUN_KEY, "entity", "name", binding.alias("new")
    )
    replaced_properties = properties.withColumnsRenamed(
        {"ontology_id": "replaces_id", "new": "old"}
    )
    new_bindings = skew_join(properties, version_pairs, "ontology_id", "left_semi")
    old_bindings = skew_join(replaced_properties, version_pairs, "replaces_id")
    return (
        new_bindings.join(old_bindings, [*RUN_KEY, "entity", "name"], "full")
        .filter("old is distinct from new")
        .selectExpr(
            *RUN_KEY,
            "entity",
            "name",
            "case when old is null then 'added' when new is null then 'removed' else 'changed' end as change",
            "old.column_name as old_column",
            "old.data_type as old_type",
            "new.column_name as new_column",
            "new.data_type as new_type",
        )
    )


def _character_bitmask(form_column: str) -> Column:
    """Build a bitmask with one bit set for each distinct character of a normalized name."""
    return F.expr(
        f"aggregate(split({form_column}, ''), 0L, (bits, c) -> bits | shiftleft(1L, (ascii(c) - 48) % 39))"
    )


def _find_nearest_columns(wanted: DataFrame, available_columns: DataFrame) -> DataFrame:
    """Find the ``nearest`` available column of the class for each distinct ``form`` and ``tolerance``, if within range.

    A single edit changes the length by at most one, and adds and removes at most one character. Levenshtein distance is
    computed only for pairs that pass both prefilters. The forms of a wide class are salted into slices, with the
    columns replicated to each slice.
    """
    forms = wanted.select(*CLASS_KEY, "form", "tolerance").distinct()
    slice_counts = forms.groupBy(CLASS_KEY).agg(
        F.ceil(F.count("*") / FORMS_PER_SLICE).alias("slices")
    )
    probes = skew_join(forms, slice_counts, CLASS_KEY).select(
        *forms.columns,
        _character_bitmask("form").alias("letters"),
        F.expr("pmod(xxhash64(form), slices) + 1 as slice"),
        F.expr(
            "explode(sequence(greatest(length(form) - tolerance, 1), length(form) + tolerance)) as size"
        ),
    )
    replicated_columns = (
        available_columns.groupBy(
            *CLASS_KEY, normal_form("column_name").alias("column_form")
        )
        .agg(F.min(F.struct("ordinal", "column_name")).alias("first"))
        .transform(skew_join, slice_counts, CLASS_KEY)
        .withColumns(
            {
                "size": F.length("column_form"),
                "column_letters": _character_bitmask("column_form"),
            }
        )
        .withColumn("slice", F.expr("explode(sequence(1, slices))"))
    )
    return (
        skew_join(probes, replicated_columns, [*CLASS_KEY, "slice", "size"])
        .filter(
            "greatest(bit_count(letters & ~column_letters), bit_count(column_letters & ~letters)) <= tolerance"
        )
        .withColumn("distance", F.expr("levenshtein(form, column_form, tolerance)"))
        .groupBy(forms.columns)
        .agg(
            F.expr(
                "min(if(distance >= 0, struct(distance, first.ordinal, first.column_name), null)) as nearest"
            )
        )
    )


def suggest_columns(model: BoundModel) -> DataFrame:
    """For each property that no tier matched, suggest the unmatched column of its table with the smallest edit distance.

    The distance may be at most half the length of the normalized label.
    """
    matches = materialize(model.matches.filter("table is not null"), "matches")
    unmatched = matches.filter("match_status = 'not_found' and closest is null")
    forms = F.array_distinct(
        F.array(normal_form("label"), normal_form("physical_name"))
    )
    tolerance = (
        F.floor(F.length(normal_form("label")) / 2).cast("int").alias("tolerance")
    )
    search_terms = unmatched.select(
        *CLASS_KEY, "iri", tolerance, F.explode(forms).alias("form")
    ).filter("form != ''")
    available_columns = (
        unmatched.select(*CLASS_KEY, "table")
        .distinct()
        .transform(skew_join, model.column_index, "table")
        .join(
            matches.selectExpr(*CLASS_KEY, "matched_column as column_name"),
            [*CLASS_KEY, "column_name"],
            "left_anti",
        )
    )
    suggestions = (
        skew_join(
            search_terms,
            _find_nearest_columns(search_terms, available_columns),
            [*CLASS_KEY, "form", "tolerance"],
        )
        .groupBy(*CLASS_KEY, "iri")
        .agg(F.min("nearest").alias("best"))
    )
    return unmatched.join(suggestions, [*CLASS_KEY, "iri"], "left").selectExpr(
        *CLASS_KEY, "iri", "best.column_name as suggestion", "best.distance"
    )


def find_reachable_entities(model: BoundModel) -> DataFrame:
    """Find all entity pairs connected by a directed path of foreign keys, with the minimum number of joins."""
    edges = model.relationships.selectExpr(
        *RUN_KEY, "from_entity as source", "to_entity as target", "name"
    )
    return find_shortest_paths(edges, RUN_KEY).selectExpr(
        *RUN_KEY,
        "source as from_entity",
        "target as to_entity",
        "steps as joins",
        "first_edge as first_relationship",
    )


@by_part
def entity_sizes(model: BoundModel) -> DataFrame:
    """Each entity with its table and key, its properties by origin, those that were skipped, and its relationships."""
    members = union_all(
        model.columns.filter("exposed").select(*CLASS_KEY, "origin"),
        model.data_properties.filter("reason is not null").selectExpr(
            *CLASS_KEY, "true as is_skipped"
        ),
        model.foreign_keys.filter("not is_spare and reason is null").selectExpr(
            *RUN_KEY,
            "stack(2, class_iri, true, range_iri, false) as (class_iri, is_source)",
        ),
    )
    count_exprs = {
        "properties": "count(origin)",
        "foreign_key_properties": "count_if(origin = 'fk')",
        "unmapped_properties": "count_if(origin = 'unmapped')",
        "skipped_properties": "count_if(is_skipped)",
        "outgoing_relationships": "count_if(is_source)",
        "incoming_relationships": "count_if(not is_source)",
    }
    sizes = members.groupBy(CLASS_KEY).agg(
        *(F.expr(f"{expr} as {name}") for name, expr in count_exprs.items())
    )
    return model.bound_entities.join(sizes, CLASS_KEY).select(
        *RUN_KEY, "entity", "table_schema", "table_name", "key_property", *count_exprs
    )
