"""Diff builds against live items and audit published bindings against the catalog."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ontoloom.binding.entities import DEFAULT_SCHEMA
from ontoloom.binding.keys import TABLE_KEY
from ontoloom.functions.types import logical_type
from ontoloom.operators.digests import compute_ordered_digest
from ontoloom.operators.joins import skew_join
from ontoloom.operators.tables import union_all
from ontoloom.publishing.carryover import (
    PAIR_KEY,
    build_tag_mapping,
    join_to_pairs,
    apply_tag_mapping,
)
from ontoloom.sources.definition_text import (
    extract_column_bindings,
    ensure_chunk_column,
    extract_tmdl_name,
)

PREVIEW_LENGTH = 15


def _compute_text_digests(files: DataFrame, *key_columns: str) -> DataFrame:
    """Return each file's ``key_columns``, path and the ``sha256`` of its text, ignoring carriage returns."""
    file_key = [*key_columns, "file_path"]
    text = F.expr(r"replace(body, '\r')")
    if "piece" in files.columns:
        return compute_ordered_digest(files, file_key, ["piece"], text, {})
    return files.select(*file_key, F.sha2(text, 256).alias("sha256"))


def diff_files(
    pairs: DataFrame, build_files: DataFrame, live_files: DataFrame
) -> DataFrame:
    """Return the ``change`` for each pair and path, ignoring line endings and tags that would be preserved."""
    tag_mapping = build_tag_mapping(pairs, build_files, live_files)
    paired = join_to_pairs(build_files, pairs, "build_id")
    retagged = apply_tag_mapping(paired, tag_mapping).select(paired.columns)
    new_digests = _compute_text_digests(retagged, *PAIR_KEY).withColumnRenamed(
        "sha256", "new"
    )
    old_digests = join_to_pairs(
        _compute_text_digests(live_files, "definition_id"), pairs, "live_id"
    ).withColumnRenamed("sha256", "old")
    return new_digests.join(old_digests, [*PAIR_KEY, "file_path"], "full").selectExpr(
        *PAIR_KEY,
        "file_path",
        """case when old is null then 'added' when new is null then 'removed'
                when old = new then 'same' else 'changed' end as change""",
    )


def count_exact_changes(old_files: DataFrame, new_files: DataFrame) -> DataFrame:
    """Count the ``removed``, ``added`` and ``changed`` files per definition, using a byte-exact comparison."""
    file_key = ["definition_id", "file_path"]
    all_files = union_all(
        ensure_chunk_column(old_files).selectExpr("*", "false as is_new"),
        ensure_chunk_column(new_files).selectExpr("*", "true as is_new"),
    )
    digests = (
        compute_ordered_digest(
            all_files, [*file_key, "is_new"], ["piece"], F.col("body"), {}
        )
        .groupBy(file_key)
        .agg(
            F.expr("min(sha256) filter (where not is_new) as old"),
            F.expr("min(sha256) filter (where is_new) as new"),
        )
    )
    conditions = {
        "removed": "new is null",
        "added": "old is null",
        "changed": "old != new",
    }
    counts = (
        F.count_if(F.expr(condition)).alias(name)
        for name, condition in conditions.items()
    )
    return digests.groupBy("definition_id").agg(*counts)


def diff_entities(
    pairs: DataFrame, build_files: DataFrame, live_files: DataFrame
) -> DataFrame:
    """For each pair, classify every ``entity`` as ``added``, ``removed`` or ``kept`` by the update."""

    def extract_entities(files: DataFrame, join_key: str) -> DataFrame:
        entities = files.select(
            "definition_id",
            extract_tmdl_name("entities").alias("entity"),
            F.lit(join_key).alias("side"),
        )
        return join_to_pairs(entities.filter("entity is not null"), pairs, join_key)

    change_sql = "case when max(side) = 'build_id' then 'added' when min(side) = 'live_id' then 'removed' else 'kept' end"
    return (
        union_all(
            extract_entities(build_files, "build_id"),
            extract_entities(live_files, "live_id"),
        )
        .groupBy(*PAIR_KEY, "entity")
        .agg(F.expr(change_sql).alias("fate"))
    )


def preview_updates(
    pairs: DataFrame, build_files: DataFrame, live_files: DataFrame
) -> DataFrame:
    """Return each pair's model size before and after the update, and the first entities that would be removed.

    The ``*_before`` counts are zero for a pair without a ``live_id``.
    """
    is_entity = extract_tmdl_name("entities").isNotNull()
    metrics = {
        "entities": is_entity.cast("int"),
        "properties": F.when(
            is_entity, F.regexp_count("body", F.lit(r"(?dm)^\tproperty "))
        ),
        "relationships": F.when(
            F.col("file_path") == "entityRelationships.tmdl",
            F.regexp_count("body", F.lit("(?dm)^entityRelationship ")),
        ),
    }

    def compute_model_sizes(files: DataFrame, join_key: str, suffix: str) -> DataFrame:
        sums = (
            F.sum(metric).alias(f"{name}_{suffix}") for name, metric in metrics.items()
        )
        return join_to_pairs(files.groupBy("definition_id").agg(*sums), pairs, join_key)

    entity_changes = diff_entities(pairs, build_files, live_files)
    # Spark applies the per-pair row limit within each task before the shuffle.
    row_number = F.row_number().over(Window.partitionBy(PAIR_KEY).orderBy("entity"))
    first_removed = (
        entity_changes.filter("fate = 'removed'")
        .withColumn("place", row_number)
        .filter(F.col("place") <= PREVIEW_LENGTH)
    )
    combined = union_all(
        pairs,
        compute_model_sizes(live_files, "live_id", "before"),
        compute_model_sizes(build_files, "build_id", "after"),
        entity_changes.select(*PAIR_KEY, "fate"),
        first_removed.select(*PAIR_KEY, "entity"),
    )
    metric_columns = [
        f"{name}_{suffix}" for name in metrics for suffix in ("before", "after")
    ]
    return combined.groupBy(PAIR_KEY).agg(
        *(F.zeroifnull(F.sum(name)).alias(name) for name in metric_columns),
        F.expr("count_if(fate = 'added') as entities_added"),
        F.expr("count_if(fate = 'removed') as entities_removed"),
        F.expr("array_join(sort_array(collect_list(entity)), ', ') as removed_preview"),
        F.expr("count_if(fate = 'removed') - count(entity) as removed_more"),
    )


def audit_bindings(items: DataFrame, files: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return every column binding of ``items``, with a ``status`` indicating whether it still matches the catalog."""
    normalized_catalog = catalog.fillna({"table_schema": DEFAULT_SCHEMA})
    tables = normalized_catalog.groupBy(TABLE_KEY).agg(
        (F.count("column_name") > 0).alias("is_readable")
    )
    columns = normalized_catalog.groupBy(*TABLE_KEY, "column_name").agg(
        F.collect_set(logical_type("data_type")).alias("types")
    )
    bindings = extract_column_bindings(
        skew_join(files, items, "definition_id", "left_semi")
    )
    return (
        skew_join(
            bindings, items.select("definition_id", "lakehouse_id"), "definition_id"
        )
        .transform(skew_join, tables, TABLE_KEY, "left")
        .transform(skew_join, columns, [*TABLE_KEY, "column_name"], "left")
        .selectExpr(
            *bindings.columns,
            """case when is_readable is null then 'table_missing'
                    when not is_readable then 'table_unreadable'
                    when types is null then 'column_missing'
                    when array_contains(types, bound_type) then 'ok'
                    else 'type_changed' end as status""",
        )
    )
