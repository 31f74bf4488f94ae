"""Entity table operations: typed properties, instance ids and change detection."""

import logging
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ontoloom.functions.identifiers import percent_encoded, stable_id
from ontoloom.functions.rules import all_matches
from ontoloom.functions.types import SPARK_TYPES, logical_type_of
from ontoloom.instances.bindings import Entity
from ontoloom.operators.digests import compute_ordered_digest
from ontoloom.operators.joins import skew_join
from ontoloom.operators.tables import column, union_all
from ontoloom.sinks.tables import write_csv, write_table
from ontoloom.storage.scratch import materialize
from ontoloom.storage.versions import VersionedFolder

_log = logging.getLogger(__name__)

# Three hex digits give 4,096 buckets, which also caps the number of digests collected in the final aggregation.
_BUCKET_DIGITS = 3


def get_property_types(entity: Entity, df: DataFrame) -> dict[str, str]:
    """Infer each property's logical type from the table schema, omitting properties with unsupported types."""
    types = {
        name: logical_type_of(df.schema[source_column].dataType)
        for name, source_column in entity.properties.items()
    }
    return {name: logical_type for name, logical_type in types.items() if logical_type}


def typed_rows(entity: Entity, df: DataFrame) -> DataFrame:
    """Select the entity's property columns, cast to their logical types and aliased to their property names."""
    types = get_property_types(entity, df)
    return df.select(
        [
            column(entity.properties[name]).cast(SPARK_TYPES[logical_type]).alias(name)
            for name, logical_type in types.items()
        ]
    )


def write_entity(entity: Entity, df: DataFrame, output_path: str) -> DataFrame:
    """Write the ``entity`` table and a log of skipped properties to a new version of ``output_path``."""
    typed_df = typed_rows(entity, df)
    skipped_properties = [
        {
            "entity": entity.name,
            "name": name,
            "reason": "UNSUPPORTED_COLUMN_TYPE",
            "detail": df.schema[source_column].simpleString(),
        }
        for name, source_column in entity.properties.items()
        if name not in typed_df.columns
    ]
    with VersionedFolder(df.sparkSession, output_path).new_version() as folder:
        if skipped_properties:
            _log.info("left out of %s: %s", entity.name, skipped_properties)
            write_csv(
                df.sparkSession.createDataFrame(
                    pa.Table.from_pylist(skipped_properties)
                ),
                f"{folder}/skips_csv",
            )
        return write_table(typed_df, f"{folder}/entity")


def get_model_namespace(model: str) -> str:
    """Return the IRI prefix for a model's entities, properties and instances."""
    return f"urn:ontology:{model.lower()}#"


def instance_iri(model: str, entity: Entity, key: Column) -> Column:
    """Build the IRI of the instance identified by ``key``."""
    return F.concat(
        F.lit(get_model_namespace(model)),
        percent_encoded(F.lit(entity.name)),
        F.lit("/"),
        percent_encoded(key.cast("string")),
    )


def identify_instances(model: str, entity: Entity, df: DataFrame) -> DataFrame:
    """Assign a deterministic ``instance_id`` and ``iri`` to each distinct key. Raises ``ValueError`` on a collision."""
    key = column(entity.key)
    key_counts_df = (
        df.filter(key.isNotNull()).groupBy(key).agg(F.count("*").alias("row_count"))
    )
    instance_id = stable_id(
        F.lit(model), F.lit("instance"), F.lit(entity.name), key.cast("string")
    )
    instances_df = key_counts_df.select(
        key,
        instance_id.alias("instance_id"),
        instance_iri(model, entity, key).alias("iri"),
        "row_count",
    )
    instances_df = materialize(instances_df, "instance-ids")
    collision = (
        instances_df.selectExpr("explode(array(instance_id, iri)) as name")
        .groupBy("name")
        .count()
        .filter("count > 1")
        .first()
    )
    if collision:
        raise ValueError(
            f"several instances of {entity.name} are called {collision['name']}"
        )
    return instances_df


def with_surrogate_key(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Add ``surrogate_key``, the SHA-256 digest of the composite key, or null if any key column is null."""
    parts = [column(name).cast("string") for name in key_columns]
    # Length-prefix each part so that different keys cannot concatenate to the same string.
    serialized_key = F.concat(
        *(F.concat(F.length(part).cast("string"), F.lit(":"), part) for part in parts)
    )
    return df.withColumn("surrogate_key", F.sha2(serialized_key, 256))


def with_key_count(df: DataFrame, key: str) -> DataFrame:
    """Add ``rows_with_key``, the number of rows with the same ``key``, or null if the key is null."""
    key_counts_df = df.groupBy(key).agg(F.count("*").alias("rows_with_key"))
    return union_all(df.filter(F.isnull(key)), skew_join(df, key_counts_df, key))


def diff_snapshots(
    entity: Entity, old_df: DataFrame, new_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return the instances that differ between two snapshots, with their ``change`` type and ``changed_columns``."""

    def build_snapshot(df: DataFrame, struct_name: str) -> DataFrame:
        return entity.current_rows(df, *columns).select(
            column(entity.key), F.struct(*map(column, columns)).alias(struct_name)
        )

    before, after = F.col("before"), F.col("after")
    changed_columns = all_matches(
        {name: ~before[name].eqNullSafe(after[name]) for name in columns}
    )
    return (
        build_snapshot(old_df, "before")
        .join(build_snapshot(new_df, "after"), entity.key, "full")
        .filter(~before.eqNullSafe(after))
        .select(
            column(entity.key),
            F.when(before.isNull(), "added")
            .when(after.isNull(), "removed")
            .otherwise("changed")
            .alias("change"),
            F.when(
                before.isNotNull() & after.isNotNull(),
                F.array_join(changed_columns, ","),
            ).alias("changed_columns"),
        )
    )


def fingerprint_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute an order-independent, two-level digest of ``columns``: one row per ``bucket``, plus bucket ``all``.

    Rows are bucketed by digest prefix, so buckets are balanced and comparing them shows where two tables differ.
    """
    serialized_values = [
        F.concat(
            F.coalesce(F.concat(F.lit("V"), column(name).cast("string")), F.lit("N")),
            F.lit("\0"),
        )
        for name in columns
    ]
    digests_df = df.groupBy(
        F.sha2(F.concat(*serialized_values), 256).alias("digest")
    ).count()
    bucketed_df = digests_df.withColumn(
        "bucket", F.substring("digest", 1, _BUCKET_DIGITS)
    )
    row_count = F.col("count")
    buckets_df = compute_ordered_digest(
        bucketed_df,
        ["bucket"],
        ["digest"],
        F.col("digest"),
        {"row_count": row_count},
        row_count,
    )
    buckets_df = materialize(buckets_df, "buckets")
    table_digest_df = buckets_df.selectExpr(
        "'all'",
        "zeroifnull(sum(row_count))",
        "sha2(array_join(sort_array(collect_list(struct(bucket, sha256))).sha256, ''), 256)",
    )
    return buckets_df.select("bucket", "row_count", "sha256").union(table_digest_df)
