"""Queries that apply and validate the ``Demo`` model's bindings against its source tables."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ontoloom.instances import checks, discovery, entities, relationships
from ontoloom.instances.triples import InstanceGraph
from ontoloom.queries import demo_model as demo
from ontoloom.sinks.ntriples import write_ntriples
from ontoloom.sinks.tables import write_table
from ontoloom.sources.ntriples import read_ntriples
from ontoloom.sources.tables import Tables
from ontoloom.storage.scratch import new_scratch_path

SUBSCRIBER_PROPERTIES = {
    "id": "subscriber_key",
    "display_name": "nickname",
    "plan": "plan_code",
    "home": "home_premise_key",
    "joined": "joined_on",
    "credit": "credit_limit",
    "line_total": "line_count",
    "paperless": "paperless",
    "last_change": "updated_at",
    "interests": "interests",
}
EXPORTED_PROPERTIES = {
    "Nickname": "nickname",
    "Joined On": "joined_on",
    "Credit Limit": "credit_limit",
    "Line Count": "line_count",
    "Paperless": "paperless",
}
SUBSCRIBER_GRAPH = InstanceGraph(
    demo.NAME,
    replace(demo.SUBSCRIBER, properties=EXPORTED_PROPERTIES),
    (demo.LIVES_AT, demo.HAS_PARENT),
)

_ATTRIBUTE_COLUMNS = [
    "nickname",
    "plan_code",
    "home_premise_key",
    "billing_premise_key",
    "parent_key",
]
COMPARED_COLUMNS = [
    *_ATTRIBUTE_COLUMNS,
    "joined_on",
    "credit_limit",
    "line_count",
    "paperless",
]
FINGERPRINTED_COLUMNS = ["subscriber_key", *_ATTRIBUTE_COLUMNS]
SNAPSHOT_TIME = "2024-07-01 00:00:00"


def entity_materialize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the Subscriber entity, with its bound columns renamed and cast to their logical types."""
    subscriber = replace(demo.SUBSCRIBER, properties=SUBSCRIBER_PROPERTIES)
    return entities.write_entity(
        subscriber,
        Tables(spark, data_dir)[subscriber.table],
        new_scratch_path(spark, "entity"),
    )


def relationship_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the edges of the relationships, partitioned by relationship."""
    bindings = [
        demo.LIVES_AT,
        demo.BILLED_AT,
        demo.HAS_PARENT,
        demo.PLACED_BY,
        demo.CUSTOMER_IN,
        demo.SUPPLIER_IN,
    ]
    return write_table(
        relationships.build_edges(Tables(spark, data_dir), bindings),
        new_scratch_path(spark, "edges"),
        "relationship",
    )


def referential_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per relationship, the foreign-key values that have no target row."""
    bindings = [
        demo.LIVES_AT,
        demo.BILLED_AT,
        demo.HAS_PARENT,
        demo.PLACED_BY,
        demo.LINE_OF,
        demo.LINE_PART,
        demo.EVENT_BY,
    ]
    return checks.count_orphans(Tables(spark, data_dir), bindings)


def enum_conformance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find values in bound columns that their enumerations don't allow."""
    return checks.find_enum_violations(Tables(spark, data_dir), demo.ENUMERATIONS)


def key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the declared single-column and composite keys uniquely identify the rows of their tables."""
    return checks.profile_keys(Tables(spark, data_dir), demo.KEYS)


def observed_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each relationship's cardinality in the data, next to the declared one."""
    bindings = [
        demo.LIVES_AT,
        demo.BILLED_AT,
        demo.PLACED_BY,
        demo.PLACES,
        demo.LINE_OF,
        demo.LABEL_OF,
    ]
    return checks.check_cardinalities(Tables(spark, data_dir), bindings)


def relationship_path_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines and their value by the buyer's region and nation, along four relationships."""
    join_path = [demo.LINE_OF, demo.PLACED_BY, demo.CUSTOMER_IN, demo.NATION_IN]
    totals = relationships.roll_up(
        Tables(spark, data_dir),
        join_path,
        "l_extendedprice",
        {"Region": "r_name", "Nation": "n_name"},
    )
    return totals.select(
        "r_name", "n_name", "Line_count", "Order_count", "Customer_count", "total"
    ).toDF(
        "region", "nation", "line_count", "order_count", "customer_count", "total_price"
    )


def hierarchy_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each subscriber's root and depth in the parent hierarchy, flagging broken chains and cycles."""
    return relationships.resolve_hierarchy(Tables(spark, data_dir), demo.HAS_PARENT)


def instance_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a deterministic ID and a percent-encoded IRI for every premise."""
    return entities.identify_instances(
        demo.NAME, demo.PREMISE, Tables(spark, data_dir)[demo.PREMISE.table]
    )


def surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a copy of the premises with a surrogate key for their composite key, and count the rows per key."""
    keyed_premises = entities.with_surrogate_key(
        Tables(spark, data_dir)[demo.PLOT_KEY.table], demo.PLOT_KEY.columns
    )
    written = write_table(keyed_premises, new_scratch_path(spark, "keyed-table"))
    return entities.with_key_count(
        written.select("record_id", *demo.PLOT_KEY.columns, "surrogate_key"),
        "surrogate_key",
    )


def instance_triples(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current subscribers and their relationships as RDF triples; also written as N-Triples."""
    triples = SUBSCRIBER_GRAPH.to_triples(Tables(spark, data_dir))
    write_ntriples(triples, new_scratch_path(spark, "instance-triples"))
    return triples


def instance_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the subscribers as N-Triples and rebuild their table from it, to show that the round trip is lossless."""
    tables = Tables(spark, data_dir)
    export_path = new_scratch_path(spark, "instance-triples")
    write_ntriples(SUBSCRIBER_GRAPH.to_triples(tables), export_path)
    rebuilt = SUBSCRIBER_GRAPH.to_rows(read_ntriples(spark, export_path))
    return write_table(rebuilt, new_scratch_path(spark, "entity"))


def entity_snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff two subscriber snapshots, built from the changes before ``SNAPSHOT_TIME`` and those at or after it."""
    changes = Tables(spark, data_dir)[demo.SUBSCRIBER.table]
    is_before_cutoff = F.col("updated_at") < F.lit(SNAPSHOT_TIME).cast("timestamp_ntz")
    return entities.diff_snapshots(
        demo.SUBSCRIBER,
        changes.filter(is_before_cutoff),
        changes.filter(~is_before_cutoff),
        COMPARED_COLUMNS,
    )


def table_fingerprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a fingerprint of the subscribers' bound columns that is independent of row order."""
    return entities.fingerprint_rows(
        Tables(spark, data_dir)[demo.SUBSCRIBER.table], FINGERPRINTED_COLUMNS
    )


def approx_key_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each string or integer column of the subscriber and premise tables as a candidate key."""
    return discovery.find_key_candidates(
        Tables(spark, data_dir), [demo.SUBSCRIBER.table, demo.PREMISE.table]
    )


def approx_fk_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely foreign keys: subscriber columns whose values mostly appear in a key column."""
    return discovery.find_foreign_key_candidates(
        Tables(spark, data_dir), demo.SUBSCRIBER, [demo.PREMISE, demo.SUBSCRIBER]
    )
