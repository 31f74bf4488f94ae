"""Queries that run the streaming jobs until all available input is processed."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from ontoloom.queries import demo_model as demo
from ontoloom.sources.tables import Tables
from ontoloom.storage.scratch import new_scratch_path
from ontoloom.streaming.graph_store import GraphStore
from ontoloom.streaming.live_catalog import LiveCatalog
from ontoloom.streaming.live_entity import IntegrityMonitor, LiveEntity

LIVE_COLUMNS = "subscriber_key change_id nickname plan_code home_premise_key credit_limit line_count updated_at".split()
LIVE_SUBSCRIBER = replace(
    demo.SUBSCRIBER, properties={name: name for name in LIVE_COLUMNS}
)
MONITORED_RULES = {"orphan_homes": demo.LIVES_AT, "bad_plans": demo.PLAN_ENUMERATION}


def stream_triple_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the triples into a deduplicated store, and report each ontology's size."""
    store = GraphStore(
        Tables(spark, data_dir).stream("triples"),
        new_scratch_path(spark, "graph-store"),
    )
    store.start().awaitTermination()
    return store.sizes()


def stream_catalog_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the Delta log files into a stored catalog, and list its tables."""
    tables = Tables(spark, data_dir)
    catalog = LiveCatalog(
        tables.stream("lake_files"),
        tables["lakehouses"],
        new_scratch_path(spark, "live-catalog"),
    )
    catalog.start().awaitTermination()
    return catalog.tables()


def stream_entity_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the subscriber change stream into an entity table, and return the table."""
    changes = Tables(spark, data_dir).stream(
        demo.SUBSCRIBER.table, demo.SUBSCRIBER_FEED_SCHEMA
    )
    entity = LiveEntity(
        LIVE_SUBSCRIBER, changes, new_scratch_path(spark, "live-entity")
    )
    entity.start().awaitTermination()
    return entity.instances()


def stream_integrity_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing keys, orphaned home premise keys and invalid plans per day in the subscriber change stream."""
    tables = Tables(spark, data_dir)
    changes = tables.stream(demo.SUBSCRIBER.table, demo.SUBSCRIBER_FEED_SCHEMA)
    monitor = IntegrityMonitor(
        demo.SUBSCRIBER,
        changes,
        MONITORED_RULES,
        tables,
        new_scratch_path(spark, "monitor"),
    )
    monitor.start().awaitTermination()
    return monitor.days.read()
