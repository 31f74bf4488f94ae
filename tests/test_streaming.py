"""Test that stored streaming results match a single batch regardless of row order, micro-batching and restarts."""

import random
from itertools import count

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ontoloom.queries import demo_model as demo
from ontoloom.queries import streams
from ontoloom.sources.tables import Tables
from ontoloom.storage.key_ranges import KeyRangeLayout
from ontoloom.streaming import live_catalog, live_entity
from ontoloom.streaming.graph_store import GraphStore
from ontoloom.streaming.live_catalog import LiveCatalog
from ontoloom.streaming.live_entity import IntegrityMonitor, LiveEntity
from ontoloom.streaming.merged_table import MergedTable
from tests.helpers import assert_same_rows, collect_tuples

_NUM_BATCHES = 5


@pytest.fixture
def data_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture
def feed(spark, data_dir, tmp_path):
    """Return a function that streams a table's rows in random order over several micro-batches."""

    def make_stream(table_name: str, schema: str | None = None):
        table = pq.read_table(f"{data_dir}/{table_name}.parquet")
        indices = random.Random(5).sample(range(len(table)), len(table))
        (tmp_path / f"{table_name}.parquet").mkdir()
        for batch in range(_NUM_BATCHES):
            pq.write_table(
                table.take(indices[batch::_NUM_BATCHES]),
                tmp_path / f"{table_name}.parquet" / f"{batch}.parquet",
            )
        return Tables(spark, str(tmp_path)).stream(
            table_name, schema, maxFilesPerTrigger="1"
        )

    return make_stream


@pytest.fixture
def run_with_a_stop(monkeypatch):
    """Return a runner that fails a job once, between a batch write and its checkpoint commit, then restarts it."""
    original_merge = MergedTable.merge
    attempt_counter = count(1)

    def merge_then_fail(table, batch_df, batch_id):
        original_merge(table, batch_df, batch_id)
        if batch_id == 3 and next(attempt_counter) == 1:
            raise InterruptedError

    def run_with_restart(make_job):
        monkeypatch.setattr(MergedTable, "merge", merge_then_fail)
        with pytest.raises(StreamingQueryException):
            make_job().start().awaitTermination()
        job = make_job()
        job.start().awaitTermination()
        return job

    return run_with_restart


def test_graph_store(spark, data_dir, feed, run_with_a_stop, tmp_path):
    triples = feed("triples")
    store = run_with_a_stop(lambda: GraphStore(triples, f"{tmp_path}/store"))
    assert_same_rows(
        store.sizes(), collect_tuples(streams.stream_triple_ingest(spark, data_dir))
    )


def test_live_catalog(spark, data_dir, feed, run_with_a_stop, tmp_path, monkeypatch):
    monkeypatch.setattr(live_catalog, "EVIDENCE_PER_FILE", 7)
    files = feed("lake_files")
    catalog = run_with_a_stop(
        lambda: LiveCatalog(
            files, Tables(spark, data_dir)["lakehouses"], f"{tmp_path}/store"
        )
    )
    assert_same_rows(
        catalog.tables(),
        collect_tuples(streams.stream_catalog_refresh(spark, data_dir)),
    )


def test_live_entity(spark, data_dir, feed, run_with_a_stop, tmp_path):
    changes = feed("subscribers", demo.SUBSCRIBER_FEED_SCHEMA)
    entity = run_with_a_stop(
        lambda: LiveEntity(streams.LIVE_SUBSCRIBER, changes, f"{tmp_path}/store")
    )
    assert_same_rows(
        entity.instances(),
        collect_tuples(streams.stream_entity_upsert(spark, data_dir)),
    )
    null_key_changes = set(
        collect_tuples(
            Tables(spark, data_dir)["subscribers"].filter("subscriber_key is null"),
            "change_id",
        )
    )
    assert null_key_changes
    assert_same_rows(entity.quarantine.read().select("change_id"), null_key_changes)


def test_integrity_monitor(
    spark, data_dir, feed, run_with_a_stop, tmp_path, monkeypatch
):
    monkeypatch.setattr(live_entity, "IDS_PER_FILE", 200)
    changes = feed("subscribers", demo.SUBSCRIBER_FEED_SCHEMA)
    tables = Tables(spark, data_dir)
    monitor = run_with_a_stop(
        lambda: IntegrityMonitor(
            demo.SUBSCRIBER,
            changes,
            streams.MONITORED_RULES,
            tables,
            f"{tmp_path}/store",
        )
    )
    assert_same_rows(
        monitor.days.read(),
        collect_tuples(streams.stream_integrity_monitor(spark, data_dir)),
    )


def test_table_is_empty_before_first_batch(spark, data_dir, tmp_path):
    assert (
        GraphStore(Tables(spark, data_dir).stream("triples"), str(tmp_path))
        .sizes()
        .isEmpty()
    )


def test_lookup_prunes_files_by_key_range(spark, tmp_path):
    batches = [
        spark.range(0, 4_000),
        spark.range(3_000, 6_000),
        spark.range(5_900, 7_000),
    ]
    table = MergedTable(
        spark,
        str(tmp_path),
        DataFrame.distinct,
        batches[0],
        KeyRangeLayout(F.col("id"), 100),
    )
    for batch_id, batch_df in enumerate(batches):
        table.merge(batch_df, batch_id)
    assert len(list(tmp_path.glob("*[23]/*/rows/part-*"))) > 70

    lookup_keys = spark.createDataFrame([(17,), (17,), (5_950,), (9_999,)], "id long")
    candidates_df = table.earlier_rows(lookup_keys, len(batches))
    assert len(candidates_df.inputFiles()) == 3
    assert_same_rows(
        candidates_df.join(lookup_keys, "id", "left_semi"), [(17,), (5_950,), (5_950,)]
    )
    assert not table.earlier_rows(spark.range(7_000, 9_000), len(batches)).inputFiles()
