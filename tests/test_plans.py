"""Test physical plan properties that only matter at scale."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ontoloom.operators.joins import skew_join
from ontoloom.plans.convert import convert
from ontoloom.publishing.gate import with_fingerprint
from ontoloom.queries import catalogs, deployments, instances, ontologies
from ontoloom.storage.scratch import materialize
from tests.helpers import assert_same_rows, collect_tuples

# Simulate cluster-scale planning: disable auto broadcast and treat partitions over a few kilobytes as skewed.
_CLUSTER_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
}


@pytest.fixture
def cluster(spark):
    original_conf = {key: spark.conf.get(key) for key in _CLUSTER_SETTINGS}
    for key, value in _CLUSTER_SETTINGS.items():
        spark.conf.set(key, value)
    yield spark
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def plan_of(capsys):
    def get_final_plan(df: DataFrame) -> str:
        df.collect()
        df.explain("formatted")
        return capsys.readouterr().out

    return get_final_plan


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_matches_regular_join(spark, how):
    left_df = spark.createDataFrame(
        [(1, "a", 1), (1, "a", 2), (1, None, 3), (None, None, 4), (2, "b", 5)],
        "k int, `j.j` string, v int",
    )
    right_df = spark.createDataFrame(
        [(1, "a", 6), (1, "a", 7), (1, None, 8), (None, None, 9)],
        "k long, `j.j` string, w int",
    )
    renamed = (df.withColumnRenamed("j.j", "j") for df in (left_df, right_df))
    assert_same_rows(
        skew_join(left_df, right_df, ["k", "j.j"], how),
        collect_tuples(DataFrame.join(*renamed, ["k", "j"], how)),
    )


def test_skew_join_splits_skewed_partition_when_regular_join_cannot(cluster, plan_of):
    df = cluster.range(0, 200_000, numPartitions=8).selectExpr(
        "if(id % 10 = 0, id % 1000, 0) as key", "id % 5000 as item"
    )
    key_counts = df.groupBy("key").count()

    def aggregate_counts(joined_df: DataFrame) -> DataFrame:
        return joined_df.groupBy("key", "item").agg(F.sum("count"))

    assert "skew=true" not in plan_of(aggregate_counts(df.join(key_counts, "key")))
    assert "skew=true" in plan_of(aggregate_counts(skew_join(df, key_counts, "key")))


@pytest.mark.parametrize(
    ("query", "unread"),
    [
        (catalogs.table_discovery, "body"),
        (ontologies.rdf_classes, "stated_at"),
        (instances.referential_integrity, "remarks"),
        (instances.entity_snapshot_diff, "remarks"),
        (instances.observed_cardinality, "text"),
        (instances.relationship_path_rollup, "l_shipdate"),
    ],
)
def test_query_prunes_unused_columns_and_avoids_python_udfs(
    spark, data_root, plan_of, query, unread
):
    plan = plan_of(query(spark, str(data_root / "sf0.001")))
    schemas = re.findall("ReadSchema: (.*)", plan)
    assert schemas and not any(f"{unread}:" in schema for schema in schemas)
    assert not re.search("Python|Arrow|CartesianProduct|NestedLoop", plan)


def test_predicates_are_pushed_down_to_triples_scan(spark, data_root, plan_of):
    plan = plan_of(ontologies.ontology_headers(spark, str(data_root / "sf0.001")))
    assert "EqualTo(p,rdf:type)" in plan and "EqualTo(p,rdfs:label)" in plan


def test_change_preview_applies_window_limit_before_shuffle(spark, data_root, plan_of):
    plan = plan_of(deployments.change_preview(spark, str(data_root / "sf0.01")))
    assert re.search(r"row_number\(\), 15, Partial", plan)


def test_class_property_windows_are_range_partitioned(spark, data_root, plan_of):
    plan = plan_of(ontologies.rdf_data_properties(spark, str(data_root / "sf0.001")))
    windows = re.findall(r"windowspecdefinition\((.*?)specifiedwindowframe", plan)
    assert windows and all("_range" in window for window in windows)
