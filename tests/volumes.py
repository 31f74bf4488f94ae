"""Helpers for measuring the shuffle writes and row counts of Spark jobs."""

import uuid
from collections import Counter
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, SparkSession


def measure_shuffle_writes(
    spark: SparkSession, action: Callable[[], object]
) -> Counter:
    """Run ``action`` and return the total shuffle ``rows`` and ``bytes`` written by its jobs."""
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker, totals = sc.statusTracker(), Counter()
    for stage_id in {
        sid
        for job_id in tracker.getJobIdsForGroup(job_group_id)
        for sid in tracker.getJobInfo(job_id).stageIds
    }:
        stage = sc._jsc.sc().statusStore().lastStageAttempt(stage_id)
        totals.update(rows=stage.shuffleWriteRecords(), bytes=stage.shuffleWriteBytes())
    return totals


def _iter_plan_row_counts(node) -> Iterator[int]:
    for metric_name in ("numOutputRows", "pythonNumRowsReceived"):
        if node.metrics().contains(metric_name):
            yield node.metrics().apply(metric_name).value()
    if node.nodeName() == "AdaptiveSparkPlan":
        yield from _iter_plan_row_counts(node.executedPlan())
    elif node.nodeName().endswith("QueryStage"):
        yield from _iter_plan_row_counts(node.plan())
    for index in range(node.children().size()):
        yield from _iter_plan_row_counts(node.children().apply(index))


def peak_rows(df: DataFrame) -> int:
    """Collect ``df`` and return the maximum output row count of any node in its physical plan."""
    df.collect()
    return max(_iter_plan_row_counts(df._jdf.queryExecution().executedPlan()))
