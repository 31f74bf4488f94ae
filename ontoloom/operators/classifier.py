"""Naive Bayes using joins and aggregations. The model is a table, so it scales to any number of features and labels."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ontoloom.operators.joins import skew_join
from ontoloom.operators.tables import union_all
from ontoloom.storage.scratch import materialize

# Weight of per-label feature frequencies relative to global frequencies (Jelinek-Mercer smoothing).
_OWN_FREQUENCY_WEIGHT = 9.0
# Log-likelihoods are summed as fixed-point integers so that summation order can't change a prediction.
_FIXED_POINT_SCALE = 1_000_000


def predict_labels(
    items: DataFrame, keys: Sequence[str], features: DataFrame, examples: DataFrame
) -> DataFrame:
    """Add the ``predicted`` label to ``items``. It is null only if there are no training examples.

    ``features`` holds each item's distinct ``feature`` values. ``examples`` holds each training item's ``label``,
    with duplicate rows acting as weights. Items with no known features get the most frequent label.
    """
    weights = materialize(
        examples.groupBy(*keys, "label").agg(F.count("*").alias("weight")), "examples"
    )
    feature_counts = (
        features.join(weights, list(keys))
        .groupBy("feature", "label")
        .agg(F.sum("weight").alias("uses"))
    )
    feature_counts = materialize(feature_counts, "feature-counts")
    label_totals = (
        union_all(weights, feature_counts)
        .groupBy("label")
        .agg(F.sum("weight").alias("examples"), F.sum("uses").alias("label_uses"))
    )
    labels = materialize(label_totals, "labels")
    majority_label, total_uses = labels.selectExpr(
        "min_by(label, struct(-examples, label))", "sum(label_uses)"
    ).first()

    lift = (F.col("uses") / F.col("label_uses")) / (
        F.col("feature_uses") / F.lit(total_uses)
    )
    model = skew_join(feature_counts, labels, "label").withColumn(
        "feature_uses", F.sum("uses").over(Window.partitionBy("feature"))
    )
    model = model.select(
        "feature",
        "label",
        (F.log("examples") * _FIXED_POINT_SCALE).cast("long").alias("prior"),
        (F.log1p(lift * _OWN_FREQUENCY_WEIGHT) * _FIXED_POINT_SCALE)
        .cast("long")
        .alias("evidence"),
    )
    predictions = (
        skew_join(features, model, "feature")
        .groupBy(*keys, "label")
        .agg((F.max("prior") + F.sum("evidence")).alias("score"))
        .groupBy(*keys)
        .agg(F.min_by("label", F.struct(-F.col("score"), "label")).alias("predicted"))
    )
    return skew_join(items, predictions, list(keys), "left").withColumn(
        "predicted", F.coalesce("predicted", F.lit(majority_label))
    )


def compute_held_out_accuracy(
    predictions: DataFrame, label_col: str, prediction_col: str
) -> DataFrame:
    """Return one row with the ``accuracy`` on the ``held_out`` rows and the majority-class ``baseline``."""
    labelled_df = predictions.selectExpr(
        "held_out", f"{label_col} as label", f"{prediction_col} as guess"
    ).filter("label is not null")
    priors = labelled_df.filter("not held_out").groupBy("label").count()
    majority_label = priors.agg(
        F.min_by("label", F.struct(-F.col("count"), "label"))
    ).scalar()
    return (
        labelled_df.filter("held_out")
        .withColumn("commonest", majority_label)
        .selectExpr(
            "count(*) as held_out_rows",
            "avg(int(label = guess)) as accuracy",
            "avg(int(label = commonest)) as baseline",
        )
    )
