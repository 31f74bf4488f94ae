"""Predict missing column types and class subject areas from labeled examples."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ontoloom.catalog.audits import get_distinct_columns
from ontoloom.functions.names import normal_form, split_words
from ontoloom.functions.text import Text
from ontoloom.functions.types import logical_type
from ontoloom.ontology.model import SourceModel
from ontoloom.operators.classifier import compute_held_out_accuracy, predict_labels
from ontoloom.operators.tables import union_all
from ontoloom.sinks.tables import write_json_lines, write_table
from ontoloom.storage.scratch import materialize
from ontoloom.storage.versions import VersionedFolder

# Hold out every fifth lakehouse or ontology from training to measure accuracy.
HOLD_OUT_EVERY = 5
# A column name's suffix (Id, Date, Flag) best predicts its type and is robust to changes in case and punctuation.
_SUFFIX_LENGTHS = (2, 3, 4, 6)


def _is_held_out(id_column: str) -> Column:
    return (F.col(id_column) % HOLD_OUT_EVERY == 0).alias("held_out")


def _write_with_accuracy(
    predictions: DataFrame, label_column: str, prediction_column: str, output: str
) -> DataFrame:
    with VersionedFolder(predictions.sparkSession, output).new_version() as folder:
        written = write_table(predictions, f"{folder}/predictions")
        write_json_lines(
            compute_held_out_accuracy(written, label_column, prediction_column),
            f"{folder}/accuracy",
        )
        return written


def predict_column_types(catalog: DataFrame, output: str) -> DataFrame:
    """Predict every column's logical type from its name alone; write the ``predictions`` and their ``accuracy``."""
    known_type = F.when(F.isnotnull("data_type"), logical_type("data_type")).alias(
        "known_type"
    )
    columns = (
        get_distinct_columns(catalog)
        .select("*", known_type, _is_held_out("lakehouse_id"))
        .drop("data_type")
    )
    training_set = columns.filter("known_type is not null and not held_out").selectExpr(
        "column_name", "known_type as label"
    )

    names = (
        catalog.select("column_name")
        .distinct()
        .withColumn("form", normal_form("column_name"))
    )
    suffixes = (
        F.concat(F.lit(f"ends {length}:"), F.right("form", F.lit(length)))
        for length in _SUFFIX_LENGTHS
    )
    features = names.select(
        "column_name",
        F.explode(
            F.array(F.concat(F.lit("is:"), F.lower("column_name")), *suffixes)
        ).alias("feature"),
    )

    predicted = predict_labels(columns, ["column_name"], features, training_set)
    predictions = predicted.selectExpr(
        *columns.columns, "coalesce(predicted, 'string') as predicted_type"
    )
    return _write_with_accuracy(predictions, "known_type", "predicted_type", output)


def predict_subject_areas(source: SourceModel, output: str) -> DataFrame:
    """Predict every class's subject area from the words in its names and in the labels of its properties."""
    keys = ["ontology_id", "class_iri"]

    def extract_word_features(df: DataFrame, prefix: str, text: Text) -> DataFrame:
        words = df.select(*keys, F.explode(split_words(text)).alias("word"))
        return words.selectExpr(*keys, f"'{prefix}:' || lower(word) as feature")

    classes = source.classes.select(
        "*", F.lower("subject_area").alias("known_area"), _is_held_out("ontology_id")
    )
    features = union_all(
        classes.selectExpr(*keys, "'label:' || lower(label) as feature"),
        extract_word_features(
            classes, "name", F.concat_ws(" ", "label", "local_name", "synonyms")
        ),
        extract_word_features(classes, "table", "physical_table"),
        extract_word_features(source.data_properties, "property", "label"),
    )
    training_set = classes.filter("known_area is not null and not held_out").selectExpr(
        *keys, "known_area as label"
    )
    predicted = predict_labels(
        classes, keys, materialize(features.distinct(), "features"), training_set
    )
    predictions = predicted.selectExpr(
        "ontology_id",
        "class_iri as iri",
        "known_area",
        "held_out",
        "predicted as predicted_area",
    )
    return _write_with_accuracy(predictions, "known_area", "predicted_area", output)
