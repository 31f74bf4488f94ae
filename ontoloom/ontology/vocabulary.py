"""Infer an ontology's naming conventions and derive human-readable names for physical columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ontoloom.functions.names import capitalised, split_words
from ontoloom.functions.text import folded
from ontoloom.operators.joins import skew_join
from ontoloom.operators.tables import union_all
from ontoloom.storage.buckets import gathered

_ACRONYM_PATTERN = (
    r"\A(?=.*\p{IsUppercase})[\p{L}&&[^\p{IsLowercase}\p{IsTitlecase}]]{2,}\z"
)


def extract_label_acronyms(classes: DataFrame, data_properties: DataFrame) -> DataFrame:
    """Return the uppercase words in each ontology's labels, with the number of labels containing each."""
    labels = union_all(
        classes.select("ontology_id", "label"),
        data_properties.select("ontology_id", "label"),
    )
    tokens = labels.select(
        "ontology_id",
        F.explode(F.array_distinct(F.split("label", r"(?U)[\s/_-]+"))).alias("acronym"),
    )
    return (
        tokens.filter(F.col("acronym").rlike(_ACRONYM_PATTERN))
        .groupBy("ontology_id", "acronym")
        .agg(F.count("*").alias("label_count"))
    )


def get_most_frequent_labels(data_properties: DataFrame) -> DataFrame:
    """Return the most frequent label per ontology and physical name, breaking ties by class IRI, then label."""
    label_counts = (
        data_properties.filter("physical_name is not null")
        .withColumn("physical_key", folded("physical_name"))
        .transform(gathered, ["ontology_id", "physical_key"])
        .groupBy("ontology_id", "physical_key", "label")
        .agg(F.count("*").alias("uses"), F.min("class_iri").alias("first_class"))
    )
    return label_counts.groupBy("ontology_id", "physical_key").agg(
        F.min_by("label", F.struct(-F.col("uses"), "first_class", "label")).alias(
            "label"
        ),
        F.sum("uses").alias("uses"),
        F.max("uses").alias("label_uses"),
        F.count("*").alias("distinct_labels"),
    )


def with_human_name(df: DataFrame, name: Column, acronyms: DataFrame) -> DataFrame:
    """Add ``human_name`` to distinct ``rows``: with the acronym SLA, ``slaTier2code`` gives ``SLA Tier 2 Code``.

    Acronyms are joined word by word, because a large ontology may have too many to copy onto every row.
    """
    words = df.select(
        "*", F.posexplode_outer(split_words(name)).alias("_place", "_word")
    )
    acronym_lookup = acronyms.selectExpr(
        "ontology_id", "acronym as _upper", "acronym as _acronym"
    )
    words_with_acronyms = words.withColumn("_upper", F.upper("_word")).transform(
        skew_join, acronym_lookup, ["ontology_id", "_upper"], "left"
    )
    word = F.struct(
        "_place", F.coalesce("_acronym", capitalised(F.col("_word"))).alias("text")
    )
    return words_with_acronyms.groupBy(*df.columns).agg(
        F.array_join(F.sort_array(F.collect_list(word))["text"], " ").alias(
            "human_name"
        )
    )


def foreign_key_names(
    links: DataFrame, labels: DataFrame, acronyms: DataFrame
) -> DataFrame:
    """Return the ``known_label`` (if any) and ``human_name`` of each ``fk`` column referenced in a join condition."""
    fk_columns = (
        links.selectExpr(
            "ontology_id", "explode(array(left_column, right_column)) as fk"
        )
        .dropna()
        .distinct()
    )
    label_lookup = labels.selectExpr(
        "ontology_id", "physical_key", "label as known_label"
    )
    human_names = with_human_name(fk_columns, F.col("fk"), acronyms).withColumn(
        "physical_key", folded("fk")
    )
    return human_names.join(label_lookup, ["ontology_id", "physical_key"], "left")


def with_foreign_key_candidates(df: DataFrame) -> DataFrame:
    """Derive ``property_name`` and column ``candidates`` from foreign key names, ordered by ``column_naming``."""
    ordered_names = F.expr(
        """if(column_naming = 'physical', array(fk, known_label, human_name), array(known_label, human_name, fk))"""
    )
    candidates = F.array_except(ordered_names, F.lit([None, ""]))
    named_df = df.withColumns(
        {
            "candidates": candidates,
            "property_name": F.coalesce("known_label", "human_name"),
        }
    )
    return named_df.drop("known_label", "human_name")
