"""Detect duplicate and near-duplicate tables by comparing their column names."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ontoloom.binding.keys import TABLE_KEY
from ontoloom.functions.names import normal_form
from ontoloom.functions.text import empty_to_null
from ontoloom.operators.joins import skew_join
from ontoloom.operators.similarity import find_similar_sets
from ontoloom.operators.tables import union_all
from ontoloom.storage.scratch import materialize

MIN_COLUMNS = 5
MIN_SIMILARITY = Fraction(4, 5)
TABLES_PER_SLICE = 500


def _get_column_sets(catalog: DataFrame) -> DataFrame:
    """Return each ``table`` with its normalised column names (``tokens``) and their hash (``set_id``).

    Tables with fewer than ``MIN_COLUMNS`` distinct tokens are excluded.
    """
    column_sets = catalog.groupBy(F.struct(*TABLE_KEY).alias("table")).agg(
        F.sort_array(F.collect_set(empty_to_null(normal_form("column_name")))).alias(
            "tokens"
        )
    )
    candidates = column_sets.filter(F.size("tokens") >= MIN_COLUMNS)
    return materialize(
        candidates.withColumn(
            "set_id", F.unhex(F.sha2(F.array_join("tokens", " "), 256))
        ),
        "layouts",
    )


def find_duplicate_tables(catalog: DataFrame) -> DataFrame:
    """Find tables with identical sets of column names, along with the first table and size of each group.

    Returns one row per table, whereas the output of :func:`find_similar_table_pairs` is quadratic in the group size.
    """
    tables = _get_column_sets(catalog)
    groups = tables.groupBy("set_id").agg(
        F.min("table").alias("first"), F.count("*").alias("group_size")
    )
    return skew_join(tables, groups.filter("group_size > 1"), "set_id").selectExpr(
        "table.*",
        "first.lakehouse_id as first_lakehouse",
        "first.table_schema as first_schema",
        "first.table_name as first_table",
        "group_size",
    )


def find_similar_table_pairs(catalog: DataFrame) -> DataFrame:
    """Find all table pairs whose sets of column names have a Jaccard ``similarity`` of at least ``MIN_SIMILARITY``.

    Column sets are deduplicated first, so each is compared once however many tables share it. Set pairs are expanded
    into table pairs last, using a salted join to spread the rows of a large group across many tasks.
    """
    tables = _get_column_sets(catalog)
    sets = materialize(
        tables.groupBy("set_id", "tokens").agg(F.count("*").alias("copies")),
        "distinct-layouts",
    )
    salt_counts = sets.select(
        "set_id", F.ceil(F.col("copies") / TABLES_PER_SLICE).alias("slices")
    )
    salted = skew_join(tables, salt_counts, "set_id").withColumn(
        "slice", F.pmod(F.xxhash64("table"), "slices")
    )
    exact_matches = sets.filter("copies > 1").selectExpr(
        "set_id as left_id", "set_id as right_id", "1d as similarity"
    )

    pairs = union_all(exact_matches, find_similar_sets(sets, MIN_SIMILARITY))
    for side in ("left", "right"):
        pairs = (
            pairs.withColumn("set_id", F.col(f"{side}_id"))
            .transform(skew_join, salt_counts, "set_id")
            .withColumn("slice", F.expr("explode(sequence(0, slices - 1))"))
            .repartition("set_id", "slice")
            .join(
                salted.select("set_id", "slice", F.col("table").alias(f"{side}_table")),
                ["set_id", "slice"],
            )
            .drop("slices")
        )
    return (
        pairs.filter("left_id != right_id or left_table < right_table")
        .selectExpr(
            "least(left_table, right_table) as a",
            "greatest(left_table, right_table) as b",
            "similarity",
        )
        .select("a.*", "b.*", "similarity")
        .toDF(
            "lakehouse_a",
            "schema_a",
            "table_a",
            "lakehouse_b",
            "schema_b",
            "table_b",
            "similarity",
        )
    )
