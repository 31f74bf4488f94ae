"""An exact set-similarity self join."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ontoloom.operators.joins import skew_join
from ontoloom.storage.scratch import materialize


def find_similar_sets(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return pairs (``left_id``, ``right_id``) of different sets with Jaccard ``similarity`` of at least ``threshold``.

    ``sets`` has a unique ``set_id`` and an array of distinct ``tokens``. Sets must be large enough for a similar pair
    to share two tokens. Uses two-token prefix filtering (Wang, Li and Feng, 2012): with tokens sorted by ascending
    frequency, the two rarest tokens shared by a similar pair lie in a short prefix of both sets. Only sets that share
    a pair of rare tokens are therefore compared, and there are no false negatives.
    """
    numerator = threshold.numerator
    denominator = threshold.denominator
    tokens = sets.select("set_id", F.explode("tokens").alias("token"))
    sorted_sets = (
        skew_join(tokens, tokens.groupBy("token").count(), "token")
        .groupBy("set_id")
        .agg(
            F.expr("sort_array(collect_list(struct(count, token))).token as tokens"),
            F.count("*").alias("size"),
        )
    )
    signatures = (
        sorted_sets.selectExpr(
            "set_id",
            "size",
            f"slice(tokens, 1, int(size * {denominator - numerator} div {denominator}) + 2) as prefix",
        )
        .selectExpr("*", "posexplode(prefix) as (place, second)")
        .selectExpr("*", "explode(slice(prefix, 1, place)) as first")
        .selectExpr(
            "xxhash64(first, second) as signature",
            "set_id as id",
            "size",
            "size - place + 1 as room",
        )
    )
    signatures = materialize(signatures, "signatures")

    def prefix_columns(rows: DataFrame, prefix: str) -> DataFrame:
        return rows.withColumnsRenamed(
            {
                column: f"{prefix}_{column}"
                for column in ("id", "size", "room", "tokens")
            }
        )

    # Positional filter: if the signature covers the first two shared tokens, ``room`` is an upper bound on the overlap.
    candidates = (
        prefix_columns(signatures, "left")
        .transform(skew_join, prefix_columns(signatures, "right"), "signature")
        .filter("left_id < right_id")
        .filter(
            f"least(left_room, right_room) * {numerator + denominator} >= (left_size + right_size) * {numerator}"
        )
        .select("left_id", "right_id")
        .distinct()
    )
    set_tokens = sets.selectExpr("set_id as id", "tokens")
    return (
        skew_join(candidates, prefix_columns(set_tokens, "left"), "left_id")
        .transform(skew_join, prefix_columns(set_tokens, "right"), "right_id")
        .withColumn("shared", F.size(F.array_intersect("left_tokens", "right_tokens")))
        .withColumn("either", F.expr("size(left_tokens) + size(right_tokens) - shared"))
        .filter(f"shared * {denominator} >= either * {numerator}")
        .selectExpr("left_id", "right_id", "shared / either as similarity")
    )
