"""Join helpers for potentially skewed keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ontoloom.operators.tables import quote_identifier
from ontoloom.storage.buckets import buckets_of

# Maximum row count for broadcasting a narrow table (a few IDs and names), regardless of Spark's size estimate.
BROADCAST_ROWS = 500_000


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Add a broadcast hint to a narrow DataFrame if it has at most ``BROADCAST_ROWS`` rows. Triggers a count."""
    return F.broadcast(rows) if rows.count() <= BROADCAST_ROWS else rows


def skew_join(
    rows: DataFrame,
    other: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    variant: str | None = None,
) -> DataFrame:
    """Perform an inner, left, semi or anti equi-join in which adaptive query execution can always split skewed keys.

    Spark splits a skewed partition only if both sides come directly from a shuffle and no downstream step relies on
    the join's partitioning. A plain join on ``ontology_id`` violates the first condition when ``other`` is aggregated
    by that key, and the second when followed by a grouping on ``ontology_id`` and other columns. The hot key then
    stays in one task. Joining on a struct of the keys satisfies both, because nothing else is partitioned by it.
    Spark still broadcasts ``other`` if it is small enough.

    ``variant`` names an additional low-cardinality join key. It is excluded from partitioning, so the variants of a
    row stay adjacent in the shuffle, where all but the first compress to almost nothing.

    If ``rows`` is bucketed by one of the join keys, there is no skew and the join reuses the existing partitioning.
    """
    key_names = [on] if isinstance(on, str) else on
    quoted_keys = [quote_identifier(name) for name in key_names]
    keys_sql = ", ".join(quoted_keys)
    non_null_df = other.filter(
        " and ".join(f"{key} is not null" for key in quoted_keys)
    )
    key_exprs = [f"struct({keys_sql}) as _join_key"]
    condition = f"struct({keys_sql}) = _join_key"
    if buckets := buckets_of(rows, key_names):
        key_exprs.append(f"{quote_identifier(buckets.key)} as _bucket_key")
        condition = f"{quote_identifier(buckets.key)} = _bucket_key and {condition}"
    if variant:
        quoted_keys.append(quote_identifier(variant))
        key_exprs.append(f"{quote_identifier(variant)} as _variant")
        # Use two inequalities, because an equality would make the variant part of the partition key.
        condition += f" and {quote_identifier(variant)} <= _variant and {quote_identifier(variant)} >= _variant"
    value_exprs = (
        [f"* except ({', '.join(quoted_keys)})"] if how in ("inner", "left") else []
    )
    joined_df = rows.join(
        non_null_df.selectExpr(*key_exprs, *value_exprs), F.expr(condition), how
    )
    return joined_df.drop("_join_key", "_bucket_key", "_variant")
