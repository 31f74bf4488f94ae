"""Assign unique names in row order: each row gets its ``wanted_name``, plus the first free numeric suffix if taken.

Names are compared in lowercase, and a suffixed name such as ``Rate_2`` may also be requested explicitly, so a row
number is not sufficient. Collisions only occur within a name group: a base name and its suffixed forms.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ontoloom.operators.joins import skew_join
from ontoloom.operators.ranking import with_running_count
from ontoloom.operators.sequential import fold_in_order
from ontoloom.operators.tables import union_all
from ontoloom.storage.scratch import materialize

MAX_SMALL_NAME_GROUP_SIZE = 256


def _name_group_key(separator: str) -> Column:
    return F.regexp_replace(
        F.lower("wanted_name"), rf"(?:{re.escape(separator)}\d++)++\z", ""
    )


def unique_names(
    rows: DataFrame, scope: Sequence[str], order: Sequence[str], separator: str
) -> DataFrame:
    """Add a ``name`` that is unique within ``scope``, choosing a strategy by the size of the largest name group."""
    large_groups = (
        rows.groupBy(*scope, _name_group_key(separator))
        .count()
        .filter(F.col("count") > MAX_SMALL_NAME_GROUP_SIZE)
    )
    strategy = names_by_trial if large_groups.isEmpty() else names_by_counting
    return strategy(rows, scope, order, separator)


def names_by_trial(
    rows: DataFrame, scope: Sequence[str], order: Sequence[str], separator: str
) -> DataFrame:
    """Add ``name`` by trying suffixes sequentially. Runs in a single step, but only suits small name groups."""
    first_available_sql = f"""struct(array_except(
        transform(sequence(1, size(earlier) + 1), n -> lower(this.wanted_name) || if(n = 1, '', '{separator}' || n)),
        earlier._taken)[0])"""
    resolved_df = fold_in_order(
        rows,
        [*scope, _name_group_key(separator)],
        order,
        first_available_sql,
        "_taken: string",
    )
    return resolved_df.selectExpr(
        *rows.columns,
        "wanted_name || substr(_taken, length(lower(wanted_name)) + 1) as name",
    )


def names_by_counting(
    rows: DataFrame, scope: Sequence[str], order: Sequence[str], separator: str
) -> DataFrame:
    """Add the same ``name`` as :func:`names_by_trial`, distributing name groups of any size across the cluster.

    Rows requesting the same name form a queue and take its available suffixes in order, with 1 meaning no suffix.
    A suffix is unavailable if that suffixed name was explicitly requested before the queue reached it. Only the first
    request for each suffixed name needs conflict resolution; all other names follow from queue position.
    """
    suffix_pattern = rf"(?s)\A(.*){re.escape(separator)}([2-9]|[1-9][0-9]{{1,17}})\z"
    queued_df = rows.withColumn("_queue", F.lower("wanted_name"))
    # Requests for a suffixed name are also added to the base name's queue as uncounted probes of its running count.
    probes = queued_df.filter(F.col("_queue").rlike(suffix_pattern)).select(
        *scope,
        *order,
        F.regexp_extract("_queue", suffix_pattern, 1).alias("_queue"),
        F.regexp_extract("_queue", suffix_pattern, 2).try_cast("long").alias("_number"),
    )
    is_member = F.col("_number").isNull()
    ranked_df = materialize(
        with_running_count(
            union_all(queued_df, probes), [*scope, "_queue"], order, is_member, "_turn"
        ),
        "turns",
    )
    members = ranked_df.filter(is_member)
    # A queue only needs suffixes if it has a second member, or if another queue might take its name.
    collision_candidates = members.filter(
        (F.col("_turn") == 2) | F.col("_queue").rlike(suffix_pattern)
    )

    suffix_requests = (
        ranked_df.filter(~is_member)
        .groupBy(*scope, "_queue", "_number")
        .agg(
            F.min(F.struct(*order)).alias("_first"),
            F.min("_turn").alias("_turn"),
            F.col("_queue").alias("wanted_name"),
        )
        .join(
            collision_candidates.select(*scope, "_queue").distinct(),
            [*scope, "_queue"],
            "left_semi",
        )
    )
    # At each request, the queue has used one suffix per row, skipped reserved ones, and skipped 1 if its name was taken.
    resolution_sql = f"""struct(this._queue, this._number, this._queue || '{separator}' || this._number,
        this._number > this._turn
            + size(filter(earlier, e -> e.kept and e.stem = this._queue and e.number < this._number))
            + int(exists(earlier, e -> not e.kept and e.form = this._queue)))"""
    resolution_schema = "stem: string, number: long, form: string, kept: boolean"
    resolved_df = fold_in_order(
        suffix_requests,
        [*scope, _name_group_key(separator)],
        ["_first"],
        resolution_sql,
        resolution_schema,
    )
    taken_suffixes = (
        resolved_df.selectExpr(
            *scope, "if(kept, stem, form) as _queue", "if(kept, number, 1L) as number"
        )
        .groupBy(*scope, "_queue")
        .agg(F.sort_array(F.collect_list("number")).alias("_unavailable"))
    )
    suffix = F.expr(
        "coalesce(aggregate(_unavailable, _turn, (at, taken) -> at + if(taken <= at, 1, 0)), _turn)"
    )
    name = F.concat_ws(separator, "wanted_name", F.when(suffix > 1, suffix))
    return skew_join(members, taken_suffixes, [*scope, "_queue"], "left").select(
        *rows.columns, name.alias("name")
    )
