"""Tiered matching of candidate names against the columns of a table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ontoloom.binding.keys import CLASS_KEY, SOURCE_CLASS_KEY, TABLE_KEY
from ontoloom.functions.names import keep_alphanumerics
from ontoloom.functions.text import folded, empty_to_null
from ontoloom.functions.types import logical_type
from ontoloom.operators.joins import skew_join
from ontoloom.operators.tables import first_per_key
from ontoloom.storage.buckets import gathered

_MATCH_STRUCT_SQL = "struct(ordinal, column_name, data_type, physical_type) as hit"
_MATCH_STATUS_SQL = """
    case when table is null then null
         when attempt is null or attempt.tier = 'fuzzy' and not fuzzy_columns then 'not_found'
         when attempt.wrong_case then 'case_mismatch'
         when attempt.tier = 'case' and case_sensitive and first_hit = last_hit then 'case_mismatch'
         when first_hit != last_hit then 'ambiguous'
         else attempt.tier end"""


def _build_name_variants(name: Column) -> Column:
    """Build a struct of the name variants compared by the three match tiers."""
    return F.struct(
        name.alias("exact"),
        folded(name).alias("caseless"),
        keep_alphanumerics(name).alias("bare"),
    )


def _build_join_keys(name_variants: Sequence[Column]) -> Column:
    """Build the distinct join keys for ``name_variants``. Two names that match in any tier share a key.

    A name almost always has a single key, its normalized form. However, case folding can produce ASCII letters
    (the German sharp s becomes ``ss``), and some names contain no ASCII letters at all.
    """
    alphanumeric_keys = [empty_to_null(F.lower(name["bare"])) for name in name_variants]
    casefolded_keys = [
        F.coalesce(
            empty_to_null(keep_alphanumerics(name["caseless"])), name["caseless"]
        )
        for name in name_variants
    ]
    return F.array_except(F.array(*alphanumeric_keys, *casefolded_keys), F.lit([None]))


def _find_first_matching_attempt(
    candidates: Sequence[Column], column: Column
) -> Column:
    """Return the first attempt that matches ``column``, with its priority (``turn``), ``wrong_case`` flag and ``tier``.

    Matches within one attempt are distinguished by case only if the request is both fuzzy and case-sensitive.
    """
    attempts = [
        *(
            ("exact", name["exact"] == column["exact"], F.lit(False))
            for name in candidates
        ),
        *(
            ("case", name["caseless"] == column["caseless"], F.lit(False))
            for name in candidates
        ),
        *(
            (
                "fuzzy",
                (F.lower(name["bare"]) == F.lower(column["bare"]))
                & (name["bare"] != ""),
                F.col("case_sensitive")
                & F.col("fuzzy_columns")
                & (name["bare"] != column["bare"]),
            )
            for name in candidates
        ),
    ]
    outcomes = (
        F.when(
            is_match,
            F.struct(
                F.lit(priority).alias("turn"),
                wrong_case.alias("wrong_case"),
                F.lit(tier).alias("tier"),
            ),
        )
        for priority, (tier, is_match, wrong_case) in enumerate(attempts)
    )
    return F.coalesce(*outcomes)


def _select_catalog_columns(catalog: DataFrame) -> DataFrame:
    return catalog.filter("column_name is not null").select(
        F.struct(*TABLE_KEY).alias("table"), "column_name", "ordinal", "data_type"
    )


def _build_column_index(columns: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    deduplicated_df = first_per_key(
        columns, [*group_keys, "column_name"], ["ordinal", "data_type"]
    ).select(
        *group_keys,
        "ordinal",
        "column_name",
        F.col("data_type").alias("physical_type"),
        logical_type("data_type").alias("data_type"),
        _build_name_variants(F.col("column_name")).alias("spelling"),
    )
    keyed_df = deduplicated_df.select(
        "*", F.posexplode(_build_join_keys([F.col("spelling")])).alias("place", "key")
    )
    return keyed_df.withColumn("is_primary", F.col("place") == 0).drop("place")


def column_index(catalog: DataFrame, classes: DataFrame) -> DataFrame:
    """Index the distinct columns of each class's ``table``, with their types and ``spelling``, by join ``key``.

    Exactly one row per column is flagged ``is_primary``. If a table lists a column name twice, the first is kept.
    """
    return _build_column_index(
        skew_join(_select_catalog_columns(catalog), classes, "table", "left_semi"),
        ["table"],
    )


def class_columns(catalog: DataFrame, classes: DataFrame) -> DataFrame:
    """Build a :func:`column_index` per class, with a ``hit`` struct for each join ``key``.

    The catalog columns are shuffled before those two fields are added.
    """
    class_catalog = skew_join(
        _select_catalog_columns(catalog), classes.select(*CLASS_KEY, "table"), "table"
    ).drop("table")
    return _build_column_index(
        gathered(class_catalog, SOURCE_CLASS_KEY), CLASS_KEY
    ).selectExpr(*CLASS_KEY, "key", _MATCH_STRUCT_SQL, "is_primary")


def _build_candidate_variants(max_candidates: int) -> dict[str, Column]:
    return {
        f"spelling_{position}": _build_name_variants(F.get("candidates", position))
        for position in range(max_candidates)
    }


def find_best_matches_inline(lookups: DataFrame, max_candidates: int) -> DataFrame:
    """Shuffle-free :func:`find_best_matches` for rows that hold their :func:`class_columns` in a ``columns`` array."""
    variant_columns = _build_candidate_variants(max_candidates)
    candidates = [F.col(name) for name in variant_columns]

    def add_name_variants(column: Column) -> Column:
        return column.withField(
            "spelling", _build_name_variants(column["hit"]["column_name"])
        )

    def match_column(column: Column) -> Column:
        return F.struct(
            _find_first_matching_attempt(candidates, column["spelling"]).alias(
                "attempt"
            ),
            column["hit"].alias("hit"),
        )

    def find_sorted_matches(join_keys: Column) -> Column:
        key_matches = F.filter(
            "columns", lambda column: F.array_contains(join_keys, column["key"])
        )
        attempts = F.transform(
            F.transform(key_matches, add_name_variants), match_column
        )
        return F.sort_array(F.filter(attempts, lambda x: x["attempt"].isNotNull()))

    def select_best_attempt(matches: Column) -> Column:
        first_match = F.get(matches, 0)
        last_match = F.array_max(
            F.filter(matches, lambda x: x["attempt"] == first_match["attempt"])
        )
        fields = {
            "attempt": first_match["attempt"],
            "first_hit": first_match["hit"],
            "last_hit": last_match["hit"],
        }
        return F.struct(*(value.alias(name) for name, value in fields.items()))

    # Wrap the join keys and matches in single-element arrays so they are evaluated once per row, not once per column.
    best_match = F.transform(
        F.transform(F.array(_build_join_keys(candidates)), find_sorted_matches),
        select_best_attempt,
    )
    return lookups.withColumns(variant_columns).select(
        *lookups.drop("columns").columns, F.inline(best_match)
    )


def find_best_matches(
    lookups: DataFrame, id_columns: Sequence[str], max_candidates: int, index: DataFrame
) -> DataFrame:
    """Match up to ``max_candidates`` names from each row's ``candidates`` against the columns of its ``table``.

    ``id_columns`` uniquely identify a row within its class. The result adds the best ``attempt`` with its
    ``first_hit`` and ``last_hit``.

    The tiers are: exact, ignoring case, and ignoring case and punctuation. The best attempt is the first matching
    candidate in the first tier with a match. A single equi-join fetches the few columns that could match in any
    tier, so the cost doesn't grow with the width of the table.
    """
    variant_columns = _build_candidate_variants(max_candidates)
    candidates = [F.col(name) for name in variant_columns]
    keyed_df = lookups.withColumns(variant_columns).withColumn(
        "key", F.explode(_build_join_keys(candidates))
    )
    candidate_pairs = skew_join(keyed_df, index, ["table", "key"], "left").select(
        *lookups.columns,
        _find_first_matching_attempt(candidates, F.col("spelling")).alias("attempt"),
        F.expr(_MATCH_STRUCT_SQL),
    )

    # The window frame of the first row in each partition contains exactly the matches of the best attempt.
    attempt_window = Window.partitionBy(*CLASS_KEY, *id_columns).orderBy(
        F.asc_nulls_last("attempt")
    )
    window_exprs = {
        "place": F.row_number(),
        "first_hit": F.min("hit"),
        "last_hit": F.max("hit"),
    }
    return (
        candidate_pairs.withColumns(
            {name: value.over(attempt_window) for name, value in window_exprs.items()}
        )
        .filter("place = 1")
        .drop("place", "hit")
    )


def with_match_status(matches: DataFrame) -> DataFrame:
    """Derive ``match_status`` from the output of :func:`find_best_matches` and each row's matching options.

    The status is null for rows without a table. Matched rows get ``matched_column``, ``matched_type`` and
    ``physical_type``, and unmatched rows get the ``closest`` column name.
    """
    return matches.withColumn("match_status", F.expr(_MATCH_STATUS_SQL)).selectExpr(
        "* except (attempt, first_hit, last_hit)",
        "if(match_status = attempt.tier, first_hit.column_name, null) as matched_column",
        "if(match_status = attempt.tier, first_hit.data_type, null) as matched_type",
        "if(match_status = attempt.tier, first_hit.physical_type, null) as physical_type",
        "if(match_status not in (attempt.tier, 'ambiguous'), first_hit.column_name, null) as closest",
    )
