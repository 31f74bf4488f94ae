"""Evaluate ordered rules, given as a mapping from outcome to condition."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def first_match(rules: Mapping[str, Column]) -> Column:
    """Return the first outcome whose condition is true. Defaults to null unless the caller chains ``otherwise``."""
    (outcome, condition), *remaining_rules = rules.items()
    case_expr = F.when(condition, outcome)
    for outcome, condition in remaining_rules:
        case_expr = case_expr.when(condition, outcome)
    return case_expr


def all_matches(rules: Mapping[str, Column]) -> Column:
    """Return an array of all outcomes whose condition is true, in rule order."""
    return F.array_compact(
        F.array(*[F.when(condition, outcome) for outcome, condition in rules.items()])
    )
