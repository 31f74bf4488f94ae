"""Order-dependent conflict resolution: rules where a row's outcome depends on the outcomes of earlier rows."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ontoloom.operators.graphs import connected_components
from ontoloom.operators.joins import skew_join
from ontoloom.operators.tables import (
    expand_rows,
    first_per_key,
    repartition_and_sort,
    union_all,
)
from ontoloom.storage.buckets import buckets_of
from ontoloom.storage.scratch import materialize

# Enough for any number of rows competing for one value. One pass each resolves the rows rejected regardless,
# the accepted row, the rows that conflict with it, and the rows blocked by those.
PARALLEL_PASSES = 4


@dataclass(frozen=True)
class DecisionRule:
    """A rule that decides a row's outcome from the values held by earlier rows.

    A decision is a struct with the schema ``fields``, which includes ``reason``. If ``reason`` is null, the row is
    accepted and holds the values in the other fields. ``wants`` maps field names to SQL arrays of the values requested
    by the current row, ``this``. The SQL expression ``decision`` can reference ``this`` and ``holder``. For each field
    in ``wants``, ``holder`` contains the first earlier decision that holds a requested value, or null.
    """

    fields: str
    wants: Mapping[str, str]
    decision: str

    def decided(self) -> Column:
        """Return the decision expression, which requires the columns ``this`` and ``holder``."""
        return F.expr(f"cast({self.decision} as struct<{self.fields}>)")


@dataclass(frozen=True)
class ScalableDecisionRule(DecisionRule):
    """A decision rule that can be applied to groups of any size.

    ``may_hold`` maps each field in ``wants`` to a SQL array of the values that the row could be the first to hold.
    ``vetoes`` lists the fields whose holder can only reject an otherwise accepted row. ``holding`` takes ``this`` and
    ``holder`` as dictionaries. It returns None if the row is rejected, and otherwise the fields that later rows read.
    """

    may_hold: Mapping[str, str]
    vetoes: tuple[str, ...]
    holding: Callable[[dict, dict], dict | None]


def fold_in_order(
    rows: DataFrame,
    rivals: Sequence[Column | str],
    order: Sequence[str],
    decision: str,
    fields: str,
) -> DataFrame:
    """Group by ``rivals`` and fold over each group in ``order``, adding the decision's ``fields`` to each row.

    ``decision`` is a SQL struct expression. It can reference the current row as ``this`` and the array of the group's
    previous decisions as ``earlier``. Each group is collected into one array, so the caller must ensure it is small.
    """
    column_names = [*order, *(name for name in rows.columns if name not in order)]
    columns_sql = ", ".join(column_names)
    decisions_sql = f"""aggregate(
        _rows,
        cast(array() as array<struct<{fields}>>),
        (earlier, this) -> concat(earlier, array(cast({decision} as struct<{fields}>))))"""
    groups = rows.groupBy(*rivals).agg(
        F.expr(f"sort_array(collect_list(struct({columns_sql}))) as _rows")
    )
    decided = groups.selectExpr(
        "*", f"inline(arrays_zip(_rows, {decisions_sql})) as (_row, _decision)"
    )
    if buckets := buckets_of(rows, rivals):
        # Select the grouping key itself, or Spark cannot tell that the bucketing is preserved.
        return decided.select(
            *(name if name == buckets.key else f"_row.{name}" for name in column_names),
            "_decision.*",
        )
    return decided.select("_row.*", "_decision.*")


def decide_in_order(
    rows: DataFrame, rivals: Sequence[str], order: Sequence[str], rule: DecisionRule
) -> DataFrame:
    """Apply ``rule`` sequentially within each small group keyed by ``rivals``, and add the decision fields."""
    holders_sql = ", ".join(
        f"get(filter(earlier, e -> e.reason is null and array_contains({values}, e.{field})), 0) as {field}"
        for field, values in rule.wants.items()
    )
    decision = f"transform(array(struct({holders_sql})), holder -> {rule.decision})[0]"
    return fold_in_order(rows, rivals, order, decision, rule.fields)


def _iter_undecided_with_holders(
    rows: Iterable[tuple], rule: ScalableDecisionRule
) -> Iterator[tuple[dict, dict]]:
    """Scan ``(this, wanted, decision)`` tuples in order and yield each undecided row with its holders."""
    first_holders: dict[tuple, tuple[int, dict]] = {}
    for position, (row, requested, decision) in enumerate(rows):
        if decision is None:
            holder = {}
            for field, values in requested.items():
                holders = (
                    first_holders[field, value]
                    for value in values or ()
                    if (field, value) in first_holders
                )
                _, holder[field] = min(holders, key=itemgetter(0), default=(None, None))
            yield row, holder
            decision = rule.holding(row, holder) or {}
        for field in rule.wants:
            if decision.get(field) is not None:
                first_holders.setdefault((field, decision[field]), (position, decision))


class _ConflictResolver:
    """The steps of :func:`decide_in_passes`. Rows have the ``rivals`` columns, ``turn``, ``this`` and ``decision``."""

    def __init__(self, rivals: Sequence[str], rule: ScalableDecisionRule):
        self.rivals, self.rule = rivals, rule
        self.held = {field: f"array(decision.{field})" for field in rule.wants}

    def _claims(
        self, rows: DataFrame, values: Mapping[str, str], column: str
    ) -> DataFrame:
        map_entries = ", ".join(
            f"'{field}', {array}" for field, array in values.items()
        )
        by_field = rows.selectExpr(
            *self.rivals, column, f"explode(map({map_entries})) as (field, value)"
        )
        return by_field.withColumn("value", F.explode_outer("value"))

    def _nodes(self, values: Mapping[str, str]) -> Column:
        """Hash each value to a node ID. A collision is harmless: two components are just processed as one."""
        keys_sql = ", ".join(self.rivals)
        hashes = (
            f"transform({array}, v -> xxhash64({keys_sql}, '{field}', v))"
            for field, array in values.items()
        )
        return F.concat(*map(F.expr, hashes))

    def after_pass(self, pending: DataFrame, accepted: DataFrame) -> DataFrame:
        """Return the ``pending`` rows, with a decision for those that no other pending row can affect."""
        rule = self.rule
        claim_keys = [*self.rivals, "field", "value"]
        claimant_sql = "struct(turn, decision) as first"
        claims = union_all(
            self._claims(pending, rule.may_hold, claimant_sql),
            self._claims(accepted, self.held, claimant_sql),
        )
        first_claims = claims.groupBy(claim_keys).agg(F.min("first").alias("first"))
        earliest = (
            f"min(if(field = '{field}' and first.turn < turn, first, null)) as {field}"
            for field in rule.wants
        )
        predecessors = (
            skew_join(
                self._claims(pending, rule.wants, "turn"),
                first_claims,
                claim_keys,
                "left",
            )
            .groupBy(*self.rivals, "turn")
            .agg(F.struct(*map(F.expr, earliest)).alias("ahead"))
        )
        holder = F.struct(
            *(F.col(f"ahead.{field}.decision").alias(field) for field in rule.wants)
        )
        is_blocked = " or ".join(
            f"ahead.{field} is not null and holder.{field} is null"
            + (" and decision.reason is null" if field in rule.vetoes else "")
            for field in rule.wants
        )
        return (
            pending.join(predecessors, [*self.rivals, "turn"])
            .withColumn("holder", holder)
            .withColumn("decision", rule.decided())
            .selectExpr(
                *self.rivals,
                "turn",
                "this",
                f"if({is_blocked}, null, decision) as decision",
            )
        )

    def after_walk(self, pending: DataFrame, accepted: DataFrame) -> DataFrame:
        """Decide all ``pending`` rows in one sorted scan of each connected component of the conflict graph."""
        rule = self.rule

        def scan_partition(rows):
            for _, component_rows in groupby(rows, itemgetter(0)):
                yield from _iter_undecided_with_holders(
                    (row[1:] for row in component_rows), rule
                )

        requested = F.struct(
            *(F.expr(array).alias(field) for field, array in rule.wants.items())
        )
        nodes = F.array_union(self._nodes(rule.wants), self._nodes(rule.may_hold))
        row_node = F.coalesce(F.get("nodes", 0), F.xxhash64(*self.rivals, "turn"))
        pending = pending.withColumns({"wanted": requested, "nodes": nodes}).withColumn(
            "node", row_node
        )
        edges = pending.select(
            "node", F.explode(F.array_append("nodes", F.col("node"))).alias("neighbour")
        )
        components = connected_components(
            edges.selectExpr("neighbour as node").distinct(), edges, []
        )
        held_nodes = accepted.drop("this").withColumn(
            "node", F.explode(self._nodes(self.held))
        )
        with_component = skew_join(union_all(pending, held_nodes), components, "node")
        grouped = with_component.withColumn(
            "component", F.struct("component", *self.rivals)
        )
        ordered = repartition_and_sort(grouped, ["component"], "turn").select(
            "component", "this", "wanted", "decision"
        )
        holder_ddl = ", ".join(
            f"{field}: struct<{rule.fields}>" for field in rule.wants
        )
        scanned = expand_rows(
            ordered,
            scan_partition,
            f"{pending.select('this').schema.toDDL()}, holder struct<{holder_ddl}>",
        )
        return scanned.select("this", rule.decided().alias("decision"))


def decide_in_passes(
    rows: DataFrame,
    rivals: Sequence[str],
    order: Sequence[str],
    rule: ScalableDecisionRule,
) -> DataFrame:
    """Compute the same result as :func:`decide_in_order` for groups of any size, in a bounded number of passes.

    A row can be decided once no earlier undecided row has the first claim on a value it requests, or if it is rejected
    regardless of which row gets that value. Each parallel pass decides all such rows, which resolves contention for
    hot values. Only conflict chains remain after ``PARALLEL_PASSES``. Each is streamed once through a single task,
    which keeps state only for held values.
    """
    resolver = _ConflictResolver(rivals, rule)
    null_decision = f"cast(null as struct<{rule.fields}>) as decision"
    pending = rows.selectExpr(
        *rivals,
        f"struct({', '.join(order)}) as turn",
        "struct(*) as this",
        null_decision,
    )
    pending = materialize(pending, "decisions")
    decided = pending.limit(0)
    for _ in range(PARALLEL_PASSES):
        state = materialize(
            resolver.after_pass(pending, decided.filter("decision.reason is null")),
            "decisions",
        )
        decided = union_all(decided, state.filter("decision is not null"))
        pending = state.filter("decision is null")
        if pending.isEmpty():
            break
    else:
        decided = union_all(
            decided,
            resolver.after_walk(pending, decided.filter("decision.reason is null")),
        )
    return decided.select("this.*", "decision.*")


def _match_by_component(
    claims: DataFrame, scope: Sequence[str], left: str, right: str, turn: str
) -> DataFrame:
    """Run greedy matching in one sorted scan of each connected component of conflicting claims."""

    def match_partition(sorted_claims):
        for _, component_claims in groupby(sorted_claims, itemgetter(0)):
            matched_nodes = set()
            for _, *nodes in component_claims:
                if matched_nodes.isdisjoint(nodes):
                    matched_nodes.update(nodes)
                    yield tuple(nodes)

    endpoints = {
        "node": F.to_json(F.struct(*scope, left)),
        "neighbour": F.to_json(F.struct(*scope, right)),
    }
    edges = claims.withColumns(endpoints)
    grouped = skew_join(
        edges, connected_components(edges.select("node").distinct(), edges, []), "node"
    )
    ordered = repartition_and_sort(grouped, ["component"], turn).select(
        "component", *endpoints
    )
    matches = expand_rows(ordered, match_partition, "node string, neighbour string")
    return materialize(
        edges.join(matches, list(endpoints), "left_semi").drop(*endpoints),
        "granted-claims",
    )


def greedy_match_pairs(
    claims: DataFrame, scope: Sequence[str], left: str, right: str, turn: str
) -> DataFrame:
    """Return a greedy matching: in ``turn`` order, accept each claim whose two values are both still unmatched.

    A claim that is the earliest for both its values is always accepted, and eliminates all other claims on either
    value (Blelloch, Fineman and Shun, 2012). This resolves nearly all claims in parallel, including those on hot
    values. Each remaining conflict chain is scanned once, regardless of its length.
    """
    matches = pending = materialize(
        first_per_key(claims, [*scope, left, right], [turn]), "claims"
    )
    for side in (left, right):
        first_claims = pending.groupBy(*scope, side).agg(F.min(turn).alias(turn))
        matches = matches.join(first_claims, [*scope, side, turn], "left_semi")
    matches = materialize(matches, "granted-claims")
    for side in (left, right):
        pending = skew_join(pending, matches, [*scope, side], "left_anti")
    pending = materialize(pending, "claims")
    if not pending.isEmpty():
        matches = union_all(
            matches, _match_by_component(pending, scope, left, right, turn)
        )
    return matches.select(*claims.columns)
