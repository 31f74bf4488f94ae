"""Maintain an entity table from a change feed, and monitor the feed for integrity violations."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import IntegralType

from ontoloom.instances.bindings import Entity, Enumeration, Relationship, TableProvider
from ontoloom.instances.entities import get_property_types, typed_rows
from ontoloom.operators.tables import column, last_per_key
from ontoloom.session import run_concurrently
from ontoloom.storage.key_ranges import KeyRangeLayout
from ontoloom.streaming.merged_table import MergedTable, cached, start_foreach_batch

IDS_PER_FILE = 500_000


class LiveEntity:
    """Upserts the latest row per instance, by the entity's ``version_order``. Rows with a null key are quarantined."""

    def __init__(self, entity: Entity, changes: DataFrame, folder: str):
        self.spark = changes.sparkSession
        self.entity = entity
        self.stream = changes
        self.folder = folder
        source_columns = (
            entity.properties[name] for name in get_property_types(entity, changes)
        )
        self.columns = [
            column(name)
            for name in dict.fromkeys(
                [entity.key, *source_columns, *entity.version_order]
            )
        ]
        keep_latest = partial(
            last_per_key,
            keys=[entity.key],
            order=[column(name) for name in entity.version_order],
        )
        self.rows = MergedTable(
            self.spark, f"{folder}/entity", keep_latest, changes.select(self.columns)
        )
        self.quarantine = MergedTable(
            self.spark, f"{folder}/quarantine", DataFrame.distinct, changes
        )

    def _upsert(self, changes: DataFrame, batch_id: int) -> None:
        key = column(self.entity.key)
        run_concurrently(
            self.spark,
            lambda: self.rows.merge(
                changes.filter(key.isNotNull()).select(self.columns), batch_id
            ),
            lambda: self.quarantine.merge(changes.filter(key.isNull()), batch_id),
        )

    def start(self, trigger_interval: str | None = None) -> StreamingQuery:
        """Start or resume the stream. Without a ``trigger_interval``, it stops after processing available data."""
        return start_foreach_batch(
            self.stream, self.folder, self._upsert, trigger_interval
        )

    def instances(self) -> DataFrame:
        """Return every instance with the entity's properties cast to their logical types."""
        return typed_rows(self.entity, self.rows.read())


class IntegrityMonitor:
    """Tracks daily counts of a feed's ``changes``, ``null_keys`` and violations of each of the ``rules``.

    A rule is either a relationship whose target must exist or an enumeration, and its name becomes the counter column.
    Changes are deduplicated by ID, however late a duplicate arrives. Seen IDs are kept in a stored table rather than
    streaming state. That table is sorted by ID, so when IDs increase over time, a batch reads only the latest files
    and those containing its duplicates.
    """

    def __init__(
        self,
        entity: Entity,
        changes: DataFrame,
        rules: Mapping[str, Relationship | Enumeration],
        tables: TableProvider,
        folder: str,
    ):
        self.entity = entity
        self.rules = rules
        self.tables = tables
        self.folder = folder
        changed_at, change_id = entity.version_order
        rule_columns = [
            rule.from_column if isinstance(rule, Relationship) else rule.column
            for rule in rules.values()
        ]
        self.stream = changes.select(
            column(change_id).alias("_change"),
            column(changed_at).cast("date").cast("timestamp_ntz").alias("day_start"),
            column(entity.key).isNull().alias("null_keys"),
            *map(column, dict.fromkeys(rule_columns)),
        )
        spark = changes.sparkSession
        is_integer_id = isinstance(self.stream.schema["_change"].dataType, IntegralType)
        layout = KeyRangeLayout(
            F.col("_change") if is_integer_id else F.xxhash64("_change"), IDS_PER_FILE
        )
        self.seen = MergedTable(
            spark,
            f"{folder}/seen",
            lambda ids: ids,
            self.stream.select("_change"),
            layout,
        )
        self.days = MergedTable(
            spark,
            f"{folder}/days",
            self._totals,
            self._counters(self.stream.drop("_change")),
        )

    def _count(self, changes: DataFrame, batch_id: int) -> None:
        seen_ids = self.seen.earlier_rows(changes, batch_id)
        with cached(
            changes.dropDuplicates(["_change"]).join(seen_ids, "_change", "left_anti")
        ) as new_changes:
            self.seen.merge(new_changes.select("_change"), batch_id)
            self.days.merge(self._counters(new_changes.drop("_change")), batch_id)

    def _counters(self, changes: DataFrame) -> DataFrame:
        # Pre-aggregate identical changes, so a skewed foreign key reaches the join once per day.
        counts = changes.groupBy(*map(column, changes.columns)).agg(
            F.count("*").alias("changes")
        )
        for name, rule in self.rules.items():
            if isinstance(rule, Relationship):
                targets = rule.target_values(self.tables, rule.from_column).withColumn(
                    name, F.lit(False)
                )
                is_violation = F.coalesce(name, column(rule.from_column).isNotNull())
                counts = counts.join(targets, rule.from_column, "left").withColumn(
                    name, is_violation
                )
            else:
                counts = counts.withColumn(
                    name, ~column(rule.column).isin(*rule.values)
                )
        return counts.selectExpr(
            "day_start",
            "changes",
            *(
                f"if({name}, changes, 0) as {name}"
                for name in ["null_keys", *self.rules]
            ),
        )

    @staticmethod
    def _totals(counters: DataFrame) -> DataFrame:
        return counters.groupBy("day_start").agg(
            *(
                F.sum(name).alias(name)
                for name in counters.columns
                if name != "day_start"
            )
        )

    def start(self, trigger_interval: str | None = None) -> StreamingQuery:
        """Start or resume the stream. Without a ``trigger_interval``, it stops after processing available data."""
        return start_foreach_batch(
            self.stream, self.folder, self._count, trigger_interval
        )
