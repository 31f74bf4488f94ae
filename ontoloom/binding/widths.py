"""Skew handling for binding steps: one execution strategy for ordinary classes, another for those too wide for a task.

An ordinary class has about as many members as a typical table has columns. Its rows are shuffled to a single task,
which applies all the rules of the step. The rows of a wide class stay distributed across the cluster, at the cost of
extra shuffles. Both strategies produce the same result.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ontoloom.binding.keys import SOURCE_CLASS_KEY
from ontoloom.operators.joins import skew_join
from ontoloom.operators.tables import union_all
from ontoloom.storage.buckets import gathered
from ontoloom.storage.scratch import materialize

# Maximum total number of members (data properties, object properties and table columns) in an ordinary class.
ORDINARY_WIDTH = 4_000
# Target number of members per task, so that sorting fits in memory regardless of the shuffle compression ratio.
MEMBERS_PER_TASK = 250_000


class ClassWidths:
    """Identifies which ``classes`` are wide and routes their rows to the appropriate execution strategy."""

    def __init__(
        self, classes: DataFrame, data_properties: DataFrame, resources: DataFrame
    ):
        members = union_all(
            classes.selectExpr(*SOURCE_CLASS_KEY, "zeroifnull(table_width) as width"),
            data_properties.selectExpr(*SOURCE_CLASS_KEY, "1L as width"),
            resources.filter("is_object_property").selectExpr(
                "ontology_id", "domain_iri as class_iri", "1L as width"
            ),
        )
        grouped = members.filter("class_iri is not null").groupingSets(
            [SOURCE_CLASS_KEY, []], *SOURCE_CLASS_KEY
        )
        widths = grouped.agg(F.sum("width").alias("width"))
        total_width, max_width, *_ = (
            *(row.width or 0 for row in widths.orderBy(F.desc("width")).take(2)),
            0,
            0,
        )
        wide_classes = widths.filter(
            F.isnotnull("class_iri") & (F.col("width") > ORDINARY_WIDTH)
        )
        self._wide = (
            materialize(wide_classes, "wide-classes")
            if max_width > ORDINARY_WIDTH
            else None
        )
        self._tasks = max(
            classes.sparkSession.sparkContext.defaultParallelism,
            total_width // MEMBERS_PER_TASK,
        )

    @property
    def has_wide(self) -> bool:
        return self._wide is not None

    def ordinary(self, rows: DataFrame) -> DataFrame:
        """Filter ``rows`` to those belonging to ordinary classes."""
        return (
            rows
            if self._wide is None
            else skew_join(rows, self._wide, SOURCE_CLASS_KEY, "left_anti")
        )

    def lists(self, keys: Sequence[str], **tables: DataFrame) -> DataFrame:
        """Collect each of ``tables`` into an array column per ordinary class, or per class and run, as set by ``keys``.

        This requires at most one shuffle, and later aggregations within a class reuse the partitioning.
        """
        members = union_all(
            *(
                df.select(*keys, F.struct(*df.drop(*keys).columns).alias(name))
                for name, df in tables.items()
            )
        )
        partitioned = gathered(self.ordinary(members), SOURCE_CLASS_KEY, self._tasks)
        return partitioned.groupBy(*keys).agg(
            *(F.collect_list(name).alias(name) for name in tables)
        )

    def apply(
        self, step: Callable[[DataFrame, bool], DataFrame], rows: DataFrame
    ) -> DataFrame:
        """Run ``step(rows, wide)`` separately on ordinary classes and any wide classes, and union the results."""
        if self._wide is None:
            return step(rows, False)
        rows = materialize(rows, "members")
        wide_rows = skew_join(rows, self._wide, SOURCE_CLASS_KEY, "left_semi")
        return union_all(step(self.ordinary(rows), False), step(wide_rows, True))


def explode_struct_array(df: DataFrame, name: str) -> DataFrame:
    """Explode the struct array column ``name`` into one row per element, replacing it with the struct's fields."""
    return df.selectExpr(f"* except ({name})", f"inline({name})")
