"""Following bound relationships through the rows of their tables."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ontoloom.instances.bindings import Relationship, TableProvider
from ontoloom.operators.graphs import resolve_parent_chains
from ontoloom.operators.joins import skew_join
from ontoloom.operators.tables import column, union_all


def build_edges(
    tables: TableProvider, relationships: Sequence[Relationship]
) -> DataFrame:
    """The distinct edges (``relationship``, ``from_key``, ``to_key``) whose target exists, with keys as text."""

    def build_relationship_edges(relationship: Relationship) -> DataFrame:
        source = relationship.source
        target = relationship.target
        source_df = tables[source.table].select(
            column(source.key).alias("from_key"),
            column(relationship.from_column).alias("value"),
        )
        target_df = tables[target.table].select(
            column(target.key).alias("to_key"),
            column(relationship.target_column).alias("value"),
        )
        edges_df = skew_join(
            source_df.dropna().distinct(), target_df.dropna().distinct(), "value"
        ).select(
            F.lit(relationship.name).alias("relationship"),
            F.col("from_key").cast("string"),
            F.col("to_key").cast("string"),
        )
        return (
            edges_df
            if relationship.target_column == target.key
            else edges_df.distinct()
        )

    return union_all(*map(build_relationship_edges, relationships))


def roll_up(
    tables: TableProvider,
    path: Sequence[Relationship],
    measure: str,
    group_by: Mapping[str, str],
) -> DataFrame:
    """Follow a ``path`` of many-to-one relationships, and total a ``measure`` of its first table by ``labels``.

    ``labels`` maps the names of entities on the path to the columns to group by. The result has those columns, the
    ``total``, and ``ENTITY_count`` for each entity that a relationship starts from. Rows are summed up per foreign key
    before each join, so every join is one to one, hot keys vanish, and distinct counts become plain sums.
    """
    df = tables[path[0].source.table].withColumn("total", column(measure))
    sum_columns, group_columns = ["total"], []
    for relationship in path:
        count_column = f"{relationship.source.name}_count"
        aggregates = [
            *(F.sum(name).alias(name) for name in sum_columns),
            F.count("*").alias(count_column),
        ]
        aggregated_df = df.groupBy(
            column(relationship.from_column).alias(relationship.target_column),
            *group_columns,
        ).agg(*aggregates)
        df = aggregated_df.join(
            tables[relationship.target.table], relationship.target_column
        )
        sum_columns.append(count_column)
        if relationship.target.name in group_by:
            group_columns.append(column(group_by[relationship.target.name]))
    return df.groupBy(*group_columns).agg(
        *(F.sum(name).alias(name) for name in sum_columns)
    )


def resolve_hierarchy(tables: TableProvider, parent: Relationship) -> DataFrame:
    """Resolve each instance's parent chain and return its ``root_key``, ``depth`` and ``status``."""
    entity = parent.source
    current_df = entity.current_rows(tables[entity.table], parent.from_column)
    resolved_df = resolve_parent_chains(
        current_df.select(
            column(entity.key).alias("node"), column(parent.from_column).alias("parent")
        )
    )
    return resolved_df.select(
        F.col("node").alias(entity.key),
        "status",
        F.col("last").alias("root_key"),
        F.col("depth").cast("int"),
    )
