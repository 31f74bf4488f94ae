"""The bound model for a batch of ontologies, exposed as lazily computed DataFrames."""

from functools import partial
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ontoloom.binding import (
    columns,
    data_properties,
    entities,
    matching,
    relationships,
    tables,
)
from ontoloom.binding.keys import CLASS_KEY, RUN_KEY
from ontoloom.binding.widths import ClassWidths
from ontoloom.ontology.elements import with_join_parts
from ontoloom.ontology.model import SourceModel
from ontoloom.ontology.options import OPTION_NAMES
from ontoloom.ontology.parts import by_part, stage_by_part
from ontoloom.operators.joins import skew_join
from ontoloom.session import run_concurrently
from ontoloom.storage.stages import stage, stored_stage


def build_runs_from_requests(requests: DataFrame) -> DataFrame:
    """Build one run per request, using the request's own options."""
    return requests.withColumn("policy", F.lit("requested"))


class BoundModel:
    """Binds the ontologies of ``source`` to the tables in ``catalog``.

    ``runs`` has one row per ontology and policy to bind, with its lakehouse and options; by default every ontology
    is bound as requested. Accessing a stage computes only what it depends on, running independent steps concurrently.
    """

    def __init__(
        self, source: SourceModel, catalog: DataFrame, runs: DataFrame | None = None
    ):
        if runs is None:
            runs = build_runs_from_requests(source.ontologies)
        self.spark = source.spark
        self.source = source
        self.catalog = catalog
        self.runs = runs.select(*RUN_KEY, "lakehouse_id", *OPTION_NAMES)

    def catalog_of(self, runs: DataFrame) -> DataFrame:
        """Filter the catalog to the lakehouses referenced by ``runs``."""
        return skew_join(
            self.catalog,
            self.source.lookup(runs.select("lakehouse_id")),
            "lakehouse_id",
            "left_semi",
        )

    @stage
    def parts(self) -> list[Self]:
        """One bound model per part of the source model."""
        runs_by_part = {part: part.own(self.runs) for part in self.source.parts}
        return [
            type(self)(part, self.catalog_of(part_runs), part_runs)
            for part, part_runs in runs_by_part.items()
        ]

    @stored_stage
    def column_index(self) -> DataFrame:
        """The columns of the tables referenced by classes, indexed for name matching."""
        return matching.column_index(self.catalog, self.classes)

    @stage_by_part
    def classes(self) -> DataFrame:
        """All classes with their entity name, selection status and table lookup result."""
        return tables.look_up_tables(
            tables.select_entities(self.source.classes, self.runs), self.catalog
        )

    @stage
    def widths(self) -> ClassWidths:
        """The split between ordinary classes and those too wide to process in a single task."""
        classes, properties = run_concurrently(
            self.spark, lambda: self.classes, lambda: self.source.data_properties
        )
        return ClassWidths(classes, properties, self.source.resources)

    @stage
    def wide_index(self) -> DataFrame | None:
        """The column index, or None if there are no wide classes that need it."""
        return self.column_index if self.widths.has_wide else None

    @stage_by_part
    def class_columns(self) -> DataFrame:
        """The indexed columns of each ordinary class's table."""
        return matching.class_columns(self.catalog, self.widths.ordinary(self.classes))

    def property_hits(self, policy: str | None = None) -> DataFrame:
        """Return each run's data properties with their candidate column matches, optionally filtered by ``policy``."""
        policy_filter = F.col("policy") == policy if policy else F.lit(True)
        find_hits = partial(
            data_properties.property_hits,
            columns=self.class_columns.filter(policy_filter).drop("is_primary"),
            classes=self.classes.filter(policy_filter),
            index=self.wide_index,
            widths=self.widths,
        )
        return self.widths.apply(find_hits, self.source.data_properties)

    @stage
    def matches(self) -> DataFrame:
        """All data properties with the column matched by name."""
        return matching.with_match_status(self.property_hits())

    @stage_by_part
    def data_properties(self) -> DataFrame:
        """All data properties with their bound column or skip reason, whether or not their class is skipped."""
        matches = self.matches
        return self.widths.apply(data_properties.bind_properties, matches)

    @stage_by_part
    def entities(self) -> DataFrame:
        """All classes with their key and table, or their skip reason."""
        return entities.bind_entities(self.data_properties, self.classes)

    @stage
    def bound_entities(self) -> DataFrame:
        """The classes that were successfully bound as entities."""
        return self.entities.filter("reason is null")

    @stage_by_part
    def links(self) -> DataFrame:
        """All object properties with their validated endpoints and join condition."""
        return relationships.validate_links(
            with_join_parts(self.source.resources), self.runs, self.entities
        )

    @stage_by_part
    def foreign_keys(self) -> DataFrame:
        """The source columns of valid links, plus the spare foreign-key columns."""
        links, fk_names = run_concurrently(
            self.spark, lambda: self.links, lambda: self.source.foreign_key_names
        )
        bind_keys = partial(
            relationships.bind_foreign_keys,
            properties=self.data_properties,
            index=self.wide_index,
            columns=self.class_columns.drop("is_primary"),
            widths=self.widths,
        )
        return self.widths.apply(
            bind_keys, relationships.build_foreign_key_lookups(links, fk_names)
        )

    @stage_by_part
    def relationships(self) -> DataFrame:
        """The bound relationships with their unique names and join columns."""
        return relationships.name_relationships(self.foreign_keys)

    @stage
    def table_columns(self) -> DataFrame:
        """All columns of each entity's table."""
        find_columns = partial(
            columns.table_columns, index=self.wide_index, columns=self.class_columns
        )
        entity_tables = self.bound_entities.select(
            *CLASS_KEY, "entity", "table", "include_unmapped_columns"
        )
        return self.widths.apply(find_columns, entity_tables)

    @stage
    @by_part
    def unmapped_columns(self) -> DataFrame:
        """The entity table columns that are not bound to a data property or foreign key."""
        return columns.unmapped_columns(
            self.foreign_keys,
            self.data_properties,
            self.table_columns,
            self.source.acronyms,
        )

    @stage_by_part
    def columns(self) -> DataFrame:
        """All columns of each entity. Those flagged ``exposed`` are the entity's properties."""
        candidates = columns.build_column_candidates(
            self.foreign_keys, self.data_properties, self.unmapped_columns
        )
        select_columns = partial(
            columns.entity_columns, entities=self.bound_entities, widths=self.widths
        )
        return self.widths.apply(select_columns, candidates)

    def complete(self) -> Self:
        """Eagerly compute the whole model, which is faster than accessing its final stages sequentially."""
        run_concurrently(self.spark, lambda: self.columns, lambda: self.relationships)
        return self
