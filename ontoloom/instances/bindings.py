"""Declarative binding definitions, so that applying them to another table needs no new code."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame

from ontoloom.operators.tables import column, last_per_key


class TableProvider(Protocol):
    """Interface for looking up a table by name, such as a dict or :class:`ontoloom.sources.tables.Tables`."""

    def __getitem__(self, name: str) -> DataFrame: ...


@dataclass(frozen=True)
class Entity:
    """An entity bound to a ``table``. ``properties`` maps each property's name to its column.

    If the table is a change feed, ``version_order`` lists the ordering columns that determine the latest row.
    ``types`` maps each column to its logical type, for jobs that can't inspect the table's schema.
    """

    name: str
    table: str
    key: str
    properties: Mapping[str, str] = field(default_factory=dict)
    version_order: tuple[str, ...] = ()
    types: Mapping[str, str] = field(default_factory=dict)

    def current_rows(self, df: DataFrame, *columns: str) -> DataFrame:
        """Return the latest row per key, with the key, ``columns`` and version columns. Null keys are dropped."""
        projection = [
            column(name)
            for name in dict.fromkeys([self.key, *columns, *self.version_order])
        ]
        keyed_rows = df.filter(column(self.key).isNotNull()).select(projection)
        return last_per_key(
            keyed_rows,
            [self.key],
            [column(name) for name in self.version_order] or projection,
        )


@dataclass(frozen=True)
class Relationship:
    """A join from ``from_column`` of ``source`` to ``to_column`` of ``target``, which defaults to the target's key."""

    name: str
    source: Entity
    from_column: str
    target: Entity
    cardinality: str = "N:1"
    to_column: str | None = None

    @property
    def target_column(self) -> str:
        return self.to_column or self.target.key

    def target_values(self, tables: TableProvider, name: str) -> DataFrame:
        """Return the distinct values that the foreign key may reference, in a column aliased as ``name``."""
        return (
            tables[self.target.table]
            .select(column(self.target_column).alias(name))
            .distinct()
        )


@dataclass(frozen=True)
class Key:
    """Columns declared to uniquely identify the rows of a table."""

    name: str
    table: str
    columns: tuple[str, ...]


@dataclass(frozen=True)
class Enumeration:
    """The allowed values of a column."""

    table: str
    column: str
    values: tuple[str, ...]
