"""Load the bindings written by a conversion as objects that can be applied to the bound tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ontoloom.instances.bindings import Entity, Relationship
from ontoloom.operators.tables import quote_identifier
from ontoloom.plans.convert import read_binding_table


class ConversionOutput:
    """Bindings for one ontology from the latest conversion in ``output``. Also loads bound tables from Spark's catalog.

    Bindings are fetched one entity at a time, so the driver collects at most one row per column of a single table.
    """

    def __init__(self, spark: SparkSession, output: str, ontology_id: int):
        self.spark = spark
        self._entities, self._properties, self._relationships = (
            read_binding_table(spark, output, name).filter(
                F.col("ontology_id") == ontology_id
            )
            for name in ("entities", "properties", "relationships")
        )

    def __getitem__(self, table: str) -> DataFrame:
        return self.spark.table(table)

    def entity(self, name: str) -> Entity:
        """Return the named entity with its table, key and properties. Raises ``KeyError`` if it is not found."""
        entity_row = self._entities.filter(F.col("entity") == name).first()
        if entity_row is None:
            raise KeyError(f"no entity {name} was bound")
        property_rows = self._properties.filter(F.col("entity") == name).collect()
        properties = dict(
            sorted((row.name, row.column_name) for row in property_rows if row.exposed)
        )
        table = f"{quote_identifier(entity_row.table_schema)}.{quote_identifier(entity_row.table_name)}"
        types = {row.column_name: row.data_type for row in property_rows}
        return Entity(name, table, entity_row.key_column, properties, types=types)

    def relationship(self, name: str) -> Relationship:
        """The relationship with both its entities. Raises ``KeyError`` if there is none."""
        row = self._relationships.filter(F.col("name") == name).first()
        if row is None:
            raise KeyError(f"no relationship {name} was bound")
        return Relationship(
            name,
            self.entity(row.from_entity),
            row.from_column,
            self.entity(row.to_entity),
        )
