"""Conversion between entity instances and RDF triples."""

from collections.abc import Sequence
from dataclasses import dataclass
from urllib.parse import quote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ontoloom.functions.identifiers import percent_decode
from ontoloom.functions.text import format_message
from ontoloom.functions.types import LITERAL_TYPES, SPARK_TYPES
from ontoloom.instances.bindings import Entity, Relationship, TableProvider
from ontoloom.instances.entities import (
    instance_iri,
    get_model_namespace,
    get_property_types,
)
from ontoloom.operators.joins import skew_join
from ontoloom.operators.tables import column, union_all
from ontoloom.storage.scratch import materialize


def _to_lexical_form(value: Column, logical_type: str) -> Column:
    if logical_type == "dateTime":
        return F.translate(value.cast("timestamp_ntz").cast("string"), " ", "T")
    if logical_type == "double":
        return F.replace(value.cast("string"), F.lit("Infinity"), F.lit("INF"))
    return value.cast("string")


@dataclass(frozen=True)
class InstanceGraph:
    """The mapping between the rows of an ``entity`` of a ``model``, with its ``relationships``, and triples."""

    model: str
    entity: Entity
    relationships: Sequence[Relationship] = ()

    def _iri(self, name: str) -> str:
        return get_model_namespace(self.model) + quote(name, safe="")

    def to_triples(self, tables: TableProvider) -> DataFrame:
        """Emit each instance's type, a typed literal per non-null property, and a link to each existing target."""
        entity = self.entity
        df = tables[self.entity.table]
        types = get_property_types(entity, df)
        required_columns = [
            *(entity.properties[name] for name in types),
            *(rel.from_column for rel in self.relationships),
        ]
        current_df = materialize(
            entity.current_rows(df, *required_columns), "current-rows"
        )
        subject = instance_iri(self.model, entity, column(entity.key)).alias("s")

        def build_statement(
            predicate: str, value: Column, datatype: str | None = None
        ) -> Column:
            object_kind = F.lit("literal" if datatype else "iri")
            return F.struct(
                F.lit(predicate).alias("p"),
                value.alias("o"),
                object_kind.alias("o_kind"),
                F.lit(datatype).cast("string").alias("datatype"),
            )

        def build_link_triples(relationship: Relationship) -> DataFrame:
            targets_df = relationship.target_values(tables, relationship.from_column)
            link = build_statement(
                self._iri(relationship.name),
                instance_iri(
                    self.model, relationship.target, column(relationship.from_column)
                ),
            )
            return skew_join(
                current_df, targets_df, relationship.from_column, "left_semi"
            ).select(subject, F.inline(F.array(link)))

        literals = [
            build_statement(
                self._iri(name),
                _to_lexical_form(column(entity.properties[name]), logical_type),
                LITERAL_TYPES[logical_type],
            )
            for name, logical_type in types.items()
        ]
        entity_triples_df = current_df.select(
            subject,
            F.inline(
                F.array(
                    build_statement("rdf:type", F.lit(self._iri(entity.name))),
                    *literals,
                )
            ),
        )
        return union_all(
            entity_triples_df.filter("o is not null"),
            *map(build_link_triples, self.relationships),
        )

    def to_rows(self, triples_df: DataFrame) -> DataFrame:
        """Reconstruct instances from ``triples_df`` alone, with the columns declared in the entity's ``types``.

        Literals are parsed by datatype, and the job fails if a datatype doesn't match its column. Keys are extracted
        from IRIs, which have no datatype, so they are cast to their entity's key type.
        """
        entity = self.entity

        def aggregate_predicate_value(name: str, value: Column) -> Column:
            return F.min(F.when(F.col("p") == self._iri(name), value))

        def extract_key(key_entity: Entity, iri_column: str) -> Column:
            return percent_decode(F.substring_index(iri_column, "/", -1)).cast(
                SPARK_TYPES[key_entity.types[key_entity.key]]
            )

        def parse_literal(logical_type: str) -> Column:
            error_message = format_message(
                f"{{}} has {{}} as {{}} instead of {LITERAL_TYPES[logical_type]}",
                "s",
                "p",
                "datatype",
            )
            typed_value = F.when(
                F.col("datatype") == LITERAL_TYPES[logical_type],
                F.col("o").cast(SPARK_TYPES[logical_type]),
            )
            return typed_value.otherwise(F.raise_error(error_message))

        typed_properties = {
            name: source
            for name, source in entity.properties.items()
            if source in entity.types
        }
        aggregates = {
            entity.key: F.min(F.when(F.col("is_typing"), extract_key(entity, "s"))),
            **{
                source: aggregate_predicate_value(
                    name, parse_literal(entity.types[source])
                )
                for name, source in typed_properties.items()
            },
            **{
                rel.from_column: aggregate_predicate_value(
                    rel.name, extract_key(rel.target, "o")
                )
                for rel in self.relationships
            },
        }
        entity_triples_df = triples_df.filter(
            F.col("s").startswith(f"{self._iri(entity.name)}/")
        )
        flagged_df = entity_triples_df.withColumn(
            "is_typing",
            (F.col("p") == "rdf:type") & (F.col("o") == self._iri(entity.name)),
        )
        row = F.struct(*(value.alias(name) for name, value in aggregates.items()))
        instances_df = flagged_df.groupBy("s").agg(
            F.when(F.bool_or("is_typing"), row).alias("row")
        )
        return instances_df.filter("row is not null").select("row.*")
