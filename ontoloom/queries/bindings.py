"""Queries for each step of binding ontologies to their catalogs, and reports on the bound models."""

from pyspark.sql import DataFrame, SparkSession

from ontoloom.binding import diagnostics, metadata, reports, schema_graph
from ontoloom.binding.model import BoundModel
from ontoloom.ontology.parts import materialize_by_part
from ontoloom.plans.convert import write_binding_table, write_skip_log
from ontoloom.queries.ontologies import source_model
from ontoloom.sinks.tables import write_csv
from ontoloom.sources.tables import Tables
from ontoloom.storage.scratch import new_scratch_path


def _model(spark: SparkSession, data_dir: str) -> BoundModel:
    tables = Tables(spark, data_dir)
    return BoundModel(source_model(tables), tables["catalog_columns"])


def table_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each class's physical table by exact name, then case-insensitively, in schema priority order."""
    lookup_results = _model(spark, data_dir).classes.filter("table_status is not null")
    return lookup_results.selectExpr(
        "ontology_id",
        "class_iri as iri",
        "table_status as status",
        "hits",
        "hit.*",
        "accepted",
        "usable",
    )


def column_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each data property's matched column and match tier, or the closest column name if unmatched."""
    matches = _model(spark, data_dir).matches.filter("table is not null")
    return matches.selectExpr(
        "ontology_id",
        "class_iri",
        "iri",
        "match_status as status",
        "matched_column as column_name",
        "closest",
    )


def property_binding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each data property's column and type, or the reason it was skipped."""
    return _model(spark, data_dir).data_properties.selectExpr(
        "ontology_id",
        "class_iri",
        "iri",
        "column_name",
        "data_type",
        "reason",
        "array_join(notes, ',') as notes",
    )


def entity_binding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each class's key and table if it is bound as an entity, or the first validation rule it fails."""
    binding_columns = [
        "key_property",
        "key_column",
        "key_type",
        "table_schema",
        "table_name",
    ]
    return _model(spark, data_dir).entities.selectExpr(
        "ontology_id", "class_iri as iri", "entity", "reason", *binding_columns
    )


def relationship_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each object property's foreign key, or the reason its endpoints or join condition are invalid."""
    return _model(spark, data_dir).links.select("ontology_id", "iri", "reason", "fk")


def foreign_key_binding(spark: SparkSession, data_dir: str) -> DataFrame:
    """The source column and type of each checked relationship, or the reason it can't be bound."""
    return (
        _model(spark, data_dir)
        .foreign_keys.filter("not is_spare")
        .selectExpr(
            "ontology_id",
            "iri",
            "if(reason is null, column_name, null) as from_column",
            "if(reason is null, data_type, null) as fk_type",
            "match_status",
            "reason",
        )
    )


def orphan_fk_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The foreign-key columns that exist in a table although no bound relationship uses them."""
    orphan_fks = _model(spark, data_dir).foreign_keys.filter("is_spare")
    return orphan_fks.select(
        "ontology_id", "iri", "class_iri", "fk", "column_name", "data_type"
    )


def unmapped_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the columns of bound tables that the ontology doesn't map, each with a proposed property name."""
    unmapped = _model(spark, data_dir).unmapped_columns
    return unmapped.select(
        "ontology_id",
        "class_iri",
        "column_name",
        "ordinal",
        "data_type",
        "wanted_name",
        "added",
    )


def bound_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the relationship table of the bound models, with unique names and join columns."""
    return write_binding_table(
        _model(spark, data_dir), "relationships", new_scratch_path(spark, "bindings")
    )


def bound_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate, write and return the property table of the bound models: data, foreign-key and unmapped columns."""
    return write_binding_table(
        _model(spark, data_dir), "properties", new_scratch_path(spark, "bindings")
    )


def fk_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the description and annotations of each foreign-key property, taken from its object property."""
    return metadata.foreign_key_metadata(_model(spark, data_dir)).drop("policy")


def lineage_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """A repeatable id for every table, column, entity, property and relationship."""
    return metadata.build_lineage_ids(_model(spark, data_dir)).drop("policy")


def schema_triples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bound model as RDF schema triples."""
    return schema_graph.schema_triples(_model(spark, data_dir)).drop("policy")


def schema_iri_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find names that would cause multiple elements of a model to be exported with the same IRI."""
    return schema_graph.iri_collisions(_model(spark, data_dir)).drop("policy")


def skip_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every skipped entity, property and relationship with its reason; also written as CSV and JSON lines."""
    skips = materialize_by_part(
        _model(spark, data_dir), diagnostics.skips, "skips"
    ).drop("policy")
    write_skip_log(skips, new_scratch_path(spark, "logs"))
    return skips


def finding_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all binding findings, including unresolved bindings that block publication, and write them as CSV."""
    findings = materialize_by_part(
        _model(spark, data_dir), diagnostics.findings, "findings"
    ).drop("policy")
    write_csv(findings, f"{new_scratch_path(spark, 'logs')}/findings_csv")
    return findings


def skip_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each ontology's skipped elements by kind and reason, and rank the reasons."""
    return diagnostics.summarise_skips(diagnostics.skips(_model(spark, data_dir)))


def finding_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count findings by code across all ontologies, with the number of ontologies that each code blocks."""
    return diagnostics.summarise_findings(diagnostics.findings(_model(spark, data_dir)))


def policy_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each ontology's bound and skipped elements under the default, skip, strict and tolerant policies."""
    tables = Tables(spark, data_dir)
    return reports.compare_policies(source_model(tables), tables["catalog_columns"])


def catalog_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the dependent ontologies and bound columns of each physical table."""
    return reports.table_coverage(_model(spark, data_dir))


def binding_version_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bound properties that differ between each ontology and the version it replaces."""
    return reports.version_changes(_model(spark, data_dir)).drop("policy")


def column_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the most likely unbound column for each unmatched property, such as an abbreviation of its name."""
    return reports.suggest_columns(_model(spark, data_dir)).drop("policy")


def join_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the entities reachable from each entity via bound foreign keys, with the minimum number of joins."""
    return reports.find_reachable_entities(_model(spark, data_dir)).drop("policy")


def entity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each bound entity's table and key, and how many properties and relationships it kept and lost."""
    return reports.entity_sizes(_model(spark, data_dir)).drop("policy")
