"""Ingest ontology files and catalog exports into tables, quarantining records that can't be parsed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ontoloom.sinks.tables import write_table
from ontoloom.sources import catalog_exports, ntriples
from ontoloom.sources.ontology_files import read_documents, with_format
from ontoloom.storage.versions import VersionedFolder


def _write_with_quarantine(df: DataFrame, output: str, table: str) -> DataFrame:
    """In one pass, write valid rows to ``TABLE/rejected=false`` and quarantine the rest in ``TABLE/rejected=true``."""
    with VersionedFolder(df.sparkSession, output).new_version() as folder:
        return write_table(df, f"{folder}/{table}", "rejected")


def ingest_ntriples(files: DataFrame, output: str) -> DataFrame:
    """Ingest the N-Triples files in ``files`` line by line. Only rejected rows keep their raw text in ``line``."""
    lines = ntriples.parse_files(with_format(files, "ntriples"))
    return _write_with_quarantine(
        lines.withColumn("line", F.expr("if(rejected, line, null)")), output, "triples"
    )


def ingest_documents(files: DataFrame, output: str) -> DataFrame:
    """Ingest triples from Turtle, RDF/XML and JSON-LD ``files``, recording the ``error`` of each rejected file."""
    statements = (
        read_documents(files)
        .filter("p is not null or error is not null")
        .drop("vocab_ns")
    )
    return _write_with_quarantine(
        statements.withColumn("rejected", F.isnotnull("error")), output, "triples"
    )


def ingest_snapshots(exports: DataFrame, output: str) -> DataFrame:
    """Ingest column metadata from JSON ``exports``, with one ``error`` row per rejected file."""
    columns = catalog_exports.parse_snapshots(
        exports.filter(~catalog_exports.is_csv()), "export_id"
    )
    return _write_with_quarantine(
        columns.withColumn("rejected", F.isnotnull("error")), output, "columns"
    )


def ingest_column_lists(exports: DataFrame, output: str) -> DataFrame:
    """Ingest column metadata from CSV ``exports``, with one ``error`` row per rejected file."""
    columns = catalog_exports.parse_column_lists(
        exports.filter(catalog_exports.is_csv()), "export_id"
    )
    return _write_with_quarantine(
        columns.withColumn("rejected", F.isnotnull("error")), output, "columns"
    )
