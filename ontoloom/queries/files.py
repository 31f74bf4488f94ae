"""Queries that ingest uploaded ontology files and saved catalog exports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ontoloom.plans import ingest
from ontoloom.sources.ontology_files import with_format
from ontoloom.sources.tables import Tables
from ontoloom.storage.scratch import new_scratch_path


def ntriples_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each statement line of the N-Triples files into a triple, or flag it as rejected."""
    return ingest.ingest_ntriples(
        Tables(spark, data_dir)["ontology_files"], new_scratch_path(spark, "ntriples")
    ).drop("line")


def _scan_documents(spark: SparkSession, data_dir: str, *formats: str) -> DataFrame:
    files = with_format(Tables(spark, data_dir)["ontology_files"], *formats)
    triples = ingest.ingest_documents(files, new_scratch_path(spark, "triples")).drop(
        "error"
    )
    return triples.withColumns(
        {
            term: F.expr(f"if({term}_kind = 'bnode', null, {term})")
            for term in ("s", "o")
        }
    )


def turtle_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct triples of each Turtle file, with blank nodes as null, plus one row per rejected file."""
    return _scan_documents(spark, data_dir, "turtle")


def rdfxml_jsonld_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the RDF/XML and JSON-LD files, with the same output format as :func:`turtle_scan`."""
    return _scan_documents(spark, data_dir, "rdfxml", "jsonld")


def catalog_json_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every column listed in the JSON catalog snapshots, plus one row per rejected file."""
    return ingest.ingest_snapshots(
        Tables(spark, data_dir)["catalog_files"], new_scratch_path(spark, "snapshots")
    ).drop("error")


def catalog_csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every record of the CSV column exports with its Delta type, plus one row per rejected file."""
    records = ingest.ingest_column_lists(
        Tables(spark, data_dir)["catalog_files"],
        new_scratch_path(spark, "column-lists"),
    )
    return records.select(
        "export_id",
        "row_no",
        "table_schema",
        "table_name",
        "ordinal",
        "column_name",
        "data_type",
        "rejected",
    )
