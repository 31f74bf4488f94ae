"""Conversion: bind a batch of ontologies, and write the result with its logs and a report."""

from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ontoloom.binding import diagnostics
from ontoloom.binding.columns import check_entity_columns
from ontoloom.binding.full_report import write_full_reports
from ontoloom.binding.model import BoundModel, build_runs_from_requests
from ontoloom.binding.reports import (
    COUNT_COLUMNS,
    BREAKDOWN_COLUMNS,
    compute_run_counts,
)
from ontoloom.binding.schema_graph import schema_triples
from ontoloom.functions.rules import first_match
from ontoloom.ontology.model import SourceModel
from ontoloom.ontology.options import OPTION_NAMES, VALIDATION_FLAGS
from ontoloom.ontology.parts import map_model_parts, materialize_by_part
from ontoloom.ontology.standard_terms import with_full_terms
from ontoloom.operators.digests import compute_unordered_digest
from ontoloom.operators.tables import union_all, with_defaults
from ontoloom.publishing import rendering
from ontoloom.publishing.gate import with_fingerprint
from ontoloom.publishing.rendering import DataSource
from ontoloom.session import run_concurrently
from ontoloom.sinks.catalog_snapshots import write_snapshots
from ontoloom.sinks.ntriples import write_partitioned_ntriples
from ontoloom.sinks.tables import (
    cluster_by_key,
    union_for_write,
    write_csv,
    write_json_lines,
    write_table,
)
from ontoloom.sinks.text_files import write_text_files
from ontoloom.sinks.turtle import write_turtle
from ontoloom.sources.tables import create_empty_table
from ontoloom.storage.buckets import bind_to_session
from ontoloom.storage.scratch import scratch_scope
from ontoloom.storage.stages import stage
from ontoloom.storage.versions import VersionedFolder

EXIT_OK, EXIT_FAILED, EXIT_UNRESOLVED = 0, 1, 2

# Each binding table's columns after ``ontology_id``. Tables are sorted by ``ontology_id`` and the first listed column.
BINDING_TABLES = {
    "entities": "entity class_iri label table_schema table_name key_property key_column key_type".split(),
    "properties": "entity column_name name wanted_name data_type origin exposed is_key source_iri".split(),
    "relationships": "iri name table_relationship from_entity to_entity from_column to_column".split(),
}


@dataclass(frozen=True, kw_only=True)
class OutputOptions:
    """Options for the outputs written in addition to the logs, catalog snapshot and report."""

    bindings: bool = True
    schema: bool = True
    # Expand standard terms such as ``rdf:type`` to full IRIs in the schema triples, as other RDF tools expect.
    full_iris: bool = False
    # Write the schema as one Turtle file per ontology instead of a folder of N-Triples.
    turtle: bool = False
    # The prefix for schema IRIs, as an expression over the request and its ``name``.
    base_iri: Column | None = None
    # Write a JSON report per ontology that also lists its entities and skipped items.
    full_reports: bool = False
    # If a data source is set, write deployable definitions for the lakehouses that have ``identities``.
    source: DataSource | None = None
    identities: DataFrame | None = None


def _build_binding_table(model: BoundModel, name: str) -> DataFrame:
    if name == "properties":
        rows = model.columns
        check_entity_columns(rows)
    else:
        rows = model.bound_entities if name == "entities" else model.relationships
    columns = ["ontology_id", *BINDING_TABLES[name]]
    return cluster_by_key(rows.select(columns), *columns[:2])


def write_binding_table(model: BoundModel, name: str, folder: str) -> DataFrame:
    """Write one of the ``BINDING_TABLES`` to ``folder`` and return it."""
    rows = union_for_write(
        map_model_parts(model, partial(_build_binding_table, name=name))
    )
    return bind_to_session(model.spark, write_table(rows, f"{folder}/{name}"))


def read_binding_table(spark: SparkSession, output: str, name: str) -> DataFrame:
    """Read one of the ``BINDING_TABLES`` from the latest completed conversion in ``output``."""
    return spark.read.parquet(
        f"{VersionedFolder(spark, output).current_with('bindings')}/bindings/{name}"
    )


def write_skip_log(skips: DataFrame, folder: str) -> None:
    """Write the skip log as human-readable CSV and machine-readable JSON Lines."""
    run_concurrently(
        skips.sparkSession,
        lambda: write_csv(skips, f"{folder}/skips_csv"),
        lambda: write_json_lines(skips, f"{folder}/skips_jsonl"),
    )


def _with_rejection_reason(requests: DataFrame) -> DataFrame:
    validation_enabled = F.expr(" or ".join(VALIDATION_FLAGS))
    rejection_rules = {
        "no annotation namespace could be found; set vocab_ns": F.isnull("namespace"),
        "validation switches need a lakehouse": validation_enabled
        & F.isnull("lakehouse_id"),
    }
    return requests.withColumn(
        "refusal", F.coalesce("refusal", first_match(rejection_rules))
    )


class ConversionLogs(NamedTuple):
    skips: DataFrame
    findings: DataFrame


class Conversion:
    """A job that binds all valid requests in ``ontologies``. Invalid requests are reported without affecting others.

    A request is invalid if it has no namespace, enables validation without a lakehouse, or has a non-null
    ``refusal``, an optional column that holds an upstream rejection reason.
    """

    def __init__(
        self, ontologies: DataFrame, triples: DataFrame, catalog: DataFrame | None
    ):
        self.spark = triples.sparkSession
        self.catalog = catalog
        self.source = SourceModel(with_defaults(ontologies, refusal="string"), triples)

    @stage
    def requests(self) -> DataFrame:
        """All requests, each with its item ``name`` and, if invalid, its rejection reason in ``refusal``."""
        return _with_rejection_reason(self.source.headers)

    @stage
    def valid_requests(self) -> DataFrame:
        return _with_rejection_reason(self.source.requests).filter("refusal is null")

    @stage
    def model(self) -> BoundModel:
        """The bound model of the valid requests."""
        catalog = (
            create_empty_table(self.spark, "catalog_columns")
            if self.catalog is None
            else self.catalog
        )
        return BoundModel(
            self.source, catalog, build_runs_from_requests(self.valid_requests)
        )

    @stage
    def logs(self) -> ConversionLogs:
        """The skip and findings logs, materialized together because each is both written and counted."""
        columns = {}

        def union_logs(model: BoundModel) -> DataFrame:
            logs = ConversionLogs(
                diagnostics.skips(model), diagnostics.findings(model)
            )._asdict()
            columns.update({name: rows.columns for name, rows in logs.items()})
            return union_all(
                *(rows.withColumn("log", F.lit(name)) for name, rows in logs.items())
            )

        all_logs = materialize_by_part(self.model, union_logs, "logs", "log")
        return ConversionLogs(
            *(
                all_logs.filter(F.col("log") == name).select(columns[name])
                for name in ConversionLogs._fields
            )
        )

    def write(self, folder: str, options: OutputOptions) -> DataFrame:
        """Write the conversion to an unused ``folder`` and return its report, which has one row per request."""
        writers = {
            "skips_csv": lambda path: write_csv(self.logs.skips.drop("policy"), path),
            "skips_jsonl": lambda path: write_json_lines(
                self.logs.skips.drop("policy"), path
            ),
            "findings_csv": lambda path: write_csv(
                self.logs.findings.drop("policy"), path
            ),
        }
        if options.schema:
            writers["schema"] = partial(self._write_schema, options)
        if self.catalog is not None:
            writers["catalog"] = self._write_catalog
        tasks = (partial(write, f"{folder}/{name}") for name, write in writers.items())
        return run_concurrently(
            self.spark,
            partial(self._write_report, folder, options, list(writers)),
            *tasks,
        )[0]

    def _write_report(
        self, folder: str, options: OutputOptions, other_outputs: list[str]
    ) -> DataFrame:
        """Write the fingerprinted outputs, then the report that includes their fingerprints."""
        writers = {}
        if options.bindings:
            writers["bindings"] = lambda: self._write_bindings(f"{folder}/bindings")
        if options.source:
            writers["definitions"] = lambda: self.write_definitions(
                folder, options.identities, options.source
            )[1]
        report, *fingerprints = run_concurrently(
            self.spark, partial(self._counts, options.bindings), *writers.values()
        )
        for fingerprint_table in fingerprints:
            report = report.join(fingerprint_table, "ontology_id", "left")
        report = write_json_lines(report, f"{folder}/report")
        if options.full_reports:
            output_names = [*writers, *other_outputs]
            write_full_reports(
                self.model,
                report.filter("refusal is null"),
                output_names,
                f"{folder}/full_reports",
            )
        return report

    def renderable_items(self, identities: DataFrame, source: DataSource) -> DataFrame:
        """Return the ontologies that can be rendered, computing the rest of the model concurrently."""
        get_items = partial(rendering.renderable_items, self.model, identities, source)
        return run_concurrently(self.spark, get_items, self.model.complete)[0]

    def write_definitions(
        self, folder: str, identities: DataFrame | None, source: DataSource
    ) -> tuple[DataFrame, DataFrame]:
        """Write ``definitions/ONTOLOGY_ID`` for each bound ontology; return the file listing and per-ontology fingerprints.

        Also write the ``builds`` table used for pre-publish validation. It records the number of unresolved bindings
        and the fingerprint of the files.
        """
        if identities is None:
            raise ValueError("definitions need the identities of the lakehouses")
        items = self.renderable_items(identities, source)
        files = rendering.stored_files(self.model, items)
        builds = items.join(
            diagnostics.unresolved_counts(self.model), "ontology_id", "left"
        ).selectExpr(
            "ontology_id as definition_id",
            "workspace_id",
            "model_name as display_name",
            "lakehouse_id",
            "int(zeroifnull(unresolved)) as report_unresolved",
        )
        fingerprinted_builds = with_fingerprint(builds, files).withColumnRenamed(
            "sha256", "report_sha256"
        )
        file_listing, written_builds = run_concurrently(
            self.spark,
            lambda: write_text_files(files, "definition_id", f"{folder}/definitions"),
            lambda: write_table(fingerprinted_builds, f"{folder}/builds"),
        )
        fingerprints = written_builds.selectExpr(
            "definition_id as ontology_id",
            "file_count as definition_files",
            "report_sha256 as definition_sha256",
        )
        return (
            file_listing.withColumnRenamed("definition_id", "ontology_id"),
            fingerprints,
        )

    def _write_catalog(self, folder: str) -> None:
        write_snapshots(self.model.catalog_of(self.model.runs), folder)

    def _write_schema(self, options: OutputOptions, folder: str) -> None:
        build_triples = partial(schema_triples, base_iri=options.base_iri)
        if options.turtle:
            triples = build_triples(self.model)
            write_turtle(
                triples,
                self.model.bound_entities.select("ontology_id").distinct(),
                folder,
                "schema.ttl",
            )
        else:
            parts = map_model_parts(self.model, build_triples)
            write_partitioned_ntriples(
                [*map(with_full_terms, parts)] if options.full_iris else parts,
                folder,
                "ontology_id",
            )

    def _write_bindings(self, folder: str) -> DataFrame:
        """Write the binding tables and return a fingerprint of the written rows for each ontology."""
        tables = run_concurrently(
            self.spark,
            *(
                partial(write_binding_table, self.model, name, folder)
                for name in BINDING_TABLES
            ),
        )
        rows = union_all(
            *(
                table.selectExpr("ontology_id", "to_json(struct(*)) as row")
                for table in tables
            )
        )
        return compute_unordered_digest(
            rows, ["ontology_id"], F.col("row")
        ).withColumnRenamed("sha256", "bindings_sha256")

    def _counts(self, bindings_enabled: bool) -> DataFrame:
        # With bindings disabled, a conversion with no entities produces no output, so it counts as failed.
        failed = F.isnotnull("refusal") | (
            F.lit(not bindings_enabled) & (F.col("entities") == 0)
        )
        exit_code = (
            F.when(failed, EXIT_FAILED)
            .when(F.col("unresolved") > 0, EXIT_UNRESOLVED)
            .otherwise(EXIT_OK)
        )
        return self.requests.join(
            compute_run_counts(self.model, *self.logs), "ontology_id", "left"
        ).select(
            "ontology_id",
            "name",
            exit_code.alias("exit_code"),
            "refusal",
            "lakehouse_id",
            F.expr("if(refusal is null, lakehouse_id is not null, null) as verified"),
            F.struct("namespace", *OPTION_NAMES).alias("options"),
            *COUNT_COLUMNS,
            *BREAKDOWN_COLUMNS,
        )


def convert(
    ontologies: DataFrame,
    triples: DataFrame,
    catalog: DataFrame | None,
    output: str,
    options: OutputOptions = OutputOptions(),
) -> DataFrame:
    """Convert each ontology with its own request options into a new version of ``output``, and return the report."""
    with scratch_scope(triples.sparkSession), VersionedFolder(
        triples.sparkSession, output
    ).new_version() as folder:
        return Conversion(ontologies, triples, catalog).write(folder, options)


def convert_to_schema(
    ontologies: DataFrame, triples: DataFrame, catalog: DataFrame | None, output: str
) -> DataFrame:
    """Run :func:`convert` for schema triples only. An ontology with no resulting entities counts as failed."""
    return convert(ontologies, triples, catalog, output, OutputOptions(bindings=False))


def convert_without_catalog(
    ontologies: DataFrame, triples: DataFrame, output: str
) -> DataFrame:
    """Run :func:`convert` as if no request had a lakehouse, inferring tables, columns and types from the ontology."""
    overrides = {
        "lakehouse_id": F.lit(None).cast("long"),
        **{flag: F.lit(False) for flag in VALIDATION_FLAGS},
    }
    return convert(
        ontologies.withColumns(overrides),
        triples,
        None,
        output,
        OutputOptions(schema=False),
    )


def render_definitions(
    ontologies: DataFrame,
    triples: DataFrame,
    catalog: DataFrame,
    identities: DataFrame,
    source: DataSource,
    output: str,
) -> DataFrame:
    """Write only the deployable definitions to a new version of ``output``, and return the file listing."""
    with VersionedFolder(triples.sparkSession, output).new_version() as folder:
        return Conversion(ontologies, triples, catalog).write_definitions(
            folder, identities, source
        )[0]
