"""Command-line interface with one subcommand per job."""

import argparse
import sys
from collections.abc import Callable, Sequence
from dataclasses import fields, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ontoloom.ontology.options import POLICIES, BindOptions
from ontoloom.plans import convert, convert_files, deploy, harvest, republish
from ontoloom.publishing import ledger
from ontoloom.publishing.rendering import LAKE_SOURCE, DataSource, lakehouse_identities
from ontoloom.publishing.store import ItemStore, WorkspaceSnapshot
from ontoloom.queries import all_queries
from ontoloom.queries.conversions import identities, model_tables
from ontoloom.session import build_session
from ontoloom.sources import catalog_exports, folders
from ontoloom.sources.tables import Tables, create_empty_table
from ontoloom.storage.scratch import materialize

_SUCCESS_OUTCOMES = ("created", "updated", "superseded", "restored")


def _report_value_counts(report: DataFrame, column: str) -> dict:
    """Print and return the row count for each value of a low-cardinality ``column``."""
    counts = dict(sorted(report.groupBy(column).count().collect()))
    for value, count in counts.items():
        print(f"{column} {value}: {count}")
    return counts


def _get_worst_exit_code(report: DataFrame) -> int:
    codes = _report_value_counts(report, "exit_code")
    return next(
        (
            code
            for code in (convert.EXIT_FAILED, convert.EXIT_UNRESOLVED)
            if code in codes
        ),
        convert.EXIT_OK,
    )


def _get_publication_exit_code(outcomes: DataFrame) -> int:
    failed_outcomes = _report_value_counts(outcomes, "outcome").keys() - set(
        _SUCCESS_OUTCOMES
    )
    if "refused" in failed_outcomes:
        for build in outcomes.filter("outcome = 'refused'").toLocalIterator():
            print(
                f"build {build.build_id} is refused as {build.refusal}", file=sys.stderr
            )
    return convert.EXIT_FAILED if failed_outcomes else convert.EXIT_OK


def _show_or_save(result: DataFrame, output_path: str | None) -> int:
    if output_path:
        result.write.parquet(output_path)
    else:
        result.show(truncate=60)
    return convert.EXIT_OK


def _parse_key_value_pairs(settings: Sequence[str]) -> dict[str, str]:
    return dict(setting.partition("=")[::2] for setting in settings)


def _build_data_source(args: argparse.Namespace) -> DataSource | None:
    return (
        DataSource(args.storage_url, args.pinned_at, args.source_formula)
        if args.storage_url
        else None
    )


def _build_outputs(
    args: argparse.Namespace, tables: Tables | None
) -> convert.OutputOptions:
    return convert.OutputOptions(
        bindings=args.only != "schema",
        schema=args.only != "bindings",
        full_iris=args.full_iris,
        turtle=args.turtle,
        base_iri=F.lit(args.base_iri) if args.base_iri else None,
        full_reports=args.full_reports,
        source=_build_data_source(args),
        identities=identities(tables) if tables and args.storage_url else None,
    )


def _load_builds(
    spark: SparkSession, args: argparse.Namespace
) -> tuple[DataFrame, DataFrame]:
    options = deploy.PublishOptions(
        **{
            field.name: getattr(args, field.name)
            for field in fields(deploy.PublishOptions)
        }
    )
    if args.builds:
        return deploy.read_builds(spark, args.builds, options)
    if args.plain:
        return deploy.read_standalone_builds(spark, args.plain, options)
    if args.tables is None:
        raise SystemExit("say where the builds are: TABLES, --builds or --plain")
    tables = Tables(spark, args.tables)
    return tables["definitions"].filter("stage = 'build'"), tables["definition_files"]


def _load_live_workspaces(
    spark: SparkSession, args: argparse.Namespace
) -> WorkspaceSnapshot:
    if args.tables is None:
        return WorkspaceSnapshot.empty(spark)
    tables = Tables(spark, args.tables)
    return WorkspaceSnapshot(
        tables["definitions"].filter("stage = 'live'"),
        tables["definition_files"],
        tables["workspace_folders"],
    )


def _convert(spark: SparkSession, args: argparse.Namespace) -> int:
    """Convert the ontologies in a folder of tables, each under its own options."""
    tables = Tables(spark, args.tables)
    return _get_worst_exit_code(
        convert.convert(
            *model_tables(tables), args.output, _build_outputs(args, tables)
        )
    )


def _convert_files(spark: SparkSession, args: argparse.Namespace) -> int:
    """Convert the ontology files in ONTOLOGIES/LAKEHOUSE_ID/, all under the same options."""
    cli_options = {
        option.name: getattr(args, option.name) for option in fields(BindOptions)
    }
    options = BindOptions(**cli_options | dict.fromkeys(POLICIES[args.policy], True))
    outputs = _build_outputs(args, Tables(spark, args.tables) if args.tables else None)
    files = folders.read_ontology_files(spark, args.ontologies)
    job = convert_files.convert_unchecked
    catalog_args = []
    source_identities = (
        files.select("lakehouse_id").distinct() if args.identity else None
    )
    if args.exports:
        job = convert_files.convert_with_exports
        catalog_args = [folders.read_catalog_files(spark, args.exports)]
        source_identities = catalog_exports.newest_identities(*catalog_args)
    elif args.snapshots:
        catalog, source_identities = harvest.read_harvest(spark, args.snapshots)
        job = convert_files.convert_with_catalog
        catalog_args = [catalog]
    elif args.storage:
        job = convert_files.convert_with_storage
        catalog_args = [spark.read.parquet(args.storage[0]), args.storage[1]]
        source_identities = lakehouse_identities(
            catalog_args[0], create_empty_table(spark, "workspaces")
        )
    if outputs.identities is None and source_identities is not None:
        outputs = replace(
            outputs,
            identities=convert_files.deployable_identities(
                source_identities, _parse_key_value_pairs(args.identity)
            ),
        )
    return _get_worst_exit_code(
        job(files, *catalog_args, options, args.output, outputs)
    )


def _render(spark: SparkSession, args: argparse.Namespace) -> int:
    """Write each bound ontology as a folder of definition files."""
    tables = Tables(spark, args.tables)
    written_files = convert.render_definitions(
        *model_tables(tables), identities(tables), _build_data_source(args), args.output
    )
    print(f"files: {written_files.count()}")
    return convert.EXIT_OK


def _harvest(spark: SparkSession, args: argparse.Namespace) -> int:
    """Read the catalogs of the LAKEHOUSES, a Parquet table, from the Delta logs in STORAGE/LAKEHOUSE_ID/."""
    catalog = harvest.harvest(
        spark.read.parquet(args.lakehouses),
        args.storage,
        args.output,
        args.schemas,
        args.tables,
    )
    _report_value_counts(
        catalog.selectExpr("coalesce(error, 'read') as columns"), "columns"
    )
    return convert.EXIT_OK


def _dry_run(spark: SparkSession, args: argparse.Namespace) -> int:
    """Write the publish request of each acceptable build, and publish nothing."""
    builds = _load_builds(spark, args)
    previews = (
        deploy.preview_deployment(
            *builds, ItemStore(spark, args.store), _load_live_workspaces(spark, args)
        )
        if args.store
        else None
    )
    request_parts = deploy.dry_run(*builds, args.output, previews)
    print(f"requests: {request_parts.select('build_id').distinct().count()}")
    if previews is not None:
        _report_value_counts(previews, "action")
        for build in previews.filter("entities_removed > 0").toLocalIterator():
            suffix = f" and {build.removed_more} more" if build.removed_more else ""
            print(
                f"build {build.build_id} would remove {build.removed_preview}{suffix}"
            )
    return convert.EXIT_OK


def _deploy(spark: SparkSession, args: argparse.Namespace) -> int:
    """Publish the waiting builds to a store."""
    store = ItemStore(spark, args.store)
    return _get_publication_exit_code(
        deploy.deploy(
            *_load_builds(spark, args), _load_live_workspaces(spark, args), store
        )
    )


def _release(spark: SparkSession, args: argparse.Namespace) -> int:
    """Convert the ontologies and publish those without unresolved bindings to a store."""
    tables = Tables(spark, args.tables)
    inputs = (
        *model_tables(tables),
        identities(tables),
        _build_data_source(args),
        _load_live_workspaces(spark, args),
    )
    return _get_publication_exit_code(
        deploy.convert_and_publish(*inputs, ItemStore(spark, args.store))
    )


def _promote(spark: SparkSession, args: argparse.Namespace) -> int:
    """Publish definitions again as new items, with the names, descriptions and folder ids in the table REQUESTS."""
    live = _load_live_workspaces(spark, args)
    requests = spark.read.parquet(args.requests)
    return _get_publication_exit_code(
        republish.promote(requests, live.files, live, ItemStore(spark, args.store))
    )


def _roll_back(spark: SparkSession, args: argparse.Namespace) -> int:
    """Restore the items that the deployment VERSION, such as v000002, replaced."""
    return _get_publication_exit_code(
        republish.roll_back(ItemStore(spark, args.store), args.version)
    )


def _audit(spark: SparkSession, args: argparse.Namespace) -> int:
    """Read all items and backups of a store again, and name those that aren't what was written."""
    results = materialize(ledger.audit_store(ItemStore(spark, args.store)), "audit")
    for row in results.filter("status != 'intact'").toLocalIterator():
        print(
            f"item {row.definition_id}: the {row.copy} copy in {row.deployment} is {row.status}",
            file=sys.stderr,
        )
    return (
        convert.EXIT_FAILED
        if _report_value_counts(results, "status").keys() - {"intact"}
        else convert.EXIT_OK
    )


def _history(spark: SparkSession, args: argparse.Namespace) -> int:
    """Tell what each deployment did to the items of a store, newest first."""
    history = ledger.get_item_history(ItemStore(spark, args.store))
    filtered_history = (
        history.filter(F.col("definition_id").isin(args.items))
        if args.items
        else history
    )
    return _show_or_save(
        filtered_history.orderBy(F.desc("deployment"), "definition_id"), args.output
    )


def _usage(spark: SparkSession, args: argparse.Namespace) -> int:
    """Tell how much each deployment wrote to a store, and whether its files are still needed."""
    return _show_or_save(
        ledger.compute_store_usage(ItemStore(spark, args.store)).orderBy("deployment"),
        args.output,
    )


def _query(spark: SparkSession, args: argparse.Namespace) -> int:
    """Run a ready-made query, and show its first rows or save all of them as Parquet."""
    return _show_or_save(all_queries()[args.name](spark, args.tables), args.output)


def _add_bind_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--policy",
        choices=POLICIES,
        default="default",
        help="turns on a set of validation switches",
    )
    kwargs_by_type = {
        bool: {"action": argparse.BooleanOptionalAction},
        tuple: {"nargs": "+", "metavar": "NAME"},
    }
    for option in fields(BindOptions):
        flag = "--" + option.name.replace("_", "-")
        parser.add_argument(
            flag,
            default=option.default,
            **kwargs_by_type.get(type(option.default), option.metadata),
        )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="ontoloom")
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, *positionals: str
    ) -> argparse.ArgumentParser:
        command_parser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command_parser.set_defaults(run=handler)
        for positional in positionals:
            arg_name = positional.strip("[]")
            command_parser.add_argument(
                arg_name,
                metavar=arg_name.upper(),
                nargs=None if arg_name == positional else "?",
            )
        return command_parser

    convert_parser = add_command("convert", _convert, "tables", "output")
    convert_files_parser = add_command(
        "convert-files", _convert_files, "ontologies", "output"
    )
    catalog_group = convert_files_parser.add_mutually_exclusive_group()
    catalog_group.add_argument(
        "--exports", help="check against the catalog exports in EXPORTS/LAKEHOUSE_ID/"
    )
    catalog_group.add_argument(
        "--snapshots", help="check against the output of a harvest"
    )
    catalog_group.add_argument(
        "--storage",
        nargs=2,
        metavar=("LAKEHOUSES", "STORAGE"),
        help="check against Delta logs",
    )
    convert_files_parser.add_argument(
        "--tables",
        help="take the lakehouses and workspaces from here and not from snapshots",
    )
    identity_help = f"part of the lakehouse's identity: {', '.join(catalog_exports.IDENTITY_MEMBERS)}"
    convert_files_parser.add_argument(
        "--identity",
        action="append",
        default=[],
        metavar="PART=VALUE",
        help=identity_help,
    )
    _add_bind_options(convert_files_parser)
    for subparser in (convert_parser, convert_files_parser):
        subparser.add_argument(
            "--only", choices=("bindings", "schema"), help="write just one of the two"
        )
        subparser.add_argument(
            "--full-iris", action="store_true", help="spell out rdf:type and the like"
        )
        subparser.add_argument(
            "--turtle", action="store_true", help="write the schema as Turtle"
        )
        subparser.add_argument(
            "--base-iri", help="what the IRIs in the schema start with"
        )
        subparser.add_argument(
            "--full-reports", action=argparse.BooleanOptionalAction, default=True
        )

    harvest_parser = add_command("harvest", _harvest, "lakehouses", "storage", "output")
    harvest_parser.add_argument(
        "--schemas",
        nargs="+",
        default=(),
        metavar="NAME",
        help="leave out other schemas",
    )
    harvest_parser.add_argument(
        "--tables",
        nargs="+",
        default=(),
        metavar="NAME",
        help="list others without columns",
    )

    dry_run_parser = add_command("dry-run", _dry_run, "[tables]", "output")
    deploy_parser = add_command("deploy", _deploy, "[tables]", "store")
    dry_run_parser.add_argument(
        "--store",
        help="also tell what each build would create, replace or remove in this store",
    )
    for subparser in (dry_run_parser, deploy_parser):
        build_group = subparser.add_argument_group(
            "to take the builds from elsewhere than TABLES"
        )
        input_group = build_group.add_mutually_exclusive_group()
        input_group.add_argument("--builds", help="a conversion's output")
        input_group.add_argument(
            "--plain",
            help="definition folders without a report, as PLAIN/WORKSPACE_ID/ANY_NAME/",
        )
        build_group.add_argument("--name", help="the name to publish under")
        build_group.add_argument("--description", help="the description of the items")
        build_group.add_argument(
            "--folder", help="the path of the workspace folder to put the items in"
        )
        build_group.add_argument("--folder-id", type=int, help="or its id")
        build_group.add_argument(
            "--create-folder", action="store_true", help="create its missing levels"
        )
        build_group.add_argument(
            "--update-existing",
            action="store_true",
            help="replace items of the same name",
        )
        build_group.add_argument(
            "--force",
            action="store_true",
            help="accept unresolved bindings and edited files",
        )

    render_parser = add_command("render", _render, "tables", "output")
    release_parser = add_command("release", _release, "tables", "store")
    for subparser in (
        convert_parser,
        convert_files_parser,
        render_parser,
        release_parser,
    ):
        source_group = subparser.add_argument_group(
            "the data source of definitions; a conversion writes them if it has one"
        )
        required = subparser in (render_parser, release_parser)
        source_group.add_argument(
            "--storage-url",
            required=required,
            help="for workspaces that don't have their own",
        )
        source_group.add_argument(
            "--pinned-at", help="the time to note for the bindings"
        )
        source_group.add_argument(
            "--source-formula",
            default=LAKE_SOURCE,
            help="the formula that opens a lakehouse",
        )

    add_command("promote", _promote, "tables", "requests", "store")
    add_command("rollback", _roll_back, "store", "version")
    add_command("audit", _audit, "store")
    history_parser = add_command("history", _history, "store")
    usage_parser = add_command("usage", _usage, "store")
    history_parser.add_argument(
        "--items", nargs="+", type=int, metavar="ID", help="leave out other items"
    )

    query_parser = add_command("query", _query, "tables")
    query_parser.add_argument(
        "name", metavar="NAME", choices=all_queries(), help="one of: %(choices)s"
    )
    for subparser in (history_parser, usage_parser, query_parser):
        subparser.add_argument("--output", help="a new folder for the whole result")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code."""
    args = _build_parser().parse_args(argv)
    return args.run(
        SparkSession.getActiveSession()
        or build_session("ontoloom", _parse_key_value_pairs(args.conf)),
        args,
    )
