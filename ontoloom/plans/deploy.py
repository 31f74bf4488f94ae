"""Deploy builds or newly converted ontologies by creating new items or updating existing ones."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ontoloom.binding.diagnostics import unresolved_counts
from ontoloom.functions.text import empty_to_null
from ontoloom.ontology.parts import materialize_by_part
from ontoloom.operators.joins import broadcast_if_small, skew_join
from ontoloom.operators.tables import union_all, with_defaults
from ontoloom.plans.convert import Conversion
from ontoloom.publishing import envelopes, folders
from ontoloom.publishing.carryover import PAIR_KEY, build_tag_mapping, apply_tag_mapping
from ontoloom.publishing.changes import diff_entities, diff_files, preview_updates
from ontoloom.publishing.gate import (
    filter_files_by_definition,
    extract_definition_metadata,
    with_gate_verdict,
)
from ontoloom.publishing.rendering import DataSource, stored_files
from ontoloom.publishing.store import (
    Deployment,
    StoreSnapshot,
    ItemStore,
    WorkspaceSnapshot,
)
from ontoloom.session import run_concurrently
from ontoloom.sinks.tables import write_json_lines
from ontoloom.sources.folders import read_definition_files, read_definition_folders
from ontoloom.storage.scratch import materialize
from ontoloom.storage.versions import VersionedFolder

# The natural key that publishers use to identify an item.
NAME = ["workspace_id", "display_name"]

_ITEM_STRUCT_SQL = "struct(definition_id, folder_id, description)"
_IS_PUBLISHED_SQL = "outcome in ('created', 'updated')"
_VERDICT_SQL = "substring_index(refusal, ':', 1)"
# Optional subfolder that separates a standalone folder's definition from its other files.
_DEFINITION_FOLDER = "definition/"


@dataclass(frozen=True, kw_only=True)
class PublishOptions:
    """Publish options for all builds in a job, such as a ``name`` override and the target folder's path or id."""

    name: str | None = None
    description: str | None = None
    folder: str | None = None
    folder_id: int | None = None
    create_folder: bool = False
    update_existing: bool = False
    force: bool = False

    def __post_init__(self):
        if self.folder is not None and self.folder_id is not None:
            raise ValueError("choose the folder either by its path or by its id")

    def applied(self, builds: DataFrame) -> DataFrame:
        """Add these options to ``builds`` as the columns that a deployment reads."""
        columns = {
            "name": F.lit(self.name or None).cast("string"),
            "description": F.lit(self.description).cast("string"),
            "wanted_folder_id": F.lit(self.folder_id).cast("long"),
            "folder_spec": F.lit(self.folder).cast("string"),
            "create_folder": F.lit(self.create_folder),
            "update_existing": F.lit(self.update_existing),
            "forced": F.lit(self.force),
        }
        return with_defaults(builds.withColumns(columns), saved_at="timestamp_ntz")


def new_item_id() -> Column:
    """Return a deterministic id for a new item by hashing the row's ``NAME``."""
    return F.xxhash64(*NAME)


def _group_items_by_name(items: DataFrame) -> DataFrame:
    """Return the number of update ``candidates`` and the ``first`` one for each workspace and name."""
    return items.groupBy(NAME).agg(
        F.count("*").alias("candidates"), F.min(F.expr(_ITEM_STRUCT_SQL)).alias("first")
    )


def _with_outcome(builds: DataFrame, sort_key: Column) -> DataFrame:
    """Add ``outcome``, using ``obstacle`` if set. Among valid builds for one item, the highest ``sort_key`` wins."""
    keyed = materialize(
        builds.withColumns({"aim": F.struct(*NAME, "live_id"), "turn": sort_key}),
        "judged-builds",
    )
    latest_per_target = (
        keyed.filter("obstacle is null")
        .groupBy("aim")
        .agg(F.max("turn").alias("last_turn"))
    )
    outcomes = skew_join(keyed, latest_per_target, "aim", "left").selectExpr(
        *builds.columns,
        """case when obstacle is not null then obstacle
                when turn < last_turn then 'superseded'
                when live_id is null then 'created'
                else 'updated' end as outcome""",
    )
    return materialize(outcomes, "outcomes")


def _get_replaced_files(builds: DataFrame, snapshot: StoreSnapshot) -> DataFrame:
    """Return the files of the items that ``builds`` replace."""
    return snapshot.files_of(builds.selectExpr("live_id as definition_id"))


def _publish(
    builds: DataFrame, files: DataFrame, new_folders: DataFrame, deployment: Deployment
) -> DataFrame:
    """Upsert ``builds`` into the store by ``live_id`` and return the mapping of preserved lineage tags."""
    updates = builds.filter("live_id is not null").select(PAIR_KEY)
    tag_mapping = build_tag_mapping(
        updates, files, _get_replaced_files(updates, deployment.before)
    )
    items = builds.withColumn("definition_id", F.coalesce("live_id", new_item_id()))
    item_files = files.withColumnRenamed("definition_id", "build_id").transform(
        skew_join,
        broadcast_if_small(items.select(*PAIR_KEY, "definition_id", "display_name")),
        "build_id",
    )
    published_files = apply_tag_mapping(
        envelopes.with_display_name(item_files), tag_mapping
    )
    deployment.commit(WorkspaceSnapshot(items, published_files, new_folders))
    return tag_mapping


def _validate_builds(
    builds: DataFrame, files: DataFrame, live: StoreSnapshot
) -> DataFrame:
    """Return each build with its rejection reason (``obstacle``), the item it would replace and its target folder."""
    with_description = with_defaults(builds.drop("folder_id"), description="string")
    verdicts, resolved_folders = run_concurrently(
        builds.sparkSession,
        lambda: materialize(with_gate_verdict(with_description, files), "verdicts"),
        lambda: folders.resolve_target_folders(builds, live.folders).withColumnRenamed(
            "folder_id", "found_folder_id"
        ),
    )
    unique_in_folder = live.items.groupBy(
        F.struct(*NAME, F.col("folder_id").alias("found_folder_id")).alias("place")
    ).agg(F.expr(f"if(count(*) = 1, min({_ITEM_STRUCT_SQL}), null) as alone"))
    requested_folder_id = F.when(
        F.col("status") == "create",
        folders.planned_folder_id(F.col("found_folder_id"), F.col("remaining")),
    ).otherwise(F.col("found_folder_id"))
    return (
        verdicts.join(resolved_folders, "definition_id", "left")
        .transform(skew_join, _group_items_by_name(live.items), NAME, "left")
        .withColumn("place", F.struct(*NAME, "found_folder_id"))
        .transform(skew_join, unique_in_folder, "place", "left")
        .withColumn(
            "target",
            F.expr(
                "case when candidates = 1 then first when status in ('root', 'found') then alone end"
            ),
        )
        .withColumn("asked_folder_id", requested_folder_id)
        .selectExpr(
            "definition_id as build_id",
            *NAME,
            "lakehouse_id",
            "saved_at",
            """case when verdict != 'ok' then 'refused'
                    when status in ('missing', 'ambiguous') then 'folder_error'
                    when candidates > 0 and not update_existing then 'exists'
                    when candidates > 1 and target is null then 'ambiguous' end as obstacle""",
            "if(verdict = 'ok', null, concat_ws(': ', verdict, unreadable_file)) as refusal",
            "target.definition_id as live_id",
            "coalesce(nullif(description, ''), target.description) as description",
            "if(status is null, target.folder_id, asked_folder_id) as folder_id",
            "status is not null and asked_folder_id is distinct from target.folder_id as moves",
            "found_folder_id",
            "remaining",
        )
    )


def read_builds(
    spark: SparkSession, output: str, options: PublishOptions = PublishOptions()
) -> tuple[DataFrame, DataFrame]:
    """Read the builds of the latest conversion in ``output`` and their current files, including any edits.

    Raises ``FileNotFoundError`` if that conversion wrote no definitions, rather than falling back to older ones.
    """
    version = VersionedFolder(spark, output).current_with("builds")
    builds = options.applied(
        spark.read.parquet(f"{version}/builds").drop("file_count", "byte_count")
    )
    named_builds = builds.withColumn(
        "display_name", F.coalesce("name", "display_name")
    ).drop("name")
    return named_builds, read_definition_files(spark, f"{version}/definitions")


def prepare_standalone_builds(
    requests: DataFrame, files: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return builds and their files for folders without a conversion report, such as manually created ones.

    Each request contains a folder's ``definition_id``, its ``workspace_id`` and the build options. ``name`` defaults
    to the name in the folder's ``.platform`` file. If a folder contains ``definition/model.tmdl``, only that
    subfolder is published.
    """
    nested_models = files.filter(
        F.col("file_path") == f"{_DEFINITION_FOLDER}model.tmdl"
    )
    prefixes = requests.select("definition_id").join(
        nested_models.select(
            "definition_id", F.lit(_DEFINITION_FOLDER).alias("prefix")
        ).distinct(),
        "definition_id",
        "left",
    )
    build_files = (
        skew_join(files, prefixes.fillna(""), "definition_id")
        .filter("startswith(file_path, prefix)")
        .withColumn("file_path", F.expr("substr(file_path, length(prefix) + 1)"))
    )
    build_files = materialize(build_files.drop("prefix"), "folder-files")
    without_report = requests.drop("report_unresolved", "report_sha256")
    builds = (
        with_defaults(
            without_report,
            name="string",
            lakehouse_id="long",
            report_unresolved="int",
            report_sha256="string",
        )
        .join(extract_definition_metadata(build_files), "definition_id", "left")
        .withColumn("display_name", F.coalesce(empty_to_null("name"), "own_name"))
    )
    return (
        materialize(builds.drop("name", "own_name", "has_model"), "builds"),
        build_files,
    )


def read_standalone_builds(
    spark: SparkSession, root: str, options: PublishOptions = PublishOptions()
) -> tuple[DataFrame, DataFrame]:
    """Run :func:`prepare_standalone_builds` on ``ROOT/WORKSPACE_ID/ANY_NAME`` folders, each dated by its newest file."""
    definitions, files = read_definition_folders(spark, root)
    return prepare_standalone_builds(options.applied(definitions), files)


def deploy(
    builds: DataFrame, files: DataFrame, live: WorkspaceSnapshot, store: ItemStore
) -> DataFrame:
    """Publish ``builds`` with their matching ``files`` and return the outcome of each build.

    Before anything is written, all builds are validated against the stored items and any ``live`` items missing from
    the store. An updated item keeps its id and the tags of its remaining objects; its old files are backed up.
    The files of other stored items aren't read.
    """
    files = materialize(filter_files_by_definition(files, builds), "build-files")
    deployment = Deployment(store, live, builds, files)
    outcomes = _with_outcome(
        _validate_builds(builds, files, deployment.before),
        F.struct("saved_at", "build_id"),
    )
    published = outcomes.filter(_IS_PUBLISHED_SQL)
    tag_mapping = _publish(
        published, files, folders.build_missing_folders(published), deployment
    )
    return outcomes.join(
        tag_mapping.groupBy("build_id").count(), "build_id", "left"
    ).selectExpr(
        "build_id",
        "outcome",
        "if(outcome = 'updated', live_id, null) as target_id",
        "if(outcome = 'updated', zeroifnull(count), null) as tags_kept",
        "if(outcome = 'updated', moves, null) as moved",
        "refusal",
    )


def deploy_folders(
    requests: DataFrame, files: DataFrame, live: WorkspaceSnapshot, store: ItemStore
) -> DataFrame:
    """Run :func:`deploy` on the result of :func:`prepare_standalone_builds`.

    A folder's outcome may also be ``no_definition`` or ``no_name``. The result includes each folder's ``name`` and,
    if it was published, the ``file_count`` and ``sha256`` of the stored item.
    """
    builds, build_files = prepare_standalone_builds(requests, files)
    outcomes = deploy(builds, build_files, live, store)
    item_id = F.when(F.expr(_IS_PUBLISHED_SQL), F.coalesce("target_id", new_item_id()))
    return (
        outcomes.join(builds.selectExpr("definition_id as build_id", *NAME), "build_id")
        .withColumn("definition_id", item_id)
        .transform(skew_join, store.read().items.drop(*NAME), "definition_id", "left")
        .selectExpr(
            "build_id",
            "display_name as name",
            f"if({_VERDICT_SQL} in ('no_definition', 'no_name'), {_VERDICT_SQL}, outcome) as outcome",
            "target_id",
            "tags_kept",
            "file_count",
            "sha256",
        )
    )


def preview_deployment(
    builds: DataFrame,
    files: DataFrame,
    store: ItemStore,
    live: WorkspaceSnapshot | None = None,
) -> DataFrame:
    """Preview the effect of publishing each build independently, without modifying the store.

    ``action`` is ``create``, ``update``, or the reason :func:`deploy` would reject the build. Creates and updates
    include counts of added, removed and changed files, and the model size before and after. Only the items that
    would be replaced are read. ``live`` items are considered only if they aren't in the store yet.
    """
    snapshot = store.laid_over(
        live or WorkspaceSnapshot.empty(store.spark), store.deployments()
    )
    files = materialize(filter_files_by_definition(files, builds), "build-files")
    validated = materialize(_validate_builds(builds, files, snapshot), "judged-builds")
    accepted = validated.filter("obstacle is null")
    pairs = accepted.select(PAIR_KEY)
    names = accepted.selectExpr("build_id as definition_id", "display_name", "live_id")
    named_files = materialize(
        envelopes.with_display_name(skew_join(files, names, "definition_id")),
        "named-files",
    )
    new_files = named_files.select(files.columns)
    old_files = _get_replaced_files(pairs, snapshot)

    created_files = named_files.filter("live_id is null").selectExpr(
        "definition_id as build_id", "file_path", "'added' as change"
    )
    file_changes = union_all(
        diff_files(pairs.dropna(), new_files, old_files), created_files.distinct()
    )
    counts = (
        F.count_if(F.col("change") == change).alias(f"files_{change}")
        for change in ("added", "removed", "changed")
    )
    previews = (
        validated.selectExpr(
            "build_id",
            f"coalesce({_VERDICT_SQL}, obstacle, nvl2(live_id, 'update', 'create')) as action",
        )
        .join(file_changes.groupBy("build_id").agg(*counts), "build_id", "left")
        .join(
            preview_updates(pairs, new_files, old_files).drop("live_id"),
            "build_id",
            "left",
        )
    )
    return materialize(previews, "previews")


def dry_run(
    builds: DataFrame, files: DataFrame, output: str, previews: DataFrame | None = None
) -> DataFrame:
    """Write publish requests for builds that pass the gate to a new version of ``output`` and return their parts.

    If given, the result of :func:`preview_deployment` is written next to the requests, as JSON lines in ``previews``.
    """
    accepted = materialize(
        with_gate_verdict(builds, files).filter("verdict = 'ok'"), "accepted-builds"
    )
    parts = materialize(envelopes.build_request_parts(accepted, files), "request-parts")
    with VersionedFolder(builds.sparkSession, output).new_version() as folder:
        envelopes.write_envelopes(parts, f"{folder}/envelopes")
        if previews is not None:
            write_json_lines(previews, f"{folder}/previews")
    return parts


def _validate_conversions(
    requests: DataFrame, items: DataFrame, live: StoreSnapshot
) -> DataFrame:
    """Return each ontology as a build, with its rejection reason (``obstacle``) and the item it would replace."""
    return (
        requests.selectExpr(
            "ontology_id", "name as display_name", "lakehouse_id", "refusal"
        )
        .join(
            items.select("ontology_id", "workspace_id", "unresolved"),
            "ontology_id",
            "left",
        )
        .transform(skew_join, _group_items_by_name(live.items), NAME, "left")
        .selectExpr(
            "ontology_id as build_id",
            *NAME,
            "lakehouse_id",
            """case when refusal is not null then 'failed'
                    when workspace_id is null then 'nothing_to_deploy'
                    when unresolved > 0 then 'unresolved'
                    when candidates > 1 then 'ambiguous' end as obstacle""",
            "first.definition_id as live_id",
            "first.folder_id",
            "first.description",
        )
    )


def convert_and_publish(
    ontologies: DataFrame,
    triples: DataFrame,
    catalog: DataFrame,
    identities: DataFrame,
    source: DataSource,
    live: WorkspaceSnapshot,
    store: ItemStore,
) -> DataFrame:
    """Bind each ontology and publish it in its lakehouse's workspace, unless it has unresolved bindings.

    Returns each ontology's ``outcome`` and its item's counts of added, kept and removed entities.
    """
    conversion = Conversion(ontologies, triples, catalog)
    items = conversion.renderable_items(identities, source)
    unresolved = materialize_by_part(conversion.model, unresolved_counts, "unresolved")
    resolved = items.join(unresolved, "ontology_id", "left_anti")
    files = stored_files(conversion.model, resolved)
    deployment = Deployment(store, live, resolved, files)
    validated = _validate_conversions(
        conversion.requests,
        items.join(unresolved, "ontology_id", "left"),
        deployment.before,
    )
    outcomes = _with_outcome(validated, F.col("build_id"))
    published = outcomes.filter(_IS_PUBLISHED_SQL)
    _publish(published, files, live.folders.limit(0), deployment)

    entity_changes = diff_entities(
        published.select(PAIR_KEY),
        files,
        _get_replaced_files(published, deployment.before),
    )
    counts = {
        f"entities_{change}": F.count_if(F.col("fate") == change)
        for change in ("added", "kept", "removed")
    }
    totals = entity_changes.groupBy("build_id").agg(
        *(count.alias(name) for name, count in counts.items())
    )
    return outcomes.join(totals, "build_id", "left").selectExpr(
        "build_id as ontology_id", "display_name as name", "outcome", *counts
    )
