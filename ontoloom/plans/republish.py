"""Republish definitions by promoting them to new items under another name or by rolling back a deployment."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ontoloom.functions.text import empty_to_null
from ontoloom.operators.joins import skew_join
from ontoloom.plans.deploy import NAME, new_item_id
from ontoloom.publishing import envelopes
from ontoloom.publishing.gate import (
    filter_files_by_definition,
    extract_definition_metadata,
)
from ontoloom.publishing.store import Deployment, ItemStore, WorkspaceSnapshot
from ontoloom.storage.scratch import materialize

_FOLDER_KEY = ["workspace_id", "folder_id"]


def _validate_promotions(
    requests: DataFrame, files: DataFrame, live: WorkspaceSnapshot
) -> DataFrame:
    validated = (
        requests.join(extract_definition_metadata(files), "definition_id", "left")
        .withColumn("display_name", F.coalesce(empty_to_null("name"), "own_name"))
        .transform(
            skew_join,
            live.folders.selectExpr(*_FOLDER_KEY, "true as has_folder"),
            _FOLDER_KEY,
            "left",
        )
        .transform(
            skew_join,
            live.items.selectExpr(*NAME, "true as is_taken").distinct(),
            NAME,
            "left",
        )
        .selectExpr(
            "definition_id as source_id",
            *NAME,
            "lakehouse_id",
            "folder_id",
            "nullif(description, '') as description",
            """case when has_model is not true then 'no_definition'
                    when display_name is null then 'no_name'
                    when folder_id is not null and has_folder is null then 'folder_missing'
                    when is_taken then 'exists' end as obstacle""",
        )
    )
    first_per_name = (
        validated.filter("obstacle is null")
        .groupBy(NAME)
        .agg(F.min("source_id").alias("first_id"))
    )
    outcome = F.expr(
        "coalesce(obstacle, if(source_id = first_id, 'created', 'exists'))"
    )
    return (
        skew_join(validated, first_per_name, NAME, "left")
        .withColumn("outcome", outcome)
        .drop("obstacle", "first_id")
    )


def promote(
    requests: DataFrame, files: DataFrame, live: WorkspaceSnapshot, store: ItemStore
) -> DataFrame:
    """Republish definitions as new items, and return each ``source_id``'s ``name``, ``outcome`` and ``item_id``.

    Each request contains the ``definition_id`` of its ``files``, a ``workspace_id`` and ``lakehouse_id``, and the new
    item's ``name``, ``description`` and ``folder_id`` (null for the root). The name defaults to the one in the
    ``.platform`` file. Nothing is overwritten: a name already used by an item or an earlier request gives the outcome
    ``exists``. The publish requests are written to the ``requests`` folder of the store's new version.
    """
    files = materialize(filter_files_by_definition(files, requests), "source-files")
    deployment = Deployment(store, live, requests, files)
    outcomes = materialize(
        _validate_promotions(requests, files, deployment.before), "outcomes"
    )
    created = outcomes.filter("outcome = 'created'")
    sources = created.withColumnRenamed("source_id", "definition_id")
    copied_files = envelopes.with_display_name(
        skew_join(files, sources.select("definition_id", *NAME), "definition_id")
    )
    items, new_files = (
        df.withColumn("definition_id", new_item_id()) for df in (created, copied_files)
    )
    deployment.commit(
        WorkspaceSnapshot(items, new_files, live.folders.limit(0)),
        lambda folder: envelopes.write_envelopes(
            envelopes.build_request_parts(sources, files), f"{folder}/requests"
        ),
    )
    item_id = F.when(F.col("outcome") == "created", new_item_id()).alias("item_id")
    return outcomes.select(
        "source_id", F.col("display_name").alias("name"), "outcome", item_id
    )


def roll_back(store: ItemStore, version: str) -> DataFrame:
    """Restore the items that the deployment ``version`` replaced, with their files and folders, from its backup.

    Returns the ``outcome`` per ``definition_id``: ``restored``, ``changed_since`` (skipped because the item was
    modified later) or ``no_backup`` (skipped because its backup is missing or corrupt). Items that the deployment
    created are kept. A rollback is itself a deployment, so it backs up what it replaces and can be rolled back too.

    An item counts as unchanged if its fingerprint, folder and description match those set by the deployment,
    regardless of intermediate changes. This allows several deployments to be rolled back in sequence, newest first.
    """
    empty_snapshot = WorkspaceSnapshot.empty(store.spark)
    state_sql = "struct(coalesce(sha256, version), folder_id, description)"
    replaced, files = store.backup(version)
    deployed = store.read(version).items.selectExpr(
        "definition_id", f"{state_sql} as deployed"
    )
    replaced = materialize(replaced.join(deployed, "definition_id"), "replaced-items")
    deployment = Deployment(
        store, empty_snapshot, replaced.withColumn("undone", F.lit(version))
    )
    current = deployment.before.items.selectExpr(
        "definition_id", f"{state_sql} as current"
    )
    outcome_sql = "case when current != deployed then 'changed_since' when intact then 'restored' else 'no_backup' end"
    outcomes = materialize(
        replaced.join(current, "definition_id").withColumn(
            "outcome", F.expr(outcome_sql)
        ),
        "outcomes",
    )
    restored = outcomes.filter("outcome = 'restored'")
    deployment.commit(
        WorkspaceSnapshot(
            restored,
            filter_files_by_definition(files, restored),
            empty_snapshot.folders,
        )
    )
    return outcomes.select("definition_id", "outcome")
