"""Workspace folder hierarchies: compute folder paths and resolve paths to folder IDs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ontoloom.functions.text import folded, trimmed
from ontoloom.operators.joins import skew_join
from ontoloom.operators.tables import union_all
from ontoloom.storage.scratch import materialize

# Case-insensitive path aliases for the workspace root.
ROOT_NAMES = ("root", "(root)")

_LEVELS_PER_PASS = 6


def compute_folder_paths(folders: DataFrame) -> DataFrame:
    """Compute each folder's ``path`` and ``depth`` by traversing its ancestors.

    ``ending`` records why the traversal stopped: root, missing_parent or cycle. Uses pointer jumping: each iteration
    extends every pending traversal with that of the ancestor it has reached, doubling its length.
    """
    traversals = folders.selectExpr(
        "folder_id",
        "workspace_id",
        "array(folder_id) as visited",
        "array(folder_name) as names",
        "parent_id as next_id",
        "if(parent_id is null, 'root', null) as ending",
    )
    completed = []
    while not (pending := traversals.filter("ending is null")).isEmpty():
        ancestor_paths = union_all(traversals, *completed).selectExpr(
            "workspace_id",
            "folder_id as next_id",
            "struct(visited, names, next_id, ending) as rest",
        )
        completed.append(traversals.filter("ending is not null"))
        extended = skew_join(
            pending, ancestor_paths, ["workspace_id", "next_id"], "left"
        ).withColumn(
            "all_visited",
            F.expr("coalesce(array_union(visited, rest.visited), visited)"),
        )
        traversals = extended.selectExpr(
            "folder_id",
            "workspace_id",
            "all_visited as visited",
            "coalesce(slice(concat(names, rest.names), 1, size(all_visited)), names) as names",
            "rest.next_id",
            """case when rest is null then 'missing_parent'
                    when array_contains(all_visited, rest.next_id) then 'cycle'
                    else rest.ending end as ending""",
        )
        traversals = materialize(traversals, "folder-walks")
    return union_all(traversals, *completed).selectExpr(
        "folder_id",
        "workspace_id",
        "array_join(reverse(names), '/') as path",
        "size(names) as depth",
        "ending",
    )


def _build_child_lookup(folders: DataFrame) -> DataFrame:
    """Build a child folder lookup keyed by ``place`` (workspace, parent and case-folded name).

    ``children`` maps each exact name to its folder ID, or to null if several folders share that name.
    """
    lookup_key = F.struct(
        "workspace_id", "parent_id", folded("folder_name").alias("name")
    ).alias("place")
    name_variants = folders.groupBy(lookup_key, "folder_name").agg(
        F.expr("if(count(*) = 1, min(folder_id), null) as only")
    )
    return name_variants.groupBy("place").agg(
        F.expr("map_from_entries(collect_list(struct(folder_name, only))) as children")
    )


def _resolve_next_segment(traversals: DataFrame, child_lookup: DataFrame) -> DataFrame:
    """Resolve the next path segment of each traversal whose ``status`` is still null."""
    keyed = traversals.selectExpr(
        "*",
        "struct(workspace_id, folder_id as parent_id, get(keys, matched) as name) as place",
    )
    child_sql = """case when status is not null then null
                    when size(children) = 1 then map_values(children)[0]
                    else try_element_at(children, segments[matched]) end as child"""
    return (
        skew_join(keyed, child_lookup, "place", "left")
        .selectExpr("*", child_sql)
        .selectExpr(
            "* except (place, children, child, folder_id, matched, status)",
            "coalesce(child, folder_id) as folder_id",
            "matched + if(child is null, 0, 1) as matched",
            """case when status is not null then status
                    when children is null then if(create_folder, 'create', 'missing')
                    when child is null then 'ambiguous'
                    when matched + 1 = size(segments) then 'found' end as status""",
        )
    )


def resolve_folders(builds: DataFrame, folders: DataFrame) -> DataFrame:
    """Resolve each build's ``folder_spec`` in its workspace, preferring exact matches to case-insensitive ones.

    Returns the ``status``, the last matched ``folder_id`` and the ``remaining`` segments.
    """
    segments = F.array_remove(F.transform(F.split("folder_spec", "/"), trimmed), "")
    is_root = F.lower(trimmed("folder_spec")).isin(*ROOT_NAMES)
    traversals = (
        builds.filter("folder_spec is not null")
        .select(
            "definition_id",
            "workspace_id",
            "create_folder",
            F.when(is_root, F.array()).otherwise(segments).alias("segments"),
        )
        .withColumn("keys", F.transform("segments", folded))
        .selectExpr(
            "*",
            "cast(null as long) as folder_id",
            "0 as matched",
            "if(size(segments) = 0, 'root', null) as status",
        )
    )
    child_lookup = materialize(_build_child_lookup(folders), "folder-children")
    completed = []
    while True:
        for _ in range(_LEVELS_PER_PASS):
            traversals = _resolve_next_segment(traversals, child_lookup)
        traversals = materialize(traversals, "folder-walks")
        completed.append(traversals.filter("status is not null"))
        traversals = traversals.filter("status is null")
        if traversals.isEmpty():
            remaining_sql = "slice(segments, matched + 1, size(segments)) as remaining"
            return union_all(*completed).selectExpr(
                "definition_id", "status", "folder_id", remaining_sql
            )


def resolve_target_folders(builds: DataFrame, folders: DataFrame) -> DataFrame:
    """Look up each build's ``wanted_folder_id`` in its workspace, or use :func:`resolve_folders` if it has none."""
    if "wanted_folder_id" not in builds.columns:
        return resolve_folders(builds, folders)
    existing = folders.selectExpr(
        "workspace_id", "folder_id as wanted_folder_id", "folder_id"
    )
    join_keys = ["workspace_id", "wanted_folder_id"]
    by_id = skew_join(
        builds.select("definition_id", *join_keys).dropna(subset=join_keys[1:]),
        existing,
        join_keys,
        "left",
    )
    return union_all(
        resolve_folders(builds.filter("wanted_folder_id is null"), folders),
        by_id.selectExpr(
            "definition_id",
            "if(folder_id is null, 'missing', 'found') as status",
            "folder_id",
        ),
    )


def planned_folder_id(parent_id: Column, segments: Column) -> Column:
    """Return a deterministic ID for the folder to be created at ``segments`` under ``parent_id``."""
    return F.xxhash64(
        F.to_json(
            F.struct(
                "workspace_id",
                parent_id.alias("parent"),
                F.transform(segments, folded).alias("path"),
            )
        )
    )


def build_missing_folders(folder_requests: DataFrame) -> DataFrame:
    """Build the folder table rows needed to create the ``remaining`` segments under each ``found_folder_id``."""
    base_folder_id = F.col("found_folder_id")
    levels = folder_requests.select(
        "workspace_id",
        base_folder_id,
        "remaining",
        F.posexplode("remaining").alias("above", "folder_name"),
    )
    segment_index = F.col("above")
    return levels.groupBy(
        planned_folder_id(
            base_folder_id, F.slice("remaining", 1, segment_index + 1)
        ).alias("folder_id"),
        "workspace_id",
        F.when(segment_index == 0, base_folder_id)
        .otherwise(
            planned_folder_id(base_folder_id, F.slice("remaining", 1, segment_index))
        )
        .alias("parent_id"),
    ).agg(F.min("folder_name").alias("folder_name"))
