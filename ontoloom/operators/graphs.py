"""Graph traversal using iterative joins, with no depth limit. Each pass is materialized to shared storage."""

from collections.abc import Sequence
from itertools import count
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ontoloom.operators.joins import skew_join
from ontoloom.operators.tables import union_all
from ontoloom.storage.scratch import materialize

# Accumulated results are compacted into one table after this many passes to keep query plans small.
_PASSES_PER_COMPACTION = 8
# All pointer jumps in a pass reuse a single shuffle of the pointer table.
_JUMPS_PER_PASS = 3
# The graph shrinks quickly during contraction, so it soon needs fewer tasks than the session's shuffle partition count.
_EDGES_PER_TASK = 200_000


def connected_components(
    nodes: DataFrame, edges: DataFrame, scope: Sequence[str]
) -> DataFrame:
    """Return each ``node`` with its ``component`` (identified by its smallest node) and ``component_size``.

    ``edges`` are undirected and connect a ``node`` and a ``neighbour`` in the same ``scope``. Uses randomised
    contraction (Bögeholz, Brand and Todor, 2020): each node merges into the neighbour with the smallest hash, so
    the graph shrinks by a constant factor per pass, whether it is a long chain or a star.
    """
    both_directions = F.expr(
        "inline(array(struct(node, neighbour), struct(neighbour as node, node as neighbour)))"
    )
    mappings = []
    for seed in count():
        edges = materialize(
            edges.filter("node != neighbour").select(*scope, "node", "neighbour"),
            "links",
        )
        if not (num_partitions := ceil(edges.count() / _EDGES_PER_TASK)):
            break
        edges = edges.coalesce(num_partitions)
        node_key, neighbour_key = (
            F.struct(F.xxhash64(F.lit(seed), endpoint), F.col(endpoint).alias("id"))
            for endpoint in ("node", "neighbour")
        )
        representative = F.min(F.least(node_key, neighbour_key))["id"].alias("merged")
        mapping = (
            edges.select(*scope, both_directions)
            .groupBy(*scope, "node")
            .agg(representative)
            .coalesce(num_partitions)
        )
        mappings.append((mapping, num_partitions))
        for endpoint in ("node", "neighbour"):
            mapped_edges = skew_join(
                edges, mapping.withColumnRenamed("node", endpoint), [*scope, endpoint]
            ).coalesce(num_partitions)
            edges = mapped_edges.drop(endpoint).withColumnRenamed("merged", endpoint)
        sorted_endpoints = {
            "node": F.least("node", "neighbour"),
            "neighbour": F.greatest("node", "neighbour"),
        }
        edges = edges.withColumns(sorted_endpoints).distinct().coalesce(num_partitions)

    # Compose the mappings in reverse, smallest first, so the full graph is processed only once.
    roots = nodes.limit(0).withColumn("merged", F.col("node"))
    num_node_partitions = ceil(nodes.count() / _EDGES_PER_TASK) or 1
    for mapping, num_partitions in [
        *reversed(mappings),
        (nodes.withColumn("merged", F.col("node")), num_node_partitions),
    ]:
        root_lookup = roots.selectExpr(*scope, "node as merged", "merged as root")
        joined_df = skew_join(
            mapping, root_lookup, [*scope, "merged"], "left"
        ).coalesce(num_partitions)
        roots = joined_df.selectExpr(*scope, "node", "coalesce(root, merged) as merged")
    roots = materialize(roots, "components")
    components = roots.groupBy(*scope, "merged").agg(
        F.min("node").alias("component"), F.count("*").alias("component_size")
    )
    return skew_join(
        roots, components.coalesce(num_node_partitions), [*scope, "merged"]
    ).drop("merged")


def find_shortest_paths(edges: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Return the minimum ``steps`` and smallest ``first_edge`` from each ``source`` to each other reachable ``target``.

    ``edges`` has ``source``, ``target`` and ``name`` columns. Each pass extends only the frontier (the longest paths
    found so far). While the frontier is no larger than the edge count, it is joined to all known paths, which cheaply
    doubles the search depth. In a denser graph that would produce many duplicate pairs, so the stride stops growing.
    """
    pair_keys = [*scope, "source", "target"]
    direct_paths = (
        edges.filter("source != target")
        .groupBy(*pair_keys)
        .agg(F.lit(1).alias("steps"), F.min("name").alias("first_edge"))
    )
    known_paths = stride_paths = frontier = materialize(direct_paths, "paths")
    edge_count = frontier_size = frontier.count()
    depth = stride = 1
    for pass_number in count(1):
        if not frontier_size:
            return known_paths
        if frontier_size <= edge_count:
            stride_paths, stride = known_paths, depth
        extensions = stride_paths.selectExpr(
            *scope, "source as via", "target", "steps as more"
        )
        extended_paths = (
            frontier.withColumnRenamed("target", "via")
            .transform(skew_join, extensions, [*scope, "via"])
            .filter("source != target")
            .groupBy(*pair_keys)
            .agg(F.expr("min(struct(steps + more as steps, first_edge)) as best"))
            .select(*pair_keys, "best.*")
        )
        new_paths = materialize(
            extended_paths.join(known_paths, pair_keys, "left_anti"), "paths"
        )
        known_paths = union_all(known_paths, new_paths)
        depth = depth + stride
        frontier = new_paths.filter(F.col("steps") == depth)
        frontier_size = frontier.count()
        if pass_number % _PASSES_PER_COMPACTION == 0:
            known_paths = materialize(known_paths, "paths")


def resolve_parent_chains(nodes: DataFrame) -> DataFrame:
    """Follow ``parent`` pointers from each ``node`` to find the ``last`` node in its chain and the ``depth`` to it.

    ``status`` is ``rooted`` if the last node has no parent, ``orphaned`` if its parent is missing from ``nodes``, and
    ``cycle`` if the chain never ends. Pointer jumping quadruples the distance covered in each pass. Depths are
    contiguous, so once a pass resolves no chains, all remaining chains must contain a cycle.
    """
    nodes = materialize(nodes, "nodes")
    joined_df = skew_join(
        nodes,
        nodes.selectExpr("node as parent", "true as has_parent"),
        "parent",
        "left",
    )
    pointers = joined_df.selectExpr(
        "node",
        "case when parent is null then 'rooted' when has_parent is null then 'orphaned' end as status",
        "if(has_parent, parent, node) as last",
        "if(has_parent, 1L, 0L) as depth",
    )
    resolved_dfs = []
    while True:
        pointers = materialize(pointers, "pointers")
        resolved_df = pointers.filter("status is not null")
        unresolved_df = pointers.filter("status is null")
        if resolved_df.isEmpty():
            return union_all(
                resolved_df,
                *resolved_dfs,
                unresolved_df.selectExpr("node", "'cycle' as status"),
            )
        resolved_dfs.append(resolved_df)
        pointer_lookup = union_all(unresolved_df, *resolved_dfs).selectExpr(
            "node as via", "status", "last", "depth as more"
        )
        pointers = unresolved_df
        # The last node of a chain points to itself, so further jumps are no-ops.
        for _ in range(_JUMPS_PER_PASS):
            jumps = skew_join(
                pointers.selectExpr("node", "last as via", "depth"),
                pointer_lookup,
                "via",
            )
            pointers = jumps.selectExpr(
                "node", "status", "last", "depth + more as depth"
            )
