"""Iterative graph algorithms on edge tables. Each iteration is materialized to a scratch table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortsmith.operators.joins import lookup_join, null_safe_join
from cohortsmith.sinks.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return `node, component` for every node with an edge to another node.

    `edges` has the columns `a` and `b`. Each component is identified by one of its nodes.

    Uses a variant of randomised contraction (Bögeholz, Brand and Todor, 2020): each iteration
    merges every node into a nearby node with a low hash, then continues on the contracted graph.
    A star collapses in one iteration and a chain shrinks by about half, so the number of
    iterations is logarithmic in the length of the longest chain.
    """
    graph = _simple_graph(edges)
    mappings = []
    while not mappings or not graph.isEmpty():
        mapping = materialize(_contract(graph, seed=len(mappings)))
        mappings.append(mapping)
        graph = _simple_graph(_relabel(_relabel(graph, "a", mapping), "b", mapping))
    components = mappings.pop()
    for mapping in reversed(mappings):
        components = _relabel(mapping, "component", components)
    return materialize(components)


def nearest_roots(edges: DataFrame, roots: DataFrame) -> DataFrame:
    """Return `node, root, hops` with the nearest root of every node that can reach one.

    `edges` has the columns `node` and `target`, and `roots` has the column `root`. A path has at
    least one edge, and ties are broken by the smallest root. Each iteration propagates a target's
    nearest known root to its predecessors and shortcuts targets with only one unresolved path.
    This halves a chain per iteration without increasing the number of unresolved paths.
    """
    root_flags = (
        roots.select(F.col("root").alias("target"))
        .distinct()
        .withColumn("mark", F.lit(True))
    )
    paths = lookup_join(
        edges.dropna().distinct(), root_flags, ["target"], "left"
    ).select("node", *_path(F.col("target"), F.lit(1), F.col("mark").isNotNull()))
    paths = _keep_shortest_paths(paths)
    while _may_improve(paths):
        paths = _keep_shortest_paths(_extend_paths(paths))
    return paths.filter("rooted").select("node", F.col("target").alias("root"), "hops")


def _simple_graph(edges: DataFrame) -> DataFrame:
    non_loop_edges = edges.filter(F.col("a") != F.col("b"))
    ordered = non_loop_edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    return materialize(ordered.distinct())


def _contract(graph: DataFrame, seed: int) -> DataFrame:
    """Map each node to its min-hash neighbour or that node's own, whichever has the lower hash."""

    def build_candidate(node: str, neighbour: str) -> Column:
        hashed = F.xxhash64(F.lit(seed), neighbour).alias("hash")
        candidate = F.struct(hashed, F.col(neighbour).alias("node"))
        return F.struct(F.col(node).alias("node"), candidate.alias("pick"))

    candidates = graph.select(
        F.inline(F.array(build_candidate("a", "b"), build_candidate("b", "a")))
    )
    min_neighbours = candidates.groupBy("node").agg(F.min("pick").alias("pick"))
    two_hops = null_safe_join(
        min_neighbours.withColumn("via", F.col("pick.node")),
        min_neighbours.toDF("via", "next_pick"),
        ["via"],
    )
    return two_hops.select(
        "node", F.least("pick", "next_pick")["node"].alias("component")
    )


def _relabel(df: DataFrame, name: str, mapping: DataFrame) -> DataFrame:
    labelled = lookup_join(df, mapping.toDF(name, "_label"), [name], "left")
    return labelled.withColumn(name, F.coalesce("_label", name)).drop("_label")


def _path(target: Column, hops: Column, rooted: Column) -> list[Column]:
    return [
        hops.cast("long").alias("hops"),
        target.alias("target"),
        rooted.alias("rooted"),
        F.lit(True).alias("fresh"),
    ]


def _keep_shortest_paths(paths: DataFrame) -> DataFrame:
    """Keep each node's shortest path to its nearest root and to each non-root target."""
    candidates = paths.filter(F.col("rooted") | (F.col("node") != F.col("target")))
    unresolved_target = F.when(~F.col("rooted"), F.col("target")).alias("open_end")
    shortest = F.min(F.struct("hops", "target", "rooted", "fresh")).alias("best")
    return materialize(
        candidates.groupBy("node", unresolved_target)
        .agg(shortest)
        .select("node", "best.*")
    )


def _may_improve(paths: DataFrame) -> bool:
    """Return whether there are both newly found roots to propagate and unresolved paths left."""
    improved_count, unresolved_count = paths.agg(
        F.count_if(F.col("rooted") & F.col("fresh")), F.count_if(~F.col("rooted"))
    ).first()
    return improved_count > 0 and unresolved_count > 0


def _extend_paths(paths: DataFrame) -> DataFrame:
    rooted = F.col("rooted")
    path = F.struct("hops", "target")
    outgoing = paths.groupBy(F.col("node").alias("via")).agg(
        F.min(F.when(rooted, path)).alias("to_root"),
        F.min(F.when(~rooted, path)).alias("way_on"),
        F.count_if(~rooted).alias("ways_on"),
    )

    def append_segment(name: str, is_root: bool) -> Column:
        segment = F.col(name)
        return F.struct(
            *_path(segment["target"], F.col("hops") + segment["hops"], F.lit(is_root))
        )

    unchanged_path = F.struct(*_path(F.col("via"), F.col("hops"), F.lit(False)))
    candidates = F.array(
        append_segment("to_root", True),
        F.when(F.col("ways_on") > 1, unchanged_path).otherwise(
            append_segment("way_on", False)
        ),
    )
    unresolved = paths.filter(~rooted).withColumnRenamed("target", "via")
    extended = lookup_join(unresolved, outgoing, ["via"]).select(
        "node", F.inline(candidates)
    )
    resolved = paths.filter(rooted).withColumn("fresh", F.lit(False))
    return resolved.unionByName(extended.filter(F.col("target").isNotNull()))
