"""Cluster similar members within groups without materializing candidate pairs.

Each group is partitioned into tiles of bounded weight, and its leader (the minimum node ID) is
replicated to every tile. A task computes the exact connected components of a tile and skips pairs
that are already connected, so a group of near-duplicates costs one comparison per member at any
size. Only members left unconnected to the leader then probe the other tiles. No connections are
lost, and a task emits one row per member.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortsmith.llm.arrays import run_start_mask
from cohortsmith.llm.tasks import map_batches
from cohortsmith.operators.graph import connected_components
from cohortsmith.operators.joins import null_safe_join
from cohortsmith.sinks.scratch import materialize

# Built from a tile's payloads; returns the candidate indices that are similar to a pivot index.
Matcher = Callable[[int, np.ndarray], np.ndarray]

# Probing replicates a group once per probe batch. Above this limit, `untangle` is cheaper.
MAX_PROBE_BATCHES = 8

_TASK_KEYS = ["group", "tile", "party"]
_PASSTHROUGH_COLUMNS = ["group", "tile", "tiles", "leader", "node", "weight"]


def link_groups(
    members: DataFrame,
    payloads: DataFrame,
    matcher: Callable[[list[bytes]], Matcher],
    tile_weight: int,
    *,
    disjoint: bool = False,
    untangle: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Return `node, component` for non-isolated nodes of the within-group similarity graph.

    `members` has the long columns `group, node, weight`. `payloads` has the binary `payload` used
    to compare each `node`. Set `disjoint` if no node belongs to more than one group.

    Probing is quadratic in group size when most members are not connected to the leader. If given,
    `untangle` is the fallback for such groups: it receives their members, with a `leader` column,
    and returns `node, component`.
    """

    def compute_labels(assignments: DataFrame) -> DataFrame:
        projected = assignments.select(*_PASSTHROUGH_COLUMNS, "party", "label", "pivot")
        with_payloads = null_safe_join(projected, payloads, ["node"])
        ordered = with_payloads.repartition(*_TASK_KEYS).sortWithinPartitions(
            *_TASK_KEYS, "node"
        )
        schema = ", ".join(
            f"`{name}` long" for name in [*_PASSTHROUGH_COLUMNS, "label"]
        )
        labelled = map_batches(ordered, partial(_label_tiles, matcher), schema)
        return materialize(labelled.filter("label != node OR tiles > 1"))

    labels = compute_labels(_assign_home_tiles(members, tile_weight))
    multi_tile_members = labels.filter("tiles > 1")
    unmatched_members = multi_tile_members.filter("label != leader")
    edges = labels.select("node", "label")
    if not unmatched_members.isEmpty():
        probe_batch_counts = unmatched_members.groupBy("group").agg(
            F.ceil(F.sum("weight") / tile_weight).alias("parties")
        )
        unresolved_members = null_safe_join(
            multi_tile_members, probe_batch_counts, ["group"]
        )
        fallback_members = unresolved_members.filter(
            F.col("parties") > MAX_PROBE_BATCHES
        )
        if untangle and not fallback_members.isEmpty():
            fallback_components = untangle(
                fallback_members.select("group", "node", "weight", "leader").distinct()
            )
            edges = edges.union(fallback_components.select("node", "component"))
            unresolved_members = unresolved_members.filter(
                F.col("parties") <= MAX_PROBE_BATCHES
            )
        edges = edges.union(
            compute_labels(_assign_probe_tiles(unresolved_members)).select(
                "node", "label"
            )
        )
    elif disjoint:
        endpoints = F.explode(F.array("node", "label")).alias("node")
        components = edges.filter("label != node").select(
            endpoints, F.col("label").alias("component")
        )
        return components.distinct()
    return connected_components(edges.toDF("a", "b"))


def _assign_home_tiles(members: DataFrame, tile_weight: int) -> DataFrame:
    group_stats = members.groupBy("group").agg(
        F.ceil(F.sum("weight") / tile_weight).alias("tiles"),
        F.min("node").alias("leader"),
        F.count("*").alias("size"),
    )
    home_tile = F.array(F.pmod(F.xxhash64("node"), "tiles"))
    tile_ids = F.when(
        F.col("node") == F.col("leader"), _index_range("tiles")
    ).otherwise(home_tile)
    return (
        null_safe_join(members, group_stats.filter("size > 1"), ["group"])
        .withColumn("tile", F.explode(tile_ids))
        .withColumns({"party": F.lit(0), "label": F.col("node"), "pivot": F.lit(True)})
    )


def _assign_probe_tiles(members: DataFrame) -> DataFrame:
    """Split unmatched members into `parties` weight-bounded batches; pair each with every tile."""
    build_side = members.withColumn("party", F.explode(_index_range("parties")))
    probe_side = (
        members.filter("label != leader")
        .withColumn("party", F.pmod(F.xxhash64("node"), "parties"))
        .withColumn(
            "tile", F.explode(F.array_remove(_index_range("tiles"), F.col("tile")))
        )
    )
    return build_side.withColumn("pivot", F.lit(False)).unionByName(
        probe_side.withColumn("pivot", F.lit(True))
    )


def _index_range(count_column: str) -> Column:
    return F.sequence(F.lit(0), F.col(count_column) - 1)


def _label_tiles(
    matcher: Callable[[list[bytes]], Matcher], batches: Iterator[pa.RecordBatch]
) -> Iterator[list]:
    for rows, offsets in _rebatch_by_tile(batches):
        labels = rows["label"].to_numpy().copy()
        payloads = rows["payload"].to_pylist()
        pivot_mask = rows["pivot"].to_numpy(zero_copy_only=False)
        for start, end in pairwise(offsets):
            _merge_components(
                labels[start:end], pivot_mask[start:end], matcher(payloads[start:end])
            )
        yield [*(rows[name] for name in _PASSTHROUGH_COLUMNS), labels]


def _rebatch_by_tile(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, list[int]]]:
    """Realign sorted batches to tile boundaries and yield each batch with its tile offsets."""
    remainder = None
    for batch in batches:
        rows = batch if remainder is None else pa.concat_batches([remainder, batch])
        starts = np.flatnonzero(
            run_start_mask(*(rows[name].to_numpy() for name in _TASK_KEYS))
        ).tolist()
        yield rows[: starts[-1]], starts
        remainder = rows[starts[-1] :]
    if remainder is not None:
        yield remainder, [0, len(remainder)]


def _merge_components(
    labels: np.ndarray, pivot_mask: np.ndarray, find_matches: Matcher
) -> None:
    """Merge each pivot's component with those of its matches in place, using the minimum label."""
    pending = np.ones(len(labels), bool)
    for pivot in pivot_mask.nonzero()[0].tolist():
        pending[pivot] = False
        in_other_component = labels != labels[pivot]
        candidates = (in_other_component & pending).nonzero()[0]
        if not candidates.size:
            return
        matched_labels = labels[find_matches(pivot, candidates)]
        if len(matched_labels) == np.count_nonzero(in_other_component):
            labels[:] = labels.min()
            return
        if matched_labels.size:
            labels[~in_other_component | np.isin(labels, matched_labels)] = min(
                labels[pivot], matched_labels.min()
            )
