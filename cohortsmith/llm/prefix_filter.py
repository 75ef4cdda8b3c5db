"""Split large candidate clusters whose texts share a template but are mostly not near-duplicates.

Uses prefix filtering with the positional bound (Xiao, Wang, Lin and Yu, 2008). With shingles sorted
by ascending document frequency, the overlap of two bags is bounded by each bag's suffix weight from
their first shared shingle onward, so near-duplicates must share one of their rarer shingles.
Template shingles are frequent and sort last, so they produce no candidate pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortsmith.llm.arrays import segment_ids
from cohortsmith.llm.bag_minhash import Bags
from cohortsmith.llm.tasks import map_batches, iter_text_slices
from cohortsmith.operators.graph import connected_components
from cohortsmith.operators.joins import null_safe_join
from cohortsmith.sinks.scratch import materialize

# Prevent floating-point rounding from excluding pairs that are exactly at the threshold.
_TOLERANCE_FACTOR = 1 - 1e-9


def find_candidate_components(
    texts: DataFrame, shingle_words: int, threshold: float
) -> DataFrame:
    """Return `node, component` for the `node, payload` rows that may have a near-duplicate.

    Any two texts with similarity of at least `threshold` share a component. The cost is linear in
    the number of shingles.
    """
    schema = "node long, shingle long, weight long, total long"
    emit_shingles = partial(_emit_shingles, shingle_words)
    shingles = materialize(
        map_batches(texts.select("payload", "node"), emit_shingles, schema)
    )
    shared_shingles = shingles.groupBy("shingle").count().filter("count > 1")
    frequency_window = Window.partitionBy("node").orderBy(F.desc("count"), "shingle")
    suffix_weight = F.col("left")
    total_weight = F.col("total")

    def can_reach_threshold(other_weight: Column) -> Column:
        return (
            suffix_weight * (1 + threshold)
            >= (total_weight + other_weight) * threshold * _TOLERANCE_FACTOR
        )

    ranked = null_safe_join(shingles, shared_shingles, ["shingle"]).select(
        "node", "shingle", "total", F.sum("weight").over(frequency_window).alias("left")
    )
    prefixes = materialize(ranked.filter(can_reach_threshold(total_weight * threshold)))
    # The smaller bag in a matching pair also satisfies the bound against a bag of its own size.
    smallest_bag = F.min(F.struct("total", "node")).alias("anchor")
    anchors = (
        prefixes.filter(can_reach_threshold(total_weight))
        .groupBy("shingle")
        .agg(smallest_bag)
    )
    edges = null_safe_join(prefixes, anchors, ["shingle"]).filter(
        can_reach_threshold(F.col("anchor.total"))
    )
    return connected_components(
        edges.select(F.col("node").alias("a"), F.col("anchor.node").alias("b"))
    )


def _emit_shingles(width: int, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for texts, rows in iter_text_slices(batches):
        bags = Bags.of(texts, width)
        bag_ids = segment_ids(np.diff(bags.bounds))
        totals = np.add.reduceat(bags.weights, bags.bounds[:-1])
        yield rows["node"].to_numpy()[bag_ids], bags.shingles.view(
            np.int64
        ), bags.weights, totals[bag_ids]
