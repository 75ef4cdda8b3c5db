"""Near-duplicate detection using weighted Jaccard similarity of word shingles.

1. Compute BagMinHash signatures in one pass and collapse texts with identical bags into one node.
2. Build candidate clusters from nodes that share an LSH band and enough signature components.
3. Join each cluster with its texts once and determine duplicate classes by exact multiset overlap.

Very large buckets or clusters of texts that only share a template are split by prefix filtering.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from math import floor, sqrt

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortsmith.errors import InvalidJobError, require_columns
from cohortsmith.functions.columns import column
from cohortsmith.llm.bag_minhash import BagOverlap, Bags, compute_signatures
from cohortsmith.llm.linking import Matcher, link_groups
from cohortsmith.llm.prefix_filter import find_candidate_components
from cohortsmith.llm.tasks import (
    ROW_OVERHEAD_BYTES,
    add_batch_columns,
    eager_shuffle_cleanup,
    to_utf8_bytes,
)
from cohortsmith.operators.joins import null_safe_join
from cohortsmith.sinks.scratch import materialize

BROADCAST_ROWS = 500_000
# Rows are keyed by ID and text hash because IDs may be null or duplicated.
_ROW_KEYS = ["doc_id", "version"]


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH settings for near-duplicate detection.

    With the default bands, the false negative rate is 1 in 20,000 for pairs at the threshold and
    below 1 in a billion at similarity 0.9. Tile sizes bound task memory and do not affect results.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 25
    band_rows: int = 5
    tile_signatures: int = 4096
    tile_bytes: int = 4 << 20

    def __post_init__(self) -> None:
        if (
            not 0 < self.threshold <= 1
            or min(self.shingle_words, self.bands, self.band_rows) < 1
        ):
            raise InvalidJobError(
                "the threshold must be in (0, 1], and all sizes positive"
            )

    @property
    def components(self) -> int:
        return self.bands * self.band_rows

    @property
    def least_agreement(self) -> int:
        """Minimum matching components: five standard deviations below the mean at the threshold."""
        expected = self.components * self.threshold
        return floor(expected - 5 * sqrt(expected * (1 - self.threshold)))


def near_duplicate_classes(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return `doc_id, class_id, class_size` for each row, grouping near-duplicates transitively.

    `class_id` is the minimum ID in the class and `class_size` is its row count. Full texts are
    compared after splitting on ASCII whitespace and lowercasing A-Z. A text shorter than one
    shingle matches only its duplicates; null, empty and whitespace-only texts all match each other.
    Rows with null or duplicate IDs are grouped by text like any other. Other columns are ignored.
    """
    return _assign_duplicate_classes(docs, similarity).select(
        "doc_id", F.col("first.doc_id").alias("class_id"), "class_size"
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep exactly one row per class, with all its columns, choosing the lowest ID (nulls last)."""
    is_canonical = F.struct(*_ROW_KEYS) == F.struct(
        *(F.col("first")[name].alias(name) for name in _ROW_KEYS)
    )
    duplicates = _assign_duplicate_classes(docs, similarity).filter("class_size > 1")
    key_counts = materialize(
        duplicates.groupBy(*_ROW_KEYS, is_canonical.alias("stays")).count()
    )
    keyed_docs = docs.select(
        "doc_id", _text_hash(), F.struct(*map(column, docs.columns)).alias("row")
    )
    duplicate_keys = key_counts.filter("NOT stays OR count > 1")
    deduped_docs = null_safe_join(
        keyed_docs, _broadcast_if_small(duplicate_keys), _ROW_KEYS, "left_anti"
    )
    repeated_canonical_keys = duplicate_keys.filter("stays")
    if not repeated_canonical_keys.isEmpty():
        canonical_copies = null_safe_join(
            keyed_docs,
            _broadcast_if_small(repeated_canonical_keys),
            _ROW_KEYS,
            "left_semi",
        )
        deduped_docs = deduped_docs.unionByName(
            canonical_copies.dropDuplicates(_ROW_KEYS)
        )
    return deduped_docs.select("row.*")


def _assign_duplicate_classes(
    docs: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return each row's key with its class's canonical row (`first`) and `class_size`."""
    require_columns(docs, ["doc_id", "text"], "near-duplicate detection")
    texts = docs.select("doc_id", _text_hash(), "text")
    with eager_shuffle_cleanup(docs.sparkSession):
        signatures = materialize(_add_signatures(texts, similarity))
        nodes = materialize(_deduplicate_bags(signatures))
        candidate_clusters = _find_candidate_clusters(nodes, similarity)
        components = _verify_candidates(candidate_clusters, nodes, texts, similarity)
        labelled_nodes = null_safe_join(nodes, components, ["node"], "left").select(
            "digest",
            "first",
            "copies",
            F.coalesce("component", "node").alias("component"),
        )
        labelled_nodes = materialize(labelled_nodes)
    classes = labelled_nodes.groupBy("component").agg(
        F.min("first").alias("first"), F.sum("copies").alias("class_size")
    )
    by_digest = null_safe_join(
        labelled_nodes.select("digest", "component"), classes, ["component"]
    )
    return null_safe_join(
        signatures.select(*_ROW_KEYS, "digest"), by_digest, ["digest"]
    )


def _text_hash() -> Column:
    return F.xxhash64("text").alias("version")


def _broadcast_if_small(keys: DataFrame) -> DataFrame:
    """Broadcast `keys` if its row count is small enough, to avoid shuffling the corpus.

    Expects a materialized table with only a few long values per row.
    """
    return F.broadcast(keys) if keys.count() <= BROADCAST_ROWS else keys


def _add_signatures(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Compute signatures with two bytes per component: both for banding, `low` for matching."""

    def compute_signature_columns(batch: list[bytes]) -> list:
        bags = Bags.of(batch, similarity.shingle_words)
        signatures = compute_signatures(bags, similarity.components)
        byte_planes = [
            list(map(bytes, (signatures >> shift).astype(np.uint8))) for shift in (0, 8)
        ]
        return [bags.digests(), list(map(len, batch)), *byte_planes]

    schema = "digest binary, bytes long, low binary, high binary"
    return add_batch_columns(
        texts, "text", compute_signature_columns, schema, max_bytes=1 << 20
    ).drop("text")


def _deduplicate_bags(signatures: DataFrame) -> DataFrame:
    sort_key = F.struct(F.col("doc_id").isNull().alias("unnamed"), *_ROW_KEYS, "bytes")
    return (
        signatures.groupBy("digest", "low", "high")
        .agg(F.min(sort_key).alias("first"), F.count("*").alias("copies"))
        .withColumn("node", F.monotonically_increasing_id())
    )


def _find_candidate_clusters(
    nodes: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    band_rows = similarity.band_rows
    start = F.col("band") * band_rows + 1
    bucket = F.xxhash64(
        "band",
        F.substring("low", start, band_rows),
        F.substring("high", start, band_rows),
    )
    bands = nodes.withColumn(
        "band", F.explode(F.sequence(F.lit(0), F.lit(similarity.bands - 1)))
    )
    members = bands.select(
        bucket.alias("group"), "node", F.lit(1).cast("long").alias("weight")
    )
    return link_groups(
        members,
        nodes.select("node", F.col("low").alias("payload")),
        partial(_signature_matcher, similarity.least_agreement),
        similarity.tile_signatures,
        untangle=lambda bucket_members: bucket_members.withColumnRenamed(
            "leader", "component"
        ),
    )


def _signature_matcher(least_agreement: int, payloads: list[bytes]) -> Matcher:
    signatures = np.frombuffer(b"".join(payloads), np.uint8).reshape(len(payloads), -1)

    def find_matches(pivot: int, candidates: np.ndarray) -> np.ndarray:
        return candidates[
            (signatures[candidates] == signatures[pivot]).sum(axis=1) >= least_agreement
        ]

    return find_matches


def _verify_candidates(
    candidate_clusters: DataFrame,
    nodes: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    candidate_keys = null_safe_join(candidate_clusters, nodes, ["node"]).select(
        "component", "node", "first.*"
    )
    members = (
        null_safe_join(
            texts, _broadcast_if_small(materialize(candidate_keys)), _ROW_KEYS
        )
        .select(
            F.col("component").alias("group"),
            "node",
            (F.col("bytes") + ROW_OVERHEAD_BYTES).alias("weight"),
            to_utf8_bytes("text").alias("payload"),
        )
        .distinct()
    )
    members = materialize(members)
    payloads = members.select("node", "payload")
    shingle_words = similarity.shingle_words
    threshold = similarity.threshold
    link_by_overlap = partial(
        link_groups,
        payloads=payloads,
        matcher=lambda tile_payloads: BagOverlap(
            Bags.of(tile_payloads, shingle_words), threshold
        ),
        tile_weight=similarity.tile_bytes,
        disjoint=True,
    )

    def link_with_prefix_filter(cluster_members: DataFrame) -> DataFrame:
        subclusters = find_candidate_components(
            null_safe_join(payloads, cluster_members, ["node"]),
            shingle_words,
            threshold,
        )
        regrouped = null_safe_join(cluster_members, subclusters, ["node"])
        return link_by_overlap(
            regrouped.select(F.col("component").alias("group"), "node", "weight")
        )

    return link_by_overlap(members.drop("payload"), untangle=link_with_prefix_filter)
