"""Exact top-k search by integer inner product.

Queries are partitioned into blocks and the corpus into shards. Each (block, shard) pair is scored
in one task by tiled matrix multiplication, keeping only k candidates per query id. The lists are
merged by tree aggregation, so no group holds more than `fan_in` lists, even with skewed ids.
"""

from __future__ import annotations

from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortsmith.errors import InvalidJobError, require_columns
from cohortsmith.functions.columns import ColumnOrName, column
from cohortsmith.llm.arrays import sizes_to_offsets, concat_ranges
from cohortsmith.llm.tasks import ship_package
from cohortsmith.sinks.scratch import materialize

SCORES_PER_TILE = 1 << 21
MAX_SCORE = 2**63 - 1
_EXCLUDED_SCORE = -(2**63)
_TOP_K_SCHEMA = (
    "query_id long, block long, shard long, top array<struct<loss long, vec_id long>>"
)


def quantize(embedding: ColumnOrName, scale: int = 64) -> Column:
    """Quantize each component x to floor(scale * x). Return null if any is null or non-finite."""
    vector = column(embedding).cast("array<double>")
    all_finite = F.forall(vector, lambda x: F.abs(x) < float("inf"))
    return F.when(all_finite, F.transform(vector, lambda x: F.floor(x * scale)))


def top_k_search(
    queries: DataFrame,
    corpus: DataFrame,
    k: int = 20,
    *,
    exclude_own: bool = True,
    block_rows: int = 16_384,
    fan_in: int = 16,
) -> DataFrame:
    """Return each query's top `k` matches as `query_id, rank, vec_id, score`.

    Both inputs need `vec_id` and `vector`, an array of integers; other columns are ignored. A
    task holds about `block_rows` vectors from each input. `exclude_own` skips corpus rows with
    the query's id. Ties are broken by ascending `vec_id`.

    Rows with a null id, vector or component are dropped, and an empty input produces no rows.
    Shorter vectors are zero-padded. Duplicate corpus rows are separate candidates. Queries are
    deduplicated, and different vectors with the same query id share one result list. Scores that
    overflow 64 bits are clipped.
    """
    if k < 1 or block_rows < 1 or fan_in < 2:
        raise InvalidJobError(
            "k and block_rows must be at least 1, and fan_in at least 2"
        )
    ship_package(corpus.sparkSession)
    query_blocks, num_blocks = _partition_round_robin(
        _filter_valid_vectors(queries).distinct(), "block", block_rows
    )
    corpus_shards, num_shards = _partition_round_robin(
        _filter_valid_vectors(corpus), "shard", block_rows
    )

    def search(block: pa.Table, shard: pa.Table) -> pa.Table:
        return _search_shard(block, shard, k, exclude_own)

    partial_top_k = (
        query_blocks.withColumn("shard", _explode_partition_ids(num_shards))
        .groupBy("block", "shard")
        .cogroup(
            corpus_shards.withColumn(
                "block", _explode_partition_ids(num_blocks)
            ).groupBy("block", "shard")
        )
        .applyInArrow(search, _TOP_K_SCHEMA)
    )
    block_top_k = _merge(partial_top_k, "shard", num_shards, k, fan_in)
    ranked = _merge(block_top_k, "block", num_blocks, k, fan_in).select(
        "query_id", F.posexplode("top")
    )
    return ranked.select(
        "query_id",
        (F.col("pos") + 1).alias("rank"),
        "col.vec_id",
        (-F.col("col.loss")).alias("score"),
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    require_columns(vectors, ["vec_id", "vector"], "top-k search")
    typed = vectors.select(
        F.col("vec_id").cast("long"), F.col("vector").cast("array<long>")
    )
    return typed.filter(
        F.col("vec_id").isNotNull() & F.forall("vector", lambda x: x.isNotNull())
    )


def _partition_round_robin(
    vectors: DataFrame, partition_col: str, target_rows: int
) -> tuple[DataFrame, int]:
    """Assign partitions by hashing a materialized row id, so duplicate ids do not cause skew."""
    materialized = materialize(
        vectors.withColumn(partition_col, F.monotonically_increasing_id())
    )
    num_partitions = max(1, ceil(materialized.count() / target_rows))
    return (
        materialized.withColumn(
            partition_col, F.pmod(F.xxhash64(partition_col), F.lit(num_partitions))
        ),
        num_partitions,
    )


def _explode_partition_ids(num_partitions: int) -> Column:
    return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(num_partitions - 1)))


def _merge(
    partial_top_k: DataFrame,
    partition_col: str,
    num_partitions: int,
    k: int,
    fan_in: int,
) -> DataFrame:
    """Recursively merge top-k lists across `partition_col`, `fan_in` lists at a time."""
    if num_partitions == 1:
        return partial_top_k
    top_k = F.slice(F.sort_array(F.flatten(F.collect_list("top"))), 1, k).alias("top")
    regrouped = partial_top_k.withColumn(
        partition_col, F.floor(F.col(partition_col) / fan_in)
    )
    merged = regrouped.groupBy("query_id", "block", "shard").agg(top_k)
    return _merge(merged, partition_col, ceil(num_partitions / fan_in), k, fan_in)


def _search_shard(
    block: pa.Table, shard: pa.Table, k: int, exclude_own: bool
) -> pa.Table:
    """Return the top `k` matches per query id in one shard.

    `loss` is the negated score, so an ascending sort puts the best match first.
    """
    shard = shard.sort_by("vec_id")
    query_ids = block["vec_id"].to_numpy()
    vec_ids = shard["vec_id"].to_numpy()
    queries, candidates = _cast_to_exact_dtype(
        _to_matrix(block["vector"]), _to_matrix(shard["vector"])
    )
    tile_rows = max(1, SCORES_PER_TILE // max(1, len(vec_ids)))
    matches = [np.empty((3, 0), np.int64)]
    for start in range(0, len(queries) if len(vec_ids) else 0, tile_rows):
        scores = queries[start : start + tile_rows] @ candidates.T
        if scores.dtype == object:
            scores = scores.clip(-MAX_SCORE, MAX_SCORE)
        scores = scores.astype(np.int64, copy=False)
        if exclude_own:
            scores[query_ids[start : start + tile_rows, None] == vec_ids] = (
                _EXCLUDED_SCORE
            )
        rows, columns = _select_top_k(scores, k)
        matches.append(
            np.stack(
                [query_ids[start + rows], -scores[rows, columns], vec_ids[columns]]
            )
        )
    matched_query_ids, top_k = _top_k_per_query(np.concatenate(matches, axis=1), k)
    partition_cols = {
        name: block[name][: len(matched_query_ids)] for name in ("block", "shard")
    }
    return pa.table({"query_id": matched_query_ids, **partition_cols, "top": top_k})


def _top_k_per_query(matches: np.ndarray, k: int) -> tuple[np.ndarray, pa.ListArray]:
    """Return the distinct query ids and the sorted top `k` matches for each.

    `matches` has three rows: query ids, losses and corpus vector ids.
    """
    all_query_ids, losses, vec_ids = matches[:, np.lexsort(matches[::-1])]
    query_ids, group_starts, counts = np.unique(
        all_query_ids, return_index=True, return_counts=True
    )
    sizes = np.minimum(counts, k)
    top_indices = concat_ranges(group_starts, sizes)
    entries = pa.StructArray.from_arrays(
        [losses[top_indices], vec_ids[top_indices]], ["loss", "vec_id"]
    )
    return query_ids, pa.ListArray.from_arrays(sizes_to_offsets(sizes), entries)


def _to_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    sizes = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(sizes), sizes.max(initial=0)), np.int64)
    matrix[np.arange(matrix.shape[1]) < sizes[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    return matrix


def _cast_to_exact_dtype(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Truncate to a common width and cast to the fastest dtype that keeps dot products exact."""
    width = min(left.shape[1], right.shape[1])
    bound = width
    for matrix in (left, right):
        bound *= max(int(matrix.max(initial=1)), -int(matrix.min(initial=0)))
    exact_dtypes = [(2**24, np.float32), (2**53, np.float64), (2**63, np.int64)]
    dtype = next((dtype for limit, dtype in exact_dtypes if bound < limit), object)
    return left[:, :width].astype(dtype), right[:, :width].astype(dtype)


def _select_top_k(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of each row's top `k` scores, unsorted. Break ties by lowest column."""
    k = min(k, scores.shape[1])
    threshold = np.partition(scores, -k, axis=1)[:, [-k]]
    is_above = scores > threshold
    is_tied = (scores == threshold) & (threshold != _EXCLUDED_SCORE)
    remaining_slots = k - is_above.sum(axis=1, keepdims=True)
    return np.nonzero(
        is_above
        | (is_tied & (is_tied.cumsum(axis=1, dtype=np.int32) <= remaining_slots))
    )
