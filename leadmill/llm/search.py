"""Exact top-k search by inner product: branch and bound on a ball tree per shard (Ram and Gray, 2012)."""

import math
import sys
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from leadmill.core.keyed import first_row_per_key, top_n_per_key
from leadmill.core.scratch import Scratch
from leadmill.llm.arrays import to_matrix, run_offsets
from leadmill.llm.documents import column, is_finite_vector

LEAF_ROWS = 128

_WAVE_GROWTH_FACTOR = 8

# Tolerance for rounding error in the bounds, relative to the largest possible score.
_BOUND_TOLERANCE = 1e-9

# Overflowing scores are clipped to these limits, which preserves their order relative to in-range scores.
_OVERFLOW_LIMITS = {"long": 2**63 - 2, "double": sys.float_info.max}


def top_inner_products(
    queries: DataFrame,
    corpus: DataFrame,
    k: int,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    skip_own_id: bool = True,
    shard_rows: int = 16_384,
    block_rows: int = 8192,
    whole: bool = False,
) -> DataFrame:
    """Return the top `k` corpus rows per query: `query_id`, 1-based `rank`, the corpus id and its `score`.

    Ties are broken by lower id. Scores are exact longs if both sides have integer types, or if `whole`
    is set to declare that their values are integers.

    Query blocks are cogrouped with corpus shards in waves of increasing size. A query's current kth score
    is a pruning threshold shared by all nodes of a tree and all shards of the next wave, which skip nodes
    that cannot reach it. Most shards therefore return very few rows, and neither side is ever broadcast.

    Rows are excluded if the id or vector is null, or the vector contains a null or non-finite value. Values
    may be of any magnitude; overflow raises an error only for a returned score. Shorter vectors are zero-padded.
    Duplicate corpus rows count separately, while queries are deduplicated by id, keeping the lowest vector.
    Queries without candidates and empty inputs produce no rows. Other columns are ignored.
    """
    whole |= all(
        isinstance(df.schema[vector_col].dataType.elementType, IntegralType)
        for df in (queries, corpus)
    )
    score_type = "long" if whole else "double"
    schema = f"query_id LONG, id LONG, score {score_type}"
    result_scratch = Scratch()
    with Scratch() as scratch:
        corpus_df = scratch.materialize(
            _select_valid_vectors(corpus, id_col, vector_col)
        )
        query_df = scratch.materialize(
            first_row_per_key(
                _select_valid_vectors(queries, id_col, vector_col), ["id"], ["vector"]
            )
        )
        shard_count = math.ceil(corpus_df.count() / shard_rows) or 1
        block_count = math.ceil(query_df.count() / block_rows) or 1
        corpus_df = corpus_df.withColumn(
            "shard", F.pmod(F.xxhash64("id", "vector"), F.lit(shard_count)).cast("int")
        )
        query_df = query_df.withColumn(
            "block", F.pmod(F.xxhash64("id"), F.lit(block_count)).cast("int")
        )

        top_k, first_shard = None, 0
        while first_shard < shard_count:
            last_shard = min(max(first_shard * _WAVE_GROWTH_FACTOR, 1), shard_count) - 1
            if top_k is None:
                with_thresholds = query_df.withColumn(
                    "floor", F.lit(None).cast(score_type)
                )
            else:
                thresholds = top_k.where(F.col("rank") == k).select(
                    "query_id", F.col("score").alias("floor")
                )
                with_thresholds = query_df.join(
                    thresholds.withColumnRenamed("query_id", "id"), "id", "left"
                )
            left = with_thresholds.withColumn(
                "shard", F.explode(F.sequence(F.lit(first_shard), F.lit(last_shard)))
            )
            right = corpus_df.where(F.col("shard").between(first_shard, last_shard))
            right = right.withColumn(
                "block", F.explode(F.sequence(F.lit(0), F.lit(block_count - 1)))
            )
            tiles = left.groupBy("block", "shard").cogroup(
                right.groupBy("block", "shard")
            )
            candidates = tiles.applyInArrow(
                partial(_search_tile, k, skip_own_id), schema
            )
            candidates = (
                candidates if top_k is None else candidates.union(top_k.drop("rank"))
            )
            top_k = result_scratch.materialize(
                top_n_per_key(
                    candidates, ["query_id"], [F.desc("score"), "id"], k, "rank"
                )
            )
            result_scratch.keep_only(top_k)
            first_shard = last_shard + 1
    overflow_error = F.raise_error(
        F.format_string(f"a score of query %s does not fit a {score_type}", "query_id")
    )
    score = F.when(
        F.abs("score") < _OVERFLOW_LIMITS[score_type], F.col("score")
    ).otherwise(overflow_error)
    return top_k.select(
        "query_id", "rank", F.col("id").alias(id_col), score.alias("score")
    )


class BallTreeNode:
    """A node covering the `rows` within `radius` of `centre`. Internal nodes hold two children in `halves`."""

    def __init__(
        self, points: np.ndarray, rows: np.ndarray, leaf_rows: int = LEAF_ROWS
    ):
        node_points = points[rows].astype(float)
        self.rows = rows
        self.centre = node_points.mean(axis=0)
        self.halves = ()
        distances = np.linalg.norm(node_points - self.centre, axis=1)
        self.radius = distances.max() + _BOUND_TOLERANCE * (
            distances.max() + np.linalg.norm(self.centre)
        )
        if len(rows) > leaf_rows:
            pivot = node_points[distances.argmax()]
            split_axis = (
                pivot
                - node_points[np.linalg.norm(node_points - pivot, axis=1).argmax()]
            )
            sorted_rows = rows[np.argsort(node_points @ split_axis)]
            self.halves = tuple(
                BallTreeNode(points, half, leaf_rows)
                for half in np.array_split(sorted_rows, 2)
            )


class BallTreeSearch:
    """Batched ball tree traversal that tracks each query's current top-k `scores` and `ids`."""

    def __init__(
        self,
        queries: np.ndarray,
        thresholds: np.ndarray,
        k: int,
        excluded_ids: np.ndarray | None = None,
    ):
        self.queries = queries
        self.floors = thresholds.copy()
        self.own_ids = excluded_ids
        self.directions = queries.astype(float)
        self.lengths = np.linalg.norm(self.directions, axis=1)
        self.scores = np.full((len(queries), k), _min_score_sentinel(thresholds.dtype))
        self.ids = np.zeros((len(queries), k), np.int64)
        self.compared = 0

    def run(self, tree: BallTreeNode, points: np.ndarray, ids: np.ndarray) -> None:
        """Visit the nodes that could improve a query's top k, starting with the child with the higher upper bound."""

        def compute_upper_bounds(node: BallTreeNode, active: np.ndarray) -> np.ndarray:
            return (
                self.directions[active] @ node.centre
                + self.lengths[active] * node.radius
            )

        def visit(node: BallTreeNode, active: np.ndarray, bounds: np.ndarray) -> None:
            active = active[(bounds >= self.floors[active]) | ~np.isfinite(bounds)]
            if len(active) and not node.halves:
                self._scan(active, points[node.rows], ids[node.rows])
            elif len(active):
                left, right = node.halves
                left_bounds = compute_upper_bounds(left, active)
                right_bounds = compute_upper_bounds(right, active)
                left_first = left_bounds >= right_bounds
                visit(left, active[left_first], left_bounds[left_first])
                visit(right, active, right_bounds)
                visit(left, active[~left_first], left_bounds[~left_first])

        query_indices = np.arange(len(self.queries))
        visit(tree, query_indices, compute_upper_bounds(tree, query_indices))

    def _products(self, active: np.ndarray, points: np.ndarray) -> np.ndarray:
        """Compute inner products in floating point for speed, recomputing integer scores exactly if they may exceed 2**53."""
        products = self.directions[active] @ points.T.astype(float)
        if self.scores.dtype == float:
            return np.nan_to_num(products, nan=_OVERFLOW_LIMITS["double"])
        query_norms = self.lengths[active]
        point_norms = np.linalg.norm(points.astype(float), axis=1)
        scores = products.clip(-(2**53), 2**53).astype(np.int64)
        for row in np.flatnonzero(query_norms * point_norms.max() >= 2**52):
            is_large = query_norms[row] * point_norms >= 2**52
            to_python_ints = np.frompyfunc(int, 1, 1)
            exact_scores = to_python_ints(points[is_large]) @ to_python_ints(
                self.queries[active[row]]
            )
            scores[row, is_large] = exact_scores.clip(
                -_OVERFLOW_LIMITS["long"], _OVERFLOW_LIMITS["long"]
            )
        return scores

    def _scan(self, active: np.ndarray, points: np.ndarray, ids: np.ndarray) -> None:
        scores = self._products(active, points)
        self.compared += scores.size
        is_candidate = scores >= self.floors[active, None]
        if self.own_ids is not None:
            is_candidate &= self.own_ids[active, None] != ids
        rows, columns = np.nonzero(is_candidate)

        changed = active[np.unique(rows)]
        k = self.scores.shape[1]
        query_indices = np.concatenate([np.repeat(changed, k), active[rows]])
        all_scores = np.concatenate(
            [self.scores[changed].ravel(), scores[rows, columns]]
        )
        all_ids = np.concatenate([self.ids[changed].ravel(), ids[columns]])
        order = np.lexsort((all_ids, -all_scores, query_indices))
        top_k = order[run_offsets(query_indices[order])[:-1, None] + np.arange(k)]
        self.scores[changed], self.ids[changed] = all_scores[top_k], all_ids[top_k]
        self.floors[changed] = np.maximum(
            self.floors[changed], self.scores[changed, -1]
        )


def _min_score_sentinel(dtype: np.dtype) -> int | float:
    """Return the sentinel value that represents a missing score."""
    return -np.iinfo(np.int64).max if dtype == np.int64 else -np.inf


def _select_valid_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    element_type = (
        "long"
        if isinstance(df.schema[vector_col].dataType.elementType, IntegralType)
        else "double"
    )
    vectors = df.select(
        column(id_col).cast("long"), column(vector_col).cast(f"array<{element_type}>")
    ).toDF("id", "vector")
    return vectors.where(F.col("id").isNotNull() & is_finite_vector("vector"))


def _search_tile(
    k: int, skip_own_id: bool, block: pa.Table, shard: pa.Table
) -> pa.Table:
    vector_arrays = [table["vector"].combine_chunks() for table in (block, shard)]
    width = max(
        vectors.value_lengths().to_numpy().max(initial=1) for vectors in vector_arrays
    )
    queries, points = (to_matrix(vectors, width) for vectors in vector_arrays)
    query_ids = block["id"].to_numpy()
    sentinel = _min_score_sentinel(block["floor"].type.to_pandas_dtype())
    search = BallTreeSearch(
        queries,
        block["floor"].fill_null(sentinel).to_numpy(),
        k,
        query_ids if skip_own_id else None,
    )
    if len(queries) and len(points):
        search.run(
            BallTreeNode(points, np.arange(len(points))), points, shard["id"].to_numpy()
        )
    has_score = search.scores > sentinel
    return pa.table(
        {
            "query_id": query_ids[has_score.nonzero()[0]],
            "id": search.ids[has_score],
            "score": search.scores[has_score],
        }
    )
