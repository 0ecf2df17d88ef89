"""Approximate maximum inner product search using a kd-tree over low-dimensional random projections.

Based on Sun et al., "SRS: Solving c-Approximate Nearest Neighbor Queries in High Dimensional Euclidean Space
with a Tiny Index", VLDB 2014. Under Gaussian projections, the ratio of projected to true squared distance
is chi-square distributed. Each query therefore verifies its projected neighbours, nearest leaf first, until
any vector better than its current results would have been found with high probability.

Vectors are hash-partitioned into shards and queries into blocks, both of bounded size. Each (shard, block) pair
is searched independently, and the per-shard results are merged into a global top k. A shard is replicated and
indexed once per block, so blocks are as large as shards unless that would leave tasks idle.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from skilltide.llm.arrays import run_offsets
from skilltide.llm.frames import deduplicate_by_key
from skilltide.session import get_shuffle_partitions

SHARD_NUMBERS = 1 << 21
MIN_ELEMENTS_PER_ROW = 64
QUERIES_PER_SEARCH = 2048
LEAF_ROWS = 256
ELEMENTS_PER_STEP = 1 << 16


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 20,
    projections: int = 12,
    confidence: float = 0.95,
    seed: int = 0,
) -> DataFrame:
    """Return the approximate top ``k`` vectors per query as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Both tables have ``vec_id`` and ``embedding``. The score is the exact inner product in double precision,
    with ties broken by the smaller id. Each true neighbour is found with probability at least ``confidence``. A
    query's candidates are the vectors with the same dimensionality and a different id; if there are ``k`` or
    fewer, all are returned.

    Rows are dropped if the id is null, or if the vector is null, all zeros, or contains a null or non-finite
    value. Duplicate ids keep the greatest vector. Other columns are ignored; if either table is empty,
    so is the result.
    """
    if k < 1 or projections < 2 or projections % 2 or not 0 < confidence < 1:
        raise ValueError(
            "k must be positive, projections positive and even, and confidence between 0 and 1"
        )
    valid_vectors = _filter_valid_vectors(vectors)
    valid_queries = _filter_valid_vectors(queries)
    num_partitions = get_shuffle_partitions(vectors)
    partition_counts = _plan_partitions(
        _count_elements(valid_vectors), _count_elements(valid_queries), num_partitions
    )
    distance_factor = chi_square_quantile(confidence, projections)

    def search_shard(shard: pa.Table, block: pa.Table) -> pa.Table:
        if not len(shard) or not len(block):
            return pa.schema(
                {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
            ).empty_table()
        tree = _ShardIndex(shard, projections, seed)
        return pa.concat_tables(
            _SearchState(tree, block[chunk], k, distance_factor).run()
            for chunk in _iter_slices(len(block), QUERIES_PER_SEARCH)
        )

    def group_by_shard_and_block(
        rows: DataFrame, hash_col: str, replica_col: str
    ) -> GroupedData:
        group_keys = ["dimensions", "shard", "block"]
        bucketed = rows.withColumn(
            hash_col,
            F.pmod(F.xxhash64("vec_id"), F.lit(partition_counts[hash_col])).cast("int"),
        )
        replicated = bucketed.withColumn(
            replica_col,
            F.explode(F.sequence(F.lit(0), F.lit(partition_counts[replica_col] - 1))),
        )
        # Set the partition count explicitly: groups are small but compute-heavy, and would otherwise be coalesced.
        return replicated.repartition(num_partitions, *group_keys).groupBy(*group_keys)

    cogrouped = group_by_shard_and_block(valid_vectors, "shard", "block").cogroup(
        group_by_shard_and_block(valid_queries, "block", "shard")
    )
    candidates = cogrouped.applyInArrow(
        search_shard, "query_id long, vec_id long, score double"
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def chi_square_quantile(probability: float, degrees: int) -> float:
    """Compute the inverse chi-square CDF for an even number of degrees of freedom."""

    def cdf(x: float) -> float:
        return 1 - sum(
            math.exp(n * math.log(x / 2) - x / 2 - math.lgamma(n + 1))
            for n in range(degrees // 2)
        )

    low, high = 0.0, 100.0 + 10 * degrees
    while high - low > 1e-9:
        middle = (low + high) / 2
        low, high = (middle, high) if cdf(middle) < probability else (low, middle)
    return high


def _filter_valid_vectors(table: DataFrame) -> DataFrame:
    """Return valid, deduplicated vectors with their ``dimensions``. Floats are upcast only inside the search tasks."""
    element_type = (
        "float"
        if table.select("embedding").dtypes[0][1] == "array<float>"
        else "double"
    )
    rows = table.selectExpr(
        "bigint(vec_id) AS vec_id",
        f"CAST(embedding AS array<{element_type}>) AS embedding",
    )
    valid_vectors = deduplicate_by_key(rows, "vec_id", "embedding").filter(
        "forall(embedding, x -> abs(x) < double('inf')) AND exists(embedding, x -> x <> 0)"
    )
    return valid_vectors.withColumn("dimensions", F.size("embedding"))


def _count_elements(vectors: DataFrame) -> int:
    return (
        vectors.agg(
            F.sum(F.greatest("dimensions", F.lit(MIN_ELEMENTS_PER_ROW)))
        ).first()[0]
        or 1
    )


def _plan_partitions(
    vector_elements: int, query_elements: int, tasks: int
) -> dict[str, int]:
    """Choose shard and block counts for up to ``SHARD_NUMBERS`` elements each. The block count never affects results."""
    num_shards = math.ceil(vector_elements / SHARD_NUMBERS)
    blocks_for_parallelism = min(
        tasks / num_shards, query_elements / (QUERIES_PER_SEARCH * MIN_ELEMENTS_PER_ROW)
    )
    return {
        "shard": num_shards,
        "block": math.ceil(max(query_elements / SHARD_NUMBERS, blocks_for_parallelism)),
    }


class _ShardIndex:
    """Index of one shard, holding its vectors, their projected ``points``, and the kd-tree ``leaves``.

    Vectors are scaled into the unit ball and augmented with one coordinate to reach unit norm, and queries are
    L2-normalized. The squared distance is then 2 minus twice the scaled inner product.
    """

    def __init__(self, rows: pa.Table, projections: int, seed: int) -> None:
        self.ids, self.vectors = _to_ids_and_matrix(rows.sort_by("vec_id"))
        norms = np.linalg.norm(self.vectors, axis=1)
        directions = np.random.default_rng(seed).standard_normal(
            (self.vectors.shape[1] + 1, projections)
        )
        self.longest = norms.max()
        self.directions = directions[1:]
        extra_coordinate = np.sqrt(1 - (norms / self.longest) ** 2)
        self.points = self.vectors @ self.directions / self.longest + np.outer(
            extra_coordinate, directions[0]
        )
        self.leaves = _build_kd_leaves(self.points, np.arange(len(rows)))


class _SearchState:
    """Each query's running top k and pruning threshold (``_horizons``), expressed as a squared projected distance."""

    def __init__(
        self, tree: _ShardIndex, queries: pa.Table, k: int, distance_factor: float
    ) -> None:
        self._tree = tree
        self._stretch = distance_factor
        self._k = k
        self._query_ids, self._queries = _to_ids_and_matrix(queries)
        norms = np.linalg.norm(self._queries, axis=1)
        self._targets = self._queries @ tree.directions / norms[:, None]
        self._scales = norms * tree.longest
        self._horizons = np.full(len(queries), np.inf)
        self._scores = np.full((len(queries), k), -np.inf)
        self._ids = np.zeros((len(queries), k), np.int64)

    def run(self) -> pa.Table:
        """Search the tree and return each query's top ``k`` matches, one row per match."""
        leaves = self._tree.leaves
        points = self._tree.points
        leaf_distances = np.column_stack(
            [_squared_distances_to_box(self._targets, points[leaf]) for leaf in leaves]
        )
        leaf_order = np.argsort(leaf_distances, axis=1, kind="stable")
        leaf_distances = np.take_along_axis(leaf_distances, leaf_order, axis=1)
        # Advance all queries together, doubling the leaves per round, so each leaf read serves many queries.
        num_visited = 0
        while num_visited < len(leaves):
            query_idx, offset = np.nonzero(
                leaf_distances[:, num_visited : 2 * num_visited + 1]
                <= self._horizons[:, None]
            )
            leaf = leaf_order[query_idx, num_visited + offset]
            by_leaf = np.argsort(leaf, kind="stable")
            for group in np.split(by_leaf, run_offsets(leaf[by_leaf]))[1:-1]:
                self._verify(query_idx[group], leaves[leaf[group[0]]])
            num_visited = 2 * num_visited + 1
        query_idx, rank = np.nonzero(self._scores > -np.inf)
        return pa.table(
            {
                "query_id": self._query_ids[query_idx],
                "vec_id": self._ids[query_idx, rank],
                "score": self._scores[query_idx, rank],
            }
        )

    def _verify(self, query_indices: np.ndarray, leaf: np.ndarray) -> None:
        """Score the leaf's vectors within each query's pruning threshold, then update the top k and the thresholds."""
        targets = self._targets[query_indices]
        points = self._tree.points[leaf]
        leaf_ids = self._tree.ids[leaf]
        squared_distances = (
            (targets**2).sum(axis=1)[:, None]
            - 2 * targets @ points.T
            + (points**2).sum(axis=1)
        )
        is_candidate = (squared_distances <= self._horizons[query_indices, None]) & (
            self._query_ids[query_indices, None] != leaf_ids
        )
        query_pos, vector_pos = np.nonzero(is_candidate)
        scores = np.full(is_candidate.shape, -np.inf)
        for chunk in _iter_slices(
            len(query_pos), max(ELEMENTS_PER_STEP // self._queries.shape[1], 1)
        ):
            pairs = (
                self._queries[query_indices[query_pos[chunk]]],
                self._tree.vectors[leaf[vector_pos[chunk]]],
            )
            scores[query_pos[chunk], vector_pos[chunk]] = np.einsum("ij,ij->i", *pairs)

        needs_update = scores.max(axis=1) >= self._scores[query_indices, -1]
        query_indices = query_indices[needs_update]
        scores = np.hstack((self._scores[query_indices], scores[needs_update]))
        ids = np.hstack(
            (self._ids[query_indices], np.tile(leaf_ids, (len(query_indices), 1)))
        )
        top_k = _top_k_indices(scores, ids, self._k)
        self._scores[query_indices], self._ids[query_indices] = (
            np.take_along_axis(values, top_k, axis=1) for values in (scores, ids)
        )
        # The epsilon keeps ties with the k-th result within the threshold despite rounding error.
        self._horizons[query_indices] = self._stretch * (
            2 - 2 * self._scores[query_indices, -1] / self._scales[query_indices] + 1e-9
        )


def _to_ids_and_matrix(vectors: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    values = vectors["embedding"].combine_chunks().flatten().to_numpy()
    return vectors["vec_id"].to_numpy(), values.astype(np.float64, copy=False).reshape(
        len(vectors), -1
    )


def _iter_slices(count: int, step: int) -> Iterator[slice]:
    return (slice(start, start + step) for start in range(0, count, step))


def _top_k_indices(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Return the column indices of each row's top ``k`` scores, ordered by descending score, then ascending id."""
    row, column = np.nonzero(scores >= np.partition(scores, -k, axis=1)[:, [-k]])
    sorted_columns = column[np.lexsort((ids[row, column], -scores[row, column], row))]
    return sorted_columns[run_offsets(row)[:-1, None] + np.arange(k)]


def _build_kd_leaves(points: np.ndarray, indices: np.ndarray) -> list[np.ndarray]:
    """Build kd-tree leaves by recursively splitting at the median of the axis with the largest range."""
    if len(indices) <= LEAF_ROWS:
        return [indices]
    split_axis = np.ptp(points[indices], axis=0).argmax()
    halves = np.array_split(
        indices[np.argsort(points[indices, split_axis], kind="stable")], 2
    )
    return [leaf for half in halves for leaf in _build_kd_leaves(points, half)]


def _squared_distances_to_box(targets: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Return the squared distance from each target to the bounding box of ``points``."""
    return ((targets - targets.clip(points.min(axis=0), points.max(axis=0))) ** 2).sum(
        axis=1
    )
