import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from skilltide.llm import neighbours
from skilltide.llm.neighbours import chi_square_quantile, find_nearest_neighbours
from skilltide.llm.queries import embedding_neighbours

SCHEMA = "vec_id long, embedding array<float>"


def compute_recall(result, vectors, k):
    """Return recall@k against the exact nearest neighbours. Also validate every score and rank."""
    neighbours_by_query = {}
    for row in result.orderBy("query_id", "rank").collect():
        assert row.score == pytest.approx(
            vectors[row.query_id] @ vectors[row.vec_id], rel=1e-12
        )
        neighbours_by_query.setdefault(row.query_id, []).append(
            (-row.score, row.vec_id)
        )
    assert neighbours_by_query.keys() == set(range(0, len(vectors), 20))
    hits = 0
    for query_id, ranked in neighbours_by_query.items():
        assert len(set(ranked)) == k and ranked == sorted(ranked)
        scores = (vectors * vectors[query_id]).sum(axis=1)
        scores[query_id] = -np.inf
        hits += len(
            {vec_id for _, vec_id in ranked}
            & set(np.argsort(-scores, kind="stable")[:k])
        )
    return hits / (k * len(neighbours_by_query))


def test_query_meets_recall_target(spark, large_dir):
    table = pq.read_table(f"{large_dir}/embeddings.parquet").sort_by("vec_id")
    assert (
        compute_recall(
            embedding_neighbours(spark, large_dir),
            np.array(table["embedding"].to_pylist()),
            20,
        )
        >= 0.95
    )


def test_recall_across_shards_with_varying_norms_and_skewed_data(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "SHARD_NUMBERS", 1 << 17)
    rng = np.random.default_rng(0)
    vectors = rng.standard_normal((6000, 10)) * rng.lognormal(0, 0.3, (6000, 1))
    vectors[::3] = vectors[0]
    df = spark.createDataFrame(
        pa.table({"vec_id": np.arange(6000), "embedding": vectors.tolist()})
    )
    assert (
        compute_recall(
            find_nearest_neighbours(df, df.filter("vec_id % 20 = 0"), k=5), vectors, 5
        )
        >= 0.95
    )


def test_results_are_independent_of_block_size_and_storage_precision(
    spark, monkeypatch
):
    vectors = np.random.default_rng(1).standard_normal((1500, 24)).astype(np.float32)
    float_df = spark.createDataFrame(
        pa.table({"vec_id": np.arange(1500), "embedding": list(vectors)})
    )
    double_df = float_df.selectExpr(
        "vec_id", "CAST(embedding AS array<double>) AS embedding"
    )
    single_block_rows = sorted(
        find_nearest_neighbours(
            double_df, double_df.filter("vec_id < 200"), k=5
        ).collect()
    )
    monkeypatch.setattr(neighbours, "QUERIES_PER_SEARCH", 7)
    assert (
        sorted(
            find_nearest_neighbours(
                float_df, float_df.filter("vec_id < 200"), k=5
            ).collect()
        )
        == single_block_rows
    )


def test_large_index_is_replicated_only_for_full_blocks():
    shard_size = neighbours.SHARD_NUMBERS
    assert neighbours._plan_partitions(
        2000 * shard_size, 100 * shard_size, tasks=4000
    ) == {"shard": 2000, "block": 100}
    assert neighbours._plan_partitions(20 * shard_size, shard_size, tasks=200) == {
        "shard": 20,
        "block": 10,
    }


def test_handles_invalid_vectors_ties_and_column_name_collisions(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ]
    rows = [
        (0, [1.0, 0.0]),
        (2, [2.0, 5.0]),
        (1, [2.0, -1.0]),
        (1, [2.0, -1.0]),
        (3, [-1.0, 0.0]),
        (3, [-2.0, 0.0]),
    ]
    rows += [(4, [9.0]), (None, [9.0, 9.0]), *enumerate(invalid_vectors, 10)]
    df = spark.createDataFrame(rows, SCHEMA).selectExpr(
        "*", "'s' AS score", "'s' AS shard"
    )
    result = find_nearest_neighbours(df, df.filter("vec_id = 0 OR vec_id > 3"))
    assert sorted(result.collect()) == [(0, 1, 1, 2.0), (0, 2, 2, 2.0), (0, 3, 3, -1.0)]
    assert find_nearest_neighbours(df.limit(0), df).collect() == []


def test_chi_square_quantile_matches_published_tables():
    assert chi_square_quantile(0.95, 12) == pytest.approx(21.026, abs=1e-3)
    assert chi_square_quantile(0.99, 2) == pytest.approx(9.210, abs=1e-3)
