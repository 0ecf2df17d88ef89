import collections
import zlib

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from skilltide.llm.queries import shard_manifest
from skilltide.llm.sharding import assign_shards, shuffled_position, write_shards
from tests.llm.corpora import EDGE_CASE_ROWS, index_by_doc_id, documents


def test_shuffled_position_permutes_every_range(spark):
    totals_df = spark.createDataFrame(
        [(total,) for total in [*range(1, 70), 1000, 10_001]], "total long"
    )
    numbers_df = totals_df.selectExpr(
        "total", "explode(sequence(0, total - 1)) AS number"
    )
    positions = collections.defaultdict(list)
    for total, position in numbers_df.select(
        "total", shuffled_position(F.col("number"), F.col("total"), 7)
    ).collect():
        positions[total].append(position)
    assert all(
        sorted(permutation) == list(range(total))
        for total, permutation in positions.items()
    )
    assert sum(position < 5000 for position in positions[10_001][:5000]) in range(
        2350, 2650
    )


def test_shard_assignment_depends_on_seed_but_not_partitioning(spark):
    df = spark.range(1003).toDF("doc_id")
    assignments = index_by_doc_id(assign_shards(df, 16), "shard", "slot")
    assert sorted(assignments.values()) == sorted(
        (position % 16, position // 16) for position in range(1003)
    )
    other_session = spark.newSession()
    other_session.conf.set("spark.sql.shuffle.partitions", "37")
    assert (
        index_by_doc_id(
            assign_shards(other_session.range(1003).toDF("doc_id").repartition(5), 16),
            "shard",
            "slot",
        )
        == assignments
    )
    assert (
        index_by_doc_id(assign_shards(df, 16, seed=1), "shard", "slot") != assignments
    )


def test_assigns_all_edge_case_rows_and_overwrites_colliding_columns(spark):
    result = assign_shards(
        documents(
            spark,
            [*EDGE_CASE_ROWS, (6, "x" * 3_000_000)],
            shard="old",
            total="t",
            row="r",
        ),
        4,
    )
    assert result.columns == [
        "doc_id",
        "text",
        "shard",
        "total",
        "row",
        "row_number",
        "slot",
    ]
    assert sorted(result.selectExpr("slot * 4 + shard", "total").collect()) == [
        (position, "t") for position in range(9)
    ]
    assert assign_shards(documents(spark, []), 4).collect() == []


def test_duplicate_key_assignment_is_independent_of_input_order(spark):
    forward_rows, reversed_rows = (
        assign_shards(documents(spark, rows), 4).collect()
        for rows in (EDGE_CASE_ROWS, EDGE_CASE_ROWS[::-1])
    )
    assert set(forward_rows) == set(reversed_rows)


def test_written_shards_are_sorted_by_slot(spark, tmp_path):
    write_shards(
        assign_shards(spark.range(100).toDF("doc_id"), 3), str(tmp_path / "shards")
    )
    files = sorted((tmp_path / "shards" / "shard=1").glob("*.parquet"))
    assert [
        slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
    ] == list(range(33))


def test_manifest_reports_size_and_checksum_without_python_udfs(spark, tmp_path):
    documents(spark, {1: None, 2: "é"}).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    manifest_df = shard_manifest(spark, str(tmp_path))
    assert index_by_doc_id(manifest_df, "size", "text_crc32", "law", "grown_shard") == {
        1: (1, 0, "rows", None),
        2: (3, zlib.crc32("é".encode()), "rows", None),
    }
    plan = manifest_df._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan
