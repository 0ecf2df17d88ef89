"""Test table storage and reads from input directories."""

from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from skilltide.lake import DataFolder
from skilltide.operators import merge
from skilltide.sources import tables
from skilltide.sources.files import Folder
from skilltide.sources.partitioning import (
    Partitioning,
    partition_by_month,
    partition_by_run,
)
from skilltide.sources.rules import MAX_RULES, Rules
from skilltide.sources.tables import TableSpec
from skilltide.trends.queries import trends_silver_load, trends_summary
from tests.support import add_parquet_file, at, make_dataframe, collect_sorted_tuples

SCHEMA = "day date, value int"
DAILY_SPEC = TableSpec(
    "silver", "daily", SCHEMA, keys=("day",), partitioning=partition_by_month("day")
)
RUNS_SPEC = TableSpec(
    "bronze",
    "runs",
    "run_id bigint",
    keys=("run_id",),
    partitioning=partition_by_run("run_id"),
)
JANUARY = date(2024, 1, 5)
FEBRUARY = date(2024, 2, 5)
NOVEMBER = date(2023, 11, 5)
TREND_POINT_ROW = ("python", "DE", JANUARY, 5, False, at("2024-02-01"))


@pytest.fixture
def table(spark, lake):
    daily_table = lake.table(DAILY_SPEC)
    daily_table.overwrite(make_dataframe(spark, SCHEMA, [(JANUARY, 1), (FEBRUARY, 2)]))
    return daily_table


def test_missing_table_reads_as_empty_and_is_not_created_by_empty_batch(spark, lake):
    table = lake.table(DAILY_SPEC)
    assert table.append(make_dataframe(spark, SCHEMA, [])) == 0
    assert (table.exists(), table.unused_folders()) == (False, [])
    assert (table.read().dtypes, table.read().count()) == (
        [("day", "date"), ("value", "int")],
        0,
    )


def test_write_drops_extra_columns_and_casts_to_table_schema(spark, table):
    table.overwrite(
        make_dataframe(
            spark, "extra string, value bigint, day date", [("x", 7, JANUARY)]
        )
    )
    (file,) = table.read().inputFiles()
    assert spark.read.parquet(file).dtypes == [("day", "date"), ("value", "int")]


def test_append_is_idempotent_per_batch_id(spark, table):
    batch_df = make_dataframe(spark, SCHEMA, [(JANUARY, 1)])
    assert [table.append(batch_df, batch_id) for batch_id in ("a", "a", "b")] == [
        1,
        0,
        1,
    ]
    assert table.read().count() == 4


def test_insert_preserves_existing_rows_and_files(spark, table):
    original_files = set(table.read().inputFiles())
    assert (
        table.insert_new(make_dataframe(spark, SCHEMA, [(JANUARY, 9), (NOVEMBER, 3)]))
        == 1
    )
    assert collect_sorted_tuples(table.read()) == [
        (NOVEMBER, 3),
        (JANUARY, 1),
        (FEBRUARY, 2),
    ]
    assert original_files < set(table.read().inputFiles())


def test_insert_checkpoints_only_matched_keys(spark, table, checkpointed):
    assert (
        table.insert_new(make_dataframe(spark, SCHEMA, [(JANUARY, 9), (NOVEMBER, 3)]))
        == 1
    )
    assert [collect_sorted_tuples(df) for df in checkpointed] == [[(JANUARY,)]]


@pytest.mark.parametrize("limit", [0, 1_000])
def test_small_and_large_inserts_keep_duplicate_and_null_keys_and_clean_up_staging(
    spark, table, monkeypatch, limit
):
    monkeypatch.setattr(merge, "SMALL_BATCH_ROWS", limit)
    monkeypatch.setattr(tables, "BROADCAST_BYTES", limit)
    new_year = date(2024, 1, 1)
    assert table.insert_new(make_dataframe(spark, SCHEMA, [(JANUARY, 8)])) == 0
    assert (
        table.insert_new(make_dataframe(spark, SCHEMA, [(new_year, 3), (new_year, 3)]))
        == 2
    )
    assert (
        table.insert_new(
            make_dataframe(spark, SCHEMA, [(new_year, 9), (NOVEMBER, 4), (None, 5)])
        )
        == 2
    )
    assert collect_sorted_tuples(table.read()) == [
        (NOVEMBER, 4),
        (new_year, 3),
        (new_year, 3),
        (JANUARY, 1),
        (FEBRUARY, 2),
        (None, 5),
    ]
    assert table.unused_folders() == []


def test_prepartitioned_rows_are_written_without_shuffle(spark, table):
    df = spark.range(12, numPartitions=4).selectExpr(
        "make_date(2024, int(id % 3) + 1, 1) AS day", "int(id) AS value"
    )
    staged_df = table.read_draft(
        table.draft(df, arranged=F.expr("nullif(month(day), 3) = 1"))
    )
    assert collect_sorted_tuples(staged_df) == collect_sorted_tuples(df)
    partition_dirs = [Path(file).parent.name for file in staged_df.inputFiles()]
    assert [
        partition_dirs.count(f"year_month=20240{month}") for month in (1, 2, 3)
    ] == [4, 1, 1]


def test_upsert_rewrites_only_affected_partitions(spark, table):
    original_files = set(table.read().inputFiles())
    table.upsert(make_dataframe(spark, SCHEMA, [(JANUARY, 9), (NOVEMBER, 3)]))
    table.upsert(make_dataframe(spark, SCHEMA, [(NOVEMBER, 4)]))
    assert collect_sorted_tuples(table.read()) == [
        (NOVEMBER, 4),
        (JANUARY, 9),
        (FEBRUARY, 2),
    ]
    (unchanged_file,) = original_files & set(table.read().inputFiles())
    assert "year_month=202402" in unchanged_file
    assert collect_sorted_tuples(table.read_last_partition()) == [(FEBRUARY, 2)]


def test_run_partition_count_is_bounded(spark, lake):
    table = lake.table(RUNS_SPEC)
    partition_counts = []
    for run_count in (1_024, 4_096):
        assert table.overwrite(spark.range(run_count).toDF("run_id")) == run_count
        partition_counts.append(
            len({Path(file).parent for file in table.read().inputFiles()})
        )
    assert partition_counts[0] == partition_counts[1]
    assert table.insert_new(spark.range(4_090, 4_100).toDF("run_id")) == 4


def test_insert_skips_runs_stored_with_unbounded_partitioning(spark, lake):
    unbounded_spec = replace(
        RUNS_SPEC, partitioning=Partitioning({"run_range": "run_id div 32"})
    )
    lake.table(unbounded_spec).overwrite(
        make_dataframe(spark, RUNS_SPEC.schema, [(-40,), (5,), (5_000,)])
    )
    assert (
        lake.table(RUNS_SPEC).insert_new(
            make_dataframe(spark, RUNS_SPEC.schema, [(-40,), (5_000,), (5_001,)])
        )
        == 1
    )
    assert collect_sorted_tuples(lake.read(RUNS_SPEC)) == [
        (-40,),
        (5,),
        (5_000,),
        (5_001,),
    ]


def test_empty_batch_is_noop_except_for_overwrite(spark, table):
    empty_df = make_dataframe(spark, SCHEMA, [])
    assert (
        table.upsert(empty_df),
        table.insert_new(empty_df),
        table.overwrite_unless_empty(empty_df),
    ) == (0, 0, 0)
    assert table.read().count() == 2
    table.overwrite(empty_df)
    assert table.exists() and table.read().count() == 0


def test_failed_and_uncommitted_writes_are_not_visible_to_readers(spark, table):
    failing_df = spark.range(4, numPartitions=4).select(
        F.lit(JANUARY).alias("day"), F.expr("1 div (id - 3) AS value")
    )
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        table.overwrite(failing_df)
    staged_write = table.draft(make_dataframe(spark, SCHEMA, [(NOVEMBER, 3)]))
    assert collect_sorted_tuples(table.read()) == [(JANUARY, 1), (FEBRUARY, 2)]
    assert f"{table.path}/{staged_write.folders[0]}" in table.unused_folders()


def test_reader_keeps_snapshot_after_overwrite(table):
    snapshot_df = table.read()
    table.overwrite(snapshot_df.withColumn("value", F.lit(0)))
    assert (
        collect_sorted_tuples(snapshot_df, "value"),
        collect_sorted_tuples(table.read(), "value"),
    ) == ([(1,), (2,)], [(0,), (0,)])


def test_create_text_raises_if_file_exists(spark, tmp_path):
    folder = Folder(spark, tmp_path)
    folder.create_text("note.json", "é")
    with pytest.raises(FileExistsError):
        folder.create_text("note.json", "other")
    assert folder.read_text("note.json") == "é"


def test_loads_read_recursively_and_skip_corrupt_files_but_reports_fail(
    spark, tmp_path
):
    add_parquet_file(tmp_path, "trend_points", [TREND_POINT_ROW], below="DE/python")
    # Simulate a corrupt Parquet file.
    (tmp_path / "trend_points.parquet" / "DE" / "broken.parquet").write_text(
        "this is not a Parquet file"
    )
    assert collect_sorted_tuples(
        trends_silver_load(spark, tmp_path), "keyword", "search_frequency"
    ) == [("python", 5)]
    with pytest.raises(Exception, match="broken.parquet"):
        trends_summary(spark, tmp_path).collect()


def test_partition_discovery_populates_partition_columns(spark, tmp_path):
    make_dataframe(spark, "trend_points", [TREND_POINT_ROW]).write.partitionBy(
        "country"
    ).parquet(f"{tmp_path}/trend_points.parquet")
    assert collect_sorted_tuples(
        trends_silver_load(spark, tmp_path), "country_code"
    ) == [("DE",)]


def test_partition_discovery_excludes_columns_not_in_schema(spark, tmp_path):
    add_parquet_file(tmp_path, "trend_points", [TREND_POINT_ROW], below="delivery=7")
    assert collect_sorted_tuples(DataFolder(spark, tmp_path).read("trend_points")) == [
        TREND_POINT_ROW
    ]


def test_missing_bronze_table_loads_as_empty_but_missing_input_dir_raises(
    spark, tmp_path
):
    assert trends_silver_load(spark, tmp_path).count() == 0
    with pytest.raises(FileNotFoundError):
        trends_silver_load(spark, Path(tmp_path) / "typo")


def test_exceeding_max_rules_raises(spark):
    rules_df = spark.range(MAX_RULES + 1).selectExpr(
        "id AS rule_no", "'a' AS rule_set", "'b' AS term", "'c' AS mapped_to"
    )
    with pytest.raises(ValueError, match="cleaning rules"):
        Rules.from_table(rules_df)
