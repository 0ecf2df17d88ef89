"""Test that new, replayed and late-arriving batches in any directory layout never lose, duplicate or revert rows."""

import logging
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from skilltide.board.queries import board_summary
from skilltide.lake import copied_table_spec
from skilltide.plans.run_log import Job, RunLog, read_run_history, get_unfinished_jobs
from skilltide.repos.queries import repos_silver_load
from skilltide.streaming.queries import trends_stream_upsert
from skilltide.trends.queries import trends_bronze_append, trends_silver_load
from skilltide.warehouse.facts import JOB_DETAILS
from skilltide.warehouse.queries import gold_warehouse_build
from tests.support import (
    add_parquet_file,
    at,
    make_dataframe,
    create_input_folder,
    collect_sorted_tuples,
)

DAY, FETCHED = date(2024, 1, 5), at("2024-02-01")


@pytest.fixture
def delivery(spark, tmp_path_factory, small_dir):
    return lambda **tables: create_input_folder(
        tmp_path_factory.mktemp("delivery"), small_dir, **tables
    )


def make_trend_point(keyword, country="DE", collected_at=FETCHED):
    return keyword, country, DAY, 5, False, collected_at


@pytest.mark.parametrize(
    "query", [trends_silver_load, trends_stream_upsert, trends_bronze_append]
)
def test_loads_top_level_nested_and_partitioned_files_together(
    spark, tmp_path, query, caplog
):
    input_dir = tmp_path / "keyword=outside"
    add_parquet_file(
        input_dir, "trend_points", [make_trend_point("loose"), make_trend_point(None)]
    )
    add_parquet_file(
        input_dir, "trend_points", [make_trend_point("beside")], below="year=2024"
    )
    partitioned_df = make_dataframe(
        spark,
        "trend_points",
        [make_trend_point("c++ & c#/100%"), make_trend_point(None)],
    )
    partitioned_df.write.partitionBy("country", "keyword").parquet(
        f"{input_dir}/trend_points.parquet/run[1]"
    )
    with caplog.at_level(logging.WARNING):
        assert collect_sorted_tuples(query(spark, str(input_dir)), "keyword") == [
            ("beside",),
            ("c++ & c#/100%",),
            ("loose",),
        ]
    assert "skipped_files" not in caplog.text


def test_corrupt_lake_file_is_skipped_and_reported(spark, lake):
    bronze = lake.table(copied_table_spec("trend_points"))
    bronze.append(
        make_dataframe(spark, "trend_points", [make_trend_point("lost")]).coalesce(1)
    )
    (corrupt_file,) = Path(bronze.path).rglob("part-*.parquet")
    bronze.append(
        make_dataframe(spark, "trend_points", [make_trend_point("kept")]).coalesce(1)
    )
    # Simulate file corruption.
    corrupt_file.write_text("this is not a Parquet file")
    assert collect_sorted_tuples(
        trends_silver_load(spark, lake.path, lake.path), "keyword"
    ) == [("kept",)]
    (skipped_file,) = pq.read_table(f"{lake.path}/reports/trend_points_skipped_files")[
        "file"
    ].to_pylist()
    assert skipped_file.endswith(corrupt_file.name)


def test_new_trend_files_in_existing_directory_are_ingested_exactly_once(
    spark, delivery, lake
):
    input_dir = delivery(trend_points=[make_trend_point("first")])
    trends_bronze_append(spark, input_dir, lake.path)
    add_parquet_file(
        input_dir,
        "trend_points",
        [
            make_trend_point("new"),
            make_trend_point("late", collected_at=at("2023-01-01")),
        ],
    )
    for cutoffs in (["2024-07-01"], ["2023-06-01", "2024-01-15"]):
        bronze_df = trends_bronze_append(spark, input_dir, lake.path, cutoffs)
        assert collect_sorted_tuples(bronze_df, "keyword") == [
            ("first",),
            ("late",),
            ("new",),
        ]


def test_late_repo_snapshot_does_not_overwrite_newer_data(spark, delivery, lake):
    first = ("2024-06-01", 7, 7)
    newer = ("2024-12-01", 900, 900)
    late = ("2023-01-01", 5, 900)
    for collected_at, stars, expected in (first, newer, newer, late):
        input_dir = delivery(
            repo_snapshots=[
                {"repo_id": 1, "stars_count": stars, "collected_at": collected_at}
            ]
        )
        assert collect_sorted_tuples(
            repos_silver_load(spark, input_dir, lake.path), "stars_count"
        ) == [(expected,)]


def test_run_log_tracks_running_and_interrupted_jobs(lake):
    def make_job(name, run):
        return Job(f"silver/{name}", "bronze", lambda: 3, run, lambda: 2)

    def assert_logged_as_running():
        assert collect_sorted_tuples(read_run_history(lake)) == [
            (1, "silver", "good", "RUNNING", 3, None, False, False)
        ]
        return 1

    def raise_interrupt():
        raise KeyboardInterrupt

    first_run = RunLog(lake)
    assert [
        first_run.attempt(make_job("good", assert_logged_as_running)),
        first_run.attempt(make_job("bad", lambda: 1 // 0)),
    ] == [True, False]
    with pytest.raises(KeyboardInterrupt):
        first_run.attempt(make_job("cut", raise_interrupt))
    assert get_unfinished_jobs(lake) == {"silver/bad", "silver/cut"}
    RunLog(lake).attempt(make_job("cut", lambda: 1))
    assert get_unfinished_jobs(lake) == {"silver/bad"}
    assert collect_sorted_tuples(
        read_run_history(lake).drop("layer", "input_lines")
    ) == [
        (1, "bad", "ERROR", None, True, True),
        (1, "cut", "RUNNING", None, False, False),
        (1, "good", "SUCCESS", 2, True, False),
        (2, "cut", "SUCCESS", 2, True, False),
    ]
