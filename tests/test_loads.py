"""Tests for incremental ingest and silver loads into a lake with existing data."""

import logging
from datetime import date

import pytest

from skilltide.board.queries import board_incremental_insert
from skilltide.remote.silver import clean_jobs
from skilltide.repos.queries import repos_incremental_upsert, repos_silver_load
from skilltide.trends.queries import trends_bronze_append
from skilltide.warehouse.queries import gold_company_refresh
from tests.support import (
    assert_matches_reference_sql,
    assert_same_rows,
    at,
    make_dataframe,
    create_input_folder,
    collect_dicts,
    stopped_at_commit,
    collect_sorted_tuples,
)


@pytest.fixture
def delivery(spark, tmp_path_factory, small_dir):
    return lambda **tables: create_input_folder(
        tmp_path_factory.mktemp("delivery"), small_dir, **tables
    )


@pytest.mark.parametrize("query", [repos_incremental_upsert, board_incremental_insert])
def test_interrupted_load_matches_reference_after_rerun(spark, query, small_dir, lake):
    with stopped_at_commit(3):
        query(spark, small_dir, lake.path)
    assert_matches_reference_sql(
        query(spark, small_dir, lake.path), small_dir, query.__name__
    )


def test_company_ids_are_stable_across_loads_and_reruns(spark, small_dir, lake):
    companies = collect_dicts(
        gold_company_refresh(spark, small_dir, lake.path, cuts=["2023-03-01"])
    )
    assert {company["load_no"] for company in companies} == {1, 2}
    assert all(
        row["first_id"] == (row["id_company"] if row["load_no"] == 1 else None)
        for row in companies
    )
    assert_same_rows(
        collect_dicts(
            gold_company_refresh(spark, small_dir, lake.path, cuts=["2023-03-01"])
        ),
        companies,
    )


def test_trend_runs_are_appended_exactly_once_and_partitioned_by_day(
    spark, delivery, lake
):
    point_date = date(2024, 6, 5)
    input_dir = delivery(
        trend_points=[
            ("Go ", "de", point_date, None, None, at(collected_at))
            for collected_at in ("2024-06-30", "2024-07-01")
        ]
    )
    with stopped_at_commit(2):
        trends_bronze_append(spark, input_dir, lake.path)
    bronze_df = trends_bronze_append(spark, input_dir, lake.path)
    assert collect_sorted_tuples(bronze_df, "keyword", "collected_at") == [
        ("Go ", at("2024-06-30")),
        ("Go ", at("2024-07-01")),
    ]
    assert all(
        "point_year=2024/point_month=6/point_day=5" in file
        for file in bronze_df.inputFiles()
    )


def test_job_deduplication_breaks_ties_deterministically(spark, rules):
    versions = [
        {"job_id": 1, "fetched_at": at("2024-01-01"), "job_title": title}
        for title in ("one", "other")
    ]
    titles = [
        collect_sorted_tuples(
            clean_jobs(
                make_dataframe(spark, "remote_postings", rows), rules, settle_ties=True
            ),
            "job_title",
        )
        for rows in (versions, versions[::-1])
    ]
    assert titles[0] == titles[1] and len(titles[0]) == 1
