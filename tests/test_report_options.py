"""Tests for report parameters and edge cases that the sample data rarely covers."""

from datetime import date

import pytest

from skilltide.board import reports as board_reports
from skilltide.board.queries import board_by_company, board_time_series
from skilltide.board.silver import BOARD_SILVER
from skilltide.lake import DataFolder
from skilltide.remote import reports as remote_reports
from skilltide.remote.silver import REMOTE_SILVER
from skilltide.repos import reports as repos_reports
from skilltide.repos.queries import repos_most_popular, repos_time_series
from skilltide.repos.silver import REPOS_SILVER
from skilltide.salaries import reports as salary_reports
from skilltide.salaries.silver import SALARY_SILVER
from skilltide.survey import reports as survey_reports
from skilltide.survey.silver import SURVEY_SILVER
from skilltide.trends import reports as trend_reports
from skilltide.trends.queries import trends_time_series
from skilltide.trends.silver import TRENDS_SILVER
from skilltide.warehouse.queries import gold_activity_list_page, gold_jobs_filtered_list
from tests.support import make_dataframe, collect_sorted_tuples, run_reference_sql

POINT_SCHEMA = (
    "keyword string, country_code string, point_date date, search_frequency int"
)
FILTER_CASES = {
    "trends": (
        TRENDS_SILVER,
        trend_reports.FILTERS,
        dict(
            keyword="PY",
            country="fr",
            date_from="2023-01-01",
            date_to=date(2024, 6, 30),
            min_frequency=5,
        ),
        """keyword LIKE '%py%' AND country_code = 'FR' AND point_date BETWEEN '2023-01-01' AND '2024-06-30'
        AND search_frequency >= 5""",
    ),
    "salaries": (
        SALARY_SILVER,
        salary_reports.FILTERS,
        dict(title="IT", country="DE", min_quality=85),
        "job_title LIKE '%it%' AND country_code = 'DE'",
    ),
    "repos": (
        REPOS_SILVER,
        repos_reports.FILTERS,
        dict(
            search_type="Topic",
            activity_level="LOW",
            min_forks=1,
            max_forks=9,
            max_popularity="80.5",
        ),
        "search_type = 'topic' AND activity_level = 'low' AND forks_count BETWEEN 1 AND 9 AND popularity_score <= 80.5",
    ),
    "survey": (
        SURVEY_SILVER,
        survey_reports.FILTERS,
        dict(
            year=2023,
            country="united",
            education="MAST",
            language="a",
            salary_range="50k_80k",
        ),
        """survey_year = 2023 AND country ILIKE '%united%' AND education = 'master'
        AND primary_language ILIKE '%a%' AND salary_range = '50k_80k'""",
    ),
    "board": (
        BOARD_SILVER,
        board_reports.FILTERS,
        dict(
            title="e",
            title_category="DEV",
            company="a",
            location="berlin",
            job_type="Senior",
            category="_",
        ),
        """job_title ILIKE '%e%' AND job_title_category ILIKE '%dev%' AND company ILIKE '%a%'
        AND job_location ILIKE '%berlin%' AND job_type = 'senior' AND contains(category, '_')""",
    ),
    "remote": (
        REMOTE_SILVER,
        remote_reports.FILTERS,
        dict(
            company="A",
            job_level="senior",
            has_salary=True,
            min_salary=40_000,
            max_salary=120_000,
        ),
        "company_name ILIKE '%a%' AND job_level_standardized = 'Senior' AND salary_min >= 4e4 AND salary_max <= 12e4",
    ),
}


@pytest.mark.parametrize("source", FILTER_CASES)
def test_filters_match_equivalent_sql_predicates(spark, medium_dir, source):
    job, filters, values, predicate = FILTER_CASES[source]
    df = job.rows(DataFolder(spark, medium_dir))
    expected = collect_sorted_tuples(df.filter(predicate), *job.table.keys)
    assert (
        expected
        and collect_sorted_tuples(filters.apply(df, **values), *job.table.keys)
        == expected
    )


def test_trend_change_of_exactly_ten_percent_is_stable(spark):
    series = {
        "stable up": [10, 12, 10],
        "stable down": [10, 12, 6],
        "growing": [100, 111],
        "declining": [100, 101, 78],
        "unknown from the start": [9, 1, 9],
        "unknown from nothing": [0, 5],
    }
    rows = [
        (name, "DE", date(2024, 1, day), value)
        for name in series
        for day, value in enumerate(series[name], 1)
    ]
    directions = collect_sorted_tuples(
        trend_reports.analyze_keywords(make_dataframe(spark, POINT_SCHEMA, rows), 10),
        "keyword",
        "trend_direction",
    )
    assert directions == sorted((name, name.split()[0]) for name in series)


def test_date_from_filters_metrics_but_not_growth_baseline(spark):
    baseline_date = date(2024, 1, 1)
    recent_date = date(2024, 6, 1)
    rows = [
        ("go", "FR", baseline_date, 100),
        ("go", "DE", recent_date, 10),
        ("go", "IT", recent_date, 40),
        ("vue", "FR", baseline_date, 5),
    ]
    growth_df = trend_reports.compute_technology_growth(
        make_dataframe(spark, POINT_SCHEMA, rows), 10, date_from="2024-06-01"
    )
    assert collect_sorted_tuples(growth_df) == [
        ("go", "programming_languages", 25.0, -75.0, ["DE", "IT"], [recent_date])
    ]


def test_time_series_group_by_year_and_include_filter_value(spark, small_dir):
    assert collect_sorted_tuples(
        board_time_series(spark, small_dir, period="year"), "period_label"
    ) == [("2023",), ("2024",)]
    assert set(
        collect_sorted_tuples(
            repos_time_series(spark, small_dir, period="year", technology="Py"),
            "technology",
        )
    ) == {("Py",)}


@pytest.mark.parametrize(
    ("sort_by", "column"),
    [("quality", "avg_quality_score"), ("tech_diversity", "technology_count")],
)
def test_company_ranking_respects_sort_by(spark, small_dir, sort_by, column):
    all_companies = board_by_company(spark, small_dir, limit=1000).collect()
    expected = sorted(
        all_companies, key=lambda company: (-company[column], company.company)
    )[:3]
    assert (
        board_by_company(spark, small_dir, sort_by=sort_by, limit=3).collect()
        == expected
    )


def test_warehouse_lists_filter_on_dimensions(spark, small_dir):
    jobs = run_reference_sql(small_dir, "job_facts").to_pylist()
    expected = [
        job
        for job in jobs
        if job["country_code"] == "DE" and "a" in (job["company_key"] or "")
    ]
    actual = gold_jobs_filtered_list(
        spark, small_dir, country="de", company="A"
    ).collect()
    assert [job.date_key for job in actual] == sorted(
        (job["date_key"] for job in expected), reverse=True
    )
    activity = run_reference_sql(small_dir, "gold_fact_tech_activity").to_pylist()
    match_count = sum(
        row["date_key"].month == 1 and "o" in row["technology_key"] for row in activity
    )
    page_df = gold_activity_list_page(spark, small_dir, page=2, month=1, technology="O")
    assert (
        collect_sorted_tuples(page_df, "list_position", "total_matches")
        == [(index + 1, match_count) for index in range(match_count)][100:200]
    )


@pytest.mark.parametrize(
    ("query", "options"),
    [
        (trends_time_series, {"keyword": " "}),
        (trends_time_series, {"keyword": None}),
        (board_time_series, {"period": "week"}),
        (board_by_company, {"sort_by": "age"}),
        (repos_most_popular, {"sort_by": ["issues"]}),
    ],
)
def test_reports_reject_invalid_options(spark, small_dir, query, options):
    with pytest.raises(ValueError):
        query(spark, small_dir, **options)
