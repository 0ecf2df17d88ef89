"""Test each report against hand-computed results on small silver datasets with ties, nulls and boundary values."""

from datetime import date
from decimal import Decimal

import pytest
from skilltide.registry import get_entry_points
from tests.support import at, create_input_folder, collect_sorted_tuples

NEW_YEAR = date(2024, 1, 1)
JAN_31 = date(2024, 1, 31)
FEB_1 = date(2024, 2, 1)
MAR_1 = date(2024, 3, 1)
BEFORE_MIDNIGHT = at("2024-01-31T23:30")
AFTER_MIDNIGHT = at("2024-02-01T00:30")
NEXT_DAY = at("2024-02-02")
LOW = Decimal("10.00")
MIDDLE = Decimal("20.25")
HIGH = Decimal("30.50")
TOP = Decimal("1000.00")

SILVER_TABLES = {
    "trends_silver": (
        ("point_date", "keyword", "country_code", "search_frequency"),
        (NEW_YEAR, "go", "DE", 80),
        (NEW_YEAR, "go", "DE", 0),
        (JAN_31, "go", "FR", 10),
        (FEB_1, "c", "DE", 40),
        (date(2023, 12, 31), "c", "FR", 70),
    ),
    "salary_silver": (
        ("point_date", "job_title", "country_code", "average_salary"),
        (NEW_YEAR, "b", "DE", LOW),
        (MAR_1, "c", "FR", TOP),
        (NEW_YEAR, "b", "DE", HIGH),
        (FEB_1, "a", "FR", MIDDLE),
    ),
    "salary_dispersion": (
        ("point_date", "job_title", "country_code", "salary_range", "job_count"),
        (NEW_YEAR, "a", "DE", "5", 99),
        *[
            (FEB_1, "a", "DE", bound, count)
            for bound, count in [("9", 2), ("09", 1), ("10", 3), ("20", 0), ("100", 3)]
        ],
        (MAR_1, "a", "DE", "1e3", 7),
        (FEB_1, "a", "FR", "10", 0),
    ),
    "repos_silver": (
        (
            "repo_id",
            "technology",
            "stars_count",
            "forks_count",
            "popularity_score",
            "activity_level",
            "created_at",
        ),
        (1, "", 10, 1, 12.0, "low", BEFORE_MIDNIGHT),
        (2, "go", 10, 5, 20.0, "low", AFTER_MIDNIGHT),
        (3, "go", 1, 0, 1.0, "high", NEXT_DAY),
    ),
    "survey_silver": (
        (
            "survey_year",
            "country",
            "primary_role",
            "salary_usd",
            "salary_range",
            "technologies_used",
        )
        + ("primary_language", "data_quality_score"),
        (2023, "Spain", "Dev", Decimal(10_000), "under_50k", "Go;Go;C", "Go", 100),
        (2024, "spain", "dev", Decimal(30_000), "under_50k", "c", "", 80),
        (2024, "", "", Decimal(50_000), "50k_80k", None, "C", 90),
    ),
    "board_silver": (
        (
            "url",
            "company",
            "country_code",
            "technologies",
            "primary_technology",
            "tech_count",
            "job_type",
        )
        + ("category", "processed_at", "data_quality_score"),
        ("u1", "Acme", "DE", "go", "go", 1, "senior", "it", BEFORE_MIDNIGHT, 100),
        (
            "u2",
            "ACME",
            "unknown",
            "c,go,unknown",
            "c",
            3,
            "junior",
            "it",
            AFTER_MIDNIGHT,
            80,
        ),
        ("u3", "Ácme", "DE", "c,go", "c", 2, "senior", "", NEXT_DAY, 60),
    ),
    "remote_silver": (
        (
            "job_id",
            "job_title",
            "company_name",
            "country_code",
            "job_level_standardized",
            "job_type_standardized",
        )
        + (
            "salary_min",
            "salary_max",
            "salary_avg",
            "has_salary_info",
            "processed_date",
            "job_tags",
        ),
        (
            "1",
            "Dev",
            "X",
            "de",
            "Senior",
            "Full-time",
            2e4,
            4e4,
            3e4,
            True,
            BEFORE_MIDNIGHT,
            [" C", "c", None, "JS"],
        ),
        (
            "3",
            None,
            "x",
            "unknown",
            "Senior",
            "Contract",
            None,
            None,
            None,
            False,
            NEXT_DAY,
            [""],
        ),
        (
            "2",
            "dev",
            None,
            "de",
            "Junior",
            "Full-time",
            5e3,
            None,
            None,
            True,
            AFTER_MIDNIGHT,
            None,
        ),
    ),
}


def jobs(*counts):
    return [
        {"label": label, "jobs": count}
        for label, count in zip(counts[::2], counts[1::2])
    ]


def test_unfinished_runs_are_listed_but_not_counted(spark, small_dir, tmp_path):
    columns = (
        "log_id",
        "script_name",
        "run_status",
        "execution_time_seconds",
        "input_lines",
        "created_at",
    )
    runs = [
        (1, "load", "SUCCESS", 2.0, 10, NEXT_DAY),
        (2, "load", "ERROR", float("nan"), None, AFTER_MIDNIGHT),
        (3, "load", "RUNNING", 50.0, 50, AFTER_MIDNIGHT),
        (4, "Load", "CANCELLED", 5.0, 5, BEFORE_MIDNIGHT),
        (5, "export", None, 50.0, 50, BEFORE_MIDNIGHT),
    ]
    input_dir = create_input_folder(
        tmp_path, small_dir, run_logs=[dict(zip(columns, run)) for run in runs]
    )
    assert collect_sorted_tuples(
        get_entry_points()["run_log_stats"](spark, input_dir)
    ) == [
        ("overall", "all", 3, 1, 1, 3.5, 15, None, 7.5, None),
        ("script", "Load", 1, 0, 0, 5.0, 5, None, 5.0, None),
        ("script", "load", 2, 1, 1, 2.0, 10, None, 10.0, None),
    ]
    latest_df = get_entry_points()["run_log_latest"](spark, input_dir, limit=4)
    assert collect_sorted_tuples(latest_df, "rank_no", "log_id") == [
        (1, 1),
        (2, 3),
        (3, 2),
        (4, 5),
    ]


def test_sparse_row_audit_treats_null_and_nan_as_missing_but_not_strings(
    spark, small_dir, tmp_path
):
    input_dir = create_input_folder(
        tmp_path,
        small_dir,
        trend_points=[
            {"keyword": "", "country": "nan"},
            {"keyword": "go"},
            {"keyword": "go"},
        ],
        salary_history=[{"keyword": " "}, {"average_salary": float("nan")}],
    )
    assert collect_sorted_tuples(
        get_entry_points()["sparse_row_audit"](spark, input_dir)
    ) == [
        ("salary_history", 3, 1, True),
        ("salary_history", 4, 1, False),
        ("trend_points", 2, 1, True),
        ("trend_points", 3, 2, False),
    ]
