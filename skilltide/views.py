"""Saved views: list and time series queries with preset filters. They also serve as filter usage examples."""

from pyspark.sql import DataFrame, SparkSession

from skilltide.board.queries import board_paged_list
from skilltide.remote.queries import remote_filtered_list
from skilltide.repos.queries import repos_list_page
from skilltide.salaries.queries import salary_filtered_list
from skilltide.survey.queries import survey_filtered_list
from skilltide.trends.queries import trends_filtered_list, trends_time_series
from skilltide.warehouse.queries import gold_activity_list_page, gold_jobs_filtered_list


def python_search_interest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the search interest time series for Python, daily per country and monthly overall."""
    return trends_time_series(spark, data_dir, keyword="Python")


def german_search_interest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return search trend points for Germany from April 2022 to September 2024, latest first."""
    return trends_filtered_list(
        spark,
        data_dir,
        country="DE",
        date_from="2022-04-01",
        date_to="2024-09-30",
        min_frequency=0,
        max_frequency=100,
    )


def mid_range_salaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly job category salary points between 35,000 and 90,000, from January 2023 to June 2024."""
    date_range = {"date_from": "2023-01-01", "date_to": "2024-06-01"}
    return salary_filtered_list(
        spark,
        data_dir,
        title="-jobs",
        min_salary=35_000,
        max_salary=90_000,
        **date_range,
    )


def established_runner_up_repos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return page 2 (rows 101-200) of starred repositories created since 2009 with a high quality score."""
    return repos_list_page(
        spark,
        data_dir,
        page=2,
        min_stars=1,
        max_stars=100_000,
        created_from="2009-01-01",
        min_quality=75,
    )


def web_developers_with_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return high-quality 2022-2024 responses from front- and back-end developers using SQL on a typical salary."""
    range_filters = {
        "year_from": 2022,
        "year_to": 2024,
        "min_salary": 30_000,
        "max_salary": 200_000,
        "min_quality": 80,
    }
    return survey_filtered_list(
        spark, data_dir, role="end", technology="sql", **range_filters
    )


def good_java_adverts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return paginated high-quality adverts listing two to ten technologies, including Java or JavaScript."""
    return board_paged_list(
        spark,
        data_dir,
        technology="java",
        min_tech_count=2,
        max_tech_count=10,
        min_quality=80,
    )


def recent_remote_engineering_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return full-time remote engineering jobs processed since 2024, latest first."""
    return remote_filtered_list(
        spark,
        data_dir,
        title="engineer",
        job_type="Full-time",
        processed_from="2024-01-01",
    )


def searched_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest 2024 activity rows for programming languages with a search volume of at least 10."""
    return gold_activity_list_page(
        spark,
        data_dir,
        year=2024,
        technology_type="language",
        source="trend",
        min_search_volume=10,
    )


def senior_developer_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return senior developer jobs from 2024, latest first."""
    return gold_jobs_filtered_list(
        spark, data_dir, year=2024, seniority="senior", role_type="developer"
    )
