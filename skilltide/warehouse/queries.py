"""Entry points for the warehouse.

If the input is a lake with a built warehouse, tables and reports are read from it. Otherwise, they are
derived from silver on the fly, computing only what the result needs.
"""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skilltide.board.silver import BOARD_SILVER
from skilltide.functions.dates import time_range_conditions
from skilltide.lake import DataFolder, Lake
from skilltide.operators.unions import count_rows_by_table
from skilltide.remote.silver import REMOTE_SILVER
from skilltide.repos.silver import REPOS_SILVER
from skilltide.session import checkpoint
from skilltide.survey.silver import SURVEY_SILVER
from skilltide.trends.silver import TRENDS_SILVER
from skilltide.warehouse import developers, dimensions, facts, reports
from skilltide.warehouse.audit import key_audit
from skilltide.warehouse.build import build_warehouse, read_warehouse_tables
from skilltide.warehouse.pairs import compute_pair_demand
from skilltide.warehouse.scorecard import build_scorecard
from skilltide.warehouse.star import StarSchema, StoredStarSchema, open_star_schema

log = logging.getLogger(__name__)


def gold_warehouse_build(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Build and write six dimensions, two facts and a bridge from silver, and return each table's row count."""
    lake = Lake(spark, lake_dir)
    build_warehouse(DataFolder(spark, data_dir), lake)
    return count_rows_by_table(read_warehouse_tables(lake))


def gold_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls, orphans and unreferenced parents per foreign key, building the warehouse if none is stored."""
    data = DataFolder(spark, data_dir)
    if isinstance(open_star_schema(data), StoredStarSchema):
        return key_audit(read_warehouse_tables(data.lake))
    return build_warehouse(data, Lake(spark)).key_audit


def gold_company_refresh(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    cuts: Sequence[str] = ("2024-07-01",),
) -> DataFrame:
    """Load a stored company dimension incrementally; ``first_id`` shows that ids from the first load are stable.

    ``cuts`` are the ``processed_at`` boundaries at which a new load begins.
    """
    adverts = checkpoint(
        BOARD_SILVER.rows(DataFolder(spark, data_dir)).select("company", "processed_at")
    )
    table = Lake(spark, lake_dir).table(dimensions.COMPANIES_BY_LOAD)
    snapshots = []
    for load_no, load_filter in enumerate(
        time_range_conditions(F.col("processed_at"), cuts), start=1
    ):
        members = dimensions.extract_companies(adverts.filter(load_filter)).withColumn(
            "load_no", F.lit(load_no)
        )
        log.info(
            "Load %d added %d companies",
            load_no,
            dimensions.COMPANY.extend(table, members),
        )
        snapshots.append(table.read())
    first_ids = (
        snapshots[0]
        .filter("load_no = 1")
        .selectExpr("company_key", "id_company AS first_id")
    )
    return snapshots[-1].join(first_ids, "company_key", "left")


def gold_dim_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every date in silver with its date parts, day of week and Sunday-based week number."""
    return _load_star_schema(spark, data_dir).dimension(dimensions.CALENDAR)


def gold_dim_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every country found in trends, salaries and adverts."""
    return _load_star_schema(spark, data_dir).dimension(dimensions.COUNTRY)


def gold_dim_technology(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every technology found in trends, repositories, survey primary languages and adverts, with its type."""
    return _load_star_schema(spark, data_dir).dimension(dimensions.TECHNOLOGY)


def gold_dim_company(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every company that advertises on the job board."""
    return _load_star_schema(spark, data_dir).dimension(dimensions.COMPANY)


def gold_dim_job_role(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every role found in survey responses and adverts, with its category and seniority."""
    return _load_star_schema(spark, data_dir).dimension(dimensions.JOB_ROLE)


def gold_fact_tech_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the activity fact (search interest, repository popularity and job counts) with natural keys."""
    star = _load_star_schema(spark, data_dir, reused=["trends", "repos", "board"])
    return star.resolved(facts.TECH_ACTIVITY).select(
        "source_name",
        "date_key",
        "country_code",
        "technology_key",
        "job_count",
        "stars_count",
        "forks_count",
        "search_volume",
        "popularity_score",
        "data_quality_score",
    )


def gold_fact_job_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per advert with the natural keys of its date, country, company, role and source."""
    star = _load_star_schema(spark, data_dir, reused=["board"])
    return star.resolved(facts.JOB_DETAILS).select(
        "url",
        "date_key",
        "country_code",
        "company_key",
        "role_key",
        "source_name",
        "job_title",
        "job_type",
        "seniority",
        "data_quality_score",
        "id_job",
    )


def gold_fact_developer_activity(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Write developer count and average salary per year, country and language; return the fact with natural keys."""
    data = DataFolder(spark, data_dir)
    star = open_star_schema(data, reused=["trends", "board"])
    table = Lake(spark, lake_dir).table(developers.DEVELOPER_ACTIVITY)
    table.overwrite(
        developers.build_developer_activity(SURVEY_SILVER.rows(data), data.rules, star)
    )
    return star.described(
        star.with_keys(table.read(), developers.DIMENSIONS), dimensions.TECHNOLOGY
    ).select(
        "survey_year",
        "country_code",
        "technology_key",
        "technology_name",
        "technology_type",
        "date_key",
        "source_name",
        "developer_count",
        "avg_developer_salary",
    )


def gold_bridge_job_technologies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each job's URL with the dimension attributes of its primary technology."""
    star = _load_star_schema(spark, data_dir, reused=["board"])
    enriched = star.described(
        star.resolved(facts.JOB_TECHNOLOGIES), dimensions.TECHNOLOGY
    )
    return enriched.select(
        "url", "technology_key", "technology_name", "technology_type", "is_primary"
    )


def gold_headline_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five technologies by activity and the top five countries by job count."""
    return reports.build_headline_report(
        _load_star_schema(spark, data_dir, reused=["board"])
    )


def gold_technology_ranking(
    spark: SparkSession, data_dir: str, limit: int = 20
) -> DataFrame:
    """Rank technologies by job count, including their stars, search volume, popularity and reach."""
    return reports.rank_technologies(_load_star_schema(spark, data_dir), limit)


def gold_technology_timeline(
    spark: SparkSession, data_dir: str, limit: int = 500, technology: str | None = None
) -> DataFrame:
    """Return the latest daily totals of jobs, stars and search volume per technology."""
    return reports.build_technology_timeline(
        _load_star_schema(spark, data_dir), limit, technology
    )


def gold_market_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the job market in one row: totals, distinct counts and a breakdown by job type and seniority."""
    return reports.summarize_market(
        _load_star_schema(spark, data_dir, reused=["board"])
    )


def gold_by_country(spark: SparkSession, data_dir: str, limit: int = 10) -> DataFrame:
    """Return the top countries by job count, with their counts of companies and active technologies."""
    return reports.summarize_by_country(
        _load_star_schema(spark, data_dir, reused=["board"]), limit
    )


def gold_by_company(
    spark: SparkSession, data_dir: str, min_jobs: int = 2, limit: int = 20
) -> DataFrame:
    """Return the top companies by job count and the countries where they hire."""
    return reports.summarize_by_company(
        _load_star_schema(spark, data_dir, reused=["board"]), min_jobs, limit
    )


def gold_market_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate jobs, stars and search volume by country, technology and month, with all subtotals for dashboards."""
    return reports.build_market_cube(_load_star_schema(spark, data_dir))


def gold_activity_list_page(
    spark: SparkSession, data_dir: str, page: int = 1, **filters: object
) -> DataFrame:
    """Return one page of activity rows matching the filters, latest and most popular first."""
    return reports.get_activity_page(
        _load_star_schema(spark, data_dir, reused=["trends", "repos", "board"]),
        page,
        **filters
    )


def gold_jobs_filtered_list(
    spark: SparkSession, data_dir: str, **filters: object
) -> DataFrame:
    """Return the jobs matching the filters, latest first."""
    return reports.list_jobs(
        _load_star_schema(spark, data_dir, reused=["board"]), **filters
    )


def technology_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return advert, remote job, developer, repository and search metrics for each technology."""
    data = DataFolder(spark, data_dir)
    silver_jobs = (
        BOARD_SILVER,
        REMOTE_SILVER,
        SURVEY_SILVER,
        REPOS_SILVER,
        TRENDS_SILVER,
    )
    return build_scorecard(*[job.rows(data) for job in silver_jobs], data.rules)


def technology_pair_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return co-occurrence counts and lift for technology pairs in job board and remote adverts."""
    data = DataFolder(spark, data_dir)
    return compute_pair_demand(
        BOARD_SILVER.rows(data), REMOTE_SILVER.rows(data), data.rules
    )


def _load_star_schema(
    spark: SparkSession, data_dir: str, reused: Sequence[str] = ()
) -> StarSchema:
    return open_star_schema(DataFolder(spark, data_dir), reused)
