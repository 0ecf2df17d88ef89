"""Reports on the silver remote jobs table. Aggregate reports lowercase job titles and company names."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skilltide.functions.dates import period_label, utc_date
from skilltide.functions.numbers import assign_band
from skilltide.operators.filters import (
    Filters,
    at_least,
    at_most,
    containing,
    equal_to,
    equal_to_code,
    equal_to_ignore_case,
)
from skilltide.operators.profiles import (
    Count,
    CountDistinct,
    Distribution,
    MostCommon,
    SortedValues,
    TopValues,
    build_leaderboards,
    profile_groups,
    profile_top_groups,
)

FILTERS = Filters(
    title=containing("job_title"),
    company=containing("company_name"),
    country=equal_to_code("country_code"),
    job_level=equal_to_ignore_case("job_level_standardized"),
    job_type=equal_to_ignore_case("job_type_standardized"),
    has_salary=equal_to("has_salary_info"),
    min_salary=at_least("salary_min"),
    max_salary=at_most("salary_max"),
    min_quality=at_least("data_quality_score"),
    processed_from=at_least("processed_date"),
    processed_to=at_most("processed_date"),
)

NOT_SPECIFIED = "Not specified"
DEFAULT_CURRENCY = "USD"
SALARY_BANDS = {
    "0-30000": 0,
    "30000-50000": 30_000,
    "50000-70000": 50_000,
    "70000-100000": 70_000,
    "100000+": 100_000,
}


def summary(jobs: DataFrame) -> DataFrame:
    """Return a single row with totals, level and type distributions, and the top countries and companies."""
    return profile_groups(
        _lowercase_names(jobs),
        [],
        total_records=Count(),
        unique_job_titles=CountDistinct("job_title"),
        unique_companies=CountDistinct("company_name"),
        countries_covered=CountDistinct("country_code"),
        jobs_with_salary=Count("has_salary_info"),
        avg_salary=F.avg("salary_avg"),
        job_level_distribution=Distribution("job_level_standardized"),
        job_type_distribution=Distribution("job_type_standardized"),
        top_countries=Distribution("country_code", 5),
        top_companies=Distribution("company_name", 5, with_null=True),
    )


def summarize_by_country(jobs: DataFrame, limit: int) -> DataFrame:
    """Summarize the top ``limit`` countries by job count."""
    country_stats = profile_groups(
        _lowercase_names(jobs),
        ["country_code"],
        total_jobs=Count(),
        unique_job_titles=CountDistinct("job_title"),
        unique_companies=CountDistinct("company_name"),
        avg_salary=F.avg("salary_avg"),
        jobs_with_salary=Count("has_salary_info"),
        most_common_job=MostCommon("job_title"),
        most_common_company=MostCommon("company_name"),
        job_level_distribution=Distribution("job_level_standardized"),
    )
    return country_stats.orderBy(F.desc("total_jobs"), "country_code").limit(limit)


def summarize_by_title(jobs: DataFrame, limit: int) -> DataFrame:
    """Summarize the top ``limit`` titles by job count. Jobs without a title form a single group."""
    return profile_top_groups(
        _lowercase_names(jobs),
        "job_title",
        rank_by="total_jobs",
        limit=limit,
        total_jobs=Count(),
        countries_available=CountDistinct("country_code"),
        companies_hiring=CountDistinct("company_name"),
        avg_salary=F.avg("salary_avg"),
        min_salary=F.min("salary_min"),
        max_salary=F.max("salary_max"),
        jobs_with_salary=Count("has_salary_info"),
        top_countries=TopValues("country_code", 3),
        top_companies=TopValues("company_name", 3, with_null=True),
    )


def summarize_by_company(jobs: DataFrame, limit: int) -> DataFrame:
    """Summarize the top ``limit`` companies by job count. Jobs without a company form a single group."""
    return profile_top_groups(
        _lowercase_names(jobs),
        "company_name",
        rank_by="total_jobs",
        limit=limit,
        total_jobs=Count(),
        unique_job_titles=CountDistinct("job_title"),
        countries_present=CountDistinct("country_code"),
        avg_salary=F.avg("salary_avg"),
        jobs_with_salary=Count("has_salary_info"),
        most_common_job=MostCommon("job_title", with_null=True),
        job_level_distribution=Distribution("job_level_standardized"),
        top_countries=TopValues("country_code", 3),
    )


def summarize_by_salary_band(jobs: DataFrame) -> DataFrame:
    """Summarize jobs by ``salary_avg`` band, without currency conversion."""
    banded = jobs.filter("salary_avg >= 0").withColumn(
        "salary_range", assign_band("salary_avg", SALARY_BANDS)
    )
    return profile_groups(
        _lowercase_names(banded),
        ["salary_range"],
        job_count=Count(),
        avg_salary=F.avg("salary_avg"),
        countries=SortedValues("country_code"),
        popular_job_titles=TopValues("job_title", 5, with_null=True),
        popular_companies=TopValues("company_name", 5, with_null=True),
        job_level_distribution=Distribution("job_level_standardized"),
    )


def rank_top_paying(jobs: DataFrame, limit: int) -> DataFrame:
    """Return overall statistics and the top-paying titles and countries, using only jobs with a salary."""
    return build_leaderboards(
        _lowercase_names(jobs.filter("has_salary_info")),
        {"title": "job_title", "country": "country_code"},
        rank_by="avg_salary",
        limit=limit,
        job_count=F.count("*"),
        avg_salary=F.avg("salary_avg"),
        min_salary=F.min("salary_min"),
        max_salary=F.max("salary_max"),
    )


def build_time_series(jobs: DataFrame, period: str) -> DataFrame:
    """Aggregate jobs by the period in which they were last fetched."""
    label = period_label(utc_date("processed_date"), period).alias("period_label")
    jobs_by_period = _lowercase_names(jobs).groupBy(label)
    return jobs_by_period.agg(
        F.count("*").alias("total_jobs"),
        F.count_distinct("job_title").alias("unique_job_titles"),
        F.count_distinct("company_name").alias("unique_companies"),
        F.count_distinct("country_code").alias("countries_active"),
        F.avg("salary_avg").alias("avg_salary"),
        F.count_if("has_salary_info").alias("jobs_with_salary"),
    )


def list_jobs(jobs: DataFrame) -> DataFrame:
    """List jobs, latest first, with a formatted salary range. An amount of 0 is treated as missing."""
    currency = f"coalesce(nullif(salary_currency, ''), '{DEFAULT_CURRENCY}')"
    formatted = jobs.selectExpr(
        "job_id",
        "job_title",
        "company_name",
        "country_code",
        "job_level_standardized AS experience_level",
        "job_type_standardized AS employment_type",
        "has_salary_info",
        f"""CASE WHEN salary_min <> 0 AND salary_max <> 0
                 THEN concat({currency}, ' ', format_number(salary_min, 0), ' - ', format_number(salary_max, 0))
                 WHEN salary_avg <> 0 THEN concat({currency}, ' ', format_number(salary_avg, 0), ' (avg)')
                 ELSE '{NOT_SPECIFIED}' END AS salary_range_text""",
        "processed_date",
    )
    return formatted.orderBy(F.desc("processed_date"), "job_id")


def load_report(jobs: DataFrame) -> DataFrame:
    """Return a single-row summary of the silver table."""
    return profile_groups(
        jobs,
        [],
        total_jobs=Count(),
        jobs_with_salary=Count("has_salary_info"),
        countries=Distribution("country_code"),
    )


def _lowercase_names(jobs: DataFrame) -> DataFrame:
    return jobs.withColumns(
        {name: F.lower(name) for name in ("job_title", "company_name")}
    )
