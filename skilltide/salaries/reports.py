"""Reports on the silver salary history table. Averages are unweighted, and currencies are not converted."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skilltide.functions.dates import period_label
from skilltide.functions.numbers import mean_amount, quality_level
from skilltide.operators.filters import (
    Filters,
    at_least,
    at_most,
    containing,
    equal_to_code,
)
from skilltide.operators.profiles import (
    Count,
    CountDistinct,
    MostCommon,
    build_leaderboards,
    profile_groups,
)

FILTERS = Filters(
    title=containing("job_title"),
    country=equal_to_code("country_code"),
    date_from=at_least("point_date"),
    date_to=at_most("point_date"),
    min_salary=at_least("average_salary"),
    max_salary=at_most("average_salary"),
    min_quality=at_least("data_quality_score"),
)


def summary(salaries: DataFrame) -> DataFrame:
    """Return a single row with counts, salary statistics and the date range."""
    return salaries.agg(
        F.count("*").alias("total_records"),
        F.count_distinct("job_title").alias("unique_job_titles"),
        F.count_distinct("country_code").alias("countries_covered"),
        mean_amount("average_salary").alias("avg_salary"),
        F.max("average_salary").alias("max_salary"),
        F.min("average_salary").alias("min_salary"),
        F.min("point_date").alias("earliest_date"),
        F.max("point_date").alias("latest_date"),
    )


def summarize_by_country(salaries: DataFrame, limit: int) -> DataFrame:
    """Summarize the top ``limit`` countries by record count."""
    country_stats = profile_groups(
        salaries,
        ["country_code"],
        total_records=Count(),
        unique_job_titles=CountDistinct("job_title"),
        avg_salary=mean_amount("average_salary"),
        max_salary=F.max("average_salary"),
        most_common_job=MostCommon("job_title"),
    )
    return country_stats.orderBy(F.desc("total_records"), "country_code").limit(limit)


def summarize_by_title(salaries: DataFrame, limit: int) -> DataFrame:
    """Summarize the top ``limit`` titles by record count."""
    title_stats = salaries.groupBy("job_title").agg(
        F.count("*").alias("total_records"),
        F.count_distinct("country_code").alias("countries_available"),
        mean_amount("average_salary").alias("avg_salary"),
        F.max("average_salary").alias("max_salary"),
    )
    return title_stats.orderBy(F.desc("total_records"), "job_title").limit(limit)


def rank_top_paying(salaries: DataFrame, limit: int) -> DataFrame:
    """Return overall statistics and the top titles and countries by average salary."""
    leaderboards = build_leaderboards(
        salaries,
        {"title": "job_title", "country": "country_code"},
        rank_by="avg_salary",
        limit=limit,
        record_count=F.count("*"),
        avg_salary=mean_amount("average_salary"),
        min_salary=F.min("average_salary"),
        max_salary=F.max("average_salary"),
    )
    return leaderboards.withColumn(
        "salary_range", F.expr("concat(string(min_salary), ' - ', string(max_salary))")
    )


def build_time_series(salaries: DataFrame, period: str) -> DataFrame:
    """Return record, title and country counts, plus average salary, for each period that has data."""
    return salaries.groupBy(
        period_label("point_date", period).alias("period_label")
    ).agg(
        F.count("*").alias("total_records"),
        F.count_distinct("job_title").alias("unique_job_titles"),
        F.count_distinct("country_code").alias("countries_active"),
        mean_amount("average_salary").alias("avg_salary"),
    )


def list_salaries(salaries: DataFrame) -> DataFrame:
    """List salary records, latest first."""
    return salaries.orderBy(
        F.desc("point_date"), "job_title", "country_code", "average_salary"
    ).select(
        "point_date",
        "job_title",
        "country_code",
        "average_salary",
        F.isnotnull("average_salary").alias("has_salary_data"),
        quality_level().alias("quality_level"),
    )
