"""Cleaning of salary history and salary histograms."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skilltide.functions.lookups import map_value
from skilltide.functions.text import folded, has_text
from skilltide.lake import SilverJob
from skilltide.sources.rules import Rules
from skilltide.sources.tables import Table, TableSpec

HISTORY_QUALITY_SCORE = 85
DISPERSION_QUALITY_SCORE = 80
POINT_KEY = ("point_date", "job_title", "country_code")


def clean_history(history: DataFrame, rules: Rules, as_of: datetime) -> DataFrame:
    """Deduplicate by month, title, country and salary rounded to cents. A revised month keeps one row per value."""
    rounded = history.withColumn(
        "average_salary", F.expr("try_cast(average_salary AS decimal(15,2))")
    )
    return _clean_and_deduplicate(
        rounded, ["average_salary"], rules, as_of, HISTORY_QUALITY_SCORE
    )


def clean_histograms(histograms: DataFrame, rules: Rules, as_of: datetime) -> DataFrame:
    """Clean histograms and deduplicate by day, title, country, salary bucket and job count."""
    return _clean_and_deduplicate(
        histograms,
        ["salary_range", "job_count"],
        rules,
        as_of,
        DISPERSION_QUALITY_SCORE,
    )


def union_salary_tables(history: DataFrame, dispersion: DataFrame) -> DataFrame:
    """Union both silver tables, tagging each row's source in ``row_kind`` and filling missing columns with null."""
    combined = history.withColumn("row_kind", F.lit("history")).unionByName(
        dispersion.withColumn("row_kind", F.lit("dispersion")), allowMissingColumns=True
    )
    value_columns = ["average_salary", "salary_range", "job_count"]
    return combined.select(
        "row_kind", *POINT_KEY, *value_columns, "processed_at", "data_quality_score"
    )


def _clean_and_deduplicate(
    df: DataFrame,
    value_columns: Sequence[str],
    rules: Rules,
    as_of: datetime,
    quality_score: int,
) -> DataFrame:
    """Return the distinct rows that have a date, a title, a supported country and no nulls in ``value_columns``."""
    normalized = df.filter(has_text("keyword")).select(
        "point_date",
        folded("keyword").alias("job_title"),
        map_value("country", rules["salary_country"]).alias("country_code"),
        *value_columns,
    )
    audit_columns = {
        "processed_at": F.lit(as_of),
        "data_quality_score": F.lit(quality_score),
    }
    return normalized.dropna().distinct().withColumns(audit_columns)


SALARY_SILVER = SilverJob(
    source="salary_history",
    table=TableSpec(
        "silver",
        "salary_silver",
        """point_date date, job_title string, country_code string, average_salary decimal(15,2),
        processed_at timestamp, data_quality_score int""",
        keys=(*POINT_KEY, "average_salary"),
    ),
    clean=lambda history, data: clean_history(history, data.rules, data.as_of),
    store=Table.insert_new,
)

SALARY_DISPERSION = SilverJob(
    source="salary_histograms",
    table=TableSpec(
        "silver",
        "salary_dispersion",
        """point_date date, job_title string, country_code string, salary_range string, job_count double,
        processed_at timestamp, data_quality_score int""",
        keys=(*POINT_KEY, "salary_range", "job_count"),
    ),
    clean=lambda histograms, data: clean_histograms(histograms, data.rules, data.as_of),
    store=Table.insert_new,
)
