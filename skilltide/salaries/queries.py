"""Entry points for advertised salaries. See ``reports.FILTERS`` for the supported ``filters``."""

from pyspark.sql import DataFrame, SparkSession

from skilltide.lake import DataFolder
from skilltide.salaries import reports
from skilltide.salaries.quartiles import compute_bucket_quartiles
from skilltide.salaries.silver import (
    SALARY_DISPERSION,
    SALARY_SILVER,
    union_salary_tables,
)


def salary_silver_load(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Clean monthly salaries, add country codes, insert new records into silver and return the table."""
    return SALARY_SILVER.run(spark, data_dir, lake_dir)


def salary_dispersion_load(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Clean salary histograms, load them into a separate silver table and return it."""
    return SALARY_DISPERSION.run(spark, data_dir, lake_dir)


def salary_combined_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the union of the salary history and dispersion tables, with the columns of both."""
    data = DataFolder(spark, data_dir)
    return union_salary_tables(SALARY_SILVER.rows(data), SALARY_DISPERSION.rows(data))


def salary_summary(spark: SparkSession, data_dir: str, **filters: object) -> DataFrame:
    """Return record, title and country counts, along with the salary and date ranges."""
    return reports.summary(_load_filtered_salaries(spark, data_dir, **filters))


def salary_by_country(
    spark: SparkSession, data_dir: str, limit: int = 10, **filters: object
) -> DataFrame:
    """Return the top countries by record count, with salary statistics and the most common title."""
    return reports.summarize_by_country(
        _load_filtered_salaries(spark, data_dir, **filters), limit
    )


def salary_by_title(
    spark: SparkSession, data_dir: str, limit: int = 10, **filters: object
) -> DataFrame:
    """Return the top titles by record count, with salary statistics and distinct country counts."""
    return reports.summarize_by_title(
        _load_filtered_salaries(spark, data_dir, **filters), limit
    )


def salary_top_paying(
    spark: SparkSession, data_dir: str, limit: int = 10, **filters: object
) -> DataFrame:
    """Return the top-paying titles and countries, along with overall salary statistics."""
    return reports.rank_top_paying(
        _load_filtered_salaries(spark, data_dir, **filters), limit
    )


def salary_time_series(
    spark: SparkSession, data_dir: str, period: str = "month", **filters: object
) -> DataFrame:
    """Return record, title and country counts, plus average salary, by day, month or year."""
    return reports.build_time_series(
        _load_filtered_salaries(spark, data_dir, **filters), period
    )


def salary_filtered_list(
    spark: SparkSession, data_dir: str, **filters: object
) -> DataFrame:
    """Return the monthly salary records that match the filters, latest first."""
    return reports.list_salaries(_load_filtered_salaries(spark, data_dir, **filters))


def salary_bucket_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return advertised salary quartiles per job category and country, from the latest histograms."""
    return compute_bucket_quartiles(SALARY_DISPERSION.rows(DataFolder(spark, data_dir)))


def _load_filtered_salaries(
    spark: SparkSession, data_dir: str, **filters: object
) -> DataFrame:
    return reports.FILTERS.apply(
        SALARY_SILVER.rows(DataFolder(spark, data_dir)), **filters
    )
