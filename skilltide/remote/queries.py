"""Entry points for remote jobs. See ``reports.FILTERS`` for the supported ``filters``."""

from pyspark.sql import DataFrame, SparkSession

from skilltide.lake import DataFolder
from skilltide.remote import reports
from skilltide.remote.employers import cluster_companies_by_logo
from skilltide.remote.silver import REMOTE_SILVER


def remote_silver_load(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Clean each job's latest version, upsert it into silver, then back up and return the table."""
    return REMOTE_SILVER.run(spark, data_dir, lake_dir)


def remote_silver_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the silver table: total jobs, jobs with a salary and jobs per country."""
    return reports.load_report(_jobs(spark, data_dir))


def company_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster company names that belong to the same employer, with job counts per name and cluster."""
    return cluster_companies_by_logo(
        DataFolder(spark, data_dir).read("remote_postings")
    )


def remote_summary(spark: SparkSession, data_dir: str, **filters: object) -> DataFrame:
    """Return job counts, average salary, level and type distributions, and the top countries and companies."""
    return reports.summary(_jobs(spark, data_dir, **filters))


def remote_by_country(
    spark: SparkSession, data_dir: str, limit: int = 10, **filters: object
) -> DataFrame:
    """Return the top countries by job count, with average salary, most common title and company, and job levels."""
    return reports.summarize_by_country(_jobs(spark, data_dir, **filters), limit)


def remote_by_title(
    spark: SparkSession, data_dir: str, limit: int = 10, **filters: object
) -> DataFrame:
    """Return the top titles by job count, with salary statistics and top countries and companies."""
    return reports.summarize_by_title(_jobs(spark, data_dir, **filters), limit)


def remote_by_company(
    spark: SparkSession, data_dir: str, limit: int = 10, **filters: object
) -> DataFrame:
    """Return the top companies by job count, with average salary, most common title, job levels and top countries."""
    return reports.summarize_by_company(_jobs(spark, data_dir, **filters), limit)


def remote_salary_bands(
    spark: SparkSession, data_dir: str, **filters: object
) -> DataFrame:
    """Summarize remote jobs by salary band, with each band's countries, titles, companies and job levels."""
    return reports.summarize_by_salary_band(_jobs(spark, data_dir, **filters))


def remote_top_paying(
    spark: SparkSession, data_dir: str, limit: int = 10, **filters: object
) -> DataFrame:
    """Return the top-paying titles and countries, along with overall salary statistics."""
    return reports.rank_top_paying(_jobs(spark, data_dir, **filters), limit)


def remote_time_series(
    spark: SparkSession, data_dir: str, period: str = "day", **filters: object
) -> DataFrame:
    """Return counts of jobs, titles, companies and countries, plus average salary, by day, month or year."""
    return reports.build_time_series(_jobs(spark, data_dir, **filters), period)


def remote_filtered_list(
    spark: SparkSession, data_dir: str, **filters: object
) -> DataFrame:
    """Return the jobs that match the filters, latest first."""
    return reports.list_jobs(_jobs(spark, data_dir, **filters))


def _jobs(spark: SparkSession, data_dir: str, **filters: object) -> DataFrame:
    return reports.FILTERS.apply(
        REMOTE_SILVER.rows(DataFolder(spark, data_dir)), **filters
    )
