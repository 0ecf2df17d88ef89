"""Entry points for code repositories. See ``reports.FILTERS`` for the supported ``filters``."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skilltide.functions.dates import time_range_conditions
from skilltide.lake import DataFolder, Lake
from skilltide.repos import reports
from skilltide.repos.silver import (
    REPOS_BY_LOAD,
    REPOS_SILVER,
    clean_snapshots,
    parse_collection_time,
)

log = logging.getLogger(__name__)


def repos_silver_load(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Clean and score each repository's latest snapshot, upsert it into silver and return the table."""
    return REPOS_SILVER.run(spark, data_dir, lake_dir)


def repos_silver_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the silver table: row count, average quality score, top ten technologies and activity levels."""
    return reports.load_report(_load_filtered_repos(spark, data_dir))


def repos_incremental_upsert(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    cuts: Sequence[str] = ("2024-01-01", "2024-07-01"),
) -> DataFrame:
    """Upsert snapshots in incremental loads, tracking the first and last load that wrote each repository.

    ``cuts`` are the collection timestamps at which a new load begins.
    """
    data = DataFolder(spark, data_dir, skip_unreadable=True)
    snapshots = data.read("repo_snapshots")
    table = Lake(spark, lake_dir).table(REPOS_BY_LOAD)
    for load_no, load_filter in enumerate(
        time_range_conditions(parse_collection_time(data.as_of), cuts), start=1
    ):
        repos = clean_snapshots(snapshots.filter(load_filter), data.as_of)
        rows_written = table.upsert(
            repos.withColumns(
                {"first_load": F.lit(load_no), "last_load": F.lit(load_no)}
            )
        )
        log.info("Load %d wrote %d repositories", load_no, rows_written)
    return table.read()


def repos_summary(spark: SparkSession, data_dir: str, **filters: object) -> DataFrame:
    """Return the repository count, star and fork statistics, and counts per activity level."""
    return reports.summary(_load_filtered_repos(spark, data_dir, **filters))


def repos_by_technology(
    spark: SparkSession, data_dir: str, limit: int = 20, **filters: object
) -> DataFrame:
    """Return the top technologies by repository count, with star, fork and activity level statistics."""
    return reports.summarize_by_technology(
        _load_filtered_repos(spark, data_dir, **filters), limit
    )


def repos_by_activity(
    spark: SparkSession, data_dir: str, **filters: object
) -> DataFrame:
    """Return average repository metrics for each activity level (low, medium and high)."""
    return reports.summarize_by_activity(
        _load_filtered_repos(spark, data_dir, **filters)
    )


def repos_time_series(
    spark: SparkSession, data_dir: str, period: str = "month", **filters: object
) -> DataFrame:
    """Return repository counts, average stars and average popularity by day, month or year of creation."""
    return reports.build_time_series(
        _load_filtered_repos(spark, data_dir, **filters),
        period,
        filters.get("technology") or "all",
    )


def repos_most_popular(
    spark: SparkSession,
    data_dir: str,
    sort_by: Sequence[str] = tuple(reports.RANKING_COLUMNS),
    limit: int = 20,
    **filters: object,
) -> DataFrame:
    """Return the top repositories for each ``sort_by`` metric: popularity, stars or forks."""
    return reports.rank_most_popular(
        _load_filtered_repos(spark, data_dir, **filters), sort_by, limit
    )


def repos_list_page(
    spark: SparkSession, data_dir: str, page: int = 1, **filters: object
) -> DataFrame:
    """Return one page of the repositories that match the filters, most popular first."""
    return reports.get_repos_page(
        _load_filtered_repos(spark, data_dir, **filters), page
    )


def _load_filtered_repos(
    spark: SparkSession, data_dir: str, **filters: object
) -> DataFrame:
    return reports.FILTERS.apply(
        REPOS_SILVER.rows(DataFolder(spark, data_dir)), **filters
    )
