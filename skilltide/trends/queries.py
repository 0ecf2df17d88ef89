"""Entry points for search trends. See ``reports.FILTERS`` for the supported ``filters``."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skilltide.functions.dates import time_range_conditions
from skilltide.lake import DataFolder, Lake
from skilltide.sources.partitioning import month_partition_filter
from skilltide.trends import bronze, reports
from skilltide.trends.silver import TRENDS_SILVER

log = logging.getLogger(__name__)


def trends_bronze_append(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    cuts: Sequence[str] = ("2024-07-01",),
) -> DataFrame:
    """Append fetched points to the day-partitioned bronze table, one run at a time, and return its contents.

    ``cuts`` are the collection times at which a new run begins. The table tracks ingested files, and the
    completed runs of partially ingested files, so each new file is ingested exactly once wherever it appears.
    """
    data = DataFolder(spark, data_dir)
    table = Lake(spark, lake_dir).table(bronze.LANDED_POINTS)
    ingested = table.batches_taken()
    new_files = {
        file: path
        for file, path in data.files("trend_points").items()
        if file not in ingested
    }
    for run_no, run_filter in enumerate(
        time_range_conditions(F.col("collected_at"), cuts), start=1
    ):
        if files := {
            batch_id: path
            for file, path in new_files.items()
            if (batch_id := f"{file} run {run_no}") not in ingested
        }:
            points = bronze.filter_points_with_keys(
                data.read_files("trend_points", files)
            ).filter(run_filter)
            log.info(
                "Run %d landed %d trend points",
                run_no,
                table.add(table.draft(points), files),
            )
    table.add(batches=new_files)
    return table.read()


def trends_silver_load(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Clean and deduplicate trend points, insert new ones into the silver table and return its contents."""
    return TRENDS_SILVER.run(spark, data_dir, lake_dir)


def trends_fetch_plan(
    spark: SparkSession,
    data_dir: str,
    start: str = "2022-01-10",
    end: str = "2024-12-15",
) -> DataFrame:
    """Return a backfill plan with stored and missing day counts per month, keyword and country."""
    return bronze.build_fetch_plan(_load_filtered_points(spark, data_dir), start, end)


def trends_summary(spark: SparkSession, data_dir: str, **filters: object) -> DataFrame:
    """Return point, keyword and country counts, with the search frequency and date ranges."""
    return reports.summary(_load_filtered_points(spark, data_dir, **filters))


def trends_keyword_analysis(
    spark: SparkSession, data_dir: str, limit: int = 20, **filters: object
) -> DataFrame:
    """Return the most searched keywords with their peak date and trend direction since the peak."""
    return reports.analyze_keywords(
        _load_filtered_points(spark, data_dir, **filters), limit
    )


def trends_by_country(
    spark: SparkSession, data_dir: str, limit: int = 10, **filters: object
) -> DataFrame:
    """Return the top countries by mean search frequency, each with its five most searched keywords."""
    return reports.summarize_by_country(
        _load_filtered_points(spark, data_dir, **filters), limit
    )


def trends_time_series(
    spark: SparkSession, data_dir: str, keyword: str, **filters: object
) -> DataFrame:
    """Return a keyword's time series: daily per country, and monthly across all countries."""
    return reports.build_time_series(
        _load_filtered_points(spark, data_dir, **filters), keyword
    )


def trends_technology_growth(
    spark: SparkSession,
    data_dir: str,
    limit: int = 15,
    date_from: str | None = None,
    **filters: object,
) -> DataFrame:
    """Return the growth in search interest for known technologies since ``date_from`` (default: start of 2023)."""
    return reports.compute_technology_growth(
        _load_filtered_points(spark, data_dir, **filters), limit, date_from
    )


def trends_filtered_list(
    spark: SparkSession, data_dir: str, **filters: object
) -> DataFrame:
    """Return the points that match the filters, newest first."""
    return reports.list_points(_load_filtered_points(spark, data_dir, **filters))


def _load_filtered_points(
    spark: SparkSession, data_dir: str, **filters: object
) -> DataFrame:
    partition_filter = month_partition_filter(
        filters.get("date_from"), filters.get("date_to")
    )
    return reports.FILTERS.apply(
        TRENDS_SILVER.rows(DataFolder(spark, data_dir), partition_filter), **filters
    )
