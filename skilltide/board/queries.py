"""Entry points for the job board. See ``reports.FILTERS`` for the supported ``filters``."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skilltide.board import reports
from skilltide.board.locations import match_unknown_locations, with_inferred_country
from skilltide.board.silver import ADVERTS_BY_LOAD, BOARD_SILVER, clean_adverts
from skilltide.functions.dates import time_range_conditions, utc_date
from skilltide.lake import DataFolder, Lake

log = logging.getLogger(__name__)


def board_silver_load(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Clean the scraped adverts, insert those with new URLs into silver, and return the table."""
    return BOARD_SILVER.run(spark, data_dir, lake_dir)


def board_silver_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the silver table's top ten countries, technologies and job types, and its quality distribution."""
    return reports.load_report(_read_filtered_adverts(spark, data_dir))


def board_incremental_insert(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    cuts: Sequence[str] = ("2024-01-01", "2024-07-01"),
) -> DataFrame:
    """Load adverts in insert-only batches; existing URLs are never updated.

    ``cuts`` are the scrape timestamps at which each batch starts. Rows before the first cutoff are loaded
    last, as a backfill.
    """
    data = DataFolder(spark, data_dir, skip_unreadable=True)
    postings = data.read("board_postings")
    table = Lake(spark, lake_dir).table(ADVERTS_BY_LOAD)
    backfill_filter, *incremental_filters = time_range_conditions(
        F.col("scraped_at"), cuts
    )
    for load_no, load_filter in enumerate(
        [*incremental_filters, backfill_filter], start=1
    ):
        adverts = clean_adverts(postings.filter(load_filter), data.rules)
        inserted_count = table.insert_new(adverts.withColumn("load_no", F.lit(load_no)))
        log.info("Load %d inserted %d adverts", load_no, inserted_count)
    return table.read()


def board_location_fuzzy_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """The likely country of each location that has none, such as "Köln, Deutschland" or "Barcelona"."""
    data = DataFolder(spark, data_dir)
    return match_unknown_locations(
        BOARD_SILVER.rows(data), data.rules, _read_gazetteer(data)
    )


def advert_location_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the country of each free-text advert location, with the matched name and a confidence score."""
    data = DataFolder(spark, data_dir)
    return with_inferred_country(
        data.read("advert_locations"), data.rules, _read_gazetteer(data)
    )


def board_summary(spark: SparkSession, data_dir: str, **filters: object) -> DataFrame:
    """Return advert totals, quality metrics, distinct counts, job types and top countries."""
    return reports.summary(_read_filtered_adverts(spark, data_dir, **filters))


def board_by_country(
    spark: SparkSession, data_dir: str, limit: int = 20, **filters: object
) -> DataFrame:
    """Return the top countries by advert count, with company counts, top technologies and top job type."""
    return reports.by_country(_read_filtered_adverts(spark, data_dir, **filters), limit)


def board_by_technology(
    spark: SparkSession, data_dir: str, limit: int = 20, **filters: object
) -> DataFrame:
    """Return the top primary technologies by advert count, with their job types and top countries."""
    return reports.by_technology(
        _read_filtered_adverts(spark, data_dir, **filters), limit
    )


def board_by_job_type(
    spark: SparkSession, data_dir: str, **filters: object
) -> DataFrame:
    """Aggregate adverts by seniority or job type, with their top technologies and countries."""
    return reports.by_job_type(_read_filtered_adverts(spark, data_dir, **filters))


def board_time_series(
    spark: SparkSession, data_dir: str, period: str = "month", **filters: object
) -> DataFrame:
    """Count new adverts per day, month or year, with quality and diversity metrics."""
    return reports.time_series(
        _read_filtered_adverts(spark, data_dir, **filters), period
    )


def board_by_company(
    spark: SparkSession,
    data_dir: str,
    sort_by: str = "job_count",
    limit: int = 20,
    **filters: object
) -> DataFrame:
    """Return hiring profiles for the top companies by ``job_count``, ``quality`` or ``tech_diversity``."""
    return reports.by_company(
        _read_filtered_adverts(spark, data_dir, **filters), sort_by, limit
    )


def board_paged_list(
    spark: SparkSession, data_dir: str, **filters: object
) -> DataFrame:
    """Paginate all matching adverts in a deterministic order."""
    return reports.paged_list(_read_filtered_adverts(spark, data_dir, **filters))


def board_distinct_counts_approx(
    spark: SparkSession, data_dir: str, **filters: object
) -> DataFrame:
    """Estimate distinct company and title counts by country and month, with subtotals."""
    return reports.approximate_distinct_counts(
        _read_filtered_adverts(spark, data_dir, **filters)
    )


def _read_gazetteer(data: DataFolder) -> DataFrame | None:
    return data.read("place_names") if data.has_files("place_names") else None


def _read_filtered_adverts(
    spark: SparkSession, data_dir: str, **filters: object
) -> DataFrame:
    return reports.FILTERS.apply(
        BOARD_SILVER.rows(DataFolder(spark, data_dir)), **filters
    )
