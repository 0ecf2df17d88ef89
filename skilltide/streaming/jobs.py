"""The three streaming jobs. They reuse the cleaning functions of the batch jobs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skilltide.board.silver import with_country
from skilltide.functions.dates import utc_date
from skilltide.lake import DataFolder, Lake
from skilltide.operators.joins import broadcast_if_small
from skilltide.operators.ranking import top_n_per_group
from skilltide.remote.bronze import feed_items
from skilltide.remote.silver import standardize_postings
from skilltide.session import checkpoint
from skilltide.sources.partitioning import partition_by_id_range, partition_by_month
from skilltide.sources.tables import TableSpec
from skilltide.streaming.runner import StreamJob
from skilltide.trends.silver import POINT_KEY, normalize_valid_points

CURRENT_POINTS = TableSpec(
    "silver",
    "trends_current",
    "point_date date, keyword string, country_code string, search_frequency int, collected_at timestamp",
    keys=POINT_KEY,
    version=("collected_at", "search_frequency"),
    partitioning=partition_by_month("point_date"),
)
CURRENT_REMOTE_JOBS = TableSpec(
    "silver",
    "remote_current",
    """job_id string, job_title string, company_name string, country_code string,
    job_level_standardized string, job_type_standardized string, salary_avg double,
    has_salary_info boolean, tags_count int, processed_date timestamp, response_id bigint, item_no int""",
    keys=("job_id",),
    version=("processed_date", "response_id", "item_no"),
    partitioning=partition_by_id_range("job_id"),
)
ADVERT_SIGHTINGS = TableSpec(
    "silver",
    "board_sightings",
    "scrape_date date, country_code string, url string",
    keys=("scrape_date", "country_code", "url"),
    partitioning=partition_by_month("scrape_date"),
)
DAILY_ADVERTS = TableSpec(
    "gold",
    "board_daily_jobs",
    "scrape_date date, country_code string, job_count bigint",
    keys=("scrape_date", "country_code"),
)


def _get_latest_records(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Return the latest record per key in the table's version order, so batch boundaries don't affect the result."""
    return top_n_per_group(df, spec.keys, [F.desc(column) for column in spec.version])


def _upsert_points(fetched: DataFrame, _: DataFolder, lake: Lake) -> None:
    lake.table(CURRENT_POINTS).upsert(
        _get_latest_records(normalize_valid_points(fetched), CURRENT_POINTS)
    )


def _upsert_remote_jobs(responses: DataFrame, data: DataFolder, lake: Lake) -> None:
    jobs = standardize_postings(feed_items(responses), data.rules)
    lake.table(CURRENT_REMOTE_JOBS).upsert(
        _get_latest_records(jobs, CURRENT_REMOTE_JOBS)
    )


def _update_daily_advert_counts(
    postings: DataFrame, data: DataFolder, lake: Lake
) -> None:
    """Record advert sightings by date and country, then recompute the counts for the dates in the micro-batch.

    Recomputing the counts instead of incrementing them makes replays idempotent, even after a failure
    between the two writes.
    """
    dated_postings = postings.filter("url IS NOT NULL").withColumn(
        "scrape_date", utc_date("scraped_at")
    )
    batch_sightings = checkpoint(
        with_country(dated_postings, data.rules)
        .select(*ADVERT_SIGHTINGS.keys)
        .distinct()
    )
    sightings_table = lake.table(ADVERT_SIGHTINGS)
    sightings_table.insert_new(batch_sightings)
    batch_dates = broadcast_if_small(batch_sightings.select("scrape_date").distinct())
    affected = sightings_table.read_partitions_of(batch_sightings).join(
        batch_dates, "scrape_date", "left_semi"
    )
    lake.table(DAILY_ADVERTS).upsert(
        affected.groupBy(*DAILY_ADVERTS.keys).agg(F.count("*").alias("job_count"))
    )


TRENDS_STREAM = StreamJob("trend_points", CURRENT_POINTS, _upsert_points)
REMOTE_STREAM = StreamJob("api_responses", CURRENT_REMOTE_JOBS, _upsert_remote_jobs)
BOARD_STREAM = StreamJob("board_postings", DAILY_ADVERTS, _update_daily_advert_counts)
