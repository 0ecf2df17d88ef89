"""Lookup of full job posting records by key."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skilltide.board.bronze import adverts_of_crawls
from skilltide.board.silver import BOARD_SILVER
from skilltide.functions.dates import utc_date
from skilltide.lake import DataFolder
from skilltide.operators.merge import prefilter_by_batch_keys
from skilltide.operators.unions import union_all
from skilltide.remote.bronze import FEED_INGEST, feed_items
from skilltide.remote.silver import REMOTE_SILVER
from skilltide.session import checkpoint
from skilltide.warehouse.dimensions import COMPANY, COUNTRY, JOB_ROLE, country_name
from skilltide.warehouse.facts import JOB_DETAILS
from skilltide.warehouse.star import open_star_schema

JOB_KEY = ["source_name", "job_key"]
COMMON_COLUMNS = (
    *("job_title", "company", "job_location", "country_code"),
    *("job_type", "processed_at", "data_quality_score"),
)
BOARD_COLUMNS = (
    "job_title_category",
    "technologies",
    "primary_technology",
    "tech_count",
    "category",
)
WAREHOUSE_COLUMNS = (
    "date_key",
    "seniority",
    "country_name",
    "warehouse_company",
    "role_title",
    "role_type",
)
REMOTE_COLUMNS = (
    *(
        "company_logo",
        "job_level",
        "job_level_standardized",
        "job_type_standardized",
        "publication_date",
    ),
    *("job_description", "job_url", "job_tags", "tags_count", "job_industry"),
    *("salary_min", "salary_max", "salary_avg", "salary_currency", "has_salary_info"),
)


def lookup_job_details(data: DataFolder, requested_keys: DataFrame) -> DataFrame:
    """Return the record for each distinct (``source_name``, ``job_key``) in ``requested_keys``.

    The source is 'board' (keyed by URL) or 'remote' (keyed by job ID). Board postings are enriched with
    warehouse attributes. Unmatched keys have null details and ``is_known`` set to false. For a small set
    of keys, only the matching stored rows are shuffled.
    """
    keys_df = checkpoint(
        requested_keys.selectExpr("source_name", "string(job_key) AS job_key")
        .dropna()
        .distinct()
    )

    def prefilter_source(df: DataFrame, source: str, key: str) -> DataFrame:
        return prefilter_by_batch_keys(
            df.withColumns({"source_name": F.lit(source), "job_key": F.col(key)}),
            keys_df,
            JOB_KEY,
        )

    star = open_star_schema(data, reused=["board"])
    facts_df = prefilter_source(
        star.fact(JOB_DETAILS, COUNTRY, COMPANY, JOB_ROLE), "board", "url"
    )
    warehouse_df = star.described(
        star.described(facts_df, COMPANY), JOB_ROLE
    ).withColumns(
        {
            "country_name": country_name("country_code"),
            "warehouse_company": F.col("company_name"),
        }
    )
    board_df = (
        prefilter_source(BOARD_SILVER.rows(data), "board", "url")
        .select(*JOB_KEY, *COMMON_COLUMNS, *BOARD_COLUMNS)
        .join(warehouse_df.select("job_key", *WAREHOUSE_COLUMNS), "job_key", "left")
    )
    remote_df = (
        prefilter_source(REMOTE_SILVER.rows(data), "remote", "job_id")
        .withColumnsRenamed(
            {"company_name": "company", "processed_date": "processed_at"}
        )
        .select(*JOB_KEY, *COMMON_COLUMNS, *REMOTE_COLUMNS)
    )
    details_df = keys_df.join(
        union_all([board_df, remote_df]).withColumn("is_known", F.lit(True)),
        JOB_KEY,
        "left",
    )
    return details_df.fillna({"is_known": False}).select(
        *JOB_KEY,
        "is_known",
        *COMMON_COLUMNS,
        *BOARD_COLUMNS,
        *WAREHOUSE_COLUMNS,
        *REMOTE_COLUMNS
    )


def get_recent_job_keys(data: DataFolder) -> DataFrame:
    """Return the job posting keys from the stored downloads and the latest month of each bronze table."""

    def filter_to_latest_month(df: DataFrame, timestamp_column: str) -> DataFrame:
        month = F.trunc(utc_date(timestamp_column), "month")
        return df.filter(month == df.agg(F.max(month)).scalar())

    feed_df = (
        data.lake.read_loaded(FEED_INGEST.table)
        if data.lake
        else feed_items(data.read("api_responses"))
    )
    board_dfs = (
        adverts_of_crawls(data),
        filter_to_latest_month(data.read("board_postings"), "scraped_at"),
    )
    remote_dfs = (
        feed_df,
        filter_to_latest_month(data.read("remote_postings"), "fetched_at"),
    )
    return union_all(
        [df.selectExpr("'board' AS source_name", "url AS job_key") for df in board_dfs]
        + [
            df.selectExpr("'remote' AS source_name", "string(job_id) AS job_key")
            for df in remote_dfs
        ]
    )
