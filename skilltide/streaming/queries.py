"""Entry points for the streaming jobs. Reruns against the same lake process only new files."""

from pyspark.sql import DataFrame, SparkSession

from skilltide.streaming.jobs import BOARD_STREAM, REMOTE_STREAM, TRENDS_STREAM
from skilltide.streaming.runner import FILES_PER_BATCH


def trends_stream_upsert(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Upsert trend points and return the most recently fetched value of each, regardless of arrival order."""
    return TRENDS_STREAM.run(spark, data_dir, lake_dir, files_per_batch)


def remote_stream_ingest(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Ingest new API responses from the feed and return the latest version of each remote job."""
    return REMOTE_STREAM.run(spark, data_dir, lake_dir, files_per_batch).drop(
        "response_id", "item_no"
    )


def board_stream_daily_jobs(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Ingest new scrapes and return the distinct advert count per day and country."""
    return BOARD_STREAM.run(spark, data_dir, lake_dir, files_per_batch)
