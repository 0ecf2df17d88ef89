"""Entry points that span all sources."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skilltide.lake import DataFolder, Lake
from skilltide.operators.filters import Filters, equal_to
from skilltide.operators.unions import create_literal_df
from skilltide.plans.lookups import lookup_job_details, get_recent_job_keys
from skilltide.plans.refresh import Scope, refresh, get_table_row_counts
from skilltide.plans.run_log import read_run_history
from skilltide.sources.database import Database
from skilltide.warehouse.facts import FACTS
from skilltide.warehouse.star import open_star_schema


def full_refresh_run(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    skip_layers: Sequence[str] = (),
    only_layer: str | None = None,
    skip_sources: Sequence[str] = (),
) -> DataFrame:
    """Run bronze, silver and gold for all six sources, and return the row count of every table in the lake.

    Only new files are ingested. A failing source doesn't stop the others, but ``RefreshIncomplete``
    is raised once they have finished. Each job's status is recorded in the lake's run log.
    """
    scope = Scope(skip_layers, only_layer, skip_sources)
    lake = Lake(spark, lake_dir)
    refresh(DataFolder(spark, data_dir), lake, scope)
    return get_table_row_counts(lake)


def lake_table_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count of every bronze, silver and gold table in an existing lake."""
    return get_table_row_counts(_lake(spark, data_dir))


def lake_journal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full run history of an existing lake, including failed, running and interrupted jobs."""
    return read_run_history(_lake(spark, data_dir))


def job_detail_lookup(
    spark: SparkSession, data_dir: str, keys: DataFrame | str | None = None
) -> DataFrame:
    """Look up stored job postings in bulk, including warehouse details for board postings.

    ``keys`` is a DataFrame of (``source_name``, ``job_key``), or a single ``board:URL`` or ``remote:ID`` string.
    It defaults to the postings from the stored downloads and the latest month.
    """
    data = DataFolder(spark, data_dir)
    if isinstance(keys, str):
        source, _, key = keys.partition(":")
        if source not in ("board", "remote"):
            raise ValueError(f"A key is written board:URL or remote:ID, not {keys!r}")
        keys = create_literal_df(
            spark,
            [{"source_name": source, "job_key": key}],
            "source_name string, job_key string",
        )
    return lookup_job_details(data, get_recent_job_keys(data) if keys is None else keys)


def _lake(spark: SparkSession, data_dir: str) -> Lake:
    lake = DataFolder(spark, data_dir).lake
    if lake is None:
        raise ValueError(f"{data_dir} is not a lake")
    return lake
