"""Cleaning and scoring of repository snapshots."""

from dataclasses import replace
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skilltide.functions.dates import parse_iso_time, full_days_between
from skilltide.functions.numbers import quality_score
from skilltide.functions.text import folded, null_as_unknown
from skilltide.lake import SilverJob
from skilltide.operators.ranking import top_n_per_group
from skilltide.repos.reports import load_report
from skilltide.repos.scores import with_scores
from skilltide.sources.partitioning import partition_by_id_range
from skilltide.sources.tables import Table, TableSpec

COUNT_COLUMNS = ("stars_count", "forks_count", "watchers_count", "open_issues_count")
DEFAULT_CREATED_AT = datetime(2008, 1, 1, tzinfo=timezone.utc)
INVALID_NAME_CHARS_PATTERN = r"[^\p{L}\p{N}_.\-]"
QUALITY_PENALTIES = {
    "days_since_creation > 3650": 10,
    "popularity_score = 0": 20,
    "repo_name RLIKE 'test|tmp|temp'": 15,
}

# Raw columns that break ties on collection time, so deduplication does not depend on row order.
TIE_BREAKERS = (
    "repo_name",
    "technology",
    "search_type",
    *COUNT_COLUMNS,
    "created_at",
    "collected_at",
)


def parse_collection_time(as_of: datetime) -> Column:
    """Parse ``collected_at``, falling back to ``as_of`` if it is missing or malformed."""
    return F.coalesce(parse_iso_time("collected_at"), F.lit(as_of))


def clean_snapshots(snapshots: DataFrame, as_of: datetime) -> DataFrame:
    """Return the latest snapshot of each repository, with defaults filled in and scores computed at ``as_of``."""
    timestamped = snapshots.filter("repo_id IS NOT NULL").withColumn(
        "collected", parse_collection_time(as_of)
    )
    latest = top_n_per_group(
        timestamped,
        ["repo_id"],
        [F.desc(name) for name in ("collected", *TIE_BREAKERS)],
    )
    created_at = F.coalesce("created_at", F.lit(DEFAULT_CREATED_AT))
    repos = latest.select(
        "repo_id",
        null_as_unknown(
            F.regexp_replace(F.lower("repo_name"), INVALID_NAME_CHARS_PATTERN, "")
        ).alias("repo_name"),
        null_as_unknown(folded("technology")).alias("technology"),
        null_as_unknown("search_type").alias("search_type"),
        *[F.expr(f"greatest({column}, 0) AS {column}") for column in COUNT_COLUMNS],
        created_at.alias("created_at"),
        F.col("collected").alias("collected_at"),
        F.greatest(full_days_between(created_at, F.lit(as_of)), F.lit(0)).alias(
            "days_since_creation"
        ),
    )
    quality = quality_score(QUALITY_PENALTIES)
    return with_scores(repos).withColumns(
        {"processed_at": F.lit(as_of), "data_quality_score": quality}
    )


REPOS_SILVER = SilverJob(
    source="repo_snapshots",
    table=TableSpec(
        "silver",
        "repos_silver",
        """repo_id bigint, repo_name string, technology string, search_type string, stars_count bigint,
        forks_count bigint, watchers_count bigint, open_issues_count bigint, created_at timestamp,
        collected_at timestamp, days_since_creation int, popularity_score double, activity_score double,
        activity_level string, processed_at timestamp, data_quality_score int""",
        keys=("repo_id",),
        version=("collected_at",),
        partitioning=partition_by_id_range("repo_id"),
    ),
    clean=lambda snapshots, data: clean_snapshots(snapshots, data.as_of),
    store=Table.upsert,
    report=load_report,
)

# A narrower table that also tracks which load inserted each repository and which one last wrote it.
REPOS_BY_LOAD = replace(
    REPOS_SILVER.table,
    name="repos_by_load",
    schema="""repo_id bigint, repo_name string, technology string, stars_count bigint, forks_count bigint,
    collected_at timestamp, activity_level string, data_quality_score int, first_load int, last_load int""",
    version=("last_load",),
    set_once=("first_load",),
)
