"""Reports on the silver repositories table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skilltide.functions.dates import period_label, utc_date
from skilltide.operators.filters import (
    Filters,
    at_least,
    at_most,
    containing,
    equal_to_code,
    equal_to_ignore_case,
)
from skilltide.operators.paging import get_page
from skilltide.operators.profiles import (
    Count,
    CountDistinct,
    Distribution,
    profile_groups,
)
from skilltide.operators.ranking import top_n_per_group
from skilltide.repos.scores import ACTIVITY_LEVELS

FILTERS = Filters(
    technology=containing("technology"),
    search_type=equal_to_ignore_case("search_type"),
    activity_level=equal_to_code("activity_level"),
    min_stars=at_least("stars_count"),
    max_stars=at_most("stars_count"),
    min_forks=at_least("forks_count"),
    max_forks=at_most("forks_count"),
    min_popularity=at_least("popularity_score"),
    max_popularity=at_most("popularity_score"),
    created_from=at_least("created_at"),
    created_to=at_most("created_at"),
    min_quality=at_least("data_quality_score"),
)

RANKING_COLUMNS = {
    "popularity": "popularity_score",
    "stars": "stars_count",
    "forks": "forks_count",
}
SUMMARY_COLUMNS = (
    "repo_name",
    "technology",
    "stars_count",
    "forks_count",
    "popularity_score",
    "activity_level",
)


def summary(repos: DataFrame) -> DataFrame:
    """Return a single row with totals, averages and counts per activity level."""
    return repos.agg(
        F.count("*").alias("total_repositories"),
        F.avg("stars_count").alias("avg_stars"),
        F.max("stars_count").alias("max_stars"),
        F.min("stars_count").alias("min_stars"),
        F.avg("forks_count").alias("avg_forks"),
        F.avg("popularity_score").alias("avg_popularity_score"),
        F.avg("data_quality_score").alias("avg_quality_score"),
        F.count_distinct("technology").alias("unique_technologies"),
        *_activity_level_aggs(),
    )


def summarize_by_technology(repos: DataFrame, limit: int) -> DataFrame:
    """Summarize the top ``limit`` technologies by repository count."""
    technology_stats = repos.groupBy("technology").agg(
        *_count_and_mean_aggs(),
        F.sum("stars_count").alias("total_stars"),
        F.max("stars_count").alias("max_stars"),
        *_activity_level_aggs(),
    )
    return technology_stats.orderBy(F.desc("repository_count"), "technology").limit(
        limit
    )


def summarize_by_activity(repos: DataFrame) -> DataFrame:
    """Return the repository count and average metrics for each activity level."""
    return repos.groupBy("activity_level").agg(
        *_count_and_mean_aggs(),
        F.avg("days_since_creation").alias("avg_days_since_creation"),
        F.avg("data_quality_score").alias("avg_quality_score"),
    )


def build_time_series(
    repos: DataFrame, period: str, technology_label: str
) -> DataFrame:
    """Aggregate repositories by creation period, labeling each row with the technology filter that was applied."""
    return repos.groupBy(
        period_label(utc_date("created_at"), period).alias("period_label")
    ).agg(
        F.count("*").alias("repository_count"),
        F.avg("stars_count").alias("avg_stars"),
        F.avg("popularity_score").alias("avg_popularity_score"),
        F.lit(technology_label).alias("technology"),
    )


def rank_most_popular(
    repos: DataFrame, sort_by: Sequence[str], limit: int
) -> DataFrame:
    """Return the top repositories for each ``RANKING_COLUMNS`` key in ``sort_by``, in a single pass."""
    if not sort_by or set(sort_by) - RANKING_COLUMNS.keys():
        raise ValueError(
            f"sort_by must name some of {sorted(RANKING_COLUMNS)}, not {sort_by!r}"
        )
    sort_keys = [
        F.when(F.col("sort_by") == name, F.col(RANKING_COLUMNS[name])).desc()
        for name in sort_by
    ]
    exploded = repos.withColumn("sort_by", F.explode(F.lit(sorted(set(sort_by)))))
    top_repos = top_n_per_group(
        exploded, ["sort_by"], [*sort_keys, "repo_id"], limit, rank_as="rank_no"
    )
    return top_repos.select(
        "sort_by", "rank_no", "repo_id", *SUMMARY_COLUMNS, "created_at"
    )


def get_repos_page(repos: DataFrame, page: int) -> DataFrame:
    """Return one page of repositories, most popular first."""
    repo_summaries = repos.select("repo_id", *SUMMARY_COLUMNS, "created_at")
    return get_page(repo_summaries, [F.desc("popularity_score"), "repo_id"], page)


def lookup_repos(repos: DataFrame, repo_ids: DataFrame) -> DataFrame:
    """Return the stored record for each distinct ``repo_id`` in ``repo_ids``, with nulls for unmatched IDs."""
    joined = (
        repo_ids.select("repo_id")
        .distinct()
        .join(repos.withColumn("is_known", F.lit(True)), "repo_id", "left")
    )
    return joined.fillna({"is_known": False}).select(
        "repo_id", "is_known", *SUMMARY_COLUMNS, "collected_at"
    )


def load_report(repos: DataFrame) -> DataFrame:
    """Return a single-row summary of the silver table."""
    return profile_groups(
        repos,
        [],
        repository_count=Count(),
        unique_technologies=CountDistinct("technology"),
        avg_quality_score=F.avg("data_quality_score"),
        top_technologies=Distribution("technology", 10, count_as="repositories"),
        activity_levels=Distribution("activity_level", count_as="repositories"),
    )


def _count_and_mean_aggs() -> list[Column]:
    return [
        F.count("*").alias("repository_count"),
        F.avg("stars_count").alias("avg_stars"),
        F.avg("forks_count").alias("avg_forks"),
        F.avg("popularity_score").alias("avg_popularity_score"),
    ]


def _activity_level_aggs() -> list[Column]:
    return [
        F.count_if(F.col("activity_level") == level).alias(f"{level}_count")
        for level in ACTIVITY_LEVELS
    ]
