"""Technology scorecard combining metrics from all five data sources."""

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from skilltide.functions.lookups import map_value_or_keep
from skilltide.functions.numbers import mean_amount
from skilltide.functions.text import UNKNOWN, folded
from skilltide.operators.unions import union_all
from skilltide.sources.rules import Rules

TOTAL_COLUMNS = [
    "board_jobs",
    "remote_jobs",
    "developers",
    "repositories",
    "total_stars",
]
MEAN_COLUMNS = ["avg_developer_salary", "avg_search_frequency"]


def build_scorecard(
    postings: DataFrame,
    remote_jobs: DataFrame,
    responses: DataFrame,
    repos: DataFrame,
    trends: DataFrame,
    rules: Rules,
) -> DataFrame:
    """Return one row per technology found in any silver table, with aliases mapped to canonical names.

    Each source is aggregated by technology. The results are unioned and re-aggregated rather than joined,
    since a technology may be missing from any source.
    """

    def resolve_alias(raw_name: Column) -> Column:
        return map_value_or_keep(raw_name, rules["tech_alias"])

    def group_by_tech(df: DataFrame, column: str) -> GroupedData:
        return df.groupBy(resolve_alias(F.col(column)).alias("technology"))

    def group_by_exploded_tech(df: DataFrame, raw_names: Column) -> GroupedData:
        exploded_tech = F.explode(
            F.array_distinct(F.transform(raw_names, resolve_alias))
        )
        return df.withColumn("technology", exploded_tech).groupBy("technology")

    count = F.count("*")
    source_metrics = [
        group_by_exploded_tech(postings, F.split(F.lower("technologies"), ",")).agg(
            count.alias("board_jobs")
        ),
        group_by_exploded_tech(remote_jobs, F.transform("job_tags", folded)).agg(
            count.alias("remote_jobs")
        ),
        group_by_exploded_tech(
            responses, F.split(F.lower("technologies_used"), ";")
        ).agg(
            count.alias("developers"),
            mean_amount("salary_usd").alias("avg_developer_salary"),
        ),
        group_by_tech(repos, "technology").agg(
            count.alias("repositories"), F.sum("stars_count").alias("total_stars")
        ),
        group_by_tech(trends, "keyword").agg(
            F.avg("search_frequency").alias("avg_search_frequency")
        ),
    ]
    merged = (
        union_all(source_metrics)
        .groupBy("technology")
        .agg(
            *[F.max(metric).alias(metric) for metric in TOTAL_COLUMNS + MEAN_COLUMNS],
            # Using an aggregate prevents predicate pushdown, so the check runs per technology, not per input row.
            F.bool_or(~F.col("technology").isin("", UNKNOWN)).alias("is_named"),
        )
    )
    return merged.filter("is_named").drop("is_named").fillna(0, TOTAL_COLUMNS)
