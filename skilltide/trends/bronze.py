"""Bronze landing table and backfill planning for trend points."""

import math
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skilltide.lake import ingested_table_spec
from skilltide.operators.unions import union_all
from skilltide.session import checkpoint
from skilltide.sources.partitioning import Partitioning, spread_over_cores
from skilltide.sources.schemas import BRONZE_SCHEMAS

SERIES_KEY = ["keyword", "country_code"]
COUNTRIES_PER_CHUNK = 10_000

LANDED_POINTS = ingested_table_spec(
    "trend_points",
    BRONZE_SCHEMAS["trend_points"] + ", point_year int, point_month int, point_day int",
    partitioning=Partitioning(
        {
            "point_year": "year(point_date)",
            "point_month": "month(point_date)",
            "point_day": "day(point_date)",
        },
        spread_over_cores,
    ),
)


def filter_points_with_keys(points: DataFrame) -> DataFrame:
    """Drop points with a null keyword, country or date. The remaining rows are ingested unchanged."""
    return points.dropna(subset=["keyword", "country", "point_date"])


def build_fetch_plan(
    points: DataFrame, start: str | date, end: str | date
) -> DataFrame:
    """Count stored and missing days per month of the period, for each keyword and country in the silver points.

    ``start`` is truncated to the first of its month, and the last month is cut off at ``end``.
    """
    start_date = date.fromisoformat(str(start)).replace(day=1)
    end_date = date.fromisoformat(str(end))
    if end_date < start_date:
        raise ValueError(f"The period ends on {end}, before it starts on {start}")
    series = checkpoint(_count_stored_days(points, start_date, end_date))
    months = F.sequence(F.lit(start_date), F.lit(end_date), F.expr("INTERVAL 1 MONTH"))
    return (
        _cross_join_keywords_and_countries(series)
        .join(series, SERIES_KEY, "left")
        .withColumn("range_start", F.explode(months))
        .withColumn("range_end", F.least(F.last_day("range_start"), F.lit(end_date)))
        .withColumn("days_stored", F.expr("coalesce(days_by_month[range_start], 0)"))
        .selectExpr(
            "range_start",
            "range_end",
            *SERIES_KEY,
            "days_stored",
            "day(range_end) - days_stored AS days_missing",
        )
    )


def _count_stored_days(
    points: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Return one row per series, with a map from month to the number of days stored within the period."""
    month = F.when(
        F.col("point_date").between(start_date, end_date),
        F.trunc("point_date", "month"),
    ).alias("month")
    # A month's days fit in one integer bitmask, which avoids a second aggregation pass for a distinct count.
    counts = points.groupBy(*SERIES_KEY, month).agg(
        F.expr("bit_count(bit_or(shiftleft(1L, day(point_date)))) AS days")
    )
    entries = F.expr(
        "collect_list(struct(month, days)) FILTER (WHERE month IS NOT NULL)"
    )
    return counts.groupBy(*SERIES_KEY).agg(
        F.map_from_entries(entries).alias("days_by_month")
    )


def _cross_join_keywords_and_countries(series: DataFrame) -> DataFrame:
    """Return the Cartesian product of keywords and countries that the fetch plan requires.

    An array of countries is exploded for each keyword within its partition. Countries are counted first
    and, if there are too many, hashed into several chunks to bound the array size.
    """
    keywords = series.select("keyword").distinct()
    countries = series.select("country_code").distinct()
    n_chunks = max(math.ceil(countries.count() / COUNTRIES_PER_CHUNK), 1)
    chunk_id = F.pmod(F.xxhash64("country_code"), F.lit(n_chunks))
    chunks = (
        countries.filter(chunk_id == i).agg(F.collect_list("country_code")).scalar()
        for i in range(n_chunks)
    )
    keywords_with_countries = union_all(
        keywords.withColumn("countries", chunk) for chunk in chunks
    )
    return keywords_with_countries.select(
        "keyword", F.explode("countries").alias("country_code")
    )
