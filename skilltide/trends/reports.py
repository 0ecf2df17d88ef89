"""Reports on silver trend points."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skilltide.functions.dates import period_label
from skilltide.functions.lookups import map_value
from skilltide.functions.numbers import assign_band, quality_level
from skilltide.operators.filters import (
    Filters,
    at_least,
    at_most,
    containing,
    equal_to_code,
)
from skilltide.operators.joins import filter_to_top_groups
from skilltide.operators.profiles import (
    CountDistinct,
    MostCommon,
    TopValues,
    profile_groups,
)

FILTERS = Filters(
    keyword=containing("keyword"),
    country=equal_to_code("country_code"),
    date_from=at_least("point_date"),
    date_to=at_most("point_date"),
    min_frequency=at_least("search_frequency"),
    max_frequency=at_most("search_frequency"),
    min_quality=at_least("data_quality_score"),
)

# Technologies tracked in the growth report, by category.
KNOWN_TECHNOLOGIES = {
    "programming_languages": (
        "python",
        "javascript",
        "java",
        "typescript",
        "c++",
        "c#",
        "go",
        "rust",
        "kotlin",
        "swift",
    ),
    "frameworks": ("react", "angular", "vue", "django", "spring", "express", "laravel"),
    "databases": ("mysql", "postgresql", "mongodb", "redis", "elasticsearch"),
    "cloud_platforms": ("aws", "azure", "gcp", "docker", "kubernetes"),
    "tools": ("git", "jenkins", "terraform", "ansible"),
}
GROWTH_CUTOFF = date(2023, 1, 1)
PEAK_FACTOR = 1.5
MAX_PEAKS = 3

# Minimum search frequency for each level; anything lower is "minimal".
POPULARITY_LEVELS = {"low": 1, "medium": 20, "high": 50, "viral": 80}


def summary(points: DataFrame) -> DataFrame:
    """Return one row of summary statistics. Numeric columns are 0 for empty input."""
    # Two distinct counts expand each input row into three, so pre-aggregate to one row per series.
    series_stats = points.groupBy("keyword", "country_code").agg(
        F.count("*").alias("points"),
        F.sum("search_frequency").alias("total"),
        F.max("search_frequency").alias("highest"),
        F.min("search_frequency").alias("lowest"),
        F.min("point_date").alias("first_date"),
        F.max("point_date").alias("last_date"),
    )
    return series_stats.selectExpr(
        "sum(points) AS total_records",
        "count(DISTINCT keyword) AS unique_keywords",
        "count(DISTINCT country_code) AS countries_covered",
        "sum(total) / sum(points) AS avg_search_frequency",
        "max(highest) AS max_search_frequency",
        "min(lowest) AS min_search_frequency",
        "min(first_date) AS earliest_date",
        "max(last_date) AS latest_date",
    ).fillna(0)


def analyze_keywords(points: DataFrame, limit: int) -> DataFrame:
    """Return the most searched keywords, each with its earliest peak and the trend direction since then.

    A trend is growing or declining if the mean from the peak onward differs from the earlier mean by more
    than 10%. The means are compared by exact decimal cross-multiplication, so exactly 10% counts as stable.
    """
    sort_order = [F.desc("avg_search_frequency"), "keyword"]
    keyword_means = points.groupBy("keyword").agg(
        F.avg("search_frequency").alias("avg_search_frequency")
    )
    first_peak = F.first("point_date").over(
        Window.partitionBy("keyword").orderBy(
            F.desc("highest"), F.asc_nulls_last("point_date")
        )
    )
    subtotals = _aggregate_keyword_totals(
        filter_to_top_groups(points, keyword_means, ["keyword"], sort_order, limit)
    )
    subtotals = subtotals.withColumn("peak_date", first_peak)
    keyword_stats = subtotals.groupBy("keyword", "avg_frequency", "peak_date").agg(
        F.count("country_code").alias("countries_tracked"),
        F.max("highest").alias("peak_frequency"),
        *_before_after_aggs(F.col("peak_date")),
    )
    recent_scaled = (
        "CAST(recent_total AS decimal(19)) * CAST(older_points AS decimal(15))"
    )
    older_scaled = (
        "CAST(older_total AS decimal(19)) * CAST(recent_points AS decimal(15))"
    )
    keyword_trends = keyword_stats.selectExpr(
        "keyword",
        "avg_frequency AS avg_search_frequency",
        "recent_points + older_points AS total_data_points",
        "countries_tracked",
        "peak_frequency",
        "peak_date",
        f"""CASE WHEN recent_total = 0 OR older_total = 0 THEN 'unknown'
                 WHEN {recent_scaled} > 1.1 * {older_scaled} THEN 'growing'
                 WHEN {recent_scaled} < 0.9 * {older_scaled} THEN 'declining'
                 ELSE 'stable' END AS trend_direction""",
    )
    return keyword_trends.orderBy(*sort_order).limit(limit)


def summarize_by_country(points: DataFrame, limit: int) -> DataFrame:
    """Return the top countries and their top keywords, both ranked by mean search frequency."""
    country_stats = profile_groups(
        points,
        ["country_code"],
        unique_keywords=CountDistinct("keyword"),
        avg_search_frequency=F.avg("search_frequency"),
        most_searched_keyword=MostCommon("keyword", by="avg_search_frequency"),
        trending_keywords=TopValues("keyword", 5, by="avg_search_frequency"),
    )
    return country_stats.orderBy(F.desc("avg_search_frequency"), "country_code").limit(
        limit
    )


def build_time_series(points: DataFrame, keyword: str) -> DataFrame:
    """Compute a keyword's mean search frequency per day and country, and per month across all countries."""
    if not (keyword and keyword.strip()):
        raise ValueError("A time series needs a keyword")
    series = points.filter(F.col("keyword") == keyword.strip().lower()).withColumns(
        {period: period_label("point_date", period) for period in ("day", "month")}
    )
    stacked = series.selectExpr(
        "stack(2, 'day', day, country_code, 'month', month, 'all') AS (grain, period_label, scope)",
        "country_code",
        "search_frequency",
    )
    return stacked.groupBy(
        "grain", "period_label", F.col("scope").alias("country_code")
    ).agg(
        F.avg("search_frequency").alias("avg_search_frequency"),
        F.count_distinct("country_code").alias("countries_tracked"),
    )


def compute_technology_growth(
    points: DataFrame, limit: int, date_from: str | date | None = None
) -> DataFrame:
    """Return the most searched known technologies with their growth rate, countries and earliest peak dates.

    Growth compares the mean from the cutoff onward with the mean before it. ``date_from`` sets the cutoff
    and filters all other metrics, so ``points`` must still include the earlier rows.
    """
    categories = {
        name: category
        for category, names in KNOWN_TECHNOLOGIES.items()
        for name in names
    }
    cutoff = F.lit(str(date_from or GROWTH_CUTOFF)).cast("date")
    in_scope = F.col("point_date") >= cutoff if date_from else F.lit(True)
    is_peak = in_scope & (F.col("highest") >= PEAK_FACTOR * F.col("avg_frequency"))
    keyword_stats = (
        _aggregate_keyword_totals(
            points.filter(F.col("keyword").isin(*categories)), in_scope
        )
        .groupBy("keyword", "avg_frequency")
        .agg(
            F.expr(
                "collect_list(country_code) FILTER (WHERE scoped_points > 0) AS countries"
            ),
            F.collect_list(F.when(is_peak, F.col("point_date"))).alias("peak_days"),
            *_before_after_aggs(cutoff),
        )
    )
    recent_mean = F.expr("if(recent_total = 0, 0, recent_total / recent_points)")
    older_mean = F.expr("if(older_total = 0, 1, older_total / older_points)")
    growth = keyword_stats.filter("avg_frequency IS NOT NULL").select(
        "keyword",
        map_value("keyword", categories).alias("category"),
        F.col("avg_frequency").alias("avg_popularity"),
        F.when(older_mean > 0, 100 * (recent_mean - older_mean) / older_mean)
        .otherwise(0.0)
        .alias("growth_rate"),
        F.sort_array("countries").alias("countries_interested"),
        F.slice(F.sort_array("peak_days"), 1, MAX_PEAKS).alias("peak_periods"),
    )
    return growth.orderBy(F.desc("avg_popularity"), "keyword").limit(limit)


def list_points(points: DataFrame) -> DataFrame:
    """Return the points with popularity and quality labels, newest first."""
    popularity = F.coalesce(
        assign_band("search_frequency", POPULARITY_LEVELS), F.lit("minimal")
    )
    return points.orderBy(
        F.desc("point_date"), "keyword", "country_code", "search_frequency"
    ).select(
        "point_date",
        "keyword",
        "country_code",
        "search_frequency",
        popularity.alias("popularity_level"),
        quality_level().alias("quality_level"),
    )


def _aggregate_keyword_totals(
    points: DataFrame, in_scope: Column | None = None
) -> DataFrame:
    """Compute subtotals by (keyword, day) and (keyword, country), plus each keyword's mean over in-scope rows.

    Each keyword is reduced to one row per day and one per country regardless of its point count, so
    window partitions by keyword stay small.
    """
    scoped_frequency = (
        F.col("search_frequency")
        if in_scope is None
        else F.when(in_scope, F.col("search_frequency"))
    )
    grouping_sets = [["keyword", "point_date"], ["keyword", "country_code"]]
    subtotals = (
        points.withColumn("scoped_frequency", scoped_frequency)
        .groupingSets(grouping_sets, "keyword", "point_date", "country_code")
        .agg(
            F.sum("search_frequency").alias("total"),
            F.count("*").alias("points"),
            F.max("search_frequency").alias("highest"),
            F.sum("scoped_frequency").alias("scoped_total"),
            F.count("scoped_frequency").alias("scoped_points"),
        )
    )
    # Both grouping sets cover the same points, so both sums are doubled and their ratio is unchanged.
    window = Window.partitionBy("keyword")
    avg_frequency = F.try_divide(
        F.sum("scoped_total").over(window), F.sum("scoped_points").over(window)
    )
    return subtotals.withColumn("avg_frequency", avg_frequency)


def _before_after_aggs(cutoff: Column) -> list[Column]:
    """Build sums of daily ``total`` and ``points``: ``older_*`` before the cutoff, ``recent_*`` on or after it."""
    periods = {
        "recent": F.col("point_date") >= cutoff,
        "older": F.col("point_date") < cutoff,
    }
    return [
        F.sum(F.when(in_period, F.col(measure)).otherwise(0)).alias(
            f"{period}_{measure}"
        )
        for period, in_period in periods.items()
        for measure in ("total", "points")
    ]
