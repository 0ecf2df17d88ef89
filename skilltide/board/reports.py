"""Reports over silver job adverts. ``unknown`` and empty strings are treated as regular values."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skilltide.functions.dates import period_label, utc_date
from skilltide.functions.numbers import quality_level
from skilltide.operators.filters import (
    Filters,
    at_least,
    at_most,
    containing,
    equal_to_code,
)
from skilltide.operators.paging import paginate
from skilltide.operators.profiles import (
    Count,
    CountDistinct,
    Distribution,
    MostCommon,
    SortedValues,
    TopValues,
    profile_groups,
    profile_top_groups,
)

FILTERS = Filters(
    title=containing("job_title"),
    title_category=containing("job_title_category"),
    company=containing("company"),
    country=equal_to_code("country_code"),
    location=containing("job_location"),
    technology=containing("technologies"),
    primary_technology=equal_to_code("primary_technology"),
    job_type=equal_to_code("job_type"),
    category=containing("category"),
    min_tech_count=at_least("tech_count"),
    max_tech_count=at_most("tech_count"),
    min_quality=at_least("data_quality_score"),
    processed_from=at_least("processed_at"),
    processed_to=at_most("processed_at"),
)

COMPANY_RANKINGS = {
    "job_count": "job_count",
    "quality": "avg_quality_score",
    "tech_diversity": "technology_count",
}
# 2 ** 14 HyperLogLog registers give a 0.8% standard error and use at most 16 KB per sketch.
SKETCH_PRECISION = 14


def summary(adverts: DataFrame) -> DataFrame:
    """Return a single row of totals, with the job type distribution and top countries."""
    return profile_groups(
        _with_lower_company(adverts),
        [],
        total_jobs=Count(),
        avg_quality_score=F.avg("data_quality_score"),
        max_quality_score=F.max("data_quality_score"),
        min_quality_score=F.min("data_quality_score"),
        avg_tech_count=F.avg("tech_count"),
        max_tech_count=F.max("tech_count"),
        unique_countries=CountDistinct("country_code"),
        unique_companies=CountDistinct("company"),
        unique_technologies=CountDistinct("primary_technology"),
        unique_categories=CountDistinct("category"),
        job_type_distribution=Distribution("job_type"),
        top_countries=Distribution("country_code", 10),
    )


def by_country(adverts: DataFrame, limit: int) -> DataFrame:
    """Return the top countries by advert count."""
    country_stats = profile_groups(
        _with_lower_company(adverts),
        ["country_code"],
        job_count=Count(),
        avg_quality_score=F.avg("data_quality_score"),
        company_count=CountDistinct("company"),
        avg_tech_count=F.avg("tech_count"),
        top_technology=MostCommon("primary_technology"),
        top_job_type=MostCommon("job_type"),
        technology_distribution=Distribution("primary_technology", 5),
    )
    return country_stats.orderBy(F.desc("job_count"), "country_code").limit(limit)


def by_technology(adverts: DataFrame, limit: int) -> DataFrame:
    """Return the top primary technologies by advert count."""
    technology_stats = profile_groups(
        adverts,
        ["primary_technology"],
        job_count=Count(),
        avg_quality_score=F.avg("data_quality_score"),
        country_count=CountDistinct("country_code"),
        avg_tech_count=F.avg("tech_count"),
        job_type_distribution=Distribution("job_type"),
        top_countries=TopValues("country_code", 3),
    )
    return technology_stats.orderBy(F.desc("job_count"), "primary_technology").limit(
        limit
    )


def by_job_type(adverts: DataFrame) -> DataFrame:
    """Aggregate adverts by job type."""
    return profile_groups(
        adverts,
        ["job_type"],
        job_count=Count(),
        avg_quality_score=F.avg("data_quality_score"),
        avg_tech_count=F.avg("tech_count"),
        country_count=CountDistinct("country_code"),
        top_technologies=TopValues("primary_technology", 5),
        country_distribution=Distribution("country_code", 5),
    )


def time_series(adverts: DataFrame, period: str) -> DataFrame:
    """Aggregate adverts by the period in which they were first scraped."""
    return adverts.groupBy(
        period_label(utc_date("processed_at"), period).alias("period_label")
    ).agg(
        F.count("*").alias("job_count"),
        F.avg("data_quality_score").alias("avg_quality_score"),
        F.count_distinct("primary_technology").alias("technology_diversity"),
        F.count_distinct("country_code").alias("country_diversity"),
    )


def by_company(adverts: DataFrame, sort_by: str, limit: int) -> DataFrame:
    """Return the top companies, grouped by lowercase name and ranked by a ``COMPANY_RANKINGS`` metric."""
    if sort_by not in COMPANY_RANKINGS:
        raise ValueError(
            f"sort_by must be one of {sorted(COMPANY_RANKINGS)}, not {sort_by!r}"
        )
    return profile_top_groups(
        _with_lower_company(adverts),
        "company",
        rank_by=COMPANY_RANKINGS[sort_by],
        limit=limit,
        job_count=Count(),
        avg_quality_score=F.avg("data_quality_score"),
        technology_count=CountDistinct("primary_technology"),
        country_count=CountDistinct("country_code"),
        technologies_used=TopValues("primary_technology"),
        countries=SortedValues("country_code"),
        job_types=TopValues("job_type"),
    )


def paged_list(adverts: DataFrame) -> DataFrame:
    """Assign each advert a list position and page number, ordered by highest quality, then most recent."""
    display_cols = [
        "job_title",
        "company",
        "country_code",
        "primary_technology",
        "tech_count",
        "job_type",
        "processed_at",
        "data_quality_score",
    ]
    sort_order = [F.desc("data_quality_score"), F.desc("processed_at"), "url"]
    return paginate(adverts.select("url", *display_cols), sort_order).select(
        "url", "list_position", "page_no", *display_cols
    )


def approximate_distinct_counts(adverts: DataFrame) -> DataFrame:
    """Estimate distinct company and title counts by country and month, with subtotals labelled ``all``.

    HyperLogLog sketches are built once at the finest grain and merged to compute the subtotals.
    """

    def build_sketch(col_name: str) -> Column:
        # hll_sketch_agg ignores empty strings, so hash the values first to include them.
        return F.hll_sketch_agg(F.xxhash64(F.lower(col_name)), SKETCH_PRECISION).alias(
            col_name
        )

    month = period_label(utc_date("processed_at"), "month").alias("period_label")
    sketches = adverts.groupBy("country_code", month).agg(
        F.count("*").alias("jobs"), build_sketch("company"), build_sketch("job_title")
    )
    totals = sketches.cube("country_code", "period_label").agg(
        F.sum("jobs").alias("job_count"),
        F.hll_sketch_estimate(F.hll_union_agg("company")).alias("approx_companies"),
        F.hll_sketch_estimate(F.hll_union_agg("job_title")).alias("approx_titles"),
    )
    return totals.fillna("all")


def load_report(adverts: DataFrame) -> DataFrame:
    """Return a single-row profile of the silver table."""
    return profile_groups(
        adverts.withColumn("quality_level", quality_level()),
        [],
        total_jobs=Count(),
        top_countries=Distribution("country_code", 10),
        top_technologies=Distribution("primary_technology", 10),
        job_types=Distribution("job_type", 10),
        quality_levels=Distribution("quality_level"),
    )


def _with_lower_company(adverts: DataFrame) -> DataFrame:
    return adverts.withColumn("company", F.lower("company"))
