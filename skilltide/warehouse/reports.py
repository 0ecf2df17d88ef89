"""Reports over the star schema. Facts are aggregated by key before dimension names are joined."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skilltide.functions.dates import period_label
from skilltide.operators.filters import (
    Filters,
    at_least,
    at_most,
    containing,
    in_month,
    in_year,
    equal_to_code,
)
from skilltide.operators.joins import join_lookup
from skilltide.operators.paging import get_page
from skilltide.operators.profiles import (
    Count,
    CountDistinct,
    Distribution,
    profile_groups,
)
from skilltide.operators.ranking import top_n_per_group, rank_top_n
from skilltide.sources.partitioning import month_partition_filter
from skilltide.warehouse.dimensions import (
    COMPANY,
    COUNTRY,
    DATA_SOURCE,
    JOB_ROLE,
    TECHNOLOGY,
    country_name,
)
from skilltide.warehouse.facts import JOB_DETAILS, TECH_ACTIVITY
from skilltide.warehouse.star import StarSchema

_COMMON_FILTERS = {
    "date_from": at_least("date_key"),
    "date_to": at_most("date_key"),
    "year": in_year("date_key"),
    "month": in_month("date_key"),
    "country": equal_to_code("country_code"),
}
ACTIVITY_FILTERS = Filters(
    **_COMMON_FILTERS,
    technology=containing("technology_key"),
    technology_type=equal_to_code("technology_type"),
    source=containing("source_name"),
    min_popularity=at_least("popularity_score"),
    min_stars=at_least("stars_count"),
    min_search_volume=at_least("search_volume"),
)
JOB_FILTERS = Filters(
    **_COMMON_FILTERS,
    company=containing("company_key"),
    title=containing("job_title"),
    job_type=equal_to_code("job_type"),
    seniority=equal_to_code("seniority"),
    role_type=equal_to_code("role_type"),
)

HEADLINE_LIMIT = 5
MAX_TECHNOLOGIES_SHOWN = 5


def build_headline_report(star: StarSchema) -> DataFrame:
    """Return the top technologies by search volume plus stars, and the top countries by job count."""
    activity = star.fact(TECH_ACTIVITY, TECHNOLOGY).groupBy("technology_key")
    totals = activity.agg(
        F.expr("sum(search_volume) + sum(stars_count) AS amount")
    ).filter("amount > 0")
    technologies = rank_top_n(
        totals, [F.desc("amount"), "technology_key"], HEADLINE_LIMIT
    )
    jobs = (
        star.fact(JOB_DETAILS, COUNTRY)
        .groupBy("country_code")
        .agg(F.count("country_code").alias("amount"))
    )
    countries = rank_top_n(
        jobs.filter("amount > 0"), [F.desc("amount"), "country_code"], HEADLINE_LIMIT
    )
    return (
        star.named(technologies, TECHNOLOGY)
        .selectExpr(
            "'technology' AS section", "rank_no", "technology_name AS label", "amount"
        )
        .union(
            countries.select(
                F.lit("country"), "rank_no", country_name("country_code"), "amount"
            )
        )
    )


def rank_technologies(star: StarSchema, limit: int) -> DataFrame:
    """Return the top technologies by job count, with their stars, search volume, popularity and country count."""
    totals = (
        star.fact(TECH_ACTIVITY, TECHNOLOGY, COUNTRY)
        .groupBy("technology_key")
        .agg(
            F.sum("job_count").alias("total_jobs"),
            F.sum("stars_count").alias("total_stars"),
            F.sum("search_volume").alias("total_search_volume"),
            F.avg("popularity_score").alias("avg_popularity_score"),
            F.count_distinct("country_code").alias("countries_count"),
        )
    )
    enriched = star.named(totals.filter("total_jobs > 0"), TECHNOLOGY)
    return rank_top_n(
        enriched,
        [F.desc("total_jobs"), "technology_key"],
        limit,
        rank_as="popularity_rank",
    ).select(
        "popularity_rank", "technology_name", "technology_type", *totals.columns[1:]
    )


def build_technology_timeline(
    star: StarSchema, limit: int, technology: str | None = None
) -> DataFrame:
    """Return the latest daily totals per technology across all countries and sources."""
    activity = ACTIVITY_FILTERS.apply(
        star.fact(TECH_ACTIVITY, TECHNOLOGY), technology=technology
    )
    order_by = [F.desc("date_key"), "technology_key"]
    latest = (
        activity.groupBy("date_key", "technology_key")
        .agg(*_activity_sum_aggs())
        .orderBy(*order_by)
        .limit(limit)
    )
    return (
        star.named(latest, TECHNOLOGY)
        .orderBy(*order_by)
        .limit(limit)
        .select(
            "date_key", "technology_name", "job_count", "stars_count", "search_volume"
        )
    )


def summarize_market(star: StarSchema) -> DataFrame:
    """Return a single-row job market summary. A null company or country counts as one distinct value."""
    jobs = star.fact(JOB_DETAILS, COMPANY, COUNTRY, DATA_SOURCE).fillna(
        "", ["company_key", "country_code"]
    )
    technology_count = star.fact(TECH_ACTIVITY, TECHNOLOGY).agg(
        F.count_distinct("technology_key")
    )
    totals = profile_groups(
        jobs,
        [],
        total_jobs=Count(),
        total_companies=CountDistinct("company_key"),
        total_countries=CountDistinct("country_code"),
        data_sources_count=CountDistinct("source_name"),
        job_types=Distribution("job_type"),
        seniority_levels=Distribution("seniority"),
    )
    return totals.select(
        "total_jobs",
        "total_companies",
        "total_countries",
        technology_count.scalar().alias("total_technologies"),
        "data_sources_count",
        "job_types",
        "seniority_levels",
    )


def summarize_by_country(star: StarSchema, limit: int) -> DataFrame:
    """Return the top countries by job count. Both facts are aggregated to one row per country before the join."""
    jobs = (
        star.fact(JOB_DETAILS, COUNTRY, COMPANY)
        .groupBy("country_code")
        .agg(
            F.count("country_code").alias("total_jobs"),
            F.count_distinct("company_key").alias("total_companies"),
        )
        .filter("total_jobs > 0")
    )
    activity = (
        star.fact(TECH_ACTIVITY, COUNTRY, TECHNOLOGY)
        .select("country_code", "technology_key")
        .distinct()
    )
    technologies = (
        top_n_per_group(
            activity, ["country_code"], ["technology_key"], MAX_TECHNOLOGIES_SHOWN
        )
        .groupBy("country_code")
        .agg(F.sort_array(F.collect_list("technology_key")).alias("technologies"))
    )
    countries = join_lookup(jobs, technologies, ["country_code"]).select(
        "country_code",
        country_name("country_code").alias("country_name"),
        "total_jobs",
        "total_companies",
        F.expr("coalesce(technologies, array()) AS technologies"),
    )
    return countries.orderBy(F.desc("total_jobs"), "country_code").limit(limit)


def summarize_by_company(star: StarSchema, min_jobs: int, limit: int) -> DataFrame:
    """Return the top companies by job count. The country list starts with a null if any job has no country."""
    companies = (
        star.fact(JOB_DETAILS, COMPANY, COUNTRY)
        .groupBy("company_key", country_name("country_code").alias("country_name"))
        .agg(F.count("company_key").alias("jobs"))
        .groupBy("company_key")
        .agg(
            F.sum("jobs").alias("total_jobs"),
            F.expr(
                "sort_array(collect_list(struct(country_name))).country_name AS countries_present"
            ),
        )
        .filter(F.col("total_jobs") >= max(min_jobs, 1))
    )
    order_by = [F.desc("total_jobs"), "company_key"]
    top_companies = star.named(companies.orderBy(*order_by).limit(limit), COMPANY)
    return (
        top_companies.orderBy(*order_by)
        .limit(limit)
        .select("company_name", "total_jobs", "countries_present")
    )


def build_market_cube(star: StarSchema) -> DataFrame:
    """Build a cube of activity totals over country, technology and month.

    The fact is pre-aggregated at the finest grain, so only the aggregates are expanded into the eight grouping sets.
    """
    month = F.trunc("date_key", "month").alias("month")
    pre_aggregated = (
        star.fact(TECH_ACTIVITY, COUNTRY, TECHNOLOGY)
        .groupBy("country_code", "technology_key", month)
        .agg(F.count("*").alias("fact_rows"), *_activity_sum_aggs())
        .withColumn("period_label", period_label("month", "month"))
    )
    cube = pre_aggregated.cube("country_code", "technology_key", "period_label").agg(
        F.sum("fact_rows").alias("fact_rows"),
        *_activity_sum_aggs(),
        F.grouping_id().cast("int").alias("rollup_level"),
    )
    return cube.select("rollup_level", *cube.columns[:-1])


def get_activity_page(star: StarSchema, page: int, **filters: object) -> DataFrame:
    """Return one page of activity rows matching ``ACTIVITY_FILTERS``, latest and most popular first."""
    activity = star.fact(
        TECH_ACTIVITY,
        COUNTRY,
        TECHNOLOGY,
        DATA_SOURCE,
        months=_build_partition_filter(filters),
    )
    enriched = star.described(activity, TECHNOLOGY)
    order_by = [
        *map(F.desc, ["date_key", "popularity_score", "search_volume"]),
        *["technology_key", "country_code", "source_name", "stars_count"],
    ]
    return get_page(ACTIVITY_FILTERS.apply(enriched, **filters), order_by, page).select(
        "list_position",
        "date_key",
        "country_code",
        country_name("country_code").alias("country_name"),
        "technology_name",
        "technology_type",
        "source_name",
        "job_count",
        "stars_count",
        "search_volume",
        "popularity_score",
        "total_matches",
    )


def list_jobs(star: StarSchema, **filters: object) -> DataFrame:
    """Return the jobs matching ``JOB_FILTERS`` with their dimension attributes, latest first."""
    jobs = star.fact(
        JOB_DETAILS,
        COUNTRY,
        COMPANY,
        JOB_ROLE,
        DATA_SOURCE,
        months=_build_partition_filter(filters),
    )
    filtered = JOB_FILTERS.apply(star.described(jobs, JOB_ROLE), **filters)
    enriched = star.described(filtered, COMPANY).select(
        "url",
        "date_key",
        "job_title",
        country_name("country_code").alias("country_name"),
        "company_name",
        "role_title",
        "role_type",
        "job_type",
        "seniority",
        "source_name",
        "data_quality_score",
    )
    return enriched.orderBy(F.desc("date_key"), "url")


def _build_partition_filter(filters: dict[str, object]) -> Column:
    """Build a partition pruning predicate from the date filters."""
    predicate = month_partition_filter(filters.get("date_from"), filters.get("date_to"))
    for name, sql_expr in (
        ("year", "year_month div 100"),
        ("month", "year_month % 100"),
    ):
        if filters.get(name) is not None:
            predicate &= F.expr(sql_expr) == int(filters[name])
    return predicate


def _activity_sum_aggs() -> list[Column]:
    return [
        F.sum(measure).alias(measure)
        for measure in ("job_count", "stars_count", "search_volume")
    ]
