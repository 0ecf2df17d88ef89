"""Reports on silver survey responses. Salaries include imputed values unless noted otherwise."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skilltide.functions.numbers import mean_amount
from skilltide.functions.text import empty_as_null, split_list_items
from skilltide.operators.filters import (
    Filters,
    at_least,
    at_most,
    containing,
    equal_to,
    equal_to_code,
)
from skilltide.operators.joins import join_lookup
from skilltide.operators.profiles import (
    Count,
    CountDistinct,
    SortedValues,
    TopValues,
    profile_groups,
)
from skilltide.operators.quantiles import compute_upper_median
from skilltide.operators.sampling import simple_random_sample
from skilltide.session import checkpoint

FILTERS = Filters(
    year=equal_to("survey_year"),
    year_from=at_least("survey_year"),
    year_to=at_most("survey_year"),
    country=containing("country"),
    role=containing("primary_role"),
    education=containing("education"),
    language=containing("primary_language"),
    technology=containing("technologies_used"),
    min_salary=at_least("salary_usd"),
    max_salary=at_most("salary_usd"),
    salary_range=equal_to_code("salary_range"),
    min_quality=at_least("data_quality_score"),
)

# Salaries have cent precision and never exceed $1M: at most 10,000 buckets of 10,000 distinct values each.
SALARY_BUCKET_WIDTH = 100
QUANTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p90": 0.9}
QUANTILE_ACCURACY = 1_000


def summary(responses: DataFrame) -> DataFrame:
    """Return a one-row summary. Country and role counts are case-insensitive; the technology count is not."""
    totals = profile_groups(
        _with_technologies(_lowercase_columns(responses, "country", "primary_role")),
        [],
        total_responses=Count(),
        survey_years=SortedValues("survey_year"),
        avg_salary=mean_amount("salary_usd"),
        unique_countries=CountDistinct("country"),
        unique_roles=CountDistinct("primary_role"),
        unique_technologies=CountDistinct("technologies"),
        avg_quality_score=F.avg("data_quality_score"),
    )
    return totals.select(
        "total_responses",
        F.expr("sort_array(CAST(survey_years AS array<int>)) AS survey_years"),
        "avg_salary",
        _compute_median_salary(responses, []).scalar().alias("median_salary"),
        "unique_countries",
        "unique_roles",
        "unique_technologies",
        F.expr("coalesce(avg_quality_score, 0) AS avg_quality_score"),
    )


def summarize_by_role(responses: DataFrame, limit: int) -> DataFrame:
    """Summarize the top roles by response count. Role names are lowercased."""
    responses = _lowercase_columns(responses, "primary_role", "country")
    role_stats = profile_groups(
        _with_technologies(_nullify_empty_strings(responses, "country")),
        ["primary_role"],
        response_count=Count(),
        avg_salary=mean_amount("salary_usd"),
        top_technologies=TopValues("technologies", 5),
        countries=SortedValues("country", 5),
    )
    return (
        join_lookup(
            role_stats,
            _compute_median_salary(responses, ["primary_role"]),
            ["primary_role"],
        )
        .select(
            "primary_role",
            "response_count",
            "avg_salary",
            "median_salary",
            "top_technologies",
            "countries",
        )
        .orderBy(F.desc("response_count"), "primary_role")
        .limit(limit)
    )


def summarize_by_technology(responses: DataFrame, limit: int) -> DataFrame:
    """Summarize the most mentioned technologies. Duplicate mentions within a response count in every metric."""
    mentions = _nullify_empty_strings(responses, "primary_role", "country").select(
        "primary_role",
        "country",
        "salary_usd",
        F.posexplode(_split_technologies()).alias("place", "technology"),
    )
    totals = mentions.agg(
        F.expr(
            "struct(count_if(place = 0) AS responses, count(DISTINCT technology) AS technologies)"
        )
    )
    technology_stats = profile_groups(
        mentions,
        ["technology"],
        usage_count=Count(),
        avg_salary=mean_amount("salary_usd"),
        top_roles=TopValues("primary_role", 3),
        top_countries=TopValues("country", 3),
    )
    top_technologies = technology_stats.orderBy(
        F.desc("usage_count"), "technology"
    ).limit(limit)
    return top_technologies.withColumn("totals", totals.scalar()).selectExpr(
        "technology",
        "usage_count",
        "100 * usage_count / totals.responses AS percentage",
        "avg_salary",
        "top_roles",
        "top_countries",
        "totals.responses AS total_responses",
        "totals.technologies AS total_technologies",
    )


def summarize_by_salary_band(responses: DataFrame) -> DataFrame:
    """Summarize the responses in each salary band, omitting empty bands."""
    band_stats = profile_groups(
        _with_technologies(
            _nullify_empty_strings(
                _lowercase_columns(responses, "primary_role"), "primary_role"
            )
        ),
        ["salary_range"],
        response_count=Count(),
        avg_technologies_count=F.coalesce(
            F.avg(F.array_size("technologies")), F.lit(0.0)
        ),
        top_technologies=TopValues("technologies", 5),
        role_names=SortedValues("primary_role", 5),
    )
    # An unpartitioned window is safe here because there is only one row per band.
    percentage = (
        100
        * F.col("response_count")
        / F.sum("response_count").over(Window.partitionBy())
    )
    return band_stats.select(
        "salary_range",
        "response_count",
        percentage.alias("percentage"),
        "avg_technologies_count",
        "top_technologies",
        "role_names",
    )


def summarize_by_country(responses: DataFrame, limit: int) -> DataFrame:
    """Summarize the top countries by response count. Country names are lowercased."""
    responses = _lowercase_columns(
        responses, "country", "primary_role", "primary_language"
    )
    country_stats = profile_groups(
        _with_technologies(
            _nullify_empty_strings(responses, "primary_role", "primary_language")
        ),
        ["country"],
        response_count=Count(),
        avg_salary=mean_amount("salary_usd"),
        top_technologies=TopValues("technologies", 5),
        role_names=SortedValues("primary_role", 5),
        languages=SortedValues("primary_language", 5),
    )
    return country_stats.orderBy(F.desc("response_count"), "country").limit(limit)


def list_responses(responses: DataFrame) -> DataFrame:
    """Return responses with their technologies as an array, sorted by descending year and quality score.

    Year and score have low cardinality, so the sort key includes the ID to avoid skewed range partitions.
    """
    return responses.select(
        "survey_year",
        "country",
        "primary_role",
        "education",
        "salary_usd",
        "salary_range",
        "primary_language",
        _split_technologies().alias("technologies_list"),
        F.array_size(_split_technologies()).alias("technologies_count"),
        "data_quality_score",
    ).orderBy(F.desc("survey_year"), F.desc("data_quality_score"), "response_id")


def compute_language_demand(answers: DataFrame) -> DataFrame:
    """Count respondents per year who use each language, want to use it, or both, from the bronze answers."""

    def parse_languages(column: str) -> Column:
        items = split_list_items(F.lower(F.coalesce(column, F.lit(""))), ";")
        return F.array_distinct(F.array_remove(items, "nan"))

    respondents = answers.distinct().select(
        "survey_year",
        parse_languages("languages_worked").alias("used"),
        parse_languages("languages_want").alias("wanted"),
    )
    user_counts = respondents.groupBy("survey_year").agg(
        F.expr("count_if(size(used) > 0) AS user_count")
    )
    demand = (
        respondents.selectExpr(
            "*", "explode(array_union(used, wanted)) AS language_name"
        )
        .withColumn("uses", F.expr("array_contains(used, language_name)"))
        .withColumn("wants", F.expr("array_contains(wanted, language_name)"))
        .groupBy("survey_year", "language_name")
        .agg(
            F.count_if("uses").alias("using_count"),
            F.count_if("wants").alias("wanting_count"),
            F.expr("count_if(uses AND wants) AS keeping_count"),
        )
    )
    return join_lookup(demand, user_counts, ["survey_year"]).selectExpr(
        *demand.columns,
        "try_divide(100 * using_count, user_count) AS usage_pct",
        "try_divide(100 * keeping_count, using_count) AS keeping_pct",
    )


def estimate_technology_share(responses: DataFrame, sample_size: int) -> DataFrame:
    """Estimate each technology's usage share from a random sample of the responses that list technologies."""
    population = checkpoint(
        responses.select("response_id", "technologies_used")
    ).dropna()
    n_total = population.count()
    n_sampled = min(sample_size, n_total)
    user_counts = (
        simple_random_sample(population, "response_id", sample_size, n_total)
        .select(F.explode(F.array_distinct(_split_technologies())).alias("technology"))
        .groupBy("technology")
        .agg(F.count("*").alias("sample_users"))
    )
    return user_counts.selectExpr(
        "*",
        f"100 * sample_users / {n_sampled} AS share_pct",
        f"{n_sampled}L AS sample_size",
        f"{n_total}L AS total_responses",
    )


def compute_salary_quantiles(responses: DataFrame) -> DataFrame:
    """Compute approximate quantiles of reported salaries per year and country, using mergeable sketches.

    Each quantile is an actual salary from its group, with a rank error of at most 0.1% of the group size.
    """
    quantiles = F.percentile_approx(
        "reported_salary_usd", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    salary_stats = (
        responses.filter("reported_salary_usd IS NOT NULL")
        .groupBy("survey_year", F.lower("country").alias("country"))
        .agg(F.count("*").alias("salary_count"), quantiles.alias("quantiles"))
    )
    quantile_exprs = [
        f"quantiles[{index}] AS {name}" for index, name in enumerate(QUANTILES)
    ]
    return salary_stats.selectExpr(
        "survey_year", "country", "salary_count", *quantile_exprs
    )


def _split_technologies() -> Column:
    return F.split("technologies_used", ";")


def _with_technologies(responses: DataFrame) -> DataFrame:
    return responses.withColumn("technologies", _split_technologies())


def _lowercase_columns(responses: DataFrame, *columns: str) -> DataFrame:
    return responses.withColumns({column: F.lower(column) for column in columns})


def _nullify_empty_strings(responses: DataFrame, *columns: str) -> DataFrame:
    return responses.withColumns({column: empty_as_null(column) for column in columns})


def _compute_median_salary(responses: DataFrame, group_by: Sequence[str]) -> DataFrame:
    return compute_upper_median(
        responses, group_by, "salary_usd", SALARY_BUCKET_WIDTH, "median_salary"
    )
