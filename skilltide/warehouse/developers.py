"""The developer activity fact table, built from survey responses."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skilltide.functions.dates import utc_date
from skilltide.functions.lookups import map_value
from skilltide.sources.rules import Rules
from skilltide.sources.tables import TableSpec
from skilltide.warehouse.dimensions import COUNTRY, DATA_SOURCE, TECHNOLOGY
from skilltide.warehouse.star import StarSchema

DIMENSIONS = (COUNTRY, TECHNOLOGY, DATA_SOURCE)
DEVELOPER_ACTIVITY = TableSpec(
    "gold",
    "fact_developer_activity",
    """survey_year int, id_country bigint, id_technology bigint, id_source bigint, date_key date,
    developer_count bigint, avg_developer_salary decimal(10,2)""",
)


def build_developer_activity(
    responses: DataFrame, rules: Rules, star: StarSchema
) -> DataFrame:
    """Build ``DEVELOPER_ACTIVITY``: developer count and average salary per year, country and primary language.

    Countries missing from the country dimension are grouped under a null id. If a group's responses
    were processed on several days, the latest is used as its ``date_key``.
    """
    totals = (
        responses.filter("primary_language <> ''")
        .groupBy(
            "survey_year",
            "country",
            F.lower("primary_language").alias("technology_key"),
        )
        .agg(
            F.count("*").alias("developers"),
            F.count("salary_usd").alias("salaries"),
            F.expr("sum(bigint(salary_usd * 100)) AS cents"),
            F.max("processed_at").alias("processed_at"),
        )
    )
    code = F.coalesce(
        map_value(F.lower("country"), rules["board_country"]),
        map_value("country", rules["iso_country"]),
    )
    with_ids = star.with_ids(
        totals.withColumns({"country_code": code, "source_name": F.lit("survey")}),
        DIMENSIONS,
    )
    avg_cents_expr = "(2 * sum(cents) + sum(salaries)) div nullif(2 * sum(salaries), 0)"
    return with_ids.groupBy(
        "survey_year", *(dimension.id_column for dimension in DIMENSIONS)
    ).agg(
        utc_date(F.max("processed_at")).alias("date_key"),
        F.sum("developers").alias("developer_count"),
        F.expr(f"({avg_cents_expr}) * 0.01 AS avg_developer_salary"),
    )
