"""Silver-layer cleaning of developer survey answers."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skilltide.functions.lookups import map_last_regex_match, map_value_or_keep
from skilltide.functions.numbers import assign_band, extract_number_text, quality_score
from skilltide.functions.text import (
    UNKNOWN,
    digest,
    empty_as_null,
    split_list_items,
    null_as_unknown,
    trimmed,
)
from skilltide.lake import SilverJob
from skilltide.sources.partitioning import partition_by_year
from skilltide.sources.rules import Rules
from skilltide.sources.tables import Table, TableSpec

LOWEST_SALARY, HIGHEST_SALARY = 1_000, 1_000_000
SALARY_BANDS = {
    "under_50k": 0,
    "50k_80k": 50_000,
    "80k_120k": 80_000,
    "120k_180k": 120_000,
    "over_180k": 180_000,
}
QUALITY_PENALTIES = {
    "technologies_used IS NULL": 30,
    "salary_usd IS NULL": 10,
    f"country = '{UNKNOWN}'": 10,
    f"primary_role = '{UNKNOWN}'": 15,
}
TECH_STACK_COLUMNS = (
    "languages_worked",
    "databases_worked",
    "platforms_worked",
    "webframes_worked",
    "tools_tech_worked",
)


def clean_answers(answers: DataFrame, rules: Rules, as_of: datetime) -> DataFrame:
    """Deduplicate and standardize raw answers, returning one response per distinct row.

    Missing or out-of-range salaries are imputed with the mean valid salary and have a null
    ``reported_salary_usd``. The source has no respondent ID, so ``response_id`` is a hash of the raw row.
    """
    deduplicated = answers.distinct().withColumn("own_salary", _plausible_salary())
    mean_salary = deduplicated.agg(F.avg("own_salary")).scalar()
    tech_stack = split_list_items(
        F.concat_ws(";", *map(_clean_list_answer, TECH_STACK_COLUMNS)), ";"
    )
    responses = deduplicated.select(
        digest(answers).alias("response_id"),
        "survey_year",
        null_as_unknown(
            map_value_or_keep(trimmed("country"), rules["survey_country"])
        ).alias("country"),
        null_as_unknown(
            map_value_or_keep(_first_item("developer_type"), rules["survey_role"])
        ).alias("primary_role"),
        map_last_regex_match("education_level", rules["education"], "other").alias(
            "education"
        ),
        F.coalesce("own_salary", mean_salary).cast("decimal(10,2)").alias("salary_usd"),
        empty_as_null(F.array_join(tech_stack, ";")).alias("technologies_used"),
        null_as_unknown(_first_item("languages_worked")).alias("primary_language"),
        F.col("own_salary").cast("decimal(10,2)").alias("reported_salary_usd"),
    )
    quality = quality_score(QUALITY_PENALTIES, start=110)
    salary_range = null_as_unknown(assign_band("salary_usd", SALARY_BANDS))
    return responses.withColumns(
        {
            "salary_range": salary_range,
            "processed_at": F.lit(as_of),
            "data_quality_score": quality,
        }
    )


def _plausible_salary() -> Column:
    """Parse the salary (null if invalid or out of range) as a decimal, so the mean doesn't depend on row order."""
    amount = extract_number_text("salary_usd")
    return F.when(
        amount.try_cast("double").between(LOWEST_SALARY, HIGHEST_SALARY),
        amount.try_cast("decimal(27,20)"),
    )


def _clean_list_answer(column: str) -> Column:
    """Replace the string ``nan``, which some exports write for a skipped multi-select answer, with null."""
    return F.expr(
        f"if(octet_length({column}) = 3 AND lower({column}) = 'nan', NULL, {column})"
    )


def _first_item(column: str) -> Column:
    return trimmed(F.substring_index(_clean_list_answer(column), ";", 1))


SURVEY_SILVER = SilverJob(
    source="survey_answers",
    table=TableSpec(
        "silver",
        "survey_silver",
        """response_id string, survey_year int, country string, primary_role string, education string,
        salary_usd decimal(10,2), salary_range string, technologies_used string, primary_language string,
        processed_at timestamp, data_quality_score int, reported_salary_usd decimal(10,2)""",
        keys=("survey_year", "response_id"),
        partitioning=partition_by_year("survey_year"),
    ),
    clean=lambda answers, data: clean_answers(answers, data.rules, data.as_of),
    store=Table.insert_new,
)
