"""Clean scraped job adverts for the silver layer."""

import re
from collections.abc import Iterable
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skilltide.board.reports import load_report
from skilltide.functions.lookups import (
    typed_literal,
    map_first_substring_match,
    map_last_regex_match,
    map_value,
    map_value_or_keep,
)
from skilltide.functions.numbers import quality_score
from skilltide.functions.text import (
    UNKNOWN,
    folded,
    split_list_items,
    null_as_unknown,
    trimmed,
)
from skilltide.lake import SilverJob
from skilltide.operators.ranking import top_n_per_group, prepend_key_hash
from skilltide.sources.partitioning import partition_by_hash
from skilltide.sources.rules import Rules
from skilltide.sources.tables import Table, TableSpec

DEFAULT_JOB_TYPE = "mid_level"
QUALITY_PENALTIES = {
    f"job_title = '{UNKNOWN}'": 20,
    f"company = '{UNKNOWN}'": 15,
    f"country_code = '{UNKNOWN}'": 10,
    "tech_count = 0": 25,
}


def clean_adverts(postings: DataFrame, rules: Rules) -> DataFrame:
    """Keep the earliest scrape per URL, normalise its text fields, and add a country and quality score.

    Rows with the same URL and scrape timestamp are assumed to be duplicates.
    """
    first_scrapes = top_n_per_group(
        postings.filter("url IS NOT NULL"), prepend_key_hash("url"), ["scraped_at"]
    )
    normalized = first_scrapes.select(
        "url",
        null_as_unknown(trimmed("job_title")).alias("job_title"),
        null_as_unknown(
            _strip_legal_suffix(trimmed("company"), rules["company_suffix"])
        ).alias("company"),
        "job_location",
        "technologies",
        folded("job_type").alias("job_type"),
        null_as_unknown(F.replace(folded("category"), F.lit(" "), F.lit("_"))).alias(
            "category"
        ),
        F.col("scraped_at").alias("processed_at"),
    )
    title_category = map_last_regex_match("job_title", rules["title_category"])
    adverts = _with_technologies(with_country(normalized, rules), rules).withColumns(
        {
            "job_title_category": F.coalesce(title_category, "job_title"),
            "job_type": F.coalesce(
                map_value_or_keep("job_type", rules["board_job_type"]),
                F.lit(DEFAULT_JOB_TYPE),
            ),
        }
    )
    return adverts.withColumn("data_quality_score", quality_score(QUALITY_PENALTIES))


def with_country(postings: DataFrame, rules: Rules) -> DataFrame:
    """Clean ``job_location`` and derive ``country_code`` from it.

    Use the first ``board_country`` substring match, then fall back to an official country name after the
    last comma, and finally to ``unknown``.
    """
    substring_match = map_first_substring_match(
        "lower_location", rules["board_country"]
    )
    iso_match = map_value(
        trimmed(F.substring_index("job_location", ",", -1)), rules["iso_country"]
    )
    return (
        postings.withColumn("job_location", null_as_unknown(trimmed("job_location")))
        .withColumn("lower_location", F.lower("job_location"))
        .withColumn(
            "country_code", null_as_unknown(F.coalesce(substring_match, iso_match))
        )
        .drop("lower_location")
    )


def _with_technologies(adverts: DataFrame, rules: Rules) -> DataFrame:
    """Normalise technologies and add their count and primary technology (top-priority language, else first item)."""
    raw_names = split_list_items(F.lower(F.coalesce("technologies", F.lit(""))), ",")
    canonical_names = F.array_distinct(
        F.transform(
            raw_names, lambda name: map_value_or_keep(name, rules["tech_alias"])
        )
    )
    languages = F.array_intersect(
        typed_literal(list(rules["tech_priority"]), "array<string>"), "names"
    )
    derived_cols = {
        "technologies": F.expr("if(size(names) > 0, array_join(names, ','), NULL)"),
        "primary_technology": null_as_unknown(
            F.coalesce(F.get(languages, 0), F.get("names", 0))
        ),
        "tech_count": F.size("names"),
    }
    return (
        adverts.withColumn("names", canonical_names)
        .withColumns(derived_cols)
        .drop("names")
    )


def _strip_legal_suffix(company: Column, suffixes: Iterable[str]) -> Column:
    suffix_pattern = "|".join(map(re.escape, suffixes))
    return (
        F.regexp_replace(company, rf"(?iU)\s(?<!\s\s)\s*+(?:{suffix_pattern})\.?\z", "")
        if suffix_pattern
        else company
    )


BOARD_SILVER = SilverJob(
    source="board_postings",
    table=TableSpec(
        "silver",
        "board_silver",
        """url string, job_title string, job_title_category string, company string, job_location string,
        country_code string, technologies string, primary_technology string, tech_count int,
        job_type string, category string, processed_at timestamp, data_quality_score int""",
        keys=("url",),
        partitioning=partition_by_hash("url"),
    ),
    clean=lambda postings, data: clean_adverts(postings, data.rules),
    store=Table.insert_new,
    report=load_report,
)

# A subset of the silver columns, plus the number of the load that inserted each advert.
ADVERTS_BY_LOAD = replace(
    BOARD_SILVER.table,
    name="board_by_load",
    schema="""url string, job_title string, company string, country_code string, primary_technology string,
    job_type string, processed_at timestamp, data_quality_score int, load_no int""",
)
