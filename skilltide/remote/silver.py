"""Cleaning of remote job postings."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skilltide.functions.lookups import map_first_substring_match, map_value
from skilltide.functions.numbers import finite_number
from skilltide.functions.text import UNKNOWN, digest, folded
from skilltide.lake import SilverJob
from skilltide.operators.ranking import top_n_per_group
from skilltide.remote.reports import NOT_SPECIFIED, load_report
from skilltide.sources.partitioning import UNPARTITIONED, partition_by_id_range
from skilltide.sources.rules import Rules
from skilltide.sources.tables import Table, TableSpec

QUALITY_SCORE = 100

# Map substrings of the feed's job level and type to standard labels. Order matters: the first match is used.
JOB_LEVELS = {
    "senior": "Senior",
    "junior": "Junior",
    "mid": "Mid-level",
    "entry": "Entry-level",
}
JOB_TYPES = {
    "full": "Full-time",
    "part": "Part-time",
    "contract": "Contract",
    "freelance": "Freelance",
}


def clean_jobs(
    postings: DataFrame, rules: Rules, settle_ties: bool = False
) -> DataFrame:
    """Deduplicate postings to the latest record per job and standardize them.

    Rows with the same job ID and fetch time are usually exact duplicates, but a landed response can contain two
    versions. ``settle_ties`` breaks such ties deterministically, at the cost of reading every column.
    """
    newest_first = (
        [F.desc("fetched_at"), digest(postings)]
        if settle_ties
        else [F.desc("fetched_at")]
    )
    return standardize_postings(
        top_n_per_group(postings, ["job_id"], newest_first), rules
    )


def standardize_postings(postings: DataFrame, rules: Rules) -> DataFrame:
    """Map postings to the silver schema, deriving the country code, standardized level and type, and salary columns.

    Currencies are not converted, and salary bounds are kept as is even if the minimum exceeds the maximum.
    """
    country_mapping = rules["remote_country"]
    country = F.coalesce(
        map_value("place", country_mapping),
        map_first_substring_match("place", country_mapping, UNKNOWN),
    )
    lowercase_columns = {
        "place": folded("job_geo"),
        "level": F.lower("job_level"),
        "type": F.lower("job_type"),
    }
    renamed = postings.withColumns(lowercase_columns).withColumnsRenamed(
        {
            "pub_date": "publication_date",
            "url": "job_url",
            "fetched_at": "processed_date",
        }
    )
    jobs = renamed.withColumns(
        {
            "job_id": F.col("job_id").cast("string"),
            "job_title": F.trim("job_title"),
            "company_name": F.trim("company_name"),
            "job_location": F.trim("job_geo"),
            "job_description": F.trim("job_excerpt"),
            "country_code": country,
            "job_level_standardized": map_first_substring_match(
                "level", JOB_LEVELS, NOT_SPECIFIED
            ),
            "job_type_standardized": map_first_substring_match(
                "type", JOB_TYPES, NOT_SPECIFIED
            ),
            "tags_count": F.expr("coalesce(array_size(job_tags), 0)"),
            "salary_min": finite_number("annual_salary_min"),
            "salary_max": finite_number("annual_salary_max"),
            "data_quality_score": F.lit(QUALITY_SCORE),
        }
    )
    return jobs.drop(
        *lowercase_columns,
        "job_geo",
        "job_excerpt",
        "annual_salary_min",
        "annual_salary_max"
    ).selectExpr(
        "*",
        "salary_min / 2 + salary_max / 2 AS salary_avg",
        "salary_min IS NOT NULL OR salary_max IS NOT NULL AS has_salary_info",
    )


_TABLE = TableSpec(
    "silver",
    "remote_silver",
    """job_id string, job_title string, company_name string, company_logo string, job_location string,
    country_code string, job_level string, job_level_standardized string, job_type string,
    job_type_standardized string, publication_date string, job_description string, job_url string,
    job_tags array<string>, tags_count int, job_industry string, salary_min double, salary_max double,
    salary_avg double, salary_currency string, has_salary_info boolean, processed_date timestamp,
    data_quality_score int""",
    keys=("job_id",),
    version=("processed_date",),
    partitioning=partition_by_id_range("job_id"),
)

REMOTE_SILVER = SilverJob(
    source="remote_postings",
    table=_TABLE,
    clean=lambda postings, data: clean_jobs(
        postings, data.rules, settle_ties=data.lake is not None
    ),
    store=Table.upsert,
    report=load_report,
    backup=replace(_TABLE, layer="backup", partitioning=UNPARTITIONED, plain=True),
)
