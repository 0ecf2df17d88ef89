"""Two fact tables and a bridge table, built with natural keys that ``star`` replaces with surrogate keys."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skilltide.functions.dates import utc_date
from skilltide.functions.lookups import map_value
from skilltide.functions.text import empty_as_null, null_as_unknown
from skilltide.operators.identifiers import with_ids, with_ids_low_shuffle
from skilltide.operators.unions import union_all
from skilltide.sources.partitioning import partition_by_month
from skilltide.sources.tables import TableSpec
from skilltide.warehouse.dimensions import (
    CALENDAR,
    COMPANY,
    COUNTRY,
    DATA_SOURCE,
    JOB_ROLE,
    TECHNOLOGY,
    Dimension,
    nullify_unknown_country,
)
from skilltide.warehouse.inputs import SilverInputs

# The silver job_type column mixes working hours and seniority; the job fact splits them into two columns.
WORKING_HOURS = ("full_time", "part_time")
SENIORITY_MAPPING = {
    "senior": "senior",
    "junior": "junior",
    "internship": "junior",
    "mid_level": "mid",
}


@dataclass(frozen=True)
class Fact:
    """A fact's table spec, its dimensions, and a function building its rows from silver with natural keys."""

    table: TableSpec
    dimensions: tuple[Dimension, ...]
    rows: Callable[[SilverInputs], DataFrame]


def _jobs(silver: SilverInputs) -> DataFrame:
    """Build one row per advert. Ids depend only on the URLs, so they match in the fact and bridge tables."""
    return with_ids(_prepare_adverts(silver), "url", "id_job")


def build_job_fact_without_shuffle(silver: SilverInputs) -> DataFrame:
    """Build the job fact from stored or checkpointed adverts, which can be assigned ids without being shuffled."""
    return with_ids_low_shuffle(_prepare_adverts(silver), "url", "id_job")


def _prepare_adverts(silver: SilverInputs) -> DataFrame:
    job_type = F.col("job_type")
    return silver["board"].select(
        "url",
        utc_date("processed_at").alias("date_key"),
        nullify_unknown_country(F.col("country_code")).alias("country_code"),
        empty_as_null(F.lower("company")).alias("company_key"),
        empty_as_null(F.lower("job_title_category")).alias("role_key"),
        F.lit("board").alias("source_name"),
        "job_title",
        null_as_unknown(F.when(job_type.isin(*WORKING_HOURS), job_type)).alias(
            "job_type"
        ),
        null_as_unknown(map_value(job_type, SENIORITY_MAPPING)).alias("seniority"),
        "data_quality_score",
        F.lower("primary_technology").alias("technology_key"),
    )


def build_job_technology_bridge(jobs: DataFrame) -> DataFrame:
    """Build the bridge rows linking each job fact row to its primary technology."""
    return jobs.selectExpr("id_job", "url", "technology_key", "true AS is_primary")


def _build_activity_fact(silver: SilverInputs) -> DataFrame:
    """Union search trend points, repositories and daily job counts, filling missing measures with 0."""
    searches = silver["trends"].selectExpr(
        "'trends' AS source_name",
        "point_date AS date_key",
        "country_code",
        "keyword AS technology_key",
        "bigint(search_frequency) AS search_volume",
        "data_quality_score",
    )
    repos = (
        silver["repos"]
        .filter("technology <> ''")
        .withColumns(
            {"source_name": F.lit("repos"), "date_key": utc_date("processed_at")}
        )
        .withColumnRenamed("technology", "technology_key")
        .drop("processed_at")
    )
    job_counts = (
        _prepare_adverts(silver)
        .groupBy("source_name", "date_key", "country_code", "technology_key")
        .agg(F.count("*").alias("job_count"))
    )
    return union_all([searches, repos, job_counts]).fillna(0)


TECH_ACTIVITY = Fact(
    TableSpec(
        "gold",
        "fact_tech_activity",
        """date_key date, id_country bigint, id_technology bigint, id_source bigint, job_count bigint,
        stars_count bigint, forks_count bigint, search_volume bigint, popularity_score double,
        data_quality_score int""",
        partitioning=partition_by_month("date_key"),
    ),
    (CALENDAR, COUNTRY, TECHNOLOGY, DATA_SOURCE),
    _build_activity_fact,
)
JOB_DETAILS = Fact(
    TableSpec(
        "gold",
        "fact_job_details",
        """id_job bigint, url string, date_key date, id_country bigint, id_company bigint,
        id_job_role bigint, id_source bigint, job_title string, job_type string, seniority string,
        data_quality_score int""",
        partitioning=partition_by_month("date_key"),
    ),
    (CALENDAR, COUNTRY, COMPANY, JOB_ROLE, DATA_SOURCE),
    _jobs,
)
JOB_TECHNOLOGIES = Fact(
    TableSpec(
        "gold",
        "bridge_job_technologies",
        "id_job bigint, id_technology bigint, is_primary boolean",
    ),
    (TECHNOLOGY,),
    lambda silver: build_job_technology_bridge(_jobs(silver)),
)

FACTS = (TECH_ACTIVITY, JOB_DETAILS, JOB_TECHNOLOGIES)
