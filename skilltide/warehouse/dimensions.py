"""The six dimension tables. Name-based keys are lowercased, so members are deduplicated case-insensitively."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skilltide.functions.dates import utc_date
from skilltide.functions.lookups import (
    map_first_substring_match,
    map_value,
    map_value_or_keep,
)
from skilltide.functions.text import UNKNOWN
from skilltide.operators.identifiers import with_ids
from skilltide.operators.joins import join_lookup
from skilltide.operators.merge import get_new_rows
from skilltide.operators.unions import create_literal_df, union_all
from skilltide.session import checkpoint
from skilltide.sources.tables import Table, TableSpec
from skilltide.warehouse.inputs import SilverInputs

SOURCE_TYPES = {
    "trends": "trends",
    "survey": "survey",
    "salaries": "job_board",
    "repos": "repository",
    "board": "job_board",
}

# Display names by country code; unlisted countries fall back to their code.
COUNTRY_NAMES = {
    "FR": "France",
    "DE": "Germany",
    "GB": "United Kingdom",
    "UK": "United Kingdom",
    "NL": "Netherlands",
    "ES": "Spain",
    "IT": "Italy",
    "AT": "Austria",
}

# Technologies grouped by type, and the display category for each type.
TECHNOLOGIES_BY_TYPE = {
    "language": ("python", "javascript", "java", "c++", "go", "rust", "php", "ruby"),
    "framework": ("react", "vue", "angular", "django", "flask", "spring"),
    "database": ("mysql", "postgresql", "mongodb", "redis"),
    "cloud": ("aws", "azure", "gcp", "docker", "kubernetes"),
}
TECHNOLOGY_CATEGORIES = {
    "language": "Programming Language",
    "framework": "Framework",
    "database": "Database",
    "cloud": "Cloud/DevOps",
    "other": "Other",
}

# Keywords that classify a role's type and seniority. Order matters: the first match is used.
ROLE_TYPE_KEYWORDS = {
    "developer": "developer",
    "engineer": "developer",
    "data": "data",
    "manager": "management",
}
ROLE_SENIORITY_KEYWORDS = {"senior": "senior", "lead": "senior", "junior": "junior"}
ROLE_CATEGORIES = {
    "developer": "Development",
    "data": "Data",
    "management": "Management",
    "other": "Other",
}


@dataclass(frozen=True)
class Dimension:
    """A dimension's table spec, the id column facts reference, and a function building its members from silver."""

    table: TableSpec
    id_column: str
    members: Callable[[SilverInputs], DataFrame]

    @property
    def key(self) -> str:
        """The name of the natural key column."""
        return self.table.keys[0]

    def identified(
        self, members: DataFrame, existing: DataFrame | None = None
    ) -> DataFrame:
        """Assign surrogate keys that don't collide with existing rows. Dates use their natural key as the id."""
        return (
            members
            if self.id_column == self.key
            else with_ids(members, self.key, self.id_column, existing)
        )

    def extend(self, table: Table, members: DataFrame) -> int:
        """Insert members that aren't in the table yet. Existing rows keep their id and display name."""
        if not table.exists():
            return table.overwrite(self.identified(members))
        existing = table.read()
        return table.append(
            self.identified(
                get_new_rows(existing, checkpoint(members), [self.key]), existing
            )
        )


def country_name(code: Column | str) -> Column:
    """Map a country code to its display name, falling back to the code."""
    return map_value_or_keep(code, COUNTRY_NAMES)


def nullify_unknown_country(code: Column) -> Column:
    """Replace empty and ``UNKNOWN`` country codes with null."""
    return F.when(~code.isin("", UNKNOWN), code)


def extract_companies(adverts: DataFrame) -> DataFrame:
    """Extract company dimension members from silver adverts."""
    names = adverts.selectExpr("company AS value").distinct()
    return _deduplicate_names(names, "company_key", "company_name").withColumn(
        "sector", F.lit("Technology")
    )


def with_technology_attributes(totals: DataFrame, silver: SilverInputs) -> DataFrame:
    """Add technology attributes to fact aggregates without building the full dimension.

    In the fact sources, a technology's name equals its key. Only survey responses can introduce a
    different casing, so the other sources don't need to be scanned again.
    """
    survey_names = _deduplicate_names(
        _union_distinct_values(silver, {"survey": "primary_language"}),
        "technology_key",
        "technology_name",
    )
    joined = join_lookup(totals, survey_names, ["technology_key"])
    return _classify_technologies(
        joined.withColumn(
            "technology_name", F.least("technology_name", "technology_key")
        )
    )


def _build_calendar_dim(silver: SilverInputs) -> DataFrame:
    processed_date = utc_date("processed_at")
    point_date = F.col("point_date")
    date_columns = {
        "trends": point_date,
        "salaries": point_date,
        "repos": processed_date,
        "survey": processed_date,
        "board": processed_date,
    }
    return (
        _union_distinct_values(silver, date_columns)
        .distinct()
        .selectExpr(
            "value AS date_key",
            "day(value) AS cal_day",
            "month(value) AS cal_month",
            "quarter(value) AS cal_quarter",
            "year(value) AS cal_year",
            "dayofweek(value) AS day_of_week",
            # Not the ISO week: weeks start on Sunday, and the days before the first Sunday are week 0.
            "int((dayofyear(value) + 7 - dayofweek(value)) div 7) AS week_of_year",
            "dayofweek(value) IN (1, 7) AS is_weekend",
        )
    )


def _build_country_dim(silver: SilverInputs) -> DataFrame:
    codes = _union_distinct_values(
        silver, dict.fromkeys(["trends", "salaries", "board"], F.col("country_code"))
    )
    # Filter on an aggregate to prevent predicate pushdown, which would evaluate the filter on every input row.
    distinct_codes = (
        codes.groupBy("value")
        .agg(F.min(nullify_unknown_country(F.col("value"))).alias("country_code"))
        .dropna()
    )
    return distinct_codes.select(
        "country_code",
        country_name("country_code").alias("country_name"),
        F.lit("Europe").alias("region_name"),
    )


def _build_technology_dim(silver: SilverInputs) -> DataFrame:
    columns = {
        "trends": "keyword",
        "repos": "technology",
        "board": "primary_technology",
        "survey": "primary_language",
    }
    return _classify_technologies(
        _deduplicate_names(
            _union_distinct_values(silver, columns), "technology_key", "technology_name"
        )
    )


def _classify_technologies(technologies: DataFrame) -> DataFrame:
    type_by_name = {
        name: tech_type
        for tech_type, names in TECHNOLOGIES_BY_TYPE.items()
        for name in names
    }
    with_type = technologies.withColumn(
        "technology_type",
        F.coalesce(map_value("technology_key", type_by_name), F.lit("other")),
    )
    return with_type.withColumn(
        "technology_category", map_value("technology_type", TECHNOLOGY_CATEGORIES)
    )


def _build_role_dim(silver: SilverInputs) -> DataFrame:
    titles = _union_distinct_values(
        silver, {"survey": "primary_role", "board": "job_title_category"}
    )
    return (
        _deduplicate_names(titles, "role_key", "role_title")
        .withColumn(
            "role_type",
            map_first_substring_match("role_key", ROLE_TYPE_KEYWORDS, "other"),
        )
        .select(
            "role_key",
            "role_title",
            map_value("role_type", ROLE_CATEGORIES).alias("role_category"),
            "role_type",
            map_first_substring_match("role_key", ROLE_SENIORITY_KEYWORDS, "mid").alias(
                "seniority_level"
            ),
        )
    )


def _build_data_source_dim(silver: SilverInputs) -> DataFrame:
    rows = [
        {"source_name": name, "source_type": source_type}
        for name, source_type in SOURCE_TYPES.items()
    ]
    return create_literal_df(
        silver.spark, rows, "source_name string, source_type string"
    )


def _union_distinct_values(
    silver: SilverInputs, columns: Mapping[str, Column | str]
) -> DataFrame:
    """Union the distinct values of each source's column into a single ``value`` column."""
    return union_all(
        silver[source].select(column).toDF("value").distinct()
        for source, column in columns.items()
    )


def _deduplicate_names(
    names: DataFrame, key_column: str, name_column: str
) -> DataFrame:
    """Deduplicate non-empty names by lowercase key, keeping the variant that sorts first."""
    deduplicated = names.groupBy(F.lower("value").alias(key_column)).agg(
        F.min("value").alias(name_column)
    )
    return deduplicated.filter(F.col(name_column) != "")


def _table(name: str, key: str, schema: str) -> TableSpec:
    return TableSpec("gold", name, schema, keys=(key,))


CALENDAR = Dimension(
    _table(
        "dim_calendar",
        "date_key",
        """date_key date, cal_day int, cal_month int, cal_quarter int, cal_year int, day_of_week int,
        week_of_year int, is_weekend boolean""",
    ),
    "date_key",
    _build_calendar_dim,
)
COUNTRY = Dimension(
    _table(
        "dim_country",
        "country_code",
        "country_code string, country_name string, region_name string, id_country bigint",
    ),
    "id_country",
    _build_country_dim,
)
TECHNOLOGY = Dimension(
    _table(
        "dim_technology",
        "technology_key",
        """technology_key string, technology_name string, technology_type string,
        technology_category string, id_technology bigint""",
    ),
    "id_technology",
    _build_technology_dim,
)
COMPANY = Dimension(
    _table(
        "dim_company",
        "company_key",
        "company_key string, company_name string, sector string, id_company bigint",
    ),
    "id_company",
    lambda silver: extract_companies(silver["board"]),
)
JOB_ROLE = Dimension(
    _table(
        "dim_job_role",
        "role_key",
        """role_key string, role_title string, role_category string, role_type string,
        seniority_level string, id_job_role bigint""",
    ),
    "id_job_role",
    _build_role_dim,
)
DATA_SOURCE = Dimension(
    _table(
        "dim_data_source",
        "source_name",
        "source_name string, source_type string, id_source bigint",
    ),
    "id_source",
    _build_data_source_dim,
)

DIMENSIONS = (CALENDAR, COUNTRY, TECHNOLOGY, COMPANY, JOB_ROLE, DATA_SOURCE)

# Variant of the company dimension that records which load inserted each member.
COMPANIES_BY_LOAD = _table(
    "dim_company_by_load",
    "company_key",
    "company_key string, company_name string, load_no int, id_company bigint",
)
