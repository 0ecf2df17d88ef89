"""Silver-layer cleaning of search trend data points."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skilltide.functions.text import folded, has_text, trimmed
from skilltide.lake import SilverJob
from skilltide.sources.partitioning import partition_by_month
from skilltide.sources.tables import Table, TableSpec

QUALITY_SCORE = 90
POINT_KEY = ("point_date", "keyword", "country_code")


def normalize_valid_points(points: DataFrame) -> DataFrame:
    """Drop points missing a date, keyword, country or frequency, and normalize the text columns."""
    non_null_points = points.filter(
        "point_date IS NOT NULL AND search_frequency IS NOT NULL"
    )
    return non_null_points.filter(has_text("keyword") & has_text("country")).select(
        "point_date",
        folded("keyword").alias("keyword"),
        F.upper(trimmed("country")).alias("country_code"),
        "search_frequency",
        "collected_at",
    )


def clean_points(points: DataFrame, as_of: datetime) -> DataFrame:
    """Normalize points and deduplicate by key and frequency, keeping each revised value as its own row."""
    deduplicated = normalize_valid_points(points).drop("collected_at").distinct()
    return deduplicated.withColumns(
        {"processed_at": F.lit(as_of), "data_quality_score": F.lit(QUALITY_SCORE)}
    )


TRENDS_SILVER = SilverJob(
    source="trend_points",
    table=TableSpec(
        "silver",
        "trends_silver",
        """point_date date, keyword string, country_code string, search_frequency int,
        processed_at timestamp, data_quality_score int""",
        keys=(*POINT_KEY, "search_frequency"),
        partitioning=partition_by_month("point_date"),
    ),
    clean=lambda points, data: clean_points(points, data.as_of),
    store=Table.insert_new,
)
