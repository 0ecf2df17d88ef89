"""Repository popularity and activity scores, shared by ingestion and the silver layer."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

POPULARITY_SCORE = "stars_count + 2 * double(forks_count) + watchers_count / 2"
# The activity score is the popularity score with a linear decay of 0.05 points per day after the first year.
ACTIVITY_SCORE = (
    "greatest(popularity_score - greatest(days_since_creation - 365, 0) / 20, 0)"
)
ACTIVITY_LEVEL = """
    CASE WHEN activity_score > 1000 THEN 'high' WHEN activity_score > 100 THEN 'medium' ELSE 'low' END"""
ACTIVITY_LEVELS = ("low", "medium", "high")


def with_scores(repos: DataFrame) -> DataFrame:
    """Add popularity score, activity score and activity level from the counts and ``days_since_creation``."""
    return (
        repos.withColumn("popularity_score", F.expr(POPULARITY_SCORE))
        .withColumn("activity_score", F.expr(ACTIVITY_SCORE))
        .withColumn("activity_level", F.expr(ACTIVITY_LEVEL))
    )
