"""Quartiles of advertised salaries, computed from salary histograms."""

import sys

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SERIES_KEY = ["job_title", "country_code"]
QUARTILES = {"q1_bound": 0.25, "median_bound": 0.5, "q3_bound": 0.75}


def compute_bucket_quartiles(buckets: DataFrame) -> DataFrame:
    """Return the quartile and modal buckets of the latest histogram for each job title and country.

    Valid buckets have a whole-number lower bound and a finite, non-negative count. Duplicate bounds keep
    the highest count. Quartiles are not interpolated, and the bounds are null if the total job count is zero.
    """
    valid_buckets = buckets.filter(
        F.col("salary_range").rlike(r"^[0-9]{1,18}\z")
        & F.col("job_count").between(0, sys.float_info.max)
    )
    # Pre-aggregate to the latest count per bound to avoid shuffling a series' full history into one task.
    latest_counts = (
        valid_buckets.groupBy(
            *SERIES_KEY, F.col("salary_range").try_cast("long").alias("bound")
        )
        .agg(F.max(F.struct("point_date", "job_count")).alias("newest"))
        .selectExpr(
            *SERIES_KEY,
            "bound",
            "newest.point_date AS snapshot_date",
            "newest.job_count AS jobs",
        )
    )
    series_window = Window.partitionBy(*SERIES_KEY)
    latest_histograms = (
        latest_counts.withColumn(
            "age_rank", F.rank().over(series_window.orderBy(F.desc("snapshot_date")))
        )
        .filter("age_rank = 1")
        .withColumn("jobs_so_far", F.sum("jobs").over(series_window.orderBy("bound")))
        .withColumn("total_jobs", F.max("jobs_so_far").over(series_window))
    )

    def min_bound_where(condition: Column) -> Column:
        return F.min(F.when((F.col("total_jobs") > 0) & condition, F.col("bound")))

    conditions = {
        name: F.col("jobs_so_far") >= quantile * F.col("total_jobs")
        for name, quantile in QUARTILES.items()
    }
    return (
        latest_histograms.withColumn("most_jobs", F.max("jobs").over(series_window))
        .groupBy(*SERIES_KEY, "snapshot_date")
        .agg(
            F.count("*").alias("bucket_count"),
            F.max("total_jobs").alias("total_jobs"),
            *(
                min_bound_where(condition).alias(name)
                for name, condition in conditions.items()
            ),
            min_bound_where(F.col("jobs") == F.col("most_jobs")).alias("peak_bound"),
        )
    )
