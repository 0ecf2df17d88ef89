"""Exact medians of groups that are too large for one task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def compute_upper_median(
    df: DataFrame,
    by: Sequence[str],
    column: str,
    bucket_width: float,
    output_column: str,
) -> DataFrame:
    """Return each group's upper median: position ``n // 2 + 1`` of its ``n`` ascending non-null values.

    ``percentile_disc`` would hold all of a group's distinct values in one task. This first finds the
    bucket of ``bucket_width`` containing the median, then computes cumulative counts in that bucket only.
    A task processes at most a group's buckets or one bucket's distinct values, so choose a width that
    keeps both small for the column's range and precision. Group keys must not be null. Groups with only
    null values are omitted.
    """
    value_counts = (
        df.groupBy(*by, F.col(column).alias(output_column))
        .agg(F.count(column).alias("_count"))
        .filter("_count > 0")
        .withColumn(
            "_bucket",
            F.coalesce(F.floor(F.col(output_column) / bucket_width), F.lit(0)),
        )
    )
    group_window = Window.partitionBy(*by)
    bucket_size = F.col("_size")
    median_position = F.floor(F.sum(bucket_size).over(group_window) / 2) + 1
    preceding_count = (
        F.sum(bucket_size).over(group_window.orderBy("_bucket")) - bucket_size
    )
    median_buckets = (
        value_counts.groupBy(*by, "_bucket")
        .agg(F.sum("_count").alias("_size"))
        .withColumn("_place", median_position - preceding_count)
        .filter("_place BETWEEN 1 AND _size")
    )
    return (
        value_counts.join(median_buckets, [*by, "_bucket"])
        .withColumn(
            "_reached",
            F.sum("_count").over(
                Window.partitionBy(*by, "_bucket").orderBy(output_column)
            ),
        )
        .filter("_reached - _count < _place AND _place <= _reached")
        .select(*by, output_column)
    )
