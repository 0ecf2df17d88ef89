"""Completeness checks for bronze tables and quality score summaries for silver tables."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from skilltide.functions.numbers import quality_level
from skilltide.operators.sparsity import compute_sparsity_histogram
from skilltide.operators.unions import count_rows_by_table, union_all

# Bronze table -> (fraction of missing values at which a row is too sparse, columns to check).
SPARSITY_CHECKS = {
    "trend_points": (0.7, ["keyword", "country", "point_date", "search_frequency"]),
    "salary_history": (0.9, ["keyword", "country", "point_date", "average_salary"]),
    "salary_histograms": (
        0.9,
        ["keyword", "country", "point_date", "salary_range", "job_count"],
    ),
}


def summarize_row_sparsity(bronze_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count rows by table and number of missing values, and flag whether they pass the sparsity check."""
    return union_all(
        compute_sparsity_histogram(
            bronze_tables[name].select(*columns), threshold
        ).selectExpr(f"'{name}' AS table_name", "*")
        for name, (threshold, columns) in SPARSITY_CHECKS.items()
    )


def quality_by_table(silver_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each table's row count, mean quality score and counts of high, medium and low quality rows."""
    return count_rows_by_table(
        {
            name: df.withColumn("level", quality_level())
            for name, df in silver_tables.items()
        },
        "avg(data_quality_score) AS avg_quality_score",
        *[
            f"count_if(level = '{level}') AS {level}_count"
            for level in ("high", "medium", "low")
        ],
    )
