"""Entry points for data quality and job monitoring queries."""

from pyspark.sql import DataFrame, SparkSession

from skilltide.lake import DataFolder
from skilltide.monitoring import quality, runs


def sparse_row_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bronze trend and salary rows by number of missing values, and flag which pass the sparsity filter."""
    data = DataFolder(spark, data_dir)
    return quality.summarize_row_sparsity(
        {name: data.read(name) for name in quality.SPARSITY_CHECKS}
    )


def run_log_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return run counts, outcomes, durations and row counts for each job."""
    return runs.summarize_runs(DataFolder(spark, data_dir).read("run_logs"))


def run_log_latest(
    spark: SparkSession, data_dir: str, limit: int = 100, script_name: str | None = None
) -> DataFrame:
    """Return the most recent job runs, optionally filtered by ``script_name``."""
    run_logs = DataFolder(spark, data_dir).read("run_logs")
    return runs.get_latest_runs(
        runs.FILTERS.apply(run_logs, script_name=script_name), limit
    )
