"""Reports on the job run log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skilltide.operators.filters import Filters, equal_to
from skilltide.operators.ranking import rank_top_n
from skilltide.plans.run_log import ERROR, RUNNING, SUCCESS

FILTERS = Filters(script_name=equal_to("script_name"))


def summarize_runs(runs: DataFrame) -> DataFrame:
    """Aggregate outcomes, durations and row counts of finished runs, per script and overall."""
    status = F.col("run_status")
    finished_runs = runs.filter(status != RUNNING)
    totals = finished_runs.rollup("script_name").agg(
        F.count("*").alias("total_executions"),
        F.count_if(status == SUCCESS).alias("successful_executions"),
        F.count_if(status == ERROR).alias("failed_executions"),
        F.avg(F.nanvl("execution_time_seconds", F.lit(None))).alias(
            "avg_execution_time"
        ),
        F.sum("input_lines").alias("total_input_lines"),
        F.sum("output_lines").alias("total_output_lines"),
        F.avg("input_lines").alias("avg_input_lines"),
        F.avg("output_lines").alias("avg_output_lines"),
    )
    return totals.selectExpr(
        "if(script_name IS NULL, 'overall', 'script') AS section", "*"
    ).fillna("all")


def get_latest_runs(runs: DataFrame, limit: int) -> DataFrame:
    """Return the most recently logged runs, including unfinished ones."""
    return rank_top_n(runs, [F.desc("created_at"), F.desc("log_id")], limit).select(
        "rank_no",
        "log_id",
        "script_name",
        "run_status",
        "input_lines",
        "output_lines",
        "start_datetime",
        "end_datetime",
        "execution_time_seconds",
        "error_message",
        "input_source",
        "output_destination",
        "created_at",
    )
