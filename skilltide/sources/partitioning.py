"""Partitioning schemes for stored tables, and strategies for distributing rows before a write."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

IDS_PER_RANGE = 2**20
ID_RANGE_PARTITIONS = 256
RUNS_PER_RANGE = 32
RUN_RANGE_PARTITIONS = 32
HASH_PARTITIONS = 16


def rebalanced(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rebalance to write few files per partition, while letting AQE split skewed partitions across tasks."""
    return rows.hint("rebalance", *columns)


def spread_over_cores(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Repartition across all cores, for writes with so many partitions that file creation dominates.

    Table partitions are assigned to tasks by hash range, so no single task gets all the sparse ones.
    A skewed partition is split by the source partition ID of its rows.
    """
    spark = rows.sparkSession
    num_tasks = max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    range_keys = {"_folder": F.xxhash64(*columns), "_origin": F.spark_partition_id()}
    return (
        rows.withColumns(range_keys)
        .repartitionByRange(num_tasks, *range_keys)
        .drop(*range_keys)
    )


def left_in_place(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Skip the shuffle, so each task writes its own file per partition. Suits tables with few partitions."""
    return rows


@dataclass(frozen=True, eq=False)
class Partitioning:
    """A partitioning scheme that maps each partition column to an integer-valued SQL expression.

    If ``cycle`` is set, the first column wraps to 0 at that value, and stored values are compared modulo it.
    """

    columns: Mapping[str, str]
    arrange: Callable[[DataFrame, Sequence[str]], DataFrame] = rebalanced
    cycle: int | None = None


UNPARTITIONED = Partitioning({}, left_in_place)


def partition_by_year(year_column: str) -> Partitioning:
    """Partition by an existing year column."""
    return Partitioning({year_column: year_column}, left_in_place)


def partition_by_month(date_column: str) -> Partitioning:
    """Partition by the month of a date column, so a daily batch touches only one or two partitions."""
    return Partitioning(
        {"year_month": f"year({date_column}) * 100 + month({date_column})"}
    )


def month_partition_filter(
    start_date: str | date | None, end_date: str | date | None
) -> Column:
    """Build a ``partition_by_month`` partition filter for an inclusive date range. Either bound may be None."""
    bounds = [
        date.fromisoformat(str(day))
        for day in (start_date or date.min, end_date or date.max)
    ]
    return F.col("year_month").between(*[day.year * 100 + day.month for day in bounds])


def partition_by_id_range(id_column: str) -> Partitioning:
    """Hash ID ranges into a bounded number of partitions, co-locating nearby IDs, which tend to share a batch."""
    return Partitioning(
        {
            "id_range": f"pmod(xxhash64(bigint({id_column}) div {IDS_PER_RANGE}), {ID_RANGE_PARTITIONS})"
        }
    )


def partition_by_run(run_column: str) -> Partitioning:
    """Partition by an increasing run or crawl ID, so a new run is checked against only one partition.

    Partitions are reused round-robin to bound their number, since each must be created, committed and listed.
    """
    run_range = f"pmod({run_column} div {RUNS_PER_RANGE}, {RUN_RANGE_PARTITIONS})"
    return Partitioning({"run_range": run_range}, cycle=RUN_RANGE_PARTITIONS)


def partition_by_hash(key_column: str) -> Partitioning:
    """Hash-partition by an unordered key, so a lookup or small batch reads only the partitions of its keys."""
    return Partitioning(
        {"key_hash": f"pmod(xxhash64({key_column}), {HASH_PARTITIONS})"}
    )
