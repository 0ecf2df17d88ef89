"""Materialize intermediate results of multi-step jobs as Parquet tables in the shared directory.

Like a checkpoint, a scratch table truncates lineage and survives executor loss. However, a checkpoint
inherits its plan's size estimate, which repeated self-joins inflate until query planning stalls. A Parquet
table has accurate size statistics, is compressed, and supports column pruning.
"""

import itertools
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from skilltide.session import new_scratch_path, get_shared_dir
from skilltide.sources.files import StagingFolder

SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that writes a DataFrame to a new table and reads it back. Tables are deleted on exit."""
    folder = StagingFolder(spark, get_shared_dir(spark), "scratch-")
    table_ids = itertools.count(1)
    try:
        yield lambda df: _write_and_read(df, f"{folder.path}/{next(table_ids)}")
    finally:
        folder.discard()


def materialize_table(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as a persistent table, for results that are read after the job returns."""
    return _write_and_read(df, new_scratch_path(df.sparkSession, "table"))


def _write_and_read(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to Parquet and read it back, eagerly cleaning up shuffle files that are no longer needed."""
    spark = df.sparkSession
    previous_setting = spark.conf.get(SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_SETTING, previous_setting)
    return spark.read.schema(df.schema).parquet(path)
