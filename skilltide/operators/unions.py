"""Helpers for building and unioning DataFrames."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skilltide.functions.lookups import typed_literal


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def create_literal_df(
    spark: SparkSession, rows: Iterable[Mapping[str, object]], schema: str
) -> DataFrame:
    """Embed a few rows as literals in the query plan; ``createDataFrame`` would start Python workers for them."""
    return spark.range(1, numPartitions=1).select(
        F.inline(typed_literal(list(rows), f"array<struct<{schema}>>"))
    )


def count_rows_by_table(tables: Mapping[str, DataFrame], *measures: str) -> DataFrame:
    """Return ``row_count`` and any additional SQL aggregates per ``table_name``, including empty tables."""
    return union_all(
        df.selectExpr(f"'{name}' AS table_name", "count(*) AS row_count", *measures)
        for name, df in tables.items()
    )
