"""Detection and removal of rows with too many missing values."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def missing_values(df: DataFrame) -> Column:
    """Count the null and floating-point NaN values in each row. Empty strings do not count as missing."""
    missing_count = F.lit(0)
    for name, data_type in df.dtypes:
        is_missing = (
            F.isnull(name) | F.isnan(name)
            if data_type in ("float", "double")
            else F.isnull(name)
        )
        missing_count += is_missing.cast("int")
    return missing_count


def is_dense(missing_count: Column, column_count: int, threshold: float) -> Column:
    """Return whether the fraction of missing values is strictly below the threshold."""
    return missing_count / column_count < threshold


def drop_sparse_rows(df: DataFrame, threshold: float) -> DataFrame:
    """Keep only rows whose fraction of missing values is strictly below the threshold."""
    return df.filter(is_dense(missing_values(df), len(df.columns), threshold))


def compute_sparsity_histogram(df: DataFrame, threshold: float) -> DataFrame:
    """Count rows by number of missing values, and flag whether ``drop_sparse_rows`` keeps them."""
    histogram_df = df.groupBy(missing_values(df).alias("missing_values")).agg(
        F.count("*").alias("row_count")
    )
    return histogram_df.withColumn(
        "is_kept", is_dense(F.col("missing_values"), len(df.columns), threshold)
    )
