"""Top-N selection, globally or per group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SortOrder = Sequence[Column | str]

# Up to this limit, Spark automatically applies a window group limit before and after the shuffle.
WINDOW_GROUP_LIMIT_THRESHOLD = 1_000
SALTS_PER_MERGE = 64


def top_n_per_group(
    df: DataFrame,
    by: Sequence[Column | str],
    order: SortOrder,
    limit: int = 1,
    rank_as: str | None = None,
) -> DataFrame:
    """Return the top ``limit`` rows of each group, with the row number in column ``rank_as`` if given.

    Spark plans this as a window group limit before and after the shuffle, so each task emits at most
    ``limit`` rows per group and a hot group never lands in one partition in full. Above Spark's threshold
    for that optimization, groups are salted and reduced in rounds with progressively fewer salts. Unlike
    ``max_by`` over a struct, this approach also lets Spark prune unused columns.
    """
    num_salts = (
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        if limit > WINDOW_GROUP_LIMIT_THRESHOLD
        else 1
    )
    while num_salts > 1:
        df = _filter_by_rank(
            df, [*by, F.pmod(F.xxhash64(*df.columns), F.lit(num_salts))], order, limit
        )
        num_salts //= SALTS_PER_MERGE
    return _filter_by_rank(df, by, order, limit, rank_as)


def _filter_by_rank(
    df: DataFrame,
    by: Sequence[Column | str],
    order: SortOrder,
    limit: int,
    rank_as: str | None = None,
) -> DataFrame:
    rank_column = rank_as or "_rank"
    ranked_df = df.withColumn(
        rank_column, F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    )
    top_df = ranked_df.filter(F.col(rank_column) <= limit)
    return top_df if rank_as else top_df.drop(rank_column)


def prepend_key_hash(*keys: str) -> list[Column | str]:
    """Prepend a hash of the keys to speed up sorting values with a common prefix, such as URLs.

    Grouping is unchanged. Spark's sort compares the first eight bytes of the first key before the full rows.
    """
    return [F.xxhash64(*keys), *keys]


def rank_top_n(
    df: DataFrame, order: SortOrder, limit: int, rank_as: str = "rank_no"
) -> DataFrame:
    """Return the top ``limit`` rows with their rank as the first column. Only those rows enter the window."""
    top_df = df.orderBy(*order).limit(limit)
    return top_df.select(
        F.row_number().over(Window.orderBy(*order)).alias(rank_as), "*"
    )
