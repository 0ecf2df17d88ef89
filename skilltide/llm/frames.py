"""DataFrame helpers shared by corpus operators. None of them collects a whole group into a single task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skilltide.operators.joins import broadcast_if_small
from skilltide.session import get_shuffle_partitions

MAX_BUCKET_BITS = 16
MAX_BROADCAST_IDS = 1_000_000


def deduplicate_by_key(
    df: DataFrame, key_col: str = "doc_id", order_col: str = "text"
) -> DataFrame:
    """Keep one row per non-null ``key_col``, choosing the row with the greatest ``order_col``.

    The duplicate check reads only the key column, so full rows aren't shuffled when the keys are already unique.
    """
    df = df.filter(F.col(key_col).isNotNull())
    if (
        df.groupBy(key_col)
        .agg(F.count("*").alias("copies"))
        .filter("copies > 1")
        .isEmpty()
    ):
        return df
    sort_key = F.struct(order_col, F.to_json(F.struct("*")))
    packed_df = df.select(
        key_col, F.struct("*").alias("row"), sort_key.alias("preference")
    )
    return (
        packed_df.groupBy(key_col)
        .agg(F.max_by("row", "preference").alias("row"))
        .select("row.*")
    )


def get_texts_by_id(documents: DataFrame) -> DataFrame:
    """Select (``doc_id``, ``text``), replace null texts with empty strings and apply ``deduplicate_by_key``."""
    texts_df = documents.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    return deduplicate_by_key(texts_df)


def sample_by_hash(df: DataFrame, sample_size: int, hash_col: Column) -> DataFrame:
    """Return about ``2 * sample_size`` rows with the lowest ``hash_col``, a 64-bit hash. Triggers a count.

    Sampling with sort and limit sends ``sample_size`` rows from every task to a single task. Filtering first
    makes the number of rows transferred independent of the number of tasks.
    """
    fraction = 2 * (sample_size + 50) / max(df.count(), 1)
    return df if fraction >= 1 else df.filter(hash_col < int((fraction - 0.5) * 2**64))


def exclude_ids(documents: DataFrame, ids: DataFrame) -> DataFrame:
    """Anti-join on ``doc_id``. Counts ``ids`` and broadcasts it if small, to avoid shuffling document text."""
    return documents.join(
        broadcast_if_small(ids, MAX_BROADCAST_IDS),
        documents["doc_id"] == ids["doc_id"],
        "left_anti",
    )


def unpack_row_struct(df: DataFrame, result_cols: Mapping[str, Column]) -> DataFrame:
    """Flatten the ``row`` struct and add ``result_cols``, replacing same-named fields and appending the rest.

    Operators pack the caller's columns into this struct to avoid name collisions with their internal columns.
    """
    columns = {
        name.lower(): F.col("row")[name].alias(name)
        for name in df.schema["row"].dataType.names
    }
    return df.select(
        *(
            columns | {name: value.alias(name) for name, value in result_cols.items()}
        ).values()
    )


def assign_row_numbers(
    df: DataFrame,
    hash_col: Column,
    tiebreakers: Sequence[Column],
    section: Column | None = None,
) -> DataFrame:
    """Assign zero-based global row numbers, ordered by ``section``, ``hash_col`` and ``tiebreakers``.

    The output columns are ``row``, ``number`` and ``total``.

    ``hash_col`` is a 64-bit hash, and ``section`` has at most a few dozen distinct values. Rows are bucketed by
    the top bits of the hash, ranked within each bucket and offset by the sizes of the preceding buckets. The
    result is independent of the input partitioning and the number of buckets. Only the bucket sizes are
    broadcast, at most ``2 ** MAX_BUCKET_BITS`` per section. ``df`` is scanned twice.
    """
    bucket_bits = min((16 * get_shuffle_partitions(df)).bit_length(), MAX_BUCKET_BITS)
    bucket_keys = ["section", "bucket"]
    bucketed_df = df.select(
        F.struct("*").alias("row"),
        (F.lit(0) if section is None else section).alias("section"),
        F.shiftright(hash_col, 64 - bucket_bits).alias("bucket"),
        F.struct(hash_col, *tiebreakers).alias("order"),
    )
    # There are few bucket counts, so a single-partition window is safe.
    offset_window = Window.partitionBy(F.lit(0)).orderBy(*bucket_keys)
    offsets_df = (
        bucketed_df.groupBy(*bucket_keys)
        .count()
        .select(
            *bucket_keys,
            (F.sum("count").over(offset_window) - F.col("count")).alias("before"),
            F.sum("count").over(Window.partitionBy(F.lit(0))).alias("total"),
        )
    )
    ranked_df = bucketed_df.withColumn(
        "rank", F.row_number().over(Window.partitionBy(*bucket_keys).orderBy("order"))
    )
    return ranked_df.join(F.broadcast(offsets_df), bucket_keys).selectExpr(
        "row", "before + rank - 1 AS number", "total"
    )
