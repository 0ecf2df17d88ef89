"""Insert and upsert helpers for merging a new batch with existing rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skilltide.operators.joins import estimate_size_in_bytes
from skilltide.session import checkpoint

# Maximum number of eight-byte key hashes that is safe to broadcast.
SMALL_BATCH_ROWS = 1_000_000
INCOMING_COLUMN = "_incoming"


def get_new_rows(
    target_df: DataFrame, batch_df: DataFrame, keys: Sequence[str], sift: bool = True
) -> DataFrame:
    """Return the batch rows whose (non-null) key is not yet in the target, so the first write wins.

    An anti join can't broadcast its left side, so without ``prefilter_by_batch_keys`` every small batch would
    shuffle all target keys. Set ``sift=False`` to skip the prefilter for keys from ``get_existing_keys``.
    """
    target_keys = target_df.select(*keys)
    return batch_df.join(
        prefilter_by_batch_keys(target_keys, batch_df, keys) if sift else target_keys,
        list(keys),
        "left_anti",
    )


def get_existing_keys(
    target_df: DataFrame, batch_df: DataFrame, keys: Sequence[str], batch_row_count: int
) -> tuple[DataFrame, int]:
    """Checkpoint the target keys whose hash occurs in the batch, and return them with their size in bytes.

    Only an eight-byte hash per batch row is broadcast or shuffled. Key types must match in both tables.
    """
    hashes = batch_df.select(F.xxhash64(*keys).alias("_hash"))
    hashes = F.broadcast(hashes) if batch_row_count <= SMALL_BATCH_ROWS else hashes
    existing_keys = checkpoint(
        target_df.select(*keys).join(
            hashes, F.xxhash64(*keys) == F.col("_hash"), "left_semi"
        )
    )
    return existing_keys, estimate_size_in_bytes(existing_keys)


def prefilter_by_batch_keys(
    target_df: DataFrame, batch_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Filter the target by a small batch's broadcast key hashes, or return it unfiltered for a large batch.

    Hash collisions may cause false positives. The batch is scanned several times, so it should be materialized.
    """
    return (
        _join_on_key_hash(target_df, batch_df, keys, "left_semi")
        if batch_df.count() <= SMALL_BATCH_ROWS
        else target_df
    )


def upsert_rows(
    target_df: DataFrame,
    batch_df: DataFrame,
    keys: Sequence[str],
    version: Sequence[str] = (),
    set_once: Sequence[str] = (),
) -> DataFrame:
    """Return the target with the batch upserted, replacing matching keys and inserting new ones.

    All rows for a key are replaced together, and null is treated as a regular key value.
    With ``version`` columns, a key is replaced only by rows with an equal or newer version, so batches
    can arrive out of order. ``set_once`` columns keep the value from when the key was first inserted.
    ``INCOMING_COLUMN`` flags the rows that came from the batch.

    For a small batch, unmatched target rows pass through without a shuffle. As with
    ``prefilter_by_batch_keys``, the batch should be materialized.
    """
    candidates_df, unmatched_df = (
        target_df.withColumn(INCOMING_COLUMN, F.lit(False)),
        None,
    )
    if batch_df.count() <= SMALL_BATCH_ROWS:
        candidates_df, unmatched_df = (
            _join_on_key_hash(candidates_df, batch_df, keys, how)
            for how in ("left_semi", "left_anti")
        )
    combined_df = candidates_df.unionByName(
        batch_df.select(*target_df.columns, F.lit(True).alias(INCOMING_COLUMN))
    )
    key_window = Window.partitionBy(*keys)
    for column in set_once:
        combined_df = combined_df.withColumn(
            column, F.first(column).over(key_window.orderBy(INCOMING_COLUMN))
        )
    version_window = key_window.orderBy(*map(F.desc, [*version, INCOMING_COLUMN]))
    latest_df = (
        combined_df.withColumn("_rank", F.rank().over(version_window))
        .filter("_rank = 1")
        .drop("_rank")
    )
    return latest_df if unmatched_df is None else latest_df.unionByName(unmatched_df)


def _join_on_key_hash(
    target_df: DataFrame, small_batch_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    hashes = small_batch_df.select(F.xxhash64(*keys).alias("_hash"))
    return target_df.join(F.broadcast(hashes), F.xxhash64(*keys) == F.col("_hash"), how)
