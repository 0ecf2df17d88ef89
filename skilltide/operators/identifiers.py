"""Surrogate IDs that are unique by construction and need no global counter."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skilltide.operators.joins import BROADCAST_ROWS
from skilltide.session import checkpoint

HASH_SLOTS = 2**55
IDS_PER_SLOT = 2**8


def with_ids(
    rows: DataFrame,
    key: str,
    id_column: str,
    taken: DataFrame | None = None,
    slots: int = HASH_SLOTS,
) -> DataFrame:
    """Add a non-negative surrogate ID that is not already used in ``taken``. ``key`` must be unique in ``rows``.

    Each key is hashed to a slot, and the keys in a slot are numbered in sort order, starting after the
    slot's existing IDs. A hash alone would collide across billions of keys. Here, colliding keys get
    consecutive IDs, the work is evenly distributed, and task retries produce the same IDs.
    """
    slotted_df = rows.withColumn("_slot", _slot(key, slots))
    start_id = F.col("_slot")
    if taken is not None:
        used_id = F.col(id_column)
        next_ids = taken.groupBy((used_id - used_id % IDS_PER_SLOT).alias("_slot")).agg(
            (F.max(used_id) + 1).alias("_next_id")
        )
        slotted_df = slotted_df.join(next_ids, "_slot", "left")
        start_id = F.coalesce("_next_id", "_slot")
    offset = F.row_number().over(Window.partitionBy("_slot").orderBy(key)) - 1
    return slotted_df.select(*rows.columns, (start_id + offset).alias(id_column))


def with_ids_low_shuffle(
    rows: DataFrame, key: str, id_column: str, slots: int = HASH_SLOTS
) -> DataFrame:
    """Add the same IDs as ``with_ids``, shuffling only the hashes and the few rows with slot collisions.

    ``rows`` is scanned several times, so it should be materialized or cheap to recompute.
    """
    slot = _slot(key, slots)
    colliding_slots = checkpoint(
        rows.groupBy(slot.alias("_slot")).count().filter("count > 1").select("_slot")
    )
    collision_count = colliding_slots.count()
    if collision_count > BROADCAST_ROWS:
        return with_ids(rows, key, id_column, slots=slots)
    if not collision_count:
        return rows.withColumn(id_column, slot)
    unique_df, colliding_df = (
        rows.join(F.broadcast(colliding_slots), slot == F.col("_slot"), how)
        for how in ("anti", "semi")
    )
    return unique_df.withColumn(id_column, slot).unionByName(
        with_ids(colliding_df, key, id_column, slots=slots)
    )


def _slot(key: str, slots: int) -> Column:
    """Return the first ID of the slot that the key hashes to."""
    return F.pmod(F.xxhash64(key), F.lit(slots)) * IDS_PER_SLOT
