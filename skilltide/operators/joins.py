"""Many-to-one joins for large tables."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skilltide.operators.ranking import SortOrder
from skilltide.session import checkpoint, get_shuffle_partitions

BROADCAST_ROWS = 100_000
BROADCAST_BYTES = 32 << 20
FIELD_BYTES = 16


class LookupTable:
    """A table with one row per key, whose size is estimated once to choose a strategy for fact table joins.

    The table is rescanned for every join, so it should be materialized or cheap to recompute.
    """

    def __init__(self, table: DataFrame) -> None:
        self.table = table
        self._is_small = estimate_size_in_bytes(table) <= BROADCAST_BYTES

    def attach(self, rows: DataFrame, key: str, *columns: str) -> DataFrame:
        """Left join the given lookup columns (all by default) onto ``rows``.

        A small table is broadcast to avoid shuffling ``rows``. Otherwise, hot keys (including null) that would
        fill more than half an average partition are salted, and their lookup rows are replicated for each salt.
        There are at most twice as many hot keys as shuffle partitions, so they are safe to broadcast.
        """
        table = self.table.select(key, *columns) if columns else self.table
        if self._is_small:
            return join_lookup(rows, F.broadcast(table), [key])
        key_counts = rows.groupBy(key).count()
        num_salts = F.ceil(
            2
            * get_shuffle_partitions(rows)
            * F.col("count")
            / key_counts.agg(F.sum("count")).scalar()
        )
        hot_keys = F.broadcast(
            checkpoint(
                key_counts.select(key, num_salts.alias("_salts")).filter("_salts > 1")
            )
        )
        num_salts = F.coalesce("_salts", F.lit(1))
        salted_df = join_lookup(rows, hot_keys, [key]).withColumn(
            "_salt", F.pmod(F.xxhash64(*rows.columns), num_salts)
        )
        replicated_df = join_lookup(table, hot_keys, [key]).withColumn(
            "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
        )
        return join_lookup(
            salted_df.drop("_salts"), replicated_df.drop("_salts"), [key, "_salt"]
        ).drop("_salt")


def estimate_size_in_bytes(table: DataFrame) -> int:
    """Estimate the in-memory size of a table of string and fixed-width columns. Return 0 only if it is empty."""
    concatenated = F.concat_ws(
        "", *(name for name, data_type in table.dtypes if data_type == "string")
    )
    return (
        table.agg(
            F.sum(F.octet_length(concatenated) + FIELD_BYTES * len(table.columns))
        ).first()[0]
        or 0
    )


def join_lookup(rows: DataFrame, table: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left join ``rows`` to ``table``, which must have one row per key, using null-safe equality.

    Spark broadcasts ``table`` if its measured size allows. Otherwise, adaptive query execution splits
    skewed partitions, which requires both sides to be shuffled for the join itself. The null-safe
    comparison forces that shuffle, even when ``table`` has just been grouped by the same keys.
    """
    return _null_safe_join(rows, table, keys, "left")


def with_group_aggregates(
    rows: DataFrame, keys: Sequence[str], salt_by: str, **aggregates: Column
) -> DataFrame:
    """Add group aggregates to each row, as a skew-resistant alternative to a window over ``keys``.

    Groups are partially aggregated map-side. Rows are salted by ``salt_by``, and each group's result is
    replicated once per salt present in that group before being joined back.
    """
    salted_df = rows.withColumn(
        "salt", F.pmod(F.xxhash64(salt_by), F.lit(get_shuffle_partitions(rows)))
    )
    aggregated_df = salted_df.groupBy(*keys).agg(
        F.collect_set("salt").alias("salt"),
        *(aggregate.alias(name) for name, aggregate in aggregates.items()),
    )
    return salted_df.join(
        aggregated_df.withColumn("salt", F.explode("salt")), [*keys, "salt"]
    ).drop("salt")


def filter_to_top_groups(
    rows: DataFrame, groups: DataFrame, by: Sequence[str], order: SortOrder, limit: int
) -> DataFrame:
    """Filter ``rows`` to the top ``limit`` groups in ``groups``. Only those groups' keys are broadcast."""
    top_keys = groups.orderBy(*order).limit(limit).select(*by)
    return _null_safe_join(
        rows,
        F.broadcast(top_keys) if limit <= BROADCAST_ROWS else top_keys,
        by,
        "inner",
    )


def broadcast_if_small(table: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Count a table of narrow, fixed-width rows and add a broadcast hint if it has at most ``max_rows``.

    Useful after a selective filter on a large table, where Spark would overestimate the result size.
    """
    return F.broadcast(table) if table.count() <= max_rows else table


def _null_safe_join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    key_aliases = {key: f"_other_{key}" for key in keys}
    join_condition = F.expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in key_aliases.items())
    )
    return rows.join(table.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )
