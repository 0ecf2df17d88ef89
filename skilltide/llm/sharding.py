"""Deterministic shuffling and sharding using a Feistel permutation of global row numbers.

The cipher follows Black and Rogaway, "Ciphers with Arbitrary Finite Domains", CT-RSA 2002. It uses only
native Spark expressions, so no Python runs on the executors.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skilltide.llm.frames import assign_row_numbers, unpack_row_struct

FEISTEL_STEPS = 6


def assign_shards(
    df: DataFrame, shards: int, seed: int = 0, key_columns: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Add a global ``row_number`` and its ``shard`` and ``slot`` under a seeded permutation.

    Shard sizes differ by at most one row, and slots are consecutive from 0. The result depends only on the
    values of ``key_columns`` and the seed. Every row is assigned, including those with null, empty, very long
    or duplicate text. Null keys are treated like any other value, and rows with equal keys get consecutive
    numbers, with ties broken by their contents. Empty input returns no rows. Existing columns with the same
    names as the new ones are overwritten.
    """
    if shards < 1:
        raise ValueError("shards must be at least 1")
    hashable_columns = [
        f"`{name.replace('`', '``')}`"
        for name, data_type in df.dtypes
        if "map<" not in data_type
    ]
    numbered_df = assign_row_numbers(
        df,
        F.xxhash64(*key_columns),
        [*map(F.col, key_columns), F.xxhash64(*hashable_columns)],
    )
    shuffled_df = numbered_df.withColumn(
        "position", shuffled_position(F.col("number"), F.col("total"), seed)
    )
    return unpack_row_struct(
        shuffled_df,
        {
            "row_number": F.col("number"),
            "shard": (F.col("position") % shards).cast("int"),
            "slot": _integer_divide(F.col("position"), F.lit(shards)),
        },
    )


def write_shards(sharded_df: DataFrame, output_dir: str) -> None:
    """Write the result of ``assign_shards`` to a new ``output_dir`` as Parquet, partitioned by shard.

    Multiple tasks write each shard. Reading its files in filename order returns the rows in slot order.
    """
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(output_dir)


def shuffled_position(row_number: Column, total: Column, seed: int) -> Column:
    """Return the position of ``row_number`` in a seeded permutation of ``range(total)``.

    The cipher's domain size is the smallest perfect square of at least ``total``. Out-of-range results are
    re-encrypted until they are in range (cycle walking). A walk visits each out-of-range value at most once,
    so the count of those values bounds both the iterations and the number of rows that need a walk.
    """
    radix = F.ceil(F.sqrt(total))

    def cycle_walk(start: Column) -> Column:
        steps = F.sequence(F.lit(1), radix * radix - total)
        return F.aggregate(
            steps,
            start,
            lambda acc, _: F.when(acc < total, acc).otherwise(
                _feistel_permute(acc, radix, seed)
            ),
        )

    initial_position = F.array(_feistel_permute(row_number, radix, seed))
    return F.transform(
        initial_position,
        lambda pos: F.when(pos < total, pos).otherwise(cycle_walk(pos)),
    )[0]


def _feistel_permute(value: Column, radix: Column, seed: int) -> Column:
    """Apply a balanced Feistel network to the two digits of ``value`` in base ``radix``."""

    def make_state(high: Column, low: Column) -> Column:
        return F.struct(high.alias("high"), low.alias("low"))

    def apply_round(state: Column, round_number: Column) -> Column:
        round_hash = F.pmod(
            F.xxhash64(F.lit(seed).cast("long"), round_number, state["low"]), radix
        )
        return make_state(state["low"], (state["high"] + round_hash) % radix)

    return F.aggregate(
        F.sequence(F.lit(1), F.lit(FEISTEL_STEPS)),
        make_state(_integer_divide(value, radix), value % radix),
        apply_round,
        lambda state: state["high"] * radix + state["low"],
    )


def _integer_divide(dividend: Column, divisor: Column) -> Column:
    return F.call_function("div", dividend, divisor)
