"""Count hashed document features across a corpus without creating a row per feature.

Documents are hashed into *buckets* of bounded size (the ``pile`` column), and the key hash range is split into
*shards* (the ``counter`` column). Each bucket pre-aggregates its keys and emits one packed row per shard. Shards
merge the partial counts and return totals only for keys seen more than once. A key is therefore shuffled once
per bucket, regardless of skew, as a four-byte fingerprint. Keys with the same shard and fingerprint are counted
together, so collisions can overcount but never undercount, and every document gets the same count for a key.
"""

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skilltide.llm.arrays import (
    Batches,
    lengths_to_offsets,
    pack_binary,
    row_sums,
    run_offsets,
    iter_groups,
    iter_text_batches,
    unpack_binary,
)
from skilltide.session import get_shuffle_partitions

PILE_BYTES = 12 << 20
LEAST_TASK_BYTES = 64 << 10
MAX_COUNT = 2**32 - 1

CountLookup = Callable[[np.ndarray], np.ndarray]


class KeyCounts:
    """Corpus-wide counts of the keys that ``extract_keys`` produces from the text of (``doc_id``, ``text``) rows."""

    def __init__(
        self,
        texts_df: DataFrame,
        extract_keys: Callable[[pa.Array], np.ndarray],
        store: Callable[[DataFrame], DataFrame],
    ) -> None:
        self.text_bytes = texts_df.agg(F.sum(F.octet_length("text"))).first()[0] or 1
        self.tasks = min(
            get_shuffle_partitions(texts_df),
            math.ceil(self.text_bytes / LEAST_TASK_BYTES),
        )
        self._piles = num_buckets = self.shares(PILE_BYTES)
        self._texts = texts_df.withColumn(
            "pile", F.pmod(F.xxhash64("doc_id"), F.lit(num_buckets)).cast("int")
        )
        partial_counts_df = self.deal(self._texts, "pile").mapInArrow(
            lambda batches: _compute_partial_counts(batches, extract_keys, num_buckets),
            "counter int, pile int, keys binary, counts binary",
        )
        self._answers = store(
            self.deal(partial_counts_df, "counter").mapInArrow(
                _merge_partial_counts, partial_counts_df.schema
            )
        )

    def shares(self, target_bytes: int) -> int:
        """Return the bucket count for ``target_bytes`` of text each, rounded up to a multiple of the task count."""
        return self.tasks * math.ceil(self.text_bytes / (self.tasks * target_bytes))

    def deal(self, rows: DataFrame, part: str, *sort_cols: str) -> DataFrame:
        """Repartition by ``part`` modulo the task count, then sort each partition by ``part`` and ``sort_cols``."""
        return rows.repartitionById(self.tasks, part).sortWithinPartitions(
            part, *sort_cols
        )

    def map_piles(
        self, process_bucket: Callable[[Batches, CountLookup], Batches], schema: str
    ) -> DataFrame:
        """Call ``process_bucket`` with each bucket's documents, sorted by ID, and a lookup for their key counts."""

        num_buckets = self._piles

        def process_partition(batches: Batches) -> Batches:
            lookup_counts = _lookup([], num_buckets)
            for sequence_number, group_batches in iter_groups(batches, "turn"):
                if sequence_number % 2:
                    yield from process_bucket(
                        iter_text_batches(group_batches), lookup_counts
                    )
                    lookup_counts = _lookup([], num_buckets)
                else:
                    lookup_counts = _lookup(list(group_batches), num_buckets)

        counts_and_texts_df = self._answers.withColumn(
            "turn", F.col("pile") * 2
        ).unionByName(
            self._texts.withColumn("turn", F.col("pile") * 2 + 1),
            allowMissingColumns=True,
        )
        return self.deal(
            counts_and_texts_df, "pile", "turn", "counter", "doc_id"
        ).mapInArrow(process_partition, schema)


def _encode_partitioned_keys(keys: np.ndarray, num_shards: int) -> np.ndarray:
    """Encode each key with its shard ID in the upper 32 bits and its fingerprint in the lower 32 bits."""
    return ((keys >> 32) * np.uint64(num_shards) & 0xFFFFFFFF00000000) | (
        keys & 0xFFFFFFFF
    )


def _compute_partial_counts(
    batches: Batches, extract_keys: Callable[[pa.Array], np.ndarray], num_shards: int
) -> Batches:
    for bucket_id, bucket_batches in iter_groups(batches, "pile"):
        encoded_keys = np.concatenate(
            [
                _encode_partitioned_keys(extract_keys(batch["text"]), num_shards)
                for batch in iter_text_batches(bucket_batches)
            ]
        )
        unique_keys, counts = np.unique(encoded_keys, return_counts=True)
        shard_ids = (unique_keys >> 32).astype(np.int32)
        offsets = run_offsets(shard_ids)
        yield pa.record_batch(
            {
                "counter": shard_ids[offsets[:-1]],
                "pile": np.full(len(offsets) - 1, bucket_id, np.int32),
                "keys": pack_binary(unique_keys.astype(np.uint32), offsets),
                "counts": pack_binary(counts.astype(np.uint32), offsets),
            }
        )


def _merge_partial_counts(batches: Batches) -> Batches:
    for _, shard_batches in iter_groups(batches, "counter"):
        partial_counts = pa.concat_batches(list(shard_batches))
        keys, offsets = unpack_binary(partial_counts["keys"], np.uint32)
        _, key_indices = np.unique(keys, return_inverse=True)
        totals = np.bincount(
            key_indices, unpack_binary(partial_counts["counts"], np.uint32)[0]
        )
        totals = np.minimum(totals, MAX_COUNT).astype(np.uint32)[key_indices]
        is_duplicate = totals > 1
        lengths = row_sums(is_duplicate, offsets)
        merged_counts = {
            "counter": partial_counts["counter"],
            "pile": partial_counts["pile"],
            "keys": pack_binary(keys[is_duplicate], lengths_to_offsets(lengths)),
            "counts": pack_binary(totals[is_duplicate], lengths_to_offsets(lengths)),
        }
        yield pa.record_batch(merged_counts).filter(pa.array(lengths > 0))


def _lookup(count_batches: list[pa.RecordBatch], num_shards: int) -> CountLookup:
    """Build a key-to-count lookup from a bucket's merged counts, which must be sorted. Missing keys count as 1."""

    def unpack_encoded_keys(batch: pa.RecordBatch) -> np.ndarray:
        keys, offsets = unpack_binary(batch["keys"], np.uint32)
        return (
            np.repeat(
                batch["counter"].to_numpy().astype(np.uint64) << 32, np.diff(offsets)
            )
            | keys
        )

    sentinel = np.array([2**64 - 1], np.uint64)
    sorted_keys = np.concatenate([*map(unpack_encoded_keys, count_batches), sentinel])
    counts = np.concatenate(
        [
            *(unpack_binary(batch["counts"], np.uint32)[0] for batch in count_batches),
            [1],
        ]
    )

    def lookup_counts(keys: np.ndarray) -> np.ndarray:
        encoded_keys = _encode_partitioned_keys(keys, num_shards)
        indices = np.searchsorted(sorted_keys, encoded_keys)
        return np.where(sorted_keys[indices] == encoded_keys, counts[indices], 1)

    return lookup_counts
