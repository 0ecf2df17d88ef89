"""Suffix array construction by bucket-pointer refinement.

See Schürmann and Stoye, "An Incomplex Algorithm for Fast Suffix Array Construction", 2007.
"""

import numpy as np

from skilltide.llm.arrays import duplicate_run_mask, chunk_rows, run_offsets

GRAM_BYTES = 8
SUFFIXES_PER_STEP = 1 << 15


def build_suffix_array(data: np.ndarray, depth: int) -> np.ndarray:
    """Return the suffix start positions of ``data``, sorted by at least their first ``depth`` bytes.

    Suffixes are initially bucketed by their first ``GRAM_BYTES`` bytes, and each has a pointer to its bucket.
    A bucket whose suffixes match up to some offset is refined by sorting on the pointers at that offset.
    Pointers are updated immediately, so later buckets benefit from earlier refinements. The end of a suffix
    shorter than ``depth`` may compare equal to zero bytes.
    """
    size = len(data)
    prefixes = np.ndarray(
        size, ">u8", np.append(data, np.zeros(GRAM_BYTES, np.uint8)), strides=1
    ).astype(np.uint64)
    suffix_array = np.arange(size)
    pointers = np.zeros(size + depth, np.int64)

    def refine_buckets(indices: np.ndarray, keys: np.ndarray) -> np.ndarray:
        """Sort complete buckets by ``keys``, update their pointers and return the indices that are still tied."""
        order = np.argsort(keys)
        bucket_offsets = run_offsets(keys[order])
        suffix_array[indices] = suffixes = suffix_array[indices][order]
        pointers[suffixes] = np.repeat(
            indices[bucket_offsets[:-1]] + 1, np.diff(bucket_offsets)
        )
        return indices[duplicate_run_mask(bucket_offsets)]

    tied_indices = refine_buckets(np.arange(size), prefixes)
    offset = GRAM_BYTES
    while len(tied_indices) and offset < depth:
        bucket_offsets, remaining_ties = (
            run_offsets(pointers[suffix_array[tied_indices]]),
            [],
        )
        for chunk in chunk_rows(bucket_offsets, SUFFIXES_PER_STEP):
            indices = tied_indices[
                bucket_offsets[chunk.start] : bucket_offsets[chunk.stop]
            ]
            suffixes = suffix_array[indices]
            remaining_ties.append(
                refine_buckets(
                    indices, pointers[suffixes] << 32 | pointers[suffixes + offset]
                )
            )
        tied_indices = np.concatenate(remaining_ties)
        offset = 2 * offset
    return suffix_array
