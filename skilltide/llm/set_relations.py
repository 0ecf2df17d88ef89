"""Executor-side steps of the Jaccard join: candidate generation and pivot-based verification."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from skilltide.llm.arrays import (
    Batches,
    lengths_to_offsets,
    chunk_rows,
    concat_ranges,
    offsets_to_row_indices,
    row_sums,
    run_offsets,
    align_batches_to_groups,
)

PAIRS_PER_BATCH = 1 << 19


def probe_index(batches: Batches) -> Batches:
    """Yield candidate group pairs from index entries sorted by token, size and descending ``reach``.

    ``reach`` is the largest set size that could still match if the two sets share no earlier token, so it
    decreases with token position. A token's entries of equal size form a block. Each probe scans only blocks
    within its own reach (length filter) and leaves a block once the entries' reach is too small (position filter).
    """
    for batch in align_batches_to_groups(batches, "token"):
        tokens, group_ids, sizes, reach = (
            batch[name].to_numpy() for name in ("token", "group_id", "size", "reach")
        )
        posting_list_ids = offsets_to_row_indices(run_offsets(tokens))
        block_offsets = run_offsets(tokens, sizes)
        block_ids = offsets_to_row_indices(block_offsets)
        scale = max(sizes.max(initial=0), reach.max(initial=0)) + 1
        entry_indices = np.arange(len(tokens))
        scan_ends = np.searchsorted(
            posting_list_ids * scale + sizes, posting_list_ids * scale + reach, "right"
        )
        position_keys = block_ids * scale - reach
        all_probes = entry_indices[scan_ends > entry_indices + 1]
        for chunk in chunk_rows(
            lengths_to_offsets(scan_ends[all_probes] - all_probes), PAIRS_PER_BATCH
        ):
            probes = all_probes[chunk]
            block_counts = block_ids[scan_ends[probes] - 1] - block_ids[probes] + 1
            probed_blocks = concat_ranges(block_ids[probes], block_counts)
            probes = np.repeat(probes, block_counts)
            starts = np.maximum(block_offsets[probed_blocks], probes + 1)
            ends = np.searchsorted(
                position_keys, probed_blocks * scale - sizes[probes], "right"
            )
            counts = np.maximum(ends - starts, 0)
            probe_groups = group_ids[np.repeat(probes, counts)]
            candidate_groups = group_ids[concat_ranges(starts, counts)]
            yield pa.record_batch(
                {
                    "left_id": np.minimum(probe_groups, candidate_groups),
                    "right_id": np.maximum(probe_groups, candidate_groups),
                }
            )


class _Tile(NamedTuple):
    """A chunk of one group's sets, each encoded as ``pivot`` XOR ``delta`` plus a count of tokens unique to it."""

    pivot: np.ndarray
    set_ids: np.ndarray
    nodes: np.ndarray
    sizes: np.ndarray
    private: np.ndarray
    copies: np.ndarray
    delta: np.ndarray
    bounds: np.ndarray


def link_tiles(batches: Batches, min_percent: int) -> Batches:
    """For each tile pair, emit a row per matched set with its smallest reachable node and matching document count."""
    for batch in batches:
        matches = [
            _link_tile_pair(_read(left), _read(right), min_percent)
            for left, right in zip(batch["left"], batch["right"])
        ]
        if matches:
            yield pa.record_batch(
                list(np.hstack(matches)), names=["set_id", "node", "root", "n_links"]
            )


def _read(tile: pa.StructScalar) -> _Tile:
    members = tile["members"].values
    deltas = members.field("delta")
    return _Tile(
        tile["pivot"].values.to_numpy(),
        *(
            members.field(name).to_numpy()
            for name in ("set_id", "node", "size", "private", "copies")
        ),
        deltas.flatten().to_numpy(),
        lengths_to_offsets(np.diff(deltas.offsets.to_numpy())),
    )


def _link_tile_pair(left: _Tile, right: _Tile, min_percent: int) -> np.ndarray:
    is_self_join = left.set_ids.min() == right.set_ids.min()
    right, right_offset = (left, 0) if is_self_join else (right, len(left.set_ids))
    set_ids = np.concatenate((left.set_ids[:right_offset], right.set_ids))
    nodes = np.concatenate((left.nodes[:right_offset], right.nodes))
    roots = nodes.copy()
    n_links = np.zeros(len(set_ids), np.int64)
    for left_index, distances in enumerate(_symmetric_difference_sizes(left, right)):
        size_sums = left.sizes[left_index] + right.sizes
        matches = np.flatnonzero(
            100 * (size_sums - distances) >= min_percent * (size_sums + distances)
        )
        matches = matches[matches + right_offset > left_index]
        if len(matches):
            n_links[left_index] += right.copies[matches].sum()
            n_links[matches + right_offset] += left.copies[left_index]
            roots_to_merge = roots[matches + right_offset]
            roots_to_merge = np.append(
                roots_to_merge[roots_to_merge != roots[left_index]], roots[left_index]
            )
            if len(roots_to_merge) > 1:
                roots[np.isin(roots, roots_to_merge)] = roots_to_merge.min()
    return np.stack((set_ids, nodes, roots, n_links))[:, n_links > 0]


def _symmetric_difference_sizes(left: _Tile, right: _Tile) -> Iterator[np.ndarray]:
    """For each left set, yield the size of its symmetric difference with every right set.

    Distances are computed in full only for the left pivot. They are then adjusted for the few tokens in
    each left set's delta, using an inverted index of the right sets' deltas.
    """
    pivot_diff = np.setxor1d(left.pivot, right.pivot, assume_unique=True)
    # Toggling a token changes the distance to the other pivot by -1 if the pivots differ on it, otherwise by +1.
    left_signs, right_signs = (
        1 - 2 * np.isin(tile.delta, pivot_diff) for tile in (left, right)
    )
    pivot_distances = (
        len(pivot_diff) + row_sums(right_signs, right.bounds) + right.private
    )
    left_adjustments = row_sums(left_signs, left.bounds) + left.private

    order = np.argsort(right.delta)
    tokens = right.delta[order]
    postings = offsets_to_row_indices(right.bounds)[order]
    posting_starts = np.searchsorted(tokens, left.delta)
    posting_lengths = np.searchsorted(tokens, left.delta, "right") - posting_starts
    for left_index, delta_slice in enumerate(
        map(slice, left.bounds[:-1], left.bounds[1:])
    ):
        right_indices = postings[
            concat_ranges(posting_starts[delta_slice], posting_lengths[delta_slice])
        ]
        signed_overlap = np.bincount(
            right_indices,
            np.repeat(left_signs[delta_slice], posting_lengths[delta_slice]),
            len(right.set_ids),
        )
        yield pivot_distances + left_adjustments[
            left_index
        ] - 2 * signed_overlap.astype(np.int64)
