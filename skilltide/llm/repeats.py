"""Exact substring deduplication across a corpus, using a partitioned suffix array.

A *window* is a substring of the minimum match length. Its *anchor* (minimizer) is its q-gram with the smallest
hash, so identical windows have the same anchor and each anchor's bucket can be sorted independently. Adjacent
windows usually share an anchor and are shuffled together as one *snippet*.

1. Count anchors across the corpus. Most snippets have a unique anchor and skip the shuffle.
2. Shuffle the rest by anchor, deduplicating identical snippets map-side. Snippets with a hot anchor are split
   into single windows and partitioned by content hash, so no bucket is too large for one task.
3. Sort the buckets with ``build_suffix_array`` so identical windows are adjacent; all but the first are duplicates.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skilltide.llm.arrays import (
    Batches,
    lengths_to_offsets,
    run_start_mask,
    duplicate_run_mask,
    mix64,
    pack_binary,
    chunk_rows,
    concat_ranges,
    run_offsets,
    iter_groups,
    unpack_binary,
)
from skilltide.llm.census import KeyCounts, CountLookup
from skilltide.llm.frames import get_texts_by_id
from skilltide.llm.suffix_sort import build_suffix_array
from skilltide.llm.words import span_hashes
from skilltide.session import checkpoint
from skilltide.sources.scratch import scratch_tables

WINDOWS_PER_SCAN = 1 << 16
SNIPPETS_PER_SORT = 1 << 11
SNIPPETS_PER_DELIVERY = 1 << 17
LOT_BYTES = 2 << 20
# A bucket is hot if it exceeds both this fraction of a partition and this minimum count.
HOT_SHARE, LEAST_HOT_COUNT = 0.25, 256

_HASH_BASE = 0x9E3779B97F4A7C15
_RUN_DTYPE = np.dtype([("doc_id", "<i8"), ("start", "<i4"), ("windows", "<i4")])


def remove_repeated_substrings(documents: DataFrame, min_bytes: int = 100) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, the removed ``spans`` (start, end) and the ``kept`` bytes per document.

    Texts are processed as UTF-8 bytes. A byte is removed if it is part of a ``min_bytes``-byte substring that
    also occurs earlier: in a document with a smaller id, or at a lower offset in the same text (overlaps
    allowed). Substrings never cross documents. ``kept`` is binary because a span can end mid-character.

    Null texts are treated as empty, and long texts are not truncated. Rows with a null id are dropped, and
    duplicate ids keep the maximum text. Other columns are ignored; empty input returns no rows.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be positive")
    texts = get_texts_by_id(documents)
    extractor = _SnippetExtractor(min_bytes)
    with scratch_tables(documents.sparkSession) as materialize:
        anchor_counts = KeyCounts(texts, extractor.anchors_of, materialize)
        num_partitions = anchor_counts.shares(LOT_BYTES)
        hot_threshold = max(
            LEAST_HOT_COUNT,
            HOT_SHARE
            * extractor.anchors_per_byte
            * anchor_counts.text_bytes
            / num_partitions,
        )
        packed_snippets = anchor_counts.map_piles(
            lambda batches, lookup_counts: _partition_snippets(
                extractor,
                extractor.suspects(batches, lookup_counts, hot_threshold),
                num_partitions,
            ),
            "lot int, snippets binary, settled binary",
        )
        runs = anchor_counts.deal(packed_snippets, "lot").mapInArrow(
            lambda batches: _find_repeats_in_partitions(extractor, batches),
            "doc_id long, start int, windows int",
        )
        byte_range = F.struct(
            "start", (F.col("start") + F.col("windows") + (min_bytes - 1)).alias("end")
        )
        spans = _merge_runs_into_spans(
            runs.groupBy("doc_id").agg(
                F.sort_array(F.collect_list(byte_range)).alias("runs")
            )
        )
        # Materialize the spans to free the snippet shuffle files before the texts are shuffled again.
        removed_spans = checkpoint(materialize(spans))
    return _remove_spans(texts, removed_spans)


class _SnippetExtractor:
    """Splits texts into fixed-width snippet records for a given window length."""

    def __init__(self, window: int) -> None:
        self.window = window
        self.gram = max(window // 3, 1)
        self.choices = window - self.gram + 1
        self.width = window + self.choices - 1
        self.anchors_per_byte = 2 / (self.choices + 1)
        self.record = np.dtype(
            [
                *_RUN_DTYPE.descr,
                ("anchor", "<u8"),
                ("hot", "?"),
                ("bytes", "u1", (self.width,)),
            ]
        )

    def anchors_of(self, texts: pa.Array) -> np.ndarray:
        """Return the anchor of every snippet in ``texts``."""
        return np.concatenate(
            [
                np.zeros(0, np.uint64),
                *(anchors for _, _, anchors in self._scan(*unpack_binary(texts))),
            ]
        )

    def suspects(
        self, batches: Batches, lookup_counts: CountLookup, hot_threshold: float
    ) -> Iterator[np.ndarray]:
        """Yield duplicate candidates: snippets whose anchor occurs more than once."""
        for batch in batches:
            data, offsets = unpack_binary(batch["text"])
            byte_windows = sliding_window_view(
                np.append(data, np.zeros(self.width, np.uint8)), self.width
            )
            for starts, window_counts, anchors in self._scan(data, offsets):
                counts = lookup_counts(anchors)
                starts, window_counts, anchors, counts = (
                    values[counts > 1]
                    for values in (starts, window_counts, anchors, counts)
                )
                doc_indices = np.searchsorted(offsets, starts, "right") - 1
                snippets = np.zeros(len(starts), self.record)
                snippets["doc_id"], snippets["start"] = (
                    batch["doc_id"].to_numpy()[doc_indices],
                    starts - offsets[doc_indices],
                )
                snippets["windows"], snippets["anchor"], snippets["hot"] = (
                    window_counts,
                    anchors,
                    counts > hot_threshold,
                )
                snippets["bytes"] = byte_windows[starts] * self._in_use(snippets)
                yield snippets

    def single_windows(self, snippets: np.ndarray) -> np.ndarray:
        """Explode snippets into one record per window, using the window's content hash as its anchor."""
        snippet_indices = np.repeat(np.arange(len(snippets)), snippets["windows"])
        offsets = concat_ranges(np.zeros(len(snippets), np.int64), snippets["windows"])
        content = sliding_window_view(snippets["bytes"], self.window, axis=1)[
            snippet_indices, offsets
        ]
        starts = np.arange(len(snippet_indices)) * self.window
        exploded = np.zeros(len(snippet_indices), self.record)
        exploded["doc_id"], exploded["start"] = (
            snippets["doc_id"][snippet_indices],
            snippets["start"][snippet_indices] + offsets,
        )
        exploded["windows"], exploded["anchor"] = 1, span_hashes(
            content.ravel(), starts, starts + self.window
        )
        exploded["bytes"][:, : self.window] = content
        return exploded

    def settle_equal(self, snippets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Deduplicate snippets given in corpus order, returning first occurrences and runs of duplicate windows."""
        content = pack_binary(
            snippets["bytes"][self._in_use(snippets)],
            lengths_to_offsets(snippets["windows"] + self.window - 1),
        )
        is_first = run_start_mask(
            np.maximum.accumulate(content.dictionary_encode().indices.to_numpy())
        )
        return snippets[is_first], _merge_adjacent_runs(
            *(snippets[name][~is_first] for name in _RUN_DTYPE.names)
        )

    def repeated_windows(self, snippets: np.ndarray) -> np.ndarray:
        """Return runs of windows that duplicate an earlier one. Each bucket must be complete and in corpus order."""
        data = snippets["bytes"][self._in_use(snippets)]
        offsets = lengths_to_offsets(snippets["windows"] + self.window - 1)
        is_repeat = np.zeros(len(data), bool)
        is_repeat[concat_ranges(offsets[:-1], snippets["windows"])] = True
        suffix_array = build_suffix_array(data, self.window)
        suffix_array = suffix_array[is_repeat[suffix_array]]
        sorted_windows = sliding_window_view(data, self.window)[suffix_array]
        group_starts = np.flatnonzero(
            np.append(True, (sorted_windows[1:] != sorted_windows[:-1]).any(axis=1))
        )
        is_repeat[np.minimum.reduceat(suffix_array, group_starts)] = False
        positions = np.flatnonzero(is_repeat)
        snippet_indices = np.searchsorted(offsets, positions, "right") - 1
        starts = (
            snippets["start"][snippet_indices] + positions - offsets[snippet_indices]
        )
        return _merge_adjacent_runs(
            snippets["doc_id"][snippet_indices], starts, np.ones_like(starts)
        )

    def _in_use(self, snippets: np.ndarray) -> np.ndarray:
        return (
            np.arange(self.width, dtype=np.int32)
            < (snippets["windows"] + (self.window - 1))[:, None]
        )

    def _scan(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the start offset, window count and anchor of each snippet, one chunk of text at a time."""
        within_document = np.ones(len(data), bool)
        tail_lengths = np.minimum(np.diff(offsets), self.window - 1)
        within_document[concat_ranges(offsets[1:] - tail_lengths, tail_lengths)] = False
        for chunk_start in range(0, len(data) - self.window + 1, WINDOWS_PER_SCAN):
            chunk = data[chunk_start : chunk_start + WINDOWS_PER_SCAN + self.window - 1]
            hashes = mix64(_ngram_hashes(chunk, self.gram))
            # Pack the position into the low bits so the minimum identifies the leftmost smallest q-gram.
            packed_keys = (hashes & 0xFFFFFFFF00000000) | np.arange(
                len(hashes), dtype=np.uint64
            )
            anchor_positions = _sliding_minimum(packed_keys, self.choices).astype(
                np.uint32
            )
            is_valid = within_document[
                chunk_start : chunk_start + len(anchor_positions)
            ]
            runs = run_offsets(anchor_positions, is_valid)
            is_valid_run = is_valid[runs[:-1]]
            yield chunk_start + runs[:-1][is_valid_run], np.diff(runs)[
                is_valid_run
            ], mix64(hashes[anchor_positions[runs[:-1][is_valid_run]]])


def _ngram_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """Compute a polynomial hash of every ``length``-byte n-gram by recursively combining half-length hashes."""
    if length == 1:
        return data.astype(np.uint64)
    half = length // 2
    half_hashes = _ngram_hashes(data, half)
    combined = (
        half_hashes[:-half] * np.uint64(pow(_HASH_BASE, half, 2**64))
        + half_hashes[half:]
    )
    return (
        combined[:-1] * np.uint64(_HASH_BASE) + data[length - 1 :]
        if length % 2
        else combined
    )


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values


def _merge_adjacent_runs(
    doc_ids: np.ndarray, starts: np.ndarray, window_counts: np.ndarray
) -> np.ndarray:
    """Merge contiguous runs of windows within each document and return them as records."""
    window_offsets = lengths_to_offsets(window_counts)
    offsets = run_offsets(doc_ids, starts - window_offsets[:-1])
    runs = np.zeros(len(offsets) - 1, _RUN_DTYPE)
    runs["doc_id"], runs["start"] = doc_ids[offsets[:-1]], starts[offsets[:-1]]
    runs["windows"] = np.diff(window_offsets[offsets])
    return runs


def _partition_snippets(
    extractor: _SnippetExtractor, candidates: Iterator[np.ndarray], num_partitions: int
) -> Batches:
    """Deduplicate candidate snippets map-side and pack them by target partition."""
    for candidate_batch in _coalesce_arrays(candidates):
        snippets, duplicate_runs = extractor.settle_equal(candidate_batch)
        yield _pack_partition_batch(
            snippets[~snippets["hot"]], duplicate_runs, num_partitions
        )
        hot_snippets = snippets[snippets["hot"]]
        for chunk in chunk_rows(
            lengths_to_offsets(hot_snippets["windows"]), SNIPPETS_PER_DELIVERY
        ):
            yield _pack_partition_batch(
                *extractor.settle_equal(extractor.single_windows(hot_snippets[chunk])),
                num_partitions,
            )


def _coalesce_arrays(parts: Iterator[np.ndarray]) -> Iterator[np.ndarray]:
    buffer = []
    for part in parts:
        buffer.append(part)
        if sum(map(len, buffer)) >= SNIPPETS_PER_DELIVERY:
            combined, buffer = np.concatenate(buffer), []
            yield combined
    if buffer:
        yield np.concatenate(buffer)


def _pack_partition_batch(
    snippets: np.ndarray, settled: np.ndarray, num_partitions: int
) -> pa.RecordBatch:
    """Pack one row per target partition, spreading the known duplicate runs in ``settled`` evenly across rows."""
    partition_ids = (snippets["anchor"] % np.uint64(num_partitions)).astype(np.int32)
    order = np.argsort(partition_ids)
    target_partitions = np.unique(
        partition_ids
        if len(partition_ids)
        else mix64(settled["doc_id"]) % np.uint64(num_partitions)
    ).astype(np.int32)
    return pa.record_batch(
        {
            "lot": target_partitions,
            "snippets": pack_binary(
                snippets[order],
                np.append(
                    np.searchsorted(partition_ids[order], target_partitions),
                    len(partition_ids),
                ),
            ),
            "settled": pack_binary(
                settled,
                np.linspace(0, len(settled), len(target_partitions) + 1).astype(
                    np.int64
                ),
            ),
        }
    )


def _find_repeats_in_partitions(
    extractor: _SnippetExtractor, batches: Batches
) -> Batches:
    for _, group_batches in iter_groups(batches, "lot"):
        partition = pa.concat_batches(list(group_batches))
        snippets = unpack_binary(partition["snippets"], extractor.record)[0]
        snippets = snippets[
            np.lexsort((snippets["start"], snippets["doc_id"], snippets["anchor"]))
        ]
        snippets, duplicate_runs = extractor.settle_equal(snippets)
        # Skip single-snippet buckets: their windows have the anchor at different offsets, so they can't be equal.
        snippets = snippets[duplicate_run_mask(run_offsets(snippets["anchor"]))]
        bucket_offsets = run_offsets(snippets["anchor"])
        run_arrays = [
            unpack_binary(partition["settled"], _RUN_DTYPE)[0],
            duplicate_runs,
        ]
        for chunk in chunk_rows(bucket_offsets, SNIPPETS_PER_SORT):
            run_arrays.append(
                extractor.repeated_windows(
                    snippets[bucket_offsets[chunk.start] : bucket_offsets[chunk.stop]]
                )
            )
        runs = np.concatenate(run_arrays)
        yield pa.record_batch(
            {name: np.ascontiguousarray(runs[name]) for name in _RUN_DTYPE.names}
        )


def _merge_runs_into_spans(documents: DataFrame) -> DataFrame:
    """Merge each document's overlapping or adjacent ``runs``. Assumes both starts and ends are ascending."""
    return documents.selectExpr(
        "doc_id",
        "filter(runs, (run, i) -> i = 0 OR run.start > get(runs, i - 1).end).start AS starts",
        "filter(runs, (run, i) -> coalesce(run.end < get(runs, i + 1).start, true)).end AS ends",
    )


def _remove_spans(texts: DataFrame, removed_spans: DataFrame) -> DataFrame:
    texts_with_spans = texts.selectExpr("doc_id", "binary(text) AS bytes").join(
        removed_spans, "doc_id", "left"
    )
    # Single-pass concatenation with array_join requires strings; the casts preserve every byte.
    segments_expr = """zip_with(array_prepend(ends, 0), array_append(starts, length(bytes)),
        (first, last) -> string(substring(bytes, first + 1, last - first)))"""
    spans_expr = "zip_with(starts, ends, (first, last) -> named_struct('start', first, 'end', last))"
    return texts_with_spans.selectExpr(
        "doc_id",
        "bigint(length(bytes)) AS n_bytes",
        f"coalesce({spans_expr}, array()) AS spans",
        f"if(starts IS NULL, bytes, binary(array_join({segments_expr}, ''))) AS kept",
    )
