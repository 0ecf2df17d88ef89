"""Detect full and partial benchmark items in documents, using exact and near-duplicate word matching.

The random-walk embedding of Chakraborty, Goldenberg and Koucký (STOC 2016) maps a small edit distance to a small
Hamming distance. Items and item-sized document windows are embedded with the same walks, then hashed into LSH
bands on a few sampled steps of each walk (Zhang and Zhang, "EmbedJoin", KDD 2017). The number of walks is
increased until recall on synthetic edits reaches the target. Every collision is then verified with the exact
edit distance. Item fragments go through the same pipeline, as additional variants of the item.

The benchmark is sent to the executors in blocks of bounded size. Documents are never shuffled and are scanned
once per block. A block holds about 8,000 items, or half a megabyte of items when fragments are also matched.
"""

import functools
import itertools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skilltide.llm.arrays import (
    Batches,
    lengths_to_offsets,
    mix64,
    chunk_rows,
    concat_ranges,
    row_sums,
    run_offsets,
    decode_strings,
    iter_text_batches,
)
from skilltide.llm.frames import get_texts_by_id, deduplicate_by_key, exclude_ids
from skilltide.llm.words import (
    Words,
    ngram_hashes,
    character_kinds,
    tokenize_alphanumeric,
)
from skilltide.session import checkpoint

BLOCK_BYTES = 4 << 20
MIN_ITEM_BYTES = 512
PASSAGE_WORDS = 13
MIN_LINE_WORDS = 8
# Nearly every word of an item starts a passage, so scale up its size estimate when fragments are indexed.
PARTS_WEIGHT = 8
BANDS_PER_WALK = 8
STEPS_PER_BAND = 4
CALIBRATION_TRIALS = 500
MAX_STEPS_IN_MEMORY = 1 << 20
PAIR_TABLE_BITS = 23

_MATCH_SCHEMA = pa.schema(
    dict.fromkeys(
        ("doc_id", "item_id", "partial", "edits", "start_word", "end_word"), pa.int64()
    )
)


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    max_edit_percent: int = 15,
    target_recall: float = 0.99,
    seed: int = 0,
    parts: bool = False,
) -> DataFrame:
    """Find benchmark items in documents and return one row per matching (document, item) pair.

    The output columns are ``doc_id``, ``item_id``, ``edits``, ``start_word``, ``end_word`` and ``partial``.

    Texts are compared as case-folded words, ignoring punctuation. An item matches a document if inserting,
    deleting or substituting at most ``max_edit_percent`` of its words produces a passage of the document. The
    row describes the best passage, with ties going to the earliest. There are no false positives, and exact
    matches are always found. Items with the maximum allowed edits are found at a rate of ``target_recall``.

    With ``parts``, the same guarantees apply to item fragments: every n-gram of ``PASSAGE_WORDS`` words, each
    line, and the first and last lines concatenated (what remains after line deduplication). Line-based fragments
    need at least ``MIN_LINE_WORDS`` words. A row is ``partial`` if only fragments matched, in which case it
    describes the best fragment match.

    Texts are never truncated. Null texts and texts without words match nothing. Documents with a null ID are
    dropped, and duplicate IDs are resolved by keeping the greatest text. Benchmark rows that share an
    ``item_id``, including a null one, are treated as variants of one item. Other columns are ignored. If either
    input is empty, the result is empty.
    """
    if not 0 <= max_edit_percent < 50 or not 0 < target_recall < 1:
        raise ValueError(
            "max_edit_percent must be below 50, and target_recall between 0 and 1"
        )
    texts_df = get_texts_by_id(documents)
    char_kinds = character_kinds()
    items_df = benchmark.select(
        F.col("item_id").cast("long").alias("item_id"), "text"
    ).distinct()
    weighted_bytes = F.octet_length("text").cast("long") * (
        PARTS_WEIGHT if parts else 1
    )
    total_bytes = (
        items_df.agg(F.sum(F.greatest(weighted_bytes, F.lit(MIN_ITEM_BYTES)))).first()[
            0
        ]
        or 1
    )
    num_blocks = math.ceil(total_bytes / BLOCK_BYTES)

    def search_block(block_id: int) -> DataFrame:
        block_df = items_df.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(num_blocks)) == block_id
        ).orderBy("text", "item_id")
        index = _ItemIndex(
            block_df.toArrow(),
            char_kinds,
            max_edit_percent,
            target_recall,
            np.random.default_rng(seed),
            parts,
        )
        matches_df = texts_df.mapInArrow(
            index.search, ", ".join(f"{name} long" for name in _MATCH_SCHEMA.names)
        )
        # Materialize each block so that only one index is held in memory at a time.
        return checkpoint(matches_df)

    matches_df = functools.reduce(DataFrame.union, map(search_block, range(num_blocks)))
    best_match = F.min(F.struct("partial", "edits", "start_word", "end_word")).alias(
        "best"
    )
    leaks_df = (
        matches_df.groupBy("doc_id", "item_id")
        .agg(best_match)
        .select("doc_id", "item_id", "best.*")
    )
    return leaks_df.selectExpr(
        "doc_id", "item_id", "edits", "start_word", "end_word", "partial = 1 AS partial"
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, parts: bool = True, **options: float
) -> DataFrame:
    """Drop the documents that ``find_leaks`` matches with the given ``options``, preserving all columns."""
    deduplicated_df = deduplicate_by_key(documents)
    return exclude_ids(
        deduplicated_df,
        find_leaks(deduplicated_df, benchmark, parts=parts, **options)
        .select("doc_id")
        .distinct(),
    )


class _RandomWalks:
    """Random-walk embeddings for windows of ``size`` words, with the steps sampled by each LSH band."""

    def __init__(self, size: int, count: int, rng: np.random.Generator) -> None:
        self.size, self.count = size, count
        # A walk advances on every other step on average, so this many steps reach the end of a window.
        num_steps = 2 * size
        self._coins = (
            rng.integers(2**64, size=(num_steps, count, 1), dtype=np.uint64) | 1
        )
        self._sampled = rng.integers(
            num_steps, size=(STEPS_PER_BAND, BANDS_PER_WALK, count)
        )
        self._weights = (
            rng.integers(2**64, size=(*self._sampled.shape, 1), dtype=np.uint64) | 1
        )

    def keys(
        self, words: np.ndarray, starts: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield chunks of the window ``starts``, along with one row of band keys per window."""
        chunk_size = max(MAX_STEPS_IN_MEMORY // self._coins.size, 1)
        for chunk in (
            starts[offset : offset + chunk_size]
            for offset in range(0, len(starts), chunk_size)
        ):
            sampled = self._embed(words, chunk)[self._sampled, np.arange(self.count)]
            yield chunk, ((sampled + 1) * self._weights).sum(axis=0).reshape(
                -1, len(chunk)
            ).T

    def keys_of_rows(self, windows: np.ndarray) -> np.ndarray:
        """Return the band keys for a matrix with one window per row."""
        return np.concatenate(
            [
                keys
                for _, keys in self.keys(
                    windows.ravel(), np.arange(len(windows)) * self.size
                )
            ]
        )

    def _embed(self, words: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Embed the windows: each step emits the current word, then advances based on a hash bit of (step, word).

        Each window ends with a zero sentinel, whose hash bit is always 0, so a walk never advances past it.
        """
        windows = np.zeros((len(starts), self.size + 1), np.uint64)
        windows[:, :-1] = words[starts[:, None] + np.arange(self.size)]
        positions = np.tile(np.arange(len(starts)) * (self.size + 1), (self.count, 1))
        embedded = np.empty((len(self._coins), *positions.shape), np.uint64)
        for step, multipliers in enumerate(self._coins):
            embedded[step] = windows.take(positions)
            positions += (embedded[step] * multipliers >> 63).view(np.int64)
        return embedded


class _SizeClass:
    """LSH tables for items that share a window size because their lengths differ by at most their edit limit."""

    def __init__(
        self,
        items: dict[int, np.ndarray],
        max_edit_percent: int,
        target_recall: float,
        rng: np.random.Generator,
    ) -> None:
        variants = list(items.values())
        self.size = min(map(len, variants))
        self.max_edits = max(map(len, variants)) * max_edit_percent // 100
        samples = [
            variants[i] for i in rng.integers(len(variants), size=CALIBRATION_TRIALS)
        ]
        originals = np.stack([item[: self.size] for item in samples])
        edited = np.stack(
            [
                _apply_random_edits(item, max_edit_percent, rng)[: self.size]
                for item in samples
            ]
        )
        self._walks = _RandomWalks(self.size, 4, rng)
        while self._recall(originals, edited) < target_recall:
            self._walks = _RandomWalks(self.size, 2 * self._walks.count, rng)
        keys = self._walks.keys_of_rows(
            np.stack([item[: self.size] for item in variants])
        )
        order = np.argsort(keys, axis=None)
        self._keys = keys.ravel()[order]
        self._items = np.fromiter(items, np.int32)[order // keys.shape[1]]

    def collisions(self, words: np.ndarray, starts: np.ndarray) -> Iterator[np.ndarray]:
        """Yield ``item << 32 | start`` for the windows that collide with an item in at least one band."""
        for chunk, keys in self._walks.keys(words, starts):
            bucket_starts = np.searchsorted(self._keys, keys)
            window, band = np.nonzero(
                self._keys.take(bucket_starts, mode="clip") == keys
            )
            counts = (
                np.searchsorted(self._keys, keys[window, band], "right")
                - bucket_starts[window, band]
            )
            items = self._items[
                concat_ranges(bucket_starts[window, band], counts)
            ].astype(np.int64)
            yield np.unique(items << 32 | np.repeat(chunk[window], counts))

    def _recall(self, originals: np.ndarray, edited: np.ndarray) -> float:
        return (
            (self._walks.keys_of_rows(originals) == self._walks.keys_of_rows(edited))
            .any(axis=1)
            .mean()
        )


class _ItemIndex:
    """Search index for matching documents against one block of benchmark items."""

    def __init__(
        self,
        items: pa.Table,
        char_kinds: np.ndarray,
        max_edit_percent: int,
        target_recall: float,
        rng: np.random.Generator,
        parts: bool,
    ) -> None:
        self._kinds = char_kinds
        self._percent = max_edit_percent
        self._item_ids = items["item_id"].to_pylist()
        texts = decode_strings(items["text"])
        words = tokenize_alphanumeric(texts, char_kinds)
        variants = [
            words.hashes[start:end] for start, end in itertools.pairwise(words.bounds)
        ]
        self._first_part = len(variants)
        if parts:
            for item_id, text in zip(items["item_id"].to_pylist(), texts):
                fragments = _extract_item_fragments(text, char_kinds)
                variants += fragments
                self._item_ids += [item_id] * len(fragments)
        self._lengths = lengths = np.fromiter(map(len, variants), np.int64)
        self._words = np.concatenate([np.zeros(0, np.uint64), *variants])
        self._bounds = lengths_to_offsets(lengths)
        self._known_pairs = np.unique(_bigram_slots(self._words))
        self._classes = []
        unassigned = lengths > 0
        while unassigned.any():
            members = np.flatnonzero(
                unassigned
                & (
                    lengths - lengths * max_edit_percent // 100
                    <= lengths[unassigned].min()
                )
            )
            self._classes.append(
                _SizeClass(
                    {i: variants[i] for i in members},
                    max_edit_percent,
                    target_recall,
                    rng,
                )
            )
            unassigned[members] = False

    def search(self, batches: Batches) -> Batches:
        """Yield the verified matches found in batches of (``doc_id``, ``text``)."""
        is_unknown_bigram = np.ones(1 << PAIR_TABLE_BITS, bool)
        is_unknown_bigram[self._known_pairs] = False
        for batch in iter_text_batches(batches):
            words = tokenize_alphanumeric(decode_strings(batch["text"]), self._kinds)
            candidates = np.sort(
                np.concatenate(
                    [
                        np.zeros(0, np.int64),
                        *self._candidates(words.hashes, is_unknown_bigram),
                    ]
                )
            )
            items = candidates >> 32
            starts = candidates & 0xFFFFFFFF
            doc_indices = np.searchsorted(words.bounds, starts, "right") - 1
            matches = []
            full_matches = set()
            run_bounds = run_offsets(items, doc_indices)
            has_overlap = self._have_the_words(
                items[run_bounds[:-1]], doc_indices[run_bounds[:-1]], words
            )
            # Full items sort before all fragments.
            for run_start, run_end in zip(
                run_bounds[:-1][has_overlap], run_bounds[1:][has_overlap]
            ):
                item_idx = items[run_start]
                doc_idx = doc_indices[run_start]
                item_id = self._item_ids[item_idx]
                is_partial = int(item_idx >= self._first_part)
                if is_partial and (doc_idx, item_id) in full_matches:
                    continue
                item = self._words[self._bounds[item_idx] : self._bounds[item_idx + 1]]
                text_start, text_end = words.bounds[doc_idx : doc_idx + 2]
                low = max(text_start, starts[run_start] - 2 * len(item))
                high = starts[run_end - 1] + 3 * len(item)
                edits, start, stop = _find_best_passage(
                    item, words.hashes[low : min(text_end, high)]
                )
                if edits <= len(item) * self._percent // 100:
                    span = (low - text_start + start, low - text_start + stop)
                    matches.append(
                        (
                            batch["doc_id"][doc_idx].as_py(),
                            item_id,
                            is_partial,
                            edits,
                            *span,
                        )
                    )
                    if not is_partial:
                        full_matches.add((doc_idx, item_id))
            if matches:
                yield pa.record_batch(list(zip(*matches)), schema=_MATCH_SCHEMA)

    def _have_the_words(
        self, items: np.ndarray, doc_indices: np.ndarray, words: Words
    ) -> np.ndarray:
        """Check for each pair that the number of item words missing from the document is within the edit limit."""
        unique_docs = np.unique(doc_indices)
        counts = np.diff(words.bounds)[unique_docs]
        doc_keys = np.sort(
            words.hashes[concat_ranges(words.bounds[unique_docs], counts)]
            + np.repeat(mix64(unique_docs), counts)
        )
        lengths = self._lengths[items]
        missing_counts = np.zeros(len(items), np.int64)
        for chunk in chunk_rows(lengths_to_offsets(lengths), MAX_STEPS_IN_MEMORY):
            lookup_keys = self._words[
                concat_ranges(self._bounds[items[chunk]], lengths[chunk])
            ]
            lookup_keys += np.repeat(mix64(doc_indices[chunk]), lengths[chunk])
            is_missing = (
                doc_keys.take(np.searchsorted(doc_keys, lookup_keys), mode="clip")
                != lookup_keys
            )
            missing_counts[chunk] = row_sums(
                is_missing, lengths_to_offsets(lengths[chunk])
            )
        return missing_counts <= lengths * self._percent // 100

    def _candidates(
        self, words: np.ndarray, is_unknown_bigram: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield the LSH collisions of sliding windows starting at every word.

        Each edit introduces at most two bigrams that appear in no item. A window with more unknown bigrams
        than the edit limit allows cannot start a match, so it is pruned before embedding.
        """
        padded = np.append(
            words,
            np.ones(
                max((size_class.size for size_class in self._classes), default=0),
                np.uint64,
            ),
        )
        prefix_sums = lengths_to_offsets(is_unknown_bigram[_bigram_slots(padded)])
        for size_class in self._classes:
            unknown_counts = (
                prefix_sums[size_class.size - 1 :][: len(words)]
                - prefix_sums[: len(words)]
            )
            yield from size_class.collisions(
                padded, np.flatnonzero(unknown_counts <= 2 * size_class.max_edits)
            )


def _extract_item_fragments(text: str, char_kinds: np.ndarray) -> list[np.ndarray]:
    """Return an item's distinct fragments: long lines, the first and last lines joined, and word n-grams."""
    words = tokenize_alphanumeric(text.split("\n"), char_kinds)
    lines = [
        words.hashes[start:end]
        for start, end in itertools.pairwise(words.bounds)
        if start < end
    ]
    if len(lines) > 2:
        lines.append(np.concatenate([lines[0], lines[-1]]))
    fragments = [line for line in lines if len(line) >= MIN_LINE_WORDS]
    fragments += [
        words.hashes[end - PASSAGE_WORDS : end]
        for end in range(PASSAGE_WORDS, len(words.hashes) + 1)
    ]
    return list(
        {
            fragment.tobytes(): fragment
            for fragment in fragments
            if len(fragment) < len(words.hashes)
        }.values()
    )


def _bigram_slots(words: np.ndarray) -> np.ndarray:
    return (ngram_hashes(words, 2) >> 64 - PAIR_TABLE_BITS).view(np.int64)


def _apply_random_edits(
    item: np.ndarray, max_edit_percent: int, rng: np.random.Generator
) -> np.ndarray:
    """Apply the maximum allowed random insertions, deletions and substitutions, then pad with random words."""
    num_edits = len(item) * max_edit_percent // 100
    random_words = mix64(rng.integers(1, 2**63, size=2 * num_edits)).tolist()
    words = item.tolist()
    for position_draw, operation_draw in rng.random((num_edits, 2)):
        pos, (num_removed, num_added) = (
            int(position_draw * len(words)),
            ((0, 1), (1, 0), (1, 1))[int(3 * operation_draw)],
        )
        words[pos : pos + num_removed] = [random_words.pop()] * num_added
    return np.array(words + random_words, np.uint64)


def _find_best_passage(item: np.ndarray, words: np.ndarray) -> tuple[int, int, int]:
    """Return (edit distance, start, end) for the passage of ``words`` that is closest to ``item``.

    Each dynamic programming cell packs the cost into its high 32 bits and the passage start into its low 32 bits.
    """
    edit_cost = 1 << 32
    row = np.arange(len(words) + 1)
    insertion_costs = row * edit_cost
    for word in item:
        prev_row, row = row, row + edit_cost
        row[1:] = np.minimum(row[1:], prev_row[:-1] + (words != word) * edit_cost)
        row = np.minimum.accumulate(row - insertion_costs) + insertion_costs
    end = int(row.argmin())
    return *divmod(int(row[end]), edit_cost), end
