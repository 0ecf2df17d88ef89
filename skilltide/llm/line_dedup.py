"""Exact and near-duplicate line removal across a corpus, keeping the first occurrence.

Two lines are within ``k`` edits only if deleting at most ``k`` characters from each can make them equal
(Bocek et al., "Fast Similarity Search in Large Dictionaries", 2007). Lines are therefore self-joined on the
hashes of their deletion variants, and the candidate pairs are verified. Since a line has as many variants
as characters, two lossless prefilters run first: exact duplicates are reduced to their first occurrence, and
lines that share no segment with another line skip the join, as they cannot have a near duplicate. Long lines
go through the same join a second time at word level.
"""

import hashlib
import itertools
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skilltide.llm.arrays import (
    Batches,
    run_start_mask,
    duplicate_run_mask,
    mix64,
    pack_binary,
    run_offsets,
    iter_groups,
    decode_strings,
    unpack_binary,
    align_batches_to_groups,
)
from skilltide.llm.frames import deduplicate_by_key, unpack_row_struct
from skilltide.llm.words import code_points
from skilltide.session import checkpoint, get_shuffle_partitions
from skilltide.sources.scratch import scratch_tables

LINE_KEY_COLUMNS = ["doc_id", "line_no"]
TRIM_CHARS = " \t\r"
VARIANTS_PER_BATCH = 1 << 18
SEGMENTS_PER_BUCKET = 1 << 19
# Minimum word count for word-level matching: in shorter lines, a one-word difference is significant.
MIN_WORDS = 8

SymbolEncoder = Callable[[str], np.ndarray]

_HASH_BASE = 0x9E3779B97F4A7C15
_POSTING_DTYPE = np.dtype([("piece", "<i8"), ("doc_id", "<i8"), ("line_no", "<i4")])


def dedup_lines(
    documents: DataFrame,
    max_edits: int = 1,
    max_word_edits: int = 1,
    min_length: int = 0,
) -> DataFrame:
    """Remove lines that are within ``max_edits`` of an earlier line in ``documents``.

    Texts are split on line feeds, and lines are compared by character-level Levenshtein distance after trimming
    spaces, tabs and carriage returns. Lines are ordered by ``doc_id``, then by line number. Blank lines are
    preserved. ``text`` is rewritten; ``n_lines`` is its original number of non-blank lines, and ``n_removed``
    is the number removed. A candidate line of ``n`` characters generates ``n ** max_edits`` join keys.

    Character edits are allowed only between lines of at least ``min_length`` characters. Two lines of at least
    ``MIN_WORDS`` words, split on ASCII whitespace, are also near duplicates if they are within
    ``max_word_edits`` word insertions, deletions or substitutions; 0 disables word-level matching.

    Null and empty texts are unchanged, and texts and lines are never truncated for comparison. Rows with a null
    id are dropped, and duplicate ids keep the greatest text. Other columns pass through unless their names
    collide with the new columns. Empty input produces empty output.
    """
    if min(max_edits, max_word_edits) < 0:
        raise ValueError("max_edits and max_word_edits can't be negative")
    rows = deduplicate_by_key(documents).select(
        F.col("doc_id").cast("long").alias("doc_id"), F.struct("*").alias("row")
    )
    with scratch_tables(documents.sparkSession) as materialize:
        first_occurrences = materialize(
            _find_first_occurrences(rows, max_edits, max_word_edits, min_length)
        )
        candidates = materialize(
            _with_line_text(_find_lines_sharing_segments(first_occurrences), rows)
        )
        near_duplicates = _near_an_earlier_line(
            candidates.filter("NOT by_word"), max_edits, code_points
        )
        if max_word_edits:
            near_duplicates = near_duplicates.union(
                _near_an_earlier_line(
                    candidates.filter("by_word"), max_word_edits, _word_hashes
                )
            )
        kept = first_occurrences.join(near_duplicates, LINE_KEY_COLUMNS, "left_anti")
        kept = checkpoint(
            kept.groupBy("doc_id").agg(F.collect_list("line_no").alias("kept"))
        )
    return _rebuild_documents(rows, kept)


def _split_lines() -> Column:
    return F.split("row.text", "\n")


def _trim_line(line: Column) -> Column:
    """Trim ``TRIM_CHARS`` from both ends, only when needed because trimming scans the whole line."""
    needs_trim = F.lit(False)
    for character in TRIM_CHARS:
        needs_trim |= line.startswith(character) | line.endswith(character)
    return F.when(needs_trim, F.btrim(line, F.lit(TRIM_CHARS))).otherwise(line)


def _words(line: str) -> Column:
    return F.array_remove(F.split(line, r"\s"), "")


def _word_hashes(line: str) -> np.ndarray:
    digests = (
        hashlib.blake2b(word, digest_size=8).digest() for word in line.encode().split()
    )
    return np.frombuffer(b"".join(digests), np.uint64)


def _find_first_occurrences(
    rows: DataFrame, max_edits: int, max_word_edits: int, min_length: int
) -> DataFrame:
    """Return the first position and the segment keys of each distinct line, without shuffling any text.

    The lowest bit of a key marks its segment as character-level (0) or word-level (1).
    """
    lines = rows.select(
        "doc_id",
        F.posexplode(F.transform(_split_lines(), _trim_line)).alias("line_no", "line"),
    )
    segment_keys = _segment_keys(
        F.substr, F.col("line"), F.col("length"), max_edits, min_length, 0
    )
    if max_word_edits:
        segment_keys = F.concat(
            segment_keys,
            _segment_keys(
                F.slice, F.col("words"), F.size("words"), max_word_edits, MIN_WORDS, 1
            ),
        )
    hashed_lines = (
        lines.filter(F.col("line") != "")
        .withColumns({"length": F.length("line"), "words": _words("line")})
        .select(
            F.xxhash64("line").alias("digest_high"),
            F.xxhash64("length", "line").alias("digest_low"),
            F.struct(*LINE_KEY_COLUMNS, segment_keys.alias("pieces")).alias("first"),
        )
    )
    return (
        hashed_lines.groupBy("digest_high", "digest_low")
        .agg(F.min("first").alias("first"))
        .select("first.*")
    )


def _segment_keys(
    slice_fn: Callable[..., Column],
    line: Column,
    length: Column,
    max_edits: int,
    min_length: int,
    tag_bit: int,
) -> Column:
    """Build blocking keys such that any two lines within ``max_edits`` share one. Lines below ``min_length`` get none.

    If the shorter line is split into ``max_edits + 1`` segments, one of them appears unchanged in the longer line,
    with a shift bounded by the edits on either side of it (Li et al., "Pass-Join", VLDB 2011).
    """
    keys = []
    for length_diff, segment_idx in itertools.product(range(max_edits + 1), repeat=2):
        shorter_length, edits_after = length - length_diff, max_edits - segment_idx
        start, end = (
            F.floor(shorter_length * boundary / (max_edits + 1)).cast("int")
            for boundary in (segment_idx, segment_idx + 1)
        )
        for shift in range(
            max(-segment_idx, length_diff - edits_after),
            min(segment_idx, length_diff + edits_after) + 1,
        ):
            segment = slice_fn(
                line,
                F.greatest(start + shift + 1, F.lit(1)),
                F.greatest(end - start, F.lit(0)),
            )
            keys.append(
                F.shiftleft(
                    F.xxhash64(shorter_length, F.lit(segment_idx), segment), 1
                ).bitwiseOR(tag_bit)
            )
    return F.when(length >= min_length, F.array_distinct(F.array(*keys))).otherwise(
        F.array().cast("array<long>")
    )


def _find_lines_sharing_segments(first_occurrences: DataFrame) -> DataFrame:
    """Return a line's position for each segment it shares with another line; ``by_word`` marks word-level segments.

    Segments are shuffled into hash buckets of bounded size. A batch emits one packed row per bucket, not per segment.
    """
    num_partitions = get_shuffle_partitions(first_occurrences)
    num_segments = first_occurrences.agg(F.sum(F.size("pieces"))).first()[0] or 0
    num_buckets = num_partitions * (
        1 + num_segments // (num_partitions * SEGMENTS_PER_BUCKET)
    )
    return (
        first_occurrences.mapInArrow(
            lambda batches: _pack_segment_postings(batches, num_buckets),
            "bucket int, holders binary",
        )
        .repartitionById(num_partitions, "bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(
            _emit_shared_segment_postings, "doc_id long, line_no int, by_word boolean"
        )
    )


def _pack_segment_postings(batches: Batches, num_buckets: int) -> Batches:
    """Pack each batch's segment postings into one row per hash bucket.

    To limit skew from hot keys, a batch sends only one posting per segment to that segment's bucket. Postings
    that share a segment within the batch are bucketed together under a salted key.
    """
    for batch in batches:
        line_indices = pc.list_parent_indices(batch["pieces"]).to_numpy()
        columns = [
            batch["pieces"].flatten().to_numpy(),
            *(batch[name].to_numpy()[line_indices] for name in LINE_KEY_COLUMNS),
        ]
        postings = (
            np.rec.fromarrays(columns, _POSTING_DTYPE)
            .view(np.ndarray)
            .take(np.argsort(columns[0]))
        )
        segment_keys = postings["piece"]
        segment_offsets = run_offsets(postings["piece"])
        first_postings = postings[run_start_mask(segment_keys)]
        is_repeated = duplicate_run_mask(segment_offsets)
        salted_keys = mix64(
            mix64(first_postings["piece"]) + mix64(first_postings["doc_id"])
        ) + mix64(first_postings["line_no"])
        keys = np.concatenate(
            (
                mix64(first_postings["piece"]),
                np.repeat(salted_keys, np.diff(segment_offsets))[is_repeated],
            )
        )
        bucket_ids = (keys % num_buckets).astype(np.min_scalar_type(num_buckets))
        order = np.argsort(bucket_ids, kind="stable")
        bucket_offsets = run_offsets(bucket_ids[order])
        packed = pack_binary(
            np.concatenate((first_postings, postings[is_repeated])).take(order),
            bucket_offsets,
        )
        yield pa.record_batch(
            {
                "bucket": bucket_ids[order[bucket_offsets[:-1]]].astype(np.int32),
                "holders": packed,
            }
        )


def _emit_shared_segment_postings(batches: Batches) -> Batches:
    for _, bucket_batches in iter_groups(batches, "bucket"):
        postings = np.concatenate(
            [unpack_binary(batch["holders"])[0] for batch in bucket_batches]
        ).view(_POSTING_DTYPE)
        order = np.argsort(postings["piece"])
        shared = postings[
            order[duplicate_run_mask(run_offsets(postings["piece"][order]))]
        ]
        yield pa.record_batch(
            {
                **{name: shared[name].copy() for name in LINE_KEY_COLUMNS},
                "by_word": shared["piece"] & 1 == 1,
            }
        )


def _with_line_text(line_keys: DataFrame, rows: DataFrame) -> DataFrame:
    keys_by_doc = line_keys.groupBy("doc_id").agg(
        F.collect_set(F.struct("line_no", "by_word")).alias("wanted")
    )
    lines = rows.join(keys_by_doc, "doc_id").select(
        "doc_id", "wanted", _split_lines().alias("lines")
    )
    exploded = lines.select("doc_id", "lines", F.inline("wanted"))
    return exploded.select(
        *LINE_KEY_COLUMNS,
        "by_word",
        _trim_line(F.get("lines", "line_no")).alias("line"),
    )


def _near_an_earlier_line(
    lines: DataFrame, max_edits: int, symbols: SymbolEncoder
) -> DataFrame:
    """Return the positions of lines within ``max_edits`` of an earlier line, using a deletion-neighbourhood join.

    ``lines`` holds distinct lines, which ``symbols`` encodes as characters or words.
    """
    gap_fields = "".join(f", gap_{i} int" for i in range(max_edits))
    variants = lines.mapInArrow(
        lambda batches: _emit_variants(batches, max_edits, symbols),
        f"variant long, doc_id long, line_no int{gap_fields}",
    )
    candidates = (
        variants.repartition("variant")
        .sortWithinPartitions("variant", *LINE_KEY_COLUMNS)
        .mapInArrow(
            lambda batches: _pair_with_earliest(batches, max_edits),
            "doc_id long, line_no int, earlier_id long, earlier_no int",
        )
        .distinct()
    )

    @F.arrow_udf("boolean")
    def is_near_duplicate(later: pa.Array, earlier: pa.Array) -> pa.Array:
        pairs = zip(decode_strings(later), decode_strings(earlier))
        return pa.array(
            [
                _is_within_edit_distance(symbols(a), symbols(b), max_edits)
                for a, b in pairs
            ],
            pa.bool_(),
        )

    earlier_lines = lines.select(*LINE_KEY_COLUMNS, "line").toDF(
        "earlier_id", "earlier_no", "earlier_line"
    )
    pairs = candidates.join(earlier_lines, ["earlier_id", "earlier_no"]).join(
        lines, LINE_KEY_COLUMNS
    )
    return pairs.filter(is_near_duplicate("line", "earlier_line")).select(
        *LINE_KEY_COLUMNS
    )


def _emit_variants(batches: Batches, max_edits: int, symbols: SymbolEncoder) -> Batches:
    """Emit one row per deletion variant with its hash, line key and gaps (deletion positions, -1 if unused)."""
    buffer, buffered_rows = [], 0
    for batch in batches:
        for doc_id, line_no, line in zip(
            *(batch[name].to_pylist() for name in LINE_KEY_COLUMNS),
            decode_strings(batch["line"]),
        ):
            for hashes, gaps in _hash_deletion_variants(
                mix64(symbols(line) + 1), max_edits
            ):
                buffer.append((hashes, gaps, doc_id, line_no))
                buffered_rows += len(hashes)
                if buffered_rows >= VARIANTS_PER_BATCH:
                    yield _salt_hot_variants(_build_variant_batch(buffer))
                    buffer, buffered_rows = [], 0
    if buffer:
        yield _salt_hot_variants(_build_variant_batch(buffer))


def _build_variant_batch(
    parts: list[tuple[np.ndarray, np.ndarray, int, int]],
) -> pa.RecordBatch:
    hashes, gaps, doc_ids, line_nos = zip(*parts)
    counts = [len(part) for part in hashes]
    return pa.record_batch(
        {
            "variant": np.concatenate(hashes).view(np.int64),
            "doc_id": np.repeat(np.array(doc_ids, np.int64), counts),
            "line_no": np.repeat(np.array(line_nos, np.int32), counts),
            **{
                f"gap_{i}": column
                for i, column in enumerate(np.concatenate(gaps, axis=1))
            },
        }
    )


def _salt_hot_variants(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Salt repeated variant keys to limit skew, since any number of lines may differ in the same word.

    Among rows with the same variant and gaps, only the earliest keeps the original key and represents the group.
    The others are grouped with a copy of it under a salted key.
    """
    keys, doc_ids, line_nos, *gaps = (column.to_numpy() for column in batch.columns)
    order = np.argsort(keys)
    indices = order[duplicate_run_mask(run_offsets(keys[order]))]
    indices = indices[
        np.lexsort([column[indices] for column in (line_nos, doc_ids, *gaps, keys)])
    ]
    offsets = run_offsets(*(column[indices] for column in (keys, *gaps)))
    is_repeated = duplicate_run_mask(offsets)
    indices, earliest = (
        indices[is_repeated],
        np.repeat(indices[offsets[:-1]], np.diff(offsets))[is_repeated],
    )
    salted_keys = mix64(
        mix64(mix64(keys[indices]) + mix64(doc_ids[earliest]))
        + mix64(line_nos[earliest])
    ).view(np.int64)
    keep_mask = np.ones(len(keys), bool)
    keep_mask[indices] = indices == earliest
    return pa.concat_batches(
        [
            batch.filter(keep_mask),
            batch.take(indices).set_column(0, "variant", pa.array(salted_keys)),
        ]
    )


def _hash_deletion_variants(
    symbols: np.ndarray, max_edits: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the polynomial hashes and gaps of all deletion variants. Prefix sums vectorize the last deletion."""
    powers = np.cumprod(np.full(len(symbols), _HASH_BASE, np.uint64))
    yield (symbols * powers).sum(keepdims=True), np.full((max_edits, 1), -1, np.int32)
    for num_deleted in range(max_edits):
        for deleted in itertools.combinations(range(len(symbols) - 1), num_deleted):
            remaining = np.delete(symbols, deleted) if deleted else symbols
            hashes = np.zeros(len(remaining), np.uint64)
            hashes[1:] = np.cumsum(remaining[:-1] * powers[: len(remaining) - 1])
            hashes[:-1] += np.cumsum(
                (remaining[1:] * powers[: len(remaining) - 1])[::-1]
            )[::-1]
            earlier_gaps = np.array(deleted, np.int32) - np.arange(num_deleted)
            gaps = np.full((max_edits, len(remaining)), -1, np.int32)
            gaps[:num_deleted], gaps[num_deleted] = earlier_gaps[:, None], np.arange(
                len(remaining)
            )
            start = earlier_gaps.max(initial=0)
            yield hashes[start:], gaps[:, start:]


def _pair_with_earliest(batches: Batches, max_edits: int) -> Batches:
    """Emit at most one candidate pair per row, matching the earliest line with the same variant and compatible gaps."""
    schema = pa.schema(
        {
            "doc_id": pa.int64(),
            "line_no": pa.int32(),
            "earlier_id": pa.int64(),
            "earlier_no": pa.int32(),
        }
    )
    for batch in align_batches_to_groups(batches, "variant"):
        shared_variants = batch.filter(
            pa.array(duplicate_run_mask(run_offsets(batch["variant"].to_numpy())))
        )
        rows = zip(*(column.to_pylist() for column in shared_variants.columns))
        pairs = {
            pair
            for _, group in itertools.groupby(rows, lambda row: row[0])
            for pair in _find_gap_compatible_pairs(group, max_edits)
        }
        if pairs:
            yield pa.record_batch(list(zip(*pairs)), schema=schema)


def _find_gap_compatible_pairs(
    group: Iterator[tuple[int, ...]], max_edits: int
) -> Iterator[tuple[int, int, int, int]]:
    """Pair each line with the earliest preceding line whose gaps imply at most ``max_edits`` edits.

    A gap common to both lines is one substitution, and any other gap is one insertion or deletion. Each line is
    therefore indexed by every subset of its gaps, so its match can be found by lookup.
    """
    earliest_by_gaps = {}
    for _, doc_id, line_no, *gaps in group:
        line_key, gaps = (doc_id, line_no), [gap for gap in gaps if gap >= 0]
        subsets = [
            common
            for size in range(len(gaps) + 1)
            for common in itertools.combinations(gaps, size)
        ]
        remaining_edits = max_edits - len(gaps)
        match_key = min(
            earliest_by_gaps.get((common, num_unshared), line_key)
            for common in subsets
            for num_unshared in range(remaining_edits + 1)
        )
        if match_key < line_key:
            yield *line_key, *match_key
        for common in subsets:
            earliest_by_gaps.setdefault((common, len(gaps) - len(common)), line_key)


def _is_within_edit_distance(a: np.ndarray, b: np.ndarray, edits: int) -> bool:
    """Check whether the Levenshtein distance is at most ``edits``. Runs in linear time for a fixed bound."""
    shorter_length = min(len(a), len(b))
    mismatches = np.flatnonzero(a[:shorter_length] != b[:shorter_length])
    if not len(mismatches):
        return abs(len(a) - len(b)) <= edits
    pos = mismatches[0]
    return edits > 0 and any(
        _is_within_edit_distance(a[pos + i :], b[pos + j :], edits - 1)
        for i, j in ((1, 1), (1, 0), (0, 1))
    )


def _rebuild_documents(rows: DataFrame, kept: DataFrame) -> DataFrame:
    doc_lines = rows.join(kept, "doc_id", "left").select(
        "row",
        F.coalesce("kept", F.array().cast("array<int>")).alias("kept"),
        _split_lines().alias("lines"),
    )
    blank_line_nos = F.array_compact(
        F.transform(
            "lines", lambda line, line_no: F.when(_trim_line(line) == "", line_no)
        )
    )
    output_lines = F.transform(
        F.sort_array(F.concat("kept", "blank")), lambda line_no: F.get("lines", line_no)
    )
    n_lines = F.coalesce(F.array_size("lines") - F.array_size("blank"), F.lit(0)).cast(
        "long"
    )
    return unpack_row_struct(
        doc_lines.withColumn("blank", blank_line_nos),
        {
            "text": F.array_join(output_lines, "\n"),
            "n_lines": n_lines,
            "n_removed": n_lines - F.size("kept"),
        },
    )
