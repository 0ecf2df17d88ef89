"""Exact set similarity self-join of documents, using Jaccard similarity over word shingles.

Relations between sets are used to prune comparisons, following Wang et al., "Leveraging Set Relations in
Exact Set Similarity Join", VLDB 2017:

1. Prefix filtering: shingles (tokens) are sorted by document frequency. Similar sets must share a token in
   their short *prefixes*, so documents whose prefix tokens are all unique to them (the majority) are pruned.
   Sets of equal size that differ only in such tokens have identical results, so they are deduplicated into
   one set with a *copies* count.
2. Delta encoding: sets that co-occur in the prefix index are assigned a *pivot* and stored as a delta from it.
   Sets close enough to the pivot to guarantee pairwise similarity form a *core* and are never compared with
   each other.
3. Candidate generation: the inverted index lists groups of sets, in blocks that a probe can skip using size
   and positional filters.
4. Verification: candidate groups are split into tiles of bounded size. Distances from the pivot to the other
   tile are computed once, and each member's distances are derived from them.

Similar pairs (links) are never materialised; each tile emits only link counts and a spanning forest.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skilltide.llm.arrays import (
    Batches,
    lengths_to_offsets,
    distinct_per_row,
    mix64,
    concat_ranges,
    offsets_to_row_indices,
    row_sums,
)
from skilltide.llm.census import KeyCounts, CountLookup
from skilltide.llm.frames import get_texts_by_id, deduplicate_by_key, exclude_ids
from skilltide.llm.set_relations import link_tiles, probe_index
from skilltide.llm.words import build_shingles, tokenize_whitespace
from skilltide.operators.components import find_component_roots
from skilltide.operators.joins import with_group_aggregates
from skilltide.session import checkpoint
from skilltide.sources.scratch import scratch_tables

TILE_TOKENS = 1 << 18
MIN_MEMBER_TOKENS = 128

_SET_SCHEMA = (
    "doc_id long, size long, private long, aloof boolean, digest_high long, digest_low long, commonness double, "
    "prefix array<long>, shared array<long>"
)


def cluster_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 5,
    min_percent: int = 80,
    count_links: bool = True,
) -> DataFrame:
    """Cluster near-duplicate documents by Jaccard similarity.

    Returns one row per document: ``doc_id``, ``n_shingles``, ``component_id`` and, if ``count_links``, ``n_links``.

    Text is split on ASCII whitespace and A-Z is lowercased. Each document is represented by the set of 64-bit
    hashes of its shingles of ``shingle_words`` words; a shorter text yields a single shingle of all its words.
    Two documents are linked if their similarity is at least ``min_percent`` percent, and ``component_id`` is
    the smallest id in the connected component. Disabling ``count_links`` doubles the core radius, which avoids
    most comparisons in a large group of loosely matching duplicates.

    Null or blank texts have an empty set and no links, and long texts are never truncated. Rows with a null id
    are dropped, and duplicate ids are resolved by keeping the text that sorts last. Other columns are ignored.
    Empty input produces an empty result.
    """
    if shingle_words < 1 or not 0 < min_percent <= 100:
        raise ValueError(
            "shingle_words must be positive, and min_percent between 1 and 100"
        )
    with scratch_tables(documents.sparkSession) as store:
        sets = _build_ordered_sets(
            get_texts_by_id(documents), shingle_words, min_percent, store
        )
        copies = store(
            with_group_aggregates(
                sets.filter("digest_high IS NOT NULL").select(
                    "doc_id", "digest_high", "digest_low"
                ),
                ["digest_high", "digest_low"],
                "doc_id",
                set_id=F.min("doc_id"),
                copies=F.count("*"),
            ).select("doc_id", "set_id", "copies")
        )
        sets_with_pivots = store(
            sets.withColumnRenamed("doc_id", "set_id").join(
                _assign_pivots(sets, copies), "set_id"
            )
        )
        members = store(
            _assign_groups(
                store(_compute_pivot_deltas(sets_with_pivots, min_percent, count_links))
            )
        )
        verified_links = _build_tile_pairs(
            _find_candidate_group_pairs(members, min_percent), store(_tiles(members))
        ).mapInArrow(
            lambda batches: link_tiles(batches, min_percent),
            "set_id long, node long, root long, n_links long",
        )
        core_links = members.filter("kind = 'core'").selectExpr(
            "set_id", "node", "node", "group_copies - copies"
        )
        clusters = _expand_to_documents(
            sets, copies, store(verified_links.union(core_links))
        )
        return checkpoint(clusters if count_links else clusters.drop("n_links"))


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 5, min_percent: int = 80
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster, preserving all columns."""
    unique_documents = deduplicate_by_key(documents)
    clusters = cluster_near_duplicates(
        unique_documents, shingle_words, min_percent, count_links=False
    )
    return exclude_ids(
        unique_documents, clusters.filter("doc_id <> component_id").select("doc_id")
    )


def _build_ordered_sets(
    texts: DataFrame,
    shingle_words: int,
    min_percent: int,
    store: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Build each document's shingle set, sorted by ascending document frequency.

    Tokens unique to one document are not stored, only counted in ``private``. A set with too many private
    tokens to match any other gets no tokens and a null digest. A set with too many to match its own copies is
    flagged ``aloof``; two such sets can never match each other either.
    """

    def build_shingle_sets(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        return distinct_per_row(
            *build_shingles(tokenize_whitespace(column, fold_ascii=True), shingle_words)
        )

    def build_set_batches(batches: Batches, lookup_counts: CountLookup) -> Batches:
        for batch in batches:
            tokens, offsets = build_shingle_sets(batch["text"])
            doc_freqs = lookup_counts(tokens)
            sizes = np.diff(offsets)
            row_indices = offsets_to_row_indices(offsets)
            private_counts = row_sums(doc_freqs == 1, offsets)
            min_overlap = np.maximum(-(-min_percent * sizes // 100), 1)
            prefix_lengths = np.maximum(sizes - private_counts - min_overlap + 1, 0)
            is_pruned = prefix_lengths == 0
            shared_indices = np.flatnonzero((doc_freqs > 1) & ~is_pruned[row_indices])
            shared = tokens[
                shared_indices[
                    np.lexsort((doc_freqs[shared_indices], row_indices[shared_indices]))
                ]
            ]
            shared_offsets = lengths_to_offsets(
                np.where(is_pruned, 0, sizes - private_counts)
            )
            prefixes = shared[concat_ranges(shared_offsets[:-1], prefix_lengths)]
            digest_high, digest_low = (
                row_sums(hashes, shared_offsets, np.uint64) + mix64(private_counts)
                for hashes in (shared, mix64(shared))
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "size": sizes,
                    "private": private_counts,
                    "aloof": 100 * (sizes - private_counts)
                    < min_percent * (sizes + private_counts),
                    "digest_high": pa.array(digest_high.view(np.int64), mask=is_pruned),
                    "digest_low": pa.array(digest_low.view(np.int64), mask=is_pruned),
                    "commonness": row_sums(np.log(doc_freqs), offsets, np.float64)
                    / np.maximum(sizes, 1),
                    "prefix": pa.ListArray.from_arrays(
                        lengths_to_offsets(prefix_lengths), prefixes.view(np.int64)
                    ),
                    "shared": pa.ListArray.from_arrays(
                        shared_offsets, shared.view(np.int64)
                    ),
                }
            )

    return store(
        KeyCounts(texts, lambda column: build_shingle_sets(column)[0], store).map_piles(
            build_set_batches, _SET_SCHEMA
        )
    )


def _assign_pivots(sets: DataFrame, copies: DataFrame) -> DataFrame:
    """Return (``set_id``, ``copies``, ``family``, ``pivot_id``) for distinct sets that share a prefix token.

    Each set is assigned a family based on its size bucket and the minimum set id hash across its posting lists.
    A long posting list tends to have a minimum that few other lists undercut, so its sets fall into few
    families regardless of its length. A family's pivot is the set with the highest mean log document frequency.
    """
    distinct_sets = sets.select("doc_id", "size", "commonness", "prefix").join(
        copies.filter("doc_id = set_id"), "doc_id"
    )
    postings = distinct_sets.select("set_id", F.explode("prefix").alias("token"))
    posting_stats = with_group_aggregates(
        postings,
        ["token"],
        "set_id",
        lot=F.min(F.xxhash64("set_id")),
        length=F.count("*"),
    )
    min_hashes = (
        posting_stats.filter("length > 1")
        .groupBy("set_id")
        .agg(F.min("lot").alias("lot"))
    )
    families = distinct_sets.join(min_hashes, "set_id").withColumn(
        "family", F.xxhash64("lot", F.floor(F.log2("size")))
    )
    sets_with_pivots = with_group_aggregates(
        families,
        ["family"],
        "set_id",
        most_ordinary=F.max(F.struct("commonness", "set_id")),
    )
    return sets_with_pivots.selectExpr(
        "set_id", "copies", "family", "most_ordinary.set_id AS pivot_id"
    )


def _compute_pivot_deltas(
    sets_with_pivots: DataFrame, min_percent: int, count_links: bool
) -> DataFrame:
    """Encode each set as a ``delta`` (symmetric difference) from its pivot and assign its ``kind``.

    The kind is 'core', 'fringe', or 'apart' if delta encoding saves nothing. Only pivots keep ``shared`` populated.
    """
    is_pivot = F.col("set_id") == F.col("pivot_id")
    pivot = F.any_value(F.when(is_pivot, F.struct("size", "shared")), ignoreNulls=True)
    sets_with_deltas = with_group_aggregates(
        sets_with_pivots, ["family"], "set_id", pivot=pivot
    ).withColumn(
        "delta",
        F.concat(
            F.array_except("shared", "pivot.shared"),
            F.array_except("pivot.shared", "shared"),
        ),
    )
    # Two sets are guaranteed to match if their pivot distances sum to at most the budget; the pivot's own is 0.
    overlap = (F.size("shared") + F.size("pivot.shared") - F.size("delta")) / 2
    pivot_distance = 100 * (F.col("pivot.size") - overlap) + min_percent * (
        F.col("size") - overlap
    )
    distance_budget = (100 - min_percent) * F.col("pivot.size")
    kind = (
        F.when(
            is_pivot
            | (
                pivot_distance
                <= (distance_budget / 2 if count_links else distance_budget)
            ),
            "core",
        )
        .when(F.size("delta") < F.size("shared"), "fringe")
        .otherwise("apart")
    )
    return sets_with_deltas.withColumn("kind", kind).selectExpr(
        *(
            "set_id",
            "size",
            "private",
            "aloof",
            "copies",
            "prefix",
            "family",
            "kind",
            "pivot_id",
        ),
        "if(kind = 'apart', shared, delta) AS delta",
        "if(set_id = pivot_id, shared, NULL) AS shared",
    )


def _assign_groups(sets_with_deltas: DataFrame) -> DataFrame:
    """Group sets by family and kind, adding ``group_id`` (the smallest set id) and the number of ``tiles``.

    Non-core sets flagged ``aloof`` are grouped separately. In the similarity graph, each core is collapsed
    into a single ``node``, and every other set is its own node.
    """
    group_tokens = F.sum(F.greatest(F.size("delta"), F.lit(MIN_MEMBER_TOKENS)))
    return with_group_aggregates(
        sets_with_deltas.withColumn("aloof", F.expr("aloof AND kind <> 'core'")),
        ["family", "kind", "aloof"],
        "set_id",
        group_id=F.min("set_id"),
        group_copies=F.sum("copies"),
        tiles=F.ceil(group_tokens / TILE_TOKENS),
    ).withColumn("node", F.expr("if(kind = 'core', group_id, set_id)"))


def _tiles(members: DataFrame) -> DataFrame:
    """Hash-partition groups into tiles, returning one row per tile with its members and pivot tokens in ``content``."""
    tiled_members = members.withColumn(
        "tile", F.pmod(F.xxhash64("group_id", "set_id"), "tiles")
    )
    member = F.struct("set_id", "node", "size", "private", "copies", "delta")
    contents = tiled_members.groupBy("group_id", "tile").agg(
        F.collect_list(member).alias("members")
    )
    pivots = (
        tiled_members.select("group_id", "tile", "tiles", "kind", "pivot_id")
        .distinct()
        .join(
            members.filter("set_id = pivot_id").select("pivot_id", "shared"), "pivot_id"
        )
        .selectExpr(
            "group_id", "tile", "tiles", "if(kind = 'apart', array(), shared) AS pivot"
        )
    )
    tiles = contents.join(pivots, ["group_id", "tile"])
    return tiles.select(
        "group_id", "tiles", "tile", F.struct("pivot", "members").alias("content")
    )


def _find_candidate_group_pairs(members: DataFrame, min_percent: int) -> DataFrame:
    """Return candidate group pairs (``left_id``, ``right_id``).

    A group with multiple sets is also paired with itself, unless it is a core or flagged ``aloof``.
    """
    postings = members.select(
        "group_id", "size", "private", F.posexplode("prefix").alias("position", "token")
    )
    max_match_size = F.expr(
        f"(size - private - position) * {100 + min_percent} div {min_percent} - size"
    )
    prefix_index = postings.groupBy("token", "group_id").agg(
        F.min("size").alias("size"), F.max(max_match_size).alias("reach")
    )
    candidate_pairs = (
        prefix_index.repartition("token")
        .sortWithinPartitions("token", "size", F.desc("reach"))
        .mapInArrow(probe_index, "left_id long, right_id long")
    )
    self_join_members = members.filter(
        "kind <> 'core' AND NOT aloof AND set_id <> group_id"
    )
    return candidate_pairs.union(
        self_join_members.select("group_id", "group_id")
    ).distinct()


def _build_tile_pairs(pairs: DataFrame, tiles: DataFrame) -> DataFrame:
    """Expand candidate group pairs into (``left``, ``right``) pairs of tile contents."""
    tile_counts = tiles.select("group_id", "tiles").distinct()
    for side in ("left", "right"):
        pairs = pairs.join(
            tile_counts.toDF(f"{side}_id", f"{side}_tiles"), f"{side}_id"
        )
    for side, first_tile in (
        ("left", "0"),
        ("right", "if(left_id = right_id, left_tile, 0)"),
    ):
        contents = tiles.select("group_id", "tile", "content").toDF(
            f"{side}_id", f"{side}_tile", side
        )
        pairs = pairs.withColumn(
            f"{side}_tile", F.expr(f"explode(sequence({first_tile}, {side}_tiles - 1))")
        )
        pairs = pairs.join(contents, [f"{side}_id", f"{side}_tile"])
    return pairs.select("left", "right")


def _expand_to_documents(
    sets: DataFrame, copies: DataFrame, links: DataFrame
) -> DataFrame:
    """Propagate each distinct set's component id and link count to all documents it represents."""
    roots = find_component_roots(links.select("node", "root")).toDF("doc_id", "root")
    link_counts = links.groupBy(F.col("set_id").alias("doc_id"), "node").agg(
        F.sum("n_links").alias("n_links")
    )
    link_counts = with_group_aggregates(
        link_counts.join(roots, "doc_id", "left"),
        ["node"],
        "doc_id",
        node_root=F.min("root"),
    )
    doc_components = with_group_aggregates(
        copies.join(link_counts, "doc_id", "left"),
        ["set_id"],
        "doc_id",
        reached=F.min(F.coalesce("node_root", "node")),
        links=F.min("n_links"),
    )
    return (
        sets.select("doc_id", "size", "aloof")
        .join(doc_components, "doc_id", "left")
        .withColumn(
            "n_links",
            F.expr("coalesce(links, 0) + if(aloof, 0, coalesce(copies - 1, 0))"),
        )
        .selectExpr(
            "doc_id",
            "size AS n_shingles",
            "if(n_links = 0, doc_id, coalesce(reached, set_id)) AS component_id",
            "n_links",
        )
    )
