"""Document quality scoring with weighted k-nearest neighbours in a latent semantic space.

Text features are words, word shapes (character classes and length), and n-gram repetition.
Latent semantic analysis of the labelled sample reduces these weighted terms to a few dimensions.
The labelled vectors are broadcast, and documents are compared with all of them, one block at a time.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skilltide.llm.arrays import (
    Batches,
    distinct_per_row,
    mix64,
    pack_binary,
    offsets_to_row_indices,
    iter_text_batches,
    iter_text_slices,
    unpack_binary,
)
from skilltide.llm.frames import deduplicate_by_key, sample_by_hash, unpack_row_struct
from skilltide.llm.words import build_shingles, tokenize_whitespace

WORD_TERMS, SHAPE_TERMS = 640, 382
NUM_TERMS = WORD_TERMS + SHAPE_TERMS + 2
DOCUMENTS_PER_BLOCK = 128
SIMILARITY_EXPONENT = 4

# Byte classes for word shape features. Any other visible ASCII byte is classed as a symbol.
_BYTE_CLASSES = (
    bytes(range(ord("a"), ord("z") + 1)),
    bytes(range(ord("A"), ord("Z") + 1)),
    b"0123456789",
    b".,;:'\"()-",
    b"!?",
    bytes(range(0x80, 0x100)),
)


class QualityModel(NamedTuple):
    """The projection from terms to latent space, and the distinct training vectors with their mean labels."""

    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 10_000,
    dimensions: int = 48,
) -> QualityModel:
    """Fit the model on at most ``max_examples`` labelled documents, sampled by the hash of their id.

    ``labels`` has ``doc_id`` and ``quality``. ``max_examples`` bounds the data collected (``NUM_TERMS`` values per
    example) and broadcast (``dimensions`` per example). Labels other than 0 and 1 are ignored, and multiple
    labels for one id are averaged. Identical texts form one example, so duplicates don't outvote other documents.
    """
    mean_labels = (
        labels.filter(F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("label"))
    )
    matched_labels = mean_labels.join(
        documents.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    sample_hash = F.xxhash64("doc_id")
    sampled_labels = (
        sample_by_hash(matched_labels, max_examples, sample_hash)
        .orderBy(sample_hash, "doc_id")
        .limit(max_examples)
    )
    texts = deduplicate_by_key(documents.select("doc_id", "text")).join(
        F.broadcast(sampled_labels), "doc_id"
    )

    def extract_features(batches: Batches) -> Batches:
        for batch in iter_text_batches(batches):
            terms = _term_weights(batch["text"]).astype(np.float32)
            packed_terms = pack_binary(
                terms.ravel(), np.arange(len(terms) + 1) * NUM_TERMS
            )
            yield pa.record_batch({"terms": packed_terms, "label": batch["label"]})

    features = texts.mapInArrow(extract_features, "terms binary, label double")
    examples = (
        features.groupBy("terms")
        .agg(F.avg("label").alias("label"))
        .toArrow()
        .sort_by("terms")
    )
    if not len(examples):
        return QualityModel(np.zeros((NUM_TERMS, 1)), np.zeros((1, 1)), np.array([0.5]))
    terms = unpack_binary(examples["terms"].combine_chunks(), np.float32)[0].reshape(
        -1, NUM_TERMS
    )
    idf = 1 + np.log((1 + len(terms)) / (1 + np.count_nonzero(terms, axis=0)))
    blocks = np.array_split(terms, len(terms) // 1024 + 1)
    gram_matrix = sum(
        weighted.T @ weighted
        for weighted in (_normalize_rows(block * idf) for block in blocks)
    )
    projection = (
        idf[:, None]
        * np.linalg.eigh(gram_matrix).eigenvectors[:, -min(dimensions, len(terms)) :]
    )
    vectors = np.concatenate([_normalize_rows(block @ projection) for block in blocks])
    return QualityModel(projection, vectors, examples["label"].to_numpy())


def score_quality(
    documents: DataFrame, model: QualityModel, neighbours: int = 15
) -> DataFrame:
    """Add a ``score`` from 0 to 1 to ``documents``: the similarity-weighted mean label of the nearest examples.

    The score depends only on the text. Examples tied with the last of the ``neighbours`` are included. A text with
    no similar example, such as a null or blank one, gets the mean of all labels, or 0.5 if there were none. Each
    row is scored independently, without truncation or deduplication. An existing ``score`` column is
    replaced. Empty input produces empty output.
    """
    return unpack_row_struct(
        _score_documents(documents, model, neighbours), {"score": F.col("score")}
    )


def drop_low_quality(
    documents: DataFrame, model: QualityModel, min_score: float, neighbours: int = 15
) -> DataFrame:
    """Keep the rows whose ``score_quality`` score is at least ``min_score``, with their original columns."""
    return (
        _score_documents(documents, model, neighbours)
        .filter(F.col("score") >= min_score)
        .select("row.*")
    )


def _score_documents(
    documents: DataFrame, model: QualityModel, neighbours: int
) -> DataFrame:
    broadcast_model = documents.sparkSession.sparkContext.broadcast(tuple(model))

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        blocks = (
            chunk[start : start + DOCUMENTS_PER_BLOCK]
            for chunk in iter_text_slices(texts)
            for start in range(0, len(chunk), DOCUMENTS_PER_BLOCK)
        )
        return pa.array(
            np.concatenate(
                [
                    _predict_knn_scores(
                        block, QualityModel(*broadcast_model.value), neighbours
                    )
                    for block in blocks
                ]
            )
        )

    return documents.select(F.struct("*").alias("row"), score("text").alias("score"))


def _predict_knn_scores(
    texts: pa.Array, model: QualityModel, neighbours: int
) -> np.ndarray:
    similarities = (
        _normalize_rows(_term_weights(texts) @ model.projection) @ model.vectors.T
    )
    kth = -min(neighbours, len(model.labels))
    min_similarity = np.maximum(
        np.partition(similarities, kth, axis=1)[:, [kth]] - 1e-12, 1e-6
    )
    doc_idx, example_idx = np.nonzero(similarities >= min_similarity)
    weights = similarities[doc_idx, example_idx] ** SIMILARITY_EXPONENT
    weighted_sum, total_weight = (
        np.bincount(doc_idx, values, len(texts))
        for values in (weights * model.labels[example_idx], weights)
    )
    # Round for determinism: the last digits of a matrix product depend on a row's position in its block.
    return np.divide(
        weighted_sum,
        total_weight,
        out=np.full(len(texts), model.labels.mean()),
        where=total_weight > 0,
    ).round(9)


def _term_weights(texts: pa.Array) -> np.ndarray:
    """Return one feature row per text, holding the square root of each term's frequency relative to the word count."""
    words = tokenize_whitespace(texts)
    text_bytes = unpack_binary(texts)[0]
    byte_classes = _build_byte_class_table().take(text_bytes)
    length_bins = np.digitize(words.ends - words.starts, (3, 6, 12, 24))
    # Whitespace sets no class bit, so each word's reduction can safely run to the start of the next word.
    word_class_masks = np.bitwise_or.reduceat(byte_classes, words.starts)
    shapes = (
        length_bins << 16
        | byte_classes[words.ends - 1].astype(np.int64) << 8
        | word_class_masks
    )
    row_start = offsets_to_row_indices(words.bounds) * NUM_TERMS
    num_cells = len(texts) * NUM_TERMS
    counts = np.bincount(
        row_start + _slot(words.hashes, WORD_TERMS), minlength=num_cells
    )
    counts += np.bincount(
        row_start + WORD_TERMS + _slot(mix64(shapes), SHAPE_TERMS), minlength=num_cells
    )
    counts = counts.reshape(-1, NUM_TERMS)
    for term_idx, ngram_size in ((-2, 2), (-1, 5)):
        ngrams, offsets = build_shingles(words, ngram_size)
        counts[:, term_idx] = np.diff(offsets) - np.diff(
            distinct_per_row(ngrams, offsets)[1]
        )
    return np.sqrt(counts / np.maximum(np.diff(words.bounds), 1)[:, None])


def _build_byte_class_table() -> np.ndarray:
    """Build a lookup table from byte value to bitmask, with one bit per byte class."""
    table = np.full(256, 1 << len(_BYTE_CLASSES), np.uint8)
    table[list(b" \t\n\v\f\r")] = 0
    for bit, class_bytes in enumerate(_BYTE_CLASSES):
        table[list(class_bytes)] = 1 << bit
    return table


def _slot(hashes: np.ndarray, num_buckets: int) -> np.ndarray:
    return ((hashes >> 32) * np.uint64(num_buckets) >> 32).view(np.int64)


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1e-30)
