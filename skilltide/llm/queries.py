"""Queries that run the corpus operators with production settings on full tables in a data directory.

The directory holds ``documents``, ``labels``, ``benchmark``, ``embeddings`` and ``pages`` as ``NAME.parquet``.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skilltide.llm.decontamination import find_leaks
from skilltide.llm.html_layout import extract_text
from skilltide.llm.jaccard import cluster_near_duplicates
from skilltide.llm.licences import fit_licence_model, scan_licences
from skilltide.llm.line_dedup import dedup_lines
from skilltide.llm.neighbours import find_nearest_neighbours
from skilltide.llm.packing import bucket_pieces, split_documents
from skilltide.llm.quality import QualityModel, fit_quality_model, score_quality
from skilltide.llm.repeats import remove_repeated_substrings
from skilltide.llm.sharding import assign_shards

MIN_QUALITY = 0.3
# In shorter lines, a one-character difference is significant, e.g. "Ge." vs. "De.".
MIN_NEAR_DUPLICATE_LINE_LENGTH = 12
TOKENIZER_NAME = "byte_bpe_50k.json"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def default_tokenizer_file() -> str:
    """Return the byte-level tokenizer's path in the directory set by the ``TOKENIZER_DIR`` environment variable."""
    if "TOKENIZER_DIR" not in os.environ:
        raise ValueError(f"Set TOKENIZER_DIR to the folder that holds {TOKENIZER_NAME}")
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_NAME)


def fit_quality_model_with_holdout(
    documents: DataFrame, labels: DataFrame
) -> QualityModel:
    """Fit the quality model, holding out 20% of the labels for evaluation."""
    return fit_quality_model(documents, labels.filter(~_is_held_out()))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove each document's lines that are within one character or word edit of an earlier line in the corpus."""
    return dedup_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text"),
        min_length=MIN_NEAR_DUPLICATE_LINE_LENGTH,
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and edge count, at Jaccard similarity 0.8 on five-word shingles."""
    return cluster_near_duplicates(read_table(spark, data_dir, "documents"))


def shard_manifest(spark: SparkSession, data_dir: str, shards: int = 16) -> DataFrame:
    """Return each document's shard and slot in a shuffle balanced by row count, with size and checksum for auditing."""
    text_bytes = F.coalesce("text", F.lit("")).cast("binary")
    checksums = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.length(text_bytes).cast("long") + 1).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
    )
    return assign_shards(checksums, shards).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
        "row_number",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains full or partial benchmark items, with match counts and positions."""
    documents = read_table(spark, data_dir, "documents")
    leaks = find_leaks(documents, read_table(spark, data_dir, "benchmark"), parts=True)
    leaks_by_doc = leaks.groupBy("doc_id").agg(
        F.sort_array(
            F.collect_list(
                F.struct("item_id", "edits", "start_word", "end_word", "partial")
            )
        ).alias("leaks")
    )
    return (
        documents.select("doc_id")
        .dropna()
        .distinct()
        .join(leaks_by_doc, "doc_id", "left")
        .selectExpr(
            "doc_id",
            "leaks IS NOT NULL AS contaminated",
            "coalesce(array_size(leaks), 0) AS n_items",
            "leaks",
        )
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product among all embeddings, for each one whose id is divisible by 20."""
    vectors = read_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(vectors, vectors.filter("vec_id % 20 = 0"), k=20)


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licence families and the paragraphs that mention them."""
    documents = read_table(spark, data_dir, "documents")
    return scan_licences(documents, fit_licence_model(documents)).select(
        "doc_id", "licences", "notices"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and predicted label, and whether it was held out from training."""
    documents = read_table(spark, data_dir, "documents")
    scored = score_quality(
        documents,
        fit_quality_model_with_holdout(
            documents, read_table(spark, data_dir, "labels")
        ),
    )
    prediction = (F.col("score") >= MIN_QUALITY).cast("int")
    return scored.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        prediction.alias("predicted"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the visible text of each web page, preserving its layout."""
    return extract_text(read_table(spark, data_dir, "pages")).select(
        "page_id", "url", "text"
    )


def packing_manifest(
    spark: SparkSession, data_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Return one row per training sequence (a document piece of up to 1024 tokens), with a token id checksum."""
    pieces = split_documents(
        read_table(spark, data_dir, "documents"),
        tokenizer_file or default_tokenizer_file(),
    )
    checksums = pieces.select(
        "doc_id",
        "start",
        "length",
        F.crc32("token_ids").alias("ids_crc32"),
        "doc_tokens",
    )
    return bucket_pieces(checksums).withColumn("offset", F.lit(0).cast("long"))


def repeated_passage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report bytes and spans removed per document by 100-byte substring deduplication, and a hash of the remainder."""
    return remove_repeated_substrings(
        read_table(spark, data_dir, "documents")
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def _is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
