"""Build training sequences from raw documents: filter, deduplicate, decontaminate and pack.

Each stage takes a session, the output of the previous stage, and the directory containing the ``labels``
and ``benchmark`` tables. Every stage except the last preserves its input columns.

Null and empty texts pass through the three middle stages unchanged and are packed as a single end-of-text
token. From the second stage on, rows with a null ID are dropped and duplicate IDs resolve to the maximum
text value. Extra columns pass through regardless of their names. Empty input produces no sequences.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skilltide.llm.decontamination import drop_contaminated
from skilltide.llm.frames import unpack_row_struct
from skilltide.llm.jaccard import drop_near_duplicates
from skilltide.llm.line_dedup import dedup_lines
from skilltide.llm.packing import pack_documents
from skilltide.llm.quality import drop_low_quality
from skilltide.llm.queries import (
    MIN_NEAR_DUPLICATE_LINE_LENGTH,
    MIN_QUALITY,
    default_tokenizer_file,
    read_table,
    fit_quality_model_with_holdout,
)
from skilltide.sources.scratch import scratch_tables


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as low quality by their nearest labelled neighbours."""
    return drop_low_quality(
        docs,
        fit_quality_model_with_holdout(docs, read_table(spark, sf_dir, "labels")),
        MIN_QUALITY,
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines across the corpus, recompute ``n_chars``, and drop documents that lose every line."""
    texts = docs.select(
        "doc_id", "text", F.struct("*").withField("text", F.lit("")).alias("row")
    )
    deduplicated = dedup_lines(texts, min_length=MIN_NEAR_DUPLICATE_LINE_LENGTH)
    updated_cols = {"text": F.col("text")}
    if "n_chars" in docs.columns:
        updated_cols["n_chars"] = F.length("text").cast(docs.schema["n_chars"].dataType)
    return unpack_row_struct(
        deduplicated.filter("n_removed = 0 OR n_removed < n_lines"), updated_cols
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each near-duplicate cluster (80% similarity on five-word shingles)."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item, or a long line or passage from one."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents and split them into sequences with power-of-two lengths, up to 1024."""
    return pack_documents(docs, default_tokenizer_file())


STAGES = [
    ("quality_filter", filter_quality),
    ("line_dedup", remove_repeated_lines),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", decontaminate),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run ``STAGES`` on the ``documents`` table, materializing each result in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    with scratch_tables(spark) as materialize:
        for _, stage in STAGES[:-1]:
            docs = materialize(stage(spark, docs, sf_dir))
        # Packing writes its chunks to a persistent table, so its result survives scratch table cleanup.
        _, packing_stage = STAGES[-1]
        return packing_stage(spark, docs, sf_dir)
