import random

import pytest

import corpus_pipeline
from skilltide.sources.scratch import materialize_table
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    index_by_doc_id,
    documents,
    words,
)


@pytest.fixture(scope="module")
def planted(spark, tmp_path_factory):
    """Write a corpus with documents for each stage to remove, and return its directory and texts."""
    input_dir = tmp_path_factory.mktemp("corpus")
    rng = random.Random(0)
    texts = {doc_id: " ".join(words(rng, 200)) for doc_id in range(100, 130)}
    texts |= {doc_id: "$$$ ".join(words(rng, 50)) for doc_id in range(200, 220)}
    labels = [(doc_id, int(doc_id < 200)) for doc_id in texts]
    item = " ".join(words(rng, 20))
    texts[300] = texts[100]
    texts[301] = f"{texts[101]}!\n{' '.join(words(rng, 100_000))}"
    texts[302] = texts[102] + " w1 w2 w3"
    texts[303] = f"{' '.join(words(rng, 100))} {item}"
    df = documents(
        spark,
        EDGE_CASE_ROWS + list(texts.items()),
        score="mine",
        n_lines="mine",
        row="mine",
    )
    df.selectExpr("*", "bigint(length(text)) AS n_chars").write.parquet(
        f"{input_dir}/documents.parquet"
    )
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(
        f"{input_dir}/labels.parquet"
    )
    spark.createDataFrame([(0, item)], "item_id long, text string").write.parquet(
        f"{input_dir}/benchmark.parquet"
    )
    return str(input_dir), texts


def test_each_stage_removes_expected_documents_and_preserves_schema(spark, planted):
    input_dir, texts = planted
    df = spark.read.parquet(f"{input_dir}/documents.parquet")
    expected_dtypes, removed = df.dtypes, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        previous_df, df = df, materialize_table(stage(spark, df, input_dir))
        assert df.dtypes == expected_dtypes
        removed[name] = {
            row.doc_id
            for row in previous_df.select("doc_id")
            .subtract(df.select("doc_id"))
            .collect()
        }
    assert removed == {
        "quality_filter": set(range(200, 220)),
        "line_dedup": {None, 300},
        "near_duplicates": {302},
        "decontamination": {303},
    }
    retained = index_by_doc_id(df, "text", "n_chars", "n_lines")
    expected_text = texts[301].partition("\n")[2]
    assert retained[301] == (expected_text, len(expected_text), "mine")
    assert {
        doc_id: retained[doc_id][0] for doc_id in EDGE_CASE_TEXTS
    } == EDGE_CASE_TEXTS


def test_run_packs_retained_documents(spark, planted):
    sequences_df = corpus_pipeline.run(spark, planted[0])
    assert {row.doc_id for row in sequences_df.select("doc_id").collect()} == {
        *EDGE_CASE_TEXTS,
        *range(100, 130),
        301,
    }
    assert sequences_df.filter(
        "length(token_ids) <> 4 * length OR bit_count(length) <> 1"
    ).isEmpty()


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_empty_input_returns_no_rows(spark, planted, name):
    empty_df = spark.read.parquet(f"{planted[0]}/documents.parquet").limit(0)
    assert (
        dict(corpus_pipeline.STAGES)[name](spark, empty_df, planted[0]).collect() == []
    )


def test_decontamination_detects_partial_benchmark_items_after_line_dedup(
    spark, tmp_path
):
    rng = random.Random(1)
    line_word_counts = [(9, 20, 20, 3), (5, 30, 5)]
    items = [
        "\n".join(" ".join(words(rng, count)) for count in counts)
        for counts in line_word_counts
    ]
    snippets = [*items * 3, "nothing"]
    texts = {
        doc_id: " ".join([*words(rng, 40), item, *words(rng, 40)])
        for doc_id, item in enumerate(snippets)
    }
    documents(spark, dict(enumerate(items))).toDF("item_id", "text").write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    deduped_df = materialize_table(
        corpus_pipeline.remove_repeated_lines(
            spark, documents(spark, texts), str(tmp_path)
        )
    )
    assert {
        doc_id
        for doc_id, text in index_by_doc_id(deduped_df, "text").items()
        if text != texts[doc_id]
    } == {2, 3, 4, 5}
    assert index_by_doc_id(
        corpus_pipeline.decontaminate(spark, deduped_df, str(tmp_path)), "text"
    ) == {6: texts[6]}
