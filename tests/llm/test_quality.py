import random
import zlib

import pyarrow.parquet as pq

from skilltide.llm.quality import drop_low_quality, fit_quality_model, score_quality
from skilltide.llm.queries import (
    quality_scores,
    read_table,
    fit_quality_model_with_holdout,
)
from tests.llm.corpora import EDGE_CASE_ROWS, index_by_doc_id, documents, words

LABEL_SCHEMA = "doc_id long, quality int"


def test_held_out_accuracy_on_both_labels(spark, large_dir):
    scores = index_by_doc_id(
        quality_scores(spark, large_dir), "held_out", "score", "predicted"
    )
    assert all(
        held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        for doc_id, (held_out, _, _) in scores.items()
    )
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.3)
        for _, score, predicted in scores.values()
    )
    labels = pq.read_table(f"{large_dir}/labels.parquet").to_pylist()
    labels = [row for row in labels if scores[row["doc_id"]][0]]
    for label, min_accuracy in ((0, 0.8), (1, 0.98)):
        correct = [
            scores[row["doc_id"]][2] == label
            for row in labels
            if row["quality"] == label
        ]
        assert sum(correct) / len(correct) >= min_accuracy


def test_held_out_labels_do_not_leak_into_training(spark, medium_dir):
    docs_df, labels_df = (
        read_table(spark, medium_dir, name) for name in ("documents", "labels")
    )
    flipped_df = labels_df.selectExpr(
        "doc_id",
        "if(crc32(binary(string(doc_id))) % 5 = 0, 1 - quality, quality) AS quality",
    )
    for expected, actual in zip(
        fit_quality_model_with_holdout(docs_df, labels_df),
        fit_quality_model_with_holdout(docs_df, flipped_df),
    ):
        assert (expected == actual).all()


def test_handles_edge_cases_invalid_labels_long_texts_and_column_name_collisions(spark):
    rng = random.Random(0)
    texts = {
        doc_id: ("$$$ " if doc_id % 2 == 0 else " ").join(words(rng, 40))
        for doc_id in range(100, 160)
    }
    labels = [(doc_id, doc_id % 2) for doc_id in texts] + [
        (101, 1),
        (102, None),
        (None, 0),
        (103, 7),
        (999, 0),
    ]
    model = fit_quality_model(
        documents(spark, texts),
        spark.createDataFrame(labels, LABEL_SCHEMA),
        max_examples=50,
    )
    assert len(model.labels) == 50

    good_text = " ".join(words(rng, 300_000))
    bad_text = "$$$ ".join(words(rng, 30))
    df = documents(
        spark,
        [*EDGE_CASE_ROWS, (6, good_text), (7, bad_text), (8, bad_text)],
        score="old",
        row="r",
    )
    scored_df = score_quality(df, model)
    assert scored_df.columns == df.columns and scored_df.count() == df.count()
    scores = dict(scored_df.select("doc_id", "score").collect())
    assert scores[1] == scores[2] == scores[3] == round(model.labels.mean(), 9)
    assert scores[7] == scores[8] < 0.1 and scores[6] > 0.9
    assert index_by_doc_id(
        drop_low_quality(df.filter("doc_id > 5"), model, 0.3), "score"
    ) == {6: "old"}


def test_scores_default_to_one_half_without_labels(spark):
    model = fit_quality_model(
        documents(spark, []), spark.createDataFrame([], LABEL_SCHEMA)
    )
    assert index_by_doc_id(
        score_quality(documents(spark, {1: "a text", 2: None}), model), "score"
    ) == {1: 0.5, 2: 0.5}
    assert score_quality(documents(spark, []), model).collect() == []
