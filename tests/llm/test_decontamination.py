import random

import pyarrow.parquet as pq

from skilltide.llm import decontamination
from skilltide.llm.decontamination import drop_contaminated, find_leaks
from skilltide.llm.queries import benchmark_contamination
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    index_by_doc_id,
    documents,
    edit_distance,
    edited,
    words,
)


def benchmark(spark, rows):
    return documents(spark, rows).toDF("item_id", "text")


def test_find_leaks_has_high_recall_and_no_false_positives(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", 4096)
    rng = random.Random(3)
    items = {item_id: words(rng, 8 + 4 * item_id, 300) for item_id in range(12)}
    texts = {}
    for doc_id in range(240):
        item = items[doc_id % 12]
        mutated_item = edited(
            rng, item, rng.randrange(len(item) // 4 + 1), lambda: words(rng, 1, 300)[0]
        )
        texts[doc_id] = (
            words(rng, rng.randrange(6), 300)
            + mutated_item
            + words(rng, rng.randrange(6), 300)
        )
    expected = {
        (doc_id, item_id, edits)
        for doc_id, text in texts.items()
        for item_id, item in items.items()
        if (edits := edit_distance(item, text, anywhere=True)) <= len(item) * 15 // 100
    }
    rows = find_leaks(
        documents(spark, {doc_id: " ".join(text) for doc_id, text in texts.items()}),
        benchmark(spark, {item_id: " ".join(item) for item_id, item in items.items()}),
    ).collect()
    actual = {(row.doc_id, row.item_id, row.edits) for row in rows}
    assert {leak for leak in expected if leak[2] == 0} <= actual <= expected
    assert len(expected) > 120 and len(actual) >= 0.98 * len(expected)
    for row in rows:
        assert (
            edit_distance(
                items[row.item_id], texts[row.doc_id][row.start_word : row.end_word]
            )
            == row.edits
        )


def test_drop_contaminated_handles_case_punctuation_unicode_and_edge_cases(spark):
    question = "Which street is the Große Straße in, north or south?"
    filler = " ".join(words(random.Random(0), 300_000))
    items = benchmark(
        spark,
        [
            (1, question),
            (1, question),
            (2, None),
            (3, " ?"),
            (None, "今天的天气怎么样"),
        ],
    )
    clean = {6: "which street is the", 7: "Große Straße in, north or south?"}
    contaminated = {
        8: f"{filler} {question.upper()}",
        9: question.replace(" ", "\n— "),
        10: "他问：今天的天气怎么样呢",
    }
    df = documents(
        spark,
        [*EDGE_CASE_ROWS, *clean.items(), *contaminated.items()],
        item_id="mine",
        edits="mine",
    )
    assert (
        index_by_doc_id(drop_contaminated(df, items), "text") == EDGE_CASE_TEXTS | clean
    )


def test_empty_tables_have_no_leaks(spark):
    assert (
        find_leaks(documents(spark, []), benchmark(spark, {1: "some words"})).collect()
        == []
    )
    assert (
        find_leaks(documents(spark, {1: "some words"}), benchmark(spark, [])).collect()
        == []
    )


def test_query_flags_documents_containing_benchmark_items(spark, medium_dir):
    items = [
        text.lower()
        for text in pq.read_table(f"{medium_dir}/benchmark.parquet")["text"].to_pylist()
    ]
    rows = pq.read_table(f"{medium_dir}/documents.parquet").to_pylist()
    expected = {
        row["doc_id"]: any(item in row["text"].lower() for item in items)
        for row in rows
    }
    assert any(expected.values())
    assert (
        index_by_doc_id(benchmark_contamination(spark, medium_dir), "contaminated")
        == expected
    )


def test_finds_all_partial_matches_and_prefers_full_match(spark):
    item = words(random.Random(4), 60)
    excerpts = {start: item[start : start + 13] for start in range(48)}
    excerpts |= {
        100: [*item[:30], "other", *item[31:]],
        101: [*item[9:15], "other", *item[16:22]],
        102: item[20:26],
    }
    df = documents(
        spark,
        {
            doc_id: " ".join(["before", *text, "after"])
            for doc_id, text in excerpts.items()
        },
    )
    leaks = find_leaks(df, benchmark(spark, {1: " ".join(item)}), parts=True)
    expected = dict.fromkeys(range(48), (True, 0, 1, 14)) | {
        100: (False, 1, 1, 61),
        101: (True, 1, 1, 14),
    }
    assert (
        index_by_doc_id(leaks, "partial", "edits", "start_word", "end_word") == expected
    )
