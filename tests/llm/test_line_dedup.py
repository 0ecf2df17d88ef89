import random
from unittest import mock

import pytest

from skilltide.llm import line_dedup
from skilltide.llm.line_dedup import dedup_lines
from skilltide.llm.queries import deduplicated_lines
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    index_by_doc_id,
    documents,
    edit_distance,
    edited,
    words,
)


def brute_force(texts, max_edits):
    seen, result = set(), {}
    for doc_id, text in sorted(texts.items()):
        retained_lines = []
        lines = [line.strip(" \t\r") for line in text.split("\n")]
        for raw_line, line in zip(text.split("\n"), lines):
            candidates = (
                other for other in seen if abs(len(other) - len(line)) <= max_edits
            )
            if not line or all(
                edit_distance(line, other) > max_edits for other in candidates
            ):
                retained_lines.append(raw_line)
            seen |= {line} - {""}
        result[doc_id] = (
            "\n".join(retained_lines),
            sum(map(bool, lines)),
            len(lines) - len(retained_lines),
        )
    return result


@pytest.mark.parametrize("max_edits", [0, 1, 2])
def test_matches_brute_force(spark, max_edits):
    rng = random.Random(max_edits)
    base_lines = [rng.choices("abé😀 ", k=rng.randrange(18)) for _ in range(70)]

    def generate_line():
        return "".join(
            edited(
                rng,
                rng.choice(base_lines),
                rng.randrange(4),
                lambda: rng.choice("abcé\r"),
            )
        )

    texts = {
        doc_id: "\n".join(generate_line() for _ in range(5))
        for doc_id in rng.sample(range(-500, 500), 70)
    }
    result = dedup_lines(documents(spark, texts), max_edits)
    assert index_by_doc_id(result, "text", "n_lines", "n_removed") == brute_force(
        texts, max_edits
    )


def test_handles_edge_cases_long_lines_and_column_name_collisions(spark):
    long_line = "".join(random.Random(0).choices("abcdefgh", k=200_000))
    many_lines = "\n".join(f"{number} {number} {number}" for number in range(20_000))
    rows = [
        *EDGE_CASE_ROWS,
        (6, long_line),
        (7, f"{long_line[:777]}{long_line[778:]}\n\nstays"),
        (8, many_lines),
    ]
    result = dedup_lines(
        documents(spark, rows, row="r", kept="k", n_lines="old", **{"a.b": "dot"})
    )
    assert result.columns == [
        "doc_id",
        "text",
        "row",
        "kept",
        "n_lines",
        "a.b",
        "n_removed",
    ]
    expected = EDGE_CASE_TEXTS | {6: long_line, 7: "\nstays", 8: many_lines}
    assert index_by_doc_id(result, "text", "row", "kept") == {
        doc_id: (text, "r", "k") for doc_id, text in expected.items()
    }


def test_empty_input_returns_no_rows(spark):
    assert dedup_lines(documents(spark, [])).collect() == []


def test_query_fuzzy_matches_long_lines_and_exact_matches_short_lines(spark, tmp_path):
    rng = random.Random(5)
    base_lines = [words(rng, count, 30) for count in range(6, 16)]
    variants = [
        edited(rng, base, rng.randrange(4), lambda: words(rng, 1)[0])
        for base in base_lines * 12
    ]
    lines = [
        "De.",
        "Ge.",
        "De.",
        "Accept cookies",
        "Accept cookies.",
        *map(" ".join, variants),
    ]
    lines += [
        f"this page was\tlast changed by {name} on  Monday" for name in words(rng, 20)
    ]
    rng.shuffle(lines)

    def is_near_duplicate(a, b):
        word_match = (
            min(len(a.split()), len(b.split())) >= 8
            and edit_distance(a.split(), b.split()) <= 1
        )
        return (
            a == b
            or word_match
            or (min(len(a), len(b)) >= 12 and edit_distance(a, b) <= 1)
        )

    expected = {
        n: "" if any(is_near_duplicate(line, other) for other in lines[:n]) else line
        for n, line in enumerate(lines)
    }
    documents(spark, dict(enumerate(lines))).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert index_by_doc_id(deduplicated_lines(spark, str(tmp_path)), "text") == expected


def test_word_level_only_duplicates_emit_no_character_variants(spark):
    texts = {
        doc_id: f"one two three four five six seven {'x' * 5 * doc_id}"
        for doc_id in range(1, 21)
    }
    original_join = line_dedup._near_an_earlier_line
    input_counts = []

    def join_spy(lines_df, *args):
        input_counts.append(lines_df.count())
        return original_join(lines_df, *args)

    with mock.patch.object(line_dedup, "_near_an_earlier_line", join_spy):
        result = dedup_lines(documents(spark, texts))
    assert index_by_doc_id(result, "text") == dict.fromkeys(texts, "") | {1: texts[1]}
    assert input_counts == [0, len(texts)]
