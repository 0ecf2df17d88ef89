import hashlib
import random
import re

import numpy as np
import pyarrow.parquet as pq
import pytest

from skilltide.llm import census, repeats, suffix_sort
from skilltide.llm.queries import repeated_passage_report
from skilltide.llm.repeats import remove_repeated_substrings
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    index_by_doc_id,
    documents,
    edited,
)


def brute_force(texts, length):
    seen, result = set(), {}
    for doc_id, text in sorted(texts.items()):
        data = (text or "").encode()
        removal_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if data[start : start + length] in seen:
                removal_mask[start : start + length] = b"\1" * length
            seen.add(data[start : start + length])
        spans = [match.span() for match in re.finditer(b"\1+", removal_mask)]
        result[doc_id] = (
            len(data),
            spans,
            bytes(byte for byte, removed in zip(data, removal_mask) if not removed),
        )
    return result


@pytest.mark.parametrize("length", [100, 13, 1])
def test_matches_brute_force(spark, monkeypatch, length):
    for name, value in {
        "WINDOWS_PER_SCAN": 3000,
        "SNIPPETS_PER_SORT": 50,
        "SNIPPETS_PER_DELIVERY": 900,
    }.items():
        monkeypatch.setattr(repeats, name, value)
    monkeypatch.setattr(repeats, "LOT_BYTES", 20_000)
    monkeypatch.setattr(census, "PILE_BYTES", 30_000)
    rng = random.Random(length)
    passages = [rng.choices("abcé😀\0 ", k=rng.randrange(20, 250)) for _ in range(40)]

    def generate_passage():
        passage = rng.choice(
            [passages[0], rng.choice(passages), rng.choices("ab", k=30)]
        )
        return "".join(edited(rng, passage, rng.randrange(3), lambda: rng.choice("xè")))

    texts = {
        doc_id: generate_passage() + generate_passage() + generate_passage()
        for doc_id in rng.sample(range(100, 10_000), 400)
    }
    texts |= {
        6: "a" * 100_000,
        7: "ab " * 500,
        8: "z" * length,
        9: "z" * (length - 1),
        -1: "y" * (length + 1),
    }
    df = documents(
        spark, EDGE_CASE_ROWS + list(texts.items()), spans="mine", pile="mine"
    )
    assert index_by_doc_id(
        remove_repeated_substrings(df, length), "n_bytes", "spans", "kept"
    ) == brute_force(texts | EDGE_CASE_TEXTS, length)


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_substrings(documents(spark, [])).collect() == []


@pytest.mark.parametrize(
    "data",
    [
        b"",
        b"a" * 500,
        b"abaab" * 99,
        bytes(random.Random(0).choices(b"aaaaaaab", k=4000)),
    ],
)
def test_suffix_array_is_sorted_up_to_max_depth(monkeypatch, data):
    monkeypatch.setattr(suffix_sort, "SUFFIXES_PER_STEP", 16)
    suffix_array = suffix_sort.build_suffix_array(
        np.frombuffer(data, np.uint8), 50
    ).tolist()
    assert sorted(suffix_array) == list(range(len(data)))
    assert [data[start : start + 50] for start in suffix_array] == sorted(
        data[start : start + 50] for start in suffix_array
    )


def test_report_includes_counts_and_hash_of_retained_bytes(spark, small_dir):
    columns = pq.read_table(f"{small_dir}/documents.parquet").to_pydict()
    expected = {
        doc_id: (
            size,
            size - len(retained),
            len(spans),
            hashlib.sha256(retained).hexdigest(),
        )
        for doc_id, (size, spans, retained) in brute_force(
            dict(zip(columns["doc_id"], columns["text"])), 100
        ).items()
    }
    report_df = repeated_passage_report(spark, small_dir)
    assert (
        index_by_doc_id(report_df, "n_bytes", "n_removed", "n_spans", "kept_sha256")
        == expected
    )
