import itertools
import random
import re

import duckdb
import pyarrow as pa
import pytest

from skilltide.llm import jaccard, twins
from skilltide.llm.jaccard import drop_near_duplicates, cluster_near_duplicates
from skilltide.llm.queries import near_duplicate_classes
from skilltide.llm.set_relations import probe_index
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    index_by_doc_id,
    documents,
    edited,
    words,
)


def brute_force(texts, shingle_words, min_percent):
    shingles = {}
    for doc_id, text in texts.items():
        tokens = re.findall(rb"[^\x20\x09-\x0d]+", (text or "").encode().lower())
        starts = range(max(len(tokens) - shingle_words + 1, bool(tokens)))
        shingles[doc_id] = {
            tuple(tokens[start : start + shingle_words]) for start in starts
        }
    component, degree = {doc_id: doc_id for doc_id in shingles}, dict.fromkeys(
        shingles, 0
    )
    for a, b in itertools.combinations(shingles, 2):
        if shingles[a] and 100 * len(shingles[a] & shingles[b]) >= min_percent * len(
            shingles[a] | shingles[b]
        ):
            degree[a], degree[b] = degree[a] + 1, degree[b] + 1
            low, high = sorted((component[a], component[b]))
            if low < high:
                component = {
                    doc_id: low if root == high else root
                    for doc_id, root in component.items()
                }
    return {
        doc_id: (len(shingles[doc_id]), component[doc_id], degree[doc_id])
        for doc_id in shingles
    }


def make_near_duplicate_corpus():
    """Build a corpus with a large group of edited copies, edit chains, shared passages and low-vocabulary texts."""
    rng = random.Random(5)

    def mutate(tokens, num_edits):
        return edited(rng, tokens, num_edits, lambda: words(rng, 1, 30)[0])

    base_text = words(rng, 150)
    passage = words(rng, 60)
    texts = [mutate(base_text, rng.randrange(7)) for _ in range(150)]
    for _ in range(6):
        texts += itertools.accumulate(
            range(12), lambda text, _: mutate(text, 1), initial=words(rng, 70)
        )
    texts += [passage + words(rng, rng.randrange(25)) for _ in range(40)]
    texts += [words(rng, rng.randrange(70), 2) for _ in range(90)]
    # Templated texts with unique suffixes: linked directly, only through the bare template, or not at all.
    for suffix_length, include_template in ((4, False), (10, True), (10, False)):
        template = words(rng, 50)
        texts += [template + words(rng, suffix_length) for _ in range(5)] + [
            template
        ] * include_template
    texts += [base_text[:length] for length in range(40, 150, 6)]
    texts = [" ".join(text) for text in texts] + [
        None,
        "",
        "A b",
        "a\x0bB",
        "é",
        "É",
        "a\xa0b",
    ]
    return dict(zip(rng.sample(range(-1000, 1000), len(texts)), texts))


@pytest.mark.parametrize(
    "shingle_words, min_percent, tile_tokens",
    [(5, 80, 2048), (2, 55, jaccard.TILE_TOKENS)],
)
def test_clustering_matches_brute_force(
    spark, monkeypatch, shingle_words, min_percent, tile_tokens
):
    monkeypatch.setattr(jaccard, "TILE_TOKENS", tile_tokens)
    texts = make_near_duplicate_corpus()
    result = cluster_near_duplicates(
        documents(spark, texts), shingle_words, min_percent
    )
    assert index_by_doc_id(
        result, "n_shingles", "component_id", "n_links"
    ) == brute_force(texts, shingle_words, min_percent)


def test_keeps_one_document_per_cluster_with_edge_cases_and_long_texts(spark):
    long_text = words(random.Random(0), 300_000)
    texts = {
        doc_id + 2000: text for doc_id, text in make_near_duplicate_corpus().items()
    }
    texts |= {6: " ".join(long_text), 7: " ".join(long_text[1000:])}
    deduped = drop_near_duplicates(
        documents(
            spark,
            EDGE_CASE_ROWS + list(texts.items()),
            component_id="mine",
            size="mine",
        )
    )
    clusters = brute_force(texts | EDGE_CASE_TEXTS, 5, 80)
    assert index_by_doc_id(deduped, "component_id") == {
        component: "mine" for _, component, _ in clusters.values()
    }


def test_empty_table_has_no_clusters(spark):
    assert cluster_near_duplicates(documents(spark, [])).collect() == []


def test_block_skipping_keeps_all_pairs_passing_positional_filter():
    rng = random.Random(1)
    entries = [
        (rng.randrange(6), rng.randint(5, 14), rng.randint(1, 18), group_id)
        for group_id in range(300)
    ]
    entries.sort(key=lambda entry: (entry[0], entry[1], -entry[2]))
    index = pa.record_batch(
        list(map(list, zip(*entries))), names=["token", "size", "reach", "group_id"]
    )
    actual = pa.Table.from_batches(
        probe_index(index[start : start + 37] for start in range(0, 300, 37))
    )
    expected = [
        tuple(sorted((a[3], b[3])))
        for a, b in itertools.combinations(entries, 2)
        if a[0] == b[0] and a[1] <= b[2] and b[1] <= a[2]
    ]
    assert sorted(zip(*actual.to_pydict().values())) == sorted(expected)


def test_query_matches_reference_sql(spark, medium_dir):
    connection = duckdb.connect()
    connection.read_parquet(f"{medium_dir}/documents.parquet").create_view("documents")
    expected = connection.sql(twins.NEAR_DUPLICATE_CLASSES_SQL)
    result = near_duplicate_classes(spark, medium_dir)
    assert result.columns == expected.columns
    assert sorted(map(tuple, result.collect())) == sorted(expected.fetchall())
