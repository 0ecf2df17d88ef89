import collections
import random

import numpy as np
import pyarrow as pa

from skilltide.llm import census
from skilltide.llm.arrays import mix64, decode_strings
from skilltide.sources.scratch import scratch_tables
from tests.llm.corpora import documents


def test_each_chunk_receives_global_key_counts(spark, monkeypatch):
    monkeypatch.setattr(census, "PILE_BYTES", 500)
    monkeypatch.setattr(census, "LEAST_TASK_BYTES", 2_000)
    rng = random.Random(0)
    doc_tokens = {
        doc_id: [0] * (doc_id % 3 == 0) + rng.choices(range(1, 3000), k=doc_id % 9)
        for doc_id in range(400)
    }

    def extract_keys(texts):
        return mix64(
            np.array(
                [int(word) for text in decode_strings(texts) for word in text.split()],
                np.int64,
            )
        )

    def emit_word_counts(batches, get_counts):
        for batch in batches:
            words = [
                int(word)
                for text in decode_strings(batch["text"])
                for word in text.split()
            ]
            yield pa.record_batch(
                {
                    "word": pa.array(words, pa.int64()),
                    "count": get_counts(extract_keys(batch["text"])),
                }
            )

    df = documents(
        spark,
        {doc_id: " ".join(map(str, tokens)) for doc_id, tokens in doc_tokens.items()},
    )
    with scratch_tables(spark) as store:
        rows = (
            census.KeyCounts(df, extract_keys, store)
            .map_piles(emit_word_counts, "word long, count long")
            .collect()
        )
    counts = collections.Counter(
        token for tokens in doc_tokens.values() for token in tokens
    )
    assert sorted(rows) == sorted((token, counts[token]) for token in counts.elements())
