import random
import zlib
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

from skilltide.llm import packing, tokenizing
from skilltide.llm.packing import split_documents, pack_documents
from skilltide.llm.queries import default_tokenizer_file, packing_manifest
from tests.llm.corpora import EDGE_CASE_ROWS, EDGE_CASE_TEXTS, documents, words


@pytest.mark.parametrize("vocabulary", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_concatenated_chunks_match_tokenizer_output(spark, monkeypatch, vocabulary):
    monkeypatch.setattr(packing, "ENCODE_BYTES", 2000)
    monkeypatch.setattr(tokenizing, "MEMO_BYTES", 20_000)
    tokenizer_file = str(Path(default_tokenizer_file()).with_name(vocabulary))
    rng = random.Random(0)
    fragments = [*"   \n\t\xa0\x85\u3000\x1c'.|!7aé×😀", "'s", "Wort", "<|endoftext|>"]
    texts = {
        doc_id: "".join(rng.choices(fragments, k=doc_id)) for doc_id in range(10, 300)
    }
    texts[6] = " ".join(words(rng, 30_000))
    df = documents(
        spark, EDGE_CASE_ROWS + list(texts.items()), length="mine", start="mine"
    )
    chunks = (
        pack_documents(df, tokenizer_file, max_length=64, end_id=9)
        .orderBy("sequence_id")
        .collect()
    )

    assert [chunk.sequence_id for chunk in chunks] == list(range(len(chunks)))
    assert [chunk.length for chunk in chunks] == sorted(
        (chunk.length for chunk in chunks), reverse=True
    )
    assert {chunk.doc_id for chunk in chunks} == (texts | EDGE_CASE_TEXTS).keys()
    tokenizer = Tokenizer.from_file(tokenizer_file)
    for doc_id, text in (texts | EDGE_CASE_TEXTS).items():
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 9]
        doc_chunks = sorted(
            (chunk for chunk in chunks if chunk.doc_id == doc_id),
            key=lambda chunk: chunk.start,
        )
        lengths = [64] * (len(ids) // 64) + [
            length for length in (32, 16, 8, 4, 2, 1) if len(ids) & length
        ]
        assert [chunk.length for chunk in doc_chunks] == lengths
        assert (
            np.frombuffer(
                b"".join(chunk.token_ids for chunk in doc_chunks), "<u4"
            ).tolist()
            == ids
        )
        assert (
            doc_chunks[-1].start + doc_chunks[-1].length
            == doc_chunks[0].doc_tokens
            == len(ids)
        )


def test_handles_empty_input_and_rejects_invalid_max_length(spark):
    assert (
        pack_documents(documents(spark, []), default_tokenizer_file()).collect() == []
    )
    with pytest.raises(ValueError, match="power of two"):
        split_documents(documents(spark, []), default_tokenizer_file(), max_length=1000)


def test_manifest_includes_checksum_per_chunk(spark, tmp_path):
    documents(spark, {1: "Hello world"}).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    text_crc, eos_crc = (
        zlib.crc32(np.array(ids, "<u4")) for ids in ([15496, 995], [0])
    )
    chunks = sorted(packing_manifest(spark, str(tmp_path)).collect())
    assert chunks == [(1, 0, 2, text_crc, 3, 0, 0), (1, 2, 1, eos_crc, 3, 1, 0)]
