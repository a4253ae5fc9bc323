"""Piece ids against the SentencePiece library, and exact round trips."""

from __future__ import annotations

import os
import random

import pytest
import sentencepiece

from balancete.llm.pieces import decode_documents, encode_documents


@pytest.fixture(scope="module")
def model_file():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "piece_bpe_32k.model")


def test_ids_equal_the_library_and_decode_back(spark, model_file):
    rng = random.Random(1)
    texts = ["".join(rng.choice("ab  \n\tétheinrs..日本🙂00") for _ in range(rng.randrange(70))) for _ in range(400)]
    texts += ["", " ", "  the  end ", "a" * 3000, "x\x00y", "def f(x):\n    return x\n", "▁a", None, "the the"]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)] + [(1, texts[1], "x")], "doc_id long, text string, pieces string").repartition(3)
    encoded = encode_documents(docs, model_file)
    library = sentencepiece.SentencePieceProcessor(model_file=model_file)
    rows = encoded.collect()
    assert len(rows) == len(texts) + 1
    assert all(r.pieces == (None if texts[r.doc_id] is None else library.encode(texts[r.doc_id])) for r in rows)
    for r in decode_documents(encoded, model_file).collect():
        assert r.text == (None if texts[r.doc_id] is None else texts[r.doc_id].replace("▁", " "))


def test_no_rows(spark, model_file):
    assert encode_documents(spark.createDataFrame([], "doc_id long, text string"), model_file).collect() == []
