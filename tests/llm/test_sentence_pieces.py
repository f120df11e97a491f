"""Tests comparing merge-based encoding and decoding with the sentencepiece library."""

from __future__ import annotations

import random
from collections import Counter
from hashlib import sha256
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from laurelbeat.llm import queries
from laurelbeat.llm.arrays import RaggedArray
from laurelbeat.llm.sentence_pieces import (
    DEFAULT_MODEL,
    PieceModel,
    decode_pieces,
    encode_pieces,
)
from tests.llm.corpora import row_multiset, documents, tokenizer_path


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(
        model_file=tokenizer_path(DEFAULT_MODEL), add_bos=True, add_eos=True
    )


@pytest.fixture(scope="module")
def model():
    return PieceModel(Path(tokenizer_path(DEFAULT_MODEL)).read_bytes())


@pytest.mark.query(job=queries.sentencepiece_round_trip)
def test_round_trip_matches_sentencepiece(rows, corpus, library):
    expected = Counter()
    for doc_id, text in corpus.texts:
        ids = library.encode(text)
        digests = (
            sha256(data).hexdigest()
            for data in (np.array(ids, "<u4").data, library.decode(ids).encode())
        )
        expected[doc_id, len(ids), *digests] += 1
    assert row_multiset(rows) == expected


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.text() | st.text("  ▁\n\tathe=-.éс\0�", max_size=60), min_size=1, max_size=6
    )
)
def test_encode_matches_sentencepiece_for_arbitrary_text(library, model, texts):
    ids = model.encode(pa.array(texts))
    expected = [library.encode(text) for text in texts]
    assert ids.to_lists().to_pylist() == expected
    assert model.decode(ids) == [library.decode(row) for row in expected]


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.lists(
            st.integers(0, 31999)
            | st.integers(0, 262)
            | st.sampled_from([1, 198, 172, 28705])
        )
    )
)
def test_decode_matches_sentencepiece_for_arbitrary_ids(library, model, rows):
    assert model.decode(RaggedArray.of_rows(rows, np.int32)) == [
        library.decode(row) if row else "" for row in rows
    ]


def test_encodes_long_words(library, model):
    long_word = "".join(random.Random(1).choices("aeinrst", k=20_000))
    texts = [
        pattern * repeats
        for pattern in ("a", " ", "=", "ab")
        for repeats in (127, 128, 255, 256, 257, 5000)
    ] + [long_word]
    assert model.encode(pa.array(texts)).to_lists().to_pylist() == library.encode(texts)


def test_dataframe_encode_decode_round_trip(spark):
    texts = ["Two  spaces, and ü.", "", None, " leading"]
    decoded_df = decode_pieces(encode_pieces(documents(spark, texts)))
    assert row_multiset(decoded_df) == Counter(
        (doc_id, text or "") for doc_id, text in enumerate(texts)
    )


def test_decode_rejects_out_of_range_id(model):
    with pytest.raises(ValueError, match="between 0 and"):
        model.decode(RaggedArray.of_rows([[-1]], np.int32))
