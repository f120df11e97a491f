"""Tests comparing token files with the IDs the reference tokenizer produces for whole texts."""

from __future__ import annotations

import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from laurelbeat.llm import queries
from laurelbeat.llm.bit_packing import min_bit_width, pack, unpack
from laurelbeat.llm.token_files import DEFAULT_TOKENIZER, TokenFiles
from laurelbeat.llm.word_encoder import WordEncoder
from tests import support
from tests.llm.corpora import row_multiset, tokenizer_path


def encode_corpus_in_order(corpus, tokenizer_name, eos_id):
    tokenizer = Tokenizer.from_file(tokenizer_path(tokenizer_name))
    sorted_docs = sorted(
        corpus.texts, key=lambda doc: (doc[0] is not None, doc[0], doc[1])
    )
    return [
        (doc_id, [*tokenizer.encode(text, add_special_tokens=False).ids, eos_id])
        for doc_id, text in sorted_docs
    ]


@pytest.fixture(scope="module")
def encoders():
    tokenizer_json = Path(tokenizer_path(DEFAULT_TOKENIZER)).read_text(encoding="utf-8")
    return WordEncoder(tokenizer_json, memory_bytes=2000), Tokenizer.from_str(
        tokenizer_json
    )


@pytest.mark.query(job=queries.packed_token_ids)
def test_stored_ids_match_reference_tokenizer(rows, corpus):
    expected, offset = Counter(), 0
    for doc_id, ids in encode_corpus_in_order(corpus, DEFAULT_TOKENIZER, 1):
        expected[doc_id, offset, len(ids), zlib.crc32(np.array(ids, "<u4"))] += 1
        offset += len(ids)
    assert row_multiset(rows) == expected


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(st.text() | st.text("  \n\t\x1c\x85\xa0'sS1.Σé̸<|>"), max_size=5))
def test_per_word_encoding_matches_reference_tokenizer(encoders, texts):
    encoder, tokenizer = encoders
    assert encoder.by_word
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert (
        encoder.encode(pa.array(texts, pa.string())).to_lists().to_pylist() == expected
    )


@pytest.mark.parametrize("bits", range(1, 33))
def test_bit_packing_is_contiguous_for_every_width(bits):
    values = np.append(
        np.random.default_rng(bits).integers(0, 1 << bits, 42), (1 << bits) - 1
    )
    packed = pack(values, bits)
    assert min_bit_width(1 << bits) == bits == min_bit_width((1 << bits) + 1) - 1
    expected_int = sum(
        value << index * bits for index, value in enumerate(values.tolist())
    )
    assert packed == expected_int.to_bytes(-(-len(values) * bits // 8), "little")
    for start, stop in [(0, 43), (0, 0), (7, 9), (13, 14), (16, 43)]:
        assert unpack(packed, bits, start, stop).tolist() == values[start:stop].tolist()


def test_random_access_with_custom_tokenizer_and_bit_width(spark, odd, tmp_path):
    tokenizer_name = "byte_bpe_50k.json"
    eos_id = 70_000
    path = tmp_path / "tokens"
    docs_df = queries.read_documents(spark, odd.folder)
    with support.settings(spark, support.LARGE_DATA_CONF):
        TokenFiles.write(
            docs_df, str(path), eos_id, tokenizer_path(tokenizer_name), block_ids=500
        )
    token_files = TokenFiles.open(spark, str(path))
    expected = encode_corpus_in_order(odd, tokenizer_name, eos_id)
    stream = [token for _, ids in expected for token in ids]

    assert (
        token_files.bits,
        len(token_files.shard_starts),
        token_files.shard_starts[-1],
    ) == (17, 9, len(stream))
    for start, stop in [(0, 1), (777, 20_001), (len(stream) - 3, len(stream) + 9)]:
        assert token_files.ids(start, stop).tolist() == stream[start:stop]
    expected_in_range = Counter(
        (doc_id, np.array(ids, "<u4").tobytes())
        for doc_id, ids in expected
        if doc_id in range(2, 30)
    )
    assert (
        row_multiset(token_files.documents_between(2, 29), "doc_id", "ids")
        == expected_in_range
    )
    doc_ids_by_block = [
        ids
        for file in sorted(path.glob("part-*"))
        for ids in pq.read_table(file)["doc_ids"].to_pylist()
    ]
    assert sum(doc_ids_by_block, []) == [doc_id for doc_id, _ in expected]
    with pytest.raises(AnalysisException, match="already exists"):
        TokenFiles.write(docs_df, str(path), eos_id)
