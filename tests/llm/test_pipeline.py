"""Test the corpus pipeline end to end against the chained brute-force operators."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from laurelbeat.llm import queries
from laurelbeat.llm.sentence_pieces import DEFAULT_MODEL
from laurelbeat.llm.tasks import CHUNK_BYTES
from tests.llm import brute_force
from tests.llm.corpora import Corpus, row_multiset, generate_text, tokenizer_path


def expected_packed_token_ids(texts):
    tokenizer = SentencePieceProcessor(
        model_file=tokenizer_path(DEFAULT_MODEL), add_bos=True, add_eos=True
    )
    return Counter(
        (doc_id, np.array(tokenizer.encode(text), "<u4").tobytes())
        for doc_id, text in texts
    )


@pytest.mark.query(job=corpus_pipeline.run)
def test_pipeline_applies_all_stages(spark, rows, corpus):
    filtered_df = corpus_pipeline.quality_rules(
        spark, queries.read_documents(spark, corpus.folder), corpus.folder
    )
    retained_lines = brute_force.deduplicate_lines(
        row_multiset(filtered_df, "doc_id", "text")
    )
    line_deduped = [
        (doc_id, "\n".join(lines)) for (doc_id, _), lines in retained_lines.items()
    ]
    fingerprints = {
        doc: brute_force.fingerprint(doc[1])
        for doc in line_deduped
        if brute_force.WORD.search(doc[1])
    }
    representatives = [
        min(
            (doc for doc in fingerprints if fingerprints[doc] in cluster),
            key=lambda doc: (doc[0] is None, doc[0]),
        )
        for cluster in brute_force.connected_components(fingerprints.values())
    ]
    decontaminated = [
        (doc_id, brute_force.without_leaks(text, corpus.items))
        for doc_id, text in representatives
    ]
    expected = [
        doc
        for doc in decontaminated
        if brute_force.ALPHANUMERIC_WORD.search(doc[1].lower())
    ]
    assert row_multiset(rows, "doc_id", "ids") == expected_packed_token_ids(expected)


def test_preserves_line_exceeding_chunk_size(spark, tmp_path):
    text = generate_text(random.Random(1), CHUNK_BYTES // 5)
    docs = [
        {"doc_id": 1, "text": text, "lang": "aa"},
        {"doc_id": 2, "text": f"{text} again", "lang": "aa"},
    ]
    result = corpus_pipeline.run(spark, Corpus.write(tmp_path, docs, []).folder)
    assert len(text) > CHUNK_BYTES
    assert row_multiset(result, "doc_id", "ids") == expected_packed_token_ids(
        [(1, text)]
    )
