"""Tests checking token attribution against Hugging Face tokenizers offsets for the same vocabulary."""

from __future__ import annotations

import random
from bisect import bisect_right
from collections import Counter

import pytest
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from laurelbeat.llm import queries
from laurelbeat.llm.token_counts import (
    count_field_tokens,
    count_section_tokens,
    split_sentences,
)
from tests.llm.corpora import documents, generate_text, tokenizer_path


@pytest.fixture(scope="module")
def token_spans():
    tokenizer = Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json"))
    tokenizer.encode_special_tokens, tokenizer.post_processor = True, None
    return lambda text: tokenizer.encode(text, add_special_tokens=False).offsets


def count_tokens_by_section(token_offsets, section_spans, rule):
    """Return the total, cross-section and between-section token counts, followed by each section's count."""
    counts = [0] * len(section_spans)
    n_crossing = 0
    ends = [end for _, end in section_spans]
    for start, end in token_offsets:
        candidate_sections = (
            (offset, bisect_right(ends, offset)) for offset in range(start, end)
        )
        overlaps = Counter(
            index
            for offset, index in candidate_sections
            if index < len(ends) and section_spans[index][0] <= offset
        )
        if overlaps:
            counts[
                {
                    "first": min(overlaps),
                    "last": max(overlaps),
                    "most": max(overlaps, key=overlaps.get),
                }[rule]
            ] += 1
            n_crossing += len(overlaps) > 1
    return len(token_offsets), n_crossing, len(token_offsets) - sum(counts), *counts


def extract_token_counts(row):
    return (
        row["n_tokens"],
        row["n_crossing"],
        row["n_between"],
        *(section["n_tokens"] for section in row["sections"]),
    )


def sentence_spans(text):
    starts, sentence_ended = [0], False
    for offset, character in enumerate(text):
        if character in " \t\n\v\f\r":
            sentence_ended = (
                sentence_ended
                or character == "\n"
                or text[offset - 1 : offset] in tuple(".!?")
            )
        elif sentence_ended:
            starts, sentence_ended = [*starts, offset], False
    return list(zip(starts, [*starts[1:], len(text)])) if text else []


@pytest.mark.query(job=queries.token_counts)
def test_sentence_counts_match_brute_force(rows, corpus, token_spans):
    assert Counter(
        (row["doc_id"], *extract_token_counts(row)) for row in rows.to_pylist()
    ) == Counter(
        (
            doc_id,
            *count_tokens_by_section(token_spans(text), sentence_spans(text), "most"),
        )
        for doc_id, text in corpus.texts
    )


@pytest.mark.parametrize(
    ("rule", "separator"),
    [("most", ""), ("first", " "), ("last", "e"), ("most", "\n\n\n")],
)
def test_attribution_rules_for_tokens_crossing_section_boundaries(
    spark, token_spans, rule, separator
):
    rng = random.Random(1)
    parts = [None, [], [None, ""]]
    for lang in ("aa", "bb", "cc") * 5:
        text = generate_text(rng, 12, lang) + " 🙂 understanding"
        boundaries = sorted(rng.choices(range(len(text)), k=30))
        parts.append(
            [
                text[start:end] or None
                for start, end in zip([0, *boundaries], [*boundaries, len(text)])
            ]
        )
    docs_df = spark.createDataFrame(
        enumerate(parts), "doc_id long, parts array<string>"
    )
    for row in count_section_tokens(docs_df, col("parts"), separator, rule).collect():
        section_texts = [part or "" for part in parts[row.doc_id] or []]
        text, spans = separator.join(section_texts), [
            section[:2] for section in row.sections
        ]
        assert [text[start:end] for start, end in spans] == section_texts
        assert extract_token_counts(row) == count_tokens_by_section(
            token_spans(text), spans, rule
        )


def test_counts_tokens_by_field_name(spark):
    docs_df = spark.createDataFrame(
        [(1, "A title", None, "Some more text")],
        "doc_id long, a string, b string, c string",
    )
    row = count_field_tokens(docs_df, ["a", "b", "c"]).first()
    assert (row.n_tokens, row.n_between, row.field_tokens) == (
        7,
        2,
        {"a": 2, "b": 0, "c": 3},
    )


def test_counts_tokens_in_very_long_repetitive_text(spark):
    docs_df = documents(spark, [" " * 1_100_000 + "x", "a.b" * 400_000])
    counts = (
        count_section_tokens(docs_df, split_sentences(col("text")))
        .sort("doc_id")
        .collect()
    )
    assert [extract_token_counts(row) for row in counts] == [
        (1_100_000, 0, 0, 1_100_000),
        (800_001, 0, 0, 800_001),
    ]
