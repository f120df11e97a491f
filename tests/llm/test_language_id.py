"""Test language identification on held-out and mixed-language text, and Viterbi decoding against exhaustive search."""

from __future__ import annotations

import random
from collections import Counter
from itertools import pairwise, product
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql.functions import avg, col

from laurelbeat.llm import queries
from laurelbeat.llm.arrays import lengths_to_offsets
from laurelbeat.llm.language_id import (
    MAX_LANGUAGES,
    fit_language_model,
    identify_languages,
)
from laurelbeat.llm.viterbi import best_spans
from tests.llm.corpora import Corpus, row_multiset, documents, generate_text
from tests.support import get_sample_folder


def is_held_out(doc_id):
    return doc_id is not None and crc32(str(doc_id).encode()) % 5 == 0


@pytest.mark.query(job=queries.language_id)
def test_predicts_known_language_or_undetermined_for_every_row(rows, corpus):
    actual = Counter(
        (row["doc_id"], row["held_out"], row["lang_pred"] != "und")
        for row in rows.to_pylist()
    )
    assert actual == Counter(
        (doc_id, is_held_out(doc_id), any(map(str.isalpha, text)))
        for doc_id, text in corpus.texts
    )
    assert set(rows["lang_pred"].to_pylist()) <= {
        "und",
        *(doc["lang"] for doc in corpus.docs),
    } - {None}
    assert all(0 <= score <= 1 for score in rows["score"].to_pylist())


def test_held_out_accuracy(spark):
    folder = get_sample_folder("sf0.01")
    held_out = (
        queries.language_id(spark, folder)
        .filter("held_out")
        .join(queries.read_documents(spark, folder), "doc_id")
    )
    assert (
        held_out.agg(avg((col("lang") == col("lang_pred")).cast("int"))).first()[0]
        >= 0.97
    )


def test_held_out_labels_do_not_leak_into_training(spark, odd, tmp_path):
    relabelled = [
        {**doc, "lang": "zz"} if is_held_out(doc["doc_id"]) else doc for doc in odd.docs
    ]
    folders = odd.folder, Corpus.write(tmp_path, relabelled, []).folder
    before, after = (
        row_multiset(queries.language_id(spark, folder), "doc_id", "lang_pred", "score")
        for folder in folders
    )
    assert before == after


def test_detects_spans_in_mixed_language_text(spark, odd):
    rng = random.Random(9)
    segments = [
        generate_text(rng, 40, "aa"),
        generate_text(rng, 90, "bb"),
        "слово",
        generate_text(rng, 20, "aa"),
    ]
    loanword_text = f"{generate_text(rng, 30)} ungkeit {generate_text(rng, 30)}"
    model = fit_language_model(queries.read_documents(spark, odd.folder))
    docs = documents(spark, [" ".join(segments), loanword_text, "漢字"])
    mixed, loanword, unseen_script = (
        identify_languages(docs, model).sort("doc_id").collect()
    )

    assert [span.lang for span in mixed.spans] == ["aa", "bb", "cc", "aa"]
    expected_starts = lengths_to_offsets([len(segment) + 1 for segment in segments])[
        :-1
    ]
    assert [span.start for span in mixed.spans] == pytest.approx(expected_starts, abs=5)
    assert (mixed.lang_pred, mixed.score) == ("bb", pytest.approx(0.63, abs=0.1))
    assert ([span.lang for span in loanword.spans], loanword.score) == (
        ["aa"],
        pytest.approx(1),
    )
    assert (unseen_script.lang_pred, unseen_script.score) == ("aa", 0)


def test_predicts_undetermined_without_training_labels(spark):
    docs = documents(spark, ["Some words"])
    assert identify_languages(docs, fit_language_model(docs)).collect() == [
        (0, "und", 0.0, [])
    ]


def test_rejects_high_cardinality_language_column(spark):
    docs = documents(spark, ["text"] * (MAX_LANGUAGES + 1)).withColumn(
        "lang", col("doc_id").cast("string")
    )
    with pytest.raises(ValueError, match="language codes"):
        fit_language_model(docs)


@pytest.mark.parametrize("lane_steps", [1, 2, 5, 128])
def test_viterbi_path_is_optimal(lane_steps):
    rng = np.random.default_rng(lane_steps)
    penalty = 4
    offsets = lengths_to_offsets(rng.integers(0, 8, 40))
    scores = rng.integers(-6, 1, (3, offsets[-1]), dtype=np.int32)
    starts, ends, labels = best_spans(scores, offsets, penalty, lane_steps)
    path = np.repeat(labels, ends - starts).tolist()
    emissions = scores.tolist()

    def score_path(candidate, start):
        emission_score = sum(
            emissions[label][step] for step, label in enumerate(candidate, start)
        )
        return emission_score - penalty * sum(a != b for a, b in pairwise(candidate))

    assert len(path) == offsets[-1]
    for start, end in pairwise(offsets):
        assert score_path(path[start:end], start) == max(
            score_path(candidate, start)
            for candidate in product(range(3), repeat=end - start)
        )
