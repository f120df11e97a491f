"""Language identification for whole documents and for the spans of mixed-language text.

A word is a run of letters and marks in a single script. Only languages that use that script are candidates, and each
scores the word with a naive Bayes model over character n-grams. Viterbi decoding of the word scores, with a penalty
for each language switch, produces the spans.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, lit, struct

from laurelbeat.llm.arrays import (
    RaggedArray,
    lengths_to_offsets,
    is_run_start,
    row_indices,
    row_sums,
    build_struct_lists,
)
from laurelbeat.llm.documents import list_languages, valid_text
from laurelbeat.llm.tasks import (
    CHUNK_BYTES,
    Columns,
    WorkerSingleton,
    iter_chunks,
    map_chunks,
)
from laurelbeat.llm.texts import SPACE, code_points, unicode_categories
from laurelbeat.llm.viterbi import best_spans

UNDETERMINED = "und"

# Unicode ranges of the recognized scripts. All other letters share one fallback script.
SCRIPT_RANGES = {
    "Latin": [
        (0x0041, 0x036F),
        (0x1E00, 0x1EFF),
        (0x2C60, 0x2C7F),
        (0xA720, 0xA7FF),
        (0xFF21, 0xFF5A),
    ],
    "Greek": [(0x0370, 0x03FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x0400, 0x052F), (0xA640, 0xA69F)],
    "Armenian": [(0x0530, 0x058F)],
    "Hebrew": [(0x0590, 0x05FF)],
    "Arabic": [(0x0600, 0x06FF), (0x0750, 0x077F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)],
    "Devanagari": [(0x0900, 0x097F)],
    "Bengali": [(0x0980, 0x09FF)],
    "Gurmukhi": [(0x0A00, 0x0A7F)],
    "Gujarati": [(0x0A80, 0x0AFF)],
    "Oriya": [(0x0B00, 0x0B7F)],
    "Tamil": [(0x0B80, 0x0BFF)],
    "Telugu": [(0x0C00, 0x0C7F)],
    "Kannada": [(0x0C80, 0x0CFF)],
    "Malayalam": [(0x0D00, 0x0D7F)],
    "Sinhala": [(0x0D80, 0x0DFF)],
    "Thai": [(0x0E00, 0x0E7F)],
    "Lao": [(0x0E80, 0x0EFF)],
    "Tibetan": [(0x0F00, 0x0FFF)],
    "Myanmar": [(0x1000, 0x109F)],
    "Georgian": [(0x10A0, 0x10FF)],
    "Hangul": [(0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7AF)],
    "Ethiopic": [(0x1200, 0x139F)],
    "Khmer": [(0x1780, 0x17FF)],
    "Kana": [(0x3040, 0x30FF), (0xFF66, 0xFF9F)],
    "Han": [(0x3400, 0x4DBF), (0x4E00, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x323AF)],
}
_NUM_SCRIPTS = len(SCRIPT_RANGES) + 2

# Minimum fraction of a language's characters that must be in a script for the language to count as using it.
MIN_SCRIPT_SHARE = 0.02

# Feature hashing parameters for character n-grams. Together with the language limit, they cap the model size at
# 50 MB regardless of the training data.
MAX_NGRAM_LENGTH = 4
BUCKET_BITS = 16
MAX_LANGUAGES = 200

# In nats: the cost of a language switch, and the maximum penalty a single word can give a candidate language.
SWITCH_PENALTY = 12.0
MAX_WORD_EVIDENCE = 8.0

# Fraction of each language's probability mass spread uniformly over all buckets, including unseen ones.
_SMOOTHING = 0.01

# Scores are fixed-point integers with this many units per nat.
_SCORE_SCALE = 32
_EXCLUDED_SCORE = -(1 << 24)

_PREDICTION_SCHEMA = "lang_pred string, score double, spans array<struct<start: int, end: int, lang: string>>"


@dataclass(frozen=True)
class LanguageModel:
    """N-gram bucket log probabilities and scripts for each language, ordered by descending language frequency."""

    languages: Sequence[str]
    gram_scores: np.ndarray
    scripts: np.ndarray


def fit_language_model(docs: DataFrame) -> LanguageModel:
    """Train on the ``text`` of all documents with a non-null ``lang``. Each task emits one set of partial counts."""
    languages = list_languages(docs, MAX_LANGUAGES)
    labelled_docs = docs.filter(col("lang").isNotNull()).select("lang", valid_text())
    count_fn = partial(
        _count_features, _build_script_table(), pa.array(languages, pa.string())
    )
    totals = (
        labelled_docs.mapInArrow(count_fn, "cell bigint, count double")
        .groupBy("cell")
        .sum("count")
        .toArrow()
    )

    counts = np.zeros((len(languages), (1 << BUCKET_BITS) + _NUM_SCRIPTS))
    counts.flat[totals[0].to_numpy()] = totals[1].to_numpy()
    ngram_freqs, script_freqs = (
        part / np.maximum(part.sum(1, keepdims=True), 1)
        for part in np.hsplit(counts, [-_NUM_SCRIPTS])
    )
    log_probs = np.log((1 - _SMOOTHING) * ngram_freqs + _SMOOTHING / (1 << BUCKET_BITS))
    return LanguageModel(
        languages, log_probs.astype(np.float32), script_freqs >= MIN_SCRIPT_SHARE
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, switch_penalty: float = SWITCH_PENALTY
) -> DataFrame:
    """Return each row's ``doc_id``, predicted language ``lang_pred``, ``score`` and per-language character ``spans``.

    Each prediction depends only on that row's text. ``lang_pred`` is the language whose spans contain the most letters;
    ties go to the language with the most training documents. ``score``, from 0 to 1, is that fraction of the letters
    times the language's probability within its spans. Words in a script that no model language uses are merged into the
    surrounding span and lower the score. Null texts and texts without letters get ``und``, score 0 and no spans, as do
    all texts if the model has no languages.
    """
    if not model.languages:
        default_prediction = struct(lit(UNDETERMINED), lit(0.0), array()).cast(
            f"struct<{_PREDICTION_SCHEMA}>"
        )
        return docs.select("doc_id", default_prediction.alias("blank")).select(
            "doc_id", "blank.*"
        )
    shared = WorkerSingleton(
        docs.sparkSession,
        LanguageModel,
        model.languages,
        model.gram_scores,
        model.scripts,
    )
    is_letter = np.strings.startswith(unicode_categories(), "L")
    predict_fn = partial(
        _predict_chunk,
        _build_script_table(),
        is_letter,
        shared,
        round(switch_penalty * _SCORE_SCALE),
    )
    # Task memory scales with words times languages, so use smaller chunks for models with more languages.
    chunk_bytes = min(CHUNK_BYTES, 4 * CHUNK_BYTES // len(model.languages))
    return map_chunks(
        docs.select("doc_id", valid_text()),
        predict_fn,
        _PREDICTION_SCHEMA,
        ["doc_id"],
        chunk_bytes,
    )


class _ScriptWords:
    """Dictionary-encoded words of a text column: ``codes`` index the distinct ``spellings`` and their ``scripts``."""

    def __init__(self, script_table: np.ndarray, column: pa.Array):
        characters = code_points(pc.utf8_lower(column))
        scripts = script_table[characters.values]
        run_start_mask = is_run_start(scripts)
        run_start_mask[characters.offsets[:-1][characters.lengths > 0]] = True
        run_bounds = np.append(np.flatnonzero(run_start_mask), len(run_start_mask))
        word_runs = np.flatnonzero(scripts[run_bounds[:-1]])

        self.text_starts = characters.offsets
        self.starts = run_bounds[word_runs]
        self.ends = run_bounds[word_runs + 1]
        self.offsets = np.searchsorted(self.starts, characters.offsets)
        words = RaggedArray(
            characters.values[scripts > 0], lengths_to_offsets(self.ends - self.starts)
        )
        self.codes, self.spellings = words.distinct()
        self.scripts = script_table[self.spellings.values[self.spellings.offsets[:-1]]]

    def grams(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield word codes and hash buckets for the n-grams of the space-padded distinct words, once per length."""
        padded = self.spellings.framed([SPACE], [SPACE])
        word_codes = row_indices(padded.offsets)
        hashes = np.zeros(len(padded.values) + 1, np.uint32)
        for offset in range(MAX_NGRAM_LENGTH):
            hashes = (
                hashes[:-1] ^ hashes[:-1] >> 15 ^ padded.values[offset:]
            ) * np.uint32(0x9E3779B1)
            valid_starts = np.flatnonzero(
                word_codes[: len(hashes)] == word_codes[offset:]
            )
            yield word_codes[valid_starts], (
                hashes[valid_starts] >> (32 - BUCKET_BITS)
            ).astype(np.intp)


def _build_script_table() -> np.ndarray:
    """Build a lookup table mapping letters and marks to 1-based script IDs, and all other code points to 0."""
    categories = unicode_categories()
    table = np.full(len(categories), _NUM_SCRIPTS - 1, np.uint8)
    for script_id, ranges in enumerate(SCRIPT_RANGES.values(), 1):
        for first, last in ranges:
            table[first : last + 1] = script_id
    return table * (
        np.strings.startswith(categories, "L") | np.strings.startswith(categories, "M")
    )


def _count_features(
    script_table: np.ndarray, languages: pa.Array, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Count n-gram buckets and scripts per language in one partition, and yield the nonzero matrix cells."""
    counts = np.zeros((len(languages), (1 << BUCKET_BITS) + _NUM_SCRIPTS))
    for batch in batches:
        lang_ids = pc.index_in(batch["lang"], languages).to_numpy()
        for lang_id in np.unique(lang_ids):
            for chunk in iter_chunks([batch.filter(lang_ids == lang_id)]):
                words = _ScriptWords(script_table, chunk["text"])
                word_counts = np.bincount(words.codes).astype(float)
                counts[lang_id, -_NUM_SCRIPTS:] += np.bincount(
                    words.scripts, word_counts * words.spellings.lengths, _NUM_SCRIPTS
                )
                for word_codes, buckets in words.grams():
                    counts[lang_id, :-_NUM_SCRIPTS] += np.bincount(
                        buckets, word_counts[word_codes], 1 << BUCKET_BITS
                    )
    nonzero_cells = np.flatnonzero(counts)
    yield pa.record_batch({"cell": nonzero_cells, "count": counts.flat[nonzero_cells]})


def _score_distinct_words(model: LanguageModel, words: _ScriptWords) -> np.ndarray:
    """Return a language-by-word matrix of scores relative to the best candidate. Words with no candidate score 0."""
    log_likelihoods = np.zeros((len(model.languages), len(words.scripts)))
    is_candidate = model.scripts[:, words.scripts]
    for word_codes, buckets in words.grams():
        for lang_id in np.flatnonzero(is_candidate.any(1)):
            log_likelihoods[lang_id] += np.bincount(
                word_codes, model.gram_scores[lang_id][buckets], len(words.scripts)
            )
    best_scores = log_likelihoods.max(
        0, where=is_candidate, initial=log_likelihoods.min(initial=0)
    )
    # Each character appears in n-grams of every length, so normalize to avoid overcounting its evidence.
    relative_scores = np.maximum(
        (log_likelihoods - best_scores) / MAX_NGRAM_LENGTH, -MAX_WORD_EVIDENCE
    )
    return (
        np.where(is_candidate, np.rint(relative_scores * _SCORE_SCALE), _EXCLUDED_SCORE)
        * is_candidate.any(0)
    ).astype(np.int32)


def _predict_chunk(
    script_table: np.ndarray,
    is_letter: np.ndarray,
    shared: WorkerSingleton[LanguageModel],
    penalty: int,
    chunk: pa.RecordBatch,
) -> Columns:
    model = shared.get()
    words = _ScriptWords(script_table, chunk["text"])
    letter_counts = row_sums(is_letter[words.spellings.values], words.spellings.offsets)
    words_with_letters = np.flatnonzero(letter_counts[words.codes])
    codes = words.codes[words_with_letters]
    offsets = np.searchsorted(words_with_letters, words.offsets)

    scores = _score_distinct_words(model, words).take(codes, axis=1)
    starts, ends, labels = best_spans(scores, offsets, penalty)
    span_offsets = np.searchsorted(starts, offsets)
    span_bounds = np.append(starts, len(codes))
    span_rows = row_indices(span_offsets)

    known_letter_counts = letter_counts * model.scripts.any(0)[words.scripts]
    letters_per_lang, logits = np.zeros((2, len(chunk), len(model.languages)))
    np.add.at(
        letters_per_lang,
        (span_rows, labels),
        row_sums(known_letter_counts[codes], span_bounds),
    )
    predictions = letters_per_lang.argmax(1)
    total_letters = row_sums(letter_counts[codes], offsets)
    is_top_lang = labels == predictions[span_rows]
    np.add.at(
        logits,
        span_rows[is_top_lang],
        np.add.reduceat(scores, starts, axis=1, dtype=np.int64).T[is_top_lang],
    )
    exp_logits = np.exp((logits - logits.max(1, keepdims=True)) / _SCORE_SCALE)
    probabilities = exp_logits[np.arange(len(chunk)), predictions] / exp_logits.sum(1)

    lang_names = pa.array([*model.languages, UNDETERMINED])
    return {
        "lang_pred": lang_names.take(
            np.where(total_letters > 0, predictions, len(model.languages))
        ),
        "score": probabilities * letters_per_lang.max(1) / np.maximum(total_letters, 1),
        "spans": build_struct_lists(
            span_offsets,
            start=words.starts[words_with_letters[starts]]
            - words.text_starts[span_rows],
            end=words.ends[words_with_letters[ends - 1]] - words.text_starts[span_rows],
            lang=lang_names.take(labels),
        ),
    }
