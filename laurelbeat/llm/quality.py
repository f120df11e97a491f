"""Quality filtering by length, repetition, and divergence from per-language reference distributions.

Each language reference has two histograms: one of character classes, and one of its most common words with a single
bin for all other words. The first detects all-caps text, runs of symbols and numeric tables; the second detects
keyword lists and gibberish.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, row_number

from laurelbeat.llm.arrays import (
    RaggedArray,
    in_duplicate_run,
    merge_spans,
    is_run_start,
    row_indices,
    row_indices_at,
    row_sums,
    stable_argsort,
)
from laurelbeat.llm.documents import (
    list_languages,
    restore_documents,
    set_aside,
    valid_text,
)
from laurelbeat.llm.tasks import Columns, map_chunks
from laurelbeat.llm.texts import (
    LINE_FEED,
    Words,
    code_points,
    is_space,
    text_bytes,
    unicode_categories,
)

COMMON_WORDS = 24
MAX_LANGUAGES = 500
REPEAT_WINDOW_WORDS = 8

# The characters counted by n_symbols, ordinary prose punctuation, and word-separating whitespace.
SYMBOLS = "#*$%&|<>"
PROSE_PUNCTUATION = ".,;:!?'\"()-«»‘’“”„–—…¿¡"
WHITESPACE = " \t\n\v\f\r"

# Character classes defined by Unicode category. Each of the three sets above is a separate class.
CATEGORY_CLASSES = (
    ("Ll",),
    ("Lu", "Lt"),
    ("Lm", "Lo", "M"),
    ("N",),
    ("P",),
    ("S",),
    ("C", "Z"),
)
_PROSE, _SYMBOL, _SPACE, _CLASSES = range(
    len(CATEGORY_CLASSES), len(CATEGORY_CLASSES) + 4
)

# Number of quantization steps used to compute the median share of a character class.
_SHARE_STEPS = 1000

_REPORT_SCHEMA = """
    n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint,
    base_failed boolean, kept boolean, nearest_lang string, class_distance double, word_distance double
"""


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the quality filter.

    Distances are base-2 Jensen-Shannon distances, from 0 to 1. Sampling noise puts a histogram of ``n`` observations
    about ``1 / sqrt(n)`` from its true distribution, so each threshold is raised by ``noise / sqrt(n)``, and a check
    is skipped for texts below its minimum length. The two thresholds are the semi-axes of an elliptical decision
    boundary, so a text that is close to both is rejected, as is one that exceeds either.
    """

    min_words: int = 20
    max_repeat_percent: int = 30
    max_class_distance: float = 0.25
    class_noise: float = 1.0
    min_chars_for_classes: int = 100
    max_word_distance: float = 0.28
    word_noise: float = 1.2
    min_words_for_common_words: int = 50

    def base_failed(
        self, n_words: np.ndarray, n_repeat_words: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the texts that are too short or too repetitive."""
        return (n_words < self.min_words) | (
            100 * n_repeat_words > self.max_repeat_percent * n_words
        )


@dataclass(frozen=True)
class LanguageReference:
    """Reference distributions for a language. The last ``word_shares`` entry covers all words not in ``common_words``."""

    lang: str
    class_shares: Sequence[float]
    common_words: Sequence[str]
    word_shares: Sequence[float]


def fit_references(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    common_words: int = COMMON_WORDS,
) -> list[LanguageReference]:
    """Fit one reference per ``lang`` value from the documents that pass the length and repetition rules.

    The corpus need not be clean. Class shares are medians across documents, and common words are ranked by document
    frequency (ties broken lexicographically), so the fit is robust to junk and to large groups of duplicates.
    """
    languages = list_languages(docs, MAX_LANGUAGES)
    labelled_docs = docs.where(col("lang").isNotNull()).select("lang", valid_text())
    schema = "language int, feature int, word string, texts bigint, occurrences bigint"
    partial_counts = map_chunks(
        labelled_docs,
        partial(
            _count_features,
            _build_class_table(),
            rules,
            pa.array(languages, pa.string()),
        ),
        schema,
    )
    totals = partial_counts.groupBy("language", "feature", "word").agg(
        F.sum("texts").alias("texts"), F.sum("occurrences").alias("occurrences")
    )
    # Spark applies the top-k limit in each task before the window shuffle, so no task receives a whole vocabulary.
    rank = row_number().over(
        Window.partitionBy("language", "feature").orderBy(desc("texts"), "word")
    )
    top_counts = (
        totals.withColumn("place", rank).where(col("place") <= common_words).toArrow()
    )
    by_language = (
        top_counts.sort_by([("feature", "ascending"), ("place", "ascending")])
        .to_pandas()
        .groupby("language")
    )
    return [
        _build_reference(languages[language_id], counts)
        for language_id, counts in by_language
    ]


def assess_quality(
    docs: DataFrame,
    references: Sequence[LanguageReference],
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Return each row's ``doc_id``, quality metrics and ``kept`` flag.

    Words are split on ASCII whitespace, and null text has no words. ``word_chars`` counts the characters in words,
    ``n_symbols`` the characters in :data:`SYMBOLS`, ``n_dup_lines`` the non-blank lines that duplicate an earlier line,
    and ``n_repeat_words`` the words covered by 8-grams that occur more than once in the text.

    ``base_failed`` flags texts that are too short or too repetitive. Other texts are kept if their distances to any
    reference are within the thresholds, regardless of their ``lang`` label. ``nearest_lang`` is the closest language
    relative to those thresholds; ties go to the first reference. Without references, ``nearest_lang`` and the distances
    are null and ``kept`` depends only on ``base_failed``. Rows are evaluated independently, regardless of their ids.
    """
    assess = partial(_assess_chunk, _build_class_table(), references, rules, "text")
    return map_chunks(
        docs.select("doc_id", valid_text()), assess, _REPORT_SCHEMA, ["doc_id"]
    )


def drop_low_quality(
    docs: DataFrame,
    references: Sequence[LanguageReference],
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Return the rows that pass :func:`assess_quality`, unchanged."""
    prepared_docs = set_aside(docs).select(
        "text", "others", valid_text().alias("characters")
    )
    assess = partial(
        _assess_chunk, _build_class_table(), references, rules, "characters"
    )
    return restore_documents(
        map_chunks(prepared_docs, assess, "kept boolean", ["text", "others"]).where(
            "kept"
        ),
        docs,
    )


def jensen_shannon(counts: np.ndarray, shares: Sequence[float]) -> np.ndarray:
    """Return the Jensen-Shannon distance from each row of ``counts`` to ``shares``, or NaN for an all-zero row."""

    def entropy(distribution: np.ndarray) -> np.ndarray:
        return -(
            distribution * np.log2(np.where(distribution > 0, distribution, 1))
        ).sum(-1)

    totals = counts.sum(1, keepdims=True)
    expected = np.asarray(shares)
    observed = counts / np.where(totals > 0, totals, np.nan)
    return np.sqrt(
        np.clip(
            entropy((observed + expected) / 2)
            - (entropy(observed) + entropy(expected)) / 2,
            0,
            1,
        )
    )


class _TextCounts:
    """Character and word counts for a batch of texts. A term is a lowercased word with surrounding punctuation stripped."""

    def __init__(self, class_table: np.ndarray, column: pa.Array):
        characters = code_points(column)
        flat_indices = (
            row_indices(characters.offsets) * _CLASSES + class_table[characters.values]
        )
        self.classes = np.bincount(
            flat_indices, minlength=len(column) * _CLASSES
        ).reshape(-1, _CLASSES)

        self.texts = text_bytes(column)
        self.words = Words.of(self.texts, ~is_space(self.texts.values))
        self.word_rows, self.n_words = row_indices(self.words.offsets), np.diff(
            self.words.offsets
        )
        codes, vocabulary = self.words.spellings.distinct()
        self.n_repeat_words = self._repeated_words(codes)
        terms = pc.utf8_lower(
            pc.utf8_trim(vocabulary.to_bytes().cast(pa.string()), PROSE_PUNCTUATION)
        )
        terms = terms.dictionary_encode()
        self.terms = terms.dictionary
        self.term_codes = terms.indices.to_numpy()[codes]

    def repeated_lines(self) -> np.ndarray:
        """Count the non-blank lines in each text that duplicate an earlier line."""
        offsets = np.append(0, np.flatnonzero(self.texts.values == LINE_FEED) + 1)
        codes, _ = RaggedArray(self.texts.values, offsets).distinct()
        has_word = np.diff(np.searchsorted(self.words.starts, offsets)) > 0
        keys = np.sort(
            (row_indices_at(self.texts.offsets, offsets[:-1]) * len(codes) + codes)[
                has_word
            ]
        )
        return np.bincount(
            keys[~is_run_start(keys)] // len(codes), minlength=len(self.n_words)
        )

    def word_histograms(self, common_words: Sequence[str]) -> np.ndarray:
        """Return a histogram per text, with one bin per common word and a final bin for all other words."""
        bins = (
            pc.index_in(self.terms, pa.array(common_words, pa.string()))
            .fill_null(len(common_words))
            .to_numpy()
        )
        n_bins = len(common_words) + 1
        flat_indices = self.word_rows * n_bins + bins[self.term_codes]
        return np.bincount(flat_indices, minlength=len(self.n_words) * n_bins).reshape(
            -1, n_bins
        )

    def _repeated_words(self, codes: np.ndarray) -> np.ndarray:
        """Count the words in each text that are covered by repeated n-grams.

        Uses prefix doubling, since an n-gram can only repeat if both of its halves do.
        """
        starts = np.arange(len(codes)) + self.word_rows
        keys = self.word_rows * len(codes) + codes
        width = 1
        size = len(codes) + len(self.n_words)
        while True:
            order = stable_argsort(keys)
            is_start = is_run_start(keys[order])
            is_repeated = in_duplicate_run(is_start)
            starts = starts[order[is_repeated]]
            if width == REPEAT_WINDOW_WORDS:
                break
            # Each text is followed by a sentinel with id 0, so n-grams never cross into the next text.
            ngram_ids = np.zeros(size, np.int64)
            ngram_ids[starts] = np.cumsum(is_start[is_repeated])
            step = min(width, REPEAT_WINDOW_WORDS - width)
            starts = starts[ngram_ids[starts + step] > 0]
            keys = ngram_ids[starts] * size + ngram_ids[starts + step]
            width = width + step
        starts, ends = merge_spans(starts, starts + width)
        return row_sums(
            ends - starts,
            np.searchsorted(
                starts, self.words.offsets + np.arange(len(self.n_words) + 1)
            ),
        )


def _build_class_table() -> np.ndarray:
    """Build a lookup table from code point to character class."""
    categories = unicode_categories()
    table = np.zeros(len(categories), np.uint8)
    for class_id, prefixes in enumerate(CATEGORY_CLASSES):
        for prefix in prefixes:
            table[np.strings.startswith(categories, prefix)] = class_id
    for class_id, characters in (
        (_PROSE, PROSE_PUNCTUATION),
        (_SYMBOL, SYMBOLS),
        (_SPACE, WHITESPACE),
    ):
        table[list(map(ord, characters))] = class_id
    return table


def _count_features(
    class_table: np.ndarray,
    rules: QualityRules,
    languages: pa.Array,
    chunk: pa.RecordBatch,
) -> Columns:
    """Count texts and words by language and term, and by language and ``feature``.

    A feature encodes a character class together with its quantized share of a text.
    """
    counts = _TextCounts(class_table, chunk["text"])
    is_valid = ~rules.base_failed(counts.n_words, counts.n_repeat_words) & (
        counts.n_words > 0
    )
    language_ids = pc.index_in(chunk["lang"], languages).to_numpy()

    share_bins = np.rint(
        _SHARE_STEPS
        * counts.classes[is_valid]
        / counts.classes[is_valid].sum(1, keepdims=True)
    )
    features = {
        "language": language_ids[is_valid].repeat(_CLASSES),
        "feature": (
            share_bins.astype(np.int64) + np.arange(_CLASSES) * (_SHARE_STEPS + 1)
        ).ravel(),
        "words": counts.n_words[is_valid].repeat(_CLASSES),
    }
    doc_term_keys = (counts.word_rows * len(counts.terms) + counts.term_codes)[
        is_valid[counts.word_rows]
    ]
    doc_term_keys, term_counts = np.unique(doc_term_keys, return_counts=True)
    terms = {
        "language": language_ids[doc_term_keys // len(counts.terms)],
        "term": doc_term_keys % len(counts.terms),
        "words": term_counts,
    }

    def aggregate_counts(columns: Columns, key: str) -> pa.Table:
        groups = pa.table(columns).group_by(["language", key], use_threads=False)
        totals = groups.aggregate([("words", "count"), ("words", "sum")])
        return totals.rename_columns(
            {"words_count": "texts", "words_sum": "occurrences"}
        )

    by_term = aggregate_counts(terms, "term")
    by_word = by_term.append_column("word", counts.terms.take(by_term["term"])).filter(
        pc.field("word") != ""
    )
    combined = pa.concat_tables(
        [aggregate_counts(features, "feature"), by_word], promote_options="default"
    )
    return {name: combined[name].combine_chunks() for name in combined.column_names}


def _build_reference(lang: str, counts) -> LanguageReference:
    """Build a language's reference from a pandas DataFrame of its aggregated counts."""
    features = counts[counts["word"].isna()]
    words = counts[counts["word"].notna()]
    doc_counts = np.bincount(
        features["feature"].astype(int),
        features["texts"],
        _CLASSES * (_SHARE_STEPS + 1),
    )
    cumulative_counts = doc_counts.reshape(_CLASSES, -1).cumsum(1)
    # Smooth each median by adding half a step, so no class has zero probability.
    medians = (2 * cumulative_counts >= cumulative_counts[:, -1:]).argmax(1) + 0.5
    total_words = features["occurrences"].sum() // _CLASSES
    word_counts = np.append(
        words["occurrences"], total_words - words["occurrences"].sum()
    )
    return LanguageReference(
        lang,
        (medians / medians.sum()).tolist(),
        list(words["word"]),
        (word_counts / total_words).tolist(),
    )


def _assess_chunk(
    class_table: np.ndarray,
    references: Sequence[LanguageReference],
    rules: QualityRules,
    column: str,
    chunk: pa.RecordBatch,
) -> Columns:
    counts = _TextCounts(class_table, chunk[column])
    n_chars = counts.classes.sum(1)
    base_failed = rules.base_failed(counts.n_words, counts.n_repeat_words)
    class_threshold = _distance_threshold(
        n_chars,
        rules.min_chars_for_classes,
        rules.max_class_distance,
        rules.class_noise,
    )
    word_threshold = _distance_threshold(
        counts.n_words,
        rules.min_words_for_common_words,
        rules.max_word_distance,
        rules.word_noise,
    )

    nearest_lang = np.full(len(chunk), None)
    min_score = np.full(len(chunk), np.inf)
    class_distance, word_distance = np.full((2, len(chunk)), np.nan)
    for reference in references:
        ref_class_distance = jensen_shannon(counts.classes, reference.class_shares)
        ref_word_distance = jensen_shannon(
            counts.word_histograms(reference.common_words), reference.word_shares
        )
        # The small final term breaks ties between languages for texts too short for either distance check.
        score = (
            np.hypot(
                ref_class_distance / class_threshold, ref_word_distance / word_threshold
            )
            + 1e-9 * ref_word_distance
        )
        is_closer = score < min_score
        nearest_lang[is_closer], min_score[is_closer] = reference.lang, score[is_closer]
        class_distance[is_closer], word_distance[is_closer] = (
            ref_class_distance[is_closer],
            ref_word_distance[is_closer],
        )
    return {
        "n_words": counts.n_words,
        "word_chars": n_chars - counts.classes[:, _SPACE],
        "n_symbols": counts.classes[:, _SYMBOL],
        "n_dup_lines": counts.repeated_lines(),
        "n_repeat_words": counts.n_repeat_words,
        "base_failed": base_failed,
        "kept": ~(base_failed | (np.isfinite(min_score) & (min_score > 1))),
        "nearest_lang": nearest_lang,
        "class_distance": pa.array(class_distance, from_pandas=True),
        "word_distance": pa.array(word_distance, from_pandas=True),
    }


def _distance_threshold(
    lengths: np.ndarray, min_length: int, base_threshold: float, noise: float
) -> np.ndarray:
    return np.where(
        lengths < min_length,
        np.inf,
        base_threshold + noise / np.sqrt(np.maximum(lengths, 1)),
    )
