"""Text encoding with a Hugging Face ``tokenizers`` tokenizer and a per-word cache of token ids."""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from laurelbeat.llm.arrays import RaggedArray, lengths_to_offsets
from laurelbeat.llm.texts import LINE_FEED, SPACE, Words, text_bytes

# Approximate size limit of each worker's cache of words and token ids.
MEMORY_BYTES = 64 << 20

# Detects tokenizers that preserve whitespace or use context across it: they encode this text differently word by word.
_TEST_TEXT = " It's  New York's\n\n'last' 1 000 ΟΔΟΣ ,\n ́e - of the end, and so on. "

# Number of alphabetic words joined into one text per tokenizer call.
_WORD_BATCH_SIZE = 256


class WordEncoder:
    """Caching encoder that returns the same ids as tokenizing whole texts, without special tokens.

    If the tokenizer splits on and discards spaces and line feeds, and also splits before a word's trailing comma or
    period, texts are encoded word by word and each word's ids are cached. Any other tokenizer falls back to encoding
    whole texts.
    """

    def __init__(self, tokenizer_json: str, memory_bytes: int = MEMORY_BYTES):
        # A task has one core, but by default the library starts a thread for every core on the machine.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._memory_bytes = memory_bytes
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._words, self._ids = pa.array([], pa.large_string()), self._encode([])

        vocabulary = self._tokenizer.get_vocab()
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self._ends_word[
            [
                token_id
                for token, token_id in vocabulary.items()
                if suffix and token.endswith(suffix)
            ]
        ] = True

        probes = [
            _TEST_TEXT,
            *(
                token.content
                for token in self._tokenizer.get_added_tokens_decoder().values()
            ),
        ]
        self.by_word = np.array_equal(
            self._encode(probes).values, self._encode_by_word(pa.array(probes)).values
        )

    def encode(self, column: pa.Array) -> RaggedArray:
        """Return the token ids of each text. Texts must be valid UTF-8 and non-null."""
        return (
            self._encode_by_word(column)
            if self.by_word
            else self._encode(column.to_pylist())
        )

    def _encode_by_word(self, column: pa.Array) -> RaggedArray:
        texts = text_bytes(column)
        words = Words.of(texts, (texts.values != SPACE) & (texts.values != LINE_FEED))
        data = words.spellings.values
        ends = words.spellings.offsets[1:]
        last_byte = data[ends - 1]
        prev_byte = data[ends - 2]
        follows_letter = (
            (words.spellings.lengths > 1)
            & (prev_byte >= ord("a"))
            & (prev_byte <= ord("z"))
        )
        ends_in_punct = follows_letter & (
            (last_byte == ord(",")) | (last_byte == ord("."))
        )
        parts = RaggedArray(
            data,
            np.insert(
                words.spellings.offsets,
                np.flatnonzero(ends_in_punct) + 1,
                ends[ends_in_punct] - 1,
            ),
        )

        codes, distinct_words = parts.distinct()
        cache_indices = self._remember(
            distinct_words.to_bytes().view(pa.large_string())
        )
        return (
            self._ids.take(cache_indices)
            .take(codes)
            .joined(lengths_to_offsets(1 + ends_in_punct)[words.offsets])
        )

    def _remember(self, words: pa.Array) -> np.ndarray:
        """Return the cache index of each word, encoding and caching any misses. ``words`` must be distinct."""
        while self._words.nbytes + self._ids.values.nbytes > self._memory_bytes and len(
            self._words
        ):
            # Evict the newer half of the cache, since the words seen first tend to be the most frequent.
            oldest = np.arange(len(self._words) // 2)
            self._words, self._ids = self._words.take(oldest), self._ids.take(oldest)

        input_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        hits = np.flatnonzero(input_indices >= 0)
        cache_indices[input_indices[hits]] = hits

        is_alpha = pc.utf8_is_alpha(words).to_numpy(zero_copy_only=False)
        alpha_misses = np.flatnonzero((cache_indices < 0) & is_alpha)
        other_misses = np.flatnonzero((cache_indices < 0) & ~is_alpha)
        misses = np.append(alpha_misses, other_misses)
        new_words = words.take(misses).to_numpy(zero_copy_only=False)
        *batches, other_words = np.split(
            new_words,
            [
                *range(_WORD_BATCH_SIZE, len(alpha_misses), _WORD_BATCH_SIZE),
                len(alpha_misses),
            ],
        )
        cache_indices[misses] = len(self._words) + np.arange(len(misses))
        self._words = pa.concat_arrays([self._words, words.take(misses)])
        self._ids = RaggedArray.chained(
            [
                self._ids,
                *map(self._encode_together, batches),
                self._encode(other_words.tolist()),
            ]
        )
        return cache_indices

    def _encode_together(self, words: np.ndarray) -> RaggedArray:
        """Encode alphabetic words as one text if that yields one end-of-word token per word, else separately."""
        ids = self._encode([" ".join(words)]).values
        ends = np.flatnonzero(self._ends_word[ids]) + 1
        return (
            RaggedArray(ids, np.append(0, ends))
            if len(ends) == len(words)
            else self._encode(words.tolist())
        )

    def _encode(self, texts: list[str]) -> RaggedArray:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return RaggedArray.of_rows([encoding.ids for encoding in encodings], np.uint32)
