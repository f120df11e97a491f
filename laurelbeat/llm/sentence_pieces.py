"""SentencePiece encoding and decoding (Kudo and Richardson, 2018) using vectorized BPE merges on flat NumPy arrays.

The sentencepiece library repeatedly merges the best-ranked pair of symbols in a text. A merge cannot join two
characters that are never adjacent in a vocabulary piece, so the text can be split at those positions into independent
words. All distinct words in a batch are then processed together: each round merges the leftmost best-ranked pair in
every word and drops words with no mergeable pairs from the working arrays. The library itself is only used to parse
the model file and to validate the output on a test string.
"""

from __future__ import annotations

import heapq
import re
import sys
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from sentencepiece import SentencePieceProcessor

from laurelbeat.llm.arrays import (
    RaggedArray,
    lengths_to_offsets,
    is_run_start,
    concat_ranges,
)
from laurelbeat.llm.documents import read_tokenizer_file, valid_text
from laurelbeat.llm.tasks import Columns, WorkerSingleton, map_chunks
from laurelbeat.llm.texts import SPACE, code_points

DEFAULT_MODEL = "piece_bpe_32k.model"

# Each round merges only one pair per word, so words with more symbols than this use an equivalent heap-based merge.
LONG_WORD = 256

# The marker that represents a space in pieces, and the decoded form of the unknown token.
_SPACE_MARK = "▁"
_UNKNOWN_TEXT = " ⁇ "

# Detects unsupported models: its ids differ if the model normalizes text or is not BPE with byte fallback.
_TEST_TEXT = "  The unmistakable ﬁrst\tcafé,  №１２ ȷ\n\U0001d11e 2024 <s> "

_NO_PAIR = np.iinfo(np.int32).max
_ESCAPED_BYTE_PATTERN = re.compile("[\udc80-\udcff]")


def encode_pieces(docs: DataFrame, model_path: str | None = None) -> DataFrame:
    """Tokenize each row's text, returning ``doc_id`` and the token ``ids`` with BOS and EOS added.

    The ids match the sentencepiece library with sampling disabled. The model must be a BPE model with byte fallback
    and no text normalization; it defaults to :data:`DEFAULT_MODEL` in ``TOKENIZER_DIR``. Null text is treated as empty.
    Rows are encoded independently, regardless of their ``doc_id``.
    """
    model = _load_model(docs.sparkSession, model_path)

    def encode(chunk: pa.RecordBatch) -> Columns:
        return {"ids": model.get().encode(chunk["text"]).to_lists()}

    return map_chunks(
        docs.select("doc_id", valid_text()), encode, "ids array<int>", ["doc_id"]
    )


def decode_pieces(
    tokenized_docs: DataFrame, model_path: str | None = None
) -> DataFrame:
    """Decode each row's ``ids``, returning ``doc_id`` and ``text``.

    A null array is treated as empty. An id outside the vocabulary raises an error.
    """
    model = _load_model(tokenized_docs.sparkSession, model_path)

    def decode(chunk: pa.RecordBatch) -> Columns:
        return {"text": model.get().decode(RaggedArray.of_lists(chunk["ids"]))}

    return map_chunks(
        tokenized_docs.select("doc_id", "ids"), decode, "text string", ["doc_id"]
    )


def encode_and_decode(docs: DataFrame, model_path: str | None = None) -> DataFrame:
    """Encode and decode in a single pass, to check how a corpus round-trips through a model.

    Returns ``doc_id``, ``n_tokens``, the ``ids`` as little-endian 32-bit integers, and the ``decoded`` text.
    """
    round_trip = partial(_round_trip, _load_model(docs.sparkSession, model_path))
    schema = "n_tokens bigint, ids binary, decoded string"
    return map_chunks(
        docs.select("doc_id", valid_text()), round_trip, schema, ["doc_id"]
    )


class PieceModel:
    """A SentencePiece BPE model with its vocabulary and merge table stored as arrays."""

    def __init__(self, model_file: bytes):
        model = SentencePieceProcessor(model_proto=model_file)
        self._size = model.get_piece_size()
        self._frame = ([model.bos_id()], [model.eos_id()])
        special_token_checks = (
            model.is_control,
            model.is_unknown,
            model.is_byte,
            model.is_unused,
        )
        vocab = {
            model.id_to_piece(piece_id).replace(_SPACE_MARK, " "): piece_id
            for piece_id in range(self._size)
            if not any(is_special(piece_id) for is_special in special_token_checks)
        }
        self._byte_ids = np.array(
            [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)], np.int32
        )
        self._character_ids = np.full(sys.maxunicode + 1, -1, np.int32)
        for character in set().union(*vocab):
            if character not in vocab:
                raise ValueError(
                    f"The model has pieces with {character!r}, but not that character alone."
                )
            self._character_ids[ord(character)] = vocab[character]

        # Pieces with equal scores share a rank, because the library breaks ties by taking the leftmost pair.
        ranks = np.unique(
            [-model.get_score(piece_id) for piece_id in range(self._size)],
            return_inverse=True,
        )[1]
        merges = sorted(
            (vocab[piece[:split]] * self._size + vocab[piece[split:]], piece_id)
            for piece, piece_id in vocab.items()
            for split in range(1, len(piece))
            if piece[:split] in vocab and piece[split:] in vocab
        )
        self._pairs, self._merged = np.array([*merges, (self._size**2, 0)]).T.copy()
        self._ranks = ranks[self._merged]
        bigrams = {
            vocab[left] * self._size + vocab[right]
            for piece in vocab
            for left, right in zip(piece, piece[1:])
        }
        self._neighbours = np.array([*sorted(bigrams), self._size**2])
        self._spaces_open_words = not any(" " in piece.lstrip(" ") for piece in vocab)

        piece_bytes = {piece_id: piece.encode() for piece, piece_id in vocab.items()}
        self._opens_with_space = np.array(
            [
                piece_bytes.get(piece_id, b"")[:1] == b" "
                for piece_id in range(self._size)
            ]
        )
        piece_bytes |= {
            piece_id: bytes([byte])
            for byte, piece_id in enumerate(self._byte_ids.tolist())
        }
        piece_bytes[model.unk_id()] = _UNKNOWN_TEXT.encode()
        self._surfaces = RaggedArray.of_bytes(
            pa.array([piece_bytes.get(piece_id, b"") for piece_id in range(self._size)])
        )

        expected = model.encode(_TEST_TEXT, add_bos=True, add_eos=True)
        if self.encode(pa.array([_TEST_TEXT])).values.tolist() != expected:
            raise ValueError(
                "Only BPE models with byte fallback that leave text unnormalised are supported."
            )

    def encode(self, texts: pa.Array) -> RaggedArray:
        """Encode each text as token ids."""
        data = RaggedArray.of_bytes(texts)
        is_nonempty = data.lengths > 0
        values = np.insert(data.values, data.offsets[:-1][is_nonempty], SPACE)
        offsets = lengths_to_offsets(data.lengths + is_nonempty)

        is_space = values == SPACE
        is_word_start = is_space & is_run_start(is_space) & self._spaces_open_words
        # A literal space marker counts as a space, so a space after it belongs to the same word.
        is_word_start[1:] &= values[:-1] != _SPACE_MARK.encode()[-1]
        is_word_start[offsets[:-1][is_nonempty]] = True
        starts = np.flatnonzero(is_word_start)
        codes, words = RaggedArray(values, np.append(starts, len(values))).distinct()
        return (
            self._encode_words(words)
            .take(codes)
            .joined(np.searchsorted(starts, offsets))
            .framed(*self._frame)
        )

    def decode(self, ids: RaggedArray) -> list[str]:
        """Decode each row of token ids to text, replacing every invalid UTF-8 byte with U+FFFD."""
        if ((ids.values < 0) | (ids.values >= self._size)).any():
            raise ValueError(f"Ids must lie between 0 and {self._size - 1}.")
        piece_bytes = self._surfaces.take(ids.values)
        row_offsets = piece_bytes.offsets[ids.offsets]
        # Strip the dummy prefix space added during encoding from the first non-empty piece.
        first_nonempty = (
            np.searchsorted(piece_bytes.offsets, row_offsets[:-1], "right") - 1
        )
        starts = (
            row_offsets[:-1]
            + np.append(self._opens_with_space[ids.values], False)[first_nonempty]
        )
        # An empty piece still terminates a byte sequence, so a multi-byte character cannot span it.
        breaks = piece_bytes.offsets[:-1][piece_bytes.lengths == 0]
        break_slices = map(
            slice,
            np.searchsorted(breaks, starts, "right"),
            np.searchsorted(breaks, row_offsets[1:]),
        )
        return [
            "".join(
                _decode_utf8(piece_bytes.values[a:b].tobytes())
                for a, b in pairwise([start, *breaks[break_slice], end])
            )
            for start, break_slice, end in zip(starts, break_slices, row_offsets[1:])
        ]

    def _encode_words(self, words: RaggedArray) -> RaggedArray:
        symbols = self._first_symbols(words)
        keys = symbols.values[:-1] * self._size + symbols.values[1:]
        is_word_start = np.ones(len(symbols.values), bool)
        is_word_start[1:] = (
            self._neighbours[np.searchsorted(self._neighbours, keys)] != keys
        )
        is_word_start[symbols.offsets[:-1]] = True
        starts = np.flatnonzero(is_word_start)
        lengths = np.diff(starts, append=len(is_word_start))

        # Each final piece is stored at the position of its first symbol.
        pieces = np.full(len(is_word_start), -1, np.int32)
        is_long = lengths > LONG_WORD
        positions = concat_ranges(starts[~is_long], lengths[~is_long])
        self._merge_in_rounds(
            symbols.values[positions], positions, lengths[~is_long], pieces
        )
        for start, end in zip(starts[is_long], (starts + lengths)[is_long]):
            pieces[start:end] = self._merge_by_heap(symbols.values[start:end])
        return RaggedArray(
            pieces[pieces >= 0], lengths_to_offsets(pieces >= 0)[symbols.offsets]
        )

    def _first_symbols(self, words: RaggedArray) -> RaggedArray:
        """Return the initial symbols: one per character, or one per byte for out-of-vocabulary characters."""
        characters = code_points(words.to_bytes().view(pa.large_string())).values
        char_ids = self._character_ids[
            np.where(characters == ord(_SPACE_MARK), SPACE, characters)
        ]
        is_lead_byte = words.values & 0xC0 != 0x80
        char_ids_by_byte = char_ids[np.cumsum(is_lead_byte) - 1]
        keep_mask = is_lead_byte | (char_ids_by_byte < 0)
        symbols = np.where(
            char_ids_by_byte < 0, self._byte_ids[words.values], char_ids_by_byte
        )[keep_mask]
        return RaggedArray(
            symbols.astype(np.int64), lengths_to_offsets(keep_mask)[words.offsets]
        )

    def _merge_in_rounds(
        self,
        symbols: np.ndarray,
        positions: np.ndarray,
        lengths: np.ndarray,
        out: np.ndarray,
    ) -> None:
        """Apply BPE merges to words of the given lengths, writing the final pieces to their ``positions`` in ``out``."""
        ranks, merged_ids = self._look_up(symbols, np.roll(symbols, -1))
        ranks[lengths_to_offsets(lengths)[1:] - 1] = _NO_PAIR
        while len(lengths):
            offsets = lengths_to_offsets(lengths)
            best_pairs = np.minimum.reduceat(
                ranks << 32 | np.arange(len(ranks)), offsets[:-1]
            )
            can_merge = best_pairs >> 32 != _NO_PAIR
            keep_mask = np.repeat(can_merge, lengths)
            finished_idx = np.flatnonzero(~keep_mask)
            out[positions[finished_idx]] = symbols[finished_idx]

            merge_idx = best_pairs[can_merge] & 0xFFFFFFFF
            starts = offsets[:-1][can_merge]
            ends = offsets[1:][can_merge]
            symbols[merge_idx], ranks[merge_idx], keep_mask[merge_idx + 1] = (
                merged_ids[merge_idx],
                _NO_PAIR,
                False,
            )
            left_pair_idx = merge_idx[merge_idx > starts] - 1
            right_pair_idx = merge_idx[merge_idx + 2 < ends]
            ranks[left_pair_idx], merged_ids[left_pair_idx] = self._look_up(
                symbols[left_pair_idx], symbols[left_pair_idx + 1]
            )
            ranks[right_pair_idx], merged_ids[right_pair_idx] = self._look_up(
                symbols[right_pair_idx], symbols[right_pair_idx + 2]
            )

            active_idx = np.flatnonzero(keep_mask)
            symbols = symbols[active_idx]
            positions = positions[active_idx]
            ranks = ranks[active_idx]
            merged_ids = merged_ids[active_idx]
            lengths = lengths[can_merge] - 1

    def _merge_by_heap(self, word: np.ndarray) -> list[int]:
        """Apply BPE merges to one word, returning each piece at the position of its first symbol and -1 elsewhere."""
        symbols, end = word.tolist(), len(word)
        next_idx = list(range(1, end + 1))
        prev_idx = list(range(-1, end))

        def get_merge_candidate(left: int) -> tuple[int, int, int] | None:
            if left < 0 or symbols[left] < 0 or next_idx[left] == end:
                return None
            key = symbols[left] * self._size + symbols[next_idx[left]]
            row = self._pairs.searchsorted(key)
            return (
                (self._ranks.item(row), left, self._merged.item(row))
                if self._pairs.item(row) == key
                else None
            )

        heap = sorted(filter(None, map(get_merge_candidate, range(end))))
        while heap:
            _, left, piece_id = candidate = heapq.heappop(heap)
            if candidate == get_merge_candidate(left):
                right = next_idx[left]
                symbols[left], symbols[right] = piece_id, -1
                next_idx[left], prev_idx[next_idx[right]] = next_idx[right], left
                for new_candidate in filter(
                    None, map(get_merge_candidate, (prev_idx[left], left))
                ):
                    heapq.heappush(heap, new_candidate)
        return symbols

    def _look_up(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each symbol pair's merge rank and merged piece id. The id is only valid if the rank is not ``_NO_PAIR``."""
        keys = left * self._size + right
        rows = np.searchsorted(self._pairs, keys)
        return (
            np.where(self._pairs[rows] == keys, self._ranks[rows], _NO_PAIR),
            self._merged[rows],
        )


def _load_model(
    spark: SparkSession, model_path: str | None
) -> WorkerSingleton[PieceModel]:
    return WorkerSingleton(
        spark, PieceModel, read_tokenizer_file(model_path, DEFAULT_MODEL)
    )


def _round_trip(model: WorkerSingleton[PieceModel], chunk: pa.RecordBatch) -> Columns:
    ids = model.get().encode(chunk["text"])
    packed = RaggedArray(ids.values.astype("<u4"), ids.offsets).to_bytes()
    return {"n_tokens": ids.lengths, "ids": packed, "decoded": model.get().decode(ids)}


def _decode_utf8(data: bytes) -> str:
    try:
        return data.decode()
    except UnicodeDecodeError:
        return _ESCAPED_BYTE_PATTERN.sub("�", data.decode(errors="surrogateescape"))
