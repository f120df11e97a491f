"""Brute-force Python reference implementations of the text operators."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Sequence
from itertools import groupby

import xxhash

WORD = re.compile(r"[^\x20\x09-\x0D]+")
ALPHANUMERIC_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def ascii_lower(text: str) -> str:
    return text.encode().lower().decode()


def sliding_windows(values: Sequence, width: int) -> list:
    return [values[start : start + width] for start in range(len(values) - width + 1)]


def fingerprint(text: str) -> int:
    words = WORD.findall(ascii_lower(text))
    shingles = sliding_windows(words, min(3, len(words))) if words else []
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def connected_components(
    fingerprints: Iterable[int], max_distance: int = 2
) -> set[frozenset[int]]:
    components, unvisited = set(), set(fingerprints)
    while unvisited:
        members = [unvisited.pop()]
        for member in members:
            neighbors = {
                other
                for other in unvisited
                if ((member ^ other) % 2**64).bit_count() <= max_distance
            }
            unvisited -= neighbors
            members += neighbors
        components.add(frozenset(members))
    return components


def find_contaminated_words(text: str, items: Sequence[dict]) -> list[set]:
    """Return, for each word, the IDs of the benchmark items with a matching n-gram that covers it."""
    words = tuple(ALPHANUMERIC_WORD.findall(ascii_lower(text)))
    matches = [set() for _ in words]
    for item in items:
        if item_words := tuple(
            ALPHANUMERIC_WORD.findall(ascii_lower(item["text"] or ""))
        ):
            width = min(10, len(item_words))
            item_ngrams = set(sliding_windows(item_words, width))
            for start, ngram in enumerate(sliding_windows(words, width)):
                for item_ids in (
                    matches[start : start + width] if ngram in item_ngrams else ()
                ):
                    item_ids.add(item["item_id"])
    return matches


def without_leaks(text: str, items: Sequence[dict]) -> str:
    word_spans = [word.span() for word in ALPHANUMERIC_WORD.finditer(ascii_lower(text))]
    for start, end in reversed(find_true_runs(find_contaminated_words(text, items))):
        text = text[: word_spans[start][0]] + text[word_spans[end - 1][1] :]
    return text


def deduplicate_lines(
    texts: Iterable[tuple[int | None, str]], threshold: float = 0.8
) -> dict[tuple, list[str]]:
    """Map each distinct (ID, text) pair to its lines, dropping Jaccard near-duplicates of any earlier line."""

    def sort_key(doc: tuple[int | None, str]) -> tuple:
        return (
            doc[0] is not None,
            doc[0],
            xxhash.xxh64_intdigest(doc[1].encode(), 42) ^ 1 << 63,
        )

    retained_lines, seen_word_sets = {}, []
    for doc in sorted(set(texts), key=sort_key):
        retained_lines[doc] = []
        for line in doc[1].split("\n"):
            words = set(WORD.findall(line.lower()))
            overlaps = (
                (len(words & other), len(words) + len(other))
                for other in seen_word_sets
            )
            if not words or all(
                overlap / (total_size - overlap) < threshold
                for overlap, total_size in overlaps
            ):
                retained_lines[doc].append(line)
            seen_word_sets.append(words)
    return retained_lines


def mark_duplicate_bytes(texts: Sequence[bytes], width: int) -> list[bytearray]:
    """Return a mask per text marking the bytes in any window that occurs more than once in the corpus."""
    counts = Counter(
        window for text in texts for window in sliding_windows(text, width)
    )
    masks = [bytearray(len(text)) for text in texts]
    for text, mask in zip(texts, masks):
        for start, window in enumerate(sliding_windows(text, width)):
            if counts[window] > 1:
                mask[start : start + width] = b"\1" * width
    return masks


def find_true_runs(flags: Iterable) -> list[tuple[int, int]]:
    runs, start = [], 0
    for flag, run in groupby(flags, bool):
        end = start + len(list(run))
        runs += [(start, end)] * flag
        start = end
    return runs
