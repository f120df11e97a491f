"""Column expressions for normalizing names and building match keys.

Whitespace here means Unicode whitespace plus U+001C to U+001F. Spark's ``trim`` and the regex class ``\\s`` cover only
a subset, so with them a no-break space would prevent two spellings of an artist's name from matching.
"""

from __future__ import annotations

import unicodedata
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    lit,
    lower,
    regexp_replace,
    replace,
    substring_index,
    translate,
    trim,
)

WHITESPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))
CREDIT_SEPARATOR = ";"

# The punctuation that loose matching ignores: apostrophe, double quote and hyphen.
NAME_PUNCTUATION = "'\"-"

# WHITESPACE as a regex. Java checks a Unicode category in one step, but listed characters above U+00FF one by one.
_WHITESPACE_PATTERN = r"[\t\n\x0b\f\r\x1c\x1d\x1e\x1f\x85\p{Z}]+"

_BASE_LETTERS = {
    letter: base
    for letter in map(chr, range(0xC0, 0x250))
    if letter.islower() and (base := unicodedata.normalize("NFD", letter)[0]).isascii()
}


def strip(text: Column | str) -> Column:
    """Strip leading and trailing whitespace."""
    return btrim(text, lit(WHITESPACE))


def _collapse_whitespace(text: Column) -> Column:
    return regexp_replace(text, _WHITESPACE_PATTERN, " ")


def _remove_chars(text: Column | str, characters: str) -> Column:
    """Remove the given characters. For a few characters, ``replace`` is several times faster than ``translate``."""
    return reduce(replace, map(lit, characters), text)


def normalize_key(name: Column | str) -> Column:
    """Build a name's match key: strip, lowercase and collapse whitespace. Null becomes an empty string."""
    return trim(_collapse_whitespace(lower(coalesce(name, lit("")))))


def loose_key(name: Column | str) -> Column:
    """Like :func:`normalize_key`, but also remove punctuation. Stripping comes first, so ``- a`` keeps its space."""
    return _collapse_whitespace(
        _remove_chars(lower(strip(coalesce(name, lit("")))), NAME_PUNCTUATION)
    )


def compact_key(key: Column | str) -> Column:
    """Remove spaces and punctuation from a match key, so that ``dee-jay`` matches ``dee jay``."""
    return _remove_chars(key, " " + NAME_PUNCTUATION)


def without_accents(key: Column | str) -> Column:
    """Replace accented Latin letters in a match key with their base letters."""
    return translate(key, "".join(_BASE_LETTERS), "".join(_BASE_LETTERS.values()))


def first_credit(credit: Column | str) -> Column:
    """Extract the first entry of a credit list without stripping whitespace."""
    return substring_index(credit, CREDIT_SEPARATOR, 1)


def primary_name(credit: Column | str) -> Column:
    """Extract the lead artist from a credit list, preserving the spelling. Null becomes an empty string."""
    return strip(first_credit(coalesce(credit, lit(""))))
