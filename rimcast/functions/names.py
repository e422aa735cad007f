"""Fold Latin accents so that names from different sources compare equal."""

import json
import unicodedata
from collections.abc import Callable, Mapping
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# Conventional ASCII transliterations of Latin letters that have no canonical decomposition.
SPECIAL_LETTERS = {
    "ß": "ss",
    "æ": "ae",
    "œ": "oe",
    "ø": "o",
    "ł": "l",
    "đ": "d",
    "ð": "d",
    "þ": "th",
    "ı": "i",
    "Æ": "AE",
    "Œ": "OE",
    "Ø": "O",
    "Ł": "L",
    "Đ": "D",
    "Ð": "D",
    "Þ": "Th",
}

# From "À" to the angstrom sign: all Latin letters with a canonical decomposition lie in this range.
_COMPOSED_LATIN = range(0x00C0, 0x212C)

_MARKED_LATIN_LETTER = r"([\p{IsLatin}&&\p{L}])\p{M}++"

ASCII_RUN_OR_CHARACTER = r"\p{ASCII}++|\P{ASCII}"


def first_word(name: Column) -> Column:
    """Return the text before the first space, or the whole string if there is no space."""
    return F.substring_index(name, " ", 1)


def is_ascii(text: Column) -> Column:
    return F.octet_length(text) == F.length(text)


def fold_accents(name: Column) -> Column:
    """Remove diacritics from Latin letters, preserving case, spacing, punctuation and other scripts."""
    stripped = F.regexp_replace(name, _MARKED_LATIN_LETTER, "$1")
    return F.when(is_ascii(name), name).otherwise(
        transliterate(stripped, _build_latin_transliterations())
    )


def transliterate(text: Column, replacements: Mapping[str, str]) -> Column:
    """Replace non-ASCII characters. Only the few replacements that are not one character long need a map lookup."""
    one_to_one = {
        char: replacement
        for char, replacement in replacements.items()
        if len(replacement) == 1
    }
    variable_length = {
        char: replacement
        for char, replacement in replacements.items()
        if char not in one_to_one
    }
    lookup = F.from_json(F.lit(json.dumps(variable_length)), "map<string, string>")
    text = F.translate(text, "".join(one_to_one), "".join(one_to_one.values()))
    return transform_matches(
        text,
        ASCII_RUN_OR_CHARACTER,
        lambda match: F.coalesce(F.try_element_at(lookup, match), match),
    )


def transform_matches(
    text: Column, pattern: str, func: Callable[[Column], Column]
) -> Column:
    """Apply ``func`` to each regex match and concatenate the results. The matches must cover the entire text."""
    return F.array_join(
        F.transform(F.regexp_extract_all(text, F.lit(pattern), 0), func), ""
    )


@cache
def _build_latin_transliterations() -> dict[str, str]:
    replacements = dict(SPECIAL_LETTERS)
    for letter in map(chr, _COMPOSED_LATIN):
        base = unicodedata.normalize("NFD", letter)[0]
        if base != letter and unicodedata.name(base, "").startswith("LATIN"):
            replacements[letter] = SPECIAL_LETTERS.get(base, base)
    return replacements
