"""Transliterate names to ASCII and build a match key that tolerates romanization variants."""

import unicodedata
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

from rimcast.functions.names import (
    ASCII_RUN_OR_CHARACTER,
    SPECIAL_LETTERS,
    is_ascii,
    transform_matches,
    transliterate,
)

# Common English romanization of the Russian alphabet, followed by Ukrainian and South Slavic letters.
CYRILLIC = {
    "а": "a",
    "б": "b",
    "в": "v",
    "г": "g",
    "д": "d",
    "е": "e",
    "ё": "e",
    "ж": "zh",
    "з": "z",
    "и": "i",
    "й": "i",
    "к": "k",
    "л": "l",
    "м": "m",
    "н": "n",
    "о": "o",
    "п": "p",
    "р": "r",
    "с": "s",
    "т": "t",
    "у": "u",
    "ф": "f",
    "х": "kh",
    "ц": "ts",
    "ч": "ch",
    "ш": "sh",
    "щ": "shch",
    "ъ": "",
    "ы": "y",
    "ь": "",
    "э": "e",
    "ю": "iu",
    "я": "ia",
    "ґ": "g",
    "є": "ie",
    "і": "i",
    "ђ": "dj",
    "ѕ": "dz",
    "ј": "j",
    "љ": "lj",
    "њ": "nj",
    "ћ": "c",
    "џ": "dz",
}

# Romanization of the modern Greek alphabet.
GREEK = {
    "α": "a",
    "β": "v",
    "γ": "g",
    "δ": "d",
    "ε": "e",
    "ζ": "z",
    "η": "i",
    "θ": "th",
    "ι": "i",
    "κ": "k",
    "λ": "l",
    "μ": "m",
    "ν": "n",
    "ξ": "x",
    "ο": "o",
    "π": "p",
    "ρ": "r",
    "σ": "s",
    "ς": "s",
    "τ": "t",
    "υ": "u",
    "φ": "f",
    "χ": "ch",
    "ψ": "ps",
    "ω": "o",
}

# Typographic punctuation that occurs in names.
PUNCTUATION = {
    "‘": "'",
    "’": "'",
    "ʼ": "'",
    "“": '"',
    "”": '"',
    "‐": "-",
    "–": "-",
    "—": "-",
    "·": " ",
    "・": " ",
}

# Spellings that vary between romanization systems, mapped to a canonical form.
EQUIVALENT_SPELLINGS = {
    "x": "ks",
    "q": "k",
    "w": "v",
    "y": "i",
    "kh": "h",
    "zh": "j",
    "ts": "c",
}

_TRANSLITERATIONS = SPECIAL_LETTERS | CYRILLIC | GREEK | PUNCTUATION

# From the non-breaking space through the letterlike symbols, plus Latin ligatures and full-width forms.
_TRANSLITERATED_CODE_POINTS = (
    *range(0x00A0, 0x2150),
    *range(0xFB00, 0xFB07),
    *range(0xFF01, 0xFF5F),
)

_MARKED_LETTER = r"([\p{IsLatin}\p{IsGreek}\p{IsCyrillic}])\p{M}++"
_WORD_OR_SEPARATOR = r"\p{L}++|\P{L}++"
_UPPERCASE_WORD = r"^\p{Lu}{2,}+\z"


def romanize_name(name: Column) -> Column:
    """Convert a name to ASCII. Uppercase words stay uppercase.

    Latin, Cyrillic and Greek letters are transliterated. Unmapped characters are escaped as code points, such as
    ``[u+4e2d]``, rather than approximated, so that distinct names do not collide.
    """

    def transliterate_word(word: Column) -> Column:
        romanized = transliterate(word, _build_transliterations())
        return F.when(word.rlike(_UPPERCASE_WORD), F.upper(romanized)).otherwise(
            romanized
        )

    def escape_non_ascii(match: Column) -> Column:
        return F.when(is_ascii(match), match).otherwise(
            F.format_string("[u+%x]", F.ascii(match))
        )

    words = transform_matches(
        F.regexp_replace(name, _MARKED_LETTER, "$1"),
        _WORD_OR_SEPARATOR,
        transliterate_word,
    )
    return F.when(is_ascii(name), name).otherwise(
        transform_matches(words, ASCII_RUN_OR_CHARACTER, escape_non_ascii)
    )


def fuzzy_match_key(ascii_name: Column) -> Column:
    """Build a lowercase alphanumeric key with spelling variants normalized, so ``Khodan`` matches ``Hodan``."""
    key = F.lower(ascii_name)
    for variant, canonical in EQUIVALENT_SPELLINGS.items():
        key = F.replace(key, F.lit(variant), F.lit(canonical))
    return F.regexp_replace(key, "[^a-z0-9]++", "")


@cache
def _build_transliterations() -> dict[str, str]:
    """Extend the transliteration tables with uppercase, accented and compatibility forms."""
    replacements = {
        character: _transliterate_char(character)
        for character in [*_TRANSLITERATIONS, *map(chr, _TRANSLITERATED_CODE_POINTS)]
    }
    return {
        character: replacement
        for character, replacement in replacements.items()
        if replacement.isascii()
    }


def _transliterate_char(character: str) -> str:
    if character.isascii() or character in _TRANSLITERATIONS:
        return _TRANSLITERATIONS.get(character, character)
    if character.lower() in _TRANSLITERATIONS:
        return _TRANSLITERATIONS[character.lower()].capitalize()
    base_chars = [
        char
        for char in unicodedata.normalize("NFKD", character)
        if not unicodedata.combining(char)
    ]
    return (
        "".join(map(_transliterate_char, base_chars))
        if base_chars and base_chars != [character]
        else character
    )
