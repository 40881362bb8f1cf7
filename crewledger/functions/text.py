"""Case- and accent-insensitive text matching. Whitespace and punctuation remain significant.

Spark's ``UNICODE_CI_AI`` collation has these semantics, but it prevents hash aggregation and calls
the collator for every sort comparison. ``fold`` instead normalizes each value once to a plain
string, which is then hashed, sorted and joined as bytes.
"""

import unicodedata
from functools import cache
from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    collate,
    concat,
    instr,
    length,
    like,
    lit,
    octet_length,
    regexp_extract_all,
    replace,
    translate,
    when,
)

from crewledger.functions.columns import ColumnOrName, as_column

COLLATION = "UNICODE_CI_AI"

# Unicode blocks that are normalized in addition to case folding.
_FOLDED_BLOCKS = (
    range(0x00A0, 0x0700),  # Latin, accents, Greek, Cyrillic, Armenian, Hebrew, Arabic
    range(
        0x1DC0, 0x2150
    ),  # more accents and letters, spaces, format marks, letterlike symbols
    range(0x3000, 0x3100),  # kana and their voicing marks
    range(0xFE00, 0xFE10),  # variation selectors
    range(0xFEFF, 0xFFA0),  # byte order mark, full-width and half-width forms
)

# Letters whose diacritic is part of the glyph, so Unicode has no decomposition for them.
_MARKED_LETTERS = {"Ð": "D", "Đ": "D", "Ħ": "H", "Ŀ": "L", "Ł": "L", "Ø": "O", "Ґ": "Г"}

# Ligatures that expand to two letters.
_LIGATURES = {"Æ": "AE", "Ĳ": "IJ", "Œ": "OE", "ẞ": "SS"}

# Unicode categories removed by folding: non-spacing marks and format characters.
_IGNORED_CATEGORIES = ("Mn", "Cf")


def _base_letter(character: str) -> str:
    """Return the uppercase letter without accents, or an empty string for a combining mark."""
    is_symbol = unicodedata.category(character) == "Sk"
    parts = unicodedata.normalize("NFD" if is_symbol else "NFKD", character)
    base = "".join(
        p for p in parts if unicodedata.category(p) not in _IGNORED_CATEGORIES
    ).upper()
    return _MARKED_LETTERS.get(character) or _MARKED_LETTERS.get(base, base)


@cache
def _build_fold_table() -> dict[str, str]:
    """Map uppercase and caseless characters to their folded forms, omitting identity mappings."""
    characters = (c for c in map(chr, chain(*_FOLDED_BLOCKS)) if c == c.upper())
    bases = {character: _base_letter(character) for character in characters}
    return {c: base for c, base in bases.items() if base != c and len(base) <= 1}


def _translate_args(mapping: dict[str, str]) -> tuple[str, str]:
    # Sort deletions last: ``translate`` drops characters past the end of the replacement string.
    characters = sorted(mapping, key=lambda character: not mapping[character])
    return "".join(characters), "".join(mapping[c] for c in characters)


def _translate(text: Column, mapping: dict[str, str]) -> Column:
    return translate(text, *_translate_args(mapping))


def fold(text: ColumnOrName) -> Column:
    """Normalize text to a case- and accent-insensitive key, e.g. Café becomes CAFE."""
    text = as_column(text)
    upper = F.upper(text)
    unaccented = _translate(upper, _build_fold_table())
    for ligature, letters in _LIGATURES.items():
        unaccented = replace(unaccented, lit(ligature), lit(letters))
    is_ascii = octet_length(text) == length(text)
    return when(is_ascii, upper).otherwise(unaccented)


def fold_sql(text: str) -> str:
    """Build the SQL equivalent of ``fold`` for the given SQL expression."""
    literals = [
        f"CAST(X'{arg.encode().hex()}' AS STRING)"
        for arg in _translate_args(_build_fold_table())
    ]
    unaccented = f"translate(upper({text}), {', '.join(literals)})"
    for ligature, letters in _LIGATURES.items():
        unaccented = f"replace({unaccented}, '{ligature}', '{letters}')"
    return f"if(octet_length({text}) = length({text}), upper({text}), {unaccented})"


def like_folded(text: ColumnOrName, pattern: str) -> Column:
    """Apply SQL ``LIKE``, ignoring case and accents in both the text and the pattern."""
    return like(fold(text), fold(lit(pattern)))


def collate_unicode(text: ColumnOrName) -> Column:
    """Apply the Unicode collation, which handles any script but is expensive to sort or group."""
    return collate(as_column(text), COLLATION)


def letter_position(text: ColumnOrName, letter: str) -> Column:
    """Return the first 1-based code point index of ``letter`` (any case or accent), or 0."""
    base = _base_letter(letter)
    if len(base) != 1:
        raise ValueError(f"expected a single letter, got {letter!r}")
    characters = map(chr, chain(range(0x80), *_FOLDED_BLOCKS))
    variants = {
        letter,
        letter.lower(),
        *(c for c in characters if _base_letter(c) == base),
    }
    return instr(
        _translate(as_column(text), dict.fromkeys(sorted(variants), base)), base
    )


def full_name(
    first: ColumnOrName = "first_name", last: ColumnOrName = "last_name"
) -> Column:
    """Concatenate the first and last name with a space; return null if either is null."""
    return concat(first, lit(" "), last)


def words(text: ColumnOrName) -> Column:
    """Split text into folded alphanumeric tokens; return an empty array for null."""
    return regexp_extract_all(
        coalesce(fold(text), lit("")), lit(r"[\p{L}\p{M}\p{N}]+"), 0
    )
