"""Column expressions for strings."""

import string
import unicodedata
from functools import cache

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    length,
    lit,
    lower,
    octet_length,
    regexp_count,
    regexp_replace,
    regexp_substr,
    replace,
    translate,
    when,
)

# Matches a run of characters other than Unicode whitespace and the separators U+001C to U+001F.
# Listing printable ASCII first is redundant, but skips the Unicode lookup for most characters.
_TOKEN_PATTERN = r"(?U)[!-~[^\s\x1c-\x1f]]+"

# ASCII replacements used in slugs for letters that have no accent to strip.
_TRANSLITERATIONS = {"æ": "ae", "œ": "oe", "ø": "o", "ß": "ss"}

_COMBINING_MARKS = "".join(map(chr, range(0x0300, 0x0370)))
_LATIN_BLOCKS = range(0x00C0, 0x1F00)


@cache
def _build_unaccent_map() -> dict[str, str]:
    """Map each accented lowercase Latin letter to its base letter."""
    base_letters = {*string.ascii_lowercase, *_TRANSLITERATIONS}
    stripped = {
        letter: unicodedata.normalize("NFD", letter).rstrip(_COMBINING_MARKS)
        for letter in map(chr, _LATIN_BLOCKS)
    }
    return {
        letter: base
        for letter, base in stripped.items()
        if base != letter and base in base_letters
    }


def slug_key(name: Column) -> Column:
    """Convert a name to a lowercase ASCII slug: ``10,000 Bées`` becomes ``10000-bees``.

    Returns the empty string if the name has no Latin letters or digits.
    """
    unaccent_map = _build_unaccent_map()
    lowered = lower(name)
    # translate deletes characters that have no replacement, in this case the combining marks.
    normalized = translate(
        lowered,
        "".join(unaccent_map) + _COMBINING_MARKS,
        "".join(unaccent_map.values()),
    )
    for letter, replacement in _TRANSLITERATIONS.items():
        normalized = replace(normalized, lit(letter), lit(replacement))
    normalized = regexp_replace(normalized, "(?<=[0-9]),(?=[0-9])", "")
    # Fast path: most names are ASCII without a comma and can skip normalization.
    is_plain_ascii = (octet_length(name) == length(name)) & ~name.contains(",")
    text = when(is_plain_ascii, lowered).otherwise(normalized)
    return btrim(regexp_replace(text, "[^a-z0-9]+", "-"), lit("-"))


def token_count(text: Column) -> Column:
    """Count whitespace-delimited tokens, returning 0 for an empty string."""
    return regexp_count(text, lit(_TOKEN_PATTERN)).cast("bigint")


def first_token(text: Column) -> Column:
    """Return the first whitespace-delimited token, or null if there is none."""
    return regexp_substr(text, lit(_TOKEN_PATTERN))


def contains_pattern(text: Column, pattern: str) -> Column:
    """Return whether the regex matches anywhere in the text; false for null."""
    return coalesce(text.rlike(pattern), lit(False))


def coalesce_non_blank(
    preferred: Column, fallback: Column, blank: str | float
) -> Column:
    """Return ``preferred``, or ``fallback`` if it is null or equals ``blank``."""
    return when(preferred != blank, preferred).otherwise(fallback)
