"""Text expressions with Unicode-aware whitespace handling, including no-break spaces."""

import re
import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters with the Unicode White_Space property.
WHITESPACE_CHARS = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

_WHITESPACE_PATTERN = r"\p{IsWhite_Space}+"
_WORD_PATTERN = r"\P{IsWhite_Space}+"
_URL_PATTERN = rf"(?:https?://|www\.){_WORD_PATTERN}"
_HTML_TAG_PATTERN = r"<[^>]++>"
# Split on spaces and ASCII punctuation, except apostrophes. Listing the characters instead of
# using ranges lets Java match them by table lookup, which is many times faster.
_WORD_DELIMITER_PATTERN = (
    "[" + re.escape(" " + string.punctuation.replace("'", "")) + "]+"
)


def strip(text: Column | str, characters: str = WHITESPACE_CHARS) -> Column:
    return F.btrim(text, F.lit(characters))


def is_blank(text: Column | str) -> Column:
    """Return true for null, empty or whitespace-only text."""
    return F.coalesce(strip(text) == "", F.lit(True))


def regexp_extract_or_null(text: Column | str, pattern: str, group: int = 0) -> Column:
    """Extract a group from the first match of ``pattern``, or null if there is no match or the group is empty."""
    return F.nullif(F.regexp_extract(text, pattern, group), F.lit(""))


def first_word(text: Column | str) -> Column:
    return regexp_extract_or_null(text, _WORD_PATTERN)


def words(text: Column | str) -> Column:
    """Split text on whitespace."""
    return F.regexp_extract_all(text, F.lit(_WORD_PATTERN), 0)


def word_count(text: Column | str) -> Column:
    return F.regexp_count(text, F.lit(_WORD_PATTERN))


def lower(text: Column | str) -> Column:
    """Lowercase using Unicode rules. Spark's default ``lower`` uses the JVM locale, so "I" may become a dotless i."""
    return F.lower(F.collate(text, "UNICODE")).cast("string")


def normalize(text: Column | str) -> Column:
    """Remove URLs, then HTML tags, then lowercase and collapse whitespace.

    Punctuation and stop words are kept because negations carry sentiment.
    """
    cleaned = F.regexp_replace(
        F.regexp_replace(text, _URL_PATTERN, " "), _HTML_TAG_PATTERN, " "
    )
    return F.trim(F.regexp_replace(lower(cleaned), _WHITESPACE_PATTERN, " "))


def tokens(normalized: Column | str) -> Column:
    """Split normalized text into vocabulary tokens, preserving their order."""
    return F.array_remove(F.split(normalized, _WORD_DELIMITER_PATTERN), "")
