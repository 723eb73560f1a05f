"""Text measures on captions.

Captions are kept exactly as posted.  A caption is *blank* when it is NULL or
holds nothing but U+0020 spaces; other whitespace (tab, newline, no-break space)
counts as content, as it does in the warehouse's cleaning rule.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII whitespace as the word splitter understands it:
# space, tab, newline, vertical tab, form feed, carriage return.
ASCII_WHITESPACE_RUN = "[ \\t\\n\\x0B\\f\\r]+"

# Code point ranges used to tell writing systems apart.
ETHIOPIC_PATTERN = "[\\x{1200}-\\x{139F}]"
LATIN_PATTERN = "[A-Za-z\\x{00C0}-\\x{00D6}\\x{00D8}-\\x{00F6}\\x{00F8}-\\x{024F}]"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(text) -> Column:
    """Strip U+0020 only, at both ends."""
    return F.btrim(_col(text), F.lit(" "))


def has_text(text) -> Column:
    """True when the caption is not NULL and not empty after stripping U+0020."""
    t = _col(text)
    return t.isNotNull() & (F.length(trim_spaces(t)) > 0)


def character_count(text) -> Column:
    """Unicode code points of the untrimmed caption."""
    return F.length(_col(text))


def word_count(text) -> Column:
    """Pieces of the space-trimmed caption split at ASCII whitespace runs.

    Empty pieces at either end count, so ``"a b\\n"`` has 3 and ``"\\n"`` has 2.
    """
    return F.size(F.split(trim_spaces(text), ASCII_WHITESPACE_RUN, -1))


def words(text) -> Column:
    """Non-empty pieces of the caption split at ASCII whitespace runs."""
    return F.filter(F.split(_col(text), ASCII_WHITESPACE_RUN, -1), lambda w: F.length(w) > 0)


def script_class(text) -> Column:
    """'ethiopic', 'latin', 'mixed' or 'other' by the scripts the caption uses."""
    t = _col(text)
    eth = t.rlike(ETHIOPIC_PATTERN)
    lat = t.rlike(LATIN_PATTERN)
    return (
        F.when(eth & lat, "mixed")
        .when(eth, "ethiopic")
        .when(lat, "latin")
        .otherwise("other")
    )


def length_bucket(count) -> Column:
    """Caption length band by character count."""
    n = _col(count)
    return (
        F.when(n < 50, "1-49")
        .when(n < 200, "50-199")
        .when(n < 1000, "200-999")
        .otherwise("1000+")
    )
