"""Unicode-aware whitespace handling, lower-casing and tokenization as Column expressions.

Spark's ``trim`` removes only ASCII spaces and its regex classes are ASCII unless
``(?U)`` is set, and even then U+001C..U+001F are missing.  These helpers use one
explicit character class so that strip, collapse and token splitting agree with
each other and with the record rules.
"""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Characters with the Unicode White_Space property, plus U+001C..U+001F
# (the information separators that Python's str.strip also removes).
WS_CHARS = "".join(map(chr, [*range(0x9, 0xE), *range(0x1C, 0x21), 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]))
# The same characters in a pattern. It must begin with UNICODE, under which \s is a single test, unlike a list of ranges.
UNICODE = "(?U)"
WS = r"[\s\x1C-\x1F]"
NON_WS = r"[^\s\x1C-\x1F]"


def strip(c: Column) -> Column:
    """Remove whitespace at both ends; null stays null."""
    return F.btrim(c, F.lit(WS_CHARS))


def collapse(c: Column) -> Column:
    """Strip, then replace every inner whitespace run with one ASCII space."""
    return F.regexp_replace(strip(c), UNICODE + WS + "+", " ")


def lower_unicode(c: Column) -> Column:
    """Default Unicode lower-casing without the final-sigma context rule."""
    return F.lower(F.replace(c, F.lit("Σ"), F.lit("σ")))


def tokens(c: Column) -> Column:
    """Lower-case, then cut into maximal runs of non-whitespace (punctuation stays attached)."""
    return F.regexp_extract_all(lower_unicode(c), F.lit(UNICODE + NON_WS + "+"), 0)


def decompose(c: Column) -> Column:
    """Canonical decomposition (NFD), which Spark has no function for: one vectorized call per Arrow batch."""

    def nfd(values: pa.Array) -> pa.Array:
        return pc.utf8_normalize(values, form="NFD")

    return F.arrow_udf(nfd, T.StringType())(c)


def compared_form(c: Column) -> Column:
    """What is left of a text when case, padding, vowel marks, hamza on a letter, invisible marks and tatweel don't count."""
    bare = F.regexp_replace(decompose(c), r"[\p{Mn}\p{Cf}\u0640]+", "")
    return collapse(lower_unicode(bare))
