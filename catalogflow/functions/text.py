"""Text column expressions: whitespace stripping, missing-value tokens, tags, formats."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from catalogflow.constants import NA_TOKENS, NULL_KEYWORD_TEXT, TAG_SEP, WHITESPACE


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing characters of the 29-code-point whitespace set.

    Inner whitespace and other characters (the zero-width space included) stay;
    null stays null.  Stripping is idempotent.
    """
    return F.btrim(_col(c), F.lit(WHITESPACE))


def na_to_null(c: Column | str) -> Column:
    """Null when the whole value is '' or one of the missing-value tokens (case-sensitive)."""
    col = _col(c)
    return F.when(~col.isin(*NA_TOKENS), col)


def collapse_ws(c: Column | str) -> Column:
    """Strip outer whitespace and collapse inner runs of it to one space."""
    cls = "[" + "".join(f"\\x{{{ord(ch):x}}}" for ch in WHITESPACE) + "]+"
    return F.regexp_replace(strip_ws(c), cls, " ")


def join_keywords(keywords: Column | str) -> Column:
    """Join a keyword array into one tag string.

    Each element is stripped; a null element becomes the text ``None``; empty
    elements, repeats and order are kept; pipes inside a keyword are not
    escaped.  A null or empty array gives null.
    """
    k = _col(keywords)
    joined = F.array_join(
        F.transform(k, lambda x: F.coalesce(strip_ws(x), F.lit(NULL_KEYWORD_TEXT))),
        TAG_SEP,
    )
    return F.when(F.size(k) > 0, joined)


def split_tags(tags: Column | str) -> Column:
    """Split a joined tag string on the literal separator, keeping empty pieces."""
    return F.split(_col(tags), re.escape(TAG_SEP), -1)


def clean_tag_pieces(tags: Column | str) -> Column:
    """Stripped, non-empty tags of a joined tag string, in order, repeats kept."""
    return F.filter(F.transform(split_tags(tags), strip_ws), lambda t: t != F.lit(""))


def normalise_format(fmt: Column | str) -> Column:
    """Normalise a declared resource format.

    Strip outer whitespace; a value holding '/' keeps the part after its last
    '/'; upper-case the result.  Null or '' becomes ``UNKNOWN``.
    """
    s = strip_ws(fmt)
    tail = F.when(s.contains("/"), F.substring_index(s, "/", -1)).otherwise(s)
    up = F.upper(tail)
    return F.when(up.isNull() | (up == F.lit("")), F.lit("UNKNOWN")).otherwise(up)


def word_set(text: Column | str) -> Column:
    """Distinct lower-cased words, split on runs of non-letter, non-digit characters."""
    words = F.split(F.lower(_col(text)), r"[^\p{L}\p{N}]+", -1)
    return F.array_distinct(F.filter(words, lambda w: w != F.lit("")))
