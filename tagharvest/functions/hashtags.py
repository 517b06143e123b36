"""Hashtag and keyword expressions.

A hashtag is a '#' (U+0023 only) at the start of the text or right after a character that is
not a Unicode letter, mark, digit or underscore, followed by the longest run of letters, marks,
digits and underscores.  The run, upper-cased with full Unicode rules, is the tag.  No Unicode
normalization is applied, so composed and decomposed spellings are different tags.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_CLASS = r"[\p{L}\p{M}\p{N}_]"
# A '#' not preceded by a word character, then the tag body.  The pattern starts with the
# literal '#' and looks behind it afterwards, so positions without a '#' fail at once.
HASHTAG_PATTERN = r"#(?<!" + WORD_CLASS + r"#)(" + WORD_CLASS + r"+)"
# A normalized keyword: one or more word characters only.
KEYWORD_PATTERN = r"^" + WORD_CLASS + r"+\z"


def normalize_keyword(keyword: str) -> str:
    """Trim, drop one leading '#', upper-case; an empty result is an error."""
    if keyword is None:
        raise ValueError("keyword is required")
    k = keyword.strip()
    if k.startswith("#"):
        k = k[1:]
    k = k.upper()
    if not k:
        raise ValueError(f"empty keyword: {keyword!r}")
    return k


def normalize_keyword_col(keyword: Column) -> Column:
    """Column form of :func:`normalize_keyword`; null stays null, '' stays ''."""
    trimmed = F.regexp_replace(keyword, r"^[\s\p{Z}]+|[\s\p{Z}]+$", "")
    no_hash = F.when(trimmed.startswith("#"), F.substring(trimmed, 2, 1 << 30)).otherwise(trimmed)
    return F.upper(no_hash)


def is_word_token(value: Column) -> Column:
    """True when the string is non-empty and made only of letters, marks, digits and '_'."""
    return value.rlike(KEYWORD_PATTERN)


def hashtags(text: Column) -> Column:
    """Array of the upper-cased hashtags written in ``text`` (repeats kept; null for null)."""
    return F.transform(F.regexp_extract_all(text, F.lit(HASHTAG_PATTERN), 1), lambda t: F.upper(t))


def hashtag_set(text: Column) -> Column:
    """Distinct upper-cased hashtags of ``text``."""
    return F.array_distinct(hashtags(text))


def keyword_array(keywords: Iterable[str]) -> Column:
    return F.array(*[F.lit(normalize_keyword(k)) for k in keywords])


def matched_keywords(text: Column, keywords: Iterable[str]) -> Column:
    """Distinct keywords among the hashtags of ``text``; an empty array when none match."""
    return F.coalesce(F.array_intersect(hashtags(text), keyword_array(keywords)), F.array().cast("array<string>"))


def has_hashtag(text: Column, keyword: str) -> Column:
    """True when ``keyword`` (normalized) is one of the hashtags of ``text``; null text is false."""
    return F.coalesce(F.array_contains(hashtags(text), F.lit(normalize_keyword(keyword))), F.lit(False))
