"""Tokenization, stop word removal and n-gram extraction for review text."""

import re
from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Words too frequent in reviews to be useful features.
STOP_WORDS = tuple("""
    with been him at am but not so for a of the and to in is very i my on it was as he his her
    you your we are have she had they us this hello hi over that me
    """.split())

# Token delimiters: punctuation marks and ASCII whitespace.
_SEPARATORS = r";,.!*?~+'\s"
# Two or more consecutive letters, digits or underscores.
_WORD = r"[\p{L}\p{N}_]{2,}"


def split_pieces(text: Column) -> Column:
    """Lowercase and split on each delimiter plus any trailing whitespace, keeping empty tokens."""
    return F.split(F.lower(text), rf"[{_SEPARATORS}]\s*")


def has_min_tokens(text: Column, min_tokens: int) -> Column:
    """Check if `split_pieces` would return at least ``min_tokens`` tokens, without splitting."""
    return text.rlike(
        rf"\A(?:[^{_SEPARATORS}]*+[{_SEPARATORS}]\s*+){{{max(min_tokens - 1, 0)}}}"
    )


def split_on_whitespace(text: Column) -> Column:
    """Lowercase and split on whitespace only, leaving punctuation attached."""
    return F.split(F.lower(text), r"\s+")


def drop_stop_words(tokens: Column, stop_words: Sequence[str] = STOP_WORDS) -> Column:
    """Remove stop words and empty tokens, preserving order and duplicates."""
    return F.filter(tokens, lambda token: ~token.isin("", *stop_words))


def content_words(text: Column, stop_words: Sequence[str] = STOP_WORDS) -> Column:
    """Extract lowercased words of two or more characters, excluding stop words."""
    return drop_stop_words(
        F.regexp_extract_all(F.lower(text), F.lit(_WORD), 0), stop_words
    )


def ngrams(words: Column, max_n: int) -> Column:
    """Return all word n-grams of length 1 to ``max_n`` as space-separated strings."""
    grams = [words]
    for n in range(2, max_n + 1):
        next_words = F.slice(words, n, F.size(words))
        grams.append(
            F.zip_with(grams[-1], next_words, lambda a, b: F.concat(a, F.lit(" "), b))
        )
    return F.array_compact(F.concat(*grams))


def contains_any(text: Column, substrings: Iterable[str]) -> Column:
    """Check if the text contains any of the substrings, ignoring case and word boundaries."""
    pattern = "|".join(re.escape(substring.lower()) for substring in substrings)
    return F.lower(text).rlike(pattern or "(?!)")


def ascii_only(text: Column) -> Column:
    """Remove non-ASCII characters (above U+007F)."""
    return F.regexp_replace(text, r"[^\x00-\x7F]+", "")
