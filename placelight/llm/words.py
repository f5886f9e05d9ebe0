"""Column expressions for word tokenization, with words delimited by ASCII whitespace."""

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty(text: Column | str) -> Column:
    """Replace null text with an empty string."""
    return F.coalesce(text, F.lit(""))


def sanitize_utf8(text: Column | str) -> Column:
    """Replace invalid UTF-8 bytes with U+FFFD so that Python can decode the text."""
    return F.make_valid_utf8(text)


def extract_words(text: Column | str) -> Column:
    """Return the words of a text in order, or an empty array for null."""
    return F.regexp_extract_all(text_or_empty(text), F.lit(WORD_PATTERN), 0)


def word_count(text: Column | str) -> Column:
    """Return the number of words in a text, or 0 for null."""
    return F.size(extract_words(text)).cast("long")
