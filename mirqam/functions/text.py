"""Column expressions for text normalization, tokenization and n-grams."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    coalesce,
    collate,
    concat,
    concat_ws,
    get,
    length,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    sequence,
    size,
    split,
    substring,
    when,
)

from mirqam.functions.lexicon import (
    ARABIC_LETTERS,
    DIACRITICS,
    WHITE_SPACE,
    WORD_CHARACTERS,
)

_NON_WHITESPACE = f"[^{WHITE_SPACE}]"
_WORD = f"[{WORD_CHARACTERS}]"
_PUNCTUATION = f"[^{WORD_CHARACTERS}{WHITE_SPACE}]"

# The leading space and the first alternative are only optimizations: they avoid one failed match
# per word, and a letter range is cheaper to test than a Unicode category.
_RAW_WORD = f" ?([{ARABIC_LETTERS}]+{_NON_WHITESPACE}*|{_NON_WHITESPACE}+)"
_TOKEN = f" ?([{ARABIC_LETTERS}]+{_WORD}*|{_WORD}+|{_PUNCTUATION}+)"
_TRIMMED_TEXT = f"(?s){_NON_WHITESPACE}(?:.*{_NON_WHITESPACE})?"
_INTEGER = r"\A[+-]?[0-9]+\z"


def null_to_empty(text: Column | str) -> Column:
    """Replace null with the empty string."""
    return coalesce(text, lit(""))


def strip_diacritics(text: Column | str) -> Column:
    """Remove short vowels, nunation, shadda and sukun; null becomes ``''``."""
    return array_join(split(null_to_empty(text), f"[{DIACRITICS}]"), "")


def lower_case(text: Column | str) -> Column:
    """Lowercase the text using Unicode rules; plain ``lower`` depends on the JVM locale."""
    return collate(lower(collate(text, "UNICODE")), "UTF8_BINARY")


def trim_whitespace(text: Column | str) -> Column:
    """Strip all leading and trailing whitespace; ``trim`` removes only spaces."""
    return regexp_extract(text, _TRIMMED_TEXT, 0)


def strict_integer(text: Column) -> Column:
    """Parse an optional sign and ASCII digits as a 64-bit integer, or return null if invalid."""
    return when(text.rlike(_INTEGER), text.try_cast("bigint"))


def raw_words(text: Column | str) -> Column:
    """Split the text on whitespace, leaving punctuation and diacritics attached."""
    return regexp_extract_all(null_to_empty(text), lit(_RAW_WORD), 1)


def has_raw_word(text: Column | str) -> Column:
    """Check whether ``raw_words`` would return any words, stopping at the first match."""
    return null_to_empty(text).rlike(_NON_WHITESPACE)


def tokenize(text: Column | str) -> Column:
    """Split the text into runs of word characters and runs of punctuation, in order.

    Diacritics are removed first because they are not word characters and would split words.
    """
    return regexp_extract_all(strip_diacritics(text), lit(_TOKEN), 1)


def has_token(text: Column | str) -> Column:
    """Check whether ``tokenize`` would return any tokens, stopping at the first match."""
    return null_to_empty(text).rlike(f"[^{WHITE_SPACE}{DIACRITICS}]")


def is_word_token(token: Column) -> Column:
    """Check whether a token consists of word characters rather than punctuation."""
    return token.rlike(f"^{_WORD}")


def drop_stop_words(tokens: Column, stop_words: Sequence[str]) -> Column:
    """Remove tokens that exactly match a stop word, preserving order and duplicates."""
    return F.filter(tokens, lambda token: ~token.isin(list(stop_words)))


def split_on_spaces(text: Column | str) -> Column:
    """Split on plain spaces and drop empty strings, e.g. to get the words of a cleaned text."""
    return array_remove(split(null_to_empty(text), " "), "")


def ngram_starts(words: Column, n: int) -> Column:
    """Return the zero-based start index of each n-gram, or null if there are none."""
    return when(size(words) >= n, sequence(lit(0), size(words) - n))


def ngram_at(words: Column, start: Column, n: int) -> Column:
    """Return the ``n`` words from index ``start``, joined by single spaces."""
    return concat_ws(" ", *[get(words, start + offset) for offset in range(n)])


def truncate_text(text: Column, width: int) -> Column:
    """Truncate text longer than ``width`` for display, ending it with ``...`` within that width."""
    truncated = concat(substring(text, 1, width - 3), lit("..."))
    return when(length(text) > width, truncated).otherwise(text)
