"""Light stemmer that strips at most one prefix and one suffix from each token."""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import concat_ws, lit, regexp_extract_all

from mirqam.functions.lexicon import LIGHT_PREFIXES, LIGHT_SUFFIXES

# A non-greedy match of at least two characters, or a whole single-character token.
_STEM = "([^ ]{2,}?|(?<![^ ])[^ ])"


def light_stems(
    tokens: Column,
    prefixes: Sequence[str] = LIGHT_PREFIXES,
    suffixes: Sequence[str] = LIGHT_SUFFIXES,
) -> Column:
    """Stem an array of tokens.

    Strips the longest prefix that leaves at least two characters, then does the same for the
    suffix. One regex pass over the joined tokens takes half the time of a per-element function,
    which Spark would have to interpret.
    """
    pattern = f"{_build_affix_regex(prefixes)}{_STEM}{_build_affix_regex(suffixes)} "
    return regexp_extract_all(concat_ws(" ", tokens, lit("")), lit(pattern), 1)


def _build_affix_regex(affixes: Sequence[str]) -> str:
    longest_first = sorted(affixes, key=len, reverse=True)
    return f"(?:{'|'.join(map(re.escape, longest_first))})?"
