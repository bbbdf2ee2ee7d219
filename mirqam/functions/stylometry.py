"""Rule-based style measures for raw Arabic text.

Words are whitespace-delimited. Punctuation stays attached and can prevent an affix match.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    floor,
    get,
    length,
    octet_length,
    regexp_replace,
    size,
    split,
    struct,
    substring,
    transform,
    when,
)

from mirqam.functions import lexicon
from mirqam.functions.expressions import any_of, bind, ratio_or_zero
from mirqam.functions.text import null_to_empty, raw_words

LETTER_RATIO = "f2_letters_chars_ratio"
SYLLABLES_PER_WORD = "f23_avg_syllables"
PROPER_NOUNS = "f44_proper_nouns"
ACCUSATIVES = "f65_accusatives"
LEXICAL_DENSITY = "f86_lexical_density"
FORMALITY = "f107_formality_score"

# Data type of each measure in a stored feature table.
STORED_TYPES = {
    LETTER_RATIO: "float",
    SYLLABLES_PER_WORD: "float",
    PROPER_NOUNS: "int",
    ACCUSATIVES: "int",
    LEXICAL_DENSITY: "float",
    FORMALITY: "float",
}
STYLE_MEASURES = tuple(STORED_TYPES)

_NOUNS_PER_PROPER_NOUN = 10
_BYTES_PER_ARABIC_LETTER = 2


def is_noun(word: Column) -> Column:
    """Check whether the word has a noun prefix or suffix. It may also match as a verb."""
    return _has_affix(word, lexicon.NOUN_PREFIXES, lexicon.NOUN_SUFFIXES)


def is_verb(word: Column) -> Column:
    """Check whether the word has a verb prefix or suffix. It may also match as a noun."""
    return _has_affix(word, lexicon.VERB_PREFIXES, lexicon.VERB_SUFFIXES)


def style_measures(
    text: Column | str, measures: Sequence[str] = STYLE_MEASURES
) -> Column:
    """Return the selected measures as a struct of doubles, all 0 for a text without words.

    * letter ratio: Arabic letters per character, including whitespace;
    * syllables per word: one per vowel letter, with a minimum of one per word;
    * proper nouns: estimated as one for every ten nouns;
    * accusatives: fathatan marks between two word characters;
    * lexical density: the fraction of words that are nouns or verbs;
    * formality: 50 plus the percentage of nouns minus the percentage of verbs.
    """
    text = null_to_empty(text)
    word_stats = bind(raw_words(text), _aggregate_word_stats)
    return bind(word_stats, lambda stats: _compute_measures(text, stats, measures))


def _has_affix(
    word: Column, prefixes: Sequence[str], suffixes: Sequence[str]
) -> Column:
    return any_of([*map(word.startswith, prefixes), *map(word.endswith, suffixes)])


def _lacks_vowel(word: Column) -> Column:
    return ~any_of(map(word.contains, lexicon.VOWEL_LETTERS))


def _aggregate_word_stats(words: Column) -> Column:
    return struct(
        size(words).alias("words"),
        size(F.filter(words, is_noun)).alias("nouns"),
        F.filter(words, is_verb).alias("verb_words"),
        size(F.filter(words, _lacks_vowel)).alias("vowelless"),
    )


def _compute_measures(text: Column, stats: Column, measures: Sequence[str]) -> Column:
    words = stats["words"]
    nouns = stats["nouns"]
    verbs = size(stats["verb_words"])
    content_words = nouns + verbs - size(F.filter(stats["verb_words"], is_noun))
    syllables = _count_arabic(text, lexicon.VOWEL_RANGES) + stats["vowelless"]
    letters = _count_arabic(text, lexicon.ARABIC_LETTERS)
    values = {
        LETTER_RATIO: ratio_or_zero(letters, length(text)),
        SYLLABLES_PER_WORD: ratio_or_zero(syllables, words),
        PROPER_NOUNS: floor(nouns / _NOUNS_PER_PROPER_NOUN),
        ACCUSATIVES: _count_inner_fathatans(text),
        LEXICAL_DENSITY: ratio_or_zero(content_words, words),
        FORMALITY: when(words > 0, (nouns - verbs) / words * 100 + 50).otherwise(0),
    }
    return struct(*[values[name].cast("double").alias(name) for name in measures])


def _count_inner_fathatans(text: Column) -> Column:
    """Count word-internal fathatans by splitting on them and checking the adjacent characters."""

    def get_boundary_pairs(parts: Column) -> Column:
        def get_adjacent_chars(part: Column, index: Column) -> Column:
            return concat(
                substring(part, -1, 1), substring(get(parts, index + 1), 1, 1)
            )

        return transform(parts, get_adjacent_chars)

    pairs = bind(split(text, lexicon.FATHATAN), get_boundary_pairs)
    return size(
        F.filter(pairs, lambda pair: pair.rlike(f"[{lexicon.WORD_CHARACTERS}]{{2}}"))
    )


def _count_arabic(text: Column, character_class: str) -> Column:
    """Count matching letters by removing them; ``regexp_count`` allocates a string per match."""
    remainder = regexp_replace(text, f"[{character_class}]+", "")
    return (octet_length(text) - octet_length(remainder)) / _BYTES_PER_ARABIC_LETTER
