"""Full-affix stemmer that strips stacked clitics only in combinations that are valid in Arabic.

A written word is ``conjunction + proclitics + stem + ending + pronoun``. The prefixes constrain
which suffixes are valid:

* the article excludes a possessive pronoun and every verb ending;
* a preposition governs the genitive, so it excludes the nominative dual and plural;
* a verb's person marker allows only the endings that agree with it, and no noun ending;
* ت, ن and أ also begin many nouns, so they count as person markers only after the future
  particle or before an ending that singular nouns do not have;
* some endings change before a pronoun: the feminine ة becomes ت, duals and plurals lose their
  ن, and وا loses its alif.

Each valid combination is an ``_AffixPattern``. No dictionary is used, so a stem that merely begins
or ends like an affix can still be over-stemmed; minimum stem lengths keep that rare.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import array, length, reduce, regexp_replace, transform, when

from mirqam.functions.lexicon import ARABIC_LETTERS, ATTACHED_PRONOUNS

# The feminine ending marks a noun and is never part of a stem.
_STEM_LETTER = f"[{ARABIC_LETTERS}&&[^ة]]"


def _one_of(*alternatives: str) -> str:
    return f"(?:{'|'.join(alternatives)})"


def _optional(*alternatives: str) -> str:
    return f"{_one_of(*alternatives)}?"


class _AffixPattern(NamedTuple):
    """Regex fragments for a stem and its allowed prefixes and suffixes."""

    before: str
    stem: str
    after: str

    def pattern(self) -> str:
        return f"{self.before}({self.stem}){self.after}"


def _min_length_stem(min_length: int) -> str:
    return f"{_STEM_LETTER}{{{min_length},}}?"


# After only three letters, ان and ون are usually part of the noun, as in عنوان and قانون.
# This also applies after ب and ل, unless they begin a participle, as in باحثون.
_NOUN_STEM = _one_of(rf"{_STEM_LETTER}{{3}}(?!(?:ان|ون)\z)", _min_length_stem(4))
_NO_PREPOSITION_LOOKAHEAD = rf"(?![بل](?!ا){_STEM_LETTER}{{3}}(?:ان|ون)\z)"
_TWO_LETTER_STEM = rf"{_STEM_LETTER}{{2}}(?=ة?\z)"

_CONJUNCTION = _optional("و", "ف")
_ARTICLE = "ال"
_PREPOSITION = _one_of("ب", "ك", "ل")
_PREPOSITION_AND_ARTICLE = _one_of("بال", "كال", "لل")
_FUTURE = "س"
_FUTURE_OR_PURPOSE = _optional(_FUTURE, "ل")

_POSSESSIVE = _one_of("ي", *ATTACHED_PRONOUNS)
_OBJECT = _one_of("ني", *ATTACHED_PRONOUNS)

# Word-final noun endings, and their bound forms before a pronoun.
_RELATIVE_ADJECTIVE = _optional("ي")
_GENITIVE = ("ة", "ات", "ين", "تين")
_GENITIVE_BOUND = ("ت", "ات", "ي", "تي")
_NOMINATIVE = ("ان", "تان", "ون")
_NOMINATIVE_BOUND = ("ا", "تا", "و")
_INDEFINITE_ACCUSATIVE = ("ا",)


def _noun_ending(final_forms: Sequence[str], bound_forms: Sequence[str] = ()) -> str:
    possessive_forms = [_optional(*bound_forms) + _POSSESSIVE] if bound_forms else []
    return _RELATIVE_ADJECTIVE + _optional(*final_forms, *possessive_forms)


def _verb_ending(*endings: str) -> str:
    bound_forms = [{"وا": "و", "تم": "تمو"}.get(ending, ending) for ending in endings]
    return _optional(*endings, _optional(*bound_forms) + _OBJECT)


_ANY_NOUN_ENDING = _noun_ending(
    _GENITIVE + _NOMINATIVE + _INDEFINITE_ACCUSATIVE,
    _GENITIVE_BOUND + _NOMINATIVE_BOUND,
)
_PAST_TENSE_ENDING = _verb_ending("ت", "نا", "تما", "تم", "تن", "ا", "تا", "وا")
_SECOND_PERSON_ENDING = _verb_ending("ين", "ي", "ان", "ا", "ون", "وا", "ن")
_UNAMBIGUOUS_VERB_ENDING = _one_of("وا", _one_of("ين", "ان", "ون") + _optional(_OBJECT))

# Within each group, the first matching pattern is used.
_DEFINITE_STEM = _one_of(_TWO_LETTER_STEM, _NOUN_STEM)
_DEFINITE_PATTERNS = (
    _AffixPattern(_ARTICLE, _DEFINITE_STEM, _noun_ending(_GENITIVE + _NOMINATIVE)),
    _AffixPattern(_PREPOSITION_AND_ARTICLE, _DEFINITE_STEM, _noun_ending(_GENITIVE)),
)
_UNMARKED_PATTERNS = (
    _AffixPattern(
        _NO_PREPOSITION_LOOKAHEAD,
        _NOUN_STEM,
        _one_of(_ANY_NOUN_ENDING, _PAST_TENSE_ENDING),
    ),
    _AffixPattern(r"\A", _TWO_LETTER_STEM, "ة"),
)
_MARKED_PATTERNS = (
    _AffixPattern(
        _FUTURE_OR_PURPOSE + "ي",
        _min_length_stem(3),
        _verb_ending("ان", "ا", "ون", "وا", "ن"),
    ),
    _AffixPattern(_FUTURE + "ت", _min_length_stem(3), _SECOND_PERSON_ENDING),
    _AffixPattern(
        _FUTURE_OR_PURPOSE + "ت", _min_length_stem(3), _UNAMBIGUOUS_VERB_ENDING
    ),
    _AffixPattern(_FUTURE + _one_of("أ", "ن"), _min_length_stem(3), _optional(_OBJECT)),
    _AffixPattern(
        _PREPOSITION, _min_length_stem(4), _noun_ending(_GENITIVE, _GENITIVE_BOUND)
    ),
)
_HAS_ARTICLE = f"^{_CONJUNCTION}{_one_of(_ARTICLE, _PREPOSITION_AND_ARTICLE)}[{ARABIC_LETTERS}]{{2}}"


def full_affix_stems(tokens: Column) -> Column:
    """Stem an array of tokens. Tokens that are not entirely Arabic letters are left unchanged.

    A word with the article is treated as a noun. Any other word is parsed both with and without a
    preposition or person marker, and the shorter stem is used; ties go to the unmarked parse.
    """
    return transform(tokens, _stem)


def _stem(token: Column) -> Column:
    shortest_stem = reduce(
        array(_extract_stem(token, _MARKED_PATTERNS)),
        _extract_stem(token, _UNMARKED_PATTERNS),
        lambda acc, stem: when(length(stem) < length(acc), stem).otherwise(acc),
    )
    definite_stem = _extract_stem(token, _DEFINITE_PATTERNS)
    return when(token.rlike(_HAS_ARTICLE), definite_stem).otherwise(shortest_stem)


def _extract_stem(token: Column, rules: Sequence[_AffixPattern]) -> Column:
    """Return the stem captured by the first matching pattern, or the token if none matches."""
    pattern = rf"\A{_CONJUNCTION}{_one_of(*(rule.pattern() for rule in rules))}\z"
    captured_stem = "".join(f"${group}" for group in range(1, len(rules) + 1))
    return regexp_replace(token, pattern, captured_stem)
