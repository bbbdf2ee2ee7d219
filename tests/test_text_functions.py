import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array, col, struct

from mirqam.functions import lexicon, text
from mirqam.functions.morphology import full_affix_stems
from mirqam.functions.stemming import light_stems
from mirqam.functions.stylometry import style_measures
from mirqam.sources.tables import create_small_dataframe
from tests import brute_force
from tests.awkward_data import TEXTS

# Random strings built from these fragments contain many affixes, diacritics and unusual whitespace.
TEXT_FRAGMENTS = [
    *lexicon.LIGHT_PREFIXES,
    *lexicon.LIGHT_SUFFIXES,
    *'بحث  ،."_aÉ٣𞸀📈\t\n\x1f\x85\xa0\u2028\u200bًّٓ',
]
random_texts = st.lists(
    st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join), min_size=20
)


def evaluate(spark, column_fn, texts):
    """Apply ``column_fn`` to each text and return the results in input order."""
    df = create_small_dataframe(spark, [(value,) for value in texts], "text string")
    return [row[0] for row in df.select(column_fn(col("text"))).collect()]


def stem_words(spark, stemmer, words):
    return dict(
        zip(words, evaluate(spark, lambda word: stemmer(array(word))[0], words))
    )


@settings(max_examples=15, deadline=None, database=None)
@given(random_texts)
def test_tokenization_and_stemming_match_reference_implementation(spark, texts):
    def build_result_struct(value):
        tokens = text.tokenize(value)
        arrays = (text.raw_words(value), tokens, light_stems(tokens))
        scalars = (
            text.has_raw_word(value),
            text.has_token(value),
            text.trim_whitespace(value),
        )
        return struct(
            *[expr.alias(f"step{i}") for i, expr in enumerate(arrays + scalars)]
        )

    texts = texts + TEXTS[1:]
    for value, result in zip(texts, evaluate(spark, build_result_struct, texts)):
        words, tokens = value.split(), brute_force.tokens(value)
        stems = [brute_force.light_stem(token) for token in tokens]
        assert tuple(result) == (
            words,
            tokens,
            stems,
            bool(words),
            bool(tokens),
            value.strip(),
        )


def test_strip_diacritics_preserves_letter_forms(spark):
    texts = ["كَتَبَ", "إِلَى آخرٍ ـ", "هٰذا", None]
    assert evaluate(spark, text.strip_diacritics, texts) == [
        "كتب",
        "إلى آخر ـ",
        "هٰذا",
        "",
    ]


def test_light_stemmer_removes_one_affix_from_each_end(spark):
    expected_stems = {
        "الدراسة": "دراس",
        "الجزائرية": "جزائر",
        "يمكن": "مك",
        "وذلك": "ذلك",
        "التعليم": "تعليم",
        "اللغة": "لغ",
        "القانون": "قان",
        "القانونية": "قانون",
        "والد": "الد",
        "وي": "وي",
        "و": "و",
    }
    assert stem_words(spark, light_stems, expected_stems) == expected_stems


def test_light_stemmer_accepts_custom_affixes(spark):
    def stemmer(tokens):
        return light_stems(tokens, prefixes=["u", "un", "("], suffixes=[])

    expected_stems = {"undone": "done", "(also": "also", "unt": "nt"}
    assert stem_words(spark, stemmer, expected_stems) == expected_stems


@pytest.mark.parametrize(
    "stem, forms",
    [
        (
            "مدرس",
            "مدرسة المدرسة وبالمدرسة فللمدرسين مدرستنا وبمدرستهم المدرسون مدرسوها مدرسيات",
        ),
        (
            "كتب",
            "كتبت كتبوا كتبتموها يكتب فسيكتبونها ليكتبوه تكتبين وسنكتبها سأكتب الكتب",
        ),
        ("كتاب", "كتاب كتابا كتابهم بكتابهم وكتاباتهم الكتابان كالكتابين"),
        ("نظر", "نظريات النظرية ينظرون"),
    ],
)
def test_full_stemmer_strips_stacked_clitics(spark, stem, forms):
    assert stem_words(spark, full_affix_stems, forms.split()) == dict.fromkeys(
        forms.split(), stem
    )


NOUNS = """
    نظام نتائج نموذج نشاط نجاح نقاش نصوص نظرية نتيجة نسبة تحليل تعليم تاريخ تطبيق تطور تقرير تجربة
    تنمية تربية ترجمة تعاون توازن تحسين أهداف أسلوب أبحاث أدوات أفكار أرقام أستاذ أهمية قانون عنوان
    إنسان ميزان مكان زمان دراسة جامعة مجتمع حكومة منهج اقتصاد ثقافة سياسة صناعة طالب علم لغة صحة
    مشكلة معلومات شركات كتاب بحث بيانات فكر وطن جمهور مدينة
    """.split()


def test_full_stemmer_returns_same_noun_stem_with_and_without_article_and_preposition(
    spark,
):
    def forms(noun):
        is_long_enough = (
            len(noun.removesuffix("ة").removesuffix("ات").removesuffix("ي")) > 3
        )
        bare_preposition = (
            [f"ب{noun}"] if is_long_enough and not noun.endswith("ين") else []
        )
        return [noun, f"ال{noun}", f"بال{noun}", f"وكال{noun}", *bare_preposition]

    stems = stem_words(
        spark, full_affix_stems, [form for noun in NOUNS for form in forms(noun)]
    )
    stems_by_noun = {noun: {stems[form] for form in forms(noun)} for noun in NOUNS}
    assert {
        noun: stem_set for noun, stem_set in stems_by_noun.items() if len(stem_set) > 1
    } == {}
    assert all(noun.startswith(stems[noun]) for noun in NOUNS)
    assert len({stems[noun] for noun in NOUNS}) == len(NOUNS) == 60


def test_full_stemmer_strips_only_compatible_affixes(spark):
    expected_stems = {
        # The definite article cannot combine with a possessive pronoun or a verb suffix.
        "المشترك": "مشترك",
        "التفاوت": "تفاوت",
        # A preposition cannot combine with the nominative plural suffix.
        "بالقانون": "قانون",
        # The plural suffix combines with the third-person prefix, but not the first-person prefix.
        "يكتبون": "كتب",
        "أكتبون": "أكتب",
        # A noun suffix cannot combine with verb prefixes.
        "سيارة": "سيار",
    }
    assert stem_words(spark, full_affix_stems, expected_stems) == expected_stems


def test_full_stemmer_preserves_short_and_non_arabic_tokens(spark):
    words = ["ولد", "بيت", "و", "ال", "Spark", "٢٠٢٥", "،", "$1", "الx"]
    assert list(stem_words(spark, full_affix_stems, words).values()) == words


STYLE_CASES = {
    None: (0, 0, 0, 0, 0, 0),
    "": (0, 0, 0, 0, 0, 0),
    "   ": (0, 0, 0, 0, 0, 0),
    "hello world": (0, 1, 0, 0, 0, 50),
    "الكتاب": (1, 2, 0, 0, 1, 150),
    "سيكتب": (1, 1, 0, 0, 1, -50),
    "الدراسات": (1, 3, 0, 0, 1, 50),
    "الكتاب سيكتب": (11 / 12, 1.5, 0, 0, 1, 50),
    "كتابًا": (5 / 6, 2, 0, 1, 0, 50),
    "كتاباً": (5 / 6, 2, 0, 0, 1, 150),
    "𞸀ً𞸁ً_": (0, 1, 0, 2, 0, 50),
    "مدرسة.": (5 / 6, 1, 0, 0, 0, 50),
    "أأمر": (1, 1, 0, 0, 0, 50),
    "ــ": (1, 1, 0, 0, 0, 50),
    "كَتَبَ": (1 / 2, 1, 0, 0, 0, 50),
    " ".join(["الكتاب"] * 10): (60 / 69, 2, 1, 0, 1, 150),
}


def test_style_measures(spark):
    results = evaluate(spark, style_measures, STYLE_CASES)
    for (value, expected), actual in zip(STYLE_CASES.items(), results):
        assert tuple(actual) == pytest.approx(expected), value


def test_vowel_ranges_match_vowel_letters(spark):
    letters = [chr(code_point) for code_point in range(0x0600, 0x0700)]
    matches = evaluate(
        spark, lambda letter: letter.rlike(f"[{lexicon.VOWEL_RANGES}]"), letters
    )
    assert matches == [letter in lexicon.VOWEL_LETTERS for letter in letters]


def test_strict_integer_parsing(spark):
    texts = [
        "+7",
        "-0",
        "007",
        str(2**63 - 1),
        str(2**63),
        " 1",
        "1\n",
        "1.0",
        "٣",
        "",
        None,
    ]
    assert (
        evaluate(spark, text.strict_integer, texts) == [7, 0, 7, 2**63 - 1] + [None] * 7
    )
