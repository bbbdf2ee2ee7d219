"""Character classes and word lists used for text processing."""

# Regex character class bodies. These are explicit because the whitespace and word character
# shorthands match only ASCII in the JVM.
WHITE_SPACE = r"\t-\r\x{1C}-\x{1F}\x{85}\p{Z}"
WORD_CHARACTERS = r"\p{L}\p{N}_"
ARABIC_LETTERS = r"\x{0621}-\x{064A}"
DIACRITICS = r"\x{064B}-\x{0652}"

# The three nunation marks: accusative, nominative and genitive.
FATHATAN = "\N{ARABIC FATHATAN}"
DAMMATAN = "\N{ARABIC DAMMATAN}"
KASRATAN = "\N{ARABIC KASRATAN}"

# Affixes the style measures use to detect nouns and verbs, and the vowel letters they use to count
# syllables. The vowels are listed most frequent first, and again as a character class.
NOUN_PREFIXES = ("ال", "بال", "كال", "فال", "لل")
NOUN_SUFFIXES = ("ة", "ات", "ين", "ون", FATHATAN, DAMMATAN, KASRATAN)
VERB_PREFIXES = ("سي", "ست", "سن", "سأ", "يت", "يست")
VERB_SUFFIXES = ("وا", "تم", "نا", "ت")
VOWEL_LETTERS = "اويىآإئؤ"
VOWEL_RANGES = r"\x{0622}\x{0624}-\x{0627}\x{0648}-\x{064A}"

# Affixes that the light stemmer removes.
LIGHT_PREFIXES = ("وال", "بال", "كال", "فال", "لل", "ال", "و", "ي", "ت")
LIGHT_SUFFIXES = ("ها", "ان", "ات", "ون", "ين", "يه", "ية", "ه", "ة", "ي", "ن")

# Standalone function words: prepositions, conjunctions, particles, pronouns, demonstratives,
# relatives, question words, quantifiers, and the forms of "to be" and "not to be".
_FREE_FUNCTION_WORDS = """
    في من إلى على عن مع عند لدى منذ حتى بين نحو دون قبل بعد فوق تحت خلال أثناء ضمن تجاه إزاء
    و أو أم ثم بل لكن إذا إذ إذن لو لولا كي لكي حيث بينما عندما حينما كلما مهما كما لما أما إما لذلك
    أن إن إنما كأن لأن بأن لعل ليت قد لقد سوف لا لم لن ألا إلا غير سوى ربما فقط بلى يا
    أنا نحن أنت أنتما أنتم أنتن هو هي هما هم هن بي لي مني عني معي عندي
    هذا هذه هذان هذين هاتان هاتين هؤلاء ذاك ذلك تلك أولئك هنا هناك هنالك كذلك هكذا
    الذي التي اللذان اللذين اللتان اللتين الذين اللاتي اللواتي ما مما بما عما فيما ممن
    هل ماذا لماذا متى أين كيف كم أي
    كل كلا كلتا بعض أيضا
    كان كانت كانا كانتا كانوا كنت كنتم كنا يكون تكون نكون أكون يكونون يكونوا يكن تكن
    ليس ليست ليسا ليسوا لست لستم لسنا
    """.split()
# Prepositions and particles in the form that takes an attached pronoun, and those pronouns.
_PRONOUN_HOSTS = (
    "ب ل في من عن مع عند بين علي إلي لدي دون قبل بعد أن إن لأن كأن لكن".split()
)
ATTACHED_PRONOUNS = ("نا", "ك", "كما", "كم", "كن", "ه", "ها", "هما", "هم", "هن")

# Stop words used when the caller provides none. A doubled ن is written as a single letter.
DEFAULT_STOP_WORDS = tuple(
    dict.fromkeys(
        _FREE_FUNCTION_WORDS
        + [
            (host + pronoun).replace("نن", "ن")
            for host in _PRONOUN_HOSTS
            for pronoun in ATTACHED_PRONOUNS
        ]
    )
)
