"""Small edge-case datasets for the standard tables. All data is synthetic."""

from datetime import datetime, timedelta, timezone
from itertools import cycle, product

STOP_WORDS = ["في", "من", "على", "و", "من", "", "وفي ", "ثُمّ", "the", "؛"]

TEXTS = [
    None,
    "",
    "   ",
    "\u00a0\u2028\x1f\u3000",
    "في من على",
    "في مِنْ ؛",
    "ًَ ّ",
    "بحث",
    "الدراسة القانونية، والقانون يعتبر تحليل اللغة.",
    "الدراسة القانونية، والقانون يعتبر تحليل اللغة.",
    "كتابًا كتاباً ًا بًتًث بًًت ٣ً_",
    'قال: "نعم"، \\ ثم\r\nذهب,\nوفي ثُمّ  البيت ',
    " The the THE Éa éa Spark_4 x² ½ ٢٠٢٥ 2025",
    "𞸀𞸁 و𞸀 و𞸀𞸁ة 📈📈 a\u200bb \ufeffبحث ـــ",
    "و وا وال والد والدة ال الة لل للة ية نية تين وي وهن",
    "سيكتب الدراسات كتبوا يستخدمون مدرسة. مدرسة\u00a0كتبنا\tسنتم",
    "نص مكرر " * 300,
    "كلمةبلامسافات" * 400,
    "،" * 41,
    "#بحث\n\nبحث بحث",
]
METHODS = ["polishing", "title", "content", "title", None, "Title", "polishing ", ""]

HEADER = "record_id,journal_id,original_abstract,generated_abstract,method"
CSV_BODIES = [
    "",
    HEADER,
    f"{HEADER}\n\n\r\n",
    f'{HEADER}\r\n1,2,"a,""b""\r\nc", d\\ ,title\r\n\r\n1,2,x,y,\n+3,,"",,"z"\n-4,"5",a,b,c',
    f"{HEADER}\n1,2,3\n1,2,a,b,c,d\n \n,2,a,b,c\nn/a,2,a,b,c\n1,x,a,b,c\n 1,2,a,b,c\n١,2,a,b,c\n",
    f'{HEADER}\n9223372036854775807,1,a,b,c\n9223372036854775808,1,a,b,c\n"1\n",1,a,b,c\n""\n',
    f'{HEADER}\n6,7,"""","""""",c\n7,8,نص,b,"cut off\n8,9,a,b,c\r\n',
    f'\n{HEADER}\n1.0,1,a,b,c\n9,1,"cut off, early',
]

COUNT_LINES = [
    *("a\t2", "a\t2", "A\t1", " a\t+3 ", "\u00a0a\t 1\t", "a \t1", "a b\t4", "a\t\t1"),
    *("zero\t1", "zero\t-1", "minus\t-7", "big\t5000000000", "\ufeffmark\t007"),
    *(
        "",
        "a",
        "\t1",
        "a\t",
        "a\t1.5",
        "a\t1e3",
        "a\t1\t1",
        "a\t١",
        "a\t1_0",
        "bad\tx",
        "a\t1\x00",
    ),
    "a\t9223372036854775808",
]

_START_TIME = datetime(2025, 1, 1, 23, 30, tzinfo=timezone.utc)
_NAN = float("nan")


def _build_abstract_rows() -> list[tuple]:
    pairs = [*zip(TEXTS, TEXTS), *zip(TEXTS, TEXTS[7:] + TEXTS[:7])]
    journal_ids = cycle([1, 1, None, 2**40])
    rows = [
        (2**33 - i, next(journal_ids), *pair, method)
        for i, (pair, method) in enumerate(zip(pairs, cycle(METHODS)))
    ]
    return [*rows, (-1, 99, None, "في", "wordless")]


def _build_message_rows() -> list[tuple]:
    """Build updates and inserts, with duplicate messages and tied, null and late edit times."""
    record_ids = cycle([2**33, 2**33 - 8, 2**33 - 16, 5, 6, 7, 2**33 - 17])
    edit_times = cycle(
        [
            _START_TIME,
            None,
            _START_TIME - timedelta(days=40),
            _START_TIME,
            _START_TIME + timedelta(hours=1),
        ]
    )
    methods = cycle([*METHODS, "outline"])
    rows = [
        (i, next(record_ids), i % 3 or None, text, TEXTS[-i], next(methods))
        + (next(edit_times), _START_TIME + timedelta(hours=7 * i))
        for i, text in enumerate(TEXTS)
    ]
    null_update = (100, 2**33 - 12, None, None, None, None, None, _START_TIME)
    return [*rows, *rows[6:12], null_update]


def _build_prediction_rows() -> list[tuple]:
    missing = [None, _NAN]
    outcomes = product(
        [0.0, 1.0, 2.0, *missing], [0.0, 1.0, 3.0, *missing], [0.5, 0.9, *missing]
    )
    return [
        *[(1, item_id, *outcome) for item_id, outcome in enumerate(outcomes)],
        *[(1, 0, 0.0, 0.0, 0.7)] * 3,
        (2, 1, 1.0, 1.0, None),
        (3, 1, None, 1.0, 0.5),
    ]


def build_edge_case_tables() -> dict[str, list[tuple]]:
    """Return edge-case rows for every standard table, keyed by table name."""
    pairs = list(enumerate(zip(TEXTS, reversed(TEXTS))))
    return {
        "abstracts": _build_abstract_rows(),
        "incoming_abstracts": _build_message_rows(),
        "source_polishing": [
            (paper_id // 2, paper_id or None, *pair) for paper_id, pair in pairs
        ],
        "source_title": [
            (paper_id, 1, pair[0], *pair) for paper_id, pair in pairs + pairs[:3]
        ],
        "source_content": [(paper_id, None, *pair) for paper_id, pair in pairs],
        "csv_exports": [
            (n - 1, "../same name.csv", body) for n, body in enumerate(CSV_BODIES)
        ],
        "documents": list(enumerate([*TEXTS, "A  b\nc ", " a", "\t\n"])),
        "text_lines": [(text,) for text in TEXTS[1:]],
        "count_lines": [(line,) for line in COUNT_LINES],
        "prediction_log": _build_prediction_rows(),
        "stop_words": [(word,) for word in STOP_WORDS],
    }
