"""All names, addresses, passwords and numbers in this module are synthetic test data."""

import hashlib
import random
import re
import sys
from unittest.mock import Mock

import pytest

from mirqam.llm import pii, queries
from mirqam.llm.pii import BASE_KINDS, detect_pii, redact
from tests.llm.corpus import evaluate_on_texts
from tests.support import assert_rows_equal, read_records


def extract_digits(text):
    return [int(digit) for digit in re.findall("[0-9]", text)]


def passes_luhn(number):
    weighted = [
        digit * (1 + index % 2)
        for index, digit in enumerate(reversed(extract_digits(number)))
    ]
    return sum(value - 9 * (value > 9) for value in weighted) % 10 == 0


PII_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda m: all(int(octet) <= 255 for octet in m.split(".")),
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda m: 12 <= len(extract_digits(m)) <= 19 and passes_luhn(m),
    ),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda m: 9 <= len(extract_digits(m)) <= 15),
}


def find_pii_spans_with_regex(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in PII_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def test_base_kinds_match_reference_regexes(spark):
    rng = random.Random(0)
    fragments = [
        *"0011259..  --@+()aZ_é😀\n٣",
        "255",
        "256",
        "0007",
        "a.b",
        "@x.y",
        "1.2.",
    ]
    fragments += [
        "+49 30",
        "4111111111111111",
        "4111 1111 ",
        "tel:",
        "iban ",
        "2001:",
        ":",
    ]
    texts = ["".join(rng.choices(fragments, k=n % 30)) for n in range(30_000)]
    seen_kinds = set()
    for text, spans in zip(texts, evaluate_on_texts(spark, texts, detect_pii("text"))):
        base_spans = [
            tuple(span.values()) for span in spans if span["kind"] in BASE_KINDS
        ]
        assert base_spans == find_pii_spans_with_regex(text), repr(text)
        assert all(0 <= span["start"] < span["end"] <= len(text) for span in spans)
        seen_kinds.update(span[0] for span in base_spans)
    assert seen_kinds == set(BASE_KINDS)


REDACTION_CASES = {
    "😀 mail jane.doe@example.org.": "😀 mail [EMAIL].",
    "à zoë.müller@exämple.org oui": "à [EMAIL] oui",
    "请发邮件到jane@example.org谢谢": "请发邮件到[EMAIL]谢谢",
    "from 192.0.2.7, card 4111-1111-1111-1111": "from [IP], card [CARD]",
    "192.0.2.177 4111111111111111": "[IP] [CARD]",
    "+1 (555) 010-0199 4111111111111111": "[PHONE] [CARD]",
    "Phone: (555) 010-0199.": "Phone: [TEL].",
    "postgresql://admin:hunter2@localhost/db": "postgresql://[LOGIN]@localhost/db",
    "source:2001:db8::8a2e:370:7334, via FE80::1.": "source:[IPV6], via [IPV6].",
    "http://[2001:0db8:0:0:0:0:192.0.2.7]:80": "http://[[IPV6]]:80",
    'token = "0a1b2c3d4e5f60718293"; DB_PASSWORD=hunter2!x': (
        'token = "[CREDENTIAL]"; DB_PASSWORD=[CREDENTIAL]'
    ),
    "{'api_key': 'k-12345678'}": "{'api_key': '[CREDENTIAL]'}",
    "Authorization: Bearer abc.d3f.ghi.": "Authorization: Bearer [CREDENTIAL].",
    "IBAN: GB82 WEST 1234 5698 7654 32 BIC": "IBAN: [IBAN] BIC",
    "SSN 123-45-6789": "SSN [SSN]",
    "Account no. 0012-3456 is open": "Account no. [ACCOUNT] is open",
    "She lives at 12 North Maple Street, upstairs": "She lives at [STREET], upstairs",
}
NON_PII_TEXTS = [
    None,
    "",
    "version 1.2.3, 300.1.1.1, +1 23, @someone, a@b and https://example.org/a@b",
    "4111111111111112 and IBAN GB00 WEST 1234 5698 7654 32 and SSN 000-12-3456",
    "The hotel: 1234567. In 1987 the Wall Street crash came. 4 Main Streets",
    "At 12:30:45 call face::add on a[1::2], b[2000::], 2001:db8:1 and 00:1a:2b:3c:4d:5e",
    "The secret: patience. token = lexer2.next(), password=$PASSWORD1, tokens: 1a2b3c4d5e",
    "The bearer travelled with token 0a1b2c3d4e and a password: 1234",
]


def test_redacts_only_pii(spark):
    assert evaluate_on_texts(spark, REDACTION_CASES, redact("text")) == list(
        REDACTION_CASES.values()
    )
    assert evaluate_on_texts(spark, NON_PII_TEXTS, redact("text")) == NON_PII_TEXTS


def test_anchor_search_skips_lines_without_digit_or_at_sign():
    automaton = Mock(wraps=pii._build_anchor_automaton())
    lines = [
        "The secret of Maple Street",
        "to a@b.example",
        "",
        "Phone: none",
        "١٢ Elm Road",
        ".",
    ]
    assert pii._find_spans("\n".join(lines), automaton) == [
        ("email", 30, 41),
        ("street", 55, 66),
    ]
    assert [call.args[0] for call in automaton.iter.call_args_list] == [
        lines[1],
        lines[4],
    ]


def test_skips_line_scan_for_latin_text_without_digit_or_at_sign(monkeypatch):
    line_pattern = Mock(wraps=pii._MARK_TO_LINE_END)
    monkeypatch.setattr(pii, "_MARK_TO_LINE_END", line_pattern)
    automaton = pii._build_anchor_automaton()
    assert not any(
        pii._find_spans(text, automaton)
        for text in ("", "Elm Road\n", "½ Große Elm Road²")
    )
    line_pattern.finditer.assert_not_called()


def test_detects_house_numbers_with_any_unicode_decimal_digit():
    automaton = pii._build_anchor_automaton()
    for digit in filter(str.isdecimal, map(chr, range(sys.maxunicode + 1))):
        assert pii._find_spans(f"at\n{digit} Elm Road", automaton) == [
            ("street", 3, 13)
        ]


def test_line_prefilter_matches_full_scan_for_all_kinds():
    def find_spans_by_full_scan(text):
        spans, offsets = set(), [0] * len(pii._PARSERS)
        for last_index, (length, parser_id) in automaton.iter(text):
            if last_index + 1 - length >= offsets[parser_id]:
                parse = pii._PARSERS[parser_id][0]
                offsets[parser_id], matches = parse(
                    text, last_index + 1 - length, last_index + 1, offsets[parser_id]
                )
                spans.update(matches)
        return sorted(spans)

    rng = random.Random(0)
    automaton = pii._build_anchor_automaton()
    seen_kinds = set()
    samples = [
        *REDACTION_CASES,
        "١٢ Elm Road",
        "１２ ELM ROAD",
        "ftp://a,b@c",
        "token: token: ",
    ]
    fragments = [
        *samples,
        *re.findall(r"\S+ ?", " ".join(samples)),
        *"\n\n\n\r\t \x85\u2028" * 6,
    ]
    for i in range(20_000):
        text = "".join(rng.choices(fragments, k=i % 12))
        expected = find_spans_by_full_scan(text)
        assert sorted(pii._find_spans(text, automaton)) == expected, repr(text)
        seen_kinds.update(span.kind for span in expected)
    assert seen_kinds == {*BASE_KINDS, *pii.EXTENDED_KINDS}


def test_handles_null_blank_and_multiline_texts(spark):
    texts = [None, "", "\n", " \r\n\r\n", "Phone:\n5550100199", "12\nElm Road"]
    assert evaluate_on_texts(spark, texts, detect_pii("text")) == [[]] * len(texts)
    redacted = evaluate_on_texts(
        spark, [*texts, "😀\r\n\na@b.example\r\nend\n"], redact("text")
    )
    assert redacted == [*texts, "😀\r\n\n[EMAIL]\r\nend\n"]


def test_redacts_adversarial_input_in_linear_time(spark):
    fragments = [
        "a",
        "1",
        "1.",
        "1 ",
        "a@",
        "@a.",
        "+1",
        "IBAN",
        "IBAN ",
        "tel:",
        "http://",
        "A Road ",
    ]
    fragments += ["a:", "2001::", "token", "token=", "token '", "bearer "]
    texts = [
        fragment * (200_000 // len(fragment)) + "\njane@example.org"
        for fragment in fragments
    ]
    assert all(
        text.endswith("\n[EMAIL]")
        for text in evaluate_on_texts(spark, texts, redact("text"))
    )


@pytest.mark.parametrize("folder", ["sample_dir", "odd_dir"])
def test_counts_and_digests_per_document(spark, request, folder):
    folder = request.getfixturevalue(folder)
    expected = []
    for doc in read_records(folder, "documents"):
        spans = find_pii_spans_with_regex(doc["text"])
        counts = [sum(span[0] == kind for span in spans) for kind in BASE_KINDS]
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        expected.append(
            (doc["doc_id"], *counts, hashlib.sha256(serialized.encode()).hexdigest())
        )
    assert_rows_equal(
        queries.personal_data_spans(spark, folder).drop("spans"), expected
    )
