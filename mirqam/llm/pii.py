"""PII detection and redaction using anchor expansion.

A single Aho-Corasick pass finds the anchors: at-signs, URL schemes, keywords and the leading
characters of a number. A small parser then expands each anchor to the boundaries of its value and
validates it. There is no backtracking, so the running time is linear for any input.

Every value has a digit or an at-sign on its line, and no parser reads across a line feed, so the
scan skips all other lines. New parsers must preserve both invariants.

The four ``BASE_KINDS`` are simple patterns. Matches are leftmost and non-overlapping within each
kind, and matches that fail validation are dropped:

* ``email``: ASCII letters, digits and ``._%+-``, an at-sign, and a domain of two or more labels.
* ``ip``: four dot-separated numbers, each at most 255.
* ``card``: 12 to 19 digits, with single spaces or hyphens between them, that pass the Luhn check.
* ``phone``: a plus sign and 9 to 15 digits, with spaces, dots, hyphens or parentheses between them.

The ``EXTENDED_KINDS`` cover cases that the base patterns miss:

* ``intl_email``: a complete email address containing non-ASCII letters.
* ``joined_card``, ``joined_phone``: a number that runs into an adjacent number.
* ``tel``: the number in a ``tel:`` link, or one that follows a keyword such as "phone:".
* ``ipv6``: a global or local IPv6 address, in full or compressed form.
* ``login``: the username and password in a URL.
* ``credential``: a secret that is assigned to a keyword such as "password" or "token", or follows
  "Bearer". It has at least 8 characters, including a letter and a digit.
* ``iban``, ``ssn``, ``account``: a valid number following its keyword.
* ``street``: a house number and an English street name.
"""

import re
import string
from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import partial
from ipaddress import AddressValueError, IPv6Address
from itertools import islice, product
from typing import NamedTuple

import ahocorasick
from pyspark.sql import Column
from pyspark.sql.functions import coalesce

from mirqam.llm.batches import map_values, sanitize_text

BASE_KINDS = ("email", "ip", "card", "phone")
EXTENDED_KINDS = (
    "intl_email",
    "joined_card",
    "joined_phone",
    "tel",
    "ipv6",
    "login",
    "credential",
    "iban",
    "ssn",
    "account",
    "street",
)

_SCHEMES = (
    "http",
    "https",
    "ftp",
    "ssh",
    "smtp",
    "mysql",
    "postgresql",
    "mongodb",
    "redis",
)
_PHONE_KEYWORDS = (
    "tel:",
    "tel.",
    "sms:",
    "fax:",
    "phone:",
    "telephone:",
    "mobile:",
    "هاتف:",
)
_IBAN_KEYWORDS = ("iban", "آيبان")
_SSN_KEYWORDS = ("ssn", "social security number")
_ACCOUNT_KEYWORDS = ("account number", "account no", "account #", "acct", "رقم الحساب")
_CREDENTIAL_KEYWORDS = (
    "password",
    "passwd",
    "secret",
    "token",
    "api_key",
    "api-key",
    "apikey",
)
_STREET_TYPES = ("Street", "Avenue", "Road", "Boulevard", "Lane", "Drive")
# Leading digits and digit groupings used by the major card networks.
_CARD_NETWORKS = "23456"
_CARD_LAYOUTS = ([15], [16], [4, 4, 4, 4], [4, 6, 5])
# Leading hex digits of global and local IPv6 addresses, and the maximum address length.
_IPV6_RANGES = "23fF"
_IPV6_LENGTH = 45
# A trigger character is an at-sign or a digit. House numbers may use digits from any script.
_MARK_TO_LINE_END = re.compile(r"[\d@].*")
_LATIN_1_TRIGGER_CHARS = string.digits + "@"

_CharPredicate = Callable[[str], bool]


def _make_char_predicate(characters: str) -> _CharPredicate:
    return frozenset(characters).__contains__


_ALPHANUMERIC = string.ascii_letters + string.digits
_is_digit = _make_char_predicate(string.digits)
_is_upper_or_digit = _make_char_predicate(string.ascii_uppercase + string.digits)
_is_mailbox_char = _make_char_predicate(_ALPHANUMERIC + "._%+-")
_is_domain_label_char = _make_char_predicate(_ALPHANUMERIC + "-")
_is_phone_char = _make_char_predicate(string.digits + " ().-")
_is_login_char = _make_char_predicate(_ALPHANUMERIC + "-._~%!$&'()*+,;=:")
_is_ipv6_char = _make_char_predicate(string.hexdigits + ":.")
_is_credential_char = _make_char_predicate(_ALPHANUMERIC + "-._~+/=!@#$%^&*")
_is_quote_or_blank = _make_char_predicate("\"' \t")
_is_keyword_separator = _make_char_predicate(" \t:#.=")


class Span(NamedTuple):
    """A text span with code point offsets and an exclusive end."""

    kind: str
    start: int
    end: int


# A parser takes the text, the anchor's start and stop offsets, and its previous read offset. It
# returns the new read offset and the matched spans.
_ParseResult = tuple[int, list[Span]]


def detect_pii(text: Column | str) -> Column:
    """Return an array of ``(kind, start, end)`` PII spans for the full text.

    Offsets are in code points and ``end`` is exclusive. Spans are sorted by start, then by kind in
    declaration order. Spans of different kinds may overlap. Null or empty text has no spans.
    """
    find_spans = partial(_find_spans, anchors=_build_anchor_automaton())
    return map_values(
        sanitize_text(text),
        find_spans,
        "array<struct<kind: string, start: int, end: int>>",
    )


def redact(text: Column | str) -> Column:
    """Replace the spans found by ``detect_pii`` with tags such as ``[EMAIL]``.

    Overlapping spans are merged into one tag. Nulls and text without PII are returned unchanged.
    """
    redacted = map_values(
        sanitize_text(text),
        partial(_redact, anchors=_build_anchor_automaton()),
        "string",
    )
    return coalesce(redacted, text)


def _build_anchor_automaton() -> ahocorasick.Automaton:
    """Build an automaton mapping each anchor to its length and parser index in ``_PARSERS``."""
    automaton = ahocorasick.Automaton()
    for parser_index, (_, patterns) in enumerate(_PARSERS):
        for pattern in patterns:
            for variant in (
                pattern,
                pattern.upper(),
                pattern.title(),
                pattern[0].upper() + pattern[1:],
            ):
                automaton.add_word(variant, (len(variant), parser_index))
    automaton.make_automaton()
    return automaton


def _find_spans(text: str, anchors: ahocorasick.Automaton) -> list[Span]:
    if not _may_have_trigger_chars(text):
        return []
    spans, read_to = set(), defaultdict(int)
    for match in _MARK_TO_LINE_END.finditer(text):
        line_start = text.rfind("\n", 0, match.start()) + 1
        for last_index, (length, parser_index) in anchors.iter(
            text[line_start : match.end()]
        ):
            stop = line_start + last_index + 1
            start = stop - length
            if start >= read_to[parser_index]:
                read_to[parser_index], new_spans = _PARSERS[parser_index][0](
                    text, start, stop, read_to[parser_index]
                )
                spans.update(new_spans)
    kinds = BASE_KINDS + EXTENDED_KINDS
    return sorted(
        spans, key=lambda span: (span.start, kinds.index(span.kind), span.end)
    )


def _may_have_trigger_chars(text: str) -> bool:
    """Return whether the text may contain a digit or an at-sign.

    Latin-1 has so few of these that searching for each is much faster than using a regex.
    """
    try:
        text.encode("latin-1")
    except UnicodeEncodeError:
        return True
    return any(char in text for char in _LATIN_1_TRIGGER_CHARS)


def _redact(text: str, anchors: ahocorasick.Automaton) -> str | None:
    parts, cursor = [], 0
    for kind, start, end in _find_spans(text, anchors):
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.rpartition('_')[2].upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]]) if parts else None


def _parse_email(text: str, at: int, stop: int, read_to: int) -> _ParseResult:
    spans = []
    start = _scan_backward(text, at, _is_mailbox_char, read_to)
    end = _find_domain_end(text, stop, _is_domain_label_char)
    if start < at and end:
        spans.append(Span("email", start, end))
    intl_start = _scan_backward(
        text,
        at,
        lambda c: _is_mailbox_char(c) or _is_space_delimited_letter(c),
        read_to,
    )
    intl_end = _find_domain_end(
        text, stop, lambda c: _is_domain_label_char(c) or _is_space_delimited_letter(c)
    )
    read_to = end if spans else read_to
    if intl_start < at and intl_end and not text[intl_start:intl_end].isascii():
        spans.append(Span("intl_email", intl_start, intl_end))
    return read_to, spans


def _parse_ipv4(text: str, start: int, _stop: int, read_to: int) -> _ParseResult:
    start = _scan_backward(text, start, _is_digit, read_to)
    groups = list(islice(_iter_groups(text, start, _is_digit, "."), 4))
    end = groups[-1][1]
    octets = [
        text[group_start:group_end].lstrip("0").zfill(3)
        for group_start, group_end in groups
    ]
    is_valid = len(groups) == 4 and all(
        len(octet) == 3 and octet <= "255" for octet in octets
    )
    return end, [Span("ip", start, end)] if is_valid else []


def _parse_ipv6(text: str, start: int, stop: int, read_to: int) -> _ParseResult:
    start = _scan_backward(text, start, _is_ipv6_char, read_to)
    stop = _scan_forward(text, stop, _is_ipv6_char)
    if text[start] == ":" or not _is_word_start(text, start):
        start = text.index(":", start) + 1
    address = text[start:stop].rstrip(".")
    address = address if address.endswith("::") else address.removesuffix(":")
    end = start + len(address)
    is_valid = _is_ipv6(address) and not text[end : end + 1].isalnum()
    return stop, [Span("ipv6", start, end)] if is_valid else []


def _parse_card(text: str, start: int, _stop: int, _read_to: int) -> _ParseResult:
    groups = list(_iter_groups(text, start, _is_digit, " -"))
    end = groups[-1][1]
    if _is_card(text[start:end]):
        return end, [Span("card", start, end)]
    return end, list(_find_cards_in_groups(text, groups))


def _find_cards_in_groups(text: str, groups: list[tuple[int, int]]) -> Iterator[Span]:
    """Yield card numbers with a standard layout from a longer sequence of digit groups.

    A multi-group candidate is skipped as tabular data if an adjacent group has the same length as
    its first group.
    """
    sizes = [group_end - group_start for group_start, group_end in groups]
    for start_index, layout in product(range(len(groups)), _CARD_LAYOUTS):
        end_index = start_index + len(layout)
        if sizes[start_index:end_index] == layout:
            start = groups[start_index][0]
            end = groups[end_index - 1][1]
            adjacent_sizes = (
                sizes[start_index - 1 : start_index] + sizes[end_index : end_index + 1]
            )
            in_table = len(layout) > 1 and layout[0] in adjacent_sizes
            if (
                text[start] in _CARD_NETWORKS
                and not in_table
                and _is_card(text[start:end])
            ):
                yield Span("joined_card", start, end)


def _parse_phone(text: str, start: int, stop: int, _read_to: int) -> _ParseResult:
    end = _find_phone_end(text, stop - 1)
    digit_count = len(_extract_digits(text[start:end]))
    if digit_count <= 15:
        return end, [Span("phone", start, end)] if digit_count >= 9 else []
    # Too many digits for one phone number: split at the first space after a complete number.
    digit_count = 0
    for position in range(start, end):
        if (
            text[position] == " "
            and 11 <= digit_count <= 15
            and _is_digit(text[position - 1])
        ):
            return end, [Span("joined_phone", start, position)]
        digit_count += _is_digit(text[position])
    return end, []


def _parse_tel(text: str, cue: int, stop: int, _read_to: int) -> _ParseResult:
    start = _scan_forward(text, stop, _is_keyword_separator)
    end = _find_phone_end(text, start)
    is_valid = (
        _is_word_start(text, cue) and 7 <= len(_extract_digits(text[start:end])) <= 15
    )
    return end, [Span("tel", start, end)] if is_valid else []


def _parse_login(text: str, _scheme: int, start: int, _read_to: int) -> _ParseResult:
    end = _scan_forward(text, start, _is_login_char)
    return start, (
        [Span("login", start, end)] if end > start and text.startswith("@", end) else []
    )


def _parse_credential_assignment(
    text: str, _cue: int, stop: int, read_to: int
) -> _ParseResult:
    operator_position = _scan_forward(text, stop, _is_quote_or_blank)
    if not text.startswith(("=", ":"), operator_position):
        return operator_position, []
    return _parse_credential(text, operator_position, operator_position + 1, read_to)


def _parse_credential(text: str, _cue: int, stop: int, _read_to: int) -> _ParseResult:
    start = _scan_forward(text, stop, _is_quote_or_blank)
    stop = _scan_forward(text, start, _is_credential_char)
    value = text[start:stop].rstrip(".")
    is_code = text.startswith(("(", "["), stop) or value.startswith("$")
    is_valid = (
        len(value) >= 8
        and _extract_digits(value)
        and any(map(str.isalpha, value))
        and not is_code
    )
    return stop, [Span("credential", start, start + len(value))] if is_valid else []


def _parse_iban(text: str, cue: int, stop: int, _read_to: int) -> _ParseResult:
    if not _is_word_start(text, cue):
        return stop, []
    start, iban = _scan_forward(text, stop, _is_keyword_separator), ""
    for group_start, group_end in _iter_groups(text, start, _is_upper_or_digit, " "):
        iban += text[group_start:group_end]
        if len(iban) > 34:
            break
        if len(iban) >= 15 and iban[:2].isalpha() and iban[2:4].isdigit():
            if int("".join(str(int(c, 36)) for c in iban[4:] + iban[:4])) % 97 == 1:
                return group_end, [Span("iban", start, group_end)]
    return stop, []


def _parse_ssn(text: str, cue: int, stop: int, _read_to: int) -> _ParseResult:
    start, end, digits = _parse_number_after_keyword(text, cue, stop)
    area = digits[:3]
    group = digits[3:5]
    serial = digits[5:]
    is_issuable = (
        "000" < area < "900" and area != "666" and group != "00" and serial != "0000"
    )
    return end, [Span("ssn", start, end)] if len(digits) == 9 and is_issuable else []


def _parse_account(text: str, cue: int, stop: int, _read_to: int) -> _ParseResult:
    start, end, digits = _parse_number_after_keyword(text, cue, stop)
    return end, [Span("account", start, end)] if 6 <= len(digits) <= 24 else []


def _parse_street(text: str, start: int, end: int, read_to: int) -> _ParseResult:
    if not text[end : end + 1].isalnum():
        for name_word_count in range(4):
            word_start = _scan_backward(text, start, str.isalnum, read_to)
            word = text[word_start:start]
            if name_word_count and word.isdecimal() and len(word) <= 5:
                return end, [Span("street", word_start, end)]
            if (
                not word
                or word[0].islower()
                or text[word_start - 1 : word_start] != " "
            ):
                break
            start = word_start - 1
    return read_to, []


def _parse_number_after_keyword(text: str, cue: int, stop: int) -> tuple[int, int, str]:
    start = _scan_forward(text, stop, _is_keyword_separator)
    end = max(
        (group_end for _, group_end in _iter_groups(text, start, _is_digit, " -")),
        default=start,
    )
    return (
        start,
        end,
        _extract_digits(text[start:end]) if _is_word_start(text, cue) else "",
    )


def _find_domain_end(text: str, start: int, predicate: _CharPredicate) -> int | None:
    labels = list(_iter_groups(text, start, predicate, "."))
    return labels[-1][1] if len(labels) > 1 else None


def _find_phone_end(text: str, start: int) -> int:
    return _scan_backward(
        text,
        _scan_forward(text, start, _is_phone_char),
        lambda c: not _is_digit(c),
        start,
    )


def _iter_groups(
    text: str, start: int, predicate: _CharPredicate, separators: str
) -> Iterator[tuple[int, int]]:
    """Yield offsets of consecutive runs of matching characters, delimited by single separators."""
    while (end := _scan_forward(text, start, predicate)) > start:
        yield start, end
        if end == len(text) or text[end] not in separators:
            return
        start = end + 1


def _scan_forward(text: str, position: int, predicate: _CharPredicate) -> int:
    while position < len(text) and predicate(text[position]):
        position += 1
    return position


def _scan_backward(
    text: str, position: int, predicate: _CharPredicate, limit: int
) -> int:
    while position > limit and predicate(text[position - 1]):
        position -= 1
    return position


def _is_word_start(text: str, position: int) -> bool:
    return not text[position - 1 : position].isalnum()


def _is_space_delimited_letter(character: str) -> bool:
    """Return whether the character is a letter in a script that separates words with spaces.

    Caseless scripts from the Thai block onward are excluded: they put no space before an email
    address, so its boundary cannot be detected.
    """
    has_case = character.lower() != character.upper()
    return character.isalpha() and (has_case or character < "\N{THAI CHARACTER KO KAI}")


def _extract_digits(text: str) -> str:
    return "".join(filter(_is_digit, text))


def _is_card(number: str) -> bool:
    digits = _extract_digits(number)
    if not 12 <= len(digits) <= 19:
        return False
    doubled_sum = sum(sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (doubled_sum + sum(map(int, digits[-1::-2]))) % 10 == 0


def _is_ipv6(address: str) -> bool:
    """Return whether the string is a global or local IPv6 address.

    The prefix check rejects times of day, slices and identifiers such as ``add::face``.
    """
    if (
        len(address) > _IPV6_LENGTH
        or address.find(":") != 4
        or address[0] not in _IPV6_RANGES
    ):
        return False
    try:
        IPv6Address(address)
    except AddressValueError:
        return False
    return bool(_extract_digits(address[4:]))


def _digit_pairs(*separators: str, digits: str = string.digits) -> list[str]:
    return ["".join(parts) for parts in product(digits, separators, digits)]


_PARSERS = (
    (_parse_email, ["@"]),
    (_parse_ipv4, _digit_pairs(".")),
    (_parse_ipv6, _digit_pairs(":", "::", digits=string.hexdigits)),
    (_parse_card, _digit_pairs("", " ", "-")),
    (_parse_phone, [f"+{digit}" for digit in string.digits]),
    (_parse_tel, _PHONE_KEYWORDS),
    (_parse_login, [f"{scheme}://" for scheme in _SCHEMES]),
    (_parse_credential_assignment, _CREDENTIAL_KEYWORDS),
    (_parse_credential, ["bearer "]),
    (_parse_iban, _IBAN_KEYWORDS),
    (_parse_ssn, _SSN_KEYWORDS),
    (_parse_account, _ACCOUNT_KEYWORDS),
    (_parse_street, [f" {street_type}" for street_type in _STREET_TYPES]),
)
