"""License detection by exact match on digests of canonicalized text.

Canonicalization ignores only case, punctuation, whitespace, copyright statements, the copyright
holder's name and equivalent spellings. Changing any other word counts as a different license.
Each document is hashed in full to detect license files, and by paragraph and line to detect
headers and notices. These digests are hash-joined to the digests of known license texts.
"""

import hashlib
import re
from itertools import groupby

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    broadcast,
    coalesce,
    col,
    collect_set,
    count_if,
    explode,
    flatten,
    isnotnull,
    isnull,
    lit,
    lower,
    posexplode_outer,
    sort_array,
    unhex,
    when,
    xxhash64,
)

from mirqam.llm.batches import map_values, sanitize_text
from mirqam.llm.license_texts import LONG_TEXT_DIGESTS, iter_license_texts
from mirqam.operators.skew import join_skewed
from mirqam.sources.scratch import materialize
from mirqam.sources.tables import create_small_dataframe

MAX_BROADCAST_DIGESTS = 1_000_000

# Equivalent words and phrases, based on the SPDX matching guidelines.
_SPELLINGS = {
    "&": "and",
    "acknowledgement": "acknowledgment",
    "analogue": "analog",
    "authorisation": "authorization",
    "authorised": "authorized",
    "centre": "center",
    "favour": "favor",
    "fulfil": "fulfill",
    "https": "http",
    "judgement": "judgment",
    "noderivatives": "noderivs",
    "organisation": "organization",
    "programme": "program",
    "recognise": "recognize",
    "whilst": "while",
}
_PHRASES = {
    "copyright owner": "copyright holder",
    "copyright owners": "copyright holders",
    "non commercial": "noncommercial",
    "non infringement": "noninfringement",
    "per cent": "percent",
    "share alike": "sharealike",
    "sub license": "sublicense",
}
# (prefix, suffix) pairs that may enclose a copyright holder's name of up to eight words.
_HOLDER_NAME_DELIMITERS = (
    ("the name of", "nor the names of its contributors"),
    ("the name of", "may not be used to endorse"),
    ("this software is provided by", "as is and any"),
    ("in no event shall", "be liable for any"),
)

_WORD = re.compile(r"[^\W_]+|&")
# A copyright statement runs from the start of a line to the end of the sentence. A symbol or year
# is required, since a wrapped license line may start with "copyright notice" or list item "(c)".
_YEAR = r"(?:\d{4}|[<\[{](?:year|yyyy))"
_COPYRIGHT = re.compile(
    rf"[^\w(©]*(?i:copyright\W{{0,3}}(?:\(c\)|©|{_YEAR})|©|\(c\)\s*{_YEAR})"
    r".*?(?:(?<=[^\s.]{2})\.\s+(?=[A-Z][\w-]*\s+[a-z])|(?=(?i:all rights reserved))|$)"
)
_RIGHTS_RESERVED_PHRASE = "all rights reserved"


def default_catalogue(spark: SparkSession) -> DataFrame:
    """Return the built-in ``(license, text, digest)`` catalogue. Add rows to detect more."""
    text_rows = [
        (license_id, text, None)
        for license_id, text in dict.fromkeys(iter_license_texts())
    ]
    digest_rows = [
        (license_id, None, digest) for license_id, digest in LONG_TEXT_DIGESTS
    ]
    return create_small_dataframe(
        spark, text_rows + digest_rows, "license string, text string, digest string"
    )


def scan_licenses(
    docs: DataFrame,
    catalogue: DataFrame | None = None,
    doc_id: str = "doc_id",
    text: str = "text",
    max_broadcast_digests: int = MAX_BROADCAST_DIGESTS,
) -> DataFrame:
    """Detect licenses and return ``(doc_id, digest, is_license_text, licenses, copies)`` rows.

    ``digest`` is the SHA-256 of the canonical text. If it matches a catalogue entry,
    ``is_license_text`` is true and ``licenses`` holds that entry's licenses. Otherwise ``licenses``
    is the sorted set of licenses matched by individual paragraphs and lines, and is empty if the
    text is null or has no words. Rows with the same ID (including null) and text are deduplicated
    to one row per document, with the row count in ``copies``.

    The catalogue has the columns ``license``, ``text`` and, optionally, ``digest``. If ``text`` is
    null, ``digest`` (from a previous scan) is used instead. Rows with no license, or with neither
    words nor a digest, are ignored. A text listed under multiple licenses matches all of them.
    Other columns are not read, and either DataFrame may be empty.
    """
    catalogue = default_catalogue(docs.sparkSession) if catalogue is None else catalogue
    digest_lookup = _build_digest_lookup(catalogue)
    part_digests = docs.select(
        col(doc_id).alias("doc_id"),
        xxhash64(sanitize_text(text)).alias("text_hash"),
        _digest_column(text).alias("digests"),
    ).select("doc_id", "text_hash", posexplode_outer("digests").alias("part", "digest"))
    is_full_text = col("part") == 0
    matches = _join_license_names(
        part_digests, digest_lookup, max_broadcast_digests
    ).filter(is_full_text | isnotnull("names"))
    doc_matches = matches.groupBy("doc_id", "text_hash").agg(
        F.max(when(is_full_text, lower(F.hex("digest")))).alias("digest"),
        F.max(when(is_full_text, col("names"))).alias("as_whole"),
        array_distinct(flatten(collect_set("names"))).alias("anywhere"),
        count_if(is_full_text).alias("copies"),
    )
    return doc_matches.select(
        "doc_id",
        "digest",
        isnotnull("as_whole").alias("is_license_text"),
        sort_array(coalesce("as_whole", "anywhere")).alias("licenses"),
        "copies",
    )


def _build_digest_lookup(catalogue: DataFrame) -> DataFrame:
    """Build a ``(digest, names)`` lookup table mapping each catalogue digest to its licenses."""
    hex_digest = col("digest") if "digest" in catalogue.columns else lit(None)
    digest = when(isnull("text"), unhex(hex_digest)).otherwise(
        _digest_column("text")[0]
    )
    entries = catalogue.dropna(subset="license").select(
        "license", digest.alias("digest")
    )
    digest_lookup = entries.groupBy("digest").agg(collect_set("license").alias("names"))
    return materialize(digest_lookup, "license-digests").filter(
        col("digest") != _digest("")
    )


def _join_license_names(
    part_digests: DataFrame, known: DataFrame, max_broadcast_digests: int
) -> DataFrame:
    """Left-join the license ``names`` on ``digest``. Unmatched rows get null."""
    if known.select(explode("names")).count() <= max_broadcast_digests:
        return part_digests.join(broadcast(known), "digest", "left")
    # Digests are skewed (one line can appear in a third of all documents), so join only the
    # distinct digests to the catalogue.
    part_digests = materialize(part_digests, "text-digests")
    digest_matches = (
        part_digests.groupBy("digest").count().join(known, "digest", "left")
    )
    return join_skewed(
        part_digests,
        materialize(digest_matches, "digest-answers"),
        "digest",
        weight="count",
    )


def _digest_column(text: str) -> Column:
    return map_values(sanitize_text(text), _canonical_digests, "array<binary>")


def _canonical_digests(text: str) -> list[bytes]:
    """Return the full-text digest, followed by the digests of distinct paragraphs and lines."""
    lines = [_canonicalize_line(line) for line in text.splitlines()]
    # Treat "all rights reserved" as part of the copyright statement unless it is the only text.
    body_lines = ["" if line == _RIGHTS_RESERVED_PHRASE else line for line in lines]
    full_text = " ".join(filter(None, body_lines)) or max(lines, default="")
    paragraphs = [
        " ".join(group) for has_words, group in groupby(body_lines, bool) if has_words
    ]
    return [_digest(part) for part in dict.fromkeys([full_text, *paragraphs, *lines])]


def _canonicalize_line(line: str) -> str:
    copyright_match = _COPYRIGHT.match(line)
    body = line[copyright_match.end() if copyright_match else 0 :].casefold()
    words = _WORD.findall(body.replace("licenc", "licens"))
    return " ".join(map(_SPELLINGS.get, words, words))


def _digest(text: str) -> bytes:
    """Normalize equivalent phrases, mask holder names and return the SHA-256 digest.

    These replacements run after lines are joined because a phrase or name can span a line break.
    """
    padded = f" {text} "
    for phrase, replacement in _PHRASES.items():
        if phrase in padded:
            padded = padded.replace(f" {phrase} ", f" {replacement} ")
    for prefix, suffix in _HOLDER_NAME_DELIMITERS:
        if suffix in padded:
            padded = re.sub(
                rf"{prefix} (?:\S+ ){{1,8}}?{suffix}", f"{prefix} _ {suffix}", padded
            )
    return hashlib.sha256(padded[1:-1].encode()).digest()
