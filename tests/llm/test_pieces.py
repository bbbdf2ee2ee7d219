import hashlib
import os
import random
import struct
from importlib.resources import files
from pathlib import Path

import pytest
from sentencepiece import SentencePieceProcessor

from mirqam.llm import queries
from mirqam.llm.pieces import DEFAULT_MODEL, TOKENIZER_DIR_ENV_VAR, PieceTokenizer
from tests.llm.corpus import evaluate_on_texts
from tests.support import assert_rows_equal, get_physical_plan, read_records

FRAGMENTS = [
    *[
        "the",
        "Hello",
        "ab",
        "a",
        "b",
        "2024",
        " ",
        " ",
        "  ",
        " " * 19,
        "\n",
        "\t",
        "▁",
        "<s>",
    ],
    *[
        "ﬁ",
        "Ａ",
        "½",
        "㍿",
        "ｶﾞ",
        "ｶ",
        "e\u0301",
        "é",
        "¨",
        "\u00a0",
        "\u3000",
        "\u200b",
        "\x01",
    ],
    *["😀", "𒀀", "ﷺ", "\x00", "\ufffd", "<0x41>", "한"],
]


def encode_proto_field(field_number, payload):
    """Encode a length-delimited protobuf field."""
    length = len(payload)
    encoded = bytearray([field_number << 3 | 2])
    while length >= 0x80:
        encoded.append(length & 0x7F | 0x80)
        length >>= 7
    return bytes([*encoded, length]) + payload


def piece(text, score=0.0, kind=1):
    score_and_kind = struct.pack("<BfBB", 2 << 3 | 5, score, 3 << 3, kind)
    return encode_proto_field(1, encode_proto_field(1, text.encode()) + score_and_kind)


def encode_normalizer_spec(name=None, dummy_prefix=True, squeeze=True):
    charsmap = (
        (files("sentencepiece") / f"package_data/{name}.bin").read_bytes()
        if name
        else b""
    )
    return encode_proto_field(
        3,
        encode_proto_field(2, charsmap)
        + bytes([3 << 3, dummy_prefix, 4 << 3, squeeze]),
    )


def public_model():
    return Path(os.environ[TOKENIZER_DIR_ENV_VAR], DEFAULT_MODEL).read_bytes()


def build_tiny_model(*extra_pieces):
    """A hand-written vocabulary without byte fallback, so that it has unknown pieces."""
    pieces = [
        piece(text, -rank)
        for rank, text in enumerate(["ab", "▁a", *extra_pieces, "▁", "a", "b"])
    ]
    return (
        piece("<unk>", kind=2)
        + b"".join(pieces)
        + encode_proto_field(2, bytes([3 << 3, 2]))
    )


MODELS = {
    "as published": public_model,
    "nfkc": lambda: public_model() + encode_normalizer_spec("nmt_nfkc"),
    "case folding, all spaces": lambda: public_model()
    + encode_normalizer_spec("nfkc_cf", squeeze=False),
    "no dummy prefix": lambda: public_model()
    + encode_normalizer_spec("nmt_nfkc", dummy_prefix=False),
    "protected symbol": lambda: public_model()
    + piece("Ａ½", kind=4)
    + encode_normalizer_spec("nmt_nfkc"),
    "unknown pieces": lambda: build_tiny_model() + encode_normalizer_spec("nmt_nfkc"),
    "pieces across words": lambda: build_tiny_model("b▁") + encode_normalizer_spec(),
}


@pytest.mark.parametrize("name", MODELS)
def test_ids_and_byte_spans_match_sentencepiece(spark, name):
    rng = random.Random(0)
    texts = ["".join(rng.choices(FRAGMENTS, k=n % 12)) for n in range(3000)]
    model = MODELS[name]()
    reference = SentencePieceProcessor(model_proto=model)
    for text, actual in zip(
        texts, evaluate_on_texts(spark, texts, PieceTokenizer(model).encode("text"))
    ):
        expected = reference.EncodeAsOffsetMapping(text.encode())
        assert actual["ids"] == expected["ids"], repr(text)
        assert (
            list(zip(actual["offsets"], actual["offsets"][1:])) == expected["offsets"]
        ), repr(text)


def test_spans_index_into_unnormalized_text(spark):
    text = "  ＴＨＥ   ﬁrst"
    tokenizer = PieceTokenizer(public_model() + encode_normalizer_spec("nmt_nfkc_cf"))
    (encoded,) = evaluate_on_texts(spark, [text], tokenizer.encode("text"))
    spans = zip(encoded["offsets"], encoded["offsets"][1:])
    assert [text.encode()[start:end].decode() for start, end in spans] == [
        "ＴＨＥ",
        "   ﬁrst",
    ]
    assert evaluate_on_texts(
        spark, [text], tokenizer.decode(tokenizer.encode("text").ids)
    ) == ["the first"]


@pytest.mark.parametrize("folder", ["sample_dir", "odd_dir"])
def test_digests_match_sentencepiece_round_trip(spark, request, folder):
    folder = request.getfixturevalue(folder)
    reference = SentencePieceProcessor(model_proto=public_model())
    expected = []
    for doc in read_records(folder, "documents"):
        text = doc["text"] or ""
        ids = reference.encode(text)
        digest_inputs = (",".join(map(str, ids)), reference.decode(ids))
        digests = [
            hashlib.sha256(value.encode()).hexdigest() for value in digest_inputs
        ]
        expected.append((doc["doc_id"], len(ids), *digests, len(text.encode())))
    result_df = queries.piece_digests(spark, folder)
    assert get_physical_plan(result_df).count("ArrowEvalPython") == 1
    assert_rows_equal(result_df, expected)
