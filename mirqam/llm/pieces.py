"""SentencePiece tokenization with byte offsets into the original text.

Text is normalized in Python to track its alignment to the source. The sentencepiece library, with
its own normalization disabled, then segments each distinct word once, and the piece boundaries are
mapped back to source offsets. The token IDs match those from the library's ``encode``.
"""

import os
import re
from collections import defaultdict
from collections.abc import Iterator
from itertools import islice

import numpy as np
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import array, coalesce
from sentencepiece import SentencePieceProcessor

from mirqam.llm.batches import map_values, sanitize_text
from mirqam.llm.normalizer import SPACE_SYMBOL, CharacterMap, Normalizer
from mirqam.sources import filesystem

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
DEFAULT_MODEL = "piece_bpe_32k.model"

_ENCODING_SCHEMA = "ids array<int>, offsets array<int>"
_MAX_CACHED_WORDS = 1 << 19
_MAX_CACHED_WORD_BYTES = 64
_WORD = re.compile(rb" *[^ ]+| +")

# Field numbers and piece types from the SentencePiece model's protobuf schema.
_PIECES, _TRAINER_SPEC, _NORMALIZER_SPEC = 1, 2, 3
_PIECE_TEXT, _PIECE_TYPE = 1, 3
_SPACE_AS_SUFFIX = 24
_CHARACTER_MAP = 2
_ADD_DUMMY_PREFIX = 3
_REMOVE_EXTRA_SPACES = 4
_ESCAPE_SPACES = 5
_NORMAL, _USER_DEFINED, _BYTE = 1, 4, 6
# Protobuf wire types, and the byte sizes of the fixed-width types.
_VARINT, _DELIMITED = 0, 2
_FIXED_BYTES = {1: 8, 5: 4}


class PieceTokenizer:
    """Encodes and decodes columns using a serialized SentencePiece model."""

    def __init__(self, model: bytes):
        self._encoder = _Encoder(model)
        self._processor = SentencePieceProcessor(model_proto=model)

    @classmethod
    def load(cls, spark: SparkSession, path: str | None = None) -> "PieceTokenizer":
        """Load a model from any Spark-accessible filesystem, by default from ``TOKENIZER_DIR``."""
        if path is None:
            model_dir = os.environ[TOKENIZER_DIR_ENV_VAR]
            model_dir = (
                model_dir
                if "://" in model_dir
                else f"file://{os.path.abspath(model_dir)}"
            )
            path = f"{model_dir}/{DEFAULT_MODEL}"
        return cls(filesystem.read_bytes(spark, path))

    def encode(self, text: Column | str) -> Column:
        """Encode the full text as a struct of token ``ids`` (without BOS/EOS) and ``offsets``.

        Piece ``i`` spans bytes ``[offsets[i], offsets[i + 1])`` of the original UTF-8 text. If one
        character produces multiple pieces, the last gets the character's span and the others get
        empty spans. Null is encoded as an empty string: no IDs and a single offset.
        """
        return map_values(
            sanitize_text(text).cast("binary"), self._encoder.encode, _ENCODING_SCHEMA
        )

    def round_trip(self, text: Column | str) -> Column:
        """Encode and decode the text, returning the ``encode`` struct plus a ``decoded`` field.

        Chaining ``encode`` and ``decode`` would require a second Python worker per task.
        """
        encoder = self._encoder
        processor = self._processor

        def encode_and_decode(source: bytes) -> tuple[np.ndarray, np.ndarray, str]:
            ids, offsets = encoder.encode(source)
            return ids, offsets, processor.decode(ids)

        source = sanitize_text(text).cast("binary")
        return map_values(
            source, encode_and_decode, f"{_ENCODING_SCHEMA}, decoded string"
        )

    def decode(self, ids: Column | str) -> Column:
        """Decode an array of token IDs with sentencepiece. Null is treated as an empty array."""
        processor = self._processor

        def decode(token_ids: np.ndarray) -> str:
            return processor.decode(token_ids)

        return map_values(coalesce(ids, array().cast("array<int>")), decode, "string")


class _Encoder:
    def __init__(self, model: bytes):
        fields = _parse_message(model)
        trainer_spec, normalizer_spec = (
            _merge_message_fields(fields[spec])
            for spec in (_TRAINER_SPEC, _NORMALIZER_SPEC)
        )
        pieces = [_merge_message_fields([piece]) for piece in fields[_PIECES]]
        piece_types = {
            piece[_PIECE_TEXT]: piece.get(_PIECE_TYPE, _NORMAL) for piece in pieces
        }
        escapes_spaces = (
            normalizer_spec.get(_ESCAPE_SPACES, True) and SPACE_SYMBOL in piece_types
        )
        if trainer_spec.get(_SPACE_AS_SUFFIX) or not escapes_spaces:
            raise ValueError(
                "only models whose pieces begin words with a space symbol can be used"
            )
        self._normalizer = Normalizer(
            (
                CharacterMap(normalizer_spec[_CHARACTER_MAP])
                if normalizer_spec.get(_CHARACTER_MAP)
                else None
            ),
            add_dummy_prefix=bool(normalizer_spec.get(_ADD_DUMMY_PREFIX, True)),
            remove_extra_spaces=bool(normalizer_spec.get(_REMOVE_EXTRA_SPACES, True)),
            protected=tuple(
                text
                for text, piece_type in piece_types.items()
                if piece_type == _USER_DEFINED
            ),
        )
        piece_texts = [text.replace(SPACE_SYMBOL, b" ") for text in piece_types]
        lengths = [
            1 if piece_type == _BYTE else len(text)
            for text, piece_type in zip(piece_texts, piece_types.values())
        ]
        self._lengths = np.array(lengths, np.int32)
        self._crosses_words = any(b" " in text.lstrip(b" ") for text in piece_texts)
        self._words = _Segmenter(model)

    def encode(self, source: bytes) -> tuple[np.ndarray, np.ndarray]:
        text, origins = self._normalizer.normalize(source)
        words = [text] if self._crosses_words else _WORD.findall(text)
        codes = np.frombuffer(b"".join(map(self._words.__getitem__, words)), np.int32)
        ids = np.where(codes < 0, np.int32(self._words.unknown_id), codes)
        boundaries = np.append(
            0, np.cumsum(np.where(codes < 0, -codes, self._lengths[ids]))
        )
        return ids, origins[boundaries]


class _Segmenter(dict):
    """A bounded cache mapping normalized words to their packed token IDs.

    Unknown pieces have no fixed length, so they are stored as their negated byte length.
    """

    def __init__(self, model: bytes):
        super().__init__()
        # Disable normalization by appending protobuf fields, which override the earlier values.
        identity_spec = bytes([_CHARACTER_MAP << 3 | _DELIMITED, 0])
        identity_spec += bytes(
            [_ADD_DUMMY_PREFIX << 3, False, _REMOVE_EXTRA_SPACES << 3, False]
        )
        override = (
            bytes([_NORMALIZER_SPEC << 3 | _DELIMITED, len(identity_spec)])
            + identity_spec
        )
        self._processor = SentencePieceProcessor(model_proto=model + override)
        self.unknown_id = self._processor.unk_id()

    def __missing__(self, word: bytes) -> bytes:
        ids = self._processor.encode(word)
        if self.unknown_id in ids:
            pieces = self._processor.encode(word.decode(), out_type=str)
            ids = [
                -len(piece.encode()) if piece_id == self.unknown_id else piece_id
                for piece_id, piece in zip(ids, pieces)
            ]
        packed_ids = np.array(ids, np.int32).tobytes()
        if len(word) <= _MAX_CACHED_WORD_BYTES:
            if len(self) >= _MAX_CACHED_WORDS:
                self.clear()
            self[word] = packed_ids
        return packed_ids


def _merge_message_fields(messages: list[bytes]) -> dict[int, int | bytes]:
    """Merge partial protobuf messages, keeping the last value of each field."""
    return {
        field_number: values[-1]
        for field_number, values in _parse_message(b"".join(messages)).items()
    }


def _parse_message(data: bytes) -> dict[int, list[int | bytes]]:
    """Parse a protobuf message into a list of values per field number."""
    fields, stream = defaultdict(list), iter(data)
    while tag := _read_varint(stream):
        if tag & 7 == _VARINT:
            fields[tag >> 3].append(_read_varint(stream))
        else:
            length = (
                _read_varint(stream) if tag & 7 == _DELIMITED else _FIXED_BYTES[tag & 7]
            )
            fields[tag >> 3].append(bytes(islice(stream, length)))
    return fields


def _read_varint(stream: Iterator[int]) -> int:
    value = 0
    for position, byte in enumerate(stream):
        value |= (byte & 0x7F) << 7 * position
        if byte < 0x80:
            break
    return value
