"""SentencePiece normalization that tracks the source offset of each output byte."""

import re
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

# The symbol that represents a space in SentencePiece vocabularies.
SPACE_SYMBOL = "▁".encode()

_SPACE = ord(" ")
# Maps a match's start offset in the source to (end offset, replacement).
_Matches = dict[int, tuple[int, bytes]]


class Aligned(NamedTuple):
    """UTF-8 text with the source offset of each byte, plus a trailing end offset."""

    text: bytes
    origins: np.ndarray

    def replace(self, matches: _Matches) -> "Aligned":
        """Apply matches left to right, aligning each replacement's bytes to the match start."""
        chunks, origins, cursor = [], [], 0
        for start, (stop, replacement) in sorted(matches.items()):
            if start >= cursor:
                chunks += [self.text[cursor:start], replacement]
                origins += [
                    self.origins[cursor:start],
                    self.origins[start].repeat(len(replacement)),
                ]
                cursor = stop
        return Aligned(
            b"".join([*chunks, self.text[cursor:]]),
            np.concatenate([*origins, self.origins[cursor:]]),
        )


class CharacterMap:
    """Precompiled normalization rules: a double-array trie of UTF-8 keys, then the replacements."""

    def __init__(self, charsmap: bytes):
        trie_size = int.from_bytes(charsmap[:4], "little")
        units = np.frombuffer(charsmap, "<u4", trie_size // 4, offset=4).astype(
            np.int64
        )
        # Unpack the bit fields of each unit (Darts-clone format).
        self._label = units & 0x800000FF
        self._is_key = units & 0x100 > 0
        self._children = np.arange(len(units)) ^ (units >> 10 << ((units & 0x200) >> 6))
        self._value = units & 0x7FFFFFFF
        self._replacements = charsmap[4 + trie_size :]

    def longest_matches(self, source: np.ndarray, starts: np.ndarray) -> _Matches:
        """Find the longest match at each offset in ``starts`` with a vectorized trie traversal."""
        matches = {}
        nodes, stops = np.zeros_like(starts), starts
        while len(starts):
            labels = source[stops]
            nodes = self._children[nodes] ^ labels
            stops = stops + 1
            is_prefix = self._label[nodes] == labels
            is_match = is_prefix & self._is_key[nodes]
            value_offsets = self._value[self._children[nodes[is_match]]]
            for start, stop, value_offset in zip(
                starts[is_match].tolist(), stops[is_match].tolist(), value_offsets
            ):
                value_end = self._replacements.index(0, value_offset)
                matches[start] = stop, self._replacements[value_offset:value_end]
            is_active = is_prefix & (stops < len(source))
            starts = starts[is_active]
            stops = stops[is_active]
            nodes = nodes[is_active]
        return matches


@dataclass(frozen=True)
class Normalizer:
    """Applies a model's normalization rules. ``protected`` symbols are never rewritten."""

    character_map: CharacterMap | None
    add_dummy_prefix: bool
    remove_extra_spaces: bool
    protected: tuple[bytes, ...] = ()

    def normalize(self, source: bytes) -> Aligned:
        """Return the normalized, aligned text, using plain spaces instead of ``SPACE_SYMBOL``."""
        data = np.frombuffer(source, np.uint8)
        is_char_start = np.append(data & 0xC0 != 0x80, True)
        origins = np.maximum.accumulate(
            np.arange(len(is_char_start), dtype=np.int32) * is_char_start
        )
        matches = {}
        if self.character_map:
            matches = self.character_map.longest_matches(
                data, np.flatnonzero(is_char_start[:-1])
            )
        for symbol in sorted(self.protected, key=len):
            matches |= _find_symbol_matches(source, symbol, symbol)
        aligned = Aligned(source, origins).replace(matches)

        start = 0
        if self.remove_extra_spaces:
            aligned = _collapse_spaces(aligned)
            while (match := matches.get(start, (start + 1, source[start : start + 1])))[
                1
            ] == b" ":
                start = match[0]
        text, origins = aligned.replace(
            _find_symbol_matches(aligned.text, SPACE_SYMBOL, b" ")
        )
        if self.add_dummy_prefix and source:
            text = b" " + text
            origins = np.append(np.int32(start), origins)
        if self.remove_extra_spaces:
            text = text.rstrip(b" ")
        return Aligned(text, origins[: len(text) + 1])


def _find_symbol_matches(text: bytes, symbol: bytes, replacement: bytes) -> _Matches:
    if symbol not in text:
        return {}
    starts = (
        match.start() for match in re.finditer(b"(?=%s)" % re.escape(symbol), text)
    )
    return {start: (start + len(symbol), replacement) for start in starts}


def _collapse_spaces(aligned: Aligned) -> Aligned:
    """Strip leading spaces and collapse each run to the spaces from its first source character."""
    data = np.frombuffer(aligned.text, np.uint8)
    origins = aligned.origins
    is_space = data == _SPACE
    run_start = np.maximum.accumulate(np.arange(1, len(data) + 1) * ~is_space)
    keep_mask = ~is_space | ((run_start > 0) & (origins[run_start] == origins[:-1]))
    return Aligned(data[keep_mask].tobytes(), origins[np.append(keep_mask, True)])
