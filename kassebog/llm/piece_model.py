"""A reimplementation of the SentencePiece normaliser that tracks each byte's source offset."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from kassebog.errors import SettingsError

SPACE_MARK = "▁".encode()

# Field numbers and enum values of the model's protobuf messages.
_PIECES, _TRAINER, _NORMALISER = 1, 2, 3
_PIECE_KIND, _USER_DEFINED = 3, 4
_MODEL_KIND, _BPE, _SPACE_AS_SUFFIX = 3, 2, 24
_CHARACTER_MAP = 2
_DUMMY_PREFIX = 3
_SQUEEZE_SPACES = 4
_ESCAPE_SPACES = 5
# A serialised normaliser message with no character map, dummy prefix or whitespace collapsing.
_IDENTITY_NORMALISER = b"\x1a\x04\x18\x00\x20\x00"

_VARINT, _SIZED = 0, 2
_FIXED_BYTES = {1: 8, 5: 4}
_SPACE = ord(" ")


def _read_varint(message: bytes, pos: int) -> tuple[int, int]:
    value = shift = 0
    while True:
        value |= (message[pos] & 0x7F) << shift
        pos, shift = pos + 1, shift + 7
        if message[pos - 1] < 0x80:
            return value, pos


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes, bytes]]:
    """Yield the number, value and raw bytes of each field in a protobuf message."""
    pos = 0
    while pos < len(message):
        start = pos
        tag, pos = _read_varint(message, pos)
        if tag & 7 == _VARINT:
            value, pos = _read_varint(message, pos)
        else:
            size, pos = (
                _read_varint(message, pos)
                if tag & 7 == _SIZED
                else (_FIXED_BYTES[tag & 7], pos)
            )
            value, pos = message[pos : pos + size], pos + size
        yield tag >> 3, value, message[start:pos]


def _parse_settings(message: bytes) -> dict:
    return {number: value for number, value, _ in _fields(message)}


class CharacterMap:
    """A compiled character map: a double-array trie over UTF-8, then the replacement strings."""

    def __init__(self, compiled_map: bytes):
        trie_end = 4 + int.from_bytes(compiled_map[:4], "little")
        self._units = np.frombuffer(compiled_map[4:trie_end], "<u4").astype(np.int64)
        self._labels = self._units & 0x800000FF
        self._steps = self._units >> 10 << ((self._units & 0x200) >> 6)
        self._ends_key = self._units & 0x100 > 0
        self._replacements = compiled_map[trie_end:]

    def matches(self, data: np.ndarray) -> Iterator[tuple[int, int, bytes]]:
        """Yield the start, end and replacement of each non-overlapping leftmost-longest match.

        The trie traversal is vectorised over all start positions, advancing one byte per pass.
        """
        if not len(self._units):
            return
        lengths, values = np.zeros((2, len(data)), np.int64)
        starts = np.arange(len(data))
        nodes = np.full(len(data), self._steps[0])
        depth = 0
        while len(starts):
            byte = data.take(starts + depth, mode="clip")
            children = nodes ^ byte
            has_transition = (self._labels[children] == byte) & (
                starts + depth < len(data)
            )
            starts = starts[has_transition]
            children = children[has_transition]
            depth = depth + 1
            nodes = children ^ self._steps[children]
            is_match = self._ends_key[children]
            lengths[starts[is_match]] = depth
            values[starts[is_match]] = self._units[nodes[is_match]] & 0x7FFFFFFF
        end = 0
        for start in np.flatnonzero(lengths):
            if start >= end:
                end, value = start + lengths[start], values[start]
                yield start, end, self._replacements[
                    value : self._replacements.index(0, value)
                ]


class Normaliser:
    """Applies a model's text normalisation; ``bare_model`` is the model for pre-normalised input."""

    def __init__(self, model_proto: bytes):
        fields = list(_fields(model_proto))
        field_values = {number: value for number, value, _ in fields}
        trainer_spec, normaliser_spec = (
            _parse_settings(field_values.get(n, b"")) for n in (_TRAINER, _NORMALISER)
        )
        compiled_map = normaliser_spec.get(_CHARACTER_MAP, b"")
        self._map = CharacterMap(compiled_map)
        self._prefix = normaliser_spec.get(_DUMMY_PREFIX, True)
        self._squeeze = normaliser_spec.get(_SQUEEZE_SPACES, True)
        self._space = SPACE_MARK if normaliser_spec.get(_ESCAPE_SPACES, True) else b" "
        piece_types = (
            _parse_settings(piece).get(_PIECE_KIND)
            for n, piece, _ in fields
            if n == _PIECES
        )
        if trainer_spec.get(_SPACE_AS_SUFFIX):
            raise SettingsError(
                "models that put the space after a piece are not supported"
            )
        if (compiled_map or self._squeeze) and _USER_DEFINED in piece_types:
            raise SettingsError(
                "user-defined pieces need a model that leaves texts unchanged"
            )
        self.is_bpe = trainer_spec.get(_MODEL_KIND) == _BPE
        retained_fields = (
            encoded for number, _, encoded in fields if number != _NORMALISER
        )
        self.bare_model = b"".join(retained_fields) + _IDENTITY_NORMALISER

    def normalise(self, text: bytes) -> tuple[bytes, np.ndarray]:
        """Return the normalised text and offsets into ``text`` for each byte and for its end."""
        normalised, offsets = self._replace(text)
        is_blank = not text
        if self._squeeze:
            data = np.frombuffer(b" " + normalised, np.uint8)
            keep_mask = (data[1:] != _SPACE) | (data[:-1] != _SPACE)
            normalised = data[1:][keep_mask].tobytes()
            offsets = offsets[np.append(keep_mask, True)]
            is_blank = not normalised
        if self._prefix and not is_blank:
            normalised = b" " + normalised
            offsets = np.concatenate([offsets[:1], offsets])
        is_space = np.frombuffer(normalised + b"$", np.uint8) == _SPACE
        offsets = np.repeat(offsets, 1 + (len(self._space) - 1) * is_space)
        normalised = normalised.replace(b" ", self._space)
        end = len(normalised)
        while self._squeeze and normalised.endswith(self._space, 0, end):
            end -= len(self._space)
        return normalised[:end], offsets[: end + 1]

    def _replace(self, text: bytes) -> tuple[bytes, np.ndarray]:
        """Apply the character map. Each byte maps to the start of its source character or match."""
        data = np.frombuffer(text + b"$", np.uint8)
        is_char_start = data & 0xC0 != 0x80
        char_starts = np.maximum.accumulate(
            np.arange(len(data), dtype=np.int32) * is_char_start
        )
        chunks, offsets, pos = [], [], 0
        for start, end, replacement in self._map.matches(data[:-1]):
            chunks += [text[pos:start], replacement]
            offsets += [
                char_starts[pos:start],
                np.full(len(replacement), start, np.int32),
            ]
            pos = end
        return b"".join([*chunks, text[pos:]]), np.concatenate(
            [*offsets, char_starts[pos:]]
        )
