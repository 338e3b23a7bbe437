"""Vectorized term hashing over the raw bytes of a text batch, without per-term strings."""

import unicodedata

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from candlemill.llm.words import group_offsets

_ASCII_FOLD_TABLE = bytes(
    b if b > 0x7F or chr(b).isalnum() else 0x20 for b in range(256)
).lower()
# The mask at index n keeps the low n bytes of a 64-bit value.
_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def hash_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash of each term and the number of terms per text.

    A term is a lowercased run of letters, marks and digits.
    """
    padded_texts = pc.binary_join_element_wise("", texts.fill_null(""), " ")
    offsets = group_offsets(pc.binary_length(padded_texts).to_numpy())
    raw_bytes = bytearray(padded_texts.buffers()[2])[: offsets[-1]] + b" " * 8
    data = np.frombuffer(raw_bytes.translate(_ASCII_FOLD_TABLE), np.uint8)
    u64_view = np.ndarray(len(data) - 7, "<u8", data, strides=1)
    _fold_non_ascii(data, u64_view)

    is_term = data != 0x20
    boundaries = np.flatnonzero(is_term[1:] != is_term[:-1])
    starts = boundaries[::2] + 1
    lengths = boundaries[1::2] - boundaries[::2]
    hashes = (
        u64_view[starts] & _BYTE_MASKS.take(lengths, mode="clip")
    ) * _HASH_MULTIPLIER
    pending = np.flatnonzero(lengths > 8)
    bytes_hashed = 8
    while len(pending):
        chunk = u64_view[starts[pending] + bytes_hashed] & _BYTE_MASKS.take(
            lengths[pending] - bytes_hashed, mode="clip"
        )
        hashes[pending] = (
            hashes[pending].byteswap() ^ chunk * _HASH_MULTIPLIER
        ) * _HASH_MULTIPLIER
        bytes_hashed += 8
        pending = pending[lengths[pending] > bytes_hashed]
    return hashes, np.diff(np.searchsorted(starts, offsets))


def _fold_non_ascii(data: np.ndarray, u64_view: np.ndarray) -> None:
    """Fold non-ASCII characters in place: lowercase term characters, replace others with spaces."""
    char_starts = np.flatnonzero(data >= 0xC0)
    widths = 2 + (data[char_starts] >= 0xE0) + (data[char_starts] >= 0xF0)
    encoded = pa.array(u64_view[char_starts] & _BYTE_MASKS[widths]).dictionary_encode()
    unique_chars = encoded.dictionary.to_numpy().view("S8").tolist()
    folded = (
        np.array([_fold_character(char) for char in unique_chars], "S4")
        .view(np.uint8)
        .reshape(-1, 4)
    )
    for byte_index in range(4):
        has_byte = widths > byte_index
        data[char_starts[has_byte] + byte_index] = folded[
            encoded.indices.to_numpy()[has_byte], byte_index
        ]


def _fold_character(character: bytes) -> bytes:
    if unicodedata.category(character.decode())[0] not in "LMN":
        return b" " * len(character)
    lower = character.decode().lower().encode()
    return lower if len(lower) == len(character) else character
