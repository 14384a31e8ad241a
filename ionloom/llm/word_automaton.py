"""Compute checksums of all words and word n-grams in a batch of texts with an Aho-Corasick automaton.

The automaton's dictionary holds the distinct words of a chunk of text, each wrapped in delimiters, with the
word's CRC-32 and length as its payload. A single scan emits these payloads in text order. Because a CRC is
linear, an n-gram's checksum is derived from the payloads of its words without building the n-gram string.
"""

from __future__ import annotations

import re
import string
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa

from ionloom.llm.arrays import binary_to_ragged, offsets_to_row_indices
from ionloom.llm.words import NOT_ALPHANUMERIC

# Each chunk of about this many bytes gets its own dictionary, which bounds the automaton's memory.
CHUNK_BYTES = 1 << 20
# A word adds one state per byte, so longer words bypass the automaton and have their payloads computed directly.
MAX_DICTIONARY_WORD_BYTES = 255
_LONG_WORD_PATTERN = re.compile(rb" ([^ ]{%d,})" % (MAX_DICTIONARY_WORD_BYTES + 1))
_DELIMITERS = bytes(
    chain.from_iterable(range(low, high + 1) for low, high in NOT_ALPHANUMERIC)
)
_NORMALISATION_TABLE = bytes.maketrans(
    string.ascii_uppercase.encode()
    + _DELIMITERS.translate(None, string.ascii_uppercase.encode()),
    string.ascii_lowercase.encode().ljust(len(_DELIMITERS)),
)


@dataclass(frozen=True)
class WordChecksums:
    """The CRC-32 and byte length of every word. Text t has the words from `offsets[t]` to `offsets[t + 1]`."""

    crcs: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> WordChecksums:
        """Lowercase ASCII letters and split on non-alphanumeric ASCII characters. A null text has no words."""
        data, text_offsets = binary_to_ragged(texts)
        normalised = (
            np.insert(data, text_offsets, ord(" "))
            .tobytes()
            .translate(_NORMALISATION_TABLE)
        )
        matches = [
            _scan_words(chunk) + (start, 0)
            for start, chunk in _split_into_chunks(normalised, chunk_bytes)
        ]
        ends, payloads = np.concatenate([np.empty((0, 2), np.int64), *matches]).T
        offsets = np.searchsorted(
            ends, text_offsets + np.arange(len(text_offsets)), "right"
        )
        return cls(payloads.astype(np.uint32), payloads >> 32, offsets)

    def runs(self, max_words: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each n from 1 to `max_words`, yield the row indices and CRC-32s of all space-joined word n-grams."""
        row_indices = offsets_to_row_indices(self.offsets)
        crcs = self.crcs
        yield row_indices, crcs
        for shift in range(1, max_words):
            prefix_crcs = crc32_combine(
                crcs[:-1],
                np.uint32(zlib.crc32(b" ")),
                np.ones_like(self.lengths[shift:]),
            )
            crcs = crc32_combine(prefix_crcs, self.crcs[shift:], self.lengths[shift:])
            is_same_row = row_indices[:-shift] == row_indices[shift:]
            yield row_indices[shift:][is_same_row], crcs[is_same_row]


def crc32_combine(
    first: np.ndarray, second: np.ndarray, second_lengths: np.ndarray
) -> np.ndarray:
    """Return the CRC-32 of two concatenated strings, given the CRC of each and the length of the second.

    Appending n bytes acts on the first CRC as a linear map. The map for one byte is stored as a lookup table
    and then squared for each bit of n.
    """
    single_bytes = (
        np.arange(256, dtype=np.uint32) << np.arange(0, 32, 8, dtype=np.uint32)[:, None]
    )
    shifted = [
        zlib.crc32(b"\0", value) ^ zlib.crc32(b"\0")
        for value in single_bytes.ravel().tolist()
    ]
    table = np.array(shifted, np.uint32).reshape(single_bytes.shape)
    crcs = first.copy()
    for bit in range(int(second_lengths.max(initial=0)).bit_length()):
        indices = np.flatnonzero(second_lengths >> bit & 1)
        crcs[indices] = _apply_linear_map(table, crcs[indices])
        table = _apply_linear_map(table, table)
    return crcs ^ second


def _apply_linear_map(table: np.ndarray, values: np.ndarray) -> np.ndarray:
    return (
        table[0][values & 255]
        ^ table[1][values >> 8 & 255]
        ^ table[2][values >> 16 & 255]
        ^ table[3][values >> 24]
    )


def _split_into_chunks(text: bytes, chunk_bytes: int) -> Iterator[tuple[int, bytes]]:
    """Yield (start offset, chunk) pairs. Each chunk begins and ends with a space, shared with the adjacent chunk."""
    start = 0
    while start < len(text) - 1:
        end = text.index(b" ", min(start + chunk_bytes, len(text) - 1))
        yield start, text[start : end + 1]
        start = end


def _scan_words(chunk: bytes) -> np.ndarray:
    """Return one row per word, in order: the position of its trailing space, and its packed length and CRC-32."""
    words = set(chunk.split())
    automaton = ahocorasick.Automaton()
    for word in words:
        if len(word) <= MAX_DICTIONARY_WORD_BYTES:
            automaton.add_word(
                f" {word.decode('latin-1')} ", _pack_length_and_crc(word)
            )
    automaton.make_automaton()
    matches = automaton.iter(chunk.decode("latin-1")) if len(automaton) else ()
    if len(automaton) < len(words):
        matches = sorted(
            [
                *matches,
                *(
                    (match.end(), _pack_length_and_crc(match[1]))
                    for match in _LONG_WORD_PATTERN.finditer(chunk)
                ),
            ]
        )
    return np.fromiter(chain.from_iterable(matches), np.int64).reshape(-1, 2)


def _pack_length_and_crc(word: bytes) -> int:
    return len(word) << 32 | zlib.crc32(word)
