"""Vectorised word splitting and hashing for a batch of texts, with no Python loop over rows or words."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from ionloom.llm.arrays import (
    GOLDEN_GAMMA,
    ragged_to_binary,
    binary_to_ragged,
    uint64_view,
    mix64,
    lengths_to_offsets,
    concat_ranges,
)

ByteRanges = tuple[tuple[int, int], ...]

# Inclusive byte ranges of word separators. All are ASCII, so a multi-byte UTF-8 character is never split.
WHITE_SPACE: ByteRanges = ((0x09, 0x0D), (0x20, 0x20))
NOT_ALPHANUMERIC: ByteRanges = ((0x00, 0x2F), (0x3A, 0x60), (0x7B, 0x7F))


def in_ranges(data: np.ndarray, byte_ranges: ByteRanges) -> np.ndarray:
    mask = np.zeros(len(data), bool)
    for low, high in byte_ranges:
        mask |= data - np.uint8(low) <= high - low
    return mask


def lower_ascii(data: np.ndarray) -> np.ndarray:
    return data + in_ranges(data, ((ord("A"), ord("Z")),)).view(np.uint8) * np.uint8(32)


@dataclass(frozen=True)
class Words:
    """Word i is `data[starts[i]:ends[i]]`, and text t has the words from `offsets[t]` to `offsets[t + 1]`."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, separators: ByteRanges) -> Words:
        """Lowercase ASCII letters and split on `separators`. A null text has no words."""
        data, text_offsets = binary_to_ragged(texts)
        data = lower_ascii(data)
        is_word_byte = ~in_ranges(data, separators)
        is_continuation = np.zeros(len(data) + 1, bool)
        is_continuation[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
        is_continuation[text_offsets] = False
        starts = np.flatnonzero(is_word_byte & ~is_continuation[:-1])
        return cls(
            data,
            starts,
            np.flatnonzero(is_word_byte & ~is_continuation[1:]) + 1,
            np.searchsorted(starts, text_offsets),
        )

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each full word, computed in eight-byte blocks."""
        data_u64 = uint64_view(self.data)
        lengths = self.ends - self.starts

        def hash_block(starts: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
            excess_bits = (8 * np.maximum(8 - remaining_bytes, 0)).view(np.uint64)
            return mix64(
                (data_u64[starts] << excess_bits)
                + remaining_bytes.view(np.uint64) * GOLDEN_GAMMA
            )

        hashes = hash_block(self.starts, lengths)
        long_words = np.flatnonzero(lengths > 8)
        extra_blocks = (lengths[long_words] - 1) // 8
        word_indices = np.repeat(long_words, extra_blocks)
        byte_offsets = 8 * concat_ranges(np.ones_like(extra_blocks), extra_blocks)
        np.add.at(
            hashes,
            word_indices,
            hash_block(
                self.starts[word_indices] + byte_offsets,
                lengths[word_indices] - byte_offsets,
            ),
        )
        return hashes

    def spelled(self, indices: np.ndarray) -> pa.Array:
        """Return the words at `indices` as a binary array."""
        lengths = self.ends[indices] - self.starts[indices]
        return ragged_to_binary(
            self.data[concat_ranges(self.starts[indices], lengths)],
            lengths_to_offsets(lengths),
        )


def ngram_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash the n-gram of `size` words at each position. The caller must drop n-grams that cross a text boundary."""
    count = max(len(hashes) - size + 1, 0)
    ngrams = hashes[:count].copy()
    for shift in range(1, size):
        ngrams *= GOLDEN_GAMMA
        ngrams += hashes[shift : shift + count]
    return mix64(ngrams)
