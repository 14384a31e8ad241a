"""Tokenise text with a `tokenizers` vocabulary file, caching each word's token ids per Python worker.

Byte-pair tokenizers never merge across word boundaries, and most words occur many times. Each batch is
therefore split into words, which are looked up in a bounded cache. Only cache misses go through the tokenizer.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable
from itertools import batched, chain
from operator import attrgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from ionloom.llm.arrays import (
    GOLDEN_GAMMA,
    ragged_to_binary,
    binary_to_ragged,
    uint64_view,
    mix64,
    lengths_to_offsets,
    concat_ranges,
)
from ionloom.llm.words import in_ranges

Ragged = tuple[np.ndarray, np.ndarray]

_SLOT_BITS = 21
_MAX_CACHED_IDS = 1 << 24
_WORD_BATCH_SIZE = 1 << 15
# Small enough that the token objects are freed before the garbage collector scans them.
_WORDS_PER_MODEL_RUN = 256
_BYTE_MASKS = np.array([(1 << 8 * size) - 1 for size in range(9)], np.uint64)
_LETTER_RANGES = ((0x41, 0x5A), (0x61, 0x7A))
# Line feed, digits and common punctuation. Pipes and brackets are excluded because special tokens contain them.
_WORD_TERMINATOR_RANGES = ((0x0A, 0x0A), (0x21, 0x3B), (0x3F, 0x40))
_VISIBLE_ASCII_RANGES = ((0x21, 0x7E),)
# UTF-8 lead bytes that never start a whitespace character.
_VISIBLE_RANGES = (*_VISIBLE_ASCII_RANGES, (0xC3, 0xE0), (0xE4, 0xF4))
_PLAIN_WORD_PATTERN = " ?[A-Za-zÀ-ÖØ-öø-ÿ]+"
_PROBE_TEXT = "It's a  proBe, e.g. of  12 345 CUTS...\nThey'll do;\n\nÉté.\nÀ\nla \u00a0\t 字 x.\u0301 b2b-a@b's'?! end. "


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in `folder`, which defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class _WordCache:
    """A two-way set-associative cache from words of up to 23 bytes to their token ids, keyed by the raw bytes."""

    def __init__(
        self, encode: Callable[[pa.Array], tuple[np.ndarray, np.ndarray, np.ndarray]]
    ) -> None:
        self._encode = encode
        self._forget()

    def _forget(self) -> None:
        # Each slot holds a key of three 64-bit integers, then a packed pointer: the ids' pool offset and count.
        self._slots = np.zeros((1 << _SLOT_BITS, 4), np.uint64)
        self._pool, self._used = np.empty(_MAX_CACHED_IDS, "<u4"), 0

    def ids(
        self, data: np.ndarray, boundaries: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids of the words in `data` delimited by `boundaries`, and the token count per word."""
        if self._used > _MAX_CACHED_IDS:
            self._forget()
        data_u64 = uint64_view(data)
        starts = boundaries[:-1]
        lengths = np.diff(boundaries)
        key = [
            data_u64[np.minimum(starts + byte_offset, len(data))]
            & _BYTE_MASKS.take(lengths - byte_offset, mode="clip")
            for byte_offset in (0, 8, 16)
        ]
        key[2] |= lengths.view(np.uint64) << np.uint64(56)
        slot = (
            mix64((key[2] * GOLDEN_GAMMA + key[1]) * GOLDEN_GAMMA + key[0])
            >> np.uint64(64 - _SLOT_BITS)
        ).view(np.int64)
        *cached_key, pointers = self._slots.take(slot, axis=0).T
        primary_misses = np.flatnonzero(
            (cached_key[0] != key[0])
            | (cached_key[1] != key[1])
            | (cached_key[2] != key[2])
            | (lengths > 23)
        )
        missed_keys = np.column_stack([column[primary_misses] for column in key])
        secondary = self._slots[slot[primary_misses] ^ 1]
        is_miss = (secondary[:, :3] != missed_keys).any(axis=1) | (
            lengths[primary_misses] > 23
        )
        misses, pointers[primary_misses] = primary_misses[is_miss], secondary[:, 3]

        pointers[misses] = self._add(ragged_to_binary(data, boundaries).take(misses))
        # Frequent words tend to be cached first, so only evict a primary entry if the secondary slot is also occupied.
        insert_slot = slot[primary_misses] ^ (
            (cached_key[2][primary_misses] > 0) & (secondary[:, 2] == 0)
        )
        should_cache = is_miss & (lengths[primary_misses] <= 23)
        self._slots[insert_slot[should_cache]] = np.column_stack(
            [missed_keys, pointers[primary_misses]]
        )[should_cache]
        pool_starts = pointers.astype(np.int64) >> 32
        counts = pointers.astype(np.int64) & 0xFFFFFFFF
        return self._pool[concat_ranges(pool_starts, counts)], counts

    def _add(self, words: pa.Array) -> np.ndarray:
        distinct = words.dictionary_encode()
        ids, id_starts, counts = self._encode(distinct.dictionary.cast(pa.string()))
        pool_start, self._used = self._used, self._used + len(ids)
        if self._used > len(self._pool):
            self._pool = np.resize(self._pool, self._used)
        self._pool[pool_start : self._used] = ids
        return ((pool_start + id_starts) << 32 | counts)[distinct.indices.to_numpy()]


class Encoder:
    """Encodes batches of texts exactly as `Tokenizer.encode(text, add_special_tokens=False)` does.

    Falls back to encoding whole texts if word-by-word encoding gives different ids for a probe text.
    """

    def __init__(self, definition: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._letters, self._table = self._spelling(), _WordCache(self._encode_unseen)
        probe = _PROBE_TEXT + " ".join(
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        )
        self._by_words = np.array_equal(
            self._encode_words(pa.array([probe]))[0], self._encode_whole([probe])[0]
        )

    def encode(self, texts: pa.Array, end_id: int | None = None) -> Ragged:
        """Return the uint32 token ids of all texts and their offsets, appending `end_id` to each text if given."""
        ids, offsets = (
            self._encode_words(texts)
            if self._by_words
            else self._encode_whole(texts.fill_null("").tolist())
        )
        if end_id is None:
            return ids, offsets
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))

    def _encode_words(self, texts: pa.Array) -> Ragged:
        data, text_offsets = binary_to_ragged(texts)
        boundaries = _word_boundaries(data, text_offsets)
        chunks = (
            boundaries[start : start + _WORD_BATCH_SIZE + 1]
            for start in range(0, len(boundaries), _WORD_BATCH_SIZE)
        )
        ids, counts = zip(
            *(
                self._table.ids(data[chunk[0] : chunk[-1]], chunk - chunk[0])
                for chunk in chunks
            )
        )
        return (
            np.concatenate(ids),
            lengths_to_offsets(np.concatenate(counts))[
                np.searchsorted(boundaries, text_offsets)
            ],
        )

    def _encode_whole(self, texts: list[str]) -> Ragged:
        encode = self._tokenizer.encode_batch_fast
        ids = [
            encoding.ids
            for batch in batched(texts, 256)
            for encoding in encode(list(batch), add_special_tokens=False)
        ]
        return np.fromiter(chain.from_iterable(ids), "<u4"), lengths_to_offsets(
            list(map(len, ids))
        )

    def _encode_unseen(
        self, words: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Encode uncached words, returning the token ids and each word's start offset and token count.

        A plain word is always a single pre-token, so it is passed directly to the model, which is several times faster.
        """
        is_plain = pc.match_substring_regex(words, f"^{_PLAIN_WORD_PATTERN}$").to_numpy(
            zero_copy_only=False
        )
        plain_data, plain_offsets = binary_to_ragged(words.filter(is_plain))
        latin1_lines = (
            np.insert(plain_data, plain_offsets[1:], ord("\n"))
            .tobytes()
            .decode()
            .encode("latin-1")
        )
        code_points = self._letters.take(np.frombuffer(latin1_lines, np.uint8), axis=0)
        pre_tokens = (
            code_points[code_points > 0].tobytes().decode("utf-32-le").split("\n")[:-1]
        )
        token_ids, counts = [], []
        for batch in batched(pre_tokens, _WORDS_PER_MODEL_RUN):
            tokens = list(map(self._tokenizer.model.tokenize, batch))
            token_ids += map(attrgetter("id"), chain.from_iterable(tokens))
            counts += map(len, tokens)
        plain_ids = np.array(token_ids, "<u4")
        other_ids, other_offsets = self._encode_whole(
            words.filter(~is_plain).to_pylist()
        )

        offsets = np.append(
            lengths_to_offsets(counts), len(plain_ids) + other_offsets[1:]
        )
        word_indices = (
            np.where(is_plain, np.cumsum(is_plain), len(counts) + np.cumsum(~is_plain))
            - 1
        )
        return (
            np.concatenate([plain_ids, other_ids]),
            offsets[word_indices],
            np.diff(offsets)[word_indices],
        )

    def _spelling(self) -> np.ndarray:
        """Build a lookup table from Latin letters and space to their normalised, pre-tokenised code points, zero-padded."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer

        def preprocess(text: str) -> str:
            text = normalizer.normalize_str(text) if normalizer else text
            return (
                "".join(piece for piece, _ in pre_tokenizer.pre_tokenize_str(text))
                if pre_tokenizer
                else text
            )

        table = [
            preprocess(char) if re.fullmatch(_PLAIN_WORD_PATTERN, char) else char
            for char in map(chr, range(256))
        ]
        table[ord(" ")] = preprocess(" a").removesuffix(preprocess("a"))
        return np.array(table, "<U").view("<u4").reshape(len(table), -1)


class SharedTokenizer:
    """Broadcasts the contents of a vocabulary file, so executors do not need access to the file itself."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            self._shared = spark.sparkContext.broadcast({"definition": file.read()})

    def encoder(self) -> Encoder:
        """Return this worker's encoder. It is cached in the broadcast value and reused across the job's tasks."""
        state = self._shared.value
        if "encoder" not in state:
            state["encoder"] = Encoder(state["definition"])
        return state["encoder"]


def _word_boundaries(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return positions no token spans: before a word's leading space, after its last letter, and after a single line feed."""
    is_boundary = np.zeros(len(data) + 1, bool)
    is_visible = in_ranges(data, _VISIBLE_RANGES)
    is_newline = data == ord("\n")
    is_letter_end = in_ranges(data, _LETTER_RANGES)
    # All characters with lead byte 0xC3 are letters, except the multiplication and division signs.
    is_letter_end[1:] |= (data[:-1] == 0xC3) & (data[1:] != 0x97) & (data[1:] != 0xB7)
    is_boundary[:-2] = (data[:-1] == ord(" ")) & is_visible[1:]
    is_boundary[1:-1] |= is_letter_end[:-1] & in_ranges(
        data[1:], _WORD_TERMINATOR_RANGES
    )
    is_boundary[2:-1] |= (
        (in_ranges(data[:-2], _VISIBLE_ASCII_RANGES) | is_letter_end[:-2])
        & is_newline[1:-1]
        & is_visible[2:]
    )
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)
