"""Suffix array and longest common prefix (LCP) array construction for one shard of text, in NumPy."""

from __future__ import annotations

import numpy as np

from ionloom.llm.arrays import uint64_view, run_offsets

# Two ranks and a position are packed into one 64-bit sort key, since NumPy's sort is far faster than argsort.
_POSITION_BITS = 21
MAX_SHARD_BYTES = (1 << _POSITION_BITS) - 1
_INITIAL_DEPTH = 5
_LANE_LENGTH = 128


def suffix_array(data: np.ndarray) -> np.ndarray:
    """Return the start of every suffix of `data`, in lexicographic order (Larsson and Sadakane, 2007).

    Uses prefix doubling. Suffixes with the same `depth`-byte prefix form a group, ranked by its position
    in the array. Each pass sorts only the groups that still contain ties, by the rank of the suffix
    `depth` bytes later, which doubles the depth.
    """
    size = len(data)
    if size > MAX_SHARD_BYTES:
        raise ValueError(f"a shard holds at most {MAX_SHARD_BYTES} bytes")
    suffixes = np.empty(size, np.int32)
    ranks = np.zeros(size + 1, np.int32)
    unsorted = positions = np.arange(size)
    prefixes = (
        uint64_view(data)[:size].byteswap() >> np.uint64(64 - 8 * _INITIAL_DEPTH)
    ).view(np.int64)
    keys = prefixes << 3 | np.minimum(size - positions, _INITIAL_DEPTH)
    depth = _INITIAL_DEPTH
    while len(unsorted):
        packed = np.sort((keys << _POSITION_BITS | positions).view(np.uint64)).view(
            np.int64
        )
        suffixes[unsorted] = positions = packed & MAX_SHARD_BYTES
        group_offsets = run_offsets(packed >> _POSITION_BITS)
        group_sizes = np.diff(group_offsets)
        new_ranks = np.repeat(unsorted[group_offsets[:-1]] + 1, group_sizes)
        ranks[positions] = new_ranks
        tied = np.flatnonzero(np.repeat(group_sizes > 1, group_sizes))
        unsorted = unsorted[tied]
        positions = positions[tied]
        keys = new_ranks[tied] << _POSITION_BITS | ranks[positions + depth]
        depth *= 2
    return suffixes


def lcp_array(data: np.ndarray, suffixes: np.ndarray, limit: int) -> np.ndarray:
    """Return the LCP length of each suffix and its predecessor, capped at `limit` bytes (Kasai et al., 2001).

    The LCP of the suffix that starts one byte later is at most one byte shorter, so the comparison resumes
    there. The text is split into lanes that are scanned in one vectorised loop, eight bytes per comparison.
    """
    size, data_u64 = len(data), uint64_view(data)
    predecessors = np.full(size, size, np.int32)
    lcp = np.empty(size, np.int32)
    predecessors[suffixes[1:]] = suffixes[:-1]
    positions = np.arange(0, size, _LANE_LENGTH)
    ends = np.minimum(positions + _LANE_LENGTH, size)
    match_lengths = np.zeros_like(positions)
    while len(positions):
        prev_positions = predecessors[positions]
        max_lengths = np.minimum(size - np.maximum(positions, prev_positions), limit)
        diff_bits = (
            data_u64[positions + match_lengths]
            ^ data_u64[np.minimum(prev_positions + match_lengths, size)]
        )
        equal_bytes = np.bitwise_count((diff_bits - np.uint64(1)) & ~diff_bits) >> 3
        lcp[positions] = match_lengths = np.minimum(
            match_lengths + equal_bytes, max_lengths
        )
        is_done = (equal_bytes < 8) | (match_lengths == max_lengths)
        positions = positions + is_done
        match_lengths = np.maximum(match_lengths - is_done, 0)
        if not (is_active := positions < ends).all():
            positions = positions[is_active]
            ends = ends[is_active]
            match_lengths = match_lengths[is_active]
    return lcp[suffixes]
