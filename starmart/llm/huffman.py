"""Canonical, length-limited Huffman coding of token ids with numpy.

``code_lengths`` finds the best prefix code whose codes have at most ``limit``
bits (package-merge). Codes are canonical: ordered by length, then by symbol,
so the lengths alone describe the code. ``encode`` packs ids into one bit
string; ``decode`` starts at many checkpoints at once and looks each code up
in a table of all bit patterns of the longest length.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

LIMIT = 20


class Code(NamedTuple):
    """Codes and their bit counts by symbol, and the decoding table."""

    codes: np.ndarray
    lengths: np.ndarray
    table: np.ndarray


def code_lengths(counts: np.ndarray, limit: int = LIMIT) -> np.ndarray:
    """Bits of each symbol's code; 0 for a symbol that never occurs."""
    used = np.flatnonzero(counts)
    lengths = np.zeros(len(counts), np.uint8)
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    if len(used) > 1 << limit:
        raise ValueError(f"{len(used)} symbols do not fit into codes of {limit} bits")
    by_count = used[np.argsort(counts[used], kind="stable")]
    single = counts[by_count].astype(np.float64)
    merged, levels = single, [np.ones(len(single), bool)]
    for _ in range(limit - 1):
        packages = merged[: len(merged) // 2 * 2].reshape(-1, 2).sum(axis=1)
        both = np.concatenate((single, packages))
        order = np.argsort(both, kind="stable")
        merged = both[order]
        levels.append(order < len(single))
    take = 2 * len(used) - 2
    for is_single in reversed(levels):
        chosen = int(is_single[:take].sum())
        lengths[by_count[:chosen]] += 1
        take = 2 * (take - chosen)
    return lengths


def build(lengths: np.ndarray) -> Code:
    """The canonical code with these lengths."""
    used = np.flatnonzero(lengths)
    order = used[np.argsort(lengths[used], kind="stable")]
    longest = int(lengths.max(initial=1))
    spans = np.int64(1) << (longest - lengths[order].astype(np.int64))
    starts = np.cumsum(spans) - spans
    codes = np.zeros(len(lengths), np.uint64)
    codes[order] = starts >> (longest - lengths[order].astype(np.int64))
    entries = (order.astype(np.uint32) << np.uint32(5)) | lengths[order]
    table = np.zeros(1 << longest, np.uint32)
    table[: int(spans.sum())] = np.repeat(entries, spans)
    return Code(codes, lengths, table)


def encode(ids: np.ndarray, code: Code) -> tuple[bytes, np.ndarray]:
    """The ids' bits, and the bit offset at which each id starts."""
    bits = code.lengths[ids].astype(np.int64)
    ends = np.cumsum(bits)
    starts = ends - bits
    word = starts >> 5
    shift = (64 - (starts & 31) - bits).astype(np.uint64)
    placed = code.codes[ids] << shift
    n = int(ends[-1] >> 5) + 2 if len(ids) else 0
    # No two codes share a bit, so adding them sets the bits; sums below 2^53 are exact.
    packed = np.bincount(word, (placed >> np.uint64(32)).astype(np.float64), n)
    packed += np.bincount(word + 1, (placed & np.uint64(0xFFFFFFFF)).astype(np.float64), n)
    return packed.astype(">u4").tobytes(), starts


def decode(packed: bytes, starts: np.ndarray, counts: np.ndarray, code: Code) -> np.ndarray:
    """The ids of all runs, one after the other; run i has ``counts[i]`` ids from bit ``starts[i]`` on."""
    longest = len(code.table).bit_length() - 1
    raw = np.frombuffer(packed + bytes(4), np.uint8).astype(np.uint32)
    window = (raw[:-3] << 24) | (raw[1:-2] << 16) | (raw[2:-1] << 8) | raw[3:]
    out = np.empty(int(counts.sum()), np.uint32)
    order = np.argsort(-counts, kind="stable")
    at, to, left = starts[order].astype(np.int64), (np.cumsum(counts) - counts)[order], counts[order]
    for step in range(int(left.max(initial=0))):
        live = int(np.searchsorted(-left, -step))  # runs with more than ``step`` ids come first
        bit = at[:live]
        found = code.table[(window[bit >> 3] >> (32 - longest - (bit & 7)).astype(np.uint32)) & np.uint32((1 << longest) - 1)]
        out[to[:live] + step] = found >> np.uint32(5)
        at[:live] += found & np.uint32(31)
    return out
