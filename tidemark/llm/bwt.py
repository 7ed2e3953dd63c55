"""Builds Burrows-Wheeler transforms of string collections and merges them by interleave refinement.

A BWT lists the symbol preceding each suffix, in sorted suffix order. Strings are terminated by
symbol 0, and terminators sort in the order of their strings.

Merging requires neither the original texts nor another suffix sort. After round h the merged order
is known up to *blocks* of suffixes with a common prefix of length h, and a block is one interval in
each shard. Prepending a symbol to a block gives a block of the next round. A boundary between two
suffixes that first appears in round h means their longest common prefix (LCP) is exactly h, so the
LCP array is a by-product. Only a block that has just gained a boundary can produce another, so
each round skips all other blocks.

See Holt and McMillan, "Merging of multi-string BWTs with applications", 2014; Egidi and Manzini,
"Lightweight BWT and LCP merging via the Gap algorithm", 2017; and Beller and others, "Computing
the longest common prefix array based on the Burrows-Wheeler transform", 2013.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from tidemark.llm.batches import expand_ranges, run_starts

SYMBOL_BITS = 10
MAX_SHARD_SYMBOLS = 2**21

# Number of symbols that fit into one sort key alongside the suffix position.
_KEY_SYMBOLS = 4


def transform(symbols: np.ndarray) -> np.ndarray:
    """Compute the BWT of one shard of concatenated strings, sorting suffixes by prefix doubling."""
    size = len(symbols)
    bits = MAX_SHARD_SYMBOLS.bit_length() - 1
    if size > MAX_SHARD_SYMBOLS:
        raise ValueError(
            f"a shard holds at most {MAX_SHARD_SYMBOLS} symbols, not {size}"
        )
    positions = np.arange(size)
    rank = np.empty(size, np.int64)
    prefix_len = _KEY_SYMBOLS
    packed = np.sort(_pack_leading_symbols(symbols) << bits | positions)
    keys = packed >> bits
    tied = packed & (MAX_SHARD_SYMBOLS - 1)
    terminated = np.flatnonzero(keys & (2**SYMBOL_BITS - 1) == 0)
    keys[terminated] = ~terminated
    while len(tied):
        starts = run_starts(keys)
        sizes = np.diff(starts, append=len(tied))
        rank[tied] = np.repeat(positions[starts], sizes)
        unresolved = np.flatnonzero(np.repeat(sizes > 1, sizes))
        tied = tied[unresolved]
        positions = positions[unresolved]
        packed = np.sort((rank[tied] << bits | rank[tied + prefix_len]) << bits | tied)
        keys = packed >> bits
        tied = packed & (MAX_SHARD_SYMBOLS - 1)
        prefix_len = 2 * prefix_len
    preceding = np.empty_like(symbols)
    preceding[rank] = np.roll(symbols, 1)
    return preceding


def _pack_leading_symbols(symbols: np.ndarray) -> np.ndarray:
    """Pack the leading symbols of each suffix into one integer, zero-padded past the terminator."""
    keys = symbols.astype(np.int64)
    next_symbols = symbols
    for step in range(1, _KEY_SYMBOLS):
        next_symbols = np.roll(symbols, -step) * (next_symbols != 0)
        keys = keys << SYMBOL_BITS | next_symbols
    return keys


class Shard:
    """A BWT with its LF mapping, which maps each suffix to the suffix one symbol longer."""

    def __init__(self, preceding: np.ndarray):
        self.preceding = preceding
        self.size = len(preceding)
        self.counts = np.bincount(preceding, minlength=2**SYMBOL_BITS)
        self._longer = np.empty(self.size, np.int64)
        self._longer[np.argsort(preceding, kind="stable")] = np.arange(self.size)

    def rows_in_text_order(self, lengths: np.ndarray) -> np.ndarray:
        """Return the inverse suffix array. The string `lengths` include their terminators."""
        ranks = np.empty(self.size, np.int64)
        rows = np.arange(len(lengths))
        positions = np.cumsum(lengths) - 1
        while len(rows):
            ranks[positions] = rows
            has_previous = self.preceding[rows] != 0
            rows = self._longer[rows[has_previous]]
            positions = positions[has_previous] - 1
        return ranks


class _RankIndex:
    """Answers rank queries (occurrences of a symbol before a BWT position) in constant time.

    Each shard has one bit vector per symbol, with a cumulative popcount for each 64-bit word.
    """

    def __init__(self, shards: Sequence[Shard]):
        present = sum(shard.counts for shard in shards) > 0
        n_words = max(shard.size for shard in shards) // 64 + 1
        self._symbol_starts = n_words * (np.cumsum(present) - 1)
        bits = np.zeros((len(shards), n_words * present.sum()), np.int64)
        for shard_bits, shard in zip(bits, shards):
            rows = np.arange(shard.size)
            np.add.at(
                shard_bits,
                self._symbol_starts[shard.preceding] + (rows >> 6),
                1 << (rows & 63),
            )
        self._bits = bits.view(np.uint64)
        self._running = np.bitwise_count(self._bits).cumsum(1, np.int32)
        self._shard_starts = bits.shape[1] * np.arange(len(shards))[:, None]

    def prepend(self, symbols: np.ndarray, boundaries: np.ndarray) -> np.ndarray:
        """Map suffix boundaries (one row per shard) to their positions after prepending symbols."""
        word_indices = (
            (boundaries >> 6) + self._symbol_starts.take(symbols) + self._shard_starts
        )
        tail_counts = np.bitwise_count(
            self._bits.take(word_indices) >> (boundaries & 63).view(np.uint64)
        )
        return (self._running.take(word_indices) - tail_counts).astype(np.int64)


def merge(shards: Sequence[Shard], depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the interleave of the shards and the merged LCP array, capped at `depth`.

    The interleave gives the source shard of each merged suffix; suffixes that share their first
    `depth` symbols are ordered by shard. The LCP array gives the length of the prefix that each
    suffix shares with its predecessor. Terminators never match.
    """
    sizes = np.array([shard.size for shard in shards])
    lcp = np.full(sizes.sum() + 1, depth, np.int32)
    offsets = np.zeros((len(shards), len(lcp)), np.int32)
    (low, high), rank_index = _initial_blocks(shards), _RankIndex(shards)
    lcp[0] = 0
    for prefix_len in range(depth):
        boundaries = high.sum(0)
        lcp[boundaries] = prefix_len
        for shard_offsets, block_ends in zip(offsets, high):
            shard_offsets[boundaries] = block_ends
        if not len(boundaries) or prefix_len == depth - 1:
            break
        symbols, blocks = _preceding_symbols(shards, low, high)
        high = rank_index.prepend(symbols, high.take(blocks, 1))
        new = np.flatnonzero(lcp[high.sum(0)] == depth)
        low = rank_index.prepend(symbols[new], low.take(blocks[new], 1))
        high = high.take(new, 1)
    counts = np.diff(offsets.compress(lcp < depth, 1)).T
    shard_ids = np.tile(np.arange(len(shards), dtype=np.int16), len(counts))
    return np.repeat(shard_ids, counts.ravel()), lcp[:-1]


def _initial_blocks(shards: Sequence[Shard]) -> tuple[np.ndarray, np.ndarray]:
    """Return the bounds of the initial blocks: one per terminator, then one per other symbol."""
    counts = np.stack([shard.counts for shard in shards])
    terminator_sizes = np.repeat(
        np.eye(len(shards), dtype=np.int64), counts[:, 0], axis=1
    )
    sizes = np.hstack([terminator_sizes, counts[:, 1:]])
    sizes = sizes[:, sizes.any(0)]
    high = sizes.cumsum(1)
    return high - sizes, high


def _preceding_symbols(
    shards: Sequence[Shard], low: np.ndarray, high: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each block's distinct preceding symbols, except terminators, with the block index."""
    blocks, shard_pairs = np.arange(low.shape[1]), []
    for shard, starts, sizes in zip(shards, low, high - low):
        symbols = shard.preceding[expand_ranges(starts, sizes)]
        shard_pairs.append(symbols.astype(np.int64) << 32 | np.repeat(blocks, sizes))
    pairs = np.sort(np.concatenate(shard_pairs))
    pairs = pairs[np.searchsorted(pairs, 1 << 32) :]
    pairs = pairs[run_starts(pairs)]
    return pairs >> 32, pairs & 0xFFFFFFFF
