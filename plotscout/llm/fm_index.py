"""A word-level FM-index over one shard, with batched phrase search.

Follows Ferragina and Manzini, "Opportunistic data structures with applications" (2000), with the
wavelet tree of Grossi, Gupta and Vitter (2003). Symbols are word ids rather than characters, so
matches align with word boundaries and a ten-word phrase takes ten steps.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from plotscout.llm.arrays import sizes_to_offsets, ranges, run_offsets


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the start positions of all suffixes in sorted order. The last symbol must be unique.

    Suffixes are first sorted by as many symbols as fit in an int64. Each round doubles that prefix
    length for the suffixes still tied (Larsson and Sadakane, "Faster suffix sorting", 2007).
    """
    count = len(symbols)
    symbol_bits = max(int(symbols.max()).bit_length(), 1)
    prefix_length = 63 // symbol_bits
    keys = np.zeros(len(symbols), np.int64)
    for offset in range(prefix_length):
        keys <<= symbol_bits
        keys[: max(count - offset, 0)] |= symbols[offset:]
    starts = np.arange(count)
    tied = np.arange(count)
    rank = np.empty(count, np.int64)
    while len(tied):
        order = np.argsort(keys)
        starts[tied] = sorted_starts = starts[tied[order]]
        run_bounds = run_offsets(keys[order])
        run_lengths = np.diff(run_bounds)
        rank[sorted_starts] = np.repeat(tied[run_bounds[:-1]], run_lengths)
        tied = tied[np.repeat(run_lengths > 1, run_lengths)]
        keys = rank[starts[tied]] * count + rank[starts[tied] + prefix_length]
        prefix_length *= 2
    return starts


class RankedBits:
    """A bit vector with constant-time rank queries (the number of set bits before a position)."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self.words = np.pad(packed, (0, 8 + -len(packed) % 8)).view("<u8")
        self.before = sizes_to_offsets(np.bitwise_count(self.words))

    def __getitem__(self, positions: np.ndarray) -> np.ndarray:
        return (
            self.words[positions >> 6] >> (positions & 63).view(np.uint64) & 1
        ).view(np.int64)

    def rank(self, positions: np.ndarray) -> np.ndarray:
        mask = (np.uint64(1) << (positions & 63).view(np.uint64)) - np.uint64(1)
        return self.before[positions >> 6] + np.bitwise_count(
            self.words[positions >> 6] & mask
        )


class WaveletTree:
    """A wavelet tree that concatenates the nodes of each level into one bit vector.

    A node holds the symbols that share a bit prefix, so it starts after all `smaller` symbols.
    """

    def __init__(self, symbols: np.ndarray):
        height = max(int(symbols.max()).bit_length(), 1)
        self.smaller = sizes_to_offsets(np.bincount(symbols, minlength=1 << height))
        self.levels = {}
        symbols = symbols.astype(np.min_scalar_type((1 << height) - 1))
        for shift in reversed(range(height)):
            bits = symbols & 1 << shift != 0
            self.levels[shift] = RankedBits(bits)
            child_sizes = np.diff(self.smaller[:: 1 << shift])
            is_right = np.repeat(np.arange(len(child_sizes)) % 2 == 1, child_sizes)
            symbols[~is_right], symbols[is_right] = symbols.compress(
                ~bits
            ), symbols.compress(bits)

    def rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count the occurrences of each symbol before the corresponding position."""
        for shift in self.levels:
            positions = self._descend(shift, symbols >> shift, positions)
        return positions - self.smaller[symbols]

    def access(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the symbol at each position and its `rank` at that position."""
        symbols = np.zeros_like(positions)
        for shift, level in self.levels.items():
            symbols = symbols << 1 | level[positions]
            positions = self._descend(shift, symbols, positions)
        return symbols, positions - self.smaller[symbols]

    def _descend(
        self, shift: int, child: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        """Map positions in a node to positions in `child`, identified by its bit prefix."""
        level = self.levels[shift]
        ones = level.rank(positions) - level.rank(self.smaller[child >> 1 << shift + 1])
        return np.where(
            child & 1, self.smaller[child << shift] + ones, positions - ones
        )


class FmIndex:
    """A text's Burrows-Wheeler transform, plus the position of every `sample_every`-th suffix.

    Neither the text nor its full suffix array is stored. The last symbol must be unique.
    """

    def __init__(self, symbols: np.ndarray, sample_every: int = 8):
        starts = suffix_array(symbols)
        self.preceding = WaveletTree(symbols[starts - 1])
        is_sampled = starts % sample_every == 0
        self.sampled = RankedBits(is_sampled)
        self.samples = starts[is_sampled]

    def search(
        self, symbols: np.ndarray, stops: np.ndarray, sizes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run backward search for the non-empty phrases `symbols[stop - size : stop]`.

        Returns each phrase's range of suffix array rows, with one row per occurrence.
        """
        rows = self.preceding.smaller[symbols[stops - 1] + np.array([[0], [1]])]
        active, step = np.arange(len(stops)), 1
        while len(
            active := active[
                (sizes[active] > step) & (rows[0, active] < rows[1, active])
            ]
        ):
            step += 1
            symbol = symbols[stops[active] - step]
            ranks = self.preceding.rank(symbol, rows[:, active])
            rows[:, active] = self.preceding.smaller[symbol] + ranks
        return rows[0], rows[1]

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return each row's text position by following the LF mapping back to a sampled suffix."""
        positions = np.empty_like(rows)
        pending = np.arange(len(rows))
        steps = 0
        while len(pending):
            is_sampled = self.sampled[rows] == 1
            positions[pending[is_sampled]] = (
                self.samples[self.sampled.rank(rows[is_sampled])] + steps
            )
            symbols, ranks = self.preceding.access(rows[~is_sampled])
            rows = self.preceding.smaller[symbols] + ranks
            pending = pending[~is_sampled]
            steps += 1
        return positions


class ProbedPhrases(NamedTuple):
    """Phrases from one sequence, grouped by a probe: a half-length substring the group shares.

    Adjacent sliding windows usually fail to match for the same reason. A phrase can only match if
    its probe does, so one search can prune six ten-symbol windows with no false negatives.
    """

    stops: np.ndarray
    sizes: np.ndarray
    probe_stops: np.ndarray
    probe_sizes: np.ndarray
    groups: np.ndarray

    @classmethod
    def of(cls, starts: np.ndarray, sizes: np.ndarray) -> ProbedPhrases:
        probe_sizes = (sizes + 1) // 2
        strides = sizes - probe_sizes + 1
        probe_stops = -(-starts // strides) * strides + probe_sizes
        groups = np.union1d(run_offsets(probe_stops), run_offsets(probe_sizes))
        columns = (
            starts + sizes,
            sizes,
            probe_stops[groups[:-1]],
            probe_sizes[groups[:-1]],
            groups,
        )
        return cls(*(column.astype(np.int32) for column in columns))

    def search(self, index: FmIndex, symbols: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return matching phrase indices and their row ranges. Unknown symbols must be negative."""
        unknown_cumsum = sizes_to_offsets(symbols < 0)

        def find_matches(stops: np.ndarray, sizes: np.ndarray) -> np.ndarray:
            candidates = np.flatnonzero(
                unknown_cumsum[stops] == unknown_cumsum[stops - sizes]
            )
            low, high = index.search(symbols, stops[candidates], sizes[candidates])
            return np.array([candidates, low, high])[:, low < high]

        probes = find_matches(self.probe_stops, self.probe_sizes)[0]
        phrases = ranges(
            self.groups[probes], self.groups[probes + 1] - self.groups[probes]
        )
        matched, low, high = find_matches(self.stops[phrases], self.sizes[phrases])
        return phrases[matched], low, high
