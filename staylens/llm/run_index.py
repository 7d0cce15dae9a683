"""A run-length Burrows-Wheeler index over byte strings (Gagie, Navarro and Prezza, 2018).

The Burrows-Wheeler transform (BWT) lists the symbol preceding each sorted suffix, and has long runs
in repetitive text. The index stores these runs and samples the suffix array only at run boundaries.

Matching statistics (Boucher et al., 2021) are computed by traversing each string backwards with the
LF mapping. Within a run, the suffixes above and below are preceded by the same symbol, so both
match lengths grow by one. The neighbour changes only at a run boundary, to a sampled suffix.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from staylens.llm.arrays import duplicate_mask, lengths_to_offsets, run_start_mask


@dataclass(frozen=True)
class RunIndex:
    """A run-length BWT with suffix array samples at run boundaries.

    ``text`` concatenates the strings, each followed by a sentinel, and ``ends`` holds the sentinel
    positions. Runs are ordered by row. Run ``r`` covers rows ``[run_rows[r], run_rows[r + 1])``,
    and ``heads[r]`` and ``tails[r]`` are the suffix array values of its first and last row.
    """

    text: np.ndarray
    ends: np.ndarray
    run_symbols: np.ndarray
    run_rows: np.ndarray
    heads: np.ndarray
    tails: np.ndarray

    @classmethod
    def of(cls, strings: Sequence[bytes]) -> "RunIndex":
        text = np.frombuffer(b"\0".join([*strings, b""]), np.uint8)
        ends = (
            lengths_to_offsets(np.array([len(string) + 1 for string in strings]))[1:]
            - 1
        )
        # Reserve symbol 0 for sentinels so they sort before every byte.
        symbols = text + np.uint16(1)
        symbols[ends] = 0
        suffixes = _suffix_array(symbols, ends)
        bwt = symbols[suffixes - 1]
        rows = np.append(np.flatnonzero(run_start_mask(bwt)), len(text)).astype(
            np.int32
        )
        first_rows, last_rows = rows[:-1], rows[1:] - 1
        return cls(
            text, ends, bwt[first_rows], rows, suffixes[first_rows], suffixes[last_rows]
        )

    def matching_statistics(self) -> np.ndarray:
        """Return the length of the longest repeated substring starting at each ``text`` offset."""
        # Sorted by symbol, the runs LF-map to consecutive, adjacent row ranges.
        order = np.argsort(self.run_symbols, kind="stable")
        lf_shifts = np.empty(len(order), np.int32)
        lf_shifts[order] = (
            lengths_to_offsets(np.diff(self.run_rows)[order])[:-1]
            - self.run_rows[order]
        )
        symbols = self.run_symbols[order]
        same_symbol = np.flatnonzero((symbols[1:] == symbols[:-1]) & (symbols[1:] > 0))
        upper = order[same_symbol]
        lower = order[same_symbol + 1]
        head_lcp, tail_lcp = np.zeros((2, len(order)), np.int32)
        head_lcp[lower] = tail_lcp[upper] = 1 + self._common(
            self.tails[upper], self.heads[lower]
        )

        # Traverse all strings in lockstep, longest first, starting from their sentinel rows.
        lengths = np.diff(self.ends, prepend=-1) - 1
        rows = np.argsort(-lengths, kind="stable").astype(np.int32)
        ends = self.ends[rows]
        lcp_above, lcp_below = np.zeros((2, len(rows)), np.int32)
        statistics = np.zeros(len(self.text), np.int32)
        active_counts = len(rows) - np.cumsum(np.bincount(lengths))[:-1]
        runs = np.stack(
            [self.run_rows[:-1], self.run_rows[1:] - 1, head_lcp, tail_lcp, lf_shifts],
            1,
        )
        row_to_run = np.repeat(
            np.arange(len(runs), dtype=np.int32), np.diff(self.run_rows)
        )
        for step, n_active in enumerate(active_counts.tolist(), 1):
            rows = rows[:n_active]
            first, last, new_above, new_below, shift = runs.take(
                row_to_run.take(rows), axis=0
            ).T
            lcp_above = np.where(rows == first, new_above, lcp_above[:n_active] + 1)
            lcp_below = np.where(rows == last, new_below, lcp_below[:n_active] + 1)
            rows = rows + shift
            statistics[ends[:n_active] - step] = np.maximum(lcp_above, lcp_below)
        return statistics

    def _common(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """Compute each suffix pair's longest common prefix (LCP) length, eight bytes at a time."""
        padded = np.pad(self.text, (0, 8))
        words = np.ndarray(len(self.text), "<u8", padded, strides=1)
        suffix_lengths = _distances_to_end(self.ends)
        limits = np.minimum(suffix_lengths[first], suffix_lengths[second])
        lengths = np.zeros(len(first), np.int32)
        active_pairs, offset = np.arange(len(first)), 0
        while len(active_pairs):
            differences = (
                words[first[active_pairs] + offset]
                ^ words[second[active_pairs] + offset]
            )
            lengths[active_pairs] += (
                np.bitwise_count(~differences & differences - np.uint64(1)) >> 3
            )
            offset += 8
            active_pairs = active_pairs[
                (differences == 0) & (limits[active_pairs] > offset)
            ]
        return np.minimum(lengths, limits)


def _distances_to_end(ends: np.ndarray) -> np.ndarray:
    """Return the distance from each position to its string's sentinel."""
    return (
        np.repeat(ends, np.diff(ends, prepend=-1)) - np.arange(ends[-1] + 1)
    ).astype(np.int32)


def _suffix_array(symbols: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling, re-sorting only tied suffixes.

    Sentinels are distinct and ordered by position, so no comparison runs past one.
    """
    size, depth = len(symbols), 7
    padded = np.pad(symbols, (0, depth))
    keys = np.zeros(size, np.int64)
    for step in range(depth):
        keys = keys << 9 | padded[step : step + size]
    suffix_lengths = _distances_to_end(ends)
    short_suffixes = np.flatnonzero(suffix_lengths < depth)
    keys[short_suffixes] &= -1 << 9 * (
        depth - suffix_lengths[short_suffixes].astype(np.int64)
    )

    suffixes = np.argsort(keys).astype(np.int32)
    # Packed keys cannot distinguish sentinels, so break ties by position for keys containing one.
    is_short = suffix_lengths[suffixes] < depth
    suffixes[is_short] = short_suffixes[np.argsort(keys[short_suffixes], kind="stable")]
    is_group_start = run_start_mask(keys[suffixes]) | is_short

    ranks = np.empty(size, np.int32)
    rows = np.arange(size, dtype=np.int32)
    tied = suffixes
    while len(rows):
        ranks[tied] = groups = np.maximum.accumulate(rows * is_group_start)
        remaining = np.flatnonzero(duplicate_mask(is_group_start))
        rows, tied = rows[remaining], tied[remaining]
        keys = groups[remaining].astype(np.int64) << 32 | ranks.take(tied + depth)
        order = np.argsort(keys, kind="stable")
        suffixes[rows] = tied = tied[order]
        is_group_start = run_start_mask(keys[order])
        depth = 2 * depth
    return suffixes
