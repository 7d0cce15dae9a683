"""Directly addressable codes (Brisaboa, Ladra and Navarro, 2013).

Each id is replaced by its frequency rank, which is split into chunks, low bits first. Level 0 holds
the first chunk of every value. A continuation bitmap flags values with more chunks, and the number
of set bits before a value is its position in the next level. A rank directory gives that count in
constant time, allowing random access to any id without decoding its neighbours.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from staylens.llm.arrays import lengths_to_offsets

# Chunks of these widths never cross a byte boundary.
_WIDTHS = (8, 4, 2, 1)
_WORDS_PER_SAMPLE = 8
# One continuation bit, plus the amortized cost of one 32-bit count per sample.
_MARK_BITS = 1 + 32 / (64 * _WORDS_PER_SAMPLE)


@dataclass(frozen=True)
class Level:
    width: int
    chunks: np.ndarray
    bitmap: np.ndarray
    directory: np.ndarray

    @classmethod
    def of(cls, width: int, chunks: np.ndarray, has_next: np.ndarray) -> "Level":
        chunks_per_byte = 8 // width
        columns = (
            np.pad(chunks, (0, -len(chunks) % chunks_per_byte))
            .reshape(-1, chunks_per_byte)
            .T
        )
        packed = np.zeros(columns.shape[1], np.uint8)
        for i, column in enumerate(columns):
            packed |= column << i * width
        flags = np.pad(has_next, (0, -len(has_next) % (64 * _WORDS_PER_SAMPLE)))
        bitmap = np.packbits(flags, bitorder="little").view("<u8")
        popcounts = (
            np.bitwise_count(bitmap)
            .reshape(-1, _WORDS_PER_SAMPLE)
            .sum(1, dtype=np.int64)
        )
        return cls(
            width, packed, bitmap, lengths_to_offsets(popcounts)[:-1].astype("<u4")
        )

    def chunks_at(self, positions: np.ndarray) -> np.ndarray:
        bit_offsets = positions * self.width
        return (
            self.chunks[bit_offsets >> 3] >> (bit_offsets & 7).astype(np.uint8)
            & (1 << self.width) - 1
        )

    def goes_on(self, positions: np.ndarray) -> np.ndarray:
        bitmap_bytes = self.bitmap.view(np.uint8)[positions >> 3]
        return (bitmap_bytes >> (positions & 7).astype(np.uint8) & 1).view(bool)

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the set continuation bits before each position."""
        word = positions >> 6
        low_mask = (np.uint64(1) << (positions & 63).astype(np.uint64)) - np.uint64(1)
        counts = self.directory[word // _WORDS_PER_SAMPLE].astype(np.int64)
        counts += np.bitwise_count(self.bitmap[word] & low_mask)
        for lag in range(1, _WORDS_PER_SAMPLE):
            counts += np.bitwise_count(self.bitmap[word - lag]) * (
                word % _WORDS_PER_SAMPLE >= lag
            )
        return counts


@dataclass(frozen=True)
class DirectCodes:
    """An encoded sequence of unsigned 32-bit ids. The last level needs no continuation bitmap."""

    length: int
    symbols: np.ndarray
    levels: list[Level]

    @classmethod
    def encode(cls, ids: np.ndarray) -> "DirectCodes":
        counts = np.bincount(ids, minlength=1)
        symbols = np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)]
        id_to_rank = np.zeros(len(counts), np.uint32)
        id_to_rank[symbols] = np.arange(len(symbols))
        values = id_to_rank[ids]
        levels = []
        for width in _find_optimal_widths(counts[symbols]):
            high_bits = values >> width
            has_next = high_bits > 0
            chunks = values.astype(np.uint8) & (1 << width) - 1
            values = high_bits.compress(has_next)
            levels.append(
                Level.of(width, chunks, has_next if len(values) else has_next[:0])
            )
        return cls(
            len(ids), symbols.astype("<u2" if len(counts) <= 1 << 16 else "<u4"), levels
        )

    def at(self, positions: np.ndarray) -> np.ndarray:
        """Decode the ids at arbitrary positions, looking each one up independently."""
        return self._read(positions, consecutive=False)

    def between(self, start: int, stop: int) -> np.ndarray:
        """Decode a range of ids. It is contiguous on every level, so each needs one rank query."""
        return self._read(np.arange(start, stop), consecutive=True)

    def _read(self, positions: np.ndarray, consecutive: bool) -> np.ndarray:
        values = self.levels[0].chunks_at(positions).astype(np.uint32)
        pending, shift = np.arange(len(positions)), 0
        for level, next_level in zip(self.levels, self.levels[1:]):
            continued = np.flatnonzero(level.goes_on(positions))
            pending = pending[continued]
            shift = shift + level.width
            if consecutive and len(continued):
                positions = level.rank(positions[continued[:1]]) + np.arange(
                    len(continued)
                )
            else:
                positions = level.rank(positions[continued])
            values[pending] |= (
                next_level.chunks_at(positions).astype(np.uint32) << shift
            )
        return self.symbols.take(values).astype("<u4")

    def sections(self) -> Iterator[np.ndarray]:
        """Yield the arrays to serialize, in the order ``from_sections`` expects."""
        widths = [level.width for level in self.levels]
        yield np.array([self.length, self.symbols.itemsize, *widths], "<u8")
        yield self.symbols
        for level in self.levels:
            yield from (level.chunks, level.bitmap, level.directory)

    @classmethod
    def from_sections(cls, sections: Iterator[np.ndarray]) -> "DirectCodes":
        length, symbol_bytes, *widths = next(sections).view("<u8").tolist()
        symbols = next(sections).view(f"<u{symbol_bytes}")
        levels = [
            Level(
                width,
                next(sections),
                next(sections).view("<u8"),
                next(sections).view("<u4"),
            )
            for width in widths
        ]
        return cls(length, symbols, levels)


def _find_optimal_widths(counts: np.ndarray) -> list[int]:
    """Find the chunk widths that minimize the encoded size, given the frequency of each rank."""
    n_bits = max(1, (len(counts) - 1).bit_length())
    best: dict[int, tuple[float, list[int]]] = {}
    for bit_offset in reversed(range(n_bits)):
        n_values = int(counts[1 << bit_offset if bit_offset else 0 :].sum())
        candidates = []
        for width in _WIDTHS:
            cost, tail = best.get(bit_offset + width, (0, []))
            candidates.append(
                (cost + n_values * (width + _MARK_BITS * bool(tail)), [width, *tail])
            )
        best[bit_offset] = min(candidates)
    return best[0][1]
