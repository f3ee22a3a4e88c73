"""An FM-index (Ferragina and Manzini, 2000) over one shard, with vectorized multi-phrase search."""

import numpy as np

from tabulith.llm.arrays import sizes_to_offsets, concat_ranges
from tabulith.llm.suffixes import build_suffix_array

SAMPLE_RATE = 16
# Left-pads shorter phrases to a common length.
PADDING = -1


class BitVector:
    """A packed bit vector with constant-time rank queries."""

    def __init__(self, bits: np.ndarray) -> None:
        self._words = np.zeros(len(bits) // 64 + 1, dtype="<u8")
        packed = np.packbits(bits, bitorder="little")
        self._words.view(np.uint8)[: len(packed)] = packed
        self._ones_before = sizes_to_offsets(np.bitwise_count(self._words))
        self.zeros = len(bits) - self._ones_before[-1]

    def __getitem__(self, positions: np.ndarray) -> np.ndarray:
        return (
            self._words[positions >> 6] >> (positions & 63).astype(np.uint64) & 1
        ).astype(bool)

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of set bits before each position."""
        word_indices = positions >> 6
        masks = (np.uint64(1) << (positions & 63).astype(np.uint64)) - np.uint64(1)
        return self._ones_before[word_indices] + np.bitwise_count(
            self._words[word_indices] & masks
        )


class WaveletTree:
    """A sequence stored as one bit vector per symbol bit, in the pointerless wavelet matrix layout.

    Each level stably partitions the symbols by one bit, zeros first and starting from the least significant
    bit, so the leaves are sorted by symbol. Descending from position ``i`` along symbol ``c`` therefore
    yields the number of smaller symbols plus the rank of ``c`` at ``i``.
    """

    def __init__(self, symbols: np.ndarray) -> None:
        self._levels = []
        for level in range(int(symbols.max()).bit_length()):
            is_one = (symbols & (1 << level)) != 0
            self._levels.append(BitVector(is_one))
            symbols = np.concatenate(
                [symbols.compress(~is_one), symbols.compress(is_one)]
            )

    def descend(
        self, positions: np.ndarray, symbols: np.ndarray | None = None
    ) -> np.ndarray:
        """Map each position to the leaf level along the given symbol, defaulting to the symbol at that position."""
        for level, bits in enumerate(self._levels):
            ones_before = bits.rank(positions)
            is_one = bits[positions] if symbols is None else (symbols >> level) & 1
            positions = np.where(
                is_one, bits.zeros + ones_before, positions - ones_before
            )
        return positions


class FMIndex:
    """The Burrows-Wheeler transform of positive symbols, with a suffix array sampled every ``sample_rate`` text positions."""

    def __init__(self, symbols: np.ndarray, sample_rate: int = SAMPLE_RATE) -> None:
        terminated = np.append(symbols, 0).astype(np.int32)
        suffix_array = build_suffix_array(terminated)
        is_sampled = suffix_array % sample_rate == 0
        self._size = len(terminated)
        self._largest = terminated.max()
        self._transform = WaveletTree(terminated[suffix_array - 1])
        self._sampled = BitVector(is_sampled)
        self._samples = suffix_array[is_sampled]

    def find(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the phrase index and start position of every match, given a matrix with one phrase per row."""
        phrase_indices, starts, ends = self._search(phrases)
        return np.repeat(phrase_indices, ends - starts), self._locate(
            concat_ranges(starts, ends - starts)
        )

    def _search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Run a backward search and return the indices of the matching phrases and their suffix array ranges."""
        candidates = np.flatnonzero(phrases.max(axis=1) <= self._largest)
        bounds = np.tile([[0], [self._size]], len(candidates))
        for column in reversed(range(phrases.shape[1])):
            symbols = phrases[candidates, column]
            bounds = np.where(
                symbols == PADDING, bounds, self._transform.descend(bounds, symbols)
            )
            has_match = bounds[0] < bounds[1]
            candidates = candidates[has_match]
            bounds = bounds[:, has_match]
        return candidates, bounds[0], bounds[1]

    def _locate(self, rows: np.ndarray) -> np.ndarray:
        """Resolve suffix array rows to text positions by applying the LF mapping until a sampled position is reached."""
        positions = np.empty(len(rows), np.int64)
        pending = np.arange(len(rows))
        steps = 0
        while len(pending):
            is_sampled = self._sampled[rows]
            positions[pending[is_sampled]] = (
                self._samples[self._sampled.rank(rows[is_sampled])] + steps
            )
            pending = pending[~is_sampled]
            rows = self._transform.descend(rows[~is_sampled])
            steps = steps + 1
        return positions
