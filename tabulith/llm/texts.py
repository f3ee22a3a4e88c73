"""Columns of texts as flat arrays of bytes and words, for work inside tasks."""

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tabulith.llm.arrays import sizes_to_offsets, slice_by_size, concat_ranges, mix64

_SEPARATORS = bytes(code for code in range(128) if not chr(code).isalnum())
_NORMALIZATION_TABLE = bytes.maketrans(
    string.ascii_uppercase.encode() + _SEPARATORS,
    string.ascii_lowercase.encode() + bytes(len(_SEPARATORS)),
)
_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], dtype=np.uint64)


def slice_by_bytes(texts: pa.Array, limit: int) -> Iterator[slice]:
    """Slices of a column that hold up to ``limit`` bytes each, or one longer text."""
    return slice_by_size(pc.binary_length(texts).fill_null(0).to_numpy() + 1, limit)


def build_binary_array(data: bytes | np.ndarray, sizes: np.ndarray) -> pa.BinaryArray:
    """Cut bytes into values of the given sizes."""
    buffers = [
        None,
        pa.py_buffer(sizes_to_offsets(sizes).astype(np.int32)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.binary(), len(sizes), buffers)


def sliding_uint64(data: bytes) -> np.ndarray:
    """For every position, the eight bytes that begin there as one number; zeros follow the end."""
    return np.ndarray(len(data), dtype="<u8", buffer=data + bytes(8), strides=(1,))


class TextBuffer:
    """The UTF-8 bytes of a column, with one line feed after each text. Null counts as empty.

    Text ``i`` occupies ``sizes[i]`` positions from ``starts[i]``. The gaps keep spans and words of
    neighbouring texts from touching.
    """

    def __init__(self, column: pa.Array) -> None:
        values = column.cast(pa.binary()).fill_null(b"")
        self.data = b"\n".join([*values.to_pylist(), b""])
        self.sizes = pc.binary_length(values).to_numpy().astype(np.int64)
        self.starts = sizes_to_offsets(self.sizes + 1)[:-1]

    def __len__(self) -> int:
        return len(self.sizes)

    def owners(self, positions: np.ndarray) -> np.ndarray:
        """The number of the text that each position lies in."""
        return np.searchsorted(self.starts, positions, side="right") - 1

    def excerpts(self, starts: np.ndarray, ends: np.ndarray) -> list[bytes]:
        """The bytes of each span."""
        return [
            self.data[start:end] for start, end in zip(starts.tolist(), ends.tolist())
        ]

    def without(self, starts: np.ndarray, ends: np.ndarray) -> pa.BinaryArray:
        """Every text with these disjoint spans cut out."""
        kept = self.excerpts(
            np.sort(np.r_[self.starts, ends]),
            np.sort(np.r_[starts, self.starts + self.sizes]),
        )
        removed = np.bincount(
            self.owners(starts), ends - starts, minlength=len(self)
        ).astype(np.int64)
        return build_binary_array(b"".join(kept), self.sizes - removed)


class TokenizedTexts:
    """The words of texts: runs of ASCII letters, digits and non-ASCII characters, with A-Z in lower case.

    Word ``j`` lies between ``starts[j]`` and ``ends[j]``. Text ``i`` has ``counts[i]`` words, from
    number ``bounds[i]``.
    """

    def __init__(self, column: pa.Array) -> None:
        self.texts = TextBuffer(column)
        self._folded = self.texts.data.translate(_NORMALIZATION_TABLE)
        edges = np.flatnonzero(
            np.diff(np.frombuffer(self._folded, np.uint8) != 0, prepend=False)
        )
        self.starts = edges[0::2].copy()
        self.ends = edges[1::2].copy()
        self.bounds = np.append(
            np.searchsorted(self.starts, self.texts.starts), len(self.starts)
        )
        self.counts = np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """The number of each word's text."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def encode(self) -> tuple[np.ndarray, pa.BinaryArray]:
        """The number of each word in a vocabulary, and that vocabulary."""
        encoded = build_binary_array(
            self._folded.translate(None, b"\0"), self.ends - self.starts
        ).dictionary_encode()
        return encoded.indices.to_numpy(), encoded.dictionary

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word that is the same in every process."""
        loads = sliding_uint64(self._folded)
        sizes = self.ends - self.starts
        sums = loads[self.starts] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)]
        long = np.flatnonzero(sizes > 8)
        further = (sizes[long] - 1) // 8
        word = np.repeat(long, further)
        offset = 8 * concat_ranges(1, further)
        limbs = (
            loads[self.starts[word] + offset]
            & _LOW_BYTE_MASKS[np.minimum(sizes[word] - offset, 8)]
        )
        np.add.at(sums, word, mix64(limbs) * (offset + 1).astype(np.uint64))
        return mix64(sums)

    def stem_hashes(self, size: int) -> np.ndarray:
        """A hash of each word's first ``size`` bytes, eight at most, that differs from those of whole words."""
        masks = _LOW_BYTE_MASKS[np.minimum(self.ends - self.starts, size)]
        return mix64(~(sliding_uint64(self._folded)[self.starts] & masks))
