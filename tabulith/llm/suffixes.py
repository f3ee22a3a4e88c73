"""Per-shard suffix array construction using bucket-pointer refinement (Schürmann and Stoye, 2007)."""

import numpy as np

from tabulith.llm.arrays import slice_by_size, run_offsets

# Number of suffixes refined per chunk, sized to fit in the CPU cache.
_PORTION = 2**15


def build_suffix_array(symbols: np.ndarray, depth: int | None = None) -> np.ndarray:
    """Return suffix start positions sorted by at least the first ``depth`` symbols (all by default).

    Suffixes are first bucketed by their leading q-gram, and each holds a pointer to the first slot
    of its bucket. An unsorted bucket is then sorted by the pointers ``offset`` symbols ahead.
    Pointers are updated in place, so later chunks in a round benefit from earlier ones, and the
    offset can double each round.
    """
    size = len(symbols)
    qgrams, offset = _pack_leading_qgrams(symbols)
    order, qgrams = _sort_with_indices(qgrams)
    # The extra pointer is a sentinel for the empty suffix, which sorts first.
    pointers = np.full(size + 1, -1)
    slots = _split_buckets(order, pointers, np.arange(size), qgrams)

    bucket_offsets = run_offsets(pointers[order[slots]])
    pending = [
        slots[bucket_offsets[chunk.start] : bucket_offsets[chunk.stop]]
        for chunk in slice_by_size(np.diff(bucket_offsets), _PORTION)
    ]
    while pending and offset < (depth or size):
        pending = [
            remaining
            for slots in pending
            if len(remaining := _refine_buckets(order, pointers, slots, offset))
        ]
        offset *= 2
    return order


def _pack_leading_qgrams(symbols: np.ndarray) -> tuple[np.ndarray, int]:
    """Pack each suffix's leading q-gram into an int64, leaving room for an index. Return the q-grams and q."""
    symbol_bits = (int(symbols.max(initial=0)) + 1).bit_length()
    q = max(1, (63 - len(symbols).bit_length()) // symbol_bits)
    padded = np.concatenate([symbols.astype(np.int64) + 1, np.zeros(q, np.int64)])
    qgrams = np.zeros(len(symbols), np.int64)
    for offset in range(q):
        qgrams <<= symbol_bits
        qgrams |= padded[offset : offset + len(symbols)]
    return qgrams, q


def _refine_buckets(
    order: np.ndarray, pointers: np.ndarray, slots: np.ndarray, offset: int
) -> np.ndarray:
    """Sort the buckets in ``slots`` by the pointers at ``offset`` and return the slots that are still tied."""
    suffixes = order[slots]
    sort_indices, keys = _sort_with_indices(
        pointers[suffixes] * len(pointers)
        + (pointers.take(suffixes + offset, mode="clip") + 1)
    )
    order[slots] = suffixes[sort_indices]
    return _split_buckets(order, pointers, slots, keys)


def _sort_with_indices(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort non-negative keys and return the sort indices and the sorted keys.

    Where possible, key and index are packed into one integer, which is much faster than ``argsort``.
    """
    index_bits = len(keys).bit_length()
    if int(keys.max(initial=0)).bit_length() + index_bits > 63:
        order = np.argsort(keys)
        return order, keys[order]
    packed = keys << index_bits | np.arange(len(keys))
    packed.sort()
    return packed & (2**index_bits - 1), packed >> index_bits


def _split_buckets(
    order: np.ndarray, pointers: np.ndarray, slots: np.ndarray, keys: np.ndarray
) -> np.ndarray:
    """Create one bucket per run of equal keys and return the slots of the non-singleton buckets."""
    is_boundary = np.ones(len(keys) + 1, dtype=bool)
    is_boundary[1:-1] = keys[1:] != keys[:-1]
    pointers[order[slots]] = np.maximum.accumulate(slots * is_boundary[:-1])
    return slots.compress(~(is_boundary[:-1] & is_boundary[1:]))
