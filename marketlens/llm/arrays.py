"""NumPy utilities for code that runs on the executors."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective 64-bit hash with full avalanche."""
    values = values.view(np.uint64)
    mixed = values ^ (values >> 30)
    mixed *= _MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= _MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each contiguous segment, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the first element in each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return is_run_start


def groups(labels: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each distinct label with its indices, both in ascending order."""
    if len(labels):
        # Downcast where possible: NumPy's stable sort uses radix sort for types of up to 16 bits.
        min_dtype = np.result_type(
            *map(np.min_scalar_type, (labels.min(), labels.max()))
        )
        order = np.argsort(
            labels.astype(min_dtype) if min_dtype.itemsize < 4 else labels,
            kind="stable",
        )
        for indices in np.split(
            order, np.flatnonzero(run_start_mask(labels[order]))[1:]
        ):
            yield int(labels[indices[0]]), indices


def to_contiguous_array(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    """Return an Arrow record batch or table column as a single contiguous array."""
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column


class Ragged:
    """A ragged array: variable-length rows stored contiguously in ``values``."""

    def __init__(self, values: np.ndarray, lengths: np.ndarray):
        self.values = values
        self.lengths = lengths
        self.offsets = lengths_to_offsets(lengths)

    @classmethod
    def from_arrow(cls, column: pa.Array | pa.ChunkedArray) -> "Ragged":
        """Build from an Arrow column of numeric lists without nulls."""
        column = to_contiguous_array(column)
        return cls(column.flatten().to_numpy(), np.diff(column.offsets.to_numpy()))

    def to_arrow(self) -> pa.ListArray:
        """Convert to an Arrow list array. Spark has no unsigned types, so uint64 becomes int64."""
        values = (
            self.values.view(np.int64)
            if self.values.dtype == np.uint64
            else self.values
        )
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), values)

    def __len__(self) -> int:
        return len(self.lengths)

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.offsets[row] : self.offsets[row + 1]]

    def rows(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def take(self, indices: np.ndarray) -> "Ragged":
        """Select the rows at ``indices``, in the given order."""
        lengths = self.lengths[indices]
        return Ragged(
            self.values[concat_ranges(self.offsets[indices], lengths)], lengths
        )

    def where(self, mask: np.ndarray) -> "Ragged":
        """Filter the values by a boolean mask, preserving the number of rows."""
        indices = np.flatnonzero(mask)
        return Ragged(
            self.values[indices], np.diff(np.searchsorted(indices, self.offsets))
        )

    def substitute(self, lookup_table: "Ragged") -> "Ragged":
        """Replace each value with the entire row of ``lookup_table`` at that index."""
        replacements = lookup_table.take(self.values)
        return Ragged(replacements.values, np.diff(replacements.offsets[self.offsets]))

    def sums(self, terms: np.ndarray) -> np.ndarray:
        """Sum ``terms``, one per value, within each row. Each sum is independent of other rows."""
        row_sums = np.zeros(len(self), terms.dtype)
        is_nonempty = self.lengths > 0
        row_sums[is_nonempty] = np.add.reduceat(terms, self.offsets[:-1][is_nonempty])
        return row_sums

    def as_sets(self, max_copies: int = 1) -> "Ragged":
        """Sort and deduplicate each row, keeping at most ``max_copies`` of each value."""
        sorted_rows = Ragged(self.values.copy(), self.lengths)
        for row in np.flatnonzero(self.lengths > 1):
            sorted_rows[row].sort()
        mask = np.ones(len(self.values), bool)
        mask[max_copies:] = (
            sorted_rows.values[max_copies:] != sorted_rows.values[:-max_copies]
        )
        mask[concat_ranges(self.offsets[:-1], np.minimum(self.lengths, max_copies))] = (
            True
        )
        return sorted_rows.where(mask)


class KeyIndex:
    """Binary search over sorted, distinct hashes. A low-bit prefilter rejects most misses."""

    def __init__(self, keys: np.ndarray):
        self.keys = keys
        self._mask = (8 << len(keys).bit_length()) - 1
        self._occupied = np.zeros(self._mask + 1, bool)
        self._occupied[keys & self._mask] = True

    def find(self, probes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the matching probes and their positions in ``keys``."""
        candidates = np.flatnonzero(self._occupied[probes & self._mask])
        positions = np.searchsorted(self.keys, probes[candidates]).clip(
            max=len(self.keys) - 1
        )
        is_match = self.keys[positions] == probes[candidates]
        return candidates[is_match], positions[is_match]
