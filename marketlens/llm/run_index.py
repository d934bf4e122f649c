"""A run-length compressed Burrows-Wheeler transform (BWT) index over one shard of strings.

Based on Gagie, Navarro and Prezza, "Fully Functional Suffix Trees and Optimal Text Searching in
BWT-Runs Bounded Space" (2020). The index stores a constant number of values per BWT run, regardless
of how often the strings repeat.
"""

from dataclasses import dataclass

import numpy as np

from marketlens.llm.arrays import Ragged, run_start_mask, concat_ranges

# Alphabet: the end-of-text sentinel, the string separator, then the 256 byte values.
_END, _SEPARATOR, _FIRST_BYTE = 0, 1, 2
_SYMBOL_BITS = 9
_SYMBOLS_PER_KEY = 7


@dataclass(frozen=True)
class RunIndex:
    """Run-length encoded BWT of a collection of strings, each terminated by a separator."""

    # Start offset and length of each string in the concatenated text.
    starts: np.ndarray
    lengths: np.ndarray
    # Symbol and length of each BWT run.
    symbols: np.ndarray
    run_lengths: np.ndarray
    # Suffix array samples at the first and last row of each run. No other entries are stored.
    first_samples: np.ndarray
    last_samples: np.ndarray
    # Longest common prefix (LCP) length of each run's last suffix and the next run's first suffix.
    overlaps: np.ndarray

    @classmethod
    def build(cls, strings: Ragged, copy_counts: np.ndarray) -> "RunIndex":
        """Build an index over ``copy_counts[i]`` copies of each ``strings[i]``.

        Corresponding suffixes of copies sort adjacently and are preceded by the same byte, so copies
        only lengthen runs and each string is sorted once. Only full-string suffixes are preceded by
        different symbols (their own separators), which puts a run boundary between them.
        """
        starts = strings.offsets[:-1] + np.arange(len(strings))
        text = np.full(len(strings.values) + len(strings) + 1, _SEPARATOR, np.uint16)
        text[concat_ranges(starts, strings.lengths)] = (
            strings.values.astype(np.uint16) + _FIRST_BYTE
        )
        text[-1] = _END
        suffix_array = _SuffixArray(text)

        # A duplicated string gets two rows: one for its first copy and one for all the others.
        split_rows = np.sort(suffix_array.rows[starts[copy_counts > 1]])
        weights = np.append(np.repeat(copy_counts, strings.lengths + 1), 1)[
            suffix_array.order
        ]
        weights[split_rows] -= 1
        weights = np.insert(weights, split_rows, 1)
        order = np.insert(
            suffix_array.order, split_rows, suffix_array.order[split_rows]
        )

        bwt = text[order - 1]
        run_starts = np.flatnonzero(run_start_mask(bwt) | (bwt < _FIRST_BYTE))
        first_samples = order[run_starts]
        last_samples = order[np.append(run_starts[1:], len(order)) - 1]
        boundary_lcps = suffix_array.common_prefixes(
            last_samples[:-1], first_samples[1:]
        )
        run_lengths = np.add.reduceat(weights, run_starts)
        return cls(
            starts,
            strings.lengths,
            bwt[run_starts],
            run_lengths,
            first_samples,
            last_samples,
            boundary_lcps,
        )

    def matching_statistics(self) -> Ragged:
        """Return, for each position of each string, the longest match length at any other position.

        Inside a run, a suffix has the same neighbours as the suffix one position earlier, so its
        match is that suffix's match minus one byte. A longer match can only begin at a sampled run
        boundary, so a running maximum of the match end positions is sufficient.
        """
        text_length = self.lengths.sum() + len(self.lengths) + 1
        match_ends = np.arange(text_length)
        for samples in (self.last_samples[:-1], self.first_samples[1:]):
            np.maximum.at(match_ends, samples, samples + self.overlaps)
        positions = concat_ranges(self.starts, self.lengths)
        clipped_ends = np.minimum(
            match_ends[positions], np.repeat(self.starts + self.lengths, self.lengths)
        )
        return Ragged(np.maximum.accumulate(clipped_ends) - positions, self.lengths)


class _SuffixArray:
    """Suffix array built by prefix doubling. Each round re-sorts only the tied suffixes."""

    def __init__(self, text: np.ndarray):
        text_length = len(text)
        padded = np.concatenate([text, np.full(_SYMBOLS_PER_KEY, _END, np.uint16)])
        self._keys = np.zeros(text_length, np.int64)
        for offset in range(_SYMBOLS_PER_KEY):
            self._keys <<= _SYMBOL_BITS
            self._keys |= padded[offset : offset + text_length]

        # ``order`` is the suffix array and ``rows`` its inverse (ranks). Tied suffixes share a rank.
        self.order = np.argsort(self._keys)
        self.rows = np.empty(text_length, np.int32)
        self._rows_by_depth: dict[int, np.ndarray] = {}
        tied_rows = np.arange(text_length)
        suffixes = self.order
        keys = self._keys[self.order]
        depth = _SYMBOLS_PER_KEY
        while len(tied_rows):
            is_group_start = run_start_mask(keys)
            ranks = np.maximum.accumulate(tied_rows * is_group_start)
            self.rows[suffixes] = ranks
            self._rows_by_depth[depth] = self.rows.copy()

            still_tied = np.flatnonzero(
                ~(is_group_start & np.append(is_group_start[1:], True))
            )
            tied_rows = tied_rows[still_tied]
            suffixes = suffixes[still_tied]
            keys = ranks[still_tied] << 32 | self.rows[suffixes + depth]
            # The keys are already sorted except within short ranges, which suits a merge sort.
            sort_order = np.argsort(keys, kind="stable")
            suffixes = suffixes[sort_order]
            keys = keys[sort_order]
            self.order[tied_rows] = suffixes
            depth *= 2

    def common_prefixes(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the longest common prefix (LCP) length of each pair of suffixes."""
        lcp = np.zeros(len(left), np.int64)
        same_key_pairs = np.flatnonzero(
            (self._keys[left] == self._keys[right]) & (left != right)
        )
        left_pos = left[same_key_pairs]
        right_pos = right[same_key_pairs]
        for depth, ranks in reversed(self._rows_by_depth.items()):
            step = (ranks[left_pos] == ranks[right_pos]) * depth
            left_pos = left_pos + step
            right_pos = right_pos + step
        lcp[same_key_pairs] = left_pos - left[same_key_pairs]

        diff_bits = self._keys[left + lcp] ^ self._keys[right + lcp]
        symbol_place_values = 1 << _SYMBOL_BITS * np.arange(_SYMBOLS_PER_KEY)
        lcp += _SYMBOLS_PER_KEY - np.searchsorted(
            symbol_place_values, diff_bits, side="right"
        )
        return np.where(left == right, len(self.order) - left, lcp)
