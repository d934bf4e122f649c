"""Tokenize Arrow text columns into 64-bit word and shingle hashes.

All operations are vectorized over the column's bytes and create no Python object per word.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from marketlens.llm.arrays import (
    GOLDEN_RATIO_64,
    Ragged,
    run_start_mask,
    to_contiguous_array,
    mix64,
    lengths_to_offsets,
    concat_ranges,
)

# Small enough that the intermediate arrays for one slice fit in the CPU cache.
_SLICE_BYTES = 1 << 19

# Below this many spans, the overhead of another vectorized pass outweighs its useful work.
_FEW_SPANS_THRESHOLD = 256

_STEM_BYTES = (4, 6)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_IS_NON_SPACE = bytes(not bytes([byte]).isspace() for byte in range(256))
_IS_ALPHANUMERIC = bytes(byte > 127 or bytes([byte]).isalnum() for byte in range(256))

# Except for U+00D7 and U+00F7, characters with any other UTF-8 lead byte are letters or marks.
_IS_SYMBOL_LEAD_BYTE = bytes(byte == 0xC2 or byte >= 0xD5 for byte in range(256))
_SYMBOL_PATTERN = r"[^\pL\pN\pM]+"
_UNSPACED_SCRIPTS = r"[\p{Han}\p{Hiragana}\p{Katakana}]"


def slice_by_size(
    sizes: np.ndarray | pa.Array, target_size: int = _SLICE_BYTES
) -> Iterator[slice]:
    """Group consecutive rows into slices totalling about ``target_size``, without splitting a row."""
    starts = np.flatnonzero(
        run_start_mask(lengths_to_offsets(np.asarray(sizes))[:-1] // target_size)
    ).tolist()
    return map(slice, starts, [*starts[1:], len(sizes)])


def slice_texts(texts: pa.Array) -> Iterator[slice]:
    """Split a text column into cache-friendly row slices."""
    return slice_by_size(pc.binary_length(texts).fill_null(0))


def split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split record batches into smaller ones by the byte size of their ``text`` column."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in slice_texts(batch["text"])
    )


def to_ragged_bytes(texts: pa.Array) -> Ragged:
    """Convert a string or binary column to a ragged byte array. Nulls become empty rows."""
    texts = to_contiguous_array(texts).cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return Ragged(
        np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], np.diff(offsets)
    )


def to_binary_array(rows: Ragged) -> pa.Array:
    """Convert a ragged byte array to an Arrow binary array (the inverse of ``to_ragged_bytes``)."""
    buffers = [None, pa.py_buffer(rows.offsets), pa.py_buffer(rows.values)]
    return pa.Array.from_buffers(pa.large_binary(), len(rows), buffers).cast(
        pa.binary()
    )


def uint64_windows(data: np.ndarray) -> np.ndarray:
    """Return the eight-byte window starting at each position as a little-endian uint64."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def hash_spans(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray | int, seed: int = 0
) -> np.ndarray:
    """Hash each span of ``data``. Spans must be non-empty."""
    windows, lengths = uint64_windows(data), np.broadcast_to(lengths, starts.shape)

    def hash_blocks(span_ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        blocks = (
            windows[starts[span_ids] + offsets]
            & _LOW_BYTE_MASKS[np.minimum(lengths[span_ids] - offsets, 8)]
        )
        return mix64(blocks ^ mix64(offsets + (seed + 1 << 32)))

    hashes = lengths.astype(np.uint64) * GOLDEN_RATIO_64
    pending, offset = np.arange(len(starts)), 0
    while len(pending) > _FEW_SPANS_THRESHOLD:
        hashes[pending] += hash_blocks(pending, np.array([offset]))
        offset += 8
        pending = pending[lengths[pending] > offset]
    block_counts = (lengths[pending] - offset + 7) // 8
    span_ids = np.repeat(pending, block_counts)
    np.add.at(
        hashes,
        span_ids,
        hash_blocks(span_ids, offset + 8 * concat_ranges(0, block_counts)),
    )
    return hashes


def _byte_mask(data: np.ndarray, lookup_table: bytes) -> np.ndarray:
    return np.frombuffer(data.tobytes().translate(lookup_table), bool)


def _find_word_spans(
    texts: pa.Array, word_byte_table: bytes
) -> tuple[np.ndarray, Ragged, np.ndarray]:
    """Return the concatenated text bytes, each text's word start offsets and the word lengths."""
    binary = to_contiguous_array(texts).cast(pa.binary()).fill_null(b"")
    padded = to_ragged_bytes(pc.binary_join_element_wise(b"", binary, b"", b" "))
    boundaries = np.flatnonzero(
        run_start_mask(_byte_mask(padded.values, word_byte_table))
    )
    starts, ends = boundaries[1::2], boundaries[2::2]
    word_counts = np.diff(np.searchsorted(starts, padded.offsets))
    return padded.values, Ragged(starts, word_counts), ends - starts


def _hash_words(texts: pa.Array, word_byte_table: bytes) -> Ragged:
    data, starts, lengths = _find_word_spans(texts, word_byte_table)
    return Ragged(hash_spans(data, starts.values, lengths), starts.lengths)


def tokenize_whitespace(texts: pa.Array) -> Ragged:
    """Split each text on ASCII whitespace and hash the tokens, preserving case and punctuation."""
    return _hash_words(texts, _IS_NON_SPACE)


def tokenize_normalized(texts: pa.Array) -> Ragged:
    """Split each text into lowercase alphanumeric tokens and hash them. Texts must be valid UTF-8.

    Chinese and Japanese are written without spaces, so each of their characters is a token.
    """
    return _hash_words(_normalize_texts(texts), _IS_ALPHANUMERIC)


def tokenize_with_stems(texts: pa.Array) -> Ragged:
    """Like ``tokenize_normalized``, but follow each word with its *stems*: its 4- and 6-byte prefixes.

    Stems longer than the word are omitted. In any language, inflections and compounds share a word's stems.
    """
    data, starts, lengths = _find_word_spans(_normalize_texts(texts), _IS_ALPHANUMERIC)
    prefixes = uint64_windows(data)[starts.values]
    stems = [mix64(prefixes & _LOW_BYTE_MASKS[size]) for size in _STEM_BYTES]
    hashes = np.column_stack([hash_spans(data, starts.values, lengths), *stems])
    is_long_enough = lengths[:, None] >= [1, *_STEM_BYTES]
    return Ragged(hashes.ravel(), starts.lengths * hashes.shape[1]).where(
        is_long_enough.ravel()
    )


def _normalize_texts(texts: pa.Array) -> pa.Array:
    """Lowercase the texts and ensure that words are separated only by ASCII characters."""
    texts = pc.utf8_lower(to_contiguous_array(texts).fill_null(""))
    data = to_ragged_bytes(texts)
    needs_regex = pa.array(
        data.where(_byte_mask(data.values, _IS_SYMBOL_LEAD_BYTE)).lengths > 0
    )
    if needs_regex.true_count:
        separated = pc.replace_substring_regex(
            texts.filter(needs_regex), _SYMBOL_PATTERN, " "
        )
        separated = pc.replace_substring_regex(separated, _UNSPACED_SCRIPTS, r" \0 ")
        texts = pc.replace_with_mask(texts, needs_regex, separated)
    return texts


def hash_shingles(words: Ragged, size: int, keep_short: bool = False) -> Ragged:
    """Hash every shingle of ``size`` consecutive words in each row, in order.

    Shorter rows yield no shingles. With ``keep_short``, a non-empty one yields one of all its words.
    """
    row_starts = words.offsets[:-1] + (size - 1) * np.arange(len(words))
    num_positions = len(words.values) + (size - 1) * len(words)
    padded = np.zeros(num_positions + size, np.uint64)
    padded[concat_ranges(row_starts, words.lengths)] = words.values
    hashes = padded[:num_positions].copy()
    for offset in range(1, size):
        hashes *= GOLDEN_RATIO_64
        hashes += padded[offset : offset + num_positions]
    shingle_counts = np.maximum(
        words.lengths - size + 1, np.minimum(words.lengths, int(keep_short))
    )
    return Ragged(
        mix64(hashes[concat_ranges(row_starts, shingle_counts)]), shingle_counts
    )
