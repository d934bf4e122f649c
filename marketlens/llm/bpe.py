"""Byte-level byte-pair encoding (BPE) that encodes each distinct word of a corpus only once.

Documents are hash-partitioned into blocks. Each block splits its texts into pre-tokens (*words*),
records their positions and deduplicates them before a global shuffle, so a frequent word is
shuffled once per block. Each distinct word is then encoded, its token ids are joined back to the
blocks that contain it, and each block reassembles its documents by position.
"""

import base64
import heapq
import json
from collections.abc import Iterator, Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_repeat,
    coalesce,
    col,
    explode,
    forall,
    from_json,
    get,
    lit,
    octet_length,
    pmod,
    transform,
    when,
    xxhash64,
)

from marketlens.llm.arrays import Ragged, to_contiguous_array
from marketlens.llm.documents import sanitized_text
from marketlens.llm.memory import releasing_memory
from marketlens.llm.parcels import (
    PACKED_BATCH_SCHEMA,
    choose_bucket_count,
    assign_buckets,
    buffer_batches,
    pack_by_bucket,
    unpack_records,
)
from marketlens.llm.text import (
    to_binary_array,
    to_ragged_bytes,
    hash_spans,
    slice_by_size,
    slice_texts,
)

Ranks = Mapping[bytes, int]

# Pre-tokenization pattern used by the GPT-2 family of vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Capped because the vocabulary is broadcast. Real vocabularies reach about a quarter of this size.
MAX_TOKENS = 1 << 20

# Every UTF-8 whitespace character starts with one of these bytes.
_IS_WHITESPACE_LEAD_BYTE = np.isin(
    np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]
)


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a local ``.tiktoken`` file with one Base64-encoded token and its rank per line."""
    lines = map(bytes.split, Path(path).read_bytes().splitlines())
    return {base64.b64decode(token): int(rank) for token, rank in filter(None, lines)}


def merge(word: bytes, ranks: Ranks) -> list[int]:
    """Encode a word as token ids by repeatedly merging the leftmost lowest-rank adjacent pair."""
    if word in ranks:
        return [ranks[word]]
    size, get_rank = len(word), ranks.get
    # Linked list of pieces, indexed by start offset: each piece's end and its predecessor's start.
    ends = list(range(1, size + 2))
    prev_starts = list(range(-1, size))
    heap = [
        (rank, start, start + 2)
        for start in range(size - 1)
        if (rank := get_rank(word[start : start + 2])) is not None
    ]
    heapq.heapify(heap)
    while heap:
        _, start, end = heapq.heappop(heap)
        middle = ends[start]
        if middle is None or ends[middle] != end:
            continue
        ends[start], ends[middle], prev_starts[end] = end, None, start
        if start and (rank := get_rank(word[prev_starts[start] : end])) is not None:
            heapq.heappush(heap, (rank, prev_starts[start], end))
        if end < size and (rank := get_rank(word[start : ends[end]])) is not None:
            heapq.heappush(heap, (rank, start, ends[end]))
    return [ranks[word[start:end]] for start, end in enumerate(ends[:size]) if end]


def encode(docs: DataFrame, ranks: Ranks, block_bytes: int = 16 << 20) -> DataFrame:
    """Return ``doc_id`` and token ``ids`` for each input row, without special tokens.

    Null or empty text yields no tokens, and invalid UTF-8 is encoded as the replacement character.
    Null and duplicate document ids are preserved, other columns are ignored, and empty input
    returns no rows. ``block_bytes`` limits the text held per task and does not affect the result.
    """
    _validate_ranks(ranks)
    spark = docs.sparkSession
    texts = docs.select(col("doc_id").cast("long"), sanitized_text())
    (total_bytes,) = docs.agg(
        F.sum(coalesce(octet_length("text"), lit(0)) + 16)
    ).first()
    num_buckets = choose_bucket_count(spark, total_bytes or 0, block_bytes)
    broadcast_ranks = spark.sparkContext.broadcast(dict(ranks))

    @releasing_memory
    def partition_docs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in map(_merge_duplicate_rows, buffer_batches(batches)):
            yield from pack_by_bucket(table, table["block"].to_numpy()).to_batches()

    @releasing_memory
    def extract_words(packed_docs: pa.Table) -> pa.Table:
        words = _DocumentBlock(packed_docs).words
        block_ids = pa.repeat(packed_docs["bucket"][0], len(words))
        return pack_by_bucket(
            pa.table({"word": words, "block": block_ids}),
            _assign_word_buckets(words, num_buckets),
        )

    @releasing_memory
    def encode_words(packed_words: pa.Table) -> pa.Table:
        requests = unpack_records(packed_words)
        words = to_contiguous_array(requests["word"]).dictionary_encode()
        encoded = (
            merge(word, broadcast_ranks.value) for word in words.dictionary.to_pylist()
        )
        ids = pa.array(encoded, pa.list_(pa.int32())).take(words.indices)
        responses = pa.table(
            {"ids": ids, "home": pa.repeat(packed_words["bucket"][0], len(ids))}
        )
        return pack_by_bucket(responses, requests["block"].to_numpy())

    @releasing_memory
    def reassemble_docs(packed_docs: pa.Table, packed_ids: pa.Table) -> pa.Table:
        block = _DocumentBlock(packed_docs)
        if not len(block.words):
            return block.reassembled(Ragged(np.zeros(0, np.int32), np.zeros(0, int)))
        # Each word bucket ("home") returns its token ids in request order.
        ids_by_bucket = Ragged.from_arrow(
            unpack_records(packed_ids).sort_by("home")["ids"]
        )
        order = np.argsort(
            _assign_word_buckets(block.words, num_buckets), kind="stable"
        )
        return block.reassembled(ids_by_bucket.take(np.argsort(order)))

    block_columns = {
        "block": pmod(xxhash64("doc_id", "text"), lit(num_buckets)),
        "copies": lit(1),
    }
    blocks = (
        texts.withColumns(block_columns)
        .mapInArrow(partition_docs, PACKED_BATCH_SCHEMA)
        .groupBy("bucket")
    )
    encoded_words = (
        blocks.applyInArrow(extract_words, PACKED_BATCH_SCHEMA)
        .groupBy("bucket")
        .applyInArrow(encode_words, PACKED_BATCH_SCHEMA)
    )
    schema = "doc_id long, ids array<int>, copies long"
    encoded = blocks.cogroup(encoded_words.groupBy("bucket")).applyInArrow(
        reassemble_docs, schema
    )
    exploded_copies = explode(array_repeat(lit(True), col("copies").cast("int")))
    return encoded.select("doc_id", "ids", exploded_copies).select("doc_id", "ids")


def decode(encoded: DataFrame, ranks: Ranks) -> DataFrame:
    """Decode each row's token ``ids`` to bytes, adding or replacing the ``decoded`` column.

    The token lookup table is sent to every task as an array indexed by id, which avoids a shuffle.
    The result is null if ``ids`` is null, or contains a null or an id that is missing from the
    vocabulary.
    """
    _validate_ranks(ranks)
    tokens = {rank: base64.b64encode(token).decode() for token, rank in ranks.items()}
    tokens_json = json.dumps(
        list(map(tokens.get, range(max(tokens) + 1))), separators=(",", ":")
    )
    token_lookup = from_json(lit(tokens_json), "array<binary>")

    def concat_pieces(pieces: Column) -> Column:
        # Casting binary to string and back preserves the bytes.
        all_known = forall(pieces, lambda piece: piece.isNotNull())
        return when(all_known, array_join(pieces, "").cast("binary"))

    token_strings = transform(
        "ids", lambda token_id: get(token_lookup, token_id).cast("string")
    )
    return encoded.withColumn(
        "decoded", transform(array(token_strings), concat_pieces)[0]
    )


def _validate_ranks(ranks: Ranks) -> None:
    has_all_bytes = all(bytes([byte]) in ranks for byte in range(256))
    if not has_all_bytes or not all(0 <= rank < MAX_TOKENS for rank in ranks.values()):
        raise ValueError(
            f"a vocabulary needs all 256 bytes, and ranks in [0, {MAX_TOKENS})"
        )


def _merge_duplicate_rows(rows: pa.Table) -> pa.Table:
    """Deduplicate rows and sum their ``copies``, so that duplicates cannot skew a block."""
    if pc.count_distinct(rows["doc_id"], "all").as_py() == len(rows):
        return rows.set_column(3, "copies", rows["copies"].cast(pa.int64()))
    deduplicated = rows.group_by(rows.column_names[:3], use_threads=False).aggregate(
        [("copies", "sum")]
    )
    return deduplicated.rename_columns(rows.column_names)


def _assign_word_buckets(words: pa.Array, num_buckets: int) -> np.ndarray:
    """Return the hash bucket in which each word is encoded."""
    data = to_ragged_bytes(words)
    return assign_buckets(
        hash_spans(data.values, data.offsets[:-1], data.lengths), num_buckets
    )


class _DocumentBlock:
    """A block of documents, stored as its distinct ``words`` and their positions.

    Rows are sorted first, so the block is deterministic regardless of shuffle order. A space
    followed by a non-whitespace character always starts a word. Texts are split into *phrases* at
    those spaces, so the pre-tokenization regex runs only once per distinct phrase.
    """

    def __init__(self, packed_docs: pa.Table):
        rows = _merge_duplicate_rows(unpack_records(packed_docs)).sort_by(
            [("doc_id", "ascending"), ("text", "ascending")]
        )
        self._rows = rows.select(["doc_id", "copies"])
        split_chunks = [
            _split_phrases(rows["text"][row_slice])
            for row_slice in slice_texts(rows["text"])
        ]
        phrases, self._phrases_of_texts = _dictionary_encode(split_chunks)

        pretokenize = regex.compile(SPLIT_PATTERN).findall
        phrases, list_type = phrases.cast(pa.string()), pa.list_(pa.string())
        chunks = (
            phrases[row_slice].to_numpy(zero_copy_only=False)
            for row_slice in slice_texts(phrases)
        )
        split_chunks = [
            pa.array(map(pretokenize, chunk), list_type).cast(pa.list_(pa.binary()))
            for chunk in chunks
        ]
        self.words, self._words_of_phrases = _dictionary_encode(split_chunks)

    def reassembled(self, ids_by_word: Ragged) -> pa.Table:
        """Return the documents with the token ids of their words concatenated in text order."""
        ids_by_phrase = self._words_of_phrases.substitute(ids_by_word)
        texts = self._phrases_of_texts
        row_indices = np.arange(len(self._rows))
        chunks = (
            texts.take(row_indices[row_slice])
            for row_slice in slice_by_size(texts.lengths, 1 << 16)
        )
        ids = pa.chunked_array(
            [chunk.substitute(ids_by_phrase).to_arrow() for chunk in chunks]
        )
        return self._rows.add_column(1, "ids", ids)


def _split_phrases(texts: pa.Array) -> pa.ListArray:
    data = to_ragged_bytes(texts)
    is_start = np.zeros(len(data.values) + 1, bool)
    spaces = np.flatnonzero(data.values[:-1] == ord(" "))
    is_start[spaces] = ~_IS_WHITESPACE_LEAD_BYTE[data.values[spaces + 1]]
    # Never split at a trailing space, since the byte after it belongs to the next text.
    is_start[data.offsets - 1] = False
    is_start[data.offsets] = True
    starts = np.flatnonzero(is_start)
    list_offsets = pa.array(np.searchsorted(starts, data.offsets), pa.int32())
    return pa.ListArray.from_arrays(
        list_offsets, to_binary_array(Ragged(data.values, np.diff(starts)))
    )


def _dictionary_encode(chunks: list[pa.ListArray]) -> tuple[pa.Array, Ragged]:
    """Dictionary-encode lists of bytes, returning the distinct values and each list's indices."""
    column = pa.chunked_array(chunks, pa.list_(pa.binary()))
    encoded = to_contiguous_array(pc.list_flatten(column)).dictionary_encode()
    lengths = pc.list_value_length(column).to_numpy()
    return encoded.dictionary, Ragged(encoded.indices.to_numpy(), lengths)
