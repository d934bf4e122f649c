"""Greedy string tiling of a pair of token sequences, with running Karp-Rabin matching.

Based on Wise, "String Similarity via Greedy String Tiling and Running Karp-Rabin Matching" (1993).
"""

import heapq
import itertools
from collections.abc import Iterator, Sequence

# ``None`` marks a token that can't be matched, such as one already covered by a tile.
Tokens = Sequence[int | None]

_INITIAL_SEARCH_LENGTH = 16
_BASE, _MODULUS = 1_000_003, (1 << 61) - 1


def find_greedy_tiles(
    pattern: Tokens, text: Tokens, min_tile_length: int
) -> list[tuple[int, int, int]]:
    """Return the tiles as (start in ``pattern``, start in ``text``, length), longest first.

    Repeatedly marks the longest common run of unmarked tokens in both sequences, until none of at
    least ``min_tile_length`` remains. Ties go to the earlier start in the pattern, then in the text.
    """
    pattern = list(pattern)
    text = list(text)
    tiles = []
    search_length = max(_INITIAL_SEARCH_LENGTH, min_tile_length)
    while True:
        heap = sorted(_find_maximal_matches(pattern, text, search_length))
        while heap:
            neg_length, pattern_pos, text_pos = heapq.heappop(heap)
            length = -neg_length
            unmarked_spans = list(
                _iter_unmarked_spans(pattern, text, pattern_pos, text_pos, length)
            )
            if unmarked_spans == [(0, length)]:
                tiles.append((pattern_pos, text_pos, length))
                pattern[pattern_pos : pattern_pos + length] = text[
                    text_pos : text_pos + length
                ] = [None] * length
                continue
            for offset, span_length in unmarked_spans:
                if span_length >= search_length:
                    heapq.heappush(
                        heap, (-span_length, pattern_pos + offset, text_pos + offset)
                    )
        if search_length == min_tile_length:
            return tiles
        search_length = max(search_length // 2, min_tile_length)


def _iter_window_hashes(
    tokens: Tokens, length: int
) -> Iterator[tuple[int, int, int | None]]:
    """Yield (start, rolling hash, preceding token) for each unmarked window."""
    outgoing_weight = pow(_BASE, length, _MODULUS)
    rolling_hash = 0
    run_length = 0
    for position, token in enumerate(tokens):
        if token is None:
            rolling_hash = run_length = 0
            continue
        run_length += 1
        prev_token = tokens[position - length] if run_length > length else None
        rolling_hash = (
            rolling_hash * _BASE + token - (prev_token or 0) * outgoing_weight
        ) % _MODULUS
        if run_length >= length:
            yield position - length + 1, rolling_hash, prev_token


def _find_maximal_matches(
    pattern: Tokens, text: Tokens, min_length: int
) -> Iterator[tuple[int, int, int]]:
    """Yield (-length, pattern start, text start) for each maximal match of at least ``min_length``."""
    starts_by_hash: dict[int, dict[int | None, list[int]]] = {}
    for pattern_pos, rolling_hash, prev_token in _iter_window_hashes(
        pattern, min_length
    ):
        starts_by_hash.setdefault(rolling_hash, {}).setdefault(prev_token, []).append(
            pattern_pos
        )
    for text_pos, rolling_hash, prev_token in (
        _iter_window_hashes(text, min_length) if starts_by_hash else ()
    ):
        for prev_pattern_token, positions in starts_by_hash.get(
            rolling_hash, {}
        ).items():
            for pattern_pos in (
                positions
                if prev_token is None or prev_token != prev_pattern_token
                else ()
            ):
                length = 0
                max_length = min(len(pattern) - pattern_pos, len(text) - text_pos)
                while (
                    length < max_length
                    and text[text_pos + length]
                    == pattern[pattern_pos + length]
                    is not None
                ):
                    length += 1
                if length >= min_length:
                    yield -length, pattern_pos, text_pos


def _iter_unmarked_spans(
    pattern: Tokens, text: Tokens, pattern_pos: int, text_pos: int, length: int
) -> Iterator[tuple[int, int]]:
    """Yield (offset, length) for each span of a match that is not yet covered by a tile."""
    pairs = zip(
        pattern[pattern_pos : pattern_pos + length], text[text_pos : text_pos + length]
    )
    offset = 0
    for is_unmarked, run in itertools.groupby(None not in pair for pair in pairs):
        span_length = len(list(run))
        if is_unmarked:
            yield offset, span_length
        offset += span_length
