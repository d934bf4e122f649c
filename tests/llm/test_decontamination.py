"""Tests for greedy string tiling and benchmark leak detection against a brute-force reference."""

import itertools
import random
import re

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from marketlens.llm import decontamination, plans
from marketlens.llm.decontamination import (
    detect_contamination,
    decontaminate,
    find_leaked_items,
)
from marketlens.llm.tiling import find_greedy_tiles
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    index_by_key,
    make_documents_df,
    replace_random_words,
    generate_text,
    table,
    add_conflicting_columns,
)


def brute_force_tiles(
    pattern: list, text: list, min_tile: int
) -> list[tuple[int, int, int]]:
    """Compute the greedy tiling by checking every pair of start positions for each tile."""
    pattern = [*pattern, "end of pattern"]
    text = [*text, "end of text"]
    tiles = []
    while True:
        best = (0, 0, 0)
        for pattern_pos, text_pos in itertools.product(
            range(len(pattern)), range(len(text))
        ):
            length = 0
            while pattern[pattern_pos + length] == text[text_pos + length]:
                length += 1
            if length > best[2]:
                best = (pattern_pos, text_pos, length)
        pattern_pos, text_pos, length = best
        if length < min_tile:
            return tiles
        tiles.append(best)
        pattern[pattern_pos : pattern_pos + length] = ["marked in pattern"] * length
        text[text_pos : text_pos + length] = ["marked in text"] * length


@settings(deadline=None, database=None, max_examples=300)
@given(
    *[st.lists(st.sampled_from([0, 0, 1, -(2**63)]), max_size=45)] * 2,
    st.integers(1, 5),
)
def test_tiles_match_brute_force(pattern, text, min_tile):
    assert find_greedy_tiles(pattern, text, min_tile) == brute_force_tiles(
        pattern, text, min_tile
    )


@pytest.mark.parametrize("filter_words", [1 << 22, 2])
def test_leaks_match_brute_force_regardless_of_filter_size(
    spark, monkeypatch, filter_words
):
    monkeypatch.setattr(decontamination, "_MAX_FILTER_WORDS", filter_words)
    rng = random.Random(1)
    instruction = generate_text(rng, 12)
    items = [
        f"{instruction} {generate_text(rng, count)}" for count in (4, 8, 9, 12, 20)
    ] + [generate_text(rng, 30)]
    sentences = re.findall(r"(?:\S+ ?){5}", items[5])
    texts = [
        " ... ".join(reversed(sentences)).upper(),
        f"{generate_text(rng, 9)} {instruction}",
        " ".join([sentences[0]] * 6),
        *(
            f"{generate_text(rng, 3)}, {replace_random_words(rng, item, edits)}"
            for item in items
            for edits in (0, 2, 5)
        ),
    ]
    expected = {}
    for (doc_id, text), (item_id, item) in itertools.product(
        enumerate(texts), enumerate(items)
    ):
        tiles = brute_force_tiles(item.split(), re.findall(r"\w+", text.lower()), 4)
        if sum(length for *_, length in tiles) / len(item.split()) >= 0.6:
            expected[doc_id, item_id] = tiles
    leaks_df = find_leaked_items(
        make_documents_df(spark, texts), table(spark, enumerate(items), "item_id")
    )
    actual = {
        (row.doc_id, row.item_id): list(map(tuple, row.tiles))
        for row in leaks_df.collect()
    }
    assert actual == expected
    assert (
        len(actual[0, 5]) == 6
        and (1, 1) in actual
        and (1, 2) not in actual
        and (2, 5) not in actual
    )


def test_handles_edge_case_rows_conflicting_columns_and_empty_input(spark):
    rng = random.Random(2)
    item = generate_text(rng, 20)
    long_text = generate_text(rng, 100_000)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, f"{long_text} {item}"),
        (21, item),
        (21, item),
        (None, item),
    ]
    docs_df = add_conflicting_columns(
        table(spark, rows), "contaminated coverage item_id seeds rejected_id"
    )
    items_df = table(
        spark, [(9, item), (9, item), (3, item), (4, None), (5, "one")], "item_id"
    )
    actual = index_by_key(
        detect_contamination(
            docs_df, add_conflicting_columns(items_df, "pattern doc_id needed")
        )
    )
    clean = (False, 0, None, 0.0)
    contaminated = (True, 2, 3, 1.0)
    expected = dict.fromkeys(range(len(EDGE_CASE_TEXTS)), clean) | {
        20: contaminated,
        21: contaminated,
    }
    assert {key: row[1:] for key, row in actual.items()} == expected
    clean_df = decontaminate(docs_df, items_df.limit(0))
    assert (clean_df.columns, clean_df.count()) == (docs_df.columns, len(rows))
    assert detect_contamination(docs_df.limit(0), items_df).count() == 0


def test_plan_flags_exactly_the_documents_containing_a_benchmark_item(spark, data_root):
    def read_normalized_texts(table_name: str) -> dict[int, str]:
        ids, raw_texts = (
            pq.read_table(data_root / f"sf0.01/{table_name}.parquet")
            .select([0, 1])
            .columns
        )
        normalized = (
            " ".join(re.findall(r"\w+", text.lower())) for text in raw_texts.to_pylist()
        )
        return dict(zip(ids.to_pylist(), normalized))

    items = read_normalized_texts("benchmark").values()
    expected_ids = {
        key
        for key, text in read_normalized_texts("documents").items()
        if any(i in text for i in items)
    }
    contaminated_df = plans.benchmark_contamination(
        spark, str(data_root / "sf0.01")
    ).where("contaminated")
    assert expected_ids and set(index_by_key(contaminated_df)) == expected_ids
