"""Tests for asset renames and lineage, including long chains and a hot label shared by most ids."""

import random

from marketlens.operators import identity
from marketlens.schema import STRING, build_schema
from tests.compare import assert_rows_equal
from tests.samples import timestamp_at, make_df, quote


def test_symbol_collisions_handles_ties_duplicates_nulls_and_empty_input(spark):
    old = timestamp_at()
    new = timestamp_at(microseconds=1)
    quotes_by_symbol = {
        "LEFT": [("a", old, 9.0), ("b", old, 8.0), ("b", new, 1.0), ("c", new, 2.0)],
        "TIED": [("a", new, 0.0), ("B", new, -0.0), ("", old, 5.0)],
        "TWICE": [("a", new, 2.0), ("b", new, 1.0), ("b", new, 3.0), ("b", new, None)],
        "ALONE": [
            ("a", new, 1.0),
            ("a", new, 2.0),
            ("unknown", new, 3.0),
            (None, new, 4.0),
        ],
        "NO CAP": [("a", new, 1.0), ("b", new, None), ("b", old, 0.5)],
        "UNDATED": [("a", None, 1.0), ("b", None, 2.0)],
        "ONE DATED": [("a", None, 9.0), ("b", None, 8.0), ("b", old, 1.0)],
        "": [("a", new, 1.0), ("b", new, 1.0)],
        None: [("a", new, 1.0), ("b", new, 1.0)],
    }
    rows = [
        quote(id, fetched_at, symbol=symbol, market_cap=market_cap)
        for symbol, quotes in quotes_by_symbol.items()
        for id, fetched_at, market_cap in quotes
    ]
    assert_rows_equal(
        identity.symbol_collisions(make_df(spark, rows * 2)),
        [
            ("LEFT", 3, 2, "c"),
            ("TIED", 3, 1, "B"),
            ("TWICE", 2, 1, "b"),
            ("NO CAP", 2, 1, "b"),
            ("UNDATED", 2, 1, None),
            ("ONE DATED", 2, 1, "b"),
        ],
    )
    assert_rows_equal(identity.symbol_collisions(make_df(spark, [])), [])


def test_reverting_to_previous_name_creates_new_version(spark):
    names = ["Old", "Old", "unknown", "Old", "New", "Old"]
    history_df = make_df(
        spark,
        [
            quote("a", timestamp_at(days=day), name=name)
            for day, name in enumerate(names)
        ],
    )
    assert_rows_equal(
        identity.asset_identity_history(history_df),
        [
            ("a", 1, "A", "Old", timestamp_at(days=0), timestamp_at(days=4), 3),
            ("a", 2, "A", "New", timestamp_at(days=4), timestamp_at(days=5), 1),
            ("a", 3, "A", "Old", timestamp_at(days=5), None, 1),
        ],
    )


def test_lineage_links_chains_and_hot_labels_but_ignores_default_values(spark):
    chain_rows = [
        quote(f"link {step:02}", symbol="L", name=f"Name {step + offset}")
        for step in range(12)
        for offset in (0, 1)
    ]
    hot_label_rows = [
        quote(f"clone {index:03}", symbol="C", name="Clone") for index in range(500)
    ]
    isolated_rows = [quote(id, symbol="", name="Same") for id in "pq"]
    isolated_rows += [quote(id, symbol="S", name="unknown") for id in "rs"]
    unknown_id_rows = [
        row | {"id": "unknown"} for row in (hot_label_rows[0], chain_rows[0])
    ]
    assert_rows_equal(
        identity.asset_lineage(
            make_df(
                spark, chain_rows + hot_label_rows + isolated_rows + unknown_id_rows
            )
        ),
        [
            *((f"link {step:02}", "link 00", 12) for step in range(12)),
            *((row["id"], "clone 000", 500) for row in hot_label_rows),
            *((id, id, 1) for id in "pqrs"),
        ],
    )


def test_connected_components_match_set_union_reference(spark):
    rng = random.Random(11)
    ids = [f"{index:03}" for index in range(500)]
    rng.shuffle(ids)
    pairs = [
        *zip(ids[:100], ids[1:101]),
        *(rng.sample(ids[101:], 2) for _ in range(220)),
    ]

    component_by_id = {id: {id} for id in ids}
    for src, dst in pairs:
        merged = component_by_id[src] | component_by_id[dst]
        component_by_id.update(dict.fromkeys(merged, merged))

    edges = [{"id": max(pair), "parent": min(pair)} for pair in pairs]
    roots_df = identity.find_connected_components(
        make_df(spark, edges, build_schema(id=STRING, parent=STRING))
    )
    assert_rows_equal(
        roots_df,
        [
            (id, min(component))
            for id, component in component_by_id.items()
            if id != min(component)
        ],
    )
