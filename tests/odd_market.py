"""Seeded generators of synthetic market data that covers the input tables' edge cases."""

import json
import math
import random
from datetime import timedelta
from itertools import cycle
from pathlib import Path

from marketlens.schema import FEED_KEY_BY_COLUMN, NUMERIC_COLUMNS
from tests.samples import (
    append_rows,
    timestamp_at,
    make_feed_quote,
    make_landed_file,
    quote,
    make_response,
)

# The last two IDs sort in opposite orders by code point and by UTF-16 code unit.
IDS = ["a", "A", "a ", "", "unknown", "b", "c", "é", "～", "\U0001f600"]
SYMBOLS = ["BTC", "BTC", "ETH", "btc", "BTC ", "", "X", "straße"]
NAMES = ["One", "one", "unknown", "", 'say "hi"\n', "Two"]
CHANGES = [-7.5, -5.0, -0.001, -0.0, 0.0, 0.125, 5.0, 5.005, 12.0]
PRICES = [-1.0, 0.0, 0.5, 1.0, 1.0, 1.5, 2.0, 2.25, 3.0, 40.0]


def _random_quote_values(rng: random.Random) -> dict:
    return {
        "symbol": rng.choice(SYMBOLS),
        "name": rng.choice(NAMES),
        "current_price": rng.choice(PRICES),
        "market_cap": rng.choice([-1e9, 0.0, 1e9, 1e9, 2.5e9, 1.125e9, 4e11, 1.5e12]),
        "market_cap_rank": rng.choice([0, 1, 2, 10, 11, 20, 21, 50, 51, 100, 101]),
        "total_volume": rng.choice([-5.0, 0.0, 1.25e6, 3e7, 3e7, 9e9]),
        "high_24h": rng.choice(PRICES),
        "low_24h": rng.choice(PRICES),
        "price_change_pct_24h": rng.choice(CHANGES),
        "price_change_pct_7d": rng.choice(CHANGES),
        "circulating_supply": rng.choice([0.0, 10.0, 1e3, 1e3]),
        "ath": rng.choice([0.0, rng.randrange(1, 400)]) * 1.0,
        "ath_change_pct": rng.choice([0.0, -0.004, -50.0, -50.0, -99.995]),
    }


def _random_timestamps(rng: random.Random) -> list:
    """Sample a four-day half-hourly grid, so many timestamps are exactly 1, 24 or 25 hours apart."""
    timestamps = [
        timestamp_at(days=-2, minutes=30 * step)
        for step in range(4 * 48)
        if rng.random() < 0.6
    ]
    jittered = [
        ts + timedelta(microseconds=rng.choice([-1, 1]))
        for ts in rng.sample(timestamps, 20)
    ]
    return sorted(
        {
            *timestamps,
            *jittered,
            timestamp_at(days=-9),
            timestamp_at(hours=2, minutes=30),
            timestamp_at(days=-1),
            timestamp_at(),
        }
    )


def history(rng: random.Random) -> list[dict]:
    """Generate quotes with gaps, duplicates, conflicting rows, renames and correlated prices."""
    rows, base_price = [], 1.0
    for timestamp in _random_timestamps(rng):
        if rng.random() < 0.04:
            rows.append(quote("unknown", timestamp, **_random_quote_values(rng)))
            continue
        for id in IDS:
            for _ in range(rng.choice([0, 1, 1, 1, 2])):
                rows += [
                    quote(id, timestamp, **_random_quote_values(rng))
                ] * rng.choice([1, 1, 3])
        base_price *= math.exp(rng.gauss(0, 0.05))
        rows.append(
            quote(
                "pegged", timestamp, current_price=1.0 + (timestamp.hour in (3, 10, 12))
            )
        )
        for asset_index in range(4):
            if rng.random() < 0.9:
                price = (
                    (asset_index + 1)
                    * base_price
                    * math.exp(rng.gauss(0, 0.008 * asset_index))
                )
                rows.append(
                    quote(f"twin-{asset_index}", timestamp, current_price=price)
                )
    rng.shuffle(rows)
    return rows


def feed_quotes(rng: random.Random) -> list[dict]:
    """Generate unordered, decoded feed records over several days, with nulls and duplicates."""
    timestamps = [
        timestamp_at(days=day, minutes=minute)
        for day in (-3, -1, 0)
        for minute in (0, 130, 150, 1439)
    ]
    rows = []
    for _ in range(260):
        record = make_feed_quote(
            rng.choice(IDS), rng.choice(timestamps), **_random_quote_values(rng)
        )
        record |= {
            key: None for key in FEED_KEY_BY_COLUMN.values() if rng.random() < 0.1
        }
        rows += [record] * rng.choice([1, 1, 2])
    large_cycle_rows = [
        make_feed_quote(f"n{index % 90}", timestamps[5], **_random_quote_values(rng))
        for index in range(280)
    ]
    rows += large_cycle_rows
    rng.shuffle(rows)
    delays = cycle(
        timedelta(seconds=seconds) for seconds in (-1.5, 0.9, 600, 600.001, 90_000)
    )
    return [row | {"received_at": row["fetched_at"] + next(delays)} for row in rows]


def feed_pages(rng: random.Random) -> list[dict]:
    """Generate responses with failed requests, retries, truncated bodies and non-numeric values."""

    def generate_records() -> list[dict]:
        records = [
            make_feed_quote(rng.choice(IDS), **_random_quote_values(rng))
            for _ in range(rng.randrange(4))
        ]
        for record in records:
            record["fetched_at"] = record["received_at"] = {"ignored": [1]}
            key = FEED_KEY_BY_COLUMN[rng.choice(NUMERIC_COLUMNS)]
            record[key] = rng.choice(
                [None, "1.5", 3.9, "2e3"] * 6 + ["n/a", math.inf, True]
            )
            record["market_cap_rank"] = rng.choice(
                [1, 7.9, -0.5, None] * 5 + [-3, 2**32]
            )
            del record[rng.choice(list(record))]
        return records + [{}] * (rng.random() < 0.1)

    responses = []
    for cycle_index in range(30):
        for page in [1, 2, *rng.choices([1, 2], k=rng.randrange(2))]:
            run_at = timestamp_at(minutes=10 * cycle_index, seconds=rng.random())
            failure_cases = [
                (None, None),
                (429, "[]"),
                (200, "{}"),
                (200, json.dumps(generate_records())[:-1]),
            ]
            status, body = (
                rng.choice(failure_cases)
                if rng.random() < 0.15
                else (200, generate_records())
            )
            responses.append(make_response(len(responses), run_at, body, page, status))
    rng.shuffle(responses)
    return responses


def landing_files(rng: random.Random) -> list[dict]:
    """Generate batches with duplicate or mixed cycles, no records, or a corrupt file among valid ones."""
    timestamps = [timestamp_at(minutes=minute) for minute in (110, 120, 130, 150, 190)]
    invalid_overrides = [
        *({"ath": value} for value in (None, "n/a", math.nan, "Infinity", [1])),
        *({"market_cap_rank": value} for value in (-1, 2**32, 1e30, "x")),
        *(
            {"fetched_at": value}
            for value in ("2026-02-30 00:00:00", "2026-03-08T02:00:00", 5)
        ),
        {"symbol": None},
    ]
    edge_case_overrides = [{}, {"id": None}, {"name": None}, {"ath": "1e3"}]
    edge_case_overrides += [{"market_cap_rank": -0.9}, {"x": {}}]
    files = []
    for batch_id in rng.sample(range(-3_000_000, 3_000_000), 24):
        timestamp = rng.choice(timestamps)
        for file_index in range(rng.randint(1, 3)):
            records = [
                quote(
                    rng.choice(IDS),
                    rng.choice([timestamp] * 7 + timestamps[:1]),
                    **_random_quote_values(rng),
                )
                | rng.choice(
                    invalid_overrides if rng.random() < 0.1 else edge_case_overrides
                )
                for _ in range(rng.randrange(4))
            ]
            path = f"../_b {batch_id}/é{file_index}.{rng.choice(['json', 'jsonl'])}"
            files.append(make_landed_file(path, batch_id, records))
            if rng.random() < 0.1:
                files[-1]["content"] = rng.choice(["", files[-1]["content"][:-9]])
    rng.shuffle(files)
    return files


def write_tables(data_dir: Path, seed: int) -> None:
    """Write all five input tables, each as two Parquet files."""
    rng = random.Random(seed)
    snapshot = [
        quote(
            rng.choice([*IDS, f"n{index}"] + [f"m{index}"] * 5),
            timestamp_at(days=3),
            **_random_quote_values(rng),
        )
        for index in range(150)
    ]
    tables = {
        "market_snapshot": snapshot + snapshot[:20],
        "market_history": history(rng),
        "feed_quotes": feed_quotes(rng),
        "feed_pages": feed_pages(rng),
        "landing_files": landing_files(rng),
    }
    for name, rows in tables.items():
        append_rows(data_dir, name, rows[::2])
        append_rows(data_dir, name, rows[1::2])
