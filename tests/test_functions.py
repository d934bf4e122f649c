"""Tests for rounding, time arithmetic and JSON parsing, using Python as the reference."""

import json
import math
import random
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql.functions import array_size, col, lit

from marketlens.functions import json_records, times
from marketlens.functions.numbers import (
    log_ratio,
    percent_change,
    percent_of,
    round_half_even,
)
from marketlens.schema import DOUBLE, STRING, TIMESTAMP_NTZ, build_schema
from tests.compare import collect_rows, collect_values
from tests.samples import timestamp_at, make_df

FIELDS = {"a": "string", "b": "string"}


def evaluate(spark, column_fn, values, data_type=STRING) -> list:
    df = make_df(
        spark, [{"value": value} for value in values], build_schema(value=data_type)
    )
    return collect_values(df.select(column_fn(col("value")).alias("result")), "result")


@pytest.mark.parametrize("digits", [1, 2, 3, 4])
def test_rounding_scales_and_rounds_half_to_even(spark, digits):
    values = [step / 2000 for step in range(-3000, 3000)] + [1e17, 0.000_05, 0.000_15]
    expected = [round(value * 10.0**digits) / 10.0**digits for value in values]
    assert (
        evaluate(spark, lambda value: round_half_even(value, digits), values, DOUBLE)
        == expected
    )


def test_rounding_normalizes_negative_zero(spark):
    assert (
        str(evaluate(spark, lambda value: round_half_even(value, 2), [-0.001], DOUBLE))
        == "[0.0]"
    )


def test_ratios_are_null_for_zero_denominator(spark):
    ratios = [
        ratio_fn(lit(3.0), col("id")) for ratio_fn in (percent_of, percent_change)
    ]
    assert collect_rows(spark.range(0, 3, 2).select(*ratios)) == [
        (None, None),
        (150.0, 50.0),
    ]


def test_log_ratio_stays_finite_for_any_positive_prices(spark):
    log_returns = evaluate(
        spark, lambda x: log_ratio(x, 1 / x), [1e-200, 1.0, 1e200], DOUBLE
    )
    assert log_returns == pytest.approx([-400 * math.log(10), 0.0, 400 * math.log(10)])


@pytest.mark.parametrize("step", [times.SECOND, times.POLL_INTERVAL, times.HOUR])
def test_floor_time_ignores_session_time_zone(spark, step):
    timestamps = [
        timestamp_at(hours=2, minutes=39, seconds=59.999_999),
        timestamp_at(hours=3),
        datetime(2026, 11, 1, 1, 35, 1, 5),
        datetime(1969, 12, 31, 23, 59, 59, 500_000),
        datetime.max,
    ]
    expected = [ts - (ts - datetime.min) % step for ts in timestamps]
    assert (
        evaluate(
            spark, lambda ts: times.floor_time(ts, step), timestamps, TIMESTAMP_NTZ
        )
        == expected
    )


def test_time_conversions(spark):
    dst_gap_time = timestamp_at(hours=2, minutes=30, seconds=7.25)
    tz_aware_time = dst_gap_time.replace(tzinfo=timezone.utc).astimezone(
        timezone(timedelta(hours=7))
    )
    timestamp_col = times.time_literal(tz_aware_time)
    converted_df = spark.range(1).select(
        timestamp_col,
        times.to_utc_timestamp(lit(tz_aware_time)),
        times.timestamp_to_number(timestamp_col),
        times.to_microseconds(timestamp_col),
    )
    elapsed_micros = (dst_gap_time - datetime.min) // timedelta.resolution
    assert collect_rows(converted_df) == [
        (dst_gap_time, dst_gap_time, 20260308023007, elapsed_micros)
    ]


def test_timestamp_parsing_requires_valid_time_and_exact_format(spark):
    valid = ["2026-03-08 02:30:00", "2024-02-29 23:59:59"]
    invalid = [
        *(
            "2026-02-29 00:00:00",
            "2026-03-08 24:00:00",
            "2026-03-08 02:30:60",
            "2026-3-8 2:30:00",
        ),
        *(
            "2026-03-08T02:30:00",
            "2026-03-08 02:30:00.5",
            "2026-03-08 02:30:00\n",
            "2026-03-08",
        ),
        *("0000-01-01 00:00:00", " 2026-03-08 02:30:00", "now", "", None),
    ]
    expected = [datetime.fromisoformat(text) for text in valid] + [None] * len(invalid)
    assert evaluate(spark, times.parse_stamp, valid + invalid) == expected


def test_finite_number(spark):
    valid = [
        "1",
        "-0.0",
        "1.5E-3",
        " 2.5 ",
        "+3",
        ".5",
        "5.",
        "1.7976931348623157e308",
        "5e-324",
    ]
    invalid = [
        "",
        "n/a",
        "1,204.50",
        "12 usd",
        "1d",
        "2F",
        "0x1p3",
        "NaN",
        "-Infinity",
        "1e400",
        None,
    ]
    expected = [float(text) for text in valid] + [None] * len(invalid)
    assert evaluate(spark, json_records.finite_number, valid + invalid) == expected


def test_whole_number_truncates_toward_zero_and_saturates(spark):
    texts = ["3.9", "-3.9", "-0.5", "1e30", "-1e30", "inf", None]
    expected = [3, -3, 0, 2**63 - 1, -(2**63), None, None]
    assert evaluate(spark, json_records.whole_number, texts) == expected


def make_corrupted_copies(text: str, count: int = 3000) -> list[str]:
    """Generate synthetic corrupt JSON by truncating the text or applying small random edits."""
    rng = random.Random(7)
    copies = [text[:length] for length in range(len(text) + 1)]
    for _ in range(count):
        mutated = text
        for _ in range(rng.randint(1, 2)):
            start = rng.randrange(len(mutated) + 1)
            replacement = rng.choice(["", *"[]{},:\"'\\\n x1", "null", "{}", "[]"])
            mutated = (
                mutated[:start] + replacement + mutated[start + rng.randrange(3) :]
            )
        copies.append(mutated)
    return copies


def count_decoded_objects(decode) -> int | None:
    try:
        items = decode()
    except ValueError:
        return None
    is_object_list = isinstance(items, list) and all(
        isinstance(item, dict) for item in items
    )
    return len(items) if is_object_list else None


def test_json_array_validation_matches_python(spark):
    texts = make_corrupted_copies(
        '[{"a": "x\\"y", "b": 1.5, "c": [1, {"d": "e"}]},\n {}, {"a": NaN}]'
    )
    texts += [
        "[]",
        "{}",
        "null",
        "[null]",
        "[[]]",
        '[""]',
        "[1]",
        "[],[]",
        "[] x",
        "[]]}",
        "[{},]",
    ]

    def count_objects(text):
        return array_size(json_records.objects_of_array(text, FIELDS))

    expected = {text: count_decoded_objects(lambda: json.loads(text)) for text in texts}
    assert dict(zip(texts, evaluate(spark, count_objects, texts))) == expected


def test_json_lines_validation_matches_python(spark):
    texts = make_corrupted_copies(
        '{"a": "x y", "b": -2e3, "c": [[1], "z"]}\r\n\n  \n{}\n{"a": null}\n'
    )
    texts += ["[]", "[{}]", "{} {}", "{},{}", "null", '{"a":\n1}', '{"a": " "}']

    def count_objects(text):
        return array_size(json_records.objects_of_lines(text, FIELDS))

    def decode_lines(text):
        return [json.loads(line) for line in text.split("\n") if line.strip()]

    expected = {
        text: count_decoded_objects(lambda: decode_lines(text)) for text in texts
    }
    assert dict(zip(texts, evaluate(spark, count_objects, texts))) == expected


def test_json_injection_cannot_escape_wrapper_array(spark):
    # Synthetic payloads that try to close the wrapper array early.
    payloads = [
        '], "x": [1',
        '], "complete": true} junk',
        '], "arrays": [[{}]',
        "]} junk",
        ",[{}]",
    ]
    arrays = [f'[{{"a": "x"}}]{payload}' for payload in payloads]
    lines = [
        f'{{"a": "x"}}]{payload}{suffix}'
        for payload in payloads
        for suffix in ("", ",[{}")
    ]
    lines += ['{}]], "x": [[1', '{}]], "arrays": [[{}', '{"c": [[1\n1]]}],[{"b": 2}']
    cases = {
        json_records.objects_of_array: arrays,
        json_records.objects_of_lines: lines,
    }
    for decode, texts in cases.items():
        assert evaluate(spark, lambda text: decode(text, FIELDS), texts) == [
            None
        ] * len(texts)
