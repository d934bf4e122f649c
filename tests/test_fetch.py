"""Tests for polling the feed and landing its cycles. All HTTP requests are mocked."""

import io
import json
from datetime import datetime, timezone
from pathlib import Path
from urllib.error import HTTPError
from urllib.parse import parse_qsl, urlsplit

import pytest
from marketlens.operators.cleaning import add_fetched_at
from marketlens.schema import FEED_RESPONSE_SCHEMA, NUMERIC_COLUMNS
from marketlens.sources import feed
from marketlens.sources.landing import read_landed_quotes
from tests.compare import collect_rows, collect_values
from tests.samples import timestamp_at, make_df


def test_live_poll_requests_every_page_and_records_responses(spark):
    def echo_transport(url, timeout_seconds):
        return (None, None) if "page=3" in url else (200, f"{timeout_seconds} {url}")

    live_feed = feed.LiveFeed(
        "https://feed.invalid/list", pages=3, transport=echo_transport
    )
    responses_df = live_feed.poll(spark, timestamp_at(hours=2.5)).orderBy("response_id")
    assert responses_df.dtypes == make_df(spark, [], FEED_RESPONSE_SCHEMA).dtypes
    assert collect_rows(responses_df, "run_at", "page", "status_code") == [
        (timestamp_at(hours=2.5), 1, 200),
        (timestamp_at(hours=2.5), 2, 200),
        (timestamp_at(hours=2.5), 3, None),
    ]
    timeout, url = collect_values(responses_df, "body")[1].split()
    expected_params = {
        "vs_currency": "usd",
        "order": "market_cap_desc",
        "per_page": "250",
        "page": "2",
    }
    assert float(timeout) == 30
    assert expected_params.items() <= dict(parse_qsl(urlsplit(url).query)).items()


class FakeResponse(io.BytesIO):
    status = 200


@pytest.mark.parametrize(
    ("outcome", "expected"),
    [
        (FakeResponse('["é"]'.encode()), (200, '["é"]')),
        (HTTPError("", 429, "Too Many Requests", {}, None), (429, "Too Many Requests")),
        (TimeoutError(), (None, None)),
    ],
)
def test_http_get_handles_success_http_error_and_timeout(
    monkeypatch, outcome, expected
):
    def fake_urlopen(request, timeout):
        if isinstance(outcome, Exception):
            raise outcome
        return outcome

    monkeypatch.setattr(feed, "urlopen", fake_urlopen)
    assert feed.http_get("https://feed.invalid/list", 30) == expected


def test_fetched_at_defaults_to_current_second_for_all_rows(spark):
    start_time = datetime.now(timezone.utc).replace(tzinfo=None, microsecond=0)
    (fetched_at,) = set(collect_values(add_fetched_at(spark.range(50)), "fetched_at"))
    assert start_time <= fetched_at <= datetime.now(timezone.utc).replace(tzinfo=None)
    assert fetched_at.microsecond == 0
