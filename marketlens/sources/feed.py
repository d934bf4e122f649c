"""HTTP polling of a live market feed, with pages fetched in parallel on the executors."""

import sys
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from datetime import datetime, timezone
from http.client import HTTPException
from urllib.error import HTTPError
from urllib.parse import urlencode, urlsplit
from urllib.request import Request, urlopen

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from marketlens.functions.times import SECOND, floor_time, to_microseconds, time_literal
from marketlens.sources.folders import checkpoint_df

# Pickle this module by value so the package doesn't have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

Response = tuple[int | None, str | None]


def http_get(url: str, timeout_seconds: float) -> Response:
    """Send a GET request and return its status and body, or ``(None, None)`` without a response.

    A body that isn't valid UTF-8 is returned as None, so the page is treated as malformed. HTTP
    error responses keep their error text.
    """
    request = Request(
        url, headers={"Accept": "application/json", "User-Agent": "marketlens"}
    )
    try:
        try:
            with urlopen(request, timeout=timeout_seconds) as response:
                status, body = response.status, response.read()
        except HTTPError as error:
            return error.code, error.read().decode(errors="replace") or str(
                error.reason
            )
        return status, body.decode()
    except UnicodeDecodeError:
        return status, None
    except (OSError, HTTPException):
        return None, None


@dataclass(frozen=True)
class LiveFeed:
    """Client for a paginated endpoint that lists assets by descending market cap.

    ``connections`` caps concurrent requests for rate-limited feeds. ``transport`` sends a single
    request and can be overridden, for example to add credentials.
    """

    url: str
    pages: int = 1
    per_page: int = 250
    currency: str = "usd"
    timeout_seconds: float = 30.0
    connections: int = 4
    transport: Callable[[str, float], Response] = http_get

    def __post_init__(self) -> None:
        if urlsplit(self.url).scheme not in ("http", "https"):
            raise ValueError(f"not an HTTP address: {self.url}")
        if min(self.pages, self.per_page, self.connections) < 1:
            raise ValueError("pages, per_page and connections have to be at least 1")

    def page_url(self, page: int) -> str:
        """Build the URL for a 1-based page number."""
        # Query parameters expected by the feed's listing endpoint.
        params = {
            "vs_currency": self.currency,
            "order": "market_cap_desc",
            "per_page": self.per_page,
            "page": page,
            "sparkline": "false",
            "price_change_percentage": "24h,7d",
        }
        return f"{self.url}{'&' if '?' in self.url else '?'}{urlencode(params)}"

    def poll(self, spark: SparkSession, at: datetime | None = None) -> DataFrame:
        """Eagerly fetch all pages and return the responses in the recorded response schema.

        The result is checkpointed because refetching after executor loss would change the prices.
        """
        run_at = time_literal(at or datetime.now(timezone.utc))
        pages = spark.range(
            1, self.pages + 1, numPartitions=min(self.pages, self.connections)
        )
        responses = pages.mapInArrow(
            self._request, "page bigint, status_code int, body string"
        )
        return checkpoint_df(
            responses.select(
                (to_microseconds(floor_time(run_at, SECOND)) + col("page")).alias(
                    "response_id"
                ),
                run_at.alias("run_at"),
                "page",
                lit(self.per_page).alias("per_page"),
                "status_code",
                "body",
            )
        )

    def _request(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema(
            {"page": pa.int64(), "status_code": pa.int32(), "body": pa.string()}
        )
        for batch in batches:
            for page in batch.column(0).to_pylist():
                status, body = self.transport(self.page_url(page), self.timeout_seconds)
                yield pa.record_batch([[page], [status], [body]], schema=schema)
