"""Test that streaming results match batch queries despite late data, restarts and crashes."""

import random
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from marketlens.plans.catalog import get_equivalent_sql
from marketlens.schema import FEED_QUOTE_SCHEMA
from marketlens.sources.landing import stream_landing, write_landing
from marketlens.sources.parquet_tables import PartitionedTable
from marketlens.sources.tables import stream_feed_quotes, stream_landing_files
from marketlens.sources.warehouse import Warehouse
from marketlens.streaming import files, quotes
from tests import odd_market
from tests.compare import (
    assert_matches_sql,
    assert_rows_equal,
    collect_rows,
    collect_values,
)
from tests.samples import (
    append_rows,
    timestamp_at,
    make_feed_quote,
    make_df,
    make_landed_file,
    quote,
)

SOURCES = {"feed_quotes": stream_feed_quotes, "landing_files": stream_landing_files}


@pytest.fixture
def deliver(spark, warehouse, tmp_path):
    """Return a helper that appends input rows, restarts the job and processes all available data."""

    def append_and_run(job_type, table, rows):
        append_rows(tmp_path, table, rows)
        job = job_type(Warehouse(spark, warehouse.root))
        return job.catch_up(SOURCES[table](spark, str(tmp_path)))

    return append_and_run


def make_crashing_job(job_type):
    """Return a job subclass that fails after writing but before Spark commits the micro-batch."""

    class CrashingJob(job_type):
        def process(self, batch_df, epoch_id):
            super().process(batch_df, epoch_id)
            raise RuntimeError("made-up failure")

    return CrashingJob


@pytest.mark.parametrize(
    ("job_type", "table"),
    [
        (files.RefreshStream, "landing_files"),
        (files.IngestAndDeleteStream, "landing_files"),
        (quotes.MarketCardsStream, "feed_quotes"),
        (quotes.DedupQuotesStream, "feed_quotes"),
        (quotes.HourlyCandlesStream, "feed_quotes"),
        (quotes.MoveAlertsStream, "feed_quotes"),
    ],
)
def test_stream_matches_sql_after_out_of_order_data_and_crash(
    deliver, tmp_path, job_type, table
):
    rows = getattr(odd_market, table)(random.Random(2))
    sql = get_equivalent_sql(f"stream_{job_type.name}")
    assert_matches_sql(deliver(job_type, table, rows[0::3]), sql, tmp_path)
    with pytest.raises(StreamingQueryException, match="made-up failure"):
        deliver(make_crashing_job(job_type), table, rows[1::3])
    assert assert_matches_sql(deliver(job_type, table, rows[2::3]), sql, tmp_path) > 0


def test_late_files_extend_replace_and_retract_cycles(deliver, warehouse):
    def ingest_and_get_ids(path, batch_id, content):
        landed_file = make_landed_file(path, batch_id, content)
        history_df = deliver(files.RefreshStream, "landing_files", [landed_file])
        snapshot_df = warehouse.snapshot.read()
        assert_rows_equal(
            history_df.where("in_snapshot").drop("in_snapshot"), snapshot_df
        )
        return [
            "".join(sorted(collect_values(df, "id")))
            for df in (history_df, snapshot_df)
        ]

    early_ts = timestamp_at(hours=2)
    late_ts = timestamp_at(hours=2.5)
    assert ingest_and_get_ids("1.json", 1, [quote("a", late_ts)]) == ["a", "a"]
    assert ingest_and_get_ids("2.json", 2, [quote("b", early_ts)]) == ["ab", "a"]
    assert ingest_and_get_ids("1.jsonl", 1, [quote("c", late_ts)]) == ["abc", "ac"]
    assert ingest_and_get_ids("3.json", 3, [quote("d", late_ts)]) == ["bd", "d"]
    assert ingest_and_get_ids("3-cut.json", 3, "[") == ["abc", "ac"]
    assert ingest_and_get_ids("1-cut.json", 1, "[") == ["b", "b"]
    assert ingest_and_get_ids("2-cut.json", 2, "[") == ["", ""]
    assert sorted(
        collect_values(files.RefreshStream(warehouse).bad_files(), "batch_id")
    ) == [1, 2, 3]


@pytest.mark.parametrize("table", ["history", "snapshot"])
def test_failed_write_leaves_history_and_snapshot_unchanged(deliver, warehouse, table):
    class FailingRefreshStream(files.RefreshStream):
        def process(self, batch_df, epoch_id):
            def raise_disk_full(df, **options):
                raise OSError("made-up failure")

            target = getattr(self.warehouse, table)
            target.overwrite = target.publishing = raise_disk_full
            super().process(batch_df, epoch_id)

    deliver(
        files.RefreshStream,
        "landing_files",
        [make_landed_file("1.json", 1, [quote("old")])],
    )
    with pytest.raises(StreamingQueryException, match="made-up failure"):
        deliver(
            FailingRefreshStream,
            "landing_files",
            [make_landed_file("2.json", 2, [quote("new")])],
        )
    assert collect_values(warehouse.history.read(), "id") == ["old"]
    assert collect_values(warehouse.snapshot.read(), "id") == ["old"]
    recovered_df = deliver(files.RefreshStream, "landing_files", [])
    assert collect_rows(recovered_df, "id", "in_snapshot") == [("new", True)]


def test_landing_stream_replaces_redelivered_cycle_without_duplicates(
    spark, warehouse, tmp_path
):
    landing_dir = str(tmp_path / "inbox")
    job = files.RefreshStream(warehouse)
    write_landing(make_df(spark, [quote("first")]), landing_dir)
    query = job.start(stream_landing(spark, landing_dir), every=timedelta(seconds=0.2))
    try:
        query.processAllAvailable()
        assert collect_values(job.read(), "id") == ["first"]
        write_landing(make_df(spark, [quote("second")]), landing_dir)
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_values(job.catch_up(stream_landing(spark, landing_dir)), "id") == [
        "second"
    ]


def test_empty_json_file_invalidates_its_batch_in_landing_stream(
    spark, warehouse, tmp_path
):
    landing_dir = tmp_path / "inbox"
    job = files.RefreshStream(warehouse)

    def ingest_and_get_snapshot_ids(batch_id: int, *filenames: str) -> list[str]:
        (landing_dir / f"batch-{batch_id}").mkdir(parents=True, exist_ok=True)
        content = make_landed_file(
            "a.json", batch_id, [quote(str(batch_id), timestamp_at(hours=batch_id))]
        )["content"]
        for filename in filenames:
            (landing_dir / f"batch-{batch_id}" / filename).write_text(
                "" if "empty" in filename else content
            )
        job.catch_up(stream_landing(spark, str(landing_dir)))
        return collect_values(warehouse.snapshot.read(), "id")

    assert ingest_and_get_snapshot_ids(1, "a.json", "empty.jsonl") == ["1"]
    assert ingest_and_get_snapshot_ids(2, "a.json", "empty.json") == ["1"]
    assert ingest_and_get_snapshot_ids(1, "empty.json") == []
    assert sorted(collect_values(job.bad_files(), "batch_id")) == [1, 2]


def test_landing_stream_files_are_loaded_but_not_deleted_or_marked_retired(
    spark, warehouse, tmp_path
):
    landing_dir = tmp_path / "inbox"
    write_landing(make_df(spark, [quote()] * 2).coalesce(1), str(landing_dir))
    paths_before = set(landing_dir.rglob("*"))
    ingest_log_df = files.IngestAndDeleteStream(warehouse).catch_up(
        stream_landing(spark, str(landing_dir))
    )
    assert collect_rows(ingest_log_df, "retired", "rows_loaded") == [(False, 2)]
    assert set(landing_dir.rglob("*")) == paths_before


def test_only_malformed_files_remain_in_landing_dir_after_replay(deliver, warehouse):
    landed_files = [
        make_landed_file("good.json", 1, [quote()] * 2),
        make_landed_file("cut.json", 1, "[{"),
    ]
    with pytest.raises(StreamingQueryException, match="made-up failure"):
        deliver(
            make_crashing_job(files.IngestAndDeleteStream),
            "landing_files",
            landed_files,
        )
    ingest_log_df = deliver(files.IngestAndDeleteStream, "landing_files", [])
    assert_rows_equal(ingest_log_df, [("good.json", True, 2), ("cut.json", False, 0)])
    (remaining_file,) = Path(warehouse.path("landing")).rglob("*.json")
    assert (
        remaining_file.name.endswith("cut.json")
        and remaining_file.read_text().strip() == "[{"
    )


def test_market_cards_state_store_count_ignores_session_shuffle_partitions(
    spark, deliver, warehouse, configure
):
    configure({"spark.sql.shuffle.partitions": "500"})
    assert (
        deliver(quotes.MarketCardsStream, "feed_quotes", [make_feed_quote()]).count()
        == 1
    )
    state_dir = Path(quotes.MarketCardsStream(warehouse).path("checkpoint/state/0"))
    assert len(list(state_dir.glob("[0-9]*"))) == quotes.MarketCardsStream.state_stores
    assert spark.conf.get("spark.sql.shuffle.partitions") == "500"


def test_late_price_can_raise_hourly_candle_low(deliver):
    initial_rows = [
        make_feed_quote("a", timestamp_at(hours=h), current_price=price)
        for h, price in [(2, 1), (2.5, 3)]
    ]
    deliver(
        quotes.HourlyCandlesStream,
        "feed_quotes",
        initial_rows + [make_feed_quote("b", timestamp_at(days=400))],
    )
    late_rows = [make_feed_quote("a", timestamp_at(hours=2), current_price=5)]
    candles_df = deliver(quotes.HourlyCandlesStream, "feed_quotes", late_rows)
    assert collect_rows(candles_df.where("id = 'a'")) == [
        ("a", timestamp_at(hours=2), 5, 5, 3, 3, 2)
    ]


@pytest.mark.parametrize(
    ("middle", "last"), [(4, 9), (60, 400)], ids=["days", "months"]
)
def test_late_row_retracts_and_restores_much_later_alert(deliver, middle, last):
    def ingest_and_get_alerts(day, change_pct):
        row = make_feed_quote(
            "a", timestamp_at(days=day), price_change_pct_24h=change_pct
        )
        alerts_df = deliver(quotes.MoveAlertsStream, "feed_quotes", [row])
        return sorted(collect_rows(alerts_df, "fetched_at", "previous_band"))

    assert ingest_and_get_alerts(last, 6.0) == [(timestamp_at(days=last), None)]
    assert ingest_and_get_alerts(0, 7.0) == [(timestamp_at(days=0), None)]
    assert ingest_and_get_alerts(middle, 5.0) == [
        (timestamp_at(days=0), None),
        (timestamp_at(days=last), "calm"),
    ]
    assert ingest_and_get_alerts(middle, 8.0) == [(timestamp_at(days=0), None)]


def test_in_order_rows_do_not_read_stored_partitions(spark, warehouse, monkeypatch):
    job = quotes.MoveAlertsStream(warehouse)
    change_pcts = [1.0, 6.0, 7.0, -9.0]
    with monkeypatch.context() as patch:
        patch.delattr(PartitionedTable, "read")
        for epoch_id, change_pct in enumerate(change_pcts):
            rows = [
                make_feed_quote(
                    id, timestamp_at(minutes=epoch_id), price_change_pct_24h=change_pct
                )
                for id in "ab"
            ]
            job.process(job.prepare(make_df(spark, rows, FEED_QUOTE_SCHEMA)), epoch_id)
            assert job._latest.read().count() == 2
    alerts = collect_rows(
        job.read().where("id = 'a'").orderBy("fetched_at"), "band", "previous_band"
    )
    assert alerts == [("strong_up", "calm"), ("strong_down", "strong_up")]


def test_missing_source_table_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        stream_feed_quotes(spark, str(tmp_path))
