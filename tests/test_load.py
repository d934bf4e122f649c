"""Tests for validating and loading landed files, and for the scheduled fetch-and-load job."""

import math
from pathlib import Path

import pytest
from marketlens.schema import FEED_RESPONSE_SCHEMA, LANDED_FILE_SCHEMA
from marketlens.sources.landing import read_landing, write_landing
from tests.compare import collect_values
from tests.samples import timestamp_at, make_df, make_landed_file

AUDIT_COLUMNS = ("batch_id", "files", "loaded", "rows_before", "rows_in", "rows_after")


def make_files_df(spark, *rows):
    return make_df(spark, rows, LANDED_FILE_SCHEMA)


def raise_disk_full(*args):
    raise OSError("made-up failure")


def list_landing_files(warehouse) -> list[Path]:
    return [
        path
        for path in Path(warehouse.path("landing")).rglob("[!._]*")
        if path.is_file()
    ]


def test_retire_ignores_missing_and_unmanaged_files(spark, warehouse):
    inbox = warehouse.inbox()
    inbox.receive(
        make_files_df(
            spark, make_landed_file("a.json", 1, []), make_landed_file("b.json", 1, [])
        )
    )
    unmanaged_file = list_landing_files(warehouse)[0].with_name("foreign.json")
    unmanaged_file.write_text("[]")
    pending_paths = collect_values(inbox.waiting(), "file_path")
    next(unmanaged_file.parent.glob("*a.json")).unlink()
    assert (
        inbox.retire(
            make_files_df(spark, *({"file_path": path} for path in pending_paths))
        ).count()
        == 2
    )
    assert list_landing_files(warehouse) == [unmanaged_file]


class FakeClock:
    now = 130.0

    def time(self):
        return self.now

    def sleep(self, seconds):
        self.now += seconds
