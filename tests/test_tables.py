"""Test that tables survive failed writes, preserve ordering and delete only their own run's data."""

from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from marketlens.sources.folders import (
    RunFolder,
    checkpoint_df,
    get_checkpoint_dir,
    working_folder,
)
from marketlens.sources.warehouse import Warehouse
from tests.compare import assert_rows_equal, collect_values
from tests.samples import timestamp_at, inject_task_failure, make_df, quote


def to_local_path(path: str) -> Path:
    return Path(path.removeprefix("file:"))


def list_data_files(table) -> set[Path]:
    return set(to_local_path(table.path).rglob("*.parquet"))


def test_snapshot_creation_is_idempotent_and_catalog_tracks_published_version(
    spark, warehouse
):
    table = warehouse.snapshot
    table.ensure()
    assert spark.table("analytics.market_snapshot").dtypes == make_df(spark, []).dtypes
    assert spark.table(table.name).isEmpty()
    table.publish(make_df(spark, [quote("a")]))
    table.ensure()
    assert collect_values(
        spark.sql("SELECT id FROM analytics.market_snapshot"), "id"
    ) == ["a"]


def test_rejects_sql_injection_in_database_name(spark, tmp_path):
    with pytest.raises(ValueError):
        Warehouse(spark, tmp_path, "a LOCATION '/elsewhere' --")


def test_reader_stays_pinned_to_its_version(spark, warehouse):
    warehouse.snapshot.publish(make_df(spark, [quote("old")]))
    pinned_df = warehouse.snapshot.read()
    warehouse.snapshot.publish(make_df(spark, [quote("new")]))
    assert collect_values(pinned_df, "id") == ["old"]
    assert collect_values(Warehouse(spark, warehouse.root).snapshot.read(), "id") == [
        "new"
    ]


def test_version_is_not_visible_until_published(spark, warehouse):
    table = warehouse.latest_quotes
    with table.publishing(make_df(spark, [quote("a")])) as staged_df:
        assert collect_values(staged_df, "id") == ["a"]
        assert table.read().isEmpty()
    assert collect_values(table.read(), "id") == ["a"]


def test_retention_only_expires_versions_from_current_run(spark, warehouse):
    Warehouse(spark, warehouse.root).latest_quotes.publish(
        make_df(spark, [quote("earlier run")])
    )
    for id in "abcde":
        warehouse.latest_quotes.publish(make_df(spark, [quote(id)]))
    assert sorted(collect_values(warehouse.latest_quotes.read_all(), "id")) == [
        *"cde",
        "earlier run",
    ]


@pytest.mark.parametrize(
    ("write", "table"),
    [
        (
            lambda quotes_df, warehouse: warehouse.snapshot.publish(quotes_df),
            "snapshot",
        ),
    ],
)
def test_failed_write_preserves_existing_rows(spark, warehouse, write, table):
    write(make_df(spark, [quote("old")]), warehouse)
    with pytest.raises(Exception, match="made-up failure"):
        write(inject_task_failure(make_df(spark, map(quote, "abcdef")), "f"), warehouse)
    assert collect_values(getattr(warehouse, table).read(), "id") == ["old"]


def test_overwrite_replaces_covered_partitions_even_without_new_rows(spark, warehouse):
    existing_rows = [quote("a", timestamp_at(hours=hour)) for hour in range(3)]
    warehouse.history.overwrite(make_df(spark, existing_rows))
    warehouse.history.overwrite(
        make_df(spark, [quote("b")]), covering=make_df(spark, existing_rows[:2])
    )
    result_df = warehouse.history.read().select("id", "fetched_at")
    assert_rows_equal(result_df, [("b", timestamp_at()), ("a", timestamp_at(hours=2))])


def test_interrupted_compaction_keeps_each_log_entry_exactly_once(
    spark, warehouse, monkeypatch
):
    fetch_log = warehouse.fetch_log
    for start in range(3):
        fetch_log.publish(spark.range(start, start + 1))
    with monkeypatch.context() as patch, pytest.raises(AttributeError):
        patch.delattr(RunFolder, "remove")
        fetch_log.merge()
    assert sorted(collect_values(fetch_log.read_all(), "id")) == [0, 1, 2]
    fetch_log.publish(spark.range(3, 4))
    assert fetch_log.merge() == [] and len(list(Path(fetch_log.path).iterdir())) == 1
    assert sorted(collect_values(fetch_log.read_all(), "id")) == [0, 1, 2, 3]


def test_intermediate_results_are_stored_in_checkpoint_dir(spark):
    checkpoint_dir = to_local_path(get_checkpoint_dir(spark))
    with working_folder(spark) as work_dir:
        assert to_local_path(work_dir.path).parent == checkpoint_dir
        assert work_dir.save("numbers", spark.range(3)).count() == 3
    assert not to_local_path(work_dir.path).exists()
    assert checkpoint_df(spark.range(3)).count() == 3
    assert to_local_path(spark.sparkContext.getCheckpointDir()).is_relative_to(
        checkpoint_dir
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_does_not_fall_back_to_local_checkpoint_dir(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=spark_context, conf={}))
