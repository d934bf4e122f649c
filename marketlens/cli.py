"""Fetch, load, maintain and analyse market snapshots on Spark."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import date, timedelta

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from marketlens.functions.times import POLL_INTERVAL
from marketlens.jobs import analyses, fetch, load, refresh, reports, upkeep
from marketlens.operators.cleaning import clean_quotes
from marketlens.operators.landed import landing_rejects
from marketlens.plans.catalog import PLANS
from marketlens.session import build_session
from marketlens.sources import tables
from marketlens.sources.feed import LiveFeed
from marketlens.sources.folders import Folder
from marketlens.sources.landing import LandingZone, read_landing, stream_landing
from marketlens.sources.warehouse import Warehouse
from marketlens.streaming import files, quotes

_FILE_STREAMS = {
    job.name: job for job in (files.RefreshStream, files.IngestAndDeleteStream)
}
_QUOTE_STREAMS = {
    job.name: job
    for job in (
        quotes.MarketCardsStream,
        quotes.DedupQuotesStream,
        quotes.HourlyCandlesStream,
        quotes.MoveAlertsStream,
    )
}


def _get_spark(args: argparse.Namespace) -> SparkSession:
    spark = build_session(args.master)
    # Spark warns about every unpartitioned window. Ours only ever hold one row per day or task.
    log_configurator = spark._jvm.org.apache.logging.log4j.core.config.Configurator
    log_configurator.setLevel("org.apache.spark.sql.execution.window", "ERROR")
    return spark


def _build_warehouse(args: argparse.Namespace) -> Warehouse:
    return Warehouse(_get_spark(args), args.warehouse, args.database)


def _open_warehouse(args: argparse.Namespace) -> Warehouse:
    return Warehouse.open(_get_spark(args), args.warehouse, args.database)


def _read_feed_responses(args: argparse.Namespace) -> DataFrame:
    if args.url:
        return LiveFeed(args.url, args.pages, args.per_page).poll(_get_spark(args))
    return tables.read_feed_pages(_get_spark(args), args.data)


def _show(df: DataFrame, args: argparse.Namespace) -> None:
    df.show(args.rows, truncate=60)


def _run_once_or_scheduled(
    run: Callable[[], int], args: argparse.Namespace
) -> int | None:
    return refresh.repeat(run, args.every) if args.every else run()


def _fetch(args: argparse.Namespace) -> int | None:
    """Write feed cycles to the landing zone as cleaned JSON. A single run exits 1 if any fail."""
    warehouse = _build_warehouse(args)

    def run() -> int:
        status_df = fetch.fetch_to_landing(
            _read_feed_responses(args), args.landing, warehouse
        )
        _show(status_df.orderBy("fetched_at"), args)
        return 0 if status_df.where(~col("fetched")).isEmpty() else 1

    return _run_once_or_scheduled(run, args)


def _load(args: argparse.Namespace) -> int:
    """Replace the snapshot with the batches not yet loaded. Exits 1 if a batch was rejected."""
    warehouse = _build_warehouse(args)
    if args.landing:
        audit_df = load.load_landing(
            LandingZone(Folder(warehouse.spark, args.landing)), warehouse
        )
    else:
        files_df = tables.read_landing_files(warehouse.spark, args.data)
        audit_df = load.load_deliveries(files_df, warehouse)
    _show(audit_df.drop("delivery").orderBy("batch_id"), args)
    return 0 if audit_df.where(~col("loaded")).isEmpty() else 1


def _rejects(args: argparse.Namespace) -> None:
    """List every validation error in a landing folder that would fail a load."""
    errors_df = landing_rejects(read_landing(_get_spark(args), args.landing))
    errors_df.orderBy("file_path", "record_no", "field").show(args.rows, truncate=False)


def _refresh(args: argparse.Namespace) -> int | None:
    """Fetch and then load, once or on a schedule. A single run exits 1 if a cycle failed."""
    warehouse = Warehouse(_get_spark(args), args.warehouse, args.database, args.keep)

    def run() -> int:
        log_df = refresh.refresh(
            _read_feed_responses(args), warehouse, keep_history=not args.no_history
        )
        _show(log_df.orderBy("fetched_at"), args)
        if args.dashboard:
            reports.refresh_dashboard(warehouse.snapshot.read(), warehouse)
        if args.expire:
            upkeep.apply_retention(warehouse, args.keep)
        return 0 if log_df.where(~col("loaded")).isEmpty() else 1

    return _run_once_or_scheduled(run, args)


def _stream(args: argparse.Namespace) -> None:
    """Run a streaming job, on a schedule or until all available input is processed."""
    spark = _get_spark(args)
    if args.landing and args.job not in _FILE_STREAMS:
        raise SystemExit(f"{args.job} reads decoded quotes, so it needs --data")
    if args.landing:
        source = stream_landing(spark, args.landing)
    elif args.job in _FILE_STREAMS:
        source = tables.stream_landing_files(spark, args.data)
    else:
        source = tables.stream_feed_quotes(spark, args.data)
    job = (_FILE_STREAMS | _QUOTE_STREAMS)[args.job](_build_warehouse(args))
    job.start(source, args.every).awaitTermination()
    _show(job.read(), args)


def _append_history(args: argparse.Namespace) -> None:
    """Clean decoded feed records and append their cycles to the history."""
    records = tables.read_feed_quotes(_get_spark(args), args.data)
    upkeep.append_history(clean_quotes(records), _build_warehouse(args))


def _upsert_latest(args: argparse.Namespace) -> None:
    """Clean decoded feed records and upsert them into the table of latest quotes."""
    records = tables.read_feed_quotes(_get_spark(args), args.data)
    upkeep.upsert_latest_quotes(clean_quotes(records), _build_warehouse(args))


def _compact(args: argparse.Namespace) -> None:
    """Compact the history into daily partitions and remove duplicate rows."""
    upkeep.compact_days(_build_warehouse(args), args.since)


def _expire(args: argparse.Namespace) -> None:
    """Compact the logs and print earlier runs' superseded folders, which are safe to delete."""
    for folder in upkeep.apply_retention(_open_warehouse(args), args.keep):
        print(folder)


def _check(args: argparse.Namespace) -> None:
    """Inspect the published snapshot."""
    report_df = reports.inspect_snapshot(_open_warehouse(args).snapshot.read())
    _show(report_df.orderBy("section", "position"), args)


def _dashboard(args: argparse.Namespace) -> None:
    """Publish the dashboard's charts and cards, and print their folder."""
    warehouse = _open_warehouse(args)
    reports.refresh_dashboard(warehouse.snapshot.read(), warehouse)
    print(warehouse.dashboard.current())


def _explore(args: argparse.Namespace) -> None:
    """Publish the 28 standard analyses, and print their folder."""
    warehouse = _open_warehouse(args)
    history = warehouse.spark.table(warehouse.history.name)
    reports.publish_analyses(warehouse.snapshot.read(), history, warehouse)
    print(warehouse.exploration.current())


def _query(args: argparse.Namespace) -> None:
    """Run an analysis on a warehouse, or a plan on a folder of tables."""
    if args.warehouse:
        result = analyses.analyse(_open_warehouse(args), args.name, **dict(args.arg))
    elif args.name not in PLANS:
        raise ValueError(f"{args.name} is not a plan; `plans` lists them")
    elif args.arg:
        raise ValueError("a plan takes no arguments; --arg needs --warehouse")
    else:
        result = PLANS[args.name](_get_spark(args), args.data)
    if args.output:
        result.write.parquet(args.output)
    else:
        _show(result, args)


def _tables(args: argparse.Namespace) -> None:
    """List a warehouse's catalog tables with their columns and types."""
    for name, columns in analyses.describe_tables(_open_warehouse(args)).items():
        print(name, *(f"  {column:24}{dtype}" for column, dtype in columns), sep="\n")


def _analyses(args: argparse.Namespace) -> None:
    """List the analyses that `query --warehouse` can run, with their arguments."""
    for name in analyses.ANALYSES:
        print(f"{name:26}{' '.join(analyses.options(name))}".rstrip())


def _plans(args: argparse.Namespace) -> None:
    """List the plans that `query --data` can run."""
    for name, plan in PLANS.items():
        print(f"{name:26}{inspect.getdoc(plan)}")


def _parse_minutes(text: str) -> timedelta:
    if float(text) <= 0:
        raise argparse.ArgumentTypeError("the interval has to be positive")
    return timedelta(minutes=float(text))


def _parse_key_value(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError("write an argument as NAME=VALUE")
    return name, value


_OPTIONS = {
    "--warehouse": {"help": "root folder of the maintained tables"},
    "--database": {"default": "analytics", "help": "catalog database of the tables"},
    "--data": {"help": "folder of input tables, each as <name>.parquet"},
    "--landing": {"help": "landing folder of JSON files"},
    "--url": {"help": "listing endpoint of a live feed"},
    "--pages": {"type": int, "default": LiveFeed.pages, "help": "pages per live poll"},
    "--per-page": {
        "type": int,
        "default": LiveFeed.per_page,
        "help": "assets per live page",
    },
    "--every": {
        "type": _parse_minutes,
        "nargs": "?",
        "const": POLL_INTERVAL,
        "metavar": "MINUTES",
        "help": "keep running at this interval, 10 if no number follows",
    },
    "--no-history": {"action": "store_true", "help": "keep only the snapshot"},
    "--dashboard": {
        "action": "store_true",
        "help": "refresh the dashboard after each run",
    },
    "--expire": {"action": "store_true", "help": "apply retention after each run"},
    "--since": {
        "type": date.fromisoformat,
        "default": date.min,
        "help": "first day to rewrite",
    },
    "--keep": {
        "type": int,
        "default": 3,
        "help": "versions of each table to keep, at least 1",
    },
    "--arg": {
        "type": _parse_key_value,
        "action": "append",
        "default": [],
        "metavar": "NAME=VALUE",
        "help": "an argument of the analysis, such as symbol=ETH or n=25; durations are minutes",
    },
    "--output": {
        "help": "new folder for the result as Parquet, instead of printing it"
    },
    "--master": {"help": "Spark master, unless spark-submit sets it"},
    "--rows": {"type": int, "default": 40, "help": "most rows to print"},
    "job": {"choices": [*_FILE_STREAMS, *_QUOTE_STREAMS]},
    "name": {"help": "as listed by `analyses` or `plans`"},
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="marketlens", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(name, handler, required=(), one_of=(), optional=()):
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in required:
            required_kwargs = {"required": True} if option.startswith("--") else {}
            subparser.add_argument(option, **required_kwargs, **_OPTIONS[option])
        if one_of:
            exclusive_group = subparser.add_mutually_exclusive_group(required=True)
            for option in one_of:
                exclusive_group.add_argument(option, **_OPTIONS[option])
        warehouse_opts = ["--database"] if "--warehouse" in (*required, *one_of) else []
        for option in (*optional, *warehouse_opts, "--master", "--rows"):
            subparser.add_argument(option, **_OPTIONS[option])

    feed_opts = ["--url", "--data"]
    landing_opts = ["--landing", "--data"]
    polling_opts = ["--pages", "--per-page", "--every"]
    add_command("fetch", _fetch, ["--warehouse", "--landing"], feed_opts, polling_opts)
    add_command("load", _load, ["--warehouse"], landing_opts)
    add_command("rejects", _rejects, ["--landing"])
    post_load_opts = ["--no-history", "--dashboard", "--expire", "--keep"]
    add_command(
        "refresh",
        _refresh,
        ["--warehouse"],
        feed_opts,
        [*polling_opts, *post_load_opts],
    )
    add_command("stream", _stream, ["job", "--warehouse"], landing_opts, ["--every"])
    add_command("append-history", _append_history, ["--warehouse", "--data"])
    add_command("upsert-latest", _upsert_latest, ["--warehouse", "--data"])
    add_command("compact", _compact, ["--warehouse"], optional=["--since"])
    add_command("expire", _expire, ["--warehouse"], optional=["--keep"])
    add_command("tables", _tables, ["--warehouse"])
    add_command("check", _check, ["--warehouse"])
    add_command("dashboard", _dashboard, ["--warehouse"])
    add_command("explore", _explore, ["--warehouse"])
    add_command(
        "query", _query, ["name"], ["--warehouse", "--data"], ["--arg", "--output"]
    )
    add_command("analyses", _analyses)
    add_command("plans", _plans)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. The exit code is 1 if data was rejected and 2 if an argument is invalid."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("marketlens").setLevel(logging.INFO)
    try:
        return args.run(args) or 0
    except (AnalysisException, FileNotFoundError, ValueError) as error:
        print(f"marketlens: error: {error}", file=sys.stderr)
        return 2
