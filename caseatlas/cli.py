"""Command-line interface. All arguments are validated before any table is modified."""

import argparse
import csv
import inspect
import re
import sys
from collections.abc import Callable, Sequence
from datetime import date, datetime, timezone
from typing import NoReturn

from pyspark.sql import DataFrame, SparkSession

from caseatlas import catalog
from caseatlas.days import DASHBOARD_DAYS, DayRange
from caseatlas.locations import Location
from caseatlas.plans import expiry, refresh, serving
from caseatlas.plans.ingest import Download, SnapshotStore, SnapshotRejectedError
from caseatlas.plans.tables import ServingTarget, Warehouse, serving_folder
from caseatlas.schema import COUNTRY, DAY, FEED_SCHEMA, REGIONAL
from caseatlas.session import build_session
from caseatlas.sinks.database import Database, DatabaseTable
from caseatlas.sinks.day_table import DayTable
from caseatlas.sinks.quarantine import Quarantine
from caseatlas.sinks.versioned_table import VersionedTable
from caseatlas.sources.files import modification_time, read_snapshot
from caseatlas.streaming import runner
from caseatlas.streaming.jobs import JOBS

_SERVING_STAGES = {
    "regional": (REGIONAL, refresh.refresh_regional),
    "country": (COUNTRY, refresh.refresh_country),
}
# Maps each query flag to its argparse dest and the query parameters it can bind to.
_QUERY_OPTIONS = {
    "--day": ("day", ("day", "today", "run_date", "cutoff")),
    "--from": ("first", ("days", "history", "first", "start")),
    "--to": ("last", ("days", "history", "last")),
    "--country": ("country", ("country",)),
}


class UsageError(ValueError):
    """Raised for an invalid argument, before any changes. The message names the argument."""


class _Parser(argparse.ArgumentParser):
    def error(self, message: str) -> NoReturn:
        raise UsageError(f"{self.prog}: {message}")


def _parse_date(text: str) -> date:
    try:
        if re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", text):
            return date.fromisoformat(text)
    except ValueError as error:
        raise argparse.ArgumentTypeError(f"{text!r} is not a real date") from error
    raise argparse.ArgumentTypeError(f"{text!r} is not written as YYYY-MM-DD")


def _is_jdbc(text: str) -> bool:
    return text.startswith("jdbc:")


def _folder(text: str) -> str:
    if not text.strip("/ ") or _is_jdbc(text):
        raise argparse.ArgumentTypeError("must be the path of a folder")
    return text


def _parse_jdbc_url(text: str) -> str:
    if not _is_jdbc(text):
        raise argparse.ArgumentTypeError("must be a URL that starts with jdbc:")
    return text


def _parse_path_or_jdbc_url(text: str) -> str:
    return text if _is_jdbc(text) else _folder(text)


def _get_warehouse(spark: SparkSession, args: argparse.Namespace) -> Warehouse:
    database = args.database and Database.at(spark, args.database, driver=args.driver)
    return Warehouse.at(spark, args.warehouse, database)


def _require_input_path(spark: SparkSession, args: argparse.Namespace) -> str:
    if not Location(spark, args.input).exists():
        raise UsageError(f"argument --input: {args.input} does not exist")
    return args.input


def _load_snapshot(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return read_snapshot(spark, _require_input_path(spark, args))


def _get_daily_table(spark: SparkSession, args: argparse.Namespace) -> DayTable:
    daily_table = DayTable(spark, args.input)
    if not daily_table.exists():
        raise UsageError(f"argument --input: there is no daily table at {args.input}")
    return daily_table


def _write_output(df: DataFrame, output_path: str | None) -> None:
    """Write to a new Parquet directory, or stream CSV to stdout one partition at a time."""
    if output_path:
        df.write.parquet(output_path)
    else:
        csv_writer = csv.writer(sys.stdout, lineterminator="\n")
        csv_writer.writerow(df.columns)
        string_df = df.select(*(df[name].cast("string") for name in df.columns))
        csv_writer.writerows(string_df.toLocalIterator(prefetchPartitions=True))


def _run_daily(spark: SparkSession, args: argparse.Namespace) -> None:
    snapshot = _load_snapshot(spark, args)
    refresh.refresh_daily(
        snapshot, DayTable(spark, args.target), DayRange(args.start_date)
    )


def _run_serving(spark: SparkSession, args: argparse.Namespace) -> None:
    schema, refresh_fn = _SERVING_STAGES[args.stage]
    daily_table = _get_daily_table(spark, args)
    if _is_jdbc(args.target):
        table = DatabaseTable(
            Database.at(spark, args.target, driver=args.driver), schema
        )
    else:
        table = serving_folder(spark, args.target, schema)
    quarantine_path = args.quarantine or daily_table.root / "_quarantine" / schema.name
    quarantine = Quarantine(spark, quarantine_path, schema)
    refresh_fn(
        daily_table, ServingTarget(schema, table, quarantine), DayRange(args.start_date)
    )


def _run_refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    refresh.refresh(
        _load_snapshot(spark, args),
        _get_warehouse(spark, args),
        args.run_date,
        args.start_date,
    )


def _run_backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    refresh.backfill(_load_snapshot(spark, args), _get_warehouse(spark, args), args.day)


def _run_nightly(spark: SparkSession, args: argparse.Namespace) -> None:
    store = SnapshotStore(spark, Location(spark, args.warehouse) / "source")
    input_path = _require_input_path(spark, args)
    download = Download(input_path, modification_time(spark, input_path))
    print(f"snapshot {store.ingest_if_newer(download, args.max_loss)}")
    if store.exists():
        refresh.refresh(
            store.read(), _get_warehouse(spark, args), args.run_date, args.start_date
        )


def _run_follow(spark: SparkSession, args: argparse.Namespace) -> None:
    job = JOBS[args.job]
    stream_df = runner.read_file_stream(
        spark, _require_input_path(spark, args), FEED_SCHEMA
    )
    writer = job.follow(stream_df, job.open_table(spark, args.target))
    checkpoint = Location(spark, args.target) / "_progress"
    if args.every is None:
        runner.run_available_now(spark, writer, checkpoint)
    else:
        interval_writer = writer.trigger(processingTime=f"{args.every} seconds")
        runner.start(spark, interval_writer, checkpoint).awaitTermination()


def _run_compact(spark: SparkSession, args: argparse.Namespace) -> None:
    print(f"days compacted: {len(_get_daily_table(spark, args).compact())}")


def _run_inventory(spark: SparkSession, args: argparse.Namespace) -> None:
    _write_output(
        _get_warehouse(spark, args).inventory().orderBy(DAY, ascending=False),
        args.output,
    )


def _run_create_tables(spark: SparkSession, args: argparse.Namespace) -> None:
    for schema in (REGIONAL, COUNTRY):
        DatabaseTable(
            Database.at(spark, args.database, driver=args.driver), schema
        ).create()


def _run_superseded(spark: SparkSession, args: argparse.Namespace) -> None:
    warehouse = Warehouse.at(spark, args.warehouse)
    stores = {
        "source": VersionedTable(spark, Location(spark, args.warehouse) / "source"),
        **warehouse.tables,
        "regional_quarantine": warehouse.regional.quarantine,
        "country_quarantine": warehouse.country.quarantine,
    }
    for store_name, path in expiry.superseded(stores):
        print(store_name, path, sep="\t")


def _run_dashboard(spark: SparkSession, args: argparse.Namespace) -> None:
    days = DayRange.ending(args.run_date, args.days)
    _write_output(
        serving.dashboard(_get_warehouse(spark, args), args.country, days), args.output
    )


def _resolve_date_range(args: argparse.Namespace, default_range: DayRange) -> DayRange:
    """Resolve ``--from`` and ``--to``, falling back to the default range's end date and length."""
    last = args.last or default_range.last
    first = args.first or last - (default_range.last - default_range.first)
    if first > last:
        raise UsageError(f"argument --from: {first} lies after the last day, {last}")
    return DayRange(first, last)


def _run_query(spark: SparkSession, args: argparse.Namespace) -> None:
    query = catalog.all_queries()[args.name]
    parameters = inspect.signature(query).parameters
    kwargs = {}
    for flag, (dest, param_names) in _QUERY_OPTIONS.items():
        value = getattr(args, dest)
        if value is None:
            continue
        name = next(filter(parameters.__contains__, param_names), None)
        if name is None:
            raise UsageError(f"argument {flag}: {args.name} does not take it")
        default = parameters[name].default
        kwargs[name] = (
            _resolve_date_range(args, default)
            if isinstance(default, DayRange)
            else value
        )
    _write_output(query(spark, args.data, **kwargs), args.output)


def _build_parser() -> _Parser:
    parser = _Parser(prog="caseatlas", description="Load and query daily case reports.")
    subparsers = parser.add_subparsers(dest="stage", metavar="stage", required=True)
    today = datetime.now(timezone.utc).date()
    options = {
        "--input": {
            "type": _folder,
            "required": True,
            "help": "snapshot or table to read",
        },
        "--warehouse": {
            "type": _folder,
            "required": True,
            "help": "folder of all tables",
        },
        "--database": {
            "type": _parse_jdbc_url,
            "help": "database of the serving tables",
        },
        "--driver": {"help": "JDBC driver class; needed if its jar is given at launch"},
        "--max-loss": {
            "type": float,
            "help": "refuse a snapshot if a day lost over this percent",
        },
        "--quarantine": {"type": _folder, "help": "folder for rows that don't fit"},
        "--run-date": {
            "type": _parse_date,
            "default": today,
            "help": "default: today, in UTC",
        },
        "--start-date": {
            "type": _parse_date,
            "help": "default: three days before the run date",
        },
        "--day": {"type": _parse_date, "help": "default: the whole history"},
        "--days": {
            "type": int,
            "default": DASHBOARD_DAYS,
            "help": "days up to the run date",
        },
        "--country": {"required": True, "help": "country of the trend lines"},
        "--data": {
            "type": _folder,
            "required": True,
            "help": "folder of NAME.parquet tables",
        },
        "--output": {
            "type": _folder,
            "help": "new folder for the result; default: print it",
        },
    }

    def add_stage(name: str, run_stage: Callable, summary: str, *flags: str) -> _Parser:
        command = subparsers.add_parser(name, help=summary, description=summary)
        command.set_defaults(run_stage=run_stage)
        for flag in flags:
            command.add_argument(flag, **options[flag])
        return command

    def add_load_arguments(command: _Parser, target_type: Callable[[str], str]) -> None:
        command.add_argument(
            "--target", type=target_type, required=True, help="table to load"
        )
        command.add_argument(
            "--start-date", type=_parse_date, required=True, help="first day to replace"
        )

    daily = add_stage(
        "daily", _run_daily, "clean a snapshot into the daily table", "--input"
    )
    add_load_arguments(daily, _folder)
    for name in _SERVING_STAGES:
        summary = (
            f"sum the daily table into the {name} table, in a folder or at a JDBC URL"
        )
        command = add_stage(
            name, _run_serving, summary, "--input", "--quarantine", "--driver"
        )
        add_load_arguments(command, _parse_path_or_jdbc_url)

    table_flags = ("--warehouse", "--database", "--driver")
    date_flags = ("--run-date", "--start-date")
    add_stage(
        "refresh",
        _run_refresh,
        "reload the last days of all tables",
        "--input",
        *table_flags,
        *date_flags,
    )
    nightly_flags = ("--input", *table_flags, *date_flags, "--max-loss")
    add_stage("nightly", _run_nightly, "ingest if newer, then refresh", *nightly_flags)
    add_stage(
        "backfill",
        _run_backfill,
        "reload one day or all of them",
        "--input",
        *table_flags,
        "--day",
    )
    panel_flags = ("--country", "--run-date", "--days", "--output")
    add_stage(
        "dashboard",
        _run_dashboard,
        "answer all dashboard panels",
        *table_flags,
        *panel_flags,
    )
    add_stage(
        "inventory",
        _run_inventory,
        "count what each table holds per day",
        *table_flags,
        "--output",
    )
    add_stage(
        "superseded",
        _run_superseded,
        "list the folders that are safe to expire",
        "--warehouse",
    )
    add_stage(
        "compact", _run_compact, "merge the small files of the daily table", "--input"
    )
    follow = add_stage(
        "follow", _run_follow, "keep a table current from arriving files", "--input"
    )
    follow.add_argument("job", choices=JOBS)
    follow.add_argument("--target", type=_folder, required=True, help="table to keep")
    follow.add_argument(
        "--every", type=int, help="seconds between batches; default: catch up once"
    )
    create = add_stage(
        "create-tables", _run_create_tables, "create the serving tables in a database"
    )
    create.add_argument("--database", required=True, **options["--database"])
    create.add_argument("--driver", **options["--driver"])
    query = add_stage(
        "query", _run_query, "run a ready-made query", "--data", "--output"
    )
    query.add_argument("name", choices=sorted(catalog.all_queries()), metavar="name")
    query.add_argument(
        "--day", type=_parse_date, help="the one day that the query is about"
    )
    query.add_argument(
        "--from", dest="first", type=_parse_date, help="first day of the query's range"
    )
    query.add_argument(
        "--to", dest="last", type=_parse_date, help="last day of the query's range"
    )
    query.add_argument("--country", help="country of the trend lines")
    return parser


def run(argv: Sequence[str], spark: SparkSession | None = None) -> None:
    """Run one stage, reusing ``spark`` if provided. Raise ``UsageError`` on invalid arguments."""
    args = _build_parser().parse_args(argv)
    args.run_stage(spark or build_session(), args)


def main() -> int:
    try:
        run(sys.argv[1:])
    except UsageError as error:
        print(error, file=sys.stderr)
        return 2
    except SnapshotRejectedError as error:
        print(error, file=sys.stderr)
        return 3
    return 0
