"""The command line: ``python -m playlake COMMAND ...``, or the same through ``spark-submit``."""

from __future__ import annotations

import argparse
import datetime
import importlib
import inspect
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from playlake import schemas
from playlake.audits.delivery import audit_files
from playlake.lake import compaction, erasure, incremental, integrity, parking
from playlake.lake.layout import TABLE_KEYS, Lake
from playlake.lake.quarantine import Quarantine
from playlake.lake.refresh import (
    TRIAL_ROW_LIMIT,
    EmptyInputError,
    Refresh,
    RefreshOptions,
)
from playlake.lake.sampling import UserSample
from playlake.lake.song_updates import SongStore
from playlake.session import build_session
from playlake.sources import archive, json_files, staging
from playlake.storage.tables import ForeignDataError, Table
from playlake.streaming import counters, loading, runner, shared_accounts, spells
from playlake.streaming.events import read_events

_QUERY_PACKAGES = (
    "sources",
    "plans",
    "audits",
    "lake",
    "streaming",
    "reports",
    "models",
)

_EVENT_STREAMS = (
    "songplays",
    "users",
    "hourly-plays",
    "trending-songs",
    "spells",
    "shared-accounts",
)

# Faults in the data or the arguments, which need a message and no stack trace.
_REPORTED_ERRORS = (
    EmptyInputError,
    ForeignDataError,
    compaction.CompactionError,
    integrity.IntegrityError,
    runner.OutOfOrderError,
)

# Required arguments that several commands share.
_PATH_OPTION_HELP = {
    "--catalog": "glob of the catalogue's JSON files",
    "--log": "glob of the log's JSON files",
    "--data": "data directory with the staging tables",
    "--output": "folder to write to",
    "--facts": "folder of the fact table",
    "--parked": "folder of the parked plays",
    "--late": "folder of the plays that the stream has set aside",
    "--accounts": "Parquet table of accounts, with the column user_id",
    "--inbox": "folder in which Parquet files of staged events land",
    "--checkpoint": "folder from which the stream resumes",
}


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every public function of the packages' ``queries`` modules, by name."""
    modules = [
        importlib.import_module(f"playlake.{package}.queries")
        for package in _QUERY_PACKAGES
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild all five tables from the raw files."""
    _build_refresh(args).load_all(
        json_files.read_catalog(spark, args.catalog),
        json_files.read_log(spark, args.log),
    )


def load_catalog(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild songs and artists from the raw catalogue files."""
    _build_refresh(args).load_catalog(json_files.read_catalog(spark, args.catalog))


def load_log(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild users, time and songplays from the raw log files and the stored songs and artists."""
    run = _build_refresh(args)
    run.load_log(
        json_files.read_log(spark, args.log),
        run.lake.read(spark, "songs"),
        run.lake.read(spark, "artists"),
    )


def check(spark: SparkSession, args: argparse.Namespace) -> None:
    """Test the stored lake's keys and links, and exit with status 1 if it fails."""
    integrity.verify_integrity(spark, _build_lake(args)).show()


def audit(spark: SparkSession, args: argparse.Namespace) -> None:
    """Answer the data questions about raw files; all findings are saved, and their first rows are shown."""
    for name, rows in audit_files(spark, args.catalog, args.log, args.output).items():
        print(name, flush=True)
        rows.show(args.rows, truncate=60)


def erase_users(spark: SparkSession, args: argparse.Namespace) -> None:
    """Remove the given accounts' facts and user rows from the stored lake."""
    erasure.erase_users(_build_lake(args), spark.read.parquet(args.accounts))


def compact_songs(spark: SparkSession, args: argparse.Namespace) -> None:
    """Copy the lake's songs table into few large files, with one folder per year."""
    target = Table(args.output, schemas.SONGS, ("year",))
    compaction.compact(spark, _build_lake(args).table("songs"), target).groupBy().sum(
        "files_before", "files_after"
    ).show()


def append_plays(spark: SparkSession, args: argparse.Namespace) -> None:
    """Add the new facts of one load of raw log files to a fact table, and park its unmatched plays."""
    log = json_files.read_log(spark, args.log)
    catalog = json_files.read_catalog(spark, args.catalog)
    _print_count(
        "facts added",
        incremental.load_plays(
            incremental.fact_table(args.facts), log, catalog, args.month
        ),
    )
    _print_count(
        "plays parked",
        parking.defer_unmatched_plays(
            parking.get_pending_table(args.parked), log, catalog
        ),
    )


def append_late_plays(spark: SparkSession, args: argparse.Namespace) -> None:
    """Add the plays that the songplays stream has set aside to its facts, while the stream is stopped."""
    late = loading.late_plays_table(args.late).read(spark)
    catalog = json_files.read_catalog(spark, args.catalog)
    _print_count(
        "facts added",
        incremental.load_plays(
            incremental.fact_table(args.facts), late, catalog, args.month
        ),
    )


def rematch(spark: SparkSession, args: argparse.Namespace) -> None:
    """Turn parked plays into facts where a catalogue update has delivered their song."""
    parked = parking.get_pending_table(args.parked)
    facts = incremental.fact_table(args.facts)
    _print_count(
        "facts added",
        parking.rematch(parked, staging.catalog_updates(spark, args.data), facts),
    )


def update_songs(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge the catalogue updates into a songs table, which is first made from the catalogue if need be."""
    store = SongStore(args.output)
    store.create(staging.song_catalog(spark, args.data))
    store.merge(staging.catalog_updates(spark, args.data))
    store.read(spark).groupBy("outcome").count().show()


def stage(spark: SparkSession, args: argparse.Namespace) -> None:
    """Parse raw files into a new data directory, on which the named queries can run."""
    for item, size in staging.stage_files(
        spark, args.catalog, args.log, args.output
    ).items():
        _print_count(item, size)


def screen(spark: SparkSession, args: argparse.Namespace) -> None:
    """Split raw log lines into typed events and a quarantine."""
    for item, size in (
        Quarantine(args.output)
        .screen(archive.read_numbered_lines(spark, args.log))
        .items()
    ):
        _print_count(item, size)


def sample(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write a smaller data directory with a share of the users and the songs that they play."""
    for item, size in (
        UserSample(args.output, args.fraction)
        .write(*staging.read_log_and_catalog(spark, args.data))
        .items()
    ):
        _print_count(item, size)


def ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Stream the plays of raw log files into a table as the files land."""
    runner.run(
        loading.ingest_log_files(spark, args.log, loading.plays_table(args.output)),
        args.checkpoint,
        args.every,
    )


def stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Keep a table below the output folder current from a stream of staged events."""
    events = read_events(spark, args.inbox, args.max_batch_bytes)
    path = f"{args.output}/{args.job.replace('-', '_')}"
    match args.job:
        case "songplays":
            tables = incremental.fact_table(path), loading.late_plays_table(
                f"{args.output}/late_plays"
            )
            job = loading.match_songplays(
                events, json_files.read_catalog(spark, args.catalog), *tables
            )
        case "users":
            job = loading.upsert_users(events, loading.users_table(path))
        case "hourly-plays":
            job = counters.count_hourly_plays(events, counters.hourly_table(path))
        case "trending-songs":
            job = counters.chart_trending_songs(events, counters.trending_table(path))
        case "spells":
            job = spells.track_spells(events, spells.spells_table(path))
        case _:
            tables = map(
                shared_accounts.located_plays_table, (path, f"{args.output}/seen_plays")
            )
            job = shared_accounts.flag_shared_accounts(events, *tables)
    runner.run(job, args.checkpoint, args.every)


def query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a named query on a data directory; show its first rows or save all of them as Parquet."""
    result = discover_queries()[args.name](spark, args.data)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.rows, truncate=60)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="playlake",
        fromfile_prefix_chars="@",
        epilog="@FILE reads further arguments from a file, one per line.",
    )
    commands = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def add(
        action: Callable[[SparkSession, argparse.Namespace], None], *paths: str
    ) -> argparse.ArgumentParser:
        name = action.__name__.replace("_", "-")
        command = commands.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        command.set_defaults(action=action)
        for flag in paths:
            command.add_argument(flag, required=True, help=_PATH_OPTION_HELP[flag])
        return command

    loads = [
        add(refresh, "--catalog", "--log"),
        add(load_catalog, "--catalog"),
        add(load_log, "--log"),
    ]
    for command in [
        *loads,
        add(check),
        add(erase_users, "--accounts"),
        add(compact_songs, "--output"),
    ]:
        command.add_argument("--lake", required=True, help="root of the lake")
        for name in TABLE_KEYS:
            command.add_argument(
                f"--{name}-prefix",
                default=name,
                help=f"folder of {name} below the root",
            )
    for command in loads:
        command.add_argument(
            "--trial",
            type=int,
            nargs="?",
            const=TRIAL_ROW_LIMIT,
            default=0,
            metavar="ROWS",
            help="write 5 rows, or ROWS",
        )
        command.add_argument(
            "--run-id",
            help="started again under the same id, a run keeps its finished tables",
        )
        command.add_argument(
            "--allow-empty",
            action="store_true",
            help="replace the tables even if an input is empty",
        )
        command.add_argument(
            "--dense-ids",
            action="store_true",
            help="sort the facts to number them without gaps",
        )

    for action, paths in (
        (append_plays, ("--log", "--parked")),
        (append_late_plays, ("--late",)),
    ):
        add(action, "--catalog", "--facts", *paths).add_argument(
            "--month",
            required=True,
            type=_first_of_month,
            metavar="YYYY-MM",
            help="month of the load",
        )
    add(rematch, "--data", "--facts", "--parked")
    add(update_songs, "--data", "--output")
    add(stage, "--catalog", "--log", "--output")
    add(screen, "--log", "--output")
    add(sample, "--data", "--output").add_argument(
        "--fraction", type=float, default=0.1, help="share of the users"
    )

    events = add(stream, "--inbox", "--output", "--checkpoint")
    events.add_argument("job", choices=_EVENT_STREAMS)
    events.add_argument(
        "--catalog", help=f"{_PATH_OPTION_HELP['--catalog']}, for songplays"
    )
    events.add_argument(
        "--max-batch-bytes", type=int, help="bound on the input of one batch"
    )
    for command in (events, add(ingest, "--log", "--output", "--checkpoint")):
        command.add_argument(
            "--every", help="keep running with this interval, such as '5 minutes'"
        )

    named = add(query, "--data")
    named.add_argument(
        "name", choices=discover_queries(), metavar="NAME", help="see the list command"
    )
    named.add_argument("--output", help="new folder for the result")
    for command in (named, add(audit, "--catalog", "--log", "--output")):
        command.add_argument("--rows", type=int, default=20, help="rows to show")
    commands.add_parser("list", help="List the named queries.")
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    parser = build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, function in discover_queries().items():
            print(f"{name:28} {inspect.getdoc(function)}")
        return 0
    if args.command == "stream" and args.job == "songplays" and not args.catalog:
        parser.error("the songplays stream needs --catalog")
    try:
        args.action(spark or build_session(), args)
    except _REPORTED_ERRORS as error:
        print(f"playlake: {error}", file=sys.stderr)
        return 1
    return 0


def _build_lake(args: argparse.Namespace) -> Lake:
    return Lake(
        args.lake, {name: getattr(args, f"{name}_prefix") for name in TABLE_KEYS}
    )


def _build_refresh(args: argparse.Namespace) -> Refresh:
    options = RefreshOptions(
        args.trial, args.run_id, args.allow_empty, dense_ids=args.dense_ids
    )
    return Refresh(_build_lake(args), options, _print_count)


def _first_of_month(text: str) -> datetime.date:
    return datetime.date.fromisoformat(f"{text}-01")


def _print_count(item: str, size: int) -> None:
    print(f"{item}: {size}", flush=True)
