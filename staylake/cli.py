"""The command line, for schedulers: `python -m staylake --warehouse PATH COMMAND ...`.

The exit status is 1 if a reload was refused, a model could not be built or a check ended in an error.
"""

from __future__ import annotations

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime
from functools import partial

from staylake.feeds import FEEDS, Feed
from staylake.functions.dates import utc_now
from staylake.ingest import audit, ledger, repair
from staylake.ingest.loader import OnError, bulk_load
from staylake.models.star import MARTS, Star
from staylake.plans.build import BuildError, build_models
from staylake.plans.catalog import Catalog
from staylake.plans.refresh import refresh
from staylake.plans.storage import reclaim
from staylake.quality.checks import ERROR, source_freshness
from staylake.quality.suite import SUITE, run_checks
from staylake.session import build_session
from staylake.sources.dataset import Dataset
from staylake.sources.landing import Landing
from staylake.sources.raw_tables import RAW_TABLES, import_raw_tables
from staylake.sources.warehouse import MissingTable, Warehouse
from staylake.streaming.loads import load_status, start_load
from staylake.streaming.models import (
    CalendarLoadQuality,
    FirstSeenReviews,
    ListingHistory,
    MonthlyReviews,
)

log = logging.getLogger(__name__)

_FEEDS = {feed.name: feed for feed in FEEDS}
_LIVE_MODELS = (
    CalendarLoadQuality(),
    ListingHistory(),
    FirstSeenReviews(),
    MonthlyReviews(),
)
_ARGUMENTS = {
    "landing": {"help": "root folder of the landing area"},
    "feed": {"choices": _FEEDS},
    "snapshot": {"type": date.fromisoformat, "help": "YYYY-MM-DD"},
    "query": {},
    "data_dir": {"help": "folder of Parquet tables"},
    "--feed": {"choices": _FEEDS, "action": "append", "help": "default: all feeds"},
    "--on-error": {
        "choices": [mode.name.lower() for mode in OnError],
        "default": "abort_folder",
    },
    "--force": {
        "action": "store_true",
        "help": "also load files that were loaded before",
    },
    "--every": {"help": "an interval such as '5 minutes'"},
    "--live": {"action": "store_true", "help": "also keep the live models current"},
    "--full-refresh": {
        "action": "store_true",
        "help": "rebuild the whole calendar fact",
    },
    "--reprocess-from": {
        "type": date.fromisoformat,
        "help": "rebuild it from this snapshot on",
    },
    "--rows": {"type": int, "default": 50, "help": "how many rows to show"},
}


def _get_selected_feeds(args: Namespace) -> list[Feed]:
    return [_FEEDS[name] for name in args.feed or _FEEDS]


def _stopped_clock(text: str) -> Callable[[], datetime]:
    moment = datetime.fromisoformat(text)
    return lambda: moment


def _import(warehouse: Warehouse, args: Namespace) -> bool:
    """Take over raw tables and a load log that were kept elsewhere."""
    data = Dataset(warehouse.spark, args.data_dir)
    import_raw_tables(warehouse, data.raw_tables())
    ledger.import_load_log(warehouse, data.load_log())
    return True


def _load(warehouse: Warehouse, args: Namespace) -> bool:
    """Load the new files of the landing area."""
    landing = Landing(warehouse.spark, args.landing)
    on_error = OnError[args.on_error.upper()]
    for feed in _get_selected_feeds(args):
        entries = bulk_load(
            warehouse, landing, feed, args.clock(), on_error, args.force
        )
        entries.groupBy("table_name", "status").agg(
            {"*": "count", "row_count": "sum"}
        ).show()
    return True


def _watch(warehouse: Warehouse, args: Namespace) -> bool:
    """Load files as they land, or without --every those that have landed since the last run."""
    landing = Landing(warehouse.spark, args.landing)
    live = _LIVE_MODELS if args.live else ()
    start = partial(
        start_load, warehouse, landing, clock=args.clock, every=args.every, live=live
    )
    loads = {feed: start(feed) for feed in _get_selected_feeds(args)}
    if args.every:
        warehouse.spark.streams.awaitAnyTermination()
    for load in loads.values():
        load.awaitTermination()
    load_status(warehouse, landing, loads).show(truncate=False)
    return True


def _reload(warehouse: Warehouse, args: Namespace) -> bool:
    """Replace one snapshot of a feed with its landed files."""
    landing = Landing(warehouse.spark, args.landing)
    feed = _FEEDS[args.feed]
    reloaded = repair.reload_snapshot(
        warehouse, landing, feed, args.snapshot, args.clock()
    )
    if reloaded:
        repair.verify_reload(warehouse, feed, args.snapshot).show()
    return reloaded


def _withdraw(warehouse: Warehouse, args: Namespace) -> bool:
    """Remove one snapshot from the raw tables."""
    for folder in repair.delete_snapshot(
        warehouse, args.snapshot, _get_selected_feeds(args)
    ):
        print(f"No longer used: {folder}")
    return True


def _build(warehouse: Warehouse, args: Namespace) -> bool:
    """Build all models from the raw tables."""
    star = Star.of_warehouse(warehouse, args.clock().date())
    build_models(warehouse, star, args.full_refresh, args.reprocess_from)
    return True


def _check(warehouse: Warehouse, args: Namespace) -> bool:
    """Run all data checks on the stored models."""
    report = run_checks(warehouse, Star.as_built(warehouse))
    report.results.orderBy("model", "check_name").show(len(SUITE), truncate=False)
    return not report.errors


def _freshness(warehouse: Warehouse, args: Namespace) -> bool:
    """Grade the age of each raw table's newest load."""
    grades = source_freshness(
        Star.of_warehouse(warehouse).raw_tables(), args.clock()
    ).collect()
    for grade in grades:
        print(f"{grade.feed}: {grade.status}, last loaded at {grade.max_loaded_at}")
    return all(grade.status != ERROR for grade in grades)


def _history(warehouse: Warehouse, args: Namespace) -> bool:
    """Show the newest file loads of the last two weeks."""
    history = audit.load_history(
        audit.recent_loads(ledger.read_load_log(warehouse), args.clock())
    )
    history.orderBy("position").show(args.rows, truncate=False)
    return True


def _refresh(warehouse: Warehouse, args: Namespace) -> bool:
    """Load every sound new file, rebuild all models and check them."""
    return not refresh(
        warehouse, Landing(warehouse.spark, args.landing), args.clock()
    ).quality.errors


def _sql(warehouse: Warehouse, args: Namespace) -> bool:
    """Run a Spark SQL query over the raw tables, models, `load_log`, `load_history` and `live_*` tables."""
    views = dict(Catalog(warehouse, args.clock))
    views |= {
        f"live_{m.table.name}": m.read(warehouse)
        for m in _LIVE_MODELS
        if warehouse.exists(m.table)
    }
    for name, rows in views.items():
        rows.createOrReplaceTempView(name)
    warehouse.spark.sql(args.query).show(args.rows, truncate=False)
    return True


def _tidy(warehouse: Warehouse, args: Namespace) -> bool:
    """Merge the small files of all tables, and list the folders of earlier runs that none uses any more."""
    tables = (*RAW_TABLES.values(), *MARTS.values(), ledger.LOAD_LOG)
    reclaim(
        warehouse, {table.path: table for table in tables if warehouse.exists(table)}
    ).show(truncate=False)
    print(*warehouse.unused_folders(), sep="\n")
    return True


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="staylake")
    parser.add_argument("--warehouse", required=True, help="root folder of the tables")
    parser.add_argument(
        "--clock",
        type=_stopped_clock,
        default=utc_now,
        help="a UTC time to use for now",
    )
    commands = parser.add_subparsers(required=True)

    def command(run: Callable[[Warehouse, Namespace], bool], *arguments: str) -> None:
        options = commands.add_parser(
            run.__name__.lstrip("_"), help=run.__doc__, description=run.__doc__
        )
        options.set_defaults(run=run)
        for argument in arguments:
            options.add_argument(argument, **_ARGUMENTS[argument])

    command(_refresh, "landing")
    command(_load, "landing", "--feed", "--on-error", "--force")
    command(_watch, "landing", "--feed", "--every", "--live")
    command(_reload, "landing", "feed", "snapshot")
    command(_withdraw, "snapshot", "--feed")
    command(_build, "--full-refresh", "--reprocess-from")
    command(_check)
    command(_freshness)
    command(_history, "--rows")
    command(_sql, "query", "--rows")
    command(_import, "data_dir")
    command(_tidy)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = _build_parser().parse_args(argv)
    try:
        return 0 if args.run(Warehouse(build_session(), args.warehouse), args) else 1
    except BuildError as error:
        log.error("The build is incomplete: %s", error)
    except MissingTable as error:
        log.error("%s Load and build first.", error)
    return 1
