"""Command-line interface with one subcommand per job."""

from __future__ import annotations

import argparse
import logging
import os
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from churnmart.errors import RejectedInputError
from churnmart.functions.dates import resolve_as_of
from churnmart.models.monthly_cycle import run_monthly_cycle
from churnmart.models.scorecard import SCORES, Scorecard, current_scorecard
from churnmart.models.training import train_and_score
from churnmart.operators.cleaning import normalize_columns
from churnmart.operators.feed import is_late
from churnmart.plans import load, snapshots
from churnmart.plans.database import export_snapshot
from churnmart.plans.pipeline import open_stores, run_pipeline
from churnmart.quality.file_gate import validate_files
from churnmart.registry import QUERIES
from churnmart.schema import FEED, SCORECARD_RULES, SNAPSHOT
from churnmart.session import build_session, small_tasks
from churnmart.sources import csv_files
from churnmart.sources.catalog import query_scan
from churnmart.sources.jdbc import CONNECTIONS, open_database
from churnmart.sources.publishing import PublishedTable, find_unreferenced_folders
from churnmart.streaming.csv_ingest import CsvIngest
from churnmart.streaming.customers import (
    ChurnTotals,
    CustomerUpsert,
    PlanChanges,
    RiskScoring,
)
from churnmart.streaming.feed_health import QualityWindows

logger = logging.getLogger("churnmart")

Command = Callable[[SparkSession, argparse.Namespace], None]

STREAM_JOBS = {
    "csv": CsvIngest,
    "customers": CustomerUpsert,
    "totals": ChurnTotals,
    "health": QualityWindows,
    "plan-changes": PlanChanges,
}

_ARGUMENTS = {
    "csv": {"help": "a CSV file, or a folder or glob of them"},
    "root": {"help": "the folder that holds the warehouse and the feature store"},
    "feed": {"help": "a Parquet table of feed rows"},
    "rules": {"help": "a Parquet table of scorecard rules"},
    "landing": {"help": "the folder in which deliveries appear"},
    "output": {"help": "the folder for what the job stores"},
    "job": {"choices": STREAM_JOBS},
    "statement": {
        "help": "a query over the seven tables and quarantine, without namespaces"
    },
    "name": {
        "choices": sorted(QUERIES),
        "metavar": "name",
        "help": "one of %(choices)s",
    },
    "tables": {"help": "a folder with one <table>.parquet for each input table"},
    "url": {"help": "a JDBC URL; the login comes from JDBC_USER and JDBC_PASSWORD"},
    "--as-of": {"help": "YYYY-MM-DD; by default AS_OF_DATE, or else today"},
    "--tolerance": {
        "type": float,
        "default": load.STRICT,
        "help": "the share of rows that may be quarantined; by default one bad row is too many",
    },
    "--connections": {
        "type": int,
        "default": CONNECTIONS,
        "help": "how many tasks write to the database at a time, %(default)s by default",
    },
    "--multi-line": {
        "action": "store_true",
        "help": "quoted fields may contain line breaks",
    },
    "--merge": {
        "action": "store_true",
        "help": "keep other customers and all surrogate keys",
    },
    "--run-id": {
        "help": "a restart under the same name skips the steps that were finished"
    },
    "--every": {"help": "keep running and look this often, such as '5 minutes'"},
    "--save": {
        "help": "write the result to this new Parquet folder instead of showing it"
    },
}


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load CSV files into the warehouse, then store its feature snapshot."""
    as_of = _get_as_of_date(spark, args)
    source = _read_extract(spark, args) if args.multi_line else args.csv
    run_pipeline(spark, source, args.root, as_of, args.tolerance, args.run_id)


def cycle(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the load and snapshot steps, then retrain on earlier dates and publish risk scores."""
    as_of = _get_as_of_date(spark, args)
    source = _read_extract(spark, args) if args.multi_line else args.csv
    report = run_monthly_cycle(
        spark, source, args.root, as_of, args.tolerance, args.run_id
    )
    logger.info("finished %s", report)


def load_extract(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load CSV files into the warehouse."""
    warehouse, _ = open_stores(spark, args.root, named=True)
    job = load.upsert if args.merge else load.full_reload
    job(warehouse, _read_extract(spark, args), args.tolerance)


def snapshot(spark: SparkSession, args: argparse.Namespace) -> None:
    """Store the denormalized warehouse rows as the snapshot for a date."""
    warehouse, store = open_stores(spark, args.root, named=True)
    snapshots.build_snapshot(warehouse.read(), store, _get_as_of_date(spark, args))


def gate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Validate each CSV file without loading anything."""
    _save_or_show(
        validate_files(csv_files.Deliveries.under(spark, args.csv).parsed_lines()), args
    )


def backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    """Store one snapshot for each month of an archived feed."""
    _, store = open_stores(spark, args.root, named=True)
    snapshots.backfill(
        store, _read_feed(spark, args), args.run_id or spark.sparkContext.applicationId
    )


def restate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge late-arriving feed records into the published snapshots, and report the changes."""
    _, store = open_stores(spark, args.root, named=True)
    _save_or_show(
        snapshots.restate(store, _read_feed(spark, args).filter(is_late())), args
    )


def export(spark: SparkSession, args: argparse.Namespace) -> None:
    """Replace one date's snapshot in a relational database."""
    _, store = open_stores(spark, args.root)
    env_vars = {"user": "JDBC_USER", "password": "JDBC_PASSWORD"}
    credentials = {
        key: os.environ[name] for key, name in env_vars.items() if name in os.environ
    }
    as_of = _get_as_of_date(spark, args)
    database = open_database(spark, args.url, args.connections, **credentials)
    export_snapshot(database, store.read([as_of]), as_of)


def score(spark: SparkSession, args: argparse.Namespace) -> None:
    """Score one date's snapshot with the current scorecard, replacing that date's scores."""
    _, store = open_stores(spark, args.root)
    as_of = _get_as_of_date(spark, args)
    scores = PublishedTable(spark, args.output, SCORES, by_date="as_of_date")
    scores.write(_load_scorecard(spark, args).score(store.read([as_of])), clear=[as_of])


def train(spark: SparkSession, args: argparse.Namespace) -> None:
    """Train a boosted-tree model on the older snapshots, save it, and score the newest."""
    _, store = open_stores(spark, args.root)
    logger.info("scored %d rows", train_and_score(store.read(), args.output).count())


def stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Stream files from a landing folder into a table, resuming from the checkpoint."""
    with small_tasks(spark):
        STREAM_JOBS[args.job](spark, args.output).start(
            args.landing, args.every
        ).awaitTermination()


def stream_scores(spark: SparkSession, args: argparse.Namespace) -> None:
    """Score feed rows as they arrive, resuming from the checkpoint."""
    job = RiskScoring(spark, args.output, _load_scorecard(spark, args))
    with small_tasks(spark):
        job.start(args.landing, args.every).awaitTermination()


def sql(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a SQL query against the currently published warehouse and feature store."""
    warehouse, store = open_stores(spark, args.root)
    tables = {
        **warehouse.read(),
        SNAPSHOT.name: store.read(),
        "quarantine": warehouse.quarantine(),
    }
    _save_or_show(query_scan(spark, args.statement, tables), args)


def query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a predefined query on a folder of input tables."""
    _save_or_show(QUERIES[args.name](spark, args.tables), args)


def leftovers(spark: SparkSession, args: argparse.Namespace) -> None:
    """List unreferenced data folders under a root or a job's output. Nothing is deleted."""
    warehouse, _ = open_stores(spark, args.root)
    for path in (*warehouse.leftovers(), *find_unreferenced_folders(spark, args.root)):
        print(path)


_COMMANDS: dict[str, tuple[Command, str]] = {
    "run": (run, "csv root --as-of --tolerance --multi-line --run-id"),
    "cycle": (cycle, "csv root --as-of --tolerance --multi-line --run-id"),
    "load": (load_extract, "csv root --tolerance --multi-line --merge"),
    "snapshot": (snapshot, "root --as-of"),
    "gate": (gate, "csv --save"),
    "backfill": (backfill, "feed root --run-id"),
    "restate": (restate, "feed root --save"),
    "export": (export, "root url --as-of --connections"),
    "score": (score, "root rules output --as-of"),
    "train": (train, "root output"),
    "stream": (stream, "job landing output --every"),
    "stream-scores": (stream_scores, "rules landing output --every"),
    "sql": (sql, "root statement --save"),
    "query": (query, "name tables --save"),
    "leftovers": (leftovers, "root"),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. Return 1 if its input was rejected, in which case nothing was published."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logger.setLevel(logging.INFO)
    try:
        args.command(build_session(), args)
    except RejectedInputError as exc:
        logger.error("refused: %s", exc)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="churnmart", description="Run a churnmart job on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (command, arguments) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for argument in arguments.split():
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    return parser


def _get_as_of_date(spark: SparkSession, args: argparse.Namespace) -> date:
    return resolve_as_of(spark, args.as_of or os.environ.get("AS_OF_DATE"))


def _read_extract(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    read = (
        csv_files.read_multiline_extract if args.multi_line else csv_files.read_extract
    )
    return read(spark, args.csv)


def _read_feed(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return normalize_columns(spark.read.schema(FEED.ddl).parquet(args.feed))


def _load_scorecard(spark: SparkSession, args: argparse.Namespace) -> Scorecard:
    return current_scorecard(spark.read.schema(SCORECARD_RULES.ddl).parquet(args.rules))


def _save_or_show(result: DataFrame, args: argparse.Namespace) -> None:
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(truncate=40)
