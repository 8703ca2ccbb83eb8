"""Run the main jobs from the command line. A TABLE is a Parquet folder, or ``jdbc:URL#NAME``."""

import argparse
import json
import logging
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import SparkSession

from coopwatch.functions.parsing import TIME_FORMAT
from coopwatch.operators.cleaning import standardize_readings
from coopwatch.operators.columns import require_columns
from coopwatch.operators.forest import ForestSettings
from coopwatch.operators.reports import conform_zscores
from coopwatch.plans.detect import detect
from coopwatch.plans.end_to_end import STAGES, analyse_export
from coopwatch.plans.load import extract_by_day, load_export, load_uploads, merge_export
from coopwatch.plans.prepare import prepare
from coopwatch.plans.report import write_report
from coopwatch.plans.training import rescore, train_on_zscores
from coopwatch.schema import FEATURES
from coopwatch.sources.csv_files import CsvSource, read_raw_csv, write_csv
from coopwatch.sources.database import DatabaseTable
from coopwatch.sources.models import ModelStore
from coopwatch.sources.tables import DatePartitionedTable, FolderTable, Table
from coopwatch.streaming.feed import DEFAULT_INTERVAL, BatchPartitionedTable, FileFeed
from coopwatch.streaming.monitor import start_monitor
from coopwatch.streaming.polling import start_polling, work_off_backlog
from coopwatch.streaming.uploads import start_upload_loader

Arguments = argparse.Namespace


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("coopwatch").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or (
        SparkSession.builder.appName(f"coopwatch {args.command}")
        .config("spark.ui.enabled", "false")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .getOrCreate()
    )
    args.run(spark, args)


def _run_load(spark: SparkSession, args: Arguments) -> None:
    """Append the valid rows of a CSV export to a readings table."""
    quarantine = _table(args, args.quarantine) if args.quarantine else None
    target = _table(args, args.readings)
    load_export(spark, args.csv, target, quarantine, time_format=args.time_format)


def _run_load_uploads(spark: SparkSession, args: Arguments) -> None:
    """Append a folder of CSV files, each with its own header, to a table."""
    target = _table(args, args.readings)
    rejected_files = _table(args, args.refused or f"{args.folder.rstrip('/')}.refused")
    load_uploads(
        spark,
        args.folder,
        target,
        rejected_files,
        with_file_name=args.file_names,
        time_format=args.time_format,
    )


def _run_watch_uploads(spark: SparkSession, args: Arguments) -> None:
    """Load CSV files as they land in a folder, deduplicating the readings."""
    start_upload_loader(
        spark, _build_feed(args), _table(args, args.readings), args.time_format
    ).awaitTermination()


def _run_merge(spark: SparkSession, args: Arguments) -> None:
    """Upsert a CSV export by reading id into a date-partitioned folder."""
    merge_export(
        read_raw_csv(spark, args.csv, position="line_no"),
        DatePartitionedTable(args.folder),
        args.time_format,
    )


def _run_extract(spark: SparkSession, args: Arguments) -> None:
    """Copy a readings table to a date-partitioned folder, with daily statistics in FOLDER.figures."""
    daily_stats = extract_by_day(
        spark, _table(args, args.readings), DatePartitionedTable(args.folder)
    )
    write_csv(daily_stats.orderBy("dia"), f"{args.folder.rstrip('/')}.figures")


def _run_prepare(spark: SparkSession, args: Arguments) -> None:
    """Write the standardized features of a readings table, with their scaler and profile."""
    prepare(spark, _table(args, args.readings), args.output, per_module=args.per_module)


def _run_detect(spark: SparkSession, args: Arguments) -> None:
    """Train a model on prepared features and score every reading."""
    detect(
        spark,
        _table(args, args.readings),
        args.prepared,
        args.output,
        _table(args, args.anomalies),
        _build_forest_settings(args),
    )


def _run_train(spark: SparkSession, args: Arguments) -> None:
    """Train a model on any CSV file of the eleven z-scores, and write scores keyed by row number."""
    zscores = require_columns(
        conform_zscores(CsvSource.open(spark, args.zscores).cells("row_no")), FEATURES
    )
    _, scored = train_on_zscores(
        zscores, ModelStore(f"{args.output}/models"), _build_forest_settings(args)
    )
    write_csv(scored.orderBy("row_no"), f"{args.output}/results")


def _run_score(spark: SparkSession, args: Arguments) -> None:
    """Score a readings table with the deployed model, without training."""
    readings = standardize_readings(_table(args, args.readings).read(spark))
    rescore(readings, ModelStore(args.models), FolderTable(f"{args.output}/scored"))


def _run_report(spark: SparkSession, args: Arguments) -> None:
    """Write the reports and chart tables for a results file and its z-scores."""
    write_report(spark, args.results, args.zscores, args.output, args.time_format)


def _run_analyse(spark: SparkSession, args: Arguments) -> None:
    """Run load, prepare, detect and report on a CSV export, and rank the modules in OUTPUT/module_ranking."""
    analyse_export(
        spark,
        args.csv,
        args.output,
        _build_forest_settings(args),
        args.start_at,
        args.time_format,
    )


def _run_monitor(spark: SparkSession, args: Arguments) -> None:
    """Raise alerts for readings that land in a folder as Parquet files."""
    start_monitor(
        spark, _build_feed(args), ModelStore(args.models), _table(args, args.alerts)
    ).awaitTermination()


def _run_poll(spark: SparkSession, args: Arguments) -> None:
    """Poll a table for new readings and raise alerts, with per-cycle metrics in STATE/cycles."""
    readings = _table(args, args.readings)
    alerts = _table(args, args.alerts)
    model = ModelStore(args.models).load(spark)
    metrics = BatchPartitionedTable(f"{args.state}/cycles")
    if args.once:
        work_off_backlog(spark, readings, model, alerts, args.state, metrics)
    else:
        start_polling(
            spark, readings, model, alerts, args.state, metrics, args.interval
        ).awaitTermination()


def _table(args: Arguments, location: str) -> Table:
    if not location.startswith("jdbc:"):
        return FolderTable(location)
    url, separator, name = location.rpartition("#")
    if not separator:
        raise SystemExit("A database table is written as jdbc:URL#NAME")
    return DatabaseTable(
        url, name, json.loads(Path(args.database).read_text()) if args.database else {}
    )


def _build_feed(args: Arguments) -> FileFeed:
    return FileFeed(args.folder, args.state, None if args.once else args.interval)


def _build_forest_settings(args: Arguments) -> ForestSettings:
    return ForestSettings(args.trees, args.max_samples, args.contamination, args.seed)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="coopwatch", description=__doc__)
    parser.add_argument(
        "--database",
        metavar="FILE",
        help="JSON file of JDBC options, such as user and password",
    )
    commands = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    forest_options = argparse.ArgumentParser(add_help=False)
    forest_options.add_argument("--trees", type=int, default=ForestSettings.n_trees)
    forest_options.add_argument(
        "--max-samples",
        type=int,
        default=ForestSettings.max_samples,
        help="rows per tree",
    )
    forest_options.add_argument(
        "--contamination",
        type=float,
        default=ForestSettings.contamination,
        help="share to flag",
    )
    forest_options.add_argument("--seed", type=int, default=ForestSettings.seed)

    streaming_options = argparse.ArgumentParser(add_help=False)
    streaming_options.add_argument(
        "--state", required=True, help="folder in which the job keeps its progress"
    )
    streaming_options.add_argument(
        "--interval", default=DEFAULT_INTERVAL, help="time between looks for new input"
    )
    streaming_options.add_argument(
        "--once", action="store_true", help="work off what is there, then stop"
    )

    def add_command(
        name: str,
        handler: Callable,
        positionals: str,
        *parents: argparse.ArgumentParser,
    ) -> argparse.ArgumentParser:
        command = commands.add_parser(
            name, help=handler.__doc__, description=handler.__doc__, parents=parents
        )
        command.set_defaults(run=handler)
        for positional in positionals.split():
            command.add_argument(positional)
        return command

    time_options = argparse.ArgumentParser(add_help=False)
    time_options.add_argument(
        "--time-format", default=TIME_FORMAT, help="for example 'dd/MM/yyyy HH:mm'"
    )

    load_parser = add_command("load", _run_load, "csv readings", time_options)
    load_parser.add_argument(
        "--quarantine", metavar="TABLE", help="where to keep the lines that are dropped"
    )
    uploads_parser = add_command(
        "load-uploads", _run_load_uploads, "folder readings", time_options
    )
    uploads_parser.add_argument(
        "--refused",
        metavar="TABLE",
        help="where to list refused files; by default FOLDER.refused",
    )
    uploads_parser.add_argument(
        "--file-names",
        action="store_true",
        help="store each reading's file_name with it",
    )
    add_command(
        "watch-uploads",
        _run_watch_uploads,
        "folder readings",
        streaming_options,
        time_options,
    )
    add_command("merge", _run_merge, "csv folder", time_options)
    add_command("extract", _run_extract, "readings folder")
    prepare_parser = add_command("prepare", _run_prepare, "readings output")
    prepare_parser.add_argument(
        "--per-module",
        action="store_true",
        help="treat each module as a series of its own",
    )
    add_command(
        "detect", _run_detect, "readings prepared output anomalies", forest_options
    )
    add_command("train", _run_train, "zscores output", forest_options)
    add_command("score", _run_score, "readings models output")
    add_command("report", _run_report, "results zscores output", time_options)
    analyse_parser = add_command(
        "analyse", _run_analyse, "csv output", forest_options, time_options
    )
    analyse_parser.add_argument("--start-at", choices=STAGES, default=STAGES[0])
    add_command("monitor", _run_monitor, "folder models alerts", streaming_options)
    add_command("poll", _run_poll, "readings models alerts", streaming_options)
    return parser
