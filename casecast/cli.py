"""Command-line interface to train from CSV files, score running cases and run built-in analyses."""

from __future__ import annotations

import argparse
import inspect
import logging
import sys
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from casecast.errors import CasecastError
from casecast.jobs import intake, scoring, training
from casecast.operators.timeline import BOOKED, CLOCK
from casecast.plans.catalog import ANALYSES
from casecast.session import build_session
from casecast.sources.csv_log import CsvLayout
from casecast.sources.store import save_table
from casecast.workspace import scratch_scope


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, analysis in ANALYSES.items():
            print(f"{name:34}{inspect.getdoc(analysis)}")
        return 0

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("casecast").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session()
    try:
        with scratch_scope(spark):
            result = args.run(spark, args)
            if result is not None:
                result.show(args.show)
    except (CasecastError, AnalysisException) as error:
        print(f"casecast: {error}", file=sys.stderr)
        return 1
    return 0


def _ingest(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Store CSV log files as a typed event table."""
    return intake.ingest_csv(
        spark, args.csv, args.out, _layout(spark, args), args.strict
    )


def _train_suffix(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Train the model of remaining activities on CSV files of finished cases."""
    return training.train_suffix_from_csv(
        spark, args.csv, args.out, _layout(spark, args)
    )


def _train_time(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Train the model of remaining time on CSV files of finished cases."""
    layout = _layout(spark, args)
    return training.train_time_from_csv(
        spark, args.csv, args.out, layout, args.time_basis
    )


def _train_both(spark: SparkSession, args: argparse.Namespace) -> None:
    """Train both models on all finished cases, holding none out, for use in scoring."""
    events = intake.read_csv_events(spark, args.csv, args.out, _layout(spark, args))
    training.train_for_scoring(events, args.out, time_basis=args.time_basis)


def _score(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Forecast the running cases in CSV files with a saved model."""
    events = intake.read_csv_events(spark, args.csv, args.out, _layout(spark, args))
    return scoring.score_cases(events, args.model, args.out)


def _run(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a ready-made analysis on a folder of Parquet tables."""
    analysis = ANALYSES[args.analysis]
    options = (
        {"out_dir": args.out}
        if "out_dir" in inspect.signature(analysis).parameters
        else {}
    )
    return save_table(
        analysis(spark, args.data, **options), f"{args.out}/{args.analysis}"
    )


def _layout(spark: SparkSession, args: argparse.Namespace) -> CsvLayout:
    return CsvLayout.infer(spark, args.csv, args.time_format)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="casecast", description="Predictive process monitoring."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List the ready-made analyses.")

    handlers = {
        "ingest": _ingest,
        "train-suffix": _train_suffix,
        "train-time": _train_time,
        "train-both": _train_both,
        "score": _score,
        "run": _run,
    }
    parsers = {
        name: subparsers.add_parser(name, help=handler.__doc__)
        for name, handler in handlers.items()
    }
    for name, subparser in parsers.items():
        subparser.set_defaults(run=handlers[name])
        if name != "run":
            subparser.add_argument(
                "--csv", required=True, help="a CSV file, or a folder of them"
            )
            subparser.add_argument(
                "--time-format", help="a Spark datetime pattern, if not ISO 8601"
            )
        subparser.add_argument(
            "--out", required=True, help="the folder for all that is stored"
        )
        subparser.add_argument(
            "--show", type=int, default=10, help="result rows to print"
        )

    parsers["ingest"].add_argument(
        "--strict", action="store_true", help="fail on any bad line"
    )
    for name in ("train-time", "train-both"):
        parsers[name].add_argument(
            "--booked",
            action="store_const",
            dest="time_basis",
            const=BOOKED,
            default=CLOCK,
            help="take step times from the duration column",
        )
    parsers["score"].add_argument(
        "--model", required=True, help="a training run's model folder"
    )
    parsers["run"].add_argument("analysis", choices=ANALYSES, metavar="analysis")
    parsers["run"].add_argument(
        "--data", required=True, help="the folder of input tables"
    )
    return parser
