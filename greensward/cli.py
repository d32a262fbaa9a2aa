"""CLI to ``run`` a study, ``query`` raw tables or a finished study, and ``list`` queries."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from greensward.errors import DataError
from greensward.plans.runner import STAGE_NAMES, FinishedStudy, run_study
from greensward.plans.settings import StudySettings, Thresholds
from greensward.queries import (
    changes,
    findings,
    ingestion,
    learning,
    quality,
    serving,
    spatial,
    stages,
)
from greensward.runtime import build_session

_QUERY_MODULES = (
    stages,
    ingestion,
    quality,
    spatial,
    findings,
    serving,
    changes,
    learning,
)


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: member
        for module in _QUERY_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }


def main(argv: Sequence[str] | None = None) -> None:
    """Run a subcommand. On ``DataError``, exit with a message instead of a traceback."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("greensward").setLevel(logging.INFO)
    try:
        options.command(options)
    except DataError as error:
        raise SystemExit(f"error: {error}") from error


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="greensward", description="Park access on Spark."
    )
    subparsers = parser.add_subparsers(required=True)

    run_parser = subparsers.add_parser(
        "run", help="run a study, or resume one, from raw tables"
    )
    run_parser.set_defaults(command=_run)
    run_parser.add_argument("input_dir", help="the folder of raw tables")
    run_parser.add_argument(
        "output_dir", help="where the study keeps its outputs and its progress"
    )
    run_parser.add_argument(
        "--year", type=int, default=StudySettings.survey_year, help="the survey year"
    )
    run_parser.add_argument(
        "--state", help="only the tracts with this two-digit state code"
    )
    run_parser.add_argument(
        "--county", help="only the tracts with this three-digit county code"
    )
    run_parser.add_argument(
        "--thresholds",
        type=float,
        nargs=4,
        default=Thresholds(),
        metavar=("LOW_SQM", "HIGH_SQM", "NEAR_M", "FAR_M"),
        help="the cut-offs between tiers",
    )
    run_parser.add_argument(
        "--strict", action="store_true", help="stop instead of setting rows aside"
    )
    run_parser.add_argument(
        "--nad83", action="store_true", help="also use features in EPSG:4269"
    )
    run_parser.add_argument(
        "--stop-after", choices=STAGE_NAMES, default=STAGE_NAMES[-1]
    )

    query_parser = subparsers.add_parser("query", help="run one query")
    query_parser.set_defaults(command=_query)
    query_parser.add_argument(
        "name", choices=discover_queries(), metavar="name", help="see the list command"
    )
    query_parser.add_argument(
        "data_dir", help="a folder of raw tables, or the output folder of a study"
    )
    query_parser.add_argument(
        "--output", help="write the result to this new Parquet folder"
    )

    subparsers.add_parser("list", help="list the queries").set_defaults(command=_list)
    return parser


def _run(options: argparse.Namespace) -> None:
    spark = build_session()
    settings = StudySettings(
        survey_year=options.year,
        state=options.state,
        county=options.county,
        thresholds=Thresholds(*options.thresholds),
        strict=options.strict,
        accept_nad83=options.nad83,
    )
    run_study(
        spark, options.input_dir, options.output_dir, settings, options.stop_after
    )
    if options.stop_after == STAGE_NAMES[-1]:
        storage = FinishedStudy(spark, options.output_dir).stored
        for file_format in ("geoparquet", "geojson"):
            print(f"{file_format}: {storage.export_path(file_format)}")


def _query(options: argparse.Namespace) -> None:
    result = discover_queries()[options.name](build_session(), options.data_dir)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(truncate=40)


def _list(_: argparse.Namespace) -> None:
    for name, query in discover_queries().items():
        print(f"{name:26}{inspect.getdoc(query)}")
