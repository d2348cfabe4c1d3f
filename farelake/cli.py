"""Command-line interface with one subcommand per job and stream, and one for all reports.

A subcommand's options come from the simple-typed parameters of the function it calls, and its help
from the docstring. Quality limits and gold options are read from a file; see `farelake.settings`.
"""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import asdict, fields, is_dataclass
from datetime import date
from typing import Any

from pyspark.sql import SparkSession

from farelake import reports
from farelake.audits import gold_layer
from farelake.plans import (
    append,
    compact,
    export,
    gold,
    ingest,
    lake,
    merge,
    quarantine,
    release,
    repair,
    restate,
    silver,
    star,
    sync,
    update,
)
from farelake.session import build_session
from farelake.settings import Settings, load_settings
from farelake.sources.tables import SomeMonths
from farelake.streaming import demand, indicators, layers, replays
from farelake.streaming.runner import AVAILABLE_NOW, Pace

JOBS = {
    "run": lake.run_lake,
    "update": update.update_lake,
    "ingest": ingest.ingest_delivery,
    "silver": silver.build_silver,
    "gold": gold.build_gold,
    "export": export.export_gold,
    "backfill": append.backfill_months,
    "refresh": append.refresh_gold,
    "restate": restate.restate_months,
    "merge": merge.merge_into_silver,
    "sync": sync.sync_gold,
    "compact": compact.compact_silver,
    "quarantine-lines": quarantine.quarantine_landing,
    "quarantine-rows": quarantine.quarantine_raw,
    "repair": repair.repair_raw,
    "star": star.build_star,
    "release": release.release_open_data,
}

STREAMS = {
    "raw": layers.stream_landing_to_raw,
    "silver": layers.stream_raw_to_silver,
    "revenue": indicators.stream_revenue,
    "peak-hours": indicators.stream_peak_hours,
    "file-quality": indicators.stream_file_quality,
    "hourly-demand": demand.stream_hourly_demand,
    "rolling-demand": demand.stream_rolling_demand,
    "busy-spells": demand.stream_busy_spells,
}

REPORTS = {
    name: function
    for module in (reports, replays)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}

# `add_argument` kwargs for each supported type. Parameters of other types keep their defaults.
_OPTION_TYPES = {
    str: {},
    str | None: {},
    int: {"type": int},
    float: {"type": float},
    date: {"type": date.fromisoformat},
    Sequence[str]: {"nargs": "+"},
    Sequence[str] | None: {"nargs": "+"},
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    parser = _build_parser()
    options = vars(parser.parse_args(argv))
    settings_file = options.pop("settings", None)
    if settings_file:
        try:
            settings = load_settings(settings_file)
        except (OSError, ValueError) as error:
            parser.error(f"{settings_file}: {error}")
        options |= {
            name: getattr(settings, name)
            for name in _get_setting_names(options["function"])
        }

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("farelake").setLevel(logging.INFO)
    runner = options.pop("run")
    runner(spark or build_session(), **options)


def _get_setting_names(function: Callable) -> list[str]:
    parameters = inspect.signature(function).parameters
    return [field.name for field in fields(Settings) if field.name in parameters]


def _run_job(spark: SparkSession, function: Callable, **options: Any) -> None:
    report = function(spark, **options)
    print(json.dumps(asdict(report) if is_dataclass(report) else report, indent=2))


def _run_stream(
    spark: SparkSession,
    function: Callable,
    files_per_batch: int,
    interval: str,
    **options: Any,
) -> None:
    function(spark, pace=Pace(files_per_batch, interval), **options).awaitTermination()


def _run_report(
    spark: SparkSession, function: Callable, output_dir: str, **options: Any
) -> None:
    if "months" in options:
        tables_dir = options.pop("tables_dir")
        months = options.pop("months")
        options["tables"] = SomeMonths(tables_dir, months) if months else tables_dir
    report_df = function(spark, **options)
    if output_dir:
        report_df.write.parquet(output_dir)
    else:
        report_df.show(truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "farelake", description="Build and query a lake of cab trips."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, function in JOBS.items():
        _add_command(subparsers, name, function, _run_job)
    _add_report(subparsers, "revisions", gold_layer.revised_figures)

    streams = subparsers.add_parser(
        "stream", help="Keep a layer or table current as files arrive."
    )
    stream_subparsers = streams.add_subparsers(required=True, metavar="STREAM")
    for name, function in STREAMS.items():
        command = _add_command(stream_subparsers, name, function, _run_stream)
        command.add_argument(
            "--files-per-batch", type=int, default=AVAILABLE_NOW.files_per_batch
        )
        command.add_argument(
            "--interval", help="keep running, as in '1 minute'; else catch up"
        )

    report = subparsers.add_parser(
        "report", help="Compute a report from a folder of tables."
    )
    report_subparsers = report.add_subparsers(required=True, metavar="REPORT")
    for name, function in REPORTS.items():
        _add_report(report_subparsers, name, function)
    return parser


def _add_report(subparsers: Any, name: str, function: Callable) -> None:
    command = _add_command(subparsers, name, function, _run_report)
    if "tables" in inspect.signature(function).parameters:
        command.add_argument("--tables-dir", required=True)
        command.add_argument(
            "--months", nargs="+", help="read only these, as in 2016-03"
        )
    command.add_argument(
        "--output-dir", help="a new folder for Parquet; else print some rows"
    )


def _add_command(
    subparsers: Any, name: str, function: Callable, runner: Callable
) -> argparse.ArgumentParser:
    description = inspect.getdoc(function)
    command = subparsers.add_parser(
        name, help=description.splitlines()[0], description=description
    )
    command.set_defaults(function=function, run=runner)
    for parameter in inspect.signature(function).parameters.values():
        if parameter.annotation in _OPTION_TYPES:
            required = parameter.default is parameter.empty
            command.add_argument(
                "--" + parameter.name.replace("_", "-"),
                required=required,
                default=parameter.default,
                help=None if required else "default: %(default)s",
                **_OPTION_TYPES[parameter.annotation],
            )
    if _get_setting_names(function):
        command.add_argument(
            "--settings", help="a TOML file of limits, gold options and columns"
        )
    return command
