"""Command-line interface: ``python -m sortroom <job> <data folder> [options]``.

Each public job is exposed as a subcommand, with its parameters as options.
"""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime
from fractions import Fraction
from types import ModuleType

from pyspark.sql import DataFrame

from sortroom.clock import DEFAULT_ZONE, RunClock
from sortroom.plans import (
    bundles,
    campaigns,
    curation,
    ingestion,
    ledger,
    mail,
    models,
    named,
    payloads,
    quality,
    repairs,
    reports,
)
from sortroom.session import build_session
from sortroom.sources.web import LiveWeb
from sortroom.streaming import ingestion as stream_ingestion
from sortroom.streaming import monitors

Job = Callable[..., DataFrame]

JOB_MODULES = (
    *(
        ingestion,
        named,
        repairs,
        reports,
        bundles,
        mail,
        payloads,
        quality,
        ledger,
        curation,
        campaigns,
        models,
    ),
    *(stream_ingestion, monitors),
)


def discover_jobs(modules: Sequence[ModuleType] = JOB_MODULES) -> dict[str, Job]:
    """Return the jobs defined in ``modules``, keyed by command name.

    A job is a public function that requires only ``spark`` and ``data_dir`` and returns a DataFrame.
    """

    def is_job(function: Job) -> bool:
        signature = inspect.signature(function)
        required = [
            name
            for name, parameter in signature.parameters.items()
            if parameter.default is parameter.empty
        ]
        return (
            required == ["spark", "data_dir"]
            and signature.return_annotation == "DataFrame"
        )

    return {
        name.replace("_", "-"): function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and is_job(function)
    }


def build_parser(
    modules: Sequence[ModuleType] = JOB_MODULES,
) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "sortroom", description="Run one job on a folder of input tables."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for name, job in discover_jobs(modules).items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(job=job)
        subparser.add_argument("data_dir", help="folder of the input tables")
        subparser.add_argument(
            "--save",
            metavar="PATH",
            help="write the job's result to a new Parquet table",
        )
        subparser.add_argument(
            "--show",
            type=int,
            default=40,
            metavar="ROWS",
            help="rows of the result to print",
        )
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            _add_option(subparser, parameter.name, parameter.default)
    return parser


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = JOB_MODULES
) -> None:
    options = vars(build_parser(modules).parse_args(argv))
    job = options.pop("job")
    save_path = options.pop("save")
    show_rows = options.pop("show")
    if "as_of" in options:
        as_of = options.pop("as_of")
        zone = options.pop("zone")
        options["clock"] = RunClock.at(as_of, zone) if as_of else RunClock.now(zone)
    if allowed_domains := options.pop("allow_domain", None):
        options["web"] = LiveWeb(tuple(allowed_domains))

    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("sortroom").setLevel(logging.INFO)
    result_df = job(build_session(), **options)
    if save_path:
        result_df.write.parquet(save_path)
    else:
        result_df.show(show_rows, truncate=60)


def _add_option(parser: argparse.ArgumentParser, name: str, default: object) -> None:
    flag = f"--{name.replace('_', '-')}"
    converters = {
        int: int,
        float: float,
        str: str,
        Fraction: Fraction,
        date: date.fromisoformat,
        datetime: _instant,
    }
    if name == "clock":
        parser.add_argument(
            "--as-of",
            type=datetime.fromisoformat,
            help="local time of the run (default: now)",
        )
        parser.add_argument(
            "--zone",
            default=DEFAULT_ZONE,
            help="local time zone (default: %(default)s)",
        )
    elif name == "web":
        parser.add_argument(
            "--allow-domain",
            action="append",
            help="download from this domain instead of reading hosted_files",
        )
    elif name.endswith("_dir"):
        parser.add_argument(flag, metavar="PATH", required=name == "output_dir")
    elif default is False:
        parser.add_argument(flag, action="store_true")
    elif type(default) in converters:
        parser.add_argument(
            flag,
            type=converters[type(default)],
            default=default,
            help="default: %(default)s",
        )


def _instant(text: str) -> datetime:
    """Parse an ISO 8601 timestamp, defaulting to UTC if it has no offset."""
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)
