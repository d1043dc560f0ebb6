"""The command line: ``python -m clientele JOB --data FOLDER [options]``.

A job's options are its keyword parameters, so the two cannot drift apart.
"""

import argparse
import dataclasses
import inspect
import logging
import os
import urllib.request
from collections.abc import Callable, Mapping, Sequence
from datetime import date
from decimal import Decimal
from types import UnionType
from typing import Union, get_args, get_origin

from clientele.plans import (
    churn_data,
    churn_models,
    churn_reliability,
    churn_scoring,
    churn_selection,
    churn_study,
    churn_tuning,
    corrections,
    exports,
    incremental,
    log_reports,
    marketing,
    nightly,
    order_quality,
    repeat_purchases,
    segment_reports,
    segmentation,
    upkeep,
)
from clientele.runtime import build_session
from clientele.sources.senders import DryRunSender, HttpSender
from clientele.streaming import churn, orders, outbox, snapshots

_JOB_MODULES = (
    nightly,
    incremental,
    segmentation,
    segment_reports,
    repeat_purchases,
    order_quality,
    exports,
    upkeep,
    corrections,
    log_reports,
    marketing,
    churn_study,
    churn_data,
    churn_selection,
    churn_models,
    churn_tuning,
    churn_reliability,
    churn_scoring,
    orders,
    snapshots,
    outbox,
    churn,
)
# Parameters that take the place of the input tables.
_OTHER_SOURCES = ("files", "extract")
_TYPE_CONVERTERS = {
    date: date.fromisoformat,
    int: int,
    float: float,
    str: str,
    Decimal: Decimal,
}


def get_jobs() -> dict[str, Callable]:
    """Every job by name."""
    return {job.__name__: job for module in _JOB_MODULES for job in module.JOBS}


def build_parser(
    offered: Mapping[str, Callable] | None = None,
) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="clientele", description="Run one job.")
    commands = parser.add_subparsers(metavar="JOB", required=True)
    for name, job in (offered or get_jobs()).items():
        about = inspect.getdoc(job).replace("``", "")
        command = commands.add_parser(
            name, help=about.splitlines()[0], description=about
        )
        command.set_defaults(job=job)
        source = command.add_mutually_exclusive_group(required=True)
        source.add_argument(
            "--data", help="folder of the input tables, or catalog:DATABASE"
        )
        for parameter in _get_job_parameters(job):
            group = source if parameter.name in _OTHER_SOURCES else command
            _add_options(group, parameter.name, parameter.annotation, parameter.default)
        command.add_argument(
            "--save", help="new folder for the result, which is otherwise shown"
        )
    return parser


def _get_job_parameters(job: Callable) -> list[inspect.Parameter]:
    """A job's parameters after the session and the input folder."""
    return list(inspect.signature(job).parameters.values())[2:]


def _add_options(command, name: str, hint: type, default) -> None:
    """Add the options for one parameter, if it can be written on a command line."""
    flag = "--" + name.replace("_", "-")
    if get_origin(hint) in (UnionType, Union):
        hint = get_args(hint)[0]
    many = get_origin(hint) in (Sequence, tuple)
    if name in ("sender", "senders"):
        choice = command.add_mutually_exclusive_group(required=True)
        choice.add_argument("--endpoint", help="URL that the batches are posted to")
        choice.add_argument(
            "--dry-run", action="store_true", help="mark batches sent, send none"
        )
        command.add_argument(
            "--api-key-variable", help="environment variable with the API key"
        )
    elif name == "on_complete":
        command.add_argument(
            "--heartbeat", help="URL to request once the run is complete"
        )
    elif dataclasses.is_dataclass(hint):
        for field in dataclasses.fields(hint):
            _add_options(command, field.name, field.type, getattr(default, field.name))
    elif hint is bool:
        command.add_argument(flag, action="store_true")
    elif convert := _TYPE_CONVERTERS.get(get_args(hint)[0] if many else hint):
        shown = (
            " ".join(map(str, default if many else [default])) if default else "none"
        )
        nargs = "+" if many else None
        command.add_argument(
            flag, type=convert, nargs=nargs, default=default, help=f"[{shown}]"
        )


def get_job_arguments(options: argparse.Namespace) -> dict:
    """The keyword arguments that the parsed options stand for."""
    given = dict(vars(options))
    if "endpoint" in given:
        variable = options.api_key_variable
        headers = {"apiKey": os.environ[variable]} if variable else {}
        sender = (
            DryRunSender() if options.dry_run else HttpSender(options.endpoint, headers)
        )
        given.update(sender=sender, senders=[sender])
    if url := given.get("heartbeat"):
        given["on_complete"] = lambda _: urllib.request.urlopen(url, timeout=30).close()

    arguments = {}
    for parameter in _get_job_parameters(options.job):
        if dataclasses.is_dataclass(kind := parameter.annotation):
            arguments[parameter.name] = kind(
                *(given[f.name] for f in dataclasses.fields(kind))
            )
        elif parameter.name in given:
            arguments[parameter.name] = given[parameter.name]
    return arguments


def main(
    argv: Sequence[str] | None = None, offered: Mapping[str, Callable] | None = None
) -> None:
    options = build_parser(offered).parse_args(argv)
    arguments = get_job_arguments(options)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("clientele").setLevel(logging.INFO)
    result = options.job(build_session(), options.data, **arguments)
    if options.save:
        result.write.parquet(options.save)
    else:
        result.show(truncate=60)
