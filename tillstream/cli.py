"""Command-line interface: `python -m tillstream <job> --data-dir <directory> [options]`."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import DataFrame

from tillstream.plans import (
    audits,
    dead_letters,
    ingestion,
    monitors,
    operations,
    predictions,
    processing,
    replicas,
    reports,
    risk,
    serving,
    topics,
    upkeep,
)
from tillstream.session import build_session
from tillstream.streaming.runner import TRIGGER_SETTING

_JOB_MODULES = (
    ingestion,
    processing,
    topics,
    serving,
    dead_letters,
    upkeep,
    replicas,
    audits,
    operations,
    reports,
    monitors,
    risk,
    predictions,
)


def get_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all built-in jobs, keyed by name."""
    return {
        name: function
        for module in _JOB_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def _instant(text: str) -> datetime:
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)


def _seconds(text: str) -> timedelta:
    return timedelta(seconds=float(text))


_OPTION_STYLES = {
    bool: {"action": "store_true"},
    date: {"type": date.fromisoformat, "metavar": "DATE"},
    datetime: {"type": _instant, "metavar": "UTC_TIME"},
    timedelta: {"type": _seconds, "metavar": "SECONDS"},
    Sequence[str]: {"nargs": "+"},
    str | None: {},
}


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and an option for each job parameter except the session."""
    parser = argparse.ArgumentParser(
        prog="tillstream", description="Run a payment data job on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in get_jobs().items():
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0].replace("%", "%%"), description=doc
        )
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            type_kwargs = _OPTION_STYLES.get(
                parameter.annotation, {"type": parameter.annotation}
            )
            default_kwargs = {
                "default": parameter.default,
                "help": "default: %(default)s",
            }
            if parameter.default is parameter.empty:
                default_kwargs = {"required": True}
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}", **type_kwargs, **default_kwargs
            )
        subparser.add_argument(
            "--output",
            help="write the result to this new Parquet folder instead of showing its top",
        )
        subparser.add_argument(
            "--every",
            metavar="INTERVAL",
            help="keep streams running, with a batch every '10 seconds'",
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(build_parser().parse_args(argv))
    job_name = options.pop("job")
    output_path = options.pop("output")
    interval = options.pop("every")
    spark = build_session(
        f"tillstream {job_name}",
        settings={TRIGGER_SETTING: interval} if interval else None,
    )
    result_df = get_jobs()[job_name](spark, **options)
    if output_path:
        result_df.write.parquet(output_path)
    else:
        result_df.show(truncate=40)
