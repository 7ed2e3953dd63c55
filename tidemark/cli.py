"""Command-line interface: one subcommand per job, with options derived from its signature."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import fields
from datetime import date

from pyspark.sql import DataFrame

from tidemark.errors import TidemarkError
from tidemark.models import hmm
from tidemark.plans import (
    backlog,
    builds,
    ingest,
    intraday,
    providers,
    reports,
    revisions,
    series,
    stored_models,
    streams,
    training,
    updates,
    upkeep,
    walk_forward,
)
from tidemark.session import build_session
from tidemark.sources.connections import CONCURRENCY, LiveProviders

logger = logging.getLogger(__name__)

Job = Callable[..., DataFrame]

_JOB_MODULES = (
    updates,
    ingest,
    backlog,
    revisions,
    providers,
    upkeep,
    builds,
    training,
    stored_models,
    walk_forward,
    reports,
    series,
    intraday,
    streams,
)

# Wide enough that `show` never truncates a number's exponent.
_MAX_CELL_WIDTH = 60

# argparse definitions for options passed directly to the job parameter of the same name.
_PLAIN_OPTIONS = {
    "lookback_days": {
        "type": int,
        "help": "stored days to fetch again, to pick up revisions",
    },
    "count": {"type": int, "help": "how many of the latest rows or vintages to give"},
    "include_gmm": {
        "action": "store_true",
        "help": "also retrain the Gaussian mixtures",
    },
    "fits": {
        "help": "apply these trained models of the lake, such as hmm_fits or gmm_fits"
    },
    "as_of": {
        "type": date.fromisoformat,
        "help": "the day up to which ages are counted",
    },
    "refit_every": {
        "choices": walk_forward.REFIT_INTERVALS,
        "help": "how often to refit",
    },
    "min_training_rows": {
        "type": int,
        "help": "earlier rows that a period needs for a fit",
    },
}

_TRAINING_OPTIONS = {
    "states": "hidden states; regime tables need 3",
    "restarts": "fits per panel, of which the likeliest is kept",
    "min_variance": "the floor under every variance",
    "smoothing": "what is added to every transition after fitting",
}


def jobs() -> dict[str, Job]:
    """Map command names to jobs: the public functions in `plans` with a `spark` parameter."""
    return {
        name.replace("_", "-"): function
        for module in _JOB_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and "spark" in inspect.signature(function).parameters
    }


def _setting(text: str) -> hmm.Settings:
    states, restarts, min_variance, smoothing = text.split(",")
    try:
        return hmm.Settings(
            int(states), int(restarts), float(min_variance), float(smoothing)
        )
    except TidemarkError as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def _add_job_options(parser: argparse.ArgumentParser, job: Job) -> None:
    parameters = inspect.signature(job).parameters
    add_arg = parser.add_argument
    if "input_dir" in parameters:
        add_arg(
            "--inputs",
            dest="input_dir",
            required=True,
            help="folder of the input tables",
        )
    if "lake_root" in parameters:
        add_arg(
            "--lake",
            dest="lake_root",
            required=True,
            help="folder of the output tables",
        )
    if "connection" in parameters:
        add_arg(
            "--live", action="store_true", help="download, with the key in FRED_API_KEY"
        )
        add_arg(
            "--concurrency", type=int, default=CONCURRENCY, help="requests at a time"
        )
    if "landing" in parameters:
        add_arg(
            "--landing", required=True, help="folder into which files are delivered"
        )
        add_arg(
            "--interval",
            help="keep running, with a batch every '10 minutes' or the like",
        )
        add_arg("--files-per-batch", type=int, default=streams.Landing.files_per_batch)
        add_arg(
            "--defer-compaction",
            action="store_true",
            help="leave the last batches as changes",
        )
    if "settings" in parameters:
        for name, help_text in _TRAINING_OPTIONS.items():
            default = getattr(hmm.Settings, name)
            add_arg(
                f"--{name.replace('_', '-')}",
                type=type(default),
                default=default,
                help=help_text,
            )
    if "compared" in parameters:
        metavar = ",".join(_TRAINING_OPTIONS).upper()
        defaults = parameters["compared"].default
        add_arg(
            "--compare",
            dest="compared",
            nargs="+",
            type=_setting,
            default=defaults,
            metavar=metavar,
        )
    for name, kwargs in _PLAIN_OPTIONS.items():
        if name in parameters:
            add_arg(
                f"--{name.replace('_', '-')}",
                default=parameters[name].default,
                **kwargs,
            )
    add_arg(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    add_arg("--output", help="write the job's result to this new Parquet folder")
    add_arg(
        "--show",
        type=int,
        default=10,
        metavar="N",
        help="else print N of its rows (default 10)",
    )


def build_parser(
    job_registry: Mapping[str, Job] | None = None,
    prog: str = "tidemark",
    description: str = "Central-bank liquidity on Spark.",
) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job in `job_registry`, which defaults to `jobs()`."""
    parser = argparse.ArgumentParser(prog, description=description)
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for name, job in (job_registry or jobs()).items():
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        subparser.set_defaults(job=job)
        _add_job_options(subparser, job)
    return parser


def get_job_arguments(args: argparse.Namespace) -> dict[str, object]:
    """Build the keyword arguments for the selected job, excluding the Spark session."""
    arg_values = vars(args)
    names = inspect.signature(args.job).parameters.keys() & arg_values.keys()
    kwargs = {name: arg_values[name] for name in names}
    if arg_values.get("live") or args.job is ingest.ingest_live_providers:
        kwargs["connection"] = LiveProviders(concurrency=args.concurrency)
    if "restarts" in arg_values:
        kwargs["settings"] = hmm.Settings(
            *(arg_values[field.name] for field in fields(hmm.Settings))
        )
    if args.job is ingest.ingest_checked:
        kwargs["strict"] = True
    if "landing" in kwargs:
        kwargs["landing"] = streams.Landing(
            args.landing, args.interval, args.files_per_batch, args.defer_compaction
        )
    return kwargs


def main(
    argv: Sequence[str] | None = None, parser: argparse.ArgumentParser | None = None
) -> int:
    """Run the selected job and return the exit code. `parser` must come from `build_parser`."""
    args = (parser or build_parser()).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tidemark").setLevel(logging.INFO)
    spark = build_session(conf=dict(setting.split("=", 1) for setting in args.conf))
    try:
        result_df = args.job(spark, **get_job_arguments(args))
    except TidemarkError as error:
        is_expected = isinstance(error.__cause__, TidemarkError)
        logger.error("%s", error, exc_info=None if is_expected else error.__cause__)
        return 1
    if args.output:
        result_df.write.parquet(args.output)
    elif args.show:
        result_df.show(args.show, truncate=_MAX_CELL_WIDTH)
    return 0
