"""Command-line interface. Arguments and help text are generated from job signatures and docstrings."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from types import ModuleType

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from tripmart import commands
from tripmart.models import queries as models
from tripmart.network import queries as network
from tripmart.plans import queries as plans
from tripmart.plans.load import LoadFailed
from tripmart.plans.monitoring import StageFailed
from tripmart.quality import queries as quality
from tripmart.reports import queries as reports
from tripmart.session import build_session, local_session
from tripmart.sources import queries as sources
from tripmart.star import queries as star
from tripmart.streaming import queries as streaming

log = logging.getLogger("tripmart")

QUERY_MODULES = (sources, plans, star, quality, reports, streaming, network, models)

Job = Callable[..., DataFrame]


def discover_jobs(*modules: ModuleType) -> dict[str, Job]:
    """Return the public functions defined in the modules, keyed by name. Each takes a SparkSession first."""
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def _get_help_kwargs(job: Job) -> dict[str, str]:
    docstring = inspect.getdoc(job).replace("``", "")
    return {
        "help": docstring.splitlines()[0].replace("%", "%%"),
        "description": docstring,
    }


def _add_arguments(parser: argparse.ArgumentParser, job: Job) -> None:
    """Add the job's required parameters as positional arguments and the rest as options."""
    _session, *parameters = inspect.signature(job, eval_str=True).parameters.values()
    for parameter in parameters:
        option = f"--{parameter.name.replace('_', '-')}"
        if parameter.default is inspect.Parameter.empty:
            parser.add_argument(parameter.name)
        elif parameter.annotation is bool:
            parser.add_argument(option, action="store_true")
        else:
            arg_type = int if parameter.annotation in (int, int | None) else str
            help_text = None if parameter.default is None else "default: %(default)s"
            parser.add_argument(
                option, type=arg_type, default=parameter.default, help=help_text
            )
    parser.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="ROWS",
        help="rows to print (default: %(default)s)",
    )
    parser.add_argument(
        "--save",
        metavar="FOLDER",
        help="write the whole result to a new Parquet folder instead",
    )
    parser.set_defaults(job=job)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "tripmart",
        description="Turn raw trip logs into a star schema and report on it.",
    )
    parser.add_argument(
        "--local", action="store_true", help="size the session for this machine alone"
    )
    subcommands = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, job in discover_jobs(commands).items():
        _add_arguments(
            subcommands.add_parser(name.replace("_", "-"), **_get_help_kwargs(job)), job
        )

    query_parser = subcommands.add_parser(
        "query", help="Run a named job or report on a folder of landed input tables."
    )
    query_subcommands = query_parser.add_subparsers(required=True, metavar="NAME")
    for name, job in discover_jobs(*QUERY_MODULES).items():
        _add_arguments(query_subcommands.add_parser(name, **_get_help_kwargs(job)), job)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code: 0 on success, 1 if a stage or load failed, 2 for invalid input."""
    arguments = vars(build_parser().parse_args(argv))
    job, is_local, num_rows, save_path = (
        arguments.pop(name) for name in ("job", "local", "show", "save")
    )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    log.setLevel(logging.INFO)

    try:
        result = job(local_session() if is_local else build_session(), **arguments)
    except (StageFailed, LoadFailed) as exc:
        log.exception("%s", exc)
        return 1
    except (AnalysisException, FileNotFoundError, LookupError, ValueError) as exc:
        log.error("%s: %s", type(exc).__name__, exc)
        return 2

    if save_path:
        result.write.parquet(save_path)
    else:
        result.show(num_rows, truncate=False)
    return 0
