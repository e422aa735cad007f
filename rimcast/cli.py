"""Command-line interface: ``rimcast JOB --data DIR [--output DIR] [options]``."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace
from posixpath import normpath
from types import ModuleType

from pyspark.sql import DataFrame

from rimcast.plans import (
    audits,
    end_to_end,
    exchange,
    exploration,
    features,
    forecasts,
    games,
    handover,
    ingest,
    labels,
    maintenance,
    ratings,
    reports,
    streams,
)
from rimcast.session import build_session
from rimcast.settings import DEFAULTS, Settings

Job = Callable[..., DataFrame]

_JOB_MODULES = (
    end_to_end,
    ingest,
    games,
    ratings,
    labels,
    features,
    forecasts,
    exploration,
    reports,
    audits,
    exchange,
    handover,
    maintenance,
    streams,
)

_COMMON_PARAMETERS = ("spark", "data_dir", "output_dir", "settings")


def discover_jobs(modules: Sequence[ModuleType] = _JOB_MODULES) -> dict[str, Job]:
    """Return the public functions defined in ``modules`` whose first parameters are ``spark`` and ``data_dir``."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def build_parser(
    modules: Sequence[ModuleType] = _JOB_MODULES, prog: str = "rimcast"
) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog=prog, description=sys.modules[prog].__doc__)
    subparsers = parser.add_subparsers(
        title="jobs", dest="job", metavar="JOB", required=True
    )
    for name, job in discover_jobs(modules).items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.add_argument(
            "--data",
            required=True,
            metavar="DIR",
            help="the folder with the input tables",
        )
        subparser.add_argument(
            "--output",
            metavar="DIR",
            help="where to write; without it, the first rows are shown",
        )
        subparser.add_argument(
            "--master", help="the Spark master, if spark-submit does not set it"
        )
        _add_flags(subparser, _get_job_options(job))
        if _accepts_parameter(job, "settings"):
            for group, config in vars(DEFAULTS).items():
                _add_flags(
                    subparser.add_argument_group(group, inspect.getdoc(config)),
                    vars(config),
                )
    return parser


def main(
    argv: Sequence[str] | None = None,
    modules: Sequence[ModuleType] = _JOB_MODULES,
    prog: str = "rimcast",
) -> None:
    """Run one job. If ``--output`` is set, write the result to ``results/<job>.parquet`` in that directory."""
    parser = build_parser(modules, prog)
    args = vars(parser.parse_args(argv))
    if args["output"] and normpath(args["output"]) == normpath(args["data"]):
        parser.error(
            "--output must differ from --data, or a job could replace its own input tables"
        )
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("rimcast").setLevel(logging.INFO)

    job = discover_jobs(modules)[args["job"]]
    job_kwargs = _extract_option_values(_get_job_options(job), args)
    if _accepts_parameter(job, "output_dir"):
        job_kwargs["output_dir"] = args["output"]
    if _accepts_parameter(job, "settings"):
        configs = {
            group: replace(config, **_extract_option_values(vars(config), args))
            for group, config in vars(DEFAULTS).items()
        }
        job_kwargs["settings"] = Settings(**configs)

    result_df = job(build_session(args["master"]), args["data"], **job_kwargs)
    if args["output"]:
        result_df.write.parquet(
            f"{args['output']}/results/{args['job']}.parquet", mode="overwrite"
        )
    else:
        result_df.show(truncate=False)


def _accepts_parameter(job: Job, parameter: str) -> bool:
    return parameter in inspect.signature(job).parameters


def _get_job_options(job: Job) -> dict[str, object]:
    parameters = inspect.signature(job).parameters
    return {
        name: parameter.default
        for name, parameter in parameters.items()
        if name not in _COMMON_PARAMETERS
    }


def _add_flags(parser, defaults: Mapping[str, object]) -> None:
    """Add a flag for each option, inferring its type from the default value."""
    for name, default in defaults.items():
        if isinstance(default, bool):
            kwargs = {"action": argparse.BooleanOptionalAction}
        elif isinstance(default, tuple):
            kwargs = {"type": type(default[0]), "nargs": "*", "metavar": "VALUE"}
        else:
            kwargs = {
                "type": str if default is None else type(default),
                "metavar": "VALUE",
            }
        parser.add_argument(
            f"--{name.replace('_', '-')}",
            default=default,
            help="default: %(default)s",
            **kwargs,
        )


def _extract_option_values(
    defaults: Mapping[str, object], args: Mapping[str, object]
) -> dict[str, object]:
    return {
        name: tuple(args[name]) if isinstance(args[name], list) else args[name]
        for name in defaults
    }
