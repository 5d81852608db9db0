"""Command-line interface: ``python -m mizzle JOB --input DIR [--output DIR] [options]``."""

import argparse
import dataclasses
import inspect
import logging
import typing
from collections.abc import Callable, Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame

from mizzle.jobs import JOBS
from mizzle.session import build_session
from mizzle.sources.folders import Folder
from mizzle.sources.stores import write_versioned_table

Job = Callable[..., DataFrame]


def main(argv: Sequence[str] | None = None, jobs: Mapping[str, Job] = JOBS) -> None:
    """Run the selected job.

    If ``--output`` is set and the job has no ``output_dir``, write its result to ``result`` there.
    """
    args = vars(build_parser(jobs).parse_args(argv))
    job = jobs[args["job"]]
    output_dir = args["output"]
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("mizzle").setLevel(logging.INFO)

    spark = build_session(f"mizzle {job.__name__}")
    options = {
        option.name: _get_option_value(option, args) for option in _get_job_options(job)
    }
    if _has_output_dir(job):
        result = job(spark, args["input"], output_dir, **options)
    else:
        result = job(spark, args["input"], **options)
        if output_dir:
            result = write_versioned_table(result, Folder(spark, output_dir) / "result")
    if args["show"]:
        result.show(args["show"])


def build_parser(jobs: Mapping[str, Job] = JOBS) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job.

    Each job's docstring becomes its help text, and its keyword-only parameters become options.
    """
    parser = argparse.ArgumentParser(
        prog="mizzle", description="Rain forecasts as Spark jobs."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        command = subparsers.add_parser(
            name,
            help=description.splitlines()[0],
            description=description,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        command.add_argument(
            "--input", required=True, help="the folder of the input tables"
        )
        command.add_argument(
            "--output", required=_has_output_dir(job), help="where to write"
        )
        command.add_argument(
            "--show", type=int, default=20, help="rows of the result to print"
        )
        for option in _get_job_options(job):
            if dataclasses.is_dataclass(option.annotation):
                group = command.add_argument_group(
                    option.name, inspect.getdoc(option.annotation)
                )
                for field in dataclasses.fields(option.annotation):
                    default = getattr(option.default, field.name)
                    _add_option(group.add_argument, field.name, field.type, default)
            else:
                _add_option(
                    command.add_argument, option.name, option.annotation, option.default
                )
    return parser


def _has_output_dir(job: Job) -> bool:
    return "output_dir" in inspect.signature(job).parameters


def _get_job_options(job: Job) -> list[inspect.Parameter]:
    parameters = inspect.signature(job).parameters.values()
    return [
        parameter
        for parameter in parameters
        if parameter.kind is parameter.KEYWORD_ONLY
    ]


def _add_option(
    add_argument: Callable[..., Any], name: str, type_hint: Any, default: Any
) -> None:
    # The value type of both ``X | None`` and ``Sequence[X]`` is X.
    kwargs = {"type": next(iter(typing.get_args(type_hint)), type_hint)}
    if type_hint is bool:
        kwargs = {"action": argparse.BooleanOptionalAction}
    elif typing.get_origin(type_hint) is Sequence:
        kwargs["nargs"] = "*"
    flag = "--" + name.replace("_", "-")
    add_argument(flag, default=default, help="default: %(default)s", **kwargs)


def _get_option_value(option: inspect.Parameter, args: dict[str, Any]) -> Any:
    if dataclasses.is_dataclass(option.annotation):
        fields = dataclasses.fields(option.annotation)
        return option.annotation(**{field.name: args[field.name] for field in fields})
    return args[option.name]
