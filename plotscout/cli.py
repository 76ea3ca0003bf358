"""Command-line interface. Each job is a subcommand with options derived from its signature."""

from __future__ import annotations

import argparse
import inspect
import pkgutil
from collections.abc import Callable, Iterable, Sequence
from dataclasses import fields
from importlib import import_module
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from plotscout import plans, streaming
from plotscout.rules import SitingRules
from plotscout.session import build_session

Jobs = dict[str, Callable[..., DataFrame]]

# Maps a parameter's type annotation to its `add_argument` keyword arguments.
_OPTION_TYPES = {
    "str": {},
    "int": {"type": int},
    "float": {"type": float},
    "bool": {"action": "store_true"},
    "Sequence[int]": {"type": int, "nargs": "+"},
    "Sequence[float]": {"type": float, "nargs": "+"},
}


def get_jobs() -> Jobs:
    """Return the jobs defined in the `plans` and `streaming` packages."""
    return discover_jobs(
        import_module(module_info.name)
        for package in (plans, streaming)
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        )
    )


def discover_jobs(modules: Iterable[ModuleType]) -> Jobs:
    """Return the modules' public functions with a `spark` parameter, keyed by subcommand name."""
    return {
        name.replace("_", "-"): function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and "spark" in inspect.signature(function).parameters
    }


def _add_options(
    parser: argparse.ArgumentParser, job: Callable[..., DataFrame]
) -> None:
    for name, parameter in inspect.signature(job).parameters.items():
        type_name = parameter.annotation.removesuffix(" | None")
        if name == "source":
            parser.add_argument(name, help="folder of the input tables")
        elif name == "rules":
            group = parser.add_argument_group("siting rules")
            for rule in fields(SitingRules):
                flag = f"--{rule.name.replace('_', '-')}"
                default = rule.default
                group.add_argument(
                    flag,
                    type=type(default),
                    default=default,
                    help=f"default: {default}",
                )
        elif type_name in _OPTION_TYPES:
            required = parameter.default is parameter.empty
            flag = f"--{name.replace('_', '-')}"
            parser.add_argument(
                flag,
                default=parameter.default,
                required=required,
                **_OPTION_TYPES[type_name],
            )


def build_parser(offered: Jobs) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="plotscout", description="Runs one job on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in sorted(offered.items()):
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            help=description.split("\n")[0].replace("%", "%%"),
            description=description,
        )
        subparser.set_defaults(job=job)
        _add_options(subparser, job)
        subparser.add_argument(
            "--save", metavar="FOLDER", help="write the returned rows as Parquet"
        )
    return parser


def main(
    argv: Sequence[str] | None = None,
    spark: SparkSession | None = None,
    offered: Jobs | None = None,
) -> None:
    """Run one job and show its first rows or save the full result. Exceptions propagate."""
    job_kwargs = vars(build_parser(offered or get_jobs()).parse_args(argv))
    job = job_kwargs.pop("job")
    output_dir = job_kwargs.pop("save")
    if "rules" in inspect.signature(job).parameters:
        job_kwargs["rules"] = SitingRules(
            **{rule.name: job_kwargs.pop(rule.name) for rule in fields(SitingRules)}
        )
    result_df = job(spark or build_session(), **job_kwargs)
    if output_dir:
        result_df.write.parquet(output_dir)
    else:
        result_df.show()
