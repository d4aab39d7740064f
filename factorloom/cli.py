"""Command-line interface: `factorloom JOB DATA_DIR [options]`. Options come from each job's keyword parameters."""

from __future__ import annotations

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Mapping, Sequence
from typing import get_type_hints

from pyspark.sql import DataFrame

from factorloom import jobs
from factorloom.session import get_session

_OPTION_KWARGS = {
    int: {"type": int},
    float: {"type": float},
    bool: {"action": argparse.BooleanOptionalAction},
    str: {},
    str | None: {},
    Sequence[int]: {"type": int, "nargs": "+"},
    Sequence[float]: {"type": float, "nargs": "+"},
}
_OPTION_HELP = {
    "output_dir": "where to deliver tables, files, models and reports; default: below the shared folder",
    "text_dir": "read the text files in this folder instead of table file_lines",
    "train_dir": "read the training files in this folder instead of table file_lines",
    "test_dir": "read the test files in this folder instead of table file_lines",
    "export_dir": "the output folder of an earlier ratings_matrix_export; default: export first",
    "model_dir": "the output folder of an earlier training job, or a stored model in it",
    "encoder_dir": "the output folder of an earlier job that kept its encoder; default: fit one",
    "arrivals_dir": "read the Parquet files that arrive in this folder instead of backfilling from the table",
}


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs keyed by name, as listed in the `__all__` of each `factorloom.jobs` module."""
    module_names = (
        module_info.name
        for module_info in pkgutil.iter_modules(jobs.__path__, f"{jobs.__name__}.")
    )
    modules = map(importlib.import_module, module_names)
    return {
        name: getattr(module, name)
        for module in modules
        for name in getattr(module, "__all__", ())
    }


def _build_parser(
    offered: Mapping[str, Callable[..., DataFrame]],
) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "factorloom", description="Run one job on a folder of Parquet tables."
    )
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for name, job in sorted(offered.items()):
        subparser = subparsers.add_parser(
            name, help=job.__doc__.splitlines()[0], description=job.__doc__
        )
        subparser.set_defaults(job=job)
        subparser.add_argument("data_dir", help="the folder that holds <table>.parquet")
        subparser.add_argument(
            "--result-dir",
            help="write the result here as Parquet instead of showing its first rows",
        )
        hints = get_type_hints(job)
        for param in list(inspect.signature(job).parameters.values())[2:]:
            if (kwargs := _OPTION_KWARGS.get(hints[param.name])) is not None:
                flag = "--" + param.name.replace("_", "-")
                required = param.default is param.empty
                help_text = _OPTION_HELP.get(
                    param.name, None if required else "default: %(default)s"
                )
                subparser.add_argument(
                    flag,
                    default=param.default,
                    required=required,
                    help=help_text,
                    **kwargs,
                )
    return parser


def main(
    argv: Sequence[str] | None = None,
    offered: Mapping[str, Callable[..., DataFrame]] | None = None,
) -> None:
    options = vars(_build_parser(offered or discover_jobs()).parse_args(argv))
    job = options.pop("job")
    result_dir = options.pop("result_dir")
    logging.basicConfig(format="%(message)s")
    logging.getLogger("factorloom").setLevel(logging.INFO)
    result_df = job(get_session(), **options)
    if result_dir:
        result_df.write.parquet(result_dir)
    else:
        result_df.show(truncate=40)
