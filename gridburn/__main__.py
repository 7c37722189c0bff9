"""CLI entry point: `python -m gridburn <job> ...`. Arguments and flags are derived from job signatures."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from types import NoneType, UnionType
from typing import get_args, get_origin

from pyspark.sql import SparkSession

from gridburn.grid import Grid
from gridburn.jobs import JOBS
from gridburn.runtime import cleanup_scratch

_GRID_FLAGS = {
    "--resolution": {"dest": "res", "type": float, "help": "cell size in degrees"},
    "--bounds": {
        "dest": "bounds",
        "type": float,
        "nargs": 4,
        "metavar": ("XMIN", "YMIN", "XMAX", "YMAX"),
    },
    "--tile-deg": {"dest": "tile_deg", "type": int, "help": "tile size in degrees"},
}


def build_parser() -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="gridburn", description="Weighted infrastructure rasters on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in JOBS.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        _add_job_arguments(subparser, job)
        subparser.add_argument(
            "--result",
            metavar="FOLDER",
            help="write the result here instead of showing some rows",
        )
        subparser.add_argument(
            "--cleanup",
            action="store_true",
            help="remove this run's intermediates at the end",
        )
    return parser


def _add_job_arguments(subparser: argparse.ArgumentParser, job: Callable) -> None:
    for parameter in list(inspect.signature(job).parameters.values())[1:]:
        if parameter.annotation is Grid:
            for flag, options in _GRID_FLAGS.items():
                subparser.add_argument(flag, default=argparse.SUPPRESS, **options)
        elif parameter.default is parameter.empty:
            subparser.add_argument(parameter.name, type=parameter.annotation)
        elif parameter.name != "cleanup":
            flag = "--" + parameter.name.replace("_", "-")
            options = _argparse_options(parameter.annotation)
            subparser.add_argument(
                flag, default=parameter.default, help="default: %(default)s", **options
            )


def _argparse_options(annotation: object) -> dict:
    type_args = get_args(annotation)
    if isinstance(annotation, UnionType):
        return _argparse_options(
            next(type_arg for type_arg in type_args if type_arg is not NoneType)
        )
    if get_origin(annotation) is list or ... in type_args:
        return {"type": type_args[0], "nargs": "+"}
    if get_origin(annotation) is tuple:
        return {"type": type_args[0], "nargs": len(type_args)}
    return {"action": "store_true"} if annotation is bool else {"type": annotation}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job named on the command line in the current or a new Spark session."""
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    job_kwargs = vars(build_parser().parse_args(argv))
    job_name, output_dir, cleanup = (
        job_kwargs.pop(key) for key in ("job", "result", "cleanup")
    )
    parameters = inspect.signature(JOBS[job_name]).parameters
    if "cleanup" in parameters:
        job_kwargs["cleanup"] = cleanup
    if "grid" in parameters:
        grid_keys = [
            options["dest"]
            for options in _GRID_FLAGS.values()
            if options["dest"] in job_kwargs
        ]
        if grid_keys:
            job_kwargs["grid"] = Grid.covering(
                **{key: job_kwargs.pop(key) for key in grid_keys}
            )

    spark = SparkSession.builder.appName(f"gridburn {job_name}").getOrCreate()
    result_df = JOBS[job_name](spark, **job_kwargs)
    if output_dir:
        result_df.write.parquet(output_dir)
    else:
        result_df.show()
    if cleanup:
        cleanup_scratch(spark)


if __name__ == "__main__":
    main()
