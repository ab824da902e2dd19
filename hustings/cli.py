"""Run any job from the command line: ``python -m hustings <job> <data_dir> [options]``."""

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from hustings import plans, streaming
from hustings.session import build_session
from hustings.sources.delimited import COMMAS, read_delimited, write_delimited

Job = Callable[..., DataFrame]

# Keyword arguments for ``add_argument``, keyed by the job parameter's type annotation.
_ARGPARSE_KWARGS_BY_TYPE = {
    str: {},
    str | None: {},
    int: {"type": int},
    bool: {"action": "store_true"},
    Sequence[int]: {"type": int, "nargs": "+"},
}


def find_jobs() -> dict[str, Job]:
    """Return all jobs by name: public ``(spark, data_dir, ...) -> DataFrame`` functions."""
    jobs = {}
    for package in (plans, streaming):
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        ):
            module = importlib.import_module(module_info.name)
            jobs.update(inspect.getmembers(module, _is_job))
    return dict(sorted(jobs.items()))


def main(argv: Sequence[str] | None = None) -> None:
    """Run the requested job, optionally save its result, and print a preview."""
    jobs = find_jobs()
    options = vars(_build_parser(jobs).parse_args(argv))
    job = jobs[options.pop("job")]
    n_preview_rows = options.pop("show")
    parquet_path = options.pop("save")
    csv_path = options.pop("save_csv")
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)

    spark = build_session()
    result = job(spark, **options)
    if parquet_path:
        result.write.parquet(parquet_path)
        result = spark.read.parquet(parquet_path)
    if csv_path:
        write_delimited(result, csv_path, COMMAS)
        result = read_delimited(spark, csv_path, dict(result.dtypes), COMMAS)
    result.show(n_preview_rows, truncate=40)


def _is_job(member: object) -> bool:
    if not inspect.isfunction(member) or member.__name__.startswith("_"):
        return False
    signature = inspect.signature(member)
    has_job_params = list(signature.parameters)[:2] == ["spark", "data_dir"]
    return has_job_params and signature.return_annotation is DataFrame


def _build_parser(jobs: dict[str, Job]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="hustings", description="Election analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="job", required=True)
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.add_argument("data_dir", help="folder of the source tables")
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            if (
                kwargs := _ARGPARSE_KWARGS_BY_TYPE.get(parameter.annotation)
            ) is not None:
                flag = "--" + parameter.name.replace("_", "-")
                subparser.add_argument(flag, default=parameter.default, **kwargs)
        subparser.add_argument(
            "--show", type=int, default=20, metavar="N", help="rows to print"
        )
        subparser.add_argument(
            "--save", metavar="PATH", help="new Parquet folder for the result"
        )
        subparser.add_argument(
            "--save-csv", metavar="PATH", help="new CSV folder for the result"
        )
    return parser
