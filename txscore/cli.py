"""The command line: ``python -m txscore JOB --data-dir DIR [--output-dir DIR] [settings]``."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from txscore.errors import InputError
from txscore.plans import (
    enrichment,
    evaluation,
    features,
    incremental,
    ingest,
    perceptrons,
    profiling,
    scoring,
    trees,
)
from txscore.runtime import scratch_scope
from txscore.sources.outputs import Outputs

log = logging.getLogger(__name__)

Job = Callable[..., DataFrame]

_JOB_MODULES = (
    trees,
    perceptrons,
    scoring,
    evaluation,
    ingest,
    enrichment,
    profiling,
    features,
    incremental,
)

JOBS: dict[str, Job] = {
    name: job
    for module in _JOB_MODULES
    for name, job in vars(module).items()
    if inspect.isfunction(job)
    and job.__module__ == module.__name__
    and not name.startswith("_")
}


def main(argv: Sequence[str] | None = None, jobs: Mapping[str, Job] = JOBS) -> int:
    """Run one of ``jobs``, show the first rows of its result, and return the exit status."""
    options = vars(_build_parser(jobs).parse_args(argv))
    job_name = options.pop("job")
    output_dir = options["output_dir"]
    if not _accepts_output_dir(jobs[job_name]):
        del options["output_dir"]

    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("txscore").setLevel(logging.INFO)
    # Disable DataFrame debugging: capturing each expression's call site costs several JVM calls.
    builder = SparkSession.builder.config(
        "spark.python.sql.dataFrameDebugging.enabled", "false"
    )
    spark = builder.appName(f"txscore {job_name}").getOrCreate()
    try:
        with scratch_scope():
            result = jobs[job_name](spark, **options)
            if output_dir:
                result = Outputs(spark, output_dir).write_table(result, job_name)
            result.show()
    except InputError as error:
        log.error("%s", error)
        return 2
    return 0


def _build_parser(jobs: Mapping[str, Job]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "txscore", description="Card-fraud scoring on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in jobs.items():
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        subparser.add_argument(
            "--data-dir", required=True, help="the folder of the input tables"
        )
        subparser.add_argument(
            "--output-dir",
            required=_accepts_output_dir(job),
            help=f"the folder for the job's outputs and for its result, {name}.parquet",
        )
        for parameter in inspect.signature(job, eval_str=True).parameters.values():
            if parameter.kind is parameter.KEYWORD_ONLY:
                _add_job_option(subparser, parameter)
    return parser


def _add_job_option(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    """Add a CLI option for a job's keyword parameter, if its type can be parsed from text."""
    kwargs_by_type = {
        bool: {"action": argparse.BooleanOptionalAction},
        int: {"type": int},
        int | None: {"type": int},
        float: {"type": float},
        str: {},
        str | None: {},
        tuple[str, ...]: {"nargs": "+"},
    }
    if parameter.annotation in kwargs_by_type:
        parser.add_argument(
            "--" + parameter.name.replace("_", "-"),
            default=parameter.default,
            help="default: %(default)s",
            **kwargs_by_type[parameter.annotation],
        )


def _accepts_output_dir(job: Job) -> bool:
    return "output_dir" in inspect.signature(job).parameters
