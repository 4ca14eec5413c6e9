"""Run any job from a shell or a scheduler. A job's keyword arguments are its options."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import date, datetime
from types import NoneType, UnionType
from typing import Any, get_args, get_origin

from quotemill.jobs import JOBS, Job
from quotemill.session import create_session

_PARSERS = {date: date.fromisoformat, datetime: datetime.fromisoformat}


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(build_parser().parse_args(argv))
    job = JOBS[options.pop("job")]
    output_path = options.pop("output")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("quotemill").setLevel(logging.INFO)
    result_df = job(create_session(), **options)
    if output_path:
        result_df.write.parquet(output_path)
    else:
        result_df.show(truncate=False)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="quotemill", description=__doc__)
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in JOBS.items():
        description = inspect.getdoc(job)
        job_parser = subparsers.add_parser(
            name,
            help=description.partition("\n")[0],
            description=description,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        job_parser.add_argument("data_dir", help="folder with the input tables")
        job_parser.add_argument(
            "--output", help="new folder for the result, which is otherwise shown"
        )
        _add_job_arguments(job_parser, job)
    return parser


def _add_job_arguments(parser: argparse.ArgumentParser, job: Job) -> None:
    for name, parameter in inspect.signature(job).parameters.items():
        if parameter.kind is parameter.KEYWORD_ONLY:
            default = parameter.default
            parser.add_argument(
                f"--{name.replace('_', '-')}",
                required=default is parameter.empty,
                default=default,
                help=(
                    None
                    if default in (None, parameter.empty)
                    else "default: %(default)s"
                ),
                **_get_argument_kwargs(parameter.annotation),
            )


def _get_argument_kwargs(annotation: Any) -> dict[str, Any]:
    if get_origin(annotation) is UnionType:
        (annotation,) = set(get_args(annotation)) - {NoneType}
    if get_origin(annotation) is Sequence:
        return {"nargs": "+", **_get_argument_kwargs(get_args(annotation)[0])}
    return {"type": _PARSERS.get(annotation, annotation)}
