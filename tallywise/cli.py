"""Command-line interface: `python -m tallywise JOB SOURCE [--output FOLDER] [options]`.

Each job's options map to the keyword arguments of its function. Pass numbers and lists as JSON.
"""

import argparse
import inspect
import json
from collections.abc import Callable, Iterable, Sequence
from contextlib import suppress

from tallywise.jobs import (
    advertising,
    districts,
    experiments,
    files,
    games,
    houses,
    movies,
    passengers,
    patients,
    players,
    retail,
    reviews,
)
from tallywise.session import build_session
from tallywise.sources.writers import export_parquet
from tallywise.streaming.monitors import monitor_experiments, track_customers
from tallywise.streaming.plumbing import Feed
from tallywise.streaming.scoring import score_patients, score_reviews

DOMAINS = (
    retail,
    games,
    reviews,
    movies,
    experiments,
    passengers,
    houses,
    patients,
    advertising,
    players,
    districts,
    files,
)
BATCH_JOBS = {
    name: getattr(domain, name) for domain in DOMAINS for name in domain.__all__
}
STREAMING_JOBS = {
    job.__name__: job
    for job in (track_customers, monitor_experiments, score_reviews, score_patients)
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job. Batch results are written to `<output>/<job>.parquet`, or previewed if no output is given."""
    options = vars(build_parser().parse_args(argv))
    job_name = options.pop("job")
    source = options.pop("source")
    spark = build_session(options.pop("master"))
    if job_name in STREAMING_JOBS:
        stream_source = Feed(
            source,
            **{
                parameter.name: options.pop(parameter.name)
                for parameter in _get_job_parameters(Feed, 1)
            }
        )
        STREAMING_JOBS[job_name](spark, stream_source, **options).awaitTermination()
        return
    job = BATCH_JOBS[job_name]
    result_df = job(
        spark,
        source,
        **{
            parameter.name: options[parameter.name]
            for parameter in _get_job_parameters(job, 2)
        }
    )
    if options["output"]:
        export_parquet(options["output"], **{job_name: result_df})
    else:
        result_df.show(truncate=False)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, with one subcommand per job."""
    parser_kwargs = {"formatter_class": argparse.RawDescriptionHelpFormatter}
    parser = argparse.ArgumentParser("tallywise", description=__doc__, **parser_kwargs)
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for job_name, job in (BATCH_JOBS | STREAMING_JOBS).items():
        docstring = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            job_name,
            help=docstring.splitlines()[0].replace("%", "%%"),
            description=docstring,
            **parser_kwargs
        )
        subparser.add_argument(
            "--master", help="the Spark master, unless spark-submit sets it"
        )
        if job_name in STREAMING_JOBS:
            subparser.add_argument("source", help="the folder in which files arrive")
            _add_options(
                subparser, [*_get_job_parameters(Feed, 1), *_get_job_parameters(job, 2)]
            )
        else:
            subparser.add_argument(
                "source", help="a data folder, a .parquet or .csv path, or table:NAME"
            )
            subparser.add_argument(
                "--output", help="the folder for the result and the job's other exports"
            )
            _add_options(
                subparser,
                (
                    parameter
                    for parameter in _get_job_parameters(job, 2)
                    if parameter.name != "output"
                ),
            )
    return parser


def _get_job_parameters(function: Callable, skip: int) -> list[inspect.Parameter]:
    return list(inspect.signature(function).parameters.values())[skip:]


def _add_options(
    parser: argparse.ArgumentParser, parameters: Iterable[inspect.Parameter]
) -> None:
    for parameter in parameters:
        flag = "--" + parameter.name.replace("_", "-")
        if parameter.annotation is bool:
            parser.add_argument(
                flag, action=argparse.BooleanOptionalAction, default=parameter.default
            )
        elif parameter.default is parameter.empty:
            parser.add_argument(flag, required=True)
        else:
            parser.add_argument(
                flag,
                type=_get_argument_converter(parameter),
                default=parameter.default,
                help="default: %(default)s",
            )


def _get_argument_converter(parameter: inspect.Parameter) -> Callable[[str], object]:
    """Return a converter that parses JSON only for numeric options and lists, so a title like 1917 stays a string."""
    if parameter.annotation in (int, float, str):
        return parameter.annotation
    is_numeric = any(
        type_name in str(parameter.annotation) for type_name in ("int", "float")
    )

    def parse_value(text: str) -> object:
        with suppress(json.JSONDecodeError):
            if is_numeric or text.startswith("["):
                return json.loads(text)
        if is_numeric:
            raise ValueError(text)
        return text

    return parse_value
