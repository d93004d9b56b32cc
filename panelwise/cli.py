"""CLI: ``python -m panelwise <job> --data <folder> --output <folder> [options]``.

Each job's options come from its keyword-only parameters, and its help text from its docstring.
"""

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from panelwise.jobs import JOBS
from panelwise.session import build_session
from panelwise.sources.sinks import write_result
from panelwise.sources.tables import TEXT_READERS, Locations
from panelwise.sources.text_lines import Dialect


class _KeyValueAction(argparse.Action):
    """Collect ``name=value`` arguments into a dict, converting values to the type in ``const``."""

    def __call__(self, parser, namespace, values, option_string=None):
        pairs = dict(getattr(namespace, self.dest) or {})
        for pair in values:
            try:
                name, value = pair.split("=", 1)
                pairs[name] = self.const(value)
            except ValueError:
                parser.error(f"{option_string} takes {self.metavar}, not {pair!r}")
        setattr(namespace, self.dest, pairs)


_KEY_VALUE_KWARGS = {"action": _KeyValueAction, "nargs": "+"}
# Maps a parameter's type annotation to its add_argument() kwargs.
_ARGPARSE_KWARGS_BY_TYPE = {
    bool: {"action": "store_true"},
    int: {"type": int},
    float: {"type": float},
    str: {},
    str | None: {},
    date: {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"},
    Sequence[date]: {"type": date.fromisoformat, "nargs": "+", "metavar": "YYYY-MM-DD"},
    Sequence[int]: {"type": int, "nargs": "+", "metavar": "PERCENT"},
    Mapping[str, float]
    | None: {**_KEY_VALUE_KWARGS, "const": float, "metavar": "LABEL=NUMBER"},
}


def build_parser() -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="panelwise",
        description="Label users by age and gender, and measure those labels.",
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in JOBS.items():
        help_text = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name,
            help=help_text.splitlines()[0],
            description=help_text,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        _add_common_arguments(subparser, job)
        for option in _get_job_options(job):
            subparser.add_argument(
                f"--{option.name.replace('_', '-')}",
                default=option.default,
                help=None if option.default in (None, ()) else "default: %(default)s",
                **_ARGPARSE_KWARGS_BY_TYPE[option.annotation],
            )
    return parser


def run(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run the selected job, write its result to the output directory and return it."""
    job = JOBS[args.job]
    options = {
        option.name: getattr(args, option.name) for option in _get_job_options(job)
    }
    if _has_parameter(job, "folder"):
        source = args.folder
    else:
        locations = args.data, args.table, args.files, args.catalog
        source = Locations(*locations, Dialect(args.quoted, args.multi_line))
    if _has_parameter(job, "output"):
        return job(spark, source, args.output, **options)
    result_df = job(spark, source, **options)
    return write_result(result_df, f"{args.output}/{args.job}", args.format)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` (default: the process arguments) and run the selected job."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("panelwise").setLevel(logging.INFO)
    result_df = run(build_session(f"panelwise {args.job}", args.conf), args)
    if args.show:
        result_df.show(args.show, truncate=False)


def _add_common_arguments(parser: argparse.ArgumentParser, job: Callable) -> None:
    kwargs = {**_KEY_VALUE_KWARGS, "const": str, "default": {}, "metavar": "NAME=VALUE"}
    if _has_parameter(job, "folder"):
        parser.add_argument(
            "--folder", required=True, help="folder of delivered text files"
        )
    else:
        parser.add_argument(
            "--data", help="folder that holds each table as <name>.parquet"
        )
        parser.add_argument(
            "--table", help="another Parquet location for a table", **kwargs
        )
        parser.add_argument(
            "--catalog", help="a table's name in the Spark catalog", **kwargs
        )
        parser.add_argument(
            "--files", help=f"text files for {', '.join(TEXT_READERS)}", **kwargs
        )
        parser.add_argument(
            "--quoted", action="store_true", help="the text files use quotes"
        )
        parser.add_argument(
            "--multi-line", action="store_true", help="quotes can span lines"
        )
    parser.add_argument(
        "--output", required=True, help="folder in which to write the results"
    )
    if not _has_parameter(job, "output"):
        parser.add_argument(
            "--format", default="parquet", choices=["parquet", "csv", "json"]
        )
    parser.add_argument(
        "--show", type=int, default=0, metavar="N", help="print N result rows"
    )
    parser.add_argument("--conf", help="a Spark setting", **kwargs)


def _get_job_options(job: Callable) -> list[inspect.Parameter]:
    parameters = inspect.signature(job).parameters.values()
    return [
        parameter
        for parameter in parameters
        if parameter.kind is parameter.KEYWORD_ONLY
    ]


def _has_parameter(job: Callable, name: str) -> bool:
    return name in inspect.signature(job).parameters
