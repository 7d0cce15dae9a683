"""The command line: ``python -m staylens [job] --input FOLDER [--output FOLDER] [options]``.

A job's options are its keyword parameters, and its help is its docstring.
"""

import argparse
import datetime
import inspect
import logging
import sys
import types
import typing
from collections.abc import Callable, Sequence
from decimal import Decimal, InvalidOperation

from staylens.catalog import JOBS, RESUMABLE_JOBS
from staylens.errors import StaylensError
from staylens.session import build_session
from staylens.sources import schemas, sinks
from staylens.sources.inputs import Inputs

DEFAULT_JOB = "city_count"


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job and return the exit status."""
    words = list(sys.argv[1:] if argv is None else argv)
    if words and words[0].startswith("-") and words[0] not in ("-h", "--help"):
        words.insert(0, DEFAULT_JOB)
    arguments = build_parser().parse_args(words)
    job = JOBS[arguments.job]

    logging.basicConfig(format="%(message)s")
    logging.getLogger("staylens").setLevel(logging.INFO)
    spark = build_session(f"staylens {arguments.job}", dict(arguments.conf))
    paths = dict(arguments.path)
    inputs = Inputs(
        spark, arguments.input, paths, arguments.strict_lines, arguments.sample
    )
    options = {
        option.name: getattr(arguments, option.name) for option in _get_job_options(job)
    }
    try:
        if job not in RESUMABLE_JOBS:
            sinks.require_new_path(spark, arguments.output)
        result = job(spark, inputs, arguments.output, **options)
    except StaylensError as error:
        print(f"staylens: {error}", file=sys.stderr)
        return 1
    if arguments.show or not arguments.output:
        result.show(arguments.show or 20, truncate=60)
    return 0


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="staylens",
        description=f"Analytics for short-term rental data. The default job is {DEFAULT_JOB}.",
    )
    commands = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in JOBS.items():
        description = inspect.getdoc(job).replace("``", "")
        summary = description.splitlines()[0]
        command = commands.add_parser(name, help=summary, description=description)
        _add_common_arguments(command)
        for option in _get_job_options(job):
            _add_option(command, option)
    return parser


def _add_common_arguments(command: argparse.ArgumentParser) -> None:
    pairs = {"type": _pair, "action": "append", "default": []}
    command.add_argument(
        "--input", metavar="FOLDER", help="the folder with the input tables"
    )
    command.add_argument(
        "--path",
        metavar="TABLE=PATH",
        help=f"the file or folder of one table: {', '.join(schemas.TABLE_SCHEMAS)}",
        **pairs,
    )
    command.add_argument(
        "--strict-lines",
        action="store_true",
        help="fail on a malformed line of a text table",
    )
    command.add_argument(
        "--sample",
        metavar="FRACTION",
        type=float,
        default=1.0,
        help="read this share of the rows",
    )
    command.add_argument(
        "--output", metavar="FOLDER", help="where to write; else rows are shown"
    )
    command.add_argument(
        "--show", metavar="ROWS", type=int, help="show this many result rows"
    )
    command.add_argument("--conf", metavar="KEY=VALUE", help="a Spark setting", **pairs)


def _get_job_options(job: Callable) -> list[inspect.Parameter]:
    parameters = inspect.signature(job).parameters.values()
    return [
        parameter
        for parameter in parameters
        if parameter.kind is parameter.KEYWORD_ONLY
    ]


def _add_option(command: argparse.ArgumentParser, option: inspect.Parameter) -> None:
    flag = "--" + option.name.replace("_", "-")
    if option.annotation is bool:
        command.add_argument(flag, action="store_true")
        return
    kinds = typing.get_args(option.annotation) or (option.annotation,)
    command.add_argument(
        flag,
        type=_make_value_parser(kinds[0], optional=types.NoneType in kinds),
        nargs="+" if typing.get_origin(option.annotation) is tuple else None,
        default=option.default,
        help="default: %(default)s",
    )


def _make_value_parser(kind: type, optional: bool) -> Callable[[str], object]:
    def read(word: str) -> object:
        if optional and word.lower() == "none":
            return None
        try:
            return (
                datetime.date.fromisoformat(word)
                if kind is datetime.date
                else kind(word)
            )
        except (ValueError, InvalidOperation):
            expected = "number" if kind in (float, Decimal) else kind.__name__
            raise argparse.ArgumentTypeError(
                f"{word!r} is not a valid {expected}"
            ) from None

    return read


def _pair(word: str) -> tuple[str, str]:
    name, separator, value = word.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{word!r} is not of the form NAME=VALUE")
    return name, value
