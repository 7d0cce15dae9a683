"""``python -m staylens.llm JOB --input FOLDER [--output FOLDER]``"""

import argparse
import inspect
from collections.abc import Sequence

from staylens.errors import StaylensError
from staylens.llm.jobs import JOBS
from staylens.session import build_session
from staylens.sources import sinks


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="staylens.llm", description="Prepare training data."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in JOBS.items():
        subparser = subparsers.add_parser(
            name, help=inspect.getdoc(job).replace("``", "")
        )
        subparser.add_argument(
            "--input", metavar="FOLDER", required=True, help="the input tables"
        )
        subparser.add_argument(
            "--output", metavar="FOLDER", help="a new folder; else rows are shown"
        )
    args = parser.parse_args(argv)
    job, output = JOBS[args.job], args.output

    spark = build_session(f"staylens {args.job}")
    writes_files = output and "output" in inspect.signature(job).parameters
    try:
        sinks.require_new_path(spark, output)
        result = job(spark, args.input, *([f"{output}/files"] if writes_files else []))
    except StaylensError as error:
        parser.exit(1, f"staylens: {error}\n")
    if output:
        sinks.write_table(result, f"{output}/result")
    else:
        result.show(truncate=60)


if __name__ == "__main__":
    main()
