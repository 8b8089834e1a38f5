"""Run a job from the command line, or list the jobs."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Sequence

from cohortloom.jobs import JOBS
from cohortloom.session import build_session
from cohortloom.sources.store import Store


def parse_option(text: str) -> tuple[str, object]:
    """Parse a ``name=value`` option, decoding the value as JSON and falling back to the raw string."""
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(prog="cohortloom", description=__doc__)
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        job_doc = inspect.getdoc(job)
        command = subparsers.add_parser(
            name, help=job_doc.splitlines()[0].replace("%", "%%"), description=job_doc
        )
        command.add_argument(
            "--source", required=True, help="the folder of the input tables"
        )
        command.add_argument(
            "--output",
            help="the folder for stored tables; the result goes to results/JOB in it",
        )
        command.add_argument(
            "--set",
            action="append",
            default=[],
            type=parse_option,
            metavar="NAME=VALUE",
            help="a setting of the job",
        )
        command.add_argument(
            "--master", help="the Spark master, unless spark-submit names it"
        )
        command.add_argument(
            "--show",
            type=int,
            default=20,
            metavar="ROWS",
            help="how many result rows to print",
        )
        command.add_argument(
            "--verbose",
            action="store_true",
            help="report each table as it is written or reused",
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the requested job, write its result if an output folder is given, and print the first rows."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("cohortloom").setLevel(
        logging.INFO if args.verbose else logging.WARNING
    )

    spark = build_session(args.master)
    job = JOBS[args.job]
    options = dict(args.set)
    if "output" in inspect.signature(job).parameters:
        options["output"] = args.output
    result = job(spark, args.source, **options)
    if args.output:
        result = Store(spark, args.output).write(f"results/{args.job}", result)
    result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
