"""Apply a corpus operator to the documents or pages of a folder, and store its result."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from cohortloom.llm import queries
from cohortloom.session import build_session

JOBS = (
    queries.page_texts,
    queries.archived_pages,
    queries.quality_report,
    queries.near_duplicate_report,
    queries.repeated_string_report,
    queries.repeated_passage_report,
    queries.source_mix,
    queries.packed_pieces,
    queries.stored_token_ids,
)


def build_parser() -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(prog="cohortloom.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        subparser = subparsers.add_parser(
            job.__name__, help=inspect.getdoc(job), description=inspect.getdoc(job)
        )
        subparser.add_argument(
            "--source",
            required=True,
            help="the folder of documents.parquet or pages.parquet",
        )
        subparser.add_argument(
            "--output",
            required=True,
            help="a new folder for the table 'result' and any 'files'",
        )
        subparser.add_argument(
            "--master", help="the Spark master, unless spark-submit names it"
        )
        subparser.set_defaults(job=job)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected job. An existing result in the output directory is never overwritten."""
    args = build_parser().parse_args(argv)
    writes_files = "output" in inspect.signature(args.job).parameters
    job_kwargs = {"output": f"{args.output}/files"} if writes_files else {}
    result_df = args.job(build_session(args.master), args.source, **job_kwargs)
    result_df.write.parquet(f"{args.output}/result")


if __name__ == "__main__":
    main()
