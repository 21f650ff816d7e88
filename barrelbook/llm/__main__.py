"""Command-line entry point: ``python -m barrelbook.llm JOB DATA_DIR RESULT``."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from barrelbook.llm import jobs
from barrelbook.session import build_session

JOBS = (
    jobs.toxicity_scores,
    jobs.quality_scores,
    jobs.document_languages,
    jobs.benchmark_overlap,
    jobs.secret_findings,
    jobs.near_duplicate_groups,
    jobs.document_fingerprints,
    jobs.url_verdicts,
    jobs.token_round_trip,
    jobs.training_shards,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected job and write its result as Parquet."""
    parser = argparse.ArgumentParser(
        prog="barrelbook.llm", description="Prepare a text corpus for training."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        subparser = subparsers.add_parser(job.__name__, help=inspect.getdoc(job))
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "data_dir", help="the folder with the documents and the other tables"
        )
        subparser.add_argument(
            "result", help="the new Parquet folder to write the result to"
        )
        if job is jobs.training_shards:
            subparser.add_argument(
                "output_dir", help="the new folder to write the shards to"
            )
    options = vars(parser.parse_args(argv))
    job = options.pop("job")
    result_path = options.pop("result")
    job(build_session(), **options).write.parquet(result_path)


if __name__ == "__main__":
    main()
