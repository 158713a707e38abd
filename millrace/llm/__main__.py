"""Run a corpus job over a data folder and write its report."""

import argparse
from collections.abc import Sequence

from millrace.llm import jobs
from millrace.session import build_session

JOBS = (
    jobs.token_counts,
    jobs.benchmark_contamination,
    jobs.formatted_conversations,
    jobs.url_verdicts,
    jobs.near_duplicate_groups,
    jobs.quality_scores,
    jobs.token_id_files,
    jobs.repeated_passage_removal,
    jobs.quality_rule_verdicts,
    jobs.source_mixture,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    parser = argparse.ArgumentParser(prog="python -m millrace.llm", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        command = commands.add_parser(job.__name__, help=job.__doc__)
        command.set_defaults(job=job)
        command.add_argument(
            "--data", required=True, help="folder with one <table>.parquet each"
        )
        command.add_argument(
            "--output", required=True, help="new folder for the report"
        )
        if job is jobs.token_id_files:
            command.add_argument(
                "--folder", required=True, help="new folder for the token files"
            )
    options = vars(parser.parse_args(argv))
    job, data_path, output_path = map(options.pop, ["job", "data", "output"])
    job(build_session(), data_path, **options).write.parquet(output_path)


if __name__ == "__main__":
    main()
