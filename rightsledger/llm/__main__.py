"""Run one corpus job over a folder of tables, and write its result as Parquet."""

import argparse
from collections.abc import Sequence

from rightsledger.llm import queries
from rightsledger.runtime import get_session, run_scope

JOBS = (
    queries.formatted_conversations,
    queries.line_dedup,
    queries.quality_rules,
    queries.best_fit_packing,
    queries.training_sequences,
    queries.source_mix,
    queries.exact_dedup,
    queries.token_counts,
    queries.substring_dedup,
    queries.secret_scan,
    queries.jaccard_join,
)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("python -m rightsledger.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job in JOBS:
        subparser = subparsers.add_parser(
            job.__name__, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        subparser.add_argument("folder", help="holds a <name>.parquet per table")
        subparser.add_argument("output", help="a folder that doesn't exist yet")
        if job is queries.secret_scan:
            subparser.add_argument(
                "--ledger-dir", help="reuse it to scan only what is new"
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(build_parser().parse_args(argv))
    job = options.pop("job")
    output_path = options.pop("output")
    spark = get_session()
    with run_scope(spark):
        job(spark, **options).write.parquet(output_path)


if __name__ == "__main__":
    main()
