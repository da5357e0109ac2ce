"""CLI for the corpus jobs. Each job writes one Parquet table and then cleans up its intermediate data."""

import argparse
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from storepulse.llm import fixity, queries
from storepulse.session import build_session
from storepulse.sources.files import resolve_hadoop_path
from storepulse.sources.scratch import releasing_intermediates

TableJob = Callable[[SparkSession, str], DataFrame]

TABLE_JOBS = (
    queries.balanced_shards,
    queries.quality_scores,
    queries.toxicity_scores,
    queries.simhash_groups,
    queries.personal_data_spans,
    queries.source_mix,
    queries.sentencepiece_digests,
    queries.hashed_neighbours,
    queries.exact_top_scores,
)
EXIT_CORRUPTION_FOUND = 3


def main(argv: Sequence[str] | None = None) -> int:
    """Run the requested job. The exit status is ``EXIT_CORRUPTION_FOUND`` if an audit has findings."""
    parser = argparse.ArgumentParser(
        prog="storepulse.llm", description="Prepare a text corpus for training."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job in TABLE_JOBS:
        _add_table_job_arguments(
            subparsers.add_parser(job.__name__, help=_get_job_summary(job)), job
        )
    audit_parser = subparsers.add_parser(
        "audit", help="Locate the damage in replicas of a WARC archive."
    )
    audit_parser.add_argument("trusted", help="folder of the replica that wins a tie")
    audit_parser.add_argument("others", nargs="+", help="folders of the other replicas")
    _add_output_argument(audit_parser)
    audit_parser.set_defaults(action=_audit)
    return _run(parser, argv)


def run_single_job(
    job: TableJob, argv: Sequence[str] | None = None, **options: str
) -> int:
    """Run the CLI for a single-job script. ``options`` maps the job's keyword arguments to their help text."""
    parser = argparse.ArgumentParser(description=_get_job_summary(job))
    _add_table_job_arguments(parser, job, **options)
    return _run(parser, argv)


def _get_job_summary(job: TableJob) -> str:
    return inspect.getdoc(job).splitlines()[0]


def _add_table_job_arguments(
    parser: argparse.ArgumentParser, job: TableJob, **options: str
) -> None:
    parser.add_argument(
        "--tables",
        required=True,
        help="folder with the input tables, each as <name>.parquet",
    )
    _add_output_argument(parser)
    for name, help_text in options.items():
        parser.add_argument(f"--{name.replace('_', '-')}", help=help_text)
    parser.set_defaults(action=_write_table, job=job, options=list(options))


def _add_output_argument(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--out", required=True, help="a new folder for the result")


def _run(parser: argparse.ArgumentParser, argv: Sequence[str] | None) -> int:
    args = parser.parse_args(argv)
    spark = build_session()
    # Fail fast: Spark also rejects an existing output path, but only after the job's expensive steps.
    if _path_exists(spark, args.out):
        raise SystemExit(f"{args.out} exists already")
    with releasing_intermediates(spark):
        return args.action(spark, args)


def _write_table(spark: SparkSession, given: argparse.Namespace) -> int:
    options = {name: getattr(given, name) for name in given.options}
    given.job(spark, given.tables, **options).write.parquet(given.out)
    return 0


def _audit(spark: SparkSession, given: argparse.Namespace) -> int:
    replicas = {folder: folder for folder in (given.trusted, *given.others)}
    # Mistyped paths would compare as identical replicas and wrongly pass the audit.
    if missing := [folder for folder in replicas if not _path_exists(spark, folder)]:
        raise SystemExit(f"no such folder: {', '.join(missing)}")
    fixity.audit_replicas(spark, replicas).write.parquet(given.out)
    return 0 if spark.read.parquet(given.out).isEmpty() else EXIT_CORRUPTION_FOUND


def _path_exists(spark: SparkSession, folder: str) -> bool:
    file_system, path = resolve_hadoop_path(spark, folder)
    return file_system.exists(path)
