"""Command-line interface with one subcommand per job."""

import argparse
import inspect
import json
import sys
from collections.abc import Callable, Sequence
from dataclasses import asdict

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from storepulse import settings
from storepulse.models.review_models import HelpfulnessModel, LowRatingModel, StarsModel
from storepulse.plans import clean, publish, refresh, training
from storepulse.plans.folders import OutputFolder, RawFolder
from storepulse.plans.incremental_kpis import IncrementalAppKpis, IncrementalDailyKpis
from storepulse.plans.review_stores import CurrentReviews, MonthlyReviews
from storepulse.queries import all_queries
from storepulse.session import build_session
from storepulse.sources.jsonl import read_lines
from storepulse.sources.scratch import releasing_intermediates
from storepulse.sources.tables import (
    APP_LISTINGS,
    APP_REVIEWS,
    FILES_PER_BATCH,
    REVIEW_PAGES,
)
from storepulse.streaming.alerts import LowRatingAlerts, ReviewBursts
from storepulse.streaming.chained import land_and_clean
from storepulse.streaming.collection import AppCatalog, CrawlState, ReviewLanding
from storepulse.streaming.kpis import DailyKpis, VolumeLeaderboard
from storepulse.streaming.reviews import (
    CleanJsonlReviews,
    CleanReviews,
    DistinctReviews,
)

STREAMING_JOBS = {
    job.name: job
    for job in (
        ReviewLanding,
        CrawlState,
        AppCatalog,
        CleanReviews,
        CleanJsonlReviews,
        DistinctReviews,
        DailyKpis,
        VolumeLeaderboard,
        LowRatingAlerts,
        ReviewBursts,
    )
}
MODELS = {model.name: model for model in (LowRatingModel, StarsModel, HelpfulnessModel)}


def _positive_int(text: str) -> int:
    if not text.isdecimal() or int(text) == 0:
        raise argparse.ArgumentTypeError(
            f"expected a whole number above 0, got {text!r}"
        )
    return int(text)


def _optional_type(convert: Callable[[str], object]) -> Callable[[str], object]:
    return lambda text: None if text == "none" else convert(text)


OPTIONS = {
    "--tables": {
        "required": True,
        "help": "folder with the input tables, each as <name>.parquet",
    },
    "--raw": {"required": True, "help": "folder with apps.jsonl and reviews.jsonl"},
    "--out": {"required": True, "help": "folder for the results"},
    "--reviews": {"required": True, "help": "Parquet files of stored reviews"},
    "--pages": {"required": True, "help": "Parquet files of review pages"},
    "--load-id": {
        "required": True,
        "help": "a name for this load, the same when it is delivered again",
    },
    "--max-hits": {
        "type": _positive_int,
        "default": settings.MAX_HITS,
        "help": "search hits to consider",
    },
    "--seed-app": {
        "type": _optional_type(str),
        "default": settings.SEED_APP_ID,
        "help": "app always collected, or none",
    },
    "--max-reviews": {
        "type": _optional_type(_positive_int),
        "default": settings.MAX_REVIEWS_PER_APP,
        "help": "per app, or none",
    },
    "--only-app": {"help": "collect just this app, without a search"},
    "--phrase": {"help": "collect only what the latest search for this phrase found"},
    "--by-phrase": {
        "action": "store_true",
        "help": "take each phrase's latest search instead of all searches",
    },
    "--strict": {
        "action": "store_true",
        "help": "fail on a line that is not a JSON object",
    },
    "--from-csv": {"help": "read review CSV files instead of the clean table in --out"},
    "--from-parquet": {
        "help": "read stored or clean reviews instead of the clean table in --out"
    },
    "--low-rating-max": {
        "type": int,
        "default": settings.LOW_RATING_MAX,
        "help": "highest score that is low",
    },
    "--top": {
        "type": _positive_int,
        "default": settings.LEADERBOARD_SIZE,
        "help": "apps per leaderboard",
    },
    "--start-from": {
        "help": "Parquet files of stored reviews with which to start the table afresh"
    },
    "--month": {"help": "replace only this month, as yyyy-MM"},
    "--input": {"required": True, "help": "folder in which files arrive"},
    "--every": {
        "help": "keep running at this interval, such as '1 minute', instead of catching up once"
    },
    "--files-per-batch": {
        "type": _positive_int,
        "default": FILES_PER_BATCH,
        "help": "most files to take in at a time",
    },
    "--raw-apps": {"help": "raw app JSONL that names the reviews of a cleaning stream"},
    "--listings": {
        "help": "Parquet files of listings that name the reviews, instead of --raw-apps"
    },
    "--model": {"required": True, "help": "folder of a saved model"},
    "stream": {"choices": STREAMING_JOBS},
    "kind": {"choices": MODELS},
    "query": {
        "choices": all_queries(),
        "metavar": "query",
        "help": "a name from 'storepulse queries'",
    },
}
_COLLECTION_OPTIONS = (
    *("--tables", "--raw", "--max-hits", "--seed-app", "--max-reviews"),
    *("--only-app", "--by-phrase", "--phrase"),
)
_STREAM_OPTIONS = (
    "--input",
    "--out",
    "--every",
    "--files-per-batch",
    "--raw-apps",
    "--listings",
)


def _build_collection_settings(args: argparse.Namespace) -> settings.CollectionSettings:
    return settings.CollectionSettings(
        args.max_hits,
        args.seed_app,
        args.max_reviews,
        args.only_app,
        args.by_phrase,
        args.phrase,
    )


def _collect(spark: SparkSession, args: argparse.Namespace) -> None:
    """Stage 1: write the raw files from searches, listings and review pages."""
    report = refresh.collect_from_tables(
        spark, args.tables, RawFolder(args.raw), _build_collection_settings(args)
    )
    print(json.dumps(asdict(report)))


def _validate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Count the valid, blank and malformed lines in the raw files, and quarantine the malformed ones."""
    raw, counts = RawFolder(args.raw), {}
    for name, path in (("apps", raw.apps), ("reviews", raw.reviews)):
        lines_df = clean.validate_lines(
            read_lines(spark, path), name, OutputFolder(args.out), args.strict
        )
        counts[name] = dict(lines_df.groupBy("status").count().collect())
    print(json.dumps(counts))


def _clean(spark: SparkSession, args: argparse.Namespace) -> None:
    """Stage 2: write the apps and reviews tables from the raw files."""
    clean.clean(spark, RawFolder(args.raw), OutputFolder(args.out), args.strict)


def _read_kpi_input(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    if args.from_csv and args.from_parquet:
        raise ValueError("give either --from-csv or --from-parquet")
    if args.from_csv:
        return publish.read_review_exports(spark, args.from_csv)
    return (
        spark.read.parquet(args.from_parquet)
        if args.from_parquet
        else OutputFolder(args.out).read_reviews(spark)
    )


def _write_kpis(spark: SparkSession, args: argparse.Namespace) -> None:
    """Stage 3: write the app and daily KPI tables."""
    publish.publish_kpis(
        _read_kpi_input(spark, args), OutputFolder(args.out), args.low_rating_max
    )


def _write_charts(spark: SparkSession, args: argparse.Namespace) -> None:
    """Stage 4: write the six chart datasets from the KPI tables."""
    publish.publish_charts(spark, OutputFolder(args.out), args.top)


def _rebuild(spark: SparkSession, args: argparse.Namespace) -> None:
    """Stages 2 and 3: rebuild the KPI tables from the raw files."""
    refresh.rebuild_kpis(
        spark, RawFolder(args.raw), OutputFolder(args.out), args.strict
    )


def _refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run all four stages in order."""
    raw = RawFolder(args.raw)
    out = OutputFolder(args.out)
    print(
        json.dumps(
            asdict(
                refresh.full_refresh(
                    spark, args.tables, raw, out, _build_collection_settings(args)
                )
            )
        )
    )


def _update_kpis(spark: SparkSession, args: argparse.Namespace) -> None:
    """Apply one load of reviews to the incremental KPI tables, and export them."""
    reviews_df = APP_REVIEWS.read_files(spark, args.reviews)
    out = OutputFolder(args.out)
    app_kpis = IncrementalAppKpis(spark, args.out)
    daily_kpis = IncrementalDailyKpis(spark, args.out)
    app_kpis.apply(reviews_df, args.load_id)
    daily_kpis.apply(reviews_df, args.load_id)
    publish.export_app_kpis(app_kpis.read(), out)
    publish.export_daily_kpis(daily_kpis.read(), out)


def _merge_reviews(spark: SparkSession, args: argparse.Namespace) -> None:
    """Upsert fetched pages into the current reviews table, which has one row per review."""
    store = CurrentReviews(spark, args.out)
    if args.start_from:
        store.start_from(
            APP_REVIEWS.read_files(spark, args.start_from), f"{args.load_id}.start"
        )
    store.merge(REVIEW_PAGES.read_files(spark, args.pages), args.load_id)


def _write_monthly_partitions(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write reviews partitioned by review month."""
    store = MonthlyReviews(spark, args.out)
    reviews_df = APP_REVIEWS.read_files(spark, args.reviews)
    if args.month:
        store.replace_month(reviews_df, args.month)
    else:
        store.write(reviews_df)


def _read_app_name_sources(
    spark: SparkSession, args: argparse.Namespace
) -> dict[str, DataFrame]:
    if args.raw_apps:
        return {"app_lines": read_lines(spark, args.raw_apps)}
    return (
        {"listings": APP_LISTINGS.read_files(spark, args.listings)}
        if args.listings
        else {}
    )


def _run_stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a streaming job, resuming from its checkpoint in --out."""
    job_cls = STREAMING_JOBS[args.stream]
    job = job_cls(
        spark,
        args.out,
        **(
            _read_app_name_sources(spark, args)
            if issubclass(job_cls, CleanReviews)
            else {}
        ),
    )
    job.start(
        job.follow(args.input, args.files_per_batch), args.every
    ).awaitTermination()


def _land_and_clean(spark: SparkSession, args: argparse.Namespace) -> None:
    """Land incoming review pages in --raw, and clean them into --out as they arrive."""
    pages_df = REVIEW_PAGES.stream_files(spark, args.input, args.files_per_batch)
    cleaning_job = CleanJsonlReviews(
        spark, args.out, **_read_app_name_sources(spark, args)
    )
    land_and_clean(pages_df, RawFolder(args.raw), cleaning_job, args.every)


def _train(spark: SparkSession, args: argparse.Namespace) -> None:
    """Train and save a review model, and report its evaluation metrics on recent reviews."""
    run = training.train(
        MODELS[args.kind], APP_REVIEWS.read_files(spark, args.reviews), args.out
    )
    print(json.dumps({"model": f"{run.path}/model", **run.quality}))


def _score(spark: SparkSession, args: argparse.Namespace) -> None:
    """Score reviews with a saved model."""
    scored_df = (
        MODELS[args.kind]
        .load(args.model)
        .score(APP_REVIEWS.read_files(spark, args.reviews))
    )
    OutputFolder(args.out).write_table(
        scored_df.select("seq", "actual", "predicted"), f"{args.kind}_scores"
    )


def _run_query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a named query and write its result to <out>/<query>.parquet."""
    OutputFolder(args.out).write_table(
        all_queries()[args.query](spark, args.tables), args.query
    )


COMMANDS = {
    "collect": (_collect, _COLLECTION_OPTIONS),
    "validate": (_validate, ("--raw", "--out", "--strict")),
    "clean": (_clean, ("--raw", "--out", "--strict")),
    "kpis": (
        _write_kpis,
        ("--out", "--from-csv", "--from-parquet", "--low-rating-max"),
    ),
    "charts": (_write_charts, ("--out", "--top")),
    "rebuild": (_rebuild, ("--raw", "--out", "--strict")),
    "refresh": (_refresh, (*_COLLECTION_OPTIONS, "--out")),
    "update-kpis": (_update_kpis, ("--reviews", "--load-id", "--out")),
    "merge-reviews": (
        _merge_reviews,
        ("--pages", "--load-id", "--out", "--start-from"),
    ),
    "store-by-month": (_write_monthly_partitions, ("--reviews", "--out", "--month")),
    "stream": (_run_stream, ("stream", *_STREAM_OPTIONS)),
    "land-and-clean": (_land_and_clean, ("--raw", *_STREAM_OPTIONS)),
    "train": (_train, ("kind", "--reviews", "--out")),
    "score": (_score, ("kind", "--model", "--reviews", "--out")),
    "query": (_run_query, ("query", "--tables", "--out")),
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for all subcommands."""
    parser = argparse.ArgumentParser(
        prog="storepulse", description="App-store review analytics on Spark."
    )
    parser.add_argument(
        "--master", help="Spark master; leave it out under spark-submit"
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, (handler, options) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for option in options:
            subparser.add_argument(option, **OPTIONS[option])
    subparsers.add_parser("queries", help="List the named queries.")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one subcommand and return the exit status."""
    args = build_parser().parse_args(argv)
    if args.command == "queries":
        for name, query in sorted(all_queries().items()):
            print(f"{name:30}{inspect.getdoc(query)}")
        return 0
    handler, _ = COMMANDS[args.command]
    try:
        spark = build_session(
            args.master,
            {key: value for key, _, value in (c.partition("=") for c in args.conf)},
        )
        with releasing_intermediates(spark):
            handler(spark, args)
    except (AnalysisException, FileExistsError, ValueError) as exc:
        print(f"storepulse {args.command}: {exc}", file=sys.stderr)
        return 1
    return 0
