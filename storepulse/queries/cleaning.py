"""Queries for parsing and cleaning raw data and reporting on data quality."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storepulse.functions.json_fields import float_field, integer_field, time_field
from storepulse.operators import cleaning, quality, reviews
from storepulse.operators.raw_lines import records
from storepulse.plans import clean
from storepulse.plans.folders import OutputFolder
from storepulse.plans.steps import run_concurrently
from storepulse.sources.csv_files import read_csv_by_header, split_csv_records
from storepulse.sources.scratch import scratch_path
from storepulse.sources.tables import (
    APP_LISTINGS,
    APP_REVIEWS,
    RAW_APPS,
    RAW_REVIEWS,
    REVIEW_CSV_RECORDS,
    InputTable,
)


def _union_source_reports(
    spark: SparkSession,
    tables_dir: str,
    report_fn: Callable[[str, DataFrame], DataFrame],
) -> DataFrame:
    """Apply ``report_fn`` to each raw table's name and lines, and union the results with a ``source`` column."""

    def build_report(table: InputTable) -> DataFrame:
        return report_fn(table.name, table.read(spark, tables_dir)).select(
            F.lit(table.name).alias("source"), "*"
        )

    apps_report, reviews_report = run_concurrently(
        spark, lambda: build_report(RAW_APPS), lambda: build_report(RAW_REVIEWS)
    )
    return apps_report.union(reviews_report)


def scan_jsonl(spark: SparkSession, tables_dir: str, strict: bool = False) -> DataFrame:
    """Classify raw lines as valid, blank or malformed, and quarantine the malformed ones."""
    out = OutputFolder(scratch_path(spark, "validated"))
    return _union_source_reports(
        spark,
        tables_dir,
        lambda source, lines: clean.validate_lines(lines, source, out, strict),
    )


def clean_apps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean the raw app lines and write the typed apps table and its CSV export."""
    out = OutputFolder(scratch_path(spark, "clean"))
    clean.clean_apps(RAW_APPS.read(spark, tables_dir), out)
    return out.read_apps(spark)


def clean_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean the raw review lines and write the typed reviews table and its CSV export."""
    out = OutputFolder(scratch_path(spark, "clean"))
    clean.clean_reviews(
        RAW_REVIEWS.read(spark, tables_dir), RAW_APPS.read(spark, tables_dir), out
    )
    return out.read_reviews(spark)


def clean_csv_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare each distinct cleaned review's row count in the table and the CSV export, and flag mismatches."""
    out = OutputFolder(scratch_path(spark, "clean"))
    clean.clean_reviews(
        RAW_REVIEWS.read(spark, tables_dir), RAW_APPS.read(spark, tables_dir), out
    )
    exported = read_csv_by_header(spark, out.export("reviews"), cleaning.REVIEW_COLUMNS)
    return quality.compare_with_export(out.read_reviews(spark).drop("seq"), exported)


def clean_integer_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse raw counts and review scores as 64-bit integers."""
    fields_by_source = {
        RAW_APPS.name: ["ratings", "installs"],
        RAW_REVIEWS.name: ["score", "thumbsUpCount"],
    }
    return _union_source_reports(
        spark,
        tables_dir,
        lambda source, lines: cleaning.cleaned_values(
            records(lines), fields_by_source[source], integer_field
        ),
    )


def clean_float_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse raw app scores and prices as doubles."""
    return cleaning.cleaned_values(
        records(RAW_APPS.read(spark, tables_dir)), ["score", "price"], float_field
    )


def normalize_timestamps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normalize raw review timestamps to a single string format."""
    return records(RAW_REVIEWS.read(spark, tables_dir)).select(
        "seq", time_field("at").alias("at")
    )


def app_name_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the lookup table of one title per app id, used to add app names to reviews."""
    return cleaning.raw_app_names(records(RAW_APPS.read(spark, tables_dir)))


def scan_reviews_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse review CSV records with mixed layouts into typed columns, matching by header name."""
    parsed = split_csv_records(
        REVIEW_CSV_RECORDS.read(spark, tables_dir),
        [*cleaning.REVIEW_COLUMNS, "appVersion"],
    )
    return reviews.prepare_reviews(parsed).select(
        "seq", *cleaning.REVIEW_COLUMNS, "at_dt", "appVersion"
    )


def prepare_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the base reviews table used by all KPIs."""
    prepared = reviews.prepare_reviews(APP_REVIEWS.read(spark, tables_dir))
    return prepared.select("seq", *cleaning.REVIEW_COLUMNS, "content_length", "at_dt")


def raw_field_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile the raw records by counting occurrences of each field and JSON type."""
    return _union_source_reports(
        spark, tables_dir, lambda _, lines: quality.profile_fields(records(lines))
    )


def cleaning_loss_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the values of each raw field that are parsed, missing or lost during cleaning."""
    parsers = {
        RAW_APPS.name: quality.TYPED_APP_FIELDS,
        RAW_REVIEWS.name: quality.TYPED_REVIEW_FIELDS,
    }
    return _union_source_reports(
        spark,
        tables_dir,
        lambda source, lines: quality.count_cleaning_losses(
            records(lines), parsers[source]
        ),
    )


def orphan_app_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find reviewed app ids that have no listing, and suggest the most likely listed id for each."""
    return quality.orphan_app_ids(
        APP_REVIEWS.read(spark, tables_dir), APP_LISTINGS.read(spark, tables_dir)
    )


def duplicate_kpi_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measure the impact of duplicate and superseded reviews on each app's review count and rating."""
    return quality.duplicate_kpi_impact(APP_REVIEWS.read(spark, tables_dir))
