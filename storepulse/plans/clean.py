"""Stage 2, cleaning: parse raw lines into the typed apps and reviews tables.

Each table is written as Parquet with ``seq`` for downstream jobs, and as CSV for export. Input
rows are ``(seq, line_text)``, from a table or from ``sources.jsonl.read_lines``. Blank lines are
skipped and malformed lines are written to the rejects folder. With ``strict``, a malformed line
fails the run before any table is overwritten.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storepulse.operators.cleaning import (
    app_fields,
    app_names,
    has_text_id,
    review_fields,
    with_app_names,
)
from storepulse.operators.raw_lines import (
    is_record,
    is_rejected,
    record_summary_columns,
    select_records_and_rejects,
)
from storepulse.plans.folders import OutputFolder, RawFolder
from storepulse.plans.steps import run_concurrently
from storepulse.sources.csv_files import write_csv
from storepulse.sources.files import create_overwrite_writer
from storepulse.sources.jsonl import read_lines
from storepulse.sources.scratch import materialize_with_metrics, releasing_intermediates


class MalformedLinesError(ValueError):
    """Raised in strict mode when the input contains lines that are not JSON objects."""


class _ParsedLines(NamedTuple):
    lines: DataFrame
    line_count: int

    @property
    def records(self) -> DataFrame:
        return self.lines.filter(is_record()).drop("status")


def validate_lines(
    lines: DataFrame, name: str, out: OutputFolder, strict: bool = False
) -> DataFrame:
    """Write malformed lines to rejects and return each line's ``status``, plus ``key_count`` and ``appId`` for records."""
    return _parse(lines, record_summary_columns(), name, out, strict).lines


def clean_apps(app_lines: DataFrame, out: OutputFolder, strict: bool = False) -> None:
    """Parse raw app lines and overwrite the apps table."""
    with releasing_intermediates(app_lines.sparkSession):
        _publish(
            _parse(app_lines, app_fields(), "apps", out, strict).records, "apps", out
        )


def clean_reviews(
    review_lines: DataFrame,
    app_lines: DataFrame,
    out: OutputFolder,
    strict: bool = False,
) -> None:
    """Parse raw review lines, enrich them with app names and overwrite the reviews table."""
    with releasing_intermediates(app_lines.sparkSession):
        _, reviews = _parse_apps_and_reviews(app_lines, review_lines, out, strict)
        _publish(reviews, "reviews", out)


def clean(
    spark: SparkSession, raw: RawFolder, out: OutputFolder, strict: bool = False
) -> None:
    """Rebuild both clean tables from the raw files without modifying the input."""
    with releasing_intermediates(spark):
        apps, reviews = _parse_apps_and_reviews(
            read_lines(spark, raw.apps), read_lines(spark, raw.reviews), out, strict
        )
        run_concurrently(
            spark,
            lambda: _publish(apps, "apps", out),
            lambda: _publish(reviews, "reviews", out),
        )


def _parse(
    lines: DataFrame, fields: list[Column], name: str, out: OutputFolder, strict: bool
) -> _ParsedLines:
    """Parse lines and write rejects. Parsing is expensive, so the result is materialized once for all outputs."""
    parsed, counts = materialize_with_metrics(
        select_records_and_rejects(lines, fields),
        lines=F.count("*"),
        rejected=F.count_if(is_rejected()),
    )
    create_overwrite_writer(
        parsed.filter(is_rejected()).select("line_text"), out.rejects(name)
    ).text(out.rejects(name))
    if strict and counts["rejected"]:
        raise MalformedLinesError(
            f"{counts['rejected']} lines of {name} are not JSON objects; see {out.rejects(name)}"
        )
    return _ParsedLines(parsed.drop("line_text"), counts["lines"])


def _parse_apps_and_reviews(
    app_lines: DataFrame, review_lines: DataFrame, out: OutputFolder, strict: bool
) -> tuple[DataFrame, DataFrame]:
    apps, reviews = run_concurrently(
        app_lines.sparkSession,
        lambda: _parse(app_lines, [*app_fields(), has_text_id()], "apps", out, strict),
        lambda: _parse(review_lines, review_fields(), "reviews", out, strict),
    )
    enriched_reviews = with_app_names(
        reviews.records, app_names(apps.records), reviews.line_count
    )
    return apps.records.drop("has_text_id"), enriched_reviews


def _publish(df: DataFrame, name: str, out: OutputFolder) -> None:
    write_csv(out.write_table(df, name).drop("seq"), out.export(name))
