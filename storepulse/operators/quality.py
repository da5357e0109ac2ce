"""Data quality reports and the impact of data issues on KPIs."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storepulse.functions.json_fields import (
    all_fields,
    float_field,
    integer_field,
    is_missing,
    json_type,
    time_field,
)
from storepulse.functions.numbers import percent
from storepulse.functions.ratings import score_sum
from storepulse.functions.text import empty_as_null, folded
from storepulse.functions.times import parse_time
from storepulse.sources.scratch import materialize_with_metrics

FieldReaders = Mapping[str, Callable[[str], Column]]

TYPED_APP_FIELDS: FieldReaders = {
    "score": float_field,
    "ratings": integer_field,
    "installs": integer_field,
    "price": float_field,
}
TYPED_REVIEW_FIELDS: FieldReaders = {
    "score": integer_field,
    "thumbsUpCount": integer_field,
    "at": lambda key: parse_time(time_field(key)),
}


def profile_fields(records: DataFrame) -> DataFrame:
    """Return the frequency and first occurrence of each JSON type, or ``absent``, per top-level field.

    Records are first aggregated by schema. Absent counts are derived by subtraction, which avoids
    a cross join between the records and the set of all fields.
    """
    field_types = F.transform_values(all_fields(), lambda _, value: json_type(value))
    schemas, metrics = materialize_with_metrics(
        records.groupBy(F.map_entries(field_types).alias("shape")).agg(
            F.count("*").alias("records"), F.min("seq").alias("first_seq")
        ),
        records=F.sum("records"),
        first_seq=F.min("first_seq"),
        first_fields=F.min_by("shape.key", "first_seq"),
    )
    present = (
        schemas.select(
            F.inline("shape").alias("field", "json_type"), "records", "first_seq"
        )
        .groupBy("field", "json_type")
        .agg(F.sum("records").alias("records"), F.min("first_seq").alias("first_seq"))
    )
    # Only the first record's fields need a lookup. Every other field is first absent in that record.
    first_fields = F.lit(list(metrics["first_fields"] or [])).cast("array<string>")
    first_absences = (
        schemas.select(
            F.explode(F.array_except(first_fields, "shape.key")).alias("field"),
            "first_seq",
        )
        .groupBy("field")
        .agg(F.min("first_seq").alias("first_seq"))
    )
    total_records = F.lit(metrics["records"]).cast("bigint")
    absent = (
        present.groupBy("field")
        .agg((total_records - F.sum("records")).alias("records"))
        .filter(F.col("records") > 0)
        .join(first_absences, "field", "left")
        .withColumns(
            {
                "json_type": F.lit("absent"),
                "first_seq": F.coalesce("first_seq", F.lit(metrics["first_seq"])),
            }
        )
    )
    return present.unionByName(absent).select(
        "field",
        "json_type",
        "records",
        percent("records", total_records).alias("pct"),
        "first_seq",
    )


def count_cleaning_losses(records: DataFrame, readers: FieldReaders) -> DataFrame:
    """Count the values per field that are ``missing``, ``parsed`` or ``lost`` (present but unparseable)."""
    outcomes = records.select(
        "seq",
        *(
            F.when(is_missing(field), "missing")
            .when(read(field).isNotNull(), "parsed")
            .otherwise("lost")
            .alias(field)
            for field, read in readers.items()
        ),
    )
    field_stats = (
        F.struct(
            F.lit(field).alias("field"),
            F.count("*").alias("records"),
            *(
                F.count_if(F.col(field) == outcome).alias(outcome)
                for outcome in ("missing", "parsed", "lost")
            ),
            F.min(F.when(F.col(field) == "lost", F.col("seq"))).alias("first_lost_seq"),
        )
        for field in readers
    )
    return outcomes.agg(F.array(*field_stats).alias("tallies")).select(
        F.inline("tallies")
    )


def orphan_app_ids(reviews: DataFrame, listings: DataFrame) -> DataFrame:
    """Return reviewed app IDs with no listing, suggesting a listed ID that differs only in case or padding."""
    normalized_id = empty_as_null(folded(F.col("app_id")))
    listing_counts = (
        listings.filter(F.isnotnull("app_id"))
        .groupBy("app_id")
        .agg(F.count("*").alias("listings"))
    )
    suggestions = listing_counts.groupBy(normalized_id.alias("spelling")).agg(
        F.min_by("app_id", F.struct(-F.col("listings"), "app_id")).alias(
            "suggested_app_id"
        )
    )
    return (
        reviews.groupBy("app_id")
        .agg(F.count("*").alias("reviews_count"), F.min("seq").alias("first_seq"))
        .join(listing_counts, "app_id", "left_anti")
        .join(suggestions, normalized_id == F.col("spelling"), "left")
        .drop("spelling")
    )


def duplicate_kpi_impact(reviews: DataFrame) -> DataFrame:
    """Compare each app's review count and rating before and after deduplicating to the latest review version."""
    by_review = reviews.groupBy("app_id", "review_id").agg(
        F.count("*").alias("rows"),
        score_sum().alias("score_sum"),
        F.max_by(F.coalesce("score", F.lit(0)), F.struct("collected_at", "seq")).alias(
            "current_score"
        ),
    )
    # Rows with a null review ID are not duplicates of each other, so all of them count as current.
    has_review_id = F.isnotnull("review_id")
    row_count = F.sum("rows")
    current_count = F.sum(F.when(has_review_id, 1).otherwise(F.col("rows")))
    current_sum = F.sum(
        F.when(has_review_id, F.col("current_score")).otherwise(F.col("score_sum"))
    )
    return by_review.groupBy("app_id").agg(
        row_count.alias("reviews_count"),
        current_count.alias("current_reviews"),
        percent(row_count - current_count, row_count).alias("duplicate_pct"),
        (F.sum("score_sum") / row_count).alias("avg_rating"),
        (current_sum / current_count).alias("current_avg_rating"),
    )


def compare_with_export(table: DataFrame, exported: DataFrame) -> DataFrame:
    """Reconcile a table with its text export: count each distinct row in both and flag mismatches in ``differs``."""
    as_strings = table.select(
        *(F.col(name).cast("string") for name in table.columns),
        F.lit(True).alias("in_table"),
    )
    n_table = F.count_if("in_table")
    n_export = F.count_if(~F.col("in_table"))
    return (
        as_strings.union(exported.select(*table.columns, F.lit(False)))
        .groupBy(*table.columns)
        .agg(
            n_table.alias("table_copies"),
            n_export.alias("csv_copies"),
            (n_table != n_export).alias("differs"),
        )
    )
