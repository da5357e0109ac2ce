"""Parse raw JSON lines and separate valid records from blank and invalid lines."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storepulse.functions.json_fields import all_fields, string_field
from storepulse.functions.text import strip
from storepulse.sources.files import repartition_small_scan


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse ``(seq, line_text)`` rows as strict JSON, once per line.

    Adds the stripped ``json_text``, its ``status`` (``record``, ``blank``, ``not_object`` or
    ``malformed``) and, for records, the variant column ``parsed`` that ``json_fields`` reads from.

    Duplicate keys keep their last value. Spark only supports this through a session setting, so this
    function enables ``spark.sql.variant.allowDuplicateKeys``.
    """
    lines.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    text = F.col("json_text")
    # Spark stops parsing after the first value and would accept concatenated records. To detect them,
    # parse the line as ``[line, sentinel]``: the sentinel is the second element only if the line has
    # exactly one value. Using the line's own hash prevents the input from spoofing the sentinel.
    sentinel = F.xxhash64(text)
    wrapped = F.try_parse_json(
        F.concat(F.lit("["), text, F.lit(","), sentinel.cast("string"), F.lit("]"))
    )
    is_single_value = F.try_variant_get("framed", "$[1]", "bigint").eqNullSafe(sentinel)
    status = (
        F.when(text == "", "blank")
        .when(~is_single_value, "malformed")
        .when(text.startswith("{"), "record")
        .otherwise("not_object")
    )
    return (
        repartition_small_scan(lines)
        .withColumn("json_text", strip(F.col("line_text")))
        # The explode blocks predicate pushdown, so downstream filters don't parse the line again.
        .withColumn("framed", F.explode(F.array(wrapped)))
        .withColumn("status", status)
        .withColumn("parsed", F.when(is_record(), F.col("framed")))
        .drop("framed")
    )


def is_record() -> Column:
    """Check whether a parsed line is exactly one JSON object."""
    return F.col("status") == "record"


def is_rejected() -> Column:
    """Check whether a parsed line is malformed or contains a non-object JSON value."""
    return F.col("status").isin("malformed", "not_object")


def records(lines: DataFrame) -> DataFrame:
    """Parse the lines and return only the valid records."""
    return parse_lines(lines).filter(is_record())


def select_records_and_rejects(lines: DataFrame, fields: list[Column]) -> DataFrame:
    """Select each line's ``seq`` and ``status``, plus ``fields`` for records and the raw text for rejected lines."""
    rejected_text = F.when(is_rejected(), F.col("line_text"))
    return parse_lines(lines).select(
        "seq", "status", *fields, rejected_text.alias("line_text")
    )


def record_summary_columns() -> list[Column]:
    """Return the columns that summarize a record: its key count and app ID."""
    return [
        F.when(is_record(), F.size(all_fields())).alias("key_count"),
        string_field("appId").alias("appId"),
    ]
