"""CSV import and export. Quotes are escaped by doubling, whitespace is preserved and nulls are empty cells.

Spark's built-in reader applies one header to every file by position. These readers resolve columns
by name against each row's own header, so a folder or table can contain any number of layouts.
"""

import csv
import io
from collections.abc import Sequence
from functools import reduce
from itertools import starmap
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from storepulse.functions.text import empty_as_null
from storepulse.sources.files import (
    MAX_LISTING_BYTES,
    to_literal_path,
    create_overwrite_writer,
    with_file_order,
)
from storepulse.sources.scratch import materialize_with_metrics

DIALECT_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

_CELL_PATTERN = r',("(?:[^"]++|"")*+"(?=,|\z)|[^,]*+)'
_LISTING_ROW_BYTES = 64


def write_csv(df: DataFrame, path: str, partition_by: str | None = None) -> None:
    """Overwrite the CSV files at ``path``. Each file has a header, and file names sort in row order."""
    create_overwrite_writer(df, path, partition_by).options(
        header="true", emptyValue="", **DIALECT_OPTIONS
    ).csv(path)


def read_typed_csv(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read ``write_csv`` output with the given schema, failing on a header or type mismatch."""
    reader = spark.read.schema(schema).options(
        header="true", multiLine="true", **DIALECT_OPTIONS
    )
    return reader.csv(path, enforceSchema=False, mode="FAILFAST")


def read_csv_by_header(
    spark: SparkSession,
    path: str,
    required_columns: Sequence[str],
    ordered: bool = False,
) -> DataFrame:
    """Read CSV files as string columns, using each file's own header.

    Any ``required_columns`` missing from a file are null in its rows. All other columns are stored
    by name in the ``extra_columns`` map. If ``ordered`` is set, a leading ``seq`` column gives the
    record order.
    """
    lines = spark.read.text(path, lineSep="\n")
    layouts = _detect_layouts(lines, path)
    reader = spark.read.schema(
        ", ".join(f"cell_{index} string" for index in range(layouts.most_cells))
    )

    def read_cells(line_sep: str, paths: list[str]) -> DataFrame:
        # Set lineSep explicitly: auto-detection would also normalize line endings inside quoted cells.
        scan = reader.options(
            header="true", multiLine="true", lineSep=line_sep, **DIALECT_OPTIONS
        ).csv(paths)
        cells = scan.select(
            F.array(*scan.columns).alias("cells"), "_metadata.file_path"
        )
        return with_file_order(cells, lines.inputFiles()) if ordered else cells

    rows = reduce(
        DataFrame.union, starmap(read_cells, layouts.paths_by_line_end.items())
    )
    if isinstance(layouts.headers, str):
        # Literal column names let the optimizer resolve each column's index and prune unused cells.
        column_names = next(csv.reader(io.StringIO(layouts.headers, newline="")), [])
        rows = rows.withColumn("names", _string_array_literal(column_names))
    else:
        rows = rows.join(layouts.headers, "file_path")
    return rows.select(*["seq"] * ordered, *_columns_by_header(required_columns))


def split_csv_records(records: DataFrame, required_columns: Sequence[str]) -> DataFrame:
    """Parse ``(seq, header_line, record_text)`` rows into ``seq`` and the columns of ``read_csv_by_header``."""
    parsed = F.struct(
        _parse_cells(F.col("header_line")).alias("names"),
        _parse_cells(F.col("record_text")).alias("cells"),
    )
    # The inline generator prevents the optimizer from re-parsing the record for each column.
    return records.select("seq", F.inline(F.array(parsed))).select(
        "seq", *_columns_by_header(required_columns)
    )


class _Layouts(NamedTuple):
    """CSV layouts. ``headers`` holds column ``names`` per ``file_path``, or the header line if all files share one."""

    headers: DataFrame | str
    most_cells: int
    paths_by_line_end: dict[str, list[str]]

    @classmethod
    def single(cls, header: str, path: str) -> "_Layouts":
        return cls(
            header,
            header.count(",") + 1,
            {"\r\n" if header.endswith("\r") else "\n": [path]},
        )


def _detect_layouts(lines: DataFrame, path: str) -> _Layouts:
    first_split_lines = lines.filter(
        (F.col("_metadata.file_block_start") == 0) & ~F.col("value").isin("", "\r")
    ).select(
        "value", "_metadata.file_path", F.monotonically_increasing_id().alias("place")
    )
    if len(lines.inputFiles()) <= 1:
        return _Layouts.single(
            "".join(row.value for row in first_split_lines.head(1)), path
        )
    has_crlf = F.col("header").endswith("\r")
    header_lines, metrics = materialize_with_metrics(
        first_split_lines.groupBy("file_path").agg(
            F.min_by("value", "place").alias("header")
        ),
        least=F.min("header"),
        greatest=F.max("header"),
        most_cells=F.max(F.size(F.split("header", ","))),
        any_crlf=F.bool_or(has_crlf),
        all_crlf=F.bool_and(has_crlf),
        bytes=F.sum(
            F.octet_length("file_path")
            + 3 * F.octet_length("header")
            + _LISTING_ROW_BYTES
        ),
    )
    if metrics["least"] == metrics["greatest"]:
        return _Layouts.single(metrics["least"] or "", path)

    paths_by_line_sep = {"\r\n" if metrics["all_crlf"] else "\n": [path]}
    if metrics["any_crlf"] != metrics["all_crlf"]:
        # A scan supports only one line separator, so CRLF and LF files need separate scans.
        paths_by_line_sep = {
            line_sep: [
                to_literal_path(url)
                for (url,) in header_lines.filter(condition)
                .select("file_path")
                .collect()
            ]
            for line_sep, condition in (("\r\n", has_crlf), ("\n", ~has_crlf))
        }
    headers = header_lines.select(
        "file_path", _parse_cells(F.rtrim("header", F.lit("\r"))).alias("names")
    )
    headers = F.broadcast(headers) if metrics["bytes"] <= MAX_LISTING_BYTES else headers
    return _Layouts(headers, metrics["most_cells"], paths_by_line_sep)


def _string_array_literal(values: Sequence[str]) -> Column:
    return F.lit(list(values)).cast("array<string>")


def _parse_cells(record: Column) -> Column:
    """Split a CSV record into an array of unquoted cell values."""

    def unquote(cell: Column) -> Column:
        unescaped = F.replace(
            cell.substr(F.lit(2), F.length(cell) - 2), F.lit('""'), F.lit('"')
        )
        return F.when(cell.startswith('"') & cell.endswith('"'), unescaped).otherwise(
            cell
        )

    return F.transform(
        F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(_CELL_PATTERN), 1),
        unquote,
    )


def _columns_by_header(required_columns: Sequence[str]) -> list[Column]:
    """Build columns from the ``names`` and ``cells`` arrays. Duplicate names resolve to the first occurrence."""

    def get_cell(name: Column) -> Column:
        return empty_as_null(
            F.get("cells", F.array_position("names", name).cast("int") - 1)
        )

    extra_names = F.array_except("names", _string_array_literal(required_columns))
    extra_columns = F.map_from_arrays(
        extra_names, F.transform(extra_names, get_cell)
    ).alias("extra_columns")
    return [
        *(get_cell(F.lit(name)).alias(name) for name in required_columns),
        extra_columns,
    ]
