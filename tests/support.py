"""Test helpers for building small tables and comparing results."""

import io
import math
import re
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager, redirect_stdout
from datetime import datetime, timedelta
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from hypothesis import Phase, settings
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from storepulse.sources.stored_table import StoredTable
from storepulse.sources.tables import APP_REVIEWS, InputTable

START = datetime(2024, 1, 1)

# Each example runs Spark jobs, so shrinking a failure would take many minutes.
SPARK_EXAMPLES = settings(
    deadline=None, derandomize=True, database=None, phases=[Phase.generate]
)


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring them on exit."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


class Stopped(Exception):
    """Raised to simulate a process crash."""


@contextmanager
def stop_after_write(label: str) -> Iterator[None]:
    """Raise ``Stopped`` right after the batch or load ``label`` completes its first stored-table write."""
    original_write = StoredTable._write

    def write_and_crash(table: StoredTable, *args) -> None:
        original_write(table, *args)
        if table.has(label):
            raise Stopped

    with patch.object(StoredTable, "_write", write_and_crash):
        yield


class StreamJobHarness:
    """Writes input files for a streaming job and restarts it from its checkpoint on each delivery."""

    def __init__(self, spark, tmp_path, kind, **settings):
        self.arrivals = tmp_path / "arrivals"
        self.arrivals.mkdir()
        self.job = lambda: kind(spark, str(tmp_path / "job"), **settings)
        self.stream = kind.source.stream_files(
            spark, str(self.arrivals), files_per_batch=1
        )

    def deliver(self, *tables, read=True):
        for table in tables:
            pq.write_table(
                table, self.arrivals / f"{len(list(self.arrivals.iterdir()))}.parquet"
            )
        self.job().start(self.stream).awaitTermination()
        return self.job().read() if read else None


def make_arrow_table(schema: str, rows: Iterable[dict]) -> pa.Table:
    """Build an Arrow table with the given DDL schema, filling missing fields with null."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(StructType.fromDDL(schema)))


def frame(spark: SparkSession, schema: str, rows: Iterable[dict | tuple]) -> DataFrame:
    """Create a DataFrame from dicts or tuples."""
    column_names = StructType.fromDDL(schema).names
    dict_rows = (
        row if isinstance(row, dict) else dict(zip(column_names, row, strict=True))
        for row in rows
    )
    return spark.createDataFrame(make_arrow_table(schema, dict_rows), schema)


def make_stored_reviews(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    """Create a reviews DataFrame whose default ``seq`` and ``collected_at`` values follow input order."""
    numbered_rows = (
        {"seq": seq, "collected_at": START + timedelta(seconds=seq), **row}
        for seq, row in enumerate(rows, start=1)
    )
    return frame(spark, APP_REVIEWS.schema, numbered_rows)


def make_raw_lines(spark: SparkSession, lines: Iterable[str]) -> DataFrame:
    """Create a DataFrame of raw lines numbered from 1."""
    return frame(spark, "seq bigint, line_text string", enumerate(lines, start=1))


def write_table(tables_dir: Path, table: InputTable, rows: Iterable[dict]) -> None:
    """Write an input table as a Parquet file in ``tables_dir``."""
    pq.write_table(
        make_arrow_table(table.schema, rows), tables_dir / f"{table.name}.parquet"
    )


def collect_sorted_rows(result: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame, or the selected columns, as sorted tuples with nulls last."""
    table = (result.select(*columns) if columns else result).toArrow()
    return sorted(
        zip(*(column.to_pylist() for column in table.columns), strict=True),
        key=_sort_key,
    )


def read_part_files(dataset_dir: Path | str) -> str:
    """Read a dataset's part files and concatenate them in filename order."""
    return "".join(
        part.read_bytes().decode() for part in sorted(Path(dataset_dir).glob("part-*"))
    )


def get_physical_plan(result: DataFrame) -> str:
    """Return the output of ``explain("formatted")``."""
    with redirect_stdout(io.StringIO()) as output:
        result.explain("formatted")
    return output.getvalue()


def shuffled_rows(result: DataFrame) -> float:
    """Execute the query and sum its shuffle row counts, each reported to three significant digits."""
    result.collect()
    return sum(
        map(
            float,
            re.findall(
                r"ShuffleQueryStage .*rowCount=([^)]+)", get_physical_plan(result)
            ),
        )
    )


def _sort_key(row: tuple) -> list:
    def get_value_key(value: object) -> tuple:
        if isinstance(value, float):
            return (1, 0) if math.isnan(value) else (0, float(f"{value:.9g}"))
        return (2, 0) if value is None else (0, value)

    return [get_value_key(value) for value in row]


def _values_equal(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that the rows match in any order, comparing floats with a tolerance of 1e-9."""
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(result: DataFrame, sql: str, tables_dir: Path) -> None:
    """Assert that ``result`` has the columns and rows DuckDB returns for ``sql`` over the same tables."""
    with duckdb.connect() as connection:
        for table in tables_dir.glob("*.parquet"):
            files = table / "*.parquet" if table.is_dir() else table
            connection.execute(
                f"CREATE VIEW {table.stem} AS SELECT * FROM read_parquet('{files}')"
            )
        expected = connection.sql(sql)
        assert result.columns == expected.columns
        assert_same_rows(collect_sorted_rows(result), expected.fetchall())
