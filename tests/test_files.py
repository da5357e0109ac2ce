"""Tests for JSONL and CSV I/O: row order, lossless round trips, varying headers and overwrite protection."""

import csv
import gzip
import io
import json

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from storepulse.sources.csv_files import (
    read_csv_by_header,
    read_typed_csv,
    split_csv_records,
    write_csv,
)
from storepulse.sources.jsonl import read_lines, write_records
from storepulse.sources.kpi_exports import (
    CHARTED_APP_COLUMNS,
    read_app_kpi_export,
    read_daily_kpi_export,
)
from storepulse.sources.tables import REVIEW_CSV_RECORDS
from tests.support import (
    SPARK_EXAMPLES,
    read_part_files,
    frame,
    collect_sorted_rows,
    session_settings,
)

cells = st.text(
    st.sampled_from("a ,\"\\\n\r\t#'é\u2028\ufeff\U0001f44d"), min_size=1, max_size=6
)
tables = st.lists(st.tuples(cells, cells), min_size=15, max_size=30)
few_examples = settings(SPARK_EXAMPLES, max_examples=5)


def in_order(result):
    return [row[1:] for row in collect_sorted_rows(result.drop("extra_columns"))]


def collect_extra_columns(result, order_by):
    return [row.extra_columns for row in result.orderBy(order_by).collect()]


def test_read_lines_preserves_order_across_files_and_splits(spark, tmp_path):
    input_dir = tmp_path / "raw 100% é+"
    input_dir.mkdir()
    large_file_lines = [f"line {i}" if i % 7 else "" for i in range(3000)]
    (input_dir / "a.jsonl").write_bytes(b"first\r\nbare\rreturn\n")
    (input_dir / "b b.jsonl").write_text("\n".join(large_file_lines) + "\n")
    (input_dir / "c.jsonl.gz").write_bytes(gzip.compress(b"last"))
    with session_settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "2000",
            "spark.sql.files.openCostInBytes": "1",
        },
    ):
        lines = collect_sorted_rows(read_lines(spark, str(input_dir)))
    assert [line for _, line in lines] == [
        "first",
        "bare\rreturn",
        *large_file_lines,
        "last",
    ]
    assert len({seq for seq, _ in lines}) == len(lines)


def test_write_records_preserves_nulls_and_unescaped_unicode(spark, tmp_path):
    assert (
        write_records(
            frame(spark, "a string, b bigint", [("é\U0001f44d\n", None)]),
            str(tmp_path / "out"),
        )
        == 1
    )
    text = read_part_files(tmp_path / "out")
    assert "é\U0001f44d" in text
    assert json.loads(text) == {"a": "é\U0001f44d\n", "b": None}


@few_examples
@given(rows=tables)
def test_written_csv_round_trips_in_spark_and_python(spark, tmp_path_factory, rows):
    path = tmp_path_factory.mktemp("csv") / "out"
    write_csv(frame(spark, "a string, b string", rows).coalesce(1), str(path))
    assert collect_sorted_rows(
        read_typed_csv(spark, str(path), "a string, b string")
    ) == sorted(rows)
    with next(path.glob("part-*")).open(newline="", encoding="utf-8") as part_file:
        assert list(map(tuple, csv.reader(part_file))) == [("a", "b"), *rows]


@pytest.mark.parametrize("line_end", ["\r\n", "\n"])
@few_examples
@given(rows=tables)
def test_reads_external_csv_losslessly(spark, tmp_path_factory, line_end, rows):
    path = tmp_path_factory.mktemp("csv") / "export.csv"
    with path.open("w", newline="", encoding="utf-8-sig") as file:
        csv.writer(file, lineterminator=line_end).writerows([("a", "b"), *rows])
    assert (
        in_order(read_csv_by_header(spark, str(path), ["a", "b"], ordered=True)) == rows
    )


@few_examples
@given(rows=tables)
def test_split_csv_records_is_lossless(spark, rows):
    def to_csv_record(row):
        buffer = io.StringIO()
        csv.writer(buffer).writerow(row)
        return buffer.getvalue().removesuffix("\r\n")

    rows = [*rows, ("\0", "\0"), ('"\0', "\n\0")]
    records = frame(
        spark,
        REVIEW_CSV_RECORDS.schema,
        ((seq, "a,b", to_csv_record(row)) for seq, row in enumerate(rows)),
    )
    assert in_order(split_csv_records(records, ["a", "b"])) == rows


@pytest.mark.xfail(
    strict=True,
    reason="Spark's CSV parser drops a NUL that follows a quote or a line break in a cell",
)
def test_csv_round_trip_preserves_nul_after_quote(spark, tmp_path):
    rows = [('"\0', "y")]
    write_csv(frame(spark, "a string, b string", rows), str(tmp_path / "out"))
    assert (
        collect_sorted_rows(
            read_typed_csv(spark, str(tmp_path / "out"), "a string, b string")
        )
        == rows
    )


def test_each_csv_file_is_parsed_with_its_own_header(spark, tmp_path):
    (tmp_path / "1.csv").write_bytes(b'a,b\n1,"two\nlines"\n3\n')
    (tmp_path / "2 b [100%].csv").write_bytes(b"extra.one,b,A,b\r\nx,4,5,again\r\n")
    (tmp_path / "3.csv").write_bytes(b"")
    (tmp_path / "4.csv").write_bytes(b"a,b\n6,7\n")
    result = read_csv_by_header(spark, str(tmp_path), ["a", "b", "c"], ordered=True)
    assert result.columns == ["seq", "a", "b", "c", "extra_columns"]
    assert in_order(result) == [
        ("1", "two\nlines", None),
        ("3", None, None),
        (None, "4", None),
        ("6", "7", None),
    ]
    assert collect_extra_columns(result, "seq") == [
        {},
        {},
        {"extra.one": "x", "A": "5"},
        {},
    ]


def test_empty_directory_returns_empty_dataframe_with_required_columns(spark, tmp_path):
    result = read_csv_by_header(spark, str(tmp_path), ["a", "b"])
    assert (result.columns, result.count()) == (["a", "b", "extra_columns"], 0)


def test_split_csv_records_preserves_extra_columns_across_many_headers(spark):
    header_record_pairs = [
        (f'a,"own, {n}"', f"{n},x") if n % 2 else (f'"own, {n}",a', f"x,{n}")
        for n in range(5000)
    ]
    records = frame(
        spark,
        REVIEW_CSV_RECORDS.schema,
        ((seq, *pair) for seq, pair in enumerate(header_record_pairs)),
    )
    result = split_csv_records(records, ["a", "b"])
    assert collect_sorted_rows(result, "seq", "a", "b") == [
        (n, str(n), None) for n in range(5000)
    ]
    assert collect_extra_columns(result, "seq") == [
        {f"own, {n}": "x"} for n in range(5000)
    ]


def test_reads_many_files_with_distinct_headers(spark, tmp_path):
    for i in range(1100):
        (tmp_path / f"{i:04}.csv").write_text(f"own {i},a\nx,{i}\n")
    result = read_csv_by_header(spark, str(tmp_path), ["a"], ordered=True)
    assert collect_sorted_rows(result.drop("seq")) == sorted(
        (str(n), [(f"own {n}", "x")]) for n in range(1100)
    )


def test_kpi_exports_use_column_defaults_for_missing_or_invalid_values(spark, tmp_path):
    # The malformed values in these exports are synthetic.
    (tmp_path / "apps.csv").write_text(
        "reviews_count,app_id,app_name,avg_rating,avg_thumbs_up,note\n6.0, a ,None,,n/a,x\n 7 ,b,,4.5,1.0E7,\n"
    )
    apps = read_app_kpi_export(spark, str(tmp_path / "apps.csv"))
    assert apps.columns == [*CHARTED_APP_COLUMNS, "extra_columns"]
    chart_rows = collect_sorted_rows(apps, *CHARTED_APP_COLUMNS)
    assert chart_rows == [
        (" a ", "None", 0, None, 0, 0, 0, 0),
        ("b", None, 7, 4.5, 1e7, 0, 0, 0),
    ]
    assert collect_extra_columns(apps, "app_id") == [{"note": "x"}, {"note": None}]
    (tmp_path / "days.csv").write_text(
        "date,daily_reviews,daily_avg_rating\n2024-01-01,3.0,n/a\n,2,4\n"
    )
    daily_kpis = read_daily_kpi_export(spark, str(tmp_path / "days.csv")).drop(
        "extra_columns"
    )
    assert collect_sorted_rows(daily_kpis) == [("2024-01-01", 0, None), (None, 2, 4)]


@pytest.mark.parametrize("target", ["folder", "folder/notes.txt"])
def test_write_csv_does_not_overwrite_unrelated_files(spark, tmp_path, target):
    (tmp_path / "folder").mkdir()
    (tmp_path / "folder" / "notes.txt").write_text("keep me")
    with pytest.raises(FileExistsError):
        write_csv(spark.range(1), str(tmp_path / target))
    assert (tmp_path / "folder" / "notes.txt").read_text() == "keep me"
