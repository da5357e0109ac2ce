"""End-to-end tests of the CLI jobs. The malformed raw lines are synthetic."""

import json
from pathlib import Path

import pytest

from storepulse.cli import main
from storepulse.plans.folders import OutputFolder
from storepulse.plans.incremental_kpis import IncrementalDailyKpis
from storepulse.plans.review_stores import CurrentReviews, MonthlyReviews
from storepulse.queries import all_queries, render_sql
from storepulse.sources.jsonl import write_records
from storepulse.streaming.kpis import DailyKpis
from tests.support import assert_matches_sql, read_part_files, collect_sorted_rows

APP_LINES = '{"appId": "a", "title": "Old"}\n\n{"appId": "a", "title": " New, \\"v2\\"", "installs": "1,000+"}\n'
REVIEW_LINES = '{"appId": "a", "score": "5", "content": "two\\nlines", "at": "2024-01-05T10:20Z"}\n {"cut \n[1]\n'


@pytest.fixture
def run(spark):
    return lambda *args: main([str(arg) for arg in args])


@pytest.fixture
def tables(data_dir):
    return data_dir / "sf0.001"


@pytest.fixture
def raw(tmp_path):
    raw_dir = tmp_path / "raw"
    raw_dir.mkdir()
    (raw_dir / "apps.jsonl").write_text(APP_LINES)
    (raw_dir / "reviews.jsonl").write_text(REVIEW_LINES)
    return raw_dir


def read_text_datasets(root: Path):
    dataset_dirs = {
        part.parent for part in root.rglob("part-*") if part.suffix != ".parquet"
    }
    return {
        str(path.relative_to(root)): sorted(set(read_part_files(path).split("\n")))
        for path in dataset_dirs
    }


def test_cleaning_quarantines_invalid_lines_and_leaves_raw_files_unchanged(
    run, raw, tmp_path
):
    out = tmp_path / "out"
    assert run("rebuild", "--raw", raw, "--out", out) == 0
    assert read_part_files(out / "apps.csv") == (
        'appId,title,developer,score,ratings,installs,genre,price\na,Old,,,,,,\na," New, ""v2""",,,,1000,,\n'
    )
    assert read_part_files(out / "reviews.csv") == (
        "app_id,app_name,reviewId,userName,score,content,thumbsUpCount,at\n"
        'a," New, ""v2""",,,5,"two\nlines",,2024-01-05 10:20:00\n'
    )
    assert read_part_files(out / "rejects" / "reviews") == ' {"cut \n[1]\n'
    assert read_part_files(out / "daily_kpis.csv").endswith("2024-01-05,1,5.0\n")
    assert [file.read_text() for file in sorted(raw.iterdir())] == [
        APP_LINES,
        REVIEW_LINES,
    ]


def test_validation_counts_lines_by_category(run, raw, tmp_path, capsys):
    assert run("validate", "--raw", raw, "--out", tmp_path / "out") == 0
    assert json.loads(capsys.readouterr().out) == {
        "apps": {"record": 2, "blank": 1},
        "reviews": {"record": 1, "malformed": 1, "not_object": 1},
    }


def test_strict_mode_fails_before_overwriting_any_table(run, raw, tmp_path, capsys):
    assert run("clean", "--raw", raw, "--out", tmp_path / "out", "--strict") == 1
    assert "2 lines of reviews are not JSON objects" in capsys.readouterr().err
    assert [path.name for path in (tmp_path / "out").iterdir()] == ["rejects"]


def test_individual_stages_match_full_refresh(run, tables, tmp_path, capsys):
    raw, out = tmp_path / "raw", tmp_path / "out"
    assert run("refresh", "--tables", tables, "--raw", raw, "--out", out) == 0
    report = json.loads(capsys.readouterr().out)
    refreshed = read_text_datasets(tmp_path)
    assert (
        report["reviews_written"]
        == read_part_files(raw / "reviews.jsonl").count("\n")
        > 0
    )
    assert (
        len([name for name in refreshed if "leaderboards" in name or "trend" in name])
        == 6
    )

    assert run("collect", "--tables", tables, "--raw", raw) == 0
    assert run("clean", "--raw", raw, "--out", out) == 0
    assert run("kpis", "--out", out, "--from-csv", out / "reviews.csv") == 0
    assert run("charts", "--out", out) == 0
    assert json.loads(capsys.readouterr().out) == report
    assert read_text_datasets(tmp_path) == refreshed


def test_landed_pages_can_be_cleaned_but_not_overwritten(
    spark, run, tables, raw, tmp_path
):
    input_dir = tmp_path / "arrivals"
    landing_dir = tmp_path / "landed"
    spark.read.parquet(str(tables / "review_pages.parquet")).repartition(
        2
    ).write.parquet(str(input_dir))
    assert (
        run(
            "stream",
            "review_landing",
            "--input",
            input_dir,
            "--out",
            landing_dir,
            "--files-per-batch",
            1,
        )
        == 0
    )
    (landing_dir / "apps.jsonl").write_text(APP_LINES)
    assert (
        run("clean", "--raw", landing_dir, "--out", tmp_path / "out", "--strict") == 0
    )
    with pytest.raises(FileExistsError):
        write_records(spark.range(1), str(landing_dir / "reviews.jsonl"))
    expected_count = (
        spark.read.parquet(str(input_dir)).selectExpr("explode(reviews)").count()
    )
    assert (
        OutputFolder(str(tmp_path / "out")).read_reviews(spark).count()
        == expected_count
    )


def test_maintenance_commands_match_sql(spark, run, tables, tmp_path):
    reviews = tables / "app_reviews.parquet"
    pages = tables / "review_pages.parquet"
    assert (
        run(
            "update-kpis", "--reviews", reviews, "--load-id", "first", "--out", tmp_path
        )
        == 0
    )
    assert_matches_sql(
        OutputFolder(str(tmp_path)).read_app_kpis(spark), render_sql("app_kpis"), tables
    )
    assert (
        run(
            "merge-reviews",
            "--start-from",
            reviews,
            "--pages",
            pages,
            "--load-id",
            "one",
            "--out",
            tmp_path,
        )
        == 0
    )
    merged = CurrentReviews(spark, str(tmp_path)).read("one")
    assert_matches_sql(merged, render_sql("upsert_fetched_reviews"), tables)
    assert run("store-by-month", "--reviews", reviews, "--out", tmp_path) == 0
    assert_matches_sql(
        MonthlyReviews(spark, str(tmp_path)).contents(),
        render_sql("monthly_review_store"),
        tables,
    )


def test_streaming_and_incremental_jobs_can_share_output_directory(
    spark, run, tables, awkward_dir, tmp_path
):
    assert (
        run(
            "update-kpis",
            "--reviews",
            tables / "app_reviews.parquet",
            "--load-id",
            "first",
            "--out",
            tmp_path,
        )
        == 0
    )
    assert (
        run(
            "stream",
            "daily_kpis",
            "--input",
            awkward_dir / "app_reviews.*",
            "--out",
            tmp_path,
        )
        == 0
    )
    assert_matches_sql(
        IncrementalDailyKpis(spark, str(tmp_path)).read(),
        render_sql("daily_kpis"),
        tables,
    )
    assert_matches_sql(
        DailyKpis(spark, str(tmp_path)).read(), render_sql("daily_kpis"), awkward_dir
    )


@pytest.mark.parametrize("size", ["-1", "0", "ten"])
def test_leaderboard_size_must_be_positive_integer(run, tmp_path, capsys, size):
    with pytest.raises(SystemExit):
        run("charts", "--out", tmp_path, "--top", size)
    assert "whole number above 0" in capsys.readouterr().err


def test_trained_model_can_be_reloaded_for_scoring(
    spark, run, tables, tmp_path, capsys
):
    reviews = tables / "app_reviews.parquet"
    assert run("train", "helpfulness", "--reviews", reviews, "--out", tmp_path) == 0
    model = json.loads(capsys.readouterr().out)["model"]
    assert (
        run(
            "score",
            "helpfulness",
            "--model",
            model,
            "--reviews",
            reviews,
            "--out",
            tmp_path,
        )
        == 0
    )
    scores = spark.read.parquet(str(tmp_path / "helpfulness_scores.parquet"))
    assert collect_sorted_rows(
        scores.filter("predicted >= 0"), "seq"
    ) == collect_sorted_rows(spark.read.parquet(str(reviews)), "seq")


def test_queries_are_listed_and_run_by_name(spark, run, tables, tmp_path, capsys):
    assert run("queries") == 0
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == sorted(
        all_queries()
    )
    assert run("query", "category_kpis", "--tables", tables, "--out", tmp_path) == 0
    result = spark.read.parquet(str(tmp_path / "category_kpis.parquet"))
    assert_matches_sql(result, render_sql("category_kpis"), tables)
