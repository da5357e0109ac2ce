"""Tests for the corpus job CLI. The archived page is synthetic."""

from datetime import UTC, datetime

import pytest

from storepulse.llm import cli, queries, warc
from tests.support import frame, collect_sorted_rows


def test_job_writes_table_and_refuses_to_overwrite(spark, odd_corpus_dir, tmp_path):
    output_path = str(tmp_path / "digests")
    options = ["--tables", str(odd_corpus_dir), "--out", output_path]
    assert cli.main(["sentencepiece_digests", *options]) == 0
    with pytest.raises(SystemExit, match="exists already"):
        cli.run_single_job(queries.balanced_shards, options)
    assert collect_sorted_rows(spark.read.parquet(output_path)) == collect_sorted_rows(
        queries.sentencepiece_digests(spark, str(odd_corpus_dir))
    )


def test_audit_reports_corruption_via_exit_code(spark, tmp_path):
    primary, intact_replica, altered_replica = (
        str(tmp_path / name) for name in ("primary", "sound", "altered")
    )
    for archive_dir, html in (
        (primary, "<p>one"),
        (intact_replica, "<p>one"),
        (altered_replica, "<p>two"),
    ):
        pages_df = frame(
            spark, "url string, html string", [("https://a.example/", html)]
        )
        warc.write_warc(pages_df, archive_dir, datetime(2026, 1, 1, tzinfo=UTC))

    assert (
        cli.main(["audit", primary, intact_replica, "--out", str(tmp_path / "none")])
        == 0
    )
    assert (
        cli.main(["audit", primary, altered_replica, "--out", str(tmp_path / "found")])
        == cli.EXIT_CORRUPTION_FOUND
    )
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "found")), "replica", "finding"
    ) == [(altered_replica, "altered")]
    with pytest.raises(SystemExit, match="no such folder"):
        cli.main(
            [
                "audit",
                f"{primary}-mistyped",
                f"{intact_replica}-mistyped",
                "--out",
                str(tmp_path / "never"),
            ]
        )
