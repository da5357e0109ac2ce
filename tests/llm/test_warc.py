"""Test WARC round trips and corruption detection by the fixity audit. All pages and corruption are synthetic."""

import gzip
import shutil
from datetime import UTC, datetime
from random import Random

import pytest

from storepulse.llm import fixity
from storepulse.llm.warc import read_warc, write_warc
from storepulse.llm.warc_format import serialize_record, scan_records
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text, with_conflicting_columns
from tests.support import frame, collect_sorted_rows

CAPTURED_AT = datetime(2026, 1, 1, tzinfo=UTC)
SMALL_TREE = fixity.MerkleTreeShape(range_bytes=256, fanout=4)


def pages(spark, rows):
    return with_conflicting_columns(frame(spark, "url string, html string", rows))


def record(number, block=None, compression_level=None):
    content = generate_text(Random(number), 30).encode() if block is None else block
    return serialize_record(
        {"WARC-Record-ID": f"<{number}>"}, content, compression_level
    )


def write_replicas(base_dir, **files_by_replica):
    """Write each replica's files, plus one file common to all replicas, and return the paths by replica name."""
    for name, files in files_by_replica.items():
        (base_dir / name / "sub").mkdir(parents=True)
        for file, content in {
            "sub/same.warc": b"".join(map(record, range(100, 140))),
            **files,
        }.items():
            (base_dir / name / file).write_bytes(content)
    return {name: str(base_dir / name) for name in files_by_replica}


def run_audit(spark, replicas, *columns):
    return collect_sorted_rows(
        fixity.audit_replicas(spark, replicas, SMALL_TREE), *columns
    )


@pytest.mark.parametrize("compression_level", [None, 3])
def test_edge_case_pages_round_trip_across_files_and_splits(
    spark, tmp_path, compression_level
):
    rows = [
        (f"http://a.example/{n}", html)
        for n, html in enumerate([*EDGE_CASE_TEXTS, "WARC/1.1\r\n\r\n\x1f\x8b"])
    ]
    rows += [
        rows[3],
        (None, generate_text(Random(1), 20_000)),
        ("http://a.example/é b\r\nWARC-Type: x", ""),
    ]
    files = write_warc(
        pages(spark, rows).coalesce(2),
        str(tmp_path),
        CAPTURED_AT,
        compression_level,
        file_bytes=900,
    )
    assert collect_sorted_rows(files, "file", "bytes") == sorted(
        (file.name, file.stat().st_size) for file in tmp_path.iterdir()
    )
    assert files.count() > 2

    records = (
        read_warc(spark, str(tmp_path), split_bytes=1000).filter("is_intact").cache()
    )
    uris = [
        *(url for url, _ in rows[:-2]),
        "about:blank",
        "http://a.example/é%20b%0D%0AWARC-Type:%20x",
    ]
    blocks = [(html or "").encode() for _, html in rows]
    assert collect_sorted_rows(records, "target_uri", "block") == sorted(
        zip(uris, blocks, strict=True)
    )
    assert records.select("record_id").distinct().count() == len(rows)


def test_reads_plain_and_gzipped_third_party_records():
    raw_record = (
        b"WARC/1.0\r\nwarc-type: metadata\r\nNote: folded\r\n line\r\n"
        b"WARC-Block-Digest: sha1:VGMT4NSHA2AWVOR6EVYXQUGCNSONBWE5\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"
    )
    content = (
        b"noise"
        + raw_record
        + gzip.compress(raw_record)
        + raw_record.replace(b"abc", b"abd")
        + raw_record[:-1]
    )
    records = list(
        scan_records(
            lambda offset, size: content[offset : offset + size], 0, len(content)
        )
    )
    assert [(parsed.block, parsed.is_intact) for parsed in records] == [
        (b"abc", True),
        (b"abc", True),
        (b"abd", False),
    ]
    assert (records[0].offset, records[1].fields["note"]) == (5, "folded line")


def test_non_empty_directory_is_rejected_and_empty_input_writes_nothing(
    spark, tmp_path
):
    assert write_warc(pages(spark, []), str(tmp_path / "a"), CAPTURED_AT).count() == 0
    assert (
        run_audit(spark, {"a": str(tmp_path / "a"), "never made": str(tmp_path / "b")})
        == []
    )
    with pytest.raises(FileExistsError):
        write_warc(pages(spark, []), str(tmp_path), CAPTURED_AT)


def test_identical_replicas_have_equal_merkle_roots_and_no_findings(spark, tmp_path):
    trees = fixity.merkle_trees(spark, write_replicas(tmp_path, a={}, b={}), SMALL_TREE)
    (_, root_a), (_, root_b) = collect_sorted_rows(
        trees.filter(trees.level == fixity.ROOT), "replica", "digest"
    )
    assert root_a == root_b
    assert (
        collect_sorted_rows(fixity.locate_corruption(trees, ["a", "b"], SMALL_TREE))
        == []
    )


@pytest.mark.parametrize("compression_level", [None, 3])
def test_every_bit_flip_is_traced_to_its_record(spark, tmp_path, compression_level):
    rng = Random(4)
    rows = [
        (f"http://a.example/{number}", generate_text(rng, rng.randrange(400)))
        for number in range(150)
    ]
    write_warc(
        pages(spark, rows).coalesce(3),
        str(tmp_path / "a"),
        CAPTURED_AT,
        compression_level,
    )
    for name in "bc":
        shutil.copytree(tmp_path / "a", tmp_path / name)
    records = collect_sorted_rows(
        read_warc(spark, str(tmp_path / "a")), "file", "offset", "length"
    )
    expected = []
    for file, offset, length in rng.sample(records, 40):
        path = tmp_path / rng.choice("abc") / file
        content = bytearray(path.read_bytes())
        content[offset + rng.randrange(length)] ^= 1
        path.write_bytes(content)
        expected.append((path.parent.name, file, offset, length))
    findings = run_audit(
        spark,
        {name: str(tmp_path / name) for name in "abc"},
        "replica",
        "file",
        "offset",
        "length",
    )
    assert sorted(set(findings)) == sorted(expected)


def test_audit_classifies_each_corruption_type(spark, tmp_path):
    record_1, record_2, record_3 = map(record, (1, 2, 3))
    intact = {
        "cut.warc": record_1 + record_2,
        "gap.warc": record_1 + record_2,
        "gone.warc": record_1,
        "longer.warc": record_1,
        "tail.warc": record_1,
    }
    intact |= {
        "forged.warc": record(1, b"true"),
        "twins.warc": record_1 * 2,
        "empty.warc": b"",
    }
    corrupted = {
        "cut.warc": record_1 + record_2[:-9],
        "gap.warc": record_2,
        "longer.warc": record_1 + record_3,
        "tail.warc": record_1 + b"!",
    }
    corrupted |= {"forged.warc": record(1, b"fake"), "twins.warc": record_1}
    replicas = write_replicas(tmp_path, bad=corrupted, a=intact, b=intact)
    findings = run_audit(spark, replicas, "file", "record_id", "finding", "replica")
    assert {row[-1] for row in findings} == {"bad"}
    assert [row[:-1] for row in findings] == [
        ("cut.warc", "<2>", "lost"),
        ("empty.warc", None, "bytes"),
        ("forged.warc", "<1>", "altered"),
        ("gap.warc", "<1>", "lost"),
        ("gap.warc", "<2>", "moved"),
        ("gone.warc", "<1>", "lost"),
        ("longer.warc", "<3>", "extra"),
        ("tail.warc", None, "bytes"),
        ("twins.warc", "<1>", "lost"),
    ]


def test_two_replica_audit_flags_corrupt_replica_and_visits_only_mismatched_branch(
    spark, tmp_path
):
    intact = b"".join(map(record, range(60)))
    replicas = write_replicas(
        tmp_path,
        first={"a.warc": intact[:-20] + b"#" + intact[-19:]},
        second={"a.warc": intact},
    )
    trees = fixity.merkle_trees(spark, replicas, SMALL_TREE)
    findings = fixity.locate_corruption(trees, list(replicas), SMALL_TREE)
    assert collect_sorted_rows(findings, "replica", "record_id", "finding") == [
        ("first", "<59>", "lost")
    ]
    assert (
        fixity.find_mismatched_leaves(trees, 2).count()
        <= 6
        < 400
        < trees.filter(trees.level == fixity.LEAF).count()
    )
