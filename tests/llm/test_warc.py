"""Tests for WARC I/O and replica audits. The archives are synthetic and any corruption is intentional."""

import gzip
import shutil
from collections import Counter

import pytest

from ledgermill.llm import warc
from ledgermill.llm.fixity import audit_replicas
from tests.llm.corpus import random_text
from tests.support import records

PAGES = [(f"https://example.org/{i}", random_text(i, 150)) for i in range(400)] + [
    (None, None),
    ("https://example.org/twice", "é\r\n\r\nWARC/1.1\r\n\r\n"),
    ("https://example.org/twice", "é\r\n\r\nWARC/1.1\r\n\r\n"),
    ("https://example.org/long", random_text("long", 30_000)),
]


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("warc") / "first copy"
    pages_df = (
        spark.createDataFrame(PAGES, "url string, html string")
        .selectExpr("*", "1 AS block")
        .coalesce(1)
    )
    written_files = records(
        warc.write_warc(pages_df, str(archive_dir), file_bytes=60_000)
    )
    assert (
        sum(row["n_records"] for row in written_files) == len(PAGES)
        and len(written_files) >= 6
    )
    return archive_dir


def test_round_trip_with_small_splits(spark, archive, tmp_path):
    for path in archive.glob("*.gz"):
        (tmp_path / path.stem).write_bytes(gzip.decompress(path.read_bytes()))
    for input_dir in (archive, tmp_path):
        rows = records(warc.read_warc(spark, str(input_dir), split_bytes=4001))
        assert Counter((row["url"], row["block"].decode()) for row in rows) == Counter(
            (url, html or "") for url, html in PAGES
        )
        assert len({row["record_id"] for row in rows}) == len(PAGES)


def test_write_fails_if_output_directory_exists(spark, archive):
    with pytest.raises(FileExistsError):
        warc.write_warc(
            spark.createDataFrame(PAGES, "url string, html string"), str(archive)
        )


def test_audit_locates_each_type_of_corruption(spark, archive, tmp_path):
    stored_records = records(
        warc.read_warc(spark, str(archive)).orderBy("file", "offset")
    )
    overwritten, truncated, missing, padded, shifted, *intact = sorted(
        {row["file"] for row in stored_records}
    )
    record_index_by_file = {overwritten: 30, truncated: -1, shifted: 50}
    target_records = {
        name: [row for row in stored_records if row["file"] == name][index]
        for name, index in record_index_by_file.items()
    }
    replica_dir = shutil.copytree(
        archive, tmp_path / "mirror", ignore=shutil.ignore_patterns(missing)
    )

    def splice_bytes(name, offset, n_removed, inserted):
        content = (archive / name).read_bytes()
        (replica_dir / name).write_bytes(
            content[:offset] + inserted + content[offset + n_removed :]
        )

    splice_bytes(overwritten, target_records[overwritten]["offset"] + 300, 4, b"oops")
    splice_bytes(truncated, target_records[truncated]["offset"] + 300, 10**6, b"")
    splice_bytes(padded, 10**6, 0, b"trailing bytes")
    splice_bytes(shifted, target_records[shifted]["offset"] + 300, 7, b"")
    report = records(
        audit_replicas(
            spark,
            {"a": str(archive), "b": str(replica_dir), "c": str(archive)},
            leaf_bytes=200,
        )
    )

    def select_findings(finding, *columns):
        return {
            tuple(row[column] for column in columns)
            for row in report
            if row["finding"] == finding
        }

    location_columns = ("file", "offset", "length", "record_id", "url")
    assert select_findings("damaged_record", "replica", *location_columns) == {
        ("b", *map(row.get, location_columns)) for row in target_records.values()
    }
    assert all(row["intact_in"] == ["a", "c"] for row in report if row["replica"])
    assert select_findings("missing_file", "file", "replica") == {(missing, "b")}
    assert select_findings("identical", "file") == {
        (name,) for name in [missing, *intact]
    }
    assert select_findings("differing_bytes", "file") == {(padded,), (shifted,)}


def test_empty_table(spark, tmp_path):
    archive_dir = str(tmp_path / "nothing")
    assert (
        warc.write_warc(
            spark.createDataFrame([], "url string, html string"), archive_dir
        ).count()
        == 0
    )
    assert audit_replicas(spark, {"a": archive_dir, "b": archive_dir}).count() == 0
