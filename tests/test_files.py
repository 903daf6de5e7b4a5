"""Tests for reading and writing CSV files, line-delimited lists and batch tables."""

import random
from pathlib import Path

import pytest
from pyspark.sql.functions import col, floor, lit

from ledgermill import schemas
from ledgermill.operators import facts
from ledgermill.plans.ingest import import_statement_folder
from ledgermill.sources import tables, text_files
from ledgermill.sources.stores import BatchTable, KeyedTable, batch_folder
from ledgermill.stages import mart as mart_stages
from ledgermill.stages import outputs
from tests import plain
from tests.support import (
    simulate_cluster,
    assert_same_rows,
    read_report,
    read_table,
    records,
    settings,
    unreadable,
)

HEADER = "报表截止日,年结日,数值,指标组,指标名称,股票代码,币种"

# Synthetic malformed input files.
EDGE_CASE_FILES = {
    "lrb_a+b (1) 100%.csv": f'\ufeff{HEADER}\r\n\r\n1,2,"3,4","a ""b""","c\r\n\r\nd",007, x \r\n1,"N/A"\r\n,,,,,,,\r\n',
    "lrb_again.csv": f'\n{HEADER}\n{HEADER}\n""\n \n1,2,3,4,5,6,"{"长" * 20_000}"',
    "zyzb_甲.csv": '"币种",,截止日期,数值,指标组,指标名称,股票代码\n港元,0,24-12-31,nan,g,n,5\n',
    "zcfzb_wrong_date.csv": f"{HEADER}\n1,2,3,4,5,6,7\n",
    "xjllb_header_only.csv": HEADER,
    "xjllb_blank.csv": "\n\n",
    "notes.txt": "anything\n",
}


def make_quote_heavy_csv():
    rng = random.Random(0)
    fields = [
        "1",
        "",
        '12" wafer',
        'x""',
        '"a,b"',
        '"\n"',
        '"a\n\nb""\n"',
        '""',
        '",\n,"',
        '"a\n"""',
    ]
    return "\n".join(
        [
            HEADER,
            *(",".join(rng.choices(fields, k=rng.randint(2, 7))) for _ in range(600)),
        ]
    )


def write_files(folder, contents):
    folder.mkdir()
    for name, content in contents.items():
        (folder / name).write_bytes(content.encode("utf-8"))
    return str(folder)


def reference_facts(contents):
    return [
        row
        for name, content in contents.items()
        for row in plain.parse_file_facts(name, content)
    ]


@pytest.fixture(scope="module")
def sample_files(sample_dir):
    return {
        row["source_file"]: row["content"]
        for row in read_table(sample_dir, "statement_files")
    }


def test_import_quarantines_bad_files_and_records(spark, tmp_path, out_dir):
    skipped_files = {
        "lrb_zero.csv": "",
        "_lrb_1.csv": f"{HEADER}\n1,2,3\n",
        "_SUCCESS": "",
    }
    imported_df = import_statement_folder(
        spark, write_files(tmp_path / "in", EDGE_CASE_FILES | skipped_files), out_dir
    )
    assert_same_rows(imported_df, reference_facts(EDGE_CASE_FILES))
    quarantine_path = f"{out_dir}/records/verdict=quarantined"
    assert_same_rows(
        spark.read.parquet(quarantine_path).select("source_file", "row_no", "problem"),
        [
            ("lrb_a+b (1) 100%.csv", 3, "more fields than the header"),
            ("zcfzb_wrong_date.csv", 0, "required column missing"),
            ("zcfzb_wrong_date.csv", 1, "required column missing"),
            ("xjllb_blank.csv", 0, "empty file"),
            ("lrb_zero.csv", 0, "empty file"),
            ("_lrb_1.csv", 0, "hidden file"),
            ("notes.txt", 0, "unknown type"),
        ],
    )
    assert read_report(out_dir)["imported"] == {"lrb": 6, "zyzb": 1}


def test_pending_files_are_appended_and_unioned_with_store(
    spark, sample_dir, sample_files, out_dir
):
    pending_facts = reference_facts(sample_files)
    for n_runs in (1, 2):
        assert_same_rows(
            outputs.appended_store(spark, sample_dir, out_dir).drop("written_at"),
            pending_facts * n_runs,
        )
    counts_df = (
        mart_stages.load_stored_and_pending_facts(spark, sample_dir)
        .groupBy("is_waiting")
        .count()
    )
    n_stored = sum(
        row.n_rows for row in mart_stages.routed_files(spark, sample_dir).collect()
    )
    assert dict(counts_df.collect()) == {True: len(pending_facts), None: n_stored}


def test_stock_master_round_trip_preserves_order_leading_zeros_and_special_characters(
    spark, out_dir
):
    stocks = [
        ("00700", 'A "B", C'),
        (None, None),
        (" 5 ", "two\nlines"),
        ("t1", "back\\slash"),
    ]
    stocks += [(f"{9999 - n:05d}", "甲") for n in range(50)]
    master_df = spark.createDataFrame(
        [(n * 9, *stock) for n, stock in enumerate(stocks)],
        schemas.TABLES["stock_master"],
    )
    with simulate_cluster(spark):
        text_files.write_stock_master(master_df, out_dir)
        assert_same_rows(
            text_files.scan_stock_master(spark, out_dir),
            [(n, *s) for n, s in enumerate(stocks, 1)],
        )


def test_stock_master_allows_extra_columns_and_rejects_missing_columns(spark, tmp_path):
    extra_column_csv = "\ufeff股份簡稱,買賣單位,股份代號\r\n甲,500,00005\r\n"
    folder = write_files(tmp_path / "in", {"a.csv": extra_column_csv, "b.csv": "x\n"})
    assert text_files.scan_stock_master(spark, f"{folder}/a.csv").collect() == [
        (1, "00005", "甲")
    ]
    with pytest.raises(ValueError, match="lacks the columns"):
        text_files.scan_stock_master(spark, f"{folder}/b.csv")


def test_lines_are_numbered_across_splits_and_files(spark, tmp_path):
    folder = write_files(
        tmp_path / "in",
        {"a.txt": "".join(f"{n}\n" for n in range(1, 301)), "b.txt": "\n 302\t"},
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "100"}):
        expected = [(n, str(n)) for n in range(4, 303) if n != 301]
        assert_same_rows(text_files.scan_line_list(spark, folder, skip=3), expected)


def test_missing_previous_output_reads_as_empty(spark, out_dir):
    assert tables.read_or_empty(
        spark, out_dir, schemas.RAW_FACTS
    ).columns == schemas.columns(schemas.RAW_FACTS)
    assert text_files.scan_lines(spark, out_dir).count() == 0


def test_uncommitted_batch_is_ignored_and_overwritten(spark, out_dir):
    table = BatchTable(spark, out_dir, "id bigint")
    table.write(0, spark.range(2))
    table.write(1, spark.range(100))
    Path(batch_folder(out_dir, 1), "_SUCCESS").unlink()
    assert table.read().count() == 2
    table.write(table.next_number(), spark.range(3))
    assert (table.numbers(), table.read().count()) == ([0, 1], 5)


def test_keyed_table_replaces_and_deletes_rows_by_key(spark, out_dir):
    table, expected_state = KeyedTable(spark, out_dir, "key string, n int", ["key"]), {}
    changes = [
        {"a": [1, 2], None: [3]},
        {"a": [4], "b": [5]},
        {None: [], "b": [6]},
        {"a": []},
        {"a": [7, 7]},
    ]
    for batch_id, change in enumerate(changes):
        updates_df = spark.createDataFrame(
            [(key, n) for key, values in change.items() for n in values],
            "key string, n int",
        )
        table.replace(
            batch_id,
            updates_df,
            spark.createDataFrame([(key,) for key in change], "key string"),
        )
        expected_state |= change
        assert_same_rows(
            table.read(),
            [(key, n) for key, values in expected_state.items() for n in values],
        )
    assert_same_rows(table.read(before=2), [("a", 4), ("b", 5), (None, 3)])


def test_keyed_table_reads_and_rewrites_only_affected_partitions(spark, out_dir):
    table = KeyedTable(
        spark, out_dir, "id bigint, n int", ["id"], floor(col("id") / 10)
    )
    table.replace(0, spark.range(30).withColumn("n", lit(0)))
    with unreadable(Path(out_dir).glob("*/part=[02]/*.parquet")):
        table.replace(1, spark.range(12, 14).withColumn("n", lit(1)))
    assert [path.name for path in Path(batch_folder(out_dir, 1)).glob("part=*")] == [
        "part=1"
    ]
    assert_same_rows(table.read(), [(n, int(n in (12, 13))) for n in range(30)])
