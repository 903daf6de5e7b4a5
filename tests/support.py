"""Helpers for building small test tables and comparing results regardless of row order."""

import datetime as dt
import json
import math
import os
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from ledgermill import schemas
from ledgermill.definitions import sql

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<array<string>>": pa.list_(pa.list_(pa.string())),
}


def utc_timestamp(text):
    return dt.datetime.fromisoformat(text).replace(tzinfo=dt.timezone.utc)


def make_arrow_table(table_name, rows):
    """Build an Arrow table from dicts or tuples using the declared schema of a crawler table."""
    fields = [field.split() for field in schemas.TABLES[table_name].split(",")]
    schema = pa.schema((column, ARROW_TYPES[type_name]) for column, type_name in fields)
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def write_tables(data_dir, **tables):
    Path(data_dir).mkdir(parents=True, exist_ok=True)
    for table_name in schemas.TABLES:
        pq.write_table(
            make_arrow_table(table_name, tables.get(table_name, [])),
            f"{data_dir}/{table_name}.parquet",
        )
    return str(data_dir)


def read_table(data_dir, table_name):
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def make_fact(code, period, label, value, year_end="12-31", currency="港元"):
    """Build a raw fact row. ``label`` is a top-level line item or a (section, line item) tuple."""
    group, name = label if isinstance(label, tuple) else (label, label)
    return {
        "period_raw": period,
        "fiscal_year_end": year_end,
        "raw_value": value,
        "metric_group": group,
        "metric_name": name,
        "stock_code": code,
        "currency": currency,
    }


def make_fact_file_rows(file_name, facts, written_at="2025-06-01"):
    lineage = {"source_file": file_name, "written_at": utc_timestamp(written_at)}
    return [row | lineage | {"row_no": row_no} for row_no, row in enumerate(facts, 1)]


def run_sql_definition(name, data_dir):
    """Run the named SQL definition in DuckDB against ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table_name in schemas.TABLES:
            connection.register(
                table_name, pq.read_table(f"{data_dir}/{table_name}.parquet")
            )
        return connection.sql(sql(name)).to_arrow_table()


def records(result):
    """Convert a Spark DataFrame or Arrow table to a list of dicts."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    return result.to_pylist() if isinstance(result, pa.Table) else list(result)


def assert_same_rows(actual, expected):
    """Assert rows are equal in any order, with floats compared to nine digits. Tuples are matched by column position."""
    actual, expected = records(actual), records(expected)
    assert len(actual) == len(expected)
    columns = list(actual[0]) if actual else []
    expected = [
        row if isinstance(row, dict) else dict(zip(columns, row, strict=True))
        for row in expected
    ]
    assert all(set(row) == set(columns) for row in expected)
    float_columns = [
        name for name in columns if any(isinstance(row[name], float) for row in actual)
    ]
    exact_columns = [name for name in columns if name not in float_columns]

    def split_row(row):
        values = (row[name] for name in exact_columns)
        key = repr(
            [
                value.timestamp() if isinstance(value, dt.datetime) else value
                for value in values
            ]
        )
        return key, [
            -math.inf if row[name] is None else row[name] for name in float_columns
        ]

    for (actual_key, actual_floats), (expected_key, expected_floats) in zip(
        sorted(map(split_row, actual)), sorted(map(split_row, expected))
    ):
        assert actual_key == expected_key
        within_tolerance = (
            math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
            for a, b in zip(actual_floats, expected_floats)
        )
        assert all(within_tolerance), (actual_key, actual_floats, expected_floats)


def read_part_texts(output_dir):
    """Return the contents of each part file under a directory, sorted by path."""
    return [
        path.read_bytes().decode("utf-8")
        for path in sorted(Path(output_dir).rglob("part-*"))
    ]


def read_text_lines(output_dir):
    return "".join(read_part_texts(output_dir)).splitlines()


def read_report(output_dir):
    return json.loads(Path(output_dir, "report.json").read_text(encoding="utf-8"))


def write_part_file(data_dir, table_name, file_name, rows):
    """Add or overwrite one Parquet part file in a table directory."""
    path = Path(data_dir, f"{table_name}.parquet", file_name)
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(table_name, rows), path)
    return path


@contextmanager
def unreadable(paths):
    """Temporarily corrupt files so that reading any of them fails, preserving size and modification time."""
    originals = {path: (path.read_bytes(), path.stat().st_mtime_ns) for path in paths}
    assert originals

    def overwrite_files(transform):
        for path, (content, mtime_ns) in originals.items():
            path.write_bytes(transform(content))
            os.utime(path, ns=(mtime_ns, mtime_ns))

    overwrite_files(lambda content: bytes(len(content)))
    try:
        yield
    finally:
        overwrite_files(bytes)


@contextmanager
def settings(spark, changes):
    original_conf = {key: spark.conf.get(key, None) for key in changes}
    for key, value in changes.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def simulate_cluster(spark):
    """Disable partition coalescing and automatic broadcast joins so small inputs are processed like large ones."""
    return settings(
        spark,
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "5",
        },
    )
