"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re
import string

import pyarrow as pa
import pyarrow.parquet as pq

DOCUMENTS_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
)
_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

# Names that collide with the operators' output and temporary columns.
CONFLICTING_COLUMNS = (
    "key",
    "row",
    "join_key",
    "result",
    "size",
    "count",
    "part",
    "n_rows",
    "stretch",
    "_salt",
    "Group",
)


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text):
    return (text or "").translate(_LOWER)


def random_text(seed, n_words=60):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("abcdeghilmnorstuéß", k=rng.randint(2, 8)))
        for _ in range(n_words)
    )


def make_documents_df(spark, rows, with_conflicting_columns=True):
    """Build a DataFrame from (doc_id, text) or (doc_id, text, source) rows, adding CONFLICTING_COLUMNS by default."""
    rows = [dict(zip(DOCUMENTS_SCHEMA.names, row)) for row in rows]
    table = pa.Table.from_pylist(rows, DOCUMENTS_SCHEMA)
    for name in CONFLICTING_COLUMNS if with_conflicting_columns else ():
        table = table.append_column(
            name, pa.array([f"my {name}"] * len(rows), pa.string())
        )
    return spark.createDataFrame(table).repartition(3)


def assert_extra_columns_preserved(rows):
    assert all(
        row[name] == f"my {name}" for row in rows for name in CONFLICTING_COLUMNS
    )


def load_sample_rows(data_dir):
    table = pq.read_table(
        f"{data_dir}/documents.parquet", columns=DOCUMENTS_SCHEMA.names
    )
    return [tuple(row.values()) for row in table.to_pylist()]


def edge_case_rows():
    """Return rows covering nulls in every column, blank and long texts, duplicates and an ID with two texts."""
    long_text = random_text("long", 30_000)
    return [
        (-1, None, None),
        (-2, "", "a"),
        (-3, " \t\r\n\x0b\x0c", "a"),
        (None, random_text("no id"), "a"),
        (None, None, "b"),
        (-4, random_text("twice"), "b"),
        (-4, random_text("twice"), "b"),
        (-5, random_text("one version"), None),
        (-5, random_text("another version"), None),
        (-6, long_text, "b"),
        (-7, long_text + "!", "b"),
        (-8, "🙂 wide　spaces\x00and\x1cNUL İ", "é"),
    ]
