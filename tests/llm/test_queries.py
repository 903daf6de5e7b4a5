import hashlib

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from ledgermill.llm import definitions, queries
from tests.support import assert_same_rows


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.exact_duplicates, definitions.EXACT_DUPLICATES_SQL),
        (queries.near_duplicates, definitions.NEAR_DUPLICATES_SQL),
    ],
    ids=["exact_duplicates", "near_duplicates"],
)
def test_query_matches_sql_definition(spark, sample_dir, query, sql):
    with duckdb.connect() as connection:
        connection.register(
            "documents", pq.read_table(f"{sample_dir}/documents.parquet")
        )
        assert_same_rows(query(spark, sample_dir), connection.sql(sql).to_arrow_table())


def test_secret_spans_digest_includes_only_strong_matches(spark, tmp_path):
    # This is a fake credential used only for testing.
    pq.write_table(
        pa.table({"doc_id": [1], "text": ["é user=ann token=abcdefgh"]}),
        tmp_path / "documents.parquet",
    )
    digest = hashlib.sha256(b"assign:11:25").hexdigest()
    assert_same_rows(
        queries.secret_spans(spark, str(tmp_path)),
        [(1, 1, 0, 0, digest, "account:2:10,assign:11:25")],
    )
