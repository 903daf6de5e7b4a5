"""Tests that a Python worker holds only a few parsed pages in memory at a time, regardless of partition size."""

import pytest

from ledgermill.cli import JOBS
from tests import plain
from tests.support import assert_same_rows, settings
from tests.test_ingest import NOW, make_company_page

MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def make_large_pages(n_pages):
    """Build synthetic pages, each with a unique currency and padded to over half a megabyte."""
    html = make_company_page(*plain.STATEMENT_TYPES) + f"<!--{'x' * 600_000}-->"
    return [
        (page_id, f"{page_id:05d}", NOW, html.replace("港元", f"币{page_id}"))
        for page_id in range(n_pages)
    ]


@pytest.fixture
def two_pages_at_a_time(spark, monkeypatch):
    """Patch mapInArrow to fail any task that yields more than two pages in one batch."""
    dataframe_cls = type(spark.range(0))
    original_map_in_arrow = dataframe_cls.mapInArrow

    def patched_map_in_arrow(df, func, schema):
        def check_batch_sizes(batches):
            for batch in func(batches):
                if len(batch) > 2:
                    raise ValueError(f"{len(batch)} parsed pages were held at once")
                yield batch

        assert df.sparkSession.conf.get(MAX_BATCH_BYTES_KEY) == "15m"
        return original_map_in_arrow(df, check_batch_sizes, schema)

    monkeypatch.setattr(dataframe_cls, "mapInArrow", patched_map_in_arrow)
    with settings(spark, {MAX_BATCH_BYTES_KEY: "64m"}):
        spark.conf.unset(MAX_BATCH_BYTES_KEY)
        yield


def test_parsed_results_stay_aligned_with_pages_across_batches(
    spark, make_data, two_pages_at_a_time
):
    input_dir = make_data(statement_pages=[*make_large_pages(6), (6, None, NOW, None)])
    currencies_df = JOBS["currency_captions"](spark, input_dir).select(
        "page_id", "currency"
    )
    assert_same_rows(
        currencies_df, [*((page_id, f"币{page_id}") for page_id in range(6)), (6, None)]
    )
