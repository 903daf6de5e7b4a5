"""Extract tables from stored HTML pages. Each page is parsed once, in the task that reads it."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import struct, transform
from pyspark.sql.types import ArrayType, StringType, StructType
from pyspark.sql.pandas.types import to_arrow_schema

from ledgermill.functions.grids import clean_cell
from ledgermill.session import set_defaults
from ledgermill.sources import markup

cloudpickle.register_pickle_by_value(markup)

# CSS classes of a table's container and of the site's "no data" notice, and the currency label.
CONTAINER_CLASS = "content"
EMPTY_NOTICE_CLASS = "empty"
CURRENCY_LABEL = "币种："

# As Python objects, a page's cells take many times more memory than its HTML. To bound memory use, workers
# receive small Arrow batches and flush their results after every CHARS_PER_CHUNK characters of input.
_SMALL_ARROW_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "15m"}
CHARS_PER_CHUNK = 1 << 20

_ROWS_TYPE = ArrayType(ArrayType(StringType()))
_TABLE_SCHEMA = (
    StructType()
    .add("container", "string")
    .add("header_rows", _ROWS_TYPE)
    .add("body_rows", _ROWS_TYPE)
)
_PARSE_RESULT_SCHEMA = (
    StructType()
    .add("has_empty_notice", "boolean")
    .add("currency_text", "string")
    .add("tables", ArrayType(_TABLE_SCHEMA))
)


def extract_html_tables(
    pages_df: DataFrame, table_class: str, containers: Sequence[str | None] = (None,)
) -> DataFrame:
    """Replace the ``html`` column with ``has_empty_notice``, ``currency_text`` and ``tables``.

    ``tables`` has one ``(container, header_rows, body_rows)`` struct per container class: the first table
    of ``table_class`` in the first matching div, or in the whole page if the container is ``None``. The
    row arrays are null if the table is missing or its expanded spans do not fit in memory.
    Short rows are not padded; `table_width` gives the width to pad them to.
    """
    set_defaults(pages_df.sparkSession, _SMALL_ARROW_BATCH_CONF)
    passthrough_schema = pages_df.drop("html").schema
    arrow_result_schema = to_arrow_schema(_PARSE_RESULT_SCHEMA)

    def find_table(page: markup.Page, container: str | None) -> tuple:
        scope = (
            page.find("div", CONTAINER_CLASS, container)
            if container
            else page.elements[0]
        )
        table = scope and page.find("table", table_class, within=scope)
        try:
            return (container, *(page.rows(table) if table else (None, None)))
        except MemoryError:
            return container, None, None

    def parse_page(html: str) -> dict:
        page = markup.Page(html)
        return {
            "has_empty_notice": page.find("div", EMPTY_NOTICE_CLASS) is not None,
            "currency_text": page.text_around(CURRENCY_LABEL),
            "tables": [find_table(page, container) for container in containers],
        }

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            results, n_chars = [], 0
            for end, html_scalar in enumerate(batch["html"], 1):
                html = html_scalar.as_py() or ""
                results.append(parse_page(html))
                n_chars += len(html)
                if n_chars >= CHARS_PER_CHUNK or end == len(batch):
                    result_batch = pa.RecordBatch.from_pylist(
                        results, arrow_result_schema
                    )
                    passthrough = batch[end - len(result_batch) : end].drop_columns(
                        "html"
                    )
                    results, n_chars = [], 0
                    yield pa.record_batch(
                        passthrough.columns + result_batch.columns,
                        passthrough.schema.names + result_batch.schema.names,
                    )

    parsed_df = pages_df.mapInArrow(
        parse_batches,
        StructType(passthrough_schema.fields + _PARSE_RESULT_SCHEMA.fields),
    )
    return parsed_df.withColumn("tables", transform("tables", _clean_table))


def _clean_table(table: Column) -> Column:
    def clean_rows(field_name: str) -> Column:
        return transform(
            table[field_name], lambda row: transform(row, clean_cell)
        ).alias(field_name)

    return struct(
        table["container"].alias("container"),
        clean_rows("header_rows"),
        clean_rows("body_rows"),
    )
