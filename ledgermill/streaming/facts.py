"""Streaming jobs for pages and facts: ingestion, new facts, latest reports and the refetch queue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, max_by, size

from ledgermill import schemas
from ledgermill.functions.labels import statement_types_where
from ledgermill.operators import audit, facts, pages
from ledgermill.operators.listing import deduplicate_stock_master
from ledgermill.operators.mart import join_stock_master, get_latest_period
from ledgermill.operators.relational import distinct_keys, join_dimension, union_batches
from ledgermill.plans.ingest import CrawlOutput
from ledgermill.sources.stores import KeyedTable
from ledgermill.sources.tables import load, read_or_empty, ensure_parallelism
from ledgermill.sources.workspace import materialize, resolve_output_folder
from ledgermill.streaming.arrivals import (
    read_table_stream,
    run_available_now,
    deduplicate_stream,
    run_foreach_batch,
)
from ledgermill.vocabulary import INCOME, STATEMENTS

NEW_FACTS_SCHEMA = (
    "statement string, period_raw string, fiscal_year_end string, raw_value string, "
    "metric_group string, metric_name string, stock_code string, currency string, "
    "period_end date, value double"
)
LATEST_REPORTS_SCHEMA = (
    "statement string, stock_code string, period_end date, metric_group string, metric_name string, "
    "stock_name string, currency string, raw_value string, value double"
)
REFETCH_QUEUE_SCHEMA = "stock_code string, missing array<string>, last_reason string"


def stream_ingest_pages(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Ingest newly stored pages, append their facts and failures, and return the fact table."""
    output_path = resolve_output_folder(spark, "live-ingest", out_dir)
    output = CrawlOutput(spark, output_path)

    def ingest_batch(batch_df: DataFrame, batch_id: int) -> None:
        output.add_pages(
            batch_id, materialize(pages.parse_pages(ensure_parallelism(batch_df)))
        )

    run_foreach_batch(
        read_table_stream(spark, data_dir, "statement_pages", files_per_batch),
        output_path,
        ingest_batch,
    )
    return output.facts.read().select(*pages.CELL_COLUMNS)


def stream_new_facts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Append each distinct fact once, dropping duplicates caused by retries and refetches."""
    output_path = resolve_output_folder(spark, "new-facts", out_dir)
    parsed_df = facts.parse_facts(
        read_table_stream(spark, data_dir, "raw_facts", files_per_batch)
    )
    deduped_df = facts.add_typed_columns(
        deduplicate_stream(parsed_df.select("statement", *facts.RAW_TEXT_COLUMNS))
    )
    writer = deduped_df.select(*schemas.columns(NEW_FACTS_SCHEMA)).writeStream
    run_available_now(
        spark,
        writer.format("parquet").option("path", f"{output_path}/new_facts"),
        output_path,
    )
    return read_or_empty(spark, f"{output_path}/new_facts", NEW_FACTS_SCHEMA)


def stream_latest_reports(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain each listed company's latest report, upserting newer or restated reports as they arrive.

    A stock's latest income period never decreases, so older facts are dropped permanently. Facts for
    later periods are buffered as candidates until their income statement arrives. The stock master is
    snapshotted on the first run, and each batch reads only the buckets that contain its stocks.
    """
    output_path = resolve_output_folder(spark, "latest-reports", out_dir)
    keys = ["stock_code"]
    candidates = KeyedTable(
        spark,
        f"{output_path}/candidates",
        f"{schemas.CURRENT_FACTS}, latest_period_end date",
        keys,
    )
    reports = KeyedTable(
        spark, f"{output_path}/latest_reports", LATEST_REPORTS_SCHEMA, keys
    )
    stock_names = KeyedTable(
        spark, f"{output_path}/names", "stock_code string, stock_name string", keys
    )
    if not stock_names.batches.numbers():
        stock_names.replace(
            0, deduplicate_stock_master(load(spark, data_dir, "stock_master"))
        )
    period = col("period_end")
    latest_period = col("latest_period_end")

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        incoming_df = facts.get_fact_versions(batch_df).select(
            *schemas.columns(schemas.CURRENT_FACTS)
        )
        stocks_df = materialize(distinct_keys(incoming_df, *keys))
        existing_df = join_dimension(
            candidates.read(before=batch_id, near=stocks_df), stocks_df, keys, "semi"
        )
        combined_df = incoming_df.unionByName(existing_df.drop("latest_period_end"))
        joined_df = join_dimension(
            combined_df,
            get_latest_period(combined_df.filter(col("statement") == INCOME)),
            keys,
        )
        current_df = candidates.replace(
            batch_id,
            facts.get_latest_versions(
                joined_df.filter(latest_period.isNull() | (period >= latest_period))
            ),
        )
        reports.replace(
            batch_id,
            join_stock_master(
                current_df.filter(period == latest_period),
                stock_names.read(near=stocks_df),
            ),
        )

    run_foreach_batch(
        read_table_stream(spark, data_dir, "raw_facts", files_per_batch),
        output_path,
        upsert_batch,
    )
    return reports.read()


def stream_refetch_queue(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain the queue of stocks to refetch as facts and failure log lines arrive.

    The streaming state holds four flags and one log entry per stock.
    """
    output_path = resolve_output_folder(spark, "refetch-queue", out_dir)
    queue = KeyedTable(
        spark, f"{output_path}/queue", REFETCH_QUEUE_SCHEMA, ["stock_code"]
    )
    events_df = union_batches(
        facts.route_by_filename(
            read_table_stream(spark, data_dir, "raw_facts", files_per_batch)
        ),
        audit.parse_failures(
            read_table_stream(spark, data_dir, "failure_log", files_per_batch)
        ),
    )
    stock_status_df = (
        facts.with_normalized_code(events_df)
        .filter(col("stock_code") != "")
        .groupBy("stock_code")
        .agg(
            *(
                bool_or(col("statement").eqNullSafe(statement)).alias(statement)
                for statement in STATEMENTS
            ),
            max_by("reason", "line_no").alias("last_reason"),
        )
        .withColumn("missing", statement_types_where(lambda statement: ~col(statement)))
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        changed_df = materialize(batch_df)
        queue.replace(
            batch_id,
            changed_df.filter(
                (size("missing") > 0) & audit.is_retryable("last_reason")
            ),
            changed_df,
        )

    run_foreach_batch(stock_status_df, output_path, upsert_batch)
    return queue.read()
