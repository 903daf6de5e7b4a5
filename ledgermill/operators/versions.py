"""Track changes to facts across crawls: restatements, superseded files and pending changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, exists, first, lit, size, struct

from ledgermill.functions.amounts import parse_amount
from ledgermill.functions.periods import parse_period_end
from ledgermill.operators import facts, pages
from ledgermill.operators.facts import FACT_KEY, SERIES_KEY, WRITE_ORDER
from ledgermill.operators.ordered import window_by_ranges
from ledgermill.operators.relational import (
    get_last_row_per_key,
    join_dimension,
    all_not_null,
    union_batches,
)
from ledgermill.operators.reshape import melt_metrics
from ledgermill.sources.workspace import materialize

# Columns compared for change detection between two writes of a fact.
TRACKED_COLUMNS = ("raw_value", "currency")


def filter_new_or_updated(incoming_df: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Return the incoming facts that are missing from ``stored_df`` or newer than the stored version.

    Both inputs must hold current facts only. They are repartitioned by series, which compresses far
    better than a join on the full key would.
    """
    stored_versions_df = stored_df.select(
        *FACT_KEY, struct(*WRITE_ORDER).alias("stored_as")
    )
    combined_df = union_batches(
        incoming_df.withColumn("has_arrived", lit(True)), stored_versions_df
    ).repartition(*SERIES_KEY)
    stored_version = first("stored_as", ignorenulls=True).over(
        Window.partitionBy(*SERIES_KEY, "period_end")
    )
    is_newer = col("stored_as").isNull() | (struct(*WRITE_ORDER) > col("stored_as"))
    return (
        combined_df.withColumn("stored_as", stored_version)
        .filter(col("has_arrived") & is_newer)
        .select(*incoming_df.columns)
    )


def build_version_history(raw_df: DataFrame) -> DataFrame:
    """Build the version history (SCD type 2) of each restated fact, with ``valid_from`` and ``valid_to``.

    Few facts are restated, so an aggregation finds them first and only their writes are sorted.
    """
    writes_df = facts.get_fact_versions(raw_df).select(
        *FACT_KEY, *WRITE_ORDER, struct(*TRACKED_COLUMNS).alias("reading")
    )
    is_restated = (F.min("reading") != F.max("reading")).alias("differ")
    restated_df = writes_df.groupBy(*FACT_KEY).agg(is_restated).filter("differ")
    partitioned_df, window = window_by_ranges(
        materialize(join_dimension(writes_df, restated_df, FACT_KEY, "semi")),
        FACT_KEY,
        WRITE_ORDER,
    )

    with_previous_df = window.running(
        partitioned_df,
        {"before": (F.max, struct(*WRITE_ORDER, "reading"))},
        include_own=False,
    )
    changes_df = with_previous_df.filter(
        ~col("reading").eqNullSafe(col("before.reading"))
    )
    versions_df = materialize(
        window.number(changes_df, "version_no").select(
            *FACT_KEY,
            col("version_no").cast("int"),
            "reading.*",
            parse_amount("reading.raw_value").alias("value"),
            parse_amount("before.reading.raw_value").alias("previous_value"),
            col("written_at").alias("valid_from"),
        )
    )
    valid_to_df = versions_df.select(
        *FACT_KEY,
        (col("version_no") - 1).alias("version_no"),
        col("valid_from").alias("valid_to"),
    )
    return versions_df.join(valid_to_df, [*FACT_KEY, "version_no"], "left")


def summarize_file_usage(raw_df: DataFrame) -> DataFrame:
    """Count each source file's rows that are current, superseded or missing part of their key."""
    row_counts_df = (
        facts.parse_facts(raw_df)
        .groupBy("source_file", "statement")
        .agg(
            count("*").alias("n_rows"),
            count_if(~all_not_null(*FACT_KEY)).alias("n_unkeyed"),
        )
    )
    current_counts_df = (
        facts.get_current_facts(raw_df)
        .groupBy("source_file")
        .agg(count("*").alias("n_current"))
    )
    usage_df = row_counts_df.join(current_counts_df, "source_file", "left").fillna(
        0, "n_current"
    )
    return usage_df.select(
        "source_file",
        "statement",
        "n_rows",
        "n_current",
        "n_unkeyed",
        (col("n_rows") - col("n_current") - col("n_unkeyed")).alias("n_superseded"),
        (col("n_current") == 0).alias("can_archive"),
    )


def get_pending_changes(pages_df: DataFrame, raw_df: DataFrame) -> DataFrame:
    """Count the facts that each stock's latest table of each statement type would add or change in the store.

    The latest table is selected before unpivoting, and the store is filtered to the stocks that
    have one before it is deduplicated to current facts.
    """
    table_key = ["stock_code", "statement"]
    normalized_df = facts.with_normalized_code(
        pages_df.filter(col("stock_code").isNotNull())
    )
    has_date = exists(
        "periods", lambda period: parse_period_end(period["period_raw"]).isNotNull()
    )
    tables_df = pages.explode_tagged_tables(
        pages.parse_pages(normalized_df), "fetched_at"
    ).filter(has_date & (size("lines") > 0))
    latest_df = materialize(
        get_last_row_per_key(tables_df, table_key, pages.FETCH_ORDER)
    )

    cells_df = melt_metrics(latest_df).withColumn(
        "period_end", parse_period_end("period_raw")
    )
    crawled_df = get_last_row_per_key(
        cells_df.filter(all_not_null(*FACT_KEY)), FACT_KEY, ["line_idx", "period_idx"]
    )
    stored_df = facts.get_latest_versions(
        join_dimension(
            facts.get_fact_versions(raw_df),
            latest_df.select(*table_key),
            table_key,
            "semi",
        )
    )
    joined_df = crawled_df.select(
        *FACT_KEY, "page_id", struct(*TRACKED_COLUMNS).alias("on_page")
    ).join(
        stored_df.select(*FACT_KEY, struct(*TRACKED_COLUMNS).alias("in_store")),
        list(FACT_KEY),
        "full",
    )
    page_values = col("on_page")
    stored_values = col("in_store")
    return joined_df.groupBy(*table_key).agg(
        F.max("page_id").alias("page_id"),
        count_if(stored_values.isNull()).alias("n_new"),
        count_if(page_values != stored_values).alias("n_changed"),
        count_if(page_values == stored_values).alias("n_same"),
        count_if(page_values.isNull()).alias("n_store_only"),
    )
