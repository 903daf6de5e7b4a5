"""Derive per-stock outcomes from stored pages for a crawl batch or the refetch list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_union,
    coalesce,
    col,
    count,
    lit,
    max_by,
    size,
    struct,
    when,
)

from ledgermill.operators.crawl import PENDING
from ledgermill.operators.pages import FETCH_ORDER, INGESTED
from ledgermill.operators.relational import get_last_row_per_key, join_dimension
from ledgermill.operators.reshape import count_facts
from ledgermill.vocabulary import RETRIES_EXCEEDED, STATEMENTS


def get_attempted_pages(parsed_df: DataFrame) -> DataFrame:
    """Return each stock's parsed pages up to and including the first complete or skipped one, by fetch order."""
    fetch_order = struct(*FETCH_ORDER)
    terminal_df = parsed_df.filter(col("outcome") != RETRIES_EXCEEDED)
    cutoffs_df = terminal_df.groupBy("stock_code").agg(
        F.min(fetch_order).alias("last_try")
    )
    return (
        join_dimension(parsed_df, cutoffs_df, ["stock_code"])
        .filter(fetch_order <= coalesce("last_try", fetch_order))
        .drop("last_try")
    )


def get_batch_outcomes(batch_df: DataFrame, attempts_df: DataFrame) -> DataFrame:
    """Add each stock's final outcome from `get_attempted_pages` to a batch, or pending if it has no attempts."""
    outcomes_df = attempts_df.groupBy("stock_code").agg(
        max_by("outcome", struct(*FETCH_ORDER)).alias("outcome"),
        count("*").alias("n_tried"),
        F.sum("n_facts").alias("n_facts"),
    )
    return join_dimension(batch_df, outcomes_df, ["stock_code"]).fillna(
        {"outcome": PENDING, "n_tried": 0, "n_facts": 0}
    )


def get_latest_pages(incomplete_df: DataFrame, pages_df: DataFrame) -> DataFrame:
    """Return each incomplete stock's latest page id, with its existing statement types as ``before``."""
    latest_df = get_last_row_per_key(
        pages_df.select("stock_code", *FETCH_ORDER), ["stock_code"], FETCH_ORDER
    )
    existing_types = array_distinct("statements").alias("before")
    return incomplete_df.join(latest_df, "stock_code", "left").select(
        "stock_code", "page_id", existing_types
    )


def get_refetch_outcomes(latest_pages_df: DataFrame, parsed_df: DataFrame) -> DataFrame:
    """Report whether each page from `get_latest_pages` completed its stock's statements, and if not, why."""
    non_empty_tables = F.filter(
        "tables", lambda table: count_facts(table["periods"], table["lines"]) > 0
    )
    n_types_after = size(
        coalesce(array_union("before", non_empty_tables["statement"]), "before")
    )
    outcome = (
        when(n_types_after == len(STATEMENTS), "complete")
        .when(col("page_id").isNull(), PENDING)
        .when(col("outcome") == INGESTED, RETRIES_EXCEEDED)
        .otherwise(col("outcome"))
    )
    return latest_pages_df.join(parsed_df.drop("stock_code"), "page_id", "left").select(
        "stock_code",
        "page_id",
        coalesce("n_facts", lit(0)).alias("n_new_facts"),
        size("before").alias("types_before"),
        n_types_after.alias("types_after"),
        outcome.alias("outcome"),
    )
