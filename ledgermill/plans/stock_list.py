"""Jobs that maintain the stock list: import it from the exchange, normalize it and track its changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, countDistinct

from ledgermill.functions.text import null_if_missing
from ledgermill.operators import facts, listing
from ledgermill.operators.mart import get_listed_codes
from ledgermill.operators.ordered import window_by_ranges
from ledgermill.operators.relational import collect_counts_by
from ledgermill.sources.tables import load, ensure_parallelism
from ledgermill.sources.text_files import (
    scan_stock_master,
    write_csv,
    write_stock_master,
)
from ledgermill.sources.workspace import (
    dropping_intermediates,
    materialize,
    new_intermediate_path,
    resolve_output_folder,
    report,
    write_table,
)
from ledgermill.vocabulary import STOCK_LIST_HEADERS


@dropping_intermediates()
def import_stock_listing(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse stored snapshots of the exchange's securities list into the stock list file.

    Also writes a ``securities`` table that includes the listing's remaining columns.
    """
    output_dir = resolve_output_folder(spark, "listing", out_dir)
    parsed_df = materialize(
        listing.parse_listing_pages(_load_listing_pages(spark, data_dir))
    )
    securities_df = write_table(
        listing.explode_listing_rows(parsed_df), f"{output_dir}/securities"
    ).drop("other_columns")
    write_csv(
        securities_df.orderBy(*listing.CAPTURE_ORDER),
        f"{output_dir}/stock_list",
        STOCK_LIST_HEADERS,
    )
    invalid_pages_df = write_table(
        parsed_df.filter(col("stocks").isNull()).drop("stocks"),
        f"{output_dir}/unusable_pages",
    )
    report(
        spark,
        output_dir,
        rows=securities_df.count(),
        pages_without_table=invalid_pages_df.count(),
    )
    return securities_df


@dropping_intermediates()
def normalize_stock_master(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Normalize every code in the stock list to five digits and rewrite the list.

    The crawl depends on this file, so a staging copy is written and read back first. The stored list is
    overwritten only if every code round-trips at the same position.
    """
    output_dir = resolve_output_folder(spark, "stock-list", out_dir)
    master_df = load(spark, data_dir, "stock_master").withColumn(
        "raw_code", col("stock_code")
    )
    is_changed = (~col("raw_code").eqNullSafe(col("stock_code"))).alias("changed")
    normalized_df = facts.with_normalized_code(master_df).select(
        "list_pos", "raw_code", "stock_code", "stock_name", is_changed
    )
    staging_path = new_intermediate_path(spark)
    write_stock_master(normalized_df, staging_path)

    ranged_df, window = window_by_ranges(normalized_df, [], ["list_pos"])
    expected_df = window.number(ranged_df, "position").select(
        "position", null_if_missing("stock_code")
    )
    if not expected_df.subtract(
        scan_stock_master(spark, staging_path).drop("stock_name")
    ).isEmpty():
        raise RuntimeError(
            f"The new stock list does not read back as it was written, so {output_dir} is unchanged."
        )
    write_stock_master(normalized_df, f"{output_dir}/stock_list")
    report(spark, output_dir, codes_changed=normalized_df.filter("changed").count())
    return normalized_df


@dropping_intermediates()
def merge_listing_into_master(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge new, renamed and delisted securities from the latest exchange listing into the stock list.

    The merged list is written as CSV and as a table, which can be the input to the next merge.
    """
    output_dir = resolve_output_folder(spark, "merged-list", out_dir)
    diff_df = listing.diff_listing(
        _load_snapshots(spark, data_dir), load(spark, data_dir, "stock_master")
    )
    changes_df = write_table(diff_df, f"{output_dir}/changes")
    merged_df = write_table(
        listing.apply_listing_changes(changes_df), f"{output_dir}/merged_list"
    )
    write_csv(
        merged_df.orderBy("list_pos"),
        f"{output_dir}/stock_list",
        STOCK_LIST_HEADERS | {"delisted": "delisted"},
    )
    report(spark, output_dir, actions=collect_counts_by(changes_df, "action"))
    return changes_df.drop("list_pos")


@dropping_intermediates()
def stock_name_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build and write each security's name history from the listing snapshots."""
    history_df = listing.build_name_history(_load_snapshots(spark, data_dir))
    return write_table(
        history_df, f"{resolve_output_folder(spark, 'names', out_dir)}/name_history"
    )


def unlisted_stock_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the stocks that the mart drops for not being on the stock list, with their last listed date."""
    raw_df = load(spark, data_dir, "raw_facts").filter(col("stock_code").isNotNull())
    unlisted_df = facts.filter_by_stocks(
        raw_df, get_listed_codes(load(spark, data_dir, "stock_master")), "anti"
    )
    summary_df = (
        facts.add_typed_columns(facts.compact_facts(unlisted_df))
        .groupBy("stock_code")
        .agg(
            count("*").alias("n_facts"),
            countDistinct("source_file").alias("n_files"),
            F.max("period_end").alias("latest_period_end"),
        )
    )
    listing_df = listing.extract_stock_listing(_load_listing_pages(spark, data_dir))
    last_listed_df = listing_df.groupBy("stock_code").agg(
        F.max("crawl_date").alias("last_listed")
    )
    return summary_df.join(last_listed_df, "stock_code", "left")


def _load_listing_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_parallelism(load(spark, data_dir, "listing_pages"))


def _load_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(
        listing.build_daily_snapshots(
            listing.extract_stock_listing(_load_listing_pages(spark, data_dir))
        )
    )
