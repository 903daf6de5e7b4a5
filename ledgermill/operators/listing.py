"""Parse captures of the exchange's securities list and track changes between them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_except,
    array_position,
    coalesce,
    col,
    collect_set,
    count,
    get,
    inline_outer,
    least,
    lit,
    map_from_arrays,
    posexplode,
    sort_array,
    struct,
    transform,
    when,
)

from ledgermill.operators.facts import with_normalized_code
from ledgermill.operators.ordered import window_by_ranges
from ledgermill.operators.relational import (
    get_last_row_per_key,
    all_not_null,
    top_rows,
    union_batches,
)
from ledgermill.sources.html_tables import extract_html_tables
from ledgermill.vocabulary import STOCK_LIST_HEADERS

TABLE_CLASS = "table-stocklist"
CAPTURE_ORDER = ("listing_id", "row_idx")


def parse_listing_pages(pages: DataFrame) -> DataFrame:
    """Parse ``html`` into a ``stocks`` array, which is null if the page has no usable table.

    Each element has a code, a name and ``other_columns``, a map of the remaining cells (e.g. lot size) by header.
    """
    extracted = extract_html_tables(pages, TABLE_CLASS)
    tables = extracted.select("listing_id", "crawl_date", inline_outer("tables"))
    header = get("header_rows", 0)

    def header_index(name: Column | str) -> Column:
        return array_position(header, name).cast("int") - 1

    column_indexes = {
        column: header_index(name) for column, name in STOCK_LIST_HEADERS.items()
    }
    other_headers = array_except(
        array_compact(header), lit(list(STOCK_LIST_HEADERS.values()))
    )

    def parse_stock_row(row: Column) -> Column:
        other_columns = map_from_arrays(
            other_headers,
            transform(other_headers, lambda name: get(row, header_index(name))),
        )
        required_fields = (
            get(row, index).alias(column) for column, index in column_indexes.items()
        )
        return struct(*required_fields, other_columns.alias("other_columns"))

    stocks = when(
        least(*column_indexes.values()) >= 0, transform("body_rows", parse_stock_row)
    )
    return tables.select("listing_id", "crawl_date", stocks.alias("stocks"))


def explode_listing_rows(parsed_pages: DataFrame) -> DataFrame:
    """Explode the output of `parse_listing_pages` into one row per security, without normalizing the codes."""
    rows = parsed_pages.select(
        "listing_id", "crawl_date", posexplode("stocks").alias("row_idx", "stock")
    )
    return rows.select(*CAPTURE_ORDER, "crawl_date", "stock.*")


def extract_stock_listing(pages: DataFrame) -> DataFrame:
    """Extract the securities from stored listing pages, with normalized codes."""
    return with_normalized_code(explode_listing_rows(parse_listing_pages(pages))).drop(
        "other_columns"
    )


def build_daily_snapshots(listing: DataFrame) -> DataFrame:
    """Return each code's name per crawl date, using the last capture where captures overlap."""
    return get_last_row_per_key(
        listing, ["stock_code", "crawl_date"], CAPTURE_ORDER
    ).drop(*CAPTURE_ORDER)


def deduplicate_stock_master(master: DataFrame) -> DataFrame:
    """Keep the first row for each normalized code in the stock list."""
    normalized = with_normalized_code(master.filter(col("stock_code").isNotNull()))
    return top_rows(normalized, ["stock_code"], ["list_pos"], 1, "entry").drop("entry")


def diff_listing(snapshots: DataFrame, master: DataFrame) -> DataFrame:
    """Compare the latest daily snapshot with the stock list and label each stock insert, delist, rename or keep."""
    latest_snapshot = snapshots.filter(
        col("crawl_date") == snapshots.agg(F.max("crawl_date")).scalar()
    )
    incoming = latest_snapshot.filter(all_not_null("stock_code")).withColumnRenamed(
        "stock_name", "new_name"
    )
    existing = deduplicate_stock_master(master).select(
        "list_pos", "stock_code", col("stock_name").alias("old_name")
    )
    new_name = col("new_name")
    action = (
        when(col("list_pos").isNull(), "insert")
        .when(col("crawl_date").isNull(), "delist")
        .when(new_name.isNotNull() & ~new_name.eqNullSafe(col("old_name")), "rename")
        .otherwise("keep")
    )
    return existing.join(incoming, "stock_code", "full").select(
        "list_pos",
        "stock_code",
        action.alias("action"),
        "old_name",
        "new_name",
        coalesce("new_name", "old_name").alias("stock_name"),
    )


def apply_listing_changes(changes: DataFrame) -> DataFrame:
    """Build the updated stock list from `diff_listing`, flagging delisted stocks and appending new ones.

    Existing stocks keep their positions because the crawl checkpoint depends on them.
    """
    bucketed_inserts, window = window_by_ranges(
        changes.filter(col("list_pos").isNull()), [], ["stock_code"]
    )
    max_position = changes.agg(coalesce(F.max("list_pos"), lit(0))).scalar()
    appended = window.number(bucketed_inserts, "list_pos").withColumn(
        "list_pos", col("list_pos") + max_position
    )
    combined = union_batches(changes.filter(all_not_null("list_pos")), appended)
    return combined.select(
        "list_pos",
        "stock_code",
        "stock_name",
        (col("action") == "delist").alias("delisted"),
    )


def build_name_history(snapshots: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per run of consecutive snapshots listing a code under one name.

    A code has at most one row per calendar day, which bounds the window partitions and the array of dates.
    """
    observations = snapshots.filter(all_not_null("stock_code"))
    dates = observations.agg(sort_array(collect_set("crawl_date"))).scalar()
    numbered = observations.withColumn(
        "snapshot", array_position(dates, col("crawl_date"))
    )
    # Gaps and islands: snapshot number minus row number stays constant until a snapshot is skipped.
    row_number = F.row_number().over(
        Window.partitionBy("stock_code", "stock_name").orderBy("snapshot")
    )
    runs = (
        numbered.withColumn("run", col("snapshot") - row_number)
        .groupBy("stock_code", "stock_name", "run")
        .agg(
            F.min("crawl_date").alias("valid_from"),
            F.max("snapshot").cast("int").alias("last_snapshot"),
            count("*").alias("n_snapshots"),
        )
    )
    valid_to = get(dates, col("last_snapshot")).alias("valid_to")
    return runs.select(
        "stock_code", "valid_from", valid_to, "stock_name", "n_snapshots"
    )
