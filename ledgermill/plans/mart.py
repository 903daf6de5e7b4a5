"""Publish the report mart and its calendar, and refresh them incrementally."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    concat,
    count,
    explode,
    isnull,
    lit,
    shiftrightunsigned,
    when,
    xxhash64,
)

from ledgermill import schemas
from ledgermill.functions.amounts import format_amount, parse_amount
from ledgermill.functions.periods import utc_midnight
from ledgermill.operators import facts, mart
from ledgermill.operators.relational import (
    diff_rows,
    collect_counts_by,
    distinct_keys,
    join_dimension,
    union_batches,
)
from ledgermill.plans.store import NEW_FILES_SINCE
from ledgermill.sources.statement_files import open_fact_store
from ledgermill.sources.stores import BatchTable, KeyedTable
from ledgermill.sources.tables import list_part_files, load, read_part_files, table_path
from ledgermill.sources.text_files import scan_stock_master, write_csv
from ledgermill.sources.workspace import (
    broadcast_if_small,
    dropping_intermediates,
    materialize,
    resolve_output_folder,
    report,
    run_concurrently,
    write_table,
)
from ledgermill.vocabulary import CALENDAR_HEADERS, MART_HEADERS, STATEMENTS

_MANIFEST_SCHEMA = (
    "stamp string, source_file string, stock_code string, checksum bigint"
)


def publish_calendar(calendar_df: DataFrame, out_dir: str) -> DataFrame:
    """Write the reporting calendar as a table and as CSV."""
    stored_df = write_table(calendar_df, f"{out_dir}/calendar")
    write_csv(stored_df, f"{out_dir}/calendar_csv", CALENDAR_HEADERS)
    return stored_df


@dropping_intermediates()
def publish_mart(
    spark: SparkSession, fact_store: str, stock_list: str, out_dir: str
) -> DataFrame:
    """Write the calendar and the mart as tables, and the mart as sorted CSV per statement type.

    The fact store can be Parquet or a folder of statement CSV files, and the stock list Parquet or CSV.
    The store is shuffled by stock twice: once for the calendar and row counts, and once for the facts.
    """
    raw_df, rejections = open_fact_store(spark, fact_store, out_dir)
    master_df = scan_stock_master(spark, stock_list)

    def build_counts_and_calendar() -> tuple[DataFrame, DataFrame]:
        counts_df = materialize(mart.count_rows_by_stock(raw_df))
        return counts_df, publish_calendar(mart.aggregate_calendar(counts_df), out_dir)

    (stock_counts_df, calendar_df), metric_order_df = run_concurrently(
        spark,
        build_counts_and_calendar,
        lambda: materialize(facts.compute_metric_order(raw_df)),
    )
    mart_df = write_table(
        mart.build_mart(raw_df, master_df, calendar_df, metric_order_df),
        f"{out_dir}/mart",
    )
    # Re-parse the amounts after sorting to keep them out of the shuffle.
    sorted_df = mart.sort_mart(mart_df.drop("value")).withColumn(
        "value", parse_amount("raw_value")
    )
    formatted_df = sorted_df.withColumn("value", format_amount("value"))
    _, counts_before, counts_after = run_concurrently(
        spark,
        lambda: write_csv(
            formatted_df, f"{out_dir}/mart_csv", MART_HEADERS, partition_by="statement"
        ),
        lambda: dict(
            mart.count_calendar_joined_rows(stock_counts_df, calendar_df).collect()
        ),
        lambda: collect_counts_by(mart_df, "statement"),
    )
    for statement in set(STATEMENTS) - set(counts_after):
        write_csv(
            mart_df.limit(0), f"{out_dir}/mart_csv/statement={statement}", MART_HEADERS
        )
    report(
        spark,
        out_dir,
        rows_before=dict(sorted(counts_before.items())),
        rows_after=counts_after,
        **rejections,
    )
    return mart_df


def build_report_mart(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish every listed company's annual reports and latest report, for all four statements."""
    output_path = resolve_output_folder(spark, "mart", out_dir)
    return publish_mart(
        spark,
        table_path(data_dir, "raw_facts"),
        table_path(data_dir, "stock_master"),
        output_path,
    )


def reporting_calendar(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish each stock's latest income-statement period and the fiscal months it has used."""
    calendar_df = mart.build_calendar(load(spark, data_dir, "raw_facts"))
    return publish_calendar(
        calendar_df, resolve_output_folder(spark, "calendar", out_dir)
    )


def mart_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five mart rows of each statement type, in published order."""
    preview_df = mart.preview_mart(
        load(spark, data_dir, "raw_facts"), load(spark, data_dir, "stock_master")
    )
    return preview_df.select(
        "statement",
        "row_rank",
        "stock_code",
        "period_end",
        "order_index",
        *facts.METRIC_KEY,
        "raw_value",
        "value",
    )


def mart_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows of each statement type at the start of a mart build and after each stage."""
    raw_df = load(spark, data_dir, "raw_facts")
    group_cols = ("statement", "stock_code")
    calendar_df = materialize(mart.build_calendar(raw_df))
    month_counts_df = calendar_df.groupBy("stock_code").agg(
        count("*").alias("n_months")
    )
    mart_df = mart.build_mart(
        raw_df, load(spark, data_dir, "stock_master"), calendar_df
    )
    stage_counts_df = union_batches(
        spark.range(1).select(explode(lit(list(STATEMENTS))).alias("statement")),
        facts.route_by_filename(raw_df)
        .groupBy("statement", "source_file")
        .agg(lit(1).alias("n_files"), count("*").alias("n_raw")),
        facts.compact_facts(raw_df)
        .groupBy(*group_cols)
        .agg(count("*").alias("n_clean"))
        .join(month_counts_df, "stock_code", "left")
        .withColumn("n_with_calendar", col("n_clean") * coalesce("n_months", lit(1))),
        mart_df.groupBy(*group_cols).agg(
            count("*").alias("n_mart"), lit(1).alias("n_stocks")
        ),
    )
    count_cols = (
        "n_files",
        "n_raw",
        "n_clean",
        "n_with_calendar",
        "n_mart",
        "n_stocks",
    )
    return (
        stage_counts_df.groupBy("statement")
        .agg(*(F.sum(name).alias(name) for name in count_cols))
        .fillna(0)
    )


class IncrementalMart:
    """A persisted mart and calendar, refreshed incrementally as the fact store and stock list change.

    A manifest (``holdings``) records the source files and stocks in each Parquet part file of the store,
    with a checksum. A refresh detects added, rewritten and removed part files from the file listing, and
    reads only those that contain a stock it has to rebuild.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.mart = KeyedTable(spark, f"{folder}/mart", schemas.MART, ["stock_code"])
        self.calendar = KeyedTable(
            spark, f"{folder}/calendar", schemas.CALENDAR, ["stock_code"]
        )
        self.line_order = KeyedTable(
            spark, f"{folder}/line_order", schemas.LINE_ORDER, ["source_file"]
        )
        self.changes = BatchTable(
            spark, f"{folder}/changes", f"action string, {schemas.MART}"
        )
        self.holdings = BatchTable(spark, f"{folder}/holdings", _MANIFEST_SCHEMA)
        self.inputs = BatchTable(
            spark,
            f"{folder}/inputs",
            "stamp string, stock_code string, stock_name string",
        )

    @dropping_intermediates()
    def build(self, store_path: str, master: DataFrame, row_filter: Column) -> None:
        """Run the initial full build on the rows matching ``row_filter``. The next refresh picks up the rest."""
        raw_df = read_part_files(
            list_part_files(master.sparkSession, store_path), schemas.RAW_FACTS
        )
        manifest_df = materialize(
            _build_manifest(
                raw_df.withColumn("is_included", row_filter.eqNullSafe(True)),
                "is_included",
            )
        )
        # Give partially loaded files a stamp that matches no file listing, so the next refresh reprocesses them.
        stamp = when(bool_and("is_included"), col("stamp")).otherwise(
            concat(lit("part of "), "stamp")
        )
        restamped_df = join_dimension(
            manifest_df.filter("is_included"),
            manifest_df.groupBy("stamp").agg(stamp.alias("seen_as")),
            ["stamp"],
        )
        processed_stamps_df = (
            self.holdings.write(0, restamped_df.withColumn("stamp", col("seen_as")))
            .select("stamp")
            .distinct()
        )

        raw_df = raw_df.filter(row_filter)
        calendar_df = self.calendar.replace(0, mart.build_calendar(raw_df))
        metric_order_df = self.line_order.replace(0, facts.compute_metric_order(raw_df))
        self.mart.replace(
            0, mart.build_mart(raw_df, master, calendar_df, metric_order_df)
        )
        self.inputs.write(
            0, union_batches(processed_stamps_df, mart.get_listed_names(master))
        )

    @dropping_intermediates()
    def refresh(self, store_path: str, master: DataFrame) -> DataFrame:
        """Rebuild the stocks whose files or names changed, and return the rows to insert and delete.

        The processed files and names are checkpointed last, so an interrupted refresh can safely be rerun.
        """
        batch_no = self.inputs.next_number()
        part_files_df = materialize(list_part_files(master.sparkSession, store_path))
        inputs_df = union_batches(
            part_files_df.select("stamp"), mart.get_listed_names(master)
        )
        input_diff_df = materialize(
            diff_rows(self.inputs.read_batches([batch_no - 1]).drop("batch"), inputs_df)
        )
        if input_diff_df.isEmpty() and batch_no not in self.holdings.numbers():
            return self.changes.read_batches([]).drop("batch")

        added_facts_df = read_part_files(
            part_files_df.join(input_diff_df, "stamp", "semi"), schemas.RAW_FACTS
        )
        removed_entries_df = join_dimension(
            self.holdings.read(before=batch_no),
            input_diff_df.filter("action = 'delete'"),
            ["stamp"],
            "semi",
        )
        added_entries_df = self.holdings.write(
            batch_no, _build_manifest(added_facts_df)
        )
        manifest_diff_df = materialize(
            diff_rows(removed_entries_df.drop("stamp"), added_entries_df.drop("stamp"))
        )
        # Line order is shared by all stocks in a source file, so any change invalidates the whole file.
        manifest_df = join_dimension(
            self.holdings.read(), part_files_df, ["stamp"], "semi"
        )
        affected_entries_df = join_dimension(
            manifest_df,
            distinct_keys(manifest_diff_df, "source_file"),
            ["source_file"],
            "semi",
        )
        stocks_df = materialize(
            distinct_keys(
                union_batches(affected_entries_df, manifest_diff_df, input_diff_df),
                "stock_code",
            )
        )
        stocks_df = broadcast_if_small(stocks_df)
        files_to_read_df = part_files_df.join(
            affected_entries_df.union(facts.filter_by_stocks(manifest_df, stocks_df))
            .select("stamp")
            .distinct(),
            "stamp",
        )
        changes_df = self._rebuild(
            batch_no,
            read_part_files(files_to_read_df, schemas.RAW_FACTS),
            master,
            manifest_diff_df,
            stocks_df,
        )
        self.inputs.write(batch_no, inputs_df)
        return changes_df

    def _rebuild(
        self,
        batch_no: int,
        raw_df: DataFrame,
        master: DataFrame,
        manifest_diff_df: DataFrame,
        stocks: DataFrame,
    ) -> DataFrame:
        changed_files_df = broadcast_if_small(
            materialize(distinct_keys(manifest_diff_df, "source_file"))
        )
        metric_order_df = facts.compute_metric_order(
            join_dimension(raw_df, changed_files_df, ["source_file"], "semi")
        )
        self.line_order.replace(batch_no, metric_order_df, changed_files_df)
        affected_facts_df = materialize(
            facts.filter_by_stocks(raw_df.drop("stamp"), stocks)
        )
        calendar_df = self.calendar.replace(
            batch_no, mart.build_calendar(affected_facts_df), stocks
        )
        rebuilt_df = mart.build_mart(
            affected_facts_df,
            facts.filter_by_stocks(master, stocks),
            calendar_df,
            self.line_order.read(near=affected_facts_df),
        )
        previous_df = facts.filter_by_stocks(
            self.mart.read(before=batch_no, near=stocks), stocks
        )
        return self.changes.write(
            batch_no,
            diff_rows(previous_df, self.mart.replace(batch_no, rebuilt_df, stocks)),
        )


def refresh_report_mart(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    since: dt.date = NEW_FILES_SINCE,
) -> DataFrame:
    """Incrementally refresh a persisted mart, and return the inserts and deletes for downstream consumers.

    If the mart does not exist yet, it is first built from the files written before ``since``.
    """
    incremental_mart = IncrementalMart(
        spark, resolve_output_folder(spark, "live-mart", out_dir)
    )
    store_path = table_path(data_dir, "raw_facts")
    master_df = load(spark, data_dir, "stock_master")
    if not incremental_mart.inputs.numbers():
        incremental_mart.build(
            store_path, master_df, col("written_at") < utc_midnight(since)
        )
    return incremental_mart.refresh(store_path, master_df)


def _build_manifest(raw_df: DataFrame, *extra_keys: str) -> DataFrame:
    """Compute a checksum per part file, source file and stock. Row hashes are summed, so row order is irrelevant."""
    hash_inputs = (
        expr for name in facts.RAW_TEXT_COLUMNS for expr in (isnull(name), name)
    )
    checksum = F.sum(shiftrightunsigned(xxhash64("row_no", *hash_inputs), 32)).alias(
        "checksum"
    )
    normalized_df = facts.with_normalized_code(facts.route_by_filename(raw_df))
    return normalized_df.groupBy("stamp", "source_file", "stock_code", *extra_keys).agg(
        checksum
    )
