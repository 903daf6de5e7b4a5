"""Build fetch batches for the crawler and summarize its probe and fetch logs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    count,
    countDistinct,
    desc,
    floor,
    lit,
    max_by,
    struct,
    substring_index,
    when,
)

from ledgermill.functions.codes import page_url
from ledgermill.functions.text import strip
from ledgermill.operators.facts import with_normalized_code
from ledgermill.operators.ordered import (
    window_by_ranges,
    exact_median,
    compute_value_ranks,
)
from ledgermill.operators.relational import top_rows

BATCH_SIZE = 200
PROBE_PASSES = 2
PROXY_LIST_HEADER_LINES = 3
HTTP_OK = 200

OK = "ok"
EXHAUSTED = "exhausted"
PENDING = "pending"


def is_successful() -> Column:
    """Check whether a probe or fetch returned HTTP 200. A null status counts as a failure."""
    return col("status").eqNullSafe(HTTP_OK)


def deduplicate_attempts(attempts: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate on ``attempt_id`` and the given columns, since the log may deliver an attempt more than once."""
    return attempts.select("attempt_id", *columns).distinct()


def parse_list_entries(lines: DataFrame, skip: int = 0) -> DataFrame:
    """Return the stripped, non-blank lines of a list, excluding the first ``skip`` of them."""
    entries = lines.select("line_no", strip("line").alias("line")).filter(
        col("line") != ""
    )
    if not skip:
        return entries
    last_header_line = (
        entries.orderBy("line_no").limit(skip).agg(F.max("line_no")).scalar()
    )
    return entries.filter(col("line_no") > last_header_line)


def get_stocks_after_checkpoint(
    master: DataFrame, checkpoint: str | int | None
) -> DataFrame:
    """Return the stocks listed after a checkpoint, with normalized codes.

    The checkpoint is a stock code (its first occurrence is used), a list position, or None to
    start from the beginning. An unknown code yields an empty result.
    """
    stocks = with_normalized_code(master)
    if checkpoint is None:
        return stocks
    if isinstance(checkpoint, str):
        checkpoint = (
            stocks.filter(col("stock_code") == checkpoint)
            .agg(F.min("list_pos"))
            .scalar()
        )
    return stocks.filter(col("list_pos") > checkpoint)


def get_next_batch(
    master: DataFrame, checkpoint: str | int | None, batch_size: int = BATCH_SIZE
) -> DataFrame:
    """Return the first ``batch_size`` stocks from `get_stocks_after_checkpoint`."""
    return (
        get_stocks_after_checkpoint(master, checkpoint)
        .orderBy("list_pos")
        .limit(batch_size)
    )


def build_fetch_batches(
    stocks: DataFrame, url_template: str, batch_size: int = BATCH_SIZE
) -> DataFrame:
    """Split stocks, in list order, into numbered batches of page URLs."""
    bucketed, window = window_by_ranges(
        stocks.select("list_pos", "stock_code"), [], ["list_pos"]
    )
    index = col("position") - 1
    return window.number(bucketed, "position").select(
        "list_pos",
        "stock_code",
        (floor(index / batch_size) + 1).alias("batch_no"),
        (index % batch_size + 1).cast("int").alias("batch_pos"),
        page_url("stock_code", url_template).alias("url"),
        bucketed.agg(count("*")).scalar().alias("n_remaining"),
    )


def summarize_attempts(
    attempts: DataFrame,
    keys: Sequence[str],
    max_attempts: Column | int,
    *extra_aggs: Column,
) -> DataFrame:
    """Aggregate attempts numbered up to ``max_attempts`` by ``keys``, including any ``extra_aggs``.

    ``outcome`` is ok if any attempt succeeded, exhausted if the last allowed attempt was made, else pending.
    """
    attempt_no = col("attempt_no")
    outcome = when(bool_or(is_successful()), OK).when(
        bool_or(attempt_no == max_attempts), EXHAUSTED
    )
    return (
        attempts.filter(attempt_no <= max_attempts)
        .groupBy(*keys)
        .agg(
            outcome.otherwise(PENDING).alias("outcome"),
            F.min(when(is_successful(), attempt_no)).alias("first_success"),
            count("*").alias("n_attempts"),
            *extra_aggs,
        )
    )


def summarize_probes(probes: DataFrame) -> DataFrame:
    """Apply `summarize_attempts` to each probed proxy over the regular probe passes."""
    return summarize_attempts(
        probes.filter(col("attempt_no") >= 1), ["proxy"], PROBE_PASSES
    )


def summarize_listed_proxies(proxy_list: DataFrame, probes: DataFrame) -> DataFrame:
    """Return each listed proxy's outcome over both probe passes and its first successful pass."""
    entries = parse_list_entries(proxy_list, PROXY_LIST_HEADER_LINES)
    proxies = entries.groupBy(col("line").alias("proxy")).agg(
        F.min("line_no").alias("line_no")
    )
    return proxies.join(summarize_probes(probes), "proxy", "left").select(
        "proxy",
        "line_no",
        coalesce("outcome", lit(PENDING)).alias("outcome"),
        col("first_success").alias("ok_pass"),
        coalesce("n_attempts", lit(0)).alias("n_probes"),
    )


def summarize_stock_fetches(attempts: DataFrame) -> DataFrame:
    """Return the fetch outcome per crawl run and stock. A run allows one attempt per proxy in its pool."""
    required_columns = (
        "run_id",
        "stock_code",
        "attempt_no",
        "pool_size",
        "proxy",
        "status",
        "error",
    )
    deduplicated = with_normalized_code(
        deduplicate_attempts(
            attempts.filter(col("stock_code").isNotNull()), *required_columns
        )
    )
    return summarize_attempts(
        deduplicated,
        ["run_id", "stock_code"],
        col("pool_size"),
        countDistinct("proxy").alias("n_proxies"),
        max_by("error", struct("attempt_no", "attempt_id")).alias("last_error"),
    ).drop("first_success")


def score_proxies(attempts: DataFrame, probes: DataFrame) -> DataFrame:
    """Compute each proxy's crawl metrics and whether it passed its probe."""
    proxied_attempts = attempts.filter(col("proxy").isNotNull())
    with_short_errors = proxied_attempts.withColumn(
        "error", substring_index("error", "\n", 1)
    )
    deduplicated = deduplicate_attempts(
        with_short_errors, "proxy", "run_id", "status", "latency", "error"
    )
    totals = deduplicated.groupBy("proxy").agg(
        count("*").alias("n_attempts"),
        countDistinct("run_id").alias("n_runs"),
        avg(is_successful().cast("int")).alias("success_rate"),
    )
    latencies = compute_value_ranks(
        deduplicated.filter(is_successful()), ["proxy"], "latency"
    )
    medians = latencies.groupBy("proxy").agg(
        exact_median("latency").alias("median_latency")
    )
    error_counts = (
        deduplicated.filter(col("error").isNotNull())
        .groupBy("proxy", col("error").alias("top_error"))
        .count()
    )
    top_errors = top_rows(
        error_counts, ["proxy"], [desc("count"), "top_error"], 1, "rank"
    )
    probe_results = summarize_probes(probes).select(
        "proxy", (col("outcome") == OK).alias("passed_probe")
    )
    return (
        totals.join(medians, "proxy", "left")
        .join(top_errors.select("proxy", "top_error"), "proxy", "left")
        .join(probe_results, "proxy", "left")
        .fillna(False, "passed_probe")
    )
