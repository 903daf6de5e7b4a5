"""Streaming jobs for crawler monitoring: error rates, proxy outages and page origins."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    floor,
    inline,
    lit,
    min_by,
    shiftright,
    struct,
    unix_micros,
    when,
)

from ledgermill.functions.periods import MICROS_PER_SECOND, time_bucket
from ledgermill.operators.crawl import deduplicate_attempts, is_successful
from ledgermill.operators.facts import with_normalized_code
from ledgermill.operators.ordered import window_by_ranges
from ledgermill.operators.relational import join_dimension, union_batches
from ledgermill.sources.stores import BatchTable, KeyedTable
from ledgermill.sources.workspace import materialize, resolve_output_folder
from ledgermill.streaming.arrivals import (
    read_table_stream,
    deduplicate_stream,
    run_foreach_batch,
)

BLOCKED_STATUSES = (403, 429)
MIN_OUTAGE_FAILURES = 5
MAX_DELIVERY_SECONDS = 120
_DAY_SECONDS = 24 * 60 * 60
# Page IDs are assigned in arrival order. This many low-order bits vary within a partition.
_PAGE_BITS = 20

HOURLY_RATES_SCHEMA = (
    "window_start timestamp, proxy string, n_attempts bigint, n_failed bigint, n_blocked bigint, "
    "failure_rate double, mean_latency double"
)
OUTAGES_SCHEMA = (
    "proxy string, first_attempt_id bigint, first_failed_at timestamp, last_failed_at timestamp, "
    "n_failures bigint, recovered_at timestamp"
)
PAGE_ORIGINS_SCHEMA = "page_id bigint, stock_code string, n_candidates bigint, attempt_id bigint, run_id bigint, proxy string"
_PROXY_HISTORY_SCHEMA = (
    "attempt_id bigint, proxy string, started_at timestamp, status int, day bigint"
)
_PROXY_DAY_INDEX_SCHEMA = (
    "proxy string, day bigint, started_at timestamp, attempt_id bigint"
)
_PAGES_AND_ATTEMPTS_SCHEMA = (
    "stock_code string, at timestamp, page_id bigint, attempt_id bigint, run_id bigint, proxy string, "
    "slot bigint, day bigint"
)


def stream_fetch_error_rates(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Aggregate failures, blocked requests and latency per proxy and UTC hour. Late records update their window."""
    output_path = resolve_output_folder(spark, "error-rates", out_dir)
    rates = KeyedTable(
        spark,
        f"{output_path}/hourly_rates",
        HOURLY_RATES_SCHEMA,
        ["window_start", "proxy"],
        _week_bucket("window_start"),
    )
    attempts_df = read_table_stream(spark, data_dir, "fetch_attempts", files_per_batch)
    hourly_df = (
        deduplicate_stream(
            attempts_df.select(
                "attempt_id", "proxy", "started_at", "status", "latency"
            ),
            ["attempt_id"],
        )
        .groupBy(F.window("started_at", "1 hour"), "proxy")
        .agg(
            count("*").alias("n_attempts"),
            count_if(~is_successful()).alias("n_failed"),
            count_if(col("status").isin(*BLOCKED_STATUSES)).alias("n_blocked"),
            avg("latency").alias("mean_latency"),
        )
        .withColumn("window_start", col("window.start"))
        .withColumn("failure_rate", col("n_failed") / col("n_attempts"))
    )
    run_foreach_batch(
        hourly_df,
        output_path,
        lambda batch_df, batch_id: rates.replace(batch_id, materialize(batch_df)),
    )
    return rates.read()


def find_outages(
    attempts_df: DataFrame, min_failures: int = MIN_OUTAGE_FAILURES
) -> DataFrame:
    """Find each proxy's runs of at least ``min_failures`` consecutive failures and their recovery times.

    Uses gaps-and-islands grouping: the failures in a run and the success that ends it all have the
    same number of preceding successes.
    """
    ordered_df, window = window_by_ranges(
        attempts_df, ["proxy"], ["started_at", "attempt_id"]
    )
    is_success = is_successful().cast("long")
    failed_at = when(~is_successful(), col("started_at"))
    return (
        window.running(ordered_df, {"n_successes": (F.sum, is_success)})
        .groupBy("proxy", (col("n_successes") - is_success).alias("run"))
        .agg(
            min_by("attempt_id", _attempt_sort_key()).alias("first_attempt_id"),
            F.min(failed_at).alias("first_failed_at"),
            F.max(failed_at).alias("last_failed_at"),
            count(failed_at).alias("n_failures"),
            F.max(when(is_successful(), col("started_at"))).alias("recovered_at"),
        )
        .filter(col("n_failures") >= min_failures)
        .drop("run")
    )


def stream_proxy_outages(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain a table of proxy outages (five or more consecutive failures) and their recovery times.

    A late record can split or extend an existing outage, but cannot affect anything before an earlier
    success. Each batch therefore recomputes its proxies from an anchor: a known success before the
    proxy's earliest record in the batch. The attempt history is partitioned by day and an index stores
    each proxy's active days and last success per day, so only partitions from the anchor onward are read.
    """
    output_path = resolve_output_folder(spark, "outages", out_dir)
    keys = ["proxy"]
    history = BatchTable(
        spark, f"{output_path}/attempts", _PROXY_HISTORY_SCHEMA, partition_by="day"
    )
    day_index = KeyedTable(
        spark, f"{output_path}/diary", _PROXY_DAY_INDEX_SCHEMA, ["proxy", "day"]
    )
    outages = KeyedTable(spark, f"{output_path}/outages", OUTAGES_SCHEMA, keys)
    anchor = col("anchor")

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        incoming_df = history.write(
            batch_id, batch_df.withColumn("day", _epoch_day("started_at"))
        )
        proxies_df = materialize(
            incoming_df.groupBy(*keys).agg(F.min("started_at").alias("earliest"))
        )
        index_df = join_dimension(
            day_index.read(before=batch_id, near=proxies_df), proxies_df, keys, "inner"
        )
        last_success = F.max(
            when(col("started_at") < col("earliest"), _attempt_sort_key())
        ).alias("anchor")
        anchors_df = materialize(index_df.groupBy(*keys).agg(last_success))

        days_df = join_dimension(index_df, anchors_df, keys).filter(
            anchor.isNull() | (col("day") >= _epoch_day("anchor.started_at"))
        )
        history_df = join_dimension(
            _filter_day_partitions(history.read(before=batch_id), days_df),
            anchors_df,
            keys,
            "inner",
        )
        after_anchor_df = history_df.filter(
            anchor.isNull() | (_attempt_sort_key() > anchor)
        )
        recomputed_df = find_outages(
            deduplicate_attempts(
                union_batches(incoming_df, after_anchor_df),
                "proxy",
                "started_at",
                "status",
            )
        )
        existing_df = join_dimension(
            outages.read(before=batch_id, near=proxies_df), anchors_df, keys, "inner"
        )
        unchanged_df = existing_df.filter(
            _attempt_sort_key("first_failed_at", "first_attempt_id") < anchor
        )
        outages.replace(
            batch_id, union_batches(unchanged_df, recomputed_df), proxies_df
        )

        entries_df = union_batches(
            index_df.withColumn("is_ok", lit(True)),
            incoming_df.withColumn("is_ok", is_successful()),
        )
        daily_df = entries_df.groupBy("proxy", "day").agg(
            F.max(when(col("is_ok"), _attempt_sort_key())).alias("last")
        )
        day_index.replace(batch_id, daily_df.select("proxy", "day", "last.*"))

    attempts_df = read_table_stream(spark, data_dir, "fetch_attempts", files_per_batch)
    run_foreach_batch(
        attempts_df.filter(col("proxy").isNotNull()), output_path, upsert_batch
    )
    return outages.read()


def assign_time_buckets(events_df: DataFrame) -> DataFrame:
    """Assign each page to its MAX_DELIVERY_SECONDS time bucket, and each attempt to its own and the next."""
    bucket = time_bucket("at", MAX_DELIVERY_SECONDS)
    buckets = when(col("page_id").isNull(), array(bucket, bucket + 1)).otherwise(
        array(bucket)
    )
    return events_df.withColumn("slot", explode(buckets))


def match_pages_to_attempts(bucketed_df: DataFrame) -> DataFrame:
    """For each page, count the attempts that started within the delivery window and return the latest.

    Uses a sweep line per stock and time bucket instead of a range join. Each attempt adds 1 when it
    starts and subtracts 1 when it expires, and each page takes the running state at its timestamp.
    """

    def make_sweep_event(offset_seconds: int, delta: int) -> Column:
        event_micros = unix_micros("at") + offset_seconds * MICROS_PER_SECOND
        return struct(event_micros.alias("moment"), lit(delta).alias("change"))

    is_page = col("page_id").isNotNull()
    sweep_events = when(is_page, array(make_sweep_event(0, 0))).otherwise(
        array(make_sweep_event(0, 1), make_sweep_event(MAX_DELIVERY_SECONDS, -1))
    )
    order_by = ["moment", desc("change"), "attempt_id", "page_id"]
    events_df, window = window_by_ranges(
        bucketed_df.select("*", inline(sweep_events)), ["stock_code", "slot"], order_by
    )
    attempt_start = when(
        col("change") == 1, struct("moment", "attempt_id", "run_id", "proxy")
    )
    running_df = window.running(
        events_df,
        {"n_candidates": (F.sum, col("change")), "origin": (F.max, attempt_start)},
    )
    pages_df = running_df.filter(is_page).withColumn(
        "origin", when(col("n_candidates") > 0, col("origin"))
    )
    return pages_df.select("page_id", "stock_code", "n_candidates", "origin.*").drop(
        "moment"
    )


def stream_match_pages_to_attempts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Match each incoming page to the attempt and proxy that fetched it.

    Pages and attempts can arrive in either order, so each batch recomputes every time bucket that has
    new events. The event history is partitioned by day, and only the partitions for those buckets are read.
    """
    output_path = resolve_output_folder(spark, "page-origins", out_dir)
    bucket_keys = ["stock_code", "slot"]
    history = BatchTable(
        spark, f"{output_path}/events", _PAGES_AND_ATTEMPTS_SCHEMA, partition_by="day"
    )
    origins = KeyedTable(
        spark,
        f"{output_path}/page_origins",
        PAGE_ORIGINS_SCHEMA,
        ["page_id"],
        shiftright("page_id", _PAGE_BITS),
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        day = coalesce(floor(col("slot") * MAX_DELIVERY_SECONDS / _DAY_SECONDS), lit(0))
        incoming_df = history.write(
            batch_id, assign_time_buckets(batch_df).withColumn("day", day)
        )
        history_df = join_dimension(
            _filter_day_partitions(history.read(before=batch_id), incoming_df),
            incoming_df.select(*bucket_keys).distinct(),
            bucket_keys,
            "semi",
        )
        origins.replace(
            batch_id,
            match_pages_to_attempts(incoming_df.unionByName(history_df).distinct()),
        )

    pages_df = read_table_stream(spark, data_dir, "statement_pages", files_per_batch)
    attempts_df = read_table_stream(
        spark, data_dir, "fetch_attempts", files_per_batch
    ).filter(col("stock_code").isNotNull())
    events_df = union_batches(
        pages_df.select("stock_code", col("fetched_at").alias("at"), "page_id"),
        attempts_df.select(
            "stock_code", col("started_at").alias("at"), "attempt_id", "run_id", "proxy"
        ),
    )
    run_foreach_batch(with_normalized_code(events_df), output_path, upsert_batch)
    return origins.read()


def _epoch_day(timestamp_col: str) -> Column:
    """Return the number of UTC days since the epoch, or 0 for a null timestamp."""
    return coalesce(time_bucket(timestamp_col, _DAY_SECONDS), lit(0))


def _week_bucket(timestamp_col: str) -> Column:
    return time_bucket(timestamp_col, 7 * _DAY_SECONDS)


def _filter_day_partitions(history_df: DataFrame, days_df: DataFrame) -> DataFrame:
    """Filter to the days in ``days_df``, collected as literals to enable partition pruning."""
    return history_df.filter(
        col("day").isin([day for (day,) in days_df.select("day").distinct().collect()])
    )


def _attempt_sort_key(
    started_at: str = "started_at", attempt_id: str = "attempt_id"
) -> Column:
    """Return a struct that orders a proxy's attempts by start time, then attempt ID."""
    return struct(
        col(started_at).alias("started_at"), col(attempt_id).alias("attempt_id")
    )
