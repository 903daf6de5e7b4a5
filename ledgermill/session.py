"""SparkSession setup and configuration tuned for these jobs. The jobs also run in any other session."""

from __future__ import annotations

from pyspark.sql import SparkSession

_STARTUP_CONF = {
    "spark.ui.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A job or micro-batch generates more classes than the 100 that Spark's codegen cache holds by default.
    "spark.sql.codegen.cache.maxEntries": "2000",
}

_JOIN_SAFETY_CONF = {
    # One stock or file can hold a third of the store, so splitting skewed partitions is worth an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Facts have repetitive labels and compress about 20x in Parquet. Without this factor the
    # planner would underestimate table sizes and broadcast tables that are too large.
    "spark.sql.sources.fileCompressionFactor": "20",
    # Outputs are partitioned by statement type or validation result, so tasks can keep all writers open and skip the sort.
    "spark.sql.maxConcurrentOutputFileWriters": "8",
}

_DEFAULT_CONF = _JOIN_SAFETY_CONF | {
    "spark.sql.session.timeZone": "UTC",
    # AQE regenerates the plan description after each stage, and simple mode is faster.
    "spark.sql.ui.explainMode": "simple",
    # Facts compress so well that a few megabytes on disk already justify several tasks.
    "spark.sql.files.openCostInBytes": "256k",
    "spark.sql.files.maxPartitionBytes": "32m",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}

# This much Parquet holds about 700,000 facts, which need a few hundred megabytes in a sort or aggregation.
BYTES_PER_TASK = 4 << 20
_MAX_TASKS = 50_000
_SMALL_PARTITION_CONF = {
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32m",
}


def set_defaults(spark: SparkSession, defaults: dict[str, str]) -> list[str]:
    """Apply defaults for the config keys that are not already set, and return those keys."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    return unset_keys


def apply_join_safety_conf(spark: SparkSession) -> None:
    """Enable skew join handling, conservative broadcast estimates and concurrent writers, unless already configured."""
    set_defaults(spark, _JOIN_SAFETY_CONF)


def tune_parallelism(spark: SparkSession, n_bytes: int) -> int:
    """Scale scan and shuffle parallelism for a table of ``n_bytes`` on disk, and return the target task count.

    Spark sizes tasks by compressed bytes, which would put twenty million facts into one task. Partition counts
    are only ever increased, and nothing changes if the task count is within the default parallelism.
    """
    n_tasks = min(n_bytes // BYTES_PER_TASK + 1, _MAX_TASKS)
    if n_tasks > spark.sparkContext.defaultParallelism:
        set_defaults(spark, _SMALL_PARTITION_CONF)
        fallbacks = {
            "spark.sql.files.minPartitionNum": "1",
            "spark.sql.adaptive.coalescePartitions.initialPartitionNum": spark.conf.get(
                "spark.sql.shuffle.partitions"
            ),
        }
        for key, fallback in fallbacks.items():
            if n_tasks > int(spark.conf.get(key, None) or fallback):
                spark.conf.set(key, n_tasks)
    return n_tasks


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. ``settings`` and the cluster's SQL options override the defaults."""
    builder = SparkSession.builder.appName("ledgermill").config(
        map=_STARTUP_CONF | (settings or {})
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    set_defaults(spark, _DEFAULT_CONF)
    return spark
