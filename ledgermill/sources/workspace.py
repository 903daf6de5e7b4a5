"""Storage for the jobs' intermediate tables and run reports.

Intermediate tables are written to the shared folder in ``spark.checkpoint.dir``, so they survive
executor loss.
"""

from __future__ import annotations

import atexit
import json
import logging
import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, when

from ledgermill.session import apply_join_safety_conf
from ledgermill.sources import files

log = logging.getLogger("ledgermill")

# Narrow tables with up to this many rows are broadcast to avoid shuffling the fact table in a join.
BROADCAST_ROWS = 500_000

_intermediate_tables: ContextVar[list] = ContextVar("own_tables")


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder. Only local sessions fall back to a temporary one, deleted on exit."""
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir.rstrip("/")
    if sc.master != "local" and not sc.master.startswith("local["):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    temp_dir = tempfile.TemporaryDirectory(
        prefix="ledgermill-", ignore_cleanup_errors=True
    )
    atexit.register(temp_dir.cleanup)
    sc.setCheckpointDir(temp_dir.name)
    return sc.getCheckpointDir()


def resolve_output_folder(
    spark: SparkSession, purpose: str, chosen: str | None = None
) -> str:
    """Return the caller's output folder if given, otherwise a unique path under the checkpoint folder."""
    return (
        chosen.rstrip("/")
        if chosen
        else f"{get_checkpoint_folder(spark)}/{purpose}-{uuid.uuid4().hex}"
    )


def write_table(rows: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Overwrite a Parquet table and read it back, so that its plan is not recomputed."""
    apply_join_safety_conf(rows.sparkSession)
    rows.write.parquet(path, mode="overwrite", partitionBy=list(partition_by) or None)
    return (
        rows.sparkSession.read.schema(rows.schema).parquet(path).select(*rows.columns)
    )


def write_with_quarantine(
    rows: DataFrame, is_invalid: Column, path: str
) -> tuple[DataFrame, DataFrame]:
    """Fill and return the tables ``verdict=accepted`` and ``verdict=quarantined`` under a path.

    It is one write, so every row lands in exactly one of the two.
    """
    verdict = when(is_invalid, "quarantined").otherwise("accepted")
    written_df = write_table(rows.withColumn("verdict", verdict), path, "verdict")
    return written_df.filter("verdict = 'accepted'"), written_df.filter(
        "verdict = 'quarantined'"
    )


def new_intermediate_path(spark: SparkSession) -> str:
    """Return a new intermediate table path, registered for cleanup by the enclosing `dropping_intermediates`."""
    path = resolve_output_folder(spark, "intermediate")
    _intermediate_tables.get([]).append(files.get_fs_and_path(spark, path))
    return path


def materialize(rows: DataFrame) -> DataFrame:
    """Compute a DataFrame once into an intermediate table, which also truncates its lineage."""
    return write_table(rows, new_intermediate_path(rows.sparkSession))


def is_broadcastable(materialized_df: DataFrame) -> bool:
    """Return whether a narrow, materialized table is small enough to broadcast. False if broadcasts are disabled."""
    broadcast_disabled = materialized_df.sparkSession.conf.get(
        "spark.sql.autoBroadcastJoinThreshold"
    ).startswith("-")
    return not broadcast_disabled and materialized_df.count() <= BROADCAST_ROWS


def broadcast_if_small(materialized_df: DataFrame) -> DataFrame:
    """Add a broadcast hint if `is_broadcastable`. Spark would only detect this after shuffling the fact table."""
    return (
        broadcast(materialized_df)
        if is_broadcastable(materialized_df)
        else materialized_df
    )


@contextmanager
def dropping_intermediates() -> Iterator[None]:
    """Delete the tables created by `materialize` within a block or decorated function when it exits.

    Use this for jobs that return a persisted output; a result that still reads a deleted table would be invalid.
    """
    created_paths = []
    token = _intermediate_tables.set(created_paths)
    try:
        yield
    finally:
        _intermediate_tables.reset(token)
        for fs, hadoop_path in created_paths:
            fs.delete(hadoop_path, True)


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run independent steps concurrently, so small stages do not leave executors idle, and return their results.

    All steps finish before this returns or raises. They inherit the caller's job group, and their
    intermediate tables are cleaned up by the caller's `dropping_intermediates` block.
    """
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
    return [future.result() for future in futures]


def report(spark: SparkSession, folder: str, **figures) -> None:
    """Log a job's metrics and write them to ``report.json`` in its output folder."""
    report_json = json.dumps(figures, ensure_ascii=False, default=str)
    log.info("%s: %s", folder, report_json)
    files.write_text_file(spark, f"{folder}/report.json", report_json + "\n")


def has_report(spark: SparkSession, folder: str) -> bool:
    """Return whether a job has completed in this folder. Its `report` is written last and acts as a success marker."""
    return files.exists(spark, f"{folder}/report.json")
