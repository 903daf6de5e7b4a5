"""Readers for the crawler's Parquet tables, each a ``<name>.parquet`` file or folder in a data folder."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import concat_ws, lit, unix_millis

from ledgermill import schemas
from ledgermill.session import tune_parallelism, apply_join_safety_conf
from ledgermill.sources import files
from ledgermill.sources.workspace import log


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the named table in a data folder."""
    return f"{data_dir}/{name}.parquet"


def read_parquet(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a Parquet table, selecting exactly the columns in the schema."""
    apply_join_safety_conf(spark)
    return spark.read.schema(schema).parquet(path).select(*schemas.columns(schema))


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load a crawler table by name and tune parallelism to its size."""
    path = table_path(data_dir, name)
    tune_parallelism(spark, files.total_size(spark, path))
    return read_parquet(spark, path, schemas.TABLES[name])


def list_part_files(spark: SparkSession, path: str) -> DataFrame:
    """List each part file's ``path`` and ``stamp``, a fingerprint that changes when the file is rewritten."""
    tune_parallelism(spark, files.total_size(spark, path))
    return spark.read.load(path, "binaryFile", recursiveFileLookup=True).select(
        "path", _file_fingerprint()
    )


def read_part_files(part_files_df: DataFrame, schema: str) -> DataFrame:
    """Read the given files from `list_part_files`, adding each file's ``stamp``. No other files are opened."""
    paths = [
        re.sub(r"[][{}*?\\]", r"\\\g<0>", path)
        for (path,) in part_files_df.select("path").collect()
    ]
    if not paths:
        return empty(part_files_df.sparkSession, f"{schema}, stamp string")
    return (
        part_files_df.sparkSession.read.schema(schema)
        .parquet(*paths)
        .select(*schemas.columns(schema), _file_fingerprint())
    )


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a scan across all cores if it has fewer input splits than cores.

    Pages compress so well that even a small split is expensive to parse. Large inputs are not shuffled.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(n_cores) if 0 < df.rdd.getNumPartitions() < n_cores else df


def empty(spark: SparkSession, schema: str) -> DataFrame:
    """Return an empty DataFrame that the optimizer can prune from unions and joins."""
    null_struct = lit(None).cast(f"struct<{schema}>").alias("row")
    return spark.range(1).filter(lit(False)).select(null_struct).select("row.*")


def read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read the output of previous runs, or return an empty DataFrame if the path does not exist."""
    if files.exists(spark, path):
        return read_parquet(spark, path, schema)
    log.warning("%s does not exist and counts as empty.", path)
    return empty(spark, schema)


def _file_fingerprint() -> Column:
    modified_ms = unix_millis("_metadata.file_modification_time")
    return concat_ws(
        " ", "_metadata.file_path", "_metadata.file_size", modified_ms
    ).alias("stamp")
