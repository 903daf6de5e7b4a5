"""Crash-safe Parquet tables that are updated in batches.

Each batch is written to a numbered folder and is committed only once Spark writes its success marker.
Rerunning a batch overwrites its own folder, so retries are idempotent: no rows are lost or duplicated.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    explode,
    isnull,
    lit,
    pmod,
    xxhash64,
)

from ledgermill import schemas
from ledgermill.operators.relational import (
    get_last_row_per_key,
    join_dimension,
    union_batches,
)
from ledgermill.session import tune_parallelism
from ledgermill.sources import files, tables
from ledgermill.sources.workspace import (
    broadcast_if_small,
    is_broadcastable,
    materialize,
)

# Several slices per task reduce skew in an upsert, while each task still writes to only a few partitions.
_SLICES_PER_TASK = 4
# Partitions are compacted once they exceed this many files per partition or per task's worth of data.
MOST_FILES = 8


def batch_folder(path: str, batch_id: int) -> str:
    """Return the folder for a batch. IDs are zero-padded so that folder names sort in batch order."""
    return f"{path}/batch={batch_id:08d}"


class BatchTable:
    """An append-only table consisting of all committed batches."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_by: str | None = None,
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.partition_by = partition_by

    def numbers(self, before: int | None = None) -> list[int]:
        """Return the committed batch IDs in ascending order."""
        markers = files.glob_paths(
            self.spark, f"{self.path}/batch=*/{files.SUCCESS_MARKER}"
        )
        batch_ids = (
            int(marker.split("/")[-2].removeprefix("batch=")) for marker in markers
        )
        return sorted(
            batch_id for batch_id in batch_ids if before is None or batch_id < before
        )

    def next_number(self) -> int:
        """Return the ID that follows the last committed batch."""
        return max(self.numbers(), default=-1) + 1

    def write(self, batch_id: int, rows: DataFrame) -> DataFrame:
        """Write one batch and read it back."""
        rows.select(*schemas.columns(self.schema)).write.parquet(
            batch_folder(self.path, batch_id),
            mode="overwrite",
            partitionBy=self.partition_by,
        )
        return self.read_batches([batch_id]).drop("batch")

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current table, or its snapshot before the given batch. A missing table reads as empty."""
        return self.read_batches(self.numbers(before)).drop("batch")

    def read_batches(self, batch_ids: Sequence[int]) -> DataFrame:
        """Read the given batches, with each row's batch ID in a ``batch`` column."""
        schema = f"{self.schema}, batch bigint"
        if not batch_ids:
            return tables.empty(self.spark, schema)
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        folders = [batch_folder(self.path, batch_id) for batch_id in batch_ids]
        return reader.parquet(*folders).select(*schemas.columns(schema))


class KeyedTable:
    """A copy-on-write table in which each batch replaces all rows for the keys it affects.

    Storage is plain partitioned Parquet. A batch rewrites the partitions that contain its keys, and reads use
    the latest folder of each partition; older folders can be deleted. ``part`` is either an expression for the
    partition ID or a key column to hash into buckets. The first writer's shuffle partition count sets the
    number of buckets.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        part: Column | str | None = None,
    ):
        self.batches = BatchTable(
            spark, path, f"{schema}, is_placeholder boolean, part bigint", "part"
        )
        self.spark = spark
        self.path = path
        self.columns = schemas.columns(schema)
        self.keys = keys
        self._part_by = keys[0] if part is None else part

    def read(
        self, before: int | None = None, near: DataFrame | None = None
    ) -> DataFrame:
        """Read the current table, or its snapshot before a batch. ``near`` prunes to the partitions of those rows."""
        return self._read_parts(before, None if near is None else self._parts_of(near))

    def size(self) -> int:
        """Return the table's size on disk in bytes, excluding folders superseded by later batches."""
        return sum(
            files.total_size(self.spark, folder) for folder in self._folders(None, None)
        )

    def replace(
        self, batch_id: int, rows: DataFrame, affected_keys_df: DataFrame | None = None
    ) -> DataFrame:
        """Overwrite each key in ``rows`` and return the rows as stored. Delete other keys in ``affected_keys_df``."""
        if not self.batches.numbers(before=batch_id):
            return self._write(batch_id, rows, set())
        rows = materialize(rows.select(*self.columns))
        keys = union_batches(
            *(
                df.select(*self.keys)
                for df in (rows, affected_keys_df)
                if df is not None
            )
        ).distinct()
        keys = materialize(keys)
        partition_ids = self._parts_of(keys)
        n_target_files = max(
            len(partition_ids), self._fit_tasks(batch_id, partition_ids, rows)
        )
        shuffle_df, passthrough_df = self._set_aside(
            self._read_parts(batch_id, partition_ids), keys, n_target_files
        )
        unchanged_df = join_dimension(
            shuffle_df, broadcast_if_small(keys), self.keys, "anti"
        )
        self._write(
            batch_id, unchanged_df.unionByName(rows), partition_ids, passthrough_df
        )
        return rows

    def upsert(
        self, batch_id: int, rows: DataFrame, cluster_by: Sequence[str]
    ) -> DataFrame:
        """Like `replace` for a table with one row per key, but merge and repartition in a single shuffle.

        Rows are clustered by the ``cluster_by`` key columns so that they compress well. Existing rows
        that match no new row on the first of these columns are copied without a shuffle.
        """
        if not self.batches.numbers(before=batch_id):
            return self.replace(batch_id, rows)
        rows = materialize(rows.select(*self.columns))
        leading_keys_df = materialize(rows.select(cluster_by[0]).distinct())
        partition_ids = self._parts_of(leading_keys_df)
        n_tasks = self._fit_tasks(batch_id, partition_ids, rows)
        shuffle_df, passthrough_df = self._set_aside(
            self._read_parts(batch_id, partition_ids),
            leading_keys_df,
            max(len(partition_ids), n_tasks),
        )
        n_slices = _SLICES_PER_TASK * n_tasks // max(len(partition_ids), 1) + 1
        shuffle_keys = {
            "part": self._part,
            "slice": pmod(F.hash(*cluster_by), lit(n_slices)),
        }
        combined_df = union_batches(
            shuffle_df, rows.withColumn("is_new", lit(True))
        ).withColumns(shuffle_keys)
        merged_df = get_last_row_per_key(
            combined_df.repartition(*shuffle_keys),
            [*dict.fromkeys([*shuffle_keys, *cluster_by, *self.keys])],
            ["is_new"],
        )
        self.batches.write(batch_id, union_batches(merged_df, passthrough_df))
        return rows

    def _fit_tasks(
        self, batch_id: int, partition_ids: set[int], rows: DataFrame
    ) -> int:
        paths = [
            *self._folders(batch_id, partition_ids),
            *{path.rpartition("/")[0] for path in rows.inputFiles()},
        ]
        return tune_parallelism(
            self.spark, sum(files.total_size(self.spark, path) for path in paths)
        )

    def _set_aside(
        self, existing_df: DataFrame, keys: DataFrame, n_target_files: int
    ) -> tuple[DataFrame, DataFrame]:
        """Split existing rows into those a batch with these keys must shuffle and those it can copy as is."""
        passthrough_df = existing_df.limit(0)
        if len(
            existing_df.inputFiles()
        ) <= MOST_FILES * n_target_files and is_broadcastable(keys):
            existing_df, passthrough_df = (
                join_dimension(existing_df, broadcast(keys), keys.columns, how)
                for how in ("semi", "anti")
            )
        return existing_df, passthrough_df.withColumns(
            {"part": self._part, "is_placeholder": lit(None).cast("boolean")}
        )

    @cached_property
    def _part(self) -> Column:
        if isinstance(self._part_by, Column):
            return coalesce(self._part_by.cast("long"), lit(0))
        marker_prefix = f"{self.path}/_buckets-"
        if not files.glob_paths(self.spark, f"{marker_prefix}*"):
            files.write_text_file(
                self.spark,
                marker_prefix + self.spark.conf.get("spark.sql.shuffle.partitions"),
                "",
            )
        n_buckets = int(
            files.glob_paths(self.spark, f"{marker_prefix}*")[0].rpartition("-")[2]
        )
        return pmod(xxhash64(self._part_by), lit(n_buckets))

    def _parts_of(self, rows: DataFrame) -> set[int]:
        return {
            partition_id
            for (partition_id,) in rows.select(self._part).distinct().collect()
        }

    def _folders(self, before: int | None, partition_ids: set[int] | None) -> list[str]:
        committed_ids = set(self.batches.numbers(before))
        latest_folders = {}
        for folder in sorted(
            files.glob_paths(self.spark, f"{self.path}/batch=*/part=*")
        ):
            batch_id, partition_id = (
                int(name.partition("=")[2]) for name in folder.split("/")[-2:]
            )
            if batch_id in committed_ids and (
                partition_ids is None or partition_id in partition_ids
            ):
                latest_folders[partition_id] = folder
        return list(latest_folders.values())

    def _read_parts(
        self, before: int | None, partition_ids: set[int] | None
    ) -> DataFrame:
        reader = self.spark.read.schema(self.batches.schema)
        latest_folders = self._folders(before, partition_ids)
        rows = (
            reader.parquet(*latest_folders)
            if latest_folders
            else tables.empty(self.spark, self.batches.schema)
        )
        return rows.filter(isnull("is_placeholder")).select(*self.columns)

    def _write(
        self,
        batch_id: int,
        rows: DataFrame,
        partition_ids: set[int],
        *passthrough_dfs: DataFrame,
    ) -> DataFrame:
        # A placeholder row ensures that a partition gets a new folder even if all its rows were deleted.
        partition_col = explode(lit(sorted(partition_ids)).cast("array<bigint>")).alias(
            "part"
        )
        placeholders_df = self.spark.range(1, numPartitions=1).select(
            partition_col, lit(True).alias("is_placeholder")
        )
        partitioned_df = union_batches(
            rows.select(*self.columns, self._part.alias("part")), placeholders_df
        )
        output_df = union_batches(
            partitioned_df.hint("rebalance", "part"), *passthrough_dfs
        )
        return self.batches.write(batch_id, output_df).select(*self.columns)
