"""Load a data directory's current facts, the input to the quality checks, analytics and models."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from ledgermill import schemas
from ledgermill.operators import facts
from ledgermill.session import tune_parallelism
from ledgermill.sources import files
from ledgermill.sources.stores import KeyedTable
from ledgermill.sources.tables import load, table_path
from ledgermill.vocabulary import STATEMENTS, TOP_LINES


def get_current_table(spark: SparkSession, base_dir: str) -> KeyedTable:
    """Return the persisted current facts table under ``base_dir``."""
    return KeyedTable(
        spark,
        f"{base_dir}/current_facts",
        schemas.CURRENT_FACTS,
        facts.FACT_KEY,
        "stock_code",
    )


def load_current(
    spark: SparkSession,
    data_dir: str,
    statements: Sequence[str] = STATEMENTS,
    lines: Sequence[str] = (),
    then: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Load current facts for ``statements``, optionally filtered to the metric names of the TOP_LINES in ``lines``.

    They are computed from the directory's raw facts. If it has only a persisted table (see `get_current_table`),
    that is read instead, so many jobs can share one scan of the store. ``then`` is an additional
    transformation, as in `facts.get_current_facts`.
    """
    metric_filter = (
        col("metric_name").isin([TOP_LINES[name][1] for name in lines])
        if lines
        else lit(True)
    )
    current_table = get_current_table(spark, data_dir)
    if (
        not files.exists(spark, table_path(data_dir, "raw_facts"))
        and current_table.batches.numbers()
    ):
        tune_parallelism(spark, current_table.size())
        return then(
            current_table.read().filter(
                metric_filter & col("statement").isin(*statements)
            )
        )
    raw_df = load(spark, data_dir, "raw_facts").filter(metric_filter)
    return facts.get_current_facts(
        raw_df, statements, whole_reports=not lines, then=then
    )
