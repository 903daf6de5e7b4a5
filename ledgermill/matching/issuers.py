"""Entity resolution for stock codes of the same issuer, such as secondary trading counters and former codes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count

from ledgermill.functions.fingerprints import set_fingerprint
from ledgermill.operators import facts
from ledgermill.operators.components import connected_components_by_keys
from ledgermill.operators.relational import distinct_keys, join_dimension
from ledgermill.sources.tables import load
from ledgermill.vocabulary import BALANCE_SHEET

# Smaller balance sheets could match by chance.
MIN_BALANCE_SHEET_LINES = 10


def resolve_issuers(raw_facts: DataFrame) -> DataFrame:
    """Map each stock to its issuer: the smallest code transitively linked to it by identical balance sheets."""
    sheet_fingerprints = (
        facts.get_current_facts(raw_facts, [BALANCE_SHEET])
        .filter(col("value").isNotNull())
        .groupBy("stock_code", "period_end")
        .agg(set_fingerprint(*facts.METRIC_KEY, "raw_value").alias("sheet"))
        .filter(col("sheet.size") >= MIN_BALANCE_SHEET_LINES)
    )
    components = connected_components_by_keys(
        sheet_fingerprints, ["period_end", "sheet"], "stock_code"
    )
    component_sizes = components.groupBy(col("root").alias("issuer_code")).agg(
        (count("*") + 1).alias("n_stocks")
    )
    stocks = distinct_keys(facts.get_fact_versions(raw_facts), "stock_code").join(
        components, "stock_code", "left"
    )
    issuer_mapping = stocks.select(
        "stock_code", coalesce("root", "stock_code").alias("issuer_code")
    )
    return join_dimension(issuer_mapping, component_sizes, ["issuer_code"]).fillna(
        1, "n_stocks"
    )


def link_same_issuer_stocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group stock codes by issuer, transitively linking stocks with identical balance sheets."""
    return resolve_issuers(load(spark, data_dir, "raw_facts"))
