"""Infer a standard chart of accounts from the financial statements.

The chart consists of widely reported line items in their typical order. Another label is a synonym
of a standard line if the companies that use it omit that line and report the label in its position.
This needs no dictionary, so it also matches other writing systems and completely different wordings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_intersect,
    array_max,
    array_min,
    array_union,
    avg,
    coalesce,
    col,
    collect_list,
    countDistinct,
    desc,
    exp,
    explode,
    greatest,
    lit,
    log,
    lower,
    row_number,
    size,
    split,
    struct,
    when,
)

from ledgermill.functions.text import remove_whitespace
from ledgermill.operators.facts import METRIC_KEY, get_fact_versions
from ledgermill.operators.relational import join_dimension, top_rows
from ledgermill.sources.tables import load
from ledgermill.sources.workspace import (
    dropping_intermediates,
    materialize,
    resolve_output_folder,
    write_table,
)

# A line is standard if at least this share and number of the companies with that statement type
# report it. This bounds the chart at four times the average statement length.
MIN_COVERAGE, MIN_COMPANIES = 0.25, 3

# Synonym log-odds terms: the prior, the penalty per contradicting company, and the bonus for identical wording.
_PRIOR = -3.0
_PER_CONTRADICTION = -3.0
_SAME_WORDING = 4.0

_LINE_KEY = ["statement", *METRIC_KEY]
_SOURCE_TABLE_KEY = ["source_file", "stock_code"]


def get_line_positions(raw_facts: DataFrame) -> DataFrame:
    """Return the first row number of each line item per source file and stock."""
    return (
        get_fact_versions(raw_facts)
        .groupBy(*_SOURCE_TABLE_KEY, *_LINE_KEY)
        .agg(F.min("row_no").alias("row_no"))
    )


def infer_chart_of_accounts(line_positions: DataFrame) -> DataFrame:
    """Return the standard lines with their ``coverage`` and a per-statement ``account_no``."""
    company_counts = line_positions.groupBy("statement").agg(
        countDistinct("stock_code").alias("n_companies")
    )
    standard_lines = (
        join_dimension(
            _count_stocks_per_line(line_positions), company_counts, ["statement"]
        )
        .filter(
            col("n_stocks")
            >= greatest(col("n_companies") * MIN_COVERAGE, lit(MIN_COMPANIES))
        )
        .select(
            *_LINE_KEY, (col("n_stocks") / (col("n_companies") + 1)).alias("coverage")
        )
    )
    position = row_number().over(
        Window.partitionBy(*_SOURCE_TABLE_KEY).orderBy("row_no")
    )
    account_no = row_number().over(
        Window.partitionBy("statement").orderBy("usual_place", *METRIC_KEY)
    )
    return (
        join_dimension(line_positions, standard_lines, _LINE_KEY, "inner")
        .withColumn("place", position)
        .groupBy(*_LINE_KEY, "coverage")
        .agg(avg("place").alias("usual_place"))
        .select(*_LINE_KEY, account_no.alias("account_no"), "coverage")
    )


def map_to_chart(line_positions: DataFrame, chart: DataFrame) -> DataFrame:
    """Classify each label as a ``standard`` line, a ``synonym`` of one, or company-specific (``own``)."""
    with_accounts = join_dimension(line_positions, chart.drop("coverage"), _LINE_KEY)
    is_standard = col("account_no").isNotNull()
    outlines = (
        with_accounts.filter(is_standard)
        .groupBy(*_SOURCE_TABLE_KEY)
        .agg(collect_list(struct("row_no", "account_no")).alias("outline"))
    )
    accounts = chart.groupBy("statement").agg(
        collect_list("account_no").alias("accounts")
    )
    unmatched_lines = join_dimension(
        join_dimension(with_accounts.filter(~is_standard), outlines, _SOURCE_TABLE_KEY),
        accounts,
        ["statement"],
    )
    standard_names = chart.withColumnsRenamed(
        {"metric_group": "standard_group", "metric_name": "standard_name"}
    )
    missing_accounts = unmatched_lines.select(
        *_SOURCE_TABLE_KEY, *_LINE_KEY, explode(_missing_accounts()).alias("account_no")
    )
    candidates = join_dimension(
        missing_accounts, standard_names, ["statement", "account_no"]
    )
    # If several labels fit the same gap in a table, the one most similar to the account name gets the vote.
    with_similarity = materialize(
        candidates.withColumn(
            "wording", _char_jaccard_similarity("metric_name", "standard_name")
        )
    )
    gap_key = [*_SOURCE_TABLE_KEY, "account_no"]
    voting_stock = when(col("wording") == col("best_wording"), col("stock_code"))
    votes = (
        join_dimension(
            with_similarity,
            with_similarity.groupBy(*gap_key).agg(
                F.max("wording").alias("best_wording")
            ),
            gap_key,
        )
        .groupBy(*_LINE_KEY, "account_no", "coverage", "wording")
        .agg(
            countDistinct("stock_code").alias("n_fits"),
            countDistinct(voting_stock).alias("n_votes"),
        )
    )

    label_counts = _count_stocks_per_line(line_positions)
    # A missing line is stronger evidence the higher its coverage. A missing optional line is weak
    # evidence, since among thousands of labels some fall into its gap by chance.
    log_odds = (
        _PRIOR
        - col("n_votes") * log(1 - col("coverage")) * col("coverage") ** 2
        + (col("n_stocks") - col("n_fits")) * _PER_CONTRADICTION
        + col("wording") * _SAME_WORDING
    )
    scored = join_dimension(votes, label_counts, _LINE_KEY).withColumn("odds", log_odds)
    best_matches = top_rows(
        scored.filter(col("odds") > 0),
        _LINE_KEY,
        [desc("odds"), "account_no"],
        1,
        "rank",
    )
    confidence = (1 / (1 + exp(-col("odds")))).alias("confidence")
    mapping = best_matches.select(
        *_LINE_KEY, lit("synonym").alias("role"), "account_no", confidence
    ).union(chart.select(*_LINE_KEY, lit("standard"), "account_no", lit(1.0)))
    classified = join_dimension(
        label_counts.join(mapping, _LINE_KEY, "left").fillna("own", "role"),
        standard_names,
        ["statement", "account_no"],
    )
    return classified.select(
        *label_counts.columns,
        "role",
        "account_no",
        "standard_group",
        "standard_name",
        "confidence",
    )


@dropping_intermediates()
def standardize_line_items(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Infer and save a standard chart of accounts, and map every company's line item labels to it."""
    output_path = resolve_output_folder(spark, "chart", out_dir)
    line_positions = materialize(get_line_positions(load(spark, data_dir, "raw_facts")))
    chart = write_table(infer_chart_of_accounts(line_positions), f"{output_path}/chart")
    return write_table(
        map_to_chart(line_positions, chart), f"{output_path}/label_mapping"
    )


def _count_stocks_per_line(line_positions: DataFrame) -> DataFrame:
    return line_positions.groupBy(*_LINE_KEY).agg(
        countDistinct("stock_code").alias("n_stocks")
    )


def _missing_accounts() -> Column:
    """Return the accounts missing from a table between the standard lines before and after the current row."""
    previous_account = array_max(
        F.filter("outline", lambda line: line["row_no"] < col("row_no"))
    )["account_no"]
    next_account = array_min(
        F.filter("outline", lambda line: line["row_no"] > col("row_no"))
    )["account_no"]
    missing = array_except("accounts", "outline.account_no")
    return F.filter(
        missing,
        lambda account: coalesce(
            (account > previous_account) & (account < next_account), lit(True)
        ),
    )


def _char_jaccard_similarity(first: str, second: str) -> Column:
    first_chars, second_chars = (
        split(lower(remove_whitespace(label)), "") for label in (first, second)
    )
    return size(array_intersect(first_chars, second_chars)) / size(
        array_union(first_chars, second_chars)
    )
