"""Row-level checks: quarantine invalid facts, detect misparsed amounts and sample facts for manual review."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    broadcast,
    coalesce,
    col,
    concat_ws,
    count,
    floor,
    get,
    greatest,
    least,
    length,
    lit,
    log1p,
    regexp_extract,
    regexp_extract_all,
    size,
    split,
    substr,
    translate,
    when,
    xxhash64,
)

from ledgermill.functions.amounts import PLAIN_AMOUNT, parse_amount, scale_by_unit
from ledgermill.functions.codes import normalize_code
from ledgermill.functions.grids import bind_once
from ledgermill.functions.labels import file_statement
from ledgermill.functions.periods import utc_date
from ledgermill.functions.text import normalize_nfkc, remove_whitespace
from ledgermill.operators import facts
from ledgermill.operators.relational import join_dimension, all_not_null, top_rows
from ledgermill.sources.tables import load
from ledgermill.sources.workspace import (
    is_broadcastable,
    materialize,
    resolve_output_folder,
    report,
    write_with_quarantine,
)
from ledgermill.vocabulary import BALANCE_SHEET, FLOW_STATEMENTS, STATEMENTS

# All magnitude units used in statements, and the suffixes that may follow them.
UNIT_MULTIPLIERS = {
    "千": 1e3,
    "万": 1e4,
    "百万": 1e6,
    "千万": 1e7,
    "亿": 1e8,
    "万亿": 1e12,
}
AMOUNT_SUFFIXES = ("元", "港元", "美元", "%")

_LENIENT_AMOUNT_PATTERN = rf"^([+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++))({'|'.join(UNIT_MULTIPLIERS)})?(?:{'|'.join(AMOUNT_SUFFIXES)})?\z"


def add_validation_reasons(raw_df: DataFrame) -> DataFrame:
    """Add a ``reasons`` array listing the checks that each raw fact fails; it is empty for valid facts."""
    statement = file_statement("source_file")
    raw_value = col("raw_value")
    requires_year_end = statement.isin(BALANCE_SHEET, *FLOW_STATEMENTS)
    checks = {
        "unknown_type": ~statement.isin(*STATEMENTS),
        "bad_code": col("stock_code").isNull()
        | ~normalize_code("stock_code").rlike(r"^[0-9]++\z"),
        "bad_period": col("period_end").isNull(),
        "future_period": col("period_end") > utc_date("written_at"),
        "bad_year_end": requires_year_end
        & ~coalesce("fiscal_month", lit(0)).between(1, 12),
        "no_label": ~all_not_null(*facts.METRIC_KEY),
        "bad_value": col("value").isNull()
        & (raw_value != "--")
        & ~raw_value.endswith("%"),
    }
    failed_checks = concat_ws(
        ",", *(when(failed, reason) for reason, failed in checks.items())
    )
    return facts.add_typed_columns(raw_df).select(
        *raw_df.columns, array_remove(split(failed_checks, ","), "").alias("reasons")
    )


def quarantine_bad_facts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate every stored fact and quarantine the invalid ones with their failure reasons."""
    output_dir = resolve_output_folder(spark, "validated", out_dir)
    validated_df = add_validation_reasons(load(spark, data_dir, "raw_facts"))
    accepted_df, quarantined_df = write_with_quarantine(
        validated_df, size("reasons") > 0, f"{output_dir}/validated_facts"
    )
    report(
        spark,
        output_dir,
        accepted=accepted_df.count(),
        quarantined=quarantined_df.count(),
    )
    return quarantined_df.select(
        "source_file", "row_no", "reasons", *facts.RAW_TEXT_COLUMNS
    )


def lenient_amount(folded: Column) -> Column:
    """Parse an NFKC-normalized amount, allowing commas, parenthesized negatives and all UNIT_MULTIPLIERS."""

    def parse_number(text: Column) -> Column:
        number = get(regexp_extract_all(text, lit(_LENIENT_AMOUNT_PATTERN)), 0).cast(
            "double"
        )
        scaled = scale_by_unit(
            number, regexp_extract(text, _LENIENT_AMOUNT_PATTERN, 2), UNIT_MULTIPLIERS
        )
        return scaled / when(text.endswith("%"), 100).otherwise(1)

    def parse_with_parentheses(text: Column) -> Column:
        inner_text = substr(text, lit(2), length(text) - 2)
        return when(
            text.startswith("(") & text.endswith(")"), -parse_number(inner_text)
        ).otherwise(parse_number(text))

    return bind_once(
        translate(remove_whitespace(folded), "−,", "-"), parse_with_parentheses
    )


def find_misparsed_amounts(raw_df: DataFrame) -> DataFrame:
    """Return the compacted facts for which `lenient_amount` disagrees with `parse_amount`."""
    # Both parsers agree on plain amounts, so only the remaining rows are shuffled and sent to Python.
    candidates_df = facts.compact_facts(
        raw_df.filter(
            ~col("raw_value").rlike(PLAIN_AMOUNT) & (col("raw_value") != "--")
        )
    )
    parsed_df = candidates_df.withColumn("folded", normalize_nfkc("raw_value")).select(
        "source_file",
        "row_no",
        "stock_code",
        "raw_value",
        parse_amount("raw_value").alias("value"),
        lenient_amount(col("folded")).alias("recovered_value"),
    )
    value = col("value")
    recovered_value = col("recovered_value")
    exceeds_tolerance = F.abs(value - recovered_value) > 1e-6 * greatest(
        F.abs(value), F.abs(recovered_value)
    )
    return parsed_df.filter(
        recovered_value.isNotNull() & (value.isNull() | exceeds_tolerance)
    )


def recover_lost_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return corrected values for amounts that the standard parser reads as null or scales incorrectly."""
    return find_misparsed_amounts(load(spark, data_dir, "raw_facts"))


def stratified_sample(
    raw_df: DataFrame, per_stratum: int = 50, seed: int = 0
) -> DataFrame:
    """Sample up to ``per_stratum`` compacted facts for each statement type and unit.

    Rows are ranked by a hash of their key, so the sample does not depend on partitioning. Hashes are counted in
    log-scale buckets, so that only the few candidate rows need sorting when the strata can be broadcast.
    """
    stratum_key = ["statement", "unit"]
    typed_df = facts.add_typed_columns(facts.compact_facts(raw_df))
    candidates_df = materialize(
        typed_df.select(
            "source_file", "row_no", *stratum_key, "stock_code", "raw_value"
        )
    )
    sort_keys = [xxhash64(lit(seed), "source_file", "row_no"), "source_file", "row_no"]
    hash_bucket = floor(log1p(sort_keys[0].cast("double") + 2.0**63))
    bucket_counts_df = candidates_df.groupBy(
        *stratum_key, hash_bucket.alias("level")
    ).agg(count("row_no").alias("n"))
    n_preceding = F.sum("n").over(
        Window.partitionBy(*stratum_key).orderBy("level")
    ) - col("n")
    strata_df = materialize(
        bucket_counts_df.withColumn(
            "winning_level", when(n_preceding < per_stratum, col("level"))
        )
        .groupBy(*stratum_key)
        .agg(
            F.sum("n").alias("stratum_size"), F.max("winning_level").alias("last_level")
        )
    )
    if is_broadcastable(strata_df):
        with_cutoff_df = join_dimension(
            candidates_df, broadcast(strata_df), stratum_key
        )
        candidates_df = with_cutoff_df.filter(hash_bucket <= col("last_level")).select(
            *candidates_df.columns
        )
    return join_dimension(
        top_rows(candidates_df, stratum_key, sort_keys, per_stratum, "draw"),
        strata_df,
        stratum_key,
    ).select(
        "source_file",
        "row_no",
        *stratum_key,
        "stock_code",
        "raw_value",
        parse_amount("raw_value").alias("value"),
        "stratum_size",
        (col("stratum_size") / least("stratum_size", lit(per_stratum))).alias("weight"),
    )


def review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic sample of facts for manual review that covers every statement type and unit."""
    return stratified_sample(load(spark, data_dir, "raw_facts"))
