"""Fixed-size hash fingerprints of strings and row sets, to avoid shuffling or collecting the full data."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import bit_xor, count, lit, struct, xxhash64


def fingerprint(*columns: Column | str) -> list[Column]:
    """Hash non-null values to 128 bits (two 64-bit columns) that can be shuffled in their place."""
    return [xxhash64(lit(seed), *columns).alias(f"half_{seed}") for seed in (1, 2)]


def set_fingerprint(*columns: str) -> Column:
    """Aggregate a set of distinct, non-null rows into an order-independent 128-bit hash and a row count."""
    xor_hashes = (
        bit_xor(row_hash).alias(f"half_{i}")
        for i, row_hash in enumerate(fingerprint(*columns))
    )
    return struct(*xor_hashes, count("*").alias("size"))
