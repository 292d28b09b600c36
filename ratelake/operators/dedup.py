"""Keeping one row per key, and the duplicate gate for micro-batches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_by_key(df: DataFrame, keys: str | Sequence[str], order: str | Sequence[str]) -> DataFrame:
    """One row per key: the one with the greatest ``order``, compared column by column if there are several.

    Written as a grouped ``max_by`` rather than a ranking window, so Spark combines rows map-side
    before the shuffle and a hot key never gathers all its rows in one task.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    others = [c for c in df.columns if c not in keys]
    packed = F.struct(*[F.col(c) for c in others])
    rank = F.col(order) if isinstance(order, str) else F.struct(*order)
    return (df.groupBy(*keys).agg(F.max_by(packed, rank).alias("_row"))
            .select(*keys, *[F.col(f"_row.{c}").alias(c) for c in others])
            .select(*df.columns))


def dedup_by_key(df: DataFrame, keys: str | Sequence[str], order_by: str | None = None) -> DataFrame:
    """One row per key; the latest by ``order_by`` when given, else any one."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    if order_by is None:
        return df.dropDuplicates(keys)
    return latest_by_key(df, keys, order_by)


def batch_key_counts(df: DataFrame, key: str, batch_col: str) -> DataFrame:
    """Per batch: messages, distinct keys and keys occurring more than once."""
    per_key = df.groupBy(batch_col, key).agg(F.count(F.lit(1)).alias("_n"))
    return per_key.groupBy(batch_col).agg(
        F.sum("_n").cast("bigint").alias("messages"),
        F.count(F.lit(1)).cast("bigint").alias("distinct_users"),
        F.count_if(F.col("_n") > 1).cast("bigint").alias("repeated_users"),
    )


def duplicate_gate(df: DataFrame, key: str, batch_col: str, policy: str = "skip_batch") -> tuple[DataFrame, DataFrame]:
    """Split rows into (accepted, rejected) by the duplicate gate.

    ``skip_batch`` rejects every row of a batch in which some key occurs twice; ``keep_latest``
    accepts everything (the caller keeps the latest per key); ``fail`` raises on a repeat.
    """
    if policy == "keep_latest":
        return df, df.limit(0)
    bad = batch_key_counts(df, key, batch_col).where(F.col("repeated_users") > 0).select(batch_col)
    if policy == "fail":
        if not bad.isEmpty():
            raise ValueError("duplicate keys within a batch")
        return df, df.limit(0)
    if policy != "skip_batch":
        raise ValueError(f"unknown policy {policy!r}")
    return df.join(bad, batch_col, "left_anti"), df.join(bad, batch_col, "left_semi")
