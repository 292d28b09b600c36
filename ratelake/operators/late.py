"""Running maxima over a sequence without a single-task window.

A message is late when its time lies well behind the greatest time among messages appended
before it. The greatest earlier value is computed per bucket of the sequence: each bucket takes
the maximum of all earlier buckets (a table with one row per bucket) and a running maximum within
itself, so no task ever holds more than one bucket. A group gets one bucket per million rows, so
a small group is a single bucket and a hot one is spread over many tasks. The per-group and
per-bucket tables are joined normally; adaptive execution broadcasts them when they are small.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_BUCKET = 1_000_000
MIN_BUCKETS = 1


def prior_max(df: DataFrame, order: str, value: str, by: Sequence[str] = (), out: str = "max_seen",
              rows_per_bucket: int = ROWS_PER_BUCKET, initial: str | None = None) -> DataFrame:
    """Add ``out``: the greatest ``value`` among rows of the same ``by`` group with smaller ``order``.

    ``order`` is a whole number. Rows of equal ``order`` see the same maximum, in whatever order they come.
    ``initial`` names a column holding the greatest value seen before any row of ``df`` (for a
    stream, the maximum of earlier micro-batches); it takes part in every row's maximum.
    """
    by = list(by)
    keys = by or ["_all"]
    base = df if by else df.withColumn("_all", F.lit(0))
    bounds = base.groupBy(*keys).agg(F.min(order).alias("_lo"), F.max(order).alias("_hi"),
                                     F.count(F.lit(1)).alias("_rows"))
    buckets = F.greatest(F.lit(MIN_BUCKETS), F.ceil(F.col("_rows") / rows_per_bucket))
    bounds = bounds.select(*keys, "_lo", F.greatest(F.ceil((F.col("_hi") - F.col("_lo") + 1) / buckets),
                                                    F.lit(1)).alias("_w"))
    t = base.join(bounds, keys).withColumn("_b", F.floor((F.col(order) - F.col("_lo")) / F.col("_w")))
    per_bucket = t.groupBy(*keys, "_b").agg(F.max(value).alias("_bm"))
    before = per_bucket.select(*keys, "_b", F.max("_bm").over(
        Window.partitionBy(*keys).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)).alias("_before"))
    within = F.max(value).over(Window.partitionBy(*keys, "_b").orderBy(order)
                               .rangeBetween(Window.unboundedPreceding, -1))
    t = t.withColumn("_within", within).join(before, [*keys, "_b"], "left")
    t = t.withColumn(out, F.greatest("_within", "_before", *([initial] if initial else [])))
    return t.drop("_lo", "_w", "_b", "_within", "_before", *([] if by else ["_all"]))


def flag_late(df: DataFrame, order: str = "msg_id", ts: str = "ts", by: Sequence[str] = (),
              tolerance: str = "1 hour", initial: str | None = None) -> DataFrame:
    """Add ``max_seen_ts`` and ``is_late``: ts more than ``tolerance`` behind the greatest earlier ts."""
    t = prior_max(df, order, ts, by, out="max_seen_ts", initial=initial)
    late = F.coalesce(F.col(ts) < F.col("max_seen_ts") - F.expr(f"INTERVAL {tolerance}"), F.lit(False))
    return t.withColumn("is_late", late)


def delay_seconds(ts: str, later: str) -> F.Column:
    """Whole seconds from ``ts`` to ``later``, rounded down."""
    return F.floor((F.unix_micros(F.col(later)) - F.unix_micros(F.col(ts))) / 1_000_000).cast("bigint")
