"""The next row of the same group, without gathering a group in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

IDS_PER_BLOCK = 1_000_000


def with_next(df: DataFrame, order: str, by: Sequence[str], out: str, ids_per_block: int = IDS_PER_BLOCK) -> DataFrame:
    """Add ``out``: the least ``order`` above the row's own within its ``by`` group, null for the last.

    ``order`` is a whole number, different in each row of a group. Rows look ahead within blocks of
    ``ids_per_block`` numbers; the last row of a block takes the first of the group's next block, from a
    table with one row per group and block.
    """
    by = list(by)
    blocks = df.withColumn("_block", F.floor(F.col(order) / ids_per_block))
    firsts = blocks.groupBy(*by, "_block").agg(F.min(order).alias("_first"))
    onward = firsts.select(*by, "_block", F.lead("_first").over(Window.partitionBy(*by).orderBy("_block")).alias("_onward"))
    within = F.lead(order).over(Window.partitionBy(*by, "_block").orderBy(order))
    joined = blocks.withColumn("_within", within).join(onward.where("_onward is not null"), [*by, "_block"], "left")
    return joined.select(*df.columns, F.coalesce("_within", "_onward").alias(out))
