"""Generic row transforms: null filters, delimited-list explosion and column projection."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def filter_not_null(df: DataFrame, cols: str | Sequence[str]) -> DataFrame:
    """Rows whose ``cols`` are all non-null; a NaN in a floating-point column counts as missing."""
    cols = [cols] if isinstance(cols, str) else list(cols)
    types = dict(df.dtypes)
    cond = F.lit(True)
    for c in cols:
        ok = F.col(c).isNotNull()
        if types[c] in ("double", "float"):
            ok = ok & ~F.isnan(c)
        cond = cond & ok
    return df.where(cond)


def explode_delimited(df: DataFrame, col: str, sep: str, out: str, pos: str | None = None) -> DataFrame:
    """One row per piece of ``col`` split on the literal ``sep``; a null list gives no row.

    Empty pieces are kept (``''`` gives one row holding ``''``) and nothing is trimmed. With
    ``pos``, the 0-based position of each piece is added.
    """
    pieces = F.split(F.col(col), re.escape(sep), -1)
    rest = [c for c in df.columns if c != col]
    if pos:
        return df.select(*rest, F.posexplode(pieces).alias(pos, out)).withColumn(pos, F.col(pos).cast(T.IntegerType()))
    return df.select(*rest, F.explode(pieces).alias(out))


def project_columns(df: DataFrame, keep: Sequence[str] | None = None, drop: Sequence[str] = (),
                    rename: Mapping[str, str] | None = None) -> DataFrame:
    """Select ``keep`` (all columns when None), drop ``drop``, then rename by ``rename``."""
    out = df.select(*keep) if keep is not None else df
    if drop:
        out = out.drop(*drop)
    if rename:
        out = out.withColumnsRenamed(dict(rename))
    return out
