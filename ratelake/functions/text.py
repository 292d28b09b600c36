"""Text folding for spelling-variant detection.

Spark has no Unicode normalization expression, so folding is a vectorized pandas UDF. Callers apply
it to distinct texts only, which keeps the Python work proportional to the vocabulary. The UDF body
is built inside a function so it travels to the Python workers by value, without needing this
package installed there.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


def _folder():
    def fold_series(texts: pd.Series) -> pd.Series:
        import unicodedata

        def one(text: str) -> str:
            decomposed = unicodedata.normalize("NFKD", text)
            return "".join(ch for ch in decomposed if not unicodedata.combining(ch)).lower().strip()

        return texts.map(one, na_action="ignore")

    return fold_series


def fold_one(text: str | None) -> str | None:
    """NFKD, combining marks removed, lower case, trimmed."""
    return _folder()(pd.Series([text], dtype=object))[0]


def fold_text(c: Column | str) -> Column:
    """The folded form of a text, under which case, accent and spacing variants coincide."""
    udf = F.pandas_udf(_folder(), StringType())
    return udf(F.col(c) if isinstance(c, str) else c)
