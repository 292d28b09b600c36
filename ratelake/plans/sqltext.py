"""Building blocks for the DuckDB reference SQL that tests compare the reports with."""

from __future__ import annotations

from ratelake.functions.scalars import STATE_NAMES


def sql_map_state(expr: str) -> str:
    cases = " ".join(f"WHEN '{k}' THEN '{v}'" for k, v in STATE_NAMES.items())
    return f"coalesce(CASE {expr} {cases} END, {expr})"


def sql_trim(expr: str) -> str:
    return f"regexp_replace({expr}, '^\\s+|\\s+$', '', 'g')"


def sql_clean(expr: str) -> str:
    return f"nullif({sql_trim(expr)}, '')"


def sql_nan(expr: str) -> str:
    return f"CASE WHEN isnan({expr}) THEN NULL ELSE {expr} END"


def sql_ts(expr: str) -> str:
    return f"try_strptime({expr}, '%Y-%m-%d %H:%M:%S')"


CURRENT = """
cur_review AS (SELECT * FROM review_file
               QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY line_no DESC) = 1),
cur_business AS (SELECT * FROM business_file
                 QUALIFY row_number() OVER (PARTITION BY business_id ORDER BY line_no DESC) = 1),
cur_user AS (SELECT * FROM user_file
             QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY line_no DESC) = 1)
"""
