"""Brute-force Python versions of the message rules, for comparison with the Spark jobs."""

from __future__ import annotations

import json
import math
import re

INT_MIN, INT_MAX = -(2**31), 2**31 - 1


def parse(value):
    try:
        return True, json.loads(value)
    except (ValueError, TypeError):
        return False, None


def reason(value, key):
    if value is None:
        return "null"
    if re.fullmatch(r"\s*", value):
        return "empty"
    ok, obj = parse(value)
    if not ok:
        return "malformed"
    if not isinstance(obj, dict):
        return "not_object"
    k = obj.get(key)
    if not isinstance(k, str) or k == "":
        return "no_key"
    return None


def typed(v, kind):
    if v is None or isinstance(v, bool):
        return None
    if kind == "string":
        return v if isinstance(v, str) else None
    if not isinstance(v, (int, float)):
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if kind == "double":
        return float(v)
    if float(v) != math.floor(v) or not (INT_MIN <= v <= INT_MAX):
        return None
    return int(v)


def decode(rows, entity):
    """rows: (msg_id, ts, value) -> list of decoded tuples (msg_id, ts, fields...)."""
    out = []
    for msg_id, ts, value in rows:
        if reason(value, entity.key) is not None:
            continue
        obj = json.loads(value)
        out.append((msg_id, ts, *[typed(obj.get(n), t) for n, t in entity.fields]))
    return out


def field_quality(values, entity):
    kinds = dict(entity.fields)
    objs = []
    for v in values:
        if v is None:
            continue
        ok, obj = parse(v)
        if ok and isinstance(obj, dict):
            objs.append(obj)
    names = set(kinds) | {k for o in objs for k in o}
    out = []
    for name in names:
        kind = kinds.get(name)
        c = dict(present=0, nulls=0, nans=0, widened=0, fractional=0, wrong_type=0)
        for o in objs:
            if name not in o:
                continue
            v = o[name]
            c["present"] += 1
            isnum = isinstance(v, (int, float)) and not isinstance(v, bool)
            if v is None:
                c["nulls"] += 1
                continue
            if isinstance(v, float) and math.isnan(v):
                c["nans"] += 1
                continue
            if kind == "int" and isnum:
                if isinstance(v, float) and v.is_integer():
                    c["widened"] += 1
                elif isinstance(v, float):
                    c["fractional"] += 1
            if kind == "string" and not isinstance(v, str):
                c["wrong_type"] += 1
            if kind in ("int", "double") and not isnum:
                c["wrong_type"] += 1
        out.append((entity.topic, name, kind is not None, c["present"], len(objs) - c["present"], c["nulls"],
                    c["nans"], c["widened"], c["fractional"], c["wrong_type"]))
    return sorted(out)
