"""Plain answers that the Spark jobs are compared with: numbers, dates and merged lines."""

from __future__ import annotations

import datetime as dt
import math
import re
from bisect import bisect_left, bisect_right

import pandas as pd

NUM = re.compile(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$")
SEP_DATE = re.compile(r"^([0-9]{4})[-/.]([0-9]{1,2})[-/.]([0-9]{1,2})$")
COMPACT_DATE = re.compile(r"^([0-9]{4})([0-9]{2})([0-9]{2})$")
FIRST = ["industry", "company_size", "renewal_type", "active_type", "ownership", "city_tier"]
GREATEST = ["max_cnt", "type_cnt", "use_period", "max_success_day", "annual_value",
            "idle_high_value"]


def number(s):
    if s is None:
        return None
    t = s.strip()
    if not NUM.match(t):
        return None
    v = float(t)
    return v if math.isfinite(v) else None


def snapshot(s, as_of):
    if s is None:
        return as_of
    t = re.sub(r"[ T].*$", "", s.strip())
    m = SEP_DATE.match(t) or COMPACT_DATE.match(t)
    if not m:
        return as_of
    try:
        return dt.date(int(m.group(1)), int(m.group(2)), int(m.group(3)))
    except ValueError:
        return as_of


def merged(lines: list[dict]) -> pd.DataFrame:
    """The merged row of each customer and date, with its value tier.

    lines: cleaned and featured lines, whose own columns are checked by hand-worked cases.
    """
    table = pd.DataFrame(lines).sort_values("position")
    keys = ["customer_id", "data_date"]
    groups = table.groupby(keys, sort=False)
    out = groups.agg({**dict.fromkeys(FIRST, "first"), **dict.fromkeys(GREATEST, "max"),
                      "use_times": "sum", "renewal_days": "min", "coverage": "mean",
                      "two_week_trend": "mean"})
    for column in ("package_products", "used_products"):
        if len(out) < len(table):
            out[column] = groups[column].agg(lambda lists: sorted(set().union(*lists)))
        else:
            out[column] = groups[column].first().map(list)
    out = out.reset_index()
    out["value_tier"] = [tier(v, sorted(out["annual_value"][out["data_date"] == day]))
                         for day, v in zip(out["data_date"], out["annual_value"])]
    return out


def tier(value: float, ordered: list[float]) -> str:
    """The tier of a value by its place among all; equal values share their middle place."""
    place = (bisect_left(ordered, value) + 1 + bisect_right(ordered, value)) / 2
    if 2 * place <= len(ordered):
        return "普通"
    return "重点" if 10 * place <= 8 * len(ordered) else "高价值"
