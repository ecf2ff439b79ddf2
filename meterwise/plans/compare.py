"""Comparing a query's rows with expected rows, as multisets.

Used by the test suite to hold every job to its SQL statement. Values must be
equal, doubles up to the order of summation. Only columns that are known to be
rounded may differ by one unit in their last place, and only in a few rows: a
value on a rounding midpoint may round either way.
"""

from __future__ import annotations

import datetime as _dt
import math
from collections.abc import Sequence

#: Decimal places of the columns that the marts, rates and reports round.
ROUNDED_COLUMNS = {
    "total_earnings": 2,
    "hours_worked": 1,
    "earnings_per_hour": 2,
    "avg_fare_per_trip": 2,
    "avg_distance_miles": 2,
    "avg_fare": 2,
    "avg_tip": 2,
    "avg_tip_pct": 1,
    "pct_trips_with_recorded_tip": 1,
    "avg_total_per_trip": 2,
    "avg_duration_min": 1,
    "avg_dollars_per_minute": 2,
    "avg_dollars_per_mile": 2,
    "avg_total": 2,
    "dollars_per_mile": 2,
    "dollars_per_minute": 2,
    "tip_pct": 1,
    "duration_min": 1,
}
#: Rows of a result that may hold a value on a rounding midpoint.
MIDPOINT_ROWS, MIDPOINT_SHARE = 2, 0.01


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else v
    if isinstance(v, _dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    return v


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((2, f"{v:+030.6f}"))
        elif v == "nan":
            out.append((1, ""))
        else:
            out.append((3, str(v)))
    return out


def _close(a, b, slack: float = 0.0) -> bool:
    if a == b:
        return True
    if isinstance(a, float) and isinstance(b, float):
        return abs(a - b) <= slack + 1e-9 * max(1.0, abs(a), abs(b))
    if isinstance(a, tuple) and isinstance(b, tuple) and len(a) == len(b):
        return all(_close(x, y) for x, y in zip(a, b))
    return False


def diff_rows(actual: Sequence[Sequence], expected: Sequence[Sequence], columns: Sequence[str] = ()) -> list[str]:
    """Differences between two multisets of rows; empty when they match.

    ``columns`` names the rows' columns, so that rounded ones are known.
    """
    slack = [10.0 ** -ROUNDED_COLUMNS[c] if c in ROUNDED_COLUMNS else 0.0 for c in columns]
    a = sorted((tuple(_norm(v) for v in r) for r in actual), key=_sort_key)
    e = sorted((tuple(_norm(v) for v in r) for r in expected), key=_sort_key)
    problems, midpoints = [], []
    if len(a) != len(e):
        problems.append(f"row counts differ: {len(a)} vs {len(e)}")
    for i, (x, y) in enumerate(zip(a, e)):
        if len(x) == len(y) and all(map(_close, x, y)):
            continue
        near = len(x) == len(y) == len(slack) and all(map(_close, x, y, slack))
        (midpoints if near else problems).append(f"row {i}: {x} != {y}")
        if len(problems) > 5:
            break
    return problems + (midpoints if len(midpoints) > max(MIDPOINT_ROWS, MIDPOINT_SHARE * len(a)) else [])
