"""Column expressions used across the analyses.

All helpers return `Column` objects so they stay inside Catalyst and
whole-stage code generation; nothing here runs Python per row.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def ts(value) -> Column:
    """A `timestamp_ntz` literal from a string, date or datetime.

    Strings may be a date ('2025-07-01') or a date and time.
    """
    if isinstance(value, Column):
        return value.cast("timestamp_ntz")
    if isinstance(value, _dt.datetime):
        value = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    elif isinstance(value, _dt.date):
        value = value.strftime("%Y-%m-%d 00:00:00")
    return F.lit(str(value)).cast("timestamp_ntz")


def as_datetime(value) -> _dt.datetime:
    """Parse a parameter into a Python datetime (used for period arithmetic)."""
    if isinstance(value, _dt.datetime):
        return value
    if isinstance(value, _dt.date):
        return _dt.datetime(value.year, value.month, value.day)
    text = str(value).strip()
    for fmt in ("%Y-%m-%d %H:%M:%S.%f", "%Y-%m-%d %H:%M:%S", "%Y-%m-%d %H:%M", "%Y-%m-%d", "%Y-%m"):
        try:
            return _dt.datetime.strptime(text, fmt)
        except ValueError:
            continue
    raise ValueError(f"not a date or time: {value!r}")


def whole_days(start, end) -> Column:
    """Whole elapsed days from `start` to `end`: floor((end - start) / 24 h).

    `timestampdiff(DAY, ...)` counts whole 24-hour spans, so 23:00 to 01:00
    the next day is 0 (where `datediff` would say 1).
    """
    return F.timestamp_diff("DAY", _col(start), _col(end)).cast("int")


def month_start(col) -> Column:
    """First day of the month of a timestamp or date, as a date."""
    return F.trunc(_col(col).cast("date"), "month")


def half_up(col, places: int = 2) -> Column:
    """Round half-up to `places` decimals and return a double."""
    return F.round(_col(col).cast("double"), places)


def ratio(num, den) -> Column:
    """num / den as a double, NULL when den is 0 or NULL (ANSI-safe)."""
    return F.try_divide(_col(num).cast("double"), _col(den).cast("double"))


def pct(num, den, places: int | None = 2) -> Column:
    """100 * num / den, rounded half-up; NULL on a zero or missing base."""
    value = F.try_divide(_col(num).cast("double") * F.lit(100.0), _col(den).cast("double"))
    return value if places is None else F.round(value, places)


def conform(df: DataFrame, ddl: str) -> DataFrame:
    """Select and cast the columns named by a DDL string, in its order.

    Every published result goes through this, so its schema is fixed and
    declared instead of inferred from whatever the plan happens to produce.
    """
    fields = parse_ddl(ddl)
    return df.select(*[F.col(name).cast(dtype).alias(name) for name, dtype in fields])


def parse_ddl(ddl: str) -> list[tuple[str, str]]:
    fields, depth, current = [], 0, ""
    for ch in ddl:
        if ch in "<(":
            depth += 1
        elif ch in ">)":
            depth -= 1
        if ch == "," and depth == 0:
            fields.append(current)
            current = ""
        else:
            current += ch
    if current.strip():
        fields.append(current)
    out = []
    for field in fields:
        name, dtype = field.strip().split(None, 1)
        out.append((name, dtype.strip()))
    return out


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c
