"""Column-level helpers shared by every analysis."""

from shelfwise.functions.columns import (
    conform,
    half_up,
    month_start,
    pct,
    ratio,
    ts,
    whole_days,
)
