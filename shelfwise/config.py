"""Tenant parameters as frozen dataclasses.

Three tenant profiles ship with the library; `PROFILE_C` is the default
because it is the one whose thresholds the reports are specified against.
"""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class SegmentRules:
    """Thresholds of the value segments (days, sale counts, monetary deciles)."""

    new_days: int = 30
    champion_recency: int = 180
    champion_frequency: int = 7
    champion_decile: int = 10
    loyal_recency: int = 180
    loyal_age: int = 730
    loyal_frequency: int = 4
    loyal_decile: int = 8
    recent_recency: int = 180
    recent_frequency: int = 1
    recent_decile: int = 6
    lapsed_after: int = 180
    inactive_after: int = 360


@dataclass(frozen=True)
class CrossSellParams:
    basket: str = "customer"  # "customer" or "sale"
    years: int = 1
    min_support: float = 0.005
    min_confidence: float = 0.05
    popular_n: int = 10


@dataclass(frozen=True)
class AnomalyParams:
    method: str = "tukey"  # "zscore" (wholesale) or "tukey" (retail)
    min_qty: float = 5.0
    max_cover_days: float = 0.0
    trailing_days: int = 30
    mad_threshold: float = 0.5


@dataclass(frozen=True)
class TenantProfile:
    name: str
    split_person_type: bool
    segments: SegmentRules
    cross_sell: CrossSellParams
    anomalies: AnomalyParams
    quotes_enabled: bool = False
    extra: dict = field(default_factory=dict)


PROFILE_A = TenantProfile(
    name="A",
    split_person_type=False,
    segments=SegmentRules(
        champion_frequency=34, loyal_frequency=4, recent_frequency=1,
        lapsed_after=180, inactive_after=730,
    ),
    cross_sell=CrossSellParams(basket="customer", years=3, min_support=0.3, min_confidence=0.3),
    anomalies=AnomalyParams(method="zscore"),
    quotes_enabled=True,
)

PROFILE_B = TenantProfile(
    name="B",
    split_person_type=True,
    segments=SegmentRules(
        champion_recency=180, loyal_recency=365, recent_recency=365,
        champion_frequency=3, loyal_frequency=3, recent_frequency=1,
        champion_decile=10, loyal_decile=7, recent_decile=6,
        lapsed_after=365, inactive_after=730,
    ),
    cross_sell=CrossSellParams(basket="sale", years=1, min_support=0.0001, min_confidence=0.05),
    anomalies=AnomalyParams(method="tukey"),
)

PROFILE_C = TenantProfile(
    name="C",
    split_person_type=True,
    segments=SegmentRules(),
    cross_sell=CrossSellParams(basket="customer", years=1, min_support=0.005, min_confidence=0.05),
    anomalies=AnomalyParams(method="tukey"),
)

PROFILES = (PROFILE_A, PROFILE_B, PROFILE_C)
DEFAULT_PROFILE = PROFILE_C
