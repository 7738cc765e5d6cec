"""Parameters shared by every cohort job.

A frozen :class:`CohortSpec` holds the business parameters (start of the
reported history, the high-utilization threshold, the horizons, the customer
dimensions with the sentinel that replaces a missing value, and the dimension
orders used to orient pairs). Jobs take a spec instead of hard-coding values,
so one code path serves every portfolio.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass


@dataclass(frozen=True)
class CohortSpec:
    # First conversion day that enters the reports.
    start: dt.date = dt.date(2025, 4, 1)
    # Utilization (percent of the limit) at or above which an account is "high".
    threshold_pct: int = 80
    # Spend horizons (days after conversion) carried as spend_d<N> columns.
    spend_horizons: tuple[int, ...] = (0, 3, 7, 14, 30)
    # Horizons that get a high-utilization rate.
    high_horizons: tuple[int, ...] = (0, 7, 30)
    # Horizons that get an instant-transfer share (instant_d<N> / spend_d<N>).
    instant_horizons: tuple[int, ...] = (0, 30)
    # Overdue ratios: (measure name, overdue balance column, total balance column).
    overdue: tuple[tuple[str, str, str], ...] = (
        ("overdue6", "overdue6_mob1", "debt_mob1"),
        ("overdue15", "overdue15_mob2", "debt_mob2"),
        ("overdue30", "overdue30_mob3", "debt_mob3"),
    )
    # Customer dimensions and the value that stands for a missing one.
    dimensions: tuple[tuple[str, str], ...] = (
        ("bureau_band", "N/D"),
        ("rating", "S/R"),
        ("app_active", "N/D"),
        ("is_seller", "N/D"),
        ("socio_tier", "N/D"),
    )
    # Orientation of dimension pairs: the earlier dimension is dim1.
    policy_pair_order: tuple[str, ...] = (
        "bureau_band", "rating", "app_active", "is_seller", "socio_tier",
    )
    channel_pair_order: tuple[str, ...] = (
        "bureau_band", "socio_tier", "app_active", "is_seller", "rating",
    )
    # Channel of an account with no same-day touch, and of a touch without one.
    channel_sentinel: str = "N/D"
    # Segment of an account that no segment rule matches.
    default_segment: str = "full"
    # Before this day of the month, the previous month's cohort is still partial.
    partial_grace_day: int = 15
    # Rules become part of every job's plan. A longer rule table stops the job with an error.
    max_rule_rows: int = 5000
    # Name given to the channel when it is added as a dimension.
    channel_dimension: str = "channel"

    @property
    def dimension_names(self) -> tuple[str, ...]:
        return tuple(name for name, _ in self.dimensions)

    @property
    def sentinels(self) -> dict[str, str]:
        return dict(self.dimensions)


DEFAULT_SPEC = CohortSpec()
