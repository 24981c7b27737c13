"""SLA risk tiers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exclusive lower bounds of tiers 1, 2 and 3, as multiples of the SLA.
TIER_FACTORS = (1.0, 1.5, 2.0)
TIERS = range(len(TIER_FACTORS) + 1)


def risk_tier(duration: Column, sla: Column, closed_upper: bool = False) -> Column:
    """Map a duration to a risk tier from 0 (within the SLA) to 3 (more than twice the SLA).

    The tiers are open intervals, so exactly 1.5 or 2 times the SLA is tier 0, like NaN and null.
    With ``closed_upper``, such a duration belongs to the tier below the boundary instead.
    """
    tier1_bound, tier2_bound, tier3_bound = (sla * factor for factor in TIER_FACTORS)

    def is_below(bound: Column) -> Column:
        return duration <= bound if closed_upper else duration < bound

    return (
        F.when(F.isnan(duration), 0)
        .when((duration > tier1_bound) & is_below(tier2_bound), 1)
        .when((duration > tier2_bound) & is_below(tier3_bound), 2)
        .when(duration > tier3_bound, 3)
        .otherwise(0)
    )
