"""Run settings: product cohorts, sizing limits, tier rules and size bounds.

Every threshold the job uses lives here as a frozen dataclass, so a run is fully
described by its arguments and two runs with the same arguments agree.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Rule kind codes as stored in the hand-kept rule list, and their readable names.
RULE_KINDS = {"gws": "label", "kw": "keyword", "ws": "domain", "sh": "hostname"}

# Funnel counters summed per cohort; rates are derived from them.
COUNTERS = ("sent", "clicked", "filledform")


@dataclass(frozen=True)
class Cohort:
    """A slice of kept campaign rows.

    ``values`` empty means every kept row. Otherwise a row belongs when ``column``
    is in ``values`` (or, with ``negate``, when it is not null and not in them).
    """

    name: str
    column: str = "product"
    values: tuple[str, ...] = ()
    negate: bool = False


# Free offers; every other named product counts as paid.
DEFAULT_FREE_PRODUCTS = ("term_life_free", "whole_life_free")


def product_cohorts(free_products: tuple[str, ...] = DEFAULT_FREE_PRODUCTS) -> tuple[Cohort, ...]:
    """The three standard cohorts: all kept rows, paid products and free products."""
    free = tuple(free_products)
    return (
        Cohort("all"),
        Cohort("paid", "product", free, negate=True),
        Cohort("free", "product", free),
    )


@dataclass(frozen=True)
class CampaignFilter:
    """Which campaign rows feed the back-test: non-null types outside ``exclude_types``."""

    exclude_types: tuple[str, ...] = ("retarget",)


# Product groups checked in order; the first list holding the product wins.
DEFAULT_PRODUCT_GROUPS = (
    ("life", ("term_life", "whole_life")),
    ("health", ("health_basic", "health_plus", "health_family")),
)


@dataclass(frozen=True)
class SizingLimits:
    """Traffic and rate limits of the sizing stage, all inclusive.

    ``tps`` is monthly session hits spread over ``days`` days of ``hours`` active
    hours, in hits per second.
    """

    days: int = 30
    hours: int = 12
    min_tps: float = 0.04
    max_tps: float = 55.0
    max_lead10k: float = 10.0
    max_cvr: float = 0.2


@dataclass(frozen=True)
class TierRule:
    """One tier: filledform decile >= ``min_filledform``, any of ``any_of`` met,
    and lead10k decile >= ``min_lead10k``."""

    name: str
    min_filledform: int
    any_of: tuple[tuple[str, int], ...]
    min_lead10k: int


@dataclass(frozen=True)
class TierRules:
    """Ordered tier rules; the first match wins, otherwise ``default``."""

    rules: tuple[TierRule, ...] = (
        TierRule("1.high", 8, (("ctr_all_prod", 7), ("cvr_all_prod", 6), ("tps", 8)), 6),
        TierRule("2.mid", 6, (("ctr_all_prod", 5), ("cvr_all_prod", 4), ("tps", 4)), 6),
    )
    default: str = "3.low"


# Metrics ranked into deciles for tiering, and the extra one available on request.
TIER_METRICS = ("filledform_all_prod", "ctr_all_prod", "cvr_all_prod", "lead10k_all_prod", "tps")
ALL_DECILE_METRICS = (
    "filledform_all_prod",
    "ctr_all_prod",
    "cvr_all_prod",
    "lead10k_all_prod",
    "lead10k_paid_prod",
    "tps",
)
# Ties in a metric are ordered by these columns, which identify a sized row.
RANK_TIE_KEYS = ("domainname", "session_hit_cnt")


@dataclass(frozen=True)
class Bounds:
    """Size bounds behind every plan choice that depends on data size.

    ``max_broadcast_rows``: a side is broadcast only when counted at or below this.
    ``max_local_rules``: rule lists up to this many rules are read once and
    used as local tables; longer ones stay distributed.
    ``max_single_task_rows``: an exact rank or quantile may run in one task only
    when its whole input is counted at or below this; above it the distributed
    range-partitioned plan runs.
    ``rows_per_range``: target rows per partition of that distributed plan.
    """

    max_broadcast_rows: int = 1_000_000
    max_local_rules: int = 10_000
    max_single_task_rows: int = 200_000
    rows_per_range: int = 500_000


@dataclass(frozen=True)
class RunConfig:
    """Everything a monthly run needs besides data and paths."""

    cohorts: tuple[Cohort, ...] = field(default_factory=product_cohorts)
    campaign_filter: CampaignFilter = CampaignFilter()
    limits: SizingLimits = SizingLimits()
    tier_rules: TierRules = TierRules()
    bounds: Bounds = Bounds()
