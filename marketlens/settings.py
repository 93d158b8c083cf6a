"""Run settings shared by the report jobs.

Every constant the reports depend on lives here, so a scheduled run only
has to change the run day. Settings can be overridden per Spark session,
for example ``spark.conf.set("marketlens.run_day", "2025-09-02")`` or
``spark.conf.set("marketlens.master_campaign_id", "10300")``.
"""

from __future__ import annotations

from dataclasses import dataclass, field, fields, replace
from datetime import date, timedelta

# Category-one names left out of the deal ranking: their prices are set
# centrally, so they are never candidates for a seller campaign.
RANKING_EXCLUDED_CATEGORY1 = ("Groceries", "Digital Goods", "Stationery & Craft", "Motors")

# Weight of each deal metric in the ranking score, in output order. They
# add up to 1; discounts count in a SKU's favour.
RANKING_WEIGHTS = {
    "orders": 0.25,
    "items_sold": 0.15,
    "nmv": 0.25,
    "gmv": 0.05,
    "cart": 0.05,
    "coupon": 0.05,
    "pageview": 0.05,
    "cr": 0.05,
    "aiv": 0.02,
    "aov": 0.03,
    "g2n": 0.05,
}

# Label given to a ranked SKU with no approved campaign entry.
NOT_IN_CAMPAIGN = "NOT IN BOWL"


@dataclass(frozen=True)
class RunSettings:
    """Parameters of one scheduled run.

    ``run_day`` is the day the jobs run. Daily snapshots are read for the
    day before it and every look-back window ends the day before it.
    """

    run_day: date = date(2025, 9, 1)
    # Deep-discount alert.
    alert_max_ratio: float = 0.4
    alert_excluded_category3: tuple[str, ...] = ("Seller Packaging Material",)
    alert_voucher_prefix: str = "REF"
    # Price collapse warnings: paid price against that of the day before, and
    # how many days before the run a line may have been ordered.
    collapse_max_ratio: float = 0.4
    collapse_late_days: int = 2
    # Category target sheet.
    target_days: int = 120
    target_excluded_category1_text: str = "Test"
    # Deal ranking.
    sales_days: int = 60
    traffic_days: int = 7
    master_campaign_id: int = 10215
    approved_status: int = 2
    ranking_excluded_category1: tuple[str, ...] = RANKING_EXCLUDED_CATEGORY1
    ranking_weights: dict[str, float] = field(default_factory=lambda: dict(RANKING_WEIGHTS))
    min_items_sold: int = 1
    min_orders: int = 1
    # Usual prices and alert rates of late.
    recent_days: int = 30
    # Days before the run of which a snapshot holds every order.
    complete_days: int = 184
    # Whole weeks over which sales are compared with prices.
    price_weeks: int = 26
    # Days after a ranking in which its SKUs prove themselves.
    outcome_days: int = 14
    # Reports built on the ranking and the alert.
    history_days: int = 7
    audit_sample_size: int = 5
    segment_count: int = 5
    return_settle_days: int = 30

    @property
    def snapshot_day(self) -> date:
        """Day of the snapshot a run reads: the day before the run."""
        return self.run_day - timedelta(days=1)

    @property
    def snapshot_key(self) -> str:
        return self.snapshot_day.strftime("%Y%m%d")

    @property
    def target_start(self) -> date:
        return self.run_day - timedelta(days=self.target_days)

    @property
    def sales_start(self) -> date:
        return self.run_day - timedelta(days=self.sales_days)

    @property
    def recent_start(self) -> date:
        return self.run_day - timedelta(days=self.recent_days)

    @property
    def traffic_start_key(self) -> str:
        return (self.run_day - timedelta(days=self.traffic_days)).strftime("%Y%m%d")

    def with_run_day(self, run_day: date) -> "RunSettings":
        return replace(self, run_day=run_day)

    @classmethod
    def from_session(cls, spark) -> "RunSettings":
        """Defaults, overridden by session settings ``marketlens.<name>``.

        Dates are ``YYYY-MM-DD``; lists of names are comma-separated.
        Weights are not read from the session.
        """
        values = {}
        for f in fields(cls):
            raw = spark.conf.get(f"marketlens.{f.name}", None)
            default = getattr(cls(), f.name)
            # An empty text clears a list; other settings keep their defaults.
            if raw is None or (raw == "" and not isinstance(default, tuple)):
                continue
            if isinstance(default, date):
                values[f.name] = date.fromisoformat(raw)
            elif isinstance(default, bool):
                values[f.name] = raw.strip().lower() in ("1", "true", "yes")
            elif isinstance(default, int):
                values[f.name] = int(raw)
            elif isinstance(default, float):
                values[f.name] = float(raw)
            elif isinstance(default, str):
                values[f.name] = raw
            elif isinstance(default, tuple):
                values[f.name] = tuple(part.strip() for part in raw.split(",") if part.strip())
        return cls(**values)
