"""Declarative data quality rules for the warehouse."""

from dataclasses import dataclass
from typing import Literal

from tallyhouse.schemas import ACCEPTED_STATUSES


@dataclass(frozen=True)
class Rule:
    """A data quality rule for one column of a model.

    not_null         fails for every row with a null value
    unique           fails for every value that occurs more than once
    relationships    fails for every row whose value is not in the same column of the `parent` model
    accepted_values  fails for every value not in `accepted`

    All rule types except `not_null` ignore nulls.
    """

    model: str
    column: str
    kind: Literal["not_null", "unique", "relationships", "accepted_values"]
    parent: str | None = None
    accepted: tuple[str, ...] = ()

    def __post_init__(self):
        if self.kind not in ("not_null", "unique", "relationships", "accepted_values"):
            raise ValueError(f"Unknown kind of rule: {self.kind}")
        if (self.kind == "relationships") != (self.parent is not None):
            raise ValueError("A relationships rule, and no other, names a parent model")


STAGING_RULES = (
    Rule("stage_transactions", "transaction_id", "unique"),
    Rule("stage_transactions", "transaction_id", "not_null"),
    Rule("stage_transactions", "product_id", "not_null"),
    Rule("stage_transactions", "product_id", "relationships", parent="stage_products"),
    Rule("stage_transactions", "salesperson_id", "not_null"),
    Rule(
        "stage_transactions",
        "salesperson_id",
        "relationships",
        parent="stage_salespersons",
    ),
    Rule(
        "stage_transactions",
        "transaction_status",
        "accepted_values",
        accepted=ACCEPTED_STATUSES,
    ),
    Rule("stage_transactions", "revenue_ngn", "not_null"),
    Rule("stage_products", "product_id", "unique"),
    Rule("stage_products", "product_id", "not_null"),
    Rule("stage_products", "category", "not_null"),
    Rule("stage_products", "is_active", "not_null"),
    Rule("stage_distributors", "distributor_id", "unique"),
    Rule("stage_distributors", "distributor_id", "not_null"),
    Rule("stage_distributors", "region", "not_null"),
    Rule("stage_salespersons", "salesperson_id", "unique"),
    Rule("stage_salespersons", "salesperson_id", "not_null"),
    Rule("stage_monthly_targets", "record_id", "unique"),
    Rule("stage_monthly_targets", "record_id", "not_null"),
    Rule("stage_monthly_targets", "salesperson_id", "not_null"),
    Rule(
        "stage_monthly_targets",
        "salesperson_id",
        "relationships",
        parent="stage_salespersons",
    ),
    Rule("stage_monthly_targets", "achievement_pct", "not_null"),
    Rule("stage_calendar", "date", "unique"),
    Rule("stage_calendar", "date", "not_null"),
)

REPORT_RULES = (
    Rule("sales_performance", "salesperson_id", "not_null"),
    Rule("sales_performance", "month_start_date", "not_null"),
    Rule("sales_performance", "achievement_pct", "not_null"),
    Rule("sales_performance", "target_revenue_ngn", "not_null"),
    Rule("distributor_summary", "return_rate_pct", "not_null"),
    Rule("top_products", "product_id", "not_null"),
    Rule("top_products", "total_revenue_ngn", "not_null"),
    Rule("region_mom_growth", "region", "not_null"),
    Rule("region_mom_growth", "mom_growth_pct", "not_null"),
    Rule("salesperson_achievement", "salesperson_id", "unique"),
    Rule("salesperson_achievement", "salesperson_id", "not_null"),
    Rule("salesperson_achievement", "avg_achievement_pct", "not_null"),
    Rule("distributor_return_rate", "distributor_id", "not_null"),
    Rule("distributor_return_rate", "return_rate_pct", "not_null"),
    Rule("rolling_category_revenue", "category", "not_null"),
    Rule("rolling_category_revenue", "month_start", "not_null"),
    Rule("rolling_category_revenue", "rolling_3m_revenue_ngn", "not_null"),
)

ALL_RULES = STAGING_RULES + REPORT_RULES
