"""Schemas for the six sales workbook sheets and their mapping to the star schema."""

from collections.abc import Mapping
from dataclasses import dataclass
from typing import Literal

# Valid transaction statuses after cleaning.
ACCEPTED_STATUSES = ("Completed", "Returned", "Pending")


@dataclass(frozen=True, eq=False)
class Sheet:
    """A sheet definition: workbook tab, typed columns (key first), raw table and load mode.

    The `derived` columns are recomputed during cleaning, so they are optional in the input.
    """

    name: str
    tab: str
    raw_table: str
    load_mode: Literal["replace", "append"]
    columns: Mapping[str, str]
    derived: tuple[str, ...] = ()

    @property
    def key(self) -> str:
        """The business key column. Sheets are maintained manually, so it may contain nulls or duplicates."""
        return next(iter(self.columns))

    @property
    def is_fact(self) -> bool:
        """Whether this is an incrementally loaded fact table rather than a fully refreshed dimension."""
        return self.load_mode == "append"

    @property
    def model(self) -> str:
        """The name of the staging model built from this sheet."""
        return f"stage_{self.name}"

    @property
    def ddl(self) -> str:
        """The schema as a Spark DDL string."""
        return ", ".join(
            f"{column} {data_type}" for column, data_type in self.columns.items()
        )


PRODUCTS = Sheet(
    name="products",
    tab="Products",
    raw_table="dim_products",
    load_mode="replace",
    columns={
        "product_id": "string",
        "product_name": "string",
        "category": "string",
        "unit_price_ngn": "double",
        "unit_cost_ngn": "double",
        "pack_size": "int",
        "is_active": "boolean",
    },
)

DISTRIBUTORS = Sheet(
    name="distributors",
    tab="Distributors",
    raw_table="dim_distributors",
    load_mode="replace",
    columns={
        "distributor_id": "string",
        "distributor_name": "string",
        "region": "string",
        "city": "string",
        "outlet_type": "string",
        "onboarding_date": "date",
        "is_active": "boolean",
    },
)

SALESPERSONS = Sheet(
    name="salespersons",
    tab="Salespersons",
    raw_table="dim_salespersons",
    load_mode="replace",
    columns={
        "salesperson_id": "string",
        "salesperson_name": "string",
        "region": "string",
        "team": "string",
        "hire_date": "date",
        "monthly_target_ngn": "double",
    },
)

CALENDAR = Sheet(
    name="calendar",
    tab="Date_Table",
    raw_table="dim_date",
    load_mode="replace",
    columns={
        "date": "date",
        "year": "int",
        "quarter": "int",
        "month": "int",
        "month_name": "string",
        "week": "int",
        "day_of_week": "string",
        "is_weekend": "boolean",
        "is_month_end": "boolean",
    },
)

TRANSACTIONS = Sheet(
    name="transactions",
    tab="Transactions",
    raw_table="fct_transactions",
    load_mode="append",
    columns={
        "transaction_id": "string",
        "transaction_date": "date",
        "product_id": "string",
        "distributor_id": "string",
        "salesperson_id": "string",
        "quantity": "int",
        "unit_price_ngn": "double",
        "discount_pct": "double",
        "discount_amount_ngn": "double",
        "revenue_ngn": "double",
        "cogs_ngn": "double",
        "gross_profit_ngn": "double",
        "payment_method": "string",
        "delivery_status": "string",
        "transaction_status": "string",
        "notes": "string",
    },
    derived=("discount_amount_ngn", "revenue_ngn", "gross_profit_ngn"),
)

MONTHLY_TARGETS = Sheet(
    name="monthly_targets",
    tab="Monthly_Targets",
    raw_table="fct_monthly_targets",
    load_mode="append",
    columns={
        "record_id": "string",
        "salesperson_id": "string",
        "year": "int",
        "month": "int",
        "region": "string",
        "target_revenue_ngn": "double",
        "actual_revenue_ngn": "double",
        "achievement_pct": "double",
    },
    derived=("achievement_pct",),
)

SHEETS = (PRODUCTS, DISTRIBUTORS, SALESPERSONS, CALENDAR, TRANSACTIONS, MONTHLY_TARGETS)
