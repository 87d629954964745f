"""Plan the runs that backfill a warehouse from a directory of extracts."""

from datetime import date, datetime, time, timedelta, timezone
from typing import NamedTuple

from pyspark.sql import DataFrame

from tallyhouse.plans.refresh import load_run, refresh_from_delivery
from tallyhouse.plans.withdrawal import exclude_withdrawn_days
from tallyhouse.schemas import Sheet
from tallyhouse.sources.extracts import Extracts
from tallyhouse.storage.warehouse import Warehouse


class Run(NamedTuple):
    """The inputs of one pipeline run. The initial run has no delivery date."""

    sheets: dict[Sheet, DataFrame]
    run_at: datetime | None
    delivered_on: date | None = None

    def load(self, warehouse: Warehouse) -> None:
        """Load the sheets without rebuilding the models."""
        load_run(self.sheets, warehouse, self.run_at, delivered_on=self.delivered_on)

    def refresh(self, warehouse: Warehouse) -> DataFrame:
        """Load the sheets, refresh the models and return the check results without raising on failed rules."""
        return refresh_from_delivery(
            self.sheets,
            warehouse,
            self.run_at,
            delivered_on=self.delivered_on,
            report_only=True,
        )


def plan_runs(
    extracts: Extracts, warehouse: Warehouse, initial_run_at: datetime | None = None
) -> list[Run]:
    """Return the initial run, followed by one run for each delivery that has not been withdrawn.

    Daily runs are timestamped at midnight UTC. The initial run defaults to one day before the first daily run.
    """
    days = exclude_withdrawn_days(extracts.days(), warehouse)
    daily_runs = [
        Run(extracts.delivery(day), datetime.combine(day, time.min, timezone.utc), day)
        for day in days
    ]
    if daily_runs and initial_run_at is None:
        initial_run_at = daily_runs[0].run_at - timedelta(days=1)
    return [Run(extracts.sheets(), initial_run_at), *daily_runs]
