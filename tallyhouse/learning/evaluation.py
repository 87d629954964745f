"""Reporting of model evaluation metrics on holdout data."""

import logging

from pyspark.sql import DataFrame

from tallyhouse.storage.warehouse import AUDIT, Warehouse

log = logging.getLogger(__name__)


def report_model_metrics(metrics: DataFrame, warehouse: Warehouse, name: str) -> None:
    """Publish a single row of metrics as `audit.<name>_quality` and log it."""
    published = warehouse.publish(metrics, AUDIT, f"{name}_quality")
    log.info("Quality of %s: %s", name, published.first().asDict())
