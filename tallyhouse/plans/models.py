"""Build the 14 models from the raw layer: staging tables, mart tables and gold views."""

from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from datetime import datetime
from functools import partial
from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit

from tallyhouse.functions.money import MONEY_TOTAL_TYPE, control_total
from tallyhouse.operators.frames import create_literal_df, union_all
from tallyhouse.operators.staging import stage, get_staging_partition_columns
from tallyhouse.quality.checks import CHECK_RESULTS_DDL, run_checks
from tallyhouse.quality.rules import Rule
from tallyhouse.reports import gold, marts
from tallyhouse.schemas import SHEETS, TRANSACTIONS, Sheet
from tallyhouse.session import run_concurrently
from tallyhouse.storage.scratch import materialize
from tallyhouse.storage.warehouse import GOLD, MARTS, STAGING, Warehouse

Models = Mapping[str, DataFrame]

MART_TABLES: dict[str, Callable[[Models, datetime | None], DataFrame]] = {
    "sales_performance": lambda staged, _: marts.sales_performance(
        staged["stage_monthly_targets"],
        staged["stage_salespersons"],
        staged["stage_transactions"],
    ),
    "distributor_summary": lambda staged, run_at: marts.distributor_summary(
        staged["stage_transactions"], staged["stage_distributors"], run_at
    ),
    "product_summary": lambda staged, _: marts.product_summary(
        staged["stage_transactions"], staged["stage_products"]
    ),
}

GOLD_VIEWS = {
    "top_products": gold.top_products_sql(by_month=True),
    "region_mom_growth": gold.region_mom_growth_sql(by_month=True),
    "salesperson_achievement": gold.salesperson_achievement_sql(),
    "distributor_return_rate": gold.distributor_return_rate_sql(),
    "rolling_category_revenue": gold.rolling_category_revenue_sql(),
}

_REPORTED_COLUMNS = (
    "transaction_id",
    "transaction_date",
    "product_id",
    "distributor_id",
    "salesperson_id",
    "quantity",
    "revenue_ngn",
    "gross_profit_ngn",
    "is_returned",
)


def build_models(
    warehouse: Warehouse, run_at: datetime | None = None, *, incremental: bool = False
) -> dict[str, DataFrame]:
    """Rebuild every model from the raw tables and return the published models.

    Each model is written to a separate location first, so a failed write preserves its previous data. An
    `incremental` build produces the same staging tables by appending only new loads instead of rewriting history.
    """

    def build_staging(sheet: Sheet) -> DataFrame:
        raw_table = warehouse.raw_table(sheet)
        staging_table = warehouse.snapshot_table(STAGING, sheet.model)
        if sheet.is_fact:
            staging_table.follow(
                raw_table,
                partial(stage, sheet=sheet),
                rebuild=not incremental,
                partitions=get_staging_partition_columns(sheet),
            )
        else:
            staging_table.replace(stage(raw_table.read(), sheet))
        return staging_table.read()

    def build_mart(name: str) -> DataFrame:
        return warehouse.publish(MART_TABLES[name](staged, run_at), MARTS, name)

    spark = warehouse.spark
    staging_tables = run_concurrently(
        spark, (partial(build_staging, sheet) for sheet in SHEETS)
    )
    staged = {sheet.model: df for sheet, df in zip(SHEETS, staging_tables)}
    views, *mart_tables = run_concurrently(
        spark,
        [
            partial(define_gold_views, warehouse),
            *(partial(build_mart, name) for name in MART_TABLES),
        ],
    )
    return staged | dict(zip(MART_TABLES, mart_tables)) | views


def define_gold_views(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Create the gold views over the staging tables and register them in the catalog."""
    return {
        name: warehouse.define_view(query, GOLD, name)
        for name, query in GOLD_VIEWS.items()
    }


def read_staging_models(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Read the staging tables, keyed by model name."""
    return {sheet.model: warehouse.read_table(STAGING, sheet.model) for sheet in SHEETS}


def read_published_models(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Read all models from a previous build, registering any that are missing from the catalog."""
    tables = read_staging_models(warehouse) | {
        name: warehouse.read_table(MARTS, name) for name in MART_TABLES
    }
    return tables | {name: warehouse.read_table(GOLD, name) for name in GOLD_VIEWS}


def derive_reports(
    staged: Models, run_at: datetime | None = None
) -> dict[str, DataFrame]:
    """Build the marts and gold reports from staged DataFrames without publishing them.

    Seven of them read the transactions, so the required columns are materialized once in scratch storage.
    """
    transactions = materialize(staged[TRANSACTIONS.model].select(*_REPORTED_COLUMNS))
    spark = transactions.sparkSession
    staged = {
        **staged,
        TRANSACTIONS.model: transactions.withColumns(
            get_staging_partition_columns(TRANSACTIONS)
        ),
    }
    tables = {name: build(staged, run_at) for name, build in MART_TABLES.items()}
    return tables | {
        name: spark.sql(query, **staged) for name, query in GOLD_VIEWS.items()
    }


def run_model_checks(models: Models, rules: Sequence[Rule]) -> DataFrame:
    """Call `run_checks` with a separate query for each gold view, concurrently with the table checks.

    Each view has a multi-stage plan, and Spark replans the entire query whenever one of its stages completes.
    """
    spark = next(iter(models.values())).sparkSession
    batches = defaultdict(list)
    for rule in rules:
        batches[rule.model if rule.model in GOLD_VIEWS else None].append(rule)

    def evaluate_batch(batch: list[Rule]) -> list:
        return run_checks(models, batch).collect()

    results = run_concurrently(
        spark, (partial(evaluate_batch, batch) for batch in batches.values())
    )
    return create_literal_df(
        spark, chain.from_iterable(results), CHECK_RESULTS_DDL
    ).coalesce(1)


def describe_models(models: Models) -> DataFrame:
    """Return one row per model with its layer, materialization, row and column counts, and monetary control total."""
    return union_all(_describe(name, df) for name, df in models.items())


def _describe(name: str, df: DataFrame) -> DataFrame:
    layer = GOLD if name in GOLD_VIEWS else MARTS if name in MART_TABLES else STAGING
    return df.select(
        lit(layer).alias("layer"),
        lit(name).alias("model"),
        lit("view" if layer == GOLD else "table").alias("kind"),
        count("*").alias("row_count"),
        lit(len(df.columns)).alias("column_count"),
        control_total(df.columns).cast(MONEY_TOTAL_TYPE).alias("control_total_ngn"),
    )
