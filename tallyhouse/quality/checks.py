"""Evaluate data quality rules in bulk and report detailed violations for each rule type."""

from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import partial
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    explode,
    isnull,
    lit,
    pmod,
    when,
    xxhash64,
)

from tallyhouse.functions.nulls import all_not_null
from tallyhouse.operators.frames import create_literal_df, union_all
from tallyhouse.operators.joins import join_null_safe
from tallyhouse.quality.rules import Rule
from tallyhouse.session import run_concurrently
from tallyhouse.storage.scratch import materialize

# Number of failures, by rule type, for a value that occurs in `row_count` rows.
_FAILURE_COUNT_SQL = """
    CASE WHEN value IS NULL THEN if(rule = 'not_null', row_count, 0)
         WHEN rule = 'unique' AND row_count > 1 THEN 1
         WHEN rule = 'relationships' AND NOT in_parent THEN row_count
         WHEN rule = 'accepted_values' AND NOT array_contains(accepted, value) THEN 1
         ELSE 0 END
"""
CHECK_RESULTS_DDL = (
    "model string, column_name string, rule string, failures bigint, passed boolean"
)
# Target number of unique-column values per task, and number of hash buckets used to detect hot keys.
KEYS_PER_TASK, _KEY_BUCKETS = 500_000, 4096


class DataQualityError(Exception):
    """Raised when published models fail one or more data quality rules."""


def run_checks(models: Mapping[str, DataFrame], rules: Sequence[Rule]) -> DataFrame:
    """Return one row per rule with its number of `failures` and whether it `passed`.

    Every rule type can be evaluated from value counts, so the rules share one scan per model and one
    shuffle, in which a hot key is pre-aggregated to a single row. Unique columns are counted separately
    because of their high cardinality. This call scans them once eagerly to size their partitions.
    """
    if len({(rule.model, rule.column, rule.kind) for rule in rules}) < len(rules):
        raise ValueError("A column can have one rule of each kind")
    checked_columns = dict.fromkeys((rule.model, rule.column) for rule in rules)
    slots = {column: slot for slot, column in enumerate(checked_columns)}
    counts = _value_counts(models, rules, slots)
    rules_df = create_literal_df(
        counts.sparkSession,
        (
            (
                slots[rule.model, rule.column],
                rule.model,
                rule.column,
                rule.kind,
                rule.accepted,
            )
            for rule in rules
        ),
        "slot int, model string, column_name string, rule string, accepted array<string>",
    )
    rule_keys = ["model", "column_name", "rule"]
    return (
        counts.join(rules_df, "slot")
        .select(*rule_keys, F.expr(_FAILURE_COUNT_SQL).alias("failures"))
        .filter("failures > 0")
        .unionByName(rules_df.select(*rule_keys, lit(0).alias("failures")))
        .groupBy(*rule_keys)
        .agg(F.sum("failures").alias("failures"))
        .withColumn("passed", col("failures") == 0)
    )


def _value_counts(
    models: Mapping[str, DataFrame],
    rules: Sequence[Rule],
    slots: Mapping[tuple[str, str], int],
) -> DataFrame:
    """Return `row_count` and `in_parent` for each value of each checked column, indexed by `slot`."""
    value_slots = {
        slots[rule.model, rule.column] for rule in rules if rule.kind != "not_null"
    }
    unique_slots = {
        slots[rule.model, rule.column] for rule in rules if rule.kind == "unique"
    }
    key_exprs = defaultdict(list)
    non_key_exprs = defaultdict(list)

    def add_stack_expr(model: str, slot: int, expr: str) -> None:
        (key_exprs if slot in unique_slots else non_key_exprs)[model].append(
            f"{slot}, {expr}"
        )

    for (model, column), slot in slots.items():
        if slot in value_slots:
            add_stack_expr(model, slot, f"string(`{column}`), true, false")
        else:
            add_stack_expr(model, slot, f"string(NULL), `{column}` IS NULL, false")
    for rule in rules:
        if rule.parent:
            add_stack_expr(
                rule.parent,
                slots[rule.model, rule.column],
                f"string(`{rule.column}`), false, true",
            )
    unpivoted_dfs = (
        _split_into_bounded_partitions(_unpivot_models(models, key_exprs))
        if key_exprs
        else []
    )
    if non_key_exprs:
        unpivoted_dfs.append(_unpivot_models(models, non_key_exprs))
    aggregations = count_if("counted").alias("row_count"), bool_or("in_parent").alias(
        "in_parent"
    )
    return union_all(
        df.groupBy("slot", "value").agg(*aggregations) for df in unpivoted_dfs
    ).filter("row_count > 0")


def _unpivot_models(
    models: Mapping[str, DataFrame], exprs_by_model: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Unpivot the models to one row per input row and stack entry, keeping rows flagged `counted` or `in_parent`."""
    return union_all(
        models[model].selectExpr(
            f"stack({len(exprs)}, {', '.join(exprs)}) AS (slot, value, counted, in_parent)"
        )
        for model, exprs in exprs_by_model.items()
    ).filter("counted OR in_parent")


def _split_into_bounded_partitions(keys_df: DataFrame) -> list[DataFrame]:
    """Split high-cardinality keys into disjoint DataFrames that can be counted with bounded memory.

    By default, a Spark task holds all values of an input split, and then all values of a shuffle partition. To
    avoid this, keys are first repartitioned into a number of partitions proportional to their count. Hash buckets
    skewed by a hot key are aggregated map-side instead, so that no single task receives every row for that key.
    """
    bucket = pmod(xxhash64("slot", "value"), lit(_KEY_BUCKETS))
    bucket_sizes = dict(keys_df.groupBy(bucket).count().collect())
    min_size = min(bucket_sizes.get(bucket_id, 0) for bucket_id in range(_KEY_BUCKETS))
    hot_buckets = [
        bucket_id
        for bucket_id, size in bucket_sizes.items()
        if size > min_size + KEYS_PER_TASK
    ]
    num_partitions = ceil(
        (
            sum(bucket_sizes.values())
            - sum(bucket_sizes[bucket_id] for bucket_id in hot_buckets)
        )
        / KEYS_PER_TASK
    )
    if num_partitions <= 1:
        return [keys_df]
    repartitioned = keys_df.filter(~bucket.isin(hot_buckets)).repartition(
        num_partitions, "slot", "value"
    )
    return (
        [repartitioned, keys_df.filter(bucket.isin(hot_buckets))]
        if hot_buckets
        else [repartitioned]
    )


def raise_on_failed_checks(check_results: DataFrame) -> None:
    """Raise `DataQualityError` listing the failed rules in a `run_checks` result, if there are any."""
    failed = sorted(check_results.filter("NOT passed").collect())
    if failed:
        details = ", ".join(
            f"{row.model}.{row.column_name} {row.rule} ({row.failures})"
            for row in failed
        )
        raise DataQualityError(f"{len(failed)} rules failed: {details}")


def check_not_null(rows: DataFrame, *columns: str) -> DataFrame:
    """Return each row once for every null in `columns`, with the null column's name in `column_name`."""
    null_columns = array(*(when(isnull(column), column) for column in columns))
    return (
        rows.filter(~all_not_null(*columns))
        .withColumn("column_name", explode(null_columns))
        .filter(all_not_null("column_name"))
    )


def find_duplicate_values(rows: DataFrame, column: str) -> DataFrame:
    """Return the non-null values of `column` that occur more than once.

    The result is materialized so that joins have an accurate size estimate and can avoid shuffling the other side.
    """
    return materialize(
        rows.filter(all_not_null(column))
        .groupBy(column)
        .count()
        .filter("count > 1")
        .select(column)
    )


def check_unique(rows: DataFrame, column: str) -> DataFrame:
    """Return each duplicate value with its `row_count` and `distinct_rows` (1 for exact duplicates).

    Duplicates are rare and rows are wide, so full rows are compared only for values known to be duplicated.
    """
    duplicate_rows = join_null_safe(
        rows.filter(all_not_null(column)),
        find_duplicate_values(rows, column),
        [column],
        "left_semi",
    )
    row_counts = duplicate_rows.groupBy(*rows.columns).agg(count("*").alias("_copies"))
    return row_counts.groupBy(column).agg(
        F.sum("_copies").alias("row_count"), count("*").alias("distinct_rows")
    )


def check_relationship(
    child: DataFrame, column: str, parent: DataFrame, parent_column: str
) -> DataFrame:
    """Return child rows whose non-null `column` has no match in the parent's `parent_column`."""
    parent_keys = parent.select(col(parent_column).alias(column)).distinct()
    return join_null_safe(
        child.filter(all_not_null(column)), parent_keys, [column], "left_anti"
    )


def check_accepted_values(
    rows: DataFrame,
    column: str,
    accepted: Sequence[str],
    standardize: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """Return each non-null value that is not in `accepted`, with its `row_count`.

    If `standardize` is given, it is applied first and `spellings` counts the raw variants of each value.
    """
    value = col(column)
    return (
        rows.groupBy(column)
        .count()
        .groupBy((standardize(value) if standardize else value).alias(column))
        .agg(F.sum("count").alias("row_count"), count("*").alias("spellings"))
        .filter(value.isNotNull() & ~value.isin(*accepted))
    )


def _row_key(df: DataFrame) -> Column:
    return col(df.columns[0]).cast("string").alias("row_key")


def find_null_violations(
    models: Mapping[str, DataFrame], rules: Iterable[Rule]
) -> DataFrame:
    """Return rows that violate not-null rules, each identified by its model's first column."""
    required_columns = defaultdict(list)
    for rule in rules:
        if rule.kind == "not_null":
            required_columns[rule.model].append(rule.column)
    return union_all(
        check_not_null(models[name], *columns).select(
            lit(name).alias("model"), "column_name", _row_key(models[name])
        )
        for name, columns in required_columns.items()
    )


def find_relationship_violations(
    models: Mapping[str, DataFrame], rules: Iterable[Rule]
) -> DataFrame:
    """Return rows that violate relationship rules, each with the value missing from the parent model."""
    return union_all(
        check_relationship(
            models[rule.model], rule.column, models[rule.parent], rule.column
        ).select(
            lit(rule.model).alias("model"),
            lit(rule.column).alias("column_name"),
            _row_key(models[rule.model]),
            col(rule.column).cast("string").alias("missing_value"),
        )
        for rule in rules
        if rule.parent
    )


def find_key_violations(models: Mapping[str, DataFrame]) -> DataFrame:
    """Run `check_unique` on the first column of every model."""

    def find_model_violations(name: str, rows: DataFrame) -> DataFrame:
        duplicates = check_unique(rows, rows.columns[0])
        return duplicates.select(
            lit(name).alias("model"),
            _row_key(rows).alias("key_value"),
            *duplicates.columns[1:],
        )

    spark = next(iter(models.values())).sparkSession
    return union_all(
        run_concurrently(
            spark, (partial(find_model_violations, *model) for model in models.items())
        )
    )
