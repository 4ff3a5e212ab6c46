"""Shared measure definitions that keep reports consistent."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    isnan,
    lit,
    struct,
    try_divide,
    when,
)

FRAUD_TOTAL_COLUMNS = ("txn_count", "fraud_txns", "total_amount", "fraud_amount")


def is_fraud() -> Column:
    """Check whether the source labelled a transaction as fraud. Returns null if it is unlabelled."""
    return col("is_fraud") == 1


def is_labelled() -> Column:
    """Check whether a transaction is labelled as either fraudulent or legitimate."""
    return col("is_fraud").isin(0, 1)


def has_valid_amount() -> Column:
    """Check whether the amount is positive. Never returns null."""
    return col("amt").isNotNull() & (col("amt") > 0)


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return when(F.abs(value) < float("inf"), value)


def sum_or_zero(value: Column | str) -> Column:
    """Sum the non-null values, returning 0 if there are none."""
    return coalesce(F.sum(value), lit(0))


def txn_count() -> Column:
    """Count all transactions."""
    return count("*").alias("txn_count")


def fraud_txns() -> Column:
    """Count fraudulent transactions."""
    return count_if(is_fraud()).alias("fraud_txns")


def total_amount() -> Column:
    """Sum all transaction amounts."""
    return sum_or_zero("amt").alias("total_amount")


def total_amount_excluding_nan() -> Column:
    """Sum transaction amounts like :func:`total_amount`, but exclude NaN values."""
    return sum_or_zero(when(~isnan("amt"), col("amt"))).alias("total_amount")


def fraud_amount() -> Column:
    """Sum the amounts of fraudulent transactions."""
    return sum_or_zero(when(is_fraud(), col("amt"))).alias("fraud_amount")


def fraud_totals() -> list[Column]:
    """Return count and amount aggregates for all transactions and for fraudulent ones."""
    return [txn_count(), fraud_txns(), total_amount(), fraud_amount()]


def rollup_fraud_totals() -> list[Column]:
    """Roll up :func:`fraud_totals` subtotals to a coarser grain."""
    return [F.sum(name).alias(name) for name in FRAUD_TOTAL_COLUMNS]


def fraud_rate() -> Column:
    """Return the fraction of transactions that are fraudulent in an aggregated row."""
    return try_divide("fraud_txns", "txn_count").alias("fraud_rate")


def bucket_lower_bound(value: Column, lower_bounds: Sequence[float]) -> Column:
    """Return the largest of ``lower_bounds`` that is at most ``value``, or null if there is none."""
    return coalesce(
        *(when(value >= bound, bound) for bound in sorted(lower_bounds, reverse=True))
    )


def explode_attributes(
    attributes: dict[str, Column], name_column: str, value_column: str
) -> Column:
    """Unpivot attributes into name/value rows, so that a single aggregation can produce a breakdown for each."""
    entries = (
        struct(lit(label).alias(name_column), column.cast("string").alias(value_column))
        for label, column in attributes.items()
    )
    return inline(array(*entries))
