"""Read-only integrity checks for the star schema."""

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from txnlake.functions.measures import (
    fraud_txns,
    has_valid_amount,
    is_labelled,
    sum_or_zero,
    txn_count,
)
from txnlake.operators.joins import join_on_values
from txnlake.plans.star import MERCHANT, Star
from txnlake.session import materialize


def audit_facts(star: Star) -> DataFrame:
    """Count the facts that fail each integrity check.

    Each check scans only the columns it needs. Facts are aggregated by key before joining to a dimension,
    so only the transaction IDs are shuffled in full.
    """
    facts = star.facts
    row_checks = {
        "null_id": col("trans_num").isNull(),
        "null_date_key": col("date_key").isNull(),
        "bad_amount": ~has_valid_amount(),
        "bad_label": col("is_fraud").isNull() | ~is_labelled(),
    }

    def find_orphan_keys(key: str, dimension: DataFrame, natural_key: str) -> DataFrame:
        return (
            facts.groupBy(key)
            .count()
            .join(dimension.dropna(subset=natural_key), key, "left_anti")
        )

    key_checks = {
        "repeated_id": facts.groupBy("trans_num").count().filter("count > 1"),
        "null_customer_key": find_orphan_keys("customer_key", star.customers, "cc_num"),
        "null_merchant_key": find_orphan_keys(
            "merchant_key", star.merchants, "merchant"
        ),
        "dangling_date_key": find_orphan_keys(
            "date_key", star.dates, "trans_date"
        ).dropna(),
    }
    failure_flags = (
        condition.cast("int").alias(name) for name, condition in row_checks.items()
    )
    check_results = [
        facts.select(lit(1).alias("checked_rows"), *failure_flags),
        *(
            violations.select(col("count").alias(name))
            for name, violations in key_checks.items()
        ),
    ]
    check_names = [*row_checks, *key_checks]
    return (
        reduce(partial(DataFrame.unionByName, allowMissingColumns=True), check_results)
        .agg(
            *(sum_or_zero(name).alias(name) for name in [*check_names, "checked_rows"])
        )
        .unpivot("checked_rows", check_names, "check_name", "failed_rows")
        .select("check_name", "failed_rows", "checked_rows")
    )


def find_category_conflicts(silver: DataFrame) -> DataFrame:
    """Find merchants with multiple categories and count the fraudulent transactions the dimension miscategorizes."""
    with_merchant = silver.dropna(subset="merchant")
    transactions = materialize(
        with_merchant.select(
            "merchant", "category", "is_fraud", "trans_ts", "trans_num"
        )
    )
    category_counts = transactions.groupBy("merchant", "category").agg(
        txn_count(), fraud_txns()
    )
    multi_category_merchants = (
        category_counts.groupBy("merchant")
        .agg(count("*").alias("categories"), F.sum("txn_count").alias("merchant_txns"))
        .filter("categories > 1")
        .join(
            MERCHANT.members(transactions).withColumnRenamed(
                "category", "dimension_category"
            ),
            "merchant",
        )
    )
    return join_on_values(
        category_counts, multi_category_merchants, ["merchant"]
    ).selectExpr(
        *category_counts.columns,
        "txn_count / merchant_txns AS txn_share",
        "dimension_category",
        "IF(category <=> dimension_category, 0, fraud_txns) AS misfiled_frauds",
    )
