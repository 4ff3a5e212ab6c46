"""Star schema reports. Card and merchant attributes come from the dimension tables."""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    col,
    count,
    count_if,
    desc,
    lit,
    nanvl,
    row_number,
    zeroifnull,
)

from txnlake.functions.measures import (
    FRAUD_TOTAL_COLUMNS,
    rollup_fraud_totals,
    explode_attributes,
    fraud_amount,
    fraud_rate,
    fraud_totals,
    fraud_txns,
    is_fraud,
    sum_or_zero,
    txn_count,
)
from txnlake.functions.times import utc_date, weekday_name
from txnlake.operators.joins import join_on_values
from txnlake.operators.numbering import with_count_rank
from txnlake.plans.star import Star

CUSTOMER_ATTRIBUTES = ("state", "gender", "job", "customer_age")


def totals_by_label(star: Star) -> DataFrame:
    """Compute the transaction count, average amount and total amount per fraud label."""
    return star.facts.groupBy("is_fraud").agg(
        txn_count(), avg("amt").alias("avg_amount"), F.sum("amt").alias("total_amount")
    )


def rank_categories_by_fraud(star: Star) -> DataFrame:
    """Rank merchant categories with fraud by descending fraud count. Facts without a merchant key are excluded."""
    per_merchant = star.facts.filter(is_fraud()).groupBy("merchant_key").count()
    per_category = (
        per_merchant.join(star.merchants, "merchant_key")
        .groupBy("category")
        .agg(F.sum("count").alias("fraud_txns"))
    )
    return (
        with_count_rank(per_category, "fraud_txns", "fraud_rank")
        .withColumn("fraud_rank", col("fraud_rank").cast("int"))
        .orderBy(desc("fraud_txns"), asc_nulls_last("category"))
    )


def totals_by_category_and_label(star: Star, batch_facts: DataFrame) -> DataFrame:
    """Aggregate a merged star by category and fraud label. Facts not in ``batch_facts`` count as streamed.

    Batch counts are subtracted from the merged counts per merchant, which avoids a join on transaction id.
    """
    group_keys = ("merchant_key", "is_fraud")
    merged_totals = star.facts.groupBy(*group_keys).agg(
        txn_count(),
        count("*").alias("streamed_txns"),
        count_if(col("customer_key").isNull()).alias("unknown_card_txns"),
        F.sum(nanvl("amt", lit(0.0))).alias("total_amount"),
    )
    negated_batch_counts = batch_facts.groupBy(*group_keys).agg(
        (-count("*")).alias("streamed_txns")
    )
    return (
        merged_totals.unionByName(negated_batch_counts, allowMissingColumns=True)
        .join(star.merchants, "merchant_key", "left")
        .groupBy("category", "is_fraud")
        .agg(
            *(
                sum_or_zero(name).alias(name)
                for name in merged_totals.drop(*group_keys).columns
            )
        )
    )


def count_facts_per_member(star: Star, previous_star: Star) -> DataFrame:
    """Count facts per non-null member of the three dimensions, flagging members added since ``previous_star``."""
    join_keys = ["dimension", "surrogate_key"]
    existing_members = _union_dimension_members(previous_star).select(
        *join_keys, lit(True).alias("known")
    )
    foreign_keys = star.facts.selectExpr(
        "customer_key AS customer", "merchant_key AS merchant", "date_key AS date"
    )
    counts_by_member = (
        foreign_keys.unpivot([], foreign_keys.columns, *join_keys)
        .groupBy(*join_keys)
        .count()
    )
    is_new = col("known").isNull().alias("added")
    fact_count = zeroifnull("count").alias("fact_count")
    return (
        _union_dimension_members(star)
        .join(existing_members, join_keys, "left")
        .join(counts_by_member, join_keys, "left")
        .select("dimension", "natural_key", is_new, fact_count, "surrogate_key")
    )


def _union_dimension_members(star: Star) -> DataFrame:
    dimensions = [
        ("customer", star.customers, "cc_num"),
        ("merchant", star.merchants, "merchant"),
        ("date", star.dates, "trans_date"),
    ]
    member_dfs = (
        members.filter(col(natural_key).isNotNull()).select(
            lit(name).alias("dimension"),
            col(natural_key).cast("string").alias("natural_key"),
            col(f"{name}_key").cast("bigint").alias("surrogate_key"),
        )
        for name, members, natural_key in dimensions
    )
    return reduce(DataFrame.unionByName, member_dfs)


def fraud_by_attribute(star: Star) -> DataFrame:
    """Compute fraud and overall totals for each value of the time, merchant and customer attributes.

    Facts are pre-aggregated by key before the dimension joins to avoid skew from hot cards or merchants.
    """
    total_aggs = fraud_totals()
    by_time = star.facts.groupBy(
        "trans_hour", utc_date(col("trans_ts")).alias("date")
    ).agg(*total_aggs)
    by_merchant = (
        star.facts.groupBy("merchant_key")
        .agg(*total_aggs)
        .join(star.merchants, "merchant_key")
    )
    by_customer = (
        star.facts.groupBy("customer_key")
        .agg(*total_aggs)
        .join(star.customers, "customer_key")
    )

    def unpivot_attributes(subtotals: DataFrame, *attributes: str) -> DataFrame:
        attribute_pairs = explode_attributes(
            {name: col(name) for name in attributes}, "attribute", "attribute_value"
        )
        return subtotals.select(attribute_pairs, *FRAUD_TOTAL_COLUMNS)

    return (
        unpivot_attributes(
            by_time.withColumn("day_of_week", weekday_name(col("date"))),
            "trans_hour",
            "day_of_week",
        )
        .unionByName(unpivot_attributes(by_merchant, "category"))
        .unionByName(unpivot_attributes(by_customer, *CUSTOMER_ATTRIBUTES))
        .groupBy("attribute", "attribute_value")
        .agg(*rollup_fraud_totals())
        .select("*", fraud_rate())
    )


def top_merchants_by_fraud(star: Star, top_n: int) -> DataFrame:
    """Return the ``top_n`` merchants by fraud count per category, with their share of the category's fraud."""
    merchant_totals = (
        star.facts.groupBy("merchant_key")
        .agg(txn_count(), fraud_txns(), fraud_amount())
        .filter("fraud_txns > 0")
        .join(star.merchants, "merchant_key")
    )
    category_totals = merchant_totals.groupBy("category").agg(
        F.sum("fraud_txns").alias("category_frauds")
    )
    # Spark also applies the rank limit before the shuffle, so no single task receives all of a large category.
    rank = row_number().over(
        Window.partitionBy("category").orderBy(desc("fraud_txns"), "merchant")
    )
    top_merchants = merchant_totals.withColumn("merchant_rank", rank).filter(
        col("merchant_rank") <= top_n
    )
    return join_on_values(top_merchants, category_totals, ["category"]).select(
        "category",
        "merchant_rank",
        "merchant",
        "txn_count",
        "fraud_txns",
        "fraud_amount",
        (col("fraud_txns") / col("category_frauds")).alias("category_share"),
    )
