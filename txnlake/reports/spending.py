"""Reports on transaction amounts and spending per card."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, floor, struct, when

from txnlake.functions.measures import (
    fraud_amount,
    fraud_totals,
    fraud_txns,
    is_labelled,
    txn_count,
)
from txnlake.operators.numbering import with_count_rank
from txnlake.operators.ordered import group_sum, scan_groups, sum_before
from txnlake.operators.quantiles import exact_quantiles
from txnlake.session import materialize

# Every double at or above this value is an integer, and ``floor`` overflows for sufficiently large ones.
_DOUBLE_INTEGRAL_THRESHOLD = 2.0**52


def amount_distribution(facts: DataFrame) -> DataFrame:
    """Compute exact amount percentiles per category and fraud label."""
    quantiles = exact_quantiles(
        facts,
        ["category", "is_fraud"],
        "amt",
        min_amount=0,
        p25=25,
        p50=50,
        p75=75,
        p95=95,
        p99=99,
        max_amount=100,
    )
    return quantiles.withColumnRenamed("value_count", "txn_count")


def review_threshold_curve(facts: DataFrame) -> DataFrame:
    """Compute review volume, precision and recall of ``amt >= threshold`` on labelled facts, per integer threshold."""
    amount = col("amt")
    threshold = when(
        amount < _DOUBLE_INTEGRAL_THRESHOLD, floor(amount).cast("double")
    ).otherwise(amount)
    labelled = facts.filter(is_labelled())
    running_totals = scan_groups(
        labelled.groupBy(threshold.alias("threshold")).agg(
            txn_count(), fraud_txns(), fraud_amount()
        ),
        [],
        [desc("threshold")],
        txns_above=sum_before(col("txn_count")),
        frauds_above=sum_before(col("fraud_txns")),
        amount_above=sum_before(col("fraud_amount")),
        all_frauds=group_sum(col("fraud_txns")),
    )
    return running_totals.selectExpr(
        "threshold",
        "txns_above + txn_count AS flagged_txns",
        "frauds_above + fraud_txns AS caught_frauds",
        "amount_above + fraud_amount AS caught_amount",
        "caught_frauds / flagged_txns AS hit_rate",
        "try_divide(caught_frauds, all_frauds) AS recall",
    )


def card_profiles(facts: DataFrame) -> DataFrame:
    """Summarise each card's activity, spending, fraud, most frequent category and rank by transaction count.

    Grouping sets aggregate each card's facts by merchant, by date and by category in a single pass. Distinct
    counts and the top category are derived from those subtotals, which avoids collecting a set per card.
    """
    card, merchant, date, category = (
        col(name) for name in ("cc_num", "merchant", "trans_date", "category")
    )
    grouping_sets = [(card, merchant), (card, date), (card, category)]
    subtotals = facts.groupingSets(grouping_sets, card, merchant, date, category).agg(
        *fraud_totals(),
        F.min("trans_ts").alias("first_ts"),
        F.max("trans_ts").alias("last_ts"),
    )
    total_aggs = (
        F.sum(when(merchant.isNotNull(), col(name))).alias(name)
        for name in ("txn_count", "total_amount", "fraud_txns", "fraud_amount")
    )
    most_frequent = F.min(
        when(category.isNotNull(), struct(-col("txn_count"), category))
    )
    profiles = subtotals.groupBy(card).agg(
        *total_aggs,
        count(merchant).alias("merchant_count"),
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
        count(date).alias("active_days"),
        most_frequent["category"].alias("top_category"),
    )
    return with_count_rank(materialize(profiles), "txn_count", "activity_rank")
