"""Evaluation metrics for fraud scores: ROC AUC and calibration."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count_if

from txnlake.functions.measures import (
    bucket_lower_bound,
    fraud_rate,
    fraud_txns,
    is_fraud,
    is_labelled,
    txn_count,
)
from txnlake.operators.ordered import scan_groups, sum_before

# Lower bounds of the score buckets.
SCORE_BUCKET_EDGES = (0.0, 0.001, 0.003, 0.01, 0.03, 0.1, 0.3, 0.6, 0.9)


def evaluate_scores(scored_df: DataFrame) -> DataFrame:
    """Return one row with the count, fraud count, mean ``score`` and exact ROC AUC of the labelled transactions.

    The AUC is the probability that a fraudulent transaction scores higher than a legitimate one, with
    ties counting as half. It is null unless both classes are present.
    """
    counts_by_score = (
        scored_df.filter(is_labelled())
        .groupBy("score")
        .agg(
            count_if(is_fraud()).alias("frauds"), count_if(~is_fraud()).alias("others")
        )
    )
    return scan_groups(
        counts_by_score, [], ["score"], others_below=sum_before(col("others"))
    ).selectExpr(
        "coalesce(sum(frauds + others), 0) AS labelled_txns",
        "coalesce(sum(frauds), 0) AS fraud_txns",
        "sum(score * (frauds + others)) / sum(frauds + others) AS mean_score",
        "try_divide(sum(frauds * (others_below + others / 2)), CAST(sum(frauds) AS double) * sum(others)) AS roc_area",
    )


def compute_calibration(scored_df: DataFrame) -> DataFrame:
    """Return the mean ``score`` and observed fraud rate of the labelled transactions in each score bucket."""
    return (
        scored_df.filter(is_labelled())
        .groupBy(
            bucket_lower_bound(col("score"), SCORE_BUCKET_EDGES).alias("from_score")
        )
        .agg(txn_count(), fraud_txns(), avg("score").alias("mean_score"))
        .select("*", fraud_rate())
    )
