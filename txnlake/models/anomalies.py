"""Unsupervised anomaly detection for transactions.

Uses the histogram-based outlier score (Goldstein and Dengel, 2012): each feature is scored by how
rare its bin is in the training data, and the feature scores are summed.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    expr,
    floor,
    get,
    greatest,
    least,
    lit,
    struct,
    when,
    zeroifnull,
)

from txnlake.models.norms import SpendingBaselines, select_model_inputs
from txnlake.operators.numbering import with_row_index
from txnlake.schemas import BIGINT, INT, TEXT, schema
from txnlake.session import materialize
from txnlake.sources.lake import Lake

# SQL expression for each feature, scaled to a bin width of 1.
FEATURE_EXPRESSIONS = {
    "amount_for_card": "2 * over_card",
    "amount_for_category": "2 * over_category",
    "hour_of_day": "trans_hour",
    "distance_from_home": "ln(1 + km_from_home / 25)",
}

# Bin indices are clamped to this absolute value to bound the histogram size.
MAX_ABS_BIN = 24

# Transaction columns shown in the ranking. The label only serves to distinguish known fraud from new anomalies.
DISPLAY_COLUMNS = ("trans_num", "trans_ts", "merchant", "amt", "is_fraud")


def _bin_feature(trait: str) -> Column:
    value = expr(FEATURE_EXPRESSIONS[trait])
    clamped = greatest(least(floor(value), lit(MAX_ABS_BIN)), lit(-MAX_ABS_BIN))
    return when(value.isNotNull(), clamped).cast("int").alias(trait)


class AnomalyModel:
    """Anomaly detector backed by spending baselines and feature histograms stored in a lake."""

    def __init__(self, lake: Lake) -> None:
        self.norms = SpendingBaselines(lake, "models/anomalies")
        self.histograms = lake.table(
            "models/anomalies/histograms", schema(trait=TEXT, bin=INT, txn_count=BIGINT)
        )

    def train(self, facts: DataFrame) -> None:
        """Compute and store the spending baselines and a histogram of each feature."""
        history = materialize(select_model_inputs(facts))
        self.norms.learn(history)
        binned_df = (
            self.norms.compare(history)
            .select(*map(_bin_feature, FEATURE_EXPRESSIONS))
            .unpivot([], list(FEATURE_EXPRESSIONS), "trait", "bin")
        )
        self.histograms.overwrite(
            binned_df.dropna()
            .groupBy("trait", "bin")
            .agg(F.count("*").alias("txn_count"))
        )

    def rank(self, transactions: DataFrame) -> DataFrame:
        """Rank transactions by descending anomaly score and report each one's top feature. Ids must be unique."""
        histograms: dict[str, dict[int, int]] = {
            feature: {} for feature in FEATURE_EXPRESSIONS
        }
        for feature, bin_index, count in self.histograms.read().collect():
            histograms[feature][bin_index] = count
        feature_scores = self.norms.compare(
            select_model_inputs(transactions, *DISPLAY_COLUMNS)
        ).withColumns(
            {
                feature: _rarity_score(_bin_feature(feature), bin_counts)
                for feature, bin_counts in histograms.items()
            }
        )
        top_feature = greatest(
            *(
                struct(col(feature).alias("surprise"), lit(feature).alias("name"))
                for feature in FEATURE_EXPRESSIONS
            )
        )
        scored_df = feature_scores.select(
            *DISPLAY_COLUMNS,
            "cc_num",
            sum(map(col, FEATURE_EXPRESSIONS)).alias("anomaly_score"),
            when(top_feature["surprise"] > 0, top_feature["name"]).alias(
                "oddest_trait"
            ),
        )
        return with_row_index(
            scored_df, [desc("anomaly_score"), "trans_num"], "anomaly_rank"
        )


def _rarity_score(bin_index: Column, bin_counts: dict[int, int]) -> Column:
    """Return the smoothed log ratio of the largest bin count to this bin's count. A null bin scores 0."""
    max_count = max(bin_counts.values(), default=0)
    bins = range(-MAX_ABS_BIN, MAX_ABS_BIN + 1)
    bin_scores_sql = ", ".join(
        f"{math.log((max_count + 1) / (bin_counts.get(i, 0) + 1))}D" for i in bins
    )
    return zeroifnull(get(expr(f"array({bin_scores_sql})"), bin_index + MAX_ABS_BIN))
