"""Per-merchant estimates from mergeable sketches, which keep memory bounded regardless of transaction volume."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    when,
)

from txnlake.functions.measures import txn_count
from txnlake.functions.times import month_label
from txnlake.plans.silver import with_event_columns

# 2^14 HyperLogLog buckets give a standard error of 0.8%.
HLL_BUCKET_BITS = 14

# A quantile's relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1_000


def estimate_distinct_cards(transactions: DataFrame) -> DataFrame:
    """Estimate each merchant's distinct cards per month; the period ``all`` merges the monthly sketches."""
    monthly_sketches = (
        with_event_columns(transactions.dropna(subset=["cc_num", "merchant"]))
        .groupBy("merchant", month_label(col("trans_date")).alias("month"))
        .agg(hll_sketch_agg("cc_num", HLL_BUCKET_BITS).alias("cards"))
    )
    periods = when(col("month").isNotNull(), array("month", lit("all")))
    return (
        monthly_sketches.select("merchant", explode(periods).alias("period"), "cards")
        .groupBy("merchant", "period")
        .agg(hll_sketch_estimate(hll_union_agg("cards")).alias("approx_cards"))
    )


def estimate_amount_quantiles(facts: DataFrame) -> DataFrame:
    """Estimate each merchant's median, 90th and 99th percentile amount."""
    percentiles = (50, 90, 99)
    estimates = percentile_approx(
        "amt", [percentile / 100 for percentile in percentiles], QUANTILE_ACCURACY
    )
    return facts.groupBy("merchant").agg(
        txn_count(),
        *(
            estimates[i].alias(f"p{percentile}")
            for i, percentile in enumerate(percentiles)
        ),
    )
