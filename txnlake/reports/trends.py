"""Fraud trend reports. Windows run over daily or monthly aggregates, so the date range bounds their size."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_sub,
    explode,
    lag,
    lead,
    lit,
    month,
    posexplode,
    sequence,
    struct,
    try_divide,
    unix_date,
    when,
    year,
    zeroifnull,
)

from txnlake.functions.measures import (
    rollup_fraud_totals,
    fraud_amount,
    fraud_rate,
    fraud_totals,
    fraud_txns,
    txn_count,
)
from txnlake.functions.times import month_label

CUBE_DIMENSIONS = ("trans_month", "category", "state", "gender")


def compute_monthly_kpis(facts: DataFrame) -> DataFrame:
    """Compute monthly KPIs, including the ratio of the fraud rate to the previous calendar month's."""
    date = col("trans_date")
    monthly_totals = (
        facts.withColumns(
            {
                "trans_month": month_label(date),
                "month_no": year(date) * 12 + month(date),
            }
        )
        .groupBy("trans_month", "month_no", "cc_num")
        .agg(*fraud_totals())
        .withColumn("defrauded_card", when(col("fraud_txns") > 0, col("cc_num")))
        .groupBy("trans_month", "month_no")
        .agg(
            *rollup_fraud_totals(),
            count("cc_num").alias("active_cards"),
            count("defrauded_card").alias("defrauded_cards")
        )
        .select("*", fraud_rate())
    )
    previous = lag(struct("month_no", "fraud_rate")).over(Window.orderBy("month_no"))
    ratio = when(
        previous["month_no"] == col("month_no") - 1,
        try_divide("fraud_rate", previous["fraud_rate"]),
    )
    return monthly_totals.withColumn("fraud_rate_ratio", ratio).drop("month_no")


def compute_daily_trend(facts: DataFrame) -> DataFrame:
    """Compute a gap-filled daily fraud series with a rolling seven-day rate and cumulative fraud amount."""
    date = col("trans_date")
    date_window = Window.orderBy(date)
    fill_dates = sequence(
        date, coalesce(date_sub(lead(date).over(date_window), 1), date)
    )
    metric_cols = ("txn_count", "fraud_txns", "fraud_amount")
    daily_totals = (
        facts.filter(date.isNotNull())
        .groupBy(date)
        .agg(txn_count(), fraud_txns(), fraud_amount())
        .withColumn("days", fill_dates)
        .select(posexplode("days").alias("days_later", "trans_date"), *metric_cols)
        .select(
            date,
            *(
                when(col("days_later") == 0, col(name)).otherwise(0).alias(name)
                for name in metric_cols
            )
        )
    )
    window_7d = date_window.rowsBetween(-6, Window.currentRow)
    return daily_totals.withColumns(
        {
            "fraud_rate_7d": try_divide(
                F.sum("fraud_txns").over(window_7d), F.sum("txn_count").over(window_7d)
            ),
            "running_fraud_amount": F.sum("fraud_amount").over(date_window),
        }
    )


def detect_merchant_spikes(
    facts: DataFrame, baseline_days: int = 28, min_frauds: int = 3, factor: int = 4
) -> DataFrame:
    """Find days when a merchant had at least ``min_frauds`` frauds, at over ``factor`` times its baseline rate.

    The baseline covers the preceding ``baseline_days`` days. Without transactions it is null and treated as zero.
    """
    baseline_window = (
        Window.partitionBy("merchant")
        .orderBy(unix_date("trans_date"))
        .rangeBetween(-baseline_days, -1)
    )
    return (
        facts.dropna(subset=["merchant", "trans_date"])
        .groupBy("merchant", "trans_date")
        .agg(txn_count(), fraud_txns(), fraud_amount())
        .select("*", fraud_rate())
        .withColumn(
            "baseline_rate",
            F.sum("fraud_txns").over(baseline_window)
            / F.sum("txn_count").over(baseline_window),
        )
        .filter(
            (col("fraud_txns") >= min_frauds)
            & (col("fraud_rate") > factor * zeroifnull("baseline_rate"))
        )
    )


def build_dashboard_cube(facts: DataFrame) -> DataFrame:
    """Compute totals and exact distinct card counts for every subset of the cube dimensions.

    ``rolled_up`` is a bitmask of the rolled-up dimensions. Spark's ``cube`` would shuffle one row per card
    per cell for the distinct count. Instead, the subtotals (at most one per card per cell) are repartitioned
    by card first, so they can be exploded and deduplicated within each partition.
    """
    bitmasks = {
        name: 1 << position for position, name in enumerate(reversed(CUBE_DIMENSIONS))
    }
    masked_dims = {
        name: when(col("rolled_up").bitwiseAND(mask) == 0, col(name))
        for name, mask in bitmasks.items()
    }
    return (
        facts.withColumn("trans_month", month_label(col("trans_date")))
        .groupBy(*CUBE_DIMENSIONS, "cc_num")
        .agg(*fraud_totals())
        .repartition("cc_num")
        .withColumn("rolled_up", explode(lit(list(range(2 ** len(bitmasks))))))
        .withColumns(masked_dims)
        .groupBy("rolled_up", *CUBE_DIMENSIONS, "cc_num")
        .agg(*rollup_fraud_totals())
        .groupBy("rolled_up", *CUBE_DIMENSIONS)
        .agg(*rollup_fraud_totals(), count("cc_num").alias("card_count"))
    )
