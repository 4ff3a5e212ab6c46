"""Fraud signals derived from card and merchant transaction history."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    count_if,
    greatest,
    lit,
    try_divide,
    when,
    zeroifnull,
)

from txnlake.functions.geo import distance_km, is_valid_coordinate
from txnlake.functions.measures import fraud_amount, fraud_txns, is_fraud, is_labelled
from txnlake.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    duration,
    elapsed,
    seconds_between,
)
from txnlake.operators.dedupe import ascending
from txnlake.operators.joins import look_up
from txnlake.operators.ordered import previous_row, scan_groups
from txnlake.operators.quantiles import exact_quantiles
from txnlake.operators.sessions import with_sessions
from txnlake.operators.trailing import (
    TrailingSum,
    trailing_float_sums,
    with_trailing_sums,
)
from txnlake.session import materialize, materialize_with_metrics


def _select_timestamped(facts: DataFrame, *columns: str) -> DataFrame:
    return facts.dropna(subset="trans_ts").select(*columns, "trans_ts")


def recent_card_activity(facts: DataFrame) -> DataFrame:
    """Compute card velocity per fact: trailing 1h and 24h counts, 24h spend and time since the last transaction.

    Running totals of amounts use decimals so that their differences are exact. The rare amounts that the
    decimal type cannot represent, such as NaN, 1e20 or 1e-12, are summed separately as doubles.
    """
    one, amount = lit(1), col("amt")
    decimal_amount = amount.try_cast("decimal(30, 10)")
    needs_fallback = ~decimal_amount.cast("double").eqNullSafe(amount)
    txns, metrics = materialize_with_metrics(
        _select_timestamped(facts, "trans_num", "cc_num", "amt"),
        odd=count_if(needs_fallback),
    )
    trailing_counts = {
        "txns_1h": TrailingSum(one, HOUR),
        "txns_24h": TrailingSum(one, DAY),
    }
    velocity = with_trailing_sums(
        txns,
        "cc_num",
        "trans_ts",
        **trailing_counts,
        spent=TrailingSum(when(~needs_fallback, decimal_amount), DAY),
    )
    amount_24h = col("spent").cast("double")
    if metrics["odd"]:
        fallback_card_txns = look_up(
            txns,
            txns.filter(needs_fallback).select("cc_num").distinct(),
            ["cc_num"],
            "left_semi",
        )
        fallback_sums = trailing_float_sums(
            fallback_card_txns,
            "cc_num",
            "trans_ts",
            "odd",
            TrailingSum(when(needs_fallback, amount), DAY),
        )
        velocity = look_up(velocity, fallback_sums, ["cc_num", "trans_ts"], "left")
        amount_24h = amount_24h + zeroifnull("odd")
    gap_seconds = seconds_between(col("previous_time"), col("trans_ts"))
    return velocity.select(
        "trans_num",
        "cc_num",
        "trans_ts",
        "txns_1h",
        "txns_24h",
        amount_24h.alias("amount_24h"),
        gap_seconds.alias("seconds_since_previous"),
    )


def recent_merchant_fraud(facts: DataFrame, lookback_days: int = 30) -> DataFrame:
    """Compute the merchant's trailing fraud rate for each fact, using only strictly earlier transactions."""
    prior_totals = with_trailing_sums(
        _select_timestamped(facts, "trans_num", "merchant", "is_fraud"),
        "merchant",
        "trans_ts",
        prior_txns=TrailingSum(lit(1), lookback_days * DAY),
        prior_frauds=TrailingSum(is_fraud().cast("int"), lookback_days * DAY),
    )
    rate = try_divide("prior_frauds", "prior_txns")
    return prior_totals.drop("is_fraud", "previous_time").withColumn(
        "prior_fraud_rate", rate
    )


def outsized_charges(
    facts: DataFrame, factor: int = 8, min_txns: int = 10
) -> DataFrame:
    """Find charges above ``factor`` times the card's exact median, for cards with ``min_txns`` or more charges."""
    charges = materialize(facts.select("trans_num", "cc_num", "amt", "is_fraud"))
    medians = (
        exact_quantiles(charges, ["cc_num"], "amt", card_median=50)
        .withColumnRenamed("value_count", "card_txns")
        .filter(col("card_txns") >= min_txns)
    )
    return (
        look_up(charges, medians, ["cc_num"])
        .filter(col("amt") > factor * col("card_median"))
        .withColumn("amount_ratio", col("amt") / col("card_median"))
    )


def too_fast_journeys(
    facts: DataFrame, min_km: int = 100, max_kmh: int = 900
) -> DataFrame:
    """Detect impossible travel: consecutive purchases on a card over ``min_km`` apart, at a speed above ``max_kmh``."""
    lat = col("merch_lat")
    long = col("merch_long")
    purchases = _select_timestamped(
        facts.filter(is_valid_coordinate(lat, long)),
        "trans_num",
        "cc_num",
        "is_fraud",
        "merch_lat",
        "merch_long",
    )
    previous_purchase = previous_row("trans_num", "trans_ts", "merch_lat", "merch_long")
    km = col("distance_km")
    hours = col("gap_seconds") / HOUR
    return (
        scan_groups(
            purchases,
            ["cc_num"],
            ascending("trans_ts", "trans_num"),
            before=previous_purchase,
        )
        .select(
            "trans_num",
            "cc_num",
            "trans_ts",
            "is_fraud",
            col("before.trans_num").alias("previous_trans_num"),
            distance_km(
                col("before.merch_lat"), col("before.merch_long"), lat, long
            ).alias("distance_km"),
            seconds_between(col("before.trans_ts"), col("trans_ts")).alias(
                "gap_seconds"
            ),
        )
        .filter(km > greatest(lit(min_km), max_kmh * hours))
        .withColumn("speed_kmh", try_divide(km, hours))
    )


def repeated_charges(facts: DataFrame, within_seconds: int = 5 * MINUTE) -> DataFrame:
    """Find charges made at most ``within_seconds`` after one with the same card, merchant and amount."""
    match_keys = ["cc_num", "merchant", "amt"]
    charges = _select_timestamped(facts, "trans_num", *match_keys)
    previous_ts = col("before.trans_ts")
    current_ts = col("trans_ts")
    return (
        scan_groups(
            charges,
            match_keys,
            ascending("trans_ts", "trans_num"),
            before=previous_row("trans_num", "trans_ts"),
        )
        .filter(elapsed(previous_ts, current_ts) <= duration(within_seconds))
        .select(
            *charges.columns,
            col("before.trans_num").alias("previous_trans_num"),
            seconds_between(previous_ts, current_ts).alias("gap_seconds"),
        )
    )


def find_fraud_episodes(facts: DataFrame, gap_seconds: int = 2 * DAY) -> DataFrame:
    """Sessionize each card's frauds into episodes, with the fraud amount and legitimate transaction count of each."""
    charges = materialize(
        _select_timestamped(
            facts.filter(is_labelled()), "cc_num", "merchant", "amt", "is_fraud"
        )
    )
    return (
        with_sessions(
            charges, charges.filter(is_fraud()), "cc_num", "trans_ts", gap_seconds
        )
        .groupBy("cc_num", col("session_no").alias("episode_no"))
        .agg(
            F.min("trans_ts").alias("first_ts"),
            F.max("trans_ts").alias("last_ts"),
            fraud_txns(),
            fraud_amount(),
            count_distinct(when(is_fraud(), col("merchant"))).alias("merchant_count"),
            count_if(~is_fraud()).alias("legitimate_txns"),
        )
    )
