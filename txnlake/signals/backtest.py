"""Backtesting of fraud signals as review rules."""

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import count_if, lit, try_divide

from txnlake.functions.measures import (
    fraud_amount,
    fraud_rate,
    fraud_txns,
    is_fraud,
    is_labelled,
    txn_count,
)
from txnlake.operators.joins import look_up
from txnlake.session import materialize_with_metrics, run_concurrently
from txnlake.signals import activity

# Maps each rule name to a function that returns the flagged facts.
RULES = {
    "third_charge_in_an_hour": lambda facts: activity.recent_card_activity(
        facts
    ).filter("txns_1h >= 2"),
    "outsized_amount": activity.outsized_charges,
    "impossible_travel": activity.too_fast_journeys,
    "double_charge": activity.repeated_charges,
}


def backtest_rules(facts: DataFrame) -> DataFrame:
    """Compute each rule's flagged count, detected fraud, precision and recall on labelled facts."""
    rule_inputs = facts.select(
        "trans_num",
        "trans_ts",
        "cc_num",
        "merchant",
        "amt",
        "merch_lat",
        "merch_long",
        "is_fraud",
    )
    charges, metrics = materialize_with_metrics(
        rule_inputs, frauds=count_if(is_fraud())
    )

    def evaluate_rule(rule: str) -> DataFrame:
        flagged_ids = RULES[rule](charges).select("trans_num")
        flagged = look_up(
            charges.filter(is_labelled()), flagged_ids, ["trans_num"], "left_semi"
        )
        return flagged.agg(
            lit(rule).alias("rule"), txn_count(), fraud_txns(), fraud_amount()
        )

    results = run_concurrently(
        facts.sparkSession, *(partial(evaluate_rule, rule) for rule in RULES)
    )
    recall = try_divide("fraud_txns", lit(metrics["frauds"])).alias("recall")
    return reduce(DataFrame.unionByName, results).select("*", fraud_rate(), recall)
