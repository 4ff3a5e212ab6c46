"""Fraud signal jobs that read from a data directory."""

from pyspark.sql import DataFrame, SparkSession

from txnlake.plans.facts import read_batch_facts
from txnlake.signals import activity, backtest, networks
from txnlake.sources.feeds import read_all_transactions


def card_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the card's trailing 1h and 24h transaction counts and 24h spend for each transaction."""
    return activity.recent_card_activity(read_batch_facts(spark, data_dir))


def merchant_prior_fraud(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the merchant's fraud rate over the 30 days preceding each transaction."""
    return activity.recent_merchant_fraud(read_batch_facts(spark, data_dir))


def card_amount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transactions that exceed eight times their card's median amount."""
    return activity.outsized_charges(read_batch_facts(spark, data_dir))


def impossible_travel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find consecutive purchases on the same card that imply an impossible travel speed."""
    return activity.too_fast_journeys(read_batch_facts(spark, data_dir))


def double_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate charges with different transaction ids, which deduplication by id misses."""
    return activity.repeated_charges(read_batch_facts(spark, data_dir))


def signal_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the signals as review rules, comparing review volume and labelled fraud detected."""
    return backtest.backtest_rules(read_batch_facts(spark, data_dir))


def fraud_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each card's frauds into episodes separated by gaps of more than 48 hours."""
    return activity.find_fraud_episodes(read_batch_facts(spark, data_dir))


def common_points_of_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the merchants where cards may have been compromised."""
    return networks.find_points_of_compromise(read_batch_facts(spark, data_dir))


def merchant_fraud_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find merchant pairs with fraud on the same cards, which suggests a common fraud ring."""
    return networks.find_merchants_sharing_victims(read_batch_facts(spark, data_dir))


def fraud_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group defrauded cards into rings, linked by frauds at the same merchant on the same day."""
    return networks.find_fraud_rings(read_batch_facts(spark, data_dir))


def fraud_risk_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propagate risk through the card-merchant graph to rank nodes by proximity to known fraud."""
    return networks.propagate_risk(read_batch_facts(spark, data_dir))


def household_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group cards into households, since the customer dimension is at card grain."""
    return networks.find_households(read_all_transactions(spark, data_dir))
