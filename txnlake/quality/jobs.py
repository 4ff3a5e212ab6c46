"""Data quality jobs for a data directory. Output tables are written to ``lake_dir``, or to a new scratch lake."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from txnlake.plans.facts import read_batch_facts, read_silver
from txnlake.plans.seeding import seed_merged_lake
from txnlake.plans.silver import first_arrivals
from txnlake.plans.star import Star
from txnlake.quality import (
    accounting,
    csv_checks,
    messages,
    profiles,
    star_checks,
    timing,
)
from txnlake.sources.feeds import (
    csv_line_table,
    read_all_transactions,
    read_history,
    read_live,
    read_messages,
)
from txnlake.sources.lake import Lake


def csv_schema_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the raw name, stored name and inferred type of each CSV file's columns."""
    return csv_checks.describe_columns(csv_line_table(spark, data_dir))


def csv_quarantine(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Load valid CSV lines into bronze and return the quarantined lines with their source and rejection reason."""
    lake = Lake(spark, lake_dir)
    csv_checks.load_valid_lines(csv_line_table(spark, data_dir), lake)
    return csv_checks.quarantine_table(lake).read()


def payload_field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the keys and value types in live JSON payloads and when they appeared, to detect schema drift."""
    return messages.profile_payload_fields(read_messages(spark, data_dir))


def arrival_lag_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hourly event arrival lag to detect outages, replays and clock skew."""
    return timing.lag_per_hour(read_live(spark, data_dir))


def watermark_sizing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many events each candidate watermark delay would drop and how many duplicates it would miss."""
    return timing.evaluate_watermark_delays(read_live(spark, data_dir))


def feed_silences(spark: SparkSession, data_dir: str) -> DataFrame:
    """List gaps of over an hour in the live feed to detect outages."""
    return timing.find_arrival_gaps(read_live(spark, data_dir))


def daily_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the completeness of each day's live data over time, to show when its metrics become reliable."""
    return timing.completeness_per_day(first_arrivals(read_live(spark, data_dir)))


def silver_rejects(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Quarantine every history row excluded from the fact table, with its rejection reason."""
    table = Lake(spark, lake_dir).table("quarantine/history_rows")
    table.overwrite(accounting.find_rejected_rows(read_history(spark, data_dir)))
    return table.read()


def merge_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview which live rows a merge would insert, skip, or skip despite a conflict with an existing fact."""
    return accounting.preview_merge_outcomes(
        read_live(spark, data_dir), read_batch_facts(spark, data_dir)
    )


def duplicate_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transaction IDs with conflicting duplicates, where deduplication silently keeps one row."""
    return accounting.find_conflicting_duplicates(
        read_all_transactions(spark, data_dir)
    )


def batch_stream_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the history with the live feed by transaction date."""
    return accounting.reconcile(
        read_history(spark, data_dir), read_live(spark, data_dir)
    )


def star_integrity_audit(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Count the stored facts with invalid IDs, keys, dates, amounts or labels after loading and merging."""
    return star_checks.audit_facts(
        Star.stored(seed_merged_lake(spark, data_dir, lake_dir))
    )


def merchant_category_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find merchants with multiple categories and count fraudulent transactions attributed to the wrong one."""
    return star_checks.find_category_conflicts(read_silver(spark, data_dir))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every transaction field of the history and the live feed."""
    history_profile, live_profile = (
        profiles.profile_fields(read_feed(spark, data_dir)).select(
            lit(table_name).alias("table_name"), "*"
        )
        for table_name, read_feed in [
            ("card_history", read_history),
            ("card_live", read_live),
        ]
    )
    return history_profile.unionByName(live_profile)


def history_live_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift in category, state, hour, amount and label distributions between the history and the live feed."""
    return profiles.traffic_drift(
        read_history(spark, data_dir), read_live(spark, data_dir)
    )
