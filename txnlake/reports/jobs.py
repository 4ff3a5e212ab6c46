"""Dashboard report and extract jobs that read from a data directory.

Jobs that persist output write to ``lake_dir``, or to a new scratch lake if it is not given.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from txnlake.operators.joins import filter_new_rows
from txnlake.plans.facts import (
    batch_facts,
    read_batch_facts,
    read_merged_facts,
    read_silver,
)
from txnlake.plans.seeding import seed_merged_lake
from txnlake.plans.serving import create_views, read_served_star
from txnlake.plans.silver import first_arrivals
from txnlake.plans.star import Star
from txnlake.reports import extracts, places, spending, star_reports, trends
from txnlake.session import materialize, run_concurrently
from txnlake.sources.feeds import read_history, read_live
from txnlake.sources.lake import Lake

SAMPLE_ROWS = 10_000
MERCHANTS_PER_CATEGORY = 10


def _build_served_star(
    spark: SparkSession, data_dir: str, lake_dir: str | None
) -> Star:
    return read_served_star(
        spark, create_views(seed_merged_lake(spark, data_dir, lake_dir))
    )


def _narrow_silver(spark: SparkSession, data_dir: str, *attributes: str) -> DataFrame:
    """Materialize the silver history, pruned to the columns common to all star reports plus ``attributes``."""
    common_cols = (
        "trans_num",
        "trans_ts",
        "trans_date",
        "cc_num",
        "merchant",
        "category",
        "amt",
        "is_fraud",
    )
    return materialize(read_silver(spark, data_dir).select(*common_cols, *attributes))


def _build_history_star(spark: SparkSession, data_dir: str, *attributes: str) -> Star:
    silver = _narrow_silver(spark, data_dir, *attributes)
    return Star.unstored(silver, batch_facts(silver))


def fraud_summary(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Load and merge the feeds, then compare fraudulent and legitimate transactions in the fact view."""
    return star_reports.totals_by_label(_build_served_star(spark, data_dir, lake_dir))


def fraud_by_category(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Load and merge the feeds, then rank merchant categories by fraud count using the serving views."""
    return star_reports.rank_categories_by_fraud(
        _build_served_star(spark, data_dir, lake_dir)
    )


def star_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the merged facts to the customer, merchant and date dimensions to build a denormalized dashboard table."""
    customer_cols = ("gender", "job", "city", "state")
    silver = _narrow_silver(spark, data_dir, *customer_cols)
    facts = batch_facts(silver)
    live_facts = first_arrivals(read_live(spark, data_dir)).select(*facts.columns)
    star = Star.unstored(
        silver,
        facts.unionByName(filter_new_rows(live_facts, facts, "trans_num", bulk=True)),
    )
    fact_cols = ("trans_num", "trans_ts", "amt", "is_fraud")
    return star.joined().select(
        *fact_cols,
        "cc_num",
        *customer_cols,
        "merchant",
        "category",
        "trans_date",
        "day_of_week",
    )


def fraud_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute fraud and overall totals by hour, weekday, category, state, gender, job and age."""
    star = _build_history_star(
        spark, data_dir, "trans_hour", *star_reports.CUSTOMER_ATTRIBUTES
    )
    return star_reports.fraud_by_attribute(star)


def top_fraud_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten merchants by fraud count in each category."""
    return star_reports.top_merchants_by_fraud(
        _build_history_star(spark, data_dir), MERCHANTS_PER_CATEGORY
    )


def monthly_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly KPIs over the merged batch and streaming facts."""
    return trends.compute_monthly_kpis(read_merged_facts(spark, data_dir))


def daily_fraud_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a gap-filled daily fraud series with a rolling seven-day rate and cumulative fraud amount."""
    return trends.compute_daily_trend(read_merged_facts(spark, data_dir))


def merchant_fraud_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the days on which a merchant's fraud rate spiked above its trailing four-week baseline."""
    return trends.detect_merchant_spikes(read_merged_facts(spark, data_dir))


def fraud_cube(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Write a cube of fraud totals and distinct card counts by month, category, state and gender."""
    table = Lake(spark, lake_dir).table("marts/fraud_cube")
    table.overwrite(trends.build_dashboard_cube(read_batch_facts(spark, data_dir)))
    return table.read()


def fraud_by_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraud rate by distance between the cardholder's home and the purchase location."""
    return places.fraud_by_distance_band(read_batch_facts(spark, data_dir))


def fraud_map_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate fraud on a half-degree grid, with a rate smoothed over each cell's neighbourhood."""
    return places.fraud_by_grid_cell(read_batch_facts(spark, data_dir))


def amount_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact percentiles of fraudulent and legitimate amounts in each category."""
    return spending.amount_distribution(read_batch_facts(spark, data_dir))


def amount_rule_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the review rule ``amt >= threshold`` at every threshold."""
    return spending.review_threshold_curve(read_batch_facts(spark, data_dir))


def card_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each card for the dashboard's customer page."""
    return spending.card_profiles(read_batch_facts(spark, data_dir))


def fraud_case_extract(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Export fraud cases with cardholder and merchant details for investigators, as CSV partitioned by month."""
    output_dir = Lake(spark, lake_dir).path("extracts/fraud_cases")
    return extracts.export_fraud_cases(read_merged_facts(spark, data_dir), output_dir)


def sample_extract(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Export random samples of the history and live feeds, 10,000 rows each, as CSV for test runs."""
    lake = Lake(spark, lake_dir)

    def export_feed_sample(name: str, feed: DataFrame, id_col: str) -> DataFrame:
        sample = extracts.export_sample(
            feed, id_col, SAMPLE_ROWS, lake.path(f"extracts/samples/{name}")
        )
        detail_cols = (
            "trans_num",
            "trans_date_trans_time",
            "category",
            "amt",
            "is_fraud",
        )
        return sample.select(
            lit(name).alias("table_name"), col(id_col).alias("source_id"), *detail_cols
        )

    history, live = run_concurrently(
        spark,
        partial(
            export_feed_sample, "card_history", read_history(spark, data_dir), "row_id"
        ),
        partial(
            export_feed_sample, "card_live", read_live(spark, data_dir), "arrival_id"
        ),
    )
    return history.unionByName(live)


def pseudonymous_extract(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    secret: str | None = None,
) -> DataFrame:
    """Export all merged transactions for analysts, tokenizing card numbers with ``secret`` (default: the lake's)."""
    lake = Lake(spark, lake_dir)
    table = lake.table("extracts/pseudonymous")
    extracts.export_pseudonymous(
        read_merged_facts(spark, data_dir), secret or lake.key_secret(), table
    )
    return table.read()
