"""Row-level reconciliation: rejected rows, merge previews and conflicting duplicates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    min_by,
    struct,
    when,
)

from txnlake.functions.measures import has_valid_amount, sum_or_zero
from txnlake.operators.dedupe import first_per_key
from txnlake.operators.joins import look_up
from txnlake.plans.silver import with_event_columns
from txnlake.schemas import FIELDS

# A live row must match the stored fact on these fields to count as a duplicate rather than a conflict.
COMPARED_FIELDS = ("trans_date_trans_time", "cc_num", "merchant", "amt", "is_fraud")


def find_rejected_rows(history: DataFrame) -> DataFrame:
    """Return history rows excluded from the facts, with the reason and whether the whole transaction was dropped."""
    validation_error = (
        when(~has_valid_amount(), "bad_amount")
        .when(col("cc_num").isNull(), "no_card")
        .when(col("merchant").isNull(), "no_merchant")
    )
    affected_ids = (
        history.groupBy("trans_num")
        .agg(
            F.min("row_id").alias("first_row_id"),
            min_by(validation_error.isNotNull(), "row_id").alias("transaction_lost"),
            count("*").alias("copies"),
        )
        .filter("transaction_lost OR copies > 1")
    )
    reason = when(col("row_id") > col("first_row_id"), "duplicate").otherwise(
        col("fault")
    )
    return (
        look_up(
            history.withColumn("fault", validation_error), affected_ids, ["trans_num"]
        )
        .select(
            "row_id",
            "trans_num",
            "amt",
            "is_fraud",
            reason.alias("reason"),
            "first_row_id",
            "transaction_lost",
        )
        .dropna(subset="reason")
    )


def preview_merge_outcomes(live: DataFrame, facts: DataFrame) -> DataFrame:
    """Return the outcome of an insert-only merge for each live row, without modifying any table."""
    existing_facts = facts.select("trans_num", struct(*COMPARED_FIELDS).alias("stored"))
    duplicate_or_existing_ids = (
        live.groupBy("trans_num")
        .agg(F.min("arrival_id").alias("first_id"), count("*").alias("copies"))
        .join(existing_facts, "trans_num", "left")
        .filter("copies > 1 OR stored IS NOT NULL")
    )
    outcome = (
        when(col("trans_num").isNull(), "no_id")
        .when(col("arrival_id") > col("first_id"), "repeat")
        .when(col("stored").isNull(), "insert")
        .when(col("stored") == struct(*COMPARED_FIELDS), "same")
        .otherwise("conflict")
    )
    return look_up(live, duplicate_or_existing_ids, ["trans_num"], "left").select(
        "arrival_id",
        "trans_num",
        outcome.alias("outcome"),
        col("stored.amt").alias("stored_amt"),
    )


def find_conflicting_duplicates(transactions: DataFrame) -> DataFrame:
    """Return transaction IDs with conflicting rows within or across feeds, and the fields that differ."""
    duplicate_ids = (
        transactions.dropna(subset="trans_num")
        .groupBy("trans_num")
        .agg(
            count_if(col("table_name") == "card_history").alias("history_rows"),
            count_if(col("table_name") == "card_live").alias("live_rows"),
        )
        .filter("history_rows + live_rows > 1")
    )
    variants = look_up(
        transactions.select(*FIELDS), duplicate_ids, ["trans_num"]
    ).distinct()
    diff_sql = ", ".join(
        f"IF(min({name}) != max({name}) OR count({name}) NOT IN (0, count(*)), '{name}', NULL)"
        for name in FIELDS
    )
    return (
        variants.groupBy(*duplicate_ids.columns)
        .agg(
            count("*").alias("variant_count"),
            expr(f"concat_ws(',', {diff_sql})").alias("differing_fields"),
        )
        .filter("variant_count > 1")
    )


def reconcile(history: DataFrame, live: DataFrame) -> DataFrame:
    """Return daily counts of IDs found in only one feed, or in both with matching or mismatched amounts."""

    def deduplicate_feed(feed: DataFrame, order_col: str, alias: str) -> DataFrame:
        deduplicated = first_per_key(
            with_event_columns(feed.dropna(subset="trans_num")),
            ["trans_num"],
            [order_col],
        )
        return deduplicated.select(
            "trans_num", struct("trans_date", "amt").alias(alias)
        )

    in_history = col("history").isNotNull()
    in_live = col("live").isNotNull()
    amounts_match = col("history.amt").eqNullSafe(col("live.amt"))
    return (
        deduplicate_feed(history, "row_id", "history")
        .join(deduplicate_feed(live, "arrival_id", "live"), "trans_num", "full")
        .groupBy(coalesce("history", "live")["trans_date"].alias("trans_date"))
        .agg(
            count_if(~in_live).alias("history_only"),
            count_if(~in_history).alias("live_only"),
            count_if(in_history & in_live & amounts_match).alias("matched"),
            count_if(in_history & in_live & ~amounts_match).alias("mismatched"),
            sum_or_zero("history.amt").alias("history_amount"),
            sum_or_zero("live.amt").alias("live_amount"),
        )
    )
