"""Column profiling and drift detection for the history and live feeds."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    expr,
    isnan,
    length,
    lit,
    trim,
    when,
)

from txnlake.functions.measures import (
    explode_attributes,
    bucket_lower_bound,
    sum_or_zero,
)
from txnlake.operators.dedupe import first_per_key
from txnlake.plans.silver import keep_valid_amounts, with_event_columns
from txnlake.schemas import DOUBLE, FIELDS, TEXT, fields_of_type
from txnlake.session import materialize, create_small_dataframe

# Lower bounds of the amount buckets.
AMOUNT_BANDS = (0, 10, 50, 100, 500, 1000)


def profile_fields(transactions: DataFrame) -> DataFrame:
    """Compute null, blank and exact distinct counts, maximum lengths and ranges for the 22 fields in one scan.

    Value counts are pre-aggregated before the shuffle. Strings, integers and doubles use separate
    columns so that card numbers do not lose precision.
    """

    def build_stack_args(name: str) -> str:
        sql_by_type = {TEXT: f"{name}, NULL, NULL", DOUBLE: f"NULL, NULL, {name}"}
        return f"'{name}', " + sql_by_type.get(
            FIELDS[name], f"NULL, CAST({name} AS bigint), NULL"
        )

    stack_args = ", ".join(map(build_stack_args, FIELDS))
    value_counts = (
        transactions.selectExpr(
            f"stack({len(FIELDS)}, {stack_args}) AS (column_name, text, whole, real)"
        )
        .groupBy("column_name", "text", "whole", "real")
        .agg(count("*").alias("copies"))
    )
    zero_counts = [(name, 0) for name in FIELDS]
    all_fields = create_small_dataframe(
        transactions.sparkSession, zero_counts, "column_name string, copies bigint"
    )

    frequency = col("copies")
    string_value = col("text")
    double_value = col("real")
    is_null = expr("text IS NULL AND whole IS NULL AND real IS NULL")
    numeric_value = coalesce(
        col("whole").cast("double"), when(~isnan(double_value), double_value)
    )
    blank_count = sum_or_zero(when(trim(string_value) == "", frequency))
    return (
        value_counts.unionByName(all_fields, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            F.sum(frequency).alias("row_count"),
            sum_or_zero(when(is_null, frequency)).alias("null_count"),
            count_if(~is_null).alias("distinct_count"),
            when(col("column_name").isin(fields_of_type(TEXT)), blank_count).alias(
                "blank_count"
            ),
            F.max(length(string_value)).alias("max_length"),
            F.min(numeric_value).alias("min_value"),
            F.max(numeric_value).alias("max_value"),
        )
    )


def traffic_drift(history: DataFrame, live: DataFrame) -> DataFrame:
    """Compute the live feed's population stability index (PSI) per attribute, with each bucket's contribution.

    Add-one smoothing keeps the drift finite when a bucket is missing from one feed.
    """

    def prepare_feed(feed: DataFrame, order_col: str, is_live: bool) -> DataFrame:
        valid_rows = keep_valid_amounts(
            first_per_key(with_event_columns(feed), ["trans_num"], [order_col])
        )
        attributes = {
            name: col(name) for name in ("category", "state", "is_fraud", "trans_hour")
        }
        attributes["amount"] = bucket_lower_bound(col("amt"), AMOUNT_BANDS)
        return valid_rows.select(
            explode_attributes(attributes, "attribute", "bucket"),
            lit(is_live).alias("is_live"),
        )

    bucket_counts = materialize(
        prepare_feed(history, "row_id", False)
        .unionByName(prepare_feed(live, "arrival_id", True))
        .groupBy("attribute", "bucket")
        .agg(
            count_if(~col("is_live")).alias("history_count"),
            count_if("is_live").alias("live_count"),
        )
    )
    # Both broadcast DataFrames are small: one row for each of the five attributes.
    smoothed_totals = bucket_counts.groupBy("attribute").agg(
        expr("sum(history_count + 1) AS history_size"),
        expr("sum(live_count + 1) AS live_size"),
    )
    bucket_drift = bucket_counts.join(
        broadcast(smoothed_totals), "attribute"
    ).selectExpr(
        *bucket_counts.columns,
        "(history_count + 1) / history_size AS history_share",
        "(live_count + 1) / live_size AS live_share",
        "(live_share - history_share) * ln(live_share / history_share) AS drift",
    )
    attribute_drift = bucket_drift.groupBy("attribute").agg(
        F.sum("drift").alias("attribute_drift")
    )
    return bucket_drift.join(broadcast(attribute_drift), "attribute")
