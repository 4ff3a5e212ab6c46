"""Silver transformations shared by batch and streaming: deduplication, timestamp parsing and derived columns."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc, col, desc

from txnlake.functions.holders import age_on, full_name
from txnlake.functions.measures import has_valid_amount
from txnlake.functions.times import iso_date, utc_date, utc_hour, utc_timestamp
from txnlake.operators.dedupe import ascending, first_per_key
from txnlake.schemas import FIELDS, SILVER


def with_trans_ts(rows: DataFrame) -> DataFrame:
    """Add the transaction timestamp ``trans_ts``, which is null if the source string cannot be parsed."""
    return rows.withColumn("trans_ts", utc_timestamp(col("trans_date_trans_time")))


def with_event_columns(rows: DataFrame) -> DataFrame:
    """Add ``trans_ts``, its hour and date, and the cardholder's full name."""
    trans_ts = col("trans_ts")
    return with_trans_ts(rows).withColumns(
        {
            "trans_hour": utc_hour(trans_ts),
            "trans_date": utc_date(trans_ts),
            "full_name": full_name(col("first"), col("last")),
        }
    )


def with_holder_age(rows: DataFrame) -> DataFrame:
    """Parse ``dob`` as a date and add the cardholder's age on ``trans_date``."""
    parsed_df = rows.withColumn("dob", iso_date(col("dob")))
    return parsed_df.withColumn("customer_age", age_on(col("trans_date"), col("dob")))


def keep_valid_amounts(rows: DataFrame) -> DataFrame:
    """Remove rows with a null, zero or negative amount."""
    return rows.filter(has_valid_amount())


def to_silver(
    bronze: DataFrame, carried: Sequence[str] = (), in_place: bool = False
) -> DataFrame:
    """Deduplicate to the first row per transaction, then drop rows with invalid amounts.

    Rows are ordered by ``row_id`` if that column exists. Otherwise they are ordered by timestamp, with
    ties broken by the fields, so the result never depends on file order. Amounts are validated after
    deduplication, so a transaction whose first row is invalid is dropped even if a later duplicate is valid.
    ``carried`` lists passthrough columns, which also act as final tiebreakers. For ``in_place`` see
    :func:`first_per_key`.
    """
    order_by = (
        ["row_id"]
        if "row_id" in bronze.columns
        else ascending("trans_ts", *FIELDS, *carried)
    )
    deduplicated_df = first_per_key(
        with_event_columns(bronze), ["trans_num"], order_by, in_place
    )
    return with_holder_age(keep_valid_amounts(deduplicated_df)).select(
        *SILVER.names, *carried
    )


def first_arrivals(live: DataFrame, in_place: bool = False) -> DataFrame:
    """Return the first arrival per non-null transaction id, with silver columns added. Amounts are not validated."""
    return _deduplicate_arrivals(live, asc("arrival_id"), in_place)


def last_arrivals(live: DataFrame) -> DataFrame:
    """Like :func:`first_arrivals`, but return the latest version of each transaction."""
    return _deduplicate_arrivals(live, desc("arrival_id"))


def _deduplicate_arrivals(
    live: DataFrame, order_by: Column, in_place: bool = False
) -> DataFrame:
    rows_with_id = with_event_columns(live.filter(col("trans_num").isNotNull()))
    return with_holder_age(
        first_per_key(rows_with_id, ["trans_num"], [order_by], in_place)
    )
