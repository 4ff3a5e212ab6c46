"""Broker message checks that detect problems hidden by parsing with a fixed schema."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, exists, explode, length, when

from txnlake.functions.payloads import (
    decode_body,
    entry_name,
    entry_text,
    entry_type,
    evaluate_once,
    is_fast_path_payload,
    payload_entries,
)
from txnlake.schemas import BIGINT, DOUBLE, FIELDS, INT, TEXT, fields_of_type


def passes_fast_validation(payload: Column) -> Column:
    """Check whether a payload qualifies for the fast path and has an ID. False does not imply it is invalid."""
    return (
        is_fast_path_payload(payload)
        & payload.contains('"trans_num":')
        & ~payload.rlike('"trans_num": ?(?:null|"")')
    )


def rejection_reason(body: Column) -> Column:
    """Return the first rejection reason for a message body, or null if valid. Unknown keys are allowed."""

    def validate_entries(entries: Column) -> Column:
        return (
            when(body.isNull() | (length(body) == 0), "empty")
            .when(entries.isNull(), "not_an_object")
            .when(exists(entries, _has_wrong_type), "wrong_type")
            .when(~exists(entries, _is_id), "no_id")
        )

    return evaluate_once(payload_entries(decode_body(body)), validate_entries)


def with_rejection_reason(messages: DataFrame) -> DataFrame:
    """Add a rejection ``reason`` column, which is null for valid messages."""
    body = col("body")
    return messages.withColumn(
        "reason",
        when(passes_fast_validation(decode_body(body)), None).otherwise(
            rejection_reason(body)
        ),
    )


def profile_payload_fields(messages: DataFrame) -> DataFrame:
    """Count messages by top-level key and JSON type, with first-seen and last-seen timestamps."""
    entry = col("entry")
    return (
        messages.distinct()
        .select(
            "enqueued_time",
            explode(payload_entries(decode_body(col("body")))).alias("entry"),
        )
        .groupBy(
            entry_name(entry).alias("field_name"), entry_type(entry).alias("json_type")
        )
        .agg(
            count("*").alias("message_count"),
            F.min("enqueued_time").alias("first_seen"),
            F.max("enqueued_time").alias("last_seen"),
        )
        .withColumn("in_schema", col("field_name").isin(*FIELDS))
    )


def _has_wrong_type(entry: Column) -> Column:
    name = entry_name(entry)
    json_type = entry_type(entry)

    def is_valid_integer(sql_type: str) -> Column:
        return (json_type == "integer") & entry_text(entry).try_cast(
            sql_type
        ).isNotNull()

    matches_schema = (
        when(name.isin(fields_of_type(TEXT)), json_type == "string")
        .when(name.isin(fields_of_type(DOUBLE)), json_type.isin("integer", "decimal"))
        .when(name.isin(fields_of_type(BIGINT)), is_valid_integer("bigint"))
        .when(name.isin(fields_of_type(INT)), is_valid_integer("int"))
        .otherwise(True)
    )
    return (json_type != "null") & ~matches_schema


def _is_id(entry: Column) -> Column:
    return (
        (entry_name(entry) == "trans_num")
        & (entry_type(entry) == "string")
        & (entry_text(entry) != "")
    )
