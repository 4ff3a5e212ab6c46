"""Type coercion for rejected messages with valid values encoded as the wrong JSON type."""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, inline, isnull, rint, when

from txnlake.functions.csv_cells import cast_cell
from txnlake.functions.payloads import decode_body, extract_raw_values, cast_value_sql
from txnlake.schemas import BIGINT, DOUBLE, FIELDS, INT, TEXT, fields_of_type

# Doubles lose integer precision from this value upward, which could corrupt a card number.
_MAX_EXACT_DOUBLE_INT = 2**53


def repair_messages(rejected: DataFrame) -> DataFrame:
    """Parse messages that have an ID and whose numeric fields can all be coerced unambiguously.

    Accepts quoted numbers, integers written as decimals, and a fraud label written as true or false.
    """
    raw_values = rejected.select(
        "message_id",
        inline(array(extract_raw_values(decode_body(col("body")), FIELDS))),
    )
    string_values = raw_values.selectExpr(
        "message_id", *(f"{cast_value_sql(name, TEXT)} AS {name}" for name in FIELDS)
    )
    numeric_cols = {
        name: _parse_number(name) for name in fields_of_type(INT, BIGINT, DOUBLE)
    }
    checks = (
        isnull(name) | (col(name) == "NaN") | parsed.isNotNull()
        for name, parsed in numeric_cols.items()
    )
    return string_values.filter(
        reduce(and_, checks, col("trans_num") != "")
    ).withColumns(numeric_cols)


def _parse_number(name: str) -> Column:
    string_value = col(name)
    data_type = FIELDS[name]
    double_value = cast_cell(string_value, DOUBLE)
    if data_type == DOUBLE:
        return double_value
    is_exact_int = (double_value == rint(double_value)) & (
        F.abs(double_value) < _MAX_EXACT_DOUBLE_INT
    )
    casts = [
        cast_cell(string_value, data_type),
        when(is_exact_int, double_value.try_cast(data_type.simpleString())),
    ]
    if name == "is_fraud":
        casts.append(when(string_value == "true", 1).when(string_value == "false", 0))
    return coalesce(*casts)
