"""Rolling sums over a trailing time window."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    desc,
    inline,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
    when,
    zeroifnull,
)

from txnlake.functions.times import MICROS_PER_SECOND, floor_div
from txnlake.operators.joins import join_on_values
from txnlake.operators.ordered import (
    max_before,
    scan_groups,
    scan_in_slices,
    split_by_group_size,
    sum_before,
)


class TrailingSum(NamedTuple):
    """The expression to sum and the window length in seconds."""

    value: Column
    seconds: int


def with_trailing_sums(
    df: DataFrame, key: str, time: str, **sums: TrailingSum
) -> DataFrame:
    """Add per-key trailing sums, each over the interval ``[time - seconds, time)``.

    Also adds ``previous_time``, the key's latest earlier timestamp. A sliding window frame would be
    re-aggregated for every row, whereas subtracting running totals takes linear time even for hot keys.
    Results are exact only for integers and decimals.
    """
    regular_df, skewed_df = split_by_group_size(
        df.withColumn("_at", unix_micros(time)), [key]
    )
    result_df = _sum_in_one_window(regular_df, key, sums)
    if skewed_df is not None:
        result_df = result_df.unionByName(_sum_in_slices(skewed_df, key, sums))
    return result_df.select(
        *df.columns, *sums, timestamp_micros("_previous").alias("previous_time")
    )


def trailing_float_sums(
    df: DataFrame, key: str, time: str, output_col: str, sum_spec: TrailingSum
) -> DataFrame:
    """Return ``(key, time, output_col)`` per distinct key and time, with a trailing sum of doubles of any magnitude.

    Avoids subtraction, so a huge value or NaN affects only the windows that contain it. Time is bucketed by window
    length, and each row's window is a prefix of its own bucket plus a suffix of the previous bucket.
    """
    window_micros = sum_spec.seconds * MICROS_PER_SECOND
    event_micros = unix_micros(time)
    events_df = df.select(
        key, event_micros.alias("_at"), sum_spec.value.alias("_value")
    ).selectExpr(
        key,
        f"stack(2, _at, true, _value, NULL, _at + {window_micros}, false, NULL, _value) AS (_at, _has_rows, _new, _old)",
    )
    timeline_df = events_df.groupBy(
        key, floor_div(col("_at"), window_micros).alias("_slot"), "_at"
    ).agg(
        F.max("_has_rows").alias("_has_rows"),
        F.sum("_new").alias("_new"),
        F.sum("_old").alias("_old"),
    )
    timeline_df = scan_groups(
        timeline_df, [key, "_slot"], ["_at"], _entered=sum_before(col("_new"))
    )
    timeline_df = scan_groups(
        timeline_df, [key, "_slot"], [desc("_at")], _staying=sum_before(col("_old"))
    )
    total_expr = f"_entered + _staying + zeroifnull(_old) AS {output_col}"
    return timeline_df.filter("_has_rows").selectExpr(
        key, f"timestamp_micros(_at) AS {time}", total_expr
    )


def _sum_in_one_window(
    df: DataFrame, key: str, sums: dict[str, TrailingSum]
) -> DataFrame:
    def frame_older_than(seconds: int) -> WindowSpec:
        return (
            Window.partitionBy(key)
            .orderBy("_at")
            .rangeBetween(Window.unboundedPreceding, -seconds * MICROS_PER_SECOND - 1)
        )

    def sum_older_than(value: Column, seconds: int) -> Column:
        return zeroifnull(F.sum(value).over(frame_older_than(seconds)))

    sum_cols = {
        name: sum_older_than(value, 0) - sum_older_than(value, seconds)
        for name, (value, seconds) in sums.items()
    }
    return df.withColumns(
        sum_cols | {"_previous": F.max("_at").over(frame_older_than(0))}
    )


def _sum_in_slices(df: DataFrame, key: str, sums: dict[str, TrailingSum]) -> DataFrame:
    """Add each value to a running total at its timestamp and subtract it one window length later."""

    def build_delta(offset_seconds: int) -> Column:
        signs = {
            name: 1 if offset_seconds == 0 else -int(offset_seconds == window_seconds)
            for name, (_, window_seconds) in sums.items()
        }
        return struct(
            (col("_at") + offset_seconds * MICROS_PER_SECOND).alias("_at"),
            lit(offset_seconds == 0).alias("_has_rows"),
            *((sums[name].value * sign).alias(name) for name, sign in signs.items()),
        )

    offsets = sorted({0, *(window_seconds for _, window_seconds in sums.values())})
    deltas_df = (
        df.select(key, inline(array(*map(build_delta, offsets))))
        .groupBy(key, "_at")
        .agg(
            F.max("_has_rows").alias("_has_rows"),
            *(F.sum(name).alias(f"_{name}_change") for name in sums),
        )
    )
    totals_df = scan_in_slices(
        deltas_df,
        [key],
        ["_at"],
        **{name: sum_before(col(f"_{name}_change")) for name in sums},
        _previous=max_before(when(col("_has_rows"), col("_at"))),
    )
    return join_on_values(
        df,
        totals_df.filter("_has_rows").select(key, "_at", *sums, "_previous"),
        [key, "_at"],
    )
