"""As-of (point-in-time) joins."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from txnlake.operators.ordered import max_before, scan_groups


def join_as_of(
    df: DataFrame,
    states: DataFrame,
    key: str,
    time: str,
    valid_from: str,
    unique_id: str,
) -> DataFrame:
    """Add the columns of the key's latest state starting at or before each row's time, or nulls if there is none.

    A range join would pair every row of a hot key with each of its states. Instead, both sides are
    unioned into one timeline and the latest state is forward-filled.
    """
    state = struct(valid_from, *states.drop(key, valid_from).columns)
    changes = states.dropna(subset=valid_from).select(
        key, col(valid_from).alias(time), state.alias("_new")
    )
    timeline = df.unionByName(changes, allowMissingColumns=True).withColumn(
        "_is_row", col("_new").isNull()
    )
    filled_df = scan_groups(
        timeline, [key], [time, "_is_row", unique_id], _state=max_before(col("_new"))
    )
    return filled_df.filter("_is_row").select(*df.columns, "_state.*")
