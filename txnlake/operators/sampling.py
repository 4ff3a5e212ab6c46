"""Reproducible random sampling with an exact sample size."""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit, pmod, xxhash64

from txnlake.session import materialize, materialize_with_metrics

_HASH_RANGE = 2**62


def sample_exactly(df: DataFrame, sample_size: int, unique_id_col: str) -> DataFrame:
    """Return a uniform sample of ``sample_size`` rows, or all rows if there are fewer.

    Selects the rows with the lowest id hashes, so the sample is independent of the storage layout. Only rows below
    a hash threshold are sorted. It targets slightly more than ``sample_size`` rows and doubles if too few qualify.
    """
    total_rows = df.count()
    hashed_df = df.withColumn(
        "_ticket", pmod(xxhash64(unique_id_col), lit(_HASH_RANGE))
    )
    fraction = (sample_size + 6 * math.sqrt(sample_size)) / max(total_rows, 1)
    while True:
        threshold = int(min(fraction, 1.0) * _HASH_RANGE)
        candidates_df, metrics = materialize_with_metrics(
            hashed_df.filter(col("_ticket") < threshold), rows=count("*")
        )
        if metrics["rows"] >= min(sample_size, total_rows):
            return materialize(
                candidates_df.orderBy("_ticket", unique_id_col)
                .limit(sample_size)
                .drop("_ticket")
            )
        fraction *= 2
