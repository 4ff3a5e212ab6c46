"""Heavy-hitter merchants in the live stream, tracked with a fixed number of counters.

Each batch is merged into a Misra-Gries summary as in Agarwal et al., "Mergeable Summaries" (2012).
With k counters, a count is underestimated by at most 1 / (k + 1) of all rows and is never overestimated.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc
from pyspark.sql.streaming import StreamingQuery

from txnlake.functions.measures import sum_or_zero
from txnlake.schemas import BIGINT, TEXT, schema
from txnlake.session import materialize_with_metrics, create_small_dataframe
from txnlake.sources.lake import Lake
from txnlake.streaming.runtime import Streams

NUM_COUNTERS = 1_000


class MerchantHeavyHitters:
    """Streaming heavy-hitter tracker. Stores the last two summaries so that the latest batch can be replayed."""

    def __init__(self, lake: Lake, num_counters: int = NUM_COUNTERS) -> None:
        self.lake = lake
        self.counters = num_counters
        # A sentinel row with a null merchant preserves the totals even if every counter is evicted.
        columns = schema(
            merchant=TEXT, approx_count=BIGINT, total_rows=BIGINT, batch_no=BIGINT
        )
        self.summaries = [
            lake.table(f"summaries/heavy_merchants/{parity}", columns)
            for parity in ("even", "odd")
        ]

    def start(self, streams: Streams) -> StreamingQuery:
        """Start a query that merges every delivery with a non-null merchant into the summary."""
        merchants = streams.read(streams.lake.stream_bronze).select("merchant").dropna()
        return streams.each_batch("heavy_merchants", merchants, self._fold)

    def above(self, min_share: float) -> DataFrame:
        """Return all merchants above ``min_share`` of the rows. May include false positives within the error bound."""
        summaries = DataFrame.union(*(table.read() for table in self.summaries))
        is_latest = col("batch_no") == summaries.agg(F.max("batch_no")).first()[0]
        may_exceed_threshold = col("approx_count") >= (
            min_share - 1 / (self.counters + 1)
        ) * col("total_rows")
        return summaries.filter(is_latest & may_exceed_threshold).drop("batch_no")

    def _fold(self, batch: DataFrame, batch_id: int) -> None:
        target_table = self.summaries[batch_id % 2]
        previous_table = self.summaries[(batch_id - 1) % 2]
        previous_counts = previous_table.read().selectExpr(
            "merchant", "approx_count", "IF(merchant IS NULL, total_rows, 0) AS seen"
        )
        counts, metrics = materialize_with_metrics(
            previous_counts.unionByName(
                batch.selectExpr("merchant", "1L AS approx_count", "1L AS seen")
            )
            .groupBy("merchant")
            .agg(
                F.sum("approx_count").alias("approx_count"), F.sum("seen").alias("seen")
            ),
            rows=sum_or_zero("seen"),
        )
        top_rows = counts.dropna().orderBy(desc("approx_count")).take(self.counters + 1)
        decrement = top_rows[-1].approx_count if len(top_rows) > self.counters else 0
        counters = [
            (row.merchant, row.approx_count - decrement)
            for row in top_rows
            if row.approx_count > decrement
        ]
        summary = [
            (*counter, metrics["rows"], batch_id)
            for counter in [*counters, (None, None)]
        ]
        target_table.overwrite(
            create_small_dataframe(
                self.lake.spark, summary, target_table.schema
            ).coalesce(1)
        )
