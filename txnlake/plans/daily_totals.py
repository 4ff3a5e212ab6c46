"""Daily totals per merchant, refreshed incrementally by recomputing only the dates that changed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, unix_date

from txnlake.functions.measures import fraud_txns, total_amount, txn_count
from txnlake.operators.joins import join_on_values, filter_new_rows
from txnlake.operators.parallelism import task_count_for_size
from txnlake.schemas import BIGINT, DATE, DOUBLE, INT, TEXT, schema
from txnlake.sources.lake import Lake
from txnlake.sources.table import PartitionSpec, partition_by_date_month

_NARROW_FACTS_SCHEMA = schema(
    trans_num=TEXT, trans_date=DATE, merchant=TEXT, amt=DOUBLE, is_fraud=INT
)
_TOTALS_SCHEMA = schema(
    trans_date=DATE,
    merchant=TEXT,
    txn_count=BIGINT,
    fraud_txns=BIGINT,
    total_amount=DOUBLE,
)


class DailyTotals:
    """Maintains the date-partitioned totals and the narrow copy of the facts they are computed from.

    The copy retains each fact's merchant name, which the star schema loses for merchants missing from the dimension.
    """

    def __init__(self, lake: Lake) -> None:
        self.charges = lake.table(
            "marts/merchant_charges",
            _NARROW_FACTS_SCHEMA,
            partition_by_date_month("trans_date"),
        )
        self.totals = lake.table(
            "marts/daily_merchant_totals", _TOTALS_SCHEMA, PartitionSpec("trans_date")
        )

    def rebuild(self, facts_df: DataFrame) -> None:
        """Fully rebuild both tables from the given facts."""
        self.charges.overwrite(facts_df)
        self.totals.overwrite(self._add_up(self.charges.read()))

    def add(self, incoming_df: DataFrame) -> int:
        """Insert new transactions from deduplicated input, refresh the totals and return the inserted row count."""
        inserted_count = self.charges.append(
            filter_new_rows(incoming_df, self.charges.read(), "trans_num")
        )
        self.refresh()
        return inserted_count

    def refresh(self) -> None:
        """Recompute the dates whose stored transaction count does not match the facts.

        Stale dates are derived from the tables rather than tracked as state, so a refresh is idempotent and
        recovers from an interrupted run. The collected list is bounded by the number of calendar dates.
        For unaffected months, only the date column is read.
        """
        fact_counts_df = self.charges.read().groupBy("trans_date").agg(txn_count())
        stored_counts_df = (
            self.totals.read()
            .groupBy("trans_date")
            .agg(F.sum("txn_count").alias("txn_count"))
        )
        # Collect dates as epoch days to avoid calendar and time zone shifts in Python.
        epoch_day = unix_date("trans_date")
        month = expr(self.charges.partition.expression)
        stale_day_to_month = dict(
            join_on_values(
                fact_counts_df, stored_counts_df, fact_counts_df.columns, "left_anti"
            )
            .select(epoch_day, month)
            .collect()
        )
        if stale_day_to_month:
            is_stale = epoch_day.isin(sorted(stale_day_to_month.keys() - {None})) | (
                epoch_day.isNull() & lit(None in stale_day_to_month)
            )
            charges_df = self.charges.read_partitions(
                set(stale_day_to_month.values())
            ).filter(is_stale)
            self.totals.overwrite_partitions(self._add_up(charges_df))

    def _add_up(self, charges_df: DataFrame) -> DataFrame:
        totals_df = charges_df.groupBy("trans_date", "merchant").agg(
            txn_count(), fraud_txns(), total_amount()
        )
        # Range partitioning keeps the file count per date low while still splitting very large dates.
        num_tasks = max(
            2, task_count_for_size(charges_df.sparkSession, self.charges.size_bytes())
        )
        return totals_df.repartitionByRange(num_tasks, "trans_date", "merchant")
