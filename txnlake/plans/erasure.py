"""Erase cardholder PII for inactive cards in every layer, preserving all rows, keys and amounts."""

from datetime import datetime
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, isnull, lit, when

from txnlake.functions.measures import total_amount_excluding_nan
from txnlake.operators.bloom import bloom_prefilter
from txnlake.operators.joins import join_on_values, materialize_lookup
from txnlake.plans.silver import first_arrivals, with_trans_ts
from txnlake.session import run_concurrently
from txnlake.sources.lake import Lake
from txnlake.sources.table import Table

# Columns that contain cardholder PII, across all tables.
PERSONAL_COLUMNS = (
    "first",
    "last",
    "full_name",
    "gender",
    "street",
    "city",
    "state",
    "zip",
    "lat",
    "long",
    "city_pop",
    "job",
    "dob",
    "customer_age",
)


class CardholderErasure:
    """Erases PII for expired cards, meaning those with no transactions at or after ``cutoff``.

    Each table is rewritten through a staging directory, so a rerun completes an interrupted erasure. Lakes with
    streaming checkpoints are rejected because the checkpoints reference files that would be replaced.
    """

    def __init__(self, lake: Lake, cutoff: datetime) -> None:
        if lake.has_progress():
            raise ValueError(
                "Streams have saved progress in this lake, which rewriting their tables would break."
            )
        self._lake = lake
        self.tables = {
            "bronze": lake.bronze,
            "stream_bronze": lake.stream_bronze,
            "silver": lake.silver,
            "stream_silver": lake.stream_silver,
            "dim_customer": lake.customers,
            "fact_transaction": lake.facts,
        }
        for table in self.tables.values():
            table.recover()
        all_bronze_df = lake.bronze.read().unionByName(
            lake.stream_bronze.read(), allowMissingColumns=True
        )
        last_use_df = (
            with_trans_ts(all_bronze_df)
            .groupBy("cc_num")
            .agg(F.max("trans_ts").alias("last_use"))
        )
        expired_cards_df = last_use_df.dropna(subset="cc_num").filter(
            isnull("last_use") | (col("last_use") < cutoff)
        )
        self._cards = materialize_lookup(
            expired_cards_df.selectExpr("cc_num", "true AS _expired")
        )
        expired_customers_df = lake.customers.read().join(self._cards, "cc_num")
        self._keys = materialize_lookup(
            expired_customers_df.select("customer_key", "_expired")
        )
        # Only a merge writes facts with a null customer key. Look up their card in the source row.
        null_key_facts_df = lake.facts.read().filter("customer_key IS NULL")
        source_df = first_arrivals(
            bloom_prefilter(lake.stream_silver.read(), null_key_facts_df, ["trans_num"])
        )
        self._fact_ids = materialize_lookup(
            source_df.join(self._cards, "cc_num").select("trans_num", "_expired")
        )

    def run(self) -> None:
        """Rewrite the tables that still contain PII for an expired card."""
        run_concurrently(
            self._lake.spark,
            *(partial(self._erase, table) for table in self.tables.values()),
        )

    def report(self) -> DataFrame:
        """Return each table's row counts (total, expired cards, containing PII) and total amount."""

        def summarize_table(name: str, df: DataFrame) -> DataFrame:
            return df.agg(
                lit(name).alias("table_name"),
                count("*").alias("row_count"),
                count("_expired").alias("erased_rows"),
                count_if(_has_personal_data(df)).alias("detailed_rows"),
                (
                    total_amount_excluding_nan()
                    if "amt" in df.columns
                    else lit(0.0).alias("total_amount")
                ),
            )

        return reduce(
            DataFrame.union,
            (
                summarize_table(name, self._marked(table))
                for name, table in self.tables.items()
            ),
        )

    def _marked(self, table: Table) -> DataFrame:
        df = table.read()
        if table is not self._lake.facts:
            return join_on_values(df, self._cards, ["cc_num"], "left")
        keyed_facts_df = join_on_values(
            df.filter("customer_key IS NOT NULL"), self._keys, ["customer_key"], "left"
        )
        null_key_facts_df = join_on_values(
            df.filter("customer_key IS NULL"), self._fact_ids, ["trans_num"], "left"
        )
        return keyed_facts_df.unionByName(null_key_facts_df)

    def _erase(self, table: Table) -> None:
        flagged_df = self._marked(table)
        if not flagged_df.filter(
            col("_expired") & _has_personal_data(flagged_df)
        ).isEmpty():
            redacted_cols = {
                name: when(isnull("_expired"), col(name))
                for name in _personal_columns(flagged_df)
            }
            table.rewrite(flagged_df.withColumns(redacted_cols).drop("_expired"))


def _personal_columns(df: DataFrame) -> list[str]:
    return [name for name in df.columns if name in PERSONAL_COLUMNS]


def _has_personal_data(df: DataFrame) -> Column:
    return expr(" OR ".join(f"{name} IS NOT NULL" for name in _personal_columns(df)))
