"""Gold layer: the fact table and its customer, merchant and date dimensions."""

import uuid
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, dayofmonth, isnull, month, year
from pyspark.sql.types import StructType

from txnlake import schemas
from txnlake.functions.times import date_key, weekday_name
from txnlake.operators.dedupe import ascending, first_per_key
from txnlake.operators.joins import join_on_values, look_up, filter_new_rows
from txnlake.operators.keys import (
    find_key_collisions,
    assign_keys_to_new_members,
    assign_surrogate_keys,
    resolve_surrogate_keys,
)
from txnlake.plans.facts import batch_facts
from txnlake.session import materialize, run_concurrently
from txnlake.sources.lake import Lake
from txnlake.sources.table import Table


def _select_existing_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    existing_columns = set(df.columns)
    return df.select(*(name for name in columns if name in existing_columns))


def select_star_columns(silver: DataFrame) -> DataFrame:
    """Prune columns that no gold table uses, before materializing a DataFrame."""
    gold_schemas = (
        schemas.FACT,
        schemas.DIM_CUSTOMER,
        schemas.DIM_MERCHANT,
        schemas.DIM_DATE,
    )
    return _select_existing_columns(
        silver, dict.fromkeys(name for schema in gold_schemas for name in schema.names)
    )


@dataclass(frozen=True)
class Dimension:
    """A dimension with one member and one surrogate key per natural key value.

    If ``confidential`` is set, surrogate keys are derived with the lake's secret so they do not leak the natural key.
    """

    natural_key: str
    surrogate_key: str
    schema: StructType
    table_in: Callable[[Lake], Table]
    confidential: bool = False

    def members(self, silver: DataFrame) -> DataFrame:
        """Return one row per natural key, including null, with the attributes of its earliest transaction."""
        earliest = first_per_key(
            silver, [self.natural_key], ascending("trans_ts", "trans_num")
        )
        return _select_existing_columns(earliest, self.schema.names)

    def rebuild(self, silver: DataFrame, lake: Lake) -> int:
        """Overwrite the dimension table and return its row count."""
        return self.table_in(lake).overwrite(
            assign_surrogate_keys(self.members(silver), *self._keying(lake))
        )

    def extend(self, df: DataFrame, lake: Lake) -> int:
        """Append new non-null members from ``df`` and return their count. Existing members are unchanged."""
        table = self.table_in(lake)
        return table.append(
            assign_keys_to_new_members(
                self.members(df), table.read(), *self._keying(lake)
            )
        )

    def refresh(self, changed_rows: DataFrame, silver: DataFrame, lake: Lake) -> None:
        """Upsert or delete the members affected by ``changed_rows`` to match a rebuild, preserving existing keys."""
        table = self.table_in(lake)
        join_keys = [self.natural_key]
        table.recover()
        existing = table.read()
        affected_keys = changed_rows.select(*join_keys).distinct()
        members = self.members(look_up(silver, affected_keys, join_keys, "left_semi"))
        keyed = materialize(
            join_on_values(
                members,
                existing.select(*join_keys, self.surrogate_key),
                join_keys,
                "left",
            )
        )
        new_members = keyed.filter(isnull(self.surrogate_key)).drop(self.surrogate_key)
        table.rewrite(
            join_on_values(existing, affected_keys, join_keys, "left_anti")
            .unionByName(keyed.dropna(subset=self.surrogate_key))
            .unionByName(
                assign_keys_to_new_members(new_members, existing, *self._keying(lake))
            )
            .unionByName(
                assign_surrogate_keys(
                    new_members.filter(isnull(self.natural_key)), *self._keying(lake)
                )
            )
        )

    def look_up(self, df: DataFrame, lake: Lake, how: str = "left") -> DataFrame:
        """Add the stored surrogate key. Unmatched rows get a null key (``left``) or are dropped (``inner``).

        There is no broadcast hint because dimensions grow with the data. Spark chooses a broadcast join
        based on table size, and otherwise handles skewed cards and merchants with adaptive execution.
        """
        keys = self.table_in(lake).read().select(self.natural_key, self.surrogate_key)
        return df.join(keys, self.natural_key, how)

    def key_adder(self, lake: Lake) -> Callable[[DataFrame], DataFrame]:
        """Return a transform that adds the surrogate key without a shuffle. All members must already be stored."""
        collisions = find_key_collisions(
            self.table_in(lake).read(), self.natural_key, self.surrogate_key
        )
        return lambda df: resolve_surrogate_keys(df, collisions, *self._keying(lake))

    def _keying(self, lake: Lake) -> tuple[str, str, str]:
        return (
            self.natural_key,
            self.surrogate_key,
            lake.key_secret() if self.confidential else "",
        )


CUSTOMER = Dimension(
    "cc_num",
    "customer_key",
    schemas.DIM_CUSTOMER,
    lambda lake: lake.customers,
    confidential=True,
)
MERCHANT = Dimension(
    "merchant", "merchant_key", schemas.DIM_MERCHANT, lambda lake: lake.merchants
)


def build_date_dimension(silver: DataFrame) -> DataFrame:
    """Return one row per transaction date. Invalid timestamps produce a single all-null row."""
    date = col("trans_date")
    attributes = {
        "date_key": date_key(date),
        "year": year(date),
        "month": month(date),
        "day": dayofmonth(date),
        "day_of_week": weekday_name(date),
    }
    return silver.select(date).distinct().withColumns(attributes)


def build_facts_for_known_members(df: DataFrame, lake: Lake) -> DataFrame:
    """Build fact rows from transactions whose cards and merchants already exist in the dimensions."""
    for add_key in run_concurrently(
        lake.spark, partial(CUSTOMER.key_adder, lake), partial(MERCHANT.key_adder, lake)
    ):
        df = add_key(df)
    return _select_fact_columns(df)


def build_facts_with_lookup(df: DataFrame, lake: Lake) -> DataFrame:
    """Build fact rows using dimension lookups. Unmatched cards and merchants get a null key."""
    return _select_fact_columns(MERCHANT.look_up(CUSTOMER.look_up(df, lake), lake))


def _select_fact_columns(df: DataFrame) -> DataFrame:
    return _select_existing_columns(
        df.withColumn("date_key", date_key(col("trans_date"))), schemas.FACT.names
    )


def store_star(silver: DataFrame, lake: Lake) -> dict[str, int]:
    """Overwrite the four gold tables and return their row counts.

    ``silver`` is scanned once per table with column pruning, so pass a DataFrame backed by stored data.
    Fact keys are computed without a join, and facts are shuffled only if each task would write to many months.
    """
    customer_count, merchant_count, date_count = run_concurrently(
        lake.spark,
        partial(CUSTOMER.rebuild, silver, lake),
        partial(MERCHANT.rebuild, silver, lake),
        partial(lake.dates.overwrite, build_date_dimension(silver)),
    )
    fact_count = lake.facts.overwrite(
        build_facts_for_known_members(batch_facts(silver), lake), from_files=True
    )
    lake.last_load.write_text(uuid.uuid4().hex)
    return {
        "fact_transaction": fact_count,
        "dim_customer": customer_count,
        "dim_merchant": merchant_count,
        "dim_date": date_count,
    }


def extend_dimensions(df: DataFrame, lake: Lake) -> None:
    """Idempotently append new cards, merchants and dates from a materialized DataFrame."""
    run_concurrently(
        lake.spark,
        partial(CUSTOMER.extend, df, lake),
        partial(MERCHANT.extend, df, lake),
        partial(
            lake.dates.append,
            filter_new_rows(
                build_date_dimension(df), lake.dates.read(), "date_key", bulk=True
            ),
        ),
    )


def refresh_dimensions(changed_rows: DataFrame, silver: DataFrame, lake: Lake) -> None:
    """Refresh the cards, merchants and dates affected by rows inserted into or deleted from ``silver``."""
    lake.dates.recover()
    existing, affected, current = (
        df.select("trans_date") for df in (lake.dates.read(), changed_rows, silver)
    )
    run_concurrently(
        lake.spark,
        partial(CUSTOMER.refresh, changed_rows, silver, lake),
        partial(MERCHANT.refresh, changed_rows, silver, lake),
        partial(
            lake.dates.rewrite,
            build_date_dimension(existing.subtract(affected).union(current)),
        ),
    )


@dataclass(frozen=True)
class Star:
    """The four DataFrames of the star schema, used as input to reports."""

    facts: DataFrame
    customers: DataFrame
    merchants: DataFrame
    dates: DataFrame

    @classmethod
    def stored(cls, lake: Lake) -> "Star":
        """Read a snapshot of the lake's gold tables. Rows appended later are not visible."""
        return cls(
            lake.facts.read(),
            lake.customers.read(),
            lake.merchants.read(),
            lake.dates.read(),
        )

    @classmethod
    def unstored(cls, silver: DataFrame, facts: DataFrame) -> "Star":
        """Build a star schema for an ad hoc report from the available columns, using natural keys as surrogate keys."""
        card = col("cc_num")
        merchant = col("merchant")
        return cls(
            _select_fact_columns(
                facts.withColumns({"customer_key": card, "merchant_key": merchant})
            ),
            CUSTOMER.members(silver).withColumn("customer_key", card),
            MERCHANT.members(silver).withColumn("merchant_key", merchant),
            build_date_dimension(silver),
        )

    def with_natural_keys(self) -> DataFrame:
        """Return the facts with ``cc_num`` and ``merchant`` appended from the dimensions."""
        return self._with_members().select(*self.facts.columns, "cc_num", "merchant")

    def joined(self) -> DataFrame:
        """Left join the facts to all dimensions. Dimension columns are null for unmatched keys."""
        # The date dimension has at most one row per calendar day, so it is safe to broadcast.
        return self._with_members().join(broadcast(self.dates), "date_key", "left")

    def _with_members(self) -> DataFrame:
        df = self.facts
        for dimension, key in [
            (self.customers, "customer_key"),
            (self.merchants, "merchant_key"),
        ]:
            df = join_on_values(df, dimension.dropna(subset=key), [key], "left")
        return df
