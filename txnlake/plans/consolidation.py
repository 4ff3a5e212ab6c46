"""Deduplicate merchants whose names differ only in case or leading and trailing spaces."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, desc, lower, trim, zeroifnull

from txnlake.functions.measures import is_fraud
from txnlake.operators.dedupe import first_per_key
from txnlake.operators.joins import join_on_values, look_up
from txnlake.schemas import BIGINT, TEXT, schema
from txnlake.sources.lake import Lake
from txnlake.sources.table import Table


def merchant_aliases_table(lake: Lake) -> Table:
    """Return the table mapping each merchant alias, with its original key and fact count, to its surviving merchant."""
    aliases_schema = schema(
        merchant=TEXT,
        own_key=BIGINT,
        facts_before=BIGINT,
        surviving_merchant=TEXT,
        survivor_key=BIGINT,
    )
    return lake.table("gold/merchant_spellings", aliases_schema)


def consolidate_merchants(lake: Lake) -> None:
    """Remap each duplicate group's facts to the alias with the most facts and delete the other dimension rows.

    The mapping is written first and duplicates are deleted last, so referential integrity always holds and a rerun
    completes an interrupted run. A group keeps its surviving merchant when new aliases arrive later.
    """
    aliases_table = merchant_aliases_table(lake)
    for table in (aliases_table, lake.facts, lake.merchants):
        table.recover()
    merchants_df = (
        lake.merchants.read()
        .selectExpr("merchant", "merchant_key AS own_key")
        .dropna(subset="merchant")
    )
    unmapped_df = merchants_df.join(aliases_table.read(), "merchant", "left_anti")
    if not unmapped_df.isEmpty():
        new_aliases_df = unmapped_df.join(
            _count_facts_per_merchant(lake), "own_key", "left"
        ).withColumn("facts_before", zeroifnull("facts"))
        aliases_table.rewrite(
            _with_survivors(
                aliases_table.read().unionByName(
                    new_aliases_df, allowMissingColumns=True
                )
            )
        )

    key_mapping_df = (
        aliases_table.read()
        .filter("own_key != survivor_key")
        .selectExpr("own_key AS merchant_key", "survivor_key")
    )
    if (
        not lake.merchants.read()
        .join(key_mapping_df, "merchant_key", "left_semi")
        .isEmpty()
    ):
        affected_facts_df = look_up(lake.facts.read(), key_mapping_df, ["merchant_key"])
        lake.facts.upsert(
            affected_facts_df.withColumn("merchant_key", col("survivor_key")),
            ["trans_num"],
        )
        lake.merchants.rewrite(
            lake.merchants.read().join(key_mapping_df, "merchant_key", "left_anti")
        )


def consolidation_report(lake: Lake) -> DataFrame:
    """Return each alias with its surviving merchant and its original key's fact counts before and after consolidation."""
    return (
        merchant_aliases_table(lake)
        .read()
        .join(_count_facts_per_merchant(lake), "own_key", "left")
        .selectExpr(
            "merchant",
            "surviving_merchant",
            "survivor_key AS merchant_key",
            "facts_before",
            "zeroifnull(facts) AS facts_after",
            "zeroifnull(frauds) AS frauds_after",
        )
    )


def _count_facts_per_merchant(lake: Lake) -> DataFrame:
    facts_by_merchant = lake.facts.read().groupBy(col("merchant_key").alias("own_key"))
    return facts_by_merchant.agg(
        count("*").alias("facts"), count_if(is_fraud()).alias("frauds")
    )


def _with_survivors(aliases_df: DataFrame) -> DataFrame:
    normalized_df = aliases_df.withColumn("name", lower(trim("merchant")))
    is_current_survivor = col("merchant").eqNullSafe(col("surviving_merchant"))
    survivors_df = first_per_key(
        normalized_df,
        ["name"],
        [is_current_survivor.desc(), desc("facts_before"), "merchant"],
    )
    survivor_lookup_df = survivors_df.selectExpr(
        "name", "merchant AS surviving_merchant", "own_key AS survivor_key"
    )
    return join_on_values(
        normalized_df.drop("surviving_merchant", "survivor_key"),
        survivor_lookup_df,
        ["name"],
    )
