"""Merge live transactions into the batch-loaded star schema.

``live`` is any DataFrame with ``arrival_id`` and the 22 fields, such as streaming bronze or silver. Rows
without a transaction id are never merged, because later runs could not deduplicate them. Every step
compares against the stored data, so replays are idempotent and a rerun completes interrupted work.
"""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr

from txnlake.operators.joins import (
    broadcast_if_small,
    join_on_values,
    filter_new_rows,
    estimate_size_bytes,
)
from txnlake.plans.silver import first_arrivals, last_arrivals
from txnlake.plans.star import (
    extend_dimensions,
    build_facts_with_lookup,
    build_facts_for_known_members,
    select_star_columns,
)
from txnlake.schemas import FACT
from txnlake.session import materialize, materialize_with_metrics
from txnlake.sources.lake import Lake

log = logging.getLogger(__name__)

# Columns that a later version of a transaction may update.
UPDATABLE_COLUMNS = ("amt", "is_fraud")


class MergeCounts(NamedTuple):
    """The number of facts inserted by a merge and the total fact count afterwards."""

    inserted: int
    fact_rows: int


def filter_unmerged(arrivals: DataFrame, lake: Lake, bulk: bool = False) -> DataFrame:
    """Filter deduplicated transactions to those not yet in the fact table; see :func:`filter_new_rows`."""
    lake.facts.recover()
    return filter_new_rows(arrivals, lake.facts.read(), "trans_num", bulk)


def insert_facts(transactions: DataFrame, lake: Lake, add_members: bool = False) -> int:
    """Append transactions from :func:`filter_unmerged` to the fact table and return the inserted row count.

    Unknown cards and merchants get null keys, unless ``add_members`` extends the dimensions first.
    """
    if not add_members:
        return lake.facts.append(build_facts_with_lookup(transactions, lake))
    transactions = materialize(select_star_columns(transactions))
    extend_dimensions(transactions, lake)
    return lake.facts.append(build_facts_for_known_members(transactions, lake))


def merge_live(live: DataFrame, lake: Lake, add_members: bool = False) -> int:
    """Merge the first arrival of each transaction in an archived feed and return the inserted row count.

    ``add_members`` first extends the dimensions from all those arrivals, including any already merged.
    """
    arrivals = first_arrivals(live)
    if not add_members:
        return insert_facts(filter_unmerged(arrivals, lake, bulk=True), lake)
    arrivals = materialize(select_star_columns(arrivals))
    extend_dimensions(arrivals, lake)
    return lake.facts.append(
        build_facts_for_known_members(filter_unmerged(arrivals, lake, bulk=True), lake)
    )


def merge_silver_rows(
    rows: DataFrame, lake: Lake, add_members: bool = False, bulk: bool = False
) -> int:
    """Merge streaming silver rows and return the inserted row count.

    Only the new rows are deduplicated, in case a backfill and the stream both wrote the same transaction.
    """
    return insert_facts(
        first_arrivals(filter_unmerged(rows, lake, bulk)), lake, add_members
    )


def merge_stream_silver(lake: Lake, add_members: bool = False) -> MergeCounts:
    """Merge all of streaming silver, which also restores the facts that a batch reload dropped."""
    inserted = merge_silver_rows(
        lake.stream_silver.read(), lake, add_members, bulk=True
    )
    counts = MergeCounts(inserted, lake.facts.read().count())
    log.info("The merge inserted %d facts; there are now %d", *counts)
    return counts


def upsert_live(live: DataFrame, lake: Lake) -> DataFrame:
    """Insert new transactions and update existing ones with the latest amounts and fraud labels.

    Only month partitions with updates are rewritten. Returns the changes as
    ``(trans_num, outcome, previous_amt, previous_is_fraud)``.
    """
    lake.facts.recover()
    latest = build_facts_with_lookup(last_arrivals(live), lake).alias("latest")
    stored = lake.facts.read().alias("stored")
    is_new = "stored.trans_num IS NULL"
    is_changed = " OR ".join(
        f"latest.{name} IS DISTINCT FROM stored.{name}" for name in UPDATABLE_COLUMNS
    )
    immutable_columns = (name for name in FACT.names if name not in UPDATABLE_COLUMNS)
    changes = materialize(
        latest.join(stored, expr("latest.trans_num = stored.trans_num"), "left")
        .filter(f"{is_new} OR {is_changed}")
        .selectExpr(
            *(
                f"IF({is_new}, latest.{name}, stored.{name}) AS {name}"
                for name in immutable_columns
            ),
            *(f"latest.{name}" for name in UPDATABLE_COLUMNS),
            *(f"stored.{name} AS previous_{name}" for name in UPDATABLE_COLUMNS),
            f"IF({is_new}, 'inserted', 'updated') AS outcome",
        )
    )
    lake.facts.upsert(changes.filter("outcome = 'updated'"), ["trans_num"])
    lake.facts.append(changes.filter("outcome = 'inserted'"))
    return changes.select(
        "trans_num", "outcome", *(f"previous_{name}" for name in UPDATABLE_COLUMNS)
    )


def repair_keys(live: DataFrame, lake: Lake) -> DataFrame:
    """Backfill null foreign keys left by earlier merges of ``live``, adding the missing dimension members.

    Returns the facts that had a null key, as ``(trans_num, customer_repaired, merchant_repaired)``.
    """
    lake.facts.recover()
    has_null_key = "customer_key IS NULL OR merchant_key IS NULL"
    null_key_facts, metrics = materialize_with_metrics(
        lake.facts.read().filter(has_null_key), bytes=estimate_size_bytes("trans_num")
    )
    affected_ids = broadcast_if_small(
        null_key_facts.select("trans_num"), metrics["bytes"]
    )
    matching_arrivals = join_on_values(live, affected_ids, ["trans_num"], "left_semi")
    source_rows = materialize(select_star_columns(first_arrivals(matching_arrivals)))
    extend_dimensions(source_rows, lake)

    resolved_keys = build_facts_for_known_members(source_rows, lake).selectExpr(
        "trans_num", "customer_key AS found_customer", "merchant_key AS found_merchant"
    )
    repairs = materialize(
        null_key_facts.join(resolved_keys, "trans_num", "left").withColumns(
            {
                "customer_repaired": expr(
                    "customer_key IS NULL AND found_customer IS NOT NULL"
                ),
                "merchant_repaired": expr(
                    "merchant_key IS NULL AND found_merchant IS NOT NULL"
                ),
                "customer_key": coalesce("customer_key", "found_customer"),
                "merchant_key": coalesce("merchant_key", "found_merchant"),
            }
        )
    )
    lake.facts.upsert(
        repairs.filter("customer_repaired OR merchant_repaired"), ["trans_num"]
    )
    return repairs.select("trans_num", "customer_repaired", "merchant_repaired")
