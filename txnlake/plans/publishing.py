"""Write-audit-publish: stage a new star schema and switch the serving views only if it passes the audit."""

import uuid
from collections.abc import Callable
from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import DataFrame

from txnlake.operators.bloom import bloom_prefilter
from txnlake.operators.joins import join_on_values, materialize_lookup
from txnlake.plans.serving import create_views
from txnlake.plans.star import Star
from txnlake.session import materialize
from txnlake.sources.lake import Lake


class AuditResult(NamedTuple):
    """Counts of all facts and of those whose card, merchant or date is missing from the dimensions."""

    fact_rows: int
    unresolved_facts: int

    @property
    def passed(self) -> bool:
        """Whether the star schema has no unresolved facts and can be published."""
        return self.unresolved_facts == 0


def audit_star(star: Star, transactions: DataFrame) -> AuditResult:
    """Check the referential integrity of a star schema.

    A null foreign key can mean a null source value or a failed lookup, so ``transactions`` is used to distinguish them.
    Every fact is joined to the dimensions; only unmatched facts are then joined to their source transaction.
    """
    customers = materialize_lookup(star.customers.select("customer_key", "cc_num"))
    merchants = materialize_lookup(star.merchants.select("merchant_key", "merchant"))
    joined_facts = replace(star, customers=customers, merchants=merchants).joined()
    missing_flags = (
        "cc_num IS NULL AS no_card",
        "merchant IS NULL AS no_shop",
        "isnotnull(date_key) AND day IS NULL AS no_day",
    )
    unmatched_facts = materialize(
        joined_facts.selectExpr("trans_num", *missing_flags).filter(
            "no_card OR no_shop OR no_day"
        )
    )
    source_flags = transactions.selectExpr(
        "trans_num",
        "cc_num IS NOT NULL AS has_card",
        "merchant IS NOT NULL AS has_shop",
    )
    audit_df = join_on_values(
        unmatched_facts,
        bloom_prefilter(source_flags, unmatched_facts, ["trans_num"]),
        ["trans_num"],
        "left",
    )
    return AuditResult(
        star.facts.count(),
        audit_df.filter(
            "has_card AND no_card OR has_shop AND no_shop OR no_day"
        ).count(),
    )


def build_and_publish(
    lake: Lake,
    database: str,
    build_fn: Callable[[Lake], object],
    transactions: DataFrame,
) -> AuditResult:
    """Stage a star schema in a new lake directory with ``build_fn`` and point the views at it if the audit passes.

    A failed build or audit leaves the views unchanged. Surrogate keys are consistent across a lake's star schemas.
    """
    candidate = Lake(lake.spark, lake.path(f"stars/{uuid.uuid4().hex}"))
    candidate.settled("key_secret", lake.key_secret)
    build_fn(candidate)
    audit = audit_star(Star.stored(candidate), transactions)
    if audit.passed:
        create_views(candidate, database)
    return audit
