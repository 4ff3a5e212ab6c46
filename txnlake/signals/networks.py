"""Graph-based fraud signals over cards, cardholders and merchants."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    monotonically_increasing_id,
    when,
)

from txnlake.functions.measures import fraud_txns, is_fraud, is_labelled, txn_count
from txnlake.functions.times import DAY, duration, elapsed
from txnlake.operators.components import connected_components_by_links
from txnlake.operators.joins import broadcast_if_small, join_on_values, look_up
from txnlake.operators.overlaps import find_overlapping_sets
from txnlake.session import materialize, materialize_with_metrics

# Estimated broadcast size of one node's id and risk score.
_NODE_BYTES = 80


def find_points_of_compromise(facts: DataFrame, lookback_days: int = 14) -> DataFrame:
    """Find merchants where cards were used legitimately within ``lookback_days`` before their first fraud."""
    charges = materialize(
        facts.filter(is_labelled())
        .dropna(subset="trans_ts")
        .select("cc_num", "merchant", "trans_ts", "is_fraud")
    )
    first_frauds = (
        charges.filter(is_fraud())
        .groupBy("cc_num")
        .agg(F.min("trans_ts").alias("first_fraud"))
    )
    lead_time = elapsed(col("trans_ts"), col("first_fraud"))
    exposure_ts = when(
        (lead_time > 0) & (lead_time <= duration(lookback_days * DAY)), col("trans_ts")
    )
    return (
        look_up(charges.filter(~is_fraud()), first_frauds, ["cc_num"], "left")
        .groupBy("merchant", "cc_num")
        .agg(F.min(exposure_ts).alias("first"), F.max(exposure_ts).alias("last"))
        .groupBy("merchant")
        .agg(
            count("first").alias("exposed_cards"),
            count("*").alias("visiting_cards"),
            (count("first") / count("*")).alias("exposed_share"),
            F.min("first").alias("first_exposure"),
            F.max("last").alias("last_exposure"),
        )
        .filter("exposed_cards > 0")
    )


def find_merchants_sharing_victims(facts: DataFrame) -> DataFrame:
    """Find merchant pairs where at least two of the same cards had fraudulent transactions."""
    return find_overlapping_sets(
        facts.filter(is_fraud()), "merchant", "cc_num"
    ).selectExpr(
        "set_a AS merchant_a",
        "set_b AS merchant_b",
        "shared AS shared_cards",
        "size_a AS cards_a",
        "size_b AS cards_b",
        "shared / (size_a + size_b - shared) AS overlap",
    )


def _with_group(
    cards: DataFrame, links: DataFrame, group_col: str, *group_aggs: Column
) -> DataFrame:
    """Add each card's connected component id and aggregates, linking cards by the other columns of ``links``."""
    groups = connected_components_by_links(
        links, "cc_num", links.drop("cc_num").columns, group_col
    )
    grouped = materialize(
        cards.join(groups, "cc_num", "left").withColumn(
            group_col, coalesce(group_col, "cc_num")
        )
    )
    return join_on_values(
        grouped, grouped.groupBy(group_col).agg(*group_aggs), [group_col]
    )


def find_fraud_rings(facts: DataFrame) -> DataFrame:
    """Group defrauded cards that are transitively linked by fraud at the same merchant on the same day."""
    dated_frauds = facts.filter(is_fraud()).dropna(subset="trans_date")
    frauds = materialize(dated_frauds.select("cc_num", "merchant", "trans_date", "amt"))
    cards = frauds.groupBy("cc_num").agg(
        count("*").alias("fraud_txns"), F.sum("amt").alias("lost")
    )
    return _with_group(
        cards,
        frauds.drop("amt"),
        "ring_id",
        count("*").alias("ring_cards"),
        F.sum("lost").alias("ring_amount"),
    ).drop("lost")


def find_households(transactions: DataFrame) -> DataFrame:
    """Group cards that are transitively linked by cardholder (name and birth date) or address (street and zip)."""
    card_txns = transactions.dropna(subset="cc_num")
    links = card_txns.selectExpr(
        "cc_num",
        "stack(2, 'holder', first, last, dob, 'address', street, CAST(zip AS string), '-') AS (kind, one, two, three)",
    ).filter("one != '' AND two != '' AND three != ''")
    cards = card_txns.groupBy("cc_num").agg(fraud_txns())
    return _with_group(
        cards,
        links,
        "household_id",
        count("*").alias("household_cards"),
        count_if(col("fraud_txns") > 0).alias("defrauded_cards"),
    ).drop("fraud_txns")


def propagate_risk(
    facts: DataFrame, steps: int = 10, base_weight: float = 0.2
) -> DataFrame:
    """Iteratively blend each card's and merchant's fraud rate with the weighted mean risk of its neighbours.

    Nodes have numeric ids and edges store their counts, so each step is one join and one numeric
    aggregation. Edges are not shuffled for the join while the risks are small enough to broadcast. Otherwise,
    every step joins them on the same key, so Spark can reuse a single shuffle across all steps.
    """
    nodes, edges, node_count = _build_indexed_graph(facts)
    base_risk = F.sum("fraud_txns") / F.sum("txn_count")
    mean_neighbour_risk = F.sum(col("txn_count") * col("neighbour_risk")) / F.sum(
        "txn_count"
    )
    blended_risk = base_weight * base_risk + (1 - base_weight) * mean_neighbour_risk

    risks = edges.groupBy("id").agg(
        base_risk.alias("base_risk"), base_risk.alias("risk")
    )
    for _ in range(steps):
        neighbours = risks.selectExpr("id AS neighbour", "risk AS neighbour_risk")
        risks = (
            join_on_values(
                edges,
                broadcast_if_small(neighbours, node_count * _NODE_BYTES),
                ["neighbour"],
            )
            .groupBy("id")
            .agg(base_risk.alias("base_risk"), blended_risk.alias("risk"))
        )
    return nodes.join(risks, "id").selectExpr(
        "IF(merchant IS NULL, 'card', 'merchant') AS node_type",
        "coalesce(merchant, CAST(cc_num AS string)) AS node",
        "base_risk",
        "risk",
    )


def _build_indexed_graph(facts: DataFrame) -> tuple[DataFrame, DataFrame, int]:
    """Return the card and merchant nodes with a unique ``id``, their bidirectional edges, and the node count."""
    pairs = materialize(
        facts.groupBy("cc_num", "merchant").agg(txn_count(), fraud_txns())
    )
    keys = pairs.selectExpr(
        "stack(2, cc_num, NULL, NULL, merchant) AS (cc_num, merchant)"
    ).distinct()
    nodes, metrics = materialize_with_metrics(
        keys.withColumn("id", monotonically_increasing_id()), count=count("*")
    )
    for key_col in ("merchant", "cc_num"):
        node_ids = nodes.dropna(subset=key_col).selectExpr(
            key_col, f"id AS {key_col}_id"
        )
        pairs = look_up(pairs, node_ids, [key_col], "left").drop(key_col)
    edges_expr = (
        "stack(2, cc_num_id, merchant_id, merchant_id, cc_num_id) AS (id, neighbour)"
    )
    return (
        nodes,
        materialize(pairs).selectExpr(edges_expr, "txn_count", "fraud_txns"),
        metrics["count"],
    )
