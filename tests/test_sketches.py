"""Compare sketch estimates with exact results, within each sketch's stated error bounds."""

import math
from collections import Counter

import pytest

from tests.comparison import collect_records, run_sql, collect_tuples
from tests.feeds import create_live_df, transaction
from txnlake.catalog import load_sql
from txnlake.sketches import jobs
from txnlake.sketches.heavy_merchants import MerchantHeavyHitters
from txnlake.sketches.known_ids import KnownIdsFilter
from txnlake.sketches.merchants import estimate_distinct_cards
from txnlake.sources.feeds import read_history
from txnlake.streaming.runtime import Streams


@pytest.fixture(params=["large_dir", "awkward_dir"])
def feeds(request) -> str:
    return request.getfixturevalue(request.param)


def run_exact_query(query_name: str, data_dir: str) -> list[dict]:
    return run_sql(load_sql("txnlake.sketches", query_name), data_dir).to_pylist()


def test_distinct_card_estimates_are_within_five_percent(spark, feeds):
    exact = {
        (row["merchant"], row["period"]): row["cards"]
        for row in run_exact_query("exact_distinct_cards", feeds)
    }
    estimates = collect_tuples(jobs.approx_distinct_cards(spark, feeds))
    assert [row[:2] for row in estimates] == sorted(exact)
    assert all(
        cards == pytest.approx(exact[merchant, period], rel=0.05)
        for merchant, period, cards in estimates
    )


def test_distinct_card_estimates_stay_accurate_when_cardinality_exceeds_sketch_size(
    spark,
):
    transactions_df = spark.range(300_000).selectExpr(
        "id % 200000 AS cc_num",
        "'Chain' AS merchant",
        "IF(id < 150000, '2024-01-31', '2024-02-01') AS trans_date_trans_time",
        "'' AS first",
        "'' AS last",
    )
    estimates = dict(
        collect_tuples(
            estimate_distinct_cards(transactions_df), "period", "approx_cards"
        )
    )
    assert estimates == pytest.approx(
        {"2024-01": 150_000, "2024-02": 150_000, "all": 200_000}, rel=0.03
    )


def test_quantile_rank_error_is_within_half_a_percent(spark, feeds):
    def nan_last_key(amount: float) -> tuple:
        return (1, 0) if math.isnan(amount) else (0, amount)

    exact = {
        row["merchant"]: row["amounts"]
        for row in run_exact_query("sorted_merchant_amounts", feeds)
    }
    for row in collect_records(jobs.approx_amount_quantiles(spark, feeds)):
        amounts = exact.pop(row["merchant"])
        count = row["txn_count"]
        assert count == len(amounts)
        for percentile in (50, 90, 99):
            min_rank = max(math.floor((percentile - 0.5) * count / 100), 1)
            max_rank = min(math.ceil((percentile + 0.5) * count / 100) + 1, count)
            assert (
                nan_last_key(amounts[min_rank - 1])
                <= nan_last_key(row[f"p{percentile}"])
                <= nan_last_key(amounts[max_rank - 1])
            )
    assert not exact


def test_all_heavy_hitters_are_reported_within_error_bound(spark, feeds):
    exact = {
        row["merchant"]: row["deliveries"]
        for row in run_exact_query("exact_merchant_rows", feeds)
    }
    total = sum(exact.values())
    heavy_hitters = collect_tuples(jobs.approx_heavy_merchants(spark, feeds))
    assert {name for name, count in exact.items() if count > 0.01 * total} <= {
        name for name, _, _ in heavy_hitters
    }
    for name, estimate, total_rows in heavy_hitters:
        assert (
            total_rows == total
            and exact[name] >= 0.005 * total
            and abs(estimate - exact[name]) <= 0.005 * total
        )


def test_heavy_hitter_bounds_hold_across_restarts_with_few_counters(spark, lake):
    num_counters, exact = 4, Counter()
    for batch_id, top_merchant in enumerate(["early", "late", "late"]):
        names = (
            [top_merchant] * 30
            + ["steady"] * 25
            + [f"rare {batch_id} {n % 15}" for n in range(45)]
        )
        exact.update(names)
        lake.stream_bronze.append_batch(
            create_live_df(spark, *(transaction("a", merchant=name) for name in names)),
            batch_id,
        )
        tracker = MerchantHeavyHitters(lake, num_counters)
        Streams(lake).run_available(tracker.start)
        assert all(
            summary.read().dropna().count() <= num_counters
            for summary in tracker.summaries
        )

    heavy_hitters = collect_tuples(tracker.above(0.2))
    assert "steady" in {name for name, _, _ in heavy_hitters}
    assert all(
        total == 300 and 0 <= exact[name] - count <= 300 / (num_counters + 1)
        for name, count, total in heavy_hitters
    )


def test_known_ids_filter_has_no_false_negatives_and_few_false_positives(
    spark, lake, feeds
):
    exact = {row["trans_num"]: row for row in run_exact_query("exact_known_ids", feeds)}
    results = collect_tuples(jobs.approx_known_ids(spark, feeds, lake.root))
    assert [row[:2] for row in results] == sorted(
        (id_, row["delivery_count"]) for id_, row in exact.items()
    )
    assert all(maybe_known for id_, _, maybe_known in results if exact[id_]["is_known"])
    new_id_matches = [
        maybe_known for id_, _, maybe_known in results if not exact[id_]["is_known"]
    ]
    assert sum(new_id_matches) <= 0.02 * len(new_id_matches)
    assert (
        KnownIdsFilter(lake).words.size_bytes()
        <= 20_000 + 4 * read_history(spark, feeds).count()
    )
