"""Tests for write and shuffle volume when replaying the live feed."""

from unittest.mock import Mock

from tests.comparison import collect_tuples
from tests.feeds import add_to_feeds, make_history_rows, make_live_rows, transaction
from txnlake.streaming import runtime
from txnlake.streaming.jobs import replay_twice


def test_replay_parses_events_without_repartitioning_and_compresses_bronze(
    spark, lake, tmp_path, monkeypatch
):
    history = [transaction("old"), transaction("old")]
    live = [transaction(txn_id) for txn_id in ("old", "new", "new")]
    data_dir = add_to_feeds(
        tmp_path / "feeds",
        card_history=make_history_rows(history),
        card_live=make_live_rows(live),
    )
    monkeypatch.setattr(
        runtime,
        "spread_for_parsing",
        repartition_spy := Mock(wraps=runtime.spread_for_parsing),
    )

    assert collect_tuples(replay_twice(spark, data_dir, lake.root)) == [
        (1, 3, 2, 2, 1),
        (2, 6, 2, 2, 0),
    ]
    repartition_spy.assert_not_called()
    assert {
        file.suffixes[-2]
        for file in tmp_path.glob("lake/bronze_streaming/**/*.parquet")
    } == {".zstd"}
