"""Tests for lake publishing, PII erasure, merchant consolidation and extracts, including reruns and failures."""

from dataclasses import replace
from pathlib import Path
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest

from tests.comparison import assert_matches_sql, collect_tuples
from tests.feeds import (
    CARD_NUMBER,
    add_to_feeds,
    make_history_rows,
    make_live_rows,
    at,
    create_history_df,
    create_live_df,
    create_messages_df,
    transaction,
)
from txnlake.catalog import load_sql
from txnlake.plans import jobs, publishing
from txnlake.plans.consolidation import consolidate_merchants, consolidation_report
from txnlake.plans.erasure import CardholderErasure
from txnlake.plans.facts import read_merged_facts
from txnlake.plans.merge import merge_live
from txnlake.plans.pipelines import load_history
from txnlake.plans.publishing import build_and_publish
from txnlake.plans.star import Star
from txnlake.reports.jobs import pseudonymous_extract
from txnlake.sources.files import Location
from txnlake.streaming.jobs import EVOLVED_PAYLOAD


def list_data_files(base_dir: Path) -> set[Path]:
    return set(base_dir.glob("lake/**/*.parquet"))


def test_rejected_or_failed_build_leaves_published_views_unchanged(spark, lake):
    history_df = create_history_df(spark, transaction("a"))
    live_df = create_live_df(spark, transaction("b", cc_num=CARD_NUMBER + 1))
    source_df = history_df.unionByName(live_df, allowMissingColumns=True)

    def build_with_unknown_customer(candidate_lake) -> None:
        load_history(history_df, candidate_lake)
        merge_live(live_df, candidate_lake)

    assert build_and_publish(
        lake,
        "audited",
        lambda candidate_lake: load_history(history_df, candidate_lake),
        source_df,
    ) == (1, 0)
    assert build_and_publish(
        lake, "audited", build_with_unknown_customer, source_df
    ) == (2, 1)
    with pytest.raises(OSError):
        build_and_publish(lake, "audited", Mock(side_effect=OSError), source_df)
    assert collect_tuples(spark.table("audited.vw_fact_transaction"), "trans_num") == [
        ("a",)
    ]


def test_audit_joins_only_orphan_facts_to_source_transactions(spark, lake, monkeypatch):
    valid_rows = (transaction(str(i)) for i in range(20))
    history_df = create_history_df(
        spark, *valid_rows, transaction(None, merchant="Closed")
    )
    live_df = create_live_df(
        spark,
        transaction("stranger", cc_num=CARD_NUMBER + 1),
        transaction("no card", cc_num=None),
    )
    load_history(history_df, lake)
    merge_live(live_df, lake)
    star = replace(
        Star.stored(lake),
        merchants=lake.merchants.read().filter("merchant != 'Closed'"),
    )
    source_df = history_df.unionByName(live_df, allowMissingColumns=True)

    monkeypatch.setattr(
        publishing, "join_on_values", join_spy := Mock(wraps=publishing.join_on_values)
    )
    assert publishing.audit_star(star, source_df) == (23, 2)
    assert [side.count() for side in join_spy.call_args.args[:2]] == [3, 3]
    assert publishing.audit_star(
        replace(star, dates=star.dates.limit(0)), source_df
    ) == (23, 23)


def test_erasure_removes_pii_from_all_files_and_is_idempotent(spark, lake, tmp_path):
    history = [
        transaction("gone", -1, cc_num=1, job="Hermit", lat=1.5),
        transaction("active", 0),
    ]
    live = [transaction("no key", -1, cc_num=2, job="Hermit", lat=1.5)]
    data_dir = add_to_feeds(
        tmp_path / "feeds",
        card_history=make_history_rows(history),
        card_live=make_live_rows(live),
    )
    report_df = jobs.holder_data_erasure(spark, data_dir, lake.root)
    assert ("fact_transaction", 3, 2, 1, 30.0) in collect_tuples(report_df)

    files = list_data_files(tmp_path)
    stored_values = [
        value
        for file in files
        for row in pq.ParquetFile(file).read().to_pylist()
        for value in row.values()
    ]
    assert (
        "Tester, senior" in stored_values
        and "Hermit" not in stored_values
        and 1.5 not in stored_values
    )
    CardholderErasure(lake, at(0)).run()
    assert list_data_files(tmp_path) == files


def test_rerun_completes_erasure_interrupted_after_clearing_tables(
    spark, lake, tmp_path, monkeypatch
):
    history = [transaction("gone", -1, cc_num=1), transaction("active", 0)]
    live = [
        transaction("no key", -1, cc_num=2),
        transaction("active", -1, cc_num=2),
        transaction("new", 0, cc_num=3),
    ]
    data_dir = add_to_feeds(
        tmp_path / "feeds",
        card_history=make_history_rows(history),
        card_live=make_live_rows(live),
    )
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Location, "move_to", Mock(side_effect=OSError))
        jobs.holder_data_erasure(spark, data_dir, lake.root)
    assert collect_tuples(jobs.holder_data_erasure(spark, data_dir, lake.root)) == [
        ("bronze", 2, 1, 1, 20.0),
        ("dim_customer", 2, 1, 1, 0.0),
        ("fact_transaction", 4, 2, 2, 40.0),
        ("silver", 2, 1, 1, 20.0),
        ("stream_bronze", 3, 2, 1, 30.0),
        ("stream_silver", 3, 2, 1, 30.0),
    ]


def test_merchant_consolidation_keeps_most_frequent_spelling_and_is_idempotent(
    spark, lake, tmp_path
):
    names = ["Café", " CAFÉ", " CAFÉ", "Cafe", "kiosk", "Kiosk"]
    load_history(
        create_history_df(
            spark, *(transaction(str(i), merchant=name) for i, name in enumerate(names))
        ),
        lake,
    )
    consolidate_merchants(lake)
    files = list_data_files(tmp_path)
    consolidate_merchants(lake)
    assert list_data_files(tmp_path) == files
    canonical_names = [
        name
        for _, name in collect_tuples(
            Star.stored(lake).with_natural_keys(), "trans_num", "merchant"
        )
    ]
    assert (
        canonical_names == [*[" CAFÉ"] * 3, "Cafe", "Kiosk", "Kiosk"]
        and lake.merchants.read().count() == 3
    )
    assert collect_tuples(
        consolidation_report(lake), "merchant", "facts_before", "facts_after"
    )[0] == (" CAFÉ", 2, 3)


def test_tokens_map_one_to_one_to_cards_and_depend_on_the_secret(
    spark, lake, awkward_dir
):
    card_by_txn = dict(
        collect_tuples(read_merged_facts(spark, awkward_dir), "trans_num", "cc_num")
    )
    card_token_pairs = []
    for secret in (None, "another made-up secret"):
        extract_df = pseudonymous_extract(spark, awkward_dir, lake.root, secret)
        assert_matches_sql(
            extract_df.drop("card_token"),
            load_sql("txnlake.reports", "extract_without_tokens"),
            awkward_dir,
        )
        card_token_pairs.append(
            {
                (card_by_txn[trans_num], token)
                for trans_num, token in collect_tuples(
                    extract_df, "trans_num", "card_token"
                )
            }
        )
        assert (
            len(card_token_pairs[-1])
            == len(set(card_by_txn.values()))
            == len({token for _, token in card_token_pairs[-1]})
        )
    assert card_token_pairs[0] & card_token_pairs[1] == {(None, None)}


def test_evolved_payload_nulls_non_string_text_fields_and_falls_back_only_on_missing_key(
    spark,
):
    bodies = [
        {"amount": 2.5, "channel": "web", "device": {"state": "new"}},
        {
            "amt": None,
            "amount": 2.5,
            "channel": 7,
            "device": '{"state": "text"}',
            "state": "TS",
        },
        {"amt": 1.0, "amount": 2.5, "device": {"state": ["no text"]}},
    ]
    parsed_df = EVOLVED_PAYLOAD.parse(create_messages_df(spark, *bodies))
    assert collect_tuples(
        parsed_df, "arrival_id", "amt", "channel", "device_state", "state"
    ) == [
        (0, 2.5, "web", "new", None),
        (1, None, None, None, "TS"),
        (2, 1.0, None, None, None),
    ]
