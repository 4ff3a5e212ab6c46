"""Tests for the physical plan properties that the jobs need to scale on a cluster."""

import re

import pytest
from pyspark.sql.functions import col

from tests.feeds import create_history_df, create_live_df, transaction
from txnlake import settings
from txnlake.operators.joins import materialize_lookup
from txnlake.operators.ordered import scan_in_slices, sum_before
from txnlake.plans.events import parse_messages
from txnlake.plans.facts import batch_facts, read_merged_facts, read_silver
from txnlake.plans.merge import filter_unmerged
from txnlake.plans.pipelines import load_history
from txnlake.plans.serving import create_views, read_served_star
from txnlake.plans.silver import to_silver
from txnlake.plans.star import (
    MERCHANT,
    build_date_dimension,
    build_facts_for_known_members,
)
from txnlake.quality import jobs as quality
from txnlake.reports import jobs as reports
from txnlake.reports.star_reports import rank_categories_by_fraud
from txnlake.sources.feeds import read_messages
from txnlake.sources.lake import Lake
from txnlake.streaming.consumer import backfill_stream_silver

SHUFFLE = "Exchange hashpartitioning"


@pytest.fixture
def plan_of(capsys, configure):
    configure("spark.sql.maxMetadataStringLength", 2000)
    configure("spark.sql.debug.maxToStringFields", 200)

    def explain(df) -> str:
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.fixture(scope="module")
def stored(spark, tmp_path_factory) -> Lake:
    lake = Lake(spark, str(tmp_path_factory.mktemp("stored")))
    history_df = create_history_df(spark, transaction("a"))
    lake.silver.overwrite(to_silver(history_df))
    load_history(history_df, lake)
    backfill_stream_silver(create_live_df(spark, transaction("b")), lake)
    return lake


def columns_read(plan: str, table: str) -> list[set[str]]:
    """Return the columns read by each file scan of the table."""
    scans = re.findall(rf"FileScan .*/{table}.*ReadSchema: struct<(.*)>", plan)
    return [set(re.findall(r"(\w+):", columns)) for columns in scans]


def test_cleaning_shuffles_once_after_partial_deduplication(spark, data_dir, plan_of):
    post_shuffle, pre_shuffle = plan_of(read_silver(spark, data_dir)).split(SHUFFLE)
    assert re.search("WindowGroupLimit.*Final", post_shuffle) and re.search(
        "WindowGroupLimit.*Partial", pre_shuffle
    )


def test_report_columns_are_pruned_through_cleaning(spark, data_dir, plan_of):
    cleaning_columns = {"row_id", "trans_num", "amt", "cc_num", "merchant"}
    scans = columns_read(
        plan_of(reports.fraud_map_grid(spark, data_dir)), "card_history"
    )
    assert scans == [cleaning_columns | {"merch_lat", "merch_long", "is_fraud"}]


def test_joining_history_and_live_reuses_their_partitioning(spark, data_dir, plan_of):
    assert plan_of(read_merged_facts(spark, data_dir)).count(SHUFFLE) == 2


def test_fact_surrogate_keys_resolve_without_join_or_shuffle(stored, plan_of):
    plan = plan_of(
        build_facts_for_known_members(batch_facts(stored.silver.read()), stored)
    )
    assert "Exchange" not in plan and "Join" not in plan


def test_incremental_merge_reads_only_fact_ids_and_filters_without_shuffle(
    stored, plan_of, configure
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    plan = plan_of(filter_unmerged(stored.stream_silver.read(), stored))
    assert columns_read(plan, "fact_transaction") == [{"trans_num"}]
    assert (
        "Exchange"
        not in plan[plan.index("BroadcastHashJoin") : plan.index("fact_transaction")]
    )


def test_bulk_merge_skips_bloom_filter(stored, plan_of):
    assert "bit_or" not in plan_of(
        filter_unmerged(stored.stream_silver.read(), stored, bulk=True)
    )


def test_each_dimension_scans_only_required_columns(stored, plan_of):
    silver_df = stored.silver.read()
    assert columns_read(plan_of(build_date_dimension(silver_df)), "silver") == [
        {"trans_date"}
    ]
    assert columns_read(plan_of(MERCHANT.members(silver_df)), "silver") == [
        {"merchant", "category", "trans_ts", "trans_num"}
    ]


def test_merchant_lookup_uses_skew_join_for_hot_key(spark, stored, plan_of, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.shuffle.partitions", 40)
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "16k")
    skewed_df = spark.range(60_000, numPartitions=6).selectExpr(
        "id", "IF(id % 3 = 0, 'Corner Shop', string(id)) AS merchant"
    )
    joined_df = MERCHANT.look_up(skewed_df, stored)
    assert len(joined_df.collect()) == 60_000 and "skew=true" in plan_of(joined_df)


def test_fraud_predicate_is_pushed_down_through_views(spark, stored, plan_of):
    plan = plan_of(
        rank_categories_by_fraud(read_served_star(spark, create_views(stored)))
    )
    assert "EqualTo(is_fraud,1)" in plan and columns_read(plan, "fact_transaction")[
        0
    ] == {"merchant_key", "is_fraud"}


def test_sliced_scan_avoids_hash_shuffle_and_single_partition_window(
    spark, plan_of, configure
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    df = spark.range(100).selectExpr("id % 2 AS key", "id")
    plan = plan_of(scan_in_slices(df, ["key"], ["id"], below=sum_before(col("id"))))
    assert "Window" in plan and SHUFFLE not in plan and "SinglePartition" not in plan


def test_fast_path_messages_and_csv_lines_are_parsed_once(spark, data_dir, plan_of):
    plan = plan_of(parse_messages(read_messages(spark, data_dir)))
    fast_path_plan, fallback_plan = re.split(r"CASE WHEN NOT _is_plain#\d+ THEN", plan)
    assert (
        fast_path_plan.count("from_json") == 1
        and "from_json" not in fallback_plan.split("AS _spelled")[1]
    )
    assert (
        len(
            re.findall(
                r"from_csv\([^\n]*?line_text",
                plan_of(quality.csv_schema_report(spark, data_dir)),
            )
        )
        == 1
    )


@pytest.mark.parametrize("limit, is_broadcast", [(10_000, True), (100, False)])
def test_lookup_is_broadcast_only_when_measured_size_is_within_limit(
    spark, configure, plan_of, limit, is_broadcast
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure(settings.MAX_BROADCAST_BYTES.key, limit)
    joined_df = spark.range(1000).join(materialize_lookup(spark.range(100)), "id")
    assert (
        "BroadcastHashJoin" in plan_of(joined_df)
    ) == is_broadcast and joined_df.count() == 100
