"""Tests comparing the generic operators with brute-force results, on both the regular and large-group code paths."""

import math
import random
from itertools import combinations, pairwise

import pytest
from pyspark.sql.functions import col, desc, lit, spark_partition_id, zeroifnull

from tests.comparison import collect_tuples
from tests.feeds import at
from txnlake.operators import keys, ordered
from txnlake.operators.as_of import join_as_of
from txnlake.operators.bloom import bloom_prefilter
from txnlake.operators.components import connected_components_by_links
from txnlake.operators.dedupe import ascending, first_per_key
from txnlake.operators.joins import join_on_values, look_up, filter_new_rows
from txnlake.operators.numbering import with_count_rank, with_row_index
from txnlake.operators.overlaps import find_overlapping_sets
from txnlake.operators.parallelism import spread_for_parsing, task_count_for_size
from txnlake.operators.quantiles import exact_quantiles
from txnlake.operators.sampling import sample_exactly
from txnlake.operators.sessions import with_sessions
from txnlake.operators.trailing import TrailingSum, with_trailing_sums
from txnlake.session import create_small_dataframe
from txnlake.settings import MAX_BROADCAST_BYTES, MEGABYTE

_rng = random.Random(0)

# (key, id, seconds, value), with a hot key, a null key, tied timestamps and null values.
EVENTS = [
    (
        _rng.choice(["hot", "hot", None, str(n % 40)]),
        n,
        _rng.randrange(-300, 300),
        _rng.choice([None, 1, 2, 9]),
    )
    for n in range(400)
]


@pytest.fixture(params=["spark", "cramped_spark"])
def events(request):
    rows = [
        (key, event_id, at(seconds), value) for key, event_id, seconds, value in EVENTS
    ]
    return create_small_dataframe(
        request.getfixturevalue(request.param),
        rows,
        "key string, id int, time timestamp, value int",
    )


def events_for_key(key) -> list[tuple]:
    return [event for event in EVENTS if event[0] == key]


def sum_values(rows) -> int:
    return sum(value or 0 for *_, value in rows)


def test_first_per_key_treats_null_as_a_key_and_sorts_nulls_last(events):
    def sort_key(event):
        return event[3] is None, event[3], event[1]

    first_ids = {min(events_for_key(key), key=sort_key)[1] for key, *_ in EVENTS}
    assert collect_tuples(
        first_per_key(events, ["key"], ascending("value", "id")), "id"
    ) == [(id_,) for id_ in sorted(first_ids)]


def test_ungrouped_scan_is_sliced_and_checkpoints_payload_once(spark, monkeypatch):
    df = spark.range(100).withColumn("payload", lit("wide"))
    original_checkpoint = type(df).checkpoint
    checkpointed_columns = []

    def record_checkpoint(input_df):
        checkpointed_columns.append(input_df.columns)
        return original_checkpoint(input_df)

    monkeypatch.setattr(type(df), "checkpoint", record_checkpoint)
    scanned_df = ordered.scan_groups(
        df, [], ["id"], below=ordered.sum_before(col("id"))
    )
    assert sorted(collect_tuples(scanned_df, "id", "below")) == [
        (i, sum(range(i))) for i in range(100)
    ]
    assert [columns for columns in checkpointed_columns if "payload" in columns] == [
        ["id", "payload", "_slice", "_position"]
    ]


@pytest.mark.parametrize("group_keys", [["key"], []])
def test_scan_groups_matches_window_function_semantics(events, group_keys):
    value = col("value")
    scanned_df = ordered.scan_groups(
        events,
        group_keys,
        ["id"],
        below=ordered.sum_before(value),
        peak=ordered.max_before(value),
        whole=ordered.group_sum(zeroifnull(value)),
        before=ordered.previous_row("id"),
        after=ordered.next_row("id"),
    )
    expected = []
    for key, event_id, _, _ in EVENTS:
        group = events_for_key(key) if group_keys else EVENTS
        preceding = [event for event in group if event[1] < event_id]
        preceding_max = max((event[3] for event in preceding if event[3]), default=None)
        previous_id = max((event[1] for event in preceding), default=None)
        next_id = min(
            (event[1] for event in group if event[1] > event_id), default=None
        )
        expected.append(
            (
                event_id,
                sum_values(preceding),
                preceding_max,
                sum_values(group),
                previous_id,
                next_id,
            )
        )
    assert (
        collect_tuples(
            scanned_df.selectExpr(
                "id", "below", "peak", "whole", "before.id AS b", "after.id AS a"
            )
        )
        == expected
    )


def test_split_by_group_size_isolates_large_groups(cramped_spark):
    df = cramped_spark.range(300).selectExpr("IF(id < 100, NULL, id) AS key")
    regular_df, large_df = ordered.split_by_group_size(df, ["key"])
    assert regular_df.count() == 200 and collect_tuples(large_df) == [(None,)] * 100


def test_trailing_sums_exclude_ties_and_include_window_start(events):
    sums_df = with_trailing_sums(
        events,
        "key",
        "time",
        near=TrailingSum(lit(1), 5),
        far=TrailingSum(col("value"), 60),
    )
    expected = []
    for key, event_id, seconds, _ in EVENTS:
        preceding = [event for event in events_for_key(key) if event[2] < seconds]
        count_5s = sum(seconds - event[2] <= 5 for event in preceding)
        sum_60s = sum_values(event for event in preceding if seconds - event[2] <= 60)
        expected.append(
            (
                event_id,
                count_5s,
                sum_60s,
                max((at(event[2]) for event in preceding), default=None),
            )
        )
    assert collect_tuples(sums_df, "id", "near", "far", "previous_time") == expected


def test_weighted_quantiles_use_nearest_rank(events):
    quantiles_df = exact_quantiles(
        events.fillna({"value": 3}),
        ["key"],
        "time",
        weight="value",
        low=0,
        mid=50,
        high=99,
    )
    for key, count, *quantiles in collect_tuples(quantiles_df):
        times = sorted(
            seconds
            for _, _, seconds, weight in events_for_key(key)
            for _ in range(weight or 3)
        )
        assert count == len(times)
        assert quantiles == [
            at(times[max(math.ceil(count * percent / 100), 1) - 1])
            for percent in (0, 50, 99)
        ]
    assert quantiles_df.count() == len({key for key, *_ in EVENTS})


def test_gap_equal_to_timeout_continues_session(events):
    expected = []
    for key, event_id, seconds, _ in EVENTS:
        times = sorted(event[2] for event in events_for_key(key) if event[2] <= seconds)
        expected.append(
            (
                event_id,
                1 + sum(later - earlier > 7 for earlier, later in pairwise(times)),
            )
        )
    assert (
        collect_tuples(
            with_sessions(events, events, "key", "time", 7), "id", "session_no"
        )
        == expected
    )


def test_as_of_join_matches_latest_state_at_or_before_event_time(events):
    starts = {(key, seconds) for key, _, seconds, _ in EVENTS[::9]}
    rows = [(key, at(seconds), seconds) for key, seconds in starts]
    states_df = create_small_dataframe(
        events.sparkSession, rows, "key string, since timestamp, state int"
    )
    expected = [
        (
            event_id,
            max(
                (
                    start
                    for state_key, start in starts
                    if state_key == key and start <= seconds
                ),
                default=None,
            ),
        )
        for key, event_id, seconds, _ in EVENTS
    ]
    assert (
        collect_tuples(
            join_as_of(events, states_df, "key", "time", "since", "id"), "id", "state"
        )
        == expected
    )


def test_row_index_is_dense_across_partitions(events):
    sorted_events = sorted(EVENTS, key=lambda event: (-event[2], event[1]))
    indexed_df = with_row_index(events, [desc("time"), "id"], "index", start=5)
    assert collect_tuples(indexed_df, "index", "id") == [
        (index, event[1]) for index, event in enumerate(sorted_events, 5)
    ]


def test_tied_counts_share_a_rank(spark):
    groups_df = create_small_dataframe(
        spark, [("a", 5), ("b", 9), ("c", 5), ("d", 1)], "name string, size int"
    )
    assert collect_tuples(
        with_count_rank(groups_df, "size", "rank"), "name", "rank"
    ) == [("a", 2), ("b", 1), ("c", 2), ("d", 4)]


def test_join_on_values_is_null_safe_and_filter_new_rows_drops_null_keys(spark):
    source_df = create_small_dataframe(
        spark, [("a", 1), ("b", 2), (None, 3)], "key string, n int"
    )
    target_df = create_small_dataframe(
        spark, [("a", 7), (None, 8)], "key string, m int"
    )
    assert collect_tuples(join_on_values(source_df, target_df, ["key"])) == [
        ("a", 1, 7),
        (None, 3, 8),
    ]
    assert collect_tuples(filter_new_rows(source_df, target_df.dropna(), "key")) == [
        ("b", 2)
    ]


@pytest.mark.parametrize(
    "limit, most_others", [(128 * MEGABYTE, 0), (10_000, 1_000), (0, 49_000)]
)
def test_bloom_prefilter_has_no_false_negatives_at_any_size(
    spark, configure, limit, most_others
):
    configure(MAX_BROADCAST_BYTES.key, limit)
    candidates = {
        key
        for (key,) in collect_tuples(
            bloom_prefilter(spark.range(50_000), spark.range(0, 50_000, 50), ["id"])
        )
    }
    assert (
        candidates >= set(range(0, 50_000, 50))
        and len(candidates) <= 1_000 + most_others
    )


@pytest.mark.parametrize("how", ["inner", "left_semi", "left", "left_anti"])
def test_lookup_over_broadcast_limit_matches_regular_join(spark, configure, how):
    configure(MAX_BROADCAST_BYTES.key, 1000)
    df = spark.range(500).selectExpr("nullif(id, 0) AS key", "id")
    lookup_df = spark.range(0, 500, 5).selectExpr(
        "CAST(nullif(id, 0) AS int) AS key", "-id AS value"
    )
    assert collect_tuples(look_up(df, lookup_df, ["key"], how)) == collect_tuples(
        join_on_values(df, lookup_df, ["key"], how)
    )


def test_connected_components_handle_long_chains_and_high_degree_links(spark):
    nodes = random.Random(1).sample(range(1000), 400)
    chain = nodes[:200]
    clique = nodes[200:390]
    isolated = nodes[390:]
    links = [
        (node, f"chain {index + step}")
        for index, node in enumerate(chain)
        for step in (0, 1)
    ]
    links += [(node, "crowd") for node in clique * 2] + [
        (node, f"own {node}") for node in isolated
    ]
    components_df = connected_components_by_links(
        create_small_dataframe(spark, links, "node int, link string"),
        "node",
        ["link"],
        "group",
    )
    assert dict(collect_tuples(components_df)) == {
        node: min(group)
        for group in (chain, clique)
        for node in group
        if node != min(group)
    }


@pytest.mark.parametrize("tile_sets", [3, 256])
def test_overlaps_are_exact_when_members_are_in_every_set(spark, tile_sets):
    rng = random.Random(2)
    sets = {
        name: {0, *rng.sample(range(1, 25), rng.randrange(5)), *[99][: name % 2]}
        for name in range(40)
    }
    rows = [(name, member) for name, members in sets.items() for member in members] * 2
    overlaps_df = find_overlapping_sets(
        create_small_dataframe(spark, rows, "name int, member int"),
        "name",
        "member",
        tile_sets,
    )
    all_pairs = (
        (a, b, len(sets[a] & sets[b]), len(sets[a]), len(sets[b]))
        for a, b in combinations(sets, 2)
    )
    assert collect_tuples(overlaps_df) == [pair for pair in all_pairs if pair[2] >= 2]


def test_sample_has_exact_size_and_is_independent_of_order_and_partitioning(spark):
    df = spark.range(5000)
    sample = collect_tuples(sample_exactly(df, 100, "id"))
    assert len(set(sample)) == 100
    assert (
        collect_tuples(sample_exactly(df.orderBy(desc("id")).repartition(3), 100, "id"))
        == sample
    )
    assert sample_exactly(spark.range(7), 100, "id").count() == 7


def test_surrogate_keys_stay_unique_and_stable_under_hash_collisions(
    spark, monkeypatch
):
    monkeypatch.setattr(keys, "DIGEST_DIGITS", 1)
    existing_df = keys.assign_surrogate_keys(
        spark.range(60).selectExpr("nullif(id, 0) AS card"), "card", "key"
    )
    incoming_df = spark.range(40, 100).selectExpr("nullif(id, 40) AS card")
    dim_df = existing_df.union(
        keys.assign_keys_to_new_members(incoming_df, existing_df, "card", "key")
    )

    key_by_card = dict(collect_tuples(dim_df))
    assert dim_df.count() == len(set(key_by_card.values())) == len(key_by_card) == 100
    resolved_df = keys.resolve_surrogate_keys(
        dim_df.drop("key"),
        keys.find_key_collisions(dim_df, "card", "key"),
        "card",
        "key",
    )
    assert dict(collect_tuples(resolved_df, "card", "key")) == key_by_card | {
        None: None
    }


def test_hash_bucket_overflow_raises_instead_of_reusing_a_key(spark, monkeypatch):
    monkeypatch.setattr(keys, "DIGEST_DIGITS", 0)
    with pytest.raises(Exception, match="same digest"):
        keys.assign_surrogate_keys(
            spark.range(keys.KEYS_PER_HASH_BUCKET + 1), "id", "key"
        ).collect()


def test_tiny_and_huge_inputs_skip_repartitioning_and_task_count_scales_with_size(
    spark,
):
    df, terabyte = spark.range(10), MEGABYTE**2
    assert spread_for_parsing(df, 1000) is df and spread_for_parsing(df, terabyte) is df
    assert (
        task_count_for_size(spark, 100 * MEGABYTE)
        == spark.sparkContext.defaultParallelism
    )
    assert task_count_for_size(spark, terabyte) == 8192


def _create_low_duplicate_df(session):
    key_expr = "CASE WHEN id % 500 = 1 THEN NULL WHEN id % 100 = 0 THEN string(id % 300) ELSE string(id) END AS key"
    return session.range(2000, numPartitions=4).selectExpr("id", key_expr)


def test_in_place_deduplication_shuffles_only_duplicate_keys(spark):
    deduped_df = first_per_key(
        _create_low_duplicate_df(spark), ["key"], ["id"], in_place=True
    )
    partition_by_id = dict(deduped_df.select("id", spark_partition_id()).collect())
    assert len(partition_by_id) == 1980 and {
        id_ for id_, partition in partition_by_id.items() if partition != id_ // 500
    } == {0, 1, 100, 200}


def test_in_place_deduplication_matches_regular_even_with_saturated_bloom_filter(
    spark, cramped_spark
):
    for session in (spark, cramped_spark):
        df = _create_low_duplicate_df(session)
        df = df.union(df.filter("id < 20"))
        regular_df, in_place_df = (
            first_per_key(df, ["key"], [desc("id")], in_place)
            for in_place in (False, True)
        )
        assert sorted(in_place_df.collect()) == sorted(regular_df.collect())
