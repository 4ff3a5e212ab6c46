"""Test virtual-slot sharding: shard balance, assignment stability and output files."""

import random
import zlib
from collections import Counter, defaultdict

import pytest

from tests.comparison import collect_records, collect_tuples
from tests.llm.corpora import documents, generate_text, with_conflicting_columns
from txnlake.llm.sharding import read_shard_map, shard_documents, write_shards


@pytest.fixture(scope="module")
def corpus() -> list[tuple[int, str]]:
    """Return a skewed corpus where a third of the rows share one text and 100 other texts appear twice."""
    rng = random.Random(1)
    texts = [generate_text(rng, rng.randint(1, 80)) for _ in range(1900)]
    return list(enumerate([*texts, *texts[:100], *[generate_text(rng, 40)] * 1000]))


def assert_balanced(assignments: list[dict], num_shards: int) -> None:
    sizes, positions = Counter(), defaultdict(list)
    for row in assignments:
        sizes[row["shard"]] += row["size"]
        positions[row["shard"]].append(row["position"])
    assert sorted(sizes) == list(range(num_shards)) and max(
        sizes.values()
    ) < 1.02 * min(sizes.values())
    assert all(
        sorted(shard_positions) == list(range(len(shard_positions)))
        for shard_positions in positions.values()
    )


def test_shards_are_balanced_and_rebalancing_limits_data_movement(
    spark, corpus, tmp_path
):
    def assign_shards(rows: list, num_shards: int) -> list[dict]:
        return collect_records(
            shard_documents(documents(spark, rows), str(tmp_path), num_shards).orderBy(
                "doc_id"
            )
        )

    initial = assign_shards(corpus, 8)
    rerun = assign_shards(corpus[::-1], 8)
    scaled_up = assign_shards(corpus, 9)
    scaled_down = assign_shards(corpus, 5)
    for assignments, num_shards in [(initial, 8), (scaled_up, 9), (scaled_down, 5)]:
        assert_balanced(assignments, num_shards)
    assert rerun == initial
    assert [row["shard"] for row in initial[:100]] == [
        row["shard"] for row in initial[1900:2000]
    ]
    assert all(
        new["shard"] in (old["shard"], 8)
        for old, new in zip(initial, scaled_up, strict=True)
    )
    assert [row["virtual_slot"] for row in scaled_down] == [
        row["virtual_slot"] for row in initial
    ]
    assert [
        read_shard_map(spark, str(tmp_path), version).shards for version in (1, 2, 3)
    ] == [8, 9, 5]


def test_edge_case_rows_are_sharded_and_written_unchanged(spark, tmp_path):
    long_text = "é" * 500_000
    rows = [(1, None), (2, ""), (3, "same"), (3, "same"), (4, long_text), (None, "x")]
    docs_df = with_conflicting_columns(documents(spark, rows))
    assignments_df = shard_documents(docs_df, str(tmp_path / "map"), 3)
    expected = [
        (
            doc_id,
            len((text or "").encode()) + 16,
            None if text is None else zlib.crc32(text.encode()),
        )
        for doc_id, text in rows
    ]
    assert collect_tuples(assignments_df, "doc_id", "size", "text_crc32") == expected
    assert len(set(collect_tuples(assignments_df, "shard", "position"))) == len(rows)

    write_shards(
        docs_df, read_shard_map(spark, str(tmp_path / "map")), str(tmp_path / "shards")
    )
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert collect_tuples(written_df.drop("shard")) == collect_tuples(docs_df)
    assert collect_tuples(written_df, "doc_id", "shard") == collect_tuples(
        assignments_df, "doc_id", "shard"
    )


def test_empty_input_produces_no_rows_and_uniform_shard_map(spark, tmp_path):
    assert shard_documents(
        documents(spark, []), str(tmp_path), 4, virtual_slots=8
    ).isEmpty()
    assert read_shard_map(spark, str(tmp_path)).shard_of_slot == [0, 1, 2, 3] * 2
