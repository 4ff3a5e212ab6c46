"""Tests for table storage and the shared directory, including recovery from partial writes."""

from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark import TaskContext

from tests.comparison import collect_tuples
from txnlake import settings
from txnlake.schemas import BIGINT, TEXT, schema
from txnlake.session import (
    CHECKPOINT_DIR,
    materialize,
    shared_dir,
    create_small_dataframe,
)
from txnlake.sources.feeds import read_history
from txnlake.sources.files import Location
from txnlake.sources.lake import Lake
from txnlake.sources.table import PartitionSpec, Table, partition_by_month

COLUMNS = schema(id=BIGINT, note=TEXT)


@pytest.fixture
def table(spark, tmp_path) -> Table:
    return Table(
        spark, str(tmp_path / "table"), COLUMNS, PartitionSpec("tens", "id div 10")
    )


@pytest.fixture
def rows(spark):
    return lambda *values: create_small_dataframe(spark, values, COLUMNS)


def list_table_files(table: Table, partition_dir: str) -> set[Path]:
    return set(Path(table.path, partition_dir).glob("*.parquet"))


def test_table_is_empty_until_written_and_overwrite_replaces_all_partitions(
    table, rows, configure
):
    configure("spark.sql.sources.partitionOverwriteMode", "dynamic")
    assert table.read().schema == COLUMNS and table.read().isEmpty()
    assert [
        table.overwrite(rows((1, "a"), (11, "b"))),
        table.overwrite(rows((2, "c"))),
    ] == [2, 1]
    assert table.append(rows((3, "d"))) == 1
    assert collect_tuples(table.read()) == [(2, "c"), (3, "d")]


def test_missing_feed_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="card_history"):
        read_history(spark, str(tmp_path))


def test_upsert_rewrites_only_affected_partitions(table, rows):
    table.overwrite(rows((1, "old"), (2, "old"), (11, "old"), (21, "old")))
    unaffected_files = list_table_files(table, "tens=1")
    table.upsert(rows((1, "new"), (31, "new")), ["id"], obsolete=rows((21, "old")))
    assert collect_tuples(table.read()) == [
        (1, "new"),
        (2, "old"),
        (11, "old"),
        (31, "new"),
    ]
    assert list_table_files(table, "tens=1") == unaffected_files
    assert not list(Path(table.path).with_name("_staged").rglob("*.parquet"))


def test_upsert_failure_after_clearing_a_partition_is_recovered_by_next_upsert(
    table, rows, monkeypatch
):
    table.overwrite(rows((1, "old"), (2, "old")))

    def clear_and_fail(*_):
        for file in list_table_files(table, "tens=0"):
            file.unlink()
        raise OSError("The storage went away.")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Table, "overwrite_partitions", clear_and_fail)
        table.upsert(rows((1, "new")), ["id"])
    table.upsert(rows((3, "new")), ["id"])
    assert collect_tuples(table.read()) == [(1, "new"), (2, "old"), (3, "new")]


def test_append_ignores_committed_task_output_of_a_killed_job(table, rows):
    table.overwrite(rows((1, "old")))
    rows((2, "new")).write.parquet(
        f"{table.path}/_temporary/0/task_202403010000_0001_m_000000/tens=0"
    )
    table.append(rows((2, "new")))
    assert collect_tuples(table.read()) == [(1, "old"), (2, "new")]


def test_upsert_handles_empty_directory_left_by_a_killed_initial_write(table, rows):
    Path(table.path, "_temporary").mkdir(parents=True)
    table.upsert(rows((1, "new")), ["id"])
    assert collect_tuples(table.read()) == [(1, "new")]


def test_rewrite_failure_after_clearing_the_table_is_recoverable(
    table, rows, monkeypatch
):
    table.overwrite(rows((1, "old"), (11, "old")))
    original_replace_all = Table._replace_all

    def clear_and_fail(self, _):
        original_replace_all(self, rows())
        raise OSError("The storage went away.")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Table, "_replace_all", clear_and_fail)
        table.rewrite(table.read().selectExpr("id", "upper(note) AS note"))
    table.recover()
    assert collect_tuples(table.read()) == [(1, "OLD"), (11, "OLD")]


def test_rewrite_writes_rows_once_and_recovers_from_failure_between_file_moves(
    table, rows, monkeypatch
):
    table.overwrite(rows((1, "old"), (11, "old"), (21, "old")))
    original_move_to = Location.move_to
    completed_moves = []

    def fail_after_first_move(source, target):
        if completed_moves:
            raise OSError("The storage went away.")
        completed_moves.append(original_move_to(source, target))

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Location, "move_to", fail_after_first_move)
        table.rewrite(table.read().selectExpr("id", "upper(note) AS note"))
    staged_files = {
        file.name for file in Path(table.path).with_name("_staged").rglob("*.parquet")
    }
    table.recover()
    assert collect_tuples(table.read()) == [(1, "OLD"), (11, "OLD"), (21, "OLD")]
    assert staged_files and staged_files <= {
        file.name for file in Path(table.path).rglob("*.parquet")
    }


def test_tables_use_zstd_unless_the_session_sets_a_codec(table, rows, configure):
    table.overwrite(rows((1, "a")))
    configure("spark.sql.parquet.compression.codec", "snappy")
    table.append(rows((11, "b")))
    assert [
        file.suffixes[-2]
        for tens in (0, 1)
        for file in list_table_files(table, f"tens={tens}")
    ] == [".zstd", ".snappy"]


def test_interrupted_upsert_is_not_replayed_after_overwrite(table, rows, monkeypatch):
    table.overwrite(rows((1, "old")))
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Table, "overwrite_partitions", Mock(side_effect=OSError))
        table.upsert(rows((1, "stale")), ["id"])
    table.overwrite(rows((1, "reloaded")))
    table.recover()
    assert collect_tuples(table.read()) == [(1, "reloaded")]


def test_write_from_many_tasks_avoids_small_files_in_month_partitions(
    spark, tmp_path, configure
):
    configure("spark.sql.shuffle.partitions", 40)
    timestamps_df = spark.range(400, numPartitions=20).selectExpr(
        "timestamp_seconds(id % 2 * 40 * 86400) AS time"
    )
    table = Table(
        spark, str(tmp_path / "table"), timestamps_df.schema, partition_by_month("time")
    )
    assert (
        table.overwrite(timestamps_df) == 400
        and len(list_table_files(table, "month_key=197002")) == 1
    )


@pytest.mark.parametrize("months, files", [(2, 3), (12, 1)])
def test_file_input_is_repartitioned_only_if_each_task_spans_many_months(
    spark, tmp_path, configure, months, files
):
    configure("spark.sql.shuffle.partitions", 40)
    timestamps_df = spark.range(120, numPartitions=3).selectExpr(
        f"timestamp_seconds(id % {months} * 31 * 86400) AS time"
    )
    table = Table(
        spark, str(tmp_path / "table"), timestamps_df.schema, partition_by_month("time")
    )
    assert (
        table.overwrite(timestamps_df, from_files=True) == 120
        and len(list_table_files(table, "month_key=197002")) == files
    )


def test_append_batch_is_atomic_and_idempotent(lake, rows, monkeypatch):
    table = lake.table("batches", COLUMNS)
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Location, "move_to", Mock(side_effect=OSError))
        table.append_batch(rows((1, "first try")), 0)
    assert table.read().isEmpty() and table.next_batch_id() == 0

    assert [
        table.append_batch(rows((1, note)), 0) for note in ("second try", "third try")
    ] == [1, 0]
    assert (
        collect_tuples(table.read()) == [(1, "second try")]
        and table.next_batch_id() == 1
    )


def test_compaction_preserves_rows_and_skips_already_compact_partitions(table, rows):
    table.overwrite(rows((11, "tidy")))
    for _ in range(3):
        table.append(rows((1, "copy"), (2, None)))
    rows_before = collect_tuples(table.read())
    unaffected_files = list_table_files(table, "tens=1")

    assert [table.compact(), table.compact()] == [[0], []]
    assert collect_tuples(table.read()) == rows_before
    assert (
        len(list_table_files(table, "tens=0")) == 1
        and list_table_files(table, "tens=1") == unaffected_files
    )


def test_compaction_splits_a_large_partition_into_multiple_files(
    spark, table, configure
):
    table.overwrite(
        spark.range(0, 8000, numPartitions=16).selectExpr(
            "1L AS id", "md5(string(id)) AS note"
        )
    )
    configure(settings.FILE_BYTES.key, table.size_bytes() // 4)
    table.compact()
    assert (
        table.read().distinct().count() == 8000
        and 2 <= len(list_table_files(table, "tens=0")) <= 5
    )


def test_task_retries_do_not_duplicate_or_lose_rows(spark, table):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("The executor went away.")

    flaky_df = (
        spark.range(0, 40, numPartitions=2)
        .selectExpr("id", "'' AS note")
        .mapInArrow(fail_first_attempt, COLUMNS)
    )
    assert (
        table.overwrite(flaky_df)
        == table.read().count()
        == materialize(flaky_df).count()
        == 40
    )


def test_checkpoints_and_scratch_lakes_use_the_shared_directory(spark):
    shared_path = Path(spark.conf.get(CHECKPOINT_DIR))
    checkpoints_before = set(shared_path.glob("*/rdd-*"))
    materialized_df = materialize(spark.range(3))
    assert (
        set(shared_path.glob("*/rdd-*")) - checkpoints_before
        and materialized_df.count() == 3
    )
    assert Lake(spark).root.startswith(f"file:{shared_path}/")


def test_shared_dir_has_no_local_fallback_on_a_cluster():
    cluster_session = Mock()
    cluster_session.conf.get.return_value = (
        cluster_session.sparkContext.getCheckpointDir.return_value
    ) = None
    cluster_session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR):
        shared_dir(cluster_session)
