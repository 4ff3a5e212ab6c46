"""Test reading, restoring and writing CSV files."""

import csv
from collections import Counter
from datetime import date
from itertools import groupby
from pathlib import Path

import pytest

from tests.comparison import assert_same_rows, collect_records, collect_tuples
from tests.feeds import (
    CARD_NUMBER,
    make_archive_rows,
    at,
    csv_lines,
    create_df,
    transaction,
    write_csv_files,
)
from txnlake.plans.bronze import (
    INDEX_COLUMNS,
    load_bronze,
    sanitize_column_names,
    to_bronze,
)
from txnlake.plans.incremental import IncrementalLoad
from txnlake.quality.jobs import csv_quarantine
from txnlake.reports import jobs as reports
from txnlake.schemas import CSV_LINES, FIELDS
from txnlake.sources.csv_archive import restore_files
from txnlake.sources.csv_files import SOURCE_PATH, read_csv, with_inferred_types
from txnlake.sources.feeds import read_csv_lines, read_history
from txnlake.sources.table import Table
from txnlake.steps import jobs as steps


def count_by_non_empty_cells(rows) -> Counter:
    """Count rows by their non-empty cells."""
    return Counter(
        frozenset((name, cell) for name, cell in row.items() if cell) for row in rows
    )


@pytest.fixture(scope="module")
def exported(spark, awkward_dir) -> list[dict]:
    """Return the data rows of the edge-case exports, parsed with Python's ``csv`` module as a reference."""
    lines = collect_tuples(
        read_csv_lines(spark, awkward_dir).filter("line_text != ''"),
        "file_name",
        "line_id",
        "line_text",
    )
    rows = []
    for _, file_lines in groupby(lines, key=lambda line: line[0]):
        header, *data_rows = csv.reader(text for _, _, text in file_lines)
        rows += [dict(zip(header, row, strict=False)) for row in data_rows]
    return rows


def test_each_file_is_parsed_with_its_own_header(spark, tmp_path):
    files = {
        "a.csv": ["x,y", '1,"two, ""2"""', "short", "3,4,surplus"],
        "b.csv": ["", "y,z,x", " 5 ,,6"],
        "header only.csv": ["w"],
    }
    raw_df = read_csv(spark, write_csv_files(tmp_path, files))
    assert collect_tuples(raw_df, "x", "y", "z", "w") == [
        ("1", 'two, "2"', None, None),
        ("3", "4", None, None),
        ("6", " 5 ", None, None),
        ("short", None, None, None),
    ]


def test_reads_file_with_bom_and_crlf_line_endings(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes("﻿amt,job\r\n1.5,Tester\r\n".encode())
    assert collect_tuples(to_bronze(read_csv(spark, str(tmp_path))), "amt", "job") == [
        (1.5, "Tester")
    ]


def test_file_split_across_partitions_drops_only_header(spark, tmp_path, configure):
    configure("spark.sql.files.maxPartitionBytes", 1000)
    raw_df = read_csv(
        spark,
        write_csv_files(tmp_path, {"a.csv": ["n,m", *(f"{n},m" for n in range(1000))]}),
    )
    assert raw_df.rdd.getNumPartitions() > 3
    assert collect_tuples(with_inferred_types(raw_df), "n") == [
        (n,) for n in range(1000)
    ]


def test_types_are_inferred_from_all_files(spark, tmp_path):
    files = {
        "a.csv": csv_lines([transaction("a")]),
        "b.csv": csv_lines([transaction("b", zip="12345-678")]),
    }
    typed_df = with_inferred_types(read_csv(spark, write_csv_files(tmp_path, files)))
    first_row, _ = collect_tuples(
        typed_df, "trans_date_trans_time", "cc_num", "amt", "zip", "dob", "is_fraud"
    )
    assert first_row == (at(0), CARD_NUMBER, 10.0, "12345", date(1990, 6, 15), 0)


def test_bronze_drops_index_columns_uses_first_duplicate_column_and_keeps_extras(
    spark, lake, tmp_path
):
    files = {
        "a.csv": [",Unnamed: 0,_c0,amt,amt,fee (a;b)={c},a.b", "0,0,0,1.5,2.5,x,y"]
    }
    assert load_bronze(write_csv_files(tmp_path / "in", files), lake) == 1
    expected_values = {"amt": 1.5, "amt_2": "2.5", "fee__a_b___c_": "x", "a.b": "y"}
    assert collect_records(lake.bronze.read()) == [
        dict.fromkeys(FIELDS) | expected_values
    ]


def test_colliding_sanitized_column_names_get_numeric_suffixes(spark):
    raw_df = (
        spark.range(1).selectExpr(*"12345").toDF("Amt", "amt", "a b", "A_b", "cc num")
    )
    assert sanitize_column_names(raw_df).columns == [
        "Amt_2",
        "amt",
        "a_b",
        "A_b_2",
        "cc_num_2",
    ]


def test_large_export_is_restored_as_part_files_with_headers(spark, tmp_path):
    lines_df = create_df(
        spark, make_archive_rows({"big.csv": ["n", *map(str, range(500))]}), CSV_LINES
    )
    restore_files(lines_df, str(tmp_path), part_bytes=300)
    parts = [file.read_text().splitlines() for file in tmp_path.rglob("*.txt")]
    assert len(parts) > 3 and all(part[0] == "n" for part in parts)
    assert sorted(int(line) for part in parts for line in part[1:]) == list(range(500))


def test_scan_preserves_all_rows_and_records_source_file(spark, awkward_dir, exported):
    scanned_df = steps.csv_scan(spark, awkward_dir)
    assert {"zip": "int", "merch_long": "double", "amt": "string"}.items() <= dict(
        scanned_df.dtypes
    ).items()
    columns = ("trans_num", "merchant", "amt")
    expected = ({name: row.get(name) for name in columns} for row in exported)
    assert count_by_non_empty_cells(
        collect_records(scanned_df.select(*columns))
    ) == count_by_non_empty_cells(expected)
    assert (
        dict(collect_tuples(scanned_df.groupBy("_export").count()))[
            "odd name [2024]+%20/é.csv"
        ]
        == 50
    )


def test_drops_only_index_columns(spark, awkward_dir, exported):
    expected = (
        {name: cell for name, cell in row.items() if name not in INDEX_COLUMNS}
        for row in exported
    )
    assert count_by_non_empty_cells(
        collect_records(steps.drop_index_columns(spark, awkward_dir))
    ) == count_by_non_empty_cells(expected)


def test_reports_stored_column_names_and_types(spark, awkward_dir, exported):
    assert set(steps.sanitize_column_names(spark, awkward_dir).columns) == {
        *FIELDS,
        "entry_mode__pos_",
    }
    schema_rows = collect_tuples(
        steps.describe_schema(spark, awkward_dir), "name", "type", "filled_rows"
    )
    assert len(schema_rows) == len(FIELDS) + 1
    assert (
        "job",
        "string",
        sum(bool(row.get("job")) for row in exported),
    ) in schema_rows


def test_accepted_and_quarantined_counts_sum_to_input_count(
    spark, lake, awkward_dir, exported
):
    for _ in range(2):
        quarantined_df = csv_quarantine(spark, awkward_dir, lake.root)
    assert quarantined_df.count() + lake.bronze.read().count() == len(exported)
    assert lake.bronze.read().filter("trans_num IS NULL OR NOT amt > 0").isEmpty()


def test_interrupted_incremental_load_ingests_each_file_exactly_once(
    lake, tmp_path, monkeypatch
):
    landing_dir = write_csv_files(
        tmp_path / "landing",
        {"a [1].csv": csv_lines([transaction("a"), transaction("b")])},
    )
    load = IncrementalLoad(landing_dir, lake)
    original_append_batch = Table.append_batch

    def fail_on_loaded_files_append(table, *args):
        if table == load.loaded_files:
            raise OSError("The storage went away.")
        return original_append_batch(table, *args)

    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="storage went away"
    ):
        patch.setattr(Table, "append_batch", fail_on_loaded_files_append)
        load.run(1)
    write_csv_files(
        Path(landing_dir),
        {"b.csv": csv_lines([transaction("c", is_fraud=1)], ["is_fraud", "amt"])},
    )
    load.run(2)
    load.run(3)
    assert collect_tuples(load.totals_per_file()) == [
        ("a [1].csv", 2, 2, 0, 20.0),
        ("b.csv", 2, 1, 1, 10.0),
    ]


def test_fraud_case_files_match_returned_rows_and_rerun_overwrites_them(
    spark, lake, data_dir, awkward_dir, tmp_path
):
    reports.fraud_case_extract(spark, data_dir, lake.root)
    cases = collect_records(reports.fraud_case_extract(spark, awkward_dir, lake.root))
    columns = (
        "trans_num",
        "trans_month",
        "cc_num",
        "full_name",
        "street",
        "merchant",
        "category",
    )
    written_rows = []
    for file in tmp_path.rglob("trans_month=*/*.csv"):
        with file.open(encoding="utf-8", newline="") as handle:
            written_rows += [
                row | {"trans_month": file.parent.name.split("=")[1]}
                for row in csv.DictReader(handle)
            ]
    assert Counter(
        tuple(row[name] for name in columns) for row in written_rows
    ) == Counter(
        tuple("" if row[name] is None else str(row[name]) for name in columns)
        for row in cases
    )


def test_feed_smaller_than_sample_size_is_returned_in_full(spark, awkward_dir):
    sample_df = (
        reports.sample_extract(spark, awkward_dir)
        .filter("table_name = 'card_history'")
        .drop("table_name")
    )
    history_df = read_history(spark, awkward_dir).withColumnRenamed(
        "row_id", "source_id"
    )
    assert_same_rows(sample_df, history_df.select(*sample_df.columns))


def test_samples_are_representative_and_compatible_with_batch_load(
    spark, lake, large_dir
):
    sample_df = reports.sample_extract(spark, large_dir, lake.root)
    assert collect_tuples(sample_df.distinct().groupBy("table_name").count()) == [
        ("card_history", 10_000),
        ("card_live", 10_000),
    ]

    history_df = read_history(spark, large_dir)
    sampled_history_df = history_df.join(
        sample_df.filter("table_name = 'card_history'").selectExpr(
            "source_id AS row_id"
        ),
        "row_id",
    )
    reloaded_df = to_bronze(
        read_csv(spark, lake.path("extracts/samples/card_history"))
    ).drop(SOURCE_PATH)
    assert_same_rows(reloaded_df, sampled_history_df.select(*FIELDS).replace("", None))

    row_count, max_row_id = history_df.selectExpr("count(*)", "max(row_id)").first()
    for group_expr in ("category", "is_fraud", f"row_id * 10 div {max_row_id + 1}"):
        table_counts, sample_counts = (
            Counter(collect_tuples(df.selectExpr(group_expr)))
            for df in (history_df, sampled_history_df)
        )
        assert all(
            abs(count / row_count - sample_counts[value] / 10_000) < 0.025
            for value, count in table_counts.items()
        )
