"""Test the CLI end to end, from CSV ingestion to query results."""

import re
from pathlib import Path

import pytest

from tests.comparison import collect_tuples
from tests.crashes import delete_last_commits
from tests.feeds import csv_lines, transaction, write_csv_files
from txnlake import cli
from txnlake.catalog import all_jobs
from txnlake.plans.star import Star
from txnlake.streaming.progress import progress_table

FRAUDS_BY_CATEGORY_SQL = """
    SELECT category, count(*) FROM vw_fact_transaction JOIN vw_dim_merchant USING (merchant_key)
    WHERE is_fraud = 1 GROUP BY ALL
"""


@pytest.fixture
def run(spark, monkeypatch, capsys):
    monkeypatch.setattr(cli, "create_session", lambda master: spark)

    def run_cli(*args: str) -> str:
        cli.main(["--quiet", *args])
        return capsys.readouterr().out

    return run_cli


def test_batch_and_streaming_end_to_end(spark, run, lake, tmp_path):
    existing_txn = transaction("a", is_fraud=1)
    new_txn = transaction("b", merchant="Airline", category="travel", is_fraud=1)
    history_dir = write_csv_files(
        tmp_path / "history", {"a.csv": csv_lines([existing_txn, transaction("c")])}
    )
    live_dir = write_csv_files(
        tmp_path / "live", {"b.csv": csv_lines([new_txn, new_txn, existing_txn])}
    )

    assert "fact_transaction" in run("load", history_dir, lake.root)
    assert run("publish", live_dir, lake.root) == "Published 3 events.\n"
    run("consume", lake.root, "--once", "--merge", "--add-members")
    assert run("merge", lake.root) == "Inserted 0 facts; there are now 3.\n"
    assert collect_tuples(progress_table(lake).read(), "stream_name", "input_rows") == [
        ("bronze", 3),
        ("silver", 3),
    ]

    output_path = str(tmp_path / "answer")
    run(
        "sql",
        lake.root,
        FRAUDS_BY_CATEGORY_SQL,
        "--database",
        "named_by_the_user",
        "--output",
        output_path,
    )
    assert spark.table("named_by_the_user.vw_fact_transaction").count() == 3
    assert collect_tuples(spark.read.parquet(output_path)) == [
        ("grocery", 1),
        ("travel", 1),
    ]


def test_incremental_loads_continue_from_full_load(run, lake, tmp_path):
    run(
        "load",
        write_csv_files(tmp_path / "history", {"a.csv": csv_lines([transaction("a")])}),
        lake.root,
    )
    incremental_rows = [
        transaction("a", 5, amt=1.0),
        transaction("b", merchant="Airline"),
        transaction("c", amt=0.0),
    ]
    landing_dir = write_csv_files(
        tmp_path / "landing", {"b.csv": csv_lines(incremental_rows)}
    )
    for _ in range(2):
        run("load", landing_dir, lake.root, "--incremental")
        delete_last_commits(tmp_path / "lake")
    facts = collect_tuples(
        Star.stored(lake).with_natural_keys(), "trans_num", "amt", "merchant"
    )
    assert (
        facts == [("a", 10.0, "Corner Shop"), ("b", 10.0, "Airline")]
        and lake.silver.read().count() == 2
    )


def test_jobs_are_listed_and_run_by_name(run, lake, awkward_dir):
    assert [line.split()[0] for line in run("jobs").splitlines()] == list(all_jobs())
    assert "from_km" in run("run", "fraud_by_distance", awkward_dir)
    assert "day_of_week" in run(
        "run", "dim_date", awkward_dir, "--lake", lake.root, "--show", "1"
    )
    assert lake.dates.exists()
    with pytest.raises(SystemExit):
        run("run", "no_such_job", awkward_dir)


def test_every_job_is_documented():
    documented_jobs = re.findall(
        r"^\| `(\w+)`",
        (Path(__file__).parents[1] / "docs" / "jobs.md").read_text(),
        re.MULTILINE,
    )
    assert documented_jobs == list(all_jobs())
