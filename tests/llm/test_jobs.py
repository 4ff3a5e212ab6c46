"""Tests for the built-in jobs on full tables."""

import re

import duckdb
import pytest

from tests.comparison import assert_same_table, collect_records, collect_tuples
from txnlake.llm import jobs

# Matches the synthetic credentials in the test tables. Some documents are entirely uppercase.
PLANTED_SECRET_PATTERN = r'AKIA[A-Z0-9]{16}|(?i:(?<=password=)\S+|(?<=token = ")\w+)'


@pytest.mark.parametrize(
    "job, sql",
    [
        pytest.param(
            jobs.exact_search, jobs.HIGHEST_INNER_PRODUCTS_SQL, id="exact_search"
        ),
        pytest.param(
            jobs.embedding_dedup, jobs.COSINE_GROUPS_SQL, id="embedding_dedup"
        ),
        pytest.param(jobs.minhash_dedup, jobs.SHINGLE_GROUPS_SQL, id="minhash_dedup"),
    ],
)
def test_job_matches_reference_sql(spark, data_dir, job, sql):
    with duckdb.connect() as conn:
        for table in ("documents", "embeddings"):
            conn.read_parquet(f"{data_dir}/{table}.parquet").create(table)
        assert_same_table(
            job(spark, data_dir).toArrow(), conn.sql(sql).to_arrow_table()
        )


def test_secret_scan_masks_only_planted_credentials(spark, large_dir):
    texts = dict(
        collect_tuples(jobs.read_table(spark, large_dir, "documents"), "doc_id", "text")
    )
    flagged_rows = collect_records(
        jobs.secret_scan(spark, large_dir).filter("n_secrets > 0")
    )
    actual_spans = {
        (row["doc_id"], span["start"], span["end"])
        for row in flagged_rows
        for span in row["secrets"]
    }
    expected_spans = {
        (doc_id, *match.span())
        for doc_id, text in texts.items()
        for match in re.finditer(PLANTED_SECRET_PATTERN, text or "")
    }
    assert len(expected_spans) > 100 and len(
        actual_spans ^ expected_spans
    ) <= 0.01 * len(expected_spans)
