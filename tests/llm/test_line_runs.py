"""Tests for the suffix array and line deduplication against brute-force reference implementations."""

import random
from itertools import takewhile

import pytest

from tests.comparison import collect_records, collect_tuples
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from txnlake.llm.jobs import line_dedup
from txnlake.llm.line_runs import delete_repeated_runs
from txnlake.llm.suffix_array import rank_suffixes, build_suffix_array
from txnlake.session import create_small_dataframe


def common_prefix_length(a, b) -> int:
    return sum(1 for _ in takewhile(lambda pair: pair[0] == pair[1], zip(a, b)))


def brute_force_line_dedup(texts: list[str], min_words: int) -> list[str]:
    """At each line, find the longest run that also starts earlier and delete it if it has at least ``min_words`` words."""
    seen_suffixes, results = [], []
    for text in texts:
        lines = text.split("\n")
        line_numbers = [
            line_number for line_number, line in enumerate(lines) if line.strip()
        ]
        nonblank_lines, duplicate_indices = [
            lines[line_number].strip() for line_number in line_numbers
        ], set()
        for i in range(len(nonblank_lines)):
            length = max(
                (
                    common_prefix_length(nonblank_lines[i:], suffix)
                    for suffix in seen_suffixes
                ),
                default=0,
            )
            if len(" ".join(nonblank_lines[i : i + length]).split()) >= min_words:
                duplicate_indices.update(range(i, i + length))
            seen_suffixes.append(nonblank_lines[i:])
        deleted_lines = {
            line_number
            for i in duplicate_indices
            for line_number in range(
                line_numbers[i], line_numbers[i + (i + 1 in duplicate_indices)] + 1
            )
        }
        results.append(
            "\n".join(
                line
                for line_number, line in enumerate(lines)
                if line_number not in deleted_lines
            )
        )
    return results


def test_suffix_array_and_lcp_match_brute_force(spark):
    rng = random.Random(1)
    sequences = [
        "a" * 23,
        "ab" * 9,
        "banana",
        *("".join(rng.choices("ab", k=rng.randint(1, 20))) for _ in range(15)),
    ]
    rows = [
        (seq_id, offset, symbol)
        for seq_id, sequence in enumerate(sequences)
        for offset, symbol in enumerate(sequence)
    ]
    suffixes_df = rank_suffixes(
        create_small_dataframe(spark, rows, "sequence bigint, at int, symbol string")
    )
    actual = collect_tuples(
        suffixes_df.join(build_suffix_array(suffixes_df), "rank"),
        "sequence",
        "at",
        "place",
        "lcp",
    )

    sorted_suffixes = [
        "",
        *sorted({sequences[seq_id][offset:] for seq_id, offset, _ in rows}),
    ]
    assert len(actual) == len(rows)
    for seq_id, offset, index, lcp in actual:
        assert sorted_suffixes[index] == sequences[seq_id][
            offset:
        ] and lcp == common_prefix_length(
            sorted_suffixes[index - 1], sorted_suffixes[index]
        )


@pytest.mark.parametrize("min_words", [1, 6, 14])
def test_deletes_later_occurrences_of_maximal_runs(spark, min_words):
    rng = random.Random(min_words)
    common_lines = [generate_text(rng, num_words) for num_words in (1, 1, 2, 3, 9)]

    def generate_line() -> str:
        return rng.choice(
            [
                *common_lines * 3,
                "",
                " \t",
                f" {common_lines[2]}\r",
                f"only {rng.random()}",
            ]
        )

    texts = [
        "\n".join(generate_line() for _ in range(rng.randint(1, 16))) for _ in range(50)
    ]
    texts += [*texts[:8], "\n".join([common_lines[3]] * 20)]
    deduped_df = delete_repeated_runs(documents(spark, enumerate(texts)), min_words)
    assert [
        text for _, text in collect_tuples(deduped_df, "doc_id", "text")
    ] == brute_force_line_dedup(texts, min_words)


def test_job_deletes_short_duplicates_in_isolation_and_within_longer_runs(
    spark, tmp_path
):
    rng = random.Random(1)
    left = generate_text(rng, 6)
    right = generate_text(rng, 6)
    boilerplate_texts = [
        f"own {doc_id}\nBack to top\nend {doc_id}" for doc_id in range(30)
    ]
    texts = [*boilerplate_texts, left, right, "Menu", f"{left}\n{right}\nMenu\nlast"]
    documents(spark, enumerate(texts)).write.parquet(
        str(tmp_path / "documents.parquet")
    )

    expected = [
        boilerplate_texts[0],
        *(f"own {doc_id}\nend {doc_id}" for doc_id in range(1, 30)),
        left,
        right,
        "Menu",
        "last",
    ]
    assert collect_tuples(line_dedup(spark, str(tmp_path)), "doc_id", "text") == list(
        enumerate(expected)
    )


def test_handles_edge_case_rows_skew_and_conflicting_columns(cramped_spark):
    hot_line = generate_text(random.Random(1), 12)
    long_text = "\n".join(f"line {i}" for i in range(30_000))
    rows = [
        (1, None),
        (2, ""),
        (3, hot_line),
        (3, hot_line),
        (4, f"{long_text}\n{hot_line}"),
        (None, hot_line),
    ]
    skewed_rows = [
        (doc_id, f"own {doc_id}\n\n{hot_line}\nend {doc_id}")
        for doc_id in range(10, 300)
    ]
    docs = with_conflicting_columns(documents(cramped_spark, rows + skewed_rows))
    actual = sorted(
        collect_records(delete_repeated_runs(docs)), key=lambda row: row["doc_id"] or 5
    )

    assert [row["text"] for row in actual[:6]] == [
        None,
        "",
        hot_line,
        hot_line,
        long_text,
        hot_line,
    ]
    assert [row["text"] for row in actual[6:]] == [
        f"own {doc_id}\n\nend {doc_id}" for doc_id, _ in skewed_rows
    ]
    assert [row["deleted_runs"] for row in actual[5:7]] == [
        [],
        [{"first_line": 2, "last_line": 2}],
    ]
    assert all(row[name] == name for row in actual for name in CONFLICTING_COLUMNS)


def test_empty_table_returns_no_rows(spark):
    assert delete_repeated_runs(documents(spark, [])).isEmpty()
