"""Tests for near-duplicate detection against a brute-force all-pairs comparison."""

import random
import re
from itertools import combinations

import pytest
from pyspark.sql.functions import create_map, lit

from tests.comparison import collect_tuples
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    documents,
    generate_text,
    brute_force_components,
    make_near_duplicate,
    with_conflicting_columns,
)
from txnlake.llm.lsh_forest import (
    LSHForestConfig,
    drop_near_duplicates,
    find_near_duplicate_groups,
)


def shingles(text: str | None) -> set[tuple]:
    words = re.findall(rb"[^\x20\x09-\x0d]+", (text or "").encode().lower())
    return (
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def brute_force_duplicate_groups(
    texts: list[str | None], threshold_pct: int
) -> list[tuple]:
    shingle_sets = list(map(shingles, texts))
    pairs = combinations(enumerate(shingle_sets), 2)
    edges = [
        (i, j)
        for (i, a), (j, b) in pairs
        if a and 100 * len(a & b) >= threshold_pct * len(a | b)
    ]
    components = brute_force_components(range(len(texts)), edges)
    return [
        (i, len(shingle_sets[i]), components[i], components[i] == i)
        for i in range(len(texts))
    ]


@pytest.mark.parametrize(
    "forest",
    [
        LSHForestConfig(),
        LSHForestConfig(neighbours=0, block_shingles=8000),
        LSHForestConfig(block_shingles=4000),
    ],
)
def test_groups_match_brute_force(cramped_spark, forest):
    rng = random.Random(1)
    texts = [generate_text(rng, rng.randint(1, 150)) for _ in range(60)]
    base_text = generate_text(rng, 200)
    shared_prefix = generate_text(rng, 150)
    chain = [generate_text(rng, 120)]
    texts += [
        make_near_duplicate(rng, base_text, rng.randint(0, 4)) for _ in range(150)
    ]
    texts += [
        f"{shared_prefix} {generate_text(rng, rng.randint(5, 40))}" for _ in range(60)
    ]
    for _ in range(25):
        chain.append(make_near_duplicate(rng, chain[-1], 1))
    texts += [
        *chain,
        *(text.upper() for text in texts[:10]),
        *(text.replace(" ", " \t\n") for text in texts[10:20]),
    ]
    rng.shuffle(texts)
    groups_df = find_near_duplicate_groups(
        documents(cramped_spark, enumerate(texts)), 0.85, forest=forest
    )
    assert collect_tuples(groups_df) == brute_force_duplicate_groups(texts, 85)


def test_handles_threshold_boundary_and_extreme_text_lengths(spark):
    rng = random.Random(2)
    at_threshold, below_threshold = (
        [f"{letter}{i}" for i in range(104)] for letter in "ab"
    )
    long_text = generate_text(rng, 150_000)
    texts = [
        " ".join(words)
        for words in (
            at_threshold,
            at_threshold[:89],
            below_threshold,
            below_threshold[:88],
        )
    ]
    texts += [
        None,
        None,
        "",
        " \n",
        "a b",
        "A  B",
        "b a",
        "É",
        "é",
        "a b",
        "x x x x x x",
        "x x x x x",
    ]
    texts += [
        long_text,
        make_near_duplicate(rng, long_text, 900),
        long_text[:200_000] + generate_text(rng, 100_000),
    ]
    assert collect_tuples(
        find_near_duplicate_groups(documents(spark, enumerate(texts)), 0.85)
    ) == brute_force_duplicate_groups(texts, 85)


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    rng = random.Random(3)
    text = generate_text(rng, 100)
    rows = [
        (5, text),
        (2, make_near_duplicate(rng, text, 1)),
        (7, "twice"),
        (7, "twice"),
        (7, "other"),
        (8, None),
        (None, text),
    ]
    docs = with_conflicting_columns(documents(spark, rows)).withColumn(
        "tags", create_map(lit("a"), lit(1))
    )
    expected = [rows[1], (7, "other"), (7, "twice"), (8, None), (None, text)]
    assert collect_tuples(drop_near_duplicates(docs).drop("tags")) == [
        (*row, *CONFLICTING_COLUMNS) for row in expected
    ]
    assert collect_tuples(
        find_near_duplicate_groups(docs), "doc_id", "component_id"
    ) == [(2, 2), (5, 2), *[(7, 7)] * 3, (8, 8), (None, None)]


def test_empty_table_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).isEmpty()
