"""Builders for small test corpora. All texts and vectors are synthetic."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from txnlake.session import create_small_dataframe

_SYLLABLES = ("ba", "ne", "ri", "to", "mu", "sel", "kan", "é", "ion", "th")

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "key",
    "row",
    "ids",
    "n",
    "rank",
    "digest",
    "block",
    "size",
    "path",
    "day",
    "runs",
    "others",
    "a.b c",
)


def generate_text(rng: random.Random, num_words: int) -> str:
    """Generate text from random synthetic words, in which short words recur often."""
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def make_near_duplicate(rng: random.Random, text: str, num_changes: int) -> str:
    """Return a near-duplicate of ``text`` with ``num_changes`` words replaced."""
    words = text.split(" ")
    for i in rng.sample(range(len(words)), num_changes):
        words[i] = f"changed{rng.getrandbits(40)}"
    return " ".join(words)


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a DataFrame of documents with multiple partitions."""
    return create_small_dataframe(
        spark, rows, "doc_id bigint, text string"
    ).repartition(3)


def embeddings(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame of labelled embeddings with multiple partitions."""
    return create_small_dataframe(
        spark, rows, "vec_id bigint, embedding array<float>, label int"
    ).repartition(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add each of ``CONFLICTING_COLUMNS`` with its own name as the value."""
    return df.select("*", *(lit(name).alias(name) for name in CONFLICTING_COLUMNS))


def brute_force_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component, by brute force."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}
