"""Credential detection and masking: broad rules find candidates, and a random forest filters out false positives."""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    desc,
    length,
    lit,
    sort_array,
    struct,
)

from txnlake.llm.batches import split_batches
from txnlake.llm.frames import KEY_TYPE, document_key, to_keyed_rows
from txnlake.llm.secret_candidates import (
    LONGEST_WORD,
    SHORTEST_WORD,
    find_candidates,
    features,
    may_hold_candidates,
)
from txnlake.llm.secret_examples import PROGRAM_WORDS, generate_synthetic_findings
from txnlake.operators.joins import look_up
from txnlake.session import materialize, scratch_dir

MASK = "<SECRET>"

_FINDING_COLUMNS = ("kind", "value", "before", "after", "path")
_SECRETS_TYPE = (
    "array<struct<start: bigint, end: bigint, kind: string, probability: double>>"
)


class SecretModel(NamedTuple):
    """A trained random forest and the dictionary used to compute its features."""

    forest: RandomForestClassificationModel
    dictionary: frozenset[str]


def get_frequent_words(docs: DataFrame, max_words: int = 20_000) -> list[str]:
    """Build a dictionary of the most frequent ASCII alphabetic words across all documents."""

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            words, counts = (
                pc.ascii_split_whitespace(pc.ascii_lower(batch["text"]))
                .flatten()
                .value_counts()
                .flatten()
            )
            yield pa.record_batch({"word": words, "n": counts}).filter(
                pc.ascii_is_alpha(words)
            )

    partial_counts = docs.select("text").mapInArrow(
        count_words, "word string, n bigint"
    )
    filtered_counts = partial_counts.filter(
        length("word").between(SHORTEST_WORD, LONGEST_WORD)
    )
    total_counts = filtered_counts.groupBy("word").agg(F.sum("n").alias("n"))
    return [
        row.word
        for row in total_counts.filter("n > 1")
        .orderBy(desc("n"), "word")
        .take(max_words)
    ]


def train_secret_model(
    findings: DataFrame, dictionary: Sequence[str], num_trees: int = 40, seed: int = 0
) -> SecretModel:
    """Train a random forest on reviewed findings ``(kind, value, before, after, path, is_secret)``.

    Null strings are treated as empty, and unlabelled findings are ignored.
    """
    vocabulary = frozenset(dictionary).union(PROGRAM_WORDS)

    @arrow_udf("array<double>")
    def extract_features(*columns: pa.Array) -> pa.Array:
        rows = zip(
            *(column.fill_null("").to_pylist() for column in columns), strict=True
        )
        return _feature_array([features(*row, vocabulary) for row in rows])

    training_data = findings.dropna(subset="is_secret").select(
        array_to_vector(extract_features(*_FINDING_COLUMNS)).alias("features"),
        col("is_secret").cast("double").alias("label"),
    )
    classifier = RandomForestClassifier(
        numTrees=num_trees, maxDepth=10, featureSubsetStrategy="onethird", seed=seed
    )
    # Save and reload the model to drop its training summary, which references the session and is not serializable.
    model_dir = scratch_dir(findings.sparkSession)
    classifier.fit(materialize(training_data)).save(model_dir)
    return SecretModel(RandomForestClassificationModel.load(model_dir), vocabulary)


def train_baseline_model(
    spark: SparkSession, dictionary: Sequence[str] = ()
) -> SecretModel:
    """Train a model on :func:`generate_synthetic_findings`.

    The small dataset is coalesced to one partition so that training is reproducible on any cluster.
    """
    return train_secret_model(
        generate_synthetic_findings(spark, dictionary).coalesce(1), dictionary
    )


def scan_for_secrets(
    docs: DataFrame, model: SecretModel, path: str | None = None
) -> DataFrame:
    """Return every candidate as ``(doc_id, start, end, kind, probability)``.

    Character offsets are zero-based and end-exclusive. ``path`` names the column holding each document's source path.
    The matched values are never stored.
    """
    return _score_candidates(docs, model, path).select(
        col("key.id").alias("doc_id"), "start", "end", "kind", "probability"
    )


def mask_secrets(
    docs: DataFrame, model: SecretModel, path: str | None = None, threshold: float = 0.5
) -> DataFrame:
    """Return every row, replacing secrets in ``text`` with ``<SECRET>`` and listing their original spans in ``secrets``.

    A secret is a candidate with a probability of at least ``threshold``; overlapping spans share one mask. Only
    documents with candidates are materialized and joined to the findings; the bulk of the corpus is never shuffled.

    Null and empty texts are unchanged, and texts are scanned without truncation. A null path is treated as empty.
    Rows with null ids and duplicate rows are masked like any other. Other columns pass through, except an existing
    ``secrets`` column. Empty input returns no rows.
    """
    passes_prefilter = arrow_udf(may_hold_candidates, "boolean")("text")
    candidate_docs = materialize(docs.filter(passes_prefilter))
    span = struct("start", "end", "kind", "probability")
    confirmed = _score_candidates(candidate_docs, model, path).filter(
        col("probability") >= threshold
    )
    secrets_by_doc = confirmed.groupBy("key", "path").agg(
        sort_array(collect_set(span)).alias("secrets")
    )

    keyed_docs = to_keyed_rows(candidate_docs).withColumn(
        "path", _path(col("row")[path] if path else None)
    )
    joined = look_up(keyed_docs, secrets_by_doc, ["key", "path"], "left")
    empty_secrets = array().cast(_SECRETS_TYPE)
    secrets = coalesce("secrets", empty_secrets)
    masked_row = (
        col("row")
        .withField("text", _mask_text(col("row.text"), secrets))
        .withField("secrets", secrets)
    )
    return (
        docs.filter(~passes_prefilter)
        .withColumn("secrets", empty_secrets)
        .union(joined.select(masked_row.alias("row")).select("row.*"))
    )


def _path(column: Column | None) -> Column:
    return lit("") if column is None else coalesce(column.cast("string"), lit(""))


def _feature_array(rows: Sequence[list[float]]) -> pa.Array:
    return pa.array([list(map(float, row)) for row in rows], pa.list_(pa.float64()))


def _score_candidates(
    docs: DataFrame, model: SecretModel, path: str | None
) -> DataFrame:
    dictionary = model.dictionary

    def extract_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(
            batch.filter(may_hold_candidates(batch["text"])) for batch in batches
        ):
            texts, paths = batch["text"].to_pylist(), batch["path"].to_pylist()
            candidate_rows = [
                (
                    row_index,
                    start,
                    end,
                    kind,
                    features(kind, *value_and_context, paths[row_index], dictionary),
                )
                for row_index, text in enumerate(texts)
                for start, end, kind, *value_and_context in find_candidates(text)
            ]
            if candidate_rows:
                row_indices, *span_columns, feature_rows = zip(
                    *candidate_rows, strict=True
                )
                key_columns = (
                    batch.select(["key", "path"]).take(list(row_indices)).columns
                )
                names = ["key", "path", "start", "end", "kind", "features"]
                yield pa.record_batch(
                    [
                        *key_columns,
                        *map(pa.array, span_columns),
                        _feature_array(feature_rows),
                    ],
                    names,
                )

    keyed_docs = docs.select(
        document_key().alias("key"),
        _path(col(path) if path else None).alias("path"),
        "text",
    )
    schema = f"key {KEY_TYPE}, path string, start bigint, end bigint, kind string, features array<double>"
    candidates = keyed_docs.mapInArrow(extract_candidates, schema).withColumn(
        "features", array_to_vector("features")
    )
    return model.forest.transform(candidates).withColumn(
        "probability", vector_to_array("probability")[1]
    )


def _mask_text(text: Column, secrets: Column) -> Column:
    @arrow_udf("string")
    def mask(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.array(
            map(_mask_spans, texts.to_pylist(), spans.to_pylist()), pa.string()
        )

    return mask(text, secrets)


def _mask_spans(text: str, spans: list[dict]) -> str:
    parts, cursor = [], 0
    for span in spans:
        if span["start"] >= cursor:
            parts += [text[cursor : span["start"]], MASK]
        cursor = max(cursor, span["end"])
    return "".join(parts) + text[cursor:]
