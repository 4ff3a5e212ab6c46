"""Document quality classification using importance resampling.

Based on Xie et al., "Data Selection for Language Models via Importance Resampling" (2023). Two generative models
over hashed unigrams and bigrams are fitted, one on the target text and one on the full raw corpus. A document's
importance weight is its likelihood ratio under the two models, and Gumbel top-k samples documents by weight
without replacement. k is the number of scores at or above the cutoff that best separates the labelled documents.

Each task accumulates counts in a fixed-size array, and only these counts are shuffled. Texts are shuffled only when
the labels are too large for a broadcast join.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    desc,
    isnotnull,
    lit,
    log,
    pmod,
    when,
    xxhash64,
)

from txnlake.llm.batches import (
    offsets_to_parent_indices,
    mix_hashes,
    split_batches,
    slice_texts,
    hash_words,
)
from txnlake.llm.frames import hash_sample
from txnlake.operators.joins import look_up
from txnlake.operators.numbering import with_row_index
from txnlake.operators.ordered import max_before, scan_groups, sum_before
from txnlake.session import materialize, materialize_with_metrics


class ResamplingConfig(NamedTuple):
    """Model fitting and sampling parameters.

    ``prior`` is the smoothing count added to each bucket of both models, which limits the influence of rare n-grams.
    ``temperature`` divides a document's mean log ratio; at 0.001 every document is scored as if it had 1,000 n-grams,
    so low-quality text is rejected regardless of length. ``max_examples`` caps the labelled documents in the target.
    """

    buckets: int = 2**18
    prior: float = 8.0
    temperature: float = 0.001
    max_examples: int = 1_000_000
    seed: int = 0


def classify_quality(
    docs: DataFrame, labels: DataFrame, config: ResamplingConfig = ResamplingConfig()
) -> DataFrame:
    """Return ``(doc_id, log_weight, draw, kept)`` for every row of ``docs``.

    ``labels`` assigns some documents a ``quality`` of 0 (negative) or 1 (positive). Positives form the target, and a
    row is kept if its sampling score, ``draw``, reaches the cutoff that best separates the two classes. The class
    balance need not match the corpus. Null labels are ignored, and conflicting labels resolve to the minimum. With no
    negative labels, no row is rejected by weight; with only negative labels, every row is.

    Null texts and texts without words get a null weight and are rejected. Texts are never truncated. Rows with a null
    id are scored normally, and duplicate rows get the same score. Other columns are ignored, and empty input returns
    no rows.
    """
    log_ratios, cutoff = _fit_to_labels(docs, labels, config)
    return _compute_sampling_scores(docs, log_ratios, config).withColumn(
        "kept", coalesce(col("draw") >= cutoff, lit(False))
    )


def filter_by_quality(
    docs: DataFrame, labels: DataFrame, config: ResamplingConfig = ResamplingConfig()
) -> DataFrame:
    """Return the rows that :func:`classify_quality` keeps, with all columns. Rows are scored inline to avoid a join."""
    log_ratios, cutoff = _fit_to_labels(docs, labels, config)
    return docs.filter(
        _log_weight(docs, log_ratios, config) + _gumbel_noise(config) >= cutoff
    )


def fit_log_ratios(
    target: DataFrame, raw: DataFrame, config: ResamplingConfig = ResamplingConfig()
) -> np.ndarray:
    """Return the log ratio of each bucket's probability in ``target`` to its probability in ``raw``."""
    return _log_ratios(*_target_counts(target, raw, config), config)


def resample_documents(
    docs: DataFrame,
    log_ratios: np.ndarray,
    fraction: float,
    config: ResamplingConfig = ResamplingConfig(),
) -> tuple[DataFrame, float]:
    """Return ``(doc_id, log_weight, draw)`` and the minimum ``draw`` in the top ``fraction`` of scored rows."""
    scored, metrics = materialize_with_metrics(
        _compute_sampling_scores(docs, log_ratios, config), weighted=count("draw")
    )
    sample_size = round(fraction * metrics["weighted"])
    if not sample_size:
        return scored, float("inf")
    ranked = with_row_index(scored.select("draw").dropna(), [desc("draw")], "rank")
    return scored, ranked.filter(col("rank") == sample_size).collect()[0].draw


def _compute_sampling_scores(
    docs: DataFrame, log_ratios: np.ndarray, config: ResamplingConfig
) -> DataFrame:
    weighted = docs.select(
        "doc_id",
        _log_weight(docs, log_ratios, config).alias("log_weight"),
        _gumbel_noise(config).alias("noise"),
    )
    return weighted.selectExpr("doc_id", "log_weight", "log_weight + noise AS draw")


def _fit_to_labels(
    docs: DataFrame, labels: DataFrame, config: ResamplingConfig
) -> tuple[np.ndarray, float]:
    """Return the per-bucket log ratios and the minimum score required to keep a document."""
    unique_labels = (
        labels.dropna(subset=["doc_id", "quality"])
        .groupBy("doc_id")
        .agg(F.min("quality").alias("quality"))
    )
    is_good = col("quality") > 0
    matched_labels, metrics = materialize_with_metrics(
        unique_labels.join(docs.select("doc_id").distinct(), "doc_id", "left_semi"),
        all=count("*"),
        good=count_if(is_good),
    )
    good_ids = matched_labels.filter(is_good).select("doc_id")
    example_ids = materialize(
        hash_sample(good_ids, "doc_id", metrics["good"], config.max_examples)
    )
    counts = _target_counts(
        docs.join(broadcast(example_ids), "doc_id", "left_semi"), docs, config
    )
    log_ratios = _log_ratios(*counts, config)
    if metrics["good"] == metrics["all"]:
        return log_ratios, float("-inf")

    flagged_labels = matched_labels.join(
        example_ids.withColumn("is_example", lit(True)), "doc_id", "left"
    )
    labelled = look_up(docs.select("doc_id", "text"), flagged_labels, ["doc_id"])
    score = _leave_one_out_log_weight(
        docs, counts, isnotnull("is_example"), config
    ) + _gumbel_noise(config)
    return log_ratios, _find_best_cutoff(
        labelled.select(is_good.alias("is_good"), score.alias("draw"))
    )


def _find_best_cutoff(labelled: DataFrame) -> float:
    """Return the cutoff for ``(is_good, draw)`` rows that maximizes Youden's J statistic.

    J is the rejection rate of negatives minus that of positives. The cutoff is the midpoint between two adjacent
    scores, and ties resolve to the lowest cutoff.
    """
    is_good = when(isnotnull("draw"), col("is_good"))
    materialized, metrics = materialize_with_metrics(
        labelled, good=count_if(is_good), bad=count_if(~is_good)
    )
    if not metrics["good"]:
        return float("inf")
    # Weight each row by the size of the opposite class to balance the classes.
    gain = when(is_good, -metrics["bad"]).otherwise(metrics["good"])
    gain_by_score = (
        materialized.dropna(subset="draw")
        .groupBy("draw")
        .agg(F.sum(gain).alias("gain"))
    )
    candidates = scan_groups(
        gain_by_score,
        [],
        ["draw"],
        gained=sum_before(col("gain")),
        below=max_before(col("draw")),
    )
    best = candidates.orderBy(desc("gained"), "draw").first()
    return float("-inf") if best.below is None else (best.below + best.draw) / 2


def _target_counts(
    target: DataFrame, raw: DataFrame, config: ResamplingConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the bucket counts of ``target`` and the bucket counts of ``raw`` scaled to the same total."""
    target_counts, raw_counts = (
        _count_buckets(docs, config.buckets) for docs in (target, raw)
    )
    return target_counts, raw_counts * (target_counts.sum() / max(raw_counts.sum(), 1))


def _log_ratios(
    target_counts: np.ndarray, expected_counts: np.ndarray, config: ResamplingConfig
) -> np.ndarray:
    return np.log((target_counts + config.prior) / (expected_counts + config.prior))


def _ngram_buckets(texts: pa.Array, num_buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket and source text index of every unigram and bigram."""
    word_hashes, offsets = hash_words(texts)
    doc_indices = offsets_to_parent_indices(offsets)
    is_bigram = doc_indices[1:] == doc_indices[:-1]
    hashes = np.concatenate(
        [word_hashes, (mix_hashes(word_hashes[:-1]) + word_hashes[1:])[is_bigram]]
    )
    return (hashes % np.uint64(num_buckets)).astype(np.intp), np.concatenate(
        [doc_indices, doc_indices[1:][is_bigram]]
    )


def _count_buckets(docs: DataFrame, num_buckets: int) -> np.ndarray:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(num_buckets, np.int64)
        for batch in split_batches(batches):
            counts += np.bincount(
                _ngram_buckets(batch["text"], num_buckets)[0], minlength=num_buckets
            )
        nonzero_buckets = np.flatnonzero(counts)
        yield pa.record_batch({"bucket": nonzero_buckets, "n": counts[nonzero_buckets]})

    partial_counts = docs.select("text").mapInArrow(
        count_partition, "bucket bigint, n bigint"
    )
    totals = partial_counts.groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    return np.bincount(totals["bucket"].to_numpy(), totals["n"].to_numpy(), num_buckets)


def _log_weight(
    docs: DataFrame, log_ratios: np.ndarray, config: ResamplingConfig
) -> Column:
    broadcast_ratios = docs.sparkSession.sparkContext.broadcast(
        log_ratios / config.temperature
    )

    @arrow_udf("double")
    def log_weight(texts: pa.Array) -> pa.Array:
        sums = np.zeros(len(texts))
        ngram_counts = np.zeros(len(texts))
        for chunk in slice_texts(texts):
            buckets, doc_indices = _ngram_buckets(
                texts[chunk], len(broadcast_ratios.value)
            )
            sums[chunk] = np.bincount(
                doc_indices, broadcast_ratios.value[buckets], chunk.stop - chunk.start
            )
            ngram_counts[chunk] = np.bincount(
                doc_indices, minlength=chunk.stop - chunk.start
            )
        return pa.array(sums / np.maximum(ngram_counts, 1), mask=ngram_counts == 0)

    return log_weight("text")


def _leave_one_out_log_weight(
    docs: DataFrame,
    counts: tuple[np.ndarray, np.ndarray],
    is_example: Column,
    config: ResamplingConfig,
) -> Column:
    """Like :func:`_log_weight`, but exclude each training example's own n-grams from the target counts.

    Otherwise training examples would score higher than equally good unseen documents and bias the cutoff upwards.
    """
    broadcast_counts = docs.sparkSession.sparkContext.broadcast(counts)
    target_total = max(counts[0].sum(), 1)

    @arrow_udf("double")
    def held_out_weight(texts: pa.Array, example_flags: pa.Array) -> pa.Array:
        target_counts, expected_counts = broadcast_counts.value
        sums = np.zeros(len(texts))
        ngram_counts = np.zeros(len(texts))
        for chunk in slice_texts(texts):
            buckets, doc_indices = _ngram_buckets(texts[chunk], config.buckets)
            ngram_counts[chunk] = np.bincount(
                doc_indices, minlength=chunk.stop - chunk.start
            )
            doc_bucket_keys, term_counts = np.unique(
                doc_indices.astype(np.int64) * config.buckets + buckets,
                return_counts=True,
            )
            doc_indices, buckets = np.divmod(doc_bucket_keys, config.buckets)
            is_in_target = example_flags[chunk].to_numpy(zero_copy_only=False)[
                doc_indices
            ]
            remaining_fraction = (
                1 - is_in_target * ngram_counts[chunk][doc_indices] / target_total
            )
            log_ratios = _log_ratios(
                target_counts[buckets] - is_in_target * term_counts,
                expected_counts[buckets] * remaining_fraction,
                config,
            )
            sums[chunk] = np.bincount(
                doc_indices, term_counts * log_ratios, chunk.stop - chunk.start
            )
        return pa.array(
            sums / np.maximum(ngram_counts, 1) / config.temperature,
            mask=ngram_counts == 0,
        )

    return held_out_weight("text", is_example)


def _gumbel_noise(config: ResamplingConfig) -> Column:
    """Derive Gumbel noise from a hash of the row so that task retries are deterministic."""
    uniform = (
        pmod(xxhash64(lit(config.seed), "doc_id", "text"), lit(2**52)) + 0.5
    ) / 2**52
    return -log(-log(uniform))
