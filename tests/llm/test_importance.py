"""Tests for importance resampling, evaluated on held-out documents. The spam is synthetic."""

import random

import numpy as np

from tests.comparison import collect_tuples
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from txnlake.llm.importance import (
    ResamplingConfig,
    classify_quality,
    resample_documents,
    fit_log_ratios,
    filter_by_quality,
)
from txnlake.llm.jobs import read_table
from txnlake.session import create_small_dataframe


def create_labels_df(spark, rows):
    return create_small_dataframe(spark, rows, "doc_id bigint, quality int")


def test_classifies_held_out_documents(spark, large_dir):
    labels = read_table(spark, large_dir, "labels")
    classified_df = classify_quality(
        read_table(spark, large_dir, "documents"), labels.filter("doc_id % 2 = 0")
    )
    held_out_df = classified_df.join(labels.filter("doc_id % 2 = 1"), "doc_id")
    keep_rates = dict(
        collect_tuples(
            held_out_df.selectExpr("quality", "int(kept) AS kept")
            .groupBy("quality")
            .avg("kept")
        )
    )
    assert keep_rates[1] > 0.97 and keep_rates[0] < 0.1


def test_balanced_labels_do_not_drop_good_documents(spark):
    rng = random.Random(1)
    docs = documents(
        spark,
        enumerate(
            [
                *(generate_text(rng, 200) for _ in range(40)),
                *["buy!! now!! " * 100] * 10,
            ]
        ),
    )
    label_rows = [(doc_id, int(doc_id < 40)) for doc_id in range(35, 45)]
    assert collect_tuples(
        filter_by_quality(docs, create_labels_df(spark, label_rows)), "doc_id"
    ) == [(doc_id,) for doc_id in range(40)]


def test_held_out_accuracy_is_robust_to_unlabelled_spam_duplicates(spark, data_dir):
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, data_dir, "labels")
    spam_df = documents(
        spark, [(-i, "buy!! now!! " * 100) for i in range(1, docs.count() // 2)]
    )
    classified_df = classify_quality(
        docs.union(spam_df), labels.filter("doc_id % 2 = 0")
    )
    held_out_df = classified_df.join(labels.filter("doc_id % 2 = 1"), "doc_id")
    keep_rates = dict(
        collect_tuples(
            held_out_df.selectExpr("quality", "int(kept) AS kept")
            .groupBy("quality")
            .avg("kept")
        )
    )
    assert keep_rates[1] > 0.97 and keep_rates[0] < 0.1


def test_gumbel_top_k_samples_in_proportion_to_weights(spark):
    raw_df = documents(spark, enumerate(["likely", "unlikely"] * 20_000))
    target_df = documents(spark, enumerate(["likely"] * 3000 + ["unlikely"] * 1000))
    config = ResamplingConfig(temperature=1.0)
    scored_df, cutoff = resample_documents(
        raw_df, fit_log_ratios(target_df, raw_df, config), 0.05, config
    )
    sampled_ids = np.array(
        collect_tuples(scored_df.filter(scored_df.draw >= cutoff), "doc_id")
    )
    assert len(sampled_ids) == 2000 and 0.71 < (sampled_ids % 2 == 0).mean() < 0.78


def test_filter_matches_classifier_on_edge_case_rows(spark):
    rng = random.Random(1)
    good_rows = [
        *enumerate(generate_text(rng, 200) for _ in range(27)),
        (27, generate_text(rng, 100_000)),
        (None, generate_text(rng, 200)),
    ]
    good_rows.append(good_rows[0])
    spam_rows = [(doc_id, "buy!! now!! " * 500) for doc_id in range(100, 110)]
    docs = with_conflicting_columns(
        documents(spark, [*good_rows, *spam_rows, (200, None), (201, ""), (202, " \n")])
    )
    label_rows = [
        *((doc_id, 1) for doc_id in range(20, 26)),
        (100, 0),
        (101, 1),
        (101, 0),
        (5, None),
        (None, 0),
        (999, 0),
    ]
    config = ResamplingConfig(max_examples=5)
    classified_df = classify_quality(docs, create_labels_df(spark, label_rows), config)
    expected = sorted(good_rows, key=lambda row: (row[0] is None, row))
    assert classified_df.count() == 43 and collect_tuples(
        classified_df.filter("kept"), "doc_id"
    ) == [row[:1] for row in expected]
    assert collect_tuples(
        filter_by_quality(docs, create_labels_df(spark, label_rows), config)
    ) == [(*row, *CONFLICTING_COLUMNS) for row in expected]


def test_keeps_all_texts_without_labels_and_none_with_only_negative_labels(spark):
    docs = documents(spark, [(1, "a"), (2, "b"), (3, None)])
    assert collect_tuples(filter_by_quality(docs, create_labels_df(spark, []))) == [
        (1, "a"),
        (2, "b"),
    ]
    assert filter_by_quality(docs, create_labels_df(spark, [(1, 0)])).isEmpty()


def test_empty_table_returns_no_rows(spark):
    assert classify_quality(
        documents(spark, []), create_labels_df(spark, [(1, 1)])
    ).isEmpty()
