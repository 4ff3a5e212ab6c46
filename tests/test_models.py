"""Tests for the models, evaluated on live transactions held out from training."""

import math
from itertools import groupby

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import avg

from tests.comparison import (
    assert_matches_sql,
    assert_same_rows,
    collect_records,
    run_sql,
    collect_tuples,
)
from tests.feeds import create_history_df, create_live_df, transaction
from txnlake.catalog import load_sql
from txnlake.functions.times import HOUR
from txnlake.models import jobs
from txnlake.models.anomalies import AnomalyModel
from txnlake.models.evaluation import compute_calibration, evaluate_scores
from txnlake.models.fraud_model import FraudModel
from txnlake.models.segments import SEGMENT_FEATURES, CardSegments
from txnlake.plans.facts import read_batch_facts
from txnlake.schemas import FIELDS
from txnlake.session import create_small_dataframe
from txnlake.sources.feeds import read_live
from txnlake.sources.lake import Lake
from txnlake.streaming.replay import consume_live


def roc_area(scores: pd.Series, labels: pd.Series) -> float:
    """Compute ROC AUC from ranks, with nulls ranked lowest."""
    is_labelled = labels.isin([0, 1])
    ranks = scores[is_labelled].rank(na_option="top")
    is_fraud = labels[is_labelled] == 1
    n_positive = is_fraud.sum()
    n_negative = (~is_fraud).sum()
    return (ranks[is_fraud].sum() - n_positive * (n_positive + 1) / 2) / (
        n_positive * n_negative
    )


def as_pandas(df) -> pd.DataFrame:
    return df.toArrow().to_pandas()


@pytest.fixture(scope="module")
def trained(spark, large_dir, tmp_path_factory):
    """Return the persisted model, reloaded from the lake, and the scores from the training job."""
    lake_dir = str(tmp_path_factory.mktemp("model"))
    scores_df = jobs.fraud_classifier(spark, large_dir, lake_dir)
    return FraudModel(Lake(spark, lake_dir)), scores_df


def test_scores_outperform_amount_baseline_and_approximate_fraud_rate(
    spark, trained, large_dir
):
    model, scores_df = trained
    holdout_pdf = run_sql(
        load_sql("txnlake.models", "unseen_transactions"), large_dir
    ).to_pandas()
    scored_pdf = as_pandas(scores_df).merge(
        holdout_pdf, on=["trans_num", "is_fraud"], validate="1:1"
    )
    assert (
        len(scored_pdf) == len(holdout_pdf) == scores_df.count()
        and scored_pdf.score.between(0, 1).all()
    )

    auc = roc_area(scored_pdf.score, scored_pdf.is_fraud)
    assert auc > roc_area(scored_pdf.amt, scored_pdf.is_fraud) + 0.03
    assert model.quality.read().first().roc_area == pytest.approx(auc)
    fraud_rate = read_batch_facts(spark, large_dir).agg(avg("is_fraud")).first()[0]
    assert fraud_rate / 2 < scored_pdf.score.mean() < fraud_rate * 2


def test_scores_are_calibrated_in_bins_with_enough_fraud(trained):
    bins = collect_records(compute_calibration(trained[1]).where("fraud_txns >= 30"))
    assert len(bins) >= 4 and all(
        0.5 < row["mean_score"] / row["fraud_rate"] < 2 for row in bins
    )


def test_scoring_ignores_label_and_handles_missing_or_extreme_values(spark, trained):
    rows = [transaction("a", is_fraud=label) for label in (0, 1, None)]
    rows += [
        dict.fromkeys(FIELDS),
        *(transaction("b", amt=amount) for amount in (math.nan, math.inf, -1.0, 1e300)),
    ]
    scores = [
        score
        for _, score in collect_tuples(
            trained[0].score(create_live_df(spark, *rows), "arrival_id")
        )
    ]
    assert scores[0] == scores[1] == scores[2] and all(
        0 <= score <= 1 for score in scores
    )


def test_streaming_scores_match_batch_and_flagged_events_have_high_lift(
    spark, trained, large_dir
):
    model, _ = trained
    for _ in range(2):
        consume_live(large_dir, model.lake, model.start_scoring)
    live_df = read_live(spark, large_dir)
    streamed_df = model.scored_events.read()
    assert_same_rows(
        streamed_df.select("arrival_id", "score"), model.score(live_df, "arrival_id")
    )

    train_scores = np.sort(
        as_pandas(
            model.score(read_batch_facts(spark, large_dir).where("is_fraud IN (0, 1)"))
        ).score
    )
    scored_pdf = as_pandas(
        streamed_df.join(live_df.select("arrival_id", "is_fraud"), "arrival_id")
    )
    assert set(scored_pdf.threshold) == {
        train_scores[math.ceil(0.99 * len(train_scores)) - 1]
    }
    assert (scored_pdf.flagged == (scored_pdf.score > scored_pdf.threshold)).all()
    assert (
        scored_pdf[scored_pdf.flagged].is_fraud.mean() > 10 * scored_pdf.is_fraud.mean()
    )


def test_explain_flagged_returns_reasons_and_evidence(spark, trained):
    normal_txn = transaction("usual", 12 * HOUR)
    suspicious_txn = transaction("odd", 3 * HOUR, amt=90_000.0, merch_lat=10.0)
    reasons_df = trained[0].explain_flagged(
        create_live_df(spark, normal_txn, suspicious_txn)
    )
    distance, time, amount = collect_tuples(
        reasons_df, "trans_num", "reason", "evidence"
    )
    assert distance == ("odd", "far from home", "3336 km away")
    assert time == ("odd", "time of day", "in the hour from 03:00 UTC")
    assert amount[:2] == ("odd", "unusual amount for the category") and amount[
        2
    ].endswith("times the usual amount")


def test_score_is_monotonic_in_amount_for_unseen_card(spark, trained):
    live_df = create_live_df(
        spark, *(transaction("a", amt=10.0**power) for power in range(2, 9))
    )
    scores = [
        score for _, score in collect_tuples(trained[0].score(live_df, "arrival_id"))
    ]
    assert scores == sorted(scores) and scores[-1] > 10 * scores[0]


def test_top_reasons_are_ranked_by_odds_factor_per_transaction(spark, data_dir):
    reasons = collect_tuples(
        jobs.fraud_score_reasons(spark, data_dir),
        "trans_num",
        "reason_rank",
        "odds_factor",
    )
    assert reasons
    for _, txn_reasons in groupby(reasons, key=lambda reason: reason[0]):
        _, ranks, factors = zip(*txn_reasons, strict=True)
        assert ranks == (1, 2, 3)[: len(ranks)]
        assert list(factors) == sorted(factors, reverse=True) and factors[-1] > 1


def test_every_event_in_edge_case_feeds_is_scored(spark, awkward_dir):
    scored_pdf = as_pandas(jobs.stream_fraud_scoring(spark, awkward_dir))
    assert (
        scored_pdf.arrival_id.is_unique
        and len(scored_pdf) == read_live(spark, awkward_dir).count()
    )
    assert scored_pdf.score.between(0, 1).all()


def test_training_without_fraud_gives_low_constant_score(spark, lake):
    model = FraudModel(lake)
    live_df = create_live_df(spark, transaction("a"), transaction("b", amt=1e6))
    with pytest.raises(FileNotFoundError):
        model.score(live_df)
    model.train(create_history_df(spark, *(transaction(str(i)) for i in range(18))))
    assert [
        score for (score,) in collect_tuples(model.score(live_df))
    ] == pytest.approx([0.05, 0.05])


def test_evaluation_gives_ties_half_credit_and_ignores_unlabelled_rows(spark):
    rows = [(0.1, 0), (0.5, 0), (0.5, 1), (0.9, 1), (1.0, None), (0.0, 2)]
    scores_df = create_small_dataframe(spark, rows, "score double, is_fraud int")
    assert collect_tuples(evaluate_scores(scores_df)) == [(4, 2, 0.5, 0.875)]
    assert collect_tuples(compute_calibration(scores_df)) == [
        (0.1, 1, 0, 0.1, 0.0),
        (0.3, 2, 1, 0.5, 0.5),
        (0.9, 1, 1, 0.9, 1.0),
    ]


def test_unsupervised_anomaly_scores_detect_fraud(spark, large_dir):
    ranked_pdf = as_pandas(
        jobs.transaction_anomalies(spark, large_dir).orderBy("anomaly_rank")
    )
    assert list(ranked_pdf.anomaly_rank) == list(range(1, len(ranked_pdf) + 1))
    assert ranked_pdf.anomaly_score.is_monotonic_decreasing
    holdout_pdf = run_sql(
        load_sql("txnlake.models", "unseen_transactions"), large_dir
    ).to_pandas()
    scored_pdf = ranked_pdf.merge(
        holdout_pdf, on=["trans_num", "is_fraud"], validate="1:1"
    )
    assert (
        len(scored_pdf) == len(holdout_pdf)
        and roc_area(scored_pdf.anomaly_score, scored_pdf.is_fraud) > 0.75
    )


def test_anomaly_ranking_reports_most_anomalous_feature(spark, lake):
    model = AnomalyModel(lake)
    model.train(create_history_df(spark, *(transaction(str(i), i) for i in range(30))))
    live_df = create_live_df(
        spark,
        transaction("usual"),
        transaction("abroad", merch_lat=-30.0),
        transaction("noon", 12 * HOUR),
        dict.fromkeys(FIELDS) | {"trans_num": "blank"},
    )
    expected = {
        "abroad": "distance_from_home",
        "noon": "hour_of_day",
        "usual": None,
        "blank": None,
    }
    assert (
        dict(collect_tuples(model.rank(live_df), "trans_num", "oddest_trait"))
        == expected
    )


@pytest.mark.parametrize("folder", ["data_dir", "large_dir"])
def test_segments_are_compact_and_reproducible_from_persisted_model(
    spark, lake, request, folder
):
    data_dir = request.getfixturevalue(folder)
    segments_df = jobs.card_segments(spark, data_dir, lake.root)
    assert_matches_sql(
        segments_df.drop("segment"), load_sql("txnlake.models", "card_habits"), data_dir
    )
    assert_same_rows(
        CardSegments(lake).assign(segments_df.drop("segment")), segments_df
    )

    cards_pdf = as_pandas(segments_df)
    points, segments = (
        cards_pdf[list(SEGMENT_FEATURES)].to_numpy(),
        cards_pdf.segment.to_numpy(),
    )
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    assert set(segments) == set(range(5))
    centroids = np.array(
        [points[segments == segment].mean(axis=0) for segment in range(5)]
    )
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == segments).mean() >= 0.95
    assert (
        squared_distances[np.arange(len(points)), segments].sum()
        <= 0.6 * (points**2).sum()
    )


def test_card_with_nan_amount_is_assigned_a_segment(spark, awkward_dir):
    segments_df = jobs.card_segments(spark, awkward_dir)
    assert_matches_sql(
        segments_df.drop("segment"),
        load_sql("txnlake.models", "card_habits"),
        awkward_dir,
    )
    assert {segment for (segment,) in collect_tuples(segments_df, "segment")} <= set(
        range(5)
    )
