"""Training and scoring jobs for a data directory. Each stores its model in ``lake_dir``, or in a new scratch lake."""

from pyspark.sql import DataFrame, SparkSession

from txnlake.models.anomalies import AnomalyModel
from txnlake.models.evaluation import compute_calibration
from txnlake.models.fraud_model import FraudModel
from txnlake.models.segments import CardSegments, card_habits
from txnlake.plans.facts import read_batch_facts
from txnlake.plans.silver import first_arrivals
from txnlake.session import materialize
from txnlake.sources.feeds import read_history, read_live
from txnlake.sources.lake import Lake
from txnlake.streaming.replay import consume_live


def _train_model(
    spark: SparkSession, data_dir: str, lake_dir: str | None
) -> FraudModel:
    model = FraudModel(Lake(spark, lake_dir))
    model.train(read_batch_facts(spark, data_dir))
    return model


def fraud_classifier(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Train the fraud model on the labelled history and score the live transactions that are not in the history."""
    model = _train_model(spark, data_dir, lake_dir)
    historical_ids = read_history(spark, data_dir).select("trans_num").distinct()
    unseen_df = first_arrivals(read_live(spark, data_dir)).join(
        historical_ids, "trans_num", "left_anti"
    )
    scored_df = materialize(model.score(unseen_df, "trans_num", "is_fraud"))
    model.evaluate(scored_df)
    return scored_df


def fraud_score_calibration(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Compare scores with observed fraud rates on unseen live transactions, to help decide when to retrain."""
    return compute_calibration(fraud_classifier(spark, data_dir, lake_dir))


def stream_fraud_scoring(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Score the live event stream with the stored model and flag events above the threshold."""
    model = _train_model(spark, data_dir, lake_dir)
    consume_live(data_dir, model.lake, model.start_scoring)
    return model.scored_events.read()


def fraud_score_reasons(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Return up to three top risk factors for each flagged live transaction."""
    return _train_model(spark, data_dir, lake_dir).explain_flagged(
        first_arrivals(read_live(spark, data_dir))
    )


def transaction_anomalies(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Rank live transactions by anomaly score relative to the history, to find unlabelled fraud patterns."""
    model = AnomalyModel(Lake(spark, lake_dir))
    model.train(read_batch_facts(spark, data_dir))
    return model.rank(first_arrivals(read_live(spark, data_dir)))


def card_segments(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Cluster cards into five segments by transaction count, mean amount and night-time usage."""
    card_features = materialize(card_habits(read_batch_facts(spark, data_dir)))
    model = CardSegments(Lake(spark, lake_dir))
    model.train(card_features)
    return model.assign(card_features)
