"""Logistic regression model for fraud scoring.

The model is linear in interpretable features, so a score decomposes exactly into risk factors. It is stored
as a table of weights and applied as a single column expression in both batch and streaming jobs.

Features are rounded to a fine grid. Training counts the facts at each grid point and then iterates
over those counts, so it reads the history twice regardless of the number of iterations.
"""

import logging
import math
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    exp,
    expr,
    lit,
    posexplode,
    sort_array,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from txnlake.functions.measures import is_fraud, is_labelled, sum_or_zero, txn_count
from txnlake.models.evaluation import evaluate_scores
from txnlake.models.norms import SpendingBaselines, select_model_inputs
from txnlake.operators.quantiles import exact_quantiles
from txnlake.schemas import DOUBLE, TEXT, schema
from txnlake.session import (
    materialize,
    materialize_with_metrics,
    create_small_dataframe,
)
from txnlake.sources.lake import Lake
from txnlake.streaming.runtime import Streams

log = logging.getLogger(__name__)


class RiskFactor(NamedTuple):
    """A group of related features reported as one reason for a score.

    ``features`` maps feature names to SQL expressions; null results are treated as 0. ``evidence`` is a SQL
    expression that formats the transaction's observed value for an analyst.
    """

    evidence: str
    features: dict[str, str]


def _build_amount_risk_factor(dimension: str) -> RiskFactor:
    return RiskFactor(
        f"format_string('%.2f times the usual amount', exp(over_{dimension}))",
        {
            f"above_{dimension}_norm": f"least(greatest(over_{dimension} - 0.5, 0), 3)",
            f"below_{dimension}_norm": f"least(greatest(-over_{dimension} - 1.5, 0), 3)",
        },
    )


# The raw amount is excluded: alongside the baseline features it gets a negative weight, making huge charges look safe.
REASONS = {
    "unusual amount for the card": _build_amount_risk_factor("card"),
    "unusual amount for the category": _build_amount_risk_factor("category"),
    "category with costly goods": RiskFactor(
        "category", {"costly_category": "greatest(category_norm - ln(30), 0)"}
    ),
    "time of day": RiskFactor(
        "format_string('in the hour from %02d:00 UTC', trans_hour)",
        {"small_hours": "trans_hour < 6", "late_evening": "trans_hour >= 22"},
    ),
    "far from home": RiskFactor(
        "format_string('%.0f km away', km_from_home)",
        {"out_of_town": "km_from_home > 25", "far_from_home": "km_from_home > 150"},
    ),
}
FEATURES = {
    name: expression
    for factor in REASONS.values()
    for name, expression in factor.features.items()
}

# Grid points per feature unit. Amounts are on a log scale, so one step is about 6%.
GRID_STEPS = 16

# The term that holds the log-odds of a transaction whose features are all at their mean.
_BASELINE = "baseline"

# Scores above this percentile of the training scores are flagged.
FLAG_PERCENTILE = 99


class FraudModel:
    """Fraud model persisted in a lake. Any process can load it from the same lake for scoring."""

    def __init__(self, lake: Lake) -> None:
        self.lake = lake
        self.norms = SpendingBaselines(lake, "models/fraud")
        self.terms = lake.table(
            "models/fraud/terms", schema(feature=TEXT, weight=DOUBLE, mean=DOUBLE)
        )
        self.threshold = lake.table("models/fraud/threshold", schema(threshold=DOUBLE))
        self.quality = lake.table("models/fraud/quality")
        self.scored_events = lake.table("live/scored_events")

    def train(self, facts: DataFrame) -> None:
        """Train on all labelled facts and store the spending baselines, weights and flagging threshold."""
        history = materialize(
            select_model_inputs(facts.filter(is_labelled()), "is_fraud")
        )
        self.norms.learn(history)
        training_df, metrics = materialize_with_metrics(
            self._with_features(history)
            .groupBy("is_fraud", *FEATURES)
            .agg(txn_count()),
            rows=sum_or_zero("txn_count"),
            frauds=sum_or_zero(when(is_fraud(), col("txn_count"))),
            **{
                name: expr(f"coalesce(sum({name} * txn_count) / sum(txn_count), 0)")
                for name in FEATURES
            },
        )
        intercept, weights = _fit(training_df, metrics["rows"], metrics["frauds"])
        terms = [
            (name, weight, metrics[name])
            for name, weight in zip(FEATURES, weights, strict=True)
        ]
        baseline = intercept + sum(weight * mean for _, weight, mean in terms)
        self.terms.overwrite(
            create_small_dataframe(
                self.lake.spark, [*terms, (_BASELINE, baseline, 0.0)], self.terms.schema
            )
        )

        scores = training_df.select(
            "txn_count", _fraud_probability(self._contributions()).alias("score")
        )
        threshold = exact_quantiles(
            scores, [], "score", weight="txn_count", threshold=FLAG_PERCENTILE
        )
        self.threshold.overwrite(threshold.fillna(1.0))

    def score(self, transactions: DataFrame, *passthrough_cols: str) -> DataFrame:
        """Return ``passthrough_cols`` and ``score``, the fraud probability. The score is never null."""
        features = self._with_features(
            select_model_inputs(transactions, *passthrough_cols)
        )
        return features.select(
            *passthrough_cols, _fraud_probability(self._contributions()).alias("score")
        )

    def evaluate(self, scored_df: DataFrame) -> None:
        """Evaluate scores against their labels, then store and log the metrics."""
        self.quality.overwrite(evaluate_scores(scored_df))
        log.info("Fraud model quality: %s", self.quality.read().first().asDict())

    def explain_flagged(
        self, transactions: DataFrame, max_reasons: int = 3
    ) -> DataFrame:
        """Return the top risk factors for each transaction that scores above the threshold.

        ``odds_factor`` is the multiplier that a risk factor applies to the odds of an average transaction.
        """
        contributions = self._contributions()
        reason_structs = (
            struct(
                exp(sum(contributions[feature] for feature in factor.features)).alias(
                    "odds_factor"
                ),
                lit(name).alias("reason"),
                expr(factor.evidence).alias("evidence"),
            )
            for name, factor in REASONS.items()
        )
        top_reasons = F.slice(
            sort_array(array(*reason_structs), asc=False), 1, max_reasons
        )
        return (
            self._with_features(select_model_inputs(transactions, "trans_num"))
            .withColumn("score", _fraud_probability(contributions))
            .select(
                "trans_num",
                "score",
                posexplode(when(col("score") > self._stored_threshold(), top_reasons)),
            )
            .selectExpr(
                "trans_num",
                "score",
                "pos + 1 AS reason_rank",
                "col.reason",
                "col.evidence",
                "col.odds_factor",
            )
            .filter("odds_factor > 1")
        )

    def start_scoring(self, streams: Streams) -> StreamingQuery:
        """Start a query that appends each live event with its score and flag, using the currently stored model."""
        scored_df = (
            self.score(
                streams.read(streams.lake.stream_bronze), "arrival_id", "trans_num"
            )
            .withColumn("threshold", lit(self._stored_threshold()))
            .withColumn("flagged", col("score") > col("threshold"))
        )
        return streams.append("fraud_scoring", scored_df, self.scored_events)

    def _with_features(self, df: DataFrame) -> DataFrame:
        feature_exprs = (
            f"coalesce(rint(CAST({expression} AS double) * {GRID_STEPS}) / {GRID_STEPS}, 0) AS {name}"
            for name, expression in FEATURES.items()
        )
        return self.norms.compare(df).selectExpr("*", *feature_exprs)

    def _contributions(self) -> dict[str, Column]:
        """Load each term's log-odds contribution, in a fixed order so that floating-point sums are deterministic."""
        terms = {term.feature: term for term in self.terms.read().collect()}
        if not terms:
            raise FileNotFoundError(
                f"No fraud model has been trained in {self.lake.root}"
            )
        contributions = {
            name: (col(name) - terms[name].mean) * terms[name].weight
            for name in FEATURES
        }
        return contributions | {_BASELINE: lit(terms[_BASELINE].weight)}

    def _stored_threshold(self) -> float:
        return self.threshold.read().first().threshold


def _fraud_probability(contributions: dict[str, Column]) -> Column:
    return 1 / (1 + exp(-sum(contributions.values())))


def _fit(
    training_df: DataFrame, total_count: int, fraud_count: int
) -> tuple[float, list[float]]:
    """Return the fitted intercept and weights. Fall back to a smoothed base rate with fewer than two classes."""
    if fraud_count in (0, total_count):
        return math.log((fraud_count + 1) / (total_count - fraud_count + 1)), [
            0.0
        ] * len(FEATURES)
    vectors = training_df.select(
        "is_fraud", "txn_count", array_to_vector(array(*FEATURES)).alias("features")
    )
    estimator = LogisticRegression(
        labelCol="is_fraud", weightCol="txn_count", regParam=1e-4, maxIter=25, tol=1e-4
    )
    model = estimator.fit(vectors)
    return model.intercept, model.coefficients.toArray().tolist()
