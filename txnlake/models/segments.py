"""Customer segmentation by clustering cards on transaction count, mean amount and night-time usage."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    col,
    count,
    count_if,
    lit,
    ln,
    log1p,
    stddev_pop,
    struct,
    zeroifnull,
)

from txnlake.functions.measures import finite_or_null
from txnlake.schemas import DOUBLE, INT, TEXT, schema
from txnlake.session import create_small_dataframe
from txnlake.sources.lake import Lake

SEGMENT_FEATURES = ("log_txns", "log_mean_amount", "night_share")
NIGHT_END_HOUR = 6


def card_habits(facts: DataFrame) -> DataFrame:
    """Compute each card's log transaction count, log mean amount and share of night-time transactions."""
    return facts.groupBy("cc_num").agg(
        ln(count("*")).alias("log_txns"),
        log1p(avg("amt")).alias("log_mean_amount"),
        (count_if(col("trans_hour") < NIGHT_END_HOUR) / count("*")).alias(
            "night_share"
        ),
    )


class CardSegments:
    """Segmentation model, stored as feature scaling parameters and centroids in standardized units."""

    def __init__(self, lake: Lake) -> None:
        self.spark = lake.spark
        self.scaling = lake.table(
            "models/segments/scaling", schema(habit=TEXT, mean=DOUBLE, deviation=DOUBLE)
        )
        self.centres = lake.table(
            "models/segments/centres",
            schema(segment=INT, **dict.fromkeys(SEGMENT_FEATURES, DOUBLE)),
        )

    def train(self, card_features: DataFrame, num_segments: int = 5) -> None:
        """Fit k-means on the materialized output of :func:`card_habits`, with each feature scaled to unit variance."""
        feature_cols = (finite_or_null(col(feature)) for feature in SEGMENT_FEATURES)
        stat_exprs = (array(avg(column), stddev_pop(column)) for column in feature_cols)
        card_count, *feature_stats = card_features.agg(count("*"), *stat_exprs).first()
        scaling_params = [
            (feature, *stats)
            for feature, stats in zip(SEGMENT_FEATURES, feature_stats, strict=True)
        ]

        centroids = []
        if card_count:
            vectors = card_features.select(
                array_to_vector(
                    array(*(_standardize(*params) for params in scaling_params))
                ).alias("features")
            )
            centroids = (
                KMeans(k=num_segments, seed=1, maxIter=30, tol=1e-2)
                .fit(vectors)
                .clusterCenters()
            )
        centroid_rows = [
            (segment, *centroid)
            for segment, centroid in enumerate(
                sorted(centroid.tolist() for centroid in centroids)
            )
        ]
        self.scaling.overwrite(
            create_small_dataframe(self.spark, scaling_params, self.scaling.schema)
        )
        self.centres.overwrite(
            create_small_dataframe(self.spark, centroid_rows, self.centres.schema)
        )

    def assign(self, card_features: DataFrame) -> DataFrame:
        """Add a ``segment`` column identifying the nearest stored centroid."""
        scaled_features = {
            params.habit: _standardize(*params)
            for params in self.scaling.read().collect()
        }
        distances = [
            struct(
                sum(
                    (scaled_features[feature] - centroid[feature]) ** 2
                    for feature in SEGMENT_FEATURES
                ).alias("distance"),
                lit(centroid.segment).alias("segment"),
            )
            for centroid in self.centres.read().collect()
        ]
        return card_features.withColumn(
            "segment", array_min(array(*distances))["segment"] if distances else lit(0)
        )


def _standardize(feature: str, mean: float | None, stddev: float | None) -> Column:
    """Return the feature's z-score. Constant features and non-finite values map to 0."""
    if stddev is None or stddev < 1e-12:
        return lit(0.0)
    return zeroifnull((finite_or_null(col(feature)) - mean) / stddev)
