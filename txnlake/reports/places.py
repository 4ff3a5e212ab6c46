"""Fraud reports by purchase location."""

from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, expr, floor, when

from txnlake.functions.geo import km_from_home, is_valid_coordinate
from txnlake.functions.measures import (
    bucket_lower_bound,
    fraud_amount,
    fraud_rate,
    fraud_txns,
    txn_count,
)

# Lower bounds of the distance bands, in km.
DISTANCE_BANDS = (0, 10, 25, 50, 100, 500, 2000)

CELLS_PER_DEGREE = 2


def fraud_by_distance_band(facts: DataFrame) -> DataFrame:
    """Compute the fraud rate by distance from the cardholder's home. Unknown distances form a null band."""
    return (
        facts.withColumn("km", km_from_home())
        .groupBy(bucket_lower_bound(col("km"), DISTANCE_BANDS).alias("from_km"))
        .agg(txn_count(), fraud_txns(), avg("km").alias("mean_km"))
        .select("from_km", "txn_count", "fraud_txns", fraud_rate(), "mean_km")
    )


def fraud_by_grid_cell(facts: DataFrame) -> DataFrame:
    """Aggregate fraud per grid cell, and over its 3x3 neighbourhood to smooth the rate of sparse cells."""
    lat = col("merch_lat")
    long = col("merch_long")
    cells = (
        facts.filter(is_valid_coordinate(lat, long))
        .groupBy(
            floor(lat * CELLS_PER_DEGREE).cast("int").alias("y"),
            floor(long * CELLS_PER_DEGREE).cast("int").alias("x"),
        )
        .agg(txn_count(), fraud_txns(), fraud_amount())
    )
    offsets_sql = ", ".join(f"({dy}, {dx})" for dy, dx in product((-1, 0, 1), repeat=2))
    is_centre = expr("up = 0 AND right = 0")
    centre_aggs = (
        F.max(when(is_centre, col(name))).alias(name)
        for name in ("txn_count", "fraud_txns", "fraud_amount")
    )
    return (
        cells.selectExpr("*", f"inline(array({offsets_sql})) AS (up, right)")
        .groupBy(expr("y + up").alias("cell_y"), expr("x + right").alias("cell_x"))
        .agg(
            *centre_aggs,
            F.sum("txn_count").alias("area_txns"),
            F.sum("fraud_txns").alias("area_frauds"),
        )
        .dropna(subset="txn_count")
        .withColumn("area_fraud_rate", col("area_frauds") / col("area_txns"))
    )
