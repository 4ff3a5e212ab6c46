"""Data extracts for consumers outside the lake."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, concat, expr, lit, sha2

from txnlake.functions.measures import is_fraud
from txnlake.functions.times import month_label
from txnlake.operators.sampling import sample_exactly
from txnlake.schemas import FIELDS
from txnlake.session import materialize, temporary_columns
from txnlake.sources.csv_files import write_csv
from txnlake.sources.table import Table


def export_fraud_cases(facts: DataFrame, output_dir: str) -> DataFrame:
    """Overwrite ``output_dir`` with fraud cases from the merged facts, partitioned by month, and return them."""
    month = coalesce(month_label(col("trans_date")), lit("unknown")).alias(
        "trans_month"
    )
    detail_cols = (
        "trans_ts",
        "cc_num",
        "full_name",
        "street",
        "city",
        "merchant",
        "category",
        "amt",
    )
    cases = facts.filter(is_fraud()).select("trans_num", "origin", month, *detail_cols)
    cases = materialize(cases.hint("rebalance", "trans_month"))
    write_csv(cases, output_dir, folder_per="trans_month")
    return cases


def export_sample(
    transactions: DataFrame, unique_id: str, size: int, output_dir: str
) -> DataFrame:
    """Overwrite ``output_dir`` with a reproducible random sample in the batch load's input format, and return it."""
    sample = sample_exactly(transactions, size, unique_id)
    write_csv(sample.select(*FIELDS), output_dir)
    return sample


def export_pseudonymous(facts: DataFrame, secret: str, table: Table) -> int:
    """Overwrite ``table`` with merged facts, tokenizing cards and reducing cardholder details to age band and state.

    Each token is a keyed SHA-256 hash of the card number. A token collision raises an error before anything is written.
    """
    token = col("cc_num").cast("string")
    for hash_round in ("inner", "outer"):
        token = sha2(concat(lit(f"{hash_round}:{secret}:"), token), 256)
    age_band = expr(
        "IF(customer_age >= 0, int(customer_age div 10 * 10), NULL) AS age_band"
    )
    detail_cols = (
        "trans_ts",
        "merchant",
        "category",
        "state",
        age_band,
        "amt",
        "is_fraud",
    )
    with temporary_columns(facts.select("trans_num", "cc_num", *detail_cols)) as df:
        if (
            not df.select("cc_num")
            .distinct()
            .groupBy(token)
            .count()
            .filter("count > 1")
            .isEmpty()
        ):
            raise RuntimeError("Two cards have the same token. Choose another secret.")
        return table.overwrite(
            df.withColumn("cc_num", token).withColumnRenamed("cc_num", "card_token")
        )
