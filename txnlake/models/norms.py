"""Per-card and per-category spending baselines for comparing new transaction amounts."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, coalesce, col, count, lit, ln, lower, trim, when

from txnlake.functions.geo import km_from_home
from txnlake.functions.measures import finite_or_null
from txnlake.plans.silver import with_event_columns
from txnlake.schemas import BIGINT, DOUBLE, TEXT, schema
from txnlake.session import run_concurrently
from txnlake.sources.lake import Lake
from txnlake.sources.table import Table

# Minimum number of valid amounts required to compute a baseline.
MIN_AMOUNTS = 5


def select_model_inputs(transactions: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Select ``passthrough_cols`` followed by the model input columns. The label is not a model input."""
    return with_event_columns(transactions).select(
        *passthrough_cols,
        "cc_num",
        lower(trim("category")).alias("category"),
        finite_or_null(ln("amt")).alias("log_amount"),
        "trans_hour",
        km_from_home().alias("km_from_home"),
    )


class SpendingBaselines:
    """Stored mean log amounts per card, per category and overall. Labels are not used, so there is no label leakage."""

    def __init__(self, lake: Lake, model_dir: str) -> None:
        self.spark = lake.spark
        self.cards = lake.table(
            f"{model_dir}/card_norms", schema(cc_num=BIGINT, card_norm=DOUBLE)
        )
        self.categories = lake.table(
            f"{model_dir}/category_norms", schema(category=TEXT, category_norm=DOUBLE)
        )
        self.overall = lake.table(
            f"{model_dir}/overall_norm", schema(overall_norm=DOUBLE)
        )

    def learn(self, history: DataFrame) -> None:
        """Recompute and overwrite the baselines from the materialized output of :func:`select_model_inputs`."""

        def write_baseline(table: Table) -> None:
            *keys, baseline_col = table.schema.names
            mean = when(count("log_amount") >= MIN_AMOUNTS, avg("log_amount"))
            table.overwrite(
                history.groupBy(*keys).agg(mean.alias(baseline_col)).dropna()
            )

        run_concurrently(
            self.spark,
            *(
                partial(write_baseline, table)
                for table in (self.cards, self.categories, self.overall)
            ),
        )

    def compare(self, df: DataFrame) -> DataFrame:
        """Add ``over_card`` and ``over_category``, the log ratio of the amount to each baseline.

        A card or category without its own baseline falls back to the overall baseline.
        """
        overall_baseline = lit(
            next((baseline for (baseline,) in self.overall.read().collect()), None)
        )
        log_ratios = {
            f"over_{dimension}": col("log_amount")
            - coalesce(f"{dimension}_norm", overall_baseline)
            for dimension in ("card", "category")
        }
        with_baselines = df.join(self.categories.read(), "category", "left").join(
            self.cards.read(), "cc_num", "left"
        )
        return with_baselines.withColumns(log_ratios)
