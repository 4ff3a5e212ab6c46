"""Enrichment of live events with historical card and merchant profiles."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, count, count_if, try_divide, zeroifnull
from pyspark.sql.streaming import StreamingQuery

from txnlake.functions.measures import is_fraud
from txnlake.schemas import BIGINT, DOUBLE, TEXT, schema
from txnlake.session import materialize, run_concurrently
from txnlake.sources.lake import Lake
from txnlake.streaming.runtime import Streams


class Enrichment:
    """Historical profile tables and the streaming query that joins them to each event."""

    def __init__(self, lake: Lake) -> None:
        self.lake = lake
        self.cards = lake.table(
            "profiles/cards",
            schema(cc_num=BIGINT, card_txns=BIGINT, card_mean_amount=DOUBLE),
        )
        self.merchants = lake.table(
            "profiles/merchants",
            schema(merchant=TEXT, merchant_txns=BIGINT, merchant_fraud_rate=DOUBLE),
        )
        self.events = lake.table("live/enriched_events")

    def store_profiles(self, facts_df: DataFrame) -> None:
        """Precompute and write the profiles so that micro-batches do not have to scan the history."""
        charges_df = materialize(
            facts_df.select("cc_num", "merchant", "amt", "is_fraud")
        )
        cards_df = charges_df.groupBy("cc_num").agg(
            count("*").alias("card_txns"), avg("amt").alias("card_mean_amount")
        )
        merchants_df = charges_df.groupBy("merchant").agg(
            count("*").alias("merchant_txns"),
            (count_if(is_fraud()) / count("*")).alias("merchant_fraud_rate"),
        )
        writes = partial(self.cards.overwrite, cards_df), partial(
            self.merchants.overwrite, merchants_df
        )
        run_concurrently(self.lake.spark, *writes)

    def start(self, streams: Streams) -> StreamingQuery:
        """Join each event to its profiles and append the result. Unmatched cards and merchants get a count of 0."""
        enriched_df = (
            streams.read(streams.lake.stream_bronze)
            .join(self.cards.read(), "cc_num", "left")
            .join(self.merchants.read(), "merchant", "left")
            .select(
                "arrival_id",
                "trans_num",
                "amt",
                zeroifnull("card_txns").alias("card_txns"),
                "card_mean_amount",
                try_divide("amt", "card_mean_amount").alias("amount_ratio"),
                zeroifnull("merchant_txns").alias("merchant_txns"),
                "merchant_fraud_rate",
            )
        )
        return streams.append("enriched_events", enriched_df, self.events)
