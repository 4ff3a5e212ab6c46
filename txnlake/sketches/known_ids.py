"""A Bloom filter of historical transaction ids, stored as a table so that it can scale beyond one machine."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from txnlake.operators.bloom import build_bloom_filter, might_contain
from txnlake.schemas import BIGINT, schema
from txnlake.sources.lake import Lake

# Five ids per word give a false positive rate of about 0.8%.
IDS_PER_WORD = 5
MIN_WORDS = 1024


class KnownIdsFilter:
    """A persisted Bloom filter. It has no false negatives and uses about 3 bytes per history row."""

    def __init__(self, lake: Lake) -> None:
        self.words = lake.table(
            "summaries/known_ids",
            schema(word_no=BIGINT, bits=BIGINT, word_count=BIGINT),
        )

    def store(self, history: DataFrame) -> None:
        """Overwrite the stored filter with one built from the ids in ``history``."""
        word_count = max(MIN_WORDS, history.count() // IDS_PER_WORD)
        words = build_bloom_filter(history, ["trans_num"], word_count)
        self.words.overwrite(
            words.withColumn("word_count", lit(word_count).cast("bigint"))
        )

    def screen(self, df: DataFrame) -> DataFrame:
        """Add ``maybe_known``; false means that the row's ``trans_num`` is definitely new."""
        words = self.words.read()
        first_row = words.first()
        probed = df.join(
            words,
            might_contain(
                ["trans_num"], first_row.word_count if first_row else MIN_WORDS
            ),
            "left",
        )
        return probed.select(*df.columns, col("bits").isNotNull().alias("maybe_known"))
