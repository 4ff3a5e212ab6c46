"""Library settings, read from the Spark configuration."""

from typing import NamedTuple

from pyspark.sql import SparkSession

MEGABYTE = 1024 * 1024


class Setting(NamedTuple):
    """An integer setting whose default can be overridden in the session configuration."""

    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        """Return the session's configured value, or the default if unset."""
        return int(spark.conf.get(self.key, str(self.default)))


# Maximum measured size of a lookup table to broadcast.
MAX_BROADCAST_BYTES = Setting("spark.txnlake.maxBroadcastBytes", 128 * MEGABYTE)

# Row count at which an ordered group is split into slices instead of being scanned by a single task.
MAX_GROUP_ROWS = Setting("spark.txnlake.maxGroupRows", 50_000)

# Bytes of a stored feed that a stream reads per micro-batch, for each task in a stage.
BATCH_BYTES_PER_TASK = Setting("spark.txnlake.batchBytesPerTask", 256 * MEGABYTE)

# Target file size for compaction.
FILE_BYTES = Setting("spark.txnlake.fileBytes", 128 * MEGABYTE)

# Number of bucket directories in a new card totals table. A batch rewrites the buckets containing its cards.
CARD_BUCKETS = Setting("spark.txnlake.cardBuckets", 8)

# Secret from which a new lake derives its customer keys. If unset, each lake generates a random one.
KEY_SECRET = "spark.txnlake.keySecret"


def parquet_codec(spark: SparkSession) -> str:
    """Return the table compression codec, or zstd if unset: Spark's default, Snappy, does not compress hex ids."""
    return spark.conf.get("spark.sql.parquet.compression.codec", None) or "zstd"
