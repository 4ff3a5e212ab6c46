"""Data lake layout: the location of each table under the root directory."""

import secrets
from collections.abc import Callable
from copy import copy

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from txnlake import schemas, settings
from txnlake.session import scratch_dir
from txnlake.sources.files import Location
from txnlake.sources.table import PartitionSpec, Table, partition_by_month


class Lake:
    """The bronze, silver and gold tables for batch and streaming. Omit ``root`` to create a new scratch lake."""

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        self.spark = spark
        self.root = Location(spark, root or scratch_dir(spark)).uri()
        self.is_scratch = not root

        self.bronze = self.table("bronze/transactions")
        self.silver = self.table("silver/transactions", schemas.SILVER)

        self.inbox = self.table("inbox/messages", schemas.MESSAGES)
        self.stream_bronze = self.table(
            "bronze_streaming/transactions", schemas.STREAM_BRONZE
        )
        self.stream_silver = self.table(
            "silver_streaming/transactions", schemas.STREAM_SILVER
        )

        self.customers = self.table("gold/dim_customer", schemas.DIM_CUSTOMER)
        self.merchants = self.table("gold/dim_merchant", schemas.DIM_MERCHANT)
        self.dates = self.table("gold/dim_date", schemas.DIM_DATE)
        self.facts = self.table(
            "gold/fact_transaction", schemas.FACT, partition_by_month("trans_ts")
        )

        # Updated by every load that overwrites the fact table.
        self.last_load = self.note("last_load")

    def fed_by(
        self, *, inbox: Table | None = None, stream_bronze: Table | None = None
    ) -> "Lake":
        """Return a copy of this lake whose streams read from externally managed source tables."""
        lake = copy(self)
        lake.inbox, lake.stream_bronze = (
            inbox or self.inbox,
            stream_bronze or self.stream_bronze,
        )
        return lake

    def path(self, name: str) -> str:
        """Return the full path of ``name`` under the lake root."""
        return f"{self.root}/{name}"

    def table(
        self,
        name: str,
        schema: StructType | None = None,
        partition: PartitionSpec | None = None,
    ) -> Table:
        """Return the table at ``name`` under the lake root."""
        return Table(self.spark, self.path(name), schema, partition)

    def progress_dir(self, stream_name: str) -> str:
        """Return the checkpoint directory of a stream."""
        return self.path(f"progress/{stream_name}")

    def has_progress(self, stream_name: str = "") -> bool:
        """Return whether a checkpoint exists for the named stream, or for any stream if no name is given."""
        return Location(self.spark, self.progress_dir(stream_name)).exists()

    def note(self, name: str) -> Location:
        """Return the location of a small internal metadata file, stored outside the served layers."""
        return Location(self.spark, self.path(f"private/{name}"))

    def settled(self, name: str, default_factory: Callable[[], object]) -> str:
        """Return a metadata value that is initialized on first use and persisted for the lifetime of the lake."""
        metadata_file = self.note(name)
        if not (value := metadata_file.read_text()):
            metadata_file.write_text(value := str(default_factory()))
        return value

    def key_secret(self) -> str:
        """Return the secret that protects card numbers from being recovered from their keys."""
        return self.settled(
            "key_secret",
            lambda: self.spark.conf.get(settings.KEY_SECRET, "")
            or secrets.token_hex(16),
        )

    def gold(self) -> dict[str, Table]:
        """Return the four tables of the star schema, keyed by name."""
        return {
            "fact_transaction": self.facts,
            "dim_customer": self.customers,
            "dim_merchant": self.merchants,
            "dim_date": self.dates,
        }
