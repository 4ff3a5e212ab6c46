"""Row-level lineage from each fact to its source CSV line or broker message."""

from pyspark.sql.functions import array_position, count, count_distinct, get

from txnlake.functions.csv_cells import cast_cell
from txnlake.operators.joins import join_on_values
from txnlake.plans.facts import batch_facts
from txnlake.plans.silver import to_silver
from txnlake.plans.star import store_star
from txnlake.schemas import FIELDS
from txnlake.sources.csv_archive import parse_archived_headers, parse_data_lines
from txnlake.sources.lake import Lake
from txnlake.sources.table import Table

_SOURCE_COLUMNS = ("line_id", "file_name")


class Lineage:
    """Runs a batch load that retains source line metadata in bronze and silver, and builds the fact lineage table.

    Streaming rows need no extra metadata, since ``arrival_id`` is already the message id.
    """

    def __init__(self, lake: Lake) -> None:
        self.lake = lake
        self.bronze = lake.table("bronze/traced_transactions")
        self.silver = lake.table("silver/traced_transactions")
        self.table = lake.table("gold/fact_lineage")

    def load(self, archive: Table) -> None:
        """Rebuild the star schema from archived CSV lines. Among duplicate lines, the first is recorded as the source."""
        lines = parse_data_lines(archive, *parse_archived_headers(archive.read()))
        cells = {
            name: get("cells", array_position("names", name).cast("int") - 1)
            for name in FIELDS
        }
        fields = (
            cast_cell(cell, FIELDS[name]).alias(name) for name, cell in cells.items()
        )
        self.bronze.overwrite(lines.select(*_SOURCE_COLUMNS, *fields))
        self.silver.overwrite(to_silver(self.bronze.read(), carried=_SOURCE_COLUMNS))
        store_star(self.silver.read(), self.lake)

    def trace(self) -> int:
        """Overwrite the lineage table with each fact's source and its number of CSV lines and messages."""
        lake = self.lake
        messages = lake.stream_bronze.read().dropna(subset="trans_num")
        lineage_df = lake.facts.read()
        for lookup_df in (
            batch_facts(self.silver.read()).select("trans_num", *_SOURCE_COLUMNS),
            lake.stream_silver.read().select(
                "trans_num", "arrival_id", "event_enqueued_ts"
            ),
            self.bronze.read().groupBy("trans_num").agg(count("*").alias("lines")),
            messages.groupBy("trans_num").agg(
                count_distinct("arrival_id").alias("messages")
            ),
        ):
            lineage_df = join_on_values(lineage_df, lookup_df, ["trans_num"], "left")
        return self.table.overwrite(
            lineage_df.selectExpr(
                "trans_num",
                "amt",
                "is_fraud",
                "IF(line_id IS NULL, 'stream', 'batch') AS origin",
                "file_name",
                "line_id",
                "IF(line_id IS NULL, arrival_id, NULL) AS message_id",
                "IF(line_id IS NULL, event_enqueued_ts, NULL) AS enqueued_time",
                "zeroifnull(lines) AS csv_copies",
                "zeroifnull(messages) AS message_copies",
            )
        )
