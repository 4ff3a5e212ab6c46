"""Schema evolution for the bronze stream: pick up added or renamed payload keys across a restart."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, exists, expr, lit, when
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from txnlake.functions.payloads import (
    object_value_sql,
    extract_raw_values,
    string_value_sql,
    cast_value_sql,
    with_payload_fields,
)
from txnlake.plans.events import decode_messages
from txnlake.schemas import FIELDS, INT, STREAM_BRONZE, TEXT, schema
from txnlake.sources.lake import Lake
from txnlake.sources.table import Table
from txnlake.streaming.runtime import Streams


@dataclass(frozen=True)
class PayloadVersion:
    """A version of the message payload schema.

    ``added`` maps new string columns to their JSON key paths, starting at the top level. ``renamed`` maps fields to
    the fallback key that is read when the original is absent. The stream is stateless, so each version resumes from
    the previous version's checkpoint, and existing rows read as null in the new columns.
    """

    number: int = 1
    added: Mapping[str, Sequence[str]] = field(default_factory=dict)
    renamed: Mapping[str, str] = field(default_factory=dict)

    def table(self, lake: Lake) -> Table:
        """Return the streaming bronze table with this version's schema."""
        extra_fields = schema(schema_version=INT, **dict.fromkeys(self.added, TEXT))
        return replace(
            lake.stream_bronze, schema=StructType([*STREAM_BRONZE, *extra_fields])
        )

    def start_bronze(self, streams: Streams) -> StreamingQuery:
        """Start the bronze stream with this schema version."""
        table = self.table(streams.lake)
        return streams.append(
            "bronze",
            self.parse(streams.read_inbox()).select(*table.schema.names),
            table,
        )

    def parse(self, messages: DataFrame) -> DataFrame:
        """Parse messages into the 22 base fields and the added columns."""
        json_text = col("json_text")
        new_keys = [*self.renamed.values(), *(path[0] for path in self.added.values())]
        decoded_df = decode_messages(messages).withColumn(
            "schema_version", lit(self.number)
        )
        df = with_payload_fields(decoded_df, "json_text")
        if not new_keys:
            return df
        # Pre-filter: a payload can only have a key if it contains the literal name or an escape sequence.
        may_contain_key = exists(
            lit([*new_keys, "\\"]), lambda key: json_text.contains(key)
        )
        keys = list(dict.fromkeys([*self.renamed, *new_keys]))
        df = df.withColumn(
            "_top", when(may_contain_key, extract_raw_values(json_text, keys))
        )
        for name, key in self.renamed.items():
            df = df.withColumn(
                "_value", when(col("_top")[name].isNull(), col("_top")[key])
            )
            df = df.withColumn(
                name, coalesce(name, expr(cast_value_sql("_value", FIELDS[name])))
            )
        for name, (top_level_key, *nested_keys) in self.added.items():
            df = df.withColumn("_value", col("_top")[top_level_key])
            for key in nested_keys:
                df = df.withColumn(
                    "_value",
                    extract_raw_values(expr(object_value_sql("_value")), [key])[key],
                )
            df = df.withColumn(name, expr(string_value_sql("_value")))
        return df.drop("_top", "_value")
