"""Debugging jobs that each run a single pipeline step over an entire feed.

Jobs that write output use ``lake_dir``, or a new temporary lake if it is not set.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, inline, lit, struct

from txnlake.functions.measures import is_fraud
from txnlake.functions.payloads import with_payload_fields
from txnlake.operators.dedupe import first_per_key
from txnlake.operators.joins import filter_new_rows
from txnlake.plans import bronze, events
from txnlake.plans.facts import batch_facts, read_batch_facts, read_silver
from txnlake.plans.pipelines import control_totals, run_batch
from txnlake.plans.seeding import land_exports, seed_history_lake, seed_merged_lake
from txnlake.plans.silver import (
    first_arrivals,
    keep_valid_amounts,
    with_event_columns,
    with_holder_age,
)
from txnlake.plans.star import CUSTOMER, MERCHANT, Star, build_date_dimension
from txnlake.reports.star_reports import rank_categories_by_fraud
from txnlake.schemas import FIELDS
from txnlake.session import create_small_dataframe
from txnlake.sources.csv_archive import export_name, decode_file_uri
from txnlake.sources.csv_files import SOURCE_PATH, read_csv, with_inferred_types
from txnlake.sources.feeds import (
    live_table,
    message_table,
    read_history,
    read_live,
    read_messages,
)
from txnlake.sources.lake import Lake
from txnlake.sources.table import Table
from txnlake.streaming.consumer import CONSUMER_STAGES, start_bronze, start_silver
from txnlake.streaming.progress import batch_reports
from txnlake.streaming.replay import (
    consume_live,
    consume_messages,
    replay,
    create_streams_for_feed,
)
from txnlake.streaming.runtime import Streams, start_copy


def _read_raw_exports(
    spark: SparkSession, data_dir: str, lake_dir: str | None
) -> DataFrame:
    return read_csv(spark, land_exports(data_dir, Lake(spark, lake_dir)))


def _read_derived_columns(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    return with_holder_age(with_event_columns(read_history(spark, data_dir))).select(
        "row_id", *columns
    )


def _build_history_star(spark: SparkSession, data_dir: str) -> Star:
    silver_df = read_silver(spark, data_dir)
    return Star.unstored(silver_df, batch_facts(silver_df))


def csv_scan(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Read the CSV exports with raw column names, inferred types and each row's source export name."""
    raw_df = with_inferred_types(_read_raw_exports(spark, data_dir, lake_dir))
    return raw_df.withColumn(
        "_export", export_name(decode_file_uri(col(SOURCE_PATH)))
    ).drop(SOURCE_PATH)


def drop_index_columns(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Read the CSV exports as strings and drop the index columns added by export tools."""
    return bronze.drop_index_columns(_read_raw_exports(spark, data_dir, lake_dir)).drop(
        SOURCE_PATH
    )


def sanitize_column_names(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Read the CSV exports as strings, with column names sanitized for bronze."""
    return bronze.sanitize_column_names(drop_index_columns(spark, data_dir, lake_dir))


def describe_schema(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """List the bronze columns loaded from the CSV exports, with their types and non-null counts."""
    typed_df = bronze.to_bronze(_read_raw_exports(spark, data_dir, lake_dir)).drop(
        SOURCE_PATH
    )
    positional_df = typed_df.toDF(
        *(f"column_{index}" for index in range(len(typed_df.columns)))
    )
    column_stats = (
        struct(
            lit(index + 1).alias("position"),
            lit(name).alias("name"),
            lit(dtype).alias("type"),
            count(f"column_{index}").alias("filled_rows"),
        )
        for index, (name, dtype) in enumerate(typed_df.dtypes)
    )
    return positional_df.agg(array(*column_stats).alias("columns")).select(
        inline("columns")
    )


def table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the history by path, using the schema stored in its Parquet files."""
    return Table(spark, f"{data_dir}/card_history.parquet").read()


def table_overwrite(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Overwrite the bronze table with the typed history and read it back."""
    lake = Lake(spark, lake_dir)
    lake.bronze.overwrite(read_history(spark, data_dir))
    return lake.bronze.read()


def parse_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw and parsed timestamp of each history row."""
    return _read_derived_columns(spark, data_dir, "trans_date_trans_time", "trans_ts")


def parse_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parsed date of birth of each history row."""
    return _read_derived_columns(spark, data_dir, "dob")


def transaction_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the UTC transaction date of each history row."""
    return _read_derived_columns(spark, data_dir, "trans_ts", "trans_date")


def transaction_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the UTC transaction hour of each history row."""
    return _read_derived_columns(spark, data_dir, "trans_ts", "trans_hour")


def customer_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cardholder's age on the transaction date of each history row."""
    return _read_derived_columns(spark, data_dir, "dob", "trans_date", "customer_age")


def full_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cardholder's full name for each history row."""
    return _read_derived_columns(spark, data_dir, "first", "last", "full_name")


def project_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the 22 fields that the live feed shares with the history."""
    return read_live(spark, data_dir).select(*FIELDS)


def dedupe_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the history before amount validation, keeping the first row per transaction."""
    return first_per_key(read_history(spark, data_dir), ["trans_num"], ["row_id"])


def filter_valid_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history rows with a positive amount, including duplicates."""
    return keep_valid_amounts(read_history(spark, data_dir))


def filter_fraud(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the historical facts labelled as fraud."""
    return read_batch_facts(spark, data_dir).filter(is_fraud())


def distinct_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct transaction dates in the cleaned history."""
    return build_date_dimension(read_silver(spark, data_dir)).select("trans_date")


def date_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dimension key of each date in the live feed."""
    return build_date_dimension(with_event_columns(read_live(spark, data_dir))).select(
        "trans_date", "date_key"
    )


def date_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the year, month and day of each date in the live feed."""
    return build_date_dimension(with_event_columns(read_live(spark, data_dir))).select(
        "trans_date", "year", "month", "day"
    )


def weekday_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weekday name of each date in the live feed."""
    return build_date_dimension(with_event_columns(read_live(spark, data_dir))).select(
        "trans_date", "day_of_week"
    )


def surrogate_keys(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Assign surrogate keys to historical cards, then to new cards in the live feed, and return the full mapping."""
    lake = Lake(spark, lake_dir)
    CUSTOMER.rebuild(read_silver(spark, data_dir), lake)
    CUSTOMER.extend(first_arrivals(read_live(spark, data_dir)), lake)
    return lake.customers.read().select("cc_num", "customer_key")


def _look_up_merchant_keys(
    spark: SparkSession, data_dir: str, lake_dir: str | None, how: str
) -> DataFrame:
    lake = Lake(spark, lake_dir)
    MERCHANT.rebuild(read_silver(spark, data_dir), lake)
    return MERCHANT.look_up(read_live(spark, data_dir), lake, how).select(
        "arrival_id", "merchant", "merchant_key"
    )


def key_lookup_inner(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Look up merchant keys for live rows with an inner join, dropping unmatched rows."""
    return _look_up_merchant_keys(spark, data_dir, lake_dir, "inner")


def key_lookup_left(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Look up merchant keys for live rows with a left join, keeping unmatched rows as the merge does."""
    return _look_up_merchant_keys(spark, data_dir, lake_dir, "left")


def fact_transaction(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Load the history and return the resulting fact table."""
    return seed_history_lake(spark, data_dir, lake_dir).facts.read()


def batch_pipeline(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Run the batch pipeline on the CSV exports and return the resulting fact table."""
    lake = Lake(spark, lake_dir)
    run_batch(land_exports(data_dir, lake), lake)
    return lake.facts.read()


def fact_merchant_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join historical facts to the merchant dimension to get the merchant and category used in reports."""
    star = _build_history_star(spark, data_dir)
    return star.facts.join(star.merchants, "merchant_key").select(
        "trans_num", "merchant", "category", "is_fraud"
    )


def sort_by_measure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank categories by descending fraud count, before any live data is merged."""
    return rank_categories_by_fraud(_build_history_star(spark, data_dir))


def new_rows_anti_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the live rows that a merge would insert."""
    deduped_df = first_arrivals(read_live(spark, data_dir)).select(
        "arrival_id", "trans_num"
    )
    return filter_new_rows(
        deduped_df, read_batch_facts(spark, data_dir), "trans_num", bulk=True
    )


def merge_insert_only(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Return the fact table after merging the live feed."""
    return seed_merged_lake(spark, data_dir, lake_dir).facts.read()


def layer_row_counts(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Return the row count of each gold table after loading and merging."""
    return control_totals(seed_merged_lake(spark, data_dir, lake_dir).gold()).select(
        "table_name", "row_count"
    )


def chronological_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the replay sequence number of each history row."""
    return events.with_replay_sequence(
        read_history(spark, data_dir).select("row_id", "unix_time", "trans_num")
    )


def event_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the event count and time range of each batch that replaying the history would publish."""
    return (
        events.with_batch_number(chronological_order(spark, data_dir))
        .groupBy("batch_no")
        .agg(
            count("*").alias("event_count"),
            F.min("unix_time").alias("first_unix_time"),
            F.max("unix_time").alias("last_unix_time"),
        )
    )


def json_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each history row to its JSON message body."""
    return events.with_json_body(read_history(spark, data_dir)).select("row_id", "body")


def decode_envelope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each broker message body to a string."""
    return events.decode_messages(read_messages(spark, data_dir))


def json_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each broker message body alongside its parsed payload fields."""
    return with_payload_fields(
        decode_envelope(spark, data_dir).select("arrival_id", "json_text"), "json_text"
    )


def flatten_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the broker messages into streaming bronze rows in a single batch."""
    return events.parse_messages(read_messages(spark, data_dir))


def event_stream_source(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Capture the unmodified messages from a streaming read of the inbox."""
    lake = Lake(spark, lake_dir).fed_by(inbox=message_table(spark, data_dir))
    sink_table = lake.table("steps/received_messages", lake.inbox.schema)
    create_streams_for_feed(lake.inbox, lake).run_available(
        partial(start_copy, "received_messages", lake.inbox, sink_table)
    )
    return sink_table.read()


def table_stream_source(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Capture the unmodified rows from a streaming read of the bronze table as data is appended to it."""
    lake = Lake(spark, lake_dir)
    sink_table = lake.table("steps/received_rows", lake.stream_bronze.schema)
    start_capture = partial(start_copy, "received_rows", lake.stream_bronze, sink_table)
    replay(
        live_table(spark, data_dir),
        "arrival_id",
        lake.stream_bronze,
        lake,
        start_capture,
        min_deliveries=2,
    )
    return sink_table.read()


def stream_append_sink(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Count how many times the bronze stream wrote each message across a restart."""
    lake = Lake(spark, lake_dir)
    replay(
        message_table(spark, data_dir),
        "message_id",
        lake.inbox,
        lake,
        start_bronze,
        min_deliveries=2,
    )
    return (
        lake.stream_bronze.read()
        .groupBy("arrival_id")
        .count()
        .toDF("message_id", "stored_rows")
    )


def stream_dedupe(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Return the arrival ID that the silver stream keeps for each transaction after deduplication."""
    lake = consume_live(
        data_dir, Lake(spark, lake_dir), start_silver, order="arrival_id"
    )
    return lake.stream_silver.read().select("trans_num", "arrival_id")


def stream_chain(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Return the row count at each stage of the streaming pipeline."""
    lake = consume_messages(
        data_dir, Lake(spark, lake_dir), *CONSUMER_STAGES, order="message_id"
    )
    stage_tables = {
        "inbox": lake.inbox,
        "stream_bronze": lake.stream_bronze,
        "stream_silver": lake.stream_silver,
    }
    return control_totals(stage_tables).select("table_name", "row_count")


def stream_available_now(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Run the bronze stream twice as a scheduled job: the first run reads the entire inbox, the second no rows."""
    streams = Streams(
        Lake(spark, lake_dir).fed_by(inbox=message_table(spark, data_dir))
    )
    with batch_reports(spark) as reports:
        runs = [
            (run_no, reports.rows_read(*streams.run_available(start_bronze)))
            for run_no in (1, 2)
        ]
    return create_small_dataframe(spark, runs, "run_no int, rows_read bigint")
