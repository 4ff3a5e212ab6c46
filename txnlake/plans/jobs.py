"""Load and merge jobs that read from a data directory.

Each job writes its tables to ``lake_dir``, or to a new temporary lake, and returns the stored results.
"""

from dataclasses import replace
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from txnlake.plans.bronze import load_bronze
from txnlake.plans.consolidation import consolidate_merchants, consolidation_report
from txnlake.plans.daily_totals import DailyTotals
from txnlake.plans.erasure import CardholderErasure
from txnlake.plans.events import publish_events, published_events_table
from txnlake.plans.facts import (
    batch_facts,
    read_batch_facts,
    read_merged_facts,
    read_silver,
)
from txnlake.plans.incremental import IncrementalLoad
from txnlake.plans.lineage import Lineage
from txnlake.plans.merge import (
    insert_facts,
    merge_live,
    merge_stream_silver,
    repair_keys,
    filter_unmerged,
    upsert_live,
)
from txnlake.plans.pipelines import control_totals, load_history, run_batch, run_hybrid
from txnlake.plans.publishing import build_and_publish
from txnlake.plans.seeding import (
    deliver_in_halves,
    land_exports,
    seed_history_lake,
    seed_merged_lake,
    store_all_layers,
)
from txnlake.plans.serving import (
    VIEWS,
    count_view_rows,
    create_views,
    default_database,
    read_served_star,
)
from txnlake.plans.silver import first_arrivals
from txnlake.plans.star import (
    CUSTOMER,
    MERCHANT,
    Star,
    build_date_dimension,
    build_facts_for_known_members,
    select_star_columns,
    store_star,
)
from txnlake.plans.versions import store_versions, with_profile_as_of
from txnlake.reports.star_reports import (
    count_facts_per_member,
    totals_by_category_and_label,
)
from txnlake.schemas import FIELDS
from txnlake.session import (
    materialize,
    materialize_columns,
    run_concurrently,
    create_small_dataframe,
)
from txnlake.sources.feeds import (
    csv_line_table,
    message_table,
    read_all_transactions,
    read_history,
    read_live,
)
from txnlake.sources.lake import Lake
from txnlake.streaming.consumer import CONSUMER_STAGES, backfill_stream_silver
from txnlake.streaming.replay import consume_messages, split_at
from txnlake.streaming.runtime import Streams

# Default arrival-time boundaries for splitting a stored feed into deliveries.
REFRESH_SCHEDULE = (datetime(2024, 3, 16, tzinfo=UTC),)

# Default retention cutoff: a card with no transactions at or after this time is inactive.
RETENTION_CUTOFF = datetime(2024, 3, 1, tzinfo=UTC)


def _materialize_feeds(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Materialize the cleaned history and deduplicated live feed for reuse across star schema builds."""
    feeds = read_silver(spark, data_dir, in_place=True), first_arrivals(
        read_live(spark, data_dir), in_place=True
    )
    return run_concurrently(
        spark, *(partial(materialize_columns, select_star_columns(df)) for df in feeds)
    )


def bronze_ingest(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Ingest CSV exports with differing headers into a typed bronze table, preserving every row."""
    lake = Lake(spark, lake_dir)
    load_bronze(land_exports(data_dir, lake), lake)
    return lake.bronze.read().select(*FIELDS)


def silver_clean(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Deduplicate the history into silver, keeping each transaction's first row if its amount is valid."""
    lake = Lake(spark, lake_dir)
    lake.silver.overwrite(read_silver(spark, data_dir, in_place=True))
    return lake.silver.read()


def dim_customer(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Build the customer dimension: one row per card, with the first-seen cardholder attributes."""
    lake = Lake(spark, lake_dir)
    CUSTOMER.rebuild(read_silver(spark, data_dir), lake)
    return lake.customers.read()


def dim_merchant(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Build the merchant dimension: one row per name, with the first-seen category."""
    lake = Lake(spark, lake_dir)
    MERCHANT.rebuild(read_silver(spark, data_dir), lake)
    return lake.merchants.read()


def dim_date(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Build the date dimension: one row per date that has a transaction."""
    lake = Lake(spark, lake_dir)
    lake.dates.overwrite(build_date_dimension(read_silver(spark, data_dir)))
    return lake.dates.read()


def gold_star_schema(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Build the star schema from the history and return its facts with card and merchant natural keys."""
    return Star.stored(seed_history_lake(spark, data_dir, lake_dir)).with_natural_keys()


def batch_load(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Run the full historical load from CSV files to gold and return each table's control totals."""
    lake = Lake(spark, lake_dir)
    run_batch(land_exports(data_dir, lake), lake)
    return control_totals({"bronze": lake.bronze, "silver": lake.silver} | lake.gold())


def csv_incremental_ingest(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Ingest CSV exports over three scheduled runs and return each file's run number and totals.

    The first half of the files, by name, is delivered before run 1 and the rest before run 2.
    """
    lake = Lake(spark, lake_dir)
    loader = IncrementalLoad(lake.path("landing/deliveries"), lake)
    for run_no in deliver_in_halves(data_dir, loader):
        loader.run(run_no)
    return loader.totals_per_file()


def incremental_batch_load(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Incrementally load each CSV delivery into the star schema and return the control totals."""
    lake = Lake(spark, lake_dir)
    loader = IncrementalLoad(lake.path("landing/deliveries"), lake)
    for run_no in deliver_in_halves(data_dir, loader):
        loader.run(run_no)
        loader.extend_star()
    return control_totals(
        {"bronze": loader.bronze, "silver": lake.silver} | lake.gold()
    )


def event_publish(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Export the history as time-ordered JSON events in batches of 50, for replay through the streaming pipeline."""
    lake = Lake(spark, lake_dir)
    publish_events(read_history(spark, data_dir), lake)
    return (
        published_events_table(lake)
        .read()
        .withColumn("body", col("body").cast("string"))
        .drop("message_id")
    )


def stream_to_gold(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Run an insert-only merge of streaming silver into the historical fact table and return all facts."""
    lake = Lake(spark, lake_dir)
    run_concurrently(
        spark,
        partial(load_history, read_history(spark, data_dir), lake),
        partial(backfill_stream_silver, read_live(spark, data_dir), lake),
    )
    merge_stream_silver(lake)
    return Star.stored(lake).with_natural_keys()


def serving_views(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Expose the star schema as four SQL views, and count their rows before and after a merge."""
    lake = seed_history_lake(spark, data_dir, lake_dir)
    database = create_views(lake)
    counts_before = count_view_rows(spark, database)
    merge_live(read_live(spark, data_dir), lake)
    counts_after = count_view_rows(spark, database)
    counts = [(view, counts_before[view], counts_after[view]) for view in VIEWS]
    return create_small_dataframe(
        spark, counts, "view_name string, rows_before bigint, rows_after bigint"
    )


def hybrid_load(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Load raw batch and streaming input into one star schema and return fact totals by category and label."""
    lake = Lake(spark, lake_dir)
    database = run_hybrid(
        land_exports(data_dir, lake),
        Streams(lake),
        messages=message_table(spark, data_dir),
    )
    star = read_served_star(spark, database)
    return totals_by_category_and_label(
        star, build_facts_for_known_members(batch_facts(lake.silver.read()), lake)
    )


def late_dimensions(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Add late-arriving cards, merchants and dates before merging, and return fact counts per dimension member."""
    lake = seed_history_lake(spark, data_dir, lake_dir)
    star_before = Star.stored(lake)
    merge_live(read_live(spark, data_dir), lake, add_members=True)
    return count_facts_per_member(Star.stored(lake), star_before)


def repair_null_keys(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Backfill null foreign keys left by a merge and return each affected fact's repair flags and natural keys."""
    lake = seed_merged_lake(spark, data_dir, lake_dir)
    repairs = repair_keys(read_live(spark, data_dir), lake)
    star = Star.stored(lake)
    repaired_star = replace(star, facts=star.facts.join(repairs, "trans_num"))
    return repaired_star.with_natural_keys().select(
        *repairs.columns, "cc_num", "merchant"
    )


def fact_upsert(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Upsert the live feed and return every fact with its outcome and previous values."""
    lake = seed_history_lake(spark, data_dir, lake_dir)
    changes = upsert_live(read_live(spark, data_dir), lake)
    return (
        lake.facts.read()
        .join(changes, "trans_num", "left")
        .selectExpr(
            "trans_num",
            "trans_ts",
            "amt",
            "is_fraud",
            "coalesce(outcome, 'kept') AS outcome",
            "IF(outcome IS NULL, amt, previous_amt) AS previous_amt",
            "IF(outcome IS NULL, is_fraud, previous_is_fraud) AS previous_is_fraud",
        )
    )


def reload_and_remerge(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Rebuild gold after a merge, merge again to restore the live facts, and return totals after each step."""
    lake = Lake(spark, lake_dir)
    silver, arrivals = _materialize_feeds(spark, data_dir)
    report = []
    for step_no, step in enumerate(
        ["load", "merge", "merge", "load", "merge"], start=1
    ):
        inserted = None
        if step == "load":
            store_star(silver, lake)
        else:
            inserted = insert_facts(filter_unmerged(arrivals, lake, bulk=True), lake)
        totals = control_totals({"facts": lake.facts}).first()
        report.append(
            (
                step_no,
                step,
                totals.row_count,
                totals.fraud_rows,
                totals.total_amount,
                inserted,
            )
        )
    return create_small_dataframe(
        spark,
        report,
        "step_no int, step_name string, fact_rows bigint, fraud_rows bigint, total_amount double, inserted_rows bigint",
    )


def daily_totals_refresh(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    schedule: tuple[datetime, ...] = REFRESH_SCHEDULE,
) -> DataFrame:
    """Build daily totals per merchant from the history and refresh them after each live delivery.

    Each time in ``schedule`` is a delivery's exclusive upper bound on arrival time. A final delivery contains the rest.
    """
    daily_totals = DailyTotals(Lake(spark, lake_dir))
    daily_totals.rebuild(read_batch_facts(spark, data_dir))
    arrivals = first_arrivals(read_live(spark, data_dir))
    for delivery in split_at(arrivals, "event_enqueued_ts", schedule):
        daily_totals.add(delivery)
    return daily_totals.totals.read()


def customer_versions(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Store each cardholder's address and job history as SCD Type 2 versions."""
    return store_versions(read_all_transactions(spark, data_dir), Lake(spark, lake_dir))


def facts_with_profile(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Enrich each merged fact with the cardholder's point-in-time state and job instead of the first-seen values."""
    return with_profile_as_of(
        read_merged_facts(spark, data_dir), customer_versions(spark, data_dir, lake_dir)
    )


def compact_fact_table(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Compact the small fact table files left by loads and merges, and return file and row counts per month."""
    facts = seed_merged_lake(spark, data_dir, lake_dir).facts
    counts_before = materialize(
        facts.files_per_partition().selectExpr(
            "month_key", "file_count AS files_before"
        )
    )
    facts.compact()
    counts_after = facts.files_per_partition().selectExpr(
        "month_key", "file_count AS files_after", "row_count"
    )
    return counts_before.join(counts_after, "month_key", "full")


def audited_publish(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Stage three candidate star schemas and publish each only if it passes the referential integrity audit.

    The first contains the history, the second adds the live feed, and the third also adds its new dimension members.
    """
    lake = Lake(spark, lake_dir)
    database = database or default_database(lake)
    silver, arrivals = _materialize_feeds(spark, data_dir)
    merged_facts = materialize_columns(
        read_merged_facts(spark, data_dir).select("trans_num", "cc_num", "merchant")
    )

    def build_candidate(candidate_no: int, candidate: Lake) -> None:
        store_star(silver, candidate)
        if candidate_no > 1:
            insert_facts(
                filter_unmerged(arrivals, candidate, bulk=True),
                candidate,
                add_members=candidate_no > 2,
            )

    report = []
    for candidate_no in (1, 2, 3):
        audit = build_and_publish(
            lake, database, partial(build_candidate, candidate_no), merged_facts
        )
        view_counts = count_view_rows(spark, database)
        report.append(
            (candidate_no, *audit, audit.passed, *(view_counts[view] for view in VIEWS))
        )
    count_columns_ddl = ", ".join(
        f"served_{name} bigint" for name in ("facts", "customers", "merchants", "dates")
    )
    return create_small_dataframe(
        spark,
        report,
        f"candidate_no int, fact_rows bigint, unresolved_facts bigint, published boolean, {count_columns_ddl}",
    )


def fact_lineage(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Load raw batch and streaming input, and trace every fact back to its CSV line or broker message."""
    lineage = Lineage(Lake(spark, lake_dir))
    lineage.load(csv_line_table(spark, data_dir))
    merge_stream_silver(
        consume_messages(data_dir, lineage.lake, *CONSUMER_STAGES, order="message_id")
    )
    lineage.trace()
    return lineage.table.read()


def holder_data_erasure(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    cut_off: datetime = RETENTION_CUTOFF,
) -> DataFrame:
    """Erase cardholder data for inactive cards from every layer and return each table's control totals.

    The layers are first loaded from the feeds, unless an earlier call already loaded them.
    """
    lake = Lake(spark, lake_dir)
    if not (load_marker := lake.note("all_layers_stored")).exists():
        store_all_layers(data_dir, lake)
        load_marker.write_text("")
    erasure = CardholderErasure(lake, cut_off)
    erasure.run()
    return erasure.report()


def merchant_consolidation(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Consolidate spelling variants of merchant names and return each variant's fact counts before and after.

    The history is loaded first, unless the lake already has a star schema.
    """
    lake = Lake(spark, lake_dir)
    if not lake.last_load.exists():
        load_history(read_history(spark, data_dir), lake)
    consolidate_merchants(lake)
    return consolidation_report(lake)
