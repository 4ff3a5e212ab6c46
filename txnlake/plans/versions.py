"""Type 2 slowly changing dimension (SCD) for the cardholder's address and job."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from txnlake.operators.as_of import join_as_of
from txnlake.operators.ordered import next_row, previous_row, scan_groups, sum_before
from txnlake.plans.silver import with_trans_ts
from txnlake.sources.lake import Lake

PROFILE_COLUMNS = ("street", "city", "state", "zip", "job")


def build_profile_versions(transactions: DataFrame) -> DataFrame:
    """Return one row per card and profile version. The current version has a null ``valid_to``.

    Rows with an incomplete profile or invalid timestamp are not evidence of a change and are ignored.
    Timestamp ties resolve to the smallest profile, so duplicates and arrival order do not affect the result.
    """
    profiles = (
        with_trans_ts(transactions)
        .dropna(subset=["cc_num", "trans_ts", *PROFILE_COLUMNS])
        .groupBy("cc_num", "trans_ts")
        .agg(F.min(struct(*PROFILE_COLUMNS)).alias("profile"))
    )
    changes = (
        scan_groups(profiles, ["cc_num"], ["trans_ts"], before=previous_row("profile"))
        .filter("profile IS DISTINCT FROM before.profile")
        .drop("before")
    )
    versions = scan_groups(
        changes,
        ["cc_num"],
        ["trans_ts"],
        older=sum_before(lit(1)),
        after=next_row("trans_ts"),
    )
    return versions.select(
        "cc_num",
        (col("older") + 1).cast("int").alias("version_no"),
        "profile.*",
        col("trans_ts").alias("valid_from"),
        col("after.trans_ts").alias("valid_to"),
        col("after").isNull().alias("is_current"),
    )


def store_versions(transactions: DataFrame, lake: Lake) -> DataFrame:
    """Overwrite the versioned customer dimension and return the stored rows."""
    table = lake.table("gold/dim_customer_versions")
    table.overwrite(build_profile_versions(transactions))
    return table.read()


def with_profile_as_of(facts: DataFrame, versions: DataFrame) -> DataFrame:
    """Add the cardholder's ``version_no``, ``state`` and ``job`` as of each transaction's timestamp."""
    return join_as_of(
        facts.select("trans_num", "cc_num", "trans_ts", "amt", "is_fraud"),
        versions.select("cc_num", "valid_from", "version_no", "state", "job"),
        key="cc_num",
        time="trans_ts",
        valid_from="valid_from",
        unique_id="trans_num",
    )
