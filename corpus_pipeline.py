"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory, and processes the full output of
the previous stage. All but the last preserve the document schema. See the operators in ``txnlake.llm`` for how
nulls, duplicate rows and other edge cases are handled.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, size, struct, when

from txnlake.llm.importance import filter_by_quality
from txnlake.llm.jobs import PACKING_TOKENIZER, read_table
from txnlake.llm.line_runs import delete_repeated_runs
from txnlake.llm.lsh_forest import drop_near_duplicates
from txnlake.llm.packing import pack_documents
from txnlake.llm.secret_scan import (
    get_frequent_words,
    mask_secrets,
    train_baseline_model,
)
from txnlake.llm.token_ids import tokenizer_path
from txnlake.session import materialize_columns


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier, including those whose text is null or has no words."""
    return filter_by_quality(docs, read_table(spark, sf_dir, "labels"))


def delete_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate runs of lines, keeping the first occurrence. Drop documents that become blank as a result."""
    deduped_df = delete_repeated_runs(_pack_extra_columns(docs))
    is_edited = size("deleted_runs") > 0
    return _restore_columns(
        deduped_df.filter(~is_edited | col("text").rlike(r"\S")), docs, is_edited
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near-duplicates (five-word shingle similarity >= 0.8), keeping the smallest id in each group."""
    return drop_near_duplicates(docs)


def mask_credentials(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask credentials in the text without dropping any rows."""
    masked_df = mask_secrets(
        _pack_extra_columns(docs, "source"),
        train_baseline_model(spark, get_frequent_words(docs)),
        path="source",
    )
    return _restore_columns(masked_df, docs, size("secrets") > 0)


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into training sequences. Return one row per segment, with its token ids and their checksum."""
    return pack_documents(docs, tokenizer_path(PACKING_TOKENIZER)).withColumn(
        "ids_crc32", crc32("ids")
    )


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", delete_repeated_lines),
    ("minhash_dedup", keep_one_of_each_group),
    ("secret_scan", mask_credentials),
    ("packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each output as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_columns(stage(spark, docs, sf_dir))
    return docs


def _pack_extra_columns(docs: DataFrame, *required_columns: str) -> DataFrame:
    """Pack passthrough columns into a struct to avoid name collisions with columns added by an operator."""
    return docs.select(
        "doc_id",
        "text",
        *required_columns,
        struct("*").dropFields("text").alias("others")
    )


def _restore_columns(
    edited_df: DataFrame, docs: DataFrame, is_edited: Column
) -> DataFrame:
    """Restore the columns of ``docs`` with the updated text, recomputing ``n_chars`` (if present) for edited rows."""
    columns = {name: col("others")[name] for name in docs.columns} | {
        "text": col("text")
    }
    if "n_chars" in columns:
        columns["n_chars"] = when(is_edited, length("text")).otherwise(
            columns["n_chars"]
        )
    return edited_df.select(*(column.alias(name) for name, column in columns.items()))
