"""Predefined jobs for a data directory with the Parquet tables ``documents``, ``labels`` and ``embeddings``."""

from importlib import resources

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, crc32, size

from txnlake.llm.importance import classify_quality
from txnlake.llm.line_runs import delete_repeated_runs
from txnlake.llm.lsh_forest import find_near_duplicate_groups
from txnlake.llm.packing import pack_documents
from txnlake.llm.piece_model import load_piece_model
from txnlake.llm.pieces import decode_pieces, encode_pieces
from txnlake.llm.pivot_search import top_k_search
from txnlake.llm.secret_scan import (
    get_frequent_words,
    mask_secrets,
    train_baseline_model,
)
from txnlake.llm.sharding import shard_documents
from txnlake.llm.token_ids import tokenizer_path
from txnlake.llm.vector_dedup import find_near_duplicate_vectors
from txnlake.session import scratch_dir
from txnlake.sources.files import literal_path

PIECE_MODEL = "piece_bpe_32k.model"
PACKING_TOKENIZER = "byte_bpe_50k.json"

# Brute-force DuckDB reference queries for three of the jobs.
_SQL = resources.files(__package__) / "sql"
COSINE_GROUPS_SQL = (_SQL / "cosine_groups.sql").read_text()
HIGHEST_INNER_PRODUCTS_SQL = (_SQL / "highest_inner_products.sql").read_text()
SHINGLE_GROUPS_SQL = (_SQL / "shingle_groups.sql").read_text()


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(literal_path(f"{data_dir}/{name}.parquet"))


def sentence_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document into SentencePiece ids and decode them back to text."""
    model = load_piece_model(tokenizer_path(PIECE_MODEL))
    encoded = encode_pieces(read_table(spark, data_dir, "documents"), model)
    return encoded.withColumns(
        {"n_pieces": array_size("ids"), "decoded": decode_pieces("ids", model)}
    )


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mask the credentials in every document and report their locations."""
    docs = read_table(spark, data_dir, "documents")
    masked = mask_secrets(
        docs, train_baseline_model(spark, get_frequent_words(docs)), path="source"
    )
    return masked.select(
        "doc_id", size("secrets").alias("n_secrets"), "secrets", "text"
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate runs of lines across all documents, keeping the first occurrence, and report the deleted ranges."""
    deduplicated = delete_repeated_runs(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    deleted_count_expr = "aggregate(deleted_runs, 0, (n, run) -> n + run.last_line - run.first_line + 1) AS n_deleted_lines"
    return deduplicated.selectExpr("doc_id", deleted_count_expr, "deleted_runs", "text")


def embedding_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group vectors within each label that have a cosine similarity of at least 0.98."""
    return find_near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings"), threshold=0.98
    )


def sharding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 40 shards of roughly equal byte size; ``slot`` is a document's position in its shard."""
    sharded = shard_documents(
        read_table(spark, data_dir, "documents"), scratch_dir(spark), shards=40
    )
    return sharded.selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "position AS slot",
        "CAST(NULL AS int) AS grown_shard",
        "virtual_slot",
        "map_version",
    )


def packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the documents into sequences of up to 2,048 tokens, and list each piece with a checksum of its ids."""
    pieces = pack_documents(
        read_table(spark, data_dir, "documents"), tokenizer_path(PACKING_TOKENIZER)
    )
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "window",
        "step",
    )


def exact_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every vector whose id is divisible by 50, find the top five other vectors by inner product."""
    vectors = read_table(spark, data_dir, "embeddings")
    return top_k_search(vectors.filter("vec_id % 50 = 0"), vectors, k=5, scale=256)


def minhash_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose sets of five-word shingles have a Jaccard similarity of at least 0.85."""
    return find_near_duplicate_groups(
        read_table(spark, data_dir, "documents"), threshold=0.85
    )


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document by its similarity to the positive examples and sample the documents to keep."""
    return classify_quality(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    )


JOBS = (
    quality_classifier,
    line_dedup,
    minhash_dedup,
    embedding_dedup,
    exact_search,
    secret_scan,
    sentence_pieces,
    packing,
    sharding,
)
