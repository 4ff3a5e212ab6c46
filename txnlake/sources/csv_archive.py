"""CSV exports archived as a table of ``(line_id, file_name, line_text)``.

Each file consists of the non-empty lines for one ``file_name``, ordered by ``line_id``. The first is the header.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    concat,
    explode,
    lit,
    min_by,
    octet_length,
    pmod,
    regexp_extract,
    regexp_replace,
    replace,
    sequence,
    substring_index,
    url_decode,
    url_encode,
    when,
    xxhash64,
)

from txnlake.operators.joins import materialize_lookup
from txnlake.operators.parallelism import spread_for_parsing
from txnlake.settings import MEGABYTE
from txnlake.sources.csv_files import SOURCE_PATH, KnownFiles, split_headers, with_cells
from txnlake.sources.table import Table

PART_BYTES = 32 * MEGABYTE


def _drop_empty_lines(lines: DataFrame) -> DataFrame:
    return lines.filter(col("line_text") != "")


def list_archived_files(lines: DataFrame) -> DataFrame:
    """Return one row per non-empty file, with its ``header``, ``header_id`` and size in ``bytes``."""
    return (
        _drop_empty_lines(lines)
        .groupBy("file_name")
        .agg(
            F.min("line_id").alias("header_id"),
            min_by("line_text", "line_id").alias("header"),
            F.sum(octet_length("line_text")).alias("bytes"),
        )
    )


def parse_archived_headers(lines: DataFrame) -> tuple[DataFrame, int]:
    """Return each file's ``(file_name, header_id, names)``, and the maximum column count."""
    return split_headers(list_archived_files(lines).drop("bytes"))


def parse_data_lines(archive: Table, headers: DataFrame, num_columns: int) -> DataFrame:
    """Join each data line to its file's row in ``headers`` and parse the first ``num_columns`` into ``cells``."""
    lines = spread_for_parsing(_drop_empty_lines(archive.read()), archive.size_bytes())
    data_lines = lines.join(materialize_lookup(headers), "file_name").filter(
        "line_id != header_id"
    )
    return with_cells(data_lines, "line_text", num_columns)


def restore_files(
    lines: DataFrame, output_dir: str, part_bytes: int = PART_BYTES
) -> KnownFiles:
    """Overwrite ``output_dir`` with the archived exports as CSV, one subdirectory per export, and return the files.

    An export larger than ``part_bytes`` is split into parts that each repeat the header, so no single
    task has to write a huge file.
    """
    files = materialize_lookup(list_archived_files(lines))
    num_parts = ceil(col("bytes") / part_bytes)
    part_ids = when(
        col("line_id") == col("header_id"), sequence(lit(0), num_parts - 1)
    ).otherwise(array(pmod(xxhash64("line_id"), num_parts)))
    (
        _drop_empty_lines(lines)
        .join(files, "file_name")
        .select(
            concat(url_encode("file_name"), lit(".parts")).alias("export"),
            explode(part_ids).alias("part"),
            "line_id",
            _quote_blank_line("line_text"),
        )
        .repartition("export", "part")
        .sortWithinPartitions("export", "part", "line_id")
        .drop("line_id")
        .write.mode("overwrite")
        .options(maxRecordsPerFile=0, partitionOverwriteMode="static")
        .partitionBy("export", "part")
        .text(output_dir)
    )
    # Only the paths are selected, so no file is opened.
    listing = lines.sparkSession.read.load(
        output_dir, "binaryFile", recursiveFileLookup=True
    )
    paths = listing.select(col("_metadata.file_path").alias(SOURCE_PATH))
    restored = paths.withColumn(
        "file_name", export_name(decode_file_uri(col(SOURCE_PATH)))
    ).join(files, "file_name")
    # Strip the byte order mark, as Spark's readers do.
    header = regexp_replace(_quote_blank_line("header"), r"\A\uFEFF", "").alias(
        "header"
    )
    return KnownFiles(output_dir, restored.select(SOURCE_PATH, header))


def _quote_blank_line(line_col: str) -> Column:
    """Quote whitespace-only lines, which CSV readers would otherwise skip."""
    return regexp_replace(line_col, r"\A[\x00-\x20]+\z", '"$0"').alias(line_col)


def decode_file_uri(uri: Column) -> Column:
    """Decode a percent-encoded file URI, preserving literal plus signs."""
    return url_decode(replace(uri, lit("+"), lit("%2B")))


def export_name(path: Column) -> Column:
    """Return a file's export name: the archived name for a restored part, otherwise the base name."""
    dir_pattern = r"/export=([^/]*)\.parts/"
    # Decode twice: Spark escapes the already encoded name again when it creates the partition directory.
    archived_name = url_decode(url_decode(regexp_extract(path, dir_pattern, 1)))
    return when(path.rlike(dir_pattern), archived_name).otherwise(
        substring_index(path, "/", -1)
    )
