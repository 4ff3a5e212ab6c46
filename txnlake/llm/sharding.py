"""Hash sharding with a fixed number of virtual slots.

Every record hashes permanently to one of a few thousand slots. A small, versioned shard map assigns each slot to
a shard. Balancing needs only the bytes per slot, and rebalancing updates the map, so only the records in
reassigned slots have to move.

Identical texts share a slot, so duplicates can be found within a shard. A skewed text, whose duplicates would
fill half a shard, is salted with the document id instead.
"""

import heapq
from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    crc32,
    desc,
    lit,
    octet_length,
    pmod,
    when,
    xxhash64,
    zeroifnull,
)

from txnlake.llm.frames import document_key, to_keyed_rows
from txnlake.operators.numbering import with_row_index
from txnlake.session import materialize_with_metrics, create_small_dataframe
from txnlake.sources.files import Location, literal_path

# Size of a record excluding its text.
RECORD_OVERHEAD_BYTES = 16

_SHARD_MAP_SCHEMA = "shards int, shard_of_slot array<int>, spread_texts array<bigint>"


class ShardMap(NamedTuple):
    """One version of the slot-to-shard mapping. ``spread_texts`` holds the hashes of skewed texts salted by id."""

    shards: int
    shard_of_slot: list[int]
    spread_texts: list[int]
    version: int = 1


def shard_documents(
    docs: DataFrame, map_dir: str, shards: int, virtual_slots: int = 8192
) -> DataFrame:
    """Assign documents to shards of nearly equal byte size, and save the shard map in ``map_dir``.

    An existing map keeps its slots, and is rebalanced into a new version if the data or the shard count requires
    it. Returns ``(doc_id, size, text_crc32, virtual_slot, shard, position, map_version)``, where ``position`` is the
    zero-based row index within a shard and the checksum lets a reader verify a record.

    Every row is assigned: a null text has zero bytes and a null checksum, a null id sorts first, and texts are never
    split. Rows with the same id and text are adjacent in one shard. Ties between shards go to the lower shard number.
    Other columns are ignored. Empty input produces no rows and a map with round-robin slot assignment.
    """
    if not 0 < shards <= virtual_slots:
        raise ValueError(
            "There must be at least one shard, and no more shards than slots."
        )
    size = zeroifnull(octet_length("text")).cast("bigint") + RECORD_OVERHEAD_BYTES
    records, metrics = materialize_with_metrics(
        docs.select(
            document_key().alias("key"),
            size.alias("size"),
            crc32("text").alias("text_crc32"),
        ),
        bytes=zeroifnull(F.sum("size")),
    )
    spark = docs.sparkSession
    existing_map = read_shard_map(spark, map_dir)
    if existing_map:
        shard_map = rebalance_shards(
            existing_map, _slot_bytes(records, existing_map), shards
        )
    else:
        skewed_hashes = _find_skewed_texts(records, metrics["bytes"] / shards / 2)
        round_robin_map = ShardMap(
            shards, [slot % shards for slot in range(virtual_slots)], skewed_hashes
        )
        shard_map = _assign_slots(
            round_robin_map, _slot_bytes(records, round_robin_map), range(virtual_slots)
        )
    if shard_map != existing_map:
        _write_shard_map(spark, shard_map, map_dir)

    indexed = with_row_index(
        _assign_shards(records, shard_map), ["shard", "virtual_slot", "key"], "number"
    )
    shard_offsets = indexed.groupBy("shard").agg(F.min("number").alias("first"))
    return indexed.join(broadcast(shard_offsets), "shard").select(
        col("key.id").alias("doc_id"),
        "size",
        "text_crc32",
        "virtual_slot",
        "shard",
        (col("number") - col("first")).alias("position"),
        lit(shard_map.version).alias("map_version"),
    )


def write_shards(docs: DataFrame, shard_map: ShardMap, path: str) -> None:
    """Write full rows to a new directory partitioned by ``shard``, with each partition's files in position order.

    A large shard is written by multiple tasks. An input column named ``shard`` is replaced.
    """
    sort_cols = ["shard", "virtual_slot", "key"]
    sharded = (
        _assign_shards(to_keyed_rows(docs.drop("shard")), shard_map)
        .repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
    )
    sharded.select("row.*", "shard").write.partitionBy("shard").parquet(path)


def rebalance_shards(
    shard_map: ShardMap, slot_bytes: Sequence[int], shards: int, tolerance: float = 0.01
) -> ShardMap:
    """Return the next version of the shard map, or the same map if no rebalancing is needed.

    A shard more than ``tolerance`` above the target size releases slots that fit within its excess bytes. These, and
    the slots of removed shards, are reassigned to the least-loaded shards.
    """
    target_bytes = sum(slot_bytes) / shards
    loads = _shard_bytes(shard_map, slot_bytes, range(len(slot_bytes)))
    excess = [
        (
            load - target_bytes
            if load > target_bytes * (1 + tolerance) or shards != shard_map.shards
            else 0
        )
        for load in loads
    ]
    slots_to_move = []
    for slot in sorted(range(len(slot_bytes)), key=lambda slot: -slot_bytes[slot]):
        shard = shard_map.shard_of_slot[slot]
        if shard >= shards or 0 < slot_bytes[slot] <= excess[shard]:
            excess[shard] -= slot_bytes[slot]
            slots_to_move.append(slot)
    updated_map = _assign_slots(
        shard_map._replace(shards=shards), slot_bytes, slots_to_move
    )
    return (
        shard_map
        if updated_map == shard_map
        else updated_map._replace(version=shard_map.version + 1)
    )


def read_shard_map(
    spark: SparkSession, map_dir: str, version: int | None = None
) -> ShardMap | None:
    """Read a version of the shard map (the latest by default), or return None if it does not exist."""
    if not Location(spark, map_dir).exists():
        return None
    maps = spark.read.schema(f"{_SHARD_MAP_SCHEMA}, version int").parquet(
        literal_path(map_dir)
    )
    row = (
        (maps if version is None else maps.filter(col("version") == version))
        .orderBy(desc("version"))
        .first()
    )
    return ShardMap(*row) if row else None


def _write_shard_map(spark: SparkSession, shard_map: ShardMap, map_dir: str) -> None:
    create_small_dataframe(
        spark, [shard_map], f"{_SHARD_MAP_SCHEMA}, version int"
    ).write.parquet(map_dir, "append", "version")


def _find_skewed_texts(records: DataFrame, max_bytes: float) -> list[int]:
    """Return the hashes of texts whose copies total more than ``max_bytes``.

    The number of collected hashes is bounded by the total bytes divided by ``max_bytes``.
    """
    bytes_by_text = records.groupBy(col("key.content").alias("content")).agg(
        F.sum("size").alias("bytes")
    )
    return sorted(
        row.content for row in bytes_by_text.filter(col("bytes") > max_bytes).collect()
    )


def _virtual_slot(shard_map: ShardMap) -> Column:
    content_hash = col("key.content")
    slot_hash = when(
        content_hash.isin(shard_map.spread_texts), xxhash64("key")
    ).otherwise(content_hash)
    return (
        pmod(slot_hash, lit(len(shard_map.shard_of_slot)))
        .cast("int")
        .alias("virtual_slot")
    )


def _slot_bytes(records: DataFrame, shard_map: ShardMap) -> list[int]:
    bytes_by_slot = dict(
        records.groupBy(_virtual_slot(shard_map)).agg(F.sum("size")).collect()
    )
    return [bytes_by_slot.get(slot, 0) for slot in range(len(shard_map.shard_of_slot))]


def _shard_bytes(
    shard_map: ShardMap, slot_bytes: Sequence[int], slots: Iterable[int]
) -> list[int]:
    loads = [0] * shard_map.shards
    for slot in slots:
        loads[shard_map.shard_of_slot[slot]] += slot_bytes[slot]
    return loads


def _assign_slots(
    shard_map: ShardMap, slot_bytes: Sequence[int], slots_to_move: Sequence[int]
) -> ShardMap:
    """Greedily assign each slot in ``slots_to_move``, largest first, to the least-loaded shard.

    Empty slots are assigned round-robin so that future data is distributed evenly.
    """
    fixed_slots = set(range(len(slot_bytes))).difference(slots_to_move)
    load_heap = sorted(
        (load, shard)
        for shard, load in enumerate(_shard_bytes(shard_map, slot_bytes, fixed_slots))
    )
    shard_of_slot = list(shard_map.shard_of_slot)
    for slot in sorted(slots_to_move, key=lambda slot: -slot_bytes[slot]):
        load, shard = load_heap[0]
        heapq.heapreplace(load_heap, (load + slot_bytes[slot], shard))
        shard_of_slot[slot] = shard if slot_bytes[slot] else slot % shard_map.shards
    return shard_map._replace(shard_of_slot=shard_of_slot)


def _assign_shards(keyed_docs: DataFrame, shard_map: ShardMap) -> DataFrame:
    shard_lookup = create_small_dataframe(
        keyed_docs.sparkSession,
        enumerate(shard_map.shard_of_slot),
        "virtual_slot int, shard int",
    )
    return keyed_docs.select("*", _virtual_slot(shard_map)).join(
        broadcast(shard_lookup), "virtual_slot"
    )
