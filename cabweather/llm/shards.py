"""Sharding by virtual slots.

A record's id hashes it into one of ``SLOTS`` slots, for good.  A small map says which shard
holds which slot.  The map is made from the bytes per slot, so shards are near equal in
size, and is edited, as a new version, when shards are added or have grown apart: only
the slots that the edit moves are copied.
"""

from __future__ import annotations

import heapq

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cabweather.llm.tables import documents, stored

SLOTS = 4096
SHARDS = 16
MAP = "version int, virtual_slot int, shard int"


def virtual_slot(id_col: str = "doc_id", slots: int = SLOTS) -> Column:
    return F.pmod(F.xxhash64(id_col), F.lit(slots)).cast("int")


def first_map(slot_bytes: dict[int, int], shards: int) -> dict[int, int]:
    """Slots from the largest down, each to the shard that is smallest so far."""
    load = [(0, s) for s in range(shards)]
    placed = {}
    for slot in sorted(slot_bytes, key=lambda s: (-slot_bytes[s], s)):
        size, shard = load[0]
        placed[slot] = shard
        heapq.heapreplace(load, (size + slot_bytes[slot], shard))
    return placed


def edited_map(current: dict[int, int], slot_bytes: dict[int, int], shards: int) -> dict[int, int]:
    """``current`` with slots moved from the largest to the smallest shard while that evens them out."""
    placed = {s: current.get(s, 0) for s in slot_bytes}
    held: list[list[int]] = [[] for _ in range(shards)]
    for slot, shard in placed.items():
        held[shard].append(slot)
    load = [sum(slot_bytes[s] for s in slots) for slots in held]
    while True:
        big, small = max(range(shards), key=load.__getitem__), min(range(shards), key=load.__getitem__)
        gap = load[big] - load[small]
        fits = [s for s in held[big] if 0 < slot_bytes[s] < gap]
        if not fits:
            return placed
        slot = min(fits, key=lambda s: (abs(gap - 2 * slot_bytes[s]), s))
        held[big].remove(slot)
        held[small].append(slot)
        load[big] -= slot_bytes[slot]
        load[small] += slot_bytes[slot]
        placed[slot] = small


def bytes_per_slot(rows: DataFrame, slots: int = SLOTS) -> dict[int, int]:
    """Bytes in every slot, empty ones included; at most ``slots`` numbers reach the driver."""
    sums = rows.groupBy("virtual_slot").agg(F.sum("size")).collect()
    return dict.fromkeys(range(slots), 0) | {slot: size for slot, size in sums}


def map_table(spark: SparkSession, placed: dict[int, int], version: int) -> DataFrame:
    """A version of the map as a table, to be appended to the earlier ones."""
    return spark.createDataFrame([(version, slot, shard) for slot, shard in sorted(placed.items())], MAP)


def latest_map(maps: DataFrame) -> dict[int, int]:
    version = maps.agg(F.max("version")).first()[0]
    return {r.virtual_slot: r.shard for r in maps.where(F.col("version") == version).collect()}


def number_rows(rows: DataFrame, slot_map: DataFrame) -> DataFrame:
    """``rows`` with ``shard`` and ``slot``, the place in the shard, from 0 without gaps.

    A shard's virtual slots follow each other, and rows follow their ids within one.
    """
    counts = rows.groupBy("virtual_slot").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("shard").orderBy("virtual_slot").rowsBetween(Window.unboundedPreceding, -1)
    places = (slot_map.join(counts, "virtual_slot")
              .select("virtual_slot", "shard", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("_before")))
    within = F.row_number().over(Window.partitionBy("virtual_slot").orderBy("doc_id", "size", "text_crc32"))
    return (rows.withColumn("_within", within).join(F.broadcast(places), "virtual_slot")
            .withColumn("slot", (F.col("_before") + F.col("_within") - 1).cast("long")).drop("_before", "_within"))


def shard_documents(docs: DataFrame, shards: int = SHARDS) -> tuple[DataFrame, DataFrame]:
    """(rows with their shard, version 1 of the map).  NULL counts as an empty text.

    Rows that share an id share a slot.  Columns other than ``doc_id`` and ``text`` are ignored.
    """
    rows = stored(docs.select("doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
                              F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
                              virtual_slot().alias("virtual_slot")), "shard-rows")
    slot_map = map_table(docs.sparkSession, first_map(bytes_per_slot(rows), shards), 1)
    return number_rows(rows, slot_map), slot_map


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its shard and its place there; shards are near equal in bytes."""
    rows, _ = shard_documents(documents(spark, data_dir))
    return rows.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                       F.lit(None).cast("int").alias("grown_shard"), "virtual_slot")
