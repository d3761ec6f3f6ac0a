"""Sharding by fixed virtual slots and a stored, versioned map from slots to shards."""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from rowsmith.llm.tables import written

# Fixed for the life of a data set: a record never changes its slot.
SLOTS = 4096
MAP_SCHEMA = "version int, virtual_slot int, shard int, slot_rows long, slot_bytes long, rows_before long"


def virtual_slot(id_col: str, slots: int = SLOTS):
    return F.pmod(F.xxhash64(F.col(id_col).cast("string")), F.lit(slots)).cast("int")


def assign_slots(sizes: dict[int, int], shards: int, current: dict[int, int] | None = None) -> dict[int, int]:
    """A shard for each slot, with nearly equal bytes.

    Without a current map, the largest slots are placed first, each on the emptiest shard.
    With one, slots move only from the fullest to the emptiest shard, and only while that
    narrows the gap; slots of shards that no longer exist are placed anew.
    """
    order = sorted(sizes, key=lambda s: (-sizes[s], s))
    placed = {s: k for s, k in (current or {}).items() if s in sizes and k < shards}
    loads = [0] * shards
    for slot, shard in placed.items():
        loads[shard] += sizes[slot]
    heap = [(load, k) for k, load in enumerate(loads)]
    heapq.heapify(heap)
    for slot in order:
        if slot not in placed:
            load, shard = heapq.heappop(heap)
            placed[slot] = shard
            loads[shard] = load + sizes[slot]
            heapq.heappush(heap, (loads[shard], shard))
    while current:
        full, empty = max(range(shards), key=loads.__getitem__), min(range(shards), key=loads.__getitem__)
        gap = loads[full] - loads[empty]
        fitting = [s for s in order if placed[s] == full and 0 < sizes[s] < gap]
        if not fitting:
            break
        slot = min(fitting, key=lambda s: (abs(gap / 2 - sizes[s]), s))
        placed[slot] = empty
        loads[full] -= sizes[slot]
        loads[empty] += sizes[slot]
    return placed


def slot_map(records: DataFrame, shards: int, previous: DataFrame | None = None) -> DataFrame:
    """The next version of the slot-to-shard map, written as a table.

    `records` has virtual_slot and size. The map has a row for each slot in use, at most the
    fixed number of slots; rows_before counts the rows of the shard's earlier slots.
    """
    used = records.groupBy("virtual_slot").agg(F.count("*").alias("n"), F.sum("size").alias("bytes")).collect()
    old = previous.collect() if previous is not None else []
    placed = assign_slots({r["virtual_slot"]: r["bytes"] for r in used}, shards, {r["virtual_slot"]: r["shard"] for r in old})
    version = max((r["version"] for r in old), default=0) + 1
    before, rows = [0] * shards, []
    for r in sorted(used):
        shard = placed[r["virtual_slot"]]
        rows.append((version, r["virtual_slot"], shard, r["n"], r["bytes"], before[shard]))
        before[shard] += r["n"]
    return written(records.sparkSession.createDataFrame(rows, MAP_SCHEMA).coalesce(1), "slot-map")


def shard_documents(docs: DataFrame, shards: int = 16, id_col: str = "doc_id", text_col: str = "text", previous: DataFrame | None = None) -> DataFrame:
    """Put every document into one of `shards` shards of nearly equal size.

    Returns the id column, size (UTF-8 bytes of the text plus one; a null text has none),
    text_crc32 (of the UTF-8 text), virtual_slot, map_version, shard and slot (the document's
    place in its shard, gapless from 0). Give the map of an earlier run as `previous` to move
    as few slots as balance needs.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    records = docs.select(
        F.col(id_col).alias("id"),
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        virtual_slot(id_col).alias("virtual_slot"),
    )
    placed = F.broadcast(slot_map(records, shards, previous))  # a row for each slot at most
    place = F.row_number().over(Window.partitionBy("virtual_slot").orderBy("id", "text_crc32"))
    return records.withColumn("place", place).join(placed, "virtual_slot").select(
        F.col("id").alias(id_col), "size", "text_crc32", "shard", (F.col("rows_before") + F.col("place") - 1).alias("slot"),
        "virtual_slot", F.col("version").alias("map_version"),
    )
