"""Shards of nearly equal size, by way of fixed virtual slots.

Every record is hashed into one of thousands of slots, once and for all. A
small table says which shard holds each slot. It is made from the bytes in the
slots and stored as a version; rebalancing writes a new version that moves as
few slots as it can, so most records stay where they are.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SLOTS = 8192
#: Bytes that a record takes besides its text.
RECORD_BYTES = 16


def virtual_slot(id_col: str = "doc_id", text_col: str = "text", slots: int = SLOTS) -> Column:
    """The slot of a record. Rows that share an id but not their text are spread."""
    return F.pmod(F.xxhash64(id_col, text_col), F.lit(slots)).cast("int")


def record_size(text_col: str = "text") -> Column:
    return F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long") + RECORD_BYTES


@dataclass(frozen=True)
class SlotMap:
    """Which shard holds each slot. ``version`` counts the edits."""

    shard_of: tuple[int, ...]
    shards: int
    version: int = 1

    @classmethod
    def balanced(cls, slot_bytes: dict[int, int], shards: int, slots: int = SLOTS) -> "SlotMap":
        """Give each slot, the largest first, to the shard with the fewest bytes."""
        loads = [(0, shard) for shard in range(shards)]
        shard_of = [0] * slots
        for slot in sorted(range(slots), key=lambda s: (-slot_bytes.get(s, 0), s)):
            load, shard = heapq.heappop(loads)
            shard_of[slot] = shard
            heapq.heappush(loads, (load + slot_bytes.get(slot, 0), shard))
        return cls(tuple(shard_of), shards)

    def rebalanced(self, slot_bytes: dict[int, int], shards: int) -> "SlotMap":
        """The next version, for as many or more shards: only slots of overfull shards move."""
        shard_of = list(self.shard_of)
        held: list[list[int]] = [[] for _ in range(shards)]
        for slot, shard in enumerate(shard_of):
            held[shard].append(slot)
        loads = [sum(slot_bytes.get(s, 0) for s in slots) for slots in held]
        mean = sum(loads) / shards
        free = [(load, shard) for shard, load in enumerate(loads) if load < mean]
        heapq.heapify(free)
        for shard in sorted(range(shards), key=lambda s: -loads[s]):
            for slot in sorted(held[shard], key=lambda s: -slot_bytes.get(s, 0)):
                size = slot_bytes.get(slot, 0)
                if not free or not size or loads[shard] - size < mean:
                    continue
                load, target = heapq.heappop(free)
                if load + size > mean * 1.01 + size / 2:
                    heapq.heappush(free, (load, target))
                    continue
                shard_of[slot] = target
                loads[shard] -= size
                heapq.heappush(free, (load + size, target))
        return SlotMap(tuple(shard_of), shards, self.version + 1)

    def save(self, spark: SparkSession, path: str) -> None:
        """Store this version beside the earlier ones."""
        rows = [(slot, shard, self.shards) for slot, shard in enumerate(self.shard_of)]
        frame = spark.createDataFrame(rows, "virtual_slot int, shard int, shards int")
        frame.coalesce(1).write.mode("errorifexists").parquet(f"{path}/version={self.version}")

    @classmethod
    def load(cls, spark: SparkSession, path: str, version: int) -> "SlotMap":
        rows = sorted(spark.read.parquet(f"{path}/version={version}").select("virtual_slot", "shard", "shards").collect())
        return cls(tuple(r[1] for r in rows), rows[0][2], version)


def slot_totals(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", slots: int = SLOTS) -> dict[int, tuple[int, int]]:
    """Bytes and rows of each slot that has any; at most ``slots`` rows reach the driver."""
    rows = docs.select(virtual_slot(id_col, text_col, slots).alias("s"), record_size(text_col).alias("n"))
    return {r.s: (r.n, r.rows) for r in rows.groupBy("s").agg(F.sum("n").alias("n"), F.count("*").alias("rows")).collect()}


def assign_shards(
    docs: DataFrame, path: str, shards: int, id_col: str = "doc_id", text_col: str = "text", slots: int = SLOTS
) -> DataFrame:
    """Place every row: id, ``size``, ``text_crc32``, ``virtual_slot``, ``shard`` and ``slot``, its place in the shard.

    The slot map is stored as version 1 below ``path``. Places count from 0
    without gaps. A NULL text has no bytes; rows without an id are placed like
    others. Identical rows share a virtual slot. Other columns are left out.
    """
    spark = docs.sparkSession
    totals = slot_totals(docs, id_col, text_col, slots)
    slot_map = SlotMap.balanced({s: n for s, (n, _) in totals.items()}, shards, slots)
    slot_map.save(spark, path)
    filled, first = [0] * shards, []
    for slot, shard in enumerate(slot_map.shard_of):
        first.append((slot, shard, filled[shard]))
        filled[shard] += totals.get(slot, (0, 0))[1]
    places = spark.createDataFrame(first, "virtual_slot int, shard int, first long")
    rows = docs.select(
        id_col,
        record_size(text_col).alias("size"),
        F.crc32(F.coalesce(F.encode(text_col, "UTF-8"), F.lit(b""))).alias("text_crc32"),
        virtual_slot(id_col, text_col, slots).alias("virtual_slot"),
    )
    # The windows are the slots, so even the largest shard is numbered by many tasks.
    number = F.expr(f"row_number() over (partition by virtual_slot order by `{id_col}`, text_crc32, size)")
    return (
        rows.withColumn("number", number)
        .join(F.broadcast(places), "virtual_slot")
        .select(id_col, "size", "text_crc32", "virtual_slot", "shard", (F.col("first") + F.col("number") - 1).alias("slot"))
    )
