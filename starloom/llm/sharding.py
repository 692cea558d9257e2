"""Shard placement by a permutation-filled lookup table.

Every shard has a preference order over the slots of a table whose size is prime.
Shards take turns; in its turn a shard claims its most preferred slot that is still
free, until the table is full. Each shard gets an equal share of slots (or a share
by weight), and when a shard is added or removed few other slots change hands.

A row's key is hashed to a slot, and the slot names the shard. The table has a fixed
size, so it is broadcast to every task and placing a row takes one lookup, without a
shuffle and whatever the distribution of the keys.

Defined results: equal keys go to one shard, a NULL key is a key of its own, and
repeated rows stay repeated. Other columns pass through untouched.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: A prime of at least a hundred slots for each shard.
SLOTS = 65_537
SHARDS = tuple(f"shard-{n:04d}" for n in range(256))


def _prime(n: int) -> bool:
    return n > 1 and all(n % d for d in range(2, int(n**0.5) + 1))


def lookup_table(shards: dict[str, int] | tuple[str, ...], slots: int = SLOTS) -> list[str]:
    """The shard of every slot. With a dict, a shard of weight w has w turns for
    each turn of a shard of weight 1."""
    weights = dict(shards) if isinstance(shards, dict) else dict.fromkeys(shards, 1)
    if not _prime(slots):
        raise ValueError(f"the number of slots must be prime, not {slots}")
    if not 0 < sum(weights.values()) <= slots or min(weights.values()) < 0:
        raise ValueError("shards need weights of at least 0 and, in all, from 1 to the number of slots")
    place, step = {}, {}
    for name in weights:
        digest = hashlib.sha256(name.encode()).digest()
        place[name] = int.from_bytes(digest[:8], "big") % slots
        step[name] = int.from_bytes(digest[8:16], "big") % (slots - 1) + 1
    table: list[str | None] = [None] * slots
    free = slots
    while True:
        for name in sorted(weights):
            for _ in range(weights[name]):
                while table[place[name]] is not None:
                    place[name] = (place[name] + step[name]) % slots
                table[place[name]] = name
                free -= 1
                if not free:
                    return table


def slot_of(*key: Column, slots: int = SLOTS) -> Column:
    """The slot of a key."""
    return F.pmod(F.xxhash64(*key), F.lit(slots)).cast("int")


def place(rows: DataFrame, key: str, shards: dict[str, int] | tuple[str, ...] = SHARDS, slots: int = SLOTS) -> DataFrame:
    """A column `slot` and a column `shard` for every row, beside a column `row`
    that holds the row itself."""
    table = rows.sparkSession.createDataFrame(list(enumerate(lookup_table(shards, slots))), "slot int, shard string")
    placed = rows.select(F.struct("*").alias("row"), slot_of(F.col(key), slots=slots).alias("slot"))
    return placed.join(F.broadcast(table), "slot").select("slot", "shard", "row")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard of every document, by its id, so that a large source or a large
    group of copies spreads over all shards."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    return place(documents.select("doc_id", "source"), "doc_id").select("row.doc_id", "row.source", "slot", "shard")
