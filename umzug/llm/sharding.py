"""Stable placement of documents on shards through a permutation-filled lookup table.

Every shard has its own order of preference over the slots of a table of
prime size.  The shards take turns, each claiming its most preferred slot
that is still free, until the table is full.  A document's slot is its key's
hash modulo the table size.  Shards hold equally many slots, give or take
one, and adding or removing a shard moves few documents between the others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from umzug.sources.tables import read_table

#: Prime; the lookup table has so many rows whatever the size of the data.
TABLE_SIZE = 65_537
SHARDS = 64


def _hash(text: str, seed: int) -> int:
    """FNV-1a, so that the table is the same in every process."""
    h = 0xCBF29CE484222325 ^ seed
    for byte in text.encode():
        h = (h ^ byte) * 0x100000001B3 % (1 << 64)
    return h ^ (h >> 32)


def lookup_table(shards: list[str], size: int = TABLE_SIZE) -> list[int]:
    """Number of the shard (its place in ``shards``) that owns each slot."""
    if not 0 < len(shards) <= size:
        raise ValueError(f"between 1 and {size} shards fit the table")
    if len(set(shards)) < len(shards):
        raise ValueError("shard names repeat")
    if any(size % d == 0 for d in range(2, int(size ** 0.5) + 1)):
        raise ValueError("the table size must be prime, or preference orders miss slots")
    wanted = [_hash(s, 1) % size for s in shards]
    steps = [_hash(s, 2) % (size - 1) + 1 for s in shards]
    owners, free = [-1] * size, size
    while True:
        for shard, step in enumerate(steps):
            slot = wanted[shard]
            while owners[slot] >= 0:
                slot = (slot + step) % size
            owners[slot] = shard
            wanted[shard] = (slot + step) % size
            free -= 1
            if not free:
                return owners


def with_shards(rows: DataFrame, key: str, shards: list[str], size: int = TABLE_SIZE) -> DataFrame:
    """Add ``slot`` and ``shard`` (a name from ``shards``) to every row.

    Rows with equal keys share a shard.  Rows whose key is NULL belong
    nowhere and are spread evenly.  Columns named slot or shard are replaced.
    """
    owners = ",".join(map(str, lookup_table(shards, size)))
    names = F.split(F.lit("\n".join(shards)), "\n")
    table = (rows.sparkSession.range(1).select(F.posexplode(F.split(F.lit(owners), ",")).alias("_slot", "_owner"))
             .select("_slot", F.get(names, F.col("_owner").cast("int")).alias("_shard")))
    hashed = F.when(F.col(key).isNull(), F.xxhash64(F.monotonically_increasing_id())).otherwise(F.xxhash64(key))
    kept = [c for c in rows.columns if c.lower() not in ("slot", "shard")]
    return (rows.withColumn("_slot", F.pmod(hashed, F.lit(size)).cast("int"))
            .join(F.broadcast(table), "_slot")
            .select(*kept, F.col("_slot").alias("slot"), F.col("_shard").alias("shard")))


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Place every document on one of 64 shards: doc_id, slot, shard."""
    docs = read_table(spark, folder, "documents").select("doc_id")
    return with_shards(docs, "doc_id", [f"shard-{n:03d}" for n in range(SHARDS)])
