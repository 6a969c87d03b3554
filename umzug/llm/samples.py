"""Choosing labelled documents to learn from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(doc_id: Column) -> Column:
    """Whether a document only serves to measure accuracy: one in five by its id; a NULL id is not."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def labelled_sample(rows: DataFrame, label: str, most: int) -> DataFrame:
    """Around ``most`` rows of every label, or all of them where there are fewer.

    Rows are chosen by a hash of ``doc_id``, so the same ones are taken
    whatever the partitioning.  Only one count per label reaches the driver.
    """
    counts = {r[label]: r["count"] for r in rows.where(F.col(label).isNotNull()).groupBy(label).count().collect()}
    drawn = F.pmod(F.xxhash64(F.col("doc_id"), F.lit("sample")), F.lit(1_000_000))
    wanted = F.lit(False)
    for value, count in counts.items():
        wanted = wanted | ((F.col(label) == F.lit(value)) & (drawn < 1_000_000 * most / count))
    return rows.where(wanted)
