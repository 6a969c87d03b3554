"""Intermediate tables in the shared checkpoint folder."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from umzug.session import checkpoint_dir


def new_folder(spark, name: str) -> str:
    """A path under the shared checkpoint folder that no other run uses."""
    return f"{checkpoint_dir(spark)}/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once and read it back.

    Later steps then start from files that every executor sees, so a lost
    executor costs its running tasks only, and row order, partitioning and
    generated numbers are the same however often the table is read.
    """
    folder = new_folder(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def content_key(*columns: str) -> Column:
    """Ninety-six bits of hash over the given columns, the same for equal rows in every scan.

    It stands in for a row where ids may be NULL or repeat.
    """
    return F.struct(F.xxhash64(*columns).alias("a"), F.hash(*columns).alias("b"))


def bundled(docs: DataFrame, *named: str) -> DataFrame:
    """``doc_id``, ``text`` and the columns ``named``; all others in one struct ``others``.

    An operator can then add columns of any name without meeting one of the table's own.
    """
    named = ("doc_id", "text", *named)
    others = [F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(docs.columns) if c not in named]
    return docs.select(*[c for c in docs.columns if c in named], *[F.struct(*others).alias("others")] * bool(others))


def unbundled(rows: DataFrame, columns: list[str]) -> DataFrame:
    """The ``columns`` that a table had before it was ``bundled``, for the rows that are left."""
    plain = rows.columns
    in_struct = set(rows.schema["others"].dataType.names) if "others" in plain else set()
    return rows.select(*[F.col("others").getField(f"c{i}").alias(c) if f"c{i}" in in_struct else F.col(c)
                         for i, c in enumerate(columns)])


#: Rows of a few dozen bytes that are sent to every executor at most; larger tables are shuffled.
BROADCAST_ROWS = 1_000_000


def small(df: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """Have a written table broadcast if it has no more than ``rows`` rows."""
    return F.broadcast(df) if df.count() <= rows else df
