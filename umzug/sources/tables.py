"""Reading the raw source tables and writing the normalised target tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Raw inputs of the migration, one Parquet table each.
SOURCE_TABLES = ("profile_sheet", "hobby_xml", "user_docs", "photo_uploads", "account_requests")
# Inputs whose rows need regex cleansing, XML parsing or exploding; only
# these are worth dealing out when they arrive in too few splits, since the
# deal also keeps filters from reaching the scan.
CPU_HEAVY = ("profile_sheet", "hobby_xml", "user_docs")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``{folder}/{name}.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def spread(df: DataFrame) -> DataFrame:
    """Deal a scan out to as many partitions as ``umzug.scan.partitions`` says, if it is set.

    A file with one large row group is read by one task, while cleansing and
    parsing are CPU-bound per row.  The setting is for such inputs; it costs a
    shuffle of the raw rows and keeps filters from reaching the scan.
    """
    wanted = df.sparkSession.conf.get("umzug.scan.partitions", None)
    if not wanted:
        return df
    # The always-true partition-id filter is non-deterministic, so the
    # optimizer keeps later filters on cleansed columns above the deal
    # instead of evaluating them in the single scan task.
    return df.repartition(int(wanted)).where(F.spark_partition_id() >= 0)


@dataclass(frozen=True)
class Sources:
    """Lazily read raw source tables of one delivery folder."""

    spark: SparkSession
    folder: str

    def table(self, name: str) -> DataFrame:
        df = read_table(self.spark, self.folder, name)
        return spread(df) if name in CPU_HEAVY else df

    @property
    def profile_sheet(self) -> DataFrame:
        return self.table("profile_sheet")

    @property
    def hobby_xml(self) -> DataFrame:
        return self.table("hobby_xml")

    @property
    def user_docs(self) -> DataFrame:
        return self.table("user_docs")

    @property
    def photo_uploads(self) -> DataFrame:
        return self.table("photo_uploads")

    @property
    def account_requests(self) -> DataFrame:
        return self.table("account_requests")


def write_tables(tables: dict[str, DataFrame], folder: str) -> dict[str, str]:
    """Write each table as Parquet under ``folder``, replacing older output.

    Callers pass a new folder per run: Spark cannot overwrite a table it is
    still reading from.
    """
    paths = {}
    for name, df in tables.items():
        path = f"{folder.rstrip('/')}/{name}"
        df.write.mode("overwrite").parquet(path)
        paths[name] = path
    return paths


def write_jdbc(tables: dict[str, DataFrame], url: str, properties: dict[str, str],
               order: list[str], batch_size: int = 10_000) -> None:
    """Append tables to a relational database, parents before children.

    Merges and key checks happen in Spark before this, so the database only
    receives rows that satisfy its keys.  Each partition commits on its own:
    unlike a single transaction, a failed load may leave earlier tables in.
    """
    for name in order:
        (tables[name].write.mode("append").option("batchsize", batch_size)
         .jdbc(url, name, properties=properties))
