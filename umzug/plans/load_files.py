"""The ten target tables as text files that the relational target loads by itself.

The format is the tab-separated text that PostgreSQL's COPY reads by default,
so the tables can be loaded where no Spark job reaches the database.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from umzug.operators.ids import assign_dense_ids
from umzug.plans.migrate import LENGTHS, TARGET_TABLES, target_tables
from umzug.plans.model import Migration
from umzug.session import checkpoint_dir

#: Name of every table in the target, in loading order: parents before children.
TARGET_NAMES = dict(zip(TARGET_TABLES, (
    "geschlecht", "hobby", "nutzer", "interessiert_an", "bild", "messages", "likes", "freundschaften",
    "nutzer_hobby", "nutzer_hobby_praeferenz"), strict=True))


def field(column: str, kind: str) -> Column:
    """A value as the target reads it; NULL is ``\\N``."""
    value = F.col(column)
    if kind == "string":
        value = F.translate(value, "\0", "")
        for raw, escaped in (("\\", "\\\\"), ("\t", "\\t"), ("\n", "\\n"), ("\r", "\\r")):
            value = F.replace(value, F.lit(raw), F.lit(escaped))
    elif kind == "binary":
        value = F.concat(F.lit("\\\\x"), F.lower(F.hex(value)))
    elif kind == "boolean":
        value = F.when(value, "t").when(~value, "f")
    elif kind == "timestamp":
        value = F.concat(F.date_format(F.to_utc_timestamp(value, F.current_timezone()), "yyyy-MM-dd HH:mm:ss"), F.lit("+00"))
    return F.coalesce(value.cast("string"), F.lit("\\N"))


def load_lines(table: DataFrame) -> DataFrame:
    """One line of text per row, its fields in the order of the columns."""
    return table.select(F.concat_ws("\t", *[field(c, kind) for c, kind in table.dtypes]).alias("line"))


def too_long(tables: dict[str, DataFrame]) -> DataFrame:
    """Every value with more characters than its column in the target holds: table_name, column_name, length, value."""
    out = None
    for name, limits in LENGTHS.items():
        values = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.length(c).alias("length"), F.col(c).alias("value"),
                                              F.lit(n).alias("limit")) for c, n in limits.items()])).alias("v")
        found = tables[name].select(F.lit(TARGET_NAMES[name]).alias("table_name"), values).select("table_name", "v.*").where("length > limit")
        out = found if out is None else out.unionByName(found)
    return out


def write_load_files(tables: dict[str, DataFrame], output: str) -> None:
    """Write the target tables as text to the new folder ``output``.

    Each table gets a folder of its own.  ``load_order`` lists these one per
    line, parents first; ``too_long`` holds values that the target would refuse.
    """
    for name, target in TARGET_NAMES.items():
        load_lines(tables[name]).write.text(f"{output}/{target}")
    spark = tables["users"].sparkSession
    spark.createDataFrame([(n,) for n in TARGET_NAMES.values()], "line string").coalesce(1).write.text(f"{output}/load_order")
    too_long(tables).write.json(f"{output}/too_long")


def read_load_files(spark: SparkSession, output: str) -> DataFrame:
    """The written lines of all tables: table_name, line."""
    out = None
    for target in TARGET_NAMES.values():
        lines = spark.read.option("lineSep", "\n").text(f"{output}/{target}").select(F.lit(target).alias("table_name"), F.col("value").alias("line"))
        out = lines if out is None else out.unionByName(lines)
    return out


def write_target_load_files(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Write a delivery's ten target tables as text that the relational target can load; return the lines.

    ``output`` is a new folder, by default one under the checkpoint folder.
    """
    tables = target_tables(Migration.from_folder(spark, folder).materialized())
    # Numbers of uploads may exceed the 32 bits that the target has for pictures.
    numbers = assign_dense_ids(tables["pictures"].select(F.col("id").alias("upload")), ["upload"])
    tables["pictures"] = (tables["pictures"].withColumnRenamed("id", "upload").join(numbers, "upload")
                          .select(*tables["pictures"].columns))
    output = output or f"{checkpoint_dir(spark)}/umzug-load-files/{uuid.uuid4().hex}"
    write_load_files(tables, output)
    return read_load_files(spark, output)
