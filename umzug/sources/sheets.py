"""Profile workbook rows: scanning under a fixed text schema."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from umzug.functions.text import blank_to_null

# The eight text cells of a profile row, in sheet order.
SHEET_CELLS = ("name", "address", "phone", "hobbies", "email", "gender", "interested_in", "birthdate")
# Cells without which a row cannot be interpreted; the others may be absent.
REQUIRED_CELLS = ("gender", "interested_in")


def scan_profile_sheets(raw: DataFrame) -> DataFrame:
    """One row per workbook row with blank cells as NULL.

    ``src_file`` and ``row_num`` (the row's source position) pass through;
    every other cell is kept exactly, not trimmed.  A missing name or address
    column yields NULLs; a missing gender or interest column is an error.
    """
    missing = [c for c in REQUIRED_CELLS if c not in raw.columns]
    if missing:
        raise ValueError(f"profile sheet lacks required columns: {missing}")
    cells = [
        blank_to_null(F.col(c).cast("string")).alias(c) if c in raw.columns
        else F.lit(None).cast("string").alias(c)
        for c in SHEET_CELLS
    ]
    return raw.select(F.col("src_file"), F.col("row_num").cast("bigint").alias("row_num"), *cells)
