"""Profile workbooks (.xlsx): decoded on executors, one task per file.

A workbook is a zip of XML parts.  The first sheet's cells are read with the
standard library, shared strings resolved, and every row below the header
emitted with its file and row number.  Cells that are not text (numbers,
dates, booleans) become NULL for the name, address and phone columns, as
the migration only trusts typed text there; other columns keep the cell's
text form, date cells as day.month.year.  Files are never split, so parallelism comes from many files.
"""

from __future__ import annotations

import datetime
import io
import re
import zipfile
import xml.etree.ElementTree as ET
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from umzug.sources.sheets import SHEET_CELLS

# Header texts of the workbook columns and the cells they fill.
HEADER_MAP = {
    "Nachname, Vorname": "name",
    "Straße Nr, PLZ Ort": "address",
    "Telefon": "phone",
    "Hobby1 %Prio1%; Hobby2 %Prio2%; Hobby3 %Prio3%; Hobby4 %Prio4%; Hobby5 %Prio5%;": "hobbies",
    "E-Mail": "email",
    "Geschlecht (m/w/nonbinary)": "gender",
    "Interessiert an": "interested_in",
    "Geburtsdatum": "birthdate",
}
# Columns whose non-text cells are discarded.
TEXT_ONLY = ("name", "address", "phone")

# Number formats of the file format itself that show a day.
DAY_FORMATS = {14, 15, 16, 17, 22}

_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main"}
_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}id"
ROW_SCHEMA = "src_file string, row_num bigint, " + ", ".join(f"{c} string" for c in SHEET_CELLS)


def _column_index(ref: str) -> int:
    letters = re.match(r"[A-Z]+", ref).group(0)
    n = 0
    for ch in letters:
        n = n * 26 + ord(ch) - 64
    return n - 1


def _first_sheet_path(z: zipfile.ZipFile) -> str:
    book = ET.fromstring(z.read("xl/workbook.xml"))
    first = book.find("m:sheets/m:sheet", _NS)
    rid = first.get(_REL)
    rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
    for rel in rels:
        if rel.get("Id") == rid:
            target = rel.get("Target").lstrip("/")
            return target if target.startswith("xl/") else f"xl/{target}"
    return "xl/worksheets/sheet1.xml"


def _date_styles(z: zipfile.ZipFile) -> set[int]:
    """Numbers of the cell styles that show a number as a date."""
    if "xl/styles.xml" not in z.namelist():
        return set()
    styles = ET.fromstring(z.read("xl/styles.xml"))
    days = set(DAY_FORMATS)
    for own in styles.findall("m:numFmts/m:numFmt", _NS):
        letters = re.sub(r'"[^"]*"|\[[^\]]*\]|\\.', "", own.get("formatCode", "")).lower()
        if "d" in letters or "y" in letters:
            days.add(int(own.get("numFmtId")))
    return {i for i, xf in enumerate(styles.findall("m:cellXfs/m:xf", _NS)) if int(xf.get("numFmtId", 0)) in days}


def _day_text(serial: str, from_1904: bool) -> str:
    """The day that a date cell shows, as day.month.year; numbers that are no day stay as they are."""
    days = int(float(serial))
    if not 0 < days < 2_900_000:
        return serial
    if from_1904:
        start = datetime.date(1904, 1, 1)
    else:  # counts a 29 February 1900 that never was
        start = datetime.date(1899, 12, 31 if days < 60 else 30)
    return (start + datetime.timedelta(days)).strftime("%d.%m.%Y")


def decode_workbook(content: bytes) -> Iterator[tuple[int, list[tuple[str | None, bool]]]]:
    """Yield (row number, [(text, is_text), ...]) for every row of the first sheet."""
    with zipfile.ZipFile(io.BytesIO(content)) as z:
        shared = []
        if "xl/sharedStrings.xml" in z.namelist():
            for si in ET.fromstring(z.read("xl/sharedStrings.xml")).findall("m:si", _NS):
                shared.append("".join(t.text or "" for t in si.iter(f"{{{_NS['m']}}}t")))
        date_styles = _date_styles(z)
        settings = ET.fromstring(z.read("xl/workbook.xml")).find("m:workbookPr", _NS)
        from_1904 = settings is not None and settings.get("date1904") in ("1", "true")
        sheet = ET.fromstring(z.read(_first_sheet_path(z)))
        for row in sheet.iter(f"{{{_NS['m']}}}row"):
            cells: dict[int, tuple[str | None, bool]] = {}
            for c in row.findall("m:c", _NS):
                kind = c.get("t")
                if kind == "inlineStr":
                    text = "".join(t.text or "" for t in c.iter(f"{{{_NS['m']}}}t"))
                    cells[_column_index(c.get("r"))] = (text, True)
                    continue
                v = c.find("m:v", _NS)
                if v is None:
                    continue
                if kind == "s":
                    cells[_column_index(c.get("r"))] = (shared[int(v.text)], True)
                elif kind == "str":
                    cells[_column_index(c.get("r"))] = (v.text, True)
                elif kind in (None, "n") and v.text and int(c.get("s", 0)) in date_styles:
                    cells[_column_index(c.get("r"))] = (_day_text(v.text, from_1904), False)
                else:
                    cells[_column_index(c.get("r"))] = (v.text, False)
            width = max(cells) + 1 if cells else 0
            yield int(row.get("r")), [cells.get(i, (None, False)) for i in range(width)]


def _cell_of(header: str) -> str | None:
    """The cell that a column fills; hobbies are listed under a header that only begins the same everywhere."""
    return "hobbies" if header.startswith("Hobby1") else HEADER_MAP.get(header)


def _rows_of(path: str, content: bytes) -> list[tuple]:
    rows = list(decode_workbook(content))
    if not rows:
        return []
    header = {i: _cell_of((text or "").strip()) for i, (text, _) in enumerate(rows[0][1])}
    found = set(header.values())
    missing = [c for c in ("gender", "interested_in") if c not in found]
    if missing:
        raise ValueError(f"{path}: workbook lacks required columns {missing}")
    out = []
    for number, cells in rows[1:]:
        record = dict.fromkeys(SHEET_CELLS)
        for i, (text, is_text) in enumerate(cells):
            name = header.get(i)
            if name is None:
                continue
            record[name] = text if (is_text or name not in TEXT_ONLY) else None
        out.append((path, number, *[record[c] for c in SHEET_CELLS]))
    return out


def _decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["src_file", "row_num", *SHEET_CELLS]
    for batch in batches:
        paths = batch.column("path").to_pylist()
        contents = batch.column("content").to_pylist()
        rows = [r for p, c in zip(paths, contents) for r in _rows_of(p, c)]
        columns = list(zip(*rows)) if rows else [[] for _ in names]
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(col), type=pa.int64() if n == "row_num" else pa.string())
             for n, col in zip(names, columns)], names=names)


def _decode_or_name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["src_file", "row_num", *SHEET_CELLS, "problem"]
    for batch in batches:
        for path, content in zip(batch.column(0), batch.column(1)):
            try:
                if not content.is_valid:
                    raise ValueError("no content")
                rows = [(*r, None) for r in _rows_of(path.as_py(), content.as_py())]
            except Exception as problem:  # whatever is wrong with a file, the others are loaded
                rows = [(path.as_py(), None, *[None] * len(SHEET_CELLS), f"{type(problem).__name__}: {problem}")]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(col, pa.int64() if n == "row_num" else pa.string())
                                                  for n, col in zip(names, zip(*rows))], names=names)


def decode_files(files: DataFrame) -> DataFrame:
    """Rows of workbooks that a table holds as (src_file, content), with ``problem`` NULL.

    An unreadable file gives one row without a row number that says what is
    wrong with it.
    """
    return files.select("src_file", "content").mapInArrow(_decode_or_name, f"{ROW_SCHEMA}, problem string")


def read_workbooks(spark: SparkSession, path_glob: str) -> DataFrame:
    """Rows of every workbook matching ``path_glob`` under the raw sheet schema.

    Blank cells are not yet NULL here; ``scan_profile_sheets`` does that.
    """
    files = (spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx")
             .load(path_glob).select("path", "content"))
    return files.mapInArrow(_decode_batches, ROW_SCHEMA)


def conform_columns(raw: DataFrame, header_map: dict[str, str] | None = None) -> DataFrame:
    """Rename columns found by their header text to the sheet cell names.

    A missing name or address column becomes NULLs later in the scan; a
    missing gender or interest column is an error.
    """
    mapping = header_map or HEADER_MAP
    renamed = raw
    for header, name in mapping.items():
        if header in raw.columns:
            renamed = renamed.withColumnRenamed(header, name)
    missing = [c for c in ("gender", "interested_in") if c not in renamed.columns]
    if missing:
        raise ValueError(f"sheet lacks required columns: {missing}")
    return renamed
