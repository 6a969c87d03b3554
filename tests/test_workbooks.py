"""Workbook decoding round trip on tiny workbooks the test writes itself."""

import os
import tempfile
import zipfile

import pytest

from umzug.sources.workbooks import HEADER_MAP, conform_columns, decode_workbook, read_workbooks
from umzug.plans.sheet import assess_sheet_rows, gate
from umzug.sources.sheets import scan_profile_sheets

MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
REL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def _col(i):
    return chr(65 + i)


def write_xlsx(path, rows, settings=""):
    """A minimal workbook; text cells use shared strings, numbers stay numeric, pairs are a number and its style."""
    strings, xml_rows = [], []
    for r, row in enumerate(rows, start=1):
        cells = []
        for i, v in enumerate(row):
            ref = f"{_col(i)}{r}"
            if v is None:
                continue
            if isinstance(v, str):
                strings.append(v)
                cells.append(f'<c r="{ref}" t="s"><v>{len(strings) - 1}</v></c>')
            elif isinstance(v, tuple):
                cells.append(f'<c r="{ref}" s="{v[1]}"><v>{v[0]}</v></c>')
            else:
                cells.append(f'<c r="{ref}"><v>{v}</v></c>')
        xml_rows.append(f'<row r="{r}">{"".join(cells)}</row>')
    sst = "".join(f"<si><t>{s.replace('&', '&amp;')}</t></si>" for s in strings)
    with zipfile.ZipFile(path, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook xmlns="{MAIN}" xmlns:r="{REL}">{settings}<sheets>'
                                      f'<sheet name="Daten" sheetId="1" r:id="rId1"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels",
                   '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                   '<Relationship Id="rId1" Target="worksheets/sheet1.xml" Type="ws"/></Relationships>')
        z.writestr("xl/styles.xml", f'<styleSheet xmlns="{MAIN}"><numFmts><numFmt numFmtId="164" formatCode="yyyy\\-mm\\-dd"/>'
                                    '<numFmt numFmtId="165" formatCode="0.0&quot; days&quot;"/></numFmts><cellXfs><xf numFmtId="0"/>'
                                    '<xf numFmtId="14"/><xf numFmtId="164"/><xf numFmtId="165"/></cellXfs></styleSheet>')
        z.writestr("xl/sharedStrings.xml", f'<sst xmlns="{MAIN}">{sst}</sst>')
        z.writestr("xl/worksheets/sheet1.xml", f'<worksheet xmlns="{MAIN}"><sheetData>{"".join(xml_rows)}'
                                               f'</sheetData></worksheet>')


def test_workbooks_decode_on_executors(spark):
    folder = tempfile.mkdtemp(prefix="umzug-wb-")
    header = list(HEADER_MAP)
    # Made-up people for the test.
    write_xlsx(os.path.join(folder, "a.xlsx"), [
        header,
        ["Adler, Mia", "Am Hang 7, 01067, Dresden", "0351 5501", "Rudern %80%;", "Mia@Example.test", "w", "m",
         "1.5.1983"],
        [12345, None, 4930, None, "  ", "M", "mw", None],
    ])
    write_xlsx(os.path.join(folder, "b.xlsx"), [header[::-1], ["01.02.1990", "w", "nb", "x@y.test"] + [None] * 4])
    rows = sorted(read_workbooks(spark, folder).collect(), key=lambda r: (r["src_file"], r["row_num"]))
    assert [(os.path.basename(r["src_file"]), r["row_num"]) for r in rows] == [("a.xlsx", 2), ("a.xlsx", 3),
                                                                              ("b.xlsx", 2)]
    assert rows[0]["name"] == "Adler, Mia" and rows[0]["hobbies"] == "Rudern %80%;"
    assert rows[1]["name"] is None and rows[1]["phone"] is None and rows[1]["email"] == "  "
    assert rows[2]["birthdate"] == "01.02.1990" and rows[2]["interested_in"] == "w" and rows[2]["email"] == "x@y.test"
    scanned = scan_profile_sheets(read_workbooks(spark, folder))
    clean, rejected = gate(assess_sheet_rows(scanned))
    assert clean.count() == 2 and rejected.count() == 1
    with pytest.raises(ValueError):
        gate(assess_sheet_rows(scanned), mode="strict")


def test_date_cells_give_the_day_they_show(tmp_path):
    header = ["Geburtsdatum"]
    dates = [(30437, 1), (30437.75, 2), (30437, 3), 30437, (1, 1), (-5, 1)]
    shown = {}
    for settings in ("", '<workbookPr date1904="1"/>'):
        write_xlsx(tmp_path / "dates.xlsx", [header, *[[d] for d in dates]], settings)
        shown[settings] = [cells[0][0] for _, cells in decode_workbook((tmp_path / "dates.xlsx").read_bytes())][1:]
    assert shown[""] == ["01.05.1983", "01.05.1983", "30437", "30437", "01.01.1900", "-5"]
    assert shown['<workbookPr date1904="1"/>'][:2] == ["02.05.1987", "02.05.1987"]


def test_conform_columns_needs_gender_and_interest(spark):
    df = spark.createDataFrame([("a", "m", "w")], "`E-Mail` string, `Geschlecht (m/w/nonbinary)` string, "
                                                  "`Interessiert an` string")
    assert set(conform_columns(df).columns) == {"email", "gender", "interested_in"}
    with pytest.raises(ValueError):
        conform_columns(df.drop("Interessiert an"))
