"""The .xlsx reader: a workbook written here is read back cell for cell."""

import zipfile
from xml.sax.saxutils import escape

from pyspark.sql import functions as F

from vitrina.operators import ingest
from vitrina.sources.workbooks import column_index, number_text, read_workbooks

MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
REL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PKG = "http://schemas.openxmlformats.org/package/2006/relationships"


def _col(i: int) -> str:
    s = ""
    i += 1
    while i:
        i, r = divmod(i - 1, 26)
        s = chr(ord("A") + r) + s
    return s


def write_xlsx(path, rows: dict[int, dict[int, object]]) -> None:
    """A minimal workbook (made up for the test): shared strings for text,
    an inline string, numbers and a boolean, sparse rows and cells."""
    shared: list[str] = []
    xml_rows = []
    for r, cells in sorted(rows.items()):
        cs = []
        for c, v in sorted(cells.items()):
            ref = f"{_col(c)}{r}"
            if isinstance(v, bool):
                cs.append(f'<c r="{ref}" t="b"><v>{int(v)}</v></c>')
            elif isinstance(v, (int, float)):
                cs.append(f'<c r="{ref}"><v>{v}</v></c>')
            elif isinstance(v, tuple):  # inline string
                cs.append(f'<c r="{ref}" t="inlineStr"><is><t>{escape(v[0])}</t></is></c>')
            else:
                shared.append(v)
                cs.append(f'<c r="{ref}" t="s"><v>{len(shared) - 1}</v></c>')
        xml_rows.append(f'<row r="{r}">{"".join(cs)}</row>')
    sheet = f'<worksheet xmlns="{MAIN}"><sheetData>{"".join(xml_rows)}</sheetData></worksheet>'
    sst = (f'<sst xmlns="{MAIN}">' + "".join(f"<si><t>{escape(s)}</t></si>" for s in shared)
           + "</sst>")
    book = (f'<workbook xmlns="{MAIN}" xmlns:r="{REL}"><sheets>'
            f'<sheet name="Лист1" sheetId="1" r:id="rId1"/></sheets></workbook>')
    rels = (f'<Relationships xmlns="{PKG}"><Relationship Id="rId1" '
            f'Type="{REL}/worksheet" Target="worksheets/sheet1.xml"/></Relationships>')
    with zipfile.ZipFile(path, "w") as z:
        z.writestr("[Content_Types].xml", "<Types/>")
        z.writestr("xl/workbook.xml", book)
        z.writestr("xl/_rels/workbook.xml.rels", rels)
        z.writestr("xl/worksheets/sheet1.xml", sheet)
        z.writestr("xl/sharedStrings.xml", sst)


def test_helpers():
    assert [column_index(s) for s in ("A", "O", "Z", "AA")] == [0, 14, 25, 26]
    assert [number_text(s) for s in ("10", "10.0", "5.5", "0", "1e-3")] == [
        "10", "10", "5.5", "0", "0.001"]


def test_workbook_round_trip(spark, tmp_path):
    rows = {
        1: {1: "Наименование", 5: "Характеристика"},
        2: {0: "x"}, 3: {0: "x"}, 4: {0: "x"}, 5: {0: "x"},
        7: {1: "Насос тип 1", 4: "число", 5: "Напор", 6: 10, 7: 20.0, 10: "м", 11: "Насосы",
            14: "Техника", 20: "ignored"},
        8: {5: "Цвет", 8: ("красный",), 10: "-"},
        9: {5: "Годен", 8: True, 9: 2.5},
    }
    folder = tmp_path / "inbox"
    folder.mkdir()
    write_xlsx(folder / "book.xlsx", rows)
    (folder / "notes.txt").write_text("not a workbook")
    sheet = read_workbooks(spark, str(folder))
    got = {r.row_no: r for r in sheet.collect()}
    assert sorted(got) == [1, 2, 3, 4, 5, 7, 8, 9]
    assert got[7].c1 == "Насос тип 1" and got[7].c6 == "10" and got[7].c7 == "20"
    assert got[7].c14 == "Техника" and got[8].c8 == "красный" and got[9].c8 == "TRUE"
    assert got[9].c9 == "2.5" and got[8].c0 is None
    assert all(r.source.endswith("book.xlsx") and r.received_at is not None for r in got.values())
    staged = ingest.Staged(sheet)
    vals = {(r.characteristic, r.value) for r in staged.values.collect()}
    assert vals == {("Напор", "10...20"), ("Цвет", "красный"), ("Годен", "TRUE")}
    assert staged.characteristics.where(F.col("characteristic") == "Цвет").first().unit is None
