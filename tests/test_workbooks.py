import zipfile

from cropsentinel.sources.panel import split_usable
from cropsentinel.sources.workbooks import normalize_headers, read_workbook_rows

SHEET = """<?xml version="1.0" encoding="UTF-8"?>
<worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"><sheetData>
<row r="1"><c r="A1" t="s"><v>0</v></c><c r="B1" t="s"><v>1</v></c><c r="C1" t="s"><v>2</v></c>
<c r="D1" t="s"><v>3</v></c><c r="E1" t="s"><v>4</v></c><c r="F1" t="s"><v>5</v></c></row>
<row r="2"><c r="A2" t="s"><v>6</v></c><c r="B2" t="inlineStr"><is><t>Teff</t></is></c><c r="C2"><v>2001</v></c>
<c r="D2" t="inlineStr"><is><t>1,234.5</t></is></c><c r="E2"><v>5000</v></c><c r="F2" t="inlineStr"><is><t>inf</t></is></c></row>
<row r="3"><c r="B3" t="inlineStr"><is><t>Barley</t></is></c><c r="C3"><v>2002</v></c><c r="E3"><v>10</v></c></row>
</sheetData></worksheet>"""

STRINGS = ["Region ", "crop type", "Year", "Area cultivated(Ha)", "Production(kg)", "Yeild (kg/ha)", "GADOMI KOLA"]


def _workbook(path):
    shared = "".join(f"<si><t>{s}</t></si>" for s in STRINGS)
    with zipfile.ZipFile(path, "w") as z:
        z.writestr("xl/workbook.xml", '<workbook xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main">'
                   '<sheets><sheet name="S" sheetId="1"/></sheets></workbook>')
        z.writestr("xl/sharedStrings.xml", '<sst xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main">'
                   f"{shared}</sst>")
        z.writestr("xl/worksheets/sheet1.xml", SHEET)


def test_workbook_rows_become_raw_panel_rows(spark, tmp_path):
    folder = tmp_path / "books"
    folder.mkdir()
    # A tiny made-up workbook for the test.
    _workbook(folder / "release_1997.xlsx")
    raw = normalize_headers(read_workbook_rows(spark, str(folder)))
    rows = {r.sheet_row: r for r in raw.collect()}
    assert rows[2].region == "GADOMI KOLA" and rows[2].crop == "Teff" and rows[2].year == 2001
    assert rows[2].area_ha == "1,234.5" and rows[2].yield_kg_ha == "inf"
    assert rows[3].region is None
    usable, rejected = split_usable(raw)
    assert usable.count() == 1 and rejected.count() == 1
    typed = usable.first()
    assert typed.area_ha is None and typed.production_kg == 5000.0 and typed.yield_kg_ha is None


def test_workbooks_of_one_name_in_two_folders_stay_apart(spark, tmp_path):
    for year in ("1997", "1998"):
        (tmp_path / year).mkdir()
        # The tiny made-up workbook again.
        _workbook(tmp_path / year / "data.xlsx")
    assert normalize_headers(read_workbook_rows(spark, str(tmp_path))).count() == 4
