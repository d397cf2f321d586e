"""The workbook reader on a small workbook built here."""

from __future__ import annotations

import io
import zipfile

from tenderlake.sources.workbooks import column_index, read_workbooks

SHEET = (
    '<?xml version="1.0" encoding="UTF-8"?>'
    '<worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"><sheetData>'
    '<row r="1"><c r="A1" t="s"><v>0</v></c><c r="B1" t="inlineStr"><is><t> Naam </t></is></c>'
    '<c r="C1" t="inlineStr"><is><t>Extra</t></is></c></row>'
    '<row r="2"><c r="A2" t="s"><v>1</v></c><c r="B2" t="inlineStr"><is><t>Acme &amp; Co</t></is></c></row>'
    '<row r="4"><c r="A4"><v>42</v></c><c r="C4" t="inlineStr"><is><t>x</t></is></c></row>'
    '</sheetData></worksheet>')
STRINGS = ('<?xml version="1.0" encoding="UTF-8"?><sst xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main">'
           '<si><t>Id</t></si><si><r><t>N-</t></r><r><t>1</t></r></si></sst>')
WORKBOOK = ('<?xml version="1.0" encoding="UTF-8"?><workbook xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main" '
            'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"><sheets>'
            '<sheet name="Other" sheetId="1" r:id="rId2"/><sheet name="Data" sheetId="2" r:id="rId1"/></sheets></workbook>')
RELS = ('<?xml version="1.0" encoding="UTF-8"?><Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
        '<Relationship Id="rId1" Type="worksheet" Target="worksheets/sheet1.xml"/>'
        '<Relationship Id="rId2" Type="worksheet" Target="worksheets/sheet2.xml"/></Relationships>')


def test_column_index():
    assert [column_index(x) for x in ["A", "Z", "AA", "AB"]] == [0, 25, 26, 27]


def test_reads_named_sheet_with_shared_and_inline_strings(spark, tmp_path):
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/workbook.xml", WORKBOOK)
        z.writestr("xl/_rels/workbook.xml.rels", RELS)
        z.writestr("xl/sharedStrings.xml", STRINGS)
        z.writestr("xl/worksheets/sheet1.xml", SHEET)
        z.writestr("xl/worksheets/sheet2.xml", SHEET.replace("Acme", "Wrong"))
    (tmp_path / "book.xlsx").write_bytes(buf.getvalue())
    rows = read_workbooks(spark, str(tmp_path), ["id", "naam"], sheet="Data").orderBy("sheet_row").collect()
    assert [tuple(r) for r in rows] == [("N-1", "Acme & Co", "book.xlsx", 2), ("42", None, "book.xlsx", 4)]
