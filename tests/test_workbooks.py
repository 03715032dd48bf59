import os
import tempfile
import zipfile

from covewise.sources.workbooks import read_workbooks

# a minimal made-up workbook: shared strings, an inline string, a number, a date-styled number,
# a repeated header and a blank row
CONTENT_TYPES = ('<?xml version="1.0"?><Types xmlns="http://schemas.openxmlformats.org/package/2006/content-types">'
                 '</Types>')
WORKBOOK = ('<?xml version="1.0"?><workbook xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main" '
            'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships">'
            '<sheets><sheet name="S" sheetId="1" r:id="rId1"/></sheets></workbook>')
RELS = ('<?xml version="1.0"?><Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
        '<Relationship Id="rId1" Type="worksheet" Target="worksheets/sheet1.xml"/></Relationships>')
STYLES = ('<?xml version="1.0"?><styleSheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main">'
          '<cellXfs count="2"><xf numFmtId="0"/><xf numFmtId="14"/></cellXfs></styleSheet>')
SHARED = ('<?xml version="1.0"?><sst xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main">'
          '<si><t>Số hợp đồng</t></si><si><t>Email</t></si><si><t>HD1</t></si></sst>')
SHEET = ('<?xml version="1.0"?><worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"><sheetData>'
         '<row r="1"><c r="A1" t="s"><v>0</v></c><c r="B1" t="s"><v>1</v></c><c r="C1" t="s"><v>1</v></c>'
         '<c r="D1" t="inlineStr"><is><t>Ngày</t></is></c></row>'
         '<row r="2"><c r="A2" t="s"><v>2</v></c><c r="B2" t="inlineStr"><is><t>a@x.invalid</t></is></c>'
         '<c r="C2"><v>912345678</v></c><c r="D2" s="1"><v>45292</v></c></row>'
         '<row r="4"><c r="A4" t="inlineStr"><is><t>  </t></is></c></row>'
         '</sheetData></worksheet>')


def test_reads_first_sheet_with_kinds_and_repeated_headers(spark):
    folder = tempfile.mkdtemp(prefix="wb-", dir="/tmp")
    with zipfile.ZipFile(os.path.join(folder, "moto_test.xlsx"), "w") as z:
        z.writestr("[Content_Types].xml", CONTENT_TYPES)
        z.writestr("xl/workbook.xml", WORKBOOK)
        z.writestr("xl/_rels/workbook.xml.rels", RELS)
        z.writestr("xl/styles.xml", STYLES)
        z.writestr("xl/sharedStrings.xml", SHARED)
        z.writestr("xl/worksheets/sheet1.xml", SHEET)
    rows = sorted(read_workbooks(spark, folder).collect(), key=lambda r: r.sheet_row)
    assert [r.sheet_row for r in rows] == [2, 3, 4]
    cells = [(c.header, c.kind, c.text) for c in rows[0].cells]
    assert cells == [("Số hợp đồng", "text", "HD1"), ("Email", "text", "a@x.invalid"),
                     ("Email.1", "number", "912345678.0"), ("Ngày", "date", "2024-01-01 00:00:00")]
    assert rows[1].cells == [] and [(c.header, c.text) for c in rows[2].cells] == [("Số hợp đồng", "  ")]
    assert rows[0].file_name == "moto_test.xlsx"
