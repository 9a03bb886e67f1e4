"""Reading first sheets of workbooks."""

from __future__ import annotations

import zipfile

from lineproof.sources import workbooks as WB

_NS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
_R = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'


def _book(path: str) -> None:
    """A made-up workbook: shared and inline strings, a number, a gap, a second sheet."""
    with zipfile.ZipFile(path, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook {_NS} {_R}><sheets><sheet name="A" sheetId="1" r:id="rId7"/>'
                                      f'<sheet name="B" sheetId="2" r:id="rId8"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels",
                   '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                   '<Relationship Id="rId8" Target="worksheets/other.xml"/>'
                   '<Relationship Id="rId7" Target="worksheets/main.xml"/></Relationships>')
        z.writestr("xl/sharedStrings.xml", f'<sst {_NS}><si><t>Name</t></si><si><r><t>Ann </t></r><r><t>Lee</t></r></si></sst>')
        z.writestr("xl/worksheets/main.xml",
                   f'<worksheet {_NS}><sheetData>'
                   '<row r="1"><c r="A1" t="s"><v>0</v></c><c r="B1" t="inlineStr"><is><t>Phone</t></is></c>'
                   '<c r="C1" t="inlineStr"><is><t>Note</t></is></c></row>'
                   '<row r="3"><c r="A3" t="s"><v>1</v></c><c r="C3"><v>2125550101</v></c></row>'
                   '</sheetData></worksheet>')
        z.writestr("xl/worksheets/other.xml", f'<worksheet {_NS}><sheetData><row r="1"><c r="A1" t="inlineStr">'
                                              '<is><t>ignored</t></is></c></row></sheetData></worksheet>')


def test_first_sheet_cells(scratch):
    path = f"{scratch}/job-1.xlsx"
    _book(path)
    with open(path, "rb") as fh:
        rows = list(WB.sheet_rows(fh.read()))
    assert rows == [(1, ["Name", "Phone", "Note"]), (3, ["Ann Lee", None, "2125550101"])]


def test_folder_read_in_parallel(spark, scratch):
    for job in (1, 2, 3):
        _book(f"{scratch}/job-{job}.xlsx")
    rows = WB.read_sheet_rows(spark, scratch)
    assert rows.count() == 6
    jobs = spark.createDataFrame([(j, "Name", "Name", "Name", "Phone") for j in (1, 2, 3)],
                                 "source_id long, company_field string, id_field string, name_field string, "
                                 "phone_field string")
    mapped = WB.map_workbook_columns(rows, jobs, r"job-([0-9]+)\.xlsx$").collect()
    assert sorted((r.source_id, r.sheet_row, r.full_name, r.line) for r in mapped) == [
        (1, 3, "Ann Lee", None), (2, 3, "Ann Lee", None), (3, 3, "Ann Lee", None)]
