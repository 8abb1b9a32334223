"""Readers on small hand-made files (all rows made up for the tests)."""

import io
import zipfile

import pyarrow as pa
from headway.sources.workbook import read_zone_workbooks


def _zip(path, members):
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        for name, text in members.items():
            z.writestr(name, text)
    path.write_bytes(buf.getvalue())


def test_workbook_first_sheet_only(spark, tmp_path):
    ns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rns = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'
    rel = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    header = ["StopPointNumber", "StopPointTypeCode", "IsCurrent", "TariffZoneKey", "TariffZoneNumber",
              "TariffZoneDisplayName"]
    strings = header + ["BUSSTOP", "Zone 1"]
    sst = f'<sst {ns}>' + "".join(f"<si><t>{s}</t></si>" for s in strings) + "</sst>"
    head = "".join(f'<c r="{chr(65 + i)}1" t="s"><v>{i}</v></c>' for i in range(len(header)))
    # Row 2 skips TariffZoneKey (D2); row 3 uses an inline string and a number stored as 101.0.
    sheet1 = (f'<worksheet {ns}><sheetData><row r="1">{head}</row>'
              '<row r="2"><c r="A2"><v>9000001</v></c><c r="B2" t="s"><v>6</v></c><c r="C2"><v>1</v></c>'
              '<c r="E2"><v>1</v></c><c r="F2" t="s"><v>7</v></c></row>'
              '<row r="3"><c r="A3"><v>101.0</v></c><c r="B3" t="inlineStr"><is><t>PLATFORM</t></is></c>'
              '<c r="C3"><v>0</v></c><c r="D3"><v>80017</v></c></row></sheetData></worksheet>')
    sheet2 = f'<worksheet {ns}><sheetData><row r="1"><c r="A1"><v>5</v></c></row></sheetData></worksheet>'
    book = (f'<workbook {ns} {rns}><sheets><sheet name="Reg" sheetId="1" r:id="rId1"/>'
            f'<sheet name="Other" sheetId="2" r:id="rId2"/></sheets></workbook>')
    rels = ('<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
            f'<Relationship Id="rId1" Type="{rel}/worksheet" Target="worksheets/sheet1.xml"/>'
            f'<Relationship Id="rId2" Type="{rel}/worksheet" Target="worksheets/sheet2.xml"/></Relationships>')
    _zip(tmp_path / "register.xlsx", {"xl/workbook.xml": book, "xl/_rels/workbook.xml.rels": rels,
                                      "xl/worksheets/sheet1.xml": sheet1, "xl/worksheets/sheet2.xml": sheet2,
                                      "xl/sharedStrings.xml": sst})
    rows = sorted(read_zone_workbooks(spark, f"{tmp_path}/*.xlsx").collect(), key=lambda r: r.StopPointNumber)
    assert [(r.StopPointNumber, r.StopPointTypeCode, r.IsCurrent, r.TariffZoneKey, r.TariffZoneNumber,
             r.TariffZoneDisplayName) for r in rows] == [
        (101, "PLATFORM", 0, 80017, None, None), (9000001, "BUSSTOP", 1, None, 1, "Zone 1")]
