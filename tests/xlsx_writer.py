"""Writes small .xlsx files for the ingest tests, with the standard library only."""

from __future__ import annotations

import zipfile
from xml.sax.saxutils import escape

NS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
RNS = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'
REL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def _cell(ref, value):
    """value: None (cell left out), str (inline string), ("s", i) shared string,
    ("n", text) number, ("d", text) date-styled number."""
    if value is None:
        return ""
    if isinstance(value, str):
        return f'<c r="{ref}" t="inlineStr"><is><t>{escape(value)}</t></is></c>'
    kind, v = value
    if kind == "s":
        return f'<c r="{ref}" t="s"><v>{v}</v></c>'
    if kind == "n":
        return f'<c r="{ref}"><v>{v}</v></c>'
    return f'<c r="{ref}" s="1"><v>{v}</v></c>'


def write_xlsx(path, rows, shared=(), date1904=False, second_sheet=False):
    """``rows`` maps a sheet row number to a list of cell values (columns A..)."""
    body = "".join(
        f'<row r="{r}">' + "".join(_cell(f"{chr(65 + j)}{r}", v) for j, v in enumerate(cells))
        + "</row>" for r, cells in sorted(rows.items()))
    sheet = f'<?xml version="1.0"?><worksheet {NS}><sheetData>{body}</sheetData></worksheet>'
    other = (f'<?xml version="1.0"?><worksheet {NS}><sheetData><row r="2">'
             f'<c r="A2" t="inlineStr"><is><t>other</t></is></c></row></sheetData></worksheet>')
    pr = '<workbookPr date1904="1"/>' if date1904 else ""
    sheets = '<sheet name="A" sheetId="1" r:id="rId1"/>'
    rels = f'<Relationship Id="rId1" Type="{REL}/worksheet" Target="worksheets/sheet1.xml"/>'
    if second_sheet:
        sheets += '<sheet name="B" sheetId="2" r:id="rId2"/>'
        rels += f'<Relationship Id="rId2" Type="{REL}/worksheet" Target="worksheets/sheet2.xml"/>'
    with zipfile.ZipFile(path, "w") as z:
        z.writestr("xl/workbook.xml",
                   f'<?xml version="1.0"?><workbook {NS} {RNS}>{pr}<sheets>{sheets}</sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels",
                   '<?xml version="1.0"?><Relationships xmlns="http://schemas.openxmlformats.org/'
                   f'package/2006/relationships">{rels}</Relationships>')
        z.writestr("xl/worksheets/sheet1.xml", sheet)
        if second_sheet:
            z.writestr("xl/worksheets/sheet2.xml", other)
        z.writestr("xl/styles.xml",
                   f'<?xml version="1.0"?><styleSheet {NS}><cellXfs count="2"><xf numFmtId="0"/>'
                   '<xf numFmtId="22" applyNumberFormat="1"/></cellXfs></styleSheet>')
        z.writestr("xl/sharedStrings.xml",
                   f'<?xml version="1.0"?><sst {NS}>'
                   + "".join(f"<si><t>{escape(s)}</t></si>" for s in shared) + "</sst>")
