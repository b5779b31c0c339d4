"""Decoding exported workbooks into raw lines."""

import os
import zipfile

from tillroll.operators import cleaning
from tillroll.sources.workbooks import decode_sheet, ingest_workbooks_job, read_workbooks

MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
REL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def workbook_bytes(path: str) -> None:
    """Write a small made-up workbook: shared and inline strings, numbers, a date-styled serial and a gap."""
    shared = [" Invoice ", "StockCode", "Description", "Quantity", "InvoiceDate", "Price", "Customer ID", "Country",
              "A1", "  RED MUG ", "UK", "C1003"]
    sst = "".join(f"<si><t xml:space=\"preserve\">{s}</t></si>" for s in shared)
    def s(ref, i):
        return f'<c r="{ref}" t="s"><v>{i}</v></c>'
    def n(ref, v, style=None):
        st = f' s="{style}"' if style is not None else ""
        return f'<c r="{ref}"{st}><v>{v}</v></c>'
    header = "".join(s(f"{col}1", i) for i, col in enumerate("ABCDEFGH"))
    row2 = (n("A2", 1001) + s("B2", 8) + s("C2", 9) + n("D2", 2) + n("E2", 40182.375, 1) + n("F2", 2.5)
            + n("G2", 13085.0) + s("H2", 10))
    row3 = (s("A3", 11) + '<c r="B3" t="inlineStr"><is><t>B7</t></is></c>' + n("D3", 1) + n("E3", 40183.5, 1)
            + n("F3", 0.001) + s("H3", 10))
    sheet = (f'<worksheet xmlns="{MAIN}"><sheetData><row r="1">{header}</row><row r="2">{row2}</row>'
             f'<row r="3">{row3}</row></sheetData></worksheet>')
    book = (f'<workbook xmlns="{MAIN}" xmlns:r="{REL}"><sheets><sheet name="Notes" sheetId="1" r:id="rId1"/>'
            f'<sheet name="Lines" sheetId="2" r:id="rId2"/></sheets></workbook>')
    rels = ('<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
            '<Relationship Id="rId1" Type="worksheet" Target="worksheets/sheet1.xml"/>'
            '<Relationship Id="rId2" Type="worksheet" Target="worksheets/sheet2.xml"/></Relationships>')
    styles = (f'<styleSheet xmlns="{MAIN}"><cellXfs count="2"><xf numFmtId="0"/><xf numFmtId="22"/></cellXfs>'
              '</styleSheet>')
    empty = f'<worksheet xmlns="{MAIN}"><sheetData/></worksheet>'
    with zipfile.ZipFile(path, "w") as zf:
        zf.writestr("xl/workbook.xml", book)
        zf.writestr("xl/_rels/workbook.xml.rels", rels)
        zf.writestr("xl/sharedStrings.xml", f'<sst xmlns="{MAIN}">{sst}</sst>')
        zf.writestr("xl/styles.xml", styles)
        zf.writestr("xl/worksheets/sheet1.xml", empty)
        zf.writestr("xl/worksheets/sheet2.xml", sheet)


def test_decode_sheet(scratch_dir):
    path = os.path.join(scratch_dir, "book.xlsx")
    workbook_bytes(path)
    with open(path, "rb") as f:
        rows = decode_sheet(f.read(), "Lines")
    assert rows[1] == ["1001", "A1", "  RED MUG ", "2", "2010-01-04 09:00:00", "2.5", "13085", "UK"]
    assert rows[2] == ["C1003", "B7", None, "1", "2010-01-05 12:00:00", "0.001", None, "UK"]


def test_read_workbooks_sets_unreadable_ones_aside(spark, scratch_dir):
    path = os.path.join(scratch_dir, "lines_7.xlsx")
    workbook_bytes(path)
    with open(path, "rb") as f:
        content = f.read()
    # made-up broken files: cut off, missing its sheet, empty, null
    books = [(7, "Lines", content), (8, "Lines", content[: len(content) // 2]), (9, "Other", content), (10, "Lines", b""), (11, "Lines", None)]
    read = read_workbooks(spark.createDataFrame(books, "export_id long, sheet_name string, content binary")).cache()
    assert sorted(r.export_id for r in read.where("problem is not null").collect()) == [8, 9, 10, 11]
    raw = read.where("problem is null").drop("problem")
    assert [(r.export_id, r.invoice) for r in raw.orderBy("invoice").collect()] == [(7, "1001"), (7, "C1003")]
    clean = cleaning.clean_transactions(raw).collect()
    assert len(clean) == 1 and clean[0]["customer_id"] == 13085 and clean[0]["description"] == "RED MUG"


def test_given_workbooks(spark, data_root):
    lines = ingest_workbooks_job(spark, f"{data_root}/sf0.001").cache()
    assert lines.count() > 100 and lines.where("invoice is null or quantity like '%.%'").count() < 0.05 * lines.count()
    dates = lines.where("invoicedate is not null")
    assert dates.where(r"invoicedate rlike '^\\d{4}-\\d\\d-\\d\\d \\d\\d:\\d\\d:\\d\\d$'").count() == dates.count()
