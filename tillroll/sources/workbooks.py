"""Reading exported workbooks (.xlsx) into raw invoice lines.

Workbooks arrive as rows with their bytes and are decoded on the executors by
``mapInPandas``: a workbook cannot be split, so each is one unit of work and
they are spread over the cluster.  A workbook is a zip of
XML parts; the decoder reads the workbook's sheet list, the shared strings,
the cell styles (to tell dates from numbers) and one sheet's cells, using only
the standard library.

Cells become text as they would be typed: shared and inline strings as they
are, whole numbers without a decimal point (``1001``, not ``1001.0``), other
numbers in their shortest exact form, date-styled serial numbers as
``yyyy-MM-dd HH:mm:ss``, and empty cells as null.  The first row is the header;
headers are trimmed and lower-cased and ``customer id`` names ``customer_id``.
"""

from __future__ import annotations

import datetime as dt
import io
import re
import zipfile
import zlib
from decimal import Decimal
import xml.etree.ElementTree as ET

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.session import reliable_checkpoint, ship_package
from tillroll.sources.tables import HEADER_ALIASES, RAW_COLUMNS, RAW_LINES_SCHEMA, RAW_TEXT_COLUMNS
from tillroll.sources.warehouse import Warehouse

_NS = {
    "m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
    "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
    "rel": "http://schemas.openxmlformats.org/package/2006/relationships",
}
# Built-in number formats that display dates or times.
_DATE_FORMAT_IDS = set(range(14, 23)) | set(range(45, 48))
_EPOCH = dt.datetime(1899, 12, 30)
_CELL_REF = re.compile(r"([A-Z]+)(\d+)")


def _column_index(ref: str) -> int:
    letters = _CELL_REF.match(ref).group(1)
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _text(node) -> str:
    return "".join(t.text or "" for t in node.iter(f"{{{_NS['m']}}}t"))


def _number_text(raw: str) -> str:
    value = float(raw)
    return format(Decimal(repr(value)), "f").removesuffix(".0")


def _date_styles(zf: zipfile.ZipFile) -> set[int]:
    """Indexes of cell styles whose number format shows a date."""
    if "xl/styles.xml" not in zf.namelist():
        return set()
    root = ET.fromstring(zf.read("xl/styles.xml"))
    custom = set()
    for fmt in root.iterfind("m:numFmts/m:numFmt", _NS):
        code = re.sub(r'"[^"]*"|\[[^\]]*\]', "", fmt.get("formatCode", "").lower())
        if any(ch in code for ch in "ydhs") or "mm" in code:
            custom.add(int(fmt.get("numFmtId")))
    dates = set()
    for i, xf in enumerate(root.iterfind("m:cellXfs/m:xf", _NS)):
        fid = int(xf.get("numFmtId", "0"))
        if fid in _DATE_FORMAT_IDS or fid in custom:
            dates.add(i)
    return dates


def _sheet_path(zf: zipfile.ZipFile, sheet_name: str | None) -> str:
    book = ET.fromstring(zf.read("xl/workbook.xml"))
    sheets = book.findall("m:sheets/m:sheet", _NS)
    if not sheets:
        raise ValueError("workbook has no sheet")
    chosen = next((s for s in sheets if s.get("name") == sheet_name), None) if sheet_name else None
    if chosen is None and sheet_name:
        raise ValueError(f"workbook has no sheet {sheet_name}")
    chosen = chosen if chosen is not None else sheets[0]
    rel_id = chosen.get(f"{{{_NS['r']}}}id")
    rels = ET.fromstring(zf.read("xl/_rels/workbook.xml.rels"))
    target = next(r.get("Target") for r in rels.iterfind("rel:Relationship", _NS) if r.get("Id") == rel_id)
    target = target.lstrip("/")
    return target if target.startswith("xl/") else f"xl/{target}"


def decode_sheet(content: bytes, sheet_name: str | None = None) -> list[list[str | None]]:
    """Rows of one sheet (the named one, else the first) as lists of cell texts."""
    zf = zipfile.ZipFile(io.BytesIO(content))
    shared = []
    if "xl/sharedStrings.xml" in zf.namelist():
        sst = ET.fromstring(zf.read("xl/sharedStrings.xml"))
        shared = [_text(si) for si in sst.iterfind("m:si", _NS)]
    dates = _date_styles(zf)
    sheet = ET.fromstring(zf.read(_sheet_path(zf, sheet_name)))
    rows: list[list[str | None]] = []
    for row in sheet.iterfind("m:sheetData/m:row", _NS):
        cells: dict[int, str | None] = {}
        for c in row.iterfind("m:c", _NS):
            kind = c.get("t", "n")
            v = c.find("m:v", _NS)
            if kind == "inlineStr":
                is_node = c.find("m:is", _NS)
                value = _text(is_node) if is_node is not None else None
            elif v is None or v.text is None:
                value = None
            elif kind == "s":
                value = shared[int(v.text)]
            elif kind in ("str", "e"):
                value = v.text
            elif kind == "b":
                value = "TRUE" if v.text == "1" else "FALSE"
            elif int(c.get("s", "0")) in dates:
                stamp = _EPOCH + dt.timedelta(days=float(v.text))
                value = (stamp + dt.timedelta(microseconds=500_000)).replace(microsecond=0).strftime("%Y-%m-%d %H:%M:%S")
            else:
                value = _number_text(v.text)
            cells[_column_index(c.get("r"))] = value
        width = max(cells) + 1 if cells else 0
        rows.append([cells.get(i) for i in range(width)])
    return rows


def _lines_of(rows: list[list[str | None]], export_id: int) -> pd.DataFrame:
    if not rows:
        return pd.DataFrame(columns=RAW_COLUMNS)
    header = []
    for name in rows[0]:
        clean = (name or "").strip().lower()
        header.append(HEADER_ALIASES.get(clean, clean))
    missing = [c for c in RAW_TEXT_COLUMNS if c not in header]
    if missing:
        raise ValueError(f"workbook lacks columns {missing}")
    pos = {name: header.index(name) for name in RAW_TEXT_COLUMNS}
    body = [r for r in rows[1:] if any(v is not None for v in r)]
    data = {c: [r[pos[c]] if pos[c] < len(r) else None for r in body] for c in RAW_TEXT_COLUMNS}
    out = pd.DataFrame(data, columns=RAW_TEXT_COLUMNS)
    out.insert(0, "export_id", export_id)
    return out


def read_workbooks(workbooks: DataFrame) -> DataFrame:
    """Raw lines of every workbook (``export_id``, ``sheet_name``, ``content``), with the column ``problem``.

    ``problem`` is null on lines.  A workbook that can't be opened, lacks its
    sheet or a column gives one row without cells that says why.
    """

    def decode(batches):
        for pdf in batches:
            for export_id, sheet, content in zip(pdf["export_id"], pdf["sheet_name"], pdf["content"]):
                try:
                    yield _lines_of(decode_sheet(bytes(content or b""), sheet), int(export_id)).assign(problem=None)
                except (zipfile.BadZipFile, zlib.error, ET.ParseError, EOFError, KeyError, ValueError, StopIteration) as error:
                    cells = dict.fromkeys(RAW_TEXT_COLUMNS)
                    yield pd.DataFrame([{"export_id": int(export_id), **cells, "problem": f"{type(error).__name__}: {error}"}])

    ship_package(workbooks.sparkSession)
    schema = T.StructType([*RAW_LINES_SCHEMA, T.StructField("problem", T.StringType())])
    return workbooks.select("export_id", "sheet_name", "content").repartition("export_id").mapInPandas(decode, schema)


def ingest_workbooks_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the workbooks sent by shops into raw lines; list those that can't be read in a quarantine table."""
    decoded = reliable_checkpoint(read_workbooks(spark.read.parquet(f"{data_dir}/shop_workbooks.parquet")))
    unread = decoded.where(F.col("problem").isNotNull()).select("export_id", "problem")
    Warehouse.for_inputs(spark, data_dir).overwrite(unread, "quarantined_workbooks")
    return decoded.where(F.col("problem").isNull()).drop("problem")
