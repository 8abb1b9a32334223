"""Read the stop register from spreadsheet workbooks (XLSX), first sheet only.

A workbook is a ZIP of XML parts.  Each task opens its workbooks, finds the
first sheet through the workbook's relationships, and streams that sheet's
rows with an incremental XML parser.  Cell text comes from the shared-string
table, from inline strings or from the cell value; cells the sheet skips are
null.  The first row is the header, and columns are cast to the register's
types by name.
"""

from __future__ import annotations

import io
import posixpath
import re
import zipfile
import xml.etree.ElementTree as ET

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from headway.session import ship_headway

REGISTER_SCHEMA = ("StopPointNumber bigint, StopPointId string, StopPointName string, "
                   "StopPointDisplayName string, StopPointTypeCode string, IsCurrent int, "
                   "TariffZoneKey bigint, TariffZoneNumber int, TariffZoneDisplayName string, "
                   "MunicipalityCode string, MunicipalityDisplayName string")

_MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
_PKG_REL = "{http://schemas.openxmlformats.org/package/2006/relationships}"
_CELL_REF = re.compile(r"([A-Z]+)")
BATCH_ROWS = 10000


def _column_index(ref: str) -> int:
    letters = _CELL_REF.match(ref).group(1)
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _first_sheet_path(book: zipfile.ZipFile) -> str:
    workbook = ET.fromstring(book.read("xl/workbook.xml"))
    first = workbook.find(f"{_MAIN}sheets/{_MAIN}sheet")
    rel_id = first.get(f"{_REL}id")
    rels = ET.fromstring(book.read("xl/_rels/workbook.xml.rels"))
    for rel in rels.findall(f"{_PKG_REL}Relationship"):
        if rel.get("Id") == rel_id:
            target = rel.get("Target")
            return target.lstrip("/") if target.startswith("/") else posixpath.normpath(posixpath.join("xl", target))
    raise ValueError("workbook has no first sheet")


def _shared_strings(book: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in book.namelist():
        return []
    out = []
    for _, el in ET.iterparse(io.BytesIO(book.read("xl/sharedStrings.xml"))):
        if el.tag == f"{_MAIN}si":
            out.append("".join(t.text or "" for t in el.iter(f"{_MAIN}t")))
            el.clear()
    return out


def iter_sheet_rows(content: bytes):
    """Rows of the first sheet as lists of text (``None`` for empty cells)."""
    with zipfile.ZipFile(io.BytesIO(content)) as book:
        strings = _shared_strings(book)
        with book.open(_first_sheet_path(book)) as sheet:
            for _, el in ET.iterparse(sheet):
                if el.tag != f"{_MAIN}row":
                    continue
                cells = {}
                for pos, c in enumerate(el.findall(f"{_MAIN}c")):
                    ref = c.get("r")
                    idx = _column_index(ref) if ref else pos
                    kind = c.get("t")
                    if kind == "inlineStr":
                        node = c.find(f"{_MAIN}is")
                        value = "".join(t.text or "" for t in node.iter(f"{_MAIN}t")) if node is not None else None
                    else:
                        v = c.find(f"{_MAIN}v")
                        value = v.text if v is not None else None
                        if kind == "s" and value is not None:
                            value = strings[int(value)]
                        elif kind == "b" and value is not None:
                            value = "1" if value == "1" else "0"
                    cells[idx] = value
                width = max(cells) + 1 if cells else 0
                yield [cells.get(i) for i in range(width)]
                el.clear()


def read_zone_workbooks(spark: SparkSession, workbooks: str) -> DataFrame:
    """The register rows of every workbook matching ``workbooks`` (path or glob)."""
    schema = StructType.fromDDL(REGISTER_SCHEMA)
    names = [f.name for f in schema.fields]

    def parse(batches):
        for batch in batches:
            for content in batch.column("content").to_pylist():
                rows = iter_sheet_rows(content)
                header = next(rows, None)
                if header is None:
                    continue
                position = {(h or "").strip(): i for i, h in enumerate(header)}
                chunk = []
                for row in rows:
                    chunk.append([row[position[n]] if n in position and position[n] < len(row) else None
                                  for n in names])
                    if len(chunk) >= BATCH_ROWS:
                        yield pa.RecordBatch.from_pylist([dict(zip(names, r)) for r in chunk],
                                                         schema=pa.schema([(n, pa.string()) for n in names]))
                        chunk = []
                if chunk:
                    yield pa.RecordBatch.from_pylist([dict(zip(names, r)) for r in chunk],
                                                     schema=pa.schema([(n, pa.string()) for n in names]))

    ship_headway(spark)
    text = (spark.read.format("binaryFile").load(workbooks).select("content")
            .mapInArrow(parse, ", ".join(f"`{n}` string" for n in names)))
    # Numbers may be stored as 9000001 or 9000001.0 in a sheet.
    return text.select(*[(F.col(f.name).try_cast("decimal(38,6)").cast(f.dataType) if f.dataType.typeName() in
                          ("long", "integer") else F.col(f.name)).alias(f.name) for f in schema.fields])
