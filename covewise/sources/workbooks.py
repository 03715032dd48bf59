"""Reading uploaded ``.xlsx`` workbooks into sheet rows.

Files are listed with Spark's ``binaryFile`` source and each file is parsed
inside an executor task (``mapInPandas``): the first worksheet, first row as
header, one output row per later sheet row with its non-blank cells as
``(header, kind, text)``. A repeated header gets a ``.1`` suffix; a cell keeps
its own kind (text, number or date), numbers print as the decimal rendering of
a double and dates as ``yyyy-MM-dd HH:mm:ss``.
"""

from __future__ import annotations

import datetime as dt
import io
import posixpath
import re
import zipfile
import xml.etree.ElementTree as ET

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from covewise.sources.tables import SHEET_ROWS

_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main"}
_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}id"
# Built-in number formats that show dates or times.
_DATE_FORMAT_IDS = {14, 15, 16, 17, 18, 19, 20, 21, 22, 45, 46, 47}
_EXCEL_EPOCH = dt.datetime(1899, 12, 30)


def _col_index(ref: str) -> int:
    letters = re.match(r"[A-Z]+", ref).group(0)
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n


def _first_sheet(z: zipfile.ZipFile) -> str:
    wb = ET.fromstring(z.read("xl/workbook.xml"))
    first = wb.find("m:sheets/m:sheet", _NS)
    rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
    for rel in rels:
        if rel.get("Id") == first.get(_REL):
            target = rel.get("Target")
            return target.lstrip("/") if target.startswith("/") else posixpath.normpath("xl/" + target)
    return "xl/worksheets/sheet1.xml"


def _date_styles(z: zipfile.ZipFile) -> set[int]:
    if "xl/styles.xml" not in z.namelist():
        return set()
    st = ET.fromstring(z.read("xl/styles.xml"))
    custom = {int(f.get("numFmtId")) for f in st.findall("m:numFmts/m:numFmt", _NS)
              if re.search(r"[dmyhs]", re.sub(r'"[^"]*"|\[[^]]*\]', "", f.get("formatCode", "").lower()))}
    xfs = st.findall("m:cellXfs/m:xf", _NS)
    return {i for i, xf in enumerate(xfs) if int(xf.get("numFmtId", 0)) in _DATE_FORMAT_IDS | custom}


def parse_workbook(content: bytes) -> list[tuple[int, list[dict]]]:
    """``(sheet_row, cells)`` for every row after the header row of the first sheet."""
    z = zipfile.ZipFile(io.BytesIO(content))
    shared = []
    if "xl/sharedStrings.xml" in z.namelist():
        for si in ET.fromstring(z.read("xl/sharedStrings.xml")).findall("m:si", _NS):
            shared.append("".join(t.text or "" for t in si.iter(f"{{{_NS['m']}}}t")))
    dates = _date_styles(z)
    rows: dict[int, dict[int, tuple[str, str]]] = {}
    for row in ET.fromstring(z.read(_first_sheet(z))).findall("m:sheetData/m:row", _NS):
        r = int(row.get("r"))
        for c in row.findall("m:c", _NS):
            t, v = c.get("t"), c.find("m:v", _NS)
            if t == "inlineStr":
                text, kind = "".join(x.text or "" for x in c.iter(f"{{{_NS['m']}}}t")), "text"
            elif v is None:
                continue
            elif t == "s":
                text, kind = shared[int(v.text)], "text"
            elif t in ("str", "e"):
                text, kind = v.text or "", "text"
            elif t == "b":
                text, kind = v.text, "text"
            elif int(c.get("s", 0)) in dates:
                when = _EXCEL_EPOCH + dt.timedelta(days=float(v.text))
                text, kind = when.replace(microsecond=0).strftime("%Y-%m-%d %H:%M:%S"), "date"
            else:
                text, kind = repr(float(v.text)), "number"
            if text == "" and kind == "text":
                continue
            rows.setdefault(r, {})[_col_index(c.get("r"))] = (kind, text)
    if not rows:
        return []
    header_row = min(rows)
    headers, seen = {}, {}
    for col, (_, text) in sorted(rows[header_row].items()):
        n = seen.get(text, 0)
        headers[col] = text if n == 0 else f"{text}.{n}"
        seen[text] = n + 1
    out = []
    last = max(rows)
    for r in range(header_row + 1, last + 1):
        cells = [dict(header=headers[col], kind=k, text=t) for col, (k, t) in sorted(rows.get(r, {}).items())
                 if col in headers]
        out.append((r, cells))
    return out


def _parse_files(batches):
    for pdf in batches:
        out = []
        for path, content, modified, upload_id in zip(pdf["path"], pdf["content"], pdf["modificationTime"], pdf["upload_id"]):
            name = path.rsplit("/", 1)[-1]
            for sheet_row, cells in parse_workbook(bytes(content)):
                out.append(dict(upload_id=int(upload_id), file_name=name, sheet_row=sheet_row, cells=cells,
                                layout_override=None, uploaded_by=None,
                                uploaded_at=pd.Timestamp(modified).tz_localize(None) if pd.Timestamp(modified).tzinfo else pd.Timestamp(modified)))
        yield pd.DataFrame(out, columns=[f.name for f in SHEET_ROWS.fields])


def read_workbooks(spark: SparkSession, path: str, glob: str = "*.xlsx") -> DataFrame:
    """Sheet rows of every workbook under ``path`` (one Spark task parses one or more files)."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", glob).load(path)
    files = files.withColumn("upload_id", F.abs(F.xxhash64("path")))
    return files.select("path", "content", "modificationTime", "upload_id").mapInPandas(_parse_files, SHEET_ROWS)
