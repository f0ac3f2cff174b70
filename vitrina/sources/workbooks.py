"""Spreadsheet workbooks (.xlsx) read into workbook rows on the executors.

An .xlsx file is a zip of XML parts. The reader lists files with Spark's
``binaryFile`` source and decodes each one inside ``mapInPandas`` with the
standard library, so decoding runs in parallel across files and nothing
passes through the driver. A workbook cannot be split, so one file is one
task's work.

Decoded cells follow the ``sheet_rows`` shape: ``source`` (file path),
``row_no`` (physical row, 1 = header), ``received_at`` (file modification
time) and ``c0`` … ``c14`` by zero-based column position. Numbers become
text, whole numbers without a fraction ("10", not "10.0"); booleans become
"TRUE"/"FALSE"; formula cells give their cached result; empty cells are
NULL. Date-formatted cells arrive as their serial numbers.
"""

from __future__ import annotations

import io
import re
import sys
import zipfile
from collections.abc import Iterator
from xml.etree import ElementTree

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrina import schemas

# Decoding runs in Python workers; ship this module by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

COLUMNS = len(schemas.SHEET_CELLS)
# A column that is read for nothing but whether the row is blank.
_REMARK = 13
_MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
_PKG_REL = "{http://schemas.openxmlformats.org/package/2006/relationships}"
_CELL_REF = re.compile(r"([A-Z]+)(\d+)")


def column_index(letters: str) -> int:
    """Zero-based column of a reference's letters: A -> 0, Z -> 25, AA -> 26."""
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - ord("A") + 1)
    return n - 1


def number_text(raw: str) -> str:
    """A stored number as text: whole numbers without '.0', others shortest."""
    try:
        f = float(raw)
    except ValueError:
        return raw
    if f.is_integer() and abs(f) < 1e16:
        return str(int(f))
    return repr(f)


def _text_of(si: ElementTree.Element) -> str:
    return "".join(t.text or "" for t in si.iter(f"{_MAIN}t"))


def _first_sheet_path(z: zipfile.ZipFile) -> str:
    book = ElementTree.fromstring(z.read("xl/workbook.xml"))
    first = next(book.iter(f"{_MAIN}sheet"))
    rel_id = first.get(f"{_REL}id")
    rels = ElementTree.fromstring(z.read("xl/_rels/workbook.xml.rels"))
    for rel in rels.iter(f"{_PKG_REL}Relationship"):
        if rel.get("Id") == rel_id:
            target = rel.get("Target")
            return target.lstrip("/") if target.startswith("/") else f"xl/{target}"
    raise ValueError("workbook has no first sheet")


def decode_workbook(content: bytes) -> Iterator[tuple[int, list[str | None]]]:
    """(row_no, cells c0..c14) of the first worksheet of an .xlsx file."""
    z = zipfile.ZipFile(io.BytesIO(content))
    shared: list[str] = []
    if "xl/sharedStrings.xml" in z.namelist():
        sst = ElementTree.fromstring(z.read("xl/sharedStrings.xml"))
        shared = [_text_of(si) for si in sst.iter(f"{_MAIN}si")]
    with z.open(_first_sheet_path(z)) as sheet:
        for _, row in ElementTree.iterparse(sheet):
            if row.tag != f"{_MAIN}row":
                continue
            cells: list[str | None] = [None] * COLUMNS
            row_no = int(row.get("r"))
            for pos, c in enumerate(row.iter(f"{_MAIN}c")):
                ref = c.get("r")
                col = column_index(_CELL_REF.match(ref).group(1)) if ref else pos
                kind = c.get("t", "n")
                v = c.find(f"{_MAIN}v")
                if kind == "inlineStr":
                    is_ = c.find(f"{_MAIN}is")
                    value = None if is_ is None else _text_of(is_)
                elif v is None or v.text is None:
                    value = None
                elif kind == "s":
                    value = shared[int(v.text)]
                elif kind == "b":
                    value = "TRUE" if v.text == "1" else "FALSE"
                elif kind in ("str", "e"):
                    value = v.text
                else:
                    value = number_text(v.text)
                if col < COLUMNS:
                    cells[col] = value
                elif value is not None and cells[_REMARK] is None:
                    # Further cells only tell that the row is not blank.
                    cells[_REMARK] = value
            row.clear()
            yield row_no, cells


def _decode_files(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for files in batches:
        for f in files.itertuples(index=False):
            rows = [(f.path, n, f.modificationTime, *cells)
                    for n, cells in decode_workbook(bytes(f.content))]
            if rows:
                yield pd.DataFrame(rows, columns=["source", "row_no", "received_at",
                                                  *schemas.SHEET_CELLS])


def read_workbooks(spark: SparkSession, path: str, glob: str = "*.xlsx") -> DataFrame:
    """Workbook rows of every .xlsx file under ``path``."""
    files = (spark.read.format("binaryFile").option("pathGlobFilter", glob)
             .option("recursiveFileLookup", "true").load(path)
             .select("path", F.col("modificationTime").cast("timestamp_ntz").alias("modificationTime"),
                     "content"))
    ltz = schemas.SHEET_ROWS
    decoded = files.mapInPandas(_decode_files, ltz)
    return decoded.select([F.col(f.name).cast(f.dataType) for f in ltz])
