"""Spreadsheet workbooks (xlsx): one named sheet of many workbooks read in parallel by file (no
file is split), every cell as text and blanks as null.

Each output row carries ``sheet_file`` (the workbook's file name) and ``sheet_row`` (its row
number in the sheet, the header being row 1), which give the sheet order later jobs rely on.
Only the standard library parses the files (``zipfile`` and an incremental XML parser), inside
``mapInPandas``; rows leave each task in batches, so a large sheet never sits in memory whole.
"""

from __future__ import annotations

import sys

import io
import posixpath
import re
import zipfile
from collections.abc import Iterator
from xml.etree.ElementTree import iterparse

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StringType, StructField, StructType

# The executors' Python workers run this module's functions; they are shipped by value, so the
# workers need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MAIN_NS = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
REL_NS = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
PKG_REL_NS = "{http://schemas.openxmlformats.org/package/2006/relationships}"
CELL_REF = re.compile(r"^([A-Z]+)([0-9]+)$")
BATCH_ROWS = 10_000


def column_index(letters: str) -> int:
    """0-based index of a column reference such as ``A`` or ``AB``."""
    index = 0
    for ch in letters:
        index = index * 26 + (ord(ch) - 64)
    return index - 1


def _text(element) -> str:
    """The text of a string item: plain ``t`` or the runs of a rich string."""
    return "".join(t.text or "" for t in element.iter(f"{MAIN_NS}t"))


def shared_strings(book: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in book.namelist():
        return []
    out = []
    with book.open("xl/sharedStrings.xml") as f:
        for _, el in iterparse(f):
            if el.tag == f"{MAIN_NS}si":
                out.append(_text(el))
                el.clear()
    return out


def sheet_part(book: zipfile.ZipFile, sheet: str | None) -> str:
    """The archive path of the named sheet (the first sheet when ``sheet`` is None)."""
    with book.open("xl/workbook.xml") as f:
        sheets = [(el.get("name"), el.get(f"{REL_NS}id")) for _, el in iterparse(f) if el.tag == f"{MAIN_NS}sheet"]
    with book.open("xl/_rels/workbook.xml.rels") as f:
        targets = {el.get("Id"): el.get("Target") for _, el in iterparse(f) if el.tag == f"{PKG_REL_NS}Relationship"}
    for name, rel in sheets:
        if sheet is None or name == sheet:
            target = targets[rel]
            return target.lstrip("/") if target.startswith("/") else posixpath.join("xl", target)
    raise ValueError(f"workbook has no sheet named {sheet!r}")


def sheet_rows(content: bytes, sheet: str | None) -> Iterator[tuple[int, dict[int, str]]]:
    """(row number, {column index: text}) for every row of the sheet with a value."""
    book = zipfile.ZipFile(io.BytesIO(content))
    strings = shared_strings(book)
    with book.open(sheet_part(book, sheet)) as f:
        for _, el in iterparse(f):
            if el.tag != f"{MAIN_NS}row":
                continue
            number = int(el.get("r"))
            cells: dict[int, str] = {}
            for position, c in enumerate(el.iter(f"{MAIN_NS}c")):
                ref = CELL_REF.match(c.get("r", ""))
                col = column_index(ref.group(1)) if ref else position
                kind = c.get("t")
                if kind == "inlineStr":
                    node = c.find(f"{MAIN_NS}is")
                    value = _text(node) if node is not None else None
                else:
                    v = c.find(f"{MAIN_NS}v")
                    value = None if v is None or v.text is None else v.text
                    if value is not None and kind == "s":
                        value = strings[int(value)]
                    elif value is not None and kind == "b":
                        value = "TRUE" if value == "1" else "FALSE"
                if value is not None and value != "":
                    cells[col] = value
            el.clear()
            yield number, cells


def _normal(header: str) -> str:
    return header.strip().upper()


def parse_workbooks(files: Iterator[pd.DataFrame], headers: list[str], sheet: str | None,
                    header_row: int) -> Iterator[pd.DataFrame]:
    """``mapInPandas`` body: workbook files in, sheet rows out under the declared headers."""
    wanted = {_normal(h): h for h in headers}
    columns = headers + ["sheet_file", "sheet_row"]
    for batch in files:
        for path, content in zip(batch["path"], batch["content"]):
            name = posixpath.basename(path)
            by_index: dict[int, str] = {}
            out: list[list] = []
            for number, cells in sheet_rows(content, sheet):
                if number < header_row:
                    continue
                if number == header_row:
                    by_index = {i: wanted[_normal(v)] for i, v in cells.items() if _normal(v) in wanted}
                    continue
                row = {by_index[i]: v for i, v in cells.items() if i in by_index}
                out.append([row.get(h) for h in headers] + [name, number])
                if len(out) >= BATCH_ROWS:
                    yield pd.DataFrame(out, columns=columns)
                    out = []
            if out:
                yield pd.DataFrame(out, columns=columns)


def read_workbooks(spark: SparkSession, path: str, headers: list[str], sheet: str | None = None,
                   header_row: int = 1) -> DataFrame:
    """Read one sheet of every workbook under ``path`` (a folder or glob) into a table of the
    declared ``headers`` (matched ignoring case and surrounding spaces) plus ``sheet_file`` and
    ``sheet_row``. Rows that hold no value are skipped."""
    schema = StructType([StructField(h, StringType()) for h in headers]
                        + [StructField("sheet_file", StringType()), StructField("sheet_row", LongType())])
    # The file source packs workbooks into splits by size; contents are parsed where they are read.
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx").load(path).select("path", "content")
    return files.mapInPandas(lambda it: parse_workbooks(it, headers, sheet, header_row), schema)
