"""Contact lists uploaded as spreadsheet workbooks (``.xlsx``).

A folder holds one workbook per job. Files are read as binary rows and parsed
inside the tasks (``mapInPandas``), so a folder of many workbooks is read in
parallel, one file per task at most. A task holds the file, its shared strings
and some thousand rows at a time, never a whole sheet. Only the first sheet counts, and every cell is
read as text: shared strings, inline strings and numbers as written.

The parsed sheet rows then take the same path as uploaded CSV lines: row 1 is
the header, validated against the job's four mapped names, and the mapped
cells become ``co_id, original_id, full_name, line``.
"""

from __future__ import annotations

import io
import posixpath
import re
import sys
import zipfile
from collections.abc import Iterator
from itertools import islice
from typing import IO
from xml.etree import ElementTree

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lineproof.sources.uploads import MAPPED_FIELDS

cloudpickle.register_pickle_by_value(sys.modules[__name__])

ROWS_AT_ONCE = 10_000
SHEET_ROWS_SCHEMA = "path string, sheet_row int, cells array<string>"

_MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
_PKG_REL = "{http://schemas.openxmlformats.org/package/2006/relationships}"


def _column_index(ref: str) -> int:
    """Zero-based column of a cell reference such as ``C12``."""
    letters = re.match(r"[A-Z]+", ref).group(0)
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _text(node) -> str:
    return "".join(t.text or "" for t in node.iter(f"{_MAIN}t"))


def _elements(part: IO[bytes], tag: str) -> Iterator[ElementTree.Element]:
    """Each element with this tag, whole, one at a time: those already used are dropped, so memory stays flat."""
    parents: list[ElementTree.Element] = []
    for event, node in ElementTree.iterparse(part, ("start", "end")):
        if event == "start":
            parents.append(node)
            continue
        parents.pop()
        if node.tag == tag:
            yield node
            parents[-1].clear()


def _first_sheet_path(book: zipfile.ZipFile) -> str:
    workbook = ElementTree.fromstring(book.read("xl/workbook.xml"))
    first = workbook.find(f"{_MAIN}sheets/{_MAIN}sheet")
    rel_id = first.get(f"{_REL}id")
    rels = ElementTree.fromstring(book.read("xl/_rels/workbook.xml.rels"))
    for rel in rels.iter(f"{_PKG_REL}Relationship"):
        if rel.get("Id") == rel_id:
            target = rel.get("Target")
            return target.lstrip("/") if target.startswith("/") else posixpath.normpath(f"xl/{target}")
    raise ValueError("workbook has no first sheet")


def sheet_rows(content: bytes) -> Iterator[tuple[int, list[str | None]]]:
    """``(row number, cells)`` of the first sheet; empty cells are None."""
    book = zipfile.ZipFile(io.BytesIO(content))
    shared: list[str] = []
    if "xl/sharedStrings.xml" in book.namelist():
        with book.open("xl/sharedStrings.xml") as strings:
            shared = [_text(si) for si in _elements(strings, f"{_MAIN}si")]
    with book.open(_first_sheet_path(book)) as sheet:
        for row in _elements(sheet, f"{_MAIN}row"):
            cells: dict[int, str] = {}
            for pos, cell in enumerate(row.iter(f"{_MAIN}c")):
                ref = cell.get("r")
                col = _column_index(ref) if ref else pos
                kind = cell.get("t")
                if kind == "inlineStr":
                    value = _text(cell)
                elif kind == "s":
                    v = cell.find(f"{_MAIN}v")
                    value = shared[int(v.text)] if v is not None and v.text is not None else None
                else:
                    v = cell.find(f"{_MAIN}v")
                    value = v.text if v is not None else None
                if value is not None and value != "":
                    cells[col] = value
            width = max(cells) + 1 if cells else 0
            yield int(row.get("r")), [cells.get(i) for i in range(width)]


def _parse_files(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for path, content in zip(batch["path"], batch["content"]):
            rows = sheet_rows(bytes(content))
            while part := list(islice(rows, ROWS_AT_ONCE)):
                yield pd.DataFrame([(path, n, cells) for n, cells in part], columns=["path", "sheet_row", "cells"])


def read_sheet_rows(spark: SparkSession, folder: str) -> DataFrame:
    """``(path, sheet_row, cells)`` of the first sheet of every ``.xlsx`` file in ``folder``."""
    files = (spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx").load(folder)
             .select("path", "content"))
    # Small files are packed into few scan splits; a round-robin spread over
    # the cores (a fixed count, which adaptive execution keeps) lets them be
    # parsed in parallel. Each workbook is still parsed whole by one task.
    files = files.repartition(max(1, spark.sparkContext.defaultParallelism * 2))
    return files.mapInPandas(_parse_files, SHEET_ROWS_SCHEMA)


def map_workbook_columns(rows: DataFrame, jobs: DataFrame, job_pattern: str) -> DataFrame:
    """``(source_id, sheet_row, co_id, original_id, full_name, line)`` from parsed sheet rows.

    ``job_pattern`` is a regular expression whose first group is the job id in
    the file path. A job whose header lacks one of its mapped names gives no
    rows; data rows with more cells than the header are dropped.
    """
    keyed = rows.withColumn("source_id", F.regexp_extract("path", job_pattern, 1).cast("long"))
    header = (keyed.where(F.col("sheet_row") == 1)
              .select("source_id", F.transform("cells", lambda c: F.trim(F.coalesce(c, F.lit("")))).alias("header")))
    mapping = jobs.select("source_id", *MAPPED_FIELDS)
    positions = {dst: F.array_position("header", F.col(src)) for src, dst in MAPPED_FIELDS.items()}
    valid = F.lit(True)
    for pos in positions.values():
        valid = valid & (F.coalesce(pos, F.lit(0)) > 0)
    h = (header.join(mapping, "source_id", "inner")
         .select("source_id", F.size("header").alias("_width"),
                 *[p.alias(f"_pos_{dst}") for dst, p in positions.items()])
         .where(valid))
    data = (keyed.where(F.col("sheet_row") > 1).join(h, "source_id", "inner")
            .where(F.size("cells") <= F.col("_width")))
    cols = [F.get(F.col("cells"), F.col(f"_pos_{dst}") - 1).alias(dst) for dst in MAPPED_FIELDS.values()]
    return data.select("source_id", "sheet_row", *cols)
