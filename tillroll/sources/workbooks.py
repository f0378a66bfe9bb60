"""Decoding uploaded customer workbooks (``.xlsx``) where they are stored.

An ``.xlsx`` file is a zip archive of XML parts (ECMA-376). The per-file
decoding, from bytes to a grid of text cells, is a small Python helper run on
the executors through ``mapInPandas``: each task decodes the workbooks of its
own partition, so no file passes through the driver. Everything after the
grid (header normalization, mapping to customer columns, audits, merges) is
built-in Spark.

Decoding rules: the first sheet in workbook order is read; its first row is
the header. Cell values become text: shared and inline strings as stored
(rich-text runs joined), numbers in their stored form with whole numbers
written without a decimal point, booleans as 'TRUE' or 'FALSE', formula
results as cached, and error cells and cells holding empty text as NULL. A row counts when at least one
of its cells holds a value.
"""

from __future__ import annotations

import io
import posixpath
import re
import sys
import zipfile
from collections.abc import Iterator
from decimal import Decimal, InvalidOperation
from xml.etree import ElementTree

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.text import normalize_header
from tillroll.sources.tables import one_file_each, spread_files
from tillroll.schema import CUSTOMER_COLUMNS

MAIN_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
REL_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PKG_REL_NS = "http://schemas.openxmlformats.org/package/2006/relationships"
OFFICE_DOCUMENT_TYPE = REL_NS + "/officeDocument"

REQUIRED_CUSTOMER_COLUMNS = ("customer_id", "customer_name", "email", "phone", "address")
UNREADABLE_FILE = "unreadable_file"

# The largest sheet of the file format ends at column XFD and row 1,048,576.
MOST_COLUMNS = 16_384
MOST_ROWS = 1_048_576

GRID_SCHEMA = (
    "file_name string, uploaded_at timestamp_ntz, readable boolean, reason string, sheet_row int, "
    "header array<string>, names array<string>, cells array<string>, size_bytes bigint"
)

_CELL_REF = re.compile(r"^([A-Z]+)([0-9]*)$")

# The decoding functions run in executor Python workers, which may not have
# this package installed; ship this module's code with the task instead.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class UnreadableWorkbook(Exception):
    """The bytes are not a spreadsheet package we can open."""


def _q(tag: str) -> str:
    return f"{{{MAIN_NS}}}{tag}"


def _column_index(ref: str | None, fallback: int) -> int:
    """Zero-based column of a cell reference such as 'AB12'."""
    if not ref:
        return fallback
    m = _CELL_REF.match(ref.upper())
    if not m:
        return fallback
    index = 0
    for ch in m.group(1):
        index = index * 26 + (ord(ch) - ord("A") + 1)
    return index - 1


def _text_of(node) -> str:
    """Concatenated text of the ``t`` elements of a string item, skipping phonetic runs."""
    parts = []
    for child in node:
        if child.tag == _q("t"):
            parts.append(child.text or "")
        elif child.tag == _q("r"):
            for t in child.iter(_q("t")):
                parts.append(t.text or "")
    return "".join(parts)


def _number_text(raw: str) -> str:
    """A stored number as text; whole numbers without a decimal point."""
    text = raw.strip()
    if re.fullmatch(r"[+-]?[0-9]+", text):
        return text
    try:
        value = Decimal(text)
    except InvalidOperation:
        return raw
    if value.is_finite() and value.adjusted() <= 308 and value == value.to_integral_value():
        return str(int(value))
    return raw


def _part_path(base_dir: str, target: str) -> str:
    if target.startswith("/"):
        return target.lstrip("/")
    return posixpath.normpath(posixpath.join(base_dir, target))


def _read_part(archive: zipfile.ZipFile, name: str) -> bytes:
    try:
        return archive.read(name)
    except KeyError as err:
        raise UnreadableWorkbook(f"missing part {name}") from err


def _first_sheet_part(archive: zipfile.ZipFile) -> tuple[str, str]:
    """Paths of the workbook part and of its first sheet in workbook order."""
    workbook = "xl/workbook.xml"
    if "_rels/.rels" in archive.namelist():
        rels = ElementTree.fromstring(archive.read("_rels/.rels"))
        for rel in rels.iter(f"{{{PKG_REL_NS}}}Relationship"):
            if rel.get("Type") == OFFICE_DOCUMENT_TYPE:
                workbook = _part_path("", rel.get("Target", workbook))
                break
    book = ElementTree.fromstring(_read_part(archive, workbook))
    sheets = book.find(_q("sheets"))
    first = None if sheets is None else sheets.find(_q("sheet"))
    if first is None:
        raise UnreadableWorkbook("workbook lists no sheet")
    rel_id = first.get(f"{{{REL_NS}}}id")
    base_dir = posixpath.dirname(workbook)
    rels_path = posixpath.join(base_dir, "_rels", posixpath.basename(workbook) + ".rels")
    rels = ElementTree.fromstring(_read_part(archive, rels_path))
    for rel in rels.iter(f"{{{PKG_REL_NS}}}Relationship"):
        if rel.get("Id") == rel_id:
            return workbook, _part_path(base_dir, rel.get("Target", ""))
    raise UnreadableWorkbook("first sheet has no part")


def _shared_strings(archive: zipfile.ZipFile, workbook: str) -> list[str]:
    name = posixpath.join(posixpath.dirname(workbook), "sharedStrings.xml")
    if name not in archive.namelist():
        return []
    root = ElementTree.fromstring(archive.read(name))
    return [_text_of(si) for si in root.iter(_q("si"))]


def _cell_value(cell, shared: list[str]) -> tuple[bool, str | None]:
    """(holds a value, text value) of one ``c`` element."""
    kind = cell.get("t", "n")
    if kind == "inlineStr":
        node = cell.find(_q("is"))
        text = None if node is None else _text_of(node)
        # A cell holding empty text shows as empty, and empty cells are NULL.
        return (bool(text), text or None)
    v = cell.find(_q("v"))
    raw = None if v is None else v.text
    if raw is None:
        return False, None
    if kind == "s":
        try:
            text = shared[int(raw)]
        except (ValueError, IndexError):
            return True, None
        return (bool(text), text or None)
    if kind == "b":
        return True, "TRUE" if raw.strip() == "1" else "FALSE"
    if kind == "e":
        return True, None
    if kind in ("str", "d"):
        return (raw != "", raw or None)
    return True, _number_text(raw)


def _sheet_rows(root, shared: list[str]) -> list[tuple[int, list[str | None]]]:
    """(row number, cells by column) of each row of a sheet that holds a value."""
    data = root.find(_q("sheetData"))
    rows: list[tuple[int, list[str | None]]] = []
    previous = 0
    for row in () if data is None else data.iter(_q("row")):
        previous = number = int(row.get("r") or previous + 1)
        cells: dict[int, str | None] = {}
        position = -1
        for cell in row.iter(_q("c")):
            position = _column_index(cell.get("r"), position + 1)
            if position >= MOST_COLUMNS or number > MOST_ROWS:
                raise UnreadableWorkbook(f"a cell lies outside of any sheet: {cell.get('r')}")
            has, value = _cell_value(cell, shared)
            if has:
                cells[position] = value
        if cells:
            rows.append((number, [cells.get(i) for i in range(max(cells) + 1)]))
    return rows


def decode_workbook(content: bytes) -> list[tuple[int, list[str | None]]]:
    """Rows of the first sheet as (row number, cells by column); raises if unreadable.

    Only rows holding at least one value are returned; the first one returned
    is the header.
    """
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
        workbook, sheet = _first_sheet_part(archive)
        return _sheet_rows(ElementTree.fromstring(_read_part(archive, sheet)), _shared_strings(archive, workbook))
    except Exception as err:  # files fail in many ways: unknown compression, missing parts, row numbers that are none, ...
        raise UnreadableWorkbook(str(err)) from err


def column_names(header: list[str | None], width: int) -> list[str]:
    """A name of its own for each of a sheet's columns.

    A column is named by its header cell, or else by its position counted from 0. A name used further left
    gets '.1', '.2' and so on.
    """
    names: dict[str, None] = {}
    repeats: dict[str, int] = {}
    for position in range(width):
        written = (header[position] if position < len(header) else None) or f"Unnamed: {position}"
        name = written
        while name in names:
            repeats[written] = repeats.get(written, 0) + 1
            name = f"{written}.{repeats[written]}"
        names[name] = None
    return list(names)


def _grid_of_files(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    columns = ["readable", "reason", "sheet_row", "header", "names", "cells"]
    for batch in one_file_each(batches):
        for file_name, uploaded_at, content in zip(batch["file_name"], batch["uploaded_at"], batch["content"]):
            data = bytes(content) if content is not None else b""
            try:
                rows = decode_workbook(data)
            except UnreadableWorkbook:
                found = [(False, UNREADABLE_FILE, None, None, None, None)]
            else:
                header = rows[0][1] if rows else []
                names = column_names(header, max((len(cells) for _, cells in rows), default=0))
                # One marker row per readable file carries its header even without data rows.
                found = [(True, None, None, header, names, None), *((True, None, number, header, names, cells) for number, cells in rows[1:])]
            frame = pd.DataFrame(found, columns=columns)
            frame.insert(0, "file_name", file_name)
            frame.insert(1, "uploaded_at", pd.Series([uploaded_at] * len(frame), dtype="datetime64[us]"))
            frame["size_bytes"] = len(data)
            yield frame


def workbook_grid(workbooks: DataFrame) -> DataFrame:
    """Decoded cells of every workbook.

    Columns: file_name, uploaded_at, readable, reason, sheet_row, header (the
    first row's cells as written), names (see :func:`column_names`), cells,
    size_bytes and norm_header. Each file has one marker row with NULL
    sheet_row, then one row per data row. The functions below that take a grid
    can share a saved one, so that no file is decoded twice.
    """
    grid = spread_files(workbooks.select("file_name", "uploaded_at", "content")).mapInPandas(_grid_of_files, GRID_SCHEMA)
    return grid.withColumn("norm_header", F.transform("header", lambda h: normalize_header(h)))


def _cell_under(name: str):
    position = F.array_position(F.col("norm_header"), F.lit(name))
    return F.when(position > 0, F.get(F.col("cells"), (position - 1).cast("int")))


def grid_rows(grid: DataFrame) -> DataFrame:
    """Data rows of a grid mapped onto the customer columns, with upload time and normalized header."""
    return grid.where(F.col("sheet_row").isNotNull()).select(
        "file_name", "uploaded_at", "sheet_row", "norm_header", *[_cell_under(c).alias(c) for c in CUSTOMER_COLUMNS]
    )


def workbook_rows(workbooks: DataFrame) -> DataFrame:
    """Data rows of every workbook; see :func:`grid_rows`."""
    return grid_rows(workbook_grid(workbooks))


def customer_workbook_load(workbooks: DataFrame) -> DataFrame:
    """Data rows of each readable workbook's first sheet, mapped onto the customer columns.

    Columns: file_name, sheet_row and the eleven customer columns as text.
    Headers are matched after normalization; absent headers give NULL.
    """
    return workbook_rows(workbooks).select("file_name", "sheet_row", *CUSTOMER_COLUMNS)


def workbook_sheet_load(workbooks: DataFrame) -> DataFrame:
    """Data rows of each readable workbook's first sheet, with whatever columns the sheet has.

    `cells` maps every column's name to the row's cell as text (NULL for an empty or error cell), so all rows
    of one workbook have the same keys. Names are those of :func:`column_names`.
    """
    cells = F.map_from_arrays("names", F.transform("names", lambda _, position: F.get("cells", position)))
    return workbook_grid(workbooks).where("sheet_row IS NOT NULL").select("file_name", "sheet_row", cells.alias("cells"))


def grid_rejects(grid: DataFrame) -> DataFrame:
    """The workbooks of a grid that cannot be opened: file_name, uploaded_at, reason, size_bytes."""
    return grid.where("NOT readable").select("file_name", "uploaded_at", "reason", "size_bytes")


def customer_workbook_rejects(workbooks: DataFrame) -> DataFrame:
    """Workbooks that cannot be opened; see :func:`grid_rejects`."""
    return grid_rejects(workbook_grid(workbooks))


def workbook_audit(grid: DataFrame) -> DataFrame:
    """Quality report per workbook of a grid.

    Columns: file_name, readable, missing_columns, total_rows, unique_ids,
    null_columns (all five when a required column is missing or the file is
    unreadable) and duplicate_ids (customer_id texts on two or more rows).
    """
    markers = grid.where(F.col("sheet_row").isNull()).select("file_name", "readable", "norm_header")
    rows = grid.where(F.col("sheet_row").isNotNull()).select(
        "file_name", *[_cell_under(c).alias(c) for c in REQUIRED_CUSTOMER_COLUMNS]
    )
    per_id = rows.groupBy("file_name", "customer_id").agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.max(F.col(c).isNull()).alias(f"_null_{c}") for c in REQUIRED_CUSTOMER_COLUMNS],
    )
    per_file = per_id.groupBy("file_name").agg(
        F.sum("_rows").alias("total_rows"),
        F.count("customer_id").alias("unique_ids"),
        *[F.max(f"_null_{c}").alias(f"_null_{c}") for c in REQUIRED_CUSTOMER_COLUMNS],
        F.sort_array(F.collect_list(F.when(F.col("_rows") > 1, F.col("customer_id")))).alias("duplicate_ids"),
    )
    required = F.array(*[F.lit(c) for c in REQUIRED_CUSTOMER_COLUMNS])
    header = F.coalesce("norm_header", F.array().cast("array<string>"))
    missing = F.filter(required, lambda c: ~F.array_contains(F.array_compact(header), c))
    nulls = F.filter(F.array(*[F.when(F.col(f"_null_{c}"), F.lit(c)) for c in REQUIRED_CUSTOMER_COLUMNS]), lambda c: c.isNotNull())
    empty = F.array().cast("array<string>")
    return markers.join(per_file, "file_name", "left").select(
        "file_name",
        "readable",
        F.when(F.col("readable"), missing).otherwise(required).alias("missing_columns"),
        F.coalesce("total_rows", F.lit(0)).cast("bigint").alias("total_rows"),
        F.coalesce("unique_ids", F.lit(0)).cast("bigint").alias("unique_ids"),
        F.when(~F.col("readable") | (F.size(missing) > 0), required).otherwise(F.coalesce(nulls, empty)).alias("null_columns"),
        F.coalesce("duplicate_ids", empty).alias("duplicate_ids"),
    )


def workbook_headers(workbooks: DataFrame) -> DataFrame:
    """Non-empty header cells (as written) of each readable workbook's first sheet."""
    markers = workbook_grid(workbooks).where(F.col("sheet_row").isNull() & F.col("readable"))
    return (
        markers.select("file_name", F.explode("header").alias("header"))
        .where(F.col("header").isNotNull() & (F.col("header") != ""))
        .distinct()
    )
