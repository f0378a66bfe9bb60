"""Workbook decoding on small .xlsx files written by the test itself."""

from __future__ import annotations

import io
import zipfile

import pytest

from tillroll.sources import workbooks

MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
REL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PKG = "http://schemas.openxmlformats.org/package/2006/relationships"


def _cell(ref, value):
    if value is None:
        return f'<c r="{ref}"/>'
    kind, text = value
    if kind == "inline":
        return f'<c r="{ref}" t="inlineStr"><is><t xml:space="preserve">{text}</t></is></c>'
    if kind == "shared":
        return f'<c r="{ref}" t="s"><v>{text}</v></c>'
    if kind == "bool":
        return f'<c r="{ref}" t="b"><v>{text}</v></c>'
    if kind == "error":
        return f'<c r="{ref}" t="e"><v>#N/A</v></c>'
    return f'<c r="{ref}"><v>{text}</v></c>'


def _sheet(rows):
    body = []
    for number, cells in rows:
        refs = "".join(_cell(f"{col}{number}", v) for col, v in cells)
        body.append(f'<row r="{number}">{refs}</row>')
    return f'<worksheet xmlns="{MAIN}"><sheetData>{"".join(body)}</sheetData></worksheet>'


def make_workbook(sheets, shared=None, order=None) -> bytes:
    """A minimal .xlsx package; ``order`` lists sheet part numbers in workbook order."""
    order = order or list(range(1, len(sheets) + 1))
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("[Content_Types].xml", '<Types xmlns="http://schemas.openxmlformats.org/package/2006/content-types"/>')
        z.writestr(
            "_rels/.rels",
            f'<Relationships xmlns="{PKG}"><Relationship Id="r1" Type="{REL}/officeDocument" Target="xl/workbook.xml"/></Relationships>',
        )
        entries = "".join(f'<sheet name="S{n}" sheetId="{n}" r:id="rId{n}"/>' for n in order)
        z.writestr("xl/workbook.xml", f'<workbook xmlns="{MAIN}" xmlns:r="{REL}"><sheets>{entries}</sheets></workbook>')
        rels = "".join(
            f'<Relationship Id="rId{n}" Type="{REL}/worksheet" Target="worksheets/sheet{n}.xml"/>' for n in range(1, len(sheets) + 1)
        )
        z.writestr("xl/_rels/workbook.xml.rels", f'<Relationships xmlns="{PKG}">{rels}</Relationships>')
        for n, rows in enumerate(sheets, start=1):
            z.writestr(f"xl/worksheets/sheet{n}.xml", _sheet(rows))
        if shared is not None:
            items = "".join(
                f"<si><t>{s}</t></si>" if isinstance(s, str) else "<si>" + "".join(f"<r><t>{p}</t></r>" for p in s) + "</si>"
                for s in shared
            )
            z.writestr("xl/sharedStrings.xml", f'<sst xmlns="{MAIN}">{items}</sst>')
    return buf.getvalue()


HEADER = [("A", ("inline", "Customer ID")), ("B", ("shared", "0")), ("C", ("inline", "email")), ("D", ("inline", "phone")),
          ("E", ("inline", "Postal_Code")), ("F", ("inline", "Notes"))]


def _files(spark):
    # Made-up workbooks for the test: names, e-mails and ids are invented.
    good = make_workbook(
        [[
            (1, HEADER),
            (2, [("A", ("num", "5000000001")), ("B", ("shared", "1")), ("C", ("inline", " X@EXAMPLE.COM")), ("D", ("num", "5551234567.0")),
                 ("E", ("num", "2072")), ("F", ("bool", "1"))]),
            (3, [("A", ("num", "7")), ("B", ("error", None)), ("C", ("inline", "")), ("D", ("num", "1.5"))]),
            (5, [("B", ("inline", ""))]),
            (4, [("A", None), ("B", None)]),
            (6, [("C", ("inline", "lonely@example.com"))]),
        ]],
        shared=["Customer Name", ["Ann ", "Lee"]],
    )
    cover_first = make_workbook(
        [[(1, [("A", ("inline", "Customer ID")), ("B", ("inline", "Customer Name"))]), (2, [("A", ("num", "9")), ("B", ("inline", "Zed"))])],
         [(1, [("A", ("inline", "Customer upload"))]), (2, [("A", ("inline", "See next sheet"))])]],
        order=[2, 1],
    )
    broken = good[: len(good) // 2]
    rows = [("good.xlsx", None, good), ("cover.xlsx", None, cover_first), ("broken.xlsx", None, broken)]
    return spark.createDataFrame(rows, "file_name string, uploaded_at timestamp_ntz, content binary")


def test_load_maps_headers_and_values(spark):
    rows = {(r.file_name, r.sheet_row): r for r in workbooks.customer_workbook_load(_files(spark)).collect()}
    assert set(rows) == {("good.xlsx", 2), ("good.xlsx", 3), ("good.xlsx", 6), ("cover.xlsx", 2)}
    first = rows[("good.xlsx", 2)]
    assert (first.customer_id, first.customer_name, first.email, first.phone, first.postal_code) == (
        "5000000001", "Ann Lee", " X@EXAMPLE.COM", "5551234567", "2072")
    assert first.address is None and first.segment is None
    second = rows[("good.xlsx", 3)]
    assert (second.customer_id, second.customer_name, second.email, second.phone) == ("7", None, None, "1.5")
    cover = rows[("cover.xlsx", 2)]
    assert cover.customer_id is None and cover.customer_name is None


def test_rejects_and_audit(spark):
    files = _files(spark)
    rejects = workbooks.customer_workbook_rejects(files).collect()
    assert [(r.file_name, r.reason) for r in rejects] == [("broken.xlsx", "unreadable_file")]
    assert rejects[0].size_bytes == len(files.where("file_name = 'broken.xlsx'").collect()[0].content)
    audit = {r.file_name: r for r in workbooks.workbook_audit(workbooks.workbook_grid(files)).collect()}
    assert not audit["broken.xlsx"].readable and audit["broken.xlsx"].missing_columns == list(workbooks.REQUIRED_CUSTOMER_COLUMNS)
    good = audit["good.xlsx"]
    assert good.readable and good.missing_columns == ["address"] and good.total_rows == 3 and good.unique_ids == 2
    assert good.null_columns == list(workbooks.REQUIRED_CUSTOMER_COLUMNS) and good.duplicate_ids == []
    headers = sorted(r.header for r in workbooks.workbook_headers(files).where("file_name = 'good.xlsx'").collect())
    assert headers == sorted(["Customer ID", "Customer Name", "email", "phone", "Postal_Code", "Notes"])


def test_any_sheet_gives_all_its_columns_under_names_of_their_own(spark):
    # A made-up sheet: repeated, empty, error and missing headers, and a cell right of the header.
    header = [("A", ("inline", "Shop")), ("B", ("inline", "Shop")), ("C", ("inline", "Shop.1")), ("D", ("inline", "")), ("E", ("error", None)), ("F", ("inline", " Shop"))]
    rows = [(1, header), (2, [("A", ("num", "1")), ("B", ("num", "2.0")), ("C", ("bool", "0")), ("E", ("error", None)), ("H", ("inline", "far"))]), (4, [("D", ("num", "4"))])]
    files = spark.createDataFrame(
        [("odd.xlsx", None, make_workbook([rows])), ("empty.xlsx", None, make_workbook([[]])), ("broken.xlsx", None, b"PK")],
        "file_name string, uploaded_at timestamp_ntz, content binary",
    )
    found = {(r.file_name, r.sheet_row): r.cells for r in workbooks.workbook_sheet_load(files).collect()}
    names = ["Shop", "Shop.1", "Shop.1.1", "Unnamed: 3", "Unnamed: 4", " Shop", "Unnamed: 6", "Unnamed: 7"]
    assert found == {
        ("odd.xlsx", 2): dict(zip(names, ["1", "2", "FALSE", None, None, None, None, "far"], strict=True)),
        ("odd.xlsx", 4): dict(zip(names, [None, None, None, "4", None, None, None, None], strict=True)),
    }


@pytest.mark.parametrize("sheet", ['<row r="x"><c><v>1</v></c></row>', '<row r="1"><c r="AAAAA1"><v>1</v></c></row>', '<row r="1048577"><c r="A1"><v>1</v></c></row>'])
def test_sheet_with_impossible_places_is_unreadable_and_others_still_load(spark, sheet):
    # Deliberately malformed workbooks, made up for the test.
    good = make_workbook([[(1, [("A", ("inline", "Customer ID"))]), (2, [("A", ("num", "3"))])]])
    broken = io.BytesIO()
    with zipfile.ZipFile(io.BytesIO(good)) as source, zipfile.ZipFile(broken, "w") as target:
        for name in source.namelist():
            is_sheet = name.startswith("xl/worksheets/")
            target.writestr(name, f'<worksheet xmlns="{MAIN}"><sheetData>{sheet}</sheetData></worksheet>' if is_sheet else source.read(name))
    files = spark.createDataFrame([("bad.xlsx", None, broken.getvalue()), ("good.xlsx", None, good)], "file_name string, uploaded_at timestamp_ntz, content binary")
    assert [(r.file_name, r.customer_id) for r in workbooks.customer_workbook_load(files).collect()] == [("good.xlsx", "3")]
    assert [r.file_name for r in workbooks.customer_workbook_rejects(files).collect()] == ["bad.xlsx"]
