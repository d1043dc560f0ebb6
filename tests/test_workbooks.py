import io
import re
import zipfile
from xml.sax.saxutils import escape, unescape

import pyarrow.parquet as pq

from clientele.plans.churn_data import churn_workbook_ingest
from clientele.schemas import CUSTOMERS_SCHEMA, DOUBLE, INT, LONG, STRING, struct
from clientele.sources.tables import Table
from tests.support import sort_rows, collect_sorted_rows, get_sample_data_dir

SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
RELATIONSHIPS_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
SHEET = struct(id=LONG, name=STRING, score=DOUBLE, tier=INT)


class NumericCell(str):
    """A numeric cell whose text is written to the worksheet verbatim."""


def build_workbook(
    rows: dict[int, list], num_sheets: int = 2, inline_strings: bool = False
) -> bytes:
    """Build an XLSX workbook with ``rows``, keyed by row number, in its second sheet.

    The sheet's file name in the archive is unrelated to its position in the workbook.
    """
    shared_strings = []

    def render_cell(address: str, value) -> str:
        if value is None:
            return ""
        if isinstance(value, NumericCell | int | float):
            return f'<c r="{address}"><v>{value}</v></c>'
        text_runs = (
            f"<r><t>{escape(value[:1])}</t></r><r><t>{escape(value[1:])}</t></r>"
        )
        if inline_strings:
            return f'<c r="{address}" t="inlineStr"><is>{text_runs}<rPh><t>guide</t></rPh></is></c>'
        shared_strings.append(f"<si><t>{escape(value)}</t></si>")
        return f'<c r="{address}" t="s"><v>{len(shared_strings) - 1}</v></c>'

    def render_relationships(*targets: tuple[str, str]) -> str:
        elements = (
            f'<Relationship Id="link{n}" Type="{RELATIONSHIPS_NS}/{rel_type}" Target="{path}"/>'
            for n, (rel_type, path) in enumerate(targets)
        )
        return f"<Relationships>{''.join(elements)}</Relationships>"

    rows_xml = "".join(
        f'<row r="{row_no}">'
        + "".join(map(render_cell, (f"{c}{row_no}" for c in "ABCDEFGH"), row))
        + "</row>"
        for row_no, row in rows.items()
    )
    sheets_xml = "".join(
        f'<sheet name="tab {n}" r:id="link{n}"/>' for n in range(num_sheets)
    )
    parts = {
        "_rels/.rels": render_relationships(("officeDocument", "xl/workbook.xml")),
        "xl/workbook.xml": f'<workbook xmlns="{SPREADSHEET_NS}" xmlns:r="{RELATIONSHIPS_NS}">'
        f"<sheets>{sheets_xml}</sheets></workbook>",
        "xl/_rels/workbook.xml.rels": render_relationships(
            ("worksheet", "sheet2.xml"),
            ("worksheet", "/xl/data.xml"),
            ("sharedStrings", "text.xml"),
        ),
        "xl/sheet2.xml": f'<worksheet xmlns="{SPREADSHEET_NS}"><sheetData/></worksheet>',
        "xl/data.xml": f'<worksheet xmlns="{SPREADSHEET_NS}"><sheetData>{rows_xml}</sheetData></worksheet>',
        "xl/text.xml": f'<sst xmlns="{SPREADSHEET_NS}">{"".join(shared_strings)}</sst>',
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, text in parts.items():
            archive.writestr(name, text)
    return buffer.getvalue()


def test_directory_ingestion_is_idempotent(spark, tmp_path, output):
    workbook_dir = tmp_path / "workbooks"
    workbook_dir.mkdir()
    rows = {1: ["churn", "customer_id"], 2: [1, 10], 3: [1, 10], 4: ["yes", 11]}
    (workbook_dir / "a.xlsx").write_bytes(build_workbook(rows))
    for _ in range(2):
        ingested_df = churn_workbook_ingest(
            spark, "nowhere", output, files=str(workbook_dir)
        )
    assert [row[:5] for row in collect_sorted_rows(ingested_df)] == [
        ("a.xlsx", n, 10, 1, None) for n in (2, 3)
    ]
    (rejected_row,) = Table(spark, f"{output}/rejected_rows").read().collect()
    assert (rejected_row.row_no, rejected_row.cells[:2]) == (4, ["11", "yes"])


def extract_rows_with_regex(file_name: str, content: bytes | None) -> list[tuple]:
    """Extract the valid rows from a sample workbook without using an XML parser."""
    if not zipfile.is_zipfile(io.BytesIO(content or b"")):
        return []
    archive = zipfile.ZipFile(io.BytesIO(content))
    parts = {part: archive.read(part).decode() for part in archive.namelist()}
    sheet_rel_ids = re.findall(r'r:id="(\w+)"', parts["xl/workbook.xml"])
    if len(sheet_rel_ids) < 2:
        return []
    sheet_path = re.search(
        f'Id="{sheet_rel_ids[1]}".*?Target="(.*?)"', parts["xl/_rels/workbook.xml.rels"]
    )[1]
    shared_strings = re.findall(
        r"<si><t.*?>(.*?)</t>", parts.get("xl/sharedStrings.xml", ""), re.S
    )
    cells_by_row = {}
    cell_pattern = r'<c r="([A-Z]+)(\d+)"(?: t="(\w+)")?>(?:<v>|<is><t.*?>)(.*?)</[vt]>'
    for column_ref, row_no, cell_type, text in re.findall(
        cell_pattern, parts[f"xl/{sheet_path}"], re.S
    ):
        raw_value = unescape(shared_strings[int(text)] if cell_type == "s" else text)
        value = (raw_value or None) if cell_type else float(raw_value)
        cells_by_row.setdefault(int(row_no), {})[column_ref] = value
    column_by_header = {
        header: column_ref
        for column_ref, header in reversed(cells_by_row.pop(1).items())
    }

    def matches_type(value, data_type) -> bool:
        if value is None or isinstance(value, str):
            return value is None or data_type == STRING
        return data_type == DOUBLE or (data_type != STRING and value.is_integer())

    rows = []
    for row_no, cells in cells_by_row.items():
        typed_cells = [
            (cells.get(column_by_header.get(field.name)), field.dataType)
            for field in CUSTOMERS_SCHEMA
        ]
        if typed_cells[0][0] is not None and all(
            matches_type(*pair) for pair in typed_cells
        ):
            values = [
                int(v) if v is not None and data_type in (INT, LONG) else v
                for v, data_type in typed_cells
            ]
            rows.append((file_name, row_no, *values))
    return rows


def test_sample_workbook_ingestion_matches_reference_parser(spark):
    sample_dir = get_sample_data_dir("sf0.1")
    files = pq.read_table(f"{sample_dir}/churn_workbooks.parquet").to_pylist()
    expected = [
        row for file in files for row in extract_rows_with_regex(*file.values())
    ]
    assert expected and collect_sorted_rows(
        churn_workbook_ingest(spark, sample_dir)
    ) == sort_rows(expected)
