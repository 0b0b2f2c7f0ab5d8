"""An XLSX builder using hand-written XML, and a naive reference reader. Neither shares code with the library."""

from __future__ import annotations

import io
import re
import zipfile
from collections import Counter
from dataclasses import dataclass
from datetime import datetime, timedelta
from decimal import Decimal
from xml.etree import ElementTree
from xml.sax.saxutils import escape

REQUIRED_HEADERS = [
    "nombre_del_cliente_referidor",
    "Created_referido",
    "instalaciones_tiempo_kustomer",
    "phone_referido",
    "codigo_referidos",
    "suscripcion_status",
    "instal_valid (from suscripciones)",
    "state_stepper (from Site)",
]
UPLOAD_SCHEMA = (
    "workbook_id bigint, file_name string, uploaded_at timestamp_ntz, file_bytes binary"
)

_MISSING_VALUE_PATTERN = re.compile(
    r"#?N/?A|n/a|#N/A N/A|<NA>|NULL|null|-?NaN|-?nan|-?1\.#(IND|QNAN)"
)
_MAIN_XMLNS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)
# Styles 1 and 2 are date formats. Style 3 contains date format characters only inside literals.
_STYLES_XML = (
    f'<styleSheet {_MAIN_XMLNS}><numFmts><numFmt numFmtId="164" formatCode="[$-C0A]dd\\-mmm\\-yy"/>'
    '<numFmt numFmtId="165" formatCode="[Red]0&quot; days&quot;"/></numFmts>'
    '<cellXfs><xf numFmtId="0"/><xf numFmtId="22"/><xf numFmtId="164"/><xf numFmtId="165"/></cellXfs></styleSheet>'
)


@dataclass(frozen=True)
class RawCell:
    """A cell specified by its raw XML attributes and content."""

    attributes: str
    content: str = ""


def make_workbook(
    rows: list[list] | str, *, shared: list[str] = (), from_1904: bool = False
) -> bytes:
    """Build a workbook with ``rows`` (value lists or raw XML) in its first worksheet, stored as ``sheet2.xml``."""
    rows_xml = (
        rows
        if isinstance(rows, str)
        else "".join(
            _build_row_xml(row_number, row) for row_number, row in enumerate(rows, 1)
        )
    )
    targets = [
        ("worksheet", "worksheets/sheet1.xml"),
        ("worksheet", "/xl/worksheets/sheet2.xml"),
        ("styles", "styles.xml"),
        ("sharedStrings", "sharedStrings.xml"),
    ]
    parts = {
        "_rels/.rels": _links([("officeDocument", "xl/workbook.xml")]),
        "xl/_rels/workbook.xml.rels": _links(targets),
        "xl/workbook.xml": (
            f'<workbook {_MAIN_XMLNS} xmlns:r="{_RELATIONSHIPS_NS}"><workbookPr date1904="{int(from_1904)}"/><sheets>'
            '<sheet name="Data" sheetId="2" r:id="rId2"/><sheet name="Draft" sheetId="1" r:id="rId1"/>'
            "</sheets></workbook>"
        ),
        "xl/worksheets/sheet1.xml": f"<worksheet {_MAIN_XMLNS}><sheetData>{_build_row_xml(1, ['draft'])}</sheetData></worksheet>",
        "xl/worksheets/sheet2.xml": f"<worksheet {_MAIN_XMLNS}><sheetData>{rows_xml}</sheetData></worksheet>",
        "xl/styles.xml": _STYLES_XML,
        "xl/sharedStrings.xml": f"<sst {_MAIN_XMLNS}>{''.join(f'<si>{item}</si>' for item in shared)}</sst>",
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for path, xml in parts.items():
            archive.writestr(path, xml)
    return buffer.getvalue()


@dataclass(frozen=True)
class Sheet:
    """A parsed worksheet. ``rows`` maps row numbers to non-missing cells, as ``header: (type, text)`` in column order."""

    headers: list[str]
    rows: dict[int, dict[str, tuple[str, str]]]

    @property
    def is_usable(self) -> bool:
        return set(REQUIRED_HEADERS) <= set(self.headers)

    def texts(
        self, row_number: int, headers: list[str] = REQUIRED_HEADERS
    ) -> list[str | None]:
        return [
            self.rows[row_number].get(header, (None, None))[1] for header in headers
        ]


def read_reference_sheet(file_bytes: bytes) -> Sheet | None:
    """Load the entire first worksheet into memory, or return None if the file is unreadable."""
    try:
        grid = _read_cell_grid(zipfile.ZipFile(io.BytesIO(file_bytes)))
    except (zipfile.BadZipFile, KeyError, ElementTree.ParseError):
        return None
    headers, header_counts = [], Counter()
    for col_index in range(max((col_index + 1 for _, col_index in grid), default=0)):
        name = grid.get((1, col_index), (None, f"Unnamed: {col_index}"))[1]
        headers.append(f"{name}.{header_counts[name]}" if header_counts[name] else name)
        header_counts[name] += 1
    valid_cells = {
        position: cell
        for position, cell in grid.items()
        if cell[0] != "error" and not _MISSING_VALUE_PATTERN.fullmatch(cell[1])
    }
    row_numbers = range(2, max((row_number for row_number, _ in grid), default=1) + 1)
    rows = {
        n: {
            name: valid_cells[n, col_index]
            for col_index, name in enumerate(headers)
            if (n, col_index) in valid_cells
        }
        for n in row_numbers
    }
    return Sheet(headers, rows)


def _read_cell_grid(archive: zipfile.ZipFile) -> dict[tuple[int, int], tuple[str, str]]:
    def parse_part(path: str) -> ElementTree.Element:
        return ElementTree.fromstring(archive.read("xl/" + path.removeprefix("/xl/")))

    workbook = parse_part("workbook.xml")
    styles = parse_part("styles.xml")
    sheet_rel_id = workbook.find(".//{*}sheet").get(f"{{{_RELATIONSHIPS_NS}}}id")
    sheet = parse_part(
        parse_part("_rels/workbook.xml.rels")
        .find(f"*[@Id='{sheet_rel_id}']")
        .get("Target")
    )
    shared_strings = (
        list(parse_part("sharedStrings.xml"))
        if "xl/sharedStrings.xml" in archive.namelist()
        else []
    )
    custom_date_format_ids = {
        item.get("numFmtId")
        for item in styles.findall(".//{*}numFmt")
        if "yy" in item.get("formatCode")
    }
    is_date_style = [
        style.get("numFmtId") in {"14", "22", *custom_date_format_ids}
        for style in styles.find("{*}cellXfs")
    ]
    epoch = (
        datetime(1899, 12, 30)
        if workbook.find("*[@date1904='1']") is None
        else datetime(1904, 1, 1)
    )

    grid = {}
    for cell in sheet.findall(".//{*}c"):
        cell_type = cell.get("t")
        value = cell.findtext("{*}v") or ""
        if cell_type in ("s", "inlineStr"):
            source = shared_strings[int(value)] if cell_type == "s" else cell
            data_type = "string"
            text = "".join(node.text or "" for node in source.findall(".//{*}t"))
        elif cell_type == "b":
            data_type = "boolean"
            text = str(value == "1").lower()
        elif cell_type in ("str", "e") or not value:
            data_type = "error" if cell_type == "e" else "string"
            text = value
        elif is_date_style[int(cell.get("s", 0))]:
            data_type = "timestamp_ntz"
            text = str(epoch + timedelta(seconds=round(Decimal(value) * 86400)))
        else:
            text = f"{Decimal(repr(float(value))).normalize():f}"
            data_type = (
                "bigint" if "." not in text and abs(int(text)) < 2**63 else "double"
            )
        col_letters, row_number = re.fullmatch(r"([A-Z]+)(\d+)", cell.get("r")).groups()
        col_index = (
            sum(
                (ord(letter) - 64) * 26**power
                for power, letter in enumerate(reversed(col_letters))
            )
            - 1
        )
        if text:
            grid[int(row_number), col_index] = data_type, text
    return grid


def _links(targets: list[tuple[str, str]]) -> str:
    relationships = (
        f'<Relationship Id="rId{rel_id}" Type="{_RELATIONSHIPS_NS}/{rel_type}" Target="{target}"/>'
        for rel_id, (rel_type, target) in enumerate(targets, 1)
    )
    namespace = "http://schemas.openxmlformats.org/package/2006/relationships"
    return (
        f'<Relationships xmlns="{namespace}">{"".join(relationships)}</Relationships>'
    )


def _build_row_xml(row_number: int, values: list) -> str:
    cells = []
    for col_index, value in enumerate(values):
        if isinstance(value, str):
            value = RawCell(
                't="inlineStr"', f'<is><t xml:space="preserve">{escape(value)}</t></is>'
            )
        elif isinstance(value, (int, float)):
            value = RawCell(
                't="b"' if isinstance(value, bool) else "", f"<v>{+value}</v>"
            )
        if value is not None:
            cells.append(
                f'<c r="{chr(65 + col_index)}{row_number}" {value.attributes}>{value.content}</c>'
            )
    return f'<row r="{row_number}">{"".join(cells)}</row>' if cells else ""
