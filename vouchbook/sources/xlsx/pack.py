"""Executor-side XLSX writing: zip rows of worksheet XML into workbooks.

This module is shipped to executors with the job, so any package modules it imports must be shipped too.
"""

from __future__ import annotations

import io
import itertools
import posixpath
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator, Sequence
from contextlib import suppress
from dataclasses import dataclass
from operator import itemgetter
from zipfile import ZIP_DEFLATED, ZipFile

import pyarrow as pa
from pyspark import TaskContext

from vouchbook.sources.task_files import resolve_file_system

# Placeholder in cell addresses, replaced once the row number is known. It cannot occur in escaped text.
ROW_NUMBER_PLACEHOLDER = "<>"
TEXT_CELL_TAGS = (' t="inlineStr"><is><t xml:space="preserve">', "</t></is></c>")
XML_ESCAPES = {"&": "&amp;", "<": "&lt;", ">": "&gt;", "\r": "&#13;"}
TIME_STYLE, DATE_STYLE = 1, 2
HASH_MODULUS = 2**63

# Characters that are invalid in XML, and underscores that would be parsed as the start of an escape sequence.
_NEEDS_ESCAPE = re.compile(
    r"[\x00-\x08\x0b\x0c\x0e-\x1f\ufffe\uffff]|_(?=x[0-9a-fA-F]{4})"
)

_XML_DECLARATION = '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>\n'
_SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_PACKAGE_NS = "http://schemas.openxmlformats.org/package/2006"
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)
_CONTENT_TYPE_PREFIX = "application/vnd.openxmlformats-officedocument.spreadsheetml"

# Static Office Open XML parts that every single-sheet workbook needs in addition to the worksheet.
_FIXED_PARTS = {
    "[Content_Types].xml": (
        f'<Types xmlns="{_PACKAGE_NS}/content-types">'
        '<Default Extension="rels" ContentType="application/vnd.openxmlformats-package.relationships+xml"/>'
        '<Default Extension="xml" ContentType="application/xml"/>'
        f'<Override PartName="/xl/workbook.xml" ContentType="{_CONTENT_TYPE_PREFIX}.sheet.main+xml"/>'
        f'<Override PartName="/xl/worksheets/sheet1.xml" ContentType="{_CONTENT_TYPE_PREFIX}.worksheet+xml"/>'
        f'<Override PartName="/xl/styles.xml" ContentType="{_CONTENT_TYPE_PREFIX}.styles+xml"/></Types>'
    ),
    "_rels/.rels": (
        f'<Relationships xmlns="{_PACKAGE_NS}/relationships">'
        f'<Relationship Id="rId1" Type="{_RELATIONSHIPS_NS}/officeDocument" Target="xl/workbook.xml"/></Relationships>'
    ),
    "xl/workbook.xml": (
        f'<workbook xmlns="{_SPREADSHEET_NS}" xmlns:r="{_RELATIONSHIPS_NS}">'
        '<sheets><sheet name="Sheet1" sheetId="1" r:id="rId1"/></sheets></workbook>'
    ),
    "xl/_rels/workbook.xml.rels": (
        f'<Relationships xmlns="{_PACKAGE_NS}/relationships">'
        f'<Relationship Id="rId1" Type="{_RELATIONSHIPS_NS}/worksheet" Target="worksheets/sheet1.xml"/>'
        f'<Relationship Id="rId2" Type="{_RELATIONSHIPS_NS}/styles" Target="styles.xml"/></Relationships>'
    ),
    "xl/styles.xml": (
        f'<styleSheet xmlns="{_SPREADSHEET_NS}"><numFmts count="2">'
        '<numFmt numFmtId="164" formatCode="yyyy-mm-dd hh:mm:ss"/><numFmt numFmtId="165" formatCode="yyyy-mm-dd"/>'
        '</numFmts><fonts count="1"><font><sz val="11"/><name val="Calibri"/></font></fonts>'
        '<fills count="2"><fill><patternFill patternType="none"/></fill>'
        '<fill><patternFill patternType="gray125"/></fill></fills><borders count="1"><border/></borders>'
        '<cellStyleXfs count="1"><xf numFmtId="0"/></cellStyleXfs><cellXfs count="3"><xf numFmtId="0" xfId="0"/>'
        '<xf numFmtId="164" xfId="0" applyNumberFormat="1"/><xf numFmtId="165" xfId="0" applyNumberFormat="1"/>'
        "</cellXfs></styleSheet>"
    ),
}


@dataclass(frozen=True)
class WorkbookWriter:
    """Writes an export's workbooks under a folder, using file names unique to each task attempt.

    Without ``headers``, the input must include its own header row. A file is closed early once its XML reaches
    ``max_bytes``, so that long strings cannot make it too large to open.
    """

    folder: str
    headers: Sequence[str] | None
    max_rows: int
    max_bytes: float = 256 * 2**20

    def pack_partition(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Write ``(subfolder, xml, hash)`` rows to workbooks, with separate files for each subfolder.

        A null ``xml`` creates a file without adding a row. Yields each file's name, row count, row hash sum and CRC.
        """

        def take_row_xml(rows: Iterable[tuple], hashes: list[int]) -> Iterator[str]:
            for _, xml, row_hash in itertools.islice(rows, self.max_rows):
                if xml is not None:
                    hashes.append(row_hash)
                    yield xml

        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        for subfolder, group in itertools.groupby(rows, itemgetter(0)):
            for file_index, first_row in enumerate(group):
                sheet_rows = take_row_xml(
                    itertools.chain([first_row], group), hashes := []
                )
                name, crc = self.pack(
                    subfolder, sheet_rows, TaskContext.get().partitionId(), file_index
                )
                file_stats = {
                    "size": len(hashes),
                    "hash": sum(hashes) % HASH_MODULUS,
                    "crc": crc,
                }
                yield pa.RecordBatch.from_pylist(
                    [{"subfolder": subfolder, "file_name": name} | file_stats]
                )

    def pack(
        self,
        subfolder: str,
        rows: Iterable[str] = (),
        partition: int = 0,
        index: int = 0,
    ) -> tuple[str, int]:
        """Write one workbook and return its path relative to ``folder`` and its CRC-32 checksum."""
        if not re.fullmatch(r"([^\W_][\w .-]*)?", subfolder):
            raise ValueError(f"{subfolder!r} cannot be the name of a subfolder.")
        part_path = posixpath.join(
            subfolder, f"part-{partition:05d}-{index:04d}-{uuid.uuid4().hex}.xlsx"
        )
        fs, folder = resolve_file_system(self.folder)
        header_rows = [_serialize_header_cells(self.headers)] if self.headers else []
        content = _build_workbook(itertools.chain(header_rows, rows), self.max_bytes)
        # Not recursive: once the staging folder has been moved, a zombie task attempt must fail, not recreate it.
        fs.create_dir(posixpath.join(folder, subfolder), recursive=False)
        with fs.open_output_stream(f"{folder}/{part_path}") as file:
            file.write(content)
        return part_path, zlib.crc32(content)

    def discard(
        self, orphan_files: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Delete orphan workbooks left in this run's staging folder by failed task attempts. Safe to retry."""
        fs, folder = resolve_file_system(self.folder)
        for batch in orphan_files:
            for name in batch["file_name"].to_pylist():
                with suppress(FileNotFoundError):
                    fs.delete_file(f"{folder}/{name}")
            yield batch


def column_letters(position: int) -> str:
    """Convert a zero-based column index to spreadsheet column letters: A to Z, then AA and so on."""
    quotient, remainder = divmod(position, 26)
    return (column_letters(quotient - 1) if quotient else "") + chr(
        ord("A") + remainder
    )


def _build_workbook(rows: Iterable[str], max_bytes: float) -> bytes:
    """Build an XLSX file in memory, consuming rows until they run out or the sheet XML reaches ``max_bytes``."""
    buffer = io.BytesIO()
    with ZipFile(buffer, "w", ZIP_DEFLATED, compresslevel=1) as archive:
        for path, xml in _FIXED_PARTS.items():
            archive.writestr(path, _XML_DECLARATION + xml)
        with archive.open("xl/worksheets/sheet1.xml", "w") as sheet:
            size = sheet.write(
                f'{_XML_DECLARATION}<worksheet xmlns="{_SPREADSHEET_NS}"><sheetData>'.encode()
            )
            for row_number, cells in enumerate(rows, 1):
                size += sheet.write(_serialize_row(row_number, cells))
                if size >= max_bytes:
                    break
            sheet.write(b"</sheetData></worksheet>")
    return buffer.getvalue()


def _serialize_header_cells(headers: Sequence[str]) -> str:
    contents = (
        header.translate(str.maketrans(XML_ESCAPES)).join(TEXT_CELL_TAGS)
        for header in headers
    )
    return "".join(
        f'<c r="{column_letters(position)}1"{content}'
        for position, content in enumerate(contents)
    )


def _serialize_row(row_number: int, cells: str) -> bytes:
    if "_x" in cells or not cells.isprintable():
        cells = _NEEDS_ESCAPE.sub(lambda match: f"_x{ord(match[0]):04X}_", cells)
    return f'<row r="{row_number}">{cells.replace(ROW_NUMBER_PLACEHOLDER, str(row_number))}</row>'.encode()
