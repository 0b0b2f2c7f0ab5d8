"""Executor-side XLSX parsing: decode workbook bytes into the cells of the first worksheet.

This module is shipped to the executors with the job, so it imports nothing from the package.
"""

from __future__ import annotations

import io
import itertools
import math
import posixpath
import re
from collections.abc import Collection, Iterable, Iterator
from datetime import datetime, timedelta
from functools import cache
from xml.etree.ElementTree import Element, TreeBuilder, XMLParser, fromstring
from zipfile import ZipFile

import numpy as np
import pyarrow as pa

_MAX_ROWS, _MAX_COLUMNS = 1_048_576, 16_384
_ROWS_PER_BATCH = 1_024
_HELD_BYTES = 128 * 2**20
# Small chunks keep few XML elements alive at once, so Python's garbage collector rarely runs.
_XML_CHUNK_BYTES = 16_384
_ERROR_CELL = ("error", "#ERROR")

# IDs of the built-in date and time number formats.
_DATE_FORMAT_IDS = {*range(14, 23), *range(27, 37), *range(45, 48), *range(50, 59)}
# Parts of a custom format that are not placeholders: quoted or escaped text, padding, colours and locales.
_FORMAT_LITERALS = re.compile(r'"[^"]*"|[\\_*].|\[(?![hms]+\])[^\]]*\]')
_ESCAPED_CHARACTER = re.compile(r"_x(?![dD][89a-fA-F])([0-9a-fA-F]{4})_")


def unpack_uploads(
    uploads: Iterable[pa.RecordBatch],
    row_schema: pa.Schema,
    required: Collection[str],
    wanted: Collection[str] | None,
) -> Iterator[pa.RecordBatch]:
    """Expand each upload's ``file_bytes`` into sheet rows. Row 1 holds the headers, or the error for a corrupt file.

    Later rows hold the cells of the ``wanted`` columns (all if None). If ``wanted`` is empty, only row 1 is emitted.
    """
    for batch in uploads:
        upload_metadata = batch.drop_columns(["file_bytes"])
        schema = pa.unify_schemas([upload_metadata.schema, row_schema])
        buffered_batches = []
        n_rows = 0
        for index, content in enumerate(batch["file_bytes"]):
            for columns in _parse_workbook(content.as_py(), required, wanted):
                row_metadata = upload_metadata.take(np.full(len(columns[0]), index))
                buffered_batches.append(
                    pa.record_batch([*row_metadata.columns, *columns], schema=schema)
                )
                if (n_rows := n_rows + len(row_metadata)) >= _ROWS_PER_BATCH:
                    yield pa.concat_batches(buffered_batches)
                    buffered_batches, n_rows = [], 0
        if buffered_batches:
            yield pa.concat_batches(buffered_batches)


def _parse_workbook(
    content: bytes, required: Collection[str], wanted: Collection[str] | None
) -> Iterator[list]:
    """Parse a workbook into batches of the columns ``sheet_row``, ``error``, ``headers``, ``is_usable`` and ``cells``.

    A sheet's width and validity are only known after a full pass, so a sheet too large to buffer is decoded twice.
    """
    try:
        reader, buffered_batches, total_bytes = (
            _FirstSheetReader(ZipFile(io.BytesIO(content))),
            [],
            0,
        )
        for headers, batch in _iter_row_batches(reader, wanted):
            total_bytes += sum(array.nbytes for array in batch)
            buffered_batches = (
                [*buffered_batches, batch] if total_bytes <= _HELD_BYTES else []
            )
    except MemoryError:
        raise
    except Exception as error:
        yield [[1], [f"{type(error).__name__}: {error}"], [None], [False], [None]]
        return
    is_usable = set(required) <= set(headers)
    keys = pa.array(headers, pa.string())
    batches = buffered_batches or (
        batch for _, batch in _iter_row_batches(reader, wanted)
    )
    cell_maps = (
        pa.MapArray.from_arrays(offsets, keys.take(positions), cells)
        for offsets, positions, cells in batches
    )
    if wanted is not None and not wanted:
        cell_maps = [next(cell_maps)[:1]]
    for start_row, cells in zip(itertools.count(1, _ROWS_PER_BATCH), cell_maps):
        row_numbers = range(start_row, start_row + len(cells))
        headers_column = [
            headers if row_number == 1 else None for row_number in row_numbers
        ]
        yield [
            row_numbers,
            [None] * len(cells),
            headers_column,
            [is_usable] * len(cells),
            cells,
        ]


def _iter_row_batches(
    reader: _FirstSheetReader, wanted: Collection[str] | None
) -> Iterator[tuple[list[str], tuple[pa.Array, ...]]]:
    """Yield the headers seen so far with each batch's row offsets, column positions and cell values."""
    reader.skipped, rows = (), reader.rows()
    header_row = next(rows, [])
    raw_headers = {
        position: text
        for position, kind, text in itertools.batched(header_row, 3)
        if kind != "error"
    }
    headers = _make_unique_headers(raw_headers, max(header_row[0::3], default=-1) + 1)
    if wanted is not None:
        reader.skipped = {
            position for position, header in enumerate(headers) if header not in wanted
        }
    for batch in itertools.batched(itertools.chain([[]], rows), _ROWS_PER_BATCH):
        if (width := max(row[-3] + 1 if row else 0 for row in batch)) > len(headers):
            headers = _make_unique_headers(raw_headers, width)
        if wanted is not None:
            batch = [_filter_cells_by_header(wanted, headers, row) for row in batch]
        flat = list(itertools.chain.from_iterable(batch))
        positions = flat[0::3]
        kinds = pa.array(flat[1::3], pa.string())
        texts = pa.array(flat[2::3], pa.string())
        offsets = pa.array(
            [0, *itertools.accumulate(len(row) // 3 for row in batch)], pa.int32()
        )
        cells = pa.StructArray.from_arrays([kinds, texts], ["kind", "value"])
        yield headers, (offsets, pa.array(positions, pa.int16()), cells)


def _filter_cells_by_header(
    wanted: Collection[str], headers: list[str], row: list
) -> list:
    return [
        field
        for cell in itertools.batched(row, 3)
        if headers[cell[0]] in wanted
        for field in cell
    ]


def _make_unique_headers(raw_headers: dict[int, str], width: int) -> list[str]:
    """Return a unique header for each column: blanks become ``Unnamed: n`` and duplicates ``x.1``, ``x.2``."""
    names: dict[str, None] = {}
    reserved = set(raw_headers.values())
    for position in range(width):
        header = raw_headers.get(position, f"Unnamed: {position}")
        if header in names:
            candidates = (f"{header}.{suffix}" for suffix in itertools.count(1))
            header = next(
                name
                for name in candidates
                if name not in names and name not in reserved
            )
        names[header] = None
    return list(names)


class _FirstSheetReader:
    """Reads the first worksheet of a workbook, resolving shared strings and styles.

    Cells in the ``skipped`` column positions are decoded only as needed to determine whether their row is empty.
    """

    def __init__(self, archive: ZipFile):
        self.skipped: Collection[int] = ()
        self._archive = archive
        self._position_of = cache(_column_position)
        workbook_path = next(
            path
            for _, rel_type, path in self._links("")
            if rel_type == "officeDocument"
        )
        workbook = fromstring(archive.read(workbook_path))
        rels = self._links(workbook_path)
        namespace = workbook.tag.removesuffix("workbook")
        self._value, self._inline, self._run, self._piece = (
            namespace + tag for tag in ("v", "is", "r", "t")
        )
        self._rows_tag = namespace + "sheetData"

        sheet_paths = {
            rel_id: path for rel_id, rel_type, path in rels if rel_type == "worksheet"
        }
        rel_ids = (
            value
            for sheet in workbook.iter(namespace + "sheet")
            for key, value in sheet.items()
            if key.endswith("}id")
        )
        self._sheet_path = next(
            sheet_paths[rel_id] for rel_id in rel_ids if rel_id in sheet_paths
        )
        self._from_1904 = any(
            element.get("date1904") in ("1", "true") for element in workbook
        )

        parts = {rel_type: path for _, rel_type, path in rels}
        shared_strings = (
            self._children(parts["sharedStrings"], namespace + "sst")
            if "sharedStrings" in parts
            else ()
        )
        self._strings = [self._text(item) for item in shared_strings]
        self._date_styles = set(
            _date_styles(fromstring(archive.read(parts["styles"])))
            if "styles" in parts
            else ()
        )

    def rows(self) -> Iterator[list]:
        """Yield every row from row 1 through the last non-empty row."""
        row_number = last_yielded = 0
        for row in self._children(self._sheet_path, self._rows_tag):
            previous = row_number
            row_number = int(row.get("r", row_number + 1))
            if not previous < row_number <= _MAX_ROWS:
                raise ValueError(f"row {row_number} cannot follow row {previous}")
            if cells := self._cells(row):
                yield from itertools.repeat([], row_number - last_yielded - 1)
                yield cells
                last_yielded = row_number

    def _cells(self, row: Element) -> list:
        """Return the position, kind and text of each non-empty cell. The list is flat because this is the hot path.

        Formulas need no special handling, as their cached results are stored like plain values. A value that does not
        match its cell's type becomes an error cell without affecting the rest of the row.
        """
        cells, position = [], -1
        for cell in row:
            previous = position
            address = cell.get("r")
            cell_type = cell.get("t", "n")
            position = (
                self._position_of(address.rstrip("0123456789"))
                if address
                else position + 1
            )
            if position <= previous:
                raise ValueError(f"cell {address} is out of order")
            if position in self.skipped and cells:
                continue
            try:
                if cell_type == "inlineStr":
                    kind, text = "string", self._text(cell.find(self._inline))
                elif not (value := cell.findtext(self._value)):
                    continue
                elif cell_type == "s":
                    kind, text = "string", self._strings[int(value)]
                elif cell_type != "n":
                    kind, text = _parse_uncommon_cell(cell_type, value)
                elif cell.get("s", "0") in self._date_styles:
                    kind, text = _parse_serial_date(float(value), self._from_1904)
                else:
                    kind, text = _parse_number(value)
            except (ValueError, IndexError):
                kind, text = _ERROR_CELL if value.strip() else (None, None)
            if text:
                cells += position, kind, text
        return cells

    def _text(self, element: Element | None) -> str:
        """Extract plain text or concatenated rich text runs, excluding phonetic guides."""
        if element is None:
            return ""
        text = element.findtext(self._piece, "")
        for run in element.findall(self._run):
            text += run.findtext(self._piece, "")
        return _unescape(text) if "_x" in text else text

    def _links(self, source: str) -> list[tuple[str, str, str]]:
        """Return the ID, type and target path of each relationship of the ``source`` part."""
        folder, name = posixpath.split(source)
        rels = [
            rel.attrib
            for rel in fromstring(
                self._archive.read(posixpath.join(folder, f"_rels/{name}.rels"))
            )
        ]
        paths = (
            posixpath.normpath(posixpath.join(folder, rel["Target"])).lstrip("/")
            for rel in rels
        )
        return [
            (rel["Id"], posixpath.basename(rel["Type"]), path)
            for rel, path in zip(rels, paths)
        ]

    def _children(self, path: str, parent_tag: str) -> Iterator[Element]:
        """Stream the children of ``parent_tag`` from an XML part without loading the whole document into memory."""
        builder = TreeBuilder()
        document = builder.start("document", {})
        parser, parent = XMLParser(target=builder), None
        with self._archive.open(path) as part:
            while chunk := part.read(_XML_CHUNK_BYTES):
                parser.feed(chunk)
                if (parent := next(document.iter(parent_tag), None)) is not None:
                    yield from parent[:-1]
                    del parent[:-1]
        parser.close()
        if parent is not None:
            yield from parent


def _date_styles(styles: Element) -> Iterator[str]:
    formats = {
        item.get("numFmtId"): item.get("formatCode", "")
        for item in styles.iterfind("{*}numFmts/*")
    }
    for index, style in enumerate(styles.iterfind("{*}cellXfs/*")):
        format_id = style.get("numFmtId", "0")
        if format_id in formats:
            if re.search(
                "[ymdhs]", _FORMAT_LITERALS.sub("", formats[format_id].lower())
            ):
                yield str(index)
        elif int(format_id) in _DATE_FORMAT_IDS:
            yield str(index)


def _column_position(letters: str) -> int:
    column_number = 0
    for letter in letters.upper():
        column_number = column_number * 26 + ord(letter) - ord("A") + 1
    if not 0 < column_number <= _MAX_COLUMNS:
        raise ValueError(f"there is no column {letters}")
    return column_number - 1


def _parse_number(value: str) -> tuple[str, str]:
    if not value.lstrip("-").isdigit():
        float_value = float(value)
        if not math.isfinite(float_value):
            return _ERROR_CELL
        value = np.format_float_positional(float_value, trim="-")
        if not float_value.is_integer():
            return "double", value
    int_value = int(value)
    return "bigint" if -(2**63) <= int_value < 2**63 else "double", str(int_value)


def _parse_serial_date(days: float, from_1904: bool) -> tuple[str, str]:
    if from_1904:
        return _days_to_timestamp(datetime(1904, 1, 1), days)
    # The 1900 date system counts a nonexistent 29 February 1900 as day 60, so earlier dates use an epoch one day later.
    return _days_to_timestamp(datetime(1899, 12, 31 if 0 < days < 60 else 30), days)


def _days_to_timestamp(epoch: datetime, days: float) -> tuple[str, str]:
    """Add ``days`` to ``epoch``, rounding to the nearest second. Out-of-range dates become error cells, as in Excel."""
    try:
        return "timestamp_ntz", (epoch + timedelta(days, 0.5)).isoformat(" ", "seconds")
    except (OverflowError, ValueError):
        return _ERROR_CELL


def _parse_uncommon_cell(cell_type: str, value: str) -> tuple[str, str]:
    if cell_type == "str":
        return "string", _unescape(value)
    if cell_type == "b":
        return "boolean", "true" if value in ("1", "true") else "false"
    if cell_type == "d":
        # Give a time-only value the same date it would have as a serial number.
        text = (
            f"1899-12-31T{value.lstrip('T')}" if re.match(r"T?\d\d:", value) else value
        )
        return _days_to_timestamp(datetime.fromisoformat(text).replace(tzinfo=None), 0)
    return _ERROR_CELL


def _unescape(text: str) -> str:
    return _ESCAPED_CHARACTER.sub(lambda match: chr(int(match[1], 16)), text)
