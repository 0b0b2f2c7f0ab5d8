"""Pure Python reference implementations of the queries on uploaded workbooks, computed file by file."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime, time
from itertools import pairwise

import pyarrow.parquet as pq

from tests.support.workbooks import REQUIRED_HEADERS, Sheet, read_reference_sheet


@dataclass(frozen=True)
class Upload:
    id: int
    name: str
    at: datetime
    sheet: Sheet | None

    @property
    def is_usable(self) -> bool:
        return self.sheet is not None and self.sheet.is_usable

    def accepted(self) -> Iterator[tuple[int, list]]:
        """The sheet row and the eight typed values of each row without a malformed date."""
        for row_number in self.sheet.rows if self.is_usable else ():
            name, created, installed, *rest = self.sheet.texts(row_number)
            try:
                yield row_number, [
                    name,
                    parse_date(created),
                    parse_date(installed),
                    *rest,
                ]
            except ValueError:
                continue


def load_uploads(data_dir: str) -> list[Upload]:
    rows = pq.read_table(f"{data_dir}/workbooks.parquet").to_pylist()
    return [
        Upload(
            r["workbook_id"],
            r["file_name"],
            r["uploaded_at"],
            read_reference_sheet(r["file_bytes"]),
        )
        for r in rows
    ]


def parse_date(text: str | None) -> datetime | None:
    if not (text := (text or "").strip(" ")):
        return None
    match = re.fullmatch(
        r"(\d{4})-(\d\d?)-(\d\d?)(?:[ T](\d\d):(\d\d)(?::(\d\d)(?:\.(\d+))?)?)?",
        text,
        re.ASCII,
    )
    if not match:
        raise ValueError(text)
    *fields, fraction = match.groups("0")
    return datetime(*map(int, fields), int(fraction.ljust(6, "0")[:6]))


def xlsx_scan(uploads):
    for upload in uploads:
        for row_number, cells in upload.sheet.rows.items() if upload.sheet else ():
            extra_cells = [
                (header, text)
                for header, (_, text) in cells.items()
                if header not in REQUIRED_HEADERS
            ]
            yield upload.id, row_number, *upload.sheet.texts(row_number), extra_cells


def xlsx_infer_schema(uploads):
    positions_by_header = defaultdict(list)
    types_by_header = defaultdict(list)
    for sheet in (upload.sheet for upload in uploads if upload.sheet):
        for position, header in enumerate(sheet.headers):
            positions_by_header[header].append(position)
            types_by_header[header] += [
                cells[header][0] for cells in sheet.rows.values() if header in cells
            ]
    for header, positions in positions_by_header.items():
        types = sorted(set(types_by_header[header]))
        inferred_type = (
            types[0]
            if len(types) == 1
            else "double" if types == ["bigint", "double"] else "string"
        )
        yield header, inferred_type, types, min(positions), len(positions), len(
            types_by_header[header]
        )


def workbook_header_check(uploads):
    for upload in uploads:
        if upload.sheet is None:
            yield upload.id, upload.name, False, False, None, None
        else:
            extra_headers = [
                header
                for header in upload.sheet.headers
                if header not in REQUIRED_HEADERS
            ]
            yield upload.id, upload.name, True, upload.is_usable, sorted(
                {*REQUIRED_HEADERS} - {*upload.sheet.headers}
            ), extra_headers


def workbook_referral_report(uploads):
    dated_rows = [
        (name, created)
        for upload in uploads
        for _, (name, created, *_) in upload.accepted()
        if created
    ]
    range_end = datetime.combine(
        max((created for _, created in dated_rows), default=datetime.min), time()
    )
    counts = Counter(
        name
        for name, created in dated_rows
        if name is not None and created <= range_end
    )
    for rank, (name, count) in enumerate(
        sorted(counts.items(), key=lambda item: (-item[1], item[0])), 1
    ):
        yield name, count, rank


def workbook_detail_export(uploads):
    for upload in uploads:
        for row_number, (name, created, installed, *rest) in upload.accepted():
            in_range = created and datetime(2023, 1, 1) <= created <= datetime(
                2023, 12, 1
            )
            if in_range and rest[2] in ("activa", "pausada"):
                timestamps = [
                    ts and ts.replace(microsecond=0) for ts in (created, installed)
                ]
                extra_headers = set(upload.sheet.rows[row_number]) - {
                    *REQUIRED_HEADERS,
                    "referral_id",
                }
                yield *upload.sheet.texts(
                    row_number, ["referral_id"]
                ), name, *timestamps, *rest, len(extra_headers)


def per_workbook_download(uploads):
    excel_types = {
        "string": "text",
        "bigint": "number",
        "double": "number",
        "boolean": "boolean",
        "timestamp_ntz": "date",
    }
    for upload in (upload for upload in uploads if upload.is_usable):
        dated_rows = [
            (row_number, values)
            for row_number, values in upload.accepted()
            if values[1]
        ]
        range_end = datetime.combine(
            max((values[1] for _, values in dated_rows), default=datetime.min), time()
        )
        rows = [{header: ("string", header) for header in upload.sheet.headers}]
        for row_number, (_, *timestamps, phone, code, _, _, _) in dated_rows:
            if timestamps[0] <= range_end:
                cast_cells = [
                    ("timestamp_ntz", ts and str(ts.replace(microsecond=0)))
                    for ts in timestamps
                ]
                cast_cells += [("string", phone), ("string", code)]
                rows.append(
                    upload.sheet.rows[row_number]
                    | dict(zip(REQUIRED_HEADERS[1:5], cast_cells))
                )
        for row_number, cells in enumerate(rows, 1):
            for header, (data_type, text) in cells.items():
                if text:
                    yield upload.id, row_number, upload.sheet.headers.index(
                        header
                    ), excel_types[data_type], text


def workbook_ingest(uploads):
    for upload in uploads:
        outcome = (
            "loaded"
            if upload.is_usable
            else "missing_headers" if upload.sheet else "unreadable"
        )
        created_timestamps = [values[1] for _, values in upload.accepted()]
        n_quarantined = (
            len(upload.sheet.rows) - len(created_timestamps) if upload.is_usable else 0
        )
        bounds = (
            agg_func(filter(None, created_timestamps), default=None)
            for agg_func in (min, max)
        )
        yield upload.id, upload.name, outcome, len(
            created_timestamps
        ), n_quarantined, *bounds


def stream_workbook_ingest(uploads):
    return [
        (upload.id, row_number, *values)
        for upload in uploads
        for row_number, values in upload.accepted()
    ]


def workbook_refresh(uploads):
    for *_, latest in _group_versions_by_file(uploads):
        yield from (
            (latest.name, row_number, latest.id, *values)
            for row_number, values in latest.accepted()
        )


def workbook_version_diff(uploads):
    for versions in _group_versions_by_file(
        [u for u in uploads if u.is_usable and "referral_id" in u.sheet.headers]
    ):
        for before, after in pairwise(versions):
            old, new = _records(before.sheet), _records(after.sheet)
            yield from (
                (after.id, key, before.id, "added", [])
                for key in new.keys() - old.keys()
            )
            yield from (
                (after.id, key, before.id, "removed", [])
                for key in old.keys() - new.keys()
            )
            for key in old.keys() & new.keys():
                if changed_columns := sorted(
                    header
                    for header, a, b in zip(REQUIRED_HEADERS, old[key], new[key])
                    if a != b
                ):
                    yield after.id, key, before.id, "changed", changed_columns


EXPECTED = {
    function.__name__: function
    for function in (
        xlsx_scan,
        xlsx_infer_schema,
        workbook_header_check,
        workbook_referral_report,
        workbook_detail_export,
        per_workbook_download,
        workbook_ingest,
        stream_workbook_ingest,
        workbook_refresh,
        workbook_version_diff,
    )
}


def _group_versions_by_file(uploads: list[Upload]) -> list[list[Upload]]:
    versions_by_file = defaultdict(list)
    for upload in sorted(uploads, key=lambda upload: (upload.at, upload.id)):
        if upload.is_usable:
            versions_by_file[upload.name].append(upload)
    return list(versions_by_file.values())


def _records(sheet: Sheet) -> dict[str, list]:
    reversed_rows = reversed(sheet.rows.items())
    return {
        cells["referral_id"][1]: sheet.texts(row_number)
        for row_number, cells in reversed_rows
        if "referral_id" in cells
    }
