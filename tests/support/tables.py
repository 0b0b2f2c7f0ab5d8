"""Test tables with edge cases: nulls, duplicates, ties, boundary values, skewed keys and malformed text.

All data is synthetic. Values are drawn from small pools to force collisions across many column combinations.
"""

from __future__ import annotations

import math
from datetime import date, datetime, timedelta
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support.workbooks import REQUIRED_HEADERS, RawCell, make_workbook

TABLES = (
    "referrals",
    "referral_changes",
    "subscriptions",
    "sites",
    "report_requests",
    "workbooks",
)

_FIRST_ID = 10**16
_HOT_PHONE = 5_550_000_000
_LONG_NAME = "Zoe " + "de la Vega " * 40
_NAMES = [
    *["Ana Peña"] * 8,
    *(
        "ana peña",
        "ANA  PENA ",
        "Ana Pen\N{COMBINING TILDE}a",
        "Ana\N{NO-BREAK SPACE}Peña",
        "Ana Peñas",
        "na Peña",
    ),
    *(
        "Ana Pñea",
        "",
        " ",
        "N/A",
        None,
        "a",
        "b",
        "\N{GLOWING STAR}",
        "\N{FULLWIDTH TILDE}",
    ),
    *("Strauß", "STRAUSS", "Straus"),
    *(_LONG_NAME, _LONG_NAME + "s", _LONG_NAME[:128] + _LONG_NAME[129:]),
]
_IRREGULAR_DATES = [
    None,
    "",
    "  ",
    "2023-02-30",
    "2023-3-1",
    " 2023-03-31 ",
    "2023-03-01\n",
    "2023-03-01 24:00",
    "44931",
]
_BOUNDARY_DATES = [
    "2023-06-30",
    "2023-06-30 00:00:00.000001",
    "2023-09-30T23:59:59.9999999",
    "2023-10-01",
    "2021-11-07",
]
_EDGE_CASE_PHONES = [
    None,
    math.nan,
    math.inf,
    0.0,
    -5550001.0,
    999999.0,
    1e6,
    1e15,
    1e22,
    5550001.5,
    1e-7,
    999999999999.0,
]
_STATUSES = ["activa", "activa", "pausada", "cancelada", "Activa", "", None]
_NOTES = [
    None,
    "",
    "=1+1",
    " a\r\nb\t",
    "<&>\"'",
    "_x0041_",
    "\x01\x1f",
    "null",
    "ñ" * 5_000,
]


def write_edge_case_tables(source_dir: Path, target_dir: Path, seed: int = 7) -> None:
    """Copy the tables from ``source_dir`` to ``target_dir``, adding edge-case rows and randomizing the row order."""
    rng = Random(seed)
    edge_case_rows = {
        "referrals": _add_duplicates(
            rng, [_random_referral(rng, _FIRST_ID + i) for i in range(900)]
        ),
        "referral_changes": _add_duplicates(
            rng, [_random_change(rng, _FIRST_ID + i) for i in range(400)]
        ),
        "subscriptions": [_random_subscription(rng, _FIRST_ID + i) for i in range(200)],
        "sites": [
            (-1, None, None, None, None),
            (-2, "Torre", "Solitaria", "instalado", 0),
            (-3, "", "", "", 5),
        ],
        "report_requests": [
            (-1, date.min, date.max, [None, ""], None, [], [None, 1], True),
            (-2, date(2030, 1, 1), None, None, None, None, None, True),
            (-3, None, None, [], ["si"], None, [None], None),
        ],
        "workbooks": _make_upload_rows(),
    }
    for name, rows in edge_case_rows.items():
        table = pq.read_table(source_dir / f"{name}.parquet")
        records = table.to_pylist() + [
            dict(zip(table.column_names, row, strict=True)) for row in rows
        ]
        rng.shuffle(records)
        pq.write_table(
            pa.Table.from_pylist(records, table.schema), target_dir / f"{name}.parquet"
        )


def write_empty_tables(source_dir: Path, target_dir: Path) -> None:
    for name in TABLES:
        pq.write_table(
            pq.read_schema(source_dir / f"{name}.parquet").empty_table(),
            target_dir / f"{name}.parquet",
        )


def _add_duplicates(rng: Random, rows: list[tuple]) -> list[tuple]:
    return rows + rng.sample(rows, 40) + [rows[0]] * 150


def _random_timestamp(rng: Random) -> datetime:
    """Return a timestamp around a DST gap. Generated values are often exactly 10 minutes, 2 days or 30 days apart."""
    days = rng.choice([-30, 0, 0, 0, 2, 30, 31, 60])
    minutes = rng.choice([0, 5, 10, 20, 30, 41, 50, 120])
    return datetime(2023, 3, 12, 1, 50) + timedelta(
        days, minutes=minutes, microseconds=rng.choice([0, 0, 0, 1])
    )


def _random_date_text(rng: Random) -> str | None:
    return (
        rng.choice(_IRREGULAR_DATES + _BOUNDARY_DATES)
        if rng.random() < 0.15
        else str(_random_timestamp(rng))
    )


def _code(rng: Random) -> int | None:
    return rng.choice(
        [7, 7, None, rng.randrange(-2, 12), rng.randrange(60), rng.randrange(60)]
    )


def _random_phone(rng: Random) -> int:
    return _HOT_PHONE + rng.choice([0, rng.randrange(5), rng.randrange(80)])


def _random_sheet_values(rng: Random) -> tuple:
    return (
        rng.choice(_NAMES),
        _random_date_text(rng),
        rng.choice([None, _random_date_text(rng)]),
        (
            rng.choice(_EDGE_CASE_PHONES)
            if rng.random() < 0.1
            else float(_random_phone(rng))
        ),
        _code(rng),
        rng.choice(_STATUSES),
        rng.choice(["si", "si", "no", "si ", None]),
        rng.choice(["instalado", "agendado", "en obra", "", None]),
    )


def _random_referral(rng: Random, referral_id: int) -> tuple:
    foreign_keys = rng.choice([None, _FIRST_ID + rng.randrange(600)]), rng.choice(
        [None, -1, -2, -9, 1]
    )
    metadata = rng.choice(["app", "", None]), rng.choice(_NOTES), _random_timestamp(rng)
    return (
        referral_id,
        *_random_sheet_values(rng),
        rng.choice(_NAMES),
        *foreign_keys,
        *metadata,
    )


def _random_change(rng: Random, change_id: int) -> tuple:
    referral_id = _FIRST_ID + rng.choice(
        [0, rng.randrange(-10, 30), rng.randrange(-10, 30)]
    )
    changed_at = datetime(2024, rng.randint(1, 4), 1) + timedelta(
        days=rng.choice([-1, 0, 0, *range(20)])
    )
    is_deleted = rng.random() < 0.2
    return (
        change_id,
        referral_id,
        changed_at,
        is_deleted,
        *([None] * 8 if is_deleted else _random_sheet_values(rng)),
    )


def _random_subscription(rng: Random, subscription_id: int) -> tuple:
    phone_template = rng.choice(
        [
            "{}",
            "+{}",
            "(00) {} ",
            "{}",
            "{}",
            "sin teléfono",
            "9" * 12,
            "{}" + "0" * 20,
            "1000000",
        ]
    )
    started_at = None if rng.random() < 0.1 else _random_timestamp(rng)
    cancelled_at = None if rng.random() < 0.1 else _random_timestamp(rng)
    subscriber = (
        rng.choice(_NAMES),
        phone_template.format(_random_phone(rng)),
        _code(rng),
    )
    return (
        subscription_id,
        *subscriber,
        None,
        rng.choice(_STATUSES),
        "si",
        started_at,
        cancelled_at,
    )


def _make_upload_rows() -> list[tuple]:
    def make_row(
        referral_id, name, created="2023-02-01", status="activa", *extra_values
    ) -> list:
        return [
            name,
            created,
            None,
            5550001234,
            "007",
            status,
            "si",
            "instalado",
            referral_id,
            *extra_values,
        ]

    headers = [*REQUIRED_HEADERS, "referral_id"]
    wide_headers = [*headers, "x", "x", None, "X", "created_referido"]
    extra_cells = [
        1.5,
        True,
        "<&>",
        RawCell('s="1"', "<v>44957.4375</v>"),
        1e30,
        "beyond the headers",
    ]
    wide_row = make_row(1, "Ana", "2023-02-01 10:00:00.9", "pausada", *extra_cells)
    versions = [
        (
            "a.xlsx",
            2,
            [wide_headers, wide_row, [], make_row(2, "N/A"), make_row(2, "B")],
        ),
        (
            "a.xlsx",
            1,
            [
                headers,
                make_row(1, "Ana"),
                make_row(3, "Eli", "2023-02-30"),
                make_row(None, "Eli"),
                [None, ""],
            ],
        ),
        ("a.xlsx", 3, [headers[1:], make_row(1, "Ana")[1:]]),
        (
            "A.xlsx",
            1,
            [headers, make_row(1, "Ana"), [RawCell('t="e"', "<v>#REF!</v>")]],
        ),
        ("b.xlsx", 1, [headers, make_row(1, "Ana")]),
        ("b.xlsx", 1, [headers]),
        ("c.xlsx", 1, []),
        ("d.xlsx", 1, '<row r="1"><c r="A1"><v>1</v></c></row><row r="2"><c'),
    ]
    return [
        (_FIRST_ID + i, file_name, datetime(2024, 1, day), make_workbook(rows))
        for i, (file_name, day, rows) in enumerate(versions)
    ]
