"""A twelve-row sample sheet whose results can be verified by hand. All names and phone numbers are synthetic."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SHEET_FIELDS = (
    "nombre_del_cliente_referidor string, created_referido string, instalaciones_tiempo_kustomer string, "
    "phone_referido double, codigo_referidos bigint, suscripcion_status string, instal_valid string, "
    "state_stepper string"
)
SHEET_SCHEMA = f"referral_id bigint, {SHEET_FIELDS}"
CHANGE_SCHEMA = f"change_id bigint, referral_id bigint, changed_at timestamp_ntz, is_deleted boolean, {SHEET_FIELDS}"
REQUEST_SCHEMA = (
    "request_id bigint, start_date date, end_date date, statuses array<string>, installs array<string>, "
    "site_states array<string>, cuentas array<bigint>, wants_export boolean"
)

SHEET_ROWS = [
    (
        1,
        "Ana",
        "2023-01-01",
        "2023-01-10",
        3000000001.0,
        101,
        "activa",
        "si",
        "instalado",
    ),
    (2, "Ana", "2023-01-15", None, 3000000002.0, 101, "activa", "no", "agendado"),
    (3, "Ana", "2023-01-15", None, 3000000002.0, 101, "activa", "no", "agendado"),
    (4, "Beto", "2023-01-31", "2023-02-05", None, 102, "cancelada", "si", "instalado"),
    (5, "Beto", "2023-01-31 10:30:00", None, 3000000005.0, 102, None, None, "agendado"),
    (
        6,
        "Íñigo",
        "2023-02-01",
        "2023-02-09",
        3000000006.0,
        103,
        "activa",
        "si",
        "instalado",
    ),
    (7, "Íñigo", "2023-02-10", None, 3000000007.0, 104, "pausada", "no", None),
    (8, "ana", "2023-02-11", None, 3000000008.0, 105, "activa", None, "agendado"),
    (
        9,
        None,
        "2023-02-12",
        "2023-02-20",
        3000000009.0,
        106,
        "activa",
        "si",
        "instalado",
    ),
    (10, "Dani", None, None, 3000000010.0, 107, "prueba", "no", "agendado"),
    (11, "Eli", "2023-03-01", None, 3000000011.0, 108, None, "no", "agendado"),
    (
        12,
        "Eli",
        "2023-03-01 18:00:00",
        None,
        3000000012.0,
        108,
        "activa",
        "si",
        "instalado",
    ),
]
# Deliberately malformed dates. Row 14 would extend the default date range if it passed validation.
MALFORMED_ROWS = [
    (13, "Ana", "05/01/2023", None, 3000000013.0, 101, "activa", "si", "instalado"),
    (
        14,
        "Ana",
        "2023-09-09",
        "pendiente",
        3000000014.0,
        101,
        "activa",
        "si",
        "instalado",
    ),
]


def make_dataframe(
    spark: SparkSession, rows: Iterable[tuple], schema: str
) -> DataFrame:
    """Create a DataFrame via Arrow so that evaluating it requires no Python workers."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def make_sheet_df(spark: SparkSession, rows: Iterable[tuple] = SHEET_ROWS) -> DataFrame:
    return make_dataframe(spark, rows, SHEET_SCHEMA).coalesce(1)


def make_change_row(
    change_id: int,
    referral_id: int,
    day: int,
    name: str | None = None,
    *,
    deleted: bool = False,
) -> tuple:
    """Build a CDC row for ``day`` in January 2024 that upserts an active referral with referrer ``name``, or deletes it."""
    record = [None] * 8 if deleted else [name, *SHEET_ROWS[0][2:]]
    return change_id, referral_id, datetime(2024, 1, day), deleted, *record
