"""Column names and schema validation for the referral sheet."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame

REFERRER = "nombre_del_cliente_referidor"
CREATED = "created_referido"
INSTALLED = "instalaciones_tiempo_kustomer"
PHONE = "phone_referido"
CODE = "codigo_referidos"
STATUS = "suscripcion_status"
INSTALL_VALID = "instal_valid"
SITE_STATE = "state_stepper"

REFERRAL_ID = "referral_id"
SUBSCRIPTION_ID = "suscripcion_id"
SITE_ID = "site_id"
CHANNEL = "canal"
COUNT = "cuenta"

# The eight required sheet columns, mapped to their workbook headers.
HEADERS = {
    REFERRER: "nombre_del_cliente_referidor",
    CREATED: "Created_referido",
    INSTALLED: "instalaciones_tiempo_kustomer",
    PHONE: "phone_referido",
    CODE: "codigo_referidos",
    STATUS: "suscripcion_status",
    INSTALL_VALID: "instal_valid (from suscripciones)",
    SITE_STATE: "state_stepper (from Site)",
}

SHEET_COLUMNS = tuple(HEADERS)
DATE_COLUMNS = (CREATED, INSTALLED)
ID_COLUMNS = (PHONE, CODE)
CATEGORICAL_COLUMNS = (STATUS, INSTALL_VALID, SITE_STATE)

# Values used in business logic: two subscription statuses and the valid installation flag.
ACTIVE = "activa"
CANCELLED = "cancelada"
VALID = "si"


class MissingColumnsError(ValueError):
    """Raised when a DataFrame is missing required columns; ``columns`` lists all the missing ones."""

    def __init__(self, columns: list[str]):
        super().__init__(f"Required columns are absent: {', '.join(columns)}")
        self.columns = columns


def require_columns(df: DataFrame, columns: Iterable[str] = SHEET_COLUMNS) -> DataFrame:
    """Return ``df`` unchanged, or raise ``MissingColumnsError`` listing every missing required column."""
    missing_columns = [column for column in columns if column not in df.columns]
    if missing_columns:
        raise MissingColumnsError(missing_columns)
    return df


def normalize_sheet_columns(df: DataFrame) -> DataFrame:
    """Rename any workbook headers to their canonical column names and validate the required columns."""
    renames = {
        header: column
        for column, header in HEADERS.items()
        if header in df.columns and column not in df.columns
    }
    return require_columns(df.withColumnsRenamed(renames) if renames else df)


def with_workbook_headers(df: DataFrame) -> DataFrame:
    """Rename the sheet columns to their workbook headers, so that an export can be re-uploaded."""
    return df.withColumnsRenamed(HEADERS)
