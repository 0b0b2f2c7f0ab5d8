"""Serialize rows to worksheet XML with SQL expressions, so that the work stays in the JVM.

Each cell consists of a tag prefix holding its address, followed by its content. The expression helpers take and return
SQL strings.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegralType,
    MapType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from vouchbook.functions.columns import column_named, quote_identifier
from vouchbook.sources.xlsx.pack import (
    DATE_STYLE,
    ROW_NUMBER_PLACEHOLDER,
    TEXT_CELL_TAGS,
    TIME_STYLE,
    XML_ESCAPES,
    column_letters,
)

MAX_COLUMNS = 16_384

# Raw cells from the reader: a map from header to the cell's kind and string value.
CELLS_TYPE = MapType(
    StringType(), StructType().add("kind", StringType()).add("value", StringType())
)

# Spreadsheets keep 15 significant digits. Serial dates start at the end of 1899 and are only correct from March 1900.
_MAX_EXACT_DIGITS = 15
_DAY_ZERO = "TIMESTAMP_NTZ '1899-12-30'"
_FIRST_SOUND_DAY = "TIMESTAMP_NTZ '1900-03-01'"


class TooManyColumnsError(ValueError):
    """Raised when the column count exceeds the worksheet limit."""


def build_headers_and_row_xml(
    schema: StructType, extra_headers: Sequence[str] = ()
) -> tuple[list[str], Column]:
    """Return the sheet headers and a row XML expression. A raw cells column is expanded into ``extra_headers``."""
    headers: list[str] = []
    contents: list[Column] = []
    for field in schema:
        if field.dataType.simpleString() == CELLS_TYPE.simpleString():
            headers.extend(extra_headers)
            cells = column_named(field.name)
            contents.append(
                _serialize_raw_cells(
                    F.transform(_strings(extra_headers), lambda header: cells[header])
                )
            )
        else:
            headers.append(field.name)
            contents.append(
                F.expr(
                    f"array({_cell_content_expr(quote_identifier(field.name), field.dataType)})"
                )
            )
    if len(headers) > MAX_COLUMNS:
        raise TooManyColumnsError(
            f"A sheet holds at most {MAX_COLUMNS} columns, not {len(headers)}."
        )
    return headers, _build_row_xml(F.concat(*contents), len(headers))


def get_round_trip_schema(schema: StructType) -> StructType:
    """Return the schema of a sheet when read back. Unsupported cell types, such as arrays, are written as strings."""
    supported = (
        NumericType,
        BooleanType,
        DateType,
        TimestampType,
        TimestampNTZType,
        BinaryType,
    )
    types = (
        field.dataType if isinstance(field.dataType, supported) else StringType()
        for field in schema
    )
    return StructType(list(map(StructField, schema.names, types)))


def raw_cells_to_row_xml(cells: Column) -> Column:
    """Serialize an array of nullable ``(kind, value)`` cell structs to row XML."""
    return _build_row_xml(_serialize_raw_cells(cells), MAX_COLUMNS)


def _build_row_xml(contents: Column, max_columns: int) -> Column:
    """Join cell contents into row XML. Empty cells evaluate to null and are omitted."""
    prefixes = _strings(
        f'<c r="{column_letters(position)}{ROW_NUMBER_PLACEHOLDER}"'
        for position in range(max_columns)
    )
    return F.array_join(
        F.transform(
            contents, lambda content, position: F.concat(prefixes[position], content)
        ),
        "",
    )


def _serialize_raw_cells(cells: Column) -> Column:
    content_expr = f"""cell -> CASE
        WHEN cell.kind IN ('bigint', 'double') THEN {_value("cell.value")}
        WHEN cell.kind = 'boolean' THEN {_cell_content_expr("boolean(cell.value)", BooleanType())}
        WHEN cell.kind = 'timestamp_ntz' THEN {_date_cell_expr("cell.value", TIME_STYLE)}
        ELSE {_text("cell.value")} END"""
    return F.call_function("transform", cells, F.expr(content_expr))


def _strings(values: Iterable[str]) -> Column:
    """Build a string array literal without making a JVM call per element."""
    return F.from_json(F.lit(json.dumps(list(values))), "array<string>")


def _cell_content_expr(value: str, data_type: DataType) -> str:
    """Return the SQL for a cell's content. Values that a spreadsheet cannot store exactly are written as text."""
    if isinstance(data_type, BooleanType):
        return _value(f"int({value})", ' t="b"')
    if isinstance(data_type, (DoubleType, FloatType)):
        is_finite = f"abs({value}) < double('inf')"
        return f"CASE WHEN {is_finite} THEN {_value(value)} WHEN NOT isnan({value}) THEN {_text(value)} END"
    if isinstance(data_type, IntegralType):
        return f"if(abs(double({value})) < 1e{_MAX_EXACT_DIGITS}, {_value(value)}, {_text(value)})"
    if isinstance(data_type, DecimalType):
        significant_digits = f"btrim(translate(string({value}), '-.', ''), '0')"
        return f"if(length({significant_digits}) <= {_MAX_EXACT_DIGITS}, {_value(value)}, {_text(value)})"
    if isinstance(data_type, DateType):
        return _date_cell_expr(value, DATE_STYLE)
    if isinstance(data_type, (TimestampType, TimestampNTZType)):
        return _date_cell_expr(value, TIME_STYLE)
    return _text(value)


def _value(value: str, attributes: str = "") -> str:
    return f"concat('{attributes}><v>', string({value}), '</v></c>')"


def _date_cell_expr(value: str, style: int) -> str:
    """Return the SQL for a date cell, truncated to whole seconds."""
    timestamp = f"CAST({value} AS TIMESTAMP_NTZ)"
    as_number = _value(
        f"bigint({timestamp} - {_DAY_ZERO}) / (24 * 60 * 60)", f' s="{style}"'
    )
    as_text = _text(f"substring_index(string({timestamp}), '.', 1)")
    return f"if({timestamp} >= {_FIRST_SOUND_DAY}, {as_number}, {as_text})"


def _text(value: str) -> str:
    """Return the SQL for an inline string cell, which is never interpreted as a formula or a number.

    An empty string produces an empty cell.
    """
    escaped = f"string({value})"
    for character, entity in XML_ESCAPES.items():
        escaped = f"replace({escaped}, chr({ord(character)}), '{entity}')"
    open_tags, close_tags = TEXT_CELL_TAGS
    return f"CASE WHEN string({value}) <> '' THEN concat('{open_tags}', {escaped}, '{close_tags}') END"
