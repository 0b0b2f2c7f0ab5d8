"""Read multiple workbooks into one DataFrame, matching columns by header."""

from __future__ import annotations

import itertools
from collections.abc import Collection
from dataclasses import dataclass
from functools import partial

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    Row,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)
from pyspark.sql.pandas.types import to_arrow_schema

from vouchbook.schema import HEADERS
from vouchbook.sources.layouts import header_of
from vouchbook.sources.xlsx import unpack
from vouchbook.sources.xlsx.cells import CELLS_TYPE, MAX_COLUMNS, TooManyColumnsError
from vouchbook.sources.xlsx.uploads import read_uploads, read_exported_workbooks
from vouchbook.workspace import limit_arrow_batch_size, materialize

cloudpickle.register_pickle_by_value(unpack)

SOURCE_COLUMNS = ("workbook_id", "file_name", "uploaded_at")
FILE_COLUMNS = ("error", "headers", "is_usable")
OTHER_CELLS = "other_cells"

# Strings treated as null when they match a cell's entire value.
MISSING_MARKERS = (
    "NA",
    "N/A",
    "n/a",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "<NA>",
    "NULL",
    "null",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

_LINEAGE_COLUMNS = {"_source_file": "file_name", "_source_row": "sheet_row"}
_SPARK_TYPE_BY_KIND = {
    "bigint": LongType(),
    "boolean": BooleanType(),
    "double": DoubleType(),
    "string": StringType(),
    "timestamp_ntz": TimestampNTZType(),
}
_SHEET_ROW_TYPE = (
    StructType()
    .add("sheet_row", IntegerType())
    .add("error", StringType())
    .add("headers", ArrayType(StringType()))
    .add("is_usable", BooleanType())
    .add("cells", CELLS_TYPE)
)


@dataclass(frozen=True)
class Workbooks:
    """The parsed first worksheet of each uploaded workbook.

    ``sheet_rows`` has one row per upload and sheet row. Row 1 always exists and holds the ``headers``, or the ``error``
    if the file is unreadable. Later rows hold their non-missing ``cells`` as a map from header to kind and string
    value. A workbook is usable if it has all required headers.
    """

    sheet_rows: DataFrame

    @classmethod
    def of(cls, uploads: DataFrame, wanted: Collection[str] | None = None) -> Workbooks:
        """Parse uploads in parallel, with each file handled by a single task.

        If ``wanted`` headers are given, other columns are pruned inside the task. An empty collection skips all data
        rows.
        """
        limit_arrow_batch_size(uploads.sparkSession)
        files = uploads.select(*SOURCE_COLUMNS, "file_bytes")
        schema = StructType(
            [*(files.schema[column] for column in SOURCE_COLUMNS), *_SHEET_ROW_TYPE]
        )
        row_schema = to_arrow_schema(_SHEET_ROW_TYPE)
        required = set(HEADERS.values())
        unpack_uploads = partial(
            unpack.unpack_uploads,
            row_schema=row_schema,
            required=required,
            wanted=wanted,
        )
        valid_cells = F.map_filter(
            "cells",
            lambda _, cell: (cell.kind != "error") & ~cell.value.isin(*MISSING_MARKERS),
        )
        return cls(
            files.mapInArrow(unpack_uploads, schema).withColumn("cells", valid_cells)
        )

    def materialized(self) -> Workbooks:
        """Return a materialized copy, so that jobs with multiple passes parse the files only once."""
        return Workbooks(materialize(self.sheet_rows))

    def all_readable(self) -> Workbooks:
        """Return a copy that fails the job on any unreadable workbook, reporting its file name."""
        error_message = F.format_string(
            "%s does not open as XLSX (%s)", "file_name", "error"
        )
        checked_row = F.when(F.col("error").isNull(), F.col("sheet_row")).otherwise(
            F.raise_error(error_message)
        )
        return Workbooks(self.sheet_rows.withColumn("sheet_row", checked_row))

    def usable(self) -> Workbooks:
        """Filter to the workbooks that have all required headers."""
        return Workbooks(self.sheet_rows.where("is_usable"))

    def files(self) -> DataFrame:
        """Return one row per upload with its readable and usable flags and its missing and extra headers."""
        required = F.lit(sorted(HEADERS.values()))
        return self.sheet_rows.where(F.col("sheet_row") == 1).select(
            *SOURCE_COLUMNS,
            F.col("error").isNull().alias("is_readable"),
            "is_usable",
            F.array_except(required, "headers").alias("missing_headers"),
            F.array_except("headers", required).alias("extra_headers"),
            "error",
        )

    def unusable_files(self) -> DataFrame:
        """Return the uploads that referrals cannot be loaded from, with their read error or missing headers."""
        return (
            self.files()
            .where(~F.col("is_usable"))
            .select(*SOURCE_COLUMNS, "error", "missing_headers")
        )

    def rows(self) -> DataFrame:
        """Return all data rows with their lineage, the eight sheet columns as strings, and a map of extra cells."""
        return (
            self._data_rows()
            .withColumns(extract_sheet_columns())
            .drop(*FILE_COLUMNS, "cells")
        )

    def extra_headers(self, among: DataFrame | None = None) -> list[str]:
        """Return non-required headers by position, optionally limited to the single-column DataFrame ``among``."""
        positions = self.files().select(
            F.posexplode("extra_headers").alias("position", "header")
        )
        headers = positions.groupBy("header").agg(
            F.min("position").alias("first_position")
        )
        if among is not None:
            headers = headers.join(among.toDF("header").distinct(), "header")
        return [
            header for (header,) in self._in_order(headers, MAX_COLUMNS - len(HEADERS))
        ]

    def column_types(self) -> DataFrame:
        """Return one row per header with its observed cell kinds and their narrowest common type."""
        header_info = F.transform(
            "headers",
            lambda header, index: _column_metadata_struct(header, position=index),
        )
        cell_info = F.transform(
            F.map_entries("cells"),
            lambda cell: _column_metadata_struct(cell.key, kind=cell.value.kind),
        )
        kinds = F.array_sort(F.collect_set("kind"))
        is_numeric = kinds == F.lit(["bigint", "double"])
        inferred_type = (
            F.when(F.size(kinds) == 1, kinds[0])
            .when(is_numeric, "double")
            .otherwise("string")
        )
        return (
            self.sheet_rows.select(F.inline(F.coalesce(header_info, cell_info)))
            .groupBy("header")
            .agg(
                inferred_type.alias("inferred_type"),
                kinds.alias("kinds"),
                F.min("position").alias("first_position"),
                F.count("position").alias("n_workbooks"),
                F.count("kind").alias("n_values"),
            )
        )

    def infer_schema(self) -> StructType:
        """Infer a single schema that ``table`` can use to read all the workbooks.

        Spark column names are case-insensitive. An extra header that collides with another column or a sheet column's
        name is renamed to ``header.1``, ``header.2`` and so on, with the original stored in the ``header`` metadata.
        """
        schema = StructType()
        used_names = {
            name.lower() for name in (*HEADERS, *HEADERS.values(), *_LINEAGE_COLUMNS)
        }
        for header, kind in self._in_order(
            self.column_types(), MAX_COLUMNS, "inferred_type"
        ):
            candidates = itertools.chain(
                [header], (f"{header}.{suffix}" for suffix in itertools.count(1))
            )
            name = next(
                name
                for name in candidates
                if name in HEADERS.values() or name.lower() not in used_names
            )
            used_names.add(name.lower())
            schema.add(
                name,
                _SPARK_TYPE_BY_KIND[kind],
                metadata=None if name == header else {"header": header},
            )
        return schema

    def table(self, schema: StructType, *, lineage: bool = False) -> DataFrame:
        """Return all data rows cast to ``schema``. Missing headers yield nulls, and invalid casts raise an error.

        With ``lineage``, add ``_source_file`` and ``_source_row``, which trace each row to its source and can be used
        to restore the original row order.
        """
        lineage_columns = [
            F.col(column).alias(name) for name, column in _LINEAGE_COLUMNS.items()
        ]
        return self._data_rows().select(
            *map(_cast_cell, schema), *(lineage_columns if lineage else ())
        )

    def _data_rows(self) -> DataFrame:
        return self.sheet_rows.where(F.col("sheet_row") > 1)

    def _in_order(
        self, headers: DataFrame, limit: int, *extra_columns: str
    ) -> list[Row]:
        """Collect headers ordered by ``first_position``, raising ``TooManyColumnsError`` if they exceed ``limit``."""
        columns = (
            headers.orderBy("first_position", "header")
            .select("header", *extra_columns)
            .take(limit + 1)
        )
        if len(columns) > limit:
            (widest,) = (
                self.files().agg(F.max_by("file_name", F.size("extra_headers"))).first()
            )
            raise TooManyColumnsError(
                f"The workbooks have over {MAX_COLUMNS} columns in all; {widest} has the most."
            )
        return columns


def extract_sheet_columns() -> dict[str, Column]:
    """Return expressions that split ``cells`` into the eight sheet columns, as strings, and a map of extra cells."""
    cells = F.col("cells")
    sheet_columns = {
        column: cells[header]["value"] for column, header in HEADERS.items()
    }
    return sheet_columns | {
        OTHER_CELLS: F.map_filter(
            cells, lambda header, _: ~header.isin(*HEADERS.values())
        )
    }


def read_workbooks(
    spark: SparkSession,
    folder: str,
    schema: StructType | None = None,
    *,
    lineage: bool = False,
    skip_unreadable: bool = False,
) -> DataFrame:
    """Read all XLSX files under a folder as one DataFrame.

    If ``schema`` is given, only its columns are decoded. Otherwise the schema is inferred from the cells.
    """
    workbooks = Workbooks.of(
        read_uploads(spark, folder), set(map(header_of, schema)) if schema else None
    )
    if not skip_unreadable:
        workbooks = workbooks.all_readable()
    if schema is None:
        workbooks = workbooks.materialized()
        schema = workbooks.infer_schema()
    return workbooks.table(schema, lineage=lineage)


def read_export(
    spark: SparkSession, folder: str, wanted: Collection[str] | None = None
) -> Workbooks:
    """Read the workbooks that this library published to a folder."""
    return Workbooks.of(read_exported_workbooks(spark, folder), wanted).all_readable()


def _column_metadata_struct(
    header: Column, position: Column | None = None, kind: Column | None = None
) -> Column:
    return F.struct(
        header.alias("header"),
        F.lit(position).alias("position"),
        F.lit(kind).alias("kind"),
    )


def _cast_cell(field: StructField) -> Column:
    raw_value = F.col("cells")[header_of(field)]["value"]
    error_message = F.concat(
        F.lit(
            f"The cell under {header_of(field)!r} is no {field.dataType.simpleString()} in "
        ),
        F.format_string("%s, row %d", "file_name", "sheet_row"),
    )
    value = F.coalesce(
        raw_value.try_cast(field.dataType),
        F.when(raw_value.isNotNull(), F.raise_error(error_message)),
    )
    return value.alias(field.name)
