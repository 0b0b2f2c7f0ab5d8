"""Read folders with evolving schemas as a single DataFrame.

Each folder stores its schema in a file named after the schema's fingerprint. A single listing is therefore enough to
group folders by schema, and only one schema file is read per group.
"""

from __future__ import annotations

import hashlib
import itertools
import json
from collections import defaultdict
from collections.abc import Iterable, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ByteType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    NullType,
    NumericType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from vouchbook.functions.columns import column_named
from vouchbook.functions.identifiers import number_as_text
from vouchbook.sources.files import Location

_SCHEMA_FILE = "_layout-{}.json"
_MAX_DECIMAL_DIGITS, _EXACT_DOUBLE_DIGITS = 38, 15
_INTEGER_DIGITS = {ByteType(): 3, ShortType(): 5, IntegerType(): 10, LongType(): 19}
_FLOATING = (FloatType(), DoubleType())


class SchemaGroup(NamedTuple):
    """A schema and the folders that share it."""

    schema: StructType
    folders: list[str]


def schema_fingerprint(schema: StructType) -> str:
    """Return a short hash of the schema's column names and types."""
    columns = [(field.name, field.dataType.simpleString()) for field in schema]
    return hashlib.sha256(json.dumps(columns).encode()).hexdigest()[:16]


def write_schema_file(folder: Location, schema: StructType) -> None:
    """Write the schema to a JSON file in ``folder``."""
    (folder / _SCHEMA_FILE.format(schema_fingerprint(schema))).write_text(schema.json())


def find_schema_groups(root: Location, pattern: str) -> list[SchemaGroup]:
    """Group the folders matching a glob pattern by their stored schema, ordered by each group's first folder."""
    folders_by_schema = defaultdict(list)
    for path in root.find(f"{pattern}/{_SCHEMA_FILE.format('*')}"):
        folder, _, name = path.rpartition("/")
        folders_by_schema[name].append(folder)
    schema_jsons = (
        (root / f"{folders[0]}/{name}").read_text()
        for name, folders in folders_by_schema.items()
    )
    return [
        SchemaGroup(
            StructType.fromJson(json.loads(schema_json)),
            [f"{root}/{folder}" for folder in folders],
        )
        for schema_json, folders in zip(
            schema_jsons, folders_by_schema.values(), strict=True
        )
    ]


def merge_schemas(schemas: Iterable[StructType]) -> StructType:
    """Merge schemas, keeping columns in first-seen order and widening each to its ``common_type``.

    Spark column names are case-insensitive, so a later name that differs only by case is renamed to ``name.1``. Its
    original name is stored in the ``header`` metadata.
    """
    types_by_header = defaultdict(list)
    for field in itertools.chain.from_iterable(schemas):
        types_by_header[field.name].append(field.dataType)
    merged = StructType()
    used_names = set()
    reserved = {header.lower() for header in types_by_header}
    for header, data_types in types_by_header.items():
        suffixed = (
            name
            for suffix in itertools.count(1)
            if (name := f"{header}.{suffix}").lower() not in reserved
        )
        unique_name = next(
            name
            for name in itertools.chain([header], suffixed)
            if name.lower() not in used_names
        )
        used_names.add(unique_name.lower())
        merged.add(
            unique_name,
            common_type(data_types),
            metadata=None if unique_name == header else {"header": header},
        )
    return merged


def header_of(field: StructField) -> str:
    """Return the column's original name in the source files."""
    return field.metadata.get("header", field.name)


def common_type(data_types: Iterable[DataType]) -> DataType:
    """Return a lossless common type, falling back to string. For example, double would round long IDs."""
    types = set(data_types) - {NullType()}
    if len(types) == 1:
        return types.pop()
    if types == {DateType(), TimestampNTZType()}:
        return TimestampNTZType()
    if not types or not all(isinstance(dtype, NumericType) for dtype in types):
        return StringType()
    if types <= _INTEGER_DIGITS.keys():
        return max(types, key=_INTEGER_DIGITS.get)
    exact_types = types.difference(_FLOATING)
    decimals = [
        DecimalType(_INTEGER_DIGITS[dtype]) if dtype in _INTEGER_DIGITS else dtype
        for dtype in exact_types
    ]
    scale = max((dtype.scale for dtype in decimals), default=0)
    precision = scale + max(
        (dtype.precision - dtype.scale for dtype in decimals), default=0
    )
    if exact_types != types:
        return DoubleType() if precision <= _EXACT_DOUBLE_DIGITS else StringType()
    return (
        DecimalType(precision, scale)
        if precision <= _MAX_DECIMAL_DIGITS
        else StringType()
    )


def union_with_merged_schema(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames using the schema from ``merge_schemas``, filling missing columns with nulls."""
    if len(dfs) == 1:
        return dfs[0]
    schema = merge_schemas(df.schema for df in dfs)
    return reduce(
        DataFrame.union,
        (df.select([_widen_column(df, field) for field in schema]) for df in dfs),
    )


def read_with_merged_schema(
    spark: SparkSession, root: Location, pattern: str, **metadata_columns: Column
) -> DataFrame:
    """Read the Parquet folders matching a pattern as one DataFrame, with one scan per stored schema.

    ``metadata_columns`` adds columns derived from Spark's ``_metadata``. Folders without a schema file are read
    individually with schema inference.
    """
    schema_groups = find_schema_groups(root, pattern)
    options = {"recursiveFileLookup": True}
    with_schema = {folder for group in schema_groups for folder in group.folders}
    without_schema = (
        folder
        for name in root.find(pattern)
        if (folder := f"{root}/{name}") not in with_schema
    )
    dfs = [
        spark.read.schema(schema).parquet(*folders, **options)
        for schema, folders in schema_groups
    ]
    dfs += [spark.read.parquet(folder, **options) for folder in without_schema]
    if not dfs:
        raise FileNotFoundError(f"There is no folder {root}/{pattern}")
    return union_with_merged_schema([df.withColumns(metadata_columns) for df in dfs])


def _widen_column(df: DataFrame, field: StructField) -> Column:
    """Cast a column to the type of ``field``, or return a typed null if the column is missing.

    Floats cast to string use plain notation, and NaN becomes null because it marks a missing value in a sheet.
    """
    header = header_of(field)
    if header not in df.columns:
        return F.lit(None).cast(field.dataType).alias(field.name)
    value = column_named(header)
    if df.schema[header].dataType in _FLOATING and field.dataType == StringType():
        value = F.coalesce(
            number_as_text(value.cast("double")),
            F.when(~F.isnan(value), value.cast("string")),
        )
    return value.cast(field.dataType).alias(field.name)
