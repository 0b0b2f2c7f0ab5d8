"""Tests for reading directories with different schemas into one DataFrame with a merged schema."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from tests.support.compare import assert_same_rows
from vouchbook.sources.files import Location
from vouchbook.sources.layouts import (
    common_type,
    find_schema_groups,
    header_of,
    merge_schemas,
    read_with_merged_schema,
    write_schema_file,
)

COMMON_TYPES = {
    ("boolean", "void"): "boolean",
    ("void",): "string",
    ("tinyint", "bigint", "int"): "bigint",
    ("int", "float"): "double",
    ("float", "double"): "double",
    ("bigint", "double"): "string",
    ("bigint", "decimal(5,2)"): "decimal(21,2)",
    ("decimal(38,0)", "decimal(5,2)"): "string",
    ("date", "timestamp_ntz"): "timestamp_ntz",
    ("boolean", "int"): "string",
}


@pytest.mark.usefixtures("spark")
@pytest.mark.parametrize("types", COMMON_TYPES, ids="+".join)
def test_type_widening_is_lossless(types):
    assert (
        common_type(map(DataType.fromDDL, types)).simpleString() == COMMON_TYPES[types]
    )


@pytest.mark.usefixtures("spark")
def test_merge_schemas_disambiguates_names_differing_only_in_case():
    schema = merge_schemas(
        map(StructType.fromDDL, ["x int", "X date, `x.1` int", "x bigint"])
    )
    assert [(field.name, header_of(field)) for field in schema] == [
        ("x", "x"),
        ("X.2", "X"),
        ("x.1", "x.1"),
    ]


def test_reads_all_directories_grouped_by_schema(spark, tmp_path):
    root = Location(spark, str(tmp_path))
    select_template = "DATE '2023-01-31' AS at, double('{}') AS n"
    columns_by_dir = {
        "a": select_template.format(1e10),
        "b": "TIMESTAMP_NTZ '2023-01-31 10:30:00' AS at",
        "c": select_template.format("NaN"),
    }
    for name, columns in columns_by_dir.items():
        df = spark.sql(f"SELECT {columns}")
        df.write.parquet(str(root / name))
        write_schema_file(root / name, df.schema)
    spark.sql("SELECT 'many' AS n").write.parquet(str(root / "unrecorded"))

    assert [group.folders for group in find_schema_groups(root, "*")] == [
        [f"{root}/a", f"{root}/c"],
        [f"{root}/b"],
    ]
    df = read_with_merged_schema(
        spark, root, "*", folder=F.element_at(F.split("_metadata.file_path", "/"), -2)
    )
    midnight = datetime(2023, 1, 31)
    timestamp = datetime(2023, 1, 31, 10, 30)
    expected = [
        (midnight, "10000000000", "a"),
        (timestamp, None, "b"),
        (midnight, None, "c"),
        (None, "many", "unrecorded"),
    ]
    assert_same_rows(df, expected)
    with pytest.raises(FileNotFoundError):
        read_with_merged_schema(spark, root, "absent-*")
