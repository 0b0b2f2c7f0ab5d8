"""Plain partitioned Parquet tables with atomic batch commits.

A batch writes its data for every table to a staging directory and is committed by a single rename to
``stored_batch=NUMBER-NAME/stored_table=TABLE/...``. Readers never see a partial batch, and an interrupted job leaves
the tables unchanged. Spark handles partition discovery and pruning. Concurrent writers are not supported.
"""

from __future__ import annotations

import json
import re
from collections import defaultdict
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from vouchbook.functions.columns import unique_column_name
from vouchbook.sources.files import Location
from vouchbook.sources.layouts import schema_fingerprint, union_with_merged_schema

BATCH, BUCKET = "stored_batch", "stored_bucket"

# Schema file prefixes, which record whether a batch appends to the table or overwrites it.
# A schema fingerprint follows the prefix, so batches can be grouped by schema from a file listing alone.
_ADDED, _WHOLE = "_added", "_whole"


@dataclass(frozen=True)
class Table:
    """A table definition. ``partition_by`` is a numeric or date SQL expression, stored as ``partition_column``."""

    name: str
    partition_by: str | None = None
    partition_column: str = BUCKET

    def partitioned(self, df: DataFrame) -> DataFrame:
        return (
            df.withColumn(self.partition_column, F.expr(self.partition_by))
            if self.partition_by
            else df
        )

    def is_near(self, df: DataFrame) -> Column:
        """Return a partition pruning predicate matching the non-null partitions that the rows of ``df`` map to."""
        partition_values = df.select(F.collect_set(F.expr(self.partition_by))).scalar()
        return F.array_contains(partition_values, F.col(self.partition_column))


def id_range_partition_expr(
    column: str, range_size: int = 2**16, n_buckets: int = 1024
) -> str:
    """Return a SQL expression that buckets IDs by range, bounding the partition count even if IDs are sparse."""
    return f"pmod({column} div {range_size}, {n_buckets})"


class BatchFolder:
    """A directory of tables written in atomic batches."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._root = Location(spark, path)

    def batch_names(self) -> list[str]:
        """Return the names of the committed batches, oldest first."""
        names = [folder.partition("-")[2] for folder in self._root.find(f"{BATCH}=*")]
        if not all(names):
            raise ValueError(
                f"{self._root} has batches without a name, and so is a store of another layout."
            )
        return names

    def has_table(self, table: Table) -> bool:
        return bool(self._schema_files(table))

    @contextmanager
    def new_batch(self, name: str) -> Iterator[Batch]:
        """Stage writes, at most one per table, and commit them atomically unless the block raises."""
        if not re.fullmatch(r"\w[\w.-]*", name):
            raise ValueError(
                f"A batch name may hold only letters, digits, '_', '.' and '-', not {name!r}."
            )
        existing_batches = self.batch_names()
        with self._root.staging() as staging:
            yield Batch(
                staged := (staging / "batch").make_folder(), staging / "scratch"
            )
            if self.batch_names() != existing_batches:
                raise OSError(f"Another job has written to {self._root} meanwhile.")
            staged.move_to(
                self._root / f"{BATCH}={len(existing_batches) + 1:010d}-{name}"
            )

    def read(self, table: Table, *, with_batch: bool = False) -> DataFrame:
        """Read all rows from the last overwrite onward. ``with_batch`` adds ``stored_batch``, which sorts oldest first.

        Batches may add or drop columns and change their types. Schemas are merged and types widened to fit all values.
        """
        if not (files := self._schema_files(table)):
            raise FileNotFoundError(
                f"No batch has written the table {table.name!r} in {self._root}"
            )
        last_overwrite_index = max(
            (index for index, file in enumerate(files) if f"/{_WHOLE}" in file),
            default=0,
        )
        files_by_schema = defaultdict(list)
        for file in files[last_overwrite_index:]:
            files_by_schema[file.rpartition("-")[2]].append(file)
        df = union_with_merged_schema(
            [self._scan(table, file_group) for file_group in files_by_schema.values()]
        )
        return df.drop("stored_table", *([] if with_batch else [BATCH]))

    def _scan(self, table: Table, schema_files: list[str]) -> DataFrame:
        metadata = json.loads((self._root / schema_files[-1]).read_text())
        if metadata["partition_by"] != table.partition_by:
            raise ValueError(
                f"The table {table.name!r} in {self._root} is not partitioned by {table.partition_by}"
            )
        folders = (f"{self._root}/{file.rpartition('/')[0]}" for file in schema_files)
        schema = StructType.fromJson(metadata["schema"]).add(BATCH, "string")
        return (
            self._spark.read.schema(schema)
            .option("basePath", str(self._root))
            .parquet(*folders)
        )

    def _schema_files(self, table: Table) -> list[str]:
        return self._root.find(
            f"{BATCH}=*/stored_table={table.name}/{{{_ADDED},{_WHOLE}}}*.json"
        )


class Batch:
    """The staged writes of one batch, invisible to readers until it is committed."""

    def __init__(self, staged: Location, scratch: Location):
        self._staged = staged
        self._scratch = scratch

    def write(self, table: Table, df: DataFrame) -> DataFrame:
        """Append rows to a table and read them back, so that later writes in the batch can reuse them."""
        return self._save(table, _rebalance_partitions(table, df), _ADDED)

    def write_or_set_aside(
        self, table: Table, df: DataFrame, reject_col: str
    ) -> DataFrame:
        """In one pass, append the rows whose ``reject_col`` struct is null, and return the other rows' struct fields.

        ``reject_col`` is excluded from the table schema, but remains in this batch's files as an all-null column.
        """
        df, flag_col, split_dir = (
            _rebalance_partitions(table, df),
            unique_column_name(df, "is_aside"),
            self._scratch / table.name,
        )
        partition_cols = (
            [flag_col, table.partition_column] if table.partition_by else [flag_col]
        )
        df.withColumn(flag_col, F.col(reject_col).isNotNull()).write.parquet(
            str(split_dir), partitionBy=partition_cols
        )
        (split_dir / f"{flag_col}=false").make_folder().move_to(self._folder_of(table))
        self._describe(table, df.drop(reject_col).schema, _ADDED)
        rejected_dir = (split_dir / f"{flag_col}=true").make_folder()
        return (
            df.sparkSession.read.schema(df.schema)
            .parquet(str(rejected_dir))
            .select(f"{reject_col}.*")
        )

    def replace(self, table: Table, df: DataFrame, rows_per_file: int = 0) -> DataFrame:
        """Overwrite the table with ``df``, without repartitioning it."""
        return self._save(
            table, table.partitioned(df), _WHOLE, maxRecordsPerFile=rows_per_file
        )

    def _save(
        self, table: Table, df: DataFrame, schema_prefix: str, **options: int
    ) -> DataFrame:
        folder = self._folder_of(table)
        df.write.options(**options).parquet(
            str(folder), partitionBy=table.partition_by and table.partition_column
        )
        self._describe(table, df.schema, schema_prefix)
        return df.sparkSession.read.schema(df.schema).parquet(str(folder))

    def _describe(self, table: Table, schema: StructType, schema_prefix: str) -> None:
        metadata = {"schema": schema.jsonValue(), "partition_by": table.partition_by}
        (
            self._folder_of(table)
            / f"{schema_prefix}-{schema_fingerprint(schema)}.json"
        ).write_text(json.dumps(metadata))

    def _folder_of(self, table: Table) -> Location:
        return self._staged / f"stored_table={table.name}"


def _rebalance_partitions(table: Table, df: DataFrame) -> DataFrame:
    """Rebalance by the partition column to avoid small files while still splitting large partitions across tasks."""
    return (
        table.partitioned(df).hint("rebalance", table.partition_column)
        if table.partition_by
        else df
    )
