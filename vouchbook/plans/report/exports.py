"""An appendable folder of XLSX exports that tracks every exported and quarantined row.

Each export is a subfolder containing its workbooks and a receipt. Rows with a malformed date are stored in the same
subfolder, or under the export id in a separate quarantine folder. These outputs are published together without
affecting other exports. The sheet's schema evolves over time, so each export also records its own schema.
"""

from __future__ import annotations

import json
import logging
from dataclasses import asdict

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from vouchbook.functions.columns import sum_or_zero
from vouchbook.operators.filters import Selection, select_referrals
from vouchbook.operators.normalize import (
    QUARANTINE_REASON,
    admit,
    prepare_quarantine_rows,
)
from vouchbook.schema import (
    CREATED,
    HEADERS,
    normalize_sheet_columns,
    with_workbook_headers,
)
from vouchbook.sources.files import Location
from vouchbook.sources.layouts import (
    find_schema_groups,
    merge_schemas,
    read_with_merged_schema,
    write_schema_file,
)
from vouchbook.sources.publishing import Mode, publishing
from vouchbook.sources.xlsx import Workbooks, read_export
from vouchbook.sources.xlsx.cells import get_round_trip_schema
from vouchbook.sources.xlsx.uploads import read_exported_workbooks
from vouchbook.sources.xlsx.writer import (
    default_export_id,
    validate_export_id,
    stage_workbooks,
)
from vouchbook.workspace import materialize_with_metrics, run_concurrently

EXPORT_ID = "export_id"

_RECEIPT_FILE = "receipt.json"
_RECEIPT_TOTAL_FIELDS = ("n_files", "n_exported", "n_quarantined", "checksum")

_log = logging.getLogger(__name__)


class ExportFolder:
    """Reads and writes the exports under a path. The optional ``quarantine`` folder must be exclusive to them."""

    def __init__(self, spark: SparkSession, path: str, quarantine: str | None = None):
        self._spark = spark
        self._folder = Location(spark, path)
        self._quarantine = Location(spark, quarantine) if quarantine else None

    def write(
        self,
        table: DataFrame,
        selection: Selection,
        mode: Mode = "append",
        *,
        export_id: str | None = None,
        strict: bool = False,
    ) -> str:
        """Export the selected rows of a sheet, quarantine its malformed rows and return the export id.

        ``append`` replaces only an export with the same id; ``overwrite`` replaces all exports and their quarantine.
        The default id is a digest of the exported and quarantined rows, so retries are idempotent, while a change to
        either set of rows creates a new export.
        """
        validate_export_id(export_id)
        sheet = normalize_sheet_columns(table)
        detail_df = with_workbook_headers(
            select_referrals(admit(sheet, quarantine=False, strict=strict), selection)
        )
        with publishing() as publication:
            export_part = publication.stage_part(self._folder, mode)
            quarantine_part = self._quarantine and publication.stage_part(
                self._quarantine, mode
            )
            write_stats, (n_quarantined, quarantine_digest) = run_concurrently(
                self._spark,
                lambda: stage_workbooks(detail_df, export_part.staged),
                lambda: _write_quarantine(
                    sheet,
                    (
                        quarantine_part.staged
                        if quarantine_part
                        else export_part.staged / "quarantine"
                    ),
                ),
            )
            resolved_id = export_id or default_export_id(
                write_stats.digest + quarantine_digest
            )
            totals = dict(
                zip(
                    _RECEIPT_TOTAL_FIELDS,
                    (
                        write_stats.n_files,
                        write_stats.n_rows,
                        n_quarantined,
                        write_stats.checksum,
                    ),
                    strict=True,
                )
            )
            receipt = {EXPORT_ID: resolved_id, **totals, "selection": asdict(selection)}
            (export_part.staged / _RECEIPT_FILE).write_text(
                json.dumps(receipt, default=str)
            )
            write_schema_file(
                export_part.staged, get_round_trip_schema(detail_df.schema)
            )
            export_part.name(resolved_id)
            if quarantine_part:
                quarantine_part.name(f"{EXPORT_ID}={resolved_id}")
        if n_quarantined:
            _log.warning(
                "Export %s in %s has set aside %d rows with a malformed date",
                resolved_id,
                self._folder,
                n_quarantined,
            )
        return resolved_id

    def referrals(self, *, lineage: bool = False) -> DataFrame:
        """Read the workbook rows of all exports using their merged schema.

        A column is null for exports that lack it. Conflicting types are widened losslessly, falling back to string.
        ``lineage`` adds each row's ``_source_file`` and ``_source_row``.
        """
        if not (schema_groups := find_schema_groups(self._folder, "*")):
            raise FileNotFoundError(f"There are no exports in {self._folder}")
        merged_schema = merge_schemas(group.schema for group in schema_groups)
        return normalize_sheet_columns(
            read_export(self._spark, str(self._folder)).table(
                merged_schema, lineage=lineage
            )
        )

    def quarantine(self) -> DataFrame:
        """Read all quarantined rows with their reason and ``export_id``, merging schemas as ``referrals`` does."""
        root, folder_glob, export_id = self._quarantines()
        return read_with_merged_schema(
            self._spark, root, folder_glob, **{EXPORT_ID: export_id}
        )

    def ledger(self) -> DataFrame:
        """Return each export's current workbook and quarantine totals, reconciled against its receipt.

        ``is_intact`` is false if a workbook has since been removed, added or modified in any cell, or the quarantine
        row count has changed. It is also false for a run that was killed just after publishing its quarantine, until
        that run is retried.
        """
        created_header = HEADERS[CREATED]
        files_df = read_exported_workbooks(self._spark, str(self._folder))
        export_id = F.substring_index("file_name", "/", 1).alias(EXPORT_ID)
        one = F.lit(1)
        created_at = (
            F.col("cells")[created_header]["value"]
            .try_cast("timestamp_ntz")
            .alias(CREATED)
        )
        exported_df = Workbooks.of(files_df, [created_header]).sheet_rows.where(
            F.col("sheet_row") > 1
        )
        root, folder_glob, quarantine_export_id = self._quarantines()
        quarantine_df = self._spark.read.schema(f"{QUARANTINE_REASON} string").parquet(
            f"{root}/{folder_glob}", recursiveFileLookup=True
        )
        actual_totals_df = (
            files_df.select(
                export_id, one.alias("n_files"), F.crc32("file_bytes").alias("checksum")
            )
            .unionByName(
                exported_df.select(export_id, one.alias("n_exported"), created_at),
                allowMissingColumns=True,
            )
            .unionByName(
                quarantine_df.select(
                    quarantine_export_id.alias(EXPORT_ID), one.alias("n_quarantined")
                ),
                allowMissingColumns=True,
            )
            .groupBy(EXPORT_ID)
            .agg(
                *(F.sum(name).alias(name) for name in _RECEIPT_TOTAL_FIELDS),
                F.min(CREATED).alias("first_created"),
                F.max(CREATED).alias("last_created"),
            )
        )
        receipt_schema = ", ".join(
            [
                f"{EXPORT_ID} string",
                *(f"{name} bigint" for name in _RECEIPT_TOTAL_FIELDS),
            ]
        )
        receipts_df = self._spark.read.json(
            f"{self._folder}/*/{_RECEIPT_FILE}", receipt_schema
        )
        return (
            actual_totals_df.join(
                receipts_df.select(
                    EXPORT_ID, F.struct(*_RECEIPT_TOTAL_FIELDS).alias("written")
                ),
                EXPORT_ID,
                "full",
            )
            .fillna(0, _RECEIPT_TOTAL_FIELDS)
            .withColumn(
                "is_intact",
                F.struct(*_RECEIPT_TOTAL_FIELDS).eqNullSafe(F.col("written")),
            )
            .drop("written", "checksum")
        )

    def _quarantines(self) -> tuple[Location, str, Column]:
        """Return the quarantine root, a glob for its per-export folders and an expression for each row's export id."""
        if self._quarantine:
            root = self._quarantine
            folder_glob = f"{EXPORT_ID}=*"
            export_id_regex = "=([^/]+)/[^/]+$"
        else:
            root = self._folder
            folder_glob = "*/quarantine"
            export_id_regex = "([^/]+)/quarantine/[^/]+$"
        return (
            root,
            folder_glob,
            F.url_decode(F.regexp_extract("_metadata.file_path", export_id_regex, 1)),
        )


def _write_quarantine(sheet: DataFrame, staging_dir: Location) -> tuple[int, int]:
    """Write the malformed rows and return their count and an order-independent digest."""
    digest = sum_or_zero(F.xxhash64(F.to_json(F.struct("*"))).cast("decimal(38)"))
    quarantine_df, metrics = materialize_with_metrics(
        prepare_quarantine_rows(sheet),
        str(staging_dir),
        count=F.count("*"),
        digest=digest,
    )
    write_schema_file(staging_dir, quarantine_df.schema)
    return metrics["count"], int(metrics["digest"])
