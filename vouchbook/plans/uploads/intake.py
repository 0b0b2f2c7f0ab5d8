"""Single-pass parsing of uploaded workbooks, the first step of every job that processes their referrals."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vouchbook.operators.normalize import admit, with_parsed_dates
from vouchbook.sources.files import Location
from vouchbook.sources.xlsx.reader import FILE_COLUMNS, Workbooks, extract_sheet_columns
from vouchbook.workspace import materialize


@dataclass(frozen=True)
class ParsedUploads:
    """The header row of every upload (``workbooks``) and the data rows of the usable uploads (``rows``).

    Both are views of one materialized table with flattened sheet columns and parsed dates alongside their raw text,
    so downstream steps benefit from column pruning.
    """

    workbooks: Workbooks
    rows: DataFrame

    @classmethod
    def of(cls, uploads: DataFrame, *, keep_cells: bool = False) -> ParsedUploads:
        """Parse the uploads once and materialize the result. With ``keep_cells``, rows retain their raw ``cells``."""
        flattened = Workbooks.of(uploads).sheet_rows.withColumns(
            extract_sheet_columns()
        )
        df = materialize(
            with_parsed_dates(flattened if keep_cells else flattened.drop("cells"))
        )
        is_header = F.col("sheet_row") == 1
        return cls(
            Workbooks(df.where(is_header)),
            df.where(~is_header & F.col("is_usable")).drop(*FILE_COLUMNS),
        )

    def admit(self, output_dir: Location, strict: bool = False) -> DataFrame:
        """Return the normalized rows, writing rejects to ``unusable_files`` and ``quarantine`` in ``output_dir``."""
        self.workbooks.unusable_files().write.parquet(
            str(output_dir / "unusable_files")
        )
        return admit(self.rows, quarantine=output_dir / "quarantine", strict=strict)
