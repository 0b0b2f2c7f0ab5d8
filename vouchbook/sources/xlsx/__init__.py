"""XLSX source and sink. Files are unpacked and packed in Python tasks; everything else uses the DataFrame API."""

from vouchbook.sources.xlsx.cells import TooManyColumnsError
from vouchbook.sources.xlsx.reader import (
    OTHER_CELLS,
    Workbooks,
    read_export,
    read_workbooks,
)
from vouchbook.sources.xlsx.uploads import read_uploads
from vouchbook.sources.xlsx.writer import write_workbooks

__all__ = [
    "OTHER_CELLS",
    "TooManyColumnsError",
    "Workbooks",
    "read_export",
    "read_uploads",
    "read_workbooks",
    "write_workbooks",
]
