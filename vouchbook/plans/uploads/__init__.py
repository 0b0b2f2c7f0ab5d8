"""Reporting, ingestion and version comparison jobs for workbooks uploaded by branch offices."""
