"""Ingestion, incremental updates and historical queries for the stored referral table."""
