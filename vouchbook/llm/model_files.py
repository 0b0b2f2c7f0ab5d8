"""Read tokenizer files, which only need to be accessible from the submitting machine."""

from __future__ import annotations

from pathlib import Path
from urllib.parse import urlparse

from pyspark.sql import SparkSession

from vouchbook.sources.files import Location


def read_model_file(spark: SparkSession, path: str) -> bytes:
    """Read a URI through Spark, or a plain path from local disk regardless of the cluster's default file system."""
    return (Location(spark, path) if urlparse(path).scheme else Path(path)).read_bytes()
