"""A local Spark session tuned for running many small jobs."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import SparkSession


def local_session(checkpoint_dir: Path) -> SparkSession:
    """Create a session with one retry per task and a time zone that observes DST. Neither should affect any test."""
    spark = (
        SparkSession.builder.master("local[4, 2]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.checkpoint.dir", str(checkpoint_dir))
        .config("spark.driver.memory", "4g")
        .config(
            "spark.driver.extraJavaOptions",
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        )
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.artifact.isolation.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("OFF")
    return spark
