"""Join documents to small tables, broadcasting where possible to avoid shuffling document text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vouchbook.functions.columns import sum_or_zero, unique_column_name
from vouchbook.operators.skew import lookup_join
from vouchbook.workspace import materialize_with_metrics

BROADCAST_IDS_SETTING = "spark.vouchbook.broadcastIds"

_DEFAULT_BROADCAST_IDS = 4_000_000
_ID_BYTES, _ROW_BYTES = 8, 64


def filter_by_ids(docs: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    """Filter documents with a ``semi`` or ``anti`` join on ``doc_id`` against a single-column DataFrame.

    The ids are counted first and broadcast if there are at most ``spark.vouchbook.broadcastIds`` of them (32 MB of ids
    by default). Otherwise both sides are shuffled.
    """
    join_key = unique_column_name(docs, "id")
    return docs.join(
        broadcast_if_small(ids.toDF(join_key), F.lit(_ID_BYTES)),
        F.col("doc_id") == F.col(join_key),
        how,
    )


def join_lookup(
    docs: DataFrame, join_key: Column, lookup: DataFrame, value_bytes: Column
) -> DataFrame:
    """Left join documents to a lookup table whose first column is a unique key, adding its remaining columns.

    The lookup table is measured first and broadcast only if it is within the same size limit as ``filter_by_ids``.
    """
    key_name = unique_column_name(docs, "key")
    lookup = broadcast_if_small(
        lookup.withColumnRenamed(lookup.columns[0], key_name), _ROW_BYTES + value_bytes
    )
    return lookup_join(docs.withColumn(key_name, join_key), lookup, key_name).drop(
        key_name
    )


def broadcast_if_small(df: DataFrame, row_bytes: Column) -> DataFrame:
    """Materialize a DataFrame for a join and add a broadcast hint if its measured size is within the limit."""
    materialized, metrics = materialize_with_metrics(df, size=sum_or_zero(row_bytes))
    max_bytes = _ID_BYTES * int(
        df.sparkSession.conf.get(BROADCAST_IDS_SETTING, str(_DEFAULT_BROADCAST_IDS))
    )
    return F.broadcast(materialized) if metrics["size"] <= max_bytes else materialized
